"""Predict an accident's weather label from its weather station readings.

The model is a lookup table of the most common label for each year and combination of binned
readings. A combination with too few examples backs off to one with fewer readings. Every label is
counted, so a rare label is still predicted wherever its readings distinguish it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    format_string,
    least,
    lit,
    min_by,
    nvl,
    sequence,
    struct,
)

from kerbline.functions.weather import first_label
from kerbline.models.features import band
from kerbline.operators.aggregates import count_by_key
from kerbline.operators.filters import filter_non_empty

# Band boundaries for each reading, with the most informative reading first.
_BANDS = {
    "precipitation_in": (0.001, 0.1, 0.3),
    "visibility_mi": (1, 3, 6, 9.5),
    "temperature_f": (33, 70),
    "humidity_pct": (40, 55, 70, 85),
    "wind_speed_mph": (20,),
}

# Station labels drift over time, so an example only contributes to years within this distance of
# its own, and its weight halves with each year of distance.
_YEARS_AROUND = 2

_MIN_EXAMPLES = 8


def train(accidents: DataFrame, model_path: str) -> None:
    """Count the first labels of labelled accidents and save the top-weighted label per cell."""
    year = F.year("start_time").alias("year")
    readings = _encode_reading_bands().alias("readings")
    counts = count_by_key(
        filter_non_empty(accidents), year, readings, "weather_condition"
    )
    year_offsets = explode(sequence(lit(-_YEARS_AROUND), lit(_YEARS_AROUND)))
    votes = counts.withColumn("shift", year_offsets).select(
        explode(
            array(_backoff_keys(col("year") + col("shift"), col("readings")))
        ).alias("cell"),
        first_label(col("weather_condition")).alias("label"),
        (col("count") / F.pow(2, F.abs("shift"))).alias("weight"),
        "year",
    )
    label_weights = votes.groupBy("cell", "label").agg(
        F.sum("weight").alias("weight"), F.max("year").alias("year")
    )
    cells = label_weights.groupBy("cell").agg(
        min_by("label", struct(-col("weight"), "label")).alias("label"),
        F.sum("weight").alias("examples"),
        F.max("year").alias("last_year"),
    )
    cells.filter(f"examples >= {_MIN_EXAMPLES} OR cell = ''").write.parquet(model_path)


def score(accidents: DataFrame, model_path: str) -> DataFrame:
    """Return each record's first label, if any, and the saved model's prediction.

    Records with no date or dated after the last training year are scored as of that year. A model
    trained on empty input predicts null.
    """
    model = accidents.sparkSession.read.parquet(model_path)
    last_year = lit(model.select(F.max("last_year")).first()[0])
    lookup_keys = _backoff_keys(
        least(F.year("start_time"), last_year), _encode_reading_bands()
    )
    scored = accidents.select(
        "record_id",
        first_label(col("weather_condition")).alias("condition"),
        lit(None).cast("string").alias("predicted_condition"),
        array(lookup_keys).alias("cells"),
    )
    for depth in range(len(lookup_keys)):
        scored = (
            scored.withColumn("cell", col("cells")[depth])
            .join(model.select("cell", "label"), "cell", "left")
            .withColumn("predicted_condition", coalesce("label", "predicted_condition"))
            .drop("cell", "label")
        )
    return scored.drop("cells")


def _encode_reading_bands() -> Column:
    """Encode each reading as one character: its band, or a dash if it is missing."""
    return concat(
        *[nvl(band(name, *bounds), lit("-")) for name, bounds in _BANDS.items()]
    )


def _backoff_keys(year: Column, readings: Column) -> list[Column]:
    """Return a record's lookup keys, from the global fallback to the most specific."""
    depths = range(len(_BANDS) + 1)
    return [
        lit(""),
        *[format_string("%s:%s", year, readings.substr(1, n)) for n in depths],
    ]
