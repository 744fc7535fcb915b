"""Feature definitions and the train/test split for the predictive models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, hour, weekday, when

from kerbline.functions.accident import is_night
from kerbline.functions.weather import first_label
from kerbline.records import RECORD_COLUMNS

# Models are trained on earlier years and evaluated from this year onwards.
FIRST_SCORED_YEAR = 2022

_MAIN_ROAD = r"(?i)\b(?:route|highway|hwy|freeway|fwy|expy|tpke)\b|\b[a-z]{1,2}-\d"


def starts_before(year: int) -> Column:
    """Return whether the accident started before ``year``, or null if it has no start time."""
    return col("start_time") < expr(f"make_timestamp_ntz({year}, 1, 1, 0, 0, 0)")


def split_by_year(
    accidents: DataFrame, year: int = FIRST_SCORED_YEAR
) -> tuple[DataFrame, DataFrame]:
    """Split accidents into those before ``year`` and the rest, dropping null start times."""
    return accidents.filter(starts_before(year)), accidents.filter(~starts_before(year))


def band(column: Column | str, *thresholds: float) -> Column:
    """Bucket a numeric column by the number of ascending ``thresholds`` it meets or exceeds."""
    column = col(column) if isinstance(column, str) else column
    return sum((column >= threshold).cast("int") for threshold in thresholds).cast(
        "string"
    )


def categorical_features() -> dict[str, Column]:
    """Return the source, location, time, weather and road features known at the first report.

    All are categorical, so identical rows can be aggregated and a model fitted to the counts.
    """
    flags = [name for name, dtype in RECORD_COLUMNS.items() if dtype == "boolean"]
    return {
        "source": col("source"),
        "state": col("state"),
        "main_road": col("street").rlike(_MAIN_ROAD),
        "night": is_night(),
        "weekend": weekday("start_time") >= 5,
        "rush_hour": hour("start_time").isin(7, 8, 16, 17),
        "weather": first_label(col("weather_condition")),
        "visibility": band("visibility_mi", 3, 9),
        "freezing": col("temperature_f") <= 32,
        **{flag: when(col(flag), True) for flag in flags},
    }
