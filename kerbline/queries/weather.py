"""Analyses of weather conditions in accident records."""

from pyspark.sql import DataFrame, SparkSession

from kerbline.plans import weather
from kerbline.queries import sql_parts as sql
from kerbline.sources.inputs import read_input


def top_conditions_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent weather labels per state and year, ignoring excluded ones."""
    return weather.top_conditions_by_state(read_input(spark, data_dir, "accidents"))


TOP_CONDITIONS_BY_STATE_SQL = f"""
    WITH shares AS (
        SELECT state, year, condition, count(*) AS count,
            count(*) / sum(count(*)) OVER (PARTITION BY state, year) AS perc
        FROM (SELECT state, year(start_time) AS year, unnest({sql.LABELS}) AS condition
            FROM accidents WHERE start_time IS NOT NULL AND state IS NOT NULL)
        GROUP BY state, year, condition
    )
    SELECT state, year,
        row_number() OVER (PARTITION BY state, year ORDER BY count DESC, condition) AS rank,
        condition, count, perc
    FROM shares WHERE condition NOT IN {sql.HIDDEN_LABELS} QUALIFY rank <= 3
"""


def severity_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accident share and severe-accident rate per year and weather label."""
    return weather.severity_by_weather(read_input(spark, data_dir, "accidents"))


SEVERITY_BY_WEATHER_SQL = f"""
    SELECT year, condition, count(*) AS accidents, count(*) / any_value(count) AS accident_share,
        count(*) FILTER (severity BETWEEN 1 AND 4) AS rated,
        count(*) FILTER (severity IN (3, 4)) AS severe, severe / nullif(rated, 0) AS severe_share
    FROM (SELECT year(start_time) AS year, severity,
            unnest(list_distinct({sql.LABELS})) AS condition FROM accidents)
    JOIN ({sql.totals_summary("accidents")}) USING (year)
    GROUP BY year, condition
"""


def weather_location_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lift of each co-occurring pair of weather label and road feature."""
    return weather.weather_location_lift(read_input(spark, data_dir, "accidents"))


WEATHER_LOCATION_LIFT_SQL = f"""
    WITH used AS (SELECT * FROM accidents WHERE weather_condition <> ''),
    labels AS (
        SELECT *, count(*) OVER (PARTITION BY condition) AS with_label
        FROM (SELECT record_id, unnest(list_distinct({sql.LABELS})) AS condition FROM used)
    ),
    features AS (
        SELECT *, count(*) OVER (PARTITION BY location) AS with_feature
        FROM (SELECT record_id, unnest({sql.TRUE_FEATURES}) AS location FROM used)
    )
    SELECT condition, location, count(*) AS count,
        count(*) * (SELECT count(*) FROM used) / (with_label * with_feature) AS lift
    FROM labels JOIN features USING (record_id)
    GROUP BY condition, location, with_label, with_feature
"""


def weather_label_typos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely typos: rare weather labels within edit distance 1 of a common label."""
    return weather.weather_label_typos(read_input(spark, data_dir, "accidents"))


# DuckDB's levenshtein counts bytes, so check for a single edit explicitly over code points.
WEATHER_LABEL_TYPOS_SQL = f"""
    WITH labels AS (
        SELECT condition, {sql.lower("condition")} AS folded, count(*) AS mentions
        FROM (SELECT unnest({sql.LABELS}) AS condition FROM accidents)
        WHERE length(condition) >= 3 GROUP BY condition
    )
    SELECT a.condition, a.mentions, b.condition AS suggestion, b.mentions AS suggestion_mentions,
        (a.folded <> b.folded)::BIGINT AS edits
    FROM labels a JOIN labels b ON b.mentions >= 10 * a.mentions
    WHERE list_bool_or([
        left(a.folded, i) = left(b.folded, i) AND list_has_any(
            [a.folded[i + 1:], a.folded[i + 2:]], [b.folded[i + 1:], b.folded[i + 2:]])
        FOR i IN range(length(a.folded) + 1)])
    QUALIFY row_number() OVER (
        PARTITION BY a.condition ORDER BY edits, b.mentions DESC, b.condition) = 1
"""


def weather_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing weather conditions from the same station's nearest report in time."""
    return weather.weather_gap_fill(read_input(spark, data_dir, "accidents"))


WEATHER_GAP_FILL_SQL = """
    SELECT gap.record_id, donor.record_id AS donor_record_id, donor.weather_timestamp,
        donor.weather_condition
    FROM accidents gap LEFT JOIN accidents donor
        ON donor.airport_code = gap.airport_code AND donor.weather_condition <> ''
        AND donor.weather_timestamp >= gap.start_time - INTERVAL 3 HOUR
        AND donor.weather_timestamp <= gap.start_time + INTERVAL 3 HOUR
    WHERE coalesce(gap.weather_condition, '') = ''
    QUALIFY row_number() OVER (PARTITION BY gap.record_id
        ORDER BY abs(epoch_us(donor.weather_timestamp) - epoch_us(gap.start_time)),
            donor.weather_timestamp, donor.record_id) = 1
"""


def frequent_factor_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of weather labels, road features and the night indicator."""
    return weather.frequent_factor_sets(read_input(spark, data_dir, "accidents"))


FREQUENT_FACTOR_SETS_SQL = f"""
    WITH baskets AS (
        SELECT list_sort(list_distinct(
            [lower(feature) FOR feature IN {sql.TRUE_FEATURES}]
            || [CASE WHEN sunrise_sunset = 'Night' THEN 'night' END]
            || ['weather=' || label FOR label IN {sql.LABELS}])) AS basket
        FROM accidents
    ),
    subsets AS (
        SELECT [basket[i + 1] FOR i IN range(len(basket)) IF (mask >> i) & 1 = 1] AS subset
        FROM (SELECT basket, unnest(range(1, 1 << len(basket))) AS mask FROM baskets)
    )
    SELECT array_to_string(subset, '/') AS items, len(subset) AS size, count(*) AS count,
        count(*) / (SELECT count(*) FROM accidents) AS support
    FROM subsets GROUP BY subset HAVING count(*) * 200 >= (SELECT count(*) FROM accidents)
"""
