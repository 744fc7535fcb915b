"""Time-series analyses of accidents."""

from pyspark.sql import DataFrame, SparkSession

from kerbline.plans import timing
from kerbline.queries import sql_parts as sql
from kerbline.sources.inputs import read_input


def year_to_date_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag incomplete years and compare year-to-date counts at the same calendar cutoff."""
    return timing.year_to_date_totals(read_input(spark, data_dir, "accidents"))


YEAR_TO_DATE_TOTALS_SQL = f"""
    WITH years AS (
        SELECT year(start_time) AS year, count(*) AS count,
            count(DISTINCT month(start_time)) AS months, months = 12 AS complete,
            count(*) FILTER (strftime(start_time, '%m-%d')
                <= (SELECT strftime(max(start_time), '%m-%d') FROM accidents)) AS to_date_count
        FROM {sql.DATED_ACCIDENTS} GROUP BY year
    )
    SELECT years.*, years.to_date_count / nullif(earlier.to_date_count, 0) AS to_date_ratio
    FROM years LEFT JOIN years earlier ON earlier.year = years.year - 1
"""


def state_yearly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's yearly count, year-over-year growth and national rank."""
    accidents = read_input(spark, data_dir, "accidents")
    return timing.state_yearly_growth(
        accidents, read_input(spark, data_dir, "state_centroids")
    )


STATE_YEARLY_GROWTH_SQL = """
    WITH used AS (SELECT record_id, state, year(start_time) AS year FROM accidents),
    counts AS (
        SELECT state, year, count(record_id) AS count
        FROM (SELECT state, unnest((SELECT list(DISTINCT year) FROM used)) AS year
            FROM state_centroids) LEFT JOIN used USING (state, year)
        WHERE year <> 2023 GROUP BY state, year
    )
    SELECT counts.*, earlier.count AS previous_count,
        (counts.count - earlier.count) / nullif(earlier.count, 0) AS growth,
        rank() OVER (PARTITION BY counts.year ORDER BY counts.count DESC) AS rank
    FROM counts
    LEFT JOIN counts earlier ON earlier.state = counts.state AND earlier.year = counts.year - 1
"""


def monthly_state_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a zero-filled monthly series per state, with a twelve-month moving average."""
    return timing.monthly_state_series(read_input(spark, data_dir, "accidents"))


MONTHLY_STATE_SERIES_SQL = f"""
    WITH used AS (
        SELECT record_id, state, date_trunc('month', start_time)::DATE AS month
        FROM {sql.DATED_ACCIDENTS} WHERE state IS NOT NULL
    ),
    grid AS (
        SELECT state, unnest(
            (SELECT generate_series(min(month), max(month), INTERVAL 1 MONTH) FROM used)
        )::DATE AS month
        FROM (SELECT DISTINCT state FROM used)
    )
    SELECT *,
        CASE WHEN count(*) OVER twelve = 12 THEN sum(count) OVER twelve / 12 END AS trailing_mean,
        (sum(count) OVER (PARTITION BY state, year(month) ORDER BY month))::BIGINT AS year_to_date
    FROM (SELECT state, month, count(record_id) AS count
        FROM grid LEFT JOIN used USING (state, month) GROUP BY state, month)
    WINDOW twelve AS (PARTITION BY state ORDER BY month ROWS 11 PRECEDING)
"""


def hour_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each year's distribution of accidents by weekday and hour."""
    return timing.hour_weekday_profile(read_input(spark, data_dir, "accidents"))


HOUR_WEEKDAY_PROFILE_SQL = f"""
    SELECT year(start_time) AS year, isodow(start_time) AS weekday, hour(start_time) AS hour,
        count(*) AS count, {sql.YEAR_SHARE} AS perc,
        count(*) FILTER (severity IN (3, 4)) AS severe,
        count(*) FILTER (sunrise_sunset = 'Night') AS night
    FROM {sql.DATED_ACCIDENTS} GROUP BY year, weekday, hour
"""


def utc_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert local start times to UTC and count accidents per hour."""
    return timing.utc_hourly_counts(read_input(spark, data_dir, "accidents"))


# DuckDB resolves an ambiguous local time (DST overlap) to the later offset, so check the
# previous hour to get the earlier one.
UTC_HOURLY_COUNTS_SQL = """
    WITH zoned AS (
        SELECT start_time, CASE WHEN timezone IN (
            'US/Eastern', 'US/Central', 'US/Mountain', 'US/Pacific') THEN timezone END AS zone
        FROM accidents
    ),
    instants AS (
        SELECT *, timezone(zone, start_time) AS later, later - INTERVAL 1 HOUR AS earlier FROM zoned
    )
    SELECT date_trunc('hour', timezone('UTC',
            if(timezone(zone, earlier) = start_time, earlier, later))) AS utc_hour,
        count(*) AS count
    FROM instants GROUP BY ALL
"""


def daily_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in each state's daily accident count, with the day's most common weather."""
    return timing.daily_spikes(read_input(spark, data_dir, "accidents"))


DAILY_SPIKES_SQL = f"""
    WITH texts AS (
        SELECT state, start_time::DATE AS day, weather_condition AS text, count(*) AS records
        FROM {sql.DATED_ACCIDENTS} WHERE state IS NOT NULL GROUP BY ALL
    ),
    days AS (
        SELECT state, day, sum(records)::BIGINT AS count,
            first(text ORDER BY records DESC, text) FILTER (text <> '') AS top_weather,
            coalesce(sum(sum(records)) OVER (PARTITION BY state ORDER BY day
                RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING), 0) AS recent
        FROM texts GROUP BY state, day
    )
    SELECT state, day, count, recent / 28 AS baseline, top_weather FROM days
    WHERE count >= 5 AND count * 28 > recent * 3 AND day >= (SELECT min(day) FROM days) + 28
"""


def duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of accident duration per year and severity."""
    return timing.duration_percentiles(read_input(spark, data_dir, "accidents"))


DURATION_PERCENTILES_SQL = f"""
    SELECT year, severity, count(*) AS accidents, avg(seconds) AS mean_seconds,
        list(seconds ORDER BY seconds)[(count(*) * 50 + 99) // 100] AS p50_seconds,
        list(seconds ORDER BY seconds)[(count(*) * 90 + 99) // 100] AS p90_seconds,
        list(seconds ORDER BY seconds)[(count(*) * 99 + 99) // 100] AS p99_seconds
    FROM (SELECT year(start_time) AS year, severity,
            {sql.whole_seconds("start_time", "end_time")} AS seconds
        FROM accidents WHERE end_time >= start_time)
    GROUP BY year, severity
"""


def peak_open_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrently open accidents in each state."""
    return timing.peak_open_accidents(read_input(spark, data_dir, "accidents"))


PEAK_OPEN_ACCIDENTS_SQL = """
    WITH changes AS (
        SELECT state, unnest([start_time, end_time]) AS moment, unnest([1, -1]) AS change
        FROM accidents WHERE state IS NOT NULL AND end_time > start_time
    )
    SELECT state, count(*) // 2 AS accidents, max(level)::BIGINT AS peak_open,
        first(moment ORDER BY level DESC, moment) AS peak_time
    FROM (SELECT *, sum(change) OVER (PARTITION BY state ORDER BY moment) AS level FROM changes)
    GROUP BY state
"""
