"""Accidents by state, county, city and street."""

from pyspark.sql import DataFrame, SparkSession

from kerbline.plans import areas
from kerbline.queries import sql_parts as sql
from kerbline.sources.inputs import read_input


def state_location_quotients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each state's road feature distribution with the national distribution by year."""
    return areas.state_location_quotients(read_input(spark, data_dir, "accidents"))


STATE_LOCATION_QUOTIENTS_SQL = f"""
    WITH shares AS (
        SELECT year, state, location, count(*) AS count,
            count(*) / sum(count(*)) OVER (PARTITION BY year, state) AS perc
        FROM (SELECT year(start_time) AS year, state, unnest({sql.TRUE_FEATURES}) AS location
            FROM accidents)
        GROUP BY year, state, location
    )
    SELECT shares.*, nation.perc AS national_perc, shares.perc / nation.perc AS quotient
    FROM shares JOIN ({sql.location_summary("accidents")}) nation USING (year, location)
"""


def area_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up yearly totals by state, county and city, with each area's share of its parent."""
    return areas.area_rollup(read_input(spark, data_dir, "accidents"))


AREA_ROLLUP_SQL = f"""
    WITH used AS (SELECT year(start_time) AS year, state, county, city FROM {sql.DATED_ACCIDENTS})
    SELECT year, 'city' AS level, state, county, city, count(*) AS count,
        count(*) / sum(count(*)) OVER (PARTITION BY year, state, county) AS parent_share
    FROM used GROUP BY year, state, county, city
    UNION ALL SELECT year, 'county', state, county, NULL, count(*),
        count(*) / sum(count(*)) OVER (PARTITION BY year, state)
    FROM used GROUP BY year, state, county
    UNION ALL SELECT year, 'state', state, NULL, NULL, count(*), {sql.YEAR_SHARE}
    FROM used GROUP BY year, state
    UNION ALL SELECT year, 'nation', NULL, NULL, NULL, count(*), NULL FROM used GROUP BY year
"""


def top_streets_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten streets with the most accidents in each state."""
    return areas.top_streets_by_state(read_input(spark, data_dir, "accidents"))


TOP_STREETS_BY_STATE_SQL = f"""
    SELECT state,
        row_number() OVER (PARTITION BY state ORDER BY count(*) DESC, city, street) AS rank,
        city, street, count(*) AS count, count(*) FILTER (severity IN (3, 4)) AS severe,
        count(*) / sum(count(*)) OVER (PARTITION BY state) AS perc
    FROM (SELECT state, severity, {sql.lower("trim(city, ' ')")} AS city,
            {sql.lower("trim(street, ' ')")} AS street FROM accidents)
    WHERE state <> '' AND city <> '' AND street <> ''
    GROUP BY state, city, street QUALIFY rank <= 10
"""
