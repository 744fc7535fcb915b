"""DuckDB SQL fragments shared by the reference queries.

The queries deliberately use naive row-wise and pairwise logic. They define the expected results
and share no logic with the Spark plans that they validate.
"""

from kerbline.records import FIELDS

FEATURES = (
    "['Crossing', 'Give_Way', 'Junction', 'No_Exit', 'Railway', 'Roundabout', 'Station', 'Stop', "
    "'Traffic_Calming', 'Traffic_Signal', 'Turning_Loop']"
)

_FLAGS = FEATURES.replace("'", "")

TRUE_FEATURES = f"list_where({FEATURES}, [flag IS TRUE FOR flag IN {_FLAGS}])"

HIDDEN_LABELS = (
    "('Clear', 'Cloudy', 'Fair', 'N', 'Overcast', 'Mostly Cloudy', 'Partly Cloudy', "
    "'Scattered Clouds')"
)

HAS_VALID_POSITION = "(abs(start_lat) <= 85 AND abs(start_lng) <= 180 AND (start_lat <> 0 OR start_lng <> 0))"

WEATHER_PARTS = """string_split(weather_condition,
    CASE WHEN contains(weather_condition, ' and ') THEN ' and ' ELSE ' with ' END)"""

YEAR_SHARE = "count(*) / sum(count(*)) OVER (PARTITION BY year)"

LATEST_MESSAGES = """(
    SELECT * FROM accident_updates WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY update_id DESC) = 1
)"""

DATED_ACCIDENTS = "(SELECT * FROM accidents WHERE start_time IS NOT NULL)"

_UPPER = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ'"
_LOWER = "'abcdefghijklmnopqrstuvwxyz'"

_CELL_PATTERN = '"(?:[^"]|"")*"|[^",]*'

# Non-empty CSV data lines. `cells` is null unless the line has exactly 46 well-formed cells.
SPLIT_LINES = f"""(
    SELECT line_id, file_name, line_no,
        CASE WHEN regexp_full_match(line || ',', '(?:(?:{_CELL_PATTERN}),){{46}}') THEN [
            CASE WHEN raw LIKE '"%' THEN replace(raw[2:-2], '""', '"') ELSE raw END
            FOR raw IN regexp_extract_all(line || ',', '({_CELL_PATTERN}),', 1)
        ] END AS cells
    FROM accident_lines WHERE line_no <> 1 AND line <> ''
)"""

LAYOUT = "(VALUES {}) AS layout(position, column_name, type)".format(
    ", ".join(
        f"({pos}::BIGINT, '{f.name}', '{f.type}')"
        for pos, f in enumerate(FIELDS, start=1)
    )
)


def lower(expr: str) -> str:
    """Return SQL that lowercases the ASCII letters in a string."""
    return f"translate({expr}, {_UPPER}, {_LOWER})"


def upper(expr: str) -> str:
    """Return SQL that uppercases the ASCII letters in a string."""
    return f"translate({expr}, {_LOWER}, {_UPPER})"


def stripped(expr: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace."""
    whitespace = r"[\pZ\x09-\x0d\x1c-\x1f\x85]+"
    return f"regexp_replace({expr}, '^{whitespace}|{whitespace}$', '', 'g')"


def with_synonyms(expr: str) -> str:
    """Return SQL that maps thunderstorm synonyms to ``Thunderstorm``."""
    return (
        f"regexp_replace({expr}, '^(T-Storm|Thunderstorms|Thunder)$', 'Thunderstorm')"
    )


def label(expr: str) -> str:
    """Return SQL that normalizes one part of a weather condition into a label."""
    return with_synonyms(
        stripped(
            f"string_split(replace(replace({expr}, 'Light', ''), 'Heavy', ''), '/')[1]"
        )
    )


LABELS = f"(CASE WHEN weather_condition <> '' THEN [{label('p')} FOR p IN {WEATHER_PARTS}] ELSE [] END)"


def distance_km(lat: str, lng: str, other_lat: str, other_lng: str) -> str:
    """Return SQL for the haversine distance between two points, in kilometres."""
    return f"""2 * 6371 * asin(least(1, sqrt(
        pow(sin(radians({other_lat} - {lat}) / 2), 2) + cos(radians({lat}))
        * cos(radians({other_lat})) * pow(sin(radians({other_lng} - {lng}) / 2), 2))))"""


def whole_seconds(start: str, end: str) -> str:
    """Return SQL for the seconds between two timestamps, rounded towards negative infinity."""
    return f"floor((epoch_us({end}) - epoch_us({start})) / 1000000)::BIGINT"


def parsed_cell(cell: str, column_type: str) -> str:
    """Return SQL that casts a CSV cell to ``column_type``; empty or invalid cells become null."""
    timestamp_pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?"
    number_pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    condition, sql_type = {
        "string": (f"{cell} <> ''", "VARCHAR"),
        "bigint": (rf"regexp_full_match({cell}, '[+-]?\d+')", "BIGINT"),
        "double": (
            f"regexp_full_match({cell}, '{number_pattern}') AND isfinite(try_cast({cell} AS DOUBLE))",
            "DOUBLE",
        ),
        "timestamp_ntz": (
            f"regexp_full_match({cell}, '{timestamp_pattern}')",
            "TIMESTAMP",
        ),
        "boolean": (f"lower({cell}) IN ('true', 'false', '1', '0')", "BOOLEAN"),
    }[column_type]
    return f"CASE WHEN {condition} THEN try_cast({cell} AS {sql_type}) END"


def documents(table: str) -> str:
    """Return a subquery that adds ``body``: ``doc`` parsed as a JSON object, or else ``{}``."""
    return f"""(
        SELECT *, (CASE WHEN json_type(try_cast(doc AS JSON)) = 'OBJECT' THEN doc ELSE '{{}}' END
            )::JSON AS body
        FROM {table}
    )"""


def kind(value: str) -> str:
    """Return SQL for the type name of a JSON value; missing values also map to ``null``."""
    return f"""CASE
        WHEN json_type({value}) LIKE '%BIGINT' AND try_cast(({value})::VARCHAR AS BIGINT) NOT NULL
            THEN 'long'
        WHEN json_type({value}) IN ('UBIGINT', 'DOUBLE') THEN 'double'
        WHEN json_type({value}) = 'VARCHAR' THEN 'string'
        ELSE coalesce(lower(json_type({value})), 'null')
    END"""


def json_time(field: str) -> str:
    """Return SQL that parses the ``$date`` value of a field in ``body`` as a timestamp."""
    expr = f"(body ->> '/{field}/$date')"
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\dZ"
    return f"if(regexp_full_match({expr}, '{pattern}'), try_cast({expr} AS TIMESTAMP), NULL)"


def totals_summary(table: str) -> str:
    """Return SQL that counts records per year."""
    return (
        f"SELECT year(start_time) AS year, count(*) AS count FROM {table} GROUP BY ALL"
    )


def states_summary(table: str) -> str:
    """Return SQL that counts records per year and state centroid."""
    return f"""
        SELECT year(start_time) AS year, coalesce(lat, 0) AS lat, coalesce(lon, 0) AS lon,
            count(*) AS count
        FROM {table} LEFT JOIN state_centroids USING (state) GROUP BY ALL"""


def weather_summary(table: str) -> str:
    """Return SQL for the yearly count and share of each weather label."""
    return f"""
        SELECT year, condition, count(*) AS count, {YEAR_SHARE} AS perc
        FROM (SELECT year(start_time) AS year, unnest({LABELS}) AS condition FROM {table})
        GROUP BY year, condition"""


def location_summary(table: str) -> str:
    """Return SQL for the yearly count and share of each road feature."""
    return f"""
        SELECT year, location, count(*) AS count, {YEAR_SHARE} AS perc
        FROM (SELECT year(start_time) AS year, unnest({TRUE_FEATURES}) AS location FROM {table})
        GROUP BY year, location"""


def all_summaries(table: str) -> str:
    """Return SQL that unions the four summaries. Assumes ``start_time`` is not null."""
    return f"""
        SELECT 'totals' AS summary, year, NULL AS label, NULL AS lat, NULL AS lon, count,
            NULL AS perc
        FROM ({totals_summary(table)})
        UNION ALL SELECT 'states', year, NULL, lat, lon, count, NULL FROM ({states_summary(table)})
        UNION ALL SELECT 'weather', year, condition, NULL, NULL, count, perc
        FROM ({weather_summary(table)})
        UNION ALL SELECT 'location', year, location, NULL, NULL, count, perc
        FROM ({location_summary(table)})"""


def dashboard_datasets(table: str, heatmap_year_filter: str) -> str:
    """Return SQL that unions the dashboard datasets. Assumes ``start_time`` is not null."""
    return f"""
        SELECT 'totals_trend' AS dataset, year, NULL AS label, NULL AS lat, NULL AS lon, count,
            NULL AS perc
        FROM ({totals_summary(table)}) WHERE year <> 2023
        UNION ALL SELECT 'weather_trend', year, condition, NULL, NULL, count, perc
        FROM ({weather_summary(table)}) WHERE year <> 2023 AND condition NOT IN {HIDDEN_LABELS}
        UNION ALL SELECT 'location_trend', year, location, NULL, NULL, count, perc
        FROM ({location_summary(table)}) WHERE year <> 2023
        UNION ALL SELECT 'heatmap_points', year, NULL, lat, lon, count, NULL
        FROM ({states_summary(table)}) WHERE {heatmap_year_filter}
        UNION ALL SELECT DISTINCT 'available_years', year(start_time), NULL, NULL, NULL, NULL, NULL
        FROM {table}"""
