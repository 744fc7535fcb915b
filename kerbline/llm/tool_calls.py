"""Format chat logs as canonical JSON, with each tool result ordered after its matching call.

The input has one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``. Assistant turns may
contain tool calls, and each ``tool`` turn contains the result of one call::

    <tool_call>{"id": "b", "name": "book", "arguments": {...}, "depends_on": ["a"]}</tool_call>
    {"id": "b", "content": ...}

Calls and results are hash-joined on conversation and call id. The calls in a turn are sorted into
topological levels (the ``wave`` field), each depending only on earlier levels. Each level is
followed by its results, regardless of their position in the log. Invalid records are kept and
reported in ``problems``. Only DataFrame expressions are used, and plain turns are shuffled once.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_repeat,
    arrays_overlap,
    btrim,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    floor,
    format_string,
    greatest,
    isnotnull,
    isnull,
    lit,
    min_by,
    nvl2,
    parse_json,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
    zip_with,
)

from kerbline.functions.clock import floor_divide
from kerbline.llm.corpus import sanitize_text
from kerbline.llm.json_schema import violations
from kerbline.operators.reshape import union_all
from kerbline.sources.scratch import materialize

_OPENING_TAG = "<tool_call>"
_CALL = r"(?s)<tool_call>(.*?)(?:</tool_call>|\z)"

# Sort order within one topological level of a turn: text, then calls, then results.
_TEXT, _CALLS, _RESULTS = range(3)


def format_conversations(
    turns: DataFrame, tools: Mapping[str, Mapping], turns_per_part: int = 1024
) -> DataFrame:
    """Format conversations as canonical JSON and validate their tool calls.

    Returns ``conv_id``, ``part``, ``slice``, ``json``, ``n_messages``, ``n_calls`` and
    ``problems``.

    ``tools`` maps each tool name to the JSON Schema of its arguments. The output JSON is compact,
    with recursively sorted keys. To bound task memory, conversations are split into one ``part``
    per ``turns_per_part`` turn numbers; calls and results are still matched across parts.
    ``slice`` is null unless duplicate turn numbers give a part more than ``2 * turns_per_part``
    distinct rows. Such a part is split into slices of up to roughly ``turns_per_part`` rows, which
    sort in message order.

    Each problem has a turn, a call id and one of ``malformed_call``, ``unknown_tool``, a schema
    violation, ``duplicate_call``, ``dependency_cycle``, ``unknown_dependency``, ``missing_result``,
    ``malformed_result``, ``orphan_result`` or ``duplicate_result``. If several calls or results
    share an id, only the first is matched. An unmatched result stays at its original turn.

    Null text is treated as empty, null roles stay null and null turns sort first. Rows with a null
    ``conv_id`` form one conversation. Rows are deduplicated on all four columns, and distinct rows
    in the same turn are ordered by hash. Other columns are ignored, and empty input returns no
    rows.
    """
    turn_number = col("turn").cast("bigint")
    text = sanitize_text().alias("text")
    turns = turns.select("conv_id", turn_number, "role", text)
    is_result = col("role").eqNullSafe("tool")
    calls = materialize(_extract_calls(turns, tools))
    results = materialize(_extract_results(turns.filter(is_result)))
    links = materialize(_link_calls_to_results(calls, results)).hint("shuffle_hash")
    entries = union_all(
        [
            _text_entries(turns.filter(~is_result)),
            _call_entries(calls, links),
            _result_entries(results, links),
            _find_unknown_dependencies(calls, links),
        ]
    )
    with_span = entries.withColumn("span", _span("place.turn", turns_per_part))
    # Range-bucket on the tie-breaker hash. A matched result inherits the hash of its call.
    bucket = floor((col("place.origin") / 2.0**64 + 0.5) * col("shares")).alias("share")
    slice_key = when(isnotnull("shares"), struct("place.turn", bucket)).alias("slice")
    sorted_entries = sort_array(collect_set(struct("place", "message", "problems")))
    messages = array_compact("entries.message")
    return (
        with_span.join(_find_oversized_spans(turns, turns_per_part), "span", "left")
        .groupBy("span.conv_id", "span.part", slice_key)
        .agg(sorted_entries.alias("entries"))
        .select(
            "conv_id",
            "part",
            "slice",
            format_string('{"messages":[%s]}', array_join(messages, ",")).alias("json"),
            size(messages).alias("n_messages"),
            size(F.filter("entries", _is_call)).alias("n_calls"),
            flatten("entries.problems").alias("problems"),
        )
    )


def _span(turn_col: str, turns_per_part: int) -> Column:
    part = floor_divide(greatest(turn_col, lit(0)), turns_per_part)
    return struct("conv_id", part.alias("part"))


def _find_oversized_spans(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Return each ``span`` with too many distinct rows to collect, and its bucket count."""

    def find_oversized(df: DataFrame) -> DataFrame:
        return df.groupBy("span").count().filter(col("count") > 2 * turns_per_part)

    turn_hashes = turns.select(
        _span("turn", turns_per_part).alias("span"), _turn_hash()
    )
    # Count with duplicates first: this reads no text and usually leaves nothing to deduplicate.
    candidates = turn_hashes.join(
        materialize(find_oversized(turn_hashes)), "span", "semi"
    )
    n_buckets = ceil(col("count") / turns_per_part).alias("shares")
    return materialize(find_oversized(candidates.distinct()).select("span", n_buckets))


def _extract_calls(turns: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Return one row per call with its join key, sort key, message and validation errors."""
    call_turns = turns.filter(_has_calls()).distinct()
    raw_calls = regexp_extract_all("text", lit(_CALL))
    parsed = call_turns.withColumn("calls", transform(raw_calls, _parse_call))
    calls = (
        parsed.select(
            "conv_id",
            "turn",
            _turn_hash(),
            "calls",
            _topological_levels(col("calls")).alias("wave"),
        )
        .withColumn("n_calls", size("calls"))
        .selectExpr(
            "conv_id",
            "turn",
            "origin",
            "n_calls",
            "posexplode(arrays_zip(calls, wave))",
        )
        .select(
            "conv_id", "turn", "origin", "n_calls", "pos", "col.calls.*", "col.wave"
        )
    )
    errors = when(isnull("id"), array(lit("malformed_call")))
    for name, schema in tools.items():
        errors = errors.when(col("name") == name, violations(col("arguments"), schema))
    errors = errors.otherwise(array(lit("unknown_tool")))
    cycle_error = when(col("wave") == col("n_calls"), "dependency_cycle")
    role = lit("tool_call")
    call_json = _to_sorted_json(
        role=role, **{n: col(n) for n in ("id", "name", "arguments", "depends_on")}
    )
    return calls.select(
        _call_key("id"),
        _message_sort_key(col("origin"), _CALLS, col("wave"), col("pos")).alias(
            "place"
        ),
        "name",
        "depends_on",
        nvl2("id", call_json, _to_sorted_json(role=role, content=col("raw"))).alias(
            "message"
        ),
        array_append(errors, cycle_error).alias("faults"),
    )


def _parse_call(raw: Column) -> Column:
    """Parse a call into a struct. ``id`` is null unless the JSON is an object with id and name."""
    value = try_parse_json(raw)
    name = _get_variant_field(value, "name")
    arguments = _get_variant_field(value, "arguments", "variant")
    # Some logs store the arguments as a JSON-encoded string.
    decoded_arguments = try_parse_json(_get_variant_field(value, "arguments"))
    depends_on = coalesce(
        _get_variant_field(value, "depends_on", "array<string>"),
        array(_get_variant_field(value, "depends_on")),
    )
    return struct(
        raw.alias("raw"),
        when(name.isNotNull(), _get_variant_field(value, "id")).alias("id"),
        name.alias("name"),
        coalesce(decoded_arguments, arguments, parse_json(lit("{}"))).alias(
            "arguments"
        ),
        sort_array(array_distinct(array_compact(depends_on))).alias("depends_on"),
    )


def _topological_levels(calls: Column) -> Column:
    """Compute each call's topological level using Kahn's algorithm.

    In iteration n, calls that depend on a call still pending at level n move to the next level.
    Calls in or downstream of a cycle end up with a level equal to the number of calls.
    """

    def advance(state: Column, level: Column) -> Column:
        def update_level(call: Column, call_level: Column) -> Column:
            has_pending_dep = (call_level == level) & arrays_overlap(
                call.depends_on, state.waiting
            )
            return call_level + has_pending_dep.cast("int")

        def is_blocked(call: Column, index: Column) -> Column:
            return update_level(call, state.waves[index]) > level

        levels = zip_with(calls, state.waves, update_level)
        pending = F.filter(calls, is_blocked)["id"]
        next_state = struct(
            levels.alias("waves"), array_compact(pending).alias("waiting")
        )
        return when(size(state.waiting) > 0, next_state).otherwise(state)

    init_levels = array_repeat(lit(0), size(calls)).cast("array<int>")
    init_state = struct(
        init_levels.alias("waves"), array_compact(calls["id"]).alias("waiting")
    )
    return aggregate(sequence(lit(0), size(calls) - 1), init_state, advance)["waves"]


def _extract_results(turns: DataFrame) -> DataFrame:
    """Return each result's ``key``, ``place`` and ``content`` (the raw text if it has no id)."""
    parsed = turns.distinct().withColumn("value", try_parse_json("text"))
    with_id = parsed.withColumn("id", _get_variant_field(col("value"), "id"))
    parsed_content = _get_variant_field(col("value"), "content", "variant")
    content = nvl2("id", parsed_content, col("text").cast("variant")).alias("content")
    return with_id.select(
        _call_key("id"),
        _message_sort_key(_turn_hash(), _RESULTS).alias("place"),
        content,
    )


def _link_calls_to_results(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Return each call ``key`` with its ``tool`` and the sort keys of its first call and result."""
    calls_by_key = calls.filter("key.id IS NOT NULL").groupBy("key")
    results_by_key = results.filter("key.id IS NOT NULL").groupBy("key")
    tool = min_by("name", "place").alias("tool")
    first_calls = calls_by_key.agg(F.min("place").alias("called"), tool)
    first_results = results_by_key.agg(F.min("place").alias("answered"))
    return first_calls.join(first_results.hint("shuffle_hash"), "key", "left")


def _text_entries(turns: DataFrame) -> DataFrame:
    stripped = btrim(regexp_replace("text", _CALL, ""), lit(" \t\r\n"))
    texts = turns.withColumn(
        "content", when(_has_calls(), stripped).otherwise(col("text"))
    )
    return texts.filter(~_has_calls() | (col("content") != "")).select(
        "conv_id",
        _message_sort_key(_turn_hash(), _TEXT).alias("place"),
        _to_sorted_json(role=col("role"), content=col("content")).alias("message"),
        array()
        .cast("array<struct<turn bigint, id string, problem string>>")
        .alias("problems"),
    )


def _call_entries(calls: DataFrame, links: DataFrame) -> DataFrame:
    is_unmatched = isnotnull("called") & isnull("answered")
    is_duplicate = col("called") != col("place")
    error = when(is_duplicate, "duplicate_call").when(is_unmatched, "missing_result")
    problems = _format_problems(array_append("faults", error))
    return calls.join(links, "key", "left").select(
        "key.conv_id", "place", "message", problems
    )


def _result_entries(results: DataFrame, links: DataFrame) -> DataFrame:
    error = (
        when(isnull("key.id"), "malformed_result")
        .when(isnull("called"), "orphan_result")
        .when(col("answered") != col("place"), "duplicate_result")
    )
    matched_sort_key = col("called").withField("step", lit(_RESULTS))
    message = _to_sorted_json(
        role=lit("tool"), id=col("key.id"), name=col("tool"), content=col("content")
    )
    return results.join(links, "key", "left").select(
        "key.conv_id",
        nvl2(error, "place", matched_sort_key).alias("place"),
        message.alias("message"),
        _format_problems(array(error)),
    )


def _find_unknown_dependencies(calls: DataFrame, links: DataFrame) -> DataFrame:
    """Return a problem-only entry for each dependency not called in the same or an earlier turn."""
    dependencies = calls.select("key", "place", explode("depends_on").alias("needed"))
    known_calls = links.select(col("key").alias("needed"), "called")
    with_key = dependencies.withColumn(
        "needed", col("key").withField("id", col("needed"))
    )
    joined = with_key.join(known_calls, "needed", "left")
    unresolved = joined.filter("called IS NULL OR called.turn > place.turn")
    return unresolved.select(
        "key.conv_id", "place", _format_problems(array(lit("unknown_dependency")))
    )


def _has_calls() -> Column:
    return col("role").eqNullSafe("assistant") & col("text").contains(_OPENING_TAG)


def _is_call(entry: Column) -> Column:
    return (entry.place.step == _CALLS) & entry.message.isNotNull()


def _turn_hash() -> Column:
    return xxhash64("role", "text").alias("origin")


def _call_key(id_col: str) -> Column:
    return struct("conv_id", id_col).alias("key")


def _message_sort_key(
    turn_hash: Column, step: int, level: Column | int = 0, position: Column | int = 0
) -> Column:
    """Build the struct used to sort messages."""
    fields = {"origin": turn_hash, "wave": level, "step": step, "position": position}
    return struct("turn", *[lit(value).alias(name) for name, value in fields.items()])


def _format_problems(errors: Column) -> Column:
    def to_problem(error: Column) -> Column:
        turn = col("place.turn").alias("turn")
        call_id = col("key.id").alias("id")
        return struct(turn, call_id, error.alias("problem"))

    return transform(array_compact(errors), to_problem).alias("problems")


def _get_variant_field(value: Column, name: str, data_type: str = "string") -> Column:
    return try_variant_get(value, f"$.{name}", data_type)


def _to_sorted_json(**fields: Column) -> Column:
    """Serialize to a JSON object with sorted keys. Variant keys are already sorted recursively."""
    sorted_struct = struct(*[fields[name].alias(name) for name in sorted(fields)])
    return to_json(sorted_struct, {"ignoreNullFields": "false"})
