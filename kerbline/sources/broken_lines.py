"""Reassemble CSV records with line breaks in quoted cells, without shuffling the text.

A span (the ``stretch`` column) runs from one line with an odd quote count to the next. A span of
any length is a record if it has the expected number of well-formed cells and its first line does
not end the previous record. Otherwise that line is left for the parser to reject, and the
following lines are evaluated independently.

Each split is read in blocks of lines. Records within a block are merged by the task that reads it.
Cross-block spans are validated from aggregate counts, so only valid records are ever collected.
"""

import re
import sys
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    every,
    expr,
    inline,
    regexp_replace,
    sort_array,
    struct,
    transform,
    when,
)

from kerbline.functions.cells import CSV_LINE_PATTERN
from kerbline.sources.scratch import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A task holds one block in memory at a time, even for non-splittable files.
_LINES_PER_BLOCK = 65_536

# At 40 bytes per fragment and at most two fragments per block, this covers 65 billion lines.
_MAX_BROADCAST_FRAGMENTS = 2_000_000

_WELL_FORMED = re.compile(CSV_LINE_PATTERN.encode())

_BLOCK = ["file_path", "split_start", "split", "block"]


class _Fragment(NamedTuple):
    """A block's lines up to its first line with an odd quote count, or from its last one onward.

    ``first`` and ``last`` are sequence numbers. ``ends`` counts the lines with an odd quote count,
    and ``commas`` counts the delimiters, or is null if there is a stray quote. On a block's
    trailing fragment, ``begun`` is the number of spans that start in the block, and
    ``since_unsound`` is the distance in spans back to the last invalid span within the block.
    """

    first: int
    last: int
    ends: int
    commas: int | None
    begun: int = 0
    since_unsound: int | None = None


def merge_multiline_records(lines: DataFrame, width: int) -> DataFrame:
    """Merge each multiline record of ``width`` cells into its first line and blank the others.

    ``lines`` must be the output of ``with_sequence``, before any filter or shuffle.
    """
    lines = lines.withColumn("block", expr(f"sequence DIV {_LINES_PER_BLOCK}"))
    fragments = materialize(_find_cross_block_records(lines, width))
    can_broadcast = fragments.count() <= _MAX_BROADCAST_FRAGMENTS
    if can_broadcast:
        fragments = broadcast(fragments)
    join_cond = expr(
        "split = in_split AND block = in_block AND sequence BETWEEN first AND last"
    )
    cross_block = materialize(
        _merge_record_lines(lines.join(fragments, join_cond), lines.columns)
    )
    remaining = _as_bytes(lines.join(fragments, join_cond, "left_anti"))
    if not can_broadcast:
        # Restore the read order, which only a broadcast join preserves.
        remaining = remaining.repartition("split").sortWithinPartitions("sequence")
    in_block = remaining.mapInArrow(
        partial(_merge_within_blocks, width=width), remaining.schema
    )
    merged = in_block.withColumn("line", col("line").cast("string")).unionByName(
        cross_block
    )
    return merged.withColumn("line", regexp_replace("line", r"\r\z", "")).drop("block")


def _as_bytes(lines: DataFrame) -> DataFrame:
    # Cast to binary so invalid UTF-8 passes through Python unchanged.
    return lines.withColumn("line", col("line").cast("binary"))


def _find_cross_block_records(lines: DataFrame, width: int) -> DataFrame:
    """Return the location and span ID (``stretch``) of each fragment of a cross-block record."""
    numeric_ddl = ", ".join(
        f"{name} bigint" for name in [*_BLOCK[1:], *_Fragment._fields]
    )
    fragments = _as_bytes(lines.select(*_BLOCK, "sequence", "line")).mapInArrow(
        partial(_list_fragments, width=width), f"file_path string, {numeric_ddl}"
    )
    running_window = Window.partitionBy("file_path").orderBy(
        "split_start", "block", "begun"
    )
    span_window = Window.partitionBy("file_path", "stretch")
    is_valid = (
        (F.sum("ends").over(span_window) == 2)
        & every(col("commas").isNotNull()).over(span_window)
        & (F.sum("commas").over(span_window) == width - 1)
    )
    invalid_span_id = col("stretch") - when(is_valid, col("since_unsound")).otherwise(0)
    return (
        fragments.withColumn("stretch", F.sum("begun").over(running_window))
        .withColumn("unsound", invalid_span_id)
        .withColumn("last_unsound", F.max("unsound").over(running_window))
        # Consecutive valid spans share a boundary line, so only every other one is a record.
        .filter("(stretch - last_unsound) % 2 = 1")
        .selectExpr(
            "split AS in_split", "block AS in_block", "first", "last", "stretch"
        )
    )


def _merge_record_lines(lines: DataFrame, columns: list[str]) -> DataFrame:
    """Merge the lines of each span (``stretch``) into its first line and blank the others."""
    other_columns = [
        name for name in columns if name not in ("split_start", "sequence")
    ]
    sorted_lines = sort_array(
        collect_list(struct("split_start", "sequence", *other_columns))
    )
    text = array_join("pieces.line", "\n")
    merged_lines = transform(
        "pieces", lambda row, i: row.withField("line", when(i == 0, text).otherwise(""))
    )
    records = lines.groupBy("file_path", "stretch").agg(sorted_lines.alias("pieces"))
    return records.select(inline(merged_lines))


def _list_fragments(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    fragment_fields = [(name, pa.int64()) for name in _Fragment._fields]
    for block, boundaries in _iter_blocks(batches):
        key = block.select(_BLOCK).slice(0, 1)
        rows = [
            key.to_pylist()[0] | part._asdict()
            for part in _extract_block_fragments(block, boundaries, width)
        ]
        yield pa.RecordBatch.from_pylist(
            rows, pa.schema([*key.schema, *fragment_fields])
        )


def _extract_block_fragments(
    block: pa.Table, boundaries: list[int], width: int
) -> list[_Fragment]:
    # Add the quotes that adjacent blocks would supply, so each fragment can be counted on its own.
    lines = block["line"].to_pylist()
    first = block["sequence"][0].as_py()
    last = block["sequence"][-1].as_py()
    if not boundaries:
        return [
            _Fragment(
                first,
                last,
                0,
                _count_delimiters(b'"%b"' % _concat_lines(lines, 0, len(lines))),
            )
        ]
    reversed_spans = enumerate(pairwise(reversed(boundaries)), start=1)
    invalid_offsets = (
        n
        for n, (end, start) in reversed_spans
        if _count_delimiters(_concat_lines(lines, start, end)) != width - 1
    )
    head = b'"' + _concat_lines(lines, 0, boundaries[0])
    tail = _concat_lines(lines, boundaries[-1], len(lines)) + b'"'
    return [
        _Fragment(first, first + boundaries[0], 1, _count_delimiters(head)),
        _Fragment(
            first + boundaries[-1],
            last,
            1,
            _count_delimiters(tail),
            len(boundaries),
            next(invalid_offsets, None),
        ),
    ]


def _merge_within_blocks(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for block, boundaries in _iter_blocks(batches):
        lines, prev_end = block["line"].to_pylist(), None
        for start, end in pairwise(boundaries):
            if (
                start != prev_end
                and _count_delimiters(text := _concat_lines(lines, start, end))
                == width - 1
            ):
                lines[start : end + 1] = [text] + [b""] * (end - start)
                prev_end = end
        column_index = block.schema.get_field_index("line")
        field = block.field("line")
        yield from block.set_column(
            column_index, field, pa.array(lines, field.type)
        ).to_batches()


def _iter_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, list[int]]]:
    """Yield each block and its span boundaries.

    The boundaries are the indices of non-header lines with an odd quote count.
    """
    prev_split = None
    for (split, _), block_batches in groupby(
        _split_at_block_boundaries(batches), _block_key
    ):
        block = pa.Table.from_batches(list(block_batches))
        quote_parity = pc.count_substring(block["line"], '"').to_numpy() % 2
        if split != prev_split and block["split_start"][0].as_py() == 0:
            quote_parity[0] = 0
        prev_split = split
        yield block, np.flatnonzero(quote_parity).tolist()


def _split_at_block_boundaries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        key_changes = np.diff(batch["split"].to_numpy()) | np.diff(
            batch["block"].to_numpy()
        )
        for start, end in pairwise([0, *np.flatnonzero(key_changes) + 1, len(batch)]):
            yield batch.slice(start, end - start)


def _block_key(part: pa.RecordBatch) -> tuple[int, int]:
    return part["split"][0].as_py(), part["block"][0].as_py()


def _concat_lines(lines: list[bytes], first: int, last: int) -> bytes:
    return b"\n".join(lines[first : last + 1])


def _count_delimiters(text: bytes) -> int | None:
    """Count the commas between cells, or return None if there is a stray or unclosed quote."""
    return (
        b"".join(text.split(b'"')[::2]).count(b",")
        if _WELL_FORMED.fullmatch(text)
        else None
    )
