"""Tests for merging multiline CSV records. All lines are synthetic, some deliberately malformed."""

import random
from pathlib import Path

import pytest

from kerbline.jobs.load import parsed_export
from kerbline.sources import broken_lines, scratch
from kerbline.sources.broken_lines import merge_multiline_records
from kerbline.sources.csv_export import read_export, with_sequence
from tests.builders import make_csv_line, write_csv

# (input lines, expected merged lines) for a two-column schema.
MULTILINE_CASES = [
    (["a,b", 'a,"b"'], ["a,b", 'a,"b"']),
    (['a,"b', 'c"'], ['a,"b\nc"', ""]),
    (['"a\r', 'b",c\r'], ['"a\r\nb",c', ""]),
    (['a,"', *['b,""', ""] * 9, '"'], ['a,"' + '\nb,""\n' * 9 + '\n"', *[""] * 19]),
    # Each of these lines could either open or close a quoted field.
    ([',"'] * 6, [',"\n,"', ""] * 3),
    (['a,b,"one cell', 'too many"'], ['a,b,"one cell', 'too many"']),
    (['a,"b', 'a "stray" pair', 'c"'], ['a,"b', 'a "stray" pair', 'c"']),
    (['stray"', *["a,b"] * 9], ['stray"', *["a,b"] * 9]),
]


def read_joined_lines(spark, source):
    lines_df = merge_multiline_records(
        with_sequence(read_export(spark, source, multiline=True)), 2
    )
    rows = lines_df.select("file_name", "split_start", "sequence", "line").collect()
    return [row.line for row in sorted(rows)]


@pytest.mark.parametrize(
    ("split_bytes", "block_lines", "max_broadcast"),
    [(9000, 1, 9999), (9000, 5, 9999), (97, 9999, 9999), (700, 7, 0)],
)
def test_merge_is_independent_of_split_and_block_boundaries(
    spark, tmp_path, configure, monkeypatch, split_bytes, block_lines, max_broadcast
):
    configure({"spark.sql.files.maxPartitionBytes": str(split_bytes)})
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(broken_lines, "_LINES_PER_BLOCK", block_lines)
    monkeypatch.setattr(broken_lines, "_MAX_BROADCAST_FRAGMENTS", max_broadcast)
    header = 'a,"header'
    unterminated_line = 'a,"open'
    expected = []
    for name in ("a.csv", "b.csv"):
        cases = random.Random(name).sample(
            MULTILINE_CASES * 5, 5 * len(MULTILINE_CASES)
        )
        lines = [line for input_lines, _ in cases for line in input_lines]
        source = write_csv(
            tmp_path / "export" / name, [*lines, unterminated_line], header
        )
        expected += [
            header,
            *[line for _, merged_lines in cases for line in merged_lines],
            unterminated_line,
        ]
    assert read_joined_lines(spark, source) == expected


def test_merge_tolerates_invalid_utf8(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'a,b\na,"\xff\nb"\n')
    assert read_joined_lines(spark, str(tmp_path)) == ["a,b", 'a,"�\nb"', ""]


def test_multiline_records_are_not_staged_or_shuffled(
    spark, tmp_path, configure, monkeypatch, capsys
):
    configure({"spark.sql.files.maxPartitionBytes": "200000"})
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path / "scratch"))
    random_bytes = random.Random(1).randbytes
    lines = [
        make_csv_line(
            description=f'"{random_bytes(40).hex()}\n{random_bytes(40).hex()}"'
        )
        for _ in range(5000)
    ]
    source = write_csv(tmp_path / "export/a.csv", lines)
    with parsed_export(
        read_export(spark, source, multiline=True), multiline=True
    ) as export:
        assert export.records.count() == len(lines)
        export.records.explain()
        staged_bytes = sum(
            file.stat().st_size for file in tmp_path.glob("scratch/**/*.parquet")
        )
    assert staged_bytes < Path(source, "a.csv").stat().st_size / 20
    assert "hashpartitioning(sequence" not in capsys.readouterr().out
