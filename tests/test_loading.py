"""Tests for loading CSV exports, document dumps and other sources. Malformed lines are synthetic."""

import gzip
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from kerbline.jobs import dashboard
from kerbline.jobs.accidents import find_accidents, store_accidents
from kerbline.jobs.export import export_accidents
from kerbline.jobs.load import (
    RejectedLinesError,
    load_documents,
    load_export,
    load_table,
)
from kerbline.records import RECORD_COLUMNS
from kerbline.sources.connectors import append_rows, read_records
from kerbline.sources.documents import read_collection, parse_accident_documents
from kerbline.sources.inputs import INPUT_COLUMNS, read_input
from kerbline.sources.tables import ACCIDENTS, QUARANTINED_LINES, TOTALS
from tests.builders import (
    CENTROIDS,
    HEADER,
    at,
    make_csv_line,
    make_dataframe,
    make_record,
    write_csv,
)
from tests.comparison import collect_sorted


def ids(accidents):
    return [row.id for row in accidents.orderBy("record_id").collect()]


def test_csv_round_trip_preserves_records(spark, warehouse, tmp_path, sample_dir):
    string_cols = [name for name, dtype in RECORD_COLUMNS.items() if dtype == "string"]
    accidents = read_input(spark, sample_dir, "accidents").drop("record_id")
    accidents.write.options(
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
    ).csv(str(tmp_path / "export"))
    loaded = load_export(warehouse, str(tmp_path / "export"), strict=True)
    assert collect_sorted(loaded.select(*RECORD_COLUMNS)) == collect_sorted(
        accidents.replace("", None, string_cols)
    )


def test_lines_are_numbered_across_splits_and_files(warehouse, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    lines = [make_csv_line(id=f"A-{line_no}") for line_no in range(2, 100)]
    lines[38], lines[58], lines[78] = make_csv_line(severity="x", stop="yes"), "", "a,b"
    write_csv(
        tmp_path / "export/a.csv",
        lines,
        header=make_csv_line(id="a header like a record"),
    )
    write_csv(tmp_path / "export/b.csv", [make_csv_line(id="B"), " "], header="")
    compressed = gzip.compress(
        f"{HEADER}\r\n{make_csv_line(id='C')}\r\n{make_csv_line(id='D')}".encode()
    )
    (tmp_path / "export/c.csv.gz").write_bytes(compressed)

    loaded = load_export(warehouse, str(tmp_path / "export"))
    assert ids(loaded) == [
        f"A-{n}" for n in range(2, 100) if n not in (40, 60, 80)
    ] + list("BCD")
    assert collect_sorted(warehouse.read(QUARANTINED_LINES)) == [
        ("a.csv", 40, lines[38], [(3, "integer", "x"), (39, "boolean", "yes")]),
        ("a.csv", 80, "a,b", [(0, "cell_count", None)]),
        ("b.csv", 3, " ", [(0, "cell_count", None)]),
    ]


def test_multiline_records_are_reassembled_across_splits(
    warehouse, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "300",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    texts = [
        "one line",
        'two\n"lines"',
        "a gap\n\nand, a comma\n",
        "long line\n" * 90,
    ] * 5
    quoted = ['"' + text.replace('"', '""') + '"' for text in texts]
    lines = [make_csv_line(description=cell, city=cell) for cell in quoted]
    write_csv(tmp_path / "export/a.csv", lines, header='a header with a stray "')
    unclosed_quote_lines = [
        make_csv_line(id='"open'),
        make_csv_line(description="x", city="x"),
    ]
    write_csv(tmp_path / "export/b.csv", unclosed_quote_lines)

    loaded = load_export(warehouse, str(tmp_path / "export"), multiline=True)
    actual = loaded.orderBy("record_id").select("description", "city").collect()
    assert actual == [(text, text) for text in [*texts, "x"]]
    quarantined = warehouse.read(QUARANTINED_LINES).select("file_name", "line_no")
    assert collect_sorted(quarantined) == [("b.csv", 2)]


def test_load_overwrites_tables_unless_strict_validation_fails(warehouse, tmp_path):
    valid_csv = write_csv(
        tmp_path / "good/a.csv", [make_csv_line(id="A"), make_csv_line(id="A")]
    )
    invalid_csv = write_csv(
        tmp_path / "bad/b.csv",
        [make_csv_line(id="B"), make_csv_line(start_time="2020-01-01")],
    )
    assert ids(load_export(warehouse, invalid_csv)) == ["B"]
    assert ids(load_export(warehouse, valid_csv)) == ["A", "A"]
    with pytest.raises(
        RejectedLinesError, match=r"line 3 of b.csv \(timestamp at position 4\)"
    ):
        load_export(warehouse, invalid_csv, strict=True)
    assert ids(warehouse.refresh().read(ACCIDENTS)) == ["A", "A"]
    assert warehouse.read(QUARANTINED_LINES).isEmpty()


def test_restart_skips_completed_load_unless_source_files_change(
    spark, warehouse, tmp_path, monkeypatch
):
    line = make_csv_line(start_time="2020-05-01 00:00:00", state="CA")
    source = write_csv(tmp_path / "export/a.csv", [line, "cut short"])
    centroids = make_dataframe(spark, "state_centroids", CENTROIDS)

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(dashboard, "refresh_summaries", raise_interrupted)
        dashboard.csv_to_dashboard(warehouse, source, centroids)
    loaded_paths = warehouse.paths(ACCIDENTS)

    assert collect_sorted(dashboard.csv_to_dashboard(warehouse, source, centroids)) == [
        ("available_years", 2020, None, None, None, None, None),
        ("totals_trend", 2020, None, None, None, 1, None),
    ]
    assert warehouse.paths(ACCIDENTS) == loaded_paths
    with pytest.raises(RejectedLinesError):
        dashboard.csv_to_dashboard(warehouse, source, centroids, strict=True)

    write_csv(tmp_path / "export/b.csv", [line])
    dashboard.csv_to_dashboard(warehouse, source, centroids)
    assert collect_sorted(warehouse.read(TOTALS)) == [(2020, 2)]


def test_lookups_match_exactly(spark, warehouse):
    keys = [("CO", "Rain"), ("CO", "rain"), ("co", "Rain"), ("", ""), (None, None)]
    records = [
        make_record(id=str(n), state=s, weather_condition=w)
        for n, (s, w) in enumerate(keys)
    ]
    store_accidents(warehouse, make_dataframe(spark, "accidents", records))
    assert ids(find_accidents(warehouse)) == list("01234")
    assert ids(find_accidents(warehouse, state="CO")) == ["0", "1"]
    assert ids(find_accidents(warehouse, weather_condition="Rain")) == ["0", "2"]
    assert ids(find_accidents(warehouse, "CO", "Rain")) == ["0"]
    assert ids(find_accidents(warehouse, state="")) == ["3"]


def test_document_fields_are_parsed_independently(spark, tmp_path):
    cases = {
        '{"Zipcode":2134,"Street":123456789012345678901234567890123456789012,"City":12.0}': {
            "zipcode": "2134",
            "street": "123456789012345678901234567890123456789012",
        },
        '{"ID":" \\u00e9\\"","id":"x","State":true,"County":null}': {"id": ' é"'},
        '{"Severity":3,"Humidity(%)":40,"Distance(mi)":25e-2,"Start_Lat":"1.5","End_Lat":true}': {
            "severity": 3,
            "humidity_pct": 40.0,
            "distance_mi": 0.25,
        },
        '{"Severity":3.0,"Stop":false,"Bump":1,"Railway":"true"}': {"stop": False},
        '{"Start_Time":{"$date":"2022-03-13T02:30:00Z"},"End_Time":"2022-03-13T03:30:00Z"}': {
            "start_time": at("2022-03-13 02:30")
        },
        '[{"ID":"A-1"}]': {},
        '{"ID":"A-1"} and more': {},
        '{"ID":"A-1",}': {},
        '{"ID":"A-1"},"end of document"': {},
    }
    (tmp_path / "dump").mkdir()
    (tmp_path / "dump/part.jsonl").write_text("\n\n".join(cases))
    parsed = parse_accident_documents(read_collection(spark, str(tmp_path), "dump"))
    assert parsed.dtypes == [("doc_id", "bigint"), *RECORD_COLUMNS.items()]
    rows = parsed.orderBy("doc_id").drop("doc_id").collect()
    actual = [
        {name: v for name, v in row.asDict().items() if v is not None} for row in rows
    ]
    assert actual == list(cases.values())


@pytest.mark.parametrize("source_format", ["parquet", "orc"])
def test_read_collection_supports_columnar_formats(
    spark, tmp_path, awkward_dir, source_format
):
    docs = read_input(spark, awkward_dir, "accident_docs")
    append_rows(docs, source_format, str(tmp_path / "dump/nested"))
    options = {"recursiveFileLookup": "true"}
    actual = read_collection(spark, str(tmp_path), "dump", source_format, options)
    assert collect_sorted(actual) == collect_sorted(docs)


def test_read_records_conforms_source_to_record_schema(spark, tmp_path):
    source_df = spark.sql(
        "SELECT 'A-1' ID, 2134 Zipcode, 'n/a' `Humidity(%)`, 7 wind_speed_mph, 'x' _id, "
        "TIMESTAMP '2022-03-13 02:30:00.000001Z' Start_Time"
    )
    append_rows(source_df, "parquet", str(tmp_path / "store"))
    records = read_records(spark, "parquet", str(tmp_path / "store"))
    assert records.dtypes == [
        *INPUT_COLUMNS["accidents"].items(),
        ("bad_cells", "bigint"),
    ]
    actual = records.select(
        "id", "zipcode", "humidity_pct", "wind_speed_mph", "start_time", "stop"
    )
    assert collect_sorted(actual) == [
        ("A-1", "2134", None, 7.0, at("2022-03-13 02:30:00.000001"), None)
    ]


def test_read_records_applies_only_lossless_casts(spark, tmp_path):
    values_sql = "(1, 2.9D, 'yes', '2020'), (2, 2D, 'TRUE', '')"
    source_df = spark.sql(
        f"SELECT * FROM VALUES {values_sql} AS t(n, Severity, Stop, Start_Time)"
    )
    source_df.write.parquet(str(tmp_path / "store"))
    records = read_records(spark, "parquet", str(tmp_path / "store"), id_column="n")
    actual = records.select("record_id", "severity", "stop", "start_time", "bad_cells")
    assert collect_sorted(actual) == [(1, None, None, None, 3), (2, 2, True, None, 0)]


def test_wrong_source_format_or_schema_leaves_table_unchanged(
    spark, warehouse, tmp_path
):
    (tmp_path / "dump").mkdir()
    (tmp_path / "dump/part.json").write_text(
        '{"ID":"A-1","_id":7}\n{"_id":8,"ID":"cut sh'
    )
    load_documents(
        warehouse, read_collection(spark, str(tmp_path), "dump", "json", id_field="_id")
    )
    spark.range(3).toDF("n").write.parquet(str(tmp_path / "other"))
    for source_format in ("json", "parquet"):
        with pytest.raises(ValueError, match="format|columns"):
            load_documents(
                warehouse, read_collection(spark, str(tmp_path), "other", source_format)
            )
    with pytest.raises(ValueError, match="none of the record columns"):
        read_records(spark, "parquet", str(tmp_path / "other"))
    assert collect_sorted(find_accidents(warehouse).select("record_id", "id")) == [
        (7, "A-1"),
        (8, None),
    ]


def test_multiline_load_rejects_only_unclosed_quote_line_and_keeps_long_records(
    warehouse, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "9000"})
    texts = ["plain"] * 500 + ["two\nlines"] + ["plain"] * 500 + ["line\n" * 1500]
    lines = [
        make_csv_line(description=f'"{text}"' if "\n" in text else text)
        for text in texts
    ]
    source = write_csv(tmp_path / "export/a.csv", ['A-1,"cut sh', *lines])
    loaded = load_export(warehouse, source, multiline=True)
    assert [row.description for row in loaded.orderBy("record_id").collect()] == texts
    assert collect_sorted(warehouse.read(QUARANTINED_LINES).select("line_no")) == [(2,)]


def test_load_table_supports_custom_schema_and_duplicate_file_names(
    warehouse, tmp_path
):
    write_csv(
        tmp_path / "export/2020/a.csv", ["1,1,007,true", "2,2.5,x,yes"], header=""
    )
    write_csv(tmp_path / "export/20 21+/a.csv", [",3,,0", "too,short"], header="")
    field_list = [
        ("line", "auto"),
        ("Size(m.)", "auto"),
        ("code", "auto"),
        ("open", "flag"),
    ]
    table = load_table(warehouse, str(tmp_path / "export"), "sites", field_list)
    assert [dtype for _, dtype in table.dtypes[2:]] == [
        "bigint",
        "double",
        "string",
        "boolean",
    ]
    assert collect_sorted(table) == [
        ("20 21+/a.csv", 2, None, 3.0, None, False),
        ("2020/a.csv", 2, 1, 1.0, "007", True),
    ]


def test_ambiguous_quote_lines_are_paired_in_order(warehouse, tmp_path):
    source = write_csv(
        tmp_path / "export/a.csv", ['"', "a", '"', '"', "b", '"'], header="note"
    )
    table = load_table(warehouse, source, "notes", [("note", "string")], multiline=True)
    assert collect_sorted(table) == [("a.csv", 2, "\na\n"), ("a.csv", 5, "\nb\n")]


def test_export_overwrites_previous_output_and_round_trips_special_characters(
    spark, warehouse, tmp_path
):
    texts = ["a\rb", "a\r\nb\r", ' "x", \\" ', "\n", "#é\x00\u2028"]
    for batch in (["stale"], texts):
        records = [make_record(id=text, astronomical_twilight=text) for text in batch]
        store_accidents(warehouse, make_dataframe(spark, "accidents", records))
        export_dir = export_accidents(warehouse, str(tmp_path / "out"))
    loaded = load_export(warehouse, export_dir, multiline=True).select(
        "id", "astronomical_twilight"
    )
    assert collect_sorted(loaded) == sorted(zip(texts, texts))


def test_export_uses_compact_lossless_formatting(spark, warehouse, tmp_path):
    times = {
        "start_time": "2022-03-13 02:30:00",
        "end_time": "2022-03-14 00:00:00.00001",
    }
    record = make_record(
        times["start_time"], "stop", bump=False, end_time=at(times["end_time"])
    )
    store_accidents(warehouse, make_dataframe(spark, "accidents", [record]))
    expected = collect_sorted(find_accidents(warehouse).select(*RECORD_COLUMNS))
    export_dir = export_accidents(warehouse, str(tmp_path / "out"))
    file_contents = [path.read_text() for path in Path(export_dir).glob("*.csv")]
    assert file_contents == [
        f"{HEADER}\n{make_csv_line(stop='1', bump='0', **times)}\n"
    ]
    assert (
        collect_sorted(
            load_export(warehouse, export_dir, strict=True).select(*RECORD_COLUMNS)
        )
        == expected
    )


def test_stored_records_are_compressed_with_zstd(spark, warehouse):
    store_accidents(
        warehouse, make_dataframe(spark, "accidents", [make_record(id="A")])
    )
    (parquet_file,) = Path(warehouse.root).rglob("*.parquet")
    assert pq.read_metadata(parquet_file).row_group(0).column(0).compression == "ZSTD"
