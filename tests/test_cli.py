"""End-to-end tests for typical CLI workflows."""

import pytest

from kerbline import cli
from kerbline.jobs.accidents import find_accidents
from kerbline.queries import areas, corrections, summaries, timing
from kerbline.sources.inputs import input_path
from tests.builders import make_csv_line, write_csv
from tests.comparison import assert_matches_sql, collect_sorted


@pytest.fixture
def run(spark, warehouse, awkward_dir, tmp_path):
    """Return a CLI runner that expands uppercase placeholders to warehouse, output and input paths."""
    paths = {
        "WAREHOUSE": warehouse.root,
        "OUTPUT": str(tmp_path / "output"),
        "DATA": awkward_dir,
        "ACCIDENTS": input_path(awkward_dir, "accidents"),
        "CENTROIDS": input_path(awkward_dir, "state_centroids"),
        "FEED": input_path(awkward_dir, "accident_updates"),
        "OFFERS": input_path(awkward_dir, "summary_offers"),
    }
    return lambda command: cli.main(
        [paths.get(arg, arg) for arg in command.split()], spark
    )


@pytest.fixture
def table(warehouse):
    return lambda name: warehouse.refresh().read(cli.TABLES[name])


def test_csv_to_heatmap_export_end_to_end(spark, run, tmp_path, capsys):
    line = make_csv_line(id="A-1", start_time="2021-05-01 00:00:00", state="TX")
    source = write_csv(tmp_path / "export/a.csv", [line, "cut short"])
    with pytest.raises(SystemExit, match="line 3 of a.csv"):
        run(f"load --source {source} --target WAREHOUSE --strict")

    with pytest.raises(SystemExit, match="--centroids"):
        run(f"run --source {source} --target WAREHOUSE")
    run(f"run --source {source} --target WAREHOUSE --us-atlas")
    assert "totals_trend" in capsys.readouterr().out
    run("lookup --target WAREHOUSE --state TX")
    assert "A-1" in capsys.readouterr().out
    run("dashboard heatmap_points --target WAREHOUSE --year 2021 --output OUTPUT")
    assert collect_sorted(spark.read.parquet(str(tmp_path / "output"))) == [
        (31.4757, -99.3312, 1, 2021)
    ]


def test_summary_commands_match_sql(run, table, awkward_dir):
    for command, table_name, reference_sql in [
        ("totals", "totals", summaries.YEARLY_TOTALS_SQL),
        ("states", "states", summaries.STATE_COUNTS_SQL),
        ("weather", "weather", summaries.WEATHER_SHARES_SQL),
        ("locations", "location", summaries.LOCATION_SHARES_SQL),
    ]:
        run(f"{command} --source ACCIDENTS --centroids CENTROIDS --target WAREHOUSE")
        assert_matches_sql(
            table(table_name),
            f"FROM ({reference_sql}) WHERE year IS NOT NULL",
            awkward_dir,
        )


def test_corrections_update_accidents_and_summaries(
    run, table, warehouse, awkward_dir, capsys
):
    run("load-records --source ACCIDENTS --target WAREHOUSE")
    run("refresh --centroids CENTROIDS --target WAREHOUSE")
    run("merge-weather --feed FEED --target WAREHOUSE")
    run("backfill --year 2023 --feed FEED --centroids CENTROIDS --target WAREHOUSE")
    run("upsert --feed FEED --target WAREHOUSE")
    run("consolidate states --target WAREHOUSE")
    assert_matches_sql(
        table("weather"), corrections.MERGE_WEATHER_SHARES_SQL, awkward_dir
    )
    assert_matches_sql(
        table("states"), corrections.BACKFILL_STATE_COUNTS_SQL, awkward_dir
    )
    assert_matches_sql(
        find_accidents(warehouse), corrections.UPSERT_ACCIDENTS_SQL, awkward_dir
    )
    run("unused --target WAREHOUSE")
    assert "/states/write=" in capsys.readouterr().out


def test_streamed_feed_causes_no_drift_and_export_is_idempotent(
    spark, run, table, tmp_path
):
    run("load-records --source ACCIDENTS --target WAREHOUSE --strict")
    run("stream deliveries --source FEED --centroids CENTROIDS --target WAREHOUSE")
    run("drift --centroids CENTROIDS --target WAREHOUSE --output OUTPUT")
    assert spark.read.parquet(str(tmp_path / "output")).isEmpty()
    for _ in range(2):
        run(f"export --source WAREHOUSE --target {tmp_path}/plain --format orc")
    assert collect_sorted(
        spark.read.orc(f"{tmp_path}/plain/weather")
    ) == collect_sorted(table("weather"))


def test_loads_document_dump_into_accidents_table(run, table, tmp_path):
    (tmp_path / "dump").mkdir()
    documents = ['{"ID":"A-1","Severity":1}', '{"ID":"A-1","Severity":2}']
    (tmp_path / "dump/part.jsonl").write_text("\n".join(documents))
    run(f"load-documents --source {tmp_path} --collection dump --target WAREHOUSE")
    run("derive latest --target WAREHOUSE")
    assert collect_sorted(table("latest_accidents").select("severity", "versions")) == [
        (2, 2)
    ]


def test_ingests_offers_in_batch_and_streaming_modes(run, table, warehouse, capsys):
    run("accept --singly --source OFFERS --target WAREHOUSE")
    initial_count = table("totals").count()
    run("stream offers --source OFFERS --target WAREHOUSE --batch-bytes 1000000")
    run("compact --target WAREHOUSE")
    compacted_df = warehouse.refresh().read_with_provenance(cli.TABLES["totals"])
    assert sum(row.copies for row in compacted_df.collect()) == 2 * initial_count > 0
    run("read quarantined_offers --target WAREHOUSE")
    assert "broken_rules" in capsys.readouterr().out


@pytest.mark.parametrize(
    "command, statement",
    [
        (
            "analyse state_yearly_growth --source ACCIDENTS --centroids CENTROIDS",
            timing.STATE_YEARLY_GROWTH_SQL,
        ),
        ("query area_rollup --source DATA", areas.AREA_ROLLUP_SQL),
    ],
    ids=["analyse", "query"],
)
def test_writes_results_to_output_path(
    spark, run, tmp_path, awkward_dir, command, statement
):
    run(f"{command} --output OUTPUT --output-format orc")
    assert_matches_sql(spark.read.orc(str(tmp_path / "output")), statement, awkward_dir)


def test_score_loads_model_saved_by_train(run, tmp_path, capsys):
    run(f"train weather --source ACCIDENTS --model {tmp_path}/model")
    run(f"score weather --source ACCIDENTS --model {tmp_path}/model")
    assert "predicted_condition" in capsys.readouterr().out


@pytest.mark.parametrize(
    "command, complaint",
    [
        ("totals --target WAREHOUSE", "holds no accidents"),
        ("dashboard totals_trend --target WAREHOUSE", "no warehouse at"),
        ("load --source OUTPUT --target WAREHOUSE", "Path does not exist"),
    ],
)
def test_invalid_path_exits_with_error(run, command, complaint):
    with pytest.raises(SystemExit, match=complaint):
        run(command)
