"""Streaming results must match batch results regardless of micro-batch boundaries or restarts."""

import os
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from kerbline.jobs.accidents import store_accidents
from kerbline.jobs.offers import offer_outcomes
from kerbline.jobs.summaries import append_locations
from kerbline.queries import streams
from kerbline.sources.csv_export import stream_export
from kerbline.sources.inputs import input_path, read_input, stream_table
from kerbline.sources.tables import (
    ACCIDENTS,
    LOCATION,
    QUARANTINED_LINES,
    STATES,
    WEATHER,
)
from kerbline.streaming import activity, feed, ingest, offers, summaries
from kerbline.streaming.runner import Batch
from tests.builders import (
    make_arrow_table,
    at,
    make_csv_line,
    make_dataframe,
    message,
    make_record,
    write_csv,
)
from tests.comparison import assert_matches_sql, collect_sorted


@pytest.fixture
def run_with_stops(monkeypatch, warehouse):
    """Fail a stream once after a publish and once before one, then restart it to completion."""
    original_publish = Batch.publish

    def fail_after_publish(batch, *args):
        original_publish(batch, *args)
        raise InterruptedError

    def fail_before_publish(*_):
        raise InterruptedError

    def run(start_query):
        for failing_publish in (fail_after_publish, fail_before_publish):
            with monkeypatch.context() as patch:
                patch.setattr(Batch, "publish", failing_publish)
                with pytest.raises(StreamingQueryException, match="InterruptedError"):
                    start_query().awaitTermination()
        start_query().awaitTermination()
        warehouse.refresh()

    return run


@pytest.fixture
def in_three_batches(spark, tmp_path, awkward_dir):
    def create_stream(name):
        table = pq.read_table(input_path(awkward_dir, name))
        (tmp_path / name).mkdir()
        batch_size = table.num_rows // 3 + 1
        for i in range(3):
            pq.write_table(
                table.slice(i * batch_size, batch_size),
                tmp_path / name / f"{i}.parquet",
            )
        return stream_table(spark, str(tmp_path / name), name, maxFilesPerTrigger=1)

    return create_stream


@pytest.fixture
def deliver(spark, tmp_path, warehouse):
    """Write one file to the source directory and run the stream over all available input."""
    source_dir = tmp_path / "arrivals"
    source_dir.mkdir()

    def write_and_process(job, name, rows):
        pq.write_table(
            make_arrow_table(name, rows),
            source_dir / f"{len(os.listdir(source_dir))}.parquet",
        )
        job(warehouse, stream_table(spark, str(source_dir), name)).awaitTermination()
        return warehouse.refresh()

    return write_and_process


def test_state_counts(spark, warehouse, awkward_dir, in_three_batches, run_with_stops):
    inputs = in_three_batches("accidents"), read_input(
        spark, awkward_dir, "state_centroids"
    )
    run_with_stops(partial(summaries.stream_state_counts, warehouse, *inputs))
    assert_matches_sql(
        warehouse.read(STATES), streams.STREAM_STATE_COUNTS_SQL, awkward_dir
    )
    undated_sql = "SELECT record_id, state FROM accidents WHERE start_time IS NULL"
    assert_matches_sql(
        warehouse.read(summaries.UNDATED_STATES), undated_sql, awkward_dir
    )


@pytest.mark.parametrize(
    "job, name, result, statement",
    [
        pytest.param(
            summaries.stream_weather_shares,
            "accidents",
            lambda warehouse: warehouse.read(WEATHER),
            streams.STREAM_WEATHER_SHARES_SQL,
            id="weather",
        ),
        pytest.param(
            activity.stream_weekly_counts,
            "accidents",
            lambda warehouse: warehouse.read(activity.WEEKLY_COUNTS),
            streams.STREAM_WEEKLY_COUNTS_SQL,
            id="weeks",
        ),
        pytest.param(
            activity.stream_county_runs,
            "accidents",
            activity.county_bursts,
            streams.STREAM_COUNTY_BURSTS_SQL,
            id="bursts",
        ),
        pytest.param(
            feed.stream_corrected_locations,
            "accident_updates",
            lambda warehouse: warehouse.read(LOCATION),
            streams.STREAM_CORRECTED_LOCATIONS_SQL,
            id="locations",
        ),
        pytest.param(
            feed.stream_dedupe_updates,
            "accident_updates",
            lambda warehouse: warehouse.read(feed.MESSAGE_LOG).drop(
                "delay_seconds", "reopens_year"
            ),
            "SELECT DISTINCT * FROM accident_updates",
            id="log",
        ),
        pytest.param(
            offers.stream_validated_sink,
            "summary_offers",
            offer_outcomes,
            streams.STREAM_VALIDATED_SINK_SQL,
            id="offers",
        ),
    ],
)
def test_output_is_exactly_once_across_restarts(
    warehouse,
    awkward_dir,
    in_three_batches,
    run_with_stops,
    job,
    name,
    result,
    statement,
):
    run_with_stops(partial(job, warehouse, in_three_batches(name)))
    assert_matches_sql(result(warehouse), statement, awkward_dir)


def test_csv_files_are_appended_once(spark, warehouse, tmp_path, run_with_stops):
    store_accidents(
        warehouse,
        make_dataframe(spark, "accidents", [make_record(record_id=3, id="first")]),
    )
    line_2020, line_2021 = [
        make_csv_line(start_time=f"{year}-01-01 00:00:00") for year in (2020, 2021)
    ]
    write_csv(
        tmp_path / "export/a.csv", [line_2021, "", "cut short", line_2020, line_2020]
    )
    write_csv(tmp_path / "export/b.csv", [make_csv_line(id="undated")])
    source = write_csv(tmp_path / "export/c.csv", [])
    lines_df = stream_export(spark, source, maxFilesPerTrigger=1)
    run_with_stops(partial(ingest.stream_csv_ingest, warehouse, lines_df))

    assert collect_sorted(ingest.load_report(warehouse)) == [
        ("a.csv", 3, 1, at("2020-01-01"), at("2021-01-01")),
        ("b.csv", 1, 0, None, None),
    ]
    record_ids = [row.record_id for row in warehouse.read(ACCIDENTS).collect()]
    assert len(record_ids) == len(set(record_ids)) == 5 and min(record_ids) == 3
    quarantined_df = warehouse.read(QUARANTINED_LINES).select("line_no", "line")
    assert collect_sorted(quarantined_df) == [(4, "cut short")]


def test_ingests_file_with_old_modification_time(spark, warehouse, tmp_path):
    source = write_csv(tmp_path / "export/new.csv", [make_csv_line()])
    ingest.stream_csv_ingest(warehouse, stream_export(spark, source)).awaitTermination()
    write_csv(tmp_path / "export/old.csv", [make_csv_line()])
    os.utime(tmp_path / "export/old.csv", (1e9, 1e9))
    ingest.stream_csv_ingest(warehouse, stream_export(spark, source)).awaitTermination()
    assert warehouse.refresh().read(ACCIDENTS).count() == 2


def test_late_record_merges_runs_across_year_boundary(deliver):
    def ingest_and_collect_bursts(*start_times):
        records = [
            make_record(start_time, state="CO", county="North")
            for start_time in start_times
        ]
        warehouse = deliver(activity.stream_county_runs, "accidents", records)
        return collect_sorted(activity.county_bursts(warehouse))

    expected_burst = (
        "CO",
        "North",
        at("2020-12-31 23:40"),
        at("2021-01-01 00:40"),
        3,
        None,
    )
    assert (
        ingest_and_collect_bursts(
            "2020-12-31 23:40", "2021-01-01 00:40", "2021-01-01 01:10:01"
        )
        == []
    )
    assert ingest_and_collect_bursts("2021-01-01 00:10") == [expected_burst]
    assert (
        ingest_and_collect_bursts(None)
        == ingest_and_collect_bursts("2023-06-01")
        == [expected_burst]
    )


def test_correction_retracts_previous_location_counts(deliver):
    def ingest_and_collect_summary(*messages):
        warehouse = deliver(
            feed.stream_corrected_locations, "accident_updates", messages
        )
        return collect_sorted(warehouse.read(LOCATION))

    assert ingest_and_collect_summary(message(2, "A", "2020-01-01", "stop")) == [
        (2020, "Stop", 1, 1.0)
    ]
    assert ingest_and_collect_summary(message(3, "A", "2021-01-01", "railway")) == [
        (2021, "Railway", 1, 1.0)
    ]
    assert ingest_and_collect_summary(message(1, "A", "2019-01-01", "stop")) == [
        (2021, "Railway", 1, 1.0)
    ]
    assert ingest_and_collect_summary(message(4, "A", None, "stop")) == []


def test_concurrent_streams_share_warehouse(
    spark, warehouse, awkward_dir, in_three_batches
):
    accidents_df = in_three_batches("accidents")
    centroids_df = read_input(spark, awkward_dir, "state_centroids")
    queries = [
        summaries.stream_state_counts(
            warehouse, accidents_df, centroids_df, every="100 milliseconds"
        ),
        summaries.stream_weather_shares(
            warehouse, accidents_df, every="100 milliseconds"
        ),
    ]
    try:
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    warehouse.refresh()
    assert_matches_sql(
        warehouse.read(STATES), streams.STREAM_STATE_COUNTS_SQL, awkward_dir
    )
    assert_matches_sql(
        warehouse.read(WEATHER), streams.STREAM_WEATHER_SHARES_SQL, awkward_dir
    )


def test_lost_checkpoint_fails_without_double_counting(warehouse, in_three_batches):
    warehouse.publish([], {"stream:weather": 2})
    with pytest.raises(StreamingQueryException, match="older than the tables"):
        summaries.stream_weather_shares(
            warehouse, in_three_batches("accidents")
        ).awaitTermination()
    assert not warehouse.refresh().holds(WEATHER)


def test_detects_checkpoint_loss_after_first_batch(warehouse, deliver):
    rain_records = [make_record("2020-01-01", weather_condition="Rain")]
    deliver(summaries.stream_weather_shares, "accidents", rain_records)
    os.rename(f"{warehouse.root}/_streams", f"{warehouse.root}/_mislaid")
    with pytest.raises(StreamingQueryException, match="is lost"):
        deliver(summaries.stream_weather_shares, "accidents", rain_records)


def test_corrections_fail_after_another_job_writes_summary(spark, warehouse, deliver):
    apply_corrections = partial(
        deliver, feed.stream_corrected_locations, "accident_updates"
    )
    apply_corrections([message(1, "A", "2020-01-01", "stop")])
    append_locations(warehouse, make_dataframe(spark, "accidents", []))
    with pytest.raises(StreamingQueryException, match="another job"):
        apply_corrections([message(2, "A", "2020-01-01", "railway")])
    assert collect_sorted(warehouse.refresh().read(LOCATION)) == [
        (2020, "Stop", 1, 1.0)
    ]


def test_batch_with_late_rows_writes_only_its_own_runs(spark, warehouse, tmp_path):
    (tmp_path / "in").mkdir()
    for i in range(20):
        start_times = f"2016-03-01 08:{3 * i:02}", f"2022-01-{i + 1:02}"
        records = [
            make_record(start_time, state="CO", county="North")
            for start_time in start_times
        ]
        pq.write_table(
            make_arrow_table("accidents", records), tmp_path / f"in/{i}.parquet"
        )
    accidents_df = stream_table(
        spark, str(tmp_path / "in"), "accidents", maxFilesPerTrigger=1
    )
    activity.stream_county_runs(warehouse, accidents_df).awaitTermination()
    batch_outputs = [
        pq.read_table(path) for path in warehouse.refresh().paths(activity.COUNTY_RUNS)
    ]
    assert list(map(len, batch_outputs)) == [2] * 20 and not warehouse.unused_folders()
    expected_burst = (
        "CO",
        "North",
        at("2016-03-01 08:00"),
        at("2016-03-01 08:57"),
        20,
        None,
    )
    assert collect_sorted(activity.county_bursts(warehouse)) == [expected_burst]
    activity.fold_runs(warehouse)
    assert warehouse.read(activity.COUNTY_RUNS).count() == 21


@pytest.mark.parametrize(
    "job", [feed.stream_dedupe_updates, feed.stream_corrected_locations]
)
def test_feed_batch_updates_only_its_own_state_keys(
    spark, warehouse, tmp_path, configure, job
):
    configure({"spark.sql.shuffle.partitions": "2"})
    (tmp_path / "in").mkdir()
    for i in range(1, 5):
        messages = [message(n, f"A-{n}", "2020-01-01", "stop") for n in (0, i)]
        pq.write_table(
            make_arrow_table("accident_updates", messages), tmp_path / f"in/{i}.parquet"
        )
    updates_df = stream_table(
        spark, str(tmp_path / "in"), "accident_updates", maxFilesPerTrigger=1
    )
    query = job(warehouse, updates_df)
    query.awaitTermination()
    state_metrics = [progress.stateOperators[0] for progress in query.recentProgress]
    assert [metrics.numRowsUpdated for metrics in state_metrics] == [2, 1, 1, 1]
    assert "rocksdbGetCount" in state_metrics[0].customMetrics
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
