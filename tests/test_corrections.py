"""Tests for applying the correction feed in partial, out-of-order and replayed batches."""

import pytest

from kerbline.jobs import corrections, summaries
from kerbline.jobs.accidents import (
    SummaryOutOfSyncError,
    find_accidents,
    fold_corrections,
    store_accidents,
    read_current_accidents,
)
from kerbline.plans.corrections import dedupe_accidents
from kerbline.queries.corrections import (
    DEDUPE_ACCIDENTS_SQL,
    MERGE_WEATHER_SHARES_SQL,
    UPSERT_ACCIDENTS_SQL,
)
from kerbline.sources.inputs import read_input
from kerbline.sources.tables import ACCIDENTS, CORRECTIONS, WEATHER
from tests.builders import CENTROIDS, make_dataframe, message, make_record
from tests.comparison import assert_matches_sql, collect_sorted


@pytest.fixture
def deliveries(spark, awkward_dir):
    """Return feed batches out of order: middle, first, last, then a replay of the middle."""
    feed_df = read_input(spark, awkward_dir, "accident_updates")
    return [
        feed_df.filter(f"update_id div 100 = {batch_index}")
        for batch_index in (1, 0, 2, 1)
    ]


def test_dedupe_without_broadcast(spark, awkward_dir):
    latest_df = dedupe_accidents(
        read_input(spark, awkward_dir, "accidents"), max_broadcast=0
    )
    assert_matches_sql(latest_df, DEDUPE_ACCIDENTS_SQL, awkward_dir)


def test_upserts_are_order_independent(spark, warehouse, awkward_dir, deliveries):
    store_accidents(warehouse, read_input(spark, awkward_dir, "accidents"))
    for batch_df in deliveries:
        result_df = corrections.upsert_accidents(warehouse, batch_df)
    assert_matches_sql(result_df, UPSERT_ACCIDENTS_SQL, awkward_dir)
    null_id_sql = "SELECT DISTINCT * FROM accident_updates WHERE id IS NULL"
    assert_matches_sql(
        warehouse.read(corrections.MESSAGES_WITHOUT_ID), null_id_sql, awkward_dir
    )
    assert (
        read_current_accidents(warehouse).select("record_id").distinct().count()
        == result_df.count()
    )


def test_upsert_writes_only_latest_update_per_id(spark, warehouse):
    records = [
        make_record(id="A", state="CA"),
        make_record(id="A", state="CA"),
        make_record(id="B", state="CA"),
    ]
    store_accidents(warehouse, make_dataframe(spark, "accidents", records))
    original_paths = warehouse.paths(ACCIDENTS)

    newer_df, older_df = [
        make_dataframe(spark, "accident_updates", [message(n, "A", state="VT")])
        for n in (9, 8)
    ]
    corrections.upsert_accidents(warehouse, older_df.union(newer_df))
    assert (
        warehouse.paths(ACCIDENTS) == original_paths
        and warehouse.read(CORRECTIONS).count() == 1
    )
    assert collect_sorted(find_accidents(warehouse, state="CA").select("id")) == [
        ("B",)
    ]
    assert collect_sorted(find_accidents(warehouse, state="VT").select("id")) == [
        ("A",)
    ]

    fold_corrections(warehouse)
    result_df = corrections.upsert_accidents(warehouse, older_df)
    assert warehouse.read(CORRECTIONS).isEmpty()
    assert collect_sorted(result_df.select("id", "record_id", "update_id")) == [
        ("A", None, 9),
        ("B", 3, None),
    ]


@pytest.fixture
def run_jobs(spark, warehouse):
    """Return a runner for named jobs, using a feed that updates one stored accident from fog to rain."""
    centroids_df = make_dataframe(spark, "state_centroids", CENTROIDS)
    records = [
        make_record("2020-01-01", id=condition[0], weather_condition=condition)
        for condition in ("Fog", "Snow")
    ]
    older_feed_df, feed_df = [
        make_dataframe(
            spark,
            "accident_updates",
            [message(n, "F", "2020-01-01", weather_condition=condition)],
        )
        for n, condition in enumerate(("Hail", "Rain"))
    ]
    store_accidents(warehouse, make_dataframe(spark, "accidents", records))
    jobs = {
        "refresh": lambda: summaries.refresh_from_store(warehouse, centroids_df),
        "upsert": lambda: corrections.upsert_accidents(warehouse, feed_df),
        "merge": lambda: corrections.merge_weather_shares(warehouse, None, feed_df),
        "merge-older": lambda: corrections.merge_weather_shares(
            warehouse, None, older_feed_df
        ),
        "apply": lambda: corrections.apply_feed_batch(warehouse, feed_df, centroids_df),
        "fold": lambda: fold_corrections(warehouse),
    }
    return lambda order: [jobs[name]() for name in order.split()]


@pytest.mark.parametrize(
    "order",
    ["refresh upsert merge", "upsert refresh merge-older", "refresh merge apply merge"],
)
def test_correction_is_counted_once_regardless_of_job_order(warehouse, run_jobs, order):
    run_jobs(order)
    assert collect_sorted(warehouse.read(WEATHER)) == [
        (2020, "Rain", 1, 0.5),
        (2020, "Snow", 1, 0.5),
    ]


def test_merge_raises_when_summary_is_out_of_sync(warehouse, run_jobs):
    with pytest.raises(SummaryOutOfSyncError):
        run_jobs("refresh upsert fold merge")
    with pytest.raises(SummaryOutOfSyncError):
        corrections.merge_weather_shares(
            warehouse, read_current_accidents(warehouse), None
        )


def test_summary_merges_are_order_independent(
    spark, warehouse, awkward_dir, deliveries
):
    accidents_df = read_input(spark, awkward_dir, "accidents")
    summaries.append_weather(warehouse, accidents_df)
    for batch_df in deliveries:
        summary_df = corrections.merge_weather_shares(warehouse, accidents_df, batch_df)
    assert_matches_sql(summary_df, MERGE_WEATHER_SHARES_SQL, awkward_dir)


def test_merge_retracts_earlier_versions_and_resets_after_rebuild(spark, warehouse):
    fog_record = make_record("2020-01-01", id="A", weather_condition="Fog")
    accidents_df = make_dataframe(spark, "accidents", [fog_record, fog_record])

    def merge_update(update_id, start_time, condition):
        feed = [message(update_id, "A", start_time, weather_condition=condition)]
        feed = make_dataframe(spark, "accident_updates", feed)
        return collect_sorted(
            corrections.merge_weather_shares(warehouse, accidents_df, feed)
        )

    summaries.append_weather(warehouse, accidents_df)
    assert merge_update(1, "2021-01-01", "Rain") == [(2021, "Rain", 1, 1.0)]
    assert merge_update(3, "2022-01-01", "Snow") == [(2022, "Snow", 1, 1.0)]
    assert merge_update(2, "2021-01-01", "Hail") == [(2022, "Snow", 1, 1.0)]
    summaries.refresh_summaries(
        warehouse, accidents_df, make_dataframe(spark, "state_centroids", CENTROIDS)
    )
    assert merge_update(1, "2021-01-01", "Rain") == [(2021, "Rain", 1, 1.0)]


def test_backfill_overwrites_one_year_even_when_result_is_empty(spark, warehouse):
    records = [
        make_record("2021-01-01", id="A", state="CA"),
        make_record("2022-01-01", id="B", state="CA"),
    ]
    accidents_df = make_dataframe(spark, "accidents", records)
    centroids_df = make_dataframe(spark, "state_centroids", CENTROIDS)
    feed_df = make_dataframe(
        spark, "accident_updates", [message(1, "A", "2022-12-31 23:59", state="TX")]
    )
    summaries.append_states(warehouse, accidents_df, centroids_df)

    def run_backfill(year):
        states_df = corrections.backfill_state_counts(
            warehouse, accidents_df, feed_df, centroids_df, year
        )
        return collect_sorted(states_df)

    expected_2022 = [(2022, 31.5, -99.3, 1), (2022, 37.0, -119.5, 1)]
    assert (
        run_backfill(2022)
        == run_backfill(2022)
        == [(2021, 37.0, -119.5, 1), *expected_2022]
    )
    assert run_backfill(2021) == expected_2022
