"""Tests for the physical plan properties that keep jobs efficient at scale."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest

from kerbline.jobs.accidents import find_accidents, store_accidents
from kerbline.jobs.load import parsed_export
from kerbline.jobs.summaries import append_weather
from kerbline.plans import (
    areas,
    corrections,
    dashboard,
    estimates,
    inspection,
    maps,
    offers,
    summaries,
)
from kerbline.queries import steps
from kerbline.sources.csv_export import read_export
from kerbline.sources.inputs import read_input
from kerbline.sources.tables import WEATHER
from tests.builders import make_csv_line, write_csv


def get_query_plan(df, mode="simple") -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def get_scanned_columns(df) -> list[list[str]]:
    schemas = re.findall(r"ReadSchema: struct<(.*)>", get_query_plan(df, "formatted"))
    return [re.findall(r"(\w+):", schema) for schema in schemas]


@pytest.fixture
def accidents(spark, awkward_dir):
    return read_input(spark, awkward_dir, "accidents")


def test_summaries_use_single_scan_with_column_pruning(accidents):
    assert get_scanned_columns(summaries.yearly_totals(accidents)) == [["start_time"]]
    weather = summaries.weather_shares(accidents)
    assert get_scanned_columns(weather) == [["start_time", "weather_condition"]]
    assert list(
        map(len, get_scanned_columns(summaries.location_shares(accidents)))
    ) == [12]


def test_text_cleaning_and_state_join_run_after_aggregation(
    spark, awkward_dir, accidents
):
    centroids = read_input(spark, awkward_dir, "state_centroids")
    weather_plan = get_query_plan(summaries.weather_shares(accidents))
    assert weather_plan.index("Generate") < weather_plan.index("partial_count")
    states_plan = get_query_plan(summaries.state_counts(accidents, centroids))
    assert states_plan.index("BroadcastHashJoin") < states_plan.index("partial_count")


def test_centroids_over_the_threshold_are_not_broadcast(
    spark, awkward_dir, accidents, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10"})
    centroids = read_input(spark, awkward_dir, "state_centroids")
    assert "Broadcast" not in get_query_plan(
        summaries.state_counts(accidents, centroids)
    )


def test_dedupe_avoids_shuffling_full_records_when_duplicates_are_few(accidents):
    assert "hashpartitioning" not in get_query_plan(
        corrections.dedupe_accidents(accidents)
    )


def test_partial_aggregation_and_group_limits_run_before_shuffle(accidents):
    assert "partial_max_by" in get_query_plan(
        corrections.dedupe_accidents(accidents, max_broadcast=0)
    )
    for ranking_query in (areas.top_streets_by_state, maps.map_point_sample):
        assert re.search(
            r"WindowGroupLimit .* Partial", get_query_plan(ranking_query(accidents))
        )


def test_lookups_use_partition_pruning_and_predicate_pushdown(warehouse, accidents):
    store_accidents(warehouse, accidents)
    plan = get_query_plan(find_accidents(warehouse, "CO", "Rain"), "formatted")
    assert re.search(r"PartitionFilters: .*hash#\d+ = \d+", plan)
    assert "EqualTo(state,CO)" in plan and "EqualTo(weather_condition,Rain)" in plan


def test_dashboard_filters_are_pushed_down(warehouse, accidents):
    append_weather(warehouse, accidents)
    plan = get_query_plan(dashboard.weather_trend(warehouse.read(WEATHER)), "formatted")
    assert re.search(r"PartitionFilters: .*2023", plan)
    assert re.search(r"PushedFilters: .*Not\(In\(condition", plan)


def test_lines_and_documents_are_parsed_once(spark, awkward_dir, configure):
    configure({"spark.sql.debug.maxToStringFields": "1000"})
    lines = read_input(spark, awkward_dir, "accident_lines")
    for report in (inspection.ingest_bad_cells, inspection.infer_column_types):
        assert get_query_plan(report(lines)).count("regexp_extract_all") == 1
    docs = read_input(spark, awkward_dir, "summary_offers")
    for report in (
        inspection.document_schema,
        offers.check_offers,
        offers.missing_fields,
        offers.mistyped_fields,
        offers.unknown_locations,
    ):
        assert get_query_plan(report(docs)).count("parseJson") == 1, report.__name__


def test_year_filter_is_pushed_down_as_range_predicate(spark, awkward_dir):
    for query in (steps.filter_year, steps.exclude_years):
        plan = get_query_plan(query(spark, awkward_dir), "formatted")
        assert re.search(r"PushedFilters: .*LessThan\(start_time", plan)


def test_frequent_spots_scan_once_without_single_partition_shuffle(
    accidents, monkeypatch
):
    checkpointed_dfs = []
    monkeypatch.setattr(
        estimates, "checkpoint", lambda df: checkpointed_dfs.append(df) or df
    )
    estimates.approx_frequent_spots(accidents)
    assert get_scanned_columns(*checkpointed_dfs) == [["start_lat", "start_lng"]]
    assert "SinglePartition" not in get_query_plan(*checkpointed_dfs)


def test_csv_records_are_read_directly_and_tokenized_once(spark, tmp_path):
    source = write_csv(tmp_path / "export/a.csv", [make_csv_line()])
    with parsed_export(read_export(spark, source)) as export:
        plan = get_query_plan(export.records)
    assert "FileScan text" in plan and plan.count("regexp_extract_all") == 1
