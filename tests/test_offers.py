"""Tests for storing and compacting summary offers. Invalid documents are synthetic."""

from kerbline.jobs import offers
from kerbline.jobs.dashboard import build_dashboard_datasets
from kerbline.jobs.summaries import append_totals
from tests.builders import make_dataframe, make_record
from tests.comparison import collect_sorted


def make_offers_df(spark, *rows):
    columns = ("offer_id", "batch_id", "target_name", "doc")
    return make_dataframe(
        spark, "summary_offers", [dict(zip(columns, row)) for row in rows]
    )


def test_one_invalid_offer_quarantines_entire_batch(spark, warehouse):
    batches = make_offers_df(
        spark,
        (
            1,
            1,
            "location",
            '{"year":2020,"location":"Stop","count":-1,"lat":"ignored"}',
        ),
        (2, 2, "totals", '{"year":2020,"count":1}'),
        (3, 2, "states", '{"year":2020.0,"lat":1,"lon":null,"count":1}'),
        (4, 3, "location", '{"year":2020,"location":"Bump","count":1,"perc":"1"}'),
        (5, 4, "Totals", '{"year":2020,"count":1}'),
    )
    offers.accept_batches(warehouse, batches)
    stored = offers.read_stored_offers(warehouse).select(
        "offer_id", "label", "count", "lat", "perc"
    )
    assert collect_sorted(stored) == [(1, "Stop", -1, None, None)]
    quarantined = warehouse.read(offers.QUARANTINED_OFFERS).select(
        "offer_id", "broken_rules"
    )
    assert collect_sorted(quarantined) == [
        (2, ["batch"]),
        (3, ["type:year", "type:lat", "required:lon"]),
        (4, ["type:perc", "enum:location"]),
        (5, ["target"]),
    ]


def test_compaction_is_idempotent_and_incremental(spark, warehouse):
    def append_offers(*offer_ids):
        docs = [
            (n, n, "totals", f'{{"year":2020,"count":{n * 10}}}') for n in offer_ids
        ]
        offers.accept_offers(warehouse, make_offers_df(spark, *docs))

    def compact_and_collect():
        offers.compact_summaries(warehouse)
        return collect_sorted(
            offers.read_stored_offers(warehouse).select("offer_id", "count", "copies")
        )

    append_offers(3, 1)
    assert compact_and_collect() == compact_and_collect() == [(3, 30, 2)]
    append_offers(2)
    assert compact_and_collect() == [(3, 30, 3)]


def test_offers_and_summary_jobs_write_to_same_dashboard_tables(spark, warehouse):
    def collect_totals_trend():
        return collect_sorted(build_dashboard_datasets(warehouse)["totals_trend"])

    docs = [
        (year, 1, "totals", f'{{"year":{year},"count":50}}') for year in (2019, 2020)
    ]
    offers.accept_batches(warehouse, make_offers_df(spark, *docs))
    assert collect_totals_trend() == [(2019, 50), (2020, 50)]
    for count in (3, 2):
        append_totals(
            warehouse,
            make_dataframe(spark, "accidents", [make_record("2020-01-01")] * count),
        )
    offers.compact_summaries(warehouse)
    assert collect_totals_trend() == [(2019, 50), (2020, 2)]
