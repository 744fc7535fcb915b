"""Command-line interface with one subcommand per job."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from functools import cached_property, partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from kerbline.functions.weather import BENIGN_WEATHER_LABELS
from kerbline.jobs import (
    corrections,
    dashboard,
    derived,
    export,
    load,
    offers,
    summaries,
)
from kerbline.jobs.accidents import (
    find_accidents,
    fold_corrections,
    store_accidents,
    read_current_accidents,
)
from kerbline.models import centres, duration, forecast, medians, odds, severity, topics
from kerbline.models import weather_labels as imputer
from kerbline.plans import areas, estimates, incidents, maps, quality, timing, weather
from kerbline.queries.catalogue import all_queries
from kerbline.records import INCOMPLETE_YEAR
from kerbline.session import get_session
from kerbline.sources.atlas import us_state_centroids
from kerbline.sources.connectors import append_rows, read_records
from kerbline.sources.csv_export import stream_export
from kerbline.sources.documents import read_collection
from kerbline.sources.files import Folder
from kerbline.sources.inputs import read_table, stream_table
from kerbline.sources.tables import ACCIDENTS, CORRECTIONS, QUARANTINED_LINES, SUMMARIES
from kerbline.sources.warehouse import ConcurrentChangeError, Warehouse
from kerbline.streaming import activity, feed, ingest
from kerbline.streaming.offers import stream_validated_sink
from kerbline.streaming.summaries import (
    UNDATED_STATES,
    UNDATED_WEATHER,
    stream_state_counts,
    stream_weather_shares,
)

ANALYSES = {
    analysis.__name__: analysis
    for analysis in (
        quality.summary_coverage,
        quality.column_profile,
        quality.record_quality_audit,
        quality.nearest_state_repair,
        weather.top_conditions_by_state,
        weather.severity_by_weather,
        weather.weather_location_lift,
        weather.weather_label_typos,
        weather.weather_gap_fill,
        weather.frequent_factor_sets,
        areas.state_location_quotients,
        areas.area_rollup,
        areas.top_streets_by_state,
        maps.heatmap_density,
        maps.map_point_sample,
        maps.hotspot_regions,
        timing.year_to_date_totals,
        timing.state_yearly_growth,
        timing.monthly_state_series,
        timing.hour_weekday_profile,
        timing.utc_hourly_counts,
        timing.daily_spikes,
        timing.duration_percentiles,
        timing.peak_open_accidents,
        incidents.duplicate_report_pairs,
        incidents.incident_groups,
        incidents.secondary_accidents,
        incidents.secondary_chains,
        estimates.approx_distinct_accidents,
        estimates.approx_weather_quantiles,
        estimates.approx_frequent_spots,
        odds.severity_odds_ratios,
        forecast.monthly_forecast,
        topics.description_topics,
        centres.heatmap_clusters,
        medians.state_median_points,
    )
}

SUMMARY_JOBS = {
    "totals": summaries.append_totals,
    "states": summaries.append_states,
    "weather": summaries.append_weather,
    "locations": summaries.append_locations,
}

DERIVED_TABLES = {
    "enriched": derived.store_enriched,
    "latest": derived.store_latest,
    "tiles": derived.store_tiles,
    "street-sketches": derived.store_street_sketches,
}

# Stream name -> (job, input table). The load stream reads CSV files, so it has no input table.
STREAMS = {
    "load": (ingest.stream_csv_ingest, None),
    "states": (stream_state_counts, "accidents"),
    "weather": (stream_weather_shares, "accidents"),
    "weekly": (activity.stream_weekly_counts, "accidents"),
    "bursts": (activity.stream_county_runs, "accidents"),
    "locations": (feed.stream_corrected_locations, "accident_updates"),
    "deliveries": (feed.stream_deliveries, "accident_updates"),
    "log": (feed.stream_dedupe_updates, "accident_updates"),
    "offers": (stream_validated_sink, "summary_offers"),
}

TABLES = {
    table.name: table
    for table in (
        ACCIDENTS,
        CORRECTIONS,
        QUARANTINED_LINES,
        *SUMMARIES,
        *[summary.rejects for summary in SUMMARIES],
        dashboard.DASHBOARD,
        offers.QUARANTINED_OFFERS,
        corrections.MESSAGES_WITHOUT_ID,
        corrections.WEATHER_LEDGER,
        derived.ENRICHED_ACCIDENTS,
        derived.LATEST_ACCIDENTS,
        derived.HEATMAP_TILES,
        derived.STREET_SKETCHES,
        ingest.LOAD_REPORT,
        feed.MESSAGE_LOG,
        activity.WEEKLY_COUNTS,
        activity.COUNTY_RUNS,
        UNDATED_STATES,
        UNDATED_WEATHER,
    )
}

MODELS = {"severity": severity, "duration": duration, "weather": imputer}


class Run:
    """Parsed arguments and lazily loaded tables for one command invocation."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self.spark = spark
        self.args = args

    @cached_property
    def warehouse(self) -> Warehouse:
        """The warehouse at ``--target``."""
        return Warehouse(self.spark, self.args.target)

    @property
    def existing(self) -> Warehouse:
        """The warehouse at ``--target``. Raises if it does not exist, to catch a wrong path."""
        if not self.warehouse.exists():
            raise ValueError(f"there is no warehouse at {self.args.target}")
        return self.warehouse

    @cached_property
    def source_warehouse(self) -> Warehouse:
        """The warehouse at ``--source``, used by the export commands."""
        warehouse = Warehouse(self.spark, self.args.source)
        if not warehouse.exists():
            raise ValueError(f"there is no warehouse at {self.args.source}")
        return warehouse

    @cached_property
    def accidents(self) -> DataFrame:
        """The accidents at ``--source`` (a warehouse or Parquet table), or else at ``--target``."""
        if self.reads_own_accidents:
            return read_current_accidents(self.warehouse)
        if not Folder(self.spark, self.args.source).is_file():
            source = Warehouse(self.spark, self.args.source)
            if source.holds(ACCIDENTS):
                return read_current_accidents(source)
        return read_table(self.spark, self.args.source, "accidents")

    @property
    def reads_own_accidents(self) -> bool:
        """Whether ``--source`` was omitted, in which case the target must contain accidents."""
        if not self.args.source and not self.warehouse.holds(ACCIDENTS):
            raise ValueError(
                f"{self.args.target} holds no accidents; load some or name a --source"
            )
        return not self.args.source

    @cached_property
    def centroids(self) -> DataFrame:
        """The table at ``--centroids``, or the US state centroids if ``--us-atlas`` is set."""
        if self.args.us_atlas:
            return us_state_centroids(self.spark)
        if not self.args.centroids:
            raise ValueError(
                "name the states' points with --centroids, or choose --us-atlas"
            )
        return read_table(self.spark, self.args.centroids, "state_centroids")

    @cached_property
    def feed(self) -> DataFrame:
        """The change feed messages at ``--feed``."""
        return read_table(self.spark, self.args.feed, "accident_updates")

    def call(self, job: Callable, *args, **kwargs):
        """Call a job, injecting ``centroids`` if its signature has that parameter."""
        if "centroids" in inspect.signature(job).parameters:
            kwargs["centroids"] = self.centroids
        return job(*args, **kwargs)


def _load(run: Run) -> None:
    """Overwrite the accident table with a CSV export."""
    load.load_export(
        run.warehouse, run.args.source, run.args.strict, multiline=run.args.multiline
    )


def _load_documents(run: Run) -> None:
    """Overwrite the accident table with a dump of a JSON document collection."""
    args, options = run.args, dict(run.args.option)
    docs = read_collection(
        run.spark, args.source, args.collection, args.format, options, args.id
    )
    load.load_documents(run.warehouse, docs)


def _load_records(run: Run) -> None:
    """Overwrite the accident table with records from any Spark data source."""
    args = run.args
    records = read_records(
        run.spark, args.format, args.source, dict(args.option), args.id
    )
    if args.strict and (
        bad_cell_count := records.selectExpr("sum(bad_cells)").first()[0]
    ):
        raise ValueError(
            f"{bad_cell_count} values do not convert to the type of their column"
        )
    store_accidents(run.warehouse, records)


def _load_table(run: Run) -> DataFrame:
    """Overwrite a table with a CSV export of any schema and return the table."""
    args = run.args
    return load.load_table(
        run.warehouse, args.source, args.table, args.fields, args.multiline
    )


def _export(run: Run) -> None:
    """Export each warehouse summary to its own directory, overwriting existing files."""
    export.export_summaries(run.source_warehouse, run.args.target, run.args.format)


def _export_csv(run: Run) -> None:
    """Export a warehouse's accidents as CSV, overwriting the target directory."""
    export.export_accidents(run.source_warehouse, run.args.target)


def _append_summary(run: Run) -> None:
    """Compute this summary and append it to its table."""
    job = SUMMARY_JOBS[run.args.command]
    run.call(
        job,
        run.warehouse,
        run.accidents,
        strict=run.args.strict,
        run_id=run.args.run_id,
    )


def _refresh(run: Run) -> None:
    """Build all four summaries and publish them atomically."""
    mode = run.args.mode
    options = {"strict": run.args.strict, "run_id": run.args.run_id}
    if mode == "replace" and run.reads_own_accidents:
        summaries.refresh_from_store(run.warehouse, run.centroids, **options)
    else:
        summaries.refresh_summaries(
            run.warehouse, run.accidents, run.centroids, mode, **options
        )


def _drift(run: Run) -> DataFrame:
    """Return summary rows that are missing, orphaned, duplicated or stale."""
    return summaries.detect_summary_drift(run.existing, run.centroids)


def _run_all(run: Run) -> DataFrame:
    """Load a CSV export, rebuild the summaries and return the dashboard datasets."""
    options = {"strict": run.args.strict, "multiline": run.args.multiline}
    return dashboard.csv_to_dashboard(
        run.warehouse, run.args.source, run.centroids, **options
    )


def _dashboard(run: Run) -> DataFrame:
    """Return one dashboard dataset."""
    args = run.args
    filters = args.year, args.excluded_years, args.excluded_labels
    return dashboard.build_dashboard_datasets(run.existing, *filters)[args.name]


def _read(run: Run) -> DataFrame:
    """Read a warehouse table. Accidents are returned with corrections applied."""
    table = TABLES[run.args.name]
    return (
        find_accidents(run.existing) if table is ACCIDENTS else run.existing.read(table)
    )


def _consolidate(run: Run) -> None:
    """Compact the small files left by repeated appends to a table, merging in its corrections."""
    table = TABLES[run.args.name]
    compactors = {ACCIDENTS: fold_corrections, activity.COUNTY_RUNS: activity.fold_runs}
    compactors.get(table, partial(Warehouse.consolidate, table=table))(run.existing)


def _unused(run: Run) -> None:
    """List directories not referenced by the latest release. Run only while no job is writing."""
    for folder in run.existing.unused_folders():
        print(folder)


def _lookup(run: Run) -> DataFrame:
    """Look up stored accidents by state, weather condition or both."""
    return find_accidents(run.existing, run.args.state, run.args.weather)


def _upsert(run: Run) -> None:
    """Upsert a feed of new and corrected records into the accident table."""
    corrections.upsert_accidents(run.existing, run.feed)


def _apply(run: Run) -> None:
    """Atomically apply a change feed batch to the accident table and all four summaries."""
    corrections.apply_feed_batch(run.existing, run.feed, run.centroids)


def _merge_weather(run: Run) -> None:
    """Incrementally update the weather summary from a change feed."""
    accidents = None if run.reads_own_accidents else run.accidents
    corrections.merge_weather_shares(run.existing, accidents, run.feed)


def _backfill(run: Run) -> None:
    """Recompute one year of the states summary from the accidents with a change feed applied."""
    inputs = run.accidents, run.feed, run.centroids
    corrections.backfill_state_counts(run.existing, *inputs, run.args.year)


def _accept(run: Run) -> None:
    """Validate submitted summary documents, store valid batches and quarantine the rest."""
    job = offers.accept_offers if run.args.singly else offers.accept_batches
    job(run.warehouse, read_table(run.spark, run.args.source, "summary_offers"))


def _compact(run: Run) -> None:
    """Deduplicate the four summaries, keeping the latest row for each key."""
    offers.compact_summaries(run.existing)


def _derive(run: Run) -> None:
    """Rebuild a table derived from the accidents."""
    run.call(DERIVED_TABLES[run.args.name], run.warehouse, run.accidents)


def _stream(run: Run) -> None:
    """Start or resume a streaming query over files arriving in a directory."""
    args = run.args
    job, table = STREAMS[args.name]
    rate_limit = {"maxBytesPerTrigger": args.batch_bytes} if args.batch_bytes else {}
    if table is None:
        job = partial(job, multiline=args.multiline)
        stream_df = stream_export(
            run.spark, args.source, multiline=args.multiline, **rate_limit
        )
    else:
        stream_df = stream_table(run.spark, args.source, table, **rate_limit)
    run.call(job, run.warehouse, stream_df, every=args.every).awaitTermination()


def _analyse(run: Run) -> DataFrame:
    """Run an analysis on the accidents and return the result."""
    return run.call(ANALYSES[run.args.name], run.accidents)


def _train(run: Run) -> None:
    """Train a model on the accidents and save it to a new directory."""
    MODELS[run.args.name].train(run.accidents, run.args.model)


def _score(run: Run) -> DataFrame:
    """Score the accidents with a saved model and return the predictions."""
    return MODELS[run.args.name].score(run.accidents, run.args.model)


def _query(run: Run) -> DataFrame:
    """Run a query on a directory of input tables, discarding any tables it writes."""
    return all_queries()[run.args.name](run.spark, run.args.source)


def _build_parent_parser(*name_or_flags: str, **kwargs) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(*name_or_flags, **kwargs)
    return parser


def _key_and_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="kerbline", description="Road-accident jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> None:
        doc = handler.__doc__
        subparser = subparsers.add_parser(
            name, help=doc, description=doc, parents=parents
        )
        subparser.set_defaults(handler=handler)

    def one_of(names) -> argparse.ArgumentParser:
        return _build_parent_parser(
            "name", choices=sorted(names), metavar="NAME", help="%(choices)s"
        )

    kv_kwargs = {
        "type": _key_and_value,
        "action": "append",
        "default": [],
        "metavar": "KEY=VALUE",
    }
    source = _build_parent_parser("--source", required=True, help="the input")
    accidents = _build_parent_parser(
        "--source", help="a warehouse or Parquet table; by default the target"
    )
    target = _build_parent_parser(
        "--target", required=True, help="the warehouse folder"
    )
    centroids = _build_parent_parser(
        "--centroids", help="Parquet rows of state, lat and lon"
    )
    centroids.add_argument(
        "--us-atlas", action="store_true", help="use the real states' centres"
    )
    strict = _build_parent_parser(
        "--strict", action="store_true", help="fail instead of setting rows aside"
    )
    multiline = _build_parent_parser(
        "--multiline", action="store_true", help="allow line breaks in cells"
    )
    run_id = _build_parent_parser(
        "--run-id", help="do nothing if a run with this id was stored before"
    )
    change_feed = _build_parent_parser(
        "--feed", required=True, help="Parquet rows of new and corrected records"
    )
    option = _build_parent_parser(
        "--option", help="an option of the source format", **kv_kwargs
    )
    model = _build_parent_parser("--model", required=True, help="the model's folder")
    output = _build_parent_parser(
        "--output", help="append the rows here instead of showing the first few"
    )
    output.add_argument("--output-format", help="any Spark format; by default parquet")
    output.add_argument(
        "--output-option", help="an option of the output format", **kv_kwargs
    )

    collection = _build_parent_parser(
        "--collection", required=True, help="the folder's name under the source"
    )
    collection.add_argument("--format", default="json", help="json for JSON Lines")
    id_field = _build_parent_parser(
        "--id", help="the field that holds each record's number"
    )
    connector = _build_parent_parser(
        "--format", default="parquet", help="any Spark format"
    )
    connector.add_argument("--source", help="the path, if the format takes one")
    schema = _build_parent_parser("--table", required=True, help="a name for the table")
    schema.add_argument(
        "--fields", type=_key_and_value, nargs="+", required=True, metavar="N=TYPE"
    )
    export_paths = _build_parent_parser(
        "--source", required=True, help="the warehouse folder"
    )
    export_paths.add_argument(
        "--target", required=True, help="the folder of the exports"
    )
    file_format = _build_parent_parser(
        "--format", default="parquet", help="any of Spark's file formats"
    )
    filters = _build_parent_parser(
        "--year", type=int, default=INCOMPLETE_YEAR, help="the heat map's year"
    )
    filters.add_argument(
        "--excluded-years", type=int, nargs="*", default=[INCOMPLETE_YEAR]
    )
    filters.add_argument("--excluded-labels", nargs="*", default=BENIGN_WEATHER_LABELS)
    lookup_keys = _build_parent_parser("--state")
    lookup_keys.add_argument("--weather", help="the raw weather text")
    year = _build_parent_parser("--year", type=int, required=True)
    per_offer = _build_parent_parser(
        "--singly", action="store_true", help="accept offers, not whole batches"
    )
    trigger = _build_parent_parser(
        "--every", help="such as '1 minute'; by default, stop when caught up"
    )
    trigger.add_argument("--batch-bytes", type=int, help="the most input for one batch")

    add_command("run", _run_all, source, target, centroids, strict, multiline, output)
    add_command("load", _load, source, target, strict, multiline)
    add_command(
        "load-documents", _load_documents, source, collection, id_field, option, target
    )
    add_command(
        "load-records", _load_records, connector, id_field, option, target, strict
    )
    add_command("load-table", _load_table, source, schema, target, multiline, output)
    add_command("export", _export, export_paths, file_format)
    add_command("export-csv", _export_csv, export_paths)
    for name in SUMMARY_JOBS:
        add_command(name, _append_summary, accidents, target, centroids, strict, run_id)
    mode = _build_parent_parser(
        "--mode", choices=["replace", "append"], default="replace"
    )
    add_command("refresh", _refresh, accidents, target, centroids, mode, strict, run_id)
    add_command(
        "dashboard", _dashboard, one_of(dashboard.DATASETS), target, filters, output
    )
    add_command("read", _read, one_of(TABLES), target, output)
    add_command("lookup", _lookup, target, lookup_keys, output)
    add_command("apply", _apply, change_feed, target, centroids)
    add_command("drift", _drift, target, centroids, output)
    add_command("upsert", _upsert, change_feed, target)
    add_command("merge-weather", _merge_weather, accidents, change_feed, target)
    add_command("backfill", _backfill, accidents, change_feed, target, centroids, year)
    add_command("accept", _accept, source, target, per_offer)
    add_command("compact", _compact, target)
    add_command("derive", _derive, one_of(DERIVED_TABLES), accidents, target, centroids)
    add_command(
        "stream",
        _stream,
        one_of(STREAMS),
        source,
        target,
        centroids,
        trigger,
        multiline,
    )
    add_command("analyse", _analyse, one_of(ANALYSES), source, centroids, output)
    add_command("train", _train, one_of(MODELS), source, model)
    add_command("score", _score, one_of(MODELS), source, model, output)
    add_command("query", _query, one_of(all_queries()), source, output)
    add_command("consolidate", _consolidate, one_of(TABLES), target)
    add_command("unused", _unused, target)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command using the given Spark session, or the library's default session."""
    args = build_parser().parse_args(argv)
    try:
        df = args.handler(Run(spark or get_session(f"kerbline {args.command}"), args))
    except (ValueError, AnalysisException, ConcurrentChangeError) as error:
        raise SystemExit(f"kerbline {args.command}: {error}") from error
    if df is None:
        return
    if args.output or args.output_format:
        append_rows(
            df, args.output_format or "parquet", args.output, dict(args.output_option)
        )
    else:
        df.show(truncate=False)
