"""Export warehouse tables as plain directories of files for external consumers.

Each export is written to a sibling staging directory and then renamed into place, so the target
never contains partial or mixed output. The previous export is moved under ``_replaced``, a name
that readers ignore. Rerun the export after an interruption. On storage that implements renames as
copies, readers should wait for the job to finish.
"""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from kerbline.jobs.accidents import find_accidents
from kerbline.records import FIELDS
from kerbline.sources.files import Folder
from kerbline.sources.tables import SUMMARIES
from kerbline.sources.warehouse import Warehouse

# Match the loader's CSV dialect. By default, Spark trims values and backslash-escapes quotes.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Keep the output compact: booleans as 1 or 0, and no trailing zeros in fractional seconds.
_CSV_TYPE_CASTS = {"boolean": "int", "timestamp_ntz": "string"}


def export_summaries(
    warehouse: Warehouse, output_dir: str, file_format: str = "parquet"
) -> None:
    """Export the four summary tables, replacing their directories under ``output_dir``."""
    tables = {
        summary.name: warehouse.read(summary).hint("rebalance") for summary in SUMMARIES
    }
    _replace_folders(Folder(warehouse.spark, output_dir), tables, file_format)


def export_accidents(warehouse: Warehouse, output_dir: str) -> str:
    """Export the records as CSV, replacing ``accidents`` under ``output_dir``, and return its path.

    Every file has a header. Records round-trip through a multiline load, but ``''`` becomes null.
    """
    cols = [
        col(field.name).cast(_CSV_TYPE_CASTS.get(field.type, field.type))
        for field in FIELDS
    ]
    df = (
        find_accidents(warehouse)
        .select(cols)
        .toDF(*[field.export_name for field in FIELDS])
    )
    _replace_folders(Folder(warehouse.spark, output_dir), {"accidents": df}, "csv")
    return f"{output_dir}/accidents"


def _replace_folders(
    target: Folder, tables: Mapping[str, DataFrame], file_format: str
) -> None:
    run_id = uuid.uuid4().hex
    options = _CSV_OPTIONS if file_format == "csv" else {}
    for name, df in tables.items():
        df.write.save(f"{target.path}/_new-{name}-{run_id}", file_format, **options)
    for name in tables:
        if target.holds(name):
            target.rename(name, f"_replaced/{name}-{run_id}")
        target.rename(f"_new-{name}-{run_id}", name)
