"""Read and write the accident table, with merge-on-read for change feed corrections.

Records are clustered by state and weather, but corrections are keyed by id, so applying them in
place would rewrite nearly every file. Instead, they are appended to a small separate table and
override matching records at read time. ``fold_corrections`` compacts the two when that table grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from kerbline.plans.corrections import get_latest_messages
from kerbline.sources.tables import ACCIDENTS, CORRECTIONS
from kerbline.sources.warehouse import Warehouse, TableWrite

# Warehouse metadata keys (marks): the fingerprint of the accident table's source files, the last
# assigned record id, and the release of the last compacted correction.
LOADED_EXPORT = "loaded_export"
LAST_RECORD_ID = "last_record_id"
_COMPACTED_CORRECTIONS = "folded_corrections"

# Greater than any loaded record id, because feed records are newer than all loaded records.
_FIRST_FEED_KEY = 2**62


class SummaryOutOfSyncError(ValueError):
    """A summary cannot be updated incrementally because its source snapshot is unavailable."""


def store_accidents(warehouse: Warehouse, accidents: DataFrame) -> None:
    """Overwrite the accident table with already typed records and truncate its corrections."""
    records = accidents.withColumn("update_id", lit(None).cast("bigint"))
    reset_marks = {LOADED_EXPORT: None, LAST_RECORD_ID: None}
    warehouse.publish(
        [TableWrite(ACCIDENTS, records, "replace")], reset_marks, emptied=[CORRECTIONS]
    )


def find_accidents(
    warehouse: Warehouse, state: str | None = None, weather_condition: str | None = None
) -> DataFrame:
    """Return the current records, optionally filtered by exact state and weather condition."""
    criteria = {"state": state, "weather_condition": weather_condition}
    filters = {column: value for column, value in criteria.items() if value is not None}
    records = warehouse.read(ACCIDENTS, **filters)
    if warehouse.paths(CORRECTIONS):
        records = _merge_corrections(records, warehouse.read(CORRECTIONS))
        for column, value in filters.items():
            records = records.filter(col(column) == value)
    return records


def read_current_accidents(warehouse: Warehouse) -> DataFrame:
    """Read the current records for analysis, assigning feed records a surrogate ``record_id``."""
    record_id = coalesce("record_id", col("update_id") + _FIRST_FEED_KEY)
    return (
        find_accidents(warehouse).withColumn("record_id", record_id).drop("update_id")
    )


def read_accidents_as_of(warehouse: Warehouse, release: int) -> DataFrame:
    """Read the records as of a release, provided only corrections have been appended since."""
    if release < max(
        warehouse.changed_at(ACCIDENTS.name),
        warehouse.mark(_COMPACTED_CORRECTIONS) or 0,
    ):
        raise SummaryOutOfSyncError(
            "the accidents were rewritten after they were counted; refresh first"
        )
    corrections = warehouse.read_with_provenance(CORRECTIONS).filter(
        col("written") <= release
    )
    return _merge_corrections(warehouse.read(ACCIDENTS), corrections.drop("written"))


def fold_corrections(warehouse: Warehouse) -> None:
    """Compact the corrections into the accident table to avoid the join at read time."""
    warehouse.publish(
        [TableWrite(ACCIDENTS, find_accidents(warehouse), "replace")],
        {_COMPACTED_CORRECTIONS: warehouse.changed_at(CORRECTIONS.name)},
        emptied=[CORRECTIONS],
        same_rows=True,
    )


def last_record_id(warehouse: Warehouse) -> int:
    """Return the high-water mark for record ids in the accident table."""
    last_id = warehouse.mark(LAST_RECORD_ID)
    if last_id is None and warehouse.holds(ACCIDENTS):
        last_id = warehouse.read(ACCIDENTS).select(F.max("record_id")).first()[0]
    return last_id or 0


def _merge_corrections(records: DataFrame, corrections: DataFrame) -> DataFrame:
    unchanged = records.join(corrections.select("id"), "id", "left_anti").select(
        records.columns
    )
    return unchanged.unionByName(get_latest_messages(corrections))
