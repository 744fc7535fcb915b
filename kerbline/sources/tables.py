"""Core warehouse table definitions: the accidents and their four summary tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from kerbline.operators.validation import ValidationRules
from kerbline.records import RECORD_COLUMNS, ROAD_FEATURES
from kerbline.sources.warehouse import Table

# Loaded records have a record_id; records from the update feed have an update_id.
ACCIDENTS = Table(
    "accidents",
    {"record_id": "bigint", "update_id": "bigint", **RECORD_COLUMNS},
    hash_by="state",
    cluster_by=("weather_condition",),
    sort_by=("state", "weather_condition"),
)

# Updates accepted as the latest for their ID since the last merge into the accidents table.
CORRECTIONS = Table("corrections", ACCIDENTS.columns, provenance={"written": "bigint"})

QUARANTINED_LINES = Table(
    "quarantined_lines",
    {
        "file_name": "string",
        "line_no": "bigint",
        "line": "string",
        "faults": "array<struct<position:bigint,reason:string,cell:string>>",
    },
)

_SUMMARY_PROVENANCE = ("written", "offer_id", "batch_id", "copies")


@dataclass(frozen=True, eq=False)
class Summary(Table):
    """A yearly summary table that accepts only rows that pass its validation rules.

    Rows from external writers carry an ``offer_id`` and ``batch_id``. After compaction, ``copies``
    is the number of stored rows that each row represents.
    """

    partition_by: tuple[str, ...] = ("year",)
    provenance: Mapping[str, str] = field(
        default_factory=lambda: dict.fromkeys(_SUMMARY_PROVENANCE, "bigint")
    )
    optional: tuple[str, ...] = ()
    allowed: Mapping[str, tuple[str, ...]] = field(default_factory=dict)

    @property
    def keys(self) -> list[str]:
        """The grouping key columns."""
        return [name for name in self.columns if name not in ("count", "perc")]

    @property
    def rules(self) -> ValidationRules:
        """The validation rules a row must pass to be stored."""
        return ValidationRules(self.columns, self.optional, self.allowed)

    @property
    def rejects(self) -> Table:
        """The quarantine table for rejected rows, stored as JSON with the rules they violate."""
        return Table(
            f"{self.name}_rejects", {"row": "string", "broken_rules": "array<string>"}
        )


TOTALS = Summary("totals", {"year": "bigint", "count": "bigint"})

STATES = Summary(
    "states",
    {"year": "bigint", "lat": "double", "lon": "double", "count": "bigint"},
    sort_by=("lat", "lon"),
)

WEATHER = Summary(
    "weather",
    {"year": "bigint", "condition": "string", "count": "bigint", "perc": "double"},
    sort_by=("condition",),
)

LOCATION = Summary(
    "location",
    {"year": "bigint", "location": "string", "count": "bigint", "perc": "double"},
    optional=("perc",),
    allowed={"location": ROAD_FEATURES},
)

SUMMARIES = (TOTALS, STATES, WEATHER, LOCATION)
