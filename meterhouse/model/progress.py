"""Track which version of the core readings the stored facts reflect."""

from typing import NamedTuple

from meterhouse.schemas import READINGS
from meterhouse.sources.warehouse import Warehouse

# Write-ahead log: each merge into the readings first appends the device hours it is about to change.
TOUCHED_HOURS_TABLE = "live.touched_hours"


class Progress(NamedTuple):
    """A version of the readings: source fingerprint (`origin`), `load` version and latest `TOUCHED_HOURS_TABLE` version.

    Readings read directly from the source have only an origin.
    """

    origin: str = ""
    load: int = 0
    merge: int = 0

    @classmethod
    def of_readings(cls, warehouse: Warehouse) -> "Progress":
        """Return the current version of the core readings."""
        load = warehouse.core(READINGS).load()
        merges = warehouse.table(TOUCHED_HOURS_TABLE).writes()
        return cls(load.label, load.version, merges[-1].version if merges else 0)

    @classmethod
    def of_facts(cls, warehouse: Warehouse) -> "Progress":
        """Return the version of the readings that the stored facts reflect."""
        origin, *versions = (warehouse.facts().latest_label() or "").split("-")
        return cls(origin, *map(int, versions))

    @property
    def label(self) -> str:
        """The label for a fact table write that reflects this version."""
        return "-".join(map(str, self))

    def descends_from(self, earlier: "Progress") -> bool:
        """Return whether this version differs from `earlier` only by merges."""
        return (
            self.load == earlier.load
            if earlier.load
            else self.origin == earlier.origin != ""
        )
