"""Tables that compact incrementally to keep reads cheap as micro-batches accumulate."""

from collections import Counter
from collections.abc import Sequence
from itertools import count

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterhouse.sources.tables import FileGroup, Table, Commit
from meterhouse.sources.warehouse import Warehouse

# Number of file groups in the same day and tier that triggers compaction into one group in the next tier.
COMPACTION_THRESHOLD = 4


class StreamTable(Table):
    """A table whose only writer is one running stream. Its key, if any, must include any time column.

    Each day's newest file groups are merged by tiered compaction while the stream runs. This keeps
    versions per key and files per day low, rewrites each row a logarithmic number of times, and
    prevents a few late-arriving rows from triggering a rewrite of most of their daily partition.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        key: Sequence[str] = (),
        day_of: str | None = None,
    ):
        super().__init__(warehouse.table(name).folder, key, day_of)
        self._known_writes, self._free_versions = super().writes(), count(
            super()._next_version()
        )

    def writes(self) -> list[Commit]:
        return self._known_writes

    def _next_version(self) -> int:
        return next(self._free_versions)

    def _publish(
        self, commit: Commit, schema: StructType, file_groups: Sequence[FileGroup]
    ) -> None:
        super()._publish(commit, schema, file_groups)
        self._known_writes.append(commit)
        if full_tiers := _get_highest_full_tiers(file_groups):
            groups_to_compact = [
                group
                for group in file_groups
                if group.tier <= full_tiers.get(group.day, -1)
            ]
            merged_df = self._merged(
                groups_to_compact, groups_to_compact, F.lit(True)
            ).select(*schema.names)
            compaction_commit = Commit(self._store(merged_df), commit.kind, "")
            new_groups = [
                group._replace(tier=full_tiers[group.day] + 1)
                for group in self._parts_of(compaction_commit.version)
            ]
            self._publish(
                compaction_commit,
                schema,
                [group for group in file_groups if group not in groups_to_compact]
                + new_groups,
            )


def _get_highest_full_tiers(file_groups: Sequence[FileGroup]) -> dict[str, int]:
    """Return each day's highest tier that has reached the compaction threshold. Lower tiers hold newer rows."""
    tier_sizes = Counter((group.tier, group.day) for group in file_groups)
    return {
        day: tier
        for (tier, day), size in sorted(tier_sizes.items())
        if size >= COMPACTION_THRESHOLD
    }
