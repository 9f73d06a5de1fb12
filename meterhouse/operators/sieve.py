"""Semi and anti joins that prefilter a large table so that only candidate matches are shuffled.

The keys are hashed into a bounded-size Bloom filter that is sent to every task. Candidates are then
joined exactly, so false positives cost time but never change the result. Key comparison is null-safe.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.operators.joins import skew_join
from meterhouse.operators.reshape import with_pushdown_barrier, union_all

# Below this count, broadcasting the keys is cheaper than building a filter.
MIN_KEYS = 10_000
# Maximum number of 64-bit slots in the filter. Each key sets a few bits in a single slot.
MAX_SLOTS = 1 << 22
_KEYS_PER_SLOT, _BITS_PER_KEY = 4, 4


def semi_join_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match `keys` on all of its columns. `keys` is read several times."""
    candidates, _ = _split_by_hash_filter(rows, keys)
    return skew_join(candidates, keys, keys.columns, "left_semi", nulls_match=True)


def anti_join_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows with no match in `keys`, the complement of `semi_join_keys`. `rows` is read twice."""
    candidates, non_candidates = _split_by_hash_filter(rows, keys)
    unmatched = skew_join(candidates, keys, keys.columns, "left_anti", nulls_match=True)
    return unmatched if non_candidates is None else non_candidates.union(unmatched)


def _split_by_hash_filter(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into candidates and definite non-matches. Mismatched types hash differently, so skip the filter."""
    if (
        keys.dtypes != rows.select(*keys.columns).dtypes
        or (key_count := keys.count()) < MIN_KEYS
    ):
        return rows, None
    key_hash = F.xxhash64(*keys.columns)
    might_match = _build_hash_filter(
        keys.select(key_hash.alias("_hash")),
        min(key_count // _KEYS_PER_SLOT + 1, MAX_SLOTS),
    )
    rows = with_pushdown_barrier(rows.withColumn("_hash", key_hash), "_hash")
    return rows.where(might_match).drop("_hash"), rows.where(~might_match).drop("_hash")


def _build_hash_filter(keys: DataFrame, num_slots: int) -> Column:
    """Build a Bloom filter predicate on `_hash` that is true for every hash in `keys`."""
    key_hash = F.col("_hash")
    slot = (F.shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % num_slots).cast("int")
    bit_positions = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    bit_masks = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bit_masks)
    slot_masks = union_all(
        [
            keys.select(slot.alias("id"), mask.alias("bits")),
            keys.sparkSession.range(num_slots),
        ]
    )
    slot_masks = slot_masks.groupBy("id").agg(
        F.coalesce(F.bit_or("bits"), F.lit(0)).alias("bits")
    )
    bitset = slot_masks.agg(
        F.sort_array(F.collect_list(F.struct("id", "bits")))["bits"]
    ).scalar()
    return F.get(bitset, slot).bitwiseAND(mask).eqNullSafe(mask)
