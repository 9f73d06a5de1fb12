"""Exact Jaccard self-join on word shingles, using prefix filtering with multiple global orderings.

Under any global ordering of shingles, two sufficiently similar sets share a shingle in their
prefixes. Candidates come from an inverted index of the prefixes under the first ordering, and must share
a prefix shingle under every other ordering before their full sets are compared (Rong et al., 2013).

`jaccard_join` returns every matching pair. Deduplication needs only the connected components, so it
skips pairs of documents that are already connected. That keeps the cost linear for large components:

1. Prune documents with too many exclusive shingles, and collapse identical sets into one node.
2. Compare each node with one pivot per prefix shingle. This connects most of each component.
3. Compare the rest exhaustively: nodes that share a prefix shingle but are not yet connected.

Shingles are compared by 64-bit hashes.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.llm.arrays import Ragged, hash_lowercase_words, mix64, shingles
from meterhouse.llm.documents import (
    DOC_KEY,
    wrap_in_struct,
    doc_id,
    key,
    sanitize_text,
    join_doc_results,
)
from meterhouse.llm.steps import checkpoint
from meterhouse.llm.tasks import Columns, map_partitions, text_slices
from meterhouse.operators.components import find_connected_components
from meterhouse.operators.joins import skew_join
from meterhouse.operators.reshape import with_pushdown_barrier

# Pivot rounds repeat while they halve the pending pairs and more than this many remain per posting.
_PAIRS_PER_POSTING = 8
# Edges contracted locally per block (about 100 MB) before the distributed connected components step.
_LINKS_PER_BLOCK = 1 << 20


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity settings. Sets of `shingle_words`-word shingles match at `percent` Jaccard similarity or above.

    `orders` is the number of global orderings used to filter candidates. It never changes the result.
    """

    shingle_words: int = 5
    percent: int = 75
    orders: int = 3

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100 or self.orders < 1:
            raise ValueError(
                "shingle_words and orders must be positive, and percent from 1 to 100"
            )

    def sets(self, texts: pa.Array) -> Ragged:
        """Return each text's sorted shingle set. Fewer than `shingle_words` words form a single shingle."""
        return shingles(hash_lowercase_words(texts), self.shingle_words).distinct()

    def slack(self, size: np.ndarray | int) -> np.ndarray | int:
        """Return how many of a set's `size` shingles a match may lack. The prefix length is one more."""
        return size * (100 - self.percent) // 100

    def suffices(self, overlap: Column, total_size: Column) -> Column:
        """Check whether two sets meet the threshold, given their intersection size and the sum of their sizes."""
        return 100 * overlap.cast("long") >= self.percent * (total_size - overlap)


class JaccardJoinResult(NamedTuple):
    """`members` maps each `doc_id` to its `class_id`, the smallest id with the same shingle set.

    `links` has one row per matching pair of classes: `class_id`, a larger `other_id`, and their `jaccard` similarity.
    """

    members: DataFrame
    links: DataFrame


def jaccard_join(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> JaccardJoinResult:
    """Find all matching pairs of distinct shingle sets, using the same rules as `near_duplicate_groups`.

    Exact duplicates aren't expanded, but a group of distinct, mutually similar texts yields a row for every pair.
    """
    members, profiles = _build_nodes(docs, similarity)
    classes = checkpoint(members.groupBy("node").agg(F.min("doc_id").alias("class_id")))
    postings = _build_postings(profiles).withColumn("main", F.lit(-1))
    edges = _links(
        _remaining_candidate_pairs(postings, similarity), profiles, similarity
    )
    class_edges = skew_join(
        skew_join(edges, classes.toDF("a", "one"), "a"), classes.toDF("b", "other"), "b"
    )
    endpoints = F.array_sort(F.array("one", "other"))
    return JaccardJoinResult(
        skew_join(members, classes, "node").select("doc_id", "class_id"),
        class_edges.select(
            endpoints[0].alias("class_id"), endpoints[1].alias("other_id"), "jaccard"
        ),
    )


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `component_size` for each document.

    Each connected component of the similarity graph takes its smallest `doc_id` as its id (null only if
    all are null). Words are split on ASCII whitespace, with A-Z lowercased. A text without words has an
    empty set and matches nothing, not even its duplicates. Other duplicate rows match each other.
    """
    members = _assign_groups(docs, similarity)
    groups = members.groupBy("group").agg(
        F.min("doc_id").alias("component_id"), F.count("*").alias("component_size")
    )
    return skew_join(members, groups, "group").select(
        "doc_id", "n_shingles", "component_id", "component_size"
    )


def without_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each component. Rows with the same id and text are deduplicated."""
    min_keys = (
        _assign_groups(docs, similarity)
        .groupBy("group")
        .agg(F.min(F.struct(*DOC_KEY)).alias("first"))
    )
    return (
        wrap_in_struct(docs, *key())
        .dropDuplicates(DOC_KEY)
        .join(min_keys.select("first.*"), DOC_KEY, "left_semi")
        .select("row.*")
    )


def _assign_groups(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's key, `doc_id` and `n_shingles`, with a `group` label identifying its component."""
    members, profiles = _build_nodes(docs, similarity)
    with_roots = skew_join(
        members, _connected_components(profiles, similarity), "node", "left"
    )
    return with_roots.select(
        *DOC_KEY,
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("root", "node").alias("group"),
    )


def _build_nodes(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each row with the `node` representing its set, and the node profiles from `_build_prefix_profiles`."""
    sets = _shingle_sets(docs.select(*key(), doc_id(), sanitize_text()), similarity)
    node_by_digest = (
        sets.dropna(subset="digest").groupBy("digest").agg(F.min("row").alias("node"))
    )
    node_by_digest = checkpoint(node_by_digest)
    nodes = (
        sets.withColumnRenamed("row", "node")
        .dropna(subset="digest")
        .join(node_by_digest, "node", "left_semi")
    )
    members = skew_join(sets.drop("shingles"), node_by_digest, "digest", "left")
    return members.withColumn("node", F.coalesce("node", "row")), checkpoint(
        _build_prefix_profiles(nodes, similarity)
    )


def _shingle_sets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each text's `row` id and set `size`, plus its `shingles` and their `digest` if a match is possible."""

    def compute_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in text_slices(batches):
            sets = similarity.sets(batch["text"])
            can_match = batch["own"].fill_null(0).to_numpy() <= similarity.slack(
                sets.lengths
            )
            candidates = sets.where(np.repeat(can_match, sets.lengths))
            digests = [
                hashlib.blake2b(row, digest_size=16).digest() if len(row) else None
                for row in candidates.rows()
            ]
            passthrough = {name: batch[name] for name in (*DOC_KEY, "doc_id")}
            yield passthrough | {
                "size": sets.lengths,
                "shingles": candidates.to_arrow(),
                "digest": digests,
            }

    with_counts = join_doc_results(
        texts, checkpoint(_count_exclusive_shingles(texts, similarity))
    )
    schema = "key_id long, key_text int, doc_id long, size long, shingles array<long>, digest binary"
    return checkpoint(
        map_partitions(with_counts, compute_sets, schema).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )


def _count_exclusive_shingles(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute `own`, a lower bound on the number of shingles exclusive to each document.

    A document is pruned once this count exceeds its slack, so it is enough to sample a fraction of
    the hash range slightly larger than the slack fraction.
    """
    max_hash = np.uint64(min(2**64 * (108 - similarity.percent) // 100, 2**64 - 1))

    def sample_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in text_slices(batches):
            sets = similarity.sets(batch["text"])
            yield {name: batch[name] for name in DOC_KEY} | {
                "shingles": sets.where(sets.values <= max_hash).to_arrow()
            }

    sets = map_partitions(
        texts, sample_shingles, "key_id long, key_text int, shingles array<long>"
    )
    by_shingle = sets.select(*DOC_KEY, F.explode("shingles").alias("shingle")).groupBy(
        "shingle"
    )
    by_shingle = by_shingle.agg(
        F.count("*").alias("holders"), *(F.min(name).alias(name) for name in DOC_KEY)
    )
    return (
        by_shingle.where("holders = 1").groupBy(*DOC_KEY).agg(F.count("*").alias("own"))
    )


def _build_prefix_profiles(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the `size`, `shared` shingles and prefixes of each node that could have a match.

    Shingles exclusive to one node sort first in every ordering and match nothing, so they only shorten the prefixes.
    The indexed `prefix` is sorted rarest first. The `further` orderings permute within ever wider frequency buckets.
    """
    node_shingles = nodes.select("node", "size", F.explode("shingles").alias("shingle"))
    frequencies = (
        node_shingles.groupBy("shingle")
        .agg(F.count("*").alias("frequency"))
        .where("frequency > 1")
    )
    shared = skew_join(node_shingles, frequencies, "shingle").groupBy("node", "size")
    shared = shared.agg(
        F.collect_list("shingle").alias("shared"),
        F.collect_list("frequency").alias("frequencies"),
    )
    candidates = shared.where(
        100 * F.size("shared").cast("long") >= similarity.percent * F.col("size")
    )

    def iter_prefixes(
        size: int, shared: np.ndarray, frequency: np.ndarray
    ) -> Iterator[np.ndarray]:
        prefix_length = similarity.slack(size) + 1 - (size - len(shared))
        for order in range(similarity.orders):
            buckets = np.frexp(frequency)[1] // order**2 if order else frequency
            yield shared[
                np.lexsort((mix64(shared.view(np.uint64) + np.uint64(order)), buckets))[
                    :prefix_length
                ]
            ]

    def compute_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            list_columns = (
                Ragged.from_arrow(batch[name]).rows()
                for name in ("shared", "frequencies")
            )
            prefixes = [
                list(row)
                for row in map(iter_prefixes, batch["size"].to_pylist(), *list_columns)
            ]
            passthrough = {name: batch[name] for name in ("node", "size", "shared")}
            yield passthrough | {
                "prefix": [row[0] for row in prefixes],
                "further": [row[1:] for row in prefixes],
            }

    schema = "node long, size long, shared array<long>, prefix array<long>, further array<array<long>>"
    return map_partitions(candidates, compute_profiles, schema)


def _build_postings(profiles: DataFrame) -> DataFrame:
    """Explode each indexed prefix to a row per `shingle`, with the `previous` one. Each node is its own `group`."""
    previous = F.array_prepend(
        F.slice("prefix", 1, F.size("prefix") - 1), F.lit(None).cast("long")
    )
    entries = F.arrays_zip(F.col("prefix").alias("shingle"), previous.alias("previous"))
    postings = profiles.select(
        "node", "size", F.size("shared").alias("n_shared"), F.posexplode(entries)
    )
    # Positional filter: if this is the first shingle two nodes share, each one's `room` bounds their overlap.
    postings = postings.select(
        "col.*", "node", "size", (F.col("n_shared") - F.col("pos")).alias("room")
    )
    return postings.withColumn("group", F.col("node"))


def _connected_components(
    profiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the component `root` of each `node` that is connected to a node with a smaller id."""
    postings = _build_postings(profiles)
    roots = postings.select("node", F.col("node").alias("root")).limit(0)
    pair_budget = _PAIRS_PER_POSTING * (
        profiles.agg(F.sum(F.size("prefix"))).first()[0] or 0
    )
    prev_pending_pairs = math.inf
    while True:
        # Pivot on the node with the fewest rarer shingles. It is the most central, e.g. the original of edited copies.
        pivot = F.min(
            F.struct(F.col("size") - F.col("room"), "node", "size", "room", "group")
        )
        pivots = postings.groupBy("shingle").agg(
            pivot.alias("other"), F.count("*").alias("nodes")
        )
        postings = skew_join(
            postings, pivots.where("nodes > 1").drop("nodes"), "shingle"
        ).where("node != other.node")
        postings = checkpoint(postings)
        roots = _merge_components(roots, _links(postings, profiles, similarity))
        postings, pending_pairs = _unresolved_postings(
            postings.drop("other"), roots, similarity
        )
        if not pair_budget < pending_pairs < prev_pending_pairs / 2:
            break
        prev_pending_pairs = pending_pairs
    if not pending_pairs:
        return roots
    return _merge_components(
        roots,
        _links(_remaining_candidate_pairs(postings, similarity), profiles, similarity),
    )


def _merge_components(roots: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Update the roots with new edges. Contracting each block to stars first saves passes over all the edges."""
    edges = new_edges.select("a", "b").union(roots)
    block_size = _LINKS_PER_BLOCK

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        endpoints = np.empty((2, 0), np.int64)
        for batch in batches:
            endpoints = np.hstack(
                [endpoints, [batch["a"].to_numpy(), batch["b"].to_numpy()]]
            )
            if endpoints.shape[1] >= block_size:
                yield _contract_to_stars(endpoints)
                endpoints = endpoints[:, :0]
        yield _contract_to_stars(endpoints)

    return find_connected_components(
        map_partitions(
            edges.coalesce(edges.count() // block_size + 1),
            contract_edges,
            "node long, root long",
        )
    )


def _contract_to_stars(endpoints: np.ndarray) -> Columns:
    """Map each node in the given edges to the smallest node connected to it, using hooking and pointer jumping."""
    nodes, indices = np.unique(endpoints, return_inverse=True)
    roots = np.arange(len(nodes))
    while (roots[indices[0]] != roots[indices[1]]).any():
        np.minimum.at(roots, roots[indices].max(axis=0), roots[indices].min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return {"node": nodes, "root": nodes[roots]}


def _unresolved_postings(
    postings: DataFrame, roots: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, float]:
    """Return the postings of shingles that span multiple groups, and the number of pairs left to compare.

    Each posting carries its `group` and the `main` group, which has the most postings for that shingle.
    """
    with_groups = skew_join(postings.drop("main"), roots, "node", "left")
    with_groups = with_groups.withColumn("group", F.coalesce("root", "node")).drop(
        "root"
    )
    counts = with_groups.groupBy("shingle", "group").agg(
        F.count("*").alias("count"),
        F.count_if(_requires_smaller_partner(similarity)).alias("cramped"),
    )
    sizes = (F.col(name).cast("decimal(13,0)") for name in ("count", "cramped"))
    total_pairs, pruned_pairs = (
        (F.sum(size) * F.sum(size) - F.sum(size * size)) / 2 for size in sizes
    )
    pending_pairs = (total_pairs - pruned_pairs).cast("double")
    unresolved = counts.groupBy("shingle").agg(
        F.max_by("group", "count").alias("main"), pending_pairs.alias("pairs")
    )
    unresolved = checkpoint(unresolved.where("pairs > 0"))
    return (
        checkpoint(skew_join(with_groups, unresolved.drop("pairs"), "shingle")),
        unresolved.agg(F.sum("pairs")).first()[0] or 0,
    )


def _requires_smaller_partner(similarity: SimilarityConfig) -> Column:
    """Check whether a posting's overlap bound (`room`) is too low to match a set of the same size.

    Two such postings can't match and are never paired. This avoids an all-pairs comparison of texts
    that share a template but otherwise differ too much.
    """
    return ~similarity.suffices(F.col("room"), 2 * F.col("size"))


def _remaining_candidate_pairs(
    postings: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Pair each posting outside its shingle's main group with every `other` posting not yet compared with it."""
    needs_smaller = _requires_smaller_partner(similarity)
    join_key = F.explode(
        F.when(needs_smaller, F.lit([False])).otherwise(F.lit([False, True]))
    ).alias("cramped")
    others = postings.select(
        "shingle",
        join_key,
        F.struct("node", "size", "room", "group", "previous").alias("other"),
    )
    pairs = skew_join(
        postings.where("group != main").withColumn("cramped", needs_smaller),
        others,
        ["shingle", "cramped"],
    )
    # Nodes with the same previous shingle were already paired on that shingle.
    return pairs.where(
        "(other.group = main OR other.node < node) AND (previous = other.previous) IS NOT TRUE"
    )


def _links(
    pairs: DataFrame, profiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Filter and verify the candidate pairs from the first ordering, and return the matching node pairs."""
    can_match = similarity.suffices(
        F.least("room", "other.room"), F.col("size") + F.col("other.size")
    )
    candidates = pairs.where(can_match & (F.col("group") != F.col("other.group")))
    node_cols = "node", "other.node"
    candidates = candidates.select(
        F.greatest(*node_cols).alias("a"), F.least(*node_cols).alias("b")
    )

    def with_profile(df: DataFrame, side: str, *columns: str) -> DataFrame:
        side_profiles = profiles.select(
            F.col("node").alias(side), F.struct(*columns).alias(f"of_{side}")
        )
        return skew_join(df, side_profiles, side)

    # Shuffle full shingle sets only with the pairs that pass the prefix filter under every ordering.
    with_prefixes = with_profile(
        with_profile(candidates.distinct(), "a", "further"),
        "b",
        "further",
        "size",
        "shared",
    )
    prefix_overlaps = F.zip_with("of_a.further", "of_b.further", F.arrays_overlap)
    filtered = with_prefixes.where(~F.array_contains(prefix_overlaps, False)).drop(
        "of_a"
    )
    overlap = F.size(F.array_intersect("of_a.shared", "of_b.shared")).alias("common")
    total_size = (F.col("of_a.size") + F.col("of_b.size")).alias("sizes")
    with_overlap = with_profile(filtered, "a", "size", "shared").select(
        "a", "b", overlap, total_size
    )
    matches = with_pushdown_barrier(with_overlap, "common").where(
        similarity.suffices(F.col("common"), F.col("sizes"))
    )
    return checkpoint(
        matches.selectExpr("a", "b", "common / (sizes - common) AS jaccard")
    )
