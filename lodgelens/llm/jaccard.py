"""An exact Jaccard self-join on word shingles, using a grouped prefix join (Bouros, Ge and Mamoulis 2012).

1. Sort every set in the same global order, rarest shingles first. Two similar sets must share some of their
   leading shingles (their prefixes).
2. Group sets with the same size and prefix, and build the inverted index over groups only.
3. Assign groups that share a prefix shingle to a bucket keyed by their smallest group id. Near duplicates share
   many shingles but few buckets, so each text is replicated only a few times and candidate pairs are never
   materialised as rows. Prefixes are slightly longer than a one-shingle overlap requires (Wang, Li and Feng 2012),
   which lets each group skip the buckets it overlaps least.
4. Filter the group pairs in each bucket, expand the remaining candidates and verify their members. Large
   buckets are split into blocks, and each pair of blocks forms a tile that is processed by one task.
5. Emit link counts and a spanning forest per tile, then merge the forests into connected components.

Shingles are compared by 64-bit hashes, and sets are identified by 128-bit digests.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgelens.functions.columns import unique_column_name
from lodgelens.llm.components import connected_components
from lodgelens.llm.documents import DOCUMENT_KEY, document_key, text_of
from lodgelens.llm.tasks import Columns, map_batches, sum_over_partitions
from lodgelens.llm.words import Words, distinct, rolling_hashes
from lodgelens.operators.joins import join_lookup, join_salted
from lodgelens.sources.workspace import checkpoint

# Target shingles per block, and a per-member overhead in shingles that also bounds the members per block.
_BLOCK_SHINGLES, _MEMBER_SHINGLES = 250_000, 400

# Fraction of its minimum overlap with a similar set that a set may ignore by skipping buckets.
_SLACK_FRACTION = Fraction(1, 64)

_MATRIX_CELLS = 2**22


def cluster_by_jaccard(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    counters: int = 2**21,
    block_shingles: int = _BLOCK_SHINGLES,
) -> DataFrame:
    """Link documents with a shingle Jaccard similarity of at least ``threshold``, and find the connected components.

    Text is split on ASCII whitespace, with A to Z lowercased. A text shorter than a shingle counts as one
    shingle; a text with no words has no shingles and no links. For each input row, returns ``doc`` (the key),
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component), ``n_links`` (the number of
    other rows directly linked to it) and ``is_first``, which flags the component's representative document.

    Duplicate rows link to each other, and rows that share only an id are distinct documents. Null ids link
    normally but sort last when choosing the component id. Shingle frequencies are estimated with ``counters`` hash
    buckets to find the rare ones; like ``block_shingles``, this affects performance but never the result.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and a shingle must have a word"
        )
    texts = docs.select(document_key().alias("doc"), text_of().alias("text"))
    frequencies = docs.sparkSession.sparkContext.broadcast(
        _count_shingle_frequencies(texts, shingle_words, counters)
    )
    join = _PrefixJoin(
        shingle_words, Fraction(str(threshold)).limit_denominator(10**6), frequencies
    )

    schema = f"doc {DOCUMENT_KEY}, digest binary, size long, prefix array<long>"
    signatures = checkpoint(
        map_batches(texts, join.describe, schema).withColumn(
            "group", F.xxhash64("size", "prefix")
        )
    )
    sets = checkpoint(
        signatures.filter("size > 0")
        .groupBy("digest", "group", "size")
        .agg(
            F.expr("min(struct(doc.id IS NULL AS unnamed, doc)) AS first"),
            F.count("*").alias("copies"),
        )
    )
    tiles = _build_tiles(
        texts, sets, _assign_buckets(signatures, sets, join.threshold), block_shingles
    )
    grouped_tiles = tiles.groupBy("bucket", "low", "high")
    links = checkpoint(
        grouped_tiles.applyInArrow(
            lambda tile: join.verify(tile), "a binary, b binary, links long"
        )
    )
    return _assign_clusters(signatures, sets, links)


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep the row with the smallest id in each ``cluster_by_jaccard`` component, with its columns unchanged."""
    key = unique_column_name(docs, "_doc")
    representatives = (
        cluster_by_jaccard(docs, **options)
        .filter("is_first")
        .select(F.col("doc").alias(key))
        .distinct()
    )
    return (
        docs.withColumn(key, document_key())
        .dropDuplicates([key])
        .join(representatives, key, "left_semi")
        .drop(key)
    )


def _count_shingle_frequencies(
    texts: DataFrame, shingle_words: int, counters: int
) -> np.ndarray:
    """Return shingle document frequencies, summed over the shingles that hash to the same counter."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(counters, np.int64)
        for batch in batches:
            np.add.at(
                counts,
                np.concatenate(_shingle_sets(batch["text"], shingle_words)) % counters,
                1,
            )
        return counts

    counts = sum_over_partitions(texts.select("text"), count_partition, counters)
    return np.minimum(counts - counts.min(), 2**32 - 1).astype(np.uint32)


def _assign_buckets(
    signatures: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return a ``(group, bucket)`` row for every bucket in which a group must be compared."""
    groups = checkpoint(signatures.select("group", "size", "prefix").distinct())
    postings = groups.select("group", "size", F.explode("prefix").alias("shingle"))
    passes_size_filter = (
        F.min("size") * threshold.denominator >= F.max("size") * threshold.numerator
    )
    shingles = postings.groupBy("shingle").agg(
        F.min("group").alias("bucket"),
        F.count("*").alias("holders"),
        passes_size_filter.alias("alike_in_size"),
    )
    shared_shingles = shingles.filter(
        "holders > 2 OR holders = 2 AND alike_in_size"
    ).drop("alike_in_size")
    bucketed_postings = join_salted(
        postings, shared_shingles, ["shingle"], "inner", fact_count="holders"
    )
    overlap_window = Window.partitionBy("group", "size").orderBy("count", "bucket")
    overlaps = bucketed_postings.groupBy("group", "size", "bucket").count()
    overlaps = overlaps.withColumn("so_far", F.sum("count").over(overlap_window))
    slack = threshold * _SLACK_FRACTION
    required_buckets = overlaps.filter(
        F.col("so_far") * slack.denominator > F.col("size") * slack.numerator
    )
    multi_member_groups = sets.groupBy("group").count().filter("count > 1")
    return required_buckets.select("group", "bucket").union(
        multi_member_groups.select("group", "group")
    )


def _build_tiles(
    texts: DataFrame, sets: DataFrame, buckets: DataFrame, block_shingles: int
) -> DataFrame:
    """Replicate one text per set to each of its tiles. A tile is a ``(low, high)`` block pair within a bucket."""
    per_group = buckets.groupBy("group").agg(F.collect_set("bucket").alias("buckets"))
    candidates = join_lookup(
        sets.withColumn("doc", F.col("first.doc")).drop("first"),
        per_group,
        ["group"],
        "inner",
    )
    members = checkpoint(
        candidates.withColumn("bucket", F.explode("buckets")).drop("buckets")
    )

    n_blocks = F.least(
        F.ceil(F.sum(F.col("size") + _MEMBER_SHINGLES) / block_shingles), F.count("*")
    )
    sizes = members.groupBy("bucket").agg(
        n_blocks.alias("blocks"), F.count("*").alias("members")
    )
    assignments = (
        join_lookup(
            members,
            sizes.filter("members > 1"),
            ["bucket"],
            "inner",
            fact_count="members",
        )
        .groupBy("doc", "digest", "group", "copies")
        .agg(F.collect_list(F.struct("bucket", "blocks")).alias("visits"))
    )
    candidate_texts = checkpoint(
        texts.dropDuplicates(["doc"]).join(assignments.hint("merge"), "doc")
    )
    return (
        candidate_texts.select(
            "digest",
            "group",
            "copies",
            "text",
            F.expr("visits.bucket AS buckets"),
            F.inline("visits"),
        )
        .withColumn("block", F.pmod(F.xxhash64("digest"), "blocks"))
        .withColumn("other", F.expr("explode(sequence(0, blocks - 1))"))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
    )


def _assign_clusters(
    signatures: DataFrame, sets: DataFrame, links: DataFrame
) -> DataFrame:
    """Resolve the links between distinct sets into components, and join them back to one row per document."""
    roots = connected_components(links).withColumnRenamed("node", "digest")
    counts = links.groupBy(F.col("a").alias("digest")).agg(
        F.sum("links").alias("links")
    )
    linked = checkpoint(
        join_lookup(sets, roots.join(counts, "digest"), ["digest"], "inner")
    )
    representatives = linked.groupBy("root").agg(
        F.min("first").alias("leader"), F.count("*").alias("members")
    )
    clustered = join_lookup(
        linked, representatives, ["root"], "inner", fact_count="members"
    ).select("digest", "leader", "links")
    per_set = join_lookup(sets, clustered, ["digest"]).selectExpr(
        "digest",
        "copies",
        "coalesce(leader, first).doc AS leader",
        "copies - 1 + coalesce(links, 0) AS n_links",
    )
    # Empty sets get a null join key, which is spread across partitions and never matches.
    keyed = signatures.selectExpr("doc", "size", "IF(size > 0, digest, NULL) AS digest")
    return join_lookup(
        keyed, per_set.filter("n_links > 0"), ["digest"], fact_count="copies"
    ).selectExpr(
        "doc",
        "doc.id AS doc_id",
        "size AS n_shingles",
        "coalesce(leader, doc).id AS component_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(leader, doc) = doc AS is_first",
    )


@dataclass(frozen=True)
class _PrefixJoin:
    """The join's signature and verification kernels, which must use the same shingle ordering."""

    shingle_words: int
    threshold: Fraction
    frequencies: Broadcast

    def prefix(self, shingles: np.ndarray) -> np.ndarray:
        """Return enough of the rarest shingles that two similar sets share more of them than their combined slack."""
        counts = self.frequencies.value
        size = len(shingles)
        slack = math.floor(size * (1 + self.threshold) * _SLACK_FRACTION)
        length = size - math.ceil(size * self.threshold) + slack + 1
        return shingles[
            np.argsort(counts[shingles % len(counts)], kind="stable")[:length]
        ]

    def describe(self, batch: pa.RecordBatch) -> Columns:
        sets = _shingle_sets(batch["text"], self.shingle_words)
        return {
            "doc": batch["doc"],
            "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
            "size": [len(shingles) for shingles in sets],
            "prefix": [self.prefix(shingles) for shingles in sets],
        }

    def verify(self, tile: pa.Table) -> pa.Table:
        """Return each linked set ``a`` in a tile, with its tile-local component root ``b`` and ``links`` count."""
        sets = _shingle_sets(tile["text"], self.shingle_words)
        _, first_rows, group_idx = np.unique(
            tile["group"].to_numpy(), return_index=True, return_inverse=True
        )
        pairs = self._group_pairs(
            [sets[row] for row in first_rows], tile.take(first_rows)
        )[np.ix_(group_idx, group_idx)]
        sides = (
            np.arange(len(sets))
            if tile["low"][0] == tile["high"][0]
            else tile["block"].to_numpy()
        )
        pairs &= sides[:, None] != sides

        rows = np.flatnonzero(pairs.any(axis=1))
        candidates = [sets[row] for row in rows]
        links = pairs[np.ix_(rows, rows)] & self._is_enough(
            _pairwise_intersection_sizes(candidates), candidates
        )
        linked = np.flatnonzero(links.any(axis=1))
        digests = tile["digest"].take(rows)
        counts = links @ tile["copies"].to_numpy()[rows]
        return pa.table(
            {
                "a": digests.take(linked),
                "b": digests.take(_component_roots(links)[linked]),
                "links": counts[linked],
            }
        )

    def _group_pairs(self, sets: list[np.ndarray], groups: pa.Table) -> np.ndarray:
        """Return a mask of the group pairs that pass the size and prefix filters and share no earlier bucket."""
        prefixes = [self.prefix(shingles) for shingles in sets]
        prefix_overlaps = _pairwise_intersection_sizes(prefixes)
        sizes = np.array([len(shingles) for shingles in sets])
        suffix_sizes = sizes - [len(prefix) for prefix in prefixes]
        max_overlaps = np.minimum(
            prefix_overlaps + np.maximum.outer(suffix_sizes, suffix_sizes),
            np.minimum.outer(sizes, sizes),
        )
        current_bucket = groups["bucket"][0].as_py()
        earlier_buckets = [
            np.array([b for b in buckets if b < current_bucket], np.int64)
            for buckets in groups["buckets"].to_pylist()
        ]
        return (
            (prefix_overlaps > 0)
            & self._is_enough(max_overlaps, sets)
            & (_pairwise_intersection_sizes(earlier_buckets) == 0)
        )

    def _is_enough(self, overlaps: np.ndarray, sets: list[np.ndarray]) -> np.ndarray:
        sizes = np.array([len(shingles) for shingles in sets], np.int64)
        unions = np.add.outer(sizes, sizes) - overlaps
        return (
            overlaps * self.threshold.denominator >= unions * self.threshold.numerator
        )


def _shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order."""
    words = Words.of(texts, lower=True)
    hashes = words.hashes()
    shingles = rolling_hashes(hashes, shingle_words).view(np.int64)
    return [
        (
            distinct(shingles[start : end - shingle_words + 1])
            if end - start >= shingle_words
            else rolling_hashes(hashes[start:end], end - start).view(np.int64)
            ^ (end - start)
        )
        for start, end in pairwise(words.bounds.tolist())
    ]


def _pairwise_intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute the intersection size of every pair of sets by multiplying indicator matrices of the shared values."""
    sizes = [len(values) for values in sets]
    overlaps = np.zeros((len(sets), len(sets)), np.int64)
    if not any(sizes):
        return overlaps
    order = np.argsort(values := np.concatenate(sets))
    adjacent_equal = values[order[1:]] == values[order[:-1]]
    equals_prev = np.append(False, adjacent_equal)
    equals_next = np.append(adjacent_equal, False)
    set_idx = np.repeat(np.arange(len(sets)), sizes)[order[equals_prev | equals_next]]
    columns = np.cumsum(~equals_prev[equals_prev | equals_next]) - 1

    n_columns = columns.max(initial=-1) + 1
    chunk_width = _MATRIX_CELLS // len(sets)
    for offset in range(0, n_columns, chunk_width):
        start, end = np.searchsorted(columns, [offset, offset + chunk_width])
        indicator = np.zeros(
            (len(sets), min(chunk_width, n_columns - offset)), np.float32
        )
        indicator[set_idx[start:end], columns[start:end] - offset] = 1
        overlaps += (indicator @ indicator.T).astype(np.int64)
    np.fill_diagonal(overlaps, sizes)
    return overlaps


def _component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest row index in each row's connected component, given a symmetric adjacency matrix."""
    roots = np.full(len(adjacency), -1)
    for root in range(len(adjacency)):
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
