"""Remove passages that already appear in an earlier document, using seed-and-extend matching.

1. Winnowing (Schleimer et al. 2003) assigns each window of words an anchor: the shorter n-gram within it that
   has the minimum hash. Identical windows have identical anchors, yet only a few percent of words start one.
2. Each occurrence of an anchor is joined to the anchor's first occurrence in the corpus. The number of seeds is
   therefore linear in the number of occurrences rather than quadratic.
3. The words around the first occurrence are joined to the later document, where the seed is extended in both
   directions. A match that is at least one window long is a duplicate.
4. A window that differs from the first occurrence of its anchor may still match a later one. These few windows
   are compared in full, and each is a duplicate in all but the first document that contains it.

Words are compared by 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.llm.documents import (
    DOCUMENT_KEY,
    join_document_results,
    document_key,
    text_of,
    expand_struct,
)
from lodgelens.llm.tasks import (
    Columns,
    to_numpy_arrays,
    make_arrow_udf,
    map_batches,
    offsets_to_parent_indices,
)
from lodgelens.llm.words import Words, rolling_hashes, runs
from lodgelens.operators.joins import join_salted
from lodgelens.sources.workspace import checkpoint

# Source words are fetched in blocks, so each block of a heavily duplicated document is extracted only once.
_BLOCK_WORDS = 256

_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


@dataclass(frozen=True)
class _Winnowing:
    window: int
    anchor: int

    def __post_init__(self) -> None:
        if not 0 < self.anchor <= self.window:
            raise ValueError(
                "an anchor must have at least one word and fit into the window"
            )

    @property
    def slack(self) -> int:
        """Maximum offset, in words, of an anchor from the start of its window."""
        return self.window - self.anchor

    def anchors(self, word_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and hash of each window's anchor. Ties resolve to the leftmost position."""
        hashes = rolling_hashes(word_hashes, self.anchor)
        rolling_min = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while width <= self.slack:
            step = min(width, self.slack + 1 - width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        starts = (rolling_min & 0xFFFFFFFF).astype(np.int64)
        return starts, hashes[starts].view(np.int64)


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 50, anchor: int = 16
) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that also appears in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalisation, always against the input texts. Adds
    ``n_words`` (before removal), ``n_removed`` and ``repeats``, the maximal removed spans as word positions
    ``[start, end)``. The remaining text keeps its formatting. ``anchor`` is the seed length; it affects
    performance but never the result.

    Rows that share an id are not deduplicated against each other. Rows with a null id are excluded from
    matching. A null text stays null.
    """
    results_df, result_col = _with_dedup_results(docs, _Winnowing(window, anchor))
    return expand_struct(results_df, F.col(result_col)).drop(result_col)


def without_repeats(docs: DataFrame, window: int = 50, anchor: int = 16) -> DataFrame:
    """Deduplicate like ``remove_duplicate_substrings``, but add no columns and drop documents that lose every word."""
    results_df, result_col = _with_dedup_results(docs, _Winnowing(window, anchor))
    result = F.col(result_col)
    return (
        results_df.filter((result.n_removed == 0) | (result.n_removed < result.n_words))
        .withColumn("text", result.text)
        .drop(result_col)
    )


def _with_dedup_results(
    docs: DataFrame, winnowing: _Winnowing
) -> tuple[DataFrame, str]:
    """Add the deduplication results as a struct column, and return the DataFrame and that column's name."""
    joined_df, result_col = join_document_results(
        docs, document_key(), _find_duplicate_spans(docs, winnowing), "spans"
    )
    return_type = "struct<text: string, n_words: long, n_removed: long, repeats: array<struct<start: int, end: int>>>"
    text = F.when(F.col("text").isNotNull(), text_of())
    result = make_arrow_udf(docs.sparkSession, _cut, return_type)(
        text, F.col(result_col)["start"], F.col(result_col)["end"]
    )
    return joined_df.withColumn(result_col, result), result_col


def _find_duplicate_spans(docs: DataFrame, winnowing: _Winnowing) -> DataFrame:
    """Return the maximal duplicate ``spans`` for each ``doc`` that has a seed."""
    texts = docs.filter(F.col("doc_id").isNotNull()).select(
        document_key().alias("doc"), text_of().alias("text")
    )
    seeds = _find_seed_matches(texts, winnowing)
    texts = texts.dropDuplicates(["doc"])
    excerpts = _gather_seed_excerpts(texts, seeds, winnowing)
    fields = "starts array<int>, ends array<int>, open array<int>, anchors array<long>, windows array<long>"
    matches = checkpoint(
        map_batches(
            texts.join(excerpts, "doc"),
            partial(_extend_seed_batch, winnowing),
            f"doc {DOCUMENT_KEY}, {fields}",
        )
    )

    # Join each unresolved window back to its first document only. Later copies, however many, need no lookup rows.
    unresolved_windows = matches.select(
        "doc.id", F.inline(F.arrays_zip("anchors", "windows"))
    )
    first_occurrences = unresolved_windows.groupBy("anchors", "windows").agg(
        F.min("id").alias("holder")
    )
    first_seen = first_occurrences.groupBy("holder").agg(
        F.collect_list("windows").alias("new")
    )
    joined_df = (
        matches.drop("anchors")
        .withColumn("holder", F.col("doc.id"))
        .join(first_seen, "holder", "left")
    )
    schema = f"doc {DOCUMENT_KEY}, spans array<struct<start: int, end: int>>"
    return map_batches(joined_df, partial(_merge, winnowing), schema)


def _find_seed_matches(texts: DataFrame, winnowing: _Winnowing) -> DataFrame:
    """Pair each later occurrence (``doc``, ``at``) of an anchor shared across documents with its ``first`` one."""
    # Hashing the texts twice is cheaper than persisting every anchor.
    occurrences = map_batches(
        texts, partial(_winnow, winnowing), f"anchor long, doc {DOCUMENT_KEY}, at int"
    )
    location = F.struct("doc", "at")
    anchors = occurrences.groupBy("anchor").agg(
        F.min(location).alias("first"),
        F.max("doc.id").alias("last_id"),
        F.count("*").alias("holders"),
    )
    seeds = join_salted(
        occurrences,
        anchors.filter("first.doc.id < last_id"),
        ["anchor"],
        "inner",
        fact_count="holders",
    )
    return seeds.filter(location != F.col("first")).select("doc", "at", "first")


def _gather_seed_excerpts(
    texts: DataFrame, seeds: DataFrame, winnowing: _Winnowing
) -> DataFrame:
    """Collect the seeds of each ``doc`` along with the source word hashes that their windows can cover."""
    source = F.col("first.doc").alias("source")
    block = F.expr(f"int(first.at DIV {_BLOCK_WORDS}) AS block")
    seed_pairs = F.collect_set(
        F.struct("at", F.col("first.at").alias("source_at"))
    ).alias("seeds")
    requests = checkpoint(seeds.groupBy("doc", source, block).agg(seed_pairs))

    required_blocks = requests.groupBy(F.col("source").alias("doc")).agg(
        F.collect_set("block").alias("blocks")
    )
    schema = f"source {DOCUMENT_KEY}, block int, offset int, words binary"
    blocks = map_batches(
        texts.join(required_blocks, "doc"),
        partial(_extract_source_blocks, winnowing),
        schema,
    )
    joined_df = join_salted(requests, blocks, ["source", "block"], "inner")

    start = F.greatest(
        F.array_min("seeds.source_at") - winnowing.slack, F.col("offset")
    )
    length = F.array_max("seeds.source_at") + winnowing.window - start
    excerpt = F.struct(
        F.expr("source.id < doc.id AS earlier"),
        F.substring("words", (start - F.col("offset")) * 8 + 1, length * 8).alias(
            "words"
        ),
        start.alias("first"),
        F.col("seeds.at").alias("at"),
        F.col("seeds.source_at").alias("source_at"),
    )
    return joined_df.groupBy("doc").agg(F.collect_list(excerpt).alias("excerpts"))


def _winnow(winnowing: _Winnowing, batch: pa.RecordBatch) -> Columns:
    words = Words.of(batch["text"])
    windows, offsets = words.run_starts(winnowing.window)
    starts, hashes = winnowing.anchors(words.hashes())
    is_new_anchor = np.diff(starts[windows], prepend=-1) != 0
    windows = windows[is_new_anchor]
    rows = offsets_to_parent_indices(offsets)[is_new_anchor]
    return {
        "anchor": hashes[windows],
        "doc": batch["doc"].take(rows),
        "at": starts[windows] - words.bounds[rows],
    }


def _extract_source_blocks(winnowing: _Winnowing, batch: pa.RecordBatch) -> Columns:
    rows, blocks, offsets, contents = [], [], [], []
    for row, (word_hashes, block_ids) in enumerate(
        zip(_word_hashes(batch), batch["blocks"].to_pylist(), strict=True)
    ):
        for block in block_ids:
            rows.append(row)
            blocks.append(block)
            offsets.append(max(0, block * _BLOCK_WORDS - winnowing.slack))
            contents.append(
                word_hashes[
                    offsets[-1] : (block + 1) * _BLOCK_WORDS + winnowing.window
                ].tobytes()
            )
    return {
        "source": batch["doc"].take(rows),
        "block": blocks,
        "offset": offsets,
        "words": contents,
    }


def _extend_seed_batch(winnowing: _Winnowing, batch: pa.RecordBatch) -> Columns:
    """Return each document's matches and its unresolved (``open``) windows, which have a seed but lie in no match."""
    output = {"starts": [], "ends": [], "open": [], "anchors": [], "windows": []}
    for word_hashes, excerpts in zip(
        _word_hashes(batch), batch["excerpts"].to_pylist(), strict=True
    ):
        spans = {
            span
            for excerpt in excerpts
            if excerpt["earlier"]
            for span in _extend_seeds(word_hashes, excerpt)
        }
        matches = [
            (start, end) for start, end in spans if end - start >= winnowing.window
        ]
        starts, ends = np.array(matches, np.int32).reshape(-1, 2).T

        anchor_starts, anchors = winnowing.anchors(word_hashes)
        is_seed = np.zeros(len(word_hashes), bool)
        is_seed[[pos for excerpt in excerpts for pos in excerpt["at"]]] = True
        is_matched = _coverage_mask(len(anchors), starts, ends - winnowing.window + 1)
        unresolved = np.flatnonzero(is_seed[anchor_starts] & ~is_matched).astype(
            np.int32
        )
        window_hashes = rolling_hashes(word_hashes, winnowing.window)[unresolved].view(
            np.int64
        )
        for column, values in zip(
            output.values(),
            (starts, ends, unresolved, anchors[unresolved], window_hashes),
            strict=True,
        ):
            column.append(values)
    return {"doc": batch["doc"], **output}


def _extend_seeds(word_hashes: np.ndarray, excerpt: dict) -> Iterator[tuple[int, int]]:
    """Extend each seed to the nearest mismatch on either side. Seeds with the same alignment share one comparison."""
    source_hashes = np.frombuffer(excerpt["words"], np.uint64)
    seeds = np.array(excerpt["at"])
    shifts = seeds - excerpt["source_at"] + excerpt["first"]
    seeds_by_shift: dict[int, list[int]] = {}
    for shift, seed in zip(shifts.tolist(), seeds.tolist(), strict=True):
        seeds_by_shift.setdefault(shift, []).append(seed)
    for shift, aligned_seeds in seeds_by_shift.items():
        low = max(0, shift)
        high = min(len(word_hashes), shift + len(source_hashes))
        mismatches = low + np.flatnonzero(
            word_hashes[low:high] != source_hashes[low - shift : high - shift]
        )
        boundaries = np.concatenate([[low - 1], mismatches, [high]])
        end_indices = np.searchsorted(boundaries, aligned_seeds)
        yield from zip(
            (boundaries[end_indices - 1] + 1).tolist(),
            boundaries[end_indices].tolist(),
            strict=True,
        )


def _merge(winnowing: _Winnowing, batch: pa.RecordBatch) -> Columns:
    """Merge each document's matches and previously seen unresolved windows into maximal duplicate spans."""
    spans = []
    columns = (
        to_numpy_arrays(batch[name])
        for name in ("starts", "ends", "open", "windows", "new")
    )
    for starts, ends, unresolved_starts, window_hashes, first_seen in zip(
        *columns, strict=True
    ):
        duplicate_starts = unresolved_starts[~np.isin(window_hashes, first_seen)]
        starts = np.append(starts, duplicate_starts)
        ends = np.append(ends, duplicate_starts + winnowing.window)
        spans.append(
            list(
                zip(
                    *runs(_coverage_mask(ends.max(initial=0), starts, ends)),
                    strict=True,
                )
            )
        )
    return {"doc": batch["doc"], "spans": pa.array(spans, _SPANS)}


def _cut(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    """Remove the duplicate spans and their trailing whitespace from each text."""
    words = Words.of(texts)
    n_words = words.counts
    n_removed = np.zeros(len(texts), np.int64)
    deduped_texts = texts.cast(pa.binary()).to_pylist()
    spans = [[] for _ in range(len(texts))]
    for row, (row_starts, row_ends) in enumerate(
        zip(to_numpy_arrays(starts), to_numpy_arrays(ends), strict=True)
    ):
        if len(row_starts):
            is_duplicate = _coverage_mask(n_words[row], row_starts, row_ends)
            n_removed[row], spans[row] = is_duplicate.sum(), list(
                zip(*runs(is_duplicate), strict=True)
            )
            word_starts = words.starts[words.bounds[row] : words.bounds[row + 1]]
            offsets = np.append(word_starts, words.ends[words.bounds[row + 1] - 1])
            parts = (
                words.data[offsets[start] : offsets[end]]
                for start, end in zip(*runs(~is_duplicate), strict=True)
            )
            deduped_texts[row] = b"".join(parts).rstrip()
    columns = [
        pa.array(deduped_texts, pa.binary()).cast(pa.string()),
        n_words,
        n_removed,
        pa.array(spans, _SPANS),
    ]
    return pa.StructArray.from_arrays(
        columns, ["text", "n_words", "n_removed", "repeats"]
    )


def _word_hashes(batch: pa.RecordBatch) -> list[np.ndarray]:
    words = Words.of(batch["text"])
    return np.split(words.hashes(), words.bounds[1:-1])


def _coverage_mask(length: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of size ``length`` marking the positions covered by any span."""
    deltas = np.bincount(starts, minlength=length + 1) - np.bincount(
        ends, minlength=length + 1
    )
    return np.cumsum(deltas)[:length] > 0
