"""Score text quality with count heuristics and a hashed n-gram likelihood ratio (Xie et al. 2023), in pure Spark SQL.

Unigrams and bigrams are hashed into a fixed number of buckets. One pass computes bucket counts for the whole
corpus and for its trusted subset. A document's score is the mean log ratio of trusted to corpus probability
over its n-grams. Scoring is a projection, so no text is ever shuffled.
"""

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.llm.documents import (
    WORD_PATTERN,
    let,
    text_of,
    expand_struct,
    extract_words,
)
from lodgelens.operators.joins import join_lookup
from lodgelens.operators.sampling import bounded_sample

SYMBOL_PATTERN = "[#*$%&|<>]"


@dataclass(frozen=True)
class QualityModel:
    """Hashed n-gram model storing each bucket's natural log ratio of trusted to corpus probability."""

    log_ratios: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        trusted: DataFrame,
        buckets: int = 2**16,
        prior: float = 24.0,
        max_trusted: int = 200_000,
    ) -> "QualityModel":
        """Fit the model from the n-gram counts of all documents and of those whose ``doc_id`` is in ``trusted``.

        At most ``max_trusted`` trusted ids are used, sampled by hash. The pseudocount ``prior`` smooths each bucket's
        ratio towards one, so sparse counts do not cause rejections. With no trusted documents, every score is 0.
        """
        trusted_ids = trusted.select(F.col("doc_id").cast("long")).dropna().distinct()
        trusted_ids = bounded_sample(
            trusted_ids, max_trusted, ["doc_id"], "trusted documents"
        ).withColumn("trusted", F.lit(1))
        texts = docs.select(F.col("doc_id").cast("long"), text_of().alias("text"))
        labeled = join_lookup(texts, trusted_ids, ["doc_id"])
        ngrams = let(
            _word_hashes(extract_words(F.col("text"))), _unigram_and_bigram_hashes
        )
        counts = (
            labeled.select("trusted", F.explode_outer(ngrams).alias("ngram"))
            .groupBy(F.pmod("ngram", F.lit(buckets)))
            .agg(F.count("*").alias("corpus"), F.count("trusted").alias("trusted"))
        )
        counts_by_bucket = {
            bucket: (n_corpus, n_trusted)
            for bucket, n_corpus, n_trusted in counts.collect()
            if bucket is not None
        }

        trusted_fraction = sum(
            n_trusted for _, n_trusted in counts_by_bucket.values()
        ) / max(1, sum(n_corpus for n_corpus, _ in counts_by_bucket.values()))
        dense_counts = (
            counts_by_bucket.get(bucket, (0, 0)) for bucket in range(buckets)
        )
        return cls(
            tuple(
                math.log((n_trusted + prior) / (n_corpus * trusted_fraction + prior))
                for n_corpus, n_trusted in dense_counts
            )
        )

    def score(self, word_hashes: Column) -> Column:
        """Return the mean log ratio of a text's n-grams, or 0 for a text without words."""
        # Fixed-point integers (thousandths) keep the query plan small and make the sum order-independent.
        ratios_json = json.dumps(
            [round(1000 * ratio) for ratio in self.log_ratios], separators=(",", ":")
        )
        lookup_table = F.from_json(F.lit(ratios_json), "array<int>")
        buckets = F.lit(len(self.log_ratios))
        ngrams = _unigram_and_bigram_hashes(word_hashes)
        zero = F.lit(0).cast("long")

        def sum_log_ratios(ratios: Column) -> Column:
            return F.aggregate(
                ngrams, zero, lambda acc, ngram: acc + ratios[F.pmod(ngram, buckets)]
            )

        # Bind the table once: for in-memory rows, Spark does not constant-fold it and would parse it for every n-gram.
        return (
            let(lookup_table, sum_log_ratios)
            / 1000
            / F.greatest(2 * F.size(word_hashes) - 1, F.lit(1))
        )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    threshold: float = -0.06,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add count metrics, a ``quality_score`` and a ``kept`` flag to each document.

    The counts are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (lines that
    contain a word and duplicate an earlier line) and ``n_repeat_words`` (words in trigrams that occur more than
    once in the text). ``base_failed`` flags texts that are too short or too repetitive, including null and empty
    ones. Any other text is kept if its score is at least ``threshold``. The default is just below zero, so a text
    is rejected only if it is noticeably less similar to the trusted subset than to the corpus.
    """
    text = text_of()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def compute_metrics(words: Column, hashes: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": let(
                lines,
                lambda nonblank_lines: F.size(nonblank_lines)
                - F.size(F.array_distinct(nonblank_lines)),
            ),
            "n_repeat_words": _count_words_in_repeated_trigrams(hashes),
        }
        count_columns = [
            count.cast("long").alias(name) for name, count in counts.items()
        ]
        return F.struct(*count_columns, model.score(hashes).alias("quality_score"))

    metrics = let(
        extract_words(text),
        lambda words: let(
            _word_hashes(words), lambda hashes: compute_metrics(words, hashes)
        ),
    )
    n_words = F.col("n_words")
    n_repeated = F.col("n_repeat_words")
    fails_heuristics = (n_words < min_words) | (
        100 * n_repeated > max_repeat_percent * n_words
    )
    flags = {
        "base_failed": fails_heuristics,
        "kept": ~fails_heuristics & (F.col("quality_score") >= threshold),
    }
    return expand_struct(docs, metrics).withColumns(flags)


def _word_hashes(words: Column) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word))


def _shingle_hashes(hashes: Column, length: int) -> Column:
    """Hash each shingle of ``length`` consecutive words."""
    last_words = F.slice(hashes, length, F.size(hashes))
    return F.transform(
        last_words,
        lambda last, start: F.xxhash64(
            *(hashes[start + k] for k in range(length - 1)), last
        ),
    )


def _unigram_and_bigram_hashes(hashes: Column) -> Column:
    return F.concat(hashes, _shingle_hashes(hashes, 2))


def _count_words_in_repeated_trigrams(hashes: Column) -> Column:
    """Count the words covered by repeated trigrams. Sorting makes duplicates adjacent, keeping the cost O(n log n)."""
    trigrams = F.transform(
        _shingle_hashes(hashes, 3),
        lambda trigram, start: F.struct(trigram.alias("triple"), start.alias("at")),
    )

    def count_covered_words(sorted_trigrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return (F.get(sorted_trigrams, i - 1).triple == entry.triple) | (
                F.get(sorted_trigrams, i + 1).triple == entry.triple
            )

        positions = F.transform(
            F.filter(sorted_trigrams, is_duplicate),
            lambda entry: F.array(entry.at, entry.at + 1, entry.at + 2),
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    return let(F.sort_array(trigrams), count_covered_words)
