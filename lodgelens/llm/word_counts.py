"""A unigram model with add-one smoothing over all words in a corpus, used as the language model baseline.

The vocabulary is unbounded, so it stays in a DataFrame. Only common words are broadcast, and a minimum relative
frequency caps their number. The remaining words are joined; because they are rare, none is a hot key.
"""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.llm.tasks import (
    Columns,
    to_list_column,
    map_batches,
    offsets_to_parent_indices,
)
from lodgelens.llm.words import Words
from lodgelens.sources.workspace import checkpoint

WORD_COUNTS_SCHEMA = "n_words long, n_known long, log_counts double, rare array<long>"


@dataclass(frozen=True)
class CommonWords:
    """A lookup table from each common word's hash to ``log10(training count + 1)``."""

    words: pd.Index
    log_counts: np.ndarray

    def tally(self, hashes: np.ndarray, offsets: np.ndarray) -> Columns:
        """Aggregate common-word statistics per text and list each text's remaining words in ``rare``."""
        vocab_indices = self.words.get_indexer(hashes)
        text_indices = offsets_to_parent_indices(offsets)
        log_counts = np.append(self.log_counts, 0)[vocab_indices]
        rare_indices = np.flatnonzero(vocab_indices < 0)
        return {
            "n_words": np.diff(offsets),
            "n_known": np.bincount(
                text_indices[log_counts > 0], minlength=len(offsets) - 1
            ),
            "log_counts": np.bincount(
                text_indices, log_counts, len(offsets) - 1
            ).astype(float),
            "rare": to_list_column(
                hashes[rare_indices], np.searchsorted(rare_indices, offsets)
            ),
        }


@dataclass(frozen=True)
class WordCounts:
    """Training-set word counts, including one end-of-text token per text. Words are keyed by 64-bit hash."""

    common: CommonWords
    rare: DataFrame
    texts: int
    tokens: int
    distinct: int

    @classmethod
    def learn(cls, docs_df: DataFrame, max_common: int) -> "WordCounts":
        """Count the lowercased words in ``text`` for rows where ``training`` is true."""
        counts = map_batches(
            docs_df.select("text", "training"),
            _count,
            "word long, trained long, seen long",
        )
        counts = checkpoint(
            counts.groupBy("word").agg(
                F.sum("trained").alias("trained"), F.sum("seen").alias("seen")
            )
        )
        n_train_texts, n_train_tokens, vocab_size, n_corpus_tokens = (
            total or 0
            for total in counts.selectExpr(
                "sum(trained) FILTER (WHERE word IS NULL)",
                "sum(trained)",
                "count_if(trained > 0)",
                "sum(seen)",
            ).first()
        )
        words_df = counts.where("word IS NOT NULL").withColumn(
            "log_count", F.log10(F.col("trained") + 1)
        )
        is_common = F.col("seen") > n_corpus_tokens / max_common
        common_table = words_df.where(is_common).select("word", "log_count").toArrow()
        rare_df = (
            words_df.where(~is_common).where("trained > 0").select("word", "log_count")
        )
        common_words = CommonWords(
            pd.Index(common_table["word"].to_numpy()),
            common_table["log_count"].to_numpy(),
        )
        return cls(common_words, rare_df, n_train_texts, n_train_tokens, vocab_size)

    def scores(self, counts_df: DataFrame) -> DataFrame:
        """Join rare-word counts to get ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score`` per ``row``."""
        rare_df = counts_df.select("row", F.explode("rare").alias("word")).join(
            self.rare, "word"
        )
        combined_df = counts_df.select("row", "n_words", "n_known", "log_counts").union(
            rare_df.select("row", F.lit(0), F.lit(1), "log_count")
        )
        n_tokens = F.sum("n_words") + 1
        log_counts = F.sum("log_counts") + math.log10(self.texts + 1)
        return combined_df.groupBy("row").agg(
            n_tokens.alias("n_tokens"),
            (F.sum("n_known") + int(self.texts > 0)).alias("n_known"),
            F.lit(self.tokens).cast("long").alias("train_tokens"),
            (log_counts - n_tokens * math.log10(self.tokens + self.distinct + 1)).alias(
                "base_score"
            ),
        )


def _count(batch: pa.RecordBatch) -> Columns:
    """Count a batch's words in training texts and in all texts. A null word represents the end-of-text token."""
    words = Words.of(batch["text"], lower=True)
    is_training = batch["training"].to_numpy(zero_copy_only=False)
    codes, hashes = pd.factorize(words.hashes().view(np.int64))
    train_counts = np.bincount(
        codes[np.repeat(is_training, words.counts)], minlength=len(hashes)
    )
    return {
        "word": pa.concat_arrays([pa.array(hashes), pa.nulls(1, pa.int64())]),
        "trained": np.append(train_counts, is_training.sum()),
        "seen": np.append(np.bincount(codes), len(is_training)),
    }
