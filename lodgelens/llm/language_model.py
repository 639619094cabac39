"""Score documents with a causal self-attention model trained on the corpus itself.

Texts are tokenized into subwords once. Training is one epoch of local SGD with iterative parameter mixing
(McDonald, Hall and Mann 2010): each task trains a model replica on its own partition, and the replicas are
averaged after each round. The model has a fixed size, so broadcast data does not grow with the corpus.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens import presets
from lodgelens.functions.numbers import seeded_uniform
from lodgelens.llm.attention import AttentionConfig, AttentionModel
from lodgelens.llm.documents import document_key, text_of
from lodgelens.llm.tasks import (
    Columns,
    make_arrow_udf,
    lengths_to_offsets,
    flatten_list_column,
    to_list_column,
    map_batches,
    ranges,
    sum_over_partitions,
)
from lodgelens.llm.word_counts import WORD_COUNTS_SCHEMA, WordCounts
from lodgelens.llm.words import Words
from lodgelens.sources.workspace import checkpoint

# The (lower draw bound, upper draw bound, learning rate) of each training round. Early rounds use little
# data, because replicas only average well when they start from a partially trained model.
_TRAINING_SCHEDULE = ((0.0, 0.05, 0.02), (0.05, 0.25, 0.015), (0.25, 1.0, 0.008))
_MIN_TASK_TOKENS = 1_000_000


@dataclass(frozen=True)
class Subwords:
    """Tokenizer for a public byte-level vocabulary, with ids in lexicographic order and an end-of-text id appended."""

    encoding: tiktoken.Encoding
    renumbered: np.ndarray
    starts_word: np.ndarray

    @classmethod
    def of(cls, ranks: Mapping[bytes, int]) -> "Subwords":
        # BPE merging takes quadratic time, so very long words are split into 64-character chunks.
        encoding = tiktoken.Encoding(
            "words",
            pat_str=" ?[^ ]{1,64}",
            mergeable_ranks=dict(ranks),
            special_tokens={},
        )
        tokens = sorted(ranks, key=ranks.get)
        rank_to_id = np.argsort([ranks[token] for token in sorted(ranks)]).astype(
            np.int32
        )
        return cls(
            encoding, rank_to_id, np.array([token.startswith(b" ") for token in tokens])
        )

    @property
    def end(self) -> int:
        return len(self.renumbered)

    def encode(self, words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a batch's token ids and per-text offsets. Each distinct word is tokenized only once."""
        codes, unique_hashes = pd.factorize(hashes)
        word_indices = np.empty(len(unique_hashes), np.int64)
        word_indices[codes] = np.arange(len(codes))
        lengths = words.ends[word_indices] - words.starts[word_indices] + 1
        word_bytes = words.data[ranges(words.starts[word_indices] - 1, lengths)]
        word_bytes[lengths_to_offsets(lengths)[:-1]] = ord(" ")

        tokens = self.encoding.encode_to_numpy(
            word_bytes.tobytes().decode(), disallowed_special=()
        )
        word_starts = np.flatnonzero(self.starts_word[tokens])
        counts = np.diff(word_starts, append=len(tokens))[codes]
        ids = self.renumbered[tokens][ranges(word_starts[codes], counts)]
        offsets = lengths_to_offsets(counts)[words.bounds]
        return np.insert(ids, offsets[1:], self.end), offsets + np.arange(len(offsets))


def score_texts(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    is_training: Column,
    config: AttentionConfig = AttentionConfig(),
    max_common_words: int = 2_000_000,
) -> DataFrame:
    """Train on the rows where ``is_training`` is true and compute the base-10 log-probability of every row's text.

    Each text is encoded as its words (ASCII-lowercased) plus an end-of-text token; a null or empty text has only
    that token. ``ranks`` is the subword vocabulary. Returns ``doc_id``, ``training``, ``score`` and ``n_subwords``,
    plus ``base_score``, ``n_tokens``, ``n_known`` (tokens seen in training) and ``train_tokens`` from a word-level
    baseline with add-one smoothing.

    Rows are not deduplicated. With no training rows, all subwords are equally likely. Training is deterministic
    for the same files and partitioning; a different partitioning gives a slightly different model.
    """
    sc = docs.sparkSession.sparkContext
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce(is_training, F.lit(False)).alias("training"),
        seeded_uniform(presets.SEED, "training order", document_key()).alias("draw"),
        text_of().alias("text"),
    )
    word_counts = WordCounts.learn(texts, max_common_words)
    subwords = Subwords.of(ranks)
    broadcast_vocabs = sc.broadcast((word_counts.common, subwords))

    def tokenize_batch(batch: pa.RecordBatch) -> Columns:
        common_words, tokenizer = broadcast_vocabs.value
        words = Words.of(batch["text"], lower=True)
        hashes = words.hashes().view(np.int64)
        passthrough = {name: batch[name] for name in ("doc_id", "training", "draw")}
        return (
            passthrough
            | {"ids": to_list_column(*tokenizer.encode(words, hashes))}
            | common_words.tally(hashes, words.bounds)
        )

    tokenized = map_batches(
        texts,
        tokenize_batch,
        f"doc_id long, training boolean, draw double, ids array<int>, {WORD_COUNTS_SCHEMA}",
    )
    tokenized = checkpoint(tokenized.withColumn("row", F.monotonically_increasing_id()))
    broadcast_model = sc.broadcast(
        train(tokenized.where("training"), subwords.end + 1, config)
    )

    def score_batch(id_lists: pa.Array) -> pa.Array:
        ids, offsets = flatten_list_column(id_lists)
        return pa.array(
            np.add.reduceat(
                broadcast_model.value.log_probabilities(ids, offsets), offsets[:-1]
            )
            / math.log(10)
        )

    score = make_arrow_udf(docs.sparkSession, score_batch, "double")("ids").alias(
        "score"
    )
    scores = tokenized.select(
        "row",
        "doc_id",
        "training",
        score,
        F.size("ids").cast("long").alias("n_subwords"),
    )
    return scores.join(word_counts.scores(tokenized), "row").drop("row")


def train(df: DataFrame, vocab_size: int, config: AttentionConfig) -> AttentionModel:
    """Fit a model to the ``ids`` column. Each row's ``draw`` in [0, 1) assigns it to a training round."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        return sum(
            (
                np.bincount(flatten_list_column(batch["ids"])[0], minlength=vocab_size)
                for batch in batches
            ),
            np.zeros(vocab_size),
        )

    token_counts = sum_over_partitions(df.select("ids"), count_tokens, vocab_size)
    model = AttentionModel.untrained(token_counts, config, presets.SEED)
    for low, high, learning_rate in _TRAINING_SCHEDULE:
        round_df = df.where((F.col("draw") >= low) & (F.col("draw") < high)).select(
            "ids"
        )
        model = _train_and_average(
            round_df.coalesce(
                int(token_counts.sum() * (high - low)) // _MIN_TASK_TOKENS + 1
            ),
            model,
            learning_rate,
        )
    return model


def _train_and_average(
    df: DataFrame, model: AttentionModel, learning_rate: float
) -> AttentionModel:
    """Train one model replica per partition and average their parameters, weighted by token count."""
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        weights, n_tokens = broadcast_model.value.trained(
            (flatten_list_column(batch["ids"]) for batch in batches), learning_rate
        )
        return np.append(weights, 1.0) * n_tokens

    totals = sum_over_partitions(df, train_partition, len(model.weights) + 1)
    return (
        replace(model, weights=(totals[:-1] / totals[-1]).astype(np.float32))
        if totals[-1]
        else model
    )
