"""Production settings shared by the corpus reports and the pipeline."""

import os

from pyspark.sql import SparkSession

from lodgelens.llm.documents import in_fold
from lodgelens.llm.tables import load_corpus_table
from lodgelens.llm.toxicity import ToxicityModel
from lodgelens.llm.vocabulary import Vocabulary, read_ranks
from lodgelens.sources.workspace import repartition_scan

# Assigned cyclically to the sources, sorted by name.
SOURCE_WEIGHTS = (1, 2, 3)

TOXICITY_THRESHOLD = 0.7

# Each model's holdout set as (fold, number of folds), excluded from training so it can be used for evaluation.
TOXICITY_HOLD_OUT = (1, 3)
LANGUAGE_MODEL_HOLD_OUT = (2, 7)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labeled documents in ``data_dir``, excluding the holdout fold."""
    labels = load_corpus_table(spark, data_dir, "labels").filter(
        ~in_fold(*TOXICITY_HOLD_OUT)
    )
    return ToxicityModel.fit(
        repartition_scan(load_corpus_table(spark, data_dir, "documents")), labels
    )


def load_word_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the lowercase BPE vocabulary with end-of-word markers, used to encode training corpora."""
    return Vocabulary.read(resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir))


def load_byte_ranks(tokenizer_dir: str | None = None) -> dict[bytes, int]:
    """Load the lossless multilingual BPE vocabulary, used for language model scoring and chat encoding."""
    return read_ranks(
        resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return a file's path in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``). Executors do not need access to it."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
