"""Transform raw documents into a tokenised training data mix.

Each stage consumes the full output of the previous one. ``run`` materialises each stage's result as Parquet in the
shared directory and reads it back, so losing an executor recomputes at most one stage. Every stage except the last
preserves its input columns; edge-case handling is documented on each operator.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py CORPUS_DIR OUTPUT_PATH
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.llm import bpe, jaccard, mixing, settings, substrings, toxicity
from lodgelens.llm.tables import load_corpus_table
from lodgelens.session import build_session
from lodgelens.sources.tables import write_table
from lodgelens.sources.workspace import new_folder, repartition_scan


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the labelled documents in ``sf_dir``."""
    return toxicity.drop_toxic(
        repartition_scan(docs),
        settings.train_toxicity_model(spark, sf_dir),
        settings.TOXICITY_THRESHOLD,
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of exact and near duplicates."""
    return jaccard.drop_near_duplicates(repartition_scan(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document and recompute ``n_chars`` if present."""
    deduped = substrings.without_repeats(repartition_scan(docs))
    return (
        deduped.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words, preserving document ids."""
    return mixing.mix_corpus(docs, settings.SOURCE_WEIGHTS)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, their count and digest, and a digest of the decoded text."""
    return bpe.with_round_trip(
        repartition_scan(docs), settings.load_word_vocabulary()
    ).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = load_corpus_table(spark, sf_dir, "documents")
    for name, apply_stage in STAGES:
        docs = write_table(apply_stage(spark, docs, sf_dir), new_folder(spark, name))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_path")
    args = parser.parse_args()
    write_table(run(build_session(), args.corpus_dir), args.output_path)


if __name__ == "__main__":
    main()
