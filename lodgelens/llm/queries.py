"""Reports that run each operator on a corpus directory with production settings, replacing long outputs with digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.llm import (
    bpe,
    chat,
    jaccard,
    language_model,
    licenses,
    mixing,
    quality,
    settings,
    substrings,
)
from lodgelens.llm.documents import in_fold, sha256, text_of, extract_words
from lodgelens.llm.prefix_forest import nearest_by_inner_product
from lodgelens.llm.tables import load_corpus_table
from lodgelens.sources.workspace import repartition_scan


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 neighbors by inner product for each embedding whose id is a multiple of 20."""
    return nearest_by_inner_product(
        load_corpus_table(spark, data_dir, "embeddings"),
        F.col("vec_id") % 20 == 0,
        k=20,
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and predicted label, with a holdout flag for evaluation."""
    scored = settings.train_toxicity_model(spark, data_dir).score(
        _load_documents(spark, data_dir), "score"
    )
    predicted = (
        (F.col("score") >= settings.TOXICITY_THRESHOLD).cast("int").alias("predicted")
    )
    return scored.select(
        "doc_id",
        in_fold(*settings.TOXICITY_HOLD_OUT).alias("held_out"),
        "score",
        predicted,
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents, and return word counts and a digest of the remaining text."""
    deduplicated = substrings.remove_duplicate_substrings(
        _load_documents(spark, data_dir)
    )
    text_digest = sha256(F.array_join(extract_words(text_of()), " "))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", text_digest.alias("kept_sha256")
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document. The base columns only cover the three ``BASE_TEMPLATES``."""
    scanned = licenses.scan_licenses(_load_documents(spark, data_dir))
    base_notices = F.filter(
        "notices", lambda notice: notice.template < len(licenses.BASE_TEMPLATES)
    )

    def format_labels(notices: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(notices.label)), ",")

    return scanned.select(
        "doc_id",
        "n_words",
        F.size(base_notices).cast("long").alias("n_base"),
        F.array_min(base_notices.start).cast("long").alias("first_word"),
        F.array_max(base_notices.start).cast("long").alias("last_word"),
        format_labels(base_notices).alias("base_labels"),
        format_labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max("notices.score"), F.lit(0.0)).alias("score"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an attention model and a word-count baseline on the corpus, and return each document's log-probabilities."""
    is_training = ~in_fold(*settings.LANGUAGE_MODEL_HOLD_OUT)
    scored = language_model.score_texts(
        _load_documents(spark, data_dir), settings.load_byte_ranks(), is_training
    )
    baseline_columns = ["n_tokens", "n_known", "train_tokens", "base_score"]
    return scored.selectExpr(
        "doc_id", "NOT training AS held_out", *baseline_columns, "score", "n_subwords"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and its number of directly linked documents."""
    clusters = jaccard.cluster_by_jaccard(_load_documents(spark, data_dir))
    return clusters.select("doc_id", "n_shingles", "component_id", "n_links")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    encoded = bpe.with_round_trip(
        _load_documents(spark, data_dir), settings.load_word_vocabulary()
    )
    return encoded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in a corpus-sized mix, with at most three copies per document."""
    plan = mixing.plan_mix_per_row(
        _load_documents(spark, data_dir), settings.SOURCE_WEIGHTS
    )
    return plan.select("doc_id", "size", "source_size", "target", "taken", "copies")


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the documents to keep, using count heuristics and similarity to documents labeled as high quality."""
    docs = _load_documents(spark, data_dir)
    model = quality.QualityModel.fit(
        docs, load_corpus_table(spark, data_dir, "labels").filter("quality = 1")
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return quality.score_quality(docs, model).select(
        "doc_id", *count_columns, "base_failed", "kept", "quality_score"
    )


def chat_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each stored conversation's content and training targets after an encode/decode round trip."""
    return round_trip_conversations(load_corpus_table(spark, data_dir, "conversations"))


def round_trip_conversations(conversations: DataFrame) -> DataFrame:
    """Build the ``chat_round_trip`` report for any DataFrame of conversation turns."""
    codec = chat.ChatCodec(settings.load_byte_ranks())
    return chat.compute_conversation_digests(
        chat.decode_conversations(
            chat.format_conversations(conversations, codec), codec
        )
    )


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_scan(load_corpus_table(spark, data_dir, "documents"))
