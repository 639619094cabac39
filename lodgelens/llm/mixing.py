"""Mix sources to target weights with pivotal dependent rounding (Deville and Tillé 1998; Srinivasan 2001).

A source's target implies the same fractional copy count for each of its documents. Rounding these independently
would miss the target by the accumulated sampling error. Instead, pairs of documents randomly transfer their
residuals, measured in words, until one has an integer copy count. This preserves the total word count and each
document's expected copy count. Blocks of documents are rounded in parallel, and each block's one unresolved
document is passed up a tree to be rounded with those of other blocks.
"""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens import presets
from lodgelens.functions.numbers import seeded_hash, seeded_uniform
from lodgelens.llm.documents import (
    WORD_PATTERN,
    join_document_results,
    document_key,
    text_of,
)
from lodgelens.llm.tasks import prepare_session
from lodgelens.operators.joins import join_null_safe, join_salted
from lodgelens.operators.ranking import with_row_number, with_running_totals
from lodgelens.sources.tables import literal_table
from lodgelens.sources.workspace import Staged, checkpoint, stage

Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = presets.SEED,
    block: int = 2048,
) -> DataFrame:
    """Compute how many ``copies`` of each document to include in the mix.

    ``budget`` times the word count of the positively weighted sources is allocated among them by weight. Each
    target is capped at ``max_copies`` times its source's word count; the excess is redistributed by weight.
    ``weights`` maps sources to weights (0 if omitted), or is a sequence assigned cyclically in code-point order.

    Returns ``doc`` (the key), ``doc_id``, ``source``, ``n_rows``, ``size`` in words, ``source_size``, ``target``
    and ``copies``. A source's sampled word count differs from its target by at most half the words of one document.
    The result depends on ``seed`` and ``block`` (documents per tree node), but not on partitioning.

    Null is treated as a separate source and sorts last. A document without words gets no copies. Rows with the same
    id, text and source form one document of ``n_rows`` rows, all of which count and get the same number of copies.
    """
    if block < 2:
        raise ValueError("a block must hold at least two documents")
    source = F.col("source").cast("string")
    word_count = F.regexp_count(text_of(), F.lit(WORD_PATTERN)).cast("long")
    doc_sizes = docs.select(
        _source_document_key().alias("doc"),
        source.alias("source"),
        word_count.alias("size"),
    )
    unique_docs = checkpoint(
        doc_sizes.groupBy("doc", "source", "size").agg(F.count("*").alias("n_rows"))
    )

    aggregations = [
        F.expr("sum(size * n_rows) AS source_size"),
        F.ceil(F.count("*") / block).alias("nodes"),
    ]
    sources = stage(unique_docs.groupBy("source").agg(*aggregations))
    sources = stage(
        _with_targets(stage(_with_weights(sources, weights)), budget, max_copies)
    )

    sampling_rate = F.when(
        F.col("size") > 0,
        F.least(F.col("target") / F.col("source_size"), F.lit(max_copies)),
    ).otherwise(0)
    rounding_columns = {
        "copies": F.floor(sampling_rate),
        "spare": (sampling_rate - F.floor(sampling_rate))
        * F.col("size")
        * F.col("n_rows"),
        "node": F.pmod(seeded_hash(seed, "mixing block", "doc"), F.col("nodes")),
    }
    n_leaves = sources.frame.agg(F.max("nodes")).first()[0] or 1
    rounded = _round_copies_hierarchically(
        join_null_safe(unique_docs, sources, ["source"]).withColumns(rounding_columns),
        n_leaves,
        block,
        seed,
    )
    return rounded.selectExpr(
        "doc",
        "doc.id AS doc_id",
        "source",
        "n_rows",
        "size",
        "source_size",
        "target",
        "copies",
    )


def plan_mix_per_row(docs: DataFrame, weights: Weights, **options) -> DataFrame:
    """Expand ``plan_mix`` to one row per input row, including duplicates, and add its sampled word count as ``taken``."""
    plan = plan_mix(docs, weights, **options).withColumn(
        "taken", F.expr("size * copies")
    )
    duplicates = stage(plan.filter("n_rows > 1"))
    if duplicates.rows == 0:
        return plan
    duplicate_rows = join_salted(
        docs.select(_source_document_key().alias("doc")),
        duplicates,
        ["doc"],
        "inner",
        fact_count="n_rows",
    )
    return plan.filter("n_rows = 1").unionByName(duplicate_rows)


def mix_corpus(docs: DataFrame, weights: Weights, **options) -> DataFrame:
    """Replicate each row by its copy count from ``plan_mix``, leaving its columns and id unchanged."""
    plan = plan_mix(docs, weights, **options).filter("copies > 0")
    joined, copies_col = join_document_results(
        docs, _source_document_key(), plan, "copies"
    )
    return joined.withColumn(
        copies_col, F.explode(F.sequence(F.lit(1), F.col(copies_col)))
    ).drop(copies_col)


def _source_document_key() -> Column:
    return document_key(F.col("source").cast("string"))


def _with_weights(sources: Staged, weights: Weights) -> DataFrame:
    values = [
        float(weight)
        for weight in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("give at least one weight, and no negative one")
    if isinstance(weights, Mapping):
        rows = zip(weights, values, strict=True)
        weight_lookup = literal_table(
            sources.frame.sparkSession, rows, {"named": "string", "weight": "double"}
        )
        joined = sources.frame.join(
            F.broadcast(weight_lookup), F.expr("source <=> named"), "left"
        )
        return joined.drop("named").fillna({"weight": 0.0})
    ranked = with_row_number(sources, [], [F.col("source").asc_nulls_last()], "place")
    return ranked.withColumn(
        "weight", F.lit(values)[(F.col("place") - 1) % len(values)]
    ).drop("place")


def _with_targets(sources: Staged, budget: float, max_copies: int) -> DataFrame:
    """Add each source's ``target`` word count by allocating the budget with non-iterative water-filling.

    Sources reach their cap in order of words per unit weight. Assuming that all earlier sources are capped gives
    each source a candidate level of words per unit weight for the rest. The highest candidate is the true level.
    """
    weighted = sources.reduced_to(sources.frame.filter("weight > 0"))
    running_totals = with_running_totals(
        weighted,
        [],
        [F.expr("source_size / weight"), "source"],
        ["source_size", "weight"],
    )
    remaining_budget = budget * F.col("source_size_total") - max_copies * F.col(
        "source_size_before"
    )
    words_per_weight = (
        running_totals.agg(
            F.max(
                F.try_divide(remaining_budget, F.expr("weight_total - weight_before"))
            )
        ).first()[0]
        or 0.0
    )
    return sources.frame.withColumn(
        "target",
        F.least(words_per_weight * F.col("weight"), max_copies * F.col("source_size")),
    )


def _round_copies_hierarchically(
    unresolved: DataFrame, n_leaves: int, block: int, seed: int
) -> DataFrame:
    """Round all but one document per node, then recurse on the rest in the parent nodes, up to each source's root."""
    prepare_session(unresolved.sparkSession)
    with_draws = unresolved.withColumn(
        "draw", seeded_uniform(seed, "mixing transfer", "doc", "nodes")
    )
    current_level = checkpoint(
        with_draws.groupBy("source", "node").applyInArrow(
            _round_node_copies, with_draws.schema
        )
    )
    if n_leaves == 1:
        return current_level
    parent_columns = {
        "node": F.expr(f"node DIV {block}"),
        "nodes": F.ceil(F.col("nodes") / block),
    }
    upper_levels = _round_copies_hierarchically(
        current_level.filter("spare IS NOT NULL").withColumns(parent_columns),
        -(-n_leaves // block),
        block,
        seed,
    )
    return current_level.filter("spare IS NULL").unionByName(upper_levels)


def _round_node_copies(node: pa.Table) -> pa.Table:
    """Apply pivotal rounding until one document holds the residual (``spare``). At a root, round it to the nearest copy."""
    # Process large documents first so that the last unresolved one is more likely to be small.
    node = node.sort_by([("size", "descending"), ("draw", "ascending")])
    sizes = (node["size"].to_numpy() * node["n_rows"].to_numpy()).tolist()
    copies, residuals, draws = (
        node[name].to_pylist() for name in ("copies", "spare", "draw")
    )

    pivot, pivot_residual = 0, residuals[0]
    for i in range(1, len(sizes)):
        if residuals[i] == 0:
            continue
        total = pivot_residual + residuals[i]
        low = max(0.0, total - sizes[i])
        high = min(sizes[pivot], total)
        recipient, donor = (
            (pivot, i) if draws[i] * (high - low) < pivot_residual - low else (i, pivot)
        )
        if total >= sizes[recipient]:
            copies[recipient] += 1
            pivot = donor
            pivot_residual = total - sizes[recipient]
        else:
            pivot, pivot_residual = recipient, total

    new_residuals: list[float | None] = [None] * len(sizes)
    if node["nodes"][0].as_py() == 1:
        copies[pivot] += 2 * pivot_residual > sizes[pivot]
    else:
        new_residuals[pivot] = pivot_residual
    node = node.set_column(
        node.schema.get_field_index("copies"), "copies", pa.array(copies, pa.int64())
    )
    return node.set_column(
        node.schema.get_field_index("spare"),
        "spare",
        pa.array(new_residuals, pa.float64()),
    )
