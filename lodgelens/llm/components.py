"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk 2018)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.operators.joins import join_lookup
from lodgelens.sources.workspace import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the ``(a, b)`` edges to ``root``, the smallest node in its component, ignoring self-loops.

    Each node merges into the smallest node in its neighbourhood, and the resulting graph is contracted recursively.
    Use hashes as node ids to keep the number of rounds logarithmic, even for a long chain.
    """
    symmetric_edges = edges.filter("a <> b").selectExpr(
        "stack(2, a, b, b, a) AS (node, other)"
    )
    adjacency = stage(symmetric_edges.distinct())
    min_node = F.least("node", F.min("other")).alias("root")
    parents = (
        adjacency.gathered().groupBy("node").agg(min_node, F.count("*").alias("degree"))
    )
    if adjacency.rows == 0:
        return parents.select("node", "root")
    parents = adjacency.reduced_to(parents)

    def relabel_and_reverse(df: DataFrame) -> DataFrame:
        """Replace each edge's source node with its root, then reverse the edge."""
        joined = join_lookup(df, parents, ["node"], "inner", fact_count="degree")
        return joined.selectExpr("other AS node", "root AS other")

    contracted_roots = connected_components(
        relabel_and_reverse(
            relabel_and_reverse(adjacency.frame.filter("node < other"))
        ).toDF("a", "b")
    )
    merged = join_lookup(
        parents.frame,
        adjacency.reduced_to(contracted_roots.toDF("root", "top")),
        ["root"],
    )
    return merged.select("node", F.coalesce("top", "root").alias("root"))
