"""Connected components of an undirected graph held as an edge DataFrame.

Each round every node that has a smaller neighbour hooks onto its least one, the hooks are
followed to their roots by pointer jumping, and the edges are rewritten to join roots only.
A node that keeps its place through two rounds has absorbed a neighbour of its own, so the
number of remaining nodes at least halves every two rounds, whatever the shape of the graph:
the rounds grow with the logarithm of the longest chain and need no limit.

Every step is a join or an aggregation whose result is written to the shared folder, so the plan
does not grow with the rounds and a lost executor only costs re-reading files.  Joins on a
node with very many neighbours have plain exchanges on both sides, which adaptive execution
splits.  The driver only learns whether edges or unfinished jumps remain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.safe_write import StagedTable
from basketry.session import fresh_dir


def _stored(df: DataFrame) -> DataFrame:
    # A written table rather than checkpoint(): Spark keeps what it knows about a checkpointed
    # plan's values, and that knowledge grows steeply when columns are replaced round after round.
    return StagedTable(df, fresh_dir(df.sparkSession, "components")).df


def _rewrite(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace the keys in ``column`` by their roots; keys that are roots themselves stay."""
    moved = roots.select(F.col("node").alias(column), F.col("root").alias("_root"))
    rewritten = df.join(moved, column, "left").withColumn(column, F.coalesce("_root", column))
    return rewritten.select(*df.columns)


def _roots(hooks: DataFrame) -> DataFrame:
    """Follow ``(node, root)`` hooks until every root is a node that has no hook itself."""
    while True:
        further = hooks.select(F.col("node").alias("root"), F.col("root").alias("_next"))
        jumped = hooks.join(further, "root", "left").select(
            "node", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("moved")
        )
        jumped = _stored(jumped)
        hooks = jumped.drop("moved")
        if jumped.where("moved").isEmpty():
            return hooks


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``nodes(node)``, ``edges(src, dst)`` -> ``(node, component)``.

    ``component`` is the least node key of the node's component (node keys must be
    orderable: strings, numbers or structs of them).  Nodes without edges are their own
    component; edges with a null end are ignored.
    """
    labels = nodes.select("node").distinct().withColumn("component", F.col("node"))
    edges = edges.select("src", "dst").where(F.col("src") != F.col("dst"))
    while True:
        edges = _stored(edges.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct())
        if edges.isEmpty():
            return labels
        # The larger end of every edge has a smaller neighbour, so these are all the hooks.
        roots = _roots(_stored(edges.groupBy(F.col("dst").alias("node")).agg(F.min("src").alias("root"))))
        labels = _stored(_rewrite(labels, "component", roots))
        edges = _rewrite(_rewrite(edges, "src", roots), "dst", roots).where(F.col("src") != F.col("dst"))
