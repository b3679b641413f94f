"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is a per-node min aggregation followed by a join, so high-degree nodes are pre-aggregated
and their join partitions are split like any skewed key. The iteration count grows with log(nodes).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tapefit.llm.tasks import configure_session, materialise_result
from tapefit.session import materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for a two-column edge list; a component's id is its smallest node.

    That root node is omitted from the output. Self-loops and edges with a null endpoint are
    ignored. Each iteration is materialised in the shared folder.
    """
    configure_session(edges.sparkSession)
    pairs = edges.toDF("one", "other").filter(col("one") != col("other"))
    parent_edges = materialise(
        pairs.select(
            greatest(*pairs).alias("child"), least(*pairs).alias("parent")
        ).distinct()
    )
    while not _has_converged(parent_edges):
        parent_edges = _run_star_iteration(parent_edges)
    return parent_edges.toDF("node", "component")


def _run_star_iteration(edges: DataFrame) -> DataFrame:
    return materialise_result(
        edges.sparkSession, lambda: _large_star(_small_star(edges)).distinct()
    )


def _min_parents(edges: DataFrame) -> DataFrame:
    """Return the smallest parent of each child.

    Materialised because Spark can't split a skewed join that reads directly from an aggregation.
    """
    return materialise(edges.groupBy("child").agg(F.min("parent").alias("least")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    child = when(col("parent") == col("least"), col("child")).otherwise(col("parent"))
    return (
        edges.join(_min_parents(edges), "child")
        .select(child, "least")
        .toDF(*edges.columns)
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's children to its smallest parent, if it has one."""
    grandparents = _min_parents(edges).toDF("parent", "least")
    joined = edges.join(grandparents, "parent", "left")
    return joined.select("child", coalesce("least", "parent").alias("parent"))


def _has_converged(edges: DataFrame) -> bool:
    """Check whether every child has exactly one edge, meaning each parent is a component's root."""
    endpoints = edges.select(
        posexplode(array("parent", "child")).alias("is_child", "node")
    )
    unresolved = (F.max("is_child") == 1) & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(unresolved.alias("tangled"))
        .filter("tangled")
        .count()
        == 0
    )
