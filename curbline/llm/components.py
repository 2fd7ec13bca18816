"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from curbline.operators.joins import broadcast_if_small
from curbline.runtime.workspace import Scratch


class Components:
    """Incremental connected components, each identified by its smallest node.

    Each iteration points every node to its smallest neighbour, compresses paths by pointer jumping
    and contracts the edges. Every two iterations at least halve the number of nodes with edges, so
    even long chains converge quickly. High-degree nodes only pass through partial aggregations and
    joins that Spark can split to handle skew. Each step is materialized in ``scratch``, so losing
    an executor only reruns tasks from one step.
    """

    def __init__(self, scratch: Scratch):
        self._scratch = scratch
        self._roots: DataFrame | None = None

    def link(self, edges: DataFrame) -> "Components":
        """Merge the components of each edge's ``a`` and ``b``, ignoring self-loops and nulls."""
        edges = self._contract(edges)
        while not edges.isEmpty():
            parents = edges.groupBy(col("b").alias("child")).agg(
                F.min("a").alias("parent")
            )
            roots = self._flatten(self._lookup(parents))
            if self._roots is not None:
                roots = self._lookup(
                    _replace_with_parents(self._roots, "parent", roots).unionByName(
                        roots
                    )
                )
            self._roots = roots
            edges = self._contract(edges)
        return self

    def label(
        self, df: DataFrame, node_col: str = "node", output_col: str = "component"
    ) -> DataFrame:
        """Add the component ID of each row's node. An isolated node is its own component."""
        df = df.withColumn(output_col, col(node_col))
        return (
            df
            if self._roots is None
            else _replace_with_parents(df, output_col, self._roots)
        )

    def _contract(self, edges: DataFrame) -> DataFrame:
        """Return the distinct edges between components, with the smaller component ID as ``a``."""
        cross_edges = self.label(self.label(edges, "a", "a"), "b", "b").filter("a != b")
        ordered = cross_edges.selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        return self._scratch.store(ordered.distinct())

    def _flatten(self, parents: DataFrame) -> DataFrame:
        while not parents.join(
            parents.selectExpr("child AS parent"), "parent", "left_semi"
        ).isEmpty():
            parents = self._lookup(
                _replace_with_parents(
                    _replace_with_parents(parents, "parent", parents), "parent", parents
                )
            )
        return parents

    def _lookup(self, parents: DataFrame) -> DataFrame:
        return broadcast_if_small(self._scratch.store(parents))


def _replace_with_parents(df: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its parent, if it has one."""
    lookup = parents.select(col("child").alias(column), col("parent").alias("_next"))
    replaced = df.join(lookup, column, "left").withColumn(
        column, coalesce("_next", column)
    )
    return replaced.select(*df.columns)
