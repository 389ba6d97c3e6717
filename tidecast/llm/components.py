"""Connected components by alternating large-star and small-star steps (Kiveris et al. 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidecast.functions.sql import aggregate_by
from tidecast.llm.groups import (
    OutputFileBudget,
    build_lookup_table,
    with_group_aggregates,
)


def _drop_size_estimate(df: DataFrame) -> DataFrame:
    """Reset the plan's size estimate, which survives checkpointing and is multiplied by every join.
    After a few iterations it would otherwise have millions of digits and stall query planning.
    """
    spark = df.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(df._jdf.rdd(), df._jdf.schema()), spark
    )


def connected_components(
    pairs_df: DataFrame, budget: OutputFileBudget = OutputFileBudget()
) -> DataFrame:
    """Given edges between ``a`` and ``b``, label each ``node`` with its smallest reachable node as ``component``.

    That root node is omitted from the output. The number of iterations is logarithmic even for long chains, the edge
    count never grows, and no task has to hold a node's full adjacency list.
    """
    edges = pairs_df.filter("a <> b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low", "true AS moved"
    )
    edges = budget.store(edges)
    while not edges.filter("moved").isEmpty():
        # Large star: replace each edge's lower endpoint with that endpoint's smallest neighbour.
        parents = build_lookup_table(
            edges, "high", {"parent": "min(low)"}
        ).withColumnRenamed("high", "low")
        large_star_edges = edges.join(parents, "low", "left").selectExpr(
            "high", "coalesce(parent, low) AS low", "parent IS NOT NULL AS moved"
        )
        # Small star: connect each node and its other smaller neighbours to its smallest neighbour.
        small_star_edges = with_group_aggregates(
            large_star_edges, "high", {"parent": "min(low)"}
        ).selectExpr(
            "if(low = parent, high, low) AS high",
            "parent AS low",
            "moved OR low <> parent AS moved",
        )
        edges = _drop_size_estimate(
            budget.store(
                aggregate_by(
                    small_star_edges, ["high", "low"], {"moved": "bool_or(moved)"}
                )
            )
        )
    return edges.selectExpr("high AS node", "low AS component")


def with_components(
    df: DataFrame, components: DataFrame, node_col: str = "node"
) -> DataFrame:
    """Add or replace ``component`` by joining on ``node_col``. An unmatched node is its own component."""
    roots = components.selectExpr(f"node AS {node_col}", "component AS root")
    other_cols = [name for name in df.columns if name != "component"]
    return df.join(roots, node_col, "left").selectExpr(
        *other_cols, f"coalesce(root, {node_col}) AS component"
    )
