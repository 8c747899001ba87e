"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is an aggregation and a join on the edges, so no task holds a whole component or even all edges of one node.
The number of steps is logarithmic in the component size, regardless of its topology.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.operators.joins import adaptive_join
from plumbline.runtime import materialize_with_totals, task_count

FEWEST_TASK_LINKS = 2_000
MOST_TASK_LINKS = 2_000_000


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Root nodes get no output row. Duplicate edges, self-loops and edges with a null endpoint are ignored.
    """
    canonical_df = (
        edges_df.toDF("a", "b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        .filter("high > low")
    )
    edges_df, (num_edges,) = materialize_with_totals(canonical_df.distinct(), F.lit(1))
    num_partitions = task_count(
        edges_df.sparkSession, num_edges, FEWEST_TASK_LINKS, MOST_TASK_LINKS
    )

    def run_star_step(
        edges_df: DataFrame, join_key: str, high_expr: str, low_expr: str
    ) -> tuple[DataFrame, int]:
        """Rewrite each edge using ``least``, the minimum lower neighbour of ``join_key``, and count the changes."""
        min_neighbour_df = (
            edges_df.groupBy(F.col("high").alias(join_key))
            .agg(F.min("low").alias("least"))
            .coalesce(num_partitions)
        )
        joined_df = adaptive_join(
            edges_df.coalesce(num_partitions), min_neighbour_df, [join_key], "left"
        )
        updated_df = joined_df.selectExpr(
            f"{high_expr} AS a", f"{low_expr} AS b", f"{low_expr} != low AS moved"
        )
        deduplicated_df = (
            updated_df.groupBy("a", "b")
            .agg(F.max("moved").alias("moved"))
            .coalesce(num_partitions)
        )
        materialized_df, (num_changes,) = materialize_with_totals(
            deduplicated_df, F.col("moved")
        )
        return materialized_df.selectExpr("a AS high", "b AS low"), num_changes

    has_changes = num_edges > 0
    while has_changes:
        edges_df, large_star_changes = run_star_step(
            edges_df, "low", "high", "coalesce(least, low)"
        )
        edges_df, small_star_changes = run_star_step(
            edges_df, "high", "if(low = least, high, low)", "least"
        )
        has_changes = large_star_changes + small_star_changes > 0
    return edges_df.toDF("node", "root")
