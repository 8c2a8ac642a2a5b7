"""Graph algorithms implemented as iterative joins. Each runs to convergence with no depth limit.

Each iteration is staged in shared storage, replacing the previous one, so losing an executor costs
at most part of one iteration. Joining staged tables lets adaptive query execution split the skewed
keys caused by high-degree nodes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    least,
    lit,
    struct,
)

from logsentry.sources.scratch import release_staged, stage


def find_forest_roots(nodes: DataFrame) -> DataFrame:
    """Compute `(node, root, depth)` from `(node, parent)` rows, where roots have a null parent.

    Uses pointer jumping, so a tree of depth d takes about log2(d) iterations.
    """
    is_root = col("parent").isNull()
    ancestors = stage(
        nodes.select(
            "node",
            coalesce("parent", "node").alias("ancestor"),
            (~is_root).cast("int").alias("depth"),
            is_root.alias("done"),
        )
    )
    while not (unresolved := ancestors.filter(~col("done"))).isEmpty():
        updated = (
            unresolved.alias("low")
            .join(ancestors.alias("high"), col("low.ancestor") == col("high.node"))
            .select(
                "low.node",
                "high.ancestor",
                (col("low.depth") + col("high.depth")).alias("depth"),
                "high.done",
            )
        )
        ancestors = _stage_iteration(
            ancestors, ancestors.filter("done").unionByName(updated)
        )
    return ancestors.select("node", col("ancestor").alias("root"), "depth")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node with its `component`'s minimum node, given undirected `(node, neighbour)`.

    Implements FastSV (Zhang, Azad and Hu, 2020). Every node points to a smaller parent. Each
    iteration halves the pointer chains (shortcutting) and attaches them to lower neighbouring
    chains (hooking), so the iteration count grows with the logarithm of a component's size rather
    than with its diameter.
    """
    both_directions = array(
        struct("node", "neighbour"),
        struct(col("neighbour").alias("node"), col("node").alias("neighbour")),
    )
    adjacency = stage(edges.select(inline(both_directions)).distinct())
    initial_parent = least("node", F.min("neighbour")).alias("parent")
    parents = stage(adjacency.groupBy("node").agg(initial_parent))
    while True:
        grandparents = parents.select(
            col("node").alias("parent"), col("parent").alias("offer")
        )
        shortcuts = parents.join(grandparents, "parent").select(
            "node", "parent", "offer"
        )
        hooks = (
            adjacency.join(
                shortcuts.select(col("node").alias("neighbour"), "offer"), "neighbour"
            )
            .join(parents, "node")
            .filter(col("offer") < col("parent"))
            .select(explode(array("node", "parent")).alias("node"), "offer")
        )
        updated = (
            shortcuts.unionByName(hooks, allowMissingColumns=True)
            .groupBy("node")
            .agg(
                (F.min("offer") < F.min("parent")).alias("moved"),
                F.min("offer").alias("parent"),
            )
        )
        parents = _stage_iteration(parents, updated)
        if parents.filter("moved").isEmpty():
            release_staged(adjacency)
            return parents.select("node", col("parent").alias("component"))


def compute_earliest_arrivals(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute the earliest `ts` at which each `node` is reachable along time-respecting paths.

    `sources` holds `(node, ts)` and `edges` holds `(origin, target, ts)`. Each iteration follows
    only the outgoing edges of nodes whose arrival time has just improved.
    """
    edges = stage(edges.filter(col("origin") != col("target")).distinct())
    best = stage(
        sources.groupBy("node").agg(F.min("ts").alias("ts"), lit(True).alias("is_new"))
    )
    while not (frontier := best.filter("is_new")).isEmpty():
        departures = frontier.select(
            col("node").alias("origin"), col("ts").alias("since")
        )
        arrivals = (
            edges.join(departures, "origin")
            .filter(col("ts") >= col("since"))
            .select(col("target").alias("node"), "ts")
        )
        updated = (
            best.select("node", "ts", col("ts").alias("before"))
            .unionByName(arrivals, allowMissingColumns=True)
            .groupBy("node")
            .agg(F.min("ts").alias("ts"), F.min("before").alias("before"))
            .select(
                "node", "ts", (~col("ts").eqNullSafe(col("before"))).alias("is_new")
            )
        )
        best = _stage_iteration(best, updated)
    release_staged(edges)
    return best.select("node", "ts")


def _stage_iteration(previous_df: DataFrame, next_df: DataFrame) -> DataFrame:
    staged_df = stage(next_df)
    release_staged(previous_df)
    return staged_df
