"""Graph questions over results, answered with iterative DataFrame jobs.

Neither job materializes driver pairs. Teammate components propagate the
smallest driver id through (team, season) groups; PageRank over the beaten-by
graph gathers, per race, the rank mass of the drivers finishing behind each
driver with an ordered window, which is exactly the weighted in-edge sum.
Iteration state is a small per-driver table, checkpointed to the session's
checkpoint directory so the lineage stays short and a lost executor recomputes
at most a few rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.merge import with_totals


def component_labels(members: DataFrame, node: str, group: list[str]) -> DataFrame:
    """The smallest node reachable from each node over shared groups: the node, ``label``.

    ``members`` names the groups of each node. Each round sends every group the smallest label of
    its members and every node the smallest label of its groups, then that label's own label,
    until no label changes.
    """
    members = members.select(node, *group).distinct().checkpoint()
    labels = members.select(node).distinct().withColumn("label", F.col(node)).checkpoint()
    while True:
        group_label = members.join(labels, node).groupBy(*group).agg(F.min("label").alias("group_label"))
        new = members.join(group_label, group).groupBy(node).agg(F.min("group_label").alias("label")).checkpoint()
        # A label is a node with a label of its own; taking that one halves long chains.
        own = new.select(F.col(node).alias("label"), F.col("label").alias("next"))
        new = new.join(own, "label").select(node, F.col("next").alias("label")).checkpoint()
        changed = new.alias("n").join(labels.alias("o"), node).where(F.col("n.label") < F.col("o.label")).limit(1).count()
        labels = new
        if changed == 0:
            return labels


def teammate_components(rows: DataFrame) -> DataFrame:
    """Connected components of the teammate graph.

    ``rows`` has driver_id, constructor_id and race_year; two drivers are linked
    when they share a (constructor_id, race_year). Output: driver_id, component (the
    smallest driver id in the component) and size.
    """
    members = rows.where(F.col("driver_id").isNotNull() & F.col("constructor_id").isNotNull())
    labels = component_labels(members, "driver_id", ["constructor_id", "race_year"])
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(
        "driver_id", F.col("label").alias("component"), "size"
    )


def teammate_chain(members: DataFrame, start: int) -> DataFrame:
    """The shortest chain of teammates from ``start`` to each driver that one reaches.

    ``members`` has driver_id, constructor_id and race_year. Returns driver_id, steps and
    previous_id, the smallest id among the driver's teammates that are one step nearer. Each round
    goes from the drivers found last to their teams and on to the teams' other drivers, and keeps
    one row per driver; no pairs of teammates are formed.
    """
    group = ["constructor_id", "race_year"]
    members = members.select("driver_id", *group).distinct().checkpoint()
    found = members.where(F.col("driver_id") == start).select("driver_id").distinct()
    found = found.select("driver_id", F.lit(0).alias("steps"), F.lit(None).cast("long").alias("previous_id")).checkpoint()
    steps = 0
    while True:
        newest = found.where(F.col("steps") == steps)
        teams = members.join(newest, "driver_id").groupBy(*group).agg(F.min("driver_id").alias("previous_id"))
        reached = members.join(teams, group).groupBy("driver_id").agg(F.min("previous_id").alias("previous_id"))
        steps += 1
        new = reached.join(found, "driver_id", "left_anti").select("driver_id", F.lit(steps).alias("steps"), "previous_id").checkpoint()
        if new.isEmpty():
            return found
        found = found.union(new).checkpoint()


def dominance_pagerank(
    results: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-11,
) -> DataFrame:
    """PageRank over the beaten-by graph: a driver finishing behind another in a
    race gives that driver an edge of weight one.

    Per race, a driver's smallest position_order counts. ``W(u)`` is the number
    of (race, driver ahead) pairs of u, counted with a window, and the mass a
    driver receives in a race is the sum of ``PR(u) / W(u)`` over the drivers
    behind it: a window sum over the race ordered by finishing order. Drivers
    with no out-edge spread their mass evenly. Stops when the L1 change of a
    round is below ``tolerance``.
    """
    entries = (
        results.where(F.col("position_order").isNotNull() & F.col("driver_id").isNotNull())
        .groupBy("race_id", "driver_id")
        .agg(F.min("position_order").alias("ord"))
    )
    ahead = Window.partitionBy("race_id").orderBy(F.col("ord").asc()).rangeBetween(
        Window.unboundedPreceding, -1
    )
    entries = entries.withColumn("ahead", F.count(F.lit(1)).over(ahead)).checkpoint()
    out_weight = entries.groupBy("driver_id").agg(F.sum("ahead").alias("w"))
    n = out_weight.count()
    if n == 0:
        return out_weight.select(
            "driver_id", F.lit(0.0).alias("pagerank"), F.lit(1).alias("rank")
        ).limit(0)
    pr = out_weight.withColumn("pr", F.lit(1.0 / n)).checkpoint()
    behind = Window.partitionBy("race_id").orderBy(F.col("ord").desc()).rangeBetween(
        Window.unboundedPreceding, -1
    )
    while True:
        share = pr.select(
            "driver_id", F.when(F.col("w") > 0, F.col("pr") / F.col("w")).otherwise(0.0).alias("x")
        )
        dangling = pr.where(F.col("w") == 0).agg(F.coalesce(F.sum("pr"), F.lit(0.0)).alias("d"))
        received = (
            entries.join(share, "driver_id")
            .withColumn("got", F.coalesce(F.sum("x").over(behind), F.lit(0.0)))
            .groupBy("driver_id")
            .agg(F.sum("got").alias("got"))
        )
        new = (
            with_totals(
                pr.select("driver_id", "w", F.col("pr").alias("old")).join(
                    received, "driver_id", "left"
                ),
                dangling,
            )
            .select(
                "driver_id",
                "w",
                "old",
                (
                    F.lit((1 - damping) / n)
                    + F.lit(damping) * (F.coalesce(F.col("got"), F.lit(0.0)) + F.col("d") / n)
                ).alias("pr"),
            )
        )
        # The ranks are read three times per round, so each round starts from stored ones.
        new = new.checkpoint()
        delta = new.agg(F.sum(F.abs(F.col("pr") - F.col("old")))).first()[0]
        pr = new.drop("old")
        if delta < tolerance:
            break
    ranked = pr.withColumn(
        "rank", F.rank().over(Window.orderBy(F.col("pr").desc())).cast("int")
    )
    return ranked.select("driver_id", F.col("pr").alias("pagerank"), "rank")
