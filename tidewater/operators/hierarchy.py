"""Reporting hierarchies: chains to the top and sizes of the teams below.

A hierarchy is an edge table ``(node, parent)``. Both operators jump along doubled
pointers, so the number of rounds grows with the logarithm of the hierarchy's height: a
chain of 40 takes six. Each round is checkpointed, so lineage stays short and a lost
executor recomputes only the last step. Only counts reach the driver.

Cycles are allowed in the data: nodes whose chain runs into a cycle get no level
and no top; team sizes of nodes on a cycle count every node reachable below them.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import shared_dir


def _max_rounds(n: int) -> int:
    return max(1, math.ceil(math.log2(max(n, 2)))) + 2


def _edges(df: DataFrame, node: str, parent: str) -> DataFrame:
    """``(e, p)`` with ``p`` NULL when the parent is NULL or names no node."""
    nodes = df.select(F.col(node).alias("e"), F.col(parent).alias("m"))
    known = df.select(F.col(node).alias("k"))
    return nodes.join(known, nodes["m"] == known["k"], "left").select("e", F.col("k").alias("p"))


def chains_to_top(df: DataFrame, node: str = "employee_id", parent: str = "manager_id") -> DataFrame:
    """Per node: ``level`` (links followed to the top) and ``top`` (where the chain stops).

    Pointer jumping: each round replaces a node's pointer by its pointer's pointer
    and adds the distances, so after ``r`` rounds chains of length ``2**r`` are
    resolved. A node still unresolved after ``log2(n) + 2`` rounds is on or runs
    into a cycle; its level and top are NULL.
    """
    shared_dir(df.sparkSession)
    edges = _edges(df, node, parent)
    state = edges.select(
        "e",
        F.coalesce("p", "e").alias("anc"),
        F.when(F.col("p").isNull(), 0).otherwise(1).alias("dist"),
        F.col("p").isNull().alias("done"),
    ).checkpoint(eager=True)
    finished, unfinished = [state.where("done")], state.where("not done")
    for _ in range(_max_rounds(state.count())):
        if unfinished.isEmpty():
            break
        ahead = reduce(DataFrame.union, [*finished, unfinished]).toDF("t_e", "t_anc", "t_dist", "t_done")
        stepped = (
            unfinished.join(ahead, unfinished["anc"] == ahead["t_e"])
            .select("e", F.col("t_anc").alias("anc"), (F.col("dist") + F.col("t_dist")).alias("dist"), F.col("t_done").alias("done"))
            .checkpoint(eager=True)
        )
        finished.append(stepped.where("done"))
        unfinished = stepped.where("not done")
    return reduce(DataFrame.union, [*finished, unfinished]).select(
        F.col("e").alias(node),
        F.when(F.col("done"), F.col("dist")).cast("int").alias("level"),
        F.when(F.col("done"), F.col("anc")).alias("top"),
    )


def team_sizes(df: DataFrame, node: str = "employee_id", parent: str = "manager_id") -> DataFrame:
    """Per node with at least one direct report: direct reports and all reports below.

    After ``r`` rounds a node knows how many nodes lie less than ``2**r`` levels below it,
    itself included, and which one lies ``2**r`` levels above. It passes its count up there,
    which adds the levels from ``2**r`` on. Counts meet as sums, so a manager of very many is no
    bottleneck. Nodes that still have one above them after more levels than there are nodes run
    into a cycle, and the nodes that they then point to are those on cycles. These are grouped by
    cycle (smallest node id on it), and every member's total is the rest of the cycle plus the
    teams that hang off any member.
    """
    shared_dir(df.sparkSession)
    edges = _edges(df, node, parent).checkpoint(eager=True)
    child = edges.where(F.col("p").isNotNull()).select(F.col("e").alias("c"), F.col("p").alias("par"))
    direct = child.groupBy("par").agg(F.count(F.lit(1)).alias("direct_reports"))

    state = edges.select("e", F.col("p").alias("anc"), F.lit(1).cast("bigint").alias("size")).checkpoint(eager=True)
    for _ in range(_max_rounds(state.count())):
        below = state.where("anc is not null")
        if below.isEmpty():
            break
        more = below.groupBy(F.col("anc").alias("to")).agg(F.sum("size").alias("more"))
        ahead = below.select(F.col("e").alias("at"), F.col("anc").alias("next"))
        state = (
            state.join(more, state["e"] == more["to"], "left")
            .join(ahead, state["anc"] == ahead["at"], "left")
            .select("e", F.col("next").alias("anc"), (F.col("size") + F.coalesce("more", F.lit(0))).alias("size"))
            .checkpoint(eager=True)
        )
    on_cycles = state.where("anc is not null").select(F.col("anc").alias("e")).distinct()
    waiting = edges.join(on_cycles, "e", "left_semi")
    sizes = state.join(on_cycles, "e", "left_anti").select("e", "size")

    settled_totals = direct.join(sizes, direct["par"] == sizes["e"], "inner").select(
        F.col("par").alias(node), "direct_reports", (F.col("size") - 1).alias("total_reports")
    )
    if waiting.isEmpty():
        return settled_totals

    # Nodes on cycles: label each with the smallest id on its cycle.
    sizes = sizes.checkpoint(eager=True)
    cyc = waiting.select("e", "p")
    state = cyc.select("e", F.col("p").alias("anc"), F.least("e", "p").alias("lab")).checkpoint(eager=True)
    for _ in range(_max_rounds(cyc.count())):
        t = state.select(F.col("e").alias("t_e"), F.col("anc").alias("t_anc"), F.col("lab").alias("t_lab"))
        state = (
            state.join(t, state["anc"] == t["t_e"], "inner")
            .select("e", F.col("t_anc").alias("anc"), F.least("lab", "t_lab").alias("lab"))
            .checkpoint(eager=True)
        )
    labels = state.select("e", "lab")
    cycle_size = labels.groupBy("lab").agg(F.count(F.lit(1)).alias("csize"))
    hanging = (
        child.join(sizes, child["c"] == sizes["e"], "inner")
        .join(labels.withColumnRenamed("e", "member"), F.col("par") == F.col("member"), "inner")
        .groupBy("lab")
        .agg(F.sum("size").alias("hang"))
    )
    cyc_totals = (
        labels.join(cycle_size, "lab")
        .join(hanging, "lab", "left")
        .join(direct, labels["e"] == direct["par"], "inner")
        .select(
            F.col("e").alias(node),
            "direct_reports",
            (F.col("csize") - 1 + F.coalesce(F.col("hang"), F.lit(0))).cast("bigint").alias("total_reports"),
        )
    )
    return settled_totals.unionByName(cyc_totals)
