"""Resolve chains of directed edges to their terminal nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import coalesce, col, count_if, least, lit

from tillroll.operators.joins import lookup_join
from tillroll.storage.workspace import materialize, materialize_and_clean_up


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Given edges (`node`, `next`) with one row per node, return `node`, `end` and `reachesLoop`.

    `end` is the first node on the path with no outgoing edge or, if the path enters a cycle, the
    smallest node in that cycle. Each iteration doubles the distance covered (pointer jumping), so a
    chain of a million edges takes twenty. An iteration costs one join and one write to shared storage.
    """
    return materialize_and_clean_up(
        edges.sparkSession, lambda: _find_terminal_nodes(edges)
    )


def _find_terminal_nodes(edges: DataFrame) -> DataFrame:
    paths, num_unresolved = _materialize_paths(
        edges.selectExpr("node", "next AS end", "next AS least", "false AS arrived")
    )
    hops, prev_num_unresolved = 1, None

    # If an iteration resolves no nodes, all remaining paths lead into cycles. Once the hop count
    # reaches the number of unresolved nodes, each path has entered and fully traversed its cycle.
    while num_unresolved and (
        num_unresolved != prev_num_unresolved or hops < num_unresolved
    ):
        hops = 2 * hops
        prev_num_unresolved = num_unresolved
        paths, num_unresolved = _materialize_paths(
            _jump_pointers(paths.where("not arrived"), paths).unionByName(
                paths.where("arrived")
            )
        )

    unresolved = paths.where("not arrived")
    cyclic = lookup_join(
        unresolved.select("node", "end"),
        paths.selectExpr("node AS end", "least"),
        "end",
        "left",
    )
    resolved = paths.where("arrived").selectExpr("node", "end", "false AS reachesLoop")
    return resolved.union(cyclic.selectExpr("node", "least", "true"))


def _jump_pointers(unresolved: DataFrame, paths: DataFrame) -> DataFrame:
    """Extend each unresolved path with the known path that starts at its current end."""
    next_paths = paths.toDF("end", "onwardEnd", "onwardLeast", "onwardArrived")
    return lookup_join(unresolved, next_paths, "end", "left").select(
        "node",
        coalesce("onwardEnd", "end").alias("end"),
        least("onwardLeast", "least").alias("least"),
        coalesce("onwardArrived", lit(True)).alias("arrived"),
    )


def _materialize_paths(paths: DataFrame) -> tuple[DataFrame, int]:
    """Return the materialized paths and the number still unresolved, counted during the write."""
    metrics = Observation()
    return materialize(
        paths.observe(metrics, count_if(~col("arrived")).alias("moving"))
    ), metrics.get.get("moving", 0)
