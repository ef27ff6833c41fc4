"""Graph operators: connected components and pairwise set overlaps."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaymill.functions.columns import named
from assaymill.operators.joins import Lookup, hot_key_salts, salted_join
from assaymill.session import TASK_ROWS
from assaymill.sources.workspace import (
    checkpoint,
    observe_metrics,
    scratch_folder,
    stage,
)


def build_shared_key_edges(df: DataFrame, key: str, node: str) -> DataFrame:
    """Connect nodes that share a ``key`` by linking each to the minimum node, avoiding all-pairs edges."""
    hubs = (
        df.groupBy(key)
        .agg(F.min(node).alias("_hub"), F.max(node).alias("_last"))
        .filter("_hub < _last")
    )
    with_hubs = Lookup(hubs.drop("_last"), [key]).join(df.select(key, node))
    return with_hubs.filter(F.col(node) > F.col("_hub")).select(node, "_hub")


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` in ``edge_list`` (two bigint columns) with its ``component``, the minimum connected node.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), so the number of iterations is logarithmic rather than linear in the path length.
    An edge always points from a ``node`` to a smaller ``parent``.
    """
    cols = edge_list.columns
    edges = edge_list.select(
        F.greatest(*cols).alias("node"), F.least(*cols).alias("parent")
    ).filter("node > parent")
    task_rows = TASK_ROWS.of(edge_list.sparkSession)
    edge_count = edges.count()
    with scratch_folder(edge_list.sparkSession, "edges") as folder:
        for iteration in count():
            # The edge count never increases. Fuller partitions make local contraction more effective.
            coalesced = edges.distinct().coalesce(
                max(1, math.ceil(edge_count / task_rows))
            )
            edges, observation = observe_metrics(
                _contract_locally(coalesced, task_rows)
            )
            edges = stage(edges, f"{folder}/{iteration}")
            edge_count = observation.get["rows"]
            neighbourhoods = Lookup(
                _neighbourhoods(edges), ["center"], unsettled="count_if(NOT settled)"
            )
            if not neighbourhoods.metrics["unsettled"]:
                return neighbourhoods.table.selectExpr(
                    "center AS node", "least AS component"
                )
            large_star = neighbourhoods.join(
                edges.withColumnRenamed("parent", "center")
            )
            edges = _small_star(large_star.selectExpr("node", "least AS parent"))


def _neighbourhoods(edges: DataFrame) -> DataFrame:
    """Return the minimum of each node and its neighbours, and whether the node is the root or a leaf of a star."""
    nodes = edges.selectExpr("stack(2, node, parent, parent, null) AS (center, parent)")
    is_root = "count(parent) = 0"
    is_leaf = "count(parent) = count(*) AND min(parent) = max(parent)"
    return nodes.groupBy("center").agg(
        *named(least="coalesce(min(parent), center)", settled=f"{is_root} OR {is_leaf}")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its other parents to its minimum parent."""
    min_parents = Lookup(
        edges.groupBy("node").agg(F.min("parent").alias("least")), ["node"]
    )
    other_parents = (
        min_parents.join(edges).filter("parent > least").select("parent", "least")
    )
    return min_parents.table.union(other_parents).toDF("node", "parent")


def _contract_locally(edges: DataFrame, chunk_size: int) -> DataFrame:
    """Contract chunks of about ``chunk_size`` edges into stars. This preserves connectivity and saves iterations."""

    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= chunk_size:
                yield pa.Table.from_batches(buffer)
                buffer = []
        if buffer:
            yield pa.Table.from_batches(buffer)

    def contract_to_stars(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            nodes, endpoints = np.unique(
                np.concatenate([chunk["node"], chunk["parent"]]), return_inverse=True
            )
            endpoints = endpoints.reshape(2, -1)
            roots = np.arange(len(nodes))
            while ((pairs := roots[endpoints])[0] != pairs[1]).any():
                np.minimum.at(roots, pairs.max(axis=0), pairs.min(axis=0))
                while (roots != roots[roots]).any():
                    roots = roots[roots]
            is_leaf = nodes != nodes[roots]
            yield pa.record_batch(
                {"node": nodes[is_leaf], "parent": nodes[roots][is_leaf]}
            )

    return edges.mapInArrow(contract_to_stars, "node bigint, parent bigint")


def set_overlaps(df: DataFrame, group: str, member: str) -> DataFrame:
    """Return the ``shared``, ``size_a`` and ``size_b`` counts for each overlapping pair ``group_a`` < ``group_b``.

    Designed for few groups with many members. To avoid a member-level self-join, members are first counted by
    their exact combination of groups. Only distinct combinations are expanded into pairs, all of which appear
    in the result. Large combinations are salted across multiple tasks.
    """
    memberships = df.select(member, group).distinct()
    groups_by_member = memberships.groupBy(member).agg(
        F.sort_array(F.collect_list(group)).alias("groups")
    )
    member_counts = groups_by_member.groupBy("groups").agg(
        F.count("*").alias("members")
    )
    combinations = checkpoint(
        member_counts.withColumn("combination", F.monotonically_increasing_id())
    )
    left = combinations.select(
        "combination", "members", F.explode("groups").alias("group_a")
    )
    sizes = Lookup(
        left.groupBy(F.col("group_a").alias("_group")).agg(
            F.sum("members").alias("_size")
        ),
        ["_group"],
    )
    right = left.selectExpr("combination", "group_a AS group_b")
    joined = salted_join(
        left, right, ["combination"], hot_key_salts(left, right, ["combination"])
    )
    pairs = (
        joined.filter("group_a < group_b")
        .groupBy("group_a", "group_b")
        .agg(F.sum("members").alias("shared"))
    )
    for side in "ab":
        with_size = sizes.join(pairs.withColumn("_group", F.col(f"group_{side}")))
        pairs = with_size.withColumnRenamed("_size", f"size_{side}").drop("_group")
    return pairs
