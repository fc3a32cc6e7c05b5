"""Iterative graph algorithms that converge in few iterations, even on long paths.

Each iteration is materialized to shared storage to truncate the lineage and tolerate executor loss.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    explode,
    lit,
    pmod,
    struct,
    when,
)

from windrow.functions.columns import (
    aliased_columns,
    fill_null,
    make_struct,
    inline_structs,
)
from windrow.workspace import materialize, materialize_and_count

_NUM_SALTS = 256


def propagate_to_roots(edges: DataFrame) -> DataFrame:
    """Resolve each node of a forest to its root by pointer doubling, accumulating flow along the way.

    Each row has a ``cell``, its ``inflow``, a ``target`` and the number of ``steps`` to that target. While
    ``is_open`` is true, the target is another row's cell. In the result, ``target`` is the root, ``steps`` is
    the full path length, and ``inflow`` includes the inflow of all upstream rows.
    """
    is_open = col("is_open")
    # Closed rows join to themselves, so a sink shared by many rows does not become a hot join key.
    join_key = when(is_open, col("target")).otherwise(col("cell"))
    updated_columns = aliased_columns(
        target=col("next.target"),
        steps=col("steps") + when(is_open, col("next.steps")).otherwise(0),
        is_open=col("next.is_open"),
        inflow=col("inflow") + fill_null("received", 0.0),
    )
    edges, n_open = materialize_and_count(edges, is_open)
    while n_open:
        inflows = (
            edges.where(is_open)
            .groupBy(col("target").alias("cell"))
            .agg(F.sum("inflow").alias("received"))
        )
        next_hops = edges.select(
            col("cell").alias("via"), struct("target", "steps", "is_open").alias("next")
        )
        joined = (
            edges.withColumn("via", join_key)
            .join(next_hops, "via")
            .join(inflows, "cell", "left")
        )
        edges, n_open = materialize_and_count(
            joined.select("cell", *updated_columns), is_open
        )
    return edges


def connected_components(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Map each ``node`` to the minimum node of its component as ``parent``, omitting the minimum node itself.

    ``edges`` link a ``node`` to a smaller ``parent``; ``keys`` identify independent graphs. Implements the
    alternating star algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    Minima are aggregated and joined back with a salt, so a high-degree node's edges are spread across tasks.
    """
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges, keys):
        edges = materialize(
            _small_star(materialize(_large_star(edges, keys).distinct()), keys)
        )
    return edges


def _large_star(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    salted = edges.withColumn("salt", _salt())
    endpoints = salted.withColumn("hub", explode(array("node", "parent")))
    min_parents = _min_parent_per_hub(endpoints, [*keys, "hub"]).withColumnRenamed(
        "hub", "parent"
    )
    return salted.join(min_parents, [*keys, "parent", "salt"]).select(
        *keys, "node", col("least").alias("parent")
    )


def _small_star(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Link each node and its smaller neighbours to the minimum among them."""
    salted = edges.withColumn("salt", _salt())
    relinked_node = when(col("parent") == col("least"), col("node")).otherwise(
        col("parent")
    )
    joined = salted.join(
        _min_parent_per_hub(salted, [*keys, "node"]), [*keys, "node", "salt"]
    )
    return joined.select(
        *keys, *aliased_columns(node=relinked_node, parent=col("least"))
    ).distinct()


def _salt() -> Column:
    return pmod(F.hash("node", "parent"), lit(_NUM_SALTS))


def _min_parent_per_hub(salted_edges: DataFrame, hub_keys: Sequence[str]) -> DataFrame:
    """Return each hub's minimum parent as ``least``, with one row per distinct salt among its edges."""
    partial_minima = salted_edges.groupBy(*hub_keys, "salt").agg(
        F.min("parent").alias("least")
    )
    return partial_minima.withColumn(
        "least", F.min("least").over(Window.partitionBy(*hub_keys))
    )


def _is_star_forest(edges: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = inline_structs(
        [
            make_struct(end=col("node"), is_child=True),
            make_struct(end=col("parent"), is_child=False),
        ]
    )
    is_unconverged = bool_or("is_child") & (count("*") > 1)
    nodes = (
        edges.select(*keys, endpoints)
        .groupBy(*keys, "end")
        .agg(is_unconverged.alias("is_unsettled"))
    )
    return nodes.where("is_unsettled").isEmpty()
