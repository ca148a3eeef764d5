"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration merges every node into its representative: the minimum of the node and its neighbours
under some ordering. The edges between representatives form the next graph. A random ordering
removes a constant fraction of the nodes regardless of path length. Each ordering is used for two
iterations, because a hub's representative is then the minimum among its neighbours and contracts
the entire star. Neighbours are only processed by aggregations or salted joins, so the edges of a
high-degree node never have to fit in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from textlens.operators.joins import measured, rename_columns, get_table_size, skew_join
from textlens.operators.partitioning import compact_table

EDGE_COLUMNS = ("a", "b")


def connected_components(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Assign a component ``label`` to each ``node`` that has at least one edge.

    ``edges`` must have non-null endpoints ``a`` and ``b``. Each ``by`` group is a separate graph.
    The label is one of the component's nodes. Self-loops are ignored.
    """
    edges = compact_table(_normalize_edges(edges, by))
    contractions = []
    while get_table_size(edges).rows:
        representatives = compact_table(
            _select_representatives(edges, by, order=len(contractions) // 2)
        )
        contractions.append(representatives)
        for endpoint in EDGE_COLUMNS:
            joined = skew_join(
                edges,
                rename_columns(representatives, node=endpoint),
                [*by, endpoint],
                key_rows="degree",
            )
            edges = joined.drop(endpoint).withColumnRenamed("leader", endpoint)
        edges = compact_table(_normalize_edges(edges, by))
    if not contractions:
        return edges.withColumnsRenamed({"a": "node", "b": "label"})

    labels = contractions.pop().select(*by, "node", col("leader").alias("label"))
    for representatives in reversed(contractions):
        members = skew_join(
            representatives,
            rename_columns(labels, node="leader"),
            [*by, "leader"],
            "left",
        )
        # A representative with no remaining edges covers its whole component, so it is the label.
        label = coalesce("label", "leader").alias("label")
        labels = measured(members.select(*by, "node", label))
    return labels


def _normalize_edges(edges: DataFrame, by: Sequence[str]) -> DataFrame:
    sorted_endpoints = least(*EDGE_COLUMNS).alias("a"), greatest(*EDGE_COLUMNS).alias(
        "b"
    )
    return edges.filter(col("a") != col("b")).select(*by, *sorted_endpoints).distinct()


def _select_representatives(
    edges: DataFrame, by: Sequence[str], order: int
) -> DataFrame:
    """Return each node's representative (``leader``) and ``degree``.

    ``order=0`` compares node values directly, which is cheapest. Other values seed a random order.
    """

    def sort_key(endpoint: str) -> Column:
        return struct(
            xxhash64(endpoint, lit(order)).alias("hash"), col(endpoint).alias("node")
        )

    min_node = (
        F.min(least(*map(sort_key, EDGE_COLUMNS)))["node"]
        if order
        else F.min(least(*EDGE_COLUMNS))
    )
    return (
        edges.withColumn("node", explode(array(*EDGE_COLUMNS)))
        .groupBy(*by, "node")
        .agg(min_node.alias("leader"), count("*").alias("degree"))
    )
