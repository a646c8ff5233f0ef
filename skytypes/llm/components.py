"""Distributed connected components for arbitrarily large graphs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    expr,
    greatest,
    least,
)

from skytypes.llm.skew import salt_column
from skytypes.storage.workspace import snapshot


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Reduce edges (``high``, ``low``), with high > low, to one edge from each node to the minimum
    node of its component. The minimum node itself has no outgoing edge.

    In each iteration a node's parent is its smallest neighbour. The edge to the parent is rewired
    to the grandparent, and every other edge to the parents of its endpoints, halving path lengths.
    Each iteration is checkpointed, and edges are salted to avoid skew from high-degree nodes.
    """
    while True:
        edges = snapshot(_contract_edges(edges.select("high", "low")))
        if not edges.filter("moved").count():
            return edges.drop("moved")


def _contract_edges(edges: DataFrame) -> DataFrame:
    salted = edges.withColumn("lane", salt_column(edges, "high", "low"))
    parents = (
        salted.select(explode(array("high", "low")).alias("node"), "low", "lane")
        .groupBy("node")
        .agg(F.min("low").alias("parent"), collect_set("lane").alias("lanes"))
        .select("node", explode("lanes"), "parent")
    )
    rewired_high = expr("if(low = high_parent, high, high_parent)")
    high = greatest(rewired_high, "low_parent")
    low = least(rewired_high, "low_parent")
    is_changed = (high != col("high")) | (low != col("low"))
    return (
        salted.join(parents.toDF("high", "lane", "high_parent"), ["high", "lane"])
        .join(parents.toDF("low", "lane", "low_parent"), ["low", "lane"])
        .select(high.alias("high"), low.alias("low"), is_changed.alias("moved"))
        .filter("high != low")
        .groupBy("high", "low")
        .agg(F.max("moved").alias("moved"))
    )
