"""Connected components using iterative joins, for graphs that may contain a giant component."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbwatch.scale.joins import join_null_safe
from kerbwatch.scale.scratch import stage


def find_roots(input_edges: DataFrame) -> DataFrame:
    """Given edges (``a``, ``b``), map each ``node`` to ``root``, its component's smallest node.

    Root nodes are omitted. In each iteration, a node selects its smallest neighbour as its parent,
    shortcuts to its grandparent, and redirects its other edges to the parents (Liu and Tarjan,
    "Simple concurrent labeling algorithms"). The edge count never grows, and each iteration halves
    the length of a chain.
    """
    endpoint_exprs = "greatest(a, b) AS high", "least(a, b) AS low"
    edges = input_edges.filter("a != b").selectExpr(*endpoint_exprs)
    while True:
        parents = edges.groupBy("high").agg(F.min("low"))
        with_parents = join_null_safe(
            edges, parents.toDF("high", "above_high"), ["high"]
        )
        with_parents = join_null_safe(
            with_parents, parents.toDF("low", "above_low"), ["low"], "left"
        )
        edges = stage(
            with_parents.selectExpr(
                "if(low = above_high, high, above_high) AS a",
                "coalesce(above_low, low) AS b",
                "low != above_high OR above_low IS NOT NULL AS moved",
            )
            .filter("a != b")
            .selectExpr(*endpoint_exprs, "moved")
            .groupBy("high", "low")
            .agg(F.max("moved").alias("moved"))
        )
        if edges.filter("moved").isEmpty():
            return edges.selectExpr("high AS node", "low AS root")


def merge_components(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the components connected by ``edges`` and relabel ``component`` in ``members``."""
    roots = find_roots(edges).withColumnRenamed("node", "component")
    merged = join_null_safe(members, roots, ["component"], "left")
    return merged.withColumn("component", F.coalesce("root", "component")).drop("root")


def assign_component_ids(nodes: DataFrame, members: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest ``first_id`` in each node's component.

    ``members`` maps ``node`` to ``component``. Nodes missing from it form singleton components.
    """
    labelled = nodes.join(members.select("node", "component"), "node", "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "node"))
    component_ids = labelled.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return join_null_safe(labelled, component_ids, ["component"])
