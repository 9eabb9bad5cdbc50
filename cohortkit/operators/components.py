"""Connected components of an edge list, by hooking roots and jumping pointers.

Every node carries a label, the smallest node id that it knows of in its
component. In each round it takes the smallest label among its neighbours and
hands that label on to the node that its own old label names, so that whole
trees move at once; then every label is replaced by its label's label. A chain
therefore settles in a number of rounds that grows with the logarithm of its
length. A round is joins and grouped minimums, which Spark pre-aggregates, so
a node with very many neighbours sends one row per task. Labels are written
to the shared folder each round; the plan does not grow with the rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.operators.store import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges(src, dst)`` of node ids of any orderable type -> ``(node, component)``.

    The component id is the smallest node id of the component. Edges with a
    null end are ignored; a self-loop makes a component of one node.
    """
    known = edges.select("src", "dst").where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    both = stored(
        known.unionByName(known.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct(),
        "component-edges",
    )
    labels = stored(
        both.groupBy(F.col("src").alias("node")).agg(F.least(F.col("node"), F.min("dst")).alias("label")),
        "component-labels",
    )
    while True:
        low = (
            both.join(labels, F.col("dst") == F.col("node"))
            .groupBy("src")
            .agg(F.min("label").alias("low"))
        )
        seen = labels.join(low, F.col("node") == F.col("src"))
        offers = seen.select(
            F.explode(
                F.array(
                    F.struct("node", F.least("label", "low").alias("label"), F.col("label").alias("old")),
                    F.struct(F.col("label").alias("node"), F.col("low").alias("label"), F.lit(None).cast(labels.schema["label"].dataType).alias("old")),
                )
            ).alias("offer")
        ).select("offer.*")
        hooked = offers.groupBy("node").agg(F.min("label").alias("label"), F.max("old").alias("old"))
        jump = hooked.select(F.col("node").alias("via"), F.col("label").alias("further"))
        moved = stored(
            hooked.join(jump, F.col("label") == F.col("via")).select("node", F.least("label", "further").alias("label"), "old"),
            "component-labels",
        )
        labels = moved.select("node", "label")
        if moved.where(F.col("label") != F.col("old")).isEmpty():
            return labels.withColumnRenamed("label", "component")
