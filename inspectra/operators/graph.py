"""Connected components of properties linked through shared photo names.

Properties and photo names form a bipartite graph. Min-label propagation runs
on that graph directly: each name takes the least label of its properties,
each property the least label of its names and then its label's label.
Property-to-property edges are never materialised, so a camera name shared by
a million properties costs one aggregation row instead of a trillion pairs.
Each round is two partial aggregations and one join; labels are checkpointed
to the shared checkpoint folder every round so the plan does not grow with the
number of rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inspectra.session import checkpoint_root


def component_labels(pairs: DataFrame, node: str, link: str) -> DataFrame:
    """``(node, component)`` where component is the least node id reachable through shared links.

    Each round propagates the least label across links and then jumps each
    node to its label's label (its label is itself a node of the same
    component), so long chains converge in a number of rounds logarithmic in
    their length rather than linear.
    """
    spark = pairs.sparkSession
    checkpoint_root(spark)
    pairs = pairs.select(node, link).distinct().checkpoint()
    labels = pairs.select(node).distinct().withColumn("component", F.col(node))
    while True:
        via_link = pairs.join(labels, node).groupBy(link).agg(F.min("component").alias("lc"))
        proposed = pairs.join(via_link, link).groupBy(node).agg(F.min("lc").alias("lc"))
        spread = labels.join(proposed, node, "left").select(
            node, F.least("component", F.coalesce("lc", "component")).alias("component"),
            F.col("component").alias("before"))
        hop = spread.select(F.col(node).alias("_label"), F.col("component").alias("_jump"))
        jumped = (spread.join(hop, spread["component"] == hop["_label"], "left")
                  .select(node, F.least("component", F.coalesce("_jump", "component")).alias("component"),
                          "before")
                  .checkpoint())
        labels = jumped.select(node, "component")
        if jumped.filter(F.col("component") < F.col("before")).limit(1).count() == 0:
            return labels


def linked_property_groups(images: DataFrame) -> DataFrame:
    """Properties in a component of two or more, with the component's least id and size."""
    named = images.filter(F.col("property_id").isNotNull() & F.col("image_name").isNotNull()
                          & (F.col("image_name") != "")).select("property_id", "image_name").distinct()
    shared = (named.groupBy("image_name").agg(F.count("*").alias("n")).filter("n > 1")
              .select("image_name"))
    pairs = named.join(shared, "image_name", "left_semi")
    labels = component_labels(pairs, "property_id", "image_name")
    sizes = labels.groupBy("component").agg(F.count("*").alias("group_size"))
    return labels.join(sizes, "component").filter("group_size >= 2").select(
        "property_id", F.col("component").alias("group_id"), F.col("group_size").cast("bigint"))
