"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` from links ``a, b``; the component is its smallest node.

    Every round gives each node the smallest component around it and then that
    component's own, so long chains shrink by half; it ends when nothing has
    changed.  Rounds are checkpointed, so a lost executor repeats one at most.
    """
    ensure_checkpoint_dir(links.sparkSession)
    both = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    labels = (both.groupBy("a").agg(F.min("b").alias("b"))
              .select(F.col("a").alias("node"), F.least("a", "b").alias("component")).checkpoint())
    while True:
        near = (both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near")))
        nearer = (labels.join(near, labels["node"] == near["a"])
                  .select("node", F.col("component").alias("old"), F.least("component", "near").alias("next")))
        jump = labels.select(F.col("node").alias("next"), F.col("component").alias("further"))
        moved = (nearer.join(jump, "next").select("node", "old", F.least("next", "further").alias("component"))
                 .checkpoint())
        labels = moved.select("node", "component")
        if moved.where("old <> component").isEmpty():
            return labels
