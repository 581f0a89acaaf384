"""Connected components of a graph whose edges are spread over the cluster."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.storage import broadcast_if_small, materialize


def components(edges: DataFrame, rounds: int | None = None) -> DataFrame:
    """The smallest node that each node of ``edges`` (a, b) reaches: node, component.

    Each round takes the least label among a node's neighbours and then the label
    of that label, so long chains need few rounds.  Labels are written to shared
    storage after every round; only whether any changed comes to the driver.
    After ``rounds`` rounds, nodes with one label are connected, but a component
    may still have several labels.
    """
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = materialize(both.distinct(), "links")
    labels = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("label")).withColumnRenamed("a", "node")
    labels = materialize(labels, "labels")
    for turn in itertools.count(1):
        known = broadcast_if_small(labels.select(F.col("node").alias("root"), F.col("label").alias("root_label")))
        sent = both.join(known, F.col("b") == F.col("root")).select(
            F.col("a").alias("node"), F.col("root_label").alias("label"), F.lit(None).cast("long").alias("old")
        )
        lowered = (
            labels.withColumn("old", F.col("label"))
            .unionByName(sent)
            .groupBy("node")
            .agg(F.min("label").alias("label"), F.max("old").alias("old"))
        )
        jumped = materialize(
            lowered.join(known, F.col("label") == F.col("root")).select(
                "node", "old", F.least("label", "root_label").alias("label")
            ),
            "labels",
        )
        labels = jumped.select("node", "label")
        if turn == rounds or not jumped.where("old <> label").limit(1).count():
            return labels.withColumnRenamed("label", "component")
