"""Connected components of an id graph, by iterated minimum-label propagation.

Ids are linked through shared "hubs" (a normalised id, a match key): every id starts with its own
label; each round, every hub takes the smallest label among its ids and every id the smallest
label among its hubs, and then takes over the label of that label's own id, which halves the way left
on long chains.  The loop stops when no label changes.  Every step is an ordinary aggregate or an equi-join on the hub or the id; a hub shared
by a large share of ids is partially aggregated, and its edges are salted over many tasks for the
join back.  Lineage is cut every round by a reliable checkpoint in the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.operators.skew import hot_keys, salt_large, salt_small
from wardline.session import checkpoint_root


def connected_components(edges: DataFrame, node: str = "node", hub: str = "hub") -> DataFrame:
    """``edges`` holds (node, hub) pairs; returns (node, component) with the component named by
    its smallest node.

    Edges are salted once by hub (``operators.skew``), so a hub shared by a large share of the
    nodes is spread over many tasks when hub labels are joined back to the edges.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    e = edges.select(F.col(node).alias("node"), F.col(hub).alias("hub")).distinct().checkpoint()
    hot = hot_keys(e, "hub").checkpoint()
    e_salted = salt_large(e, "hub", hot).checkpoint()
    labels = e.select("node").distinct().withColumn("label", F.col("node")).checkpoint()
    # labels only ever decrease, so the loop ends; it runs until no label changes
    while True:
        hub_label = e.join(labels, "node").groupBy("hub").agg(F.min("label").alias("hub_label"))
        hub_label = salt_small(hub_label, "hub", hot)
        proposed = e_salted.join(hub_label, ["hub", "_salt"]).groupBy("node").agg(F.min("hub_label").alias("proposed"))
        nearest = labels.join(proposed, "node", "left").select(
            "node", F.least("label", "proposed").alias("label"), (F.col("proposed") < F.col("label")).alias("_changed")
        )
        onward = labels.where("label < node").select(F.col("node").alias("label"), F.col("label").alias("next"))
        new_labels = nearest.join(onward, "label", "left").select("node", F.least("label", "next").alias("label"), "_changed").checkpoint()
        changed = new_labels.where("_changed").limit(1).count()
        labels = new_labels.drop("_changed")
        if not changed:
            break
    return labels.select(F.col("node").alias(node), F.col("label").alias("component"))
