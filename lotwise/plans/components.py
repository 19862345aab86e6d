"""Connected components by repeated hooking and shortcutting, based on Shiloach and Vishkin (1982)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.plans.scratch import checkpoint


def _get_min_label_per_node(candidate_labels: DataFrame) -> DataFrame:
    return checkpoint(
        candidate_labels.toDF("node", "label")
        .groupBy("node")
        .agg(F.min("label").alias("label"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of a two-column edge list with its ``label``, the smallest node in its component.

    A label acts as a parent pointer to a smaller node in the component. In each iteration, a node adopts
    any lower label from a neighbour and propagates it to its parent (hooking), and every node jumps to its
    parent's label (shortcutting). Long chains therefore converge in about log(length) iterations.
    """
    edges = checkpoint(edges.toDF("node", "neighbour"))
    edges = edges.union(edges.select("neighbour", "node"))
    labels = _get_min_label_per_node(edges.select("node", F.least("node", "neighbour")))
    while True:
        updates = (
            edges.join(labels, "node")
            .join(labels.toDF("neighbour", "offer"), "neighbour")
            .filter(F.col("offer") < F.col("label"))
        )
        if updates.isEmpty():
            return labels
        shortcuts = labels.join(labels.toDF("label", "offer"), "label").select(
            "node", "offer"
        )
        labels = _get_min_label_per_node(
            updates.select(F.explode(F.array("node", "label")), "offer").union(
                shortcuts
            )
        )
