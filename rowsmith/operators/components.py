"""Connected components of records linked through shared keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.session import ensure_checkpoint_dir


def connected_components(nodes: DataFrame, memberships: DataFrame, node: str = "node",
                         group: str = "group_key", max_iterations: int = 100) -> DataFrame:
    """Label every node with the least node id of its connected component.

    ``memberships`` holds (node, group_key) rows: nodes sharing a group key are linked.
    Links are never expanded into node pairs; instead labels alternate between nodes and
    keys: a key takes the least label of its members, a node the least label of its keys.
    Each node then also takes its label's own label (pointer jumping), which halves long
    chains every round, so rounds grow with the logarithm of a component's length rather
    than the length itself. Each round is a few aggregations and joins on one-row-per-key
    and one-row-per-node tables, so a key shared by a third of all nodes costs one partial
    aggregate per task (and adaptive skew-join handling for the join back). Labels are
    checkpointed every round to cut lineage; the loop stops when no label falls, after at
    most ``max_iterations`` rounds.
    """
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    m = memberships.select(F.col(node).alias("_n"), F.col(group).alias("_g")).distinct()
    m = m.checkpoint()
    labels = nodes.select(F.col(node).alias("_n"), F.col(node).alias("_label")).checkpoint()
    for _ in range(max_iterations):
        key_labels = (m.join(labels, "_n").groupBy("_g").agg(F.min("_label").alias("_gl")))
        offered = m.join(key_labels, "_g").groupBy("_n").agg(F.min("_gl").alias("_offer"))
        stepped = (labels.join(offered, "_n", "left")
                   .select("_n", F.col("_label").alias("_old"),
                           F.least("_label", F.coalesce("_offer", "_label")).alias("_label")))
        parents = labels.select(F.col("_n").alias("_label"), F.col("_label").alias("_jump"))
        updated = (stepped.join(parents, "_label", "left")
                   .select("_n", F.least("_label", F.coalesce("_jump", "_label")).alias("_label"),
                           "_old")
                   .select("_n", "_label", (F.col("_label") < F.col("_old")).alias("_fell")))
        updated = updated.checkpoint()
        fell = updated.where(F.col("_fell")).count()
        labels = updated.select("_n", "_label")
        if fell == 0:
            break
    else:
        raise RuntimeError(f"components did not converge in {max_iterations} rounds")
    return labels.select(F.col("_n").alias(node), F.col("_label").alias("component"))
