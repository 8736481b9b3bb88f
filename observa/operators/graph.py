"""Connected components of nodes linked through shared keys, as iterated DataFrame joins.

Links are given as memberships ``(node, key)``: two nodes are linked when they share a key (a
phone number, an e-mail address). The graph is kept bipartite, node -- key, so a key held by a
million nodes costs a million membership rows, never the million-squared pairs.

Each round:
1. every key takes the smallest label of its nodes, looked up one step further (label of the label);
2. every node takes the smallest label among its keys, and so does the node that it pointed to, which
   joins whole trees at once;
3. every node's own label moves one step further as well.
Labels only decrease, and the rounds grow with the logarithm of a component's diameter in practice.
Labels are checkpointed every round to cut the lineage, so a lost executor only recomputes one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from observa.session import ensure_checkpoint_dir


def connected_components(memberships: DataFrame, node: str = "node", key: str = "key", max_rounds: int = 100) -> DataFrame:
    """``(node, component)`` for every node with a membership; ``component`` is the smallest
    node of its component. Nodes must be orderable (e.g. a struct of a file name and a row)."""
    spark = memberships.sparkSession
    ensure_checkpoint_dir(spark)
    edges = memberships.select(F.col(node).alias("n"), F.col(key).alias("k")).distinct().checkpoint()
    # ``next`` is the label of a node's label, ``moved`` whether the last round changed anything.
    labels = edges.select("n", F.col("n").alias("label"), F.col("n").alias("next")).distinct()
    for _ in range(max_rounds):
        known = edges.join(labels, "n")
        key_label = known.groupBy("k").agg(F.min("next").alias("low"))
        lowest = edges.join(key_label, "k").groupBy("n").agg(F.min("low").alias("low"))
        stepped = labels.join(lowest, "n", "left")
        offers = stepped.select(F.explode(F.array(
            F.struct("n", F.least("low", "next").alias("to"), F.col("label").alias("old")),
            F.struct(F.col("label").alias("n"), F.col("low").alias("to"), F.lit(None).alias("old")),
        )).alias("o")).select("o.*")
        hooked = offers.groupBy("n").agg(F.min("to").alias("label"), F.max("old").alias("old"))
        parents = hooked.select(F.col("n").alias("label"), F.col("label").alias("next"))
        labels = hooked.join(parents, "label").select("n", "label", "next", ((F.col("label") != F.col("old")) | (F.col("next") != F.col("label"))).alias("moved")).checkpoint()
        if labels.where("moved").isEmpty():
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    return labels.select(F.col("n").alias(node), F.col("label").alias("component"))
