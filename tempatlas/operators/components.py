"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tempatlas.session import materialize

SALTS = 16
# Each round's labels are stored in files of about so many rows, so a small graph takes a few small tasks.
FILE_ROWS = 200_000


def smallest_reachable(links: DataFrame) -> DataFrame:
    """Each node that has a link, with the smallest node reachable from it: ``node, label``.

    ``links`` has the columns ``a`` and ``b`` of one comparable type; direction
    does not matter. Each round a node takes the smallest label among its own
    and its neighbours'. Then all nodes that shared a label follow whichever of
    them found the smallest, or that label's own label, so whole groups merge at
    once and the rounds grow with the logarithm of the longest chain, in
    whatever order its nodes are named. A large component shares one label; the
    join on labels spreads such a key over several tasks.
    """
    both = materialize(links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    files = both.count() // FILE_ROWS + 1
    both = both.coalesce(files)
    labels = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("label")).withColumnRenamed("a", "node")
    labels = materialize(labels.coalesce(files))
    while True:
        near = both.join(labels, F.col("a") == F.col("node")).select(F.col("b").alias("node"), "label")
        spread = labels.withColumn("old", F.col("label")).unionByName(near, allowMissingColumns=True).groupBy("node").agg(
            F.min("label").alias("label"), F.max("old").alias("old"))
        salt = F.pmod(F.xxhash64("node"), F.lit(SALTS)).cast("int")
        # A node passes its label on to those who have the node itself, or the node's old label, as theirs.
        followed = spread.select(F.explode(F.array_distinct(F.array("node", "old"))).alias("followed"), "label")
        above = followed.where(F.col("followed") != F.col("label")).groupBy("followed").agg(F.min("label").alias("above")).select(
            F.col("followed").alias("label"), "above", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
        jumped = materialize(spread.withColumn("salt", salt).join(above, ["label", "salt"], "left").select(
            "node", F.least("label", "above").alias("label")).coalesce(files))
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "node").where(F.col("label") != F.col("old"))
        done = changed.isEmpty()
        labels = jumped
        if done:
            return labels
