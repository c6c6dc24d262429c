"""Steps of jobs that go over a table several times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqframe.session import scratch_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a step's rows to the shared folder and read them back; the lineage ends there."""
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """The least node that each node is linked to, directly or through others.

    ``links`` has ``a`` and ``b``, each link once in any direction; the result has ``node`` and
    ``least``. In each round nodes take the least label among their neighbours', and then the
    label of that label, so the rounds grow with the logarithm of the longest way.
    """
    both = written(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    labels = written(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("least")), "labels")
    while True:
        own = labels.withColumnRenamed("node", "b")
        near = both.join(own, "b").groupBy(F.col("a").alias("node")).agg(F.min("least").alias("near"))
        nearer = labels.join(near, "node").select("node", F.col("least").alias("old"), F.least("least", "near").alias("label"))
        jump = labels.select(F.col("node").alias("label"), F.col("least").alias("further"))
        moved = written(nearer.join(jump, "label").select("node", "old", F.least("label", "further").alias("least")), "labels")
        labels = moved.select("node", "least")
        if moved.filter("old != least").isEmpty():
            return labels
