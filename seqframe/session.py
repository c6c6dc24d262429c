"""Session helpers: where jobs keep the tables and files they write."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job's outputs, under the cluster's shared checkpoint folder.

    The base is the session's ``spark.checkpoint.dir``, which on a cluster names shared
    storage that every executor can reach; each call returns a new sub-folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return f"{base.rstrip('/')}/seqframe/{name}-{uuid.uuid4().hex}"
