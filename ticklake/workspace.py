"""Where jobs that write keep their output: the cluster's shared checkpoint folder.

Jobs that build a store or stage a rewrite need a folder that every executor can reach and that
outlives a lost executor. That folder is the one the cluster names in ``spark.checkpoint.dir``.
Only a local session without that setting gets a fresh private folder, as in tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, set up for ``checkpoint()`` too."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not folder and not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the whole cluster")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder or tempfile.mkdtemp(prefix="ticklake-"))
    return (folder or sc.getCheckpointDir()).rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A new folder for one run of one job. It is left in place: results read from it lazily."""
    return f"{shared_folder(spark)}/ticklake/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df, label: str):
    """Write ``df`` once as a Parquet table in the shared folder and read it back.

    This cuts the lineage, so later steps and a lost executor read written files instead of
    recomputing the plan, and the table is columnar for the reads that follow.
    """
    path = run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
