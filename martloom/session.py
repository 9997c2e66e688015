"""Where jobs keep their intermediate and stored tables.

Jobs write under the shared folder that the cluster names in
``spark.checkpoint.dir``; the same folder holds checkpoints that cut long
lineages. A job never falls back to a machine-local folder: if the setting is
missing the caller has to provide one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder to write to")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_workspace(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; runs never share a folder."""
    return f"{shared_dir(spark)}/martloom/{job}/run-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared folder and read it back.

    The plan runs a single time; later steps, and a lost executor's retries,
    read the written files instead of recomputing the original scan. Unlike
    an RDD checkpoint, the written table is columnar, so later projections
    and filters are pushed into its scan.
    """
    spark = df.sparkSession
    folder = f"{shared_dir(spark)}/martloom/stages/{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return spark.read.parquet(folder)
