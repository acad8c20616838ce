"""Writing result tables and locating a job's output folder."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from restock.session import work_dir


def output_dir(spark: SparkSession, data_dir: str, job: str) -> str:
    """Folder for one job's outputs over the tables of `data_dir`.

    It lies in the shared work folder (see `restock.session.work_dir`), named after
    the input folder so runs over different inputs never overwrite each other.
    """
    tag = os.path.basename(data_dir.rstrip("/")) or "data"
    digest = hashlib.sha1(data_dir.encode()).hexdigest()[:8]
    return f"{work_dir(spark)}/{tag}-{digest}/{job}"


def write_table(df: DataFrame, path: str, partitions: int | None = None) -> str:
    """Write `df` as Parquet at `path`, replacing an earlier table, and return the path.

    Overwriting makes a rerun after a failure give the same table.  `partitions`
    coalesces small results into fewer files.
    """
    out = df.coalesce(partitions) if partitions else df
    out.write.mode("overwrite").parquet(path)
    return path


def scratch_table(df: DataFrame) -> DataFrame:
    """Write `df` to a new folder of this application in the work folder and return the table read from there.

    Whatever is built on it is computed once, and outlives any executor.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark)}/scratch/{spark.sparkContext.applicationId}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_written(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
