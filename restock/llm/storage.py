"""Intermediate tables in the cluster's shared folder, written once and read by later steps."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from restock.session import work_dir

#: Whether Spark deletes the shuffle files of a query as soon as it has ended.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame) -> DataFrame:
    """Write `df` as Parquet to a new folder of its own and return the table read from there.

    Later steps then start from files that outlive any executor, and a value that was
    computed once is the same for all of them.  The shuffle files behind the table are
    deleted at once, so a chain of steps needs no more disk than its largest step.  Folders
    are named after the application
    (`<work folder>/llm/<application id>/...`) and can be deleted once it has ended.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark)}/llm/{spark.sparkContext.applicationId}/{uuid.uuid4().hex}"
    before = spark.conf.get(_CLEANUP)
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
