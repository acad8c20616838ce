"""Running data-quality counts over the scoring feed read as a stream.

Every row becomes a few events: one for each rule it breaks, and for each id column one
that counts the row and one that names its value.  A single streaming aggregation counts
the events, so its state holds a total per rule and an entry per id value.  A batch reads
and changes only the entries it meets, however long the stream has run.

Each batch hands on the entries it changed.  Rule totals are taken as they are, and id
values met for the first time are added to the number of distinct ones; rows minus
distinct values are the duplicates.  The counts after a batch are those after the one before
plus these changes, written to the batch's own folder.  A batch that is replayed after a
restart has the same rows, state and time, so it writes the same counts again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restock.operators import quality
from restock.sources.sinks import output_dir
from restock.sources.tables import SCORING_BATCH_SCHEMA, table_path


def rule_events(rows: DataFrame, as_of: dt.date) -> DataFrame:
    """(column, rule, is_value, value): the broken rules of each row, and its ids as rows and as values."""
    def event(column: str, rule: str, value: str | None = None):
        return F.struct(F.lit(column).alias("column"), F.lit(rule).alias("rule"), F.lit(value is not None).alias("is_value"),
                        (F.lit(None) if value is None else F.col(value)).cast("string").alias("value"))

    broken = [F.when(condition, event(c, rule)) for c, rule, condition in quality.row_rules(rows.columns, as_of)]
    ids = [event(c, "duplicate", value) for c in quality.DUPLICATE_COLUMNS for value in (None, c)]
    return rows.select(F.inline(F.array_compact(F.array(*broken, *ids))))


def entries(events: DataFrame) -> DataFrame:
    """Number of events per rule and id value, and whether an entry is new in the current batch."""
    # Within a batch the current time is constant.
    return (events.withColumn("time", F.current_timestamp()).groupBy("column", "rule", "is_value", "value")
            .agg(F.count("*").alias("n"), F.min("time").alias("first"), F.max("time").alias("last"))
            .withColumn("is_new", F.col("first") == F.col("last")))


def process_batch(changed: DataFrame, batch_id: int, state_dir: str, dataset: str, as_of: dt.date) -> None:
    """Write the counts after this batch: those after the one before, with the entries that it changed."""
    spark = changed.sparkSession
    if batch_id:
        before = spark.read.parquet(f"{state_dir}/counts/batch={batch_id - 1}")
    else:
        rules = [(dataset, c, rule, 0, 0) for c, rule, _ in quality.rule_expressions(SCORING_BATCH_SCHEMA.names, as_of)]
        before = spark.createDataFrame(rules, "dataset string, column string, rule string, events bigint, distinct_values bigint")
    changes = changed.groupBy("column", "rule").agg(
        F.max(F.when(~F.col("is_value"), F.col("n"))).alias("_events"), F.count_if(F.col("is_value") & F.col("is_new")).alias("_new"))
    events = F.coalesce("_events", "events")
    distinct = F.col("distinct_values") + F.coalesce("_new", F.lit(0))
    # The changes are read once: reading them again would run the stateful aggregation again.
    (before.join(changes, ["column", "rule"], "left")
     .select("dataset", "column", "rule", (events - distinct).alias("violations"), events.alias("events"), distinct.alias("distinct_values"))
     .coalesce(1).write.mode("overwrite").parquet(f"{state_dir}/counts/batch={batch_id}"))


def run_quality_stream(spark: SparkSession, source: str, state_dir: str, dataset: str = "test",
                       as_of: dt.date = dt.date(2025, 6, 30), files_per_trigger: int | None = None) -> DataFrame:
    """Stream `source` (Parquet files of the scoring feed) to completion; return the final counts.

    `state_dir` holds the stream checkpoint and the counts after each batch; running again with
    the same folder resumes after the last committed batch.  A batch takes all files that
    have arrived, or at most `files_per_trigger`.
    """
    reader = spark.readStream.schema(SCORING_BATCH_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if source.endswith(".parquet"):
        # The file source watches folders or glob patterns; a one-file pattern names the table file.
        source = source[:-1] + "[t]"
    query = (entries(rule_events(reader.parquet(source), as_of)).writeStream.outputMode("update")
             .foreachBatch(lambda df, batch_id: process_batch(df, batch_id, state_dir, dataset, as_of))
             .option("checkpointLocation", f"{state_dir}/checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return latest_counts(spark, state_dir)


def latest_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """Counts after the last batch: one row per dataset, column and rule."""
    counts = spark.read.parquet(f"{state_dir}/counts")
    last = counts.agg(F.max("batch")).first()[0]
    return counts.where(F.col("batch") == last).select("dataset", "column", "rule", "violations")


def streaming_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running quality violation counts of scoring_batch read as a stream; the final counts."""
    state = output_dir(spark, data_dir, "quality_counts")
    return run_quality_stream(spark, table_path(data_dir, "scoring_batch"), state)
