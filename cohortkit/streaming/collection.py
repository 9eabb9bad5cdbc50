"""Collection status kept current while folder-listing entries stream in.

Listing entries land as files; each directory entry is matched against the
static handle lists (a stream-static join), deduplicated per (assignment,
handle) in streaming state, and logged per micro-batch. A handle once
collected stays collected; the status table is the listed handles left
joined to that log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortkit.plans.collection import tokens
from cohortkit.sources.tables import LISTING_SCHEMA

# Landed files per micro-batch, so that a backlog takes few batches of bounded size.
FILES_PER_BATCH = 1000


def run_collection_status(
    spark: SparkSession,
    landing: str,
    handle_lists: DataFrame,
    out: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Log (assignment, handle) pairs as their directories appear."""
    listed = tokens(handle_lists).select("assignment", "handle").distinct()
    entries = (
        spark.readStream.schema(LISTING_SCHEMA)
        .option("maxFilesPerTrigger", FILES_PER_BATCH)
        .parquet(landing)
        .where(F.col("is_dir"))
        .select("assignment", F.col("name").alias("handle"))
    )
    collected = entries.join(listed, ["assignment", "handle"], "left_semi").dropDuplicates(
        ["assignment", "handle"]
    )

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").parquet(
            f"{out}/collected/batch={batch_id}"
        )

    writer = collected.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def current_status(spark: SparkSession, handle_lists: DataFrame, out: str) -> DataFrame:
    """(assignment, handle, status) for every listed handle."""
    from cohortkit.sources import fs

    listed = tokens(handle_lists).select("assignment", "handle").distinct()
    if not fs.exists(spark, f"{out}/collected"):
        return listed.select("assignment", "handle", F.lit("pending").alias("status"))
    done = (
        spark.read.schema("assignment INT, handle STRING, batch BIGINT")
        .parquet(f"{out}/collected")
        .select("assignment", "handle", F.lit(True).alias("_done"))
        .distinct()
    )
    return listed.join(done, ["assignment", "handle"], "left").select(
        "assignment",
        "handle",
        F.when(F.col("_done"), F.lit("collected")).otherwise(F.lit("pending")).alias("status"),
    )
