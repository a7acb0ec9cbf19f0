"""Starting streams and reading their results back.

Two kinds of sink are used. Append results go to Spark's file sink, which records each committed
micro-batch in its own log, so a restart from the checkpoint neither loses nor repeats rows.
Updated results (aggregates in update mode) go to an upsert log: each micro-batch writes its
changed rows into its own ``batch_id`` partition, overwriting only that partition when a batch
is replayed after a stop, and readers take the latest row of each key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from civiclink.sources.tables import SCHEMAS, table_path
from civiclink.session import work_dir

# The production cadence: one micro-batch every five seconds.
EVERY_FIVE_SECONDS = {"processingTime": "5 seconds"}
# Process everything available now in micro-batches, then stop (backfills and tests).
AVAILABLE_NOW = {"availableNow": True}
# Files read in one micro-batch at most, so that a backlog is worked off in batches of bounded size.
FILES_PER_BATCH = 256


def file_stream(spark: SparkSession, folder: str, schema, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder`` as a stream, in arrival (modification time) order."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """One record table of ``base_dir``, a file or a folder of part files, read as a stream."""
    # A pattern that fits only the table itself: a plain path would have to be a folder.
    path = f"{table_path(base_dir, name)[:-1]}[t]"
    return file_stream(spark, path, SCHEMAS[name], max_files_per_trigger=max_files_per_trigger)


def start_append(df: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                 name: str | None = None) -> StreamingQuery:
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint)
              .trigger(**(trigger or EVERY_FIVE_SECONDS)))
    if name:
        writer = writer.queryName(name)
    return writer.start(path)


def _write_batch(path: str, transform=None):
    def write(batch: DataFrame, batch_id: int) -> None:
        if transform is not None:
            batch = transform(batch)
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(path))
    return write


def start_upsert_log(df: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                     output_mode: str = "update", transform=None) -> StreamingQuery:
    """Write each micro-batch (after ``transform``, a batch-to-batch function) into its own
    ``batch_id`` partition of ``path``."""
    return (df.writeStream.outputMode(output_mode)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or EVERY_FIVE_SECONDS))
            .foreachBatch(_write_batch(path, transform))
            .start())


def read_latest(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The latest row of each key in an upsert log."""
    log = spark.read.parquet(path)
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def run_append(spark: SparkSession, df: DataFrame, name: str, trigger: dict | None = None) -> DataFrame:
    """Run an append stream to completion into a fresh folder and read its result."""
    folder = work_dir(spark, name)
    query = start_append(df, f"{folder}/out", f"{folder}/checkpoint", trigger or AVAILABLE_NOW)
    if trigger and "processingTime" in trigger:  # such a query never ends by itself
        try:
            query.processAllAvailable()
        finally:
            query.stop()
    else:
        query.awaitTermination()
    return spark.read.schema(df.schema).parquet(f"{folder}/out")


def run_upsert(spark: SparkSession, df: DataFrame, name: str, keys: list[str],
               trigger: dict | None = None) -> DataFrame:
    """Run an updating stream to completion into a fresh upsert log and read the latest rows."""
    folder = work_dir(spark, name)
    query = start_upsert_log(df, f"{folder}/log", f"{folder}/checkpoint", trigger or AVAILABLE_NOW)
    query.awaitTermination()
    return read_latest(spark, f"{folder}/log", keys)


def run_batches(spark: SparkSession, df: DataFrame, name: str, transform, output_mode: str = "append",
                trigger: dict | None = None, schema: str | None = None) -> DataFrame:
    """Run a stream to completion, writing ``transform`` of each micro-batch to its own
    partition, and read every written row (with its batch_id). A stream that may write no row
    at all needs the ``schema`` of its rows."""
    folder = work_dir(spark, name)
    query = start_upsert_log(df, f"{folder}/log", f"{folder}/checkpoint", trigger or AVAILABLE_NOW,
                             output_mode=output_mode, transform=transform)
    query.awaitTermination()
    reader = spark.read.schema(f"{schema}, batch_id long") if schema else spark.read
    return reader.parquet(f"{folder}/log")


def start_console_preview(df: DataFrame, rows: int = 10, trigger: dict | None = None) -> StreamingQuery:
    """Print the first ``rows`` rows of every micro-batch to the console."""
    return (df.writeStream.format("console").option("numRows", rows).option("truncate", False)
            .trigger(**(trigger or EVERY_FIVE_SECONDS)).start())


def compact_upsert_log(spark: SparkSession, log_path: str, keys: list[str], out_path: str) -> DataFrame:
    """Write the latest row of each key of an upsert log to a new table and return it; a long
    running stream's readers can then start from the compacted table instead of every batch."""
    read_latest(spark, log_path, keys).write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)
