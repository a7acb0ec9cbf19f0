"""Number the rows of a table from 0 in the order of a unique column, without a global window.

A window with no partition would move the whole table into one task. Instead the table is
range-partitioned on the order column (Spark samples the keys to pick bounds), each range is
counted, the per-range counts (one row per partition, so their size is bounded by the partition
count) give each range its offset, and rows are numbered inside their range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civiclink.session import checkpoint_dir


def global_ordinal(df: DataFrame, order_col: str, name: str, partitions: int | None = None) -> DataFrame:
    """Add ``name``: the number of rows whose ``order_col`` is smaller (0, 1, 2, ... when the
    column is unique)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_dir(spark)
    ranged = (df.repartitionByRange(n, order_col)
              .withColumn("_range", F.spark_partition_id())
              .checkpoint())
    sizes = ranged.groupBy("_range").agg(F.count("*").alias("_rows"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("_range").orderBy(order_col)
    numbered = (ranged.join(F.broadcast(offsets), "_range")
                .withColumn(name, (F.col("_offset") + F.rank().over(inside) - 1).cast("long")))
    return numbered.drop("_range", "_offset")
