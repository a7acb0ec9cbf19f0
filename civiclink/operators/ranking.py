"""Top-k per group without sorting a whole hot group in one task.

Rows are first spread over ``buckets`` sub-groups by a hash of a tie-breaking column; each
sub-group keeps its own top k, and the final top k is taken over at most ``k * buckets``
survivors per group. The global top k of a group is always among the sub-group winners, so the
result is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int,
                    rank_name: str = "rank", spread_col: str | None = None,
                    buckets: int = 16) -> DataFrame:
    """Keep the first ``k`` rows of each group under ``order`` and number them from 1."""
    if spread_col is not None and buckets > 1:
        bucket = F.pmod(F.xxhash64(spread_col), F.lit(buckets))
        spread = Window.partitionBy(*group_cols, bucket).orderBy(*order)
        df = (df.withColumn("_spread_rank", F.row_number().over(spread))
              .where(F.col("_spread_rank") <= k).drop("_spread_rank"))
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return (df.withColumn(rank_name, F.row_number().over(final).cast("int"))
            .where(F.col(rank_name) <= k))
