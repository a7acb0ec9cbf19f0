"""The donation profile kept up to date from one small summary a month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civiclink.functions.text import donation_day, parse_int32
from civiclink.operators.store import KeyedStore
from civiclink.plans.donations import keyword_rows
from civiclink.session import work_dir
from civiclink.sources.tables import read_table

# Sketch sizes. Distinct counts err by 0.8 % (standard deviation), ranks by about 0.2 % of the rows, and the
# count of a frequent text by less than 0.05 % of the rows.
DISTINCT_BITS, RANK_ITEMS, FREQUENT_ITEMS = 14, 2000, 6000
# Stands in the store for donations without a real date; it comes before every month.
NO_MONTH = ""


def month_summaries(donations: DataFrame) -> DataFrame:
    """One row of counts and sketches per month, whose size does not depend on the number of donations."""
    amount = parse_int32("amount")
    kept = keyword_rows(donations).select(
        F.coalesce(F.date_format(donation_day("date"), "yyyy-MM"), F.lit(NO_MONTH)).alias("month"), amount.alias("amount"),
        *[F.coalesce(c, F.lit("")).alias(c) for c in ("donor", "recipient")])
    return kept.groupBy("month").agg(
        F.count("*").alias("rows"), F.max("amount").alias("max_amount"), F.count_if(F.col("amount").isNull()).alias("unparsed"),
        F.kll_sketch_agg_bigint(F.col("amount").cast("long"), RANK_ITEMS).alias("amounts"),
        *[F.hll_sketch_agg(c, DISTINCT_BITS).alias(f"{c}s") for c in ("donor", "recipient")],
        *[F.expr(f"approx_top_k_accumulate({c}, {FREQUENT_ITEMS})").alias(f"top_{c}") for c in ("donor", "recipient")])


class ProfileStore:
    """Summaries by month. Loading a month again replaces its summary."""

    def __init__(self, path: str):
        self.months = KeyedStore(path, ["month"])

    def load(self, donations: DataFrame) -> None:
        """Summarise whole months of donations and store the summaries."""
        self.months.merge(month_summaries(donations))

    def profiles(self, spark: SparkSession) -> DataFrame:
        """For each month the profile of all donations up to its end, from the stored summaries alone."""
        months = self.months.read(spark)
        # One row a month: this window holds as many rows as there are months.
        upto = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
        total = months.select(
            "month", F.sum("rows").over(upto).alias("rows"), F.max("max_amount").over(upto).alias("max_amount"), F.sum("unparsed").over(upto).alias("unparsed"),
            F.kll_merge_agg_bigint("amounts", RANK_ITEMS).over(upto).alias("amounts"),
            *[F.hll_sketch_estimate(F.hll_union_agg(f"{c}s").over(upto)).cast("double").alias(f"{c}s_estimate") for c in ("donor", "recipient")],
            *[F.expr(f"approx_top_k_combine(top_{c}, {FREQUENT_ITEMS})").over(upto).alias(f"top_{c}") for c in ("donor", "recipient")])
        parsed = F.kll_sketch_get_n_bigint("amounts") > 0
        return total.select(
            F.nullif("month", F.lit(NO_MONTH)).alias("month"), "rows", "donors_estimate", "recipients_estimate", "max_amount", "unparsed",
            F.when(parsed, F.kll_sketch_get_quantile_bigint("amounts", F.lit(0.5))).cast("int").alias("median_amount"),
            *[F.expr(f"approx_top_k_estimate(top_{c}, 1)[0].item").alias(f"top_{c}") for c in ("donor", "recipient")])


def stored_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    store = ProfileStore(f"{work_dir(spark, 'profiles')}/months")
    store.load(read_table(spark, base_dir, "donations"))
    return store.profiles(spark)
