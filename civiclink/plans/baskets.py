"""Sets of members whom many donors support together."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclink.plans.donations import member_donor_links
from civiclink.session import stored
from civiclink.sources.tables import read_table

# A set counts when at least this many donors, and one in so many, support all of its members.
LEAST_DONORS, ONE_IN = 20, 500


def frequent_sets(links: DataFrame, least: int = LEAST_DONORS, one_in: int = ONE_IN) -> DataFrame:
    """(members, donors) for every set of two or more members that enough donors of ``links`` (line_no, donor),
    which are distinct, support together. Sets of every size are found by parallel FP-growth: donors are dealt by
    member into prefix trees, and no set is counted that has a rare subset."""
    baskets = stored(links.groupBy("donor").agg(F.collect_list("line_no").alias("items")), "baskets")
    donors = baskets.count()
    need = max(least, math.ceil(donors / one_in))
    if donors < need:
        return baskets.select(F.col("items").alias("members"), F.lit(0).cast("long").alias("donors")).where("false")
    # Half a donor less than needed, so that rounding never costs a set.
    found = FPGrowth(itemsCol="items", minSupport=(need - 0.5) / donors).fit(baskets).freqItemsets
    return found.where(F.size("items") > 1).select(F.array_sort("items").alias("members"), F.col("freq").alias("donors"))


def donor_baskets(spark: SparkSession, base_dir: str) -> DataFrame:
    return frequent_sets(member_donor_links(read_table(spark, base_dir, "donations"), read_table(spark, base_dir, "house_members")))
