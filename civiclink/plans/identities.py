"""Donors as people and organisations instead of spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclink.operators.identity import same_donor
from civiclink.session import stored
from civiclink.sources.tables import read_table

HINTS = ["zip", "employer"]


def identified_donations(donations: DataFrame) -> DataFrame:
    """Every donation row with its donor's identity: transaction_id, donor, identity, identity_name.

    Two donors with the same name have different identities, and one donor under several spellings has
    one; ``identity_name`` is its most frequent spelling (ties: the first by code point). The five-digit
    zip code and the employer are the hints. Repeated rows of a transaction stay, but weigh once.
    """
    hints = donations.select("transaction_id", "donor", F.regexp_extract(F.coalesce("donor_zip", F.lit("")), r"^\s*([0-9]{5})", 1).alias("zip"),
                             F.lower(F.trim(F.coalesce("employer", F.lit("")))).alias("employer"))
    groups = stored(same_donor(hints.dropDuplicates(["transaction_id"]).drop("transaction_id"), HINTS), "donor-identities")
    # Most identities have one spelling, which each of their rows holds already; only the others need a name.
    spelled = stored(groups.groupBy("identity", "donor").agg(F.sum("n").alias("n")).groupBy("identity").agg(
        F.min_by("donor", F.struct(-F.col("n"), F.col("donor"))).alias("identity_name"), F.count("*").alias("spellings"))
        .where("spellings > 1"), "donor-spellings")
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"g.{c}")) for c in ("donor", *HINTS)]
    return (hints.alias("r").join(groups.join(spelled, "identity", "left").alias("g"), same)
            .select("r.transaction_id", "r.donor", "g.identity", F.when(F.col("g.spellings").isNull(), F.col("r.donor")).otherwise(F.col("g.identity_name")).alias("identity_name")))


def donor_identities(spark: SparkSession, base_dir: str) -> DataFrame:
    return identified_donations(read_table(spark, base_dir, "donations"))
