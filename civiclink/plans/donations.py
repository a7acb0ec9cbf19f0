"""Donation jobs: filter donation records, link them to House members and profile them.

Every job takes the folder holding the record tables and returns a DataFrame; the linking step
matches each distinct recipient text once and joins the result back to the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclink.functions.text import amount_problem, line_mentions, parse_int32, squash
from civiclink.operators import linkage, profile
from civiclink.operators.graph import connected_components, shared_neighbour_pairs
from civiclink.operators.ranking import top_k_per_group
from civiclink.session import checkpoint_dir
from civiclink.sources.tables import DONATION_COLUMNS, read_table


def keyword_rows(donations: DataFrame) -> DataFrame:
    """Donation records whose whole line mentions 'donation' or 'contribution', any case."""
    return donations.where(line_mentions(DONATION_COLUMNS))


def donation_fields(donations: DataFrame) -> DataFrame:
    """donor (field 3), recipient (field 5), amount as written (field 13), and the amount as a
    32-bit integer (null unless the whole text is a signed integer in range)."""
    picked = project_positions(donations, DONOR_RECIPIENT_AMOUNT)
    return picked.select("donor", "recipient", F.col("amount").alias("amount_text"),
                         parse_int32("amount").alias("amount"))


def linked_rows(donations: DataFrame, roster: DataFrame, one_per_transaction: bool = False) -> DataFrame:
    """Keyword rows joined to the member their recipient names: the rows plus line_no,
    full_name and member_state.

    With ``one_per_transaction`` repeated transactions count once. Copies of a transaction are
    identical, so they are dropped after the join, when only linked rows are left to shuffle.

    Matching reads the recipient column alone and keeps only its distinct texts; one filtered scan
    of the wide donation table is then joined to their matches, and no donation row is stored.
    """
    kept = keyword_rows(donations).select("transaction_id", "date", "donor", "recipient", "amount", "donor_state")
    matches = linkage.token_overlap_match(donations, roster)
    linked = kept.join(matches, "recipient")
    if one_per_transaction:
        linked = linked.dropDuplicates(["transaction_id"])
    members = roster.select("line_no", F.col("state").alias("member_state"))
    return linked.join(members, "line_no")


def donors_by_member_frame(donations: DataFrame, roster: DataFrame) -> DataFrame:
    """Each matched member's donors, repeats kept, sorted by code point.

    Repeats are counted per (member, donor) before anything is gathered, so the shuffle carries
    one row per distinct pair (combined map-side), not one per donation; each member's list is
    then rebuilt from (donor, count) pairs in donor order.
    """
    rows = linked_rows(donations, roster).where(F.col("donor").isNotNull())
    pairs = rows.groupBy("line_no", "full_name", "donor").agg(F.count("*").alias("n"))
    gathered = pairs.groupBy("line_no", "full_name").agg(
        F.sort_array(F.collect_list(F.struct("donor", "n"))).alias("counted"))
    donors = F.flatten(F.transform("counted", lambda p: F.array_repeat(p["donor"], p["n"].cast("int"))))
    return gathered.select("line_no", "full_name", donors.alias("donors"))


# ---------------------------------------------------------------------------------------------
# jobs over a folder of record tables


def _tables(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base_dir, n) for n in names]


def donation_keyword_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    (donations,) = _tables(spark, base_dir, "donations")
    return keyword_rows(donations)


def donation_fields_job(spark: SparkSession, base_dir: str) -> DataFrame:
    (donations,) = _tables(spark, base_dir, "donations")
    return donation_fields(donations)


def donors_by_member(spark: SparkSession, base_dir: str) -> DataFrame:
    donations, roster = _tables(spark, base_dir, "donations", "house_members")
    return donors_by_member_frame(donations, roster)


def member_name_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Roster rows with tokens and need, and distinct recipients with their squashed text."""
    donations, roster = _tables(spark, base_dir, "donations", "house_members")
    roster_part = linkage.roster_match_tokens(roster).select(
        "line_no", F.col("full_name").alias("source"), "tokens", "need",
        F.lit(None).cast("string").alias("squashed"))
    recipient_part = (donations.select(F.col("recipient").alias("source")).distinct()
                      .select(F.lit(None).cast("long").alias("line_no"), "source",
                              F.lit(None).cast("array<string>").alias("tokens"),
                              F.lit(None).cast("int").alias("need"),
                              squash("source").alias("squashed")))
    return roster_part.unionByName(recipient_part)


def recipient_member_match(spark: SparkSession, base_dir: str) -> DataFrame:
    donations, roster = _tables(spark, base_dir, "donations", "house_members")
    return linkage.token_overlap_match(donations, roster)


def recipient_match_diagnostics(spark: SparkSession, base_dir: str) -> DataFrame:
    donations, roster = _tables(spark, base_dir, "donations", "house_members")
    kept = keyword_rows(donations).where(F.col("recipient").isNotNull())
    rows = kept.groupBy("recipient").agg(F.count("*").alias("rows"))
    summary = linkage.recipient_summary(kept, roster)
    return (rows.join(summary, "recipient")
            .select("recipient", "rows", "line_no", "qualifying", "best_score",
                    F.when(F.col("line_no").isNotNull(), "matched").otherwise("unmatched")
                    .alias("outcome")))


def donation_amount_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    (donations,) = _tables(spark, base_dir, "donations")
    return quarantine_amounts(donations)


def quarantine_amounts(donations: DataFrame) -> DataFrame:
    """Rows whose amount is not a whole 32-bit number, with the reason."""
    return (donations.withColumn("reason", amount_problem("amount"))
            .where(F.col("reason").isNotNull())
            .select("transaction_id", "amount", "reason"))


def valid_amounts(donations: DataFrame) -> DataFrame:
    """Rows whose amount parses, with the amount typed."""
    return (donations.where(amount_problem("amount").isNull())
            .withColumn("amount", parse_int32("amount")))


def donation_totals(donations: DataFrame, roster: DataFrame) -> DataFrame:
    rows = linked_rows(donations, roster, one_per_transaction=True)
    amount = parse_int32("amount")
    return rows.groupBy("line_no", "full_name").agg(
        F.count("*").alias("donations"),
        F.coalesce(F.sum(amount.cast("long")), F.lit(0)).cast("long").alias("total_amount"),
        F.count(F.when(amount.isNull(), 1)).alias("unparsed"),
    )


def donation_totals_by_member(spark: SparkSession, base_dir: str) -> DataFrame:
    donations, roster = _tables(spark, base_dir, "donations", "house_members")
    return donation_totals(donations, roster)


def top_donors_per_member(spark: SparkSession, base_dir: str, top: int = 3) -> DataFrame:
    """The ``top`` donors of each member by linked rows; a top-k report, so the limit is the
    feature. Rows are counted per (member, donor) first, and the ranking is spread over
    sub-groups so one member with very many donors is not sorted in a single task."""
    donations, roster = _tables(spark, base_dir, "donations", "house_members")
    counts = (linked_rows(donations, roster, one_per_transaction=True)
              .where(F.col("donor").isNotNull())
              .groupBy("line_no", "donor").agg(F.count("*").alias("rows")))
    ranked = top_k_per_group(counts, ["line_no"], [F.desc("rows"), F.asc("donor")], top,
                             spread_col="donor")
    return ranked.select("line_no", "rank", "donor", "rows")


def donation_state_flows(spark: SparkSession, base_dir: str) -> DataFrame:
    donations, roster = _tables(spark, base_dir, "donations", "house_members")
    rows = linked_rows(donations, roster, one_per_transaction=True)
    amount = parse_int32("amount")
    return rows.groupBy("donor_state", "member_state").agg(
        F.count("*").alias("rows"),
        F.coalesce(F.sum(amount.cast("long")), F.lit(0)).cast("long").alias("total_amount"))


# ---------------------------------------------------------------------------------------------
# profile of the kept rows


def donation_distinct_parties(spark: SparkSession, base_dir: str) -> DataFrame:
    (donations,) = _tables(spark, base_dir, "donations")
    kept = keyword_rows(donations)
    return kept.agg(profile.distinct_with_null("donor").alias("donors"),
                    profile.distinct_with_null("recipient").alias("recipients"))


def donation_max_amount(spark: SparkSession, base_dir: str) -> DataFrame:
    (donations,) = _tables(spark, base_dir, "donations")
    amount = parse_int32("amount")
    return keyword_rows(donations).agg(F.max(amount).alias("max_amount"),
                                       F.count(F.when(amount.isNull(), 1)).alias("unparsed"))


def top_donor(spark: SparkSession, base_dir: str) -> DataFrame:
    (donations,) = _tables(spark, base_dir, "donations")
    return profile.top_by_count(keyword_rows(donations), "donor")


def top_recipient(spark: SparkSession, base_dir: str) -> DataFrame:
    (donations,) = _tables(spark, base_dir, "donations")
    return profile.top_by_count(keyword_rows(donations), "recipient")


def donation_profile_frame(donations: DataFrame) -> DataFrame:
    """One-row profile of the kept rows, from a single scan.

    One grouping-sets aggregation counts rows per donor and per recipient and takes the amount
    statistics; a second, one-row aggregation over those groups picks the distinct counts and
    the most frequent values (ties to the smallest text).
    """
    amount = parse_int32("amount")
    kept = keyword_rows(donations).select("donor", "recipient", amount.alias("amount"))
    groups = kept.groupingSets([["donor"], ["recipient"], []], "donor", "recipient").agg(
        F.grouping_id().alias("gid"), F.count("*").alias("n"), F.max("amount").alias("max_amount"),
        F.count(F.when(F.col("amount").isNull(), 1)).alias("unparsed"))
    # grouping_id bits are (donor, recipient): 1 = grouped by donor, 2 = by recipient, 3 = total.
    by_donor, by_recipient, total = F.col("gid") == 1, F.col("gid") == 2, F.col("gid") == 3
    return groups.agg(
        F.count(F.when(by_donor, 1)).alias("donor_count"),
        F.count(F.when(by_recipient, 1)).alias("recipient_count"),
        F.max(F.when(total, F.col("max_amount"))).alias("max_amount"),
        F.coalesce(F.max(F.when(total, F.col("unparsed"))), F.lit(0)).alias("unparsed_amounts"),
        F.min_by(F.when(by_donor, F.col("donor")),
                 F.when(by_donor, F.struct(-F.col("n"), F.col("donor")))).alias("top_donor"),
        F.max(F.when(by_donor, F.col("n"))).alias("top_donor_rows"),
        F.min_by(F.when(by_recipient, F.col("recipient")),
                 F.when(by_recipient, F.struct(-F.col("n"), F.col("recipient")))).alias("top_recipient"),
        F.max(F.when(by_recipient, F.col("n"))).alias("top_recipient_rows"),
    )


def donation_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    (donations,) = _tables(spark, base_dir, "donations")
    return donation_profile_frame(donations)


# ---------------------------------------------------------------------------------------------
# estimates over the kept rows


def approx_distinct_donors_by_recipient(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct donors per recipient. Most recipients have few donors, for which a sketch would be
    larger than the donors themselves, so (recipient, donor) pairs are grouped and counted exactly;
    a recipient with very many donors is spread over all tasks."""
    (donations,) = _tables(spark, base_dir, "donations")
    kept = keyword_rows(donations).where(F.col("recipient").isNotNull())
    return kept.groupBy("recipient", "donor").agg(F.count("*").alias("rows")).groupBy("recipient").agg(
        F.count("donor").cast("double").alias("donors_estimate"))


# Quantiles reported by approx_amount_quantiles.
AMOUNT_QUANTILES = (0.01, 0.25, 0.5, 0.75, 0.99)


def approx_amount_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Greenwald-Khanna quantile summaries (rank error at most n / 10000) of parsed amounts;
    each answer is a value present in the data."""
    (donations,) = _tables(spark, base_dir, "donations")
    amount = parse_int32("amount")
    kept = keyword_rows(donations).select(amount.alias("amount")).where(F.col("amount").isNotNull())
    qs = list(AMOUNT_QUANTILES)
    values = kept.agg(F.percentile_approx("amount", qs, 10000).alias("v"))
    return values.select(F.posexplode("v").alias("i", "amount")).select(
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).cast("double").alias("q"),
        F.col("amount").cast("int"))


def heavy_recipients(donations: DataFrame, share: float = 0.01) -> DataFrame:
    """Recipients holding at least ``share`` of the kept rows, with their row counts.

    Counts are exact: partial aggregation combines each recipient inside every task before the
    shuffle, so the shuffle carries one row per recipient and task, and a recipient holding a
    third of the rows costs no more than any other. The per-recipient counts are materialised
    once; the total is their sum, so the donations are scanned once.
    """
    checkpoint_dir(donations.sparkSession)
    counts = keyword_rows(donations).groupBy("recipient").agg(F.count("*").alias("rows_estimate")).checkpoint()
    total = counts.agg(F.sum("rows_estimate")).first()[0] or 0
    return counts.where(F.col("recipient").isNotNull() & (F.col("rows_estimate") >= F.lit(share * total)))


def approx_heavy_recipients(spark: SparkSession, base_dir: str) -> DataFrame:
    (donations,) = _tables(spark, base_dir, "donations")
    return heavy_recipients(donations)


# ---------------------------------------------------------------------------------------------
# the member-donor network


def member_donor_links(donations: DataFrame, roster: DataFrame) -> DataFrame:
    """Distinct (line_no, donor) links of keyword rows, one row per transaction."""
    rows = linked_rows(donations, roster, one_per_transaction=True)
    return rows.where(F.col("donor").isNotNull()).select("line_no", "donor").distinct()


def donor_member_components(spark: SparkSession, base_dir: str) -> DataFrame:
    donations, roster = _tables(spark, base_dir, "donations", "house_members")
    links = member_donor_links(donations, roster).checkpoint()
    components = connected_components(links)
    members = components.groupBy("component").agg(F.count("*").alias("members"))
    donors = (links.join(components, "line_no").select("component", "donor").distinct()
              .groupBy("component").agg(F.count("*").alias("donors")))
    return (components.join(members, "component").join(donors, "component")
            .select("line_no", "component", "members", "donors"))


def shared_donor_member_pairs(spark: SparkSession, base_dir: str, min_shared: int = 3) -> DataFrame:
    donations, roster = _tables(spark, base_dir, "donations", "house_members")
    pairs = shared_neighbour_pairs(member_donor_links(donations, roster), min_shared=min_shared)
    return pairs.withColumnRenamed("shared", "shared_donors")


def project_positions(df: DataFrame, positions: dict[int, str]) -> DataFrame:
    """Pick fields by 0-based position and name them, as positional records are addressed."""
    return df.select(*[F.col(df.columns[i]).alias(name) for i, name in positions.items()])


# Positions of the donation fields the linking and profiling jobs use.
DONOR_RECIPIENT_AMOUNT = {3: "donor", 5: "recipient", 13: "amount"}


def write_amount_split(donations: DataFrame, valid_path: str, quarantine_path: str) -> None:
    """Write rows with a whole 32-bit amount (typed) to one table and the rest, with the
    reason, to a quarantine table; together they hold every input row once."""
    valid_amounts(donations).write.mode("errorifexists").parquet(valid_path)
    quarantine_amounts(donations).write.mode("errorifexists").parquet(quarantine_path)


def donor_degree_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many donors give to 1, 2, 3, ... linked members: members_per_donor, donors, and the
    member pairs those donors create (which bounds the work of shared-donor pair counting)."""
    donations, roster = _tables(spark, base_dir, "donations", "house_members")
    degrees = member_donor_links(donations, roster).groupBy("donor").agg(F.count("*").alias("members_per_donor"))
    pairs = (F.col("members_per_donor") * (F.col("members_per_donor") - 1) / 2).cast("long")
    return degrees.groupBy("members_per_donor").agg(
        F.count("*").alias("donors"), F.sum(pairs).alias("member_pairs"))
