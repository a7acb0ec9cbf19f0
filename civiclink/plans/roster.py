"""Roster jobs: ordinals, state profiles, format checks and the long-form roll-call report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclink.operators import profile
from civiclink.operators.ordinal import global_ordinal
from civiclink.plans.house import missing_description
from civiclink.sources.delimited import write_text_lines
from civiclink.sources.tables import read_table

AT_LARGE = "At Large"
# District texts of seats without a numbered district that do not vote on the floor.
NON_VOTING = ("Delegate", "Resident Commissioner")
# A numbered district: a positive number with the suffix the roster uses (1st, 2d, 3d, 4th, ...).
NUMBERED_DISTRICT = r"^[1-9][0-9]*(st|d|th)\z"
STATE_CODE = r"^[A-Z]{2}\z"


def _roster(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "house_members")


def member_ordinals_frame(roster: DataFrame) -> DataFrame:
    """Each roster row with member_id = its 0-based position in file (line_no) order."""
    return global_ordinal(roster, "line_no", "member_id").select(
        "member_id", "line_no", "full_name", "state", "district")


def member_ordinals(spark: SparkSession, base_dir: str) -> DataFrame:
    return member_ordinals_frame(_roster(spark, base_dir))


def missing_description_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """The number of motion rows without a description."""
    motions = read_table(spark, base_dir, "house_motions")
    return missing_description(motions).agg(F.count("*").alias("rows"))


def roster_state_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return _roster(spark, base_dir).agg(profile.distinct_with_null("state").alias("states"))


def at_large_states(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.groups_with_first_value(_roster(spark, base_dir), "state", "district", AT_LARGE)


def top_roster_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.top_by_count(_roster(spark, base_dir), "state", drop_null=True)


def roster_state_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    d = F.col("district")
    return _roster(spark, base_dir).groupBy("state").agg(
        F.count("*").alias("rows"),
        F.count(F.when(d == AT_LARGE, 1)).alias("at_large"),
        F.count(F.when(d.isin(*NON_VOTING), 1)).alias("non_voting"),
        F.count(F.when(d.isNotNull() & (d != AT_LARGE) & ~d.isin(*NON_VOTING), 1)).alias("numbered"),
        F.count(F.when(d.isNull(), 1)).alias("no_district"))


def roster_problems(roster: DataFrame) -> DataFrame:
    """One row per (roster row, failed check): line_no, check."""
    name, state, district = F.col("full_name"), F.col("state"), F.col("district")
    checks: list[tuple[str, Column]] = [
        ("state", state.isNull() | ~state.rlike(STATE_CODE)),
        ("district", district.isNull()
         | ~(district.isin(AT_LARGE, *NON_VOTING) | district.rlike(NUMBERED_DISTRICT))),
        ("name_spaces", name.rlike(r"^\s|\s$")),
        ("name_form", ~(F.instr(name, ", ") > 1)),
    ]
    failed = F.filter(F.array(*[F.when(cond, F.lit(label)) for label, cond in checks]),
                      lambda x: x.isNotNull())
    return roster.select("line_no", F.explode(failed).alias("check"))


def roster_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    return roster_problems(_roster(spark, base_dir))


def roll_call_report(roster: DataFrame, motions: DataFrame, votes: DataFrame) -> DataFrame:
    """The long-form profile (section, position, item, value) of roster, motions and votes.

    The roster's per-state aggregate (rows and first district) feeds the state count, the top
    state and the at-large states; Spark reuses its shuffle for all three sections.
    """
    def text(c: Column) -> Column:
        return c.cast("string")

    null_long = F.lit(None).cast("long")
    null_text = F.lit(None).cast("string")

    members = member_ordinals_frame(roster).select(
        F.lit("member").alias("section"), F.col("member_id").alias("position"),
        F.col("full_name").alias("item"), null_text.alias("value"))

    states = roster.groupBy("state").agg(F.count("*").alias("rows"),
                                         F.min_by("district", "line_no").alias("first_district"))
    state_count = states.agg(F.count("*").alias("n")).select(
        F.lit("state_count"), null_long, null_text, text(F.col("n")))
    top_state = (states.orderBy(F.desc("rows"), F.asc_nulls_last("state")).limit(1)
                 .select(F.lit("top_state"), null_long, F.col("state"), text(F.col("rows"))))
    at_large = states.where(F.col("first_district") == AT_LARGE)
    at_large_rows = at_large.select(F.lit("at_large"), null_long, F.col("state"), null_text)
    at_large_count = at_large.agg(F.count("*").alias("n")).select(
        F.lit("at_large_count"), null_long, null_text, text(F.col("n")))

    missing = missing_description(motions)
    missing_rows = missing.select(F.lit("missing_description"), null_long, F.col("roll_call_id"),
                                  null_text)
    missing_count = missing.agg(F.count("*").alias("n")).select(
        F.lit("missing_description_count"), null_long, null_text, text(F.col("n")))

    vote_counts = profile.value_counts(votes, "vote").select(
        F.lit("vote_count"), null_long, F.col("vote"), text(F.col("rows")))

    parts = [state_count, top_state, at_large_rows, at_large_count, missing_rows, missing_count,
             vote_counts]
    out = members
    for part in parts:
        out = out.union(part.toDF("section", "position", "item", "value"))
    return out


def roll_call_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    roster, motions, votes = (read_table(spark, base_dir, n)
                              for n in ("house_members", "house_motions", "house_votes"))
    return roll_call_report(roster, motions, votes)


def report_lines(report: DataFrame) -> DataFrame:
    """The long-form report as text lines 'section<TAB>position<TAB>item<TAB>value', empty
    fields for nulls, members first in roster order and other sections after them."""
    order = F.when(F.col("section") == "member", 0).otherwise(1)
    cells = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("section", "position", "item", "value")]
    return (report.orderBy(order, "position", "section", "item")
            .select(F.concat_ws("\t", *cells).alias("line")))


def write_report(report: DataFrame, path: str) -> None:
    """Write a long-form report as text part files, in report order."""
    write_text_lines(report_lines(report), "line", path)
