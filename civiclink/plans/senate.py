"""Senate jobs: attach senators to votes by their composite label, then tally and compare votes.

The roster is small and fixed, but nothing here depends on that: the label join is an equi-join,
missing (senator, roll call) pairs are found from gaps between a senator's numbered roll calls
instead of a product of senators and roll calls, and pairwise agreement is a Gram-matrix sum
computed inside each partition and combined with one small aggregation.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civiclink.functions.text import composite_label, strip_bom
from civiclink.operators.ordinal import global_ordinal
from civiclink.sources.tables import read_table

# Senate vote values on each side; impeachment trials vote Guilty / Not Guilty.
YES_VOTES = ("Yea", "Guilty")
NO_VOTES = ("Nay", "Not Guilty")
# Header line of the raw summary file (note the stray space before 'title').
SUMMARY_HEADER = "roll_call_id,vote_date, title,question"


def roster_labels(senators: DataFrame) -> DataFrame:
    """full_name (byte-order mark removed), state, party and the label 'Surname (P-ST)'."""
    name = strip_bom("full_name")
    return senators.select(name.alias("full_name"), "state", "party",
                           composite_label(name, F.col("party"), F.col("state")).alias("label"))


def resolve_votes(votes: DataFrame, senators: DataFrame) -> DataFrame:
    """Votes joined to every roster row with an equal label: full_name, state, party,
    roll_call_id, vote."""
    return votes.join(roster_labels(senators), "label").select(
        "full_name", "state", "party", "roll_call_id", "vote")


def vote_side(vote: Column) -> Column:
    """+1 for a yes vote, -1 for a no vote, null otherwise."""
    return F.when(vote.isin(*YES_VOTES), 1).when(vote.isin(*NO_VOTES), -1)


def _tables(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base_dir, "senate_votes"), read_table(spark, base_dir, "senate_members")


def senate_roster_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return roster_labels(read_table(spark, base_dir, "senate_members"))


def resolve_senate_votes(spark: SparkSession, base_dir: str) -> DataFrame:
    return resolve_votes(*_tables(spark, base_dir))


def senate_party_tallies(spark: SparkSession, base_dir: str) -> DataFrame:
    resolved = resolve_votes(*_tables(spark, base_dir))
    side = vote_side(F.col("vote"))
    return resolved.groupBy("roll_call_id", "party").agg(
        F.count(F.when(side == 1, 1)).alias("yes"),
        F.count(F.when(side == -1, 1)).alias("no"),
        F.count(F.when(side.isNull(), 1)).alias("other"))


def senate_party_unity(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each senator's yes/no vote equals the side of their party's majority."""
    resolved = resolve_votes(*_tables(spark, base_dir)).withColumn("side", vote_side(F.col("vote")))
    party_side = (resolved.groupBy("roll_call_id", "party")
                  .agg(F.sum(F.coalesce("side", F.lit(0))).alias("margin"))
                  .select("roll_call_id", "party", F.signum("margin").cast("int").alias("party_side")))
    joined = resolved.join(party_side, ["roll_call_id", "party"])
    considered = F.col("side").isNotNull() & (F.col("party_side") != 0)
    out = joined.groupBy("full_name", "party", "state").agg(
        F.count(F.when(considered, 1)).alias("considered"),
        F.count(F.when(considered & (F.col("side") == F.col("party_side")), 1)).alias("with_party"))
    return out.withColumn("unity", F.when(F.col("considered") > 0,
                                          F.col("with_party") / F.col("considered")))


def senate_label_diagnostics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vote labels matching no senator, and (senator, roll call) pairs with no vote.

    Roll calls are numbered 0..R-1; a senator is absent exactly on the numbers in the gaps
    between the roll calls they voted on, so only absent pairs are ever produced.
    """
    votes, senators = _tables(spark, base_dir)
    labels = roster_labels(senators).select("label").distinct()
    unknown = (votes.join(labels, "label", "left_anti").groupBy("label").agg(F.count("*").alias("count"))
               .select(F.lit("unknown_label").alias("kind"), F.col("label").alias("item"),
                       F.lit(None).cast("string").alias("roll_call_id"), "count"))

    calls = global_ordinal(votes.select("roll_call_id").distinct(), "roll_call_id", "idx")
    total = calls.agg(F.count("*").alias("n"))
    present = (votes.join(labels, "label", "left_semi").select("label", "roll_call_id").distinct()
               .join(calls, "roll_call_id").select("label", "idx"))
    # Each roster label gets an end marker at R, so the gap after its last vote is produced too;
    # a label that never voted has only the marker and gets every roll call.
    n_calls = total.first()["n"]
    markers = labels.select("label", F.lit(n_calls).cast("long").alias("idx"))
    points = present.unionByName(markers)
    prev = F.lag("idx").over(Window.partitionBy("label").orderBy("idx"))
    gaps = (points.select("label", "idx", F.coalesce(prev, F.lit(-1)).alias("prev"))
            .where(F.col("idx") - F.col("prev") > 1))
    missing = gaps.select("label", F.explode(F.sequence(F.col("prev") + 1, F.col("idx") - 1)).alias("idx"))
    absent = (missing.join(calls, "idx")
              .select(F.lit("absent").alias("kind"), F.col("label").alias("item"), "roll_call_id",
                      F.lit(1).cast("long").alias("count")))
    return unknown.unionByName(absent)


def _gram_partials(batches, size: int):
    """Sum, over the roll calls of one partition, of |v|^T |v| and v^T v for the vote vectors v
    (one entry per senator index). Rows arrive grouped by roll call; one roll call may continue
    into the next batch, so its rows are carried over until the roll call changes."""
    shared = np.zeros((size, size))
    dot = np.zeros((size, size))
    carry = None

    def add(frame: pd.DataFrame) -> None:
        codes, _ = pd.factorize(frame["roll_call_id"])
        m = np.zeros((codes.max() + 1 if len(codes) else 0, size))
        m[codes, frame["idx"].to_numpy()] = frame["side"].to_numpy()
        a = np.abs(m)
        shared[:] += a.T @ a
        dot[:] += m.T @ m

    for batch in batches:
        frame = batch if carry is None else pd.concat([carry, batch], ignore_index=True)
        if frame.empty:
            continue
        last = frame["roll_call_id"].iloc[-1]
        done = frame["roll_call_id"] != last
        add(frame[done])
        carry = frame[~done]
    if carry is not None and not carry.empty:
        add(carry)
    a_idx, b_idx = np.triu_indices(size, k=1)
    keep = shared[a_idx, b_idx] > 0
    yield pd.DataFrame({"a": a_idx[keep].astype("int64"), "b": b_idx[keep].astype("int64"),
                        "shared": shared[a_idx, b_idx][keep].astype("int64"),
                        "dot": dot[a_idx, b_idx][keep].astype("int64")})


def pair_agreement(yes_no: DataFrame, name_col: str = "full_name") -> DataFrame:
    """For every pair of names with a common roll call: shared roll calls and agreed ones.

    ``yes_no`` holds (name, roll_call_id, side) with side +1 or -1 and at most one row per name
    and roll call. Names are numbered in code point order; each partition of roll calls adds
    its Gram matrices in NumPy, and one aggregation sums the partials per pair.
    """
    names = global_ordinal(yes_no.select(name_col).distinct(), name_col, "idx")
    size = int(names.agg(F.count("*")).first()[0])
    rows = (yes_no.join(names, name_col).select("roll_call_id", "idx", "side")
            .repartition("roll_call_id").sortWithinPartitions("roll_call_id"))
    partials = rows.mapInPandas(lambda it: _gram_partials(it, size),
                                "a long, b long, shared long, dot long")
    sums = partials.groupBy("a", "b").agg(F.sum("shared").alias("shared"), F.sum("dot").alias("dot"))
    a_names = names.select(F.col("idx").alias("a"), F.col(name_col).alias("senator_a"))
    b_names = names.select(F.col("idx").alias("b"), F.col(name_col).alias("senator_b"))
    return (sums.join(a_names, "a").join(b_names, "b")
            .select("senator_a", "senator_b", "shared",
                    ((F.col("shared") + F.col("dot")) / 2).cast("long").alias("agreed"))
            .withColumn("agreement", F.col("agreed") / F.col("shared")))


def senate_pair_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    resolved = resolve_votes(*_tables(spark, base_dir)).withColumn("side", vote_side(F.col("vote")))
    single = (resolved.where(F.col("side").isNotNull())
              .groupBy("full_name", "roll_call_id")
              .agg(F.count("*").alias("n"), F.first("side").alias("side"))
              .where(F.col("n") == 1).drop("n"))
    return pair_agreement(single)


def repair_summary_lines(lines: DataFrame) -> DataFrame:
    """Split raw summary lines on every comma and rebuild four fields: id, date, title, and the
    question from fields 3 to 6 joined with no separator (later fields are lost)."""
    fields = F.split(F.col("line"), ",")
    n = F.size(fields)
    return (lines.where(F.col("line") != SUMMARY_HEADER)
            .select(F.get(fields, 0).alias("roll_call_id"), F.get(fields, 1).alias("vote_date"),
                    F.get(fields, 2).alias("title"),
                    F.when(n >= 4, F.concat_ws("", F.slice(fields, 4, 4))).alias("question")))


def senate_summary_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    return repair_summary_lines(read_table(spark, base_dir, "senate_menu_lines"))


def senate_menu_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw summary lines split on every comma, no quoting, any width: line, fields."""
    lines = read_table(spark, base_dir, "senate_menu_lines")
    return lines.select("line", F.split(F.col("line"), ",").alias("fields"))
