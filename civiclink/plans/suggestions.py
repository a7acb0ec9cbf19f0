"""Roster members that unmatched short names most likely mean."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civiclink.operators.linkage import short_name_candidates
from civiclink.session import stored
from civiclink.sources.tables import read_table

# Letters by which a suggestion may differ.
EDITS = 2


def _cut(length: Column, part: Column) -> Column:
    return F.floor(length * part / (EDITS + 1)).cast("int")


def segments(text: Column) -> Column:
    """A name cut into EDITS + 1 parts: (length of the name, part, its letters). EDITS changes leave one part whole."""
    n = F.length(text)
    return F.transform(F.sequence(F.lit(0), F.lit(EDITS)), lambda i: F.struct(
        n.alias("length"), i.alias("part"), F.substring(text, _cut(n, i) + 1, _cut(n, i + 1) - _cut(n, i)).alias("letters")))


def windows(text: Column) -> Column:
    """Every piece of a text that can equal a part of a name EDITS changes away: the part's place may have moved
    by EDITS letters, and the name may be longer or shorter by as many."""
    n, shifts = F.length(text), F.sequence(F.lit(-EDITS), F.lit(EDITS))
    lengths = F.filter(F.transform(shifts, lambda d: n + d), lambda m: m >= 0)
    pieces = F.flatten(F.transform(lengths, lambda m: F.flatten(F.transform(F.sequence(F.lit(0), F.lit(EDITS)), lambda i: F.transform(
        F.filter(F.transform(shifts, lambda s: _cut(m, i) + 1 + s), lambda at: at >= 1),
        lambda at: F.struct(m.alias("length"), i.alias("part"), F.substring(text, at, _cut(m, i + 1) - _cut(m, i)).alias("letters")))))))
    return F.array_distinct(pieces)


def similar_names(terms: DataFrame, surnames: DataFrame) -> DataFrame:
    """(term, surname, distance) for all distinct texts at most EDITS insertions, deletions or replacements
    apart. Only those that share a part at its place are compared."""
    index = surnames.select("surname", F.explode(segments(F.col("surname"))).alias("piece"))
    sought = terms.select("term", F.explode(windows(F.col("term"))).alias("piece"))
    pairs = sought.join(index, "piece").select("term", "surname").distinct()
    return pairs.withColumn("distance", F.levenshtein("term", "surname", EDITS)).where("distance >= 0")


def suggest_members(votes: DataFrame, roster: DataFrame) -> DataFrame:
    """(short_name, line_no, full_name, distance): for each short name without any candidate, the roster rows
    whose surname is nearest, all of them, if at most EDITS letters away. A state given in the short name
    must be the row's."""
    plain = lambda c: F.lower(F.trim(c))
    names = short_name_candidates(votes, roster).where("candidates = 0 and not bad_format").select(
        "short_name", "term", plain(F.col("qualifier")).alias("qualifier"))
    names = stored(names, "unmatched-names")
    rows = roster.select("line_no", "full_name", plain(F.substring_index("full_name", ",", 1)).alias("surname"), plain(F.col("state")).alias("home"))
    near = similar_names(names.select("term").distinct(), rows.select("surname").distinct())
    found = names.join(near, "term").join(rows.select("surname", "home").distinct(), "surname").where("qualifier is null or home = qualifier")
    best = found.withColumn("least", F.min("distance").over(Window.partitionBy("short_name"))).where("distance = least")
    return best.join(rows.withColumnRenamed("home", "at"), (best["surname"] == rows["surname"]) & F.col("at").eqNullSafe(F.col("home"))).select(
        "short_name", "line_no", "full_name", "distance")


def short_name_suggestions(spark: SparkSession, base_dir: str) -> DataFrame:
    return suggest_members(read_table(spark, base_dir, "house_votes"), read_table(spark, base_dir, "house_members"))
