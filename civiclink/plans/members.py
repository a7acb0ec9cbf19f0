"""Members seen as a whole: their pages for the web front end, and how those whom a donor funds vote."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclink.operators.ordinal import global_ordinal
from civiclink.plans.donations import donors_by_member_frame, member_donor_links
from civiclink.plans.house import NO_VOTES, YES_VOTES, resolve_votes
from civiclink.session import stored, work_dir
from civiclink.sources.tables import read_table
from civiclink.streaming.posts import of_members, phrase_mentions, sentiment_score

#: Words whose occurrence in a title or post, as part of any word, gives it that topic.
TOPICS = ("tax", "immigration", "gun")
OTHER = "other"
PARTIES = {"R": "republican", "D": "democrat"}
# Columns of a page; naming them spares each lookup a look into some file for its schema.
PAGE = ", ".join(["member_id long, full_name string, party string, donors array<string>",
                  *[f"{name}_{topic} double" for topic in (*TOPICS, OTHER) for name in PARTIES.values()],
                  *[f"{topic}_sentiment double" for topic in (*TOPICS, OTHER)], "shelf long"])
# Members whose pages lie in one folder of the stored table.
SHELF = 1000


def topics_of(text: Column) -> Column:
    """The topics of a text: those of TOPICS that it contains in any case, or OTHER."""
    found = F.filter(F.array(*map(F.lit, TOPICS)), lambda t: F.contains(F.lower(text), t))
    return F.when(F.size(found) > 0, found).otherwise(F.array(F.lit(OTHER)))


def votes_on_bills(votes: DataFrame, roster: DataFrame, bills: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """(line_no, by, topic, yes, no): yes and no votes of each member on bills of each topic. A vote counts
    once however many bills its roll call decides; repeated vote rows count each."""
    calls = bills.select(*by, F.explode(topics_of(F.col("title"))).alias("topic"), "roll_call_ids").select(
        *by, "topic", F.explode("roll_call_ids").alias("roll_call_id")).distinct()
    cast = resolve_votes(votes, roster).groupBy("line_no", "roll_call_id").agg(
        F.count(F.when(F.col("vote").isin(*YES_VOTES), 1)).alias("yes"), F.count(F.when(F.col("vote").isin(*NO_VOTES), 1)).alias("no"))
    return cast.where("yes + no > 0").join(calls, "roll_call_id").groupBy("line_no", *by, "topic").agg(
        F.sum("yes").alias("yes"), F.sum("no").alias("no"))


def member_pages(roster: DataFrame, parties: DataFrame, donations: DataFrame, votes: DataFrame, bills: DataFrame, posts: DataFrame) -> DataFrame:
    """One row per roster row: donors, how often the member backs each party's bills by topic, and the mean
    tone of posts that mention the member and have the topic."""
    rates = votes_on_bills(votes, roster, bills.where(F.col("sponsor_party").isin(*PARTIES)), ("sponsor_party",))
    share = F.col("yes") / (F.col("yes") + F.col("no"))
    topics = (*TOPICS, OTHER)
    rates = rates.groupBy("line_no").agg(*[
        F.max(F.when((F.col("sponsor_party") == party) & (F.col("topic") == topic), share)).alias(f"{name}_{topic}")
        for topic in topics for party, name in PARTIES.items()])
    # Posts are dealt out first: searching them takes far longer than reading, and one file may hold very many.
    about = phrase_mentions(posts.select("post_id", "text").repartition("post_id"), roster).select(
        "phrase", "post_id", sentiment_score().alias("tone"), topics_of(F.col("text")).alias("topics")).dropDuplicates(["phrase", "post_id"])
    tones = of_members(about.groupBy("phrase").agg(*[
        F.avg(F.when(F.array_contains("topics", topic), F.col("tone"))).alias(f"{topic}_sentiment") for topic in topics]), roster).drop("phrase")
    pages = global_ordinal(roster.select("line_no", "full_name"), "line_no", "member_id")
    for part in (parties.select("line_no", "party"), donors_by_member_frame(donations, roster).drop("full_name"), rates, tones):
        pages = pages.join(part, "line_no", "left")
    return pages.select("member_id", "full_name", "party", F.coalesce("donors", F.array().cast("array<string>")).alias("donors"),
                        *rates.columns[1:], *tones.columns[1:])


def write_member_pages(pages: DataFrame, path: str) -> None:
    """Store pages for lookup by member_id: SHELF neighbouring members share a folder."""
    shelved = pages.withColumn("shelf", F.floor(F.col("member_id") / SHELF))
    shelved.repartition("shelf").sortWithinPartitions("shelf", "member_id").write.partitionBy("shelf").parquet(path)


def read_member_pages(spark: SparkSession, path: str, member_id: int | None = None) -> DataFrame:
    """All stored pages, or that of one member, for which only the member's folder is read."""
    pages = spark.read.schema(PAGE).parquet(path)
    if member_id is not None:
        pages = pages.where((F.col("shelf") == member_id // SHELF) & (F.col("member_id") == member_id))
    return pages.drop("shelf")


def member_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """The page of every House member, written for lookup by member_id and read back."""
    path = f"{work_dir(spark, 'member-pages')}/pages"
    names = ("house_members", "house_parties", "donations", "house_votes", "house_bills", "posts")
    write_member_pages(member_pages(*[read_table(spark, base_dir, n) for n in names]), path)
    return read_member_pages(spark, path)


def votes_of_funded(links: DataFrame, totals: DataFrame) -> DataFrame:
    """(donor, topic, members, yes, no): the ``totals`` (line_no, topic, yes, no) of the members to whom each donor has
    one of the distinct ``links`` (line_no, donor), and how many members they are.

    A donor has one row for all topics until its sums are complete, so its name is not shuffled once per topic.
    """
    topics = (*TOPICS, OTHER)
    by_member = totals.groupBy("line_no").pivot("topic", list(topics)).agg(F.sum("yes").alias("yes"), F.sum("no").alias("no"))
    sums = links.join(by_member, "line_no").groupBy("donor").agg(*[column for t in topics for column in (
        F.count(f"{t}_yes").alias(f"{t}_members"), F.sum(f"{t}_yes").alias(f"{t}_yes"), F.sum(f"{t}_no").alias(f"{t}_no"))])
    per_topic = [F.struct(F.lit(t).alias("topic"), *[F.col(f"{t}_{name}").alias(name) for name in ("members", "yes", "no")]) for t in topics]
    return sums.select("donor", F.inline(F.array(*per_topic))).where("members > 0")


def donor_topic_votes(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each donor and topic: the yes and no votes of the members whom the donor funds, beside those of
    the whole House. Donors are joined to totals by member, never to votes."""
    donations, roster, votes, bills = (read_table(spark, base_dir, n) for n in ("donations", "house_members", "house_votes", "house_bills"))
    totals = stored(votes_on_bills(votes, roster, bills), "topic-votes")
    house = totals.groupBy("topic").agg((F.sum("yes") / F.sum(F.col("yes") + F.col("no"))).alias("house_yes_share"))
    funded = votes_of_funded(member_donor_links(donations, roster), totals)
    return funded.join(house, "topic").select(
        "donor", "topic", "members", "yes", "no", (F.col("yes") / (F.col("yes") + F.col("no"))).alias("yes_share"), "house_yes_share")
