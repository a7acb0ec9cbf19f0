"""Scrape jobs over a table of fetched pages: rosters, House roll calls and Senate roll calls.

Fetching is outside the library: a crawler stores each response as a row (page_id, url,
fetched_at, status, body). These jobs read that table, so a stopped crawl resumes from what is
stored, one bad page never fails a job, and quarantined pages are listed with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclink.operators import extract, linkage
from civiclink.operators.store import KeyedStore
from civiclink.plans.senate import repair_summary_lines
from civiclink.session import stored, work_dir
from civiclink.sources import delimited
from civiclink.sources.tables import read_table

ROSTER_HEADER = ["congressman_full_name", "state", "district"]
MOTIONS_HEADER = ["roll_call_id", "vote_date", "vote_description", "question"]
HOUSE_VOTES_HEADER = ["congressman_short_name", "roll_call_id", "vote"]
SUMMARY_FIELDS = ("roll_call_id", "vote_date", "title", "question")
SUMMARY_HEADER = "roll_call_id,vote_date, title,question"
SENATE_VOTES_HEADER = "short_name, roll_call_id,vote"


def _pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "fetched_pages")


def roster_pages(pages: DataFrame) -> DataFrame:
    return pages.where(F.col("url").contains("/member_info/"))


def roster_page_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    return extract.roster_groups(roster_pages(_pages(spark, base_dir)))


def index_latest_roll_call(spark: SparkSession, base_dir: str) -> DataFrame:
    return extract.index_latest(_pages(spark, base_dir))


def roll_call_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    listed = extract.manifest(extract.index_latest(_pages(spark, base_dir)))
    return listed.select("index_page_id", "roll_call_id", "url")


def roll_call_xml_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    return extract.xml_headers(_pages(spark, base_dir))


def roll_call_xml_votes(spark: SparkSession, base_dir: str) -> DataFrame:
    return extract.xml_recorded_votes(_pages(spark, base_dir)).select(
        "page_id", "roll_call_id", "position", "short_name", "vote")


def senate_menu_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return extract.menu_rows(_pages(spark, base_dir)).drop("href")


def senate_vote_links(spark: SparkSession, base_dir: str) -> DataFrame:
    pages = _pages(spark, base_dir)
    return extract.vote_links(extract.menu_rows(pages), pages)


def linked_vote_pairs(links: DataFrame, pages: DataFrame) -> DataFrame:
    """Label/vote pairs of each linked vote page: vote_page_id, roll_call_id, position, label,
    vote. Each page is parsed once, however many menu rows link to it."""
    targets = links.where(F.col("vote_page_id").isNotNull()).select("vote_page_id", "roll_call_id").distinct()
    bodies = pages.join(targets.select(F.col("vote_page_id").alias("page_id")).distinct(), "page_id", "left_semi")
    pairs = extract.vote_page_pairs(bodies).withColumnRenamed("page_id", "vote_page_id")
    return targets.join(pairs, "vote_page_id").select("vote_page_id", "roll_call_id", "position", "label", "vote")


def senate_vote_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    pages = _pages(spark, base_dir)
    return linked_vote_pairs(extract.vote_links(extract.menu_rows(pages), pages), pages)


# ---------------------------------------------------------------------------------------------
# quarantine and resumable manifests


def quarantine(pages: DataFrame) -> DataFrame:
    """Pages no extractor can use: page_id, url, reason (the first of status, unknown_kind,
    duplicate, no_content, truncated that applies)."""
    kinds = pages.select("page_id", "url", "status", "fetched_at",
                         extract.page_kind(F.col("url")).alias("kind"))
    latest = extract.latest_successful(pages).select("page_id", F.lit(True).alias("latest"))

    flagged = kinds.join(latest, "page_id", "left").join(extract.page_content(pages), "page_id", "left")
    reason = (F.when(F.col("status") != 200, "status")
              .when(F.col("kind").isNull(), "unknown_kind")
              .when(F.col("latest").isNull(), "duplicate")
              .when(~F.col("content"), "no_content")
              .when((F.col("kind") == extract.KIND_XML) & ~F.col("closed"), "truncated"))
    return flagged.select("page_id", "url", reason.alias("reason")).where(F.col("reason").isNotNull())


def page_extraction_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    return quarantine(_pages(spark, base_dir))


def pending_manifest(pages: DataFrame) -> DataFrame:
    """Roll-call XML pages still to fetch: manifest urls of the latest successful fetch of each
    index url, minus urls already stored with status 200 and a closed root element."""
    latest = extract.latest_successful(pages)
    listed = extract.manifest(extract.index_latest(latest))
    done = (pages.where((F.col("status") == 200) & extract.xml_root_closed(F.col("body")))
            .select("url").distinct())
    return listed.join(done, "url", "left_anti").select("index_url", "roll_call_id", "url")


def store_pages(pages: DataFrame, path: str) -> DataFrame:
    """Merge fetched pages into the store at ``path``, by url, and list the roll-call pages still to fetch.

    All fetches of a url that the batch names replace those stored, so batches may repeat. A later
    failed fetch never replaces a successful one.
    """
    spark, store = pages.sparkSession, KeyedStore(path, ["url"])
    fetched = pages.where("status = 200").select("url").distinct()
    store.merge(pages.join(fetched, "url", "left_semi").select(*pages.columns))
    failed = pages.join(fetched, "url", "left_anti").join(store.read(spark).select("url").distinct(), "url", "left_anti")
    store.merge(failed.select(*pages.columns))
    return pending_manifest(store.read(spark))


def roll_call_incremental_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    return pending_manifest(_pages(spark, base_dir))


# ---------------------------------------------------------------------------------------------
# scrapes as the scrapers wrote them


def house_roster_rows(pages: DataFrame) -> DataFrame:
    """Roster records from the latest successful fetch of each roster url; groups whose name is
    null or empty are dropped."""
    rows = extract.roster_groups(roster_pages(extract.latest_successful(pages)))
    return rows.where(F.col("full_name") != "")


def house_roster_scrape(spark: SparkSession, base_dir: str) -> DataFrame:
    return house_roster_rows(_pages(spark, base_dir))


def write_house_roster(rows: DataFrame, path: str) -> None:
    """Write the roster CSV: header congressman_full_name,state,district, doubled quotes."""
    ordered = rows.orderBy("page_id", "cell_group").select("full_name", "state", "district")
    delimited.write_csv(ordered, path, header=ROSTER_HEADER)


def roster_pages_without_rows(pages: DataFrame) -> DataFrame:
    """Roster pages (latest successful fetches) that yield no roster row."""
    latest = roster_pages(extract.latest_successful(pages)).select("page_id", "url")
    return latest.join(house_roster_rows(pages).select("page_id"), "page_id", "left_anti")


def house_scrape_manifest(pages: DataFrame) -> DataFrame:
    latest = extract.latest_successful(pages)
    return extract.manifest(extract.index_latest(latest))


def listed_roll_calls(pages: DataFrame) -> DataFrame:
    """The latest successful page of every manifest url, with its padded ``roll_call_id``.

    Each stored page's number is compared with the latest one its index names, so an index page
    with an absurd number costs nothing.
    """
    latest = extract.latest_successful(pages)
    index = extract.index_latest(latest).select(
        F.regexp_replace("url", r"index\.asp\z", "").alias("folder"), "latest_id").groupBy("folder").agg(F.max("latest_id").alias("latest_id"))
    digits = F.regexp_extract("url", r"/roll([0-9]+)\.xml\z", 1)
    number = digits.try_cast("int")
    stored = (latest.where(extract.roll_call_id_text(number) == digits)
              .withColumn("roll_call_id", digits).withColumn("folder", F.regexp_replace("url", r"roll[0-9]+\.xml\z", "")))
    return stored.join(index, "folder").where(number.between(1, F.col("latest_id"))).drop("folder", "latest_id")


def house_roll_call_votes(pages: DataFrame) -> DataFrame:
    """Recorded votes of every manifest url that has a successful page: url, roll_call_id
    (padded), position, short_name, vote."""
    return extract.xml_recorded_votes(listed_roll_calls(pages)).select("url", "roll_call_id", "position", "short_name", "vote")


def house_roll_call_motions(pages: DataFrame) -> DataFrame:
    """One motion row per manifest url with a successful page: roll_call_id, vote_date,
    vote_description, question."""
    return extract.xml_headers(listed_roll_calls(pages)).select("roll_call_id", "vote_date", "vote_description", "question")


def missing_roll_call_pages(pages: DataFrame) -> DataFrame:
    """Manifest urls with no successful page."""
    latest = extract.latest_successful(pages).select("url")
    return house_scrape_manifest(pages).join(latest, "url", "left_anti").select("roll_call_id", "url")


def house_roll_call_scrape(spark: SparkSession, base_dir: str) -> DataFrame:
    return house_roll_call_votes(_pages(spark, base_dir))


def write_house_roll_calls(pages: DataFrame, motions_path: str, votes_path: str) -> None:
    delimited.write_csv(house_roll_call_motions(pages), motions_path, header=MOTIONS_HEADER)
    votes = house_roll_call_votes(pages).select("short_name", "roll_call_id", "vote")
    delimited.write_csv(votes, votes_path, header=HOUSE_VOTES_HEADER)


def senate_scrape_pairs(pages: DataFrame) -> DataFrame:
    """Pairs of every menu row's vote page (latest successful fetches only): menu_page_id,
    roll_call_id, position, label, vote."""
    latest = extract.latest_successful(pages)
    links = extract.vote_links(extract.menu_rows(latest), latest)
    pairs = linked_vote_pairs(links, latest)
    return (links.where(F.col("vote_page_id").isNotNull())
            .select("menu_page_id", "roll_call_id", "vote_page_id").distinct()
            .join(pairs, ["vote_page_id", "roll_call_id"])
            .select("menu_page_id", "roll_call_id", "position", "label", "vote"))


def senate_roll_call_scrape(spark: SparkSession, base_dir: str) -> DataFrame:
    return senate_scrape_pairs(_pages(spark, base_dir))


def senate_summary_lines(pages: DataFrame) -> DataFrame:
    """Summary lines roll_call_id,vote_date,title,question, unquoted, as the scraper wrote them."""
    return menu_lines(extract.menu_rows(extract.latest_successful(pages)))


def menu_lines(menu: DataFrame) -> DataFrame:
    """Menu rows as unquoted lines; a null is an empty field."""
    return menu.select(F.concat_ws(",", *[F.coalesce(c, F.lit("")) for c in SUMMARY_FIELDS]).alias("line"))


def senate_short_roll_calls(pages: DataFrame, expected: int = extract.VOTE_PAIR_LIMIT) -> DataFrame:
    """Menu rows whose vote page is missing or has fewer than ``expected`` pairs."""
    latest = extract.latest_successful(pages)
    links = extract.vote_links(extract.menu_rows(latest), latest)
    counts = senate_scrape_pairs(pages).groupBy("menu_page_id", "roll_call_id").agg(F.count("*").alias("pairs"))
    return (links.join(counts, ["menu_page_id", "roll_call_id"], "left")
            .select("menu_page_id", "roll_call_id", "url",
                    F.coalesce("pairs", F.lit(0)).alias("pairs"))
            .where(F.col("pairs") < expected))


def write_senate_roll_calls(pages: DataFrame, summary_path: str, votes_path: str) -> None:
    """Write unquoted summary and vote lines. The header is the first part file on its own, so
    the part files, read in name order, form the scraper's file; the lines are written in
    parallel."""
    spark = pages.sparkSession
    summary = spark.createDataFrame([(SUMMARY_HEADER,)], "line string").union(senate_summary_lines(pages))
    delimited.write_text_lines(summary, "line", summary_path)
    votes = senate_scrape_pairs(pages).select(
        F.concat_ws(",", "label", "roll_call_id", "vote").alias("line"))
    header = spark.createDataFrame([(SENATE_VOTES_HEADER,)], "line string")
    delimited.write_text_lines(header.union(votes), "line", votes_path)


# ---------------------------------------------------------------------------------------------
# chains from pages to finished tables


def resolved_page_votes(pages: DataFrame) -> DataFrame:
    """Scraped House votes with the member each names in the roster page of the same session: url,
    position, roll_call_id, full_name, state, district, party, vote.

    A session is the path segment after '/evs/' of a vote's url and the ending of a roster page's
    name. Votes that name nobody or several members of their session are left out.
    """
    votes = (extract.xml_recorded_votes(listed_roll_calls(pages))
             .withColumn("session", F.regexp_extract("url", "/evs/([^/]+)/", 1)).where("session != ''"))
    sessions = pages.select("page_id", F.regexp_extract("url", r"/member_info/roster-([^/]+)\.aspx\z", 1).alias("session"))
    roster = (house_roster_rows(pages).join(sessions.where("session != ''"), "page_id")
              .select("session", F.struct("page_id", "cell_group").alias("line_no"), "full_name", "state", "district"))
    named = (linkage.short_name_candidates(votes, roster, within=("session",)).where("candidates = 1")
             .select("session", "short_name", "line_no").join(roster, ["session", "line_no"]))
    return votes.join(named, ["session", "short_name"]).select(
        "url", "position", "roll_call_id", "full_name", "state", "district", "party", "vote")


def write_house_chain(pages: DataFrame, folder: str) -> DataFrame:
    """Write the scraped roster, motions and votes and the resolved votes (CSV without header) under
    ``folder``; returns the resolved votes."""
    write_house_roster(house_roster_rows(pages), f"{folder}/roster")
    write_house_roll_calls(pages, f"{folder}/motions", f"{folder}/votes")
    resolved = stored(resolved_page_votes(pages), "resolved-votes")
    delimited.write_csv(resolved, f"{folder}/resolved")
    return resolved


def house_pages_to_resolved_votes(spark: SparkSession, base_dir: str) -> DataFrame:
    return write_house_chain(_pages(spark, base_dir), work_dir(spark, "house-chain"))


def summary_round_trip(pages: DataFrame, path: str) -> DataFrame:
    """Write the Senate summary lines to ``path``, read them back and repair them: the four fields, and
    whether some menu row holds exactly these values (``intact``)."""
    spark = pages.sparkSession
    menu = stored(extract.menu_rows(extract.latest_successful(pages)).select(*SUMMARY_FIELDS), "menu")
    header = spark.createDataFrame([(SUMMARY_HEADER,)], "line string")
    delimited.write_text_lines(header.union(menu_lines(menu)), "line", path)
    repaired = repair_summary_lines(delimited.read_text_lines(spark, path))
    known = menu.withColumn("question", F.coalesce("question", F.lit(""))).distinct().withColumn("intact", F.lit(True))
    return (repaired.join(known, list(SUMMARY_FIELDS), "left")
            .select(*SUMMARY_FIELDS, F.coalesce("intact", F.lit(False)).alias("intact")))


def senate_roll_call_repair_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    return summary_round_trip(_pages(spark, base_dir), f"{work_dir(spark, 'senate-summary')}/lines")


# ---------------------------------------------------------------------------------------------
# scrape reports as jobs over a folder of tables


def roster_pages_without_rows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return roster_pages_without_rows(_pages(spark, base_dir))


def missing_roll_call_pages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return missing_roll_call_pages(_pages(spark, base_dir))


def senate_short_roll_calls_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return senate_short_roll_calls(_pages(spark, base_dir))


def house_roll_call_motions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return house_roll_call_motions(_pages(spark, base_dir))


def senate_summary_lines_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return senate_summary_lines(_pages(spark, base_dir))
