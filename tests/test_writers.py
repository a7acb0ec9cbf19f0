"""The write steps of the jobs: reports, split tables and scraper files come out whole."""

import glob
import os

from civiclink.plans import donations as D
from civiclink.plans import pages as P
from civiclink.plans import donations, roster, senate
from civiclink.plans import roster as R
from civiclink.sources.tables import read_table
from tests.compare import assert_same_rows, spark_rows


def text_of(folder):
    return "".join(open(f, encoding="utf-8", newline="").read()
                   for f in sorted(glob.glob(os.path.join(folder, "part-*"))))


def test_report_lines_keep_every_row(spark, sf001, scratch):
    report = R.roll_call_profile(spark, sf001)
    R.write_report(report, os.path.join(scratch, "report"))
    lines = text_of(os.path.join(scratch, "report")).splitlines()
    assert len(lines) == report.count()
    assert lines[0].startswith("member\t0\t")


def test_amount_split_holds_every_row_once(spark, sf001, scratch):
    rows = read_table(spark, sf001, "donations")
    valid, quarantine = os.path.join(scratch, "valid"), os.path.join(scratch, "quarantine")
    D.write_amount_split(rows, valid, quarantine)
    assert spark.read.parquet(valid).count() + spark.read.parquet(quarantine).count() == rows.count()
    assert dict(spark.read.parquet(valid).dtypes)["amount"] == "int"


def test_scraper_files(spark, sf001, scratch):
    pages = read_table(spark, sf001, "fetched_pages")
    P.write_house_roster(P.house_roster_rows(pages), os.path.join(scratch, "roster"))
    assert text_of(os.path.join(scratch, "roster")).startswith("congressman_full_name,state,district")
    P.write_house_roll_calls(pages, os.path.join(scratch, "motions"), os.path.join(scratch, "votes"))
    assert text_of(os.path.join(scratch, "motions")).startswith("roll_call_id,vote_date,vote_description,question")
    votes = text_of(os.path.join(scratch, "votes"))
    assert votes.startswith("congressman_short_name,roll_call_id,vote")
    P.write_senate_roll_calls(pages, os.path.join(scratch, "summary"), os.path.join(scratch, "senate"))
    summary = text_of(os.path.join(scratch, "summary")).splitlines()
    assert summary[0] == P.SUMMARY_HEADER
    assert len(summary) == 1 + P.senate_summary_lines(pages).count()
    senate = text_of(os.path.join(scratch, "senate")).splitlines()
    assert senate[0] == P.SENATE_VOTES_HEADER
    assert len(senate) == 1 + P.senate_scrape_pairs(pages).count()


def lines_of(folder):
    return text_of(folder).splitlines()


def tuples(frame):
    return sorted("(" + ",".join("null" if v is None else str(v) for v in row) + ")" for row in frame.collect())


def test_stored_pages_let_a_scrape_resume(spark, sf001, scratch):
    pages, out = read_table(spark, sf001, "fetched_pages"), os.path.join(scratch, "store")
    first = pages.where("url not like '%.xml'")
    waiting = P.store_pages(first, out)
    assert waiting.count() == P.pending_manifest(first).count() > 0
    assert_same_rows(P.store_pages(pages.where("url like '%.xml'"), out), spark_rows(P.pending_manifest(pages)))
    assert_same_rows(P.store_pages(pages, out), spark_rows(P.pending_manifest(pages)))
