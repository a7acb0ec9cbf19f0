"""Plan checks: no job pairs every row with every row, Python runs only in the markup pass and
the pair counters, and scans read only the columns a job needs."""

import contextlib
import io

import pytest

from civiclink.plans import registry

# Jobs whose plans may hold a Python step, and why: markup parsing of page bodies, and NumPy
# pair counters that pre-aggregate inside each task.
PYTHON_ALLOWED = {
    "roster_page_cells", "index_latest_roll_call", "roll_call_manifest", "senate_menu_rows",
    "senate_vote_links", "senate_vote_pairs", "page_extraction_quarantine",
    "roll_call_incremental_manifest", "house_roster_scrape", "house_roll_call_scrape",
    "senate_roll_call_scrape", "house_roll_call_motions", "missing_roll_call_pages",
    "roster_pages_without_rows", "senate_summary_lines", "senate_short_roll_calls",
    "senate_pair_agreement", "shared_donor_member_pairs",
}
STREAMS = {name for name in registry.JOBS if "stream" in name} | {"post_sentiment", "post_batch_preview"}
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonMapInArrow", "MapInArrow")
PRODUCT_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", sorted(set(registry.JOBS) - STREAMS))
def test_plan_has_no_product_and_python_only_where_needed(spark, sf0001, name):
    text = plan_text(registry.JOBS[name](spark, sf0001))
    assert not any(node in text for node in PRODUCT_NODES), name
    if name not in PYTHON_ALLOWED:
        assert not any(node in text for node in PYTHON_NODES), name


def test_projection_reaches_the_scan(spark, sf0001):
    text = plan_text(registry.JOBS["house_vote_value_counts"](spark, sf0001))
    assert "ReadSchema: struct<vote:string>" in text
    text = plan_text(registry.JOBS["approx_distinct_short_names"](spark, sf0001))
    assert "ReadSchema: struct<short_name:string,roll_call_id:string>" in text


def test_recipients_are_matched_without_storing_donations_or_shuffling_texts_by_trigram(spark, sf0001):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(registry.JOBS["donors_by_member"](spark, sf0001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    nodes = text.split("\n\n")
    assert any("donations.parquet" in node for node in nodes)
    assert not any("ExistingRDD" in node and "donor#" in node for node in nodes)
    assert not any("Exchange" in node.split("\n")[0] and "squashed#" in node and "hashpartitioning(gram#" in node for node in nodes)
