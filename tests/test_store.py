"""Stored tables: merges by key, reruns and restarts leave the same content."""

import os

from pyspark.sql import functions as F

from civiclink.operators import lookup
from civiclink.plans import incremental
from civiclink.plans.house import resolve_votes
from civiclink.plans.donations import quarantine_amounts
from civiclink.sources.tables import read_table
from tests.compare import assert_same_rows


def test_member_store_refresh_equals_members_by_state(spark, sf001, scratch):
    roster = read_table(spark, sf001, "house_members")
    path = os.path.join(scratch, "store")
    first = incremental.refresh_member_store(roster.where("line_no % 2 = 0"), path)
    assert first.count() > 0
    incremental.refresh_member_store(roster, path)
    got = incremental.refresh_member_store(roster, path)
    assert_same_rows(got, lookup.members_by_state(roster).collect())


def test_resolved_votes_by_roll_call_any_split(spark, sf001, scratch):
    votes, roster = read_table(spark, sf001, "house_votes"), read_table(spark, sf001, "house_members")
    store = incremental.ResolvedVoteStore(os.path.join(scratch, "rv"))
    calls = sorted(r[0] for r in votes.select("roll_call_id").distinct().collect())
    half = calls[: len(calls) // 2]
    store.process(votes.where(F.col("roll_call_id").isin(half)), roster)
    store.process(votes.where(F.col("roll_call_id").isin(half[:3])), roster)  # a repeated batch
    store.process(store.pending(votes), roster)  # restart: only what is left
    assert store.pending(votes).count() == 0
    assert_same_rows(store.read(spark), resolve_votes(votes, roster).collect())


def test_donation_ingest_overlapping_batches(spark, sf001, scratch):
    donations = read_table(spark, sf001, "donations")
    store = incremental.DonationStore(os.path.join(scratch, "d"))
    a = donations.where(F.col("cycle") == "2025")
    store.ingest(a)
    store.ingest(a.limit(100))
    store.ingest(donations)
    got = store.read(spark)
    assert got.count() == donations.select("transaction_id").distinct().count()
    want = (donations.dropDuplicates(["transaction_id"])
            .select("transaction_id", "cycle", "date", "donor", "recipient", "purpose", "amount"))
    assert_same_rows(got.select("transaction_id", "cycle", "date", "donor", "recipient", "purpose",
                                "amount_text"), want.collect())
    q = store.quarantine.read(spark)
    assert q.count() == quarantine_amounts(donations).dropDuplicates(["transaction_id"]).count()
