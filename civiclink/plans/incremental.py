"""Incremental jobs that keep stored tables: the state-to-members store, resolved House votes
by roll call, and ingested donations keyed by transaction id. Reruns and restarts leave the
same content (operators.store)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclink.functions.text import parse_int32
from civiclink.operators import lookup
from civiclink.operators.store import KeyedStore
from civiclink.plans.donations import quarantine_amounts
from civiclink.plans.house import resolve_votes
from civiclink.session import work_dir
from civiclink.sources.tables import read_table

DONATION_FIELDS = ("transaction_id", "cycle", "date", "donor", "recipient", "purpose")


def refresh_member_store(roster: DataFrame, store_path: str) -> DataFrame:
    """Merge the roster's state-to-members rows into the store at ``store_path``: present keys
    replaced, new keys inserted, absent keys deleted. Returns the stored content."""
    store = KeyedStore(store_path, ["state"])
    store.merge(lookup.members_by_state(roster), mode="replace_all")
    return store.read(roster.sparkSession)


def member_store_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    path = f"{work_dir(spark, 'member-store')}/store"
    return refresh_member_store(read_table(spark, base_dir, "house_members"), path)


class ResolvedVoteStore:
    """Resolved House votes stored by roll call, with a record of processed roll calls."""

    def __init__(self, folder: str):
        self.votes = KeyedStore(f"{folder}/votes", ["roll_call_id"])
        self.progress = KeyedStore(f"{folder}/progress", ["roll_call_id"])

    def process(self, votes: DataFrame, roster: DataFrame) -> None:
        """Resolve a batch of whole roll calls; its rows replace any stored for those roll
        calls, then the roll calls are recorded as processed."""
        resolved = resolve_votes(votes, roster)
        calls = votes.select("roll_call_id").distinct()
        self.votes.merge(resolved, mode="replace_keys", keys=calls)
        self.progress.merge(calls, mode="insert_missing")

    def pending(self, votes: DataFrame) -> DataFrame:
        """Vote rows of roll calls not yet recorded as processed."""
        try:
            done = self.progress.read(votes.sparkSession)
        except FileNotFoundError:
            return votes
        return votes.join(done, "roll_call_id", "left_anti")

    def read(self, spark: SparkSession) -> DataFrame:
        return self.votes.read(spark).select("line_no", "full_name", "roll_call_id", "vote")


def resolved_house_votes_incremental(spark: SparkSession, base_dir: str) -> DataFrame:
    """Resolve every roll call of the votes table into a fresh store, then rerun (which finds
    nothing pending), and return the stored rows."""
    store = ResolvedVoteStore(work_dir(spark, "resolved-votes"))
    votes, roster = read_table(spark, base_dir, "house_votes"), read_table(spark, base_dir, "house_members")
    store.process(store.pending(votes), roster)
    pending = store.pending(votes)
    if pending.limit(1).count():
        store.process(pending, roster)
    return store.read(spark)


class DonationStore:
    """Typed donations keyed by transaction id, and a quarantine of unparsed amounts."""

    def __init__(self, folder: str):
        self.rows = KeyedStore(f"{folder}/donations", ["transaction_id"])
        self.quarantine = KeyedStore(f"{folder}/quarantine", ["transaction_id"])

    def ingest(self, batch: DataFrame) -> None:
        """Insert the batch's new transaction ids; known ids stay as they are."""
        typed = batch.select(*DONATION_FIELDS, F.col("amount").alias("amount_text"),
                             parse_int32("amount").alias("amount"))
        self.rows.merge(typed, mode="insert_missing")
        self.quarantine.merge(quarantine_amounts(batch), mode="insert_missing")

    def read(self, spark: SparkSession) -> DataFrame:
        return self.rows.read(spark).select(*DONATION_FIELDS, "amount_text", "amount")


def donation_incremental_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest the donations table as one batch into a fresh store."""
    store = DonationStore(work_dir(spark, "donation-store"))
    store.ingest(read_table(spark, base_dir, "donations"))
    return store.read(spark)
