"""State lookup jobs: build the state-to-members store and answer request tables with it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civiclink.operators import lookup
from civiclink.sources.tables import read_table


def _store(spark: SparkSession, base_dir: str) -> DataFrame:
    return lookup.members_by_state(read_table(spark, base_dir, "house_members"))


def members_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return _store(spark, base_dir)


def state_key_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    requests = read_table(spark, base_dir, "state_requests").select("request_id", "state")
    return lookup.key_lookup(requests, _store(spark, base_dir))


def state_member_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    requests = read_table(spark, base_dir, "state_requests")
    return lookup.json_responses(requests, _store(spark, base_dir))


def state_json_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    return state_member_lookup(spark, base_dir)
