"""State lookup requests answered as they stream in, against the state-to-members store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclink.operators import lookup
from civiclink.sources.tables import read_table
from civiclink.streaming import runner


def answer_requests(requests: DataFrame, store: DataFrame) -> DataFrame:
    """request_id, state, status_code (200 known, 400 unknown) and the key's member count.
    The store is static, so each micro-batch joins it like a batch table."""
    looked = lookup.key_lookup(requests.select("request_id", "state"), store)
    return looked.select("request_id", "state",
                         F.when(F.col("known"), 200).otherwise(400).cast("int").alias("status_code"),
                         "members")


def state_lookup_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    store = lookup.members_by_state(read_table(spark, base_dir, "house_members"))
    requests = runner.table_stream(spark, base_dir, "state_requests")
    return runner.run_append(spark, answer_requests(requests, store), "state-lookups")
