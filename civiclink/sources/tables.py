"""Declared schemas of the record tables and a reader that applies them.

Every field that is text on disk stays text; only ids, positions, statuses and timestamps are
typed. Reading by a declared schema means no inference pass over the data and a stable plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _strings(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType()) for n in names]


DONATION_COLUMNS = (
    "transaction_id", "cycle", "date", "donor", "donor_type", "recipient", "recipient_type",
    "purpose", "donor_city", "donor_state", "donor_zip", "employer", "occupation", "amount", "memo",
)

SCHEMAS: dict[str, T.StructType] = {
    "house_members": T.StructType(
        [T.StructField("line_no", T.LongType())] + _strings("full_name", "state", "district")),
    "house_motions": T.StructType(
        _strings("roll_call_id", "vote_date", "vote_description", "question")),
    "house_votes": T.StructType(_strings("short_name", "roll_call_id", "vote")),
    "senate_members": T.StructType(_strings("full_name", "state", "party")),
    "senate_votes": T.StructType(_strings("label", "roll_call_id", "vote")),
    "senate_menu_lines": T.StructType(_strings("line")),
    "donations": T.StructType(_strings(*DONATION_COLUMNS)),
    "fetched_pages": T.StructType([
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]),
    "roster_archive": T.StructType([
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]),
    "house_parties": T.StructType([T.StructField("line_no", T.LongType())] + _strings("party")),
    "house_bills": T.StructType(
        [T.StructField("bill_no", T.LongType())] + _strings("title", "sponsor", "sponsor_party")
        + [T.StructField("roll_call_ids", T.ArrayType(T.StringType()))]),
    "posts": T.StructType([
        T.StructField("post_id", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("author", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("text", T.StringType()),
    ]),
    "state_requests": T.StructType([
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("state", T.StringType()),
    ]),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one record table from ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
