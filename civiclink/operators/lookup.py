"""State lookups answered in bulk: the state-to-members store and JSON responses.

The store has one row per lower-cased state with its members in roster order. Lookups join
requests to it on the lower-cased requested text, so a table of millions of requests is answered
by one join against a store of a few dozen rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclink.operators.ordinal import global_ordinal

ERROR_MESSAGE = "Invalid state"


def members_by_state(roster: DataFrame) -> DataFrame:
    """(state, members): for each lower-cased non-null state, an array of
    struct(member_id, name, district) in ascending line_no; member_id is the 0-based rank of
    line_no over the whole roster."""
    ranked = global_ordinal(roster, "line_no", "member_id")
    member = F.struct(F.col("member_id"), F.col("full_name").alias("name"), F.col("district"))
    return (ranked.where(F.col("state").isNotNull())
            .groupBy(F.lower("state").alias("state"))
            .agg(F.sort_array(F.collect_list(member)).alias("members")))


def lookup_key(column) -> Column:
    """Requested text as a store key: lower-cased, not trimmed."""
    return F.lower(F.col(column) if isinstance(column, str) else column)


def key_lookup(requests: DataFrame, store: DataFrame, state_col: str = "state") -> DataFrame:
    """Each request with known (its lower-cased text is a store key) and the key's members."""
    sizes = store.select(F.col("state").alias("_key"), F.size("members").cast("long").alias("_n"))
    joined = requests.join(sizes, lookup_key(state_col) == F.col("_key"), "left")
    return joined.select(*requests.columns, F.col("_key").isNotNull().alias("known"),
                         F.coalesce(F.col("_n"), F.lit(0).cast("long")).alias("members")).drop("_key")


def response_body(members: Column) -> Column:
    """The service's JSON body: success with name and district of each member, or the error
    body when ``members`` is null."""
    listed = F.transform(members, lambda m: F.struct(m["name"].alias("name"), m["district"].alias("district")))
    ok = F.to_json(F.struct(F.lit("success").alias("status"), listed.alias("congressmen")))
    error = F.to_json(F.struct(F.lit("error").alias("status"), F.lit(ERROR_MESSAGE).alias("message")))
    return F.when(members.isNotNull(), ok).otherwise(error)


def json_responses(requests: DataFrame, store: DataFrame, state_col: str = "state") -> DataFrame:
    """One row per distinct requested text: state, requests, status_code, body."""
    distinct = requests.groupBy(F.col(state_col).alias("state")).agg(F.count("*").alias("requests"))
    keyed = store.select(F.col("state").alias("_key"), "members")
    joined = distinct.join(keyed, lookup_key("state") == F.col("_key"), "left")
    return joined.select(
        "state", "requests",
        F.when(F.col("_key").isNotNull(), 200).otherwise(400).cast("int").alias("status_code"),
        response_body(F.col("members")).alias("body"))
