"""Every job by name: a function of (spark, folder of record tables) returning a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from civiclink.streaming import bursts
from civiclink.streaming import lookups as stream_lookups
from civiclink.streaming import posts as stream_posts
from civiclink.plans import (
    analysis, baskets, donations, house, identities, incremental, influence, layouts, lookup, loyalty, members, pages, roster, senate,
    suggestions, summaries, terms)

MODULES = (analysis, baskets, donations, house, identities, incremental, influence, layouts, lookup, loyalty, members, pages, roster,
           senate, suggestions, summaries, terms, bursts, stream_lookups, stream_posts)


def jobs_of(module: ModuleType) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The functions of a module that take a session and a folder of tables first, by name; a name that ends in
    _job leaves its plain name to the function that works on DataFrames."""
    found = {name: f for name, f in vars(module).items() if inspect.isfunction(f) and f.__module__ == module.__name__ and not name.startswith("_")}
    return {name.removesuffix("_job"): f for name, f in found.items() if list(inspect.signature(f).parameters)[:2] == ["spark", "base_dir"]}


JOBS = {name: job for module in MODULES for name, job in jobs_of(module).items()}

# The operator inventory by operator name, each mapped to the job that exercises it.
OPERATOR_JOBS = {
    "ragged_scan": senate.senate_menu_fields,
    "html_cell_records": pages.roster_page_cells,
    "index_latest_id": pages.index_latest_roll_call,
    "id_range_manifest": pages.roll_call_manifest,
    "xml_header_fields": pages.roll_call_xml_headers,
    "xml_explode_records": pages.roll_call_xml_votes,
    "html_table_rows": pages.senate_menu_rows,
    "html_row_links": pages.senate_vote_links,
    "html_label_values": pages.senate_vote_pairs,
    "keyword_row_filter": donations.donation_keyword_filter,
    "project_fields": donations.donation_fields_job,
    "missing_value_rows": house.motions_missing_description,
    "ragged_tail_merge": senate.senate_summary_repair,
    "unique_name_match": house.house_short_name_match,
    "key_join": senate.resolve_senate_votes,
    "token_overlap_match": donations.recipient_member_match,
    "key_lookup": lookup.state_key_lookup,
    "distinct_rows": house.distinct_short_name_pairs,
    "distinct_count": roster.roster_state_count,
    "value_counts": house.house_vote_value_counts,
    "numeric_max": donations.donation_max_amount,
    "groups_by_first_value": roster.at_large_states,
    "row_count": roster.missing_description_count,
    "collect_by_key": donations.donors_by_member,
    "nest_by_key": lookup.members_by_state,
    "row_ordinal": roster.member_ordinals,
    "top_key_by_count": roster.top_roster_state,
    "surname_keys": house.short_name_keys,
    "match_tokens": donations.member_name_tokens,
    "composite_label": senate.senate_roster_labels,
    "split_clean_fields": pages.senate_menu_rows,
    "json_response": lookup.state_json_responses,
    "stream_text": stream_posts.post_text_stream,
    "stream_batch_preview": stream_posts.post_batch_preview,
}
