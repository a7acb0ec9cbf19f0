"""State lookups: JSON bodies parse to the service's documents, and lookups ignore case only."""

import json
import os

import pytest

from civiclink.operators import lookup
from civiclink.plans import lookup as lookup_jobs
from tests.compare import duck
from tests.conftest import data_root

FOLDERS = [f for f in ("sf0.01", "odd") if os.path.isdir(os.path.join(data_root(), f))]


def expected_responses(base):
    con = duck(base)
    members = {}
    for state, name, district in con.sql(
            "SELECT lower(state), full_name, district FROM house_members WHERE state IS NOT NULL "
            "ORDER BY line_no").fetchall():
        members.setdefault(state, []).append({"name": name, "district": district})
    out = {}
    for state, n in con.sql("SELECT state, count(*) FROM state_requests GROUP BY state").fetchall():
        key = state.lower() if state is not None else None
        if key in members:
            out[state] = (n, 200, {"status": "success", "congressmen": members[key]})
        else:
            out[state] = (n, 400, {"status": "error", "message": "Invalid state"})
    return out


def with_nulls(doc):
    if isinstance(doc, dict):
        doc = {k: with_nulls(v) for k, v in doc.items()}
        if "congressmen" in doc:
            doc["congressmen"] = [{"name": m.get("name"), "district": m.get("district")}
                                  for m in doc["congressmen"]]
        return doc
    return doc


@pytest.mark.parametrize("folder", FOLDERS)
def test_state_member_lookup_bodies(spark, folder):
    base = os.path.join(data_root(), folder)
    df = lookup_jobs.state_member_lookup(spark, base)
    assert df.columns == ["state", "requests", "status_code", "body"]
    got = {r["state"]: (r["requests"], r["status_code"], with_nulls(json.loads(r["body"])))
           for r in df.collect()}
    assert got == expected_responses(base)


def test_lookup_ignores_case_but_not_spaces(spark):
    # A made-up roster and requests.
    roster = spark.createDataFrame(
        [(1, "Oak, Ann", "AA", "1st"), (2, "Elm, Bo", "aa", None), (3, "Ash, Cy", None, "2d")],
        "line_no long, full_name string, state string, district string")
    store = lookup.members_by_state(roster)
    requests = spark.createDataFrame([(1, "aa"), (2, "ZZ"), (3, "AA "), (4, None), (5, "Aa")],
                                     "request_id long, state string")
    got = {r["request_id"]: (r["known"], r["members"]) for r in lookup.key_lookup(requests, store).collect()}
    assert got == {1: (True, 2), 2: (False, 0), 3: (False, 0), 4: (False, 0), 5: (True, 2)}
    body = json.loads(lookup.json_responses(requests, store).where("state = 'aa'").first()["body"])
    assert body == {"status": "success", "congressmen": [{"name": "Oak, Ann", "district": "1st"},
                                                          {"name": "Elm, Bo"}]}
