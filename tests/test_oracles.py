"""Every job that has reference SQL returns the same rows as that SQL run in DuckDB, on the
regular tables and on the small tables with nulls, repeated rows and repeated keys."""

import os

import pytest

from civiclink.plans import oracles, registry
from tests.compare import assert_same_rows, duck_rows
from tests.conftest import data_root

NAMES = oracles.available()
FOLDERS = [f for f in ("sf0.01", "odd") if os.path.isdir(os.path.join(data_root(), f))]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, name, folder):
    base = os.path.join(data_root(), folder)
    df = registry.JOBS[name](spark, base)
    columns, rows = duck_rows(base, oracles.reference_sql(name))
    assert list(df.columns) == list(columns)
    assert_same_rows(df, rows)
