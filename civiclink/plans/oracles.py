"""Reference SQL for the jobs whose result plain SQL can state.

Each ``sql/<job>.sql`` file computes, by brute force where that is simplest, what the job of the
same name returns, over views named after the record tables. Tests run the SQL in DuckDB and
compare the rows with the Spark job's.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    folder = resources.files("civiclink.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    return resources.files("civiclink.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
