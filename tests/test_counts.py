"""Ragged lines, row counts and estimated name counts on small made-up tables with known answers."""

from civiclink.plans import house, roster, senate
from civiclink.sources.tables import SCHEMAS


def test_small_tables(spark, scratch):
    tables = {
        "senate_menu_lines": [("1,Jan 3,On the Motion,S. 1, a bill, amended",), ("2,,",), ("",)],
        "house_motions": [("001", "3-Jan-2025", "", "q"), ("002", "3-Jan-2025", None, "q"), ("003", "3-Jan-2025", " ", "q"), ("004", "3-Jan-2025", "x", "q")],
        "house_votes": [(f"Name{i % 7}", "001", "Yea") for i in range(20)] + [("Oak", "002", None)] * 3}
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{scratch}/{name}.parquet")
    fields = {tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in senate.senate_menu_fields(spark, scratch).collect()}
    assert any(("1", "Jan 3", "On the Motion", "S. 1", " a bill", " amended") in r for r in fields) and any(("2", "", "") in r for r in fields)
    assert [r[0] for r in roster.missing_description_count(spark, scratch).collect()] == [2]
    assert {tuple(r) for r in house.approx_distinct_short_names(spark, scratch).collect()} == {("001", 7.0), ("002", 1.0)}
