"""Round trips: rows written as CSV, TSV or text and read back come out unchanged."""

import os

import pytest
from civiclink.sources import delimited
from tests.conftest import data_root

FOLDERS = [f for f in ("sf0.01", "odd") if os.path.isdir(os.path.join(data_root(), f))]


def test_tuple_line_writes_null_as_text(spark):
    df = spark.createDataFrame([("a", None, "c")], "x string, y string, z string")
    assert df.select(delimited.tuple_line("x", "y", "z").alias("l")).first()["l"] == "(a,null,c)"
