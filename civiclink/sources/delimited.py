"""Delimited text in and out: quoted CSV, tab-separated rosters, ragged lines and text lines.

Writers keep values exactly: no trimming of leading or trailing spaces, inner quotes doubled, and
null written as an empty unquoted field. Readers take a declared schema and drop a header once
per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civiclink.functions.text import strip_bom

# Stands for null while parsing: univocity returns it for unquoted empty fields only, so it
# never equals a real value and quoted empty fields stay empty strings.
NULL_MARK = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: T.StructType, header: bool = True,
             sep: str = ",", line_sep: str | None = None, multi_line: bool = True) -> DataFrame:
    """Read quoted CSV by ``schema``. ``multi_line`` lets quoted fields hold line breaks; each
    file is then read by one task, so write many part files for parallel reads."""
    reader = (spark.read.schema(schema)
              .option("header", header).option("sep", sep)
              .option("quote", '"').option("escape", '"')
              .option("multiLine", multi_line)
              .option("mode", "PERMISSIVE")
              # An unquoted empty field is null and a quoted empty field ("") is empty text.
              .option("nullValue", NULL_MARK).option("emptyValue", ""))
    if line_sep:
        reader = reader.option("lineSep", line_sep)
    return reader.csv(path)


def parse_csv_lines(lines: DataFrame, schema: T.StructType, column: str = "line",
                    sep: str = ",") -> DataFrame:
    """Parse CSV records already held in a string column (one record per row) by ``schema``."""
    parsed = F.from_csv(F.col(column), schema.simpleString(),
                        {"sep": sep, "quote": '"', "escape": '"', "nullValue": NULL_MARK,
                         "emptyValue": ""})
    return lines.select(parsed.alias("_record")).select("_record.*")


def write_csv(df: DataFrame, path: str, header: list[str] | None = None,
              mode: str = "errorifexists") -> None:
    """Write CSV part files in parallel, each with the header line when ``header`` names the
    columns. Values are written as they are, quoted only when they hold a separator, quote or
    line break; null is an empty field and an empty text is written as \"\"."""
    out = df.toDF(*header) if header else df
    (out.write.mode(mode)
     .option("header", header is not None)
     .option("quote", '"').option("escape", '"').option("escapeQuotes", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("nullValue", "").option("emptyValue", '""')
     .csv(path))


def csv_field(column) -> Column:
    """One CSV field: empty for null, quoted (inner quotes doubled) when the value holds a
    comma, quote, CR or LF, else the value as it is."""
    c = F.col(column) if isinstance(column, str) else column
    return (F.when(c.isNull(), F.lit(""))
            .when(c.rlike('[,"\\r\\n]') | (c == ""), quoted(c))
            .otherwise(c))


def csv_record(*columns) -> Column:
    return F.concat_ws(",", *[csv_field(c) for c in columns])


def write_csv_file(df: DataFrame, path: str, header: list[str], order: str,
                   line_sep: str = "\r\n", mode: str = "errorifexists") -> None:
    """Write one CSV file with a header, rows in ``order``, and any line separator (Spark's CSV
    writer allows one character only). The file is written by a single task, so use it for
    dimension tables such as a roster, and write_csv for large tables."""
    cols = [c for c in df.columns if c != order]
    head = df.sparkSession.createDataFrame([(",".join(header),)], "line string").select(
        F.lit(None).cast(df.schema[order].dataType).alias("_key"), "line")
    body = df.select(F.col(order).alias("_key"), csv_record(*cols).alias("line"))
    lines = head.unionByName(body).orderBy(F.asc_nulls_first("_key")).coalesce(1)
    lines.select("line").write.mode(mode).option("lineSep", line_sep).text(path)


def quoted(column) -> Column:
    """A value enclosed in double quotes with inner quotes doubled."""
    c = F.col(column) if isinstance(column, str) else column
    return F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))


def tuple_line(*columns) -> Column:
    """A row as tuple text '(a,b,c)': values as they are, null as 'null', no escaping."""
    cols = [F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit("null")) for c in columns]
    return F.concat(F.lit("("), F.concat_ws(",", *cols), F.lit(")"))


def write_text_lines(df: DataFrame, column: str, path: str, line_sep: str = "\n",
                     mode: str = "errorifexists") -> None:
    """Write one line per row of the string ``column`` to text part files."""
    df.select(column).write.mode(mode).option("lineSep", line_sep).text(path)


def read_text_lines(spark: SparkSession, path: str, line_sep: str | None = None) -> DataFrame:
    reader = spark.read
    if line_sep:
        reader = reader.option("lineSep", line_sep)
    return reader.text(path).withColumnRenamed("value", "line")


def ragged_fields(lines: DataFrame, sep: str = ",") -> DataFrame:
    """Split every line on every ``sep`` (no quoting), keeping empty fields: column fields."""
    return lines.select(F.split(F.col("line"), sep).alias("fields"))


def read_roster_tsv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a tab-separated roster with quoted names, a byte-order mark at the start of the file
    and bare carriage returns between records."""
    df = read_csv(spark, path, schema, header=False, sep="\t", line_sep="\r", multi_line=False)
    first = schema.fieldNames()[0]
    # A mark before the opening quote stops the parser from seeing the quote, so both the mark
    # and the quotes are removed here when they survive.
    name = strip_bom(first)
    unquoted = F.when(name.startswith('"') & name.endswith('"') & (F.length(name) >= 2),
                      F.replace(F.substring(name, F.lit(2), F.length(name) - 2), F.lit('""'), F.lit('"'))
                      ).otherwise(name)
    return df.withColumn(first, unquoted)
