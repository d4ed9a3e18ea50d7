"""CSV staging for bulk loads.

Staged CSV is UTF-8 with a header, quotes escaped by doubling (as a database
bulk loader expects), and spaces kept. A null is an unquoted empty field and
an empty string is a quoted empty field, so the two survive a round trip;
``read_staged_csv`` reads them back that way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The reader treats this never-written text as null, which leaves unquoted
# empty fields null and quoted empty fields as empty strings.
_NULL_MARK = "\u0001"

WRITE_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSS",
    "dateFormat": "yyyy-MM-dd",
}

READ_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSS",
    "dateFormat": "yyyy-MM-dd",
    "nullValue": _NULL_MARK,
    "mode": "FAILFAST",
}


def write_period_csv(df: DataFrame, path: str, period_col: str = "period") -> None:
    """Write rows as CSV, one folder per value of ``period_col`` (``yyyyMM``).

    Folders are written in parallel by Spark's partitioned writer; timestamps
    are written to the millisecond.
    """
    df.write.mode("errorifexists").options(**WRITE_OPTIONS).partitionBy(period_col).csv(path)


def _quoted(c: Column) -> Column:
    text = c.cast("string")
    return F.when(text.isNull(), F.lit("")).otherwise(
        F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    )


def write_dimension_csv(df: DataFrame, path: str) -> None:
    """Write a small dimension as exactly one CSV file, every value quoted.

    The lines are built with built-in expressions and written as text, so each
    non-null value is quoted and nulls stay unquoted empty fields. One file
    means one writing task, which is why this is only for dimension tables
    such as the stations appended by one load.
    """
    header = ",".join(f'"{c}"' for c in df.columns)
    lines = df.select(F.concat_ws(",", *[_quoted(F.col(c)) for c in df.columns]).alias("value"), F.lit(1).alias("_o"))
    head = df.sparkSession.createDataFrame([(header, 0)], "value string, _o int")
    (
        head.unionByName(lines)
        .repartition(1)
        .sortWithinPartitions("_o")
        .select("value")
        .write.mode("errorifexists")
        .option("lineSep", "\n")
        .text(path)
    )


def read_staged_csv(spark, path: str, schema: T.StructType) -> DataFrame:
    """Read staged CSV with a declared schema (no inference)."""
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)
