"""Headed CSV folders with a leading unnamed index column.

Stages of the pipeline can exchange tables as CSV: a header line, comma
separated, a first column with an empty name holding the row index, then
the table's columns.  Null is an empty field, an empty string is written
quoted (``""``), quotes are doubled, dates are ``YYYY-MM-DD`` and
timestamps keep microseconds.  Reading uses a declared schema and fails on
any field that does not parse as its type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

INDEX_FIELD = ""
_TIMESTAMP = "yyyy-MM-dd HH:mm:ss.SSSSSS"
_COMMON = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": _TIMESTAMP,
    "timestampNTZFormat": _TIMESTAMP,
    # Writers trim text by default.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_indexed_csv(df: DataFrame, path: str, index_col: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as CSV files with ``index_col`` repeated as a leading unnamed column."""
    out = df.select(F.col(index_col).alias(""), *[F.col(c) for c in df.columns])
    (out.write.mode(mode).options(**_COMMON)
     .option("nullValue", "").option("emptyValue", '""').option("quoteAll", "false")
     .csv(path))


def read_indexed_csv(spark: SparkSession, path: str, schema: T.StructType,
                     index_type: T.DataType = T.LongType()) -> DataFrame:
    """Read a folder written by :func:`write_indexed_csv` with a declared schema.

    Returns the index column (named ``""``) and the declared columns; the header
    must name the declared columns in order, and a malformed field raises.
    """
    full = T.StructType([T.StructField(INDEX_FIELD, index_type), *schema.fields])
    return (spark.read.schema(full).options(**_COMMON)
            .option("mode", "FAILFAST").option("multiLine", "true")
            .option("nullValue", "\u0000").option("emptyValue", "")
            .option("enforceSchema", "false")
            .csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read headed CSV written in this format by any writer.

    With ``schema`` the types are declared (and malformed fields raise);
    without it Spark infers them, which costs an extra pass over the files
    and is meant for exploration only.  A leading unnamed column arrives as
    ``_c0``.
    """
    reader = spark.read.options(**_COMMON).option("multiLine", "true")
    if schema is not None:
        return reader.schema(schema).option("mode", "FAILFAST").csv(path)
    return reader.option("inferSchema", "true").csv(path)
