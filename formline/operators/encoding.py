"""Canonical names and the integer codes shared by opponents and clubs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formline.operators.ordering import with_positions


def canonical_opponents(log: DataFrame, aliases: DataFrame, column: str = "opponent") -> DataFrame:
    """Replace whole-value, case-sensitive aliases by their canonical names.

    Unknown values pass through, null stays null, and the replacement is
    applied once (a canonical name is not looked up again).  ``aliases`` has
    one row per alias.
    """
    lookup = aliases.select(F.col("alias").alias("_fl_alias"), F.col("canonical").alias("_fl_canonical"))
    joined = log.join(lookup, F.col(column) == F.col("_fl_alias"), "left")
    return (joined.withColumn(column, F.coalesce(F.col("_fl_canonical"), F.col(column)))
            .drop("_fl_alias", "_fl_canonical"))


def code_dictionary(names: DataFrame, column: str = "opponent") -> DataFrame:
    """One row per distinct non-null name: ``value`` and its dense 0-based
    ``code`` in code-point (UTF-8 byte) order."""
    distinct = names.select(F.col(column).alias("value")).where(F.col("value").isNotNull()).distinct()
    coded, _ = with_positions(distinct, [F.col("value").asc()], "code")
    return coded.select("value", F.col("code").cast("int").alias("code"))


def attach_code(df: DataFrame, dictionary: DataFrame, column: str, code_col: str,
                missing: int | None = None) -> DataFrame:
    """Left-join the code of ``column``'s value; ``missing`` replaces the code
    of a null value (codes of unknown non-null values stay null)."""
    lookup = dictionary.select(F.col("value").alias("_fl_value"), F.col("code").alias(code_col))
    joined = df.join(lookup, F.col(column) == F.col("_fl_value"), "left").drop("_fl_value")
    if missing is not None:
        joined = joined.withColumn(
            code_col, F.when(F.col(column).isNull(), F.lit(missing)).otherwise(F.col(code_col)))
    return joined.withColumn(code_col, F.col(code_col).cast("int"))
