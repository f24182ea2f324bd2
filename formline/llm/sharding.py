"""Shards that all hold the same mixture of sources, by proportional interleaving.

Rows are shuffled within their source by a seeded hash and ranked there; a row's
fractional rank is (rank + 1/2) / rows of the source.  Sorted by fractional rank,
every stretch of rows holds each source in proportion, so cutting the order into
equal parts gives shards that match the mixture to within about one row a source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formline.operators.ordering import materialize, with_positions


def interleaved_shards(rows: DataFrame, stratum_col: str, shuffle_cols: list[str],
                       shards: int, seed: int = 17) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    Shards hold equally many rows, give or take one.  Null strata form one
    stratum.  Rows equal in every column are interchangeable; all are kept.  An
    empty table gives an empty result.  ``rows`` is written once, so pass narrow
    rows, without columns named ``shard`` or ``slot``.
    """
    keyed = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"),
                        F.col(f"`{stratum_col}`").alias("stratum"),
                        F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in shuffle_cols]).alias("mix"))
    keyed = materialize(keyed, "shard-rows")
    placed, total = with_positions(
        keyed, [F.col("stratum"), F.col("mix"), *[F.col(f"row.`{c}`") for c in shuffle_cols]], "pos")
    sizes = placed.groupBy("stratum").agg(F.min("pos").alias("first"), F.count("*").alias("size"))
    sizes = sizes.withColumnRenamed("stratum", "sized")
    fraction = (F.col("pos") - F.col("first") + 0.5) / F.col("size")
    ranked = (placed.join(sizes, F.col("stratum").eqNullSafe(F.col("sized")))
              .select("row", "mix", fraction.alias("fraction")))
    mixed, _ = with_positions(
        ranked, [F.col("fraction"), F.col("mix"), *[F.col(f"row.`{c}`") for c in shuffle_cols]], "pos")
    cut = mixed.withColumn("shard", F.expr(f"pos * {shards} div {max(total, 1)}").cast("int"))
    first = F.expr(f"(shard * {total}L + {shards - 1}) div {shards}")
    return cut.select("row.*", "shard", (F.col("pos") - first).alias("slot"))
