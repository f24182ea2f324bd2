"""Rolling form: lagged means over each entity's previous rows, with back-fill.

The frame counts rows, not days, and excludes the current row.  Missing
values (null or NaN) take a slot but are left out of the mean.  A back-fill
then gives a row with no mean the first mean found among the entity's later
rows.

Scale design.  Partitioning a window by entity alone would put a hot entity
(one club can hold a large share of all rows) into a single task.  Rows are
instead given global positions in (entity, order) order and cut into blocks
of ``block_rows`` consecutive positions.  Windows run per (entity, block);
the last ``n`` rows of each block are copied into the next block as a halo,
so every lagged frame is complete.

Back-fill needs no second pass over the means: a row's mean is null only
when its previous ``n`` values are all missing, and then the first later
non-null mean belongs to the row after the next present value at or after
this row, and equals that value alone (none follows the entity's last
row).  So back-fill is "next present value" via ``lead(...) IGNORE NULLS``
in the same window, carried across blocks through one small row per
(entity, block) built by a hash aggregate.  All metrics share one window
specification, hence one exchange and one sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formline.operators.ordering import with_positions

FORM_METRICS = ["gf", "ga", "poss", "sh", "sot", "sot_pct", "g_per_sh", "g_per_sot"]
DEFAULT_BLOCK_ROWS = 1 << 20

_BLOCK = "_fl_block"
_HALO = "_fl_halo"
_KEY = "_fl_key"


def missing_as_null(col: str) -> Column:
    """The value as double, with NaN turned into null."""
    value = F.col(col).cast("double")
    return F.when(F.isnan(value), F.lit(None).cast("double")).otherwise(value)


def _blocked(positioned: DataFrame, pos_col: str, block_rows: int, halo: int) -> DataFrame:
    base = (positioned
            .withColumn(_BLOCK, F.floor(F.col(pos_col) / block_rows).cast("long"))
            .withColumn(_HALO, F.lit(False)))
    if halo <= 0:
        return base
    tail = (base.filter(F.col(pos_col) % block_rows >= block_rows - halo)
            .withColumn(_BLOCK, F.col(_BLOCK) + 1)
            .withColumn(_HALO, F.lit(True)))
    return base.unionByName(tail)


def _entity_key(entity: str) -> Column:
    """The entity wrapped in a one-field struct: never null itself, and equal
    for two null entities, so windows and the carry join can share a plain
    equi-key and one hash partitioning."""
    return F.struct(F.col(entity).alias("e"))


def _next_present(rows: DataFrame, base: DataFrame, pos_col: str,
                  sources: dict[str, str], window) -> DataFrame:
    """Add ``_fl_nx_<key>``: (position, value) of the nearest present value at or
    after each row among the entity's rows, and ``_fl_last``: the entity's
    last position.

    Inside a block this is ``lead(...) IGNORE NULLS`` over the same window as
    the lagged means; across blocks it is carried by one small row per
    (entity, block), built with a hash aggregate over ``base``.
    """
    def present(src):
        return F.when(F.col(src).isNotNull(), F.struct(F.col(pos_col).alias("p"), F.col(src).alias("v")))

    here = {f"_fl_nx_{k}": F.coalesce(
        present(src),
        F.expr(f"lead(CASE WHEN `{src}` IS NOT NULL THEN named_struct('p', `{pos_col}`, 'v', `{src}`) END)"
               " IGNORE NULLS").over(window))
        for k, src in sources.items()}
    rows = rows.withColumns(here)
    aggs = [F.max(pos_col).alias("_fl_blast")]
    for k, src in sources.items():
        first_pos = F.when(F.col(src).isNotNull(), F.col(pos_col))
        aggs += [F.min(first_pos).alias(f"_fl_bp_{k}"), F.min_by(F.col(src), first_pos).alias(f"_fl_bv_{k}")]
    blocks = base.groupBy(_KEY, _BLOCK).agg(*aggs).withColumns({
        f"_fl_bfirst_{k}": F.when(F.col(f"_fl_bp_{k}").isNotNull(), F.struct(
            F.col(f"_fl_bp_{k}").alias("p"), F.col(f"_fl_bv_{k}").alias("v"))) for k in sources})
    wb = Window.partitionBy(_KEY).orderBy(_BLOCK)
    carry = blocks.select(
        F.col(_KEY).alias("_fl_ckey"), F.col(_BLOCK).alias("_fl_cblk"),
        F.max("_fl_blast").over(Window.partitionBy(_KEY)).alias("_fl_last"),
        *[F.expr(f"lead(`_fl_bfirst_{k}`) IGNORE NULLS").over(wb).alias(f"_fl_carry_{k}")
          for k in sources])
    joined = rows.join(carry, (F.col(_KEY) == F.col("_fl_ckey"))
                       & (F.col(_BLOCK) == F.col("_fl_cblk")), "left")
    return joined.withColumns({f"_fl_nx_{k}": F.coalesce(F.col(f"_fl_nx_{k}"), F.col(f"_fl_carry_{k}"))
                               for k in sources}).drop(
        "_fl_ckey", "_fl_cblk", *[f"_fl_carry_{k}" for k in sources])


def positioned_by_entity(df: DataFrame, entity: str, order: list[Column],
                         pos_col: str = "_fl_pos") -> tuple[DataFrame, int]:
    """Positions in (entity, order) order; ``order`` must end in a unique column."""
    return with_positions(df, [F.col(entity).asc_nulls_last(), *order], pos_col)


def rolling_means(df: DataFrame, entity: str, order: list[Column], metrics: list[str],
                  n: int, *, lagged_suffix: str = "_lagged", rolled_suffix: str | None = "_rolling",
                  pos_col: str = "_fl_pos", block_rows: int = DEFAULT_BLOCK_ROWS,
                  positioned: DataFrame | None = None) -> DataFrame:
    """Add ``<metric><lagged_suffix>`` (mean of the previous ``n`` rows) and,
    when ``rolled_suffix`` is given, ``<metric><rolled_suffix>`` (lagged mean
    back-filled from later rows of the same entity).

    The result keeps every input column plus ``pos_col``, the row's position
    in (entity, order) order.
    """
    if n < 1:
        raise ValueError("window length must be at least 1")
    if block_rows <= n:
        raise ValueError("block_rows must exceed the window length")
    if positioned is None:
        positioned, _ = positioned_by_entity(df, entity, order, pos_col)
    clean = {f"_fl_val_{m}": missing_as_null(m) for m in metrics}
    clean[_KEY] = _entity_key(entity)
    base = positioned.withColumns(clean).withColumn(
        _BLOCK, F.floor(F.col(pos_col) / block_rows).cast("long"))
    rows = _blocked(positioned.withColumns(clean), pos_col, block_rows, n)
    w = Window.partitionBy(_KEY, _BLOCK).orderBy(pos_col)
    frame = w.rowsBetween(-n, -1)
    rows = rows.withColumns({f"{m}{lagged_suffix}": F.avg(F.col(f"_fl_val_{m}")).over(frame)
                             for m in metrics})
    if rolled_suffix is not None:
        # A null lagged mean means the previous n values are all missing; the
        # first later non-null mean is then the next present value v at or
        # after this row (its window holds v alone), unless v is on the
        # entity's last row, which no later row follows.
        rows = _next_present(rows, base, pos_col, {m: f"_fl_val_{m}" for m in metrics}, w)
        rolled = {f"{m}{rolled_suffix}": F.coalesce(
            F.col(f"{m}{lagged_suffix}"),
            F.when(F.col(f"_fl_nx_{m}.p") != F.col("_fl_last"), F.col(f"_fl_nx_{m}.v")))
            for m in metrics}
        rows = rows.withColumns(rolled).drop(*[f"_fl_nx_{m}" for m in metrics], "_fl_last")
    rows = rows.filter(~F.col(_HALO))
    return rows.drop(*clean.keys(), _BLOCK, _HALO)


def backfilled_values(df: DataFrame, entity: str, order: list[Column], metrics: list[str],
                      *, suffix: str = "_filled", pos_col: str = "_fl_pos",
                      block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Add ``<metric><suffix>``: the row's own value, else the entity's next
    non-missing value in order; trailing gaps stay null."""
    positioned, _ = positioned_by_entity(df, entity, order, pos_col)
    clean = {f"_fl_val_{m}": missing_as_null(m) for m in metrics}
    clean[_KEY] = _entity_key(entity)
    rows = _blocked(positioned.withColumns(clean), pos_col, block_rows, 0)
    w = Window.partitionBy(_KEY, _BLOCK).orderBy(pos_col)
    rows = _next_present(rows, rows, pos_col, {m: f"_fl_val_{m}" for m in metrics}, w)
    rows = rows.withColumns({f"{m}{suffix}": F.col(f"_fl_nx_{m}.v") for m in metrics})
    return rows.drop(*clean.keys(), *[f"_fl_nx_{m}" for m in metrics], "_fl_last", _BLOCK, _HALO)
