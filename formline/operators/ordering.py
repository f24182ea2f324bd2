"""Global positions in a total order, without funnelling rows into one task.

A window with ``orderBy`` and no ``partitionBy`` moves every row into a
single task.  Instead the rows are range-partitioned and sorted by the full
order (Spark samples the sort keys, so one hot value of a leading column is
still spread over many partitions), each row is tagged with its partition
and its sequence number inside it, the tagged rows are written once as a Parquet
table under the shared checkpoint folder (so the tags are fixed and lineage
is cut), and a row's global position is its partition's offset plus its
sequence number.  Only one count per partition reaches the driver, computed
from the single partition column of that table.
"""

from __future__ import annotations

import datetime
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formline.session import work_path

_PART = "_fl_part"
_SEQ = "_fl_seq"


def with_positions(df: DataFrame, order: list[Column], pos_col: str = "pos"
                   ) -> tuple[DataFrame, int]:
    """Add ``pos_col``: the 0-based position of each row in ``order``.

    ``order`` must be a total order (end it with a unique column) so that
    positions are repeatable.  Returns the positioned rows and the row count.
    """
    tagged = (df.orderBy(*order)
              .withColumn(_PART, F.spark_partition_id())
              .withColumn(_SEQ, F.monotonically_increasing_id()))
    tagged = materialize(tagged, "positions")
    counts = {r[0]: r[1] for r in tagged.groupBy(_PART).count().collect()}
    starts, total = [], 0
    for part in range(max(counts, default=-1) + 1):
        starts.append(total)
        total += counts.get(part, 0)
    offset = F.get(_long_array(starts), F.col(_PART))
    local = F.col(_SEQ) - F.shiftleft(F.col(_PART).cast("long"), 33)
    positioned = tagged.withColumn(pos_col, (offset + local).cast("long")).drop(_PART, _SEQ)
    return positioned, total


def _long_array(values: list[int]) -> Column:
    """A constant array built from one string, so its size never slows planning or lookups."""
    return F.from_json(F.lit(str(values)), "array<bigint>")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Cuts lineage like ``checkpoint()`` but stores compressed columns, so
    later reads of a few columns stay cheap.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def split_point(total: int, fraction: float) -> int:
    """Rows before this position train: floor(total * fraction) in double precision."""
    return int(math.floor(float(total) * float(fraction)))


@dataclass(frozen=True)
class OrderCut:
    """The row of a date order at which the rows before it number ``before`` of ``total``.

    ``date`` and ``row_id`` are that row's; if no row of its date lies before the cut,
    ``row_id`` is null and the date alone decides.
    """

    total: int
    before: int
    date: datetime.date | None = None
    row_id: object = None

    def is_before(self, date_col: str, id_col: str) -> Column:
        """Whether a row lies before the cut."""
        if self.before >= self.total:
            return F.lit(True)
        date = F.col(date_col)
        earlier = date.isNotNull() if self.date is None else F.coalesce(date < F.lit(self.date), F.lit(False))
        if self.row_id is None:
            return earlier
        return earlier | (date.eqNullSafe(F.lit(self.date).cast("date")) & (F.col(id_col) < F.lit(self.row_id)))


def cut_by_date(rows: DataFrame, fraction: float, date_col: str, id_col: str) -> OrderCut:
    """Find the row that follows the first ``floor(total * fraction)`` in date order, undated last.

    Only dates and ids are read.  The driver gets one count a day; if the cut falls inside a
    day, that day's ids are put in order, and no other row is ever sorted.  Ids are unique.
    """
    days = rows.groupBy(date_col).count().collect()
    days.sort(key=lambda day: (day[0] is None, day[0] or datetime.date.min))
    total = sum(day[1] for day in days)
    before, inside = split_point(total, fraction), split_point(total, fraction)
    for date, count in days:
        if inside < count:
            if inside == 0:
                return OrderCut(total, before, date)
            same_day = rows.where(F.col(date_col).eqNullSafe(F.lit(date).cast("date"))).select(id_col)
            placed, _ = with_positions(same_day, [F.col(id_col)])
            return OrderCut(total, before, date, placed.where(F.col("pos") == inside).first()[0])
        inside -= count
    return OrderCut(total, before)


def date_then_id(date_col: str, id_col: str) -> list[Column]:
    """Ascending date with undated rows last, ties broken by a unique id."""
    return [F.col(date_col).asc_nulls_last(), F.col(id_col).asc()]
