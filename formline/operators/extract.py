"""Tables and links of captured pages as DataFrames.

:func:`read_pages` runs the per-page reader once per page inside Python
workers (Arrow batches in and out) and returns one row per page holding all
its tables and anchors as arrays in document order.  The selections the
jobs need ("the first table whose text contains X", "tables 1, 2, 8 and 9",
"links inside the first table of class C") are then higher-order array
expressions on that row: they run in the JVM and need no shuffle, because a
page never spans rows.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from formline.functions import html as _html
from formline.functions.html import read_page
from formline.functions.names import absolute_url

# The page reader runs in Python workers; ship its code with the task so
# executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(_html)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TABLE_TYPE = T.StructType([
    T.StructField("table_idx", T.IntegerType()),
    T.StructField("classes", T.ArrayType(T.StringType())),
    T.StructField("text", T.StringType()),
    T.StructField("labels", T.ArrayType(T.StringType())),
    T.StructField("rows", T.ArrayType(T.ArrayType(T.StringType()))),
])
ANCHOR_TYPE = T.StructType([
    T.StructField("pos", T.IntegerType()),
    T.StructField("href", T.StringType()),
    T.StructField("classes", T.ArrayType(T.StringType())),
    T.StructField("tables", T.ArrayType(T.IntegerType())),
])

_ARROW_TABLE = pa.struct([
    ("table_idx", pa.int32()), ("classes", pa.list_(pa.string())), ("text", pa.string()),
    ("labels", pa.list_(pa.string())), ("rows", pa.list_(pa.list_(pa.string())))])
_ARROW_ANCHOR = pa.struct([
    ("pos", pa.int32()), ("href", pa.string()), ("classes", pa.list_(pa.string())),
    ("tables", pa.list_(pa.int32()))])

# Pages per output batch from a Python worker; pages are at most tens of kB.
_PAGES_PER_BATCH = 128
# Bytes of source that one task reads (set spark.formline.parseTasks to fix the number of tasks).
TASK_BYTES = 8 << 20
# Small inputs are cut finer, into this many tasks a core, but not below this size.
_TASKS_PER_CORE, _LEAST_TASK_BYTES = 3, 1 << 16


def _reader(keep: list[str], want_tables: bool, want_anchors: bool, out_schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {name: batch.column(name).to_pylist() for name in keep}
            pages = batch.column("html").to_pylist()
            for start in range(0, len(pages), _PAGES_PER_BATCH):
                stop = min(start + _PAGES_PER_BATCH, len(pages))
                tables_out, anchors_out = [], []
                for html in pages[start:stop]:
                    tables, anchors = read_page(html)
                    if not want_tables:
                        tables = []
                    tables_out.append(tables)
                    anchors_out.append(anchors if want_anchors else [])
                arrays = [pa.array(columns[name][start:stop], type=out_schema.field(name).type)
                          for name in keep]
                arrays.append(pa.array(tables_out, type=pa.list_(_ARROW_TABLE)))
                arrays.append(pa.array(anchors_out, type=pa.list_(_ARROW_ANCHOR)))
                yield pa.RecordBatch.from_arrays(arrays, schema=out_schema)
    return run


def parse_tasks(size: int, cores: int) -> int:
    """Tasks for ``size`` bytes of pages: a task's share stays level however many pages there are."""
    few = min(cores * _TASKS_PER_CORE, -(-size // _LEAST_TASK_BYTES))
    return max(1, few, -(-size // TASK_BYTES))


def read_pages(pages: DataFrame, keep: list[str] | None = None, *, tables: bool = True,
               anchors: bool = True, size: int | None = None) -> DataFrame:
    """One row per page: the ``keep`` columns plus ``tables`` and ``anchors``.

    ``pages`` needs an ``html`` column; filter it to the pages you need first, so only
    those cross into Python.  ``size`` is their total in bytes, if it is known.
    """
    keep = keep or ["url"]
    spark = pages.sparkSession
    cores = spark.sparkContext.defaultParallelism
    tasks = int(spark.conf.get("spark.formline.parseTasks", "0")) or (
        cores * _TASKS_PER_CORE if size is None else parse_tasks(size, cores))
    # Reading pages is CPU-bound Python: spread the pages evenly over many
    # tasks (an explicit count, which adaptive execution leaves as is).
    source = pages.select(*keep, "html").repartition(tasks)
    spark_schema = T.StructType(
        [source.schema[name] for name in keep]
        + [T.StructField("tables", T.ArrayType(TABLE_TYPE)),
           T.StructField("anchors", T.ArrayType(ANCHOR_TYPE))])
    arrow_schema = to_arrow_schema(spark_schema)
    return source.mapInArrow(_reader(keep, tables, anchors, arrow_schema), spark_schema)


def first_table_with_text(tables: Column | str, text: str) -> Column:
    """The first table (document order) any of whose text contains ``text``."""
    col = F.col(tables) if isinstance(tables, str) else tables
    return F.get(F.filter(col, lambda t: t["text"].contains(text)), 0)


def first_table_with_class(tables: Column | str, cls: str) -> Column:
    """The first table whose class attribute holds ``cls``."""
    col = F.col(tables) if isinstance(tables, str) else tables
    return F.get(F.filter(col, lambda t: F.array_contains(t["classes"], cls)), 0)


def tables_at(tables: Column | str, positions: list[int]) -> Column:
    col = F.col(tables) if isinstance(tables, str) else tables
    return F.filter(col, lambda t: t["table_idx"].isin(positions))


def table_rows(pages: DataFrame, table: Column, keep: list[str]) -> DataFrame:
    """One row per data row of the selected table: ``row_idx``, ``labels``, ``cells``."""
    chosen = pages.select(*keep, table.alias("_fl_table")).where(F.col("_fl_table").isNotNull())
    return chosen.select(*keep, F.col("_fl_table.labels").alias("labels"),
                         F.posexplode(F.col("_fl_table.rows")).alias("row_idx", "cells"))


def label_index(labels: Column, label: str, occurrence: int = 0) -> Column:
    """0-based column of the ``occurrence``-th (0-based) cell labelled ``label``."""
    hits = F.array_compact(F.transform(labels, lambda x, i: F.when(x == F.lit(label), i)))
    return F.get(hits, occurrence)


def cell(labels: Column, cells: Column, label: str, occurrence: int = 0) -> Column:
    """The text of the cell labelled ``label`` (null when the label is missing)."""
    return F.get(cells, label_index(labels, label, occurrence))


def anchors_where(anchors: Column | str, predicate) -> Column:
    col = F.col(anchors) if isinstance(anchors, str) else anchors
    return F.filter(col, predicate)


def first_href(anchors: Column | str, predicate) -> Column:
    return F.get(anchors_where(anchors, predicate), 0)["href"]


def href_contains(text: str):
    return lambda a: a["href"].contains(text)


def has_class(cls: str):
    return lambda a: F.array_contains(a["classes"], cls)


def links_in_table(anchors: Column | str, table_idx: Column, text: str) -> Column:
    """Anchors inside the given table whose href contains ``text``, in order."""
    return anchors_where(anchors, lambda a: F.array_contains(a["tables"], table_idx)
                         & a["href"].contains(text))


def explode_links(pages: DataFrame, links: Column, keep: list[str]) -> DataFrame:
    """One row per selected link: ``pos`` (0-based among them), ``href``, ``target``."""
    out = pages.select(*keep, F.posexplode(links).alias("pos", "_fl_a"))
    return out.select(*keep, F.col("pos").cast("int").alias("pos"),
                      F.col("_fl_a.href").alias("href"),
                      absolute_url(F.col("_fl_a.href")).alias("target"))
