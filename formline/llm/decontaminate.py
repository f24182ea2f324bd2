"""Removal of benchmark passages from training text.

The benchmark's word windows (word n-grams) form a hash set that every task holds.
Each document is scanned once: its windows are looked up by hash, every hit is
verified word by word, and the words inside hits are marked.  A benchmark too large
for one set is scanned block by block, each block within a fixed size: the hits so far
are stored and a block's set is released before the next one is sent out.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formline.llm.texts import offsets, slices
from formline.operators.ordering import materialize

# Largest block of benchmark text that one pass broadcasts.
BLOCK_BYTES = 8 << 20

# Other ASCII characters than letters and digits separate words; A-Z are lower-cased.
_TO_WORDS = bytes(ord(chr(b).lower()) if chr(b).isalnum() or b > 127 else 32 for b in range(128)) + bytes(
    range(128, 256))
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_MIX = np.uint64(0x9E3779B97F4A7C15)

_FOUND = pa.struct([("n_words", pa.int64()), ("starts", pa.list_(pa.int32())),
                    ("ends", pa.list_(pa.int32())), ("items", pa.list_(pa.string()))])


def words_of(text: bytes) -> list[bytes]:
    """Lower-cased words: letters, digits and every character beyond ASCII."""
    return text.translate(_TO_WORDS).split()


class WindowSet:
    """The distinct word windows of some benchmark items, ready for lookup."""

    def __init__(self, items: list[tuple[str | None, bytes]], size: int):
        self.vocabulary: dict[bytes, int] = {}
        windows: dict[int, dict[tuple, set]] = defaultdict(lambda: defaultdict(set))
        for item_id, text in items:
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words_of(text)]
            width = min(size, len(ids))
            for k in range(len(ids) - width + 1) if ids else ():
                windows[width][tuple(ids[k:k + width])].add(item_id)
        self.by_width = {}
        for width, found in windows.items():
            table = np.array(list(found), dtype=np.uint64).reshape(-1, width)
            hashes = _window_hashes(table.ravel(), width)[::width]
            order = np.argsort(hashes, kind="stable")
            owners = list(found.values())
            self.by_width[width] = (hashes[order], table[order], [owners[k] for k in order])

    def scan(self, words: np.ndarray, starts: np.ndarray) -> list[tuple[int, int, set]]:
        """Verified hits (first word, width, items) in concatenated texts of word ids."""
        hits = []
        text_end = np.repeat(starts[1:], np.diff(starts))
        for width, (hashes, table, owners) in self.by_width.items():
            if len(words) < width:
                continue
            at = np.arange(len(words) - width + 1)
            known = offsets(words == 0)
            at = at[(at + width <= text_end[:len(at)]) & (known[at + width] == known[at])]
            here = _window_hashes(words, width)[at]
            low, high = np.searchsorted(hashes, here, "left"), np.searchsorted(hashes, here, "right")
            for k in np.flatnonzero(high > low):
                for row in range(low[k], high[k]):  # more than one only where hashes collide
                    if np.array_equal(table[row], words[at[k]:at[k] + width]):
                        hits.append((int(at[k]), width, owners[row]))
        return hits


def _window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    total = np.zeros(len(words) - width + 1, dtype=np.uint64)
    for k in range(width):
        total = (total ^ words[k:len(total) + k]) * _MIX
        total ^= total >> np.uint64(29)
    return total


def _merge(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _finder(block) -> Column:
    @F.arrow_udf("struct<n_words:bigint,starts:array<int>,ends:array<int>,items:array<string>>")
    def find(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        windows = block.value
        for column in columns:
            rows = []
            for texts in slices(column):
                split = [words_of(text) for text in texts]
                starts = offsets([len(words) for words in split])
                ids = np.fromiter((windows.vocabulary.get(w, 0) for words in split for w in words),
                                  dtype=np.uint64, count=starts[-1])
                spans, items = defaultdict(list), defaultdict(set)
                for at, width, owners in windows.scan(ids, starts):
                    row = int(np.searchsorted(starts, at, "right")) - 1
                    spans[row].append((at - int(starts[row]), at - int(starts[row]) + width))
                    items[row] |= owners
                for row, words in enumerate(split):
                    merged = _merge(spans[row]) if row in spans else []
                    rows.append({"n_words": len(words), "starts": [s for s, _ in merged],
                                 "ends": [e for _, e in merged],
                                 "items": sorted(x for x in items[row] if x is not None) if row in items else []})
            yield pa.array(rows, _FOUND)

    return find.asNondeterministic()


def _blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[str | None, bytes]]]:
    block, size = [], 0
    rows = items.select(F.col(f"`{id_col}`").cast("string"), F.col(f"`{text_col}`"))
    for item_id, text in rows.toLocalIterator():
        data = (text or "").encode()
        if block and size + len(data) > BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append((item_id, data))
        size += len(data)
    yield block


def find_contamination(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                       item_id_col: str = "item_id", item_text_col: str = "text",
                       size: int = 10, into: str = "hits") -> DataFrame:
    """Add a struct column ``into``: ``n_words``, ``n_hit``, word spans and item ids.

    A window is ``size`` consecutive words of an item; a shorter item is one window.
    ``starts`` and ``ends`` bound the marked runs of words, ``items`` lists the ids (as
    sorted strings) of items with a window in the text.  Null and empty texts have no
    words and no hits.  Items without an id mark words but are not listed; repeated items
    count once.  An empty benchmark marks nothing.  A column named ``into`` is replaced.
    """
    spark = docs.sparkSession
    out, shared = docs, None
    now = into + "_now"
    while now in docs.columns:
        now += "_"
    for block in _blocks(benchmark, item_id_col, item_text_col):
        if shared is None:
            shared = spark.sparkContext.broadcast(WindowSet(block, size))
            out = out.withColumn(into, _finder(shared)(F.col(f"`{text_col}`")))
            continue
        out = materialize(out, "benchmark-hits")
        shared.unpersist()
        shared = spark.sparkContext.broadcast(WindowSet(block, size))
        out = out.withColumn(now, _finder(shared)(F.col(f"`{text_col}`")))
        out = out.withColumn(into, _union(F.col(f"`{into}`"), F.col(f"`{now}`"))).drop(now)
    hits = F.col(f"`{into}`")
    lengths = F.zip_with(hits["starts"], hits["ends"], lambda s, e: (e - s).cast("long"))
    return out.withColumn(into, hits.withField("n_hit", F.aggregate(lengths, F.lit(0).cast("long"),
                                                                    lambda a, b: a + b)))


def _union(one: Column, two: Column) -> Column:
    """Both results as one: item ids together, and spans joined where they meet."""
    spans = F.array_sort(F.concat(F.arrays_zip(one["starts"], one["ends"]),
                                  F.arrays_zip(two["starts"], two["ends"])))
    def add(merged, span):
        last = F.element_at(merged, -1)
        joined = F.struct(last["starts"].alias("starts"), F.greatest(last["ends"], span["ends"]).alias("ends"))
        return F.when((F.size(merged) > 0) & (span["starts"] <= F.try_element_at(merged, F.lit(-1))["ends"]),
                      F.concat(F.slice(merged, 1, F.size(merged) - 1), F.array(joined))
                      ).otherwise(F.concat(merged, F.array(span)))
    empty = F.from_json(F.lit("[]"), "array<struct<starts:int,ends:int>>")
    merged = F.aggregate(spans, empty, add)
    return F.struct(one["n_words"].alias("n_words"), merged["starts"].alias("starts"), merged["ends"].alias("ends"),
                    F.array_sort(F.array_union(one["items"], two["items"])).alias("items"))


@F.arrow_udf(T.StringType())
def _cut(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    out = []
    for text, first, last in zip(texts.cast(pa.large_binary()).to_pylist(), starts.to_pylist(), ends.to_pylist()):
        if first:
            places = [m.span() for m in _WORD.finditer(text)]
            kept, at = [], 0
            for s, e in zip(first, last):
                kept.append(text[at:places[s][0]])
                at = places[e - 1][1]
            text = b"".join([*kept, text[at:]])
        out.append(None if text is None else text.decode())
    return pa.array(out, pa.string())


def remove_hits(docs: DataFrame, text_col: str = "text", hits_col: str = "hits") -> DataFrame:
    """Cut the marked runs of words out of every text; texts without hits stay as they are."""
    hits, text = F.col(f"`{hits_col}`"), F.col(f"`{text_col}`")
    marked = F.when(F.size(hits["starts"]) > 0, text)
    cut = _cut.asNondeterministic()(marked, hits["starts"], hits["ends"])
    return docs.withColumn(text_col, F.coalesce(cut, text))
