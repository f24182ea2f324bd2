"""Removal of long byte strings that occur more than once anywhere in the corpus.

Sorting a suffix for every byte would multiply the corpus, so suffixes are first sorted in
runs.  Every string of ``length`` bytes names an anchor, the position inside it whose next
bytes hash lowest; equal strings name anchors at equal offsets.  Strings that share an
anchor form a run, sorted by what all of them have in common.

1. Sampled splitters range-partition the runs by their leading bytes.
2. Each bucket is sorted by multikey quicksort.  Neighbours that are equal as a whole are
   repeats; neighbours that only have the common bytes alike may hold repeats.
3. The first and last group of each bucket are compared across the boundaries.

Runs that may hold repeats are cut into shorter ones and sorted again, at last as single
suffixes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formline.llm.texts import offsets, slices
from formline.operators.ordering import materialize

LENGTH = 400
_GRAM = 32  # bytes hashed to choose an anchor
# Most suffixes in a run, at the passes after the first.
_WIDTHS = (32, 1)

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_RUN = ["text", "size", "low", "high", "anchor"]
_KEYS = ["lead", "common", "whole"]


def anchor_places(length: int) -> int:
    """Places in a string that its anchor may have, and the most suffixes in a run at first."""
    return length * 273 // 400


class StringHashes:
    """Hashes of any substring of ``data``, each in constant time."""

    _powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

    def __init__(self, data: np.ndarray):
        if len(self._powers[0]) <= len(data):
            for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
                steps = np.full(len(data) + 1, base, dtype=np.uint64)
                steps[0] = 1
                self._powers[k] = np.multiply.accumulate(steps)
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data] * self._powers[0][:len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray | slice, stop: np.ndarray | slice) -> np.ndarray:
        value = (self.sums[stop] - self.sums[start]) * self._powers[1][:len(self.sums)][start]
        value ^= value >> np.uint64(32)
        value *= np.uint64(0xD6E8FEB86659FD93)
        return value ^ (value >> np.uint64(29))


def anchors(hashes: StringHashes, size: int, length: int) -> np.ndarray:
    """The anchor of the string of ``length`` bytes at each start: of the lowest grams the leftmost."""
    places = anchor_places(length)
    grams = hashes.of(slice(0, size - _GRAM + 1), slice(_GRAM, size + 1))
    rank = (grams >> np.uint64(32) << np.uint64(32)) | np.arange(len(grams), dtype=np.uint64)
    blocks = -(-len(rank) // places)
    padded = np.full(blocks * places, np.iinfo(np.uint64).max)
    padded[:len(rank)] = rank
    padded = padded.reshape(blocks, places)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    count = size - length + 1
    low = np.minimum(behind[:count], ahead[places - 1:places - 1 + count])
    return (low & np.uint64(0xFFFFFFFF)).astype(np.int64)


def cut_runs(texts: list[bytes], width: int, picked: tuple | None = None, length: int = LENGTH) -> dict[str, np.ndarray]:
    """Runs of at most ``width`` strings that start side by side and share an anchor.

    ``picked`` (``text``, ``low``, ``high``, ``anchor``) limits the starts to those of
    earlier runs.  ``common`` hashes the bytes that the strings of a full run share, at a
    fixed distance from the anchor, and ``lead`` holds the first eight of them; ``whole``
    hashes all bytes of the run.  ``text`` numbers the texts.
    """
    ends = offsets([len(t) for t in texts])
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    if len(data) < length:
        return {name: np.zeros(0, np.int64) for name in ("text", *_RUN[2:], *_KEYS)}
    hashes = StringHashes(data)
    if picked is None:
        anchor = anchors(hashes, len(data), length)
        text = np.repeat(np.arange(len(texts)), np.diff(ends))[:len(anchor)]
        start = np.flatnonzero(np.arange(len(anchor)) + length <= ends[text + 1])
        anchor, text = anchor[start], text[start]
    else:
        text, low, high, anchor = picked
        count = high - low + 1
        start = np.repeat(low + ends[text] - offsets(count)[:-1], count) + np.arange(count.sum())
        anchor, text = np.repeat(anchor + ends[text], count), np.repeat(text, count)
    place = (anchor - start) // width
    first = np.flatnonzero(np.concatenate([np.ones(min(1, len(start)), bool), (np.diff(start) != 1) | (
        np.diff(anchor) != 0) | (np.diff(place) != 0)]))
    low, high = start[first], start[np.append(first[1:], len(start)) - 1] if len(first) else start
    text, anchor = text[first], anchor[first]
    common = anchor - place[first] * width
    lead = np.zeros(len(first), dtype=np.uint64)
    for k in range(8):
        lead = (lead << np.uint64(8)) | data[common + k]
    shape = ((anchor - low) * 1024 + high - low).astype(np.uint64) * np.uint64(_BASE)
    own = ends[text]
    return {"text": text, "low": low - own, "high": high - own, "anchor": anchor - own, "lead": lead.view(np.int64),
            "common": hashes.of(common, common + length - width + 1).view(np.int64),
            "whole": (hashes.of(low, high + length) ^ shape).view(np.int64)}


def multikey_order(keys: list[np.ndarray]) -> np.ndarray:
    """Sort by the first key; sort only what ties by the next, and so on."""
    order = np.argsort(keys[0], kind="quicksort")
    group = offsets(np.append(False, np.diff(keys[0][order]) != 0))[1:]
    for key in keys[1:]:
        tied = np.flatnonzero(np.bincount(group)[group] > 1) if len(group) else group
        order[tied] = order[tied][np.lexsort((key[order[tied]], group[tied]))]
        ordered = key[order]
        group = offsets(np.append(False, (np.diff(group) != 0) | (ordered[1:] != ordered[:-1])))[1:]
    return order


def _runs_of(texts: DataFrame, width: int, length: int) -> DataFrame:
    """Runs of the texts in ``body``, limited to those listed in ``picked`` if there is such a column."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[tuple[int, int]] = set()  # a task cuts up only one copy of a text
        for batch in batches:
            keys = zip(batch["text"].to_pylist(), batch["size"].to_pylist())
            batch = batch.take(pa.array(
                [k for k, key in enumerate(keys) if not (key in seen or seen.add(key))], pa.int64()))
            done = 0
            for bodies in slices(batch["body"]):
                part = batch.slice(done, len(bodies))
                done += len(bodies)
                picked = None
                if "picked" in batch.schema.names:
                    lists = part["picked"]
                    runs = lists.flatten()
                    picked = (np.repeat(np.arange(len(bodies)), lists.value_lengths().to_numpy()),
                              *(runs.field(k).to_numpy() for k in range(3)))
                found = cut_runs(bodies, width, picked, length)
                number = found.pop("text")
                yield pa.record_batch({"text": part["text"].to_numpy()[number],
                                       "size": part["size"].to_numpy()[number], **found})

    return texts.mapInArrow(cut, ", ".join(f"{name} bigint" for name in [*_RUN, *_KEYS]))


def _changes(*keys: np.ndarray) -> np.ndarray:
    """Where a new group starts in sorted keys."""
    return np.append(True, np.any([key[1:] != key[:-1] for key in keys], axis=0))


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs of one bucket that are ``repeated`` or ``mixed``, and its outer ones (``edge``).

    A set of equal runs at either end of the bucket may go on in the next, so its first run
    speaks for it there.
    """
    held = [batch for batch in batches if batch.num_rows]
    if not held:
        return
    rows = {name: np.concatenate([batch[name].to_numpy() for batch in held]) for name in held[0].schema.names}
    held.clear()
    order = multikey_order([rows[name] for name in _KEYS])
    rows = {name: column[order] for name, column in rows.items()}
    lead, common, whole = (rows[name] for name in _KEYS)
    new_whole, new_common = _changes(lead, common, whole), _changes(lead, common)
    equal, alike = np.cumsum(new_whole) - 1, np.cumsum(new_common) - 1
    repeated = np.bincount(equal)[equal] > 1
    mixed = np.bincount(alike, new_whole)[alike] > 1
    edge = new_whole & ((equal == 0) | (equal == equal[-1]))
    keep = repeated | mixed | edge
    yield pa.record_batch({name: column[keep] for name, column in {
        **rows, "repeated": repeated, "mixed": mixed, "first": new_whole, "edge": edge}.items()})


def sort_runs(runs: DataFrame) -> DataFrame:
    """Runs equal to another as a whole (``repeated``), or in their common bytes only (``mixed``).

    ``first`` marks at least one of each set of equal runs.  Equal runs may span buckets,
    so that one string repeated everywhere is still shared out.
    """
    buckets = runs.repartitionByRange(*_KEYS, "text", "low")
    flags = ", ".join(f"{name} boolean" for name in ("repeated", "mixed", "first", "edge"))
    found = materialize(buckets.mapInArrow(
        _compare_neighbours, ", ".join(f"{name} bigint" for name in [*_RUN, *_KEYS]) + ", " + flags), "sorted-runs")
    outer = found.where("edge")  # two rows a bucket at most
    wholes = outer.groupBy(*_KEYS).agg((F.max("repeated") | (F.count("*") > 1)).alias("again"))
    commons = outer.groupBy("lead", "common").agg(
        (F.max("mixed") | (F.min("whole") != F.max("whole"))).alias("differ"))
    outer = outer.join(wholes, _KEYS).join(commons, ["lead", "common"]).select(
        *_RUN, F.col("again").alias("repeated"), F.col("differ").alias("mixed"), "first")
    return found.where("not edge").select(outer.columns).unionByName(outer)


def _text_key(text: Column) -> list[Column]:
    body = F.coalesce(text, F.lit(""))
    return [F.xxhash64(body).alias("text"), F.octet_length(body).cast("long").alias("size")]


def repeated_runs(docs: DataFrame, text_col: str, length: int = LENGTH) -> DataFrame:
    """For each distinct text (``text``, ``size``) its repeated runs of starts, or ``copies`` > 1.

    ``lows`` and ``highs`` bound runs of starts whose strings are repeated.
    """
    body = F.col(f"`{text_col}`")
    texts = docs.select(*_text_key(body), body.alias("body")).where(F.col("size") >= length)
    runs = _runs_of(texts, anchor_places(length), length).distinct()  # copies of a text count once here
    settled = []
    for width in _WIDTHS:
        found = sort_runs(runs)
        settled.append(found.where("repeated").select("text", "size", "low", "high"))
        # One of each set of equal runs is cut up as well, so that others can meet it.
        open_runs = found.where("mixed and (first or not repeated)").groupBy("text", "size").agg(
            F.collect_list(F.struct("low", "high", "anchor")).alias("picked"))
        runs = materialize(_runs_of(texts.join(open_runs, ["text", "size"]), width, length).distinct(), "shorter-runs")
    settled.append(sort_runs(runs).where("repeated").select("text", "size", "low", "high"))
    spans = settled[0].unionByName(settled[1]).unionByName(settled[2]).groupBy("text", "size").agg(
        F.collect_list("low").alias("lows"), F.collect_list("high").alias("highs"))
    copies = texts.groupBy("text", "size").agg(F.count("*").alias("copies")).where("copies > 1")
    return materialize(spans.join(copies, ["text", "size"], "full"), "repeated-runs")


def removed_runs(lows, highs, length: int) -> list[tuple[int, int]]:
    """Maximal runs of bytes covered by strings that start from ``low`` to ``high``."""
    if lows is None or not len(lows):
        return []
    low, high = np.asarray(lows), np.asarray(highs) + length
    order = np.argsort(low, kind="stable")
    low, reach = low[order], np.maximum.accumulate(high[order])
    first = np.flatnonzero(np.append(True, low[1:] > reach[:-1]))
    return list(zip(low[first].tolist(), reach[np.append(first[1:], len(low)) - 1].tolist()))


@F.arrow_udf(T.StructType([T.StructField("n_removed", T.LongType()), T.StructField("n_spans", T.LongType()),
                           T.StructField("kept_sha256", T.StringType()), T.StructField("kept", T.StringType())]))
def _cut_out(texts: pa.Array, lows: pa.Array, highs: pa.Array, keep: pa.Array, length: pa.Array) -> pa.Array:
    """What is left of each text without its runs; null for null texts."""
    rows = []
    for text, low, high, kept, size in zip(texts, lows, highs, keep, length):  # one text at a time, since they are long
        if not text.is_valid:
            rows.append(None)
            continue
        text = text.as_py().encode()
        runs = removed_runs(low.values.to_numpy(), high.values.to_numpy(), size.as_py())
        ends = [0, *(e for _, e in runs)]
        left = b"".join(text[a:b] for a, b in zip(ends, [*(s for s, _ in runs), len(text)]))
        rows.append({"n_removed": len(text) - len(left), "n_spans": len(runs),
                     "kept_sha256": hashlib.sha256(left).hexdigest(),
                     "kept": left.decode(errors="ignore") if kept.as_py() else None})
    return pa.array(rows, pa.struct([("n_removed", pa.int64()), ("n_spans", pa.int64()),
                                     ("kept_sha256", pa.string()), ("kept", pa.string())]))


def remove_repeats(docs: DataFrame, text_col: str = "text", keep_text: bool = False,
                   into: str = "repeats", length: int = LENGTH) -> DataFrame:
    """Add a struct column ``into``: ``n_removed`` bytes, ``n_spans``, ``kept_sha256`` and ``kept``.

    Each byte of a UTF-8 text covered by a string of ``length`` bytes (100 at least) that also starts
    elsewhere, in the same text or another, is removed; all occurrences go.  ``kept`` is
    the remaining text if ``keep_text`` (characters cut in half are dropped), else null.
    Null texts are empty; texts shorter than ``length`` stay whole; of texts that occur
    several times every copy is removed.  Other columns stay.
    """
    spans = repeated_runs(docs, text_col, length)
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    text = F.col(f"row.`{text_col}`")
    joined = docs.select(row, *_text_key(F.col(f"`{text_col}`"))).join(spans, ["text", "size"], "left")
    # Only texts that lose a part go to Python: copies go as a whole, and most texts stay.
    copied, partly = F.col("copies").isNotNull(), F.col("copies").isNull() & F.col("lows").isNotNull()
    cut = joined.withColumn("cut", _cut_out.asNondeterministic()(F.when(partly, text), "lows", "highs", F.lit(keep_text), F.lit(length)))
    left = F.when(copied, F.lit("")).otherwise(F.coalesce(text, F.lit("")))
    none = F.lit(0).cast("long")
    return cut.select("row.*", F.when(partly, F.col("cut")).otherwise(F.struct(
        F.when(copied, F.col("size")).otherwise(none).alias("n_removed"),
        F.when(copied, F.lit(1).cast("long")).otherwise(none).alias("n_spans"),
        F.sha2(left.cast("binary"), 256).alias("kept_sha256"),
        (left if keep_text else F.lit(None).cast("string")).alias("kept"))).alias(into))
