"""Near-duplicate texts by SimHash fingerprints and pigeonring filtering.

Two 64-bit fingerprints of 4 segments that differ in at most 3 bits have a segment
from which, going round, the first 1, 2, 3 and 4 segments differ in at most 0, 1, 2
and 3 bits.  So fingerprints are keyed by each segment in turn, looked up among those
that share it exactly and differ in one bit at most in the next, and tested along the
chain before the whole distance is taken.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from formline.llm.components import connected_components, spanning_forest
from formline.llm.texts import offsets, slices
from formline.operators.ordering import materialize

SEGMENTS = 4
SEGMENT_BITS = 64 // SEGMENTS
MAX_DISTANCE = 3
HASH_SEED = 42
# Pairs that a task compares at once.
_PAIR_BLOCK = 1 << 21


def fingerprints(texts: list[bytes], width: int) -> np.ndarray:
    """SimHash of the word shingles of each text; a text without words has fingerprint 0."""
    hashes, sizes = [], []
    for text in texts:
        words = text.lower().split()  # on bytes: A-Z and ASCII white space only
        grams = zip(*[words[k:] for k in range(width)]) if len(words) >= width else [words] if words else []
        before = len(hashes)
        hashes.extend([xxh64_intdigest(gram, HASH_SEED) for gram in map(b" ".join, grams)])
        sizes.append(len(hashes) - before)
    out = np.zeros(len(texts), dtype=np.uint64)
    sizes = np.array(sizes, dtype=np.int64)
    full = np.flatnonzero(sizes)
    if len(full):
        bits = np.unpackbits(np.array(hashes, dtype="<u8").view(np.uint8), bitorder="little").reshape(-1, 64)
        ones = np.add.reduceat(bits, offsets(sizes)[:-1][full], axis=0, dtype=np.int32)
        out[full] = np.packbits(2 * ones > sizes[full, None], axis=1, bitorder="little").view("<u8").ravel()
    return out


def with_fingerprint(docs: DataFrame, text_col: str, width: int, into: str) -> DataFrame:
    """Add the fingerprint of each whole text as a signed 64-bit column."""
    @F.arrow_udf("bigint")
    def simhash(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            parts = [fingerprints(texts, width) for texts in slices(column)]
            yield pa.array(np.concatenate([*parts, np.zeros(0, np.uint64)]).view(np.int64))

    return docs.withColumn(into, simhash.asNondeterministic()(F.col(f"`{text_col}`")))


def close_pairs(ring: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs at most 3 bits apart whose chain starts at the first segment.

    ``ring``: sorted distinct fingerprints, rotated so that the first segment leads.
    """
    lead = ring >> np.uint64(64 - 2 * SEGMENT_BITS)
    for flip in range(-1, SEGMENT_BITS):
        bit = np.uint64(0 if flip < 0 else 1 << flip)
        at = np.arange(len(ring)) if flip < 0 else np.flatnonzero((lead & bit) == 0)
        low = at + 1 if flip < 0 else np.searchsorted(lead, lead[at] | bit, "left")
        high = np.searchsorted(lead, lead[at] | bit, "right")
        sizes = np.maximum(high - low, 0)
        some = sizes > 0
        at, low, sizes = at[some], low[some], sizes[some]
        ends = np.cumsum(sizes)
        done = 0
        while done < len(at):
            base = ends[done - 1] if done else 0
            stop = max(done + 1, int(np.searchsorted(ends, base + _PAIR_BLOCK, "right")))
            n = sizes[done:stop]
            one = np.repeat(at[done:stop], n)
            two = np.arange(n.sum()) - np.repeat(offsets(n)[:-1], n) + np.repeat(low[done:stop], n)
            differ = ring[one] ^ ring[two]
            chain = np.bitwise_count(differ >> np.uint64(SEGMENT_BITS)) <= 2
            one, two, differ = one[chain], two[chain], differ[chain]
            close = np.bitwise_count(differ) <= MAX_DISTANCE
            yield one[close], two[close]
            done = stop


def _forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges that connect what the fingerprints of one partition connect."""
    held = [(batch["segment"].to_numpy(), batch["ring"].to_numpy()) for batch in batches]
    if not held:
        return
    segment = np.concatenate([segments for segments, _ in held])
    rings = np.concatenate([part for _, part in held]).view(np.uint64)
    for k in range(SEGMENTS):
        ring = np.sort(rings[segment == k])
        root = np.arange(len(ring))
        for one, two in close_pairs(ring):
            root = spanning_forest(len(ring), one, two, root)
        child = np.flatnonzero(root != np.arange(len(ring)))
        turn = np.uint64(k * SEGMENT_BITS)
        back = ring if k == 0 else (ring >> turn) | (ring << (np.uint64(64) - turn))
        yield pa.record_batch({"a": back[root[child]].view(np.int64), "b": back[child].view(np.int64)})


def link_fingerprints(distinct: DataFrame, col: str) -> DataFrame:
    """Edges ``a``-``b`` that connect all fingerprints at most 3 bits apart.

    ``distinct`` has each fingerprint once.  Only edges of a spanning forest leave a
    task, however many pairs are close.
    """
    rings = distinct.select(F.posexplode(F.array(*[
        F.col(col) if k == 0 else F.shiftleft(col, k * SEGMENT_BITS).bitwiseOR(
            F.shiftrightunsigned(col, 64 - k * SEGMENT_BITS)) for k in range(SEGMENTS)])))
    rings = rings.select(F.col("pos").alias("segment"), F.col("col").alias("ring"))
    keyed = rings.repartition("segment", F.shiftrightunsigned("ring", 64 - SEGMENT_BITS))
    return keyed.mapInArrow(_forests, "a bigint, b bigint")


def _grouped(prints: DataFrame) -> DataFrame:
    """Add to rows of ``id`` and ``print`` their group's ``root`` and its ``component_id``."""
    least = materialize(prints.groupBy("print").agg(F.min("id").alias("least")), "distinct-fingerprints")
    roots = connected_components(link_fingerprints(least, "print"))
    rooted = least.join(roots, F.col("print") == F.col("node"), "left").select(
        "print", "least", F.coalesce("root", "print").alias("root"))
    named = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    return prints.join(rooted.join(named, "root").select("print", "root", "component_id"), "print")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    width: int = 3) -> DataFrame:
    """Each row's ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id that can be reached over fingerprints at most 3
    bits apart.  Texts are lower-cased (A-Z) and cut at ASCII white space; shingles are
    ``width`` words.  Null and empty texts have fingerprint zero, linked like any other.
    Null ids are never a component's id, unless it has no other.  Repeated rows stay.
    """
    prints = materialize(
        with_fingerprint(docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text")),
                         "text", width, "print").select("id", "print"), "fingerprints")
    return _grouped(prints).select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: that with the smallest id.

    Rows are told apart by keys of their own, so every group keeps exactly one, also where
    ids are missing or shared.  Texts without words form one group.
    """
    # Written once with the rows, so that keys stay the same however often they are read.
    keyed = materialize(with_fingerprint(docs, text_col, width, "_print").withColumn(
        "_key", F.monotonically_increasing_id()), "keyed-fingerprints")
    prints = keyed.select(F.col(f"`{id_col}`").alias("id"), F.col("_print").alias("print"), F.col("_key").alias("key"))
    # A struct's null is its smallest value, so whether the id is missing comes first.
    first = F.min(F.struct(F.col("id").isNull(), "id", "key")).alias("first")
    kept = _grouped(prints).groupBy("root").agg(first).select(F.col("first.key").alias("_key"))
    return keyed.join(kept, "_key", "left_semi").select(*[F.col(f"`{c}`") for c in docs.columns])
