"""A prefix tree of conversations: which openings they share, and what sharing would save.

Conversations are cut into pieces of bounded length and sorted, so that those which begin
alike meet in one task.  Each task inserts its pieces, batch by batch, into a z-fast trie.
Such a trie keeps only the nodes where conversations part or end.  A node is found in a
hash table by its handle: the prefix whose length, among those on the node's edge, is
divisible by the highest power of two.  A binary search over these lengths leads to the
node where a conversation leaves the trie.  Then the edges are expanded to one row a
prefix, and Spark merges the rows of all tries.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formline.llm.texts import offsets
from formline.operators.ordering import materialize, with_positions

# Turns in a piece of a conversation; only longer conversations are cut.
PIECE_TURNS = 1024
# A task starts new tries when the old ones hold this many turns.
TRIE_TURNS = 400_000

_ROW = {"trie": pa.int64(), "at": pa.int64(), "size": pa.int64(), "up": pa.int64(), "depth": pa.int64(),
        "key": pa.binary(), "first": pa.int64(), "n": pa.int64(), "chars": pa.int64(), "inner": pa.bool_(),
        "ends": pa.list_(pa.int64()), "onward": pa.list_(pa.int64())}
_SQL_TYPES = {pa.int64(): "bigint", pa.binary(): "binary", pa.bool_(): "boolean", pa.list_(pa.int64()): "array<bigint>"}


def fattest(low: int, high: int) -> int:
    """The number above ``low`` and up to ``high`` that the highest power of two divides."""
    return high & -1 << (low ^ high).bit_length() - 1


class ZFastTrie:
    """A compacted trie over sequences that are given by the keys of all their prefixes.

    Node 0 is the root.  Node k covers the lengths above ``low[k]`` and up to ``high[k]``;
    its prefixes are those of the sequence ``path[k]``.
    """

    def __init__(self):
        self.paths: list[list[bytes]] = []
        self.low, self.high, self.path = [0], [0], [0]
        self.ends: list[list[int]] = [[]]  # numbers of the sequences that end at each node
        self.handles: dict[bytes, int] = {}
        self.starts: dict[bytes, int] = {}  # nodes by the shortest prefix on their edge

    def exit_node(self, keys: list[bytes]) -> int:
        """The node on whose edge ``keys`` ends or leaves the trie, by fat binary search."""
        node, low, high = 0, 0, len(keys) - 1
        while low < high:
            middle = fattest(low, high)
            found = self.handles.get(keys[middle])
            if found is None:
                high = middle - 1
            else:
                node, low = found, self.high[found]
        end = self.high[node]
        if end + 1 < len(keys) and self.paths[self.path[node]][end] == keys[end]:
            return self.starts.get(keys[end + 1], node)
        return node

    def _cover(self, node: int) -> None:
        keys = self.paths[self.path[node]]
        self.handles[keys[fattest(self.low[node], self.high[node])]] = node
        self.starts[keys[self.low[node] + 1]] = node

    def _add(self, low: int, high: int, path: int) -> int:
        for column, value in ((self.low, low), (self.high, high), (self.path, path), (self.ends, [])):
            column.append(value)
        self._cover(len(self.low) - 1)
        return len(self.low) - 1

    def insert(self, batch: dict[bytes, tuple[list[bytes], list[int]]]) -> None:
        """Add sequences, each once with the numbers of all that are equal to it.

        ``keys[d]`` stands for the first d items; ``keys[0]`` is the same for all.
        """
        for keys, numbers in batch.values():
            self.paths.append(keys)
            node, length = self.exit_node(keys), len(keys) - 1
            own, low, high = self.paths[self.path[node]], self.low[node], self.high[node]
            # Prefix keys agree up to the common length and differ beyond it.
            common = low + bisect_left(range(low + 1, min(length, high) + 1), True, key=lambda d: own[d] != keys[d])
            if common < high:
                del self.handles[own[fattest(low, high)]]
                self.low[node] = common
                self._cover(node)
                node = self._add(low, common, self.path[node])
            if common < length:
                node = self._add(common, length, len(self.paths) - 1)
            self.ends[node].extend(numbers)

    def preorder(self) -> tuple[list[int], list[int]]:
        """All nodes, parents before children and subtrees together, and each one's parent."""
        extents = {self.paths[path][high]: k for k, (path, high) in enumerate(zip(self.path, self.high))}
        parents = [-1, *(extents[self.paths[self.path[k]][self.low[k]]] for k in range(1, len(self.low)))]
        children: list[list[int]] = [[] for _ in parents]
        for k, parent in enumerate(parents[1:], 1):
            children[parent].append(k)
        order, todo = [], [0]
        while todo:
            order.append(todo.pop())
            todo.extend(children[order[-1]])
        return order, parents


def expand(trie: ZFastTrie, chars: list[list[int]], onward: set[int], depth: int) -> dict[str, list]:
    """A row for each prefix in the trie, in preorder.

    ``size`` counts the rows of its subtree and ``up`` is its parent's place.  ``chars`` has
    the lengths of the items of each path.  The root of a trie below ``depth`` 0 belongs to
    the piece before and counts nothing.
    """
    order, parents = trie.preorder()
    lengths = [max(1, trie.high[k] - trie.low[k]) for k in order]
    base = dict(zip(order, offsets(lengths).tolist()))
    end = {k: base[k] + n for k, n in zip(order, lengths)}
    n = [len(ends) for ends in trie.ends]
    first = [min(ends, default=None) for ends in trie.ends]
    inner = [any(c in onward for c in ends) if onward else False for ends in trie.ends]
    for k in reversed(order[1:]):
        parent = parents[k]
        n[parent] += n[k]
        first[parent] = first[k] if first[parent] is None else min(first[parent], first[k])
        end[parent], inner[parent] = max(end[parent], end[k]), True
    out: dict[str, list] = {name: [] for name in _ROW if name != "trie"}
    for k, length in zip(order, lengths):
        keys, sizes, low = trie.paths[trie.path[k]], chars[trie.path[k]], trie.low[k]
        counts = k > 0 or depth == 0
        at, last = base[k], base[k] + length - 1
        parent = base[parents[k]] + max(1, trie.high[parents[k]] - trie.low[parents[k]]) - 1 if k else -1
        out["at"].extend(range(at, last + 1))
        out["size"].extend(range(end[k] - at, end[k] - last - 1, -1))
        out["up"].extend([parent, *range(at, last)])
        top = low + 1 if k else 0
        out["depth"].extend(range(depth + top, depth + top + length))
        out["key"].extend(keys[top:top + length])
        out["chars"].extend(sizes[low:low + length] if k else [0 if counts else None])
        out["first"].extend([first[k] if counts else None] * length)
        out["n"].extend([n[k] if counts else 0] * length)
        out["inner"].extend([True] * (length - 1) + [inner[k]])
        stop = sorted(c for c in trie.ends[k] if c not in onward)
        out["ends"].extend([[]] * (length - 1) + [stop])
        out["onward"].extend([[]] * (length - 1) + [[c for c in trie.ends[k] if c in onward]])
    return out


def _tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The expanded tries of one task."""
    number, held = TaskContext.get().partitionId() << 32, 0
    forest: dict[tuple[int, bytes], tuple[ZFastTrie, list, set]] = {}

    def rows() -> Iterator[pa.RecordBatch]:
        nonlocal number, held
        for (piece, _), (trie, chars, onward) in forest.items():
            columns = expand(trie, chars, onward, piece * PIECE_TURNS)
            yield pa.record_batch({"trie": pa.array([number] * len(columns["at"]), pa.int64()), **{
                name: pa.array(values, _ROW[name]) for name, values in columns.items()}})
            number += 1
        forest.clear()
        held = 0

    for batch in batches:
        groups: dict[tuple[int, bytes], dict] = {}
        for row in batch.to_pylist():
            start = np.array([row["start_a"], row["start_b"]]).tobytes()
            keys = [start]
            for item in row["items"]:
                keys.append(hashlib.blake2b(keys[-1] + item["digest"], digest_size=16).digest())
            if len(keys) > PIECE_TURNS:  # the next piece starts from this key
                keys[-1] = np.array([row["start_a"] ^ row["own_a"], row["start_b"] ^ row["own_b"]]).tobytes()
            where = row["piece"], start
            _, chars, onward = forest.setdefault(where, (ZFastTrie(), [], set()))
            group = groups.setdefault(where, {})
            if keys[-1] not in group:
                group[keys[-1]] = keys, []
                chars.append([item["chars"] for item in row["items"]])
                held += len(keys)
            group[keys[-1]][1].append(row["conv"])
            if row["goes_on"]:
                onward.add(row["conv"])
        for where, group in groups.items():
            forest[where][0].insert(group)
        if held > TRIE_TURNS:
            yield from rows()
    yield from rows()


def _pieces(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Each conversation's turns in order, as arrays of bounded length."""
    placed, _ = with_positions(turns, [F.col("conv"), F.col("turn").asc_nulls_first(), F.col("digest")])
    sizes = placed.groupBy("conv").agg(F.min("pos").alias("start"), F.count("*").alias("total"))
    place = F.col("pos") - F.col("start")
    pieces = (placed.join(sizes, "conv").withColumn("place", place)
              .groupBy("conv", F.expr(f"place div {PIECE_TURNS}").alias("piece"), "total")
              .agg(F.array_sort(F.collect_list(F.struct("place", "digest", "chars"))).alias("items")))
    if conversations is not None:
        silent = conversations.where("conv is not null").distinct().join(sizes, "conv", "left_anti")
        pieces = pieces.unionByName(silent.select(
            "conv", F.lit(0).cast("long").alias("piece"), F.lit(0).cast("long").alias("total"),
            F.array().cast(pieces.schema["items"].dataType).alias("items")))
    digests = F.transform("items", lambda item: item["digest"])
    pieces = pieces.withColumns({"own_a": F.xxhash64("piece", digests), "own_b": F.xxhash64(F.lit("b"), "piece", digests)})
    # What comes before a piece is known by the hashes of all earlier pieces.
    before = Window.partitionBy("conv").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    cut = pieces.where(F.col("total") > PIECE_TURNS).withColumns({
        f"start_{x}": F.coalesce(F.bit_xor(f"own_{x}").over(before), F.lit(0).cast("long")) for x in "ab"})
    whole = pieces.where(F.col("total") <= PIECE_TURNS).withColumns({
        f"start_{x}": F.lit(0).cast("long") for x in "ab"})
    return whole.unionByName(cut).withColumn("goes_on", F.col("total") > (F.col("piece") + 1) * PIECE_TURNS)


def _add_up(rows: pa.Table) -> pa.Table:
    """Sums over the subtrees of one trie; each prefix counts in the trie of its first conversation."""
    nodes = rows.filter(pc.is_valid(rows["key"])).sort_by("at")
    extra = rows.filter(pc.is_null(rows["key"]))
    first, conv = nodes["first"].fill_null(0).to_numpy(), nodes["conv_id"].to_numpy()
    real = nodes["n"].to_numpy() > 0
    owned = real & (first == conv)
    at, size, up = (nodes[name].to_numpy() for name in ("at", "size", "up"))
    out = {"key": nodes["key"]}
    for name in ("saved", "leaves"):
        values = np.where(owned, nodes[name].to_numpy(), 0)
        np.add.at(values, extra["at"].to_numpy(), extra[name].to_numpy())
        sums = offsets(values)
        out[name] = np.where(real, sums[at + size] - sums[at], 0)
    below = owned & (up >= 0)
    out["children"] = np.bincount(up[below], minlength=len(up))
    out["parent"] = pa.array(conv[up], mask=~below)
    return pa.table(out)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for all lists of a key, which come one after the other."""
    key, digest = None, None
    for batch in batches:
        keys, values = [], []
        for own, ends in zip(batch["key"].to_pylist(), batch["ends"].to_pylist()):
            if own != key:
                if key is not None:
                    keys.append(key), values.append(digest.hexdigest())
                key, digest = own, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(",".join(map(str, ends)).encode())
        yield pa.record_batch({"key": pa.array(keys, pa.binary()), "ends_sha256": pa.array(values, pa.string())})
    if key is not None:
        yield pa.record_batch({"key": pa.array([key], pa.binary()), "ends_sha256": pa.array([digest.hexdigest()])})


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id",
                turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row for each distinct opening of a conversation, from the empty one on.

    An opening is a sequence of turns (role and text).  ``conv_id`` is the smallest id of the
    ``n_convs`` conversations that begin with it, ``depth`` its number of turns and
    ``parent_conv_id`` the ``conv_id`` of the opening one turn shorter.  ``n_children`` counts
    the openings one turn longer, ``n_leaves`` those below it (itself included) that nothing
    continues.  ``saved_tokens`` is what storing each shared turn once would save, in code
    points, summed over all openings below it.  ``ends_sha256`` is the digest of the ids of
    the conversations that end with it, in ascending order.

    Turns are ordered by number, null first, and level ones by a digest of their content.  A
    null role or text is empty.  Rows without an id belong to no conversation and are left
    out.  ``conversations`` may list ids, under the same name, of which some have no turns.  An
    empty table has no openings.  Other columns are not read.
    """
    role, text = (F.coalesce(F.col(f"`{name}`"), F.lit("")) for name in (role_col, text_col))
    rows = turns.where(F.col(f"`{conv_col}`").isNotNull()).select(
        F.col(f"`{conv_col}`").cast("long").alias("conv"), F.col(f"`{turn_col}`").alias("turn"),
        F.unhex(F.md5(F.concat_ws(":", F.length(role), role, text))).alias("digest"),
        F.length(text).cast("long").alias("chars"))
    ids = None if conversations is None else conversations.select(F.col(f"`{conv_col}`").cast("long").alias("conv"))
    # Sorted as a whole, so equal conversations follow each other by id also across tasks.
    pieces = _pieces(rows, ids).orderBy("piece", "start_a", "start_b",
                                        F.transform("items", lambda item: item["digest"]), "conv")
    tree = materialize(pieces.mapInArrow(_tries, ", ".join(f"{k} {_SQL_TYPES[v]}" for k, v in _ROW.items())), "tries")

    nodes = tree.groupBy("key").agg(
        F.min("first").alias("conv_id"), F.max("depth").alias("depth"), F.sum("n").alias("n_convs"),
        F.max("chars").alias("chars"), F.max("inner").alias("inner"))
    worth = nodes.select("key", "conv_id", ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"),
                         (~F.col("inner")).cast("long").alias("leaves"))
    known = tree.select("trie", "at", "size", "up", "key", "first", "n").join(worth, "key")

    # Long conversations: what lies in later pieces hangs on the last opening of each piece.
    piece = F.expr(f"(depth - 1) div {PIECE_TURNS}")
    hooks = tree.where(F.size("onward") > 0).select(
        "trie", "at", (piece + 1).alias("piece"), F.explode("onward").alias("conv_id"))
    later = nodes.where(F.col("depth") > PIECE_TURNS).select(
        "conv_id", piece.alias("piece"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"),
        (~F.col("inner")).cast("long").alias("leaves"))
    none = F.lit(0).cast("long")
    later = later.union(hooks.select("conv_id", "piece", none, none)).groupBy("conv_id", "piece").agg(
        F.sum("saved").alias("saved"), F.sum("leaves").alias("leaves"))
    onwards = Window.partitionBy("conv_id").orderBy(F.desc("piece"))
    later = later.select("conv_id", "piece", *[F.sum(x).over(onwards).alias(x) for x in ("saved", "leaves")])
    hung = hooks.join(later, ["conv_id", "piece"]).select("trie", "at", "saved", "leaves")

    sums = known.unionByName(hung, allowMissingColumns=True).groupBy("trie").applyInArrow(
        _add_up, "key binary, saved bigint, leaves bigint, children bigint, parent bigint")
    sums = sums.groupBy("key").agg(F.max("parent").alias("parent_conv_id"), F.sum("children").alias("n_children"),
                                   F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    ends = (tree.where(F.size("ends") > 0).select("key", "ends").repartition("key")
            .sortWithinPartitions("key", F.col("ends")[0]).mapInArrow(_digests, "key binary, ends_sha256 string"))
    return nodes.join(sums, "key").join(ends, "key", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
