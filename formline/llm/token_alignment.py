"""Which tokens of two tokenizers stand for the same text, counted over a whole corpus.

A token of the first vocabulary and one of the second are linked wherever their bytes
overlap.  Each pair of tokens has an inverted list of the documents that link it:
compressed bitmaps over chunks of at most 65,536 documents, one bitmap for each binary
digit of the number of links in a document.  A pair's counts are population counts of
its bitmaps, and the same lists carry the counts back to the documents.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding

from formline.llm.texts import offsets, slices
from formline.operators.ordering import materialize

RANKS_FILE, MODEL_FILE = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"
# How the first tokenizer splits a text before it merges bytes.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
CHUNK_DOCS = 1 << 16
# A chunk is closed early when it holds this many (pair, document) entries.
CHUNK_ENTRIES = 2_000_000
# Distinct words whose alignment a task remembers before it starts anew.
MEMORY_WORDS = 200_000

_BITMAP_BYTES = CHUNK_DOCS // 8
_DOC = "struct<slot:int,id:{id},n_a:bigint,n_b:bigint,n_groups:bigint,n_links:bigint,groups_sha256:string>"
_MEASURES = ["n_a", "n_b", "n_groups", "n_links"]
# No token of either vocabulary reaches over such a space from the left.
_WORD_BORDER = re.compile(r"(?<=\S) (?=\S)")


class TokenAligner:
    """Encodes texts with both tokenizers and links their tokens, each distinct word once."""

    def __init__(self, ranks_file: str, model_file: str):
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.first = Encoding("byte-bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.first_sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self.first_sizes[rank] = len(token)
        self.second = SentencePieceProcessor(model_file=model_file)
        self.second_count = self.second.get_piece_size()
        self.second_bytes = [bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode()
                             for i, piece in enumerate(map(self.second.id_to_piece, range(self.second_count)))]
        self.second_sizes = np.array([len(token) for token in self.second_bytes])
        # Ids as text, each with every mark that may follow it.
        self.labels = {(kind, mark): np.array([b"%d%c" % (i, mark) for i in range(count)], dtype=object)
                       for kind, count, marks in ((0, len(self.first_sizes), b",|"), (1, self.second_count, b",;"))
                       for mark in marks}
        self.memory: dict[str, tuple[bytes, bytes, bytes] | None] = {}

    def _remember(self, words: list[str]) -> None:
        """Align words, each with a space before it; None marks those whose bytes are not kept."""
        second = self.second.encode(words, num_threads=1)
        whole = [b"".join(map(self.second_bytes.__getitem__, ids)) == b" " + word.encode()
                 for word, ids in zip(words, second)]
        self.memory.update((word, None) for word, kept in zip(words, whole) if not kept)
        words = [word for word, kept in zip(words, whole) if kept]
        if not words:
            return
        second = [ids for ids, kept in zip(second, whole) if kept]
        first = [self.first.encode_ordinary(" " + word) for word in words]
        n_first, n_second = (np.array([len(ids) for ids in side]) for side in (first, second))
        a, b = (np.fromiter((i for ids in side for i in ids), np.int64, n.sum())
                for side, n in ((first, n_first), (second, n_second)))
        ends_a, ends_b = np.cumsum(self.first_sizes[a]), np.cumsum(self.second_sizes[b])
        # Every stretch between neighbouring token ends is the overlap of one pair.
        ends = np.union1d(ends_a, ends_b)
        at_a, at_b = np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends)
        links = a[at_a] * self.second_count + b[at_b]
        shared = ends[(ends_a[at_a] == ends) & (ends_b[at_b] == ends)]
        borders = ends_a[offsets(n_first)[1:] - 1]
        link_cuts = np.append(0, np.searchsorted(ends, borders, "right"))
        n_groups = np.diff(np.append(0, np.searchsorted(shared, borders, "right")))

        group_a, group_b = np.searchsorted(shared, ends_a), np.searchsorted(shared, ends_b)
        text = np.empty(len(a) + len(b), dtype=object)
        # In each group the tokens of the first vocabulary, then those of the second.
        place_a = np.arange(len(a)) + np.searchsorted(group_b, group_a)
        place_b = np.arange(len(b)) + np.searchsorted(group_a, group_b, "right")
        for kind, ids, place, group, marks in ((0, a, place_a, group_a, b",|"), (1, b, place_b, group_b, b",;")):
            last = np.append(group[1:] != group[:-1], True)
            text[place] = np.where(last, self.labels[kind, marks[1]][ids], self.labels[kind, marks[0]][ids])
        text, cuts = text.tolist(), offsets(n_first + n_second).tolist()
        counts = np.stack([n_first, n_second, n_groups, np.diff(link_cuts)], axis=1)
        links, counts, link_cuts = links.tobytes(), counts.tobytes(), (8 * link_cuts).tolist()
        for k, word in enumerate(words):
            self.memory[word] = (counts[32 * k:32 * k + 32], links[link_cuts[k]:link_cuts[k + 1]],
                                 b"".join(text[cuts[k]:cuts[k + 1]]))

    def align(self, texts: list[str]) -> tuple[np.ndarray, list[str], np.ndarray]:
        """Four measures of each text, the digest of its groups, and the links of all texts end to end."""
        if len(self.memory) > MEMORY_WORDS:
            self.memory.clear()
        split = [_WORD_BORDER.split(text) if text else [] for text in texts]
        fresh = list(set().union(*split).difference(self.memory))
        if fresh:
            self._remember(fresh)
        measures, digests, links = np.zeros((len(texts), 4), np.int64), [""] * len(texts), []
        for k, words in enumerate(split):
            known = [self.memory[word] for word in words]
            if words and None not in known:
                counts, pairs, groups = zip(*known)
                measures[k] = np.frombuffer(b"".join(counts), np.int64).reshape(-1, 4).sum(axis=0)
                digests[k] = hashlib.sha256(b"".join(groups)[:-1]).hexdigest()
                links.extend(pairs)
        return measures, digests, np.frombuffer(b"".join(links), np.int64)


@lru_cache(maxsize=2)
def _aligner(ranks_file: str, model_file: str) -> TokenAligner:
    return TokenAligner(ranks_file, model_file)


def pair_bitmaps(entries: np.ndarray, counts: np.ndarray) -> dict[str, pa.Array]:
    """The inverted list of every pair in a chunk.

    ``entries``: sorted distinct numbers ``pair << 16 | slot``, ``counts``: links of each.
    Plane k of a pair holds the slots whose number of links has binary digit k.  Planes with
    few slots list them as 16-bit numbers; the others are bitmaps of 8,192 bytes.
    """
    pair, slot = entries >> 16, (entries & 0xFFFF).astype("<u2")
    first = np.flatnonzero(np.append(True, pair[1:] != pair[:-1])[:len(pair)])
    if not len(first):
        return {}
    owner = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(pair))))
    digits = np.frexp(np.maximum.reduceat(counts, first).astype(np.float64))[1]
    base = offsets(digits)
    hits = [np.flatnonzero(counts >> k & 1) for k in range(digits.max())]
    plane = np.concatenate([base[owner[hit]] + k for k, hit in enumerate(hits)])
    slots = slot[np.concatenate(hits)][np.argsort(plane, kind="stable")]
    sizes = np.bincount(plane, minlength=base[-1])
    cuts = offsets(sizes)
    dense = 2 * sizes >= _BITMAP_BYTES
    parts, done = [], 0
    for k in np.flatnonzero(dense):
        bitmap = np.zeros(CHUNK_DOCS, np.uint8)
        bitmap[slots[cuts[k]:cuts[k + 1]]] = 1
        parts += [slots[done:cuts[k]].tobytes(), np.packbits(bitmap).tobytes()]
        done = cuts[k + 1]
    parts.append(slots[done:].tobytes())
    ends = offsets(np.where(dense, _BITMAP_BYTES, 2 * sizes)).astype(np.int32)
    planes = pa.BinaryArray.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(b"".join(parts))])
    return {"pair": pa.array(pair[first]), "n_docs": pa.array(np.bincount(owner)),
            "n_links": pa.array(np.add.reduceat(counts, first)),
            "planes": pa.ListArray.from_arrays(pa.array(base, pa.int32()), planes)}


def read_bitmaps(planes: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each slot in each plane: the row it belongs to, the slot, and the links it stands for."""
    digits = planes.value_lengths().to_numpy()
    owner = np.repeat(np.arange(len(digits)), digits)
    worth = np.int64(1) << (np.arange(len(owner)) - np.repeat(offsets(digits)[:-1], digits))
    rows, slots, links = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    flat = planes.flatten()
    sizes = flat.cast(pa.large_binary()).to_pylist()
    short = [k for k, data in enumerate(sizes) if len(data) < _BITMAP_BYTES]
    counts = np.array([len(sizes[k]) // 2 for k in short], np.int64)
    rows.append(np.repeat(owner[short], counts))
    links.append(np.repeat(worth[short], counts))
    slots.append(np.frombuffer(b"".join([sizes[k] for k in short]), "<u2").astype(np.int64))
    for k in set(range(len(sizes))).difference(short):
        slots.append(np.flatnonzero(np.unpackbits(np.frombuffer(sizes[k], np.uint8))))
        rows.append(np.full(len(slots[-1]), owner[k]))
        links.append(np.full(len(slots[-1]), worth[k]))
    return np.concatenate(rows), np.concatenate(slots), np.concatenate(links)


def _index(docs: DataFrame, ranks_file: str, model_file: str) -> DataFrame:
    """A row for each document and each pair of every chunk, from one pass over the texts."""
    kind = docs.schema["id"].dataType.simpleString()

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(ranks_file, model_file)
        chunk, filled, held = TaskContext.get().partitionId() << 32, 0, []

        def postings() -> pa.RecordBatch:
            entries, counts = (np.concatenate(x) for x in zip(*held))
            order = np.argsort(entries)
            columns = pair_bitmaps(entries[order], counts[order])
            n = len(columns["pair"]) if columns else 0
            return _rows(chunk, n, doc_type, columns)

        for batch in batches:
            done, doc_type = 0, _doc_type(batch.schema.field("id").type)
            for bodies in slices(batch["text"]):
                for start in range(0, len(bodies), CHUNK_DOCS):
                    part = [body.decode() for body in bodies[start:start + CHUNK_DOCS]]
                    if filled + len(part) > CHUNK_DOCS or sum(len(x) for x, _ in held) > CHUNK_ENTRIES:
                        yield postings()
                        chunk, filled, held = chunk + 1, 0, []
                    measures, digests, links = aligner.align(part)
                    slot = np.arange(filled, filled + len(part))
                    held.append(np.unique(links << 16 | np.repeat(slot, measures[:, 3]), return_counts=True))
                    values = [pa.array(slot, pa.int32()), batch["id"].slice(done, len(part)),
                              *(pa.array(column) for column in measures.T), pa.array(digests, pa.string())]
                    yield _rows(chunk, len(part), doc_type, {
                        "doc": pa.StructArray.from_arrays(values, fields=list(doc_type))})
                    filled += len(part)
                    done += len(part)
        if held:
            yield postings()

    return docs.mapInArrow(index, f"chunk bigint, doc {_DOC.format(id=kind)}, pair bigint, n_docs bigint, "
                                  "n_links bigint, planes array<binary>")


def _doc_type(id_type: pa.DataType) -> pa.DataType:
    return pa.struct([("slot", pa.int32()), ("id", id_type), *((name, pa.int64()) for name in _MEASURES),
                      ("groups_sha256", pa.string())])


def _rows(chunk: int, count: int, doc_type: pa.DataType, columns: dict[str, pa.Array]) -> pa.RecordBatch:
    kinds = {"doc": doc_type, "pair": pa.int64(), "n_docs": pa.int64(), "n_links": pa.int64(),
             "planes": pa.list_(pa.binary())}
    return pa.record_batch({"chunk": pa.array(np.full(count, chunk)), **{
        name: columns.get(name, pa.nulls(count, kind)) for name, kind in kinds.items()}})


def align_tokens(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ranks_file: str | None = None,
                 model_file: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Links between the tokens of a byte-level and a SentencePiece vocabulary.

    The first result has a row for each row of ``docs``: its id, its tokens (``n_a``,
    ``n_b``), the groups that ends common to both cut them into, its links, how many of
    these are their second token's most frequent pair (``n_best``), the sum of their pairs'
    link counts, and a digest of the groups.  The second has a row for each pair: ``a``,
    ``b``, ``n_docs`` and ``n_links``.

    Null and empty texts, and texts that a vocabulary cannot give back byte for byte, have
    no tokens.  Repeated rows and ids count each by themselves; other columns are not read.
    Both files (by default those in the folder that TOKENIZER_DIR names) must be readable on
    every worker.
    """
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    second_count = SentencePieceProcessor(model_file=model_file).get_piece_size()
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    index = materialize(_index(rows, ranks_file, model_file), "token-pairs")

    lists = index.where("pair is not null")
    pairs = lists.groupBy("pair").agg(F.sum("n_docs").alias("n_docs"), F.sum("n_links").alias("n_links")).select(
        "pair", F.expr(f"pair div {second_count}").alias("a"), (F.col("pair") % second_count).alias("b"),
        "n_docs", "n_links")
    # One row for each token of the second vocabulary at most.
    highest = F.broadcast(pairs.groupBy("b").agg(F.max("n_links").alias("highest")))
    scores = pairs.join(highest, "b").select(
        "pair", F.col("n_links").alias("score"), (F.col("n_links") == F.col("highest")).alias("best"))
    scored = lists.select("chunk", "pair", "planes").join(scores, "pair").select(
        F.col("chunk").alias("of_chunk"), "planes", "score", "best")

    def add_up(documents: pa.Table, lists: pa.Table) -> pa.Table:
        documents = documents.combine_chunks()
        doc = documents["doc"].combine_chunks()
        n_best, count_sum = (np.zeros(CHUNK_DOCS, np.int64) for _ in range(2))
        for batch in lists.to_batches():
            row, slot, links = read_bitmaps(batch["planes"])
            np.add.at(count_sum, slot, links * batch["score"].to_numpy()[row])
            np.add.at(n_best, slot, links * batch["best"].to_numpy(zero_copy_only=False)[row])
        slots = doc.field("slot").to_numpy()
        return pa.table({id_col: doc.field("id"), **{name: doc.field(name) for name in _MEASURES},
                         "n_best": n_best[slots], "count_sum": count_sum[slots],
                         "groups_sha256": doc.field("groups_sha256")})

    kind = rows.schema["id"].dataType.simpleString()
    columns = ", ".join(f"{name} bigint" for name in [*_MEASURES, "n_best", "count_sum"])
    documents = index.where("doc is not null").select("chunk", "doc").groupBy("chunk").cogroup(
        scored.groupBy("of_chunk")).applyInArrow(add_up, f"`{id_col}` {kind}, {columns}, groups_sha256 string")
    return documents, pairs.select("a", "b", "n_docs", "n_links")
