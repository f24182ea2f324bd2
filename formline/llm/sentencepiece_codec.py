"""SentencePiece BPE encoding and decoding by vectorised merge rounds.

A batch of distinct words is one flat array of symbols.  Each round finds, word by
word, the adjacent pair whose merged piece ranks first, merges it at its leftmost
place (everywhere in the word at once where order cannot matter), compacts the
arrays, and drops finished words, until no pair is left to merge.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from formline.llm.texts import offsets, slices

SPACE = "▁"
DEFAULT_MODEL = "piece_bpe_32k.model"
# Distinct words whose ids a task remembers before it starts anew.
MEMORY_WORDS = 200_000

_NONE = np.int64(1) << 40
_ENCODED = pa.struct([("ids", pa.list_(pa.int32())), ("ids_sha256", pa.string()),
                      ("decoded_sha256", pa.string()), ("n_tokens", pa.int64())])


class PieceCodec:
    """Encodes and decodes with the vocabulary and scores of one BPE model file."""

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)
        count = model.get_piece_size()
        self.begin, self.end = model.bos_id(), model.eos_id()
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        normal = [i for i in range(count) if not (
            model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        pieces = {model.id_to_piece(i): i for i in normal}
        self.pieces, self.count = pieces, count

        # Pieces of one score share a rank: among them only the place decides.
        scores = np.array([model.get_score(i) for i in range(count)])
        rank = np.unique(-scores, return_inverse=True)[1].astype(np.int64)
        left, right, merged = [], [], []
        for piece, i in pieces.items():
            for cut in range(1, len(piece)):
                a, b = pieces.get(piece[:cut]), pieces.get(piece[cut:])
                if a is not None and b is not None:
                    left.append(a), right.append(b), merged.append(i)
        left, right, merged = (np.array(x, dtype=np.int64) for x in (left, right, merged))
        order = np.argsort(left * count + right)
        self.pair_keys = np.append((left * count + right)[order], np.iinfo(np.int64).max)
        # One number orders merges by rank and still names the merged piece.
        self.pair_merges = np.append((rank[merged] * count + merged)[order], _NONE)
        # A piece is hasty if a merge with a neighbour would come before, or level with, its own.
        self.hasty = np.zeros(count, dtype=bool)
        self.hasty[left[rank[merged] <= rank[left]]] = True
        self.hasty[right[rank[merged] <= rank[right]]] = True

        text = [b""] * count
        for piece, i in pieces.items():
            text[i] = piece.replace(SPACE, " ").encode()
        for b, i in enumerate(self.byte_ids):
            text[i] = bytes([b])
        text[model.unk_id()] = " ⁇ ".encode()
        self.text_bytes = np.frombuffer(b"".join(text), dtype=np.uint8)
        self.text_at = offsets([len(t) for t in text])
        # Characters outside the vocabulary get numbers below zero and never merge.
        self.char_ids = -1 - np.arange(0x110000)
        for piece, i in pieces.items():
            if len(piece) == 1:
                self.char_ids[ord(piece)] = i
        self.memory: dict[str, bytes] = {}

    def _merges(self, symbols: np.ndarray, same_word: np.ndarray) -> np.ndarray:
        """For each symbol, the merge with its right neighbour, or ``_NONE``."""
        out = np.full(len(symbols), _NONE)
        at = np.flatnonzero(same_word & (symbols[:-1] >= 0) & (symbols[1:] >= 0))
        keys = symbols[at] * self.count + symbols[at + 1]
        found = np.searchsorted(self.pair_keys, keys)
        hit = self.pair_keys[found] == keys
        out[at[hit]] = self.pair_merges[found[hit]]
        return out

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word as 32-bit integers, all words merged side by side."""
        chars = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)
        symbols = self.char_ids[chars]
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        done_symbols, done_words = [], []
        merges = self._merges(symbols, word[:-1] == word[1:]) if len(symbols) else symbols
        while len(symbols):
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            best = np.minimum.reduceat(merges, first)
            sizes = np.diff(np.append(first, len(word)))
            best_here = np.repeat(best, sizes)
            live = best_here < _NONE
            if not live.all():
                done_symbols.append(symbols[~live])
                done_words.append(word[~live])
                symbols, word, merges, best_here = symbols[live], word[live], merges[live], best_here[live]
                if not len(symbols):
                    break
            # All places of the word's best merge, leftmost first.
            at = np.flatnonzero(merges == best_here)
            new_word = np.append(True, word[at[1:]] != word[at[:-1]])
            piece = merges[at] % self.count
            # Overlapping places: of each run of adjacent ones every second is merged.
            run_start = np.append(True, np.diff(at) != 1) | new_word
            place = np.arange(len(at))
            in_run = place - np.maximum.accumulate(np.where(run_start, place, 0))
            chosen = np.where(self.hasty[piece], new_word, in_run % 2 == 0)
            at, piece = at[chosen], piece[chosen]
            symbols[at] = piece
            keep = np.ones(len(symbols), dtype=bool)
            keep[at + 1] = False
            moved = offsets(keep)
            symbols, word, merges = symbols[keep], word[keep], merges[keep]
            # Only pairs next to a new piece have changed.
            at = moved[at]
            near = np.concatenate([at, at[at > 0] - 1])
            near_next = np.minimum(near + 1, len(symbols) - 1)
            fresh = np.full(len(near), _NONE)
            ok = (near + 1 < len(symbols)) & (word[near] == word[near_next]) & (symbols[near] >= 0) & (
                symbols[near_next] >= 0)
            keys = symbols[near[ok]] * self.count + symbols[near_next[ok]]
            found = np.searchsorted(self.pair_keys, keys)
            fresh[ok] = np.where(self.pair_keys[found] == keys, self.pair_merges[found], _NONE)
            merges[near] = fresh
        symbols = np.concatenate([*done_symbols, np.zeros(0, dtype=np.int64)])
        word = np.concatenate([*done_words, np.zeros(0, dtype=np.int64)])
        order = np.argsort(word, kind="stable")
        symbols, word = self._spell_unknown(symbols[order], word[order])
        data = symbols.astype("<i4").tobytes()
        cuts = (4 * np.searchsorted(word, np.arange(len(words) + 1))).tolist()
        return [data[a:b] for a, b in zip(cuts, cuts[1:])]

    def _spell_unknown(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters outside the vocabulary by the ids of their UTF-8 bytes."""
        unknown = -1 - symbols[symbols < 0]
        sizes = np.ones(len(symbols), dtype=np.int64)
        sizes[symbols < 0] += (unknown > 0x7F).astype(int) + (unknown > 0x7FF) + (unknown > 0xFFFF)
        symbols, word = np.repeat(symbols, sizes), np.repeat(word, sizes)
        chars = unknown.astype("<u4").tobytes().decode("utf-32-le")
        symbols[symbols < 0] = self.byte_ids[np.frombuffer(chars.encode(), dtype=np.uint8)]
        return symbols, word

    def words_of(self, text: str) -> list[str]:
        """Cut where no piece can cross: before a space mark that follows another character.

        Long runs of spaces are cut into groups of 16, the longest piece of spaces,
        as long as 17 or more are left.
        """
        if not text:
            return []
        text = text.replace(SPACE, " ")
        if "  " not in text and text[0] != " " and text[-1] != " ":
            return text.split(" ")
        marked = SPACE + text.replace(" ", SPACE)
        return [w[1:] for w in _RUNS.findall(marked)]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, with begin and end ids, and where each text starts."""
        split = [self.words_of(text) for text in texts]
        memory = self.memory
        if len(memory) > MEMORY_WORDS:
            memory.clear()
        fresh = list(set().union(*split).difference(memory))
        memory.update(zip(fresh, self.encode_words([SPACE + w for w in fresh])))
        begin, end = (np.array([i], "<i4").tobytes() for i in (self.begin, self.end))
        parts = [b"".join([begin, *map(memory.__getitem__, words), end]) for words in split]
        return np.frombuffer(b"".join(parts), dtype="<i4"), offsets([len(p) // 4 for p in parts])

    def decode_bytes(self, ids: np.ndarray) -> bytes:
        """The text that ids stand for; bytes that form no character become U+FFFD."""
        sizes = self.text_at[ids + 1] - self.text_at[ids]
        ends = np.cumsum(sizes)
        total = int(ends[-1]) if len(ends) else 0
        take = np.arange(total) + np.repeat(self.text_at[ids] - (ends - sizes), sizes)
        data = self.text_bytes[take].tobytes()
        return data[1:] if data[:1] == b" " else data


_RUNS = re.compile(f"{SPACE}{{16}}(?={SPACE})|{SPACE}+[^{SPACE}]*")


@lru_cache(maxsize=2)
def codec(model_file: str) -> PieceCodec:
    """The codec of a model file, read once per process."""
    return PieceCodec(model_file)


def default_model() -> str:
    """The model file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


def encode_documents(docs: DataFrame, text_col: str = "text", model_file: str | None = None,
                     into: str = "encoded") -> DataFrame:
    """Add a struct column ``into`` with ``ids``, ``n_tokens`` and digests.

    ``ids_sha256`` is of the ids as little-endian 32-bit integers; ``decoded_sha256`` of
    the text decoded from those ids.  Null and empty texts are the begin and end id
    alone.  Rows are encoded each by itself; other columns stay.  The model file must be
    readable on every worker.
    """
    path = model_file or default_model()

    @F.arrow_udf("struct<ids:array<int>,ids_sha256:string,decoded_sha256:string,n_tokens:bigint>")
    def encode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = codec(path)
        for column in columns:
            parts = []
            for texts in slices(column):
                ids, starts = pieces.encode([text.decode() for text in texts])
                own = [ids[a:b] for a, b in zip(starts[:-1], starts[1:])]
                parts.append(pa.StructArray.from_arrays([
                    pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids, pa.int32())),
                    pa.array([hashlib.sha256(x.astype("<u4").tobytes()).hexdigest() for x in own]),
                    pa.array([hashlib.sha256(pieces.decode_bytes(x)).hexdigest() for x in own]),
                    pa.array(np.diff(starts), pa.int64())], fields=list(_ENCODED)))
            yield pa.concat_arrays(parts) if parts else pa.array([], _ENCODED)

    return docs.withColumn(into, encode.asNondeterministic()(F.col(f"`{text_col}`")))
