import hashlib
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from formline.llm import token_alignment
from tests.llm.conftest import ODD_ROWS

FOLDER = os.environ["TOKENIZER_DIR"]


def byte_table():
    """The character that stands for each byte in a byte-level vocabulary, by the public rule."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


def plain_alignment(rows):
    """Every row's measures, by the tokenizers' own libraries and a comparison of byte ranges."""
    first = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    of_char = byte_table()
    tokens, pairs, pair_docs = [], Counter(), Counter()
    for _, text in rows:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        bytes_a = [bytes(of_char[c] for c in first.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else
                   second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            tokens.append(([], [], []))
            continue
        links, groups, i, j, end_a, end_b = [], [([], [])], 0, 0, len(bytes_a[0]), len(bytes_b[0])
        groups[0][0].append(a[0]), groups[0][1].append(b[0])
        while True:
            links.append((a[i], b[j]))
            if i == len(a) - 1 and j == len(b) - 1:
                break
            step_a, step_b = end_a <= end_b, end_b <= end_a
            if step_a and step_b:
                groups.append(([], []))
            if step_a:
                i += 1
                end_a += len(bytes_a[i])
                groups[-1][0].append(a[i])
            if step_b:
                j += 1
                end_b += len(bytes_b[j])
                groups[-1][1].append(b[j])
        pairs.update(links)
        pair_docs.update(set(links))
        tokens.append((groups, links, (len(a), len(b))))
    best = {}
    for (_, b), n in pairs.items():
        best[b] = max(n, best.get(b, 0))
    out = []
    for (doc_id, _), (groups, links, sizes) in zip(rows, tokens):
        if not links:
            out.append((doc_id, 0, 0, 0, 0, 0, 0, ""))
            continue
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        out.append((doc_id, *sizes, len(groups), len(links), sum(pairs[x] == best[x[1]] for x in links),
                    sum(pairs[x] for x in links), hashlib.sha256(text.encode()).hexdigest()))
    return Counter(out), {(a, b, pair_docs[a, b], n) for (a, b), n in pairs.items()}


def test_equals_comparison_of_byte_ranges(some_docs):
    table, rows = some_docs
    documents, pairs = token_alignment.align_tokens(table)
    want, want_pairs = plain_alignment(rows)
    assert Counter(map(tuple, documents.collect())) == want
    assert set(map(tuple, pairs.collect())) == want_pairs


def test_odd_rows(spark, odd_docs, no_docs):
    # Made up for the test: runs of spaces, names of special tokens, and characters of either vocabulary.
    more = [(20, "x "), (21, " x"), (22, "a  b   c\n  d \n"), (23, "<|endoftext|> <s></s> <0x41>"), (24, " "),
            (25, "it's 12,5 % ﬁ x y \x1c z"), (26, "x" * 3000), (27, " " * 50 + "x"), (28, "Ġ Ċ")]
    rows = [r[:2] for r in ODD_ROWS] + more
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(more, "doc_id bigint, text string"))
    documents, pairs = token_alignment.align_tokens(docs)
    want, want_pairs = plain_alignment(rows)
    assert Counter(map(tuple, documents.collect())) == want
    assert set(map(tuple, pairs.collect())) == want_pairs
    documents, pairs = token_alignment.align_tokens(no_docs)
    assert documents.count() == pairs.count() == 0


def test_small_chunks_change_nothing(some_docs, monkeypatch):
    table, rows = some_docs
    aligner = token_alignment.TokenAligner(f"{FOLDER}/byte_bpe_50k.tiktoken", f"{FOLDER}/piece_bpe_32k.model")
    monkeypatch.setattr(token_alignment, "MEMORY_WORDS", 50)
    whole = aligner.align([text for _, text in rows])
    parts = [aligner.align([text]) for _, text in rows]
    assert np.array_equal(whole[0], np.concatenate([p[0] for p in parts]))
    assert whole[1] == [p[1][0] for p in parts]
    assert np.array_equal(whole[2], np.concatenate([p[2] for p in parts]))


def test_bitmaps_keep_every_count():
    rng = np.random.default_rng(3)
    # One pair in nearly all documents of a chunk, one in few, many in one.
    entries = np.unique(np.concatenate([5 << 16 | np.arange(60_000), 7 << 16 | rng.integers(0, 65_536, 90),
                                        rng.integers(8, 900, 2_000) << 16 | rng.integers(0, 65_536, 2_000)]))
    counts = rng.integers(1, 40, len(entries))
    lists = token_alignment.pair_bitmaps(entries, counts)
    row, slot, links = token_alignment.read_bitmaps(lists["planes"])
    found, at = np.unique(lists["pair"].to_numpy()[row] << 16 | slot, return_inverse=True)
    assert np.array_equal(found, entries)
    assert np.array_equal(np.bincount(at, links).astype(int), counts)
    assert pc.sum(lists["n_docs"]).as_py() == len(entries)
    assert pc.sum(lists["n_links"]).as_py() == counts.sum()
