import hashlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from formline.llm import sentencepiece_codec as codec_module
from tests.llm.conftest import ODD_ROWS

MODEL = codec_module.default_model()
LIBRARY = SentencePieceProcessor(model_file=MODEL)


def library_digests(text):
    ids = LIBRARY.encode(text or "", add_bos=True, add_eos=True)
    return (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
            hashlib.sha256(LIBRARY.decode(ids).encode()).hexdigest())


def encoded(docs):
    rows = codec_module.encode_documents(docs).collect()
    return sorted((str(r.doc_id), r.encoded.n_tokens, r.encoded.ids_sha256, r.encoded.decoded_sha256) for r in rows)


def test_documents_equal_the_library(some_docs, odd_docs, no_docs):
    table, rows = some_docs
    assert encoded(table) == sorted((str(i), *library_digests(text)) for i, text in rows)
    assert encoded(odd_docs) == sorted((str(r[0]), *library_digests(r[1])) for r in ODD_ROWS)
    assert encoded(no_docs) == []


PIECES = st.sampled_from(["  ", " " * 17, "▁", "aaaa", "the", "ing", "\n\n", "\t", "é", " ", "\x00", "中文", "\U0001f600",
                          "=====", "....", "​", "<s>", "</s>", "<unk>", "<0x41>", "ﬁ", "é", "�"])


@settings(max_examples=400, deadline=None)
@given(st.lists(st.one_of(PIECES, st.text(max_size=8), st.text(" ab.=-", max_size=12)), max_size=12).map("".join))
def test_any_text_equals_the_library(text):
    pieces = codec_module.codec(MODEL)
    ids, _ = pieces.encode([text])
    assert ids.tolist() == LIBRARY.encode(text, add_bos=True, add_eos=True)
    assert pieces.decode_bytes(ids) == LIBRARY.decode(ids.tolist()).encode()
