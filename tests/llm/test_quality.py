import re

from formline.llm import quality
from tests.llm.conftest import ODD_ROWS

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_measures(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    places, inside = {}, set()
    for k in range(len(words) - 2):
        places.setdefault(tuple(words[k:k + 3]), []).append(k)
    for found in places.values():
        if len(found) > 1:
            inside |= {k + j for k in found for j in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(inside), len(words) < 50 or 100 * len(inside) > 50 * len(words))


def judged(docs):
    return sorted((str(r.doc_id), r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
                  for r in quality.judge_quality(docs).collect())


def test_measures_equal_plain_counts(some_docs, odd_docs, no_docs):
    table, rows = some_docs
    assert judged(table) == sorted((str(i), *plain_measures(text)) for i, text in rows)
    assert judged(odd_docs) == sorted((str(r[0]), *plain_measures(r[1])) for r in ODD_ROWS)
    assert judged(no_docs) == []


def test_rules_decide(spark):
    prose = " ".join(f"the {w}{k} of a{k} winter" for k, w in enumerate(["stone", "river"] * 20))
    docs = spark.createDataFrame([(1, prose), (2, prose.replace(" of ", " #$% ")), (3, "word " * 100), (4, prose[:90])],
                                 "doc_id int, text string")
    kept = {r.doc_id: (r.base_failed, r.kept) for r in quality.judge_quality(docs).collect()}
    assert kept == {1: (False, True), 2: (False, False), 3: (True, False), 4: (True, False)}


def test_no_user_functions(some_docs):
    plan = quality.judge_quality(some_docs[0])._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Exchange" not in plan
