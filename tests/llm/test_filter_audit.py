"""The filter audit against a plain simulation of every order."""

import random
import re
from itertools import permutations

import numpy as np
import pyarrow as pa

from epicube.llm.filter_audit import audit_filters, first_of_kind, measure
from epicube.llm.texts import text_bytes

WORD = r"[^\x20\x09-\x0D]+"
ODD = ["", " ", "é", "word", "same same", " É Abc\n\x0bx|y  ÀB ", None, "a" * 300 + " " + "a" * 299 + "b " + "a" * 300, "longer-than-eight longer-than-eigh t longer-than-eight", "\x00 \x00\x00"]


def made_texts(many):
    own = random.Random(7)
    pool = [own.choice(["", "A", "é"]) + "".join(own.choice("abcdefgh#é") for _ in range(own.randrange(1, 12))) for _ in range(60)]
    return [*ODD, *(own.choice(" \n").join(own.choices(pool, k=own.randrange(130))) for _ in range(many))]


def test_measures_match_patterns():
    texts = made_texts(300)
    got = measure(pa.array([*texts, "last"]).slice(0, len(texts)))
    for k, text in enumerate(t or "" for t in texts):
        words = re.findall(WORD, text)
        want = (len(words), len(set(words)), len(re.findall("[A-Z]", text)), len(text), len(re.findall("[#$%&*|]", text)))
        assert tuple(int(v[k]) for v in got.values()) == want, text
    assert all(len(v) == 0 for v in measure(pa.array([], pa.string())).values())


def test_equal_hashes_do_not_merge_words(monkeypatch):
    data, starts = text_bytes(pa.array(["ab", "cd", "ab", "cdefghijkl", "cdefghijkm"]))
    monkeypatch.setattr("epicube.llm.filter_audit.span_hashes", lambda data, starts, lengths: np.zeros(len(starts), np.uint64))
    assert first_of_kind(data, np.zeros(5, np.int64), starts[:-1], np.diff(starts)).sum() == 4


def test_audit_matches_simulation(spark):
    own = random.Random(8)
    texts = made_texts(60)
    long = " ".join(f"w{k}" for k in range(120))
    rows = [(k, own.choice([*texts, long, long + " #"]), own.choice(["en", "de", None, ""]), 3) for k in range(200)]
    rows += [rows[5], rows[5], (None, long, "en", 1), (None, long, "en", 1)]
    labels = [(k, own.choice([0, 1, None]), own.choice([0, 1])) for k in range(0, 200, 3)] + [(0, 1, 1), (0, 0, 0), (None, 1, 1)]
    got = audit_filters(spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words int"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    least, docs = {}, []
    for i, text, _, _ in rows:
        if i is not None:
            least[text or ""] = min(i, least.get(text or "", i))
    for i, text, lang, _ in rows:
        text = text or ""
        words = re.findall(WORD, text)
        fails = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                 "D": bool(re.search("[#$%&*|]", text)), "E": i is not None and least[text] < i}
        mine = [x for x in labels if x[0] == i and i is not None]
        docs.append((lang or "", {f for f, v in fails.items() if v}, any(q == 1 for _, q, _ in mine), any(t == 1 for _, _, t in mine)))
    want, removed_in_all = {}, {}
    for part in {d[0] for d in docs}:
        for order in permutations("ABCDE"):
            left = [d for d in docs if d[0] == part]
            gone = []
            for step, f in enumerate(order, 1):
                out = [d for d in left if f in d[1]]
                redundant = sum(f in d[1] for d in gone)
                left, gone = [d for d in left if f not in d[1]], gone + out
                only = sum(d[0] == part and d[1] == {f} for d in docs)
                want[part, "".join(order), step] = [len(left), len(out), redundant, only, sum(d[2] for d in out), sum(d[3] for d in out)]
                removed_in_all[part, f] = removed_in_all.get((part, f), 0) + len(out)
    assert len(got) == len(want) == 3 * 600
    for r in got:
        assert [r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost] == want[r.part, r.filter_order, r.step]
        assert r.shapley == removed_in_all[r.part, r.filter_order[r.step - 1]]
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert audit_filters(empty, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect() == []
