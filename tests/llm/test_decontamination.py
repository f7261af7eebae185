"""Benchmark passages against a comparison of all windows. All texts are made up."""

import hashlib
import random
import re

from epicube.llm.decontamination import mark_benchmark_words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def plain_marks(text, items, window):
    own, hit, found = words(text), set(), set()
    for name, other in items:
        other = words(other)
        size = min(window, len(other))
        known = {tuple(other[k : k + size]) for k in range(len(other) - size + 1)} if size else set()
        for k in range(len(own) - size + 1):
            if tuple(own[k : k + size]) in known:
                hit.update(range(k, k + size))
                found.add(name or "")
    return len(own), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


def test_marks_match_a_comparison_of_all_windows(spark):
    own = random.Random(4)

    def text(most):
        return "".join(own.choice(["a", "B", "c1", "é", "Zoë"]) + own.choice([" ", ", ", "\n", "--"]) for _ in range(own.randrange(most)))

    items = [(f"i{k}", text(14)) for k in range(40)] + [("i1", text(9)), (None, "a B c1 a"), ("none", None), ("blank", " -- "), ("é", "日本 語")]
    texts = [text(60) for _ in range(150)] + [None, "", "...", "x 日本, 語 y", items[0][1] * 300]
    rows = [(k, t, "old") for k, t in enumerate(texts + texts[:20])] + [(None, texts[3], None), (None, texts[3], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_hit string")
    for window in (6, 10):
        got = mark_benchmark_words(docs, spark.createDataFrame(items, "item_id string, text string"), window=window, gram=3)
        want = [(i, t, *plain_marks(t, items, window)) for i, t, _ in rows]
        assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id string, text string")
    row = mark_benchmark_words(docs, none, keep_text=False).first()
    assert tuple(row) == (1, 3, 0, 0, hashlib.sha256(b"").hexdigest(), False)
    assert mark_benchmark_words(docs.limit(0), none).count() == 0
