"""Fill-in-the-middle examples against a plain computation on whole strings."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from epicube.llm.fill_in_middle import Cutter, WaveletMatrix, fill_in_middle, restored
from epicube.llm.texts import text_bytes

TEXTS = ["", " ", "a", "é", "\n\n", " two  words\nnext line", "日本語 text 😀 mixed\r\n", "ends with <", "P> starts", "<P", "x" * 70, "tab\tand\x0bmore"]


def test_ranks_match_counting():
    symbols = np.random.default_rng(1).integers(0, 8, 1000).astype(np.uint8)
    at = np.arange(1001)
    for symbol in range(8):
        assert WaveletMatrix(symbols, 3).rank(symbol, at).tolist() == [int((symbols[:k] == symbol).sum()) for k in at]


@pytest.mark.parametrize("unit,starts", [("characters", r"(?s)."), ("words", r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D]"), ("lines", r"(?s)(?<![^\n]).")])
def test_cuts_fall_between_units(unit, starts):
    data, bounds = text_bytes(pa.array(TEXTS))
    cutter = Cutter(data, bounds, unit)
    places = [[m.start() for m in re.finditer(starts, t)] for t in TEXTS]
    assert cutter.sizes().tolist() == [len(p) for p in places]
    for k in range(max(map(len, places)) + 1):
        units = np.minimum(k, cutter.sizes())
        for text, p, u, a, b in zip(TEXTS, places, units, bounds, cutter.cut(units)):
            want = text if u == len(p) and u else text[: p[u] if u else 0]
            assert data[a:b].tobytes().decode() == want


def test_examples_match_string_slicing(spark):
    own = random.Random(4)
    texts = [*TEXTS, None, "a <S> mark", *("".join(own.choice("ab é日😀<>PSM\n") for _ in range(own.randrange(60))) for _ in range(400))]
    rows = [(k if k != 5 else None, t, "x", 1) for k, t in enumerate(texts)] + [(7, TEXTS[7], "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, other int")
    got = fill_in_middle(docs).withColumn("again", restored(F.col("output"), F.col("form"))).collect()
    assert len(got) == len(rows) and {r.form for r in got} == {"plain", "psm", "spm"}
    for r in got:
        text = r.text or ""
        digest = hashlib.sha256(f"1:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()
        h = [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]
        a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
        if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
            want = ("plain", None, None, text)
        elif h[3] % 100 < 20:
            want = ("spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}")
        else:
            want = ("psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}")
        assert (r.n, r.form, r.prefix_units, r.middle_units, r.output) == (len(text), *want) and r.again == text and r.other == 1
    assert fill_in_middle(docs.limit(0)).collect() == []
