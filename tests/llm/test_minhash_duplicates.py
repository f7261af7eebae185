"""MinHash groups against a comparison of all pairs of sets."""

import random

import pyarrow as pa
import pytest

from epicube.llm import minhash_duplicates
from epicube.llm.minhash_duplicates import minhash_groups, shingle_sets

WORDS = "amber birch cedar delta ember fjord grove haven inlet jetty knoll ledge marsh north ocean prairie quarry ridge shore trail É é".split()


def plain_set(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").replace("\n", " ").split(" ")
    words = [w for w in words if w]
    return {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, min(len(words), 1)))}


def made_documents():
    """Families of texts with more and fewer changed words, on both sides of the limit."""
    own = random.Random(5)
    texts = ["", None, " \n", "two words", "Two  words", "two", "É x", "é x"]
    for family in range(12):
        base = [own.choice(WORDS) + str(own.randrange(50)) for _ in range(own.randrange(6, 150))]
        for _ in range(own.randrange(2, 25)):
            words = list(base)
            for _ in range(own.choice([0, 1, 1, 2, 3, 5, 9])):
                words[own.randrange(len(words))] = own.choice(["changed", "other"]) + str(own.randrange(999))
            texts.append(own.choice([" ", "\n"]).join(words))
    own.shuffle(texts)
    return texts


def test_sets_match_plain_shingles():
    texts = made_documents()
    values, bounds = shingle_sets(pa.array([*texts, "after"]).slice(0, len(texts)))
    sets = [set(values[a:b].tolist()) for a, b in zip(bounds, bounds[1:])]
    plain = [plain_set(t) for t in texts]
    assert [len(s) for s in sets] == [len(p) for p in plain]
    for k in range(0, len(texts), 7):
        assert [len(sets[k] & s) for s in sets] == [len(plain[k] & p) for p in plain]


@pytest.mark.parametrize("block", [512, 5])
def test_groups_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(minhash_duplicates, "BLOCK", block)
    texts = made_documents()
    rows = [(k * 7 % 1009, t, "x") for k, t in enumerate(texts)]
    rows += [rows[3], rows[3], (None, texts[20], "x"), (None, "nobody else says this", "x"), (rows[4][0], "another text under the same id", "x")]
    sets = [plain_set(t) for _, t, _ in rows]
    group = list(range(len(rows)))
    for a, own in enumerate(sets):
        for b in range(a):
            if own and 100 * len(own & sets[b]) >= 85 * len(own | sets[b]) and group[a] != group[b]:
                group = [group[b] if g == group[a] else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    got = minhash_groups(spark.createDataFrame(rows, "doc_id long, text string, component_id string")).collect()
    want = [(i, len(s), least[g]) for (i, _, _), s, g in zip(rows, sets, group)]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert len({w[2] for w in want}) < len(want) - 30


def test_no_documents(spark):
    assert minhash_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []
