"""Each operator against a plain computation over small rows, odd ones included."""

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from epicube.llm import chat, decontamination, mixing, near_duplicates, personal_data, token_files, toxicity, vector_search
from epicube.llm.html_extraction import extract_main_text, main_text
from epicube.llm.language_model import score_texts
from epicube.llm.texts import BETWEEN_WHITE_SPACE, split_words

WORDS = "amber birch cedar delta ember fjord grove haven inlet jetty knoll ledge marsh north ocean prairie quarry ridge shore trail".split()


def prose(seed, words):
    own = random.Random(seed)
    return " ".join(own.choice(WORDS) + own.choice(["", "s", "ed", "ing"]) for _ in range(words))


def test_words_of_a_column():
    words, bounds = split_words(pa.array(["X  Ab\n\x0bé ", None, "", "b c"]).slice(1), BETWEEN_WHITE_SPACE)
    assert words.to_pylist() == ["b", "c"] and bounds.tolist() == [0, 0, 0, 2]


def test_page_keeps_the_article_alone(spark):
    page = """<html><head><title>t</title><script>var a="<p>no</p>";</script></head><body><nav><ul><li>Home<li>News</ul></nav>
    <div class="ad">Buy now</div><article><h1>Heading &amp; more</h1><p>First  line<br>goes\non.<p>Short.<form>Your mail<input></form>
    <div class="comments"><p>A reader says this at length, and then some more of it.</div></article><aside>Also read</aside><footer>&copy;</footer>"""
    want = "Heading & more\nFirst line goes on.\nShort."
    assert main_text(page) == want and main_text(None) == main_text("") == main_text("<p>") == ""
    rows = extract_main_text(spark.createDataFrame([(1, page, 9), (2, None, 9)], "page_id long, html string, n_chars int")).collect()
    assert [(r.page_id, r.text, r.n_chars) for r in rows] == [(1, want, len(want)), (2, "", 0)]


@pytest.mark.parametrize("around", ["<div class='has-sidebar'>{}</div>", "<form id='page'><div>{}</div></form>", "<form><article>{}</article></form>"])
def test_page_keeps_an_article_in_a_wrapper(around):
    text = f"<p>{prose(1, 60)}</p><p>Short.</p>"
    want = f"{prose(1, 60)}\nShort."
    assert main_text(f"<body><ul class='menu'><li>Home</ul>{around.format(text)}</body>") == want


@pytest.mark.parametrize("name", ["class='comment-list'", "id='comments-area'", "class='box ad-slot'", "class='cookie_banner'"])
def test_page_drops_what_a_part_of_a_name_marks(name):
    around = f"<div {name}><p>{prose(2, 90)}</p><article><p>{prose(3, 90)}</p></article></div>"
    assert main_text(f"<body><article><p>Short news.</p></article>{around}</body>") == "Short news."
    assert main_text(f"<body><div class='page-with-comments'><div><p>{prose(1, 60)}</p></div><div {name}><p>{prose(2, 20)}</p></div></div></body>") == prose(1, 60)
    assert main_text(f"<body><p>Home</p><div {name}><article><p>{prose(1, 60)}</p></article></div></body>") == prose(1, 60)


def test_toxic_words_are_learned_and_located(spark):
    # "grumblewort" and "snarkfoot" are made-up insults for this test.
    texts = [prose(k, 60) + (" you grumblewort and snarkfoot " + prose(-k, 20) if k % 3 == 0 else "") for k in range(300)]
    model = toxicity.train(texts[:200], np.array([float(k % 3 == 0) for k in range(200)]))
    docs = spark.createDataFrame([*((k, t, "x") for k, t in enumerate(texts[200:], 200)), (None, None, "x"), (-1, "", "x")], "doc_id long, text string, score string")
    rows = toxicity.score_toxicity(docs, model).collect()
    assert all(r.predicted == int(r.doc_id is not None and r.doc_id >= 0 and r.doc_id % 3 == 0) for r in rows)
    found = next(r for r in rows if r.predicted)
    assert "snarkfoot" in [found.text[s.start : s.end] for s in found.toxic_spans]


def test_marginals_match_enumeration():
    scores, step = np.random.default_rng(1).normal(size=7), np.array([[1.0, 0.4], [0.7, 2.0]])
    total, hits = 0.0, np.zeros(7)
    for path in range(1 << 7):
        tags = [path >> k & 1 for k in range(7)]
        weight = np.exp(sum(s for s, t in zip(scores, tags) if t)) * np.prod([step[a, b] for k, (a, b) in enumerate(zip(tags, tags[1:])) if k != 2])
        total, hits = total + weight, hits + weight * np.array(tags)
    assert np.allclose(toxicity.marginals(scores, step, np.array([0, 3, 3, 7]))[0], hits / total)


def test_token_files_round_trip(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = ["", None, " ", "a  b", " lead", "trail ", "x\n y", "<|endoftext|> end", "é² 1 2 it's", prose(1, 5000), "same", "same"]
    rows = [(7 if t == "same" else 50 - k, t) for k, t in enumerate(texts)] + [(None, "no id")]
    got = sorted(map(tuple, token_files.token_digests(spark.createDataFrame(rows, "doc_id long, text string"), path).collect()), key=lambda r: r[1])
    want = [(i, np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4")) for i, t in rows]
    assert sorted((i or -1, len(x), zlib.crc32(x.tobytes())) for i, x in want) == sorted((i or -1, n, crc) for i, _, n, crc in got)
    assert [r[0] or -1 for r in got] == sorted(r[0] or -1 for r in got)
    assert got[0][1] == 0 and all(a[1] + a[2] == b[1] for a, b in zip(got, got[1:]))


def test_pieces_encode_as_whole_texts_do():
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        text = file.read()
    tokenizer, encoder, own = Tokenizer.from_str(text), token_files.Encoder(text), random.Random(6)
    parts = ["it's", "<|endoftext|>", "日本", "é\n", "\n", "x", "1234", "...", "\u00a0", "\u200b", "ab\tc", "", "naïve", "#", "'s", "<|end"]
    texts = [" ".join(own.choices([*parts, *WORDS], k=own.randrange(9))) for _ in range(3000)]
    ids, many = encoder.encode(pa.array(texts), 0)
    want = [[*tokenizer.encode(t, add_special_tokens=False).ids, 0] for t in texts]
    assert many.tolist() == [len(w) for w in want] and ids.tolist() == [i for w in want for i in w]


def test_encoder_forgets_by_size(monkeypatch):
    monkeypatch.setattr(token_files, "REMEMBERED", 100_000)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        encoder = token_files.Encoder(file.read())
    for k in range(30):  # texts that end with a space are encoded, and remembered, whole
        encoder.encode(pa.array([f"{k} " * 10_000]), 0)
        assert sum(map(len, encoder.known)) <= 100_000


def test_code_lengths_are_limited_and_complete():
    lengths = token_files.code_lengths(np.array([2**k for k in range(30)]), 8)
    assert lengths.max() == 8 and sum(0.5 ** int(x) for x in lengths) == 1


def test_top_products_match_brute_force(spark):
    own = np.random.default_rng(2)
    rows = [(int(k), own.normal(size=8).round(1).tolist()) for k in [*range(3000), 40, 40]]
    odd = [(20, None), (60, [1.0, None]), (80, [float("nan")] * 8), (None, [1.0] * 8)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = vector_search.top_inner_products(df, df.where("vec_id % 1000 = 0 or vec_id = 40"), 5)
    x, want = np.floor(64 * np.array([v for _, v in rows])).astype(int), []
    for k, (i, _) in enumerate(rows):
        if i % 1000 == 0 or i == 40:
            best = sorted((-int(x[j] @ x[k]), rows[j][0]) for j in range(len(rows)) if j != k)[:5]
            want += [(i, n + 1, j, -s) for n, (s, j) in enumerate(best)]
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_repeated_text_gets_likelier(spark):
    given = spark.createDataFrame([(k, prose(k, 80)) for k in range(200)], "doc_id long, text string")
    docs = spark.createDataFrame([(1, prose(5, 80)), (2, prose(999, 80)), (3, "zzz qqq"), (4, None)], "doc_id long, text string")
    rows = {r.doc_id: r for r in score_texts(docs, given).collect()}
    gain = {k: r.score - r.base_score for k, r in rows.items()}
    assert gain[1] > 0 and gain[1] > gain[2] + 5 and rows[4].n_tokens == 1 and rows[3].n_known == 1
    assert all(r.score < 0 and r.train_tokens == 200 * 81 for r in rows.values())
    assert [r.n_known for r in score_texts(docs, given.limit(0)).where("doc_id = 3").collect()] == [0]


def test_word_before_decides_the_whole_word(spark):
    def chain(k, size=60):  # each of 512 words is always followed by the same one
        return " ".join(f"w{(k + 37 * n) % 512}" for n in range(size))

    row = score_texts(spark.createDataFrame([(chain(5, 200),)], "text string"), spark.createDataFrame([(chain(k),) for k in range(512)], "text string")).first()
    assert row.score / row.n_tokens > -0.3  # a word among eight likely ones would get -0.9


def test_long_texts_teach_the_mixer_as_well(spark):
    short = [prose(k, 300) for k in range(1000)]
    docs = spark.createDataFrame([(k, prose(-k, 300)) for k in range(1, 20)], "doc_id long, text string")
    long = [" ".join(short[k::25]) for k in range(25)]
    assert min(map(len, long)) > 50_000
    scores = [sum(r.score for r in score_texts(docs, spark.createDataFrame([(t,) for t in texts], "text string")).collect()) for texts in (short, long)]
    assert abs(scores[1] / scores[0] - 1) < 0.01


def test_fingerprints_match_plain_votes(spark):
    import xxhash

    texts = ["", None, "one", "One two", "a b c", "a b c a b c a b c", " x\ty  z É w\n", *(prose(k, k) for k in range(1, 60, 7))]
    rows = near_duplicates.fingerprints(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for r in rows:
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in texts[r.doc_id] or "")) if w]
        hashes = [xxhash.xxh64(" ".join(words[k : k + 3]).encode(), seed=42).intdigest() for k in range(max(len(words) - 2, min(len(words), 1)))]
        want = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert r.simhash % (1 << 64) == want


@pytest.mark.parametrize("shared", [1000, 2])
def test_close_fingerprints_and_components(spark, monkeypatch, shared):
    monkeypatch.setattr(near_duplicates, "SHARED", shared)
    own = random.Random(3)
    prints = {own.getrandbits(64) for _ in range(50)}
    for x in list(prints):
        prints |= {x ^ 1 << own.randrange(64), (y := x ^ 1 << own.randrange(64) ^ 1 << own.randrange(64)), y ^ 3 << own.randrange(63)}
    signed = [x - (1 << 64 if x >> 63 else 0) for x in prints]
    roots = {x: {x} for x in signed}
    for a in signed:
        for b in signed:
            if (a ^ b & (1 << 64) - 1).bit_count() and ((a ^ b) & (1 << 64) - 1).bit_count() <= 2 and roots[a] is not roots[b]:
                roots[a] |= roots[b]
                for x in roots[b]:
                    roots[x] = roots[a]
    links = near_duplicates.close_fingerprints(spark.createDataFrame([(x,) for x in signed], "simhash long"))
    got = {r.node: r.root for r in near_duplicates.connected(links).collect()}
    assert {x: got.get(x, x) for x in signed} == {x: min(roots[x]) for x in signed}


@pytest.mark.parametrize("shared", [1000, 2])
def test_chain_of_single_bits_is_one_component(spark, monkeypatch, shared):
    monkeypatch.setattr(near_duplicates, "SHARED", shared)
    links = near_duplicates.close_fingerprints(spark.createDataFrame([(x,) for x in (5, 8, 12, 13, 48)], "simhash long"), most_bits=1)
    assert {(r.node, r.root) for r in near_duplicates.connected(links).collect()} == {(5, 5), (8, 5), (12, 5), (13, 5)}


def test_fingerprint_lookups_are_never_broadcast(spark):
    prints = near_duplicates.kept(spark.range(1000).selectExpr("id * 7919 AS simhash"), "fingerprints")
    plan = near_duplicates.close_fingerprints(prints)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [half" in plan and "BroadcastHashJoin" not in plan.split("SortMergeJoin")[0]


def test_long_chain_is_one_component(spark):
    links = spark.range(300).selectExpr("(id * 7919) % 301 as a", "((id + 1) * 7919) % 301 as b")
    assert {r.root for r in near_duplicates.connected(links).collect()} == {0}


@pytest.mark.parametrize("block", [40, 10**6])
def test_shared_windows(spark, block):
    items = [("a", "one two three four five six seven eight nine ten eleven"), ("b", "tiny item"), ("c", None), ("a", "..")]
    docs = [(1, "Say: one two THREE four five six seven eight nine ten!"), (2, "one two three four five six seven eight nine"), (3, "a tiny, item"), (4, None)]
    got = decontamination.mark_benchmark_words(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id string, text string"), block_characters=block).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.contaminated) for r in got} == {1: (11, 10, 1, True), 2: (9, 0, 0, False), 3: (3, 2, 1, True), 4: (0, 0, 0, False)}


def test_mix_meets_its_targets(spark):
    rows = [(k, "big" if k % 3 else ("small" if k % 2 else None), prose(k, 20 + k % 50)) for k in range(900)] + [(None, "big", None), (901, "big", ""), (902, "small", " \n")]
    got = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()
    assert len(got) == len(rows) and {r["size"] for r in got if r.doc_id in (None, 901, 902)} == {0}
    for source in ("big", "small", None):
        own = [r for r in got if r.source == source]
        assert own[0].source_size == sum(r["size"] for r in own) and max(r.copies for r in own) <= 3
        assert abs(sum(r["size"] * r.copies for r in own) - own[0].target) <= 0.01 * own[0].target


def test_pipeline_stage_mixes_texts_without_words(spark):
    rows = [(k, "web", "en", prose(k, 30)) for k in range(20)] + [(20, "web", "en", ""), (21, "blank", "en", " "), (22, "blank", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, text string")
    got = corpus_pipeline.mix_to_weights(spark, docs, "").collect()
    assert {r.doc_id for r in got} >= set(range(20)) and set(map(tuple, got)) <= set(rows)


def test_best_branch_is_written_and_read_back(spark):
    said = "</s>[INST] <|end|> <\\|end|> ok"  # made up to test the escaping
    rows = [(1, 1, None, "user", "hi", 0.0), (1, 2, 1, "assistant", "low", 0.1), (1, 3, 1, "assistant", said, 0.9), (1, 4, 3, None, None, None), (2, 1, None, "user", "alone", None)]
    formatted = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, node long, parent long, role string, text string, score double"))
    got = {r.conv_id: r for r in chat.read_transcripts(formatted).collect()}
    assert [tuple(t) for t in got[1].turns] == [("user", "hi"), ("assistant", said), ("", "")] and got[1].trained == [said]
    assert "</s>" not in got[1].formatted and [tuple(t) for t in got[2].turns] == [("user", "alone")]


def test_contexts_reveal_more_identifiers(spark):
    # Made-up phone and card numbers.
    rows = [(k, f"note{k} my phone is +1 555 010 {k:04} thanks") for k in range(20)] + [(90, "well my phone is 0555-77001 thanks"), (91, "order 0555-99001 went"), (92, None), (93, "4111 1111 1111 1111 a.b@c.example 1.2.3.256")]
    got = {r.doc_id: r for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[90].spans == "phone:17:27" and got[90].n_phone == 0 and got[91].spans == got[92].spans == ""
    assert got[93].spans == "card:0:19,email:20:33" and re.fullmatch("phone:.*", got[3].spans)


def test_contexts_reveal_other_spellings(spark):
    # Made-up phone numbers and addresses.
    rows = [(k, f"note{k} my phone is +1 555 010 {k:04} thanks, and please write to user{k}@mail.example today") for k in range(20)]
    found = ["030 12 34 56 78", "(555) 010-1234", "jane(at)example.org", "jo at mail dot example"]
    rows += [(90 + k, f"well {'please write to' if 'at' in v else 'my phone is'} {v}, thanks") for k, v in enumerate(found)] + [(99, "we met at noon in 2019 (at) home")]
    got = {r.doc_id: (r.text, r.spans) for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string").withColumn("copy", F.col("text")), "copy").collect()}
    for k, value in enumerate(found):
        text, spans = got[90 + k]
        assert spans == f"{'email' if 'at' in value else 'phone'}:{text.index(value)}:{text.index(value) + len(value)}"
    assert got[99][1] == ""


def test_identifiers_are_sought_until_none_is_new(spark):
    # Made-up values: those of each pattern are known only once the pattern before it is trusted.
    seen = [("phone" if step == 0 else None, f"{step}-{k}", [f"{step}{k % 2} _", f"{step + 1}0 _", f"{step + 1}1 _"]) for step in range(7) for k in range(6)]
    got = personal_data.discovered(spark.createDataFrame(seen, "kind string, value string, patterns array<string>"))
    assert {r.value for r in got.where("kind = 'phone'").collect()} == {v for kind, v, _ in seen if kind is None}
