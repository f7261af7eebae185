"""Toxic spans by a linear-chain conditional random field.

Labels are given for whole documents, so the tokens' labels are made first: in toxic
documents, the words and word beginnings that occur there far more often than chance allows.
The field learns to tag such tokens from their spelling and neighbours. Forward-backward
marginals of all tokens then sum up to a document's score and name the offending offsets."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epicube.llm.texts import LETTERS_AND_DIGITS, append, fold, read_table, slices, split_words, with_columns

#: The labelled sample that is learned from: documents, and characters in each at most.
SAMPLE_DOCUMENTS, SAMPLE_CHARACTERS = 6_000, 100_000
#: Tokens that are decoded one after another while all runs of this length go side by side.
RUN = 256
#: Bytes of text whose tokens are held at once.
TEXTS = 1 << 20
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: What is seen of a word: itself, its beginnings and its end; and the words beside it.
VIEWS = (lambda w: w, *(lambda w, n=n: pc.utf8_slice_codeunits(w, 0, n) for n in (4, 5)), lambda w: pc.utf8_slice_codeunits(w, -4, None), lambda w: w, lambda w: w)
NEIGHBOURS = (0, 0, 0, 0, -1, 1)


def chain(emissions: np.ndarray, transition: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Forward messages of chains laid end to end: for each token the share of the toxic label
    given all before it. ``first`` marks where chains begin, ``emissions`` has the weight of the
    toxic label against one. Runs of tokens are reduced to one matrix each, the matrices
    chained, and the runs filled in, all runs side by side."""
    runs = -(-len(emissions) // RUN)

    def side_by_side(values: np.ndarray) -> np.ndarray:
        full = np.ones(runs * RUN)
        full[: len(values)] = values
        return np.ascontiguousarray(full.reshape(runs, RUN).T)

    # Weights of a step from the clean and from the toxic label, each to the clean and to the toxic one.
    clean, toxic = ((side_by_side(np.where(first, 1.0, row[0])), side_by_side(np.where(first, 1.0, row[1]) * emissions)) for row in transition)
    a, b, c, d = np.ones(runs), np.zeros(runs), np.zeros(runs), np.ones(runs)
    for k in range(RUN):
        a, b, c, d = a * clean[0][k] + b * toxic[0][k], a * clean[1][k] + b * toxic[1][k], c * clean[0][k] + d * toxic[0][k], c * clean[1][k] + d * toxic[1][k]
        size = 1 / (a + b + c + d)
        a, b, c, d = a * size, b * size, c * size, d * size
    begins, share = np.empty(runs), 0.5
    for k, (w, x, y, z) in enumerate(zip(a.tolist(), b.tolist(), c.tolist(), d.tolist())):
        begins[k] = share
        low, high = (1 - share) * w + share * y, (1 - share) * x + share * z
        share = high / (low + high)
    out, share = np.empty((RUN, runs)), begins
    for k in range(RUN):
        low = (1 - share) * clean[0][k] + share * toxic[0][k]
        high = (1 - share) * clean[1][k] + share * toxic[1][k]
        share = high / (low + high)
        out[k] = share
    return out.T.reshape(-1)[: len(emissions)]


def marginals(scores: np.ndarray, transition: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Probability that each token is toxic, with the forward messages and what the tokens after
    each one say about it."""
    if not len(scores):
        return np.zeros(0), np.zeros((0, 2)), np.zeros((0, 2))
    emissions = np.exp(np.clip(scores, -30, 30))
    first, last = np.zeros(len(scores), bool), np.zeros(len(scores), bool)
    filled = np.flatnonzero(np.diff(bounds))
    first[bounds[filled]] = True
    last[bounds[filled + 1] - 1] = True
    forward = chain(emissions, transition, first)
    backward = chain(emissions[::-1], transition.T, last[::-1])[::-1]
    after = np.full((len(scores), 2), 0.5)
    after[:-1] = np.stack([1 - backward[1:], backward[1:]], axis=1) @ transition.T
    after[last] = 0.5
    toxic, clean = forward * after[:, 1], (1 - forward) * after[:, 0]
    return toxic / (toxic + clean), np.stack([1 - forward, forward], axis=1), after


@dataclass
class Model:
    """Weights by view of a word, transitions between labels, and how marginals make a score."""

    names: list[pa.Array]
    weights: list[np.ndarray]
    bias: float
    transition: np.ndarray
    summary: np.ndarray

    def token_scores(self, words: pa.Array, bounds: np.ndarray) -> np.ndarray:
        coded = words.dictionary_encode()
        codes, own = coded.indices.to_numpy(), pc.utf8_lower(coded.dictionary)
        out = np.full(len(codes), self.bias)
        return add_views(out, codes, bounds, [known_weights(view(own), n, w) for view, n, w in zip(VIEWS, self.names, self.weights)])

    def tag(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each token's probability, the texts' bounds in it, and the texts' scores."""
        words, bounds = split_words(texts, LETTERS_AND_DIGITS)
        toxic = marginals(self.token_scores(words, bounds), self.transition, bounds)[0]
        return toxic, bounds, 1 / (1 + np.exp(-document_features(toxic, bounds) @ self.summary))


def known_weights(values: pa.Array, names: pa.Array, weights: np.ndarray) -> np.ndarray:
    place = pc.fill_null(pc.index_in(values, value_set=names), len(names)).to_numpy(zero_copy_only=False)
    return np.append(weights, 0.0)[place]


def add_views(out: np.ndarray, codes: np.ndarray, bounds: np.ndarray, views: list[np.ndarray]) -> np.ndarray:
    """Add each token's weights to ``out``, those of neighbours only within its text."""
    edge = np.zeros(len(codes) + 1, bool)
    edge[bounds] = True
    for step, weights in zip(NEIGHBOURS, views):
        own = weights[codes]
        if step == 0:
            out += own
        elif step < 0:
            out[1:] += np.where(edge[1:-1], 0, own[:-1])
        else:
            out[:-1] += np.where(edge[1:-1], 0, own[1:])
    return out


def document_features(toxic: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each text: one, its likeliest token, and its expected number of toxic tokens (log)."""
    sums = np.concatenate([[0], np.cumsum(toxic)])
    most, filled = np.zeros(len(bounds) - 1), np.flatnonzero(np.diff(bounds))
    if len(filled):
        most[filled] = np.maximum.reduceat(toxic, bounds[filled])
    return np.stack([np.ones(len(most)), most, np.log1p(np.maximum(0, sums[bounds[1:]] - sums[bounds[:-1]]))], axis=1)


def suspicious(row: np.ndarray, codes: np.ndarray, size: int, toxic: np.ndarray) -> np.ndarray:
    """Which of the values ``codes`` occur in toxic documents more often than chance allows, by
    the likelihood ratio of their document counts against the number of values tried."""
    pairs = np.unique(codes.astype(np.int64) * len(toxic) + row)
    value, label = pairs // len(toxic), toxic[pairs % len(toxic)]
    all_, bad = np.bincount(value, minlength=size), np.bincount(value, label, size)
    base = min(max(toxic.mean(), 1e-6), 1 - 1e-6)
    share = np.clip(bad / np.maximum(all_, 1), 1e-9, 1 - 1e-9)
    gain = all_ * (share * np.log(share / base) + (1 - share) * np.log((1 - share) / (1 - base)))
    return (share > 0.8) & (gain > math.log(max(size, 2)) + 1)


def in_parts(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts in runs of about a megabyte, which bounds the memory their tokens take."""
    for part in slices(iter([pa.RecordBatch.from_arrays([texts], names=["text"])]), "text", TEXTS):
        yield part.column("text")


def words_by_text(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words, and the pairs (word, text) that occur, as positions in both."""
    known, codes, rows, before, seen = [], [], [], 0, 0
    for part in in_parts(texts):
        words, bounds = split_words(part, LETTERS_AND_DIGITS)
        coded = words.dictionary_encode()
        pairs = np.unique(coded.indices.to_numpy().astype(np.int64) * len(part) + np.repeat(np.arange(len(part)), np.diff(bounds)))
        known.append(pc.utf8_lower(coded.dictionary))
        codes.append((pairs // len(part) + seen).astype(np.int32))
        rows.append((pairs % len(part) + before).astype(np.int32))
        before, seen = before + len(part), seen + len(coded.dictionary)
    if not known:
        return pa.array([], pa.string()), np.zeros(0, np.int32), np.zeros(0, np.int32)
    own = pa.concat_arrays(known).dictionary_encode()
    return own.dictionary, own.indices.to_numpy()[np.concatenate(codes)], np.concatenate(rows)


def marked_words(texts: pa.Array, toxic: np.ndarray) -> pa.Array:
    """Words that count as toxic in toxic texts, for themselves or for how they begin or end."""
    own, codes, row = words_by_text(texts)
    marked = np.zeros(len(own), bool)
    for view in VIEWS[:4]:
        values = view(own).dictionary_encode()
        marked |= suspicious(row, values.indices.to_numpy()[codes], len(values.dictionary), toxic)[values.indices.to_numpy()]
    return own.filter(pa.array(marked))


def train(texts: pa.Array | list[str], toxic: np.ndarray, rounds: int = 25) -> Model:
    """Fit the field and the summary on whole texts and their labels (0 or 1). The summary sees
    all texts; the field the toxic ones and about as many clean ones."""
    given, given_toxic = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string()), toxic
    marked = marked_words(given, toxic)
    chosen = np.flatnonzero((toxic > 0) | (np.arange(len(toxic)) % max(1, int((toxic == 0).sum() / max(1, toxic.sum()))) == 0))
    texts, toxic = given.take(pa.array(chosen)), toxic[chosen]
    words, bounds = split_words(texts, LETTERS_AND_DIGITS)
    coded = words.dictionary_encode()
    own, codes = pc.utf8_lower(coded.dictionary), coded.indices.to_numpy()
    row = np.repeat(np.arange(len(texts)), np.diff(bounds))
    views = [view(own).dictionary_encode() for view in VIEWS]
    labels = pc.is_in(own, value_set=marked).to_numpy(zero_copy_only=False)[codes] & (toxic[row] > 0)
    weights = [np.zeros(len(v.dictionary)) for v in views]
    pace = [np.full(len(v.dictionary), 1e-2) for v in views]
    bias, bias_pace, transition = -4.0, 1e-2, np.array([[1.0, 1.0], [1.0, 1.0]])
    inside = np.ones(len(codes), bool)
    inside[bounds[:-1][np.diff(bounds) > 0]] = False
    pairs = np.bincount((labels[:-1] * 2 + labels[1:])[inside[1:]], minlength=4).reshape(2, 2) if len(codes) else np.zeros((2, 2))
    for _ in range(rounds if len(codes) else 0):
        scores = add_views(np.full(len(codes), bias), codes, bounds, [w[v.indices.to_numpy()] for w, v in zip(weights, views)])
        found, forward, after = marginals(scores, transition, bounds)
        slope = labels - found
        for k, (view, step) in enumerate(zip(views, NEIGHBOURS)):
            if step == 0:
                at, part = codes, slope
            else:
                at, part = (codes[:-1], slope[1:] * inside[1:]) if step < 0 else (codes[1:], slope[:-1] * inside[1:])
            gradient = np.bincount(view.indices.to_numpy()[at], part, len(view.dictionary)) - 0.1 * weights[k]
            pace[k] += gradient**2
            weights[k] += 0.5 * gradient / np.sqrt(pace[k])
        bias_pace += slope.sum() ** 2
        bias += 0.5 * slope.sum() / math.sqrt(bias_pace)
        emissions = np.stack([np.ones(len(scores)), np.exp(np.clip(scores, -30, 30))], axis=1)
        joint = forward[:-1, :, None] * transition * (emissions * after)[1:, None, :]
        joint = (joint / joint.sum(axis=(1, 2), keepdims=True))[inside[1:]].sum(axis=0)
        transition = transition * np.sqrt((pairs + 1) / (joint + 1)).clip(0.5, 2)
        transition = transition / transition[0, 0]
    heavy = [np.flatnonzero(np.abs(w) > 0.05) for w in weights]
    model = Model([v.dictionary.take(pa.array(h)) for v, h in zip(views, heavy)], [w[h] for w, h in zip(weights, heavy)], bias, transition, np.zeros(3))
    features = [document_features(*model.tag(part)[:2]) for part in in_parts(given)]
    model.summary = logistic(np.concatenate([np.zeros((0, 3)), *features]), given_toxic)
    return model


def logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 0.5) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method; the first feature is constant."""
    weights, shrink = np.zeros(features.shape[1]), np.diag([1e-3, *[ridge] * (features.shape[1] - 1)])
    for _ in range(30):
        p = 1 / (1 + np.exp(-features @ weights))
        curve = (features * (p * (1 - p))[:, None]).T @ features + shrink
        weights = weights + np.linalg.solve(curve, features.T @ (labels - p) - shrink @ weights).clip(-2, 2)
    return weights


def labelled_sample(docs: DataFrame, labels: DataFrame, doc_id: str, text: str) -> tuple[pa.Array, np.ndarray]:
    """Up to about SAMPLE_DOCUMENTS whole texts with their labels, drawn by a hash of the id."""
    known = labels.where("toxic is not null").groupBy(F.col(doc_id).alias("labelled_id")).agg(F.max("toxic").alias("toxic"))
    rate = SAMPLE_DOCUMENTS / max(SAMPLE_DOCUMENTS, known.count())
    drawn = known.where(F.pmod(F.xxhash64("labelled_id"), F.lit(1 << 20)) < int(rate * (1 << 20)))
    rows = docs.select(F.col(doc_id).alias("labelled_id"), F.col(text).alias("text")).where(F.length(text) <= SAMPLE_CHARACTERS)
    # The drawn labels number about SAMPLE_DOCUMENTS at any size of the table.
    both = rows.join(F.broadcast(drawn), "labelled_id").select("text", "toxic").toArrow()
    return pa.concat_arrays([pa.array([], pa.string()), *(c.cast(pa.string()) for c in both.column("text").chunks)]), both.column("toxic").to_numpy().astype(np.float64)


def score_toxicity(docs: DataFrame, model: Model, text: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with score (0 to 1), predicted (1 from 0.5 on) and toxic_spans, the [start, end)
    code points of tokens that are likelier toxic than not. Null and empty texts get the score
    of a text without toxic tokens. Input columns with the names of the added ones are replaced."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text, TEXTS):
            toxic, bounds, scores = model.tag(batch.column(text))
            spans: list[list[dict[str, int]]] = [[] for _ in range(batch.num_rows)]
            for row in np.unique(np.searchsorted(bounds, np.flatnonzero(toxic >= 0.5), "right") - 1):
                found = WORD.finditer(batch.column(text)[row].as_py())
                spans[row] = [{"start": m.start(), "end": m.end()} for m, p in zip(found, toxic[bounds[row] : bounds[row + 1]]) if p >= 0.5]
            rest = batch if keep_text else batch.select([n for n in batch.schema.names if n != text])
            yield append(rest, {
                "score": pa.array(scores), "predicted": pa.array((scores >= 0.5).astype(np.int32)),
                "toxic_spans": pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))})

    rest = docs if keep_text else docs.drop(text)
    return docs.mapInArrow(score, with_columns(rest, "score double, predicted int, toxic_spans array<struct<start:int,end:int>>"))


def learn_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", folds: int = 5) -> Model:
    """A model learned from a bounded sample of the labelled documents outside fold 0."""
    return train(*labelled_sample(docs, labels.where(fold(doc_id, folds) != 0), doc_id, text))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted, toxic_spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = learn_toxicity(docs, read_table(spark, data_dir, "labels"))
    return score_toxicity(docs.withColumn("held_out", fold("doc_id", 5) == 0), model, keep_text=False)
