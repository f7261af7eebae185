"""Probability of texts by online logistic context mixing.

Each word is a leaf of a binary tree, reached by yes-or-no decisions, fewer for more frequent
words. Several predictors look each decision up under a hashed context: the place in the tree, the
last very common word, the word before, the two before. A mixer adds their predictions on the
logistic scale with weights gated by the depth and by how much the longer contexts have seen, and a
last table refines the result. Rare words share a leaf and are spelled, where each different
spelling is priced by its letters.

Mixer and refinement learn online in one pass over all training texts: every task updates its own
weights from one run of texts to the next, and the tasks' weights are averaged. While a word is
learned from, its own count is taken away, so that the weights suit texts that were never seen.
All decisions together give the text's probability and its bits per byte."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epicube.llm.texts import BETWEEN_WHITE_SPACE, fold, kept, read_table, slices, split_words, text_bytes
from epicube.llm.token_files import code_lengths, code_words

#: Common words, which have leaves of their own, and the least count of one; words that serve as gist.
COMMON, LEAST, GIST = 1 << 18, 8, 64
#: Longest path in the tree of words, and decisions in a row whose slots lie side by side.
LONGEST, NEAR = 20, 4
#: Predictors, slots of each (a power of two), and slots that travel together.
PREDICTORS, SLOTS, CHUNK = 4, 1 << 20, 1 << 15
#: Bytes of text whose words are looked up at once, and tokens that are decided at once.
TEXTS, STEP = 1 << 21, 1 << 15
END = "\n"
#: Sightings that tell a context's classes apart, gates, and places of the refinement in each gate.
SEEN, GATES, PLACES = (1, 4, 32), 16 * LONGEST, 49
FIRST_WEIGHTS = (0.3, 0.3, 0.2, 0.2)
#: Decisions that the first weights and the straight refinement are worth.
TRUST = 64.0


class Spelling:
    """Prices of words by their letters, each given up to ``ORDERS - 1`` before it. One hashed table
    has the counts of all contexts and of the letters after them; the longer a context, the less
    often it was seen, and the more the next shorter one decides."""

    SIZE, ORDERS, TRUST = 1 << 22, 5, 8.0

    def __init__(self, counts: np.ndarray) -> None:
        self.counts = counts

    @classmethod
    def slots(cls, words: pa.Array) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
        """Slots of each letter's context and of the letter after it, by order, and where words begin.
        A space closes each word."""
        data, starts = text_bytes(pc.binary_join_element_wise(words, "", " "))
        letter = data[: starts[-1]].astype(np.uint64)
        first, place = np.repeat(starts[:-1], np.diff(starts)), np.arange(len(letter))
        slot = lambda value: (mixed(value) >> np.uint64(24)).astype(np.int64) & (cls.SIZE - 1)
        context, out = np.zeros(len(letter), np.uint64), []
        for order in range(cls.ORDERS):
            if order:
                context = context << np.uint64(9) | np.where(place - order >= first, np.roll(letter, order), 0).astype(np.uint64) + np.uint64(1)
            out.append((slot(context << np.uint64(9)), slot((context << np.uint64(9)) + letter + np.uint64(1))))
        return out, starts

    @classmethod
    def count(cls, words: pa.Array) -> np.ndarray:
        return sum((np.bincount(s, minlength=cls.SIZE) for pair in cls.slots(words)[0] for s in pair), np.zeros(cls.SIZE, np.int64)).astype(np.uint32)

    def prices(self, words: pa.Array) -> np.ndarray:
        """Natural logarithm of each word's probability among all spellings."""
        slots, starts = self.slots(words)
        chance = np.full(starts[-1], 1 / 256)
        for context, letter in slots:
            chance = (self.counts[letter] + self.TRUST * chance) / (self.counts[context] + self.TRUST)
        # Shared slots can make a letter look likelier than certain.
        return np.diff(np.concatenate([[0.0], np.cumsum(np.log(chance.clip(1e-9, 1)))])[starts])


@dataclass
class Tree:
    """Common words and, as last leaf, all rare ones: the decisions on the way to each leaf, as the
    first ``depth`` of the ``LONGEST`` bits of ``path``."""

    words: pa.Array
    path: np.ndarray
    depth: np.ndarray

    @staticmethod
    def of(words: pa.Array, counts: np.ndarray, rare: int) -> Tree:
        weights = np.maximum(np.append(counts, rare), 1).astype(np.int64)
        lengths = code_lengths(weights, LONGEST)
        return Tree(words, code_words(lengths, LONGEST) << (LONGEST - lengths.astype(np.int64)), lengths)


def mixed(value: np.ndarray) -> np.ndarray:
    value = value * np.uint64(0x9E3779B97F4A7C15)
    return value ^ value >> np.uint64(31)


def tokens(tree: Tree, batches: Iterator[pa.RecordBatch], text: str) -> Iterator[tuple[pa.RecordBatch, pa.Array, np.ndarray, np.ndarray]]:
    """Runs of whole rows with their rare words, the texts' bounds among all tokens (the words and an
    end after each text), and the tokens' leaves. The end is the first common word."""
    for batch in slices(batches, text, TEXTS):
        words, bounds = split_words(batch.column(text), BETWEEN_WHITE_SPACE)
        leaf = pc.fill_null(pc.index_in(words, value_set=tree.words), len(tree.words)).to_numpy(zero_copy_only=False)
        rare = words.filter(pa.array(leaf == len(tree.words)))
        yield batch, rare, bounds + np.arange(len(bounds)), np.insert(leaf.astype(np.int64), bounds[1:], 0)


def steps(bounds: np.ndarray, leaf: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The tokens in runs of whole texts: the first token's place, the bounds and the leaves."""
    at = 0
    while at < len(bounds) - 1:
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + STEP, "right")) - 1)
        yield bounds[at], bounds[at : to + 1] - bounds[at], leaf[bounds[at] : bounds[to]]
        at = to


def contexts(bounds: np.ndarray, leaf: np.ndarray) -> list[np.ndarray]:
    """A hash of each predictor's context (but the first, which has none) for every token."""
    starts = np.repeat(bounds[:-1], np.diff(bounds))
    place, known = np.arange(len(leaf)), leaf + 1
    last = np.where(place > starts, np.roll(known, 1), 0)
    second = np.where(place > starts + 1, np.roll(known, 2), 0)
    gist_at = np.roll(np.maximum.accumulate(np.where(leaf < GIST, place, -1)), 1)
    gist = np.where((gist_at >= starts) & (place > starts), known[gist_at], 0)
    hashes = (mixed(x.astype(np.uint64) + np.uint64(k << 50)) for k, x in enumerate((gist, last, last << 20 | second), 1))
    return [(h >> np.uint64(24)).astype(np.int64) & (SLOTS - 1) for h in hashes]


def decisions(tree: Tree, bounds: np.ndarray, leaf: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, list[np.ndarray]]]:
    """For each depth of the tree: the tokens that get there, their bits, and the bits' slots.
    Tokens come by falling depth, so those of a level are the first ones of the level before."""
    depth = tree.depth[leaf]
    order = np.argsort(LONGEST - depth, kind="stable")
    path, hashes = tree.path[leaf[order]], [h[order] for h in contexts(bounds, leaf)]
    for level, many in enumerate(len(leaf) - np.cumsum(np.bincount(depth, minlength=LONGEST))[:LONGEST]):
        if not many:
            return
        path = path[:many]
        if level % NEAR == 0:
            node = ((path >> (LONGEST - level) | 1 << level) * 0x9E3779B1 >> 12) & (SLOTS - 1)
            first = [x & -(1 << NEAR) for x in (node, *(h[:many] ^ node for h in hashes))]
            cell = np.ones(many, np.int64)
        bit, cell = path >> (LONGEST - 1 - level) & 1, cell[:many]
        yield order[:many], bit, [x[:many] + cell for x in first]
        cell = cell * 2 + bit


def often(seen: np.ndarray) -> np.ndarray:
    """Class of a context by how often it was seen."""
    return sum((seen >= s).astype(np.int8) for s in SEEN)


def gates(level: int, one_word: np.ndarray, two_words: np.ndarray) -> np.ndarray:
    """Gate of each decision by its depth and the classes of the two longer contexts there."""
    return (one_word + 4 * two_words).astype(np.int64) + 16 * level


def stretch(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Logistic prediction of a 1 after so many zeros and ones."""
    return np.log((ones + np.float32(0.4)) / (zeros + np.float32(0.4)))


class Mixer:
    """Weights of the predictors by gate and the refinement of their sum, with what they learned from."""

    def __init__(self) -> None:
        self.weights = np.tile(np.array(FIRST_WEIGHTS), (GATES, 1))
        self.bend = np.full((GATES, PREDICTORS), TRUST)
        prior = 1 / (1 + np.exp(-np.tile(np.linspace(-12, 12, PLACES), (GATES, 1))))
        self.refined = TRUST * np.stack([1 - prior, prior], axis=2)

    def add(self, gate: np.ndarray, inputs: list[np.ndarray]) -> np.ndarray:
        return sum(w[gate] * x for w, x in zip(self.weights.T.astype(np.float32), inputs)).clip(-11.9, 11.9)

    def place(self, gate: np.ndarray, sums: np.ndarray) -> np.ndarray:
        return gate * PLACES + np.rint((sums + 12) * 2).astype(np.int64)

    def learn(self, gate: np.ndarray, inputs: list[np.ndarray], bit: np.ndarray) -> None:
        """One step towards what these decisions ask for; it gets shorter the more was learned."""
        sums = self.add(gate, inputs)
        self.refined += np.bincount(self.place(gate, sums) * 2 + bit, minlength=GATES * PLACES * 2).reshape(self.refined.shape)
        p = 1 / (1 + np.exp(-sums))
        wrong = bit.astype(np.float32) - p
        pull = np.stack([np.bincount(gate, wrong * x, GATES) for x in inputs], axis=1)
        unsure = p * (1 - p)
        self.bend += np.stack([np.bincount(gate, unsure * x * x, GATES) for x in inputs], axis=1)
        # Predictors mostly agree, so each takes its part of the step only.
        self.weights += pull / self.bend / PREDICTORS * 2

    def logits(self, gate: np.ndarray, inputs: list[np.ndarray]) -> np.ndarray:
        """Logistic prediction of each bit: the sum's, half way to its refinement."""
        sums = self.add(gate, inputs)
        return (sums + self.straightened[self.place(gate, sums)]) / 2

    def finish(self) -> None:
        self.straightened = np.log(self.refined[:, :, 1] / self.refined[:, :, 0]).astype(np.float32).reshape(-1)


def word_counts(docs: DataFrame) -> DataFrame:
    """Tokens of column ``text``, end tokens included, with their counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", TEXTS):
            found = split_words(batch.column("text"), BETWEEN_WHITE_SPACE)[0].value_counts()
            words, counts = pa.concat_arrays([found.field("values"), pa.array([END])]), pa.concat_arrays([found.field("counts"), pa.array([batch.num_rows], pa.int64())])
            yield pa.RecordBatch.from_arrays([words, counts], names=["word", "count"])

    return docs.select("text").mapInArrow(count, "word string, count long").groupBy("word").agg(F.sum("count").alias("count"))


def summed(rows: DataFrame, table: Callable[[Iterator[pa.RecordBatch]], np.ndarray], size: int) -> np.ndarray:
    """The sum of the tables of ``size`` counts that ``table`` makes of each task's rows. Chunks of
    the tables meet by number, so no task or machine holds more than one whole table."""
    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = table(batches)
        if total.any():
            for k in range(0, size, CHUNK):
                yield pa.RecordBatch.from_pydict({"chunk": pa.array([k // CHUNK], pa.int32()), "counts": pa.array([total[k : k + CHUNK].tobytes()], pa.binary())})

    def together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, counts in zip(batch.column("chunk").to_pylist(), batch.column("counts").to_pylist()):
                held[chunk] = held.get(chunk, 0) + np.frombuffer(counts, np.uint32).astype(np.float32)
        for chunk, counts in held.items():
            yield pa.RecordBatch.from_pydict({"chunk": pa.array([chunk], pa.int32()), "counts": pa.array([counts.tobytes()], pa.binary())})

    schema, out = "chunk int, counts binary", np.zeros(size, np.float32)
    for chunk, counts in rows.mapInArrow(own, schema).repartition("chunk").mapInArrow(together, schema).collect():
        out[chunk * CHUNK : (chunk + 1) * CHUNK] = np.frombuffer(counts, np.float32)
    return out


def bit_counts(docs: DataFrame, tree: Tree) -> np.ndarray:
    """How often each predictor's slots saw a 0 and a 1 in column ``text``."""
    shared = docs.sparkSession.sparkContext.broadcast(tree)

    def table(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        tree, total = shared.value, np.zeros((PREDICTORS, SLOTS * 2), np.uint32)
        for _, bounds, leaf in (step for _, _, *found in tokens(tree, batches, "text") for step in steps(*found)):
            for _, bit, slots in decisions(tree, bounds, leaf):
                for counts, slot in zip(total, slots):
                    np.add.at(counts, slot * 2 + bit, np.uint32(1))
        return total.reshape(-1)

    return summed(docs.select("text"), table, PREDICTORS * SLOTS * 2).reshape(PREDICTORS, SLOTS, 2)


def learn_spelling(counts: DataFrame) -> Spelling:
    """Spelling as learned from every different word, once each."""
    def table(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        return sum((Spelling.count(part.column("word")) for batch in batches for part in slices(iter([batch]), "word", 1 << 18)), np.zeros(Spelling.SIZE, np.uint32))

    return Spelling(summed(counts.select("word"), table, Spelling.SIZE))


def learn_mixer(docs: DataFrame, tree: Tree, counts: np.ndarray) -> Mixer:
    """A mixer that has learned from all of column ``text``. The tasks' weights are averaged by how
    much each gate learned there, and their refinements added up."""
    shared = docs.sparkSession.sparkContext.broadcast((tree, counts))

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (tree, counts), mixer, start = shared.value, Mixer(), Mixer()
        pairs = counts.view(np.complex64)[:, :, 0]  # zeros and ones of a slot as one value
        for _, bounds, leaf in (step for _, _, *found in tokens(tree, batches, "text") for step in steps(*found)):
            for level, (_, bit, slots) in enumerate(decisions(tree, bounds, leaf)):
                one = bit.astype(np.float32)
                both = [table[slot].view(np.float32).reshape(-1, 2) for table, slot in zip(pairs, slots)]
                seen = [(b[:, 0] - (1 - one), b[:, 1] - one) for b in both]
                mixer.learn(gates(level, often(sum(seen[2])), often(sum(seen[3]))), [stretch(*zeros_ones) for zeros_ones in seen], bit)
        learned = mixer.bend - start.bend
        sums = np.concatenate([x.reshape(-1) for x in (mixer.weights * learned, learned, mixer.refined - start.refined)])
        place = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(place, pa.int32()), pa.array(sums[place])], names=["place", "total"])

    start, size = Mixer(), GATES * PREDICTORS
    total = np.zeros(2 * size + GATES * PLACES * 2)
    for place, own_total in docs.select("text").mapInArrow(own, "place int, total double").groupBy("place").agg(F.sum("total")).collect():
        total[place] = own_total
    pulled, learned = total[: 2 * size].reshape(2, GATES, PREDICTORS)
    # Rounded, so that the order in which tasks were added up doesn't show.
    start.weights = ((start.weights * TRUST + pulled) / (TRUST + learned)).round(6)
    start.refined += total[2 * size :].reshape(start.refined.shape).round(3)
    start.finish()
    return start


def score_texts(docs: DataFrame, learned: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without ``text``, with n_tokens, n_known (tokens that ``learned`` has),
    train_tokens, base_score (log10 probability by add-one word counts), score (log10
    probability by the mixed model) and bits_per_byte.

    Null and empty texts are an end token alone. Every row of ``learned`` counts, repeated ones
    too. If nothing was learned, all words are unknown and spelled. Input columns with the names
    of the added ones are replaced."""
    spark = docs.sparkSession
    given = learned.select(F.col(text).alias("text"))
    counts = kept(word_counts(given), "word-counts")
    total, different, once = (x or 0 for x in counts.agg(F.sum("count"), F.count("*"), F.count_if(F.col("count") == 1)).first())
    texts = sum(r["count"] for r in counts.where(F.col("word") == END).collect())
    common = counts.where((F.col("count") >= LEAST) & (F.col("word") != END)).orderBy(F.desc("count"), "word").limit(COMMON).toArrow()
    common_counts = np.append(texts, common.column("count").to_numpy())
    rare_tokens = total - int(common_counts.sum())
    tree = Tree.of(pa.concat_arrays([pa.array([END]), *(c.cast(pa.string()) for c in common.column("word").chunks)]), common_counts, rare_tokens)
    seen = bit_counts(given, tree)
    mixer = learn_mixer(given, tree, seen)
    model = spark.sparkContext.broadcast((tree, learn_spelling(counts), mixer, stretch(seen[:, :, 0], seen[:, :, 1]), often(seen[2:].sum(axis=2))))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, spelling, mixer, stretched, classes = model.value
        known = np.append(np.log10(common_counts + 1.0), 0.0)
        for batch, words, bounds, leaf in tokens(tree, batches, text):
            against = np.ones(len(leaf))
            for first, *step in steps(bounds, leaf):
                for level, (here, bit, slots) in enumerate(decisions(tree, *step)):
                    logit = mixer.logits(gates(level, classes[0][slots[2]], classes[1][slots[3]]), [table[slot] for table, slot in zip(stretched, slots)])
                    against[here + first] *= 1 + np.exp(np.where(bit == 1, -logit, logit))
            value = -np.log(against)
            of = np.repeat(np.arange(batch.num_rows), np.diff(bounds))
            is_rare = leaf == len(tree.words)
            spelled = words.dictionary_encode()
            price = spelling.prices(spelled.dictionary)[spelled.indices.to_numpy()] if len(spelled) else np.zeros(0)
            starts = pa.array(np.concatenate([[0], np.cumsum(np.bincount(of[is_rare], minlength=batch.num_rows))]), pa.int32())
            rare = pa.StructArray.from_arrays([spelled.dictionary_decode(), pa.array(price.astype(np.float32))], names=["word", "price"])
            yield pa.RecordBatch.from_arrays([
                *(batch.column(n) for n in rest), pa.array(np.diff(bounds), pa.int64()), pa.array(np.bincount(of, known[leaf], batch.num_rows)), pa.array(np.bincount(of, value, batch.num_rows)),
                pc.fill_null(pc.binary_length(batch.column(text)), 0).cast(pa.int64()), pa.ListArray.from_arrays(starts, rare)],
                names=[*rest, "n_tokens", "known_score", "tree_score", "n_bytes", "rare_words"])

    added = ("n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte", "scored_row", "known_score", "tree_score", "n_bytes", "rare_words")
    own = docs.drop(*(c for c in added if c != text)).withColumn("scored_row", F.monotonically_increasing_id())
    rest = [c for c in own.columns if c != text]
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in own.select(*rest).schema)
    scored = kept(own.mapInArrow(score, f"{fields}, n_tokens long, known_score double, tree_score double, n_bytes long, rare_words array<struct<word: string, price: float>>"), "scored-texts")
    # Counts of the rare words are too many to send along; they are joined. A rare word is new as
    # often as those that came once were among the rare ones.
    words = scored.select("scored_row", F.inline("rare_words")).join(counts, "word", "left")
    new = (once + 1) / (rare_tokens + 2)
    share = F.coalesce("count", F.lit(0)) * F.lit((1 - new) / max(rare_tokens, 1)) + F.exp("price") * F.lit(new)
    rare = words.groupBy("scored_row").agg(
        F.count("count").alias("rare_known"), F.sum(F.log10(F.coalesce("count", F.lit(0)) + 1)).alias("rare_base"), F.sum(F.log10(share)).alias("rare_score"))
    n_known = F.col("n_tokens") - F.lit(int(texts == 0)) - F.size("rare_words") + F.coalesce("rare_known", F.lit(0))
    base = F.col("known_score") + F.coalesce("rare_base", F.lit(0.0)) - F.col("n_tokens") * F.log10(F.lit(float(total + different + 1)))
    result = F.col("tree_score") / float(np.log(10)) + F.coalesce("rare_score", F.lit(0.0))
    return scored.join(rare, "scored_row", "left").select(
        *(c for c in rest if c != "scored_row"), "n_tokens", n_known.cast("long").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"),
        result.alias("score"), (-result * float(np.log2(10)) / F.greatest("n_bytes", F.lit(1))).alias("bits_per_byte"))


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents by a model learned from those outside fold 2 of 7."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text").withColumn("held_out", fold("doc_id", 7) == 2)
    return score_texts(docs, docs.where(~F.col("held_out")))
