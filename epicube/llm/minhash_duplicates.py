"""Near-duplicate documents by MinHash, with tables made from pairs of hash collections.

A document is the set of its word shingles. Two small collections of minhashes each give a few
sub-keys, and every pair of sub-keys, one from each collection, is the key of a table: 2 x 12
sub-keys of three minhashes make 144 tables of six, for which separate tables would take 864
minhashes instead of 72. Sets that meet in a table are candidates, and full sets confirm them.

Equal sets are searched once. Sets are brought together by the sub-key of the first collection,
and large buckets are cut into blocks that are compared two at a time, so memory follows the
block and not the bucket."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epicube.llm.near_duplicates import connected
from epicube.llm.texts import BETWEEN_WHITE_SPACE, kept, read_table, slices, span_hashes, split_words, text_bytes

#: Sub-keys of each collection, minhashes in a sub-key, sets in a block.
KEYS, DEPTH, BLOCK = 12, 3, 512
MINHASHES = 2 * KEYS * DEPTH
#: Share of true links at the least similarity that the count of equal minhashes may lose.
LOST = 1e-8
_DRAWS = np.random.default_rng(20).integers(1, 2**63, (2, MINHASHES)).astype(np.uint64)


def shingle_sets(texts: pa.Array, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the different shingles of each text, and where each text's begin. A text
    of fewer words has all of them as one shingle; one without words has none."""
    words, first = split_words(texts, BETWEEN_WHITE_SPACE)
    data, starts = text_bytes(words)
    hashes = span_hashes(data, starts[:-1], np.diff(starts))
    many = np.diff(first)
    runs = np.where(many > 0, np.maximum(many - size + 1, 1), 0)
    owner = np.repeat(np.arange(len(many)), runs)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(runs) - runs, runs) + first[owner]
    shingles = np.zeros(len(owner), np.uint64)
    for k in range(size):
        inside = at + k < first[owner + 1]
        mixed = (shingles ^ hashes[np.minimum(at + k, max(len(hashes) - 1, 0))]) * np.uint64(0x9FB21C651E98DF25)
        shingles = np.where(inside, mixed ^ mixed >> np.uint64(32), shingles)
    order = np.lexsort((shingles, owner))
    shingles, owner = shingles[order], owner[order]
    new = np.ones(len(owner), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    return shingles[new], np.searchsorted(owner[new], np.arange(len(many) + 1))


def minhashes(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """16 bits of each of the minhashes of sets that are not empty."""
    out = np.zeros((len(bounds) - 1, MINHASHES), "<u2")
    if len(out):
        for k, (salt, factor) in enumerate(_DRAWS.T):
            least = np.minimum.reduceat((shingles ^ salt) * (factor | np.uint64(1)), bounds[:-1])
            out[:, k] = least * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(48)
    return out


def least_equal(percent: int) -> int:
    """Equal minhashes that two sets of that similarity have at least, but for ``LOST`` of them."""
    p, below = percent / 100, 0.0
    for equal in range(MINHASHES + 1):
        below += comb(MINHASHES, equal) * p**equal * (1 - p) ** (MINHASHES - equal)
        if below > LOST:
            return equal
    return MINHASHES


def whole_groups(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The batches cut anew so that rows with equal ``column``, which come in a row, stay together."""
    rest = None
    for batch in batches:
        batch = batch if rest is None else pa.concat_batches([rest, batch])
        others = np.flatnonzero(batch.column(column).to_numpy() != batch.column(column)[-1].as_py()) if batch.num_rows else []
        cut = int(others[-1]) + 1 if len(others) else 0
        if cut:
            yield batch.slice(0, cut)
        rest = batch.slice(cut)
    if rest is not None and rest.num_rows:
        yield rest


def runs_of(groups: np.ndarray) -> np.ndarray:
    """Where runs of equal values begin, and the end of the last."""
    return np.concatenate([[0], np.flatnonzero(groups[1:] != groups[:-1]) + 1, [len(groups)]])


def document_sets(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, text_hash, n_shingles, set_key (null without shingles) and sketch of each row."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            shingles, bounds = shingle_sets(batch.column("text"), size)
            many = np.diff(bounds)
            some = np.flatnonzero(many)
            sketches = np.zeros((len(many), MINHASHES), "<u2")
            sketches[some] = minhashes(shingles, np.append(bounds[some], len(shingles)))
            keys = [hashlib.blake2b(shingles[a:b].tobytes(), digest_size=16).digest() if b > a else None for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(many, pa.int64()), pa.array(keys, pa.binary()), pa.array([s.tobytes() for s in sketches], pa.binary())],
                names=["doc_id", "text_hash", "n_shingles", "set_key", "sketch"])

    return docs.mapInArrow(sketch, "doc_id long, text_hash long, n_shingles long, set_key binary, sketch binary")


def bucket_blocks(sets: DataFrame) -> DataFrame:
    """Sets (node, sketch) that share a sub-key of the first collection with others: node,
    sub_key (its number), block (one pair of blocks of one bucket) and second, whether the set
    is in the pair's second block."""
    width = 2 * DEPTH
    sub_keys = F.transform(F.sequence(F.lit(0), F.lit(KEYS - 1)), lambda k: F.xxhash64(k, F.substring(F.col("sketch"), k * width + 1, F.lit(width))))
    keys = sets.select("node", F.posexplode(sub_keys).alias("sub_key", "bucket"))
    shared = keys.groupBy("bucket").count().where("count > 1")
    parts = F.ceil(F.col("count") / BLOCK)
    rows = keys.join(shared, "bucket").withColumn("parts", parts).withColumn("own", F.pmod(F.xxhash64("node"), "parts"))
    paired = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    return paired.select("node", "sub_key", F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("block"), F.expr("own > other").alias("second"), F.expr("own = other").alias("alone"))


def candidates(sets: DataFrame, percent: int) -> DataFrame:
    """Sets that meet in a table and whose minhashes allow the similarity: block, node, and
    partners, the other nodes of the block to compare it with."""
    enough = least_equal(percent)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches, "block"):
            block, node = batch.column("block").to_numpy(), batch.column("node").to_numpy()
            second, sub_key, many = (batch.column(n).to_numpy(zero_copy_only=False) for n in ("second", "sub_key", "n_shingles"))
            alone = batch.column("alone").to_numpy(zero_copy_only=False)
            sketches = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), "<u2").reshape(-1, MINHASHES)
            bounds = runs_of(block)
            ends = np.repeat(bounds[1:], np.diff(bounds))
            lefts, rights, row, step = [], [], np.arange(len(block)), 1
            while len(row := row[row + step < ends[row]]):
                a, b = row, row + step
                fits = (second[a] != second[b]) | alone[a] & alone[b]
                fits &= 100 * np.minimum(many[a], many[b]) >= percent * np.maximum(many[a], many[b])
                a, b = a[fits], b[fits]
                equal = sketches[a] == sketches[b]
                shared = equal.reshape(-1, 2, KEYS, DEPTH).all(3)
                # A pair that shares several sub-keys of the first collection counts under the first.
                good = (equal.sum(1) >= enough) & shared[:, 1].any(1) & (shared[:, 0].argmax(1) == sub_key[a]) & shared[:, 0].any(1)
                lefts.append(a[good])
                rights.append(b[good])
                step += 1
            left, right = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (lefts, rights))
            order = np.argsort(left, kind="stable")
            left, right = left[order], right[order]
            used = np.unique(np.concatenate([left, right]))
            offsets = np.searchsorted(left, np.append(used, len(block)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(block[used]), pa.array(node[used]), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(node[right]))], names=["block", "node", "partners"])

    rows = bucket_blocks(sets).join(sets.select("node", "sketch", "n_shingles"), "node")
    return rows.repartition("block").sortWithinPartitions("block").mapInArrow(meet, "block long, node long, partners array<long>")


def confirmed(members: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between sets of the given similarity, from candidates with their full ``shingles``.
    Within a block, pairs that other links connect already are left out."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches, "block"):
            bounds, links = runs_of(batch.column("block").to_numpy()), []
            for a, b in zip(bounds, bounds[1:]):
                own = batch.slice(a, b - a)
                sets = {n: np.frombuffer(s.as_buffer(), "<u8") for n, s in zip(own.column("node").to_pylist(), own.column("shingles"))}
                nodes = np.array(sorted(sets))
                group = np.arange(len(nodes))
                for node, partners in zip(own.column("node").to_pylist(), own.column("partners")):
                    me = np.searchsorted(nodes, node)
                    others = np.searchsorted(nodes, partners.values.to_numpy())
                    others = others[group[others] != group[me]]
                    if not len(others):
                        continue
                    mine, theirs = sets[node], [sets[n] for n in nodes[others]]
                    sizes, flat = np.array([len(t) for t in theirs]), np.concatenate(theirs)
                    found = mine[np.minimum(np.searchsorted(mine, flat), len(mine) - 1)] == flat
                    both = np.add.reduceat(found, np.cumsum(sizes) - sizes, dtype=np.int64)
                    linked = others[100 * both >= percent * (len(mine) + sizes - both)]
                    _, one_each = np.unique(group[linked], return_index=True)
                    links += [(node, int(nodes[k])) for k in linked[one_each]]
                    group[np.isin(group, group[linked])] = group[me]
            yield pa.RecordBatch.from_arrays([pa.array([x for x, _ in links], pa.int64()), pa.array([y for _, y in links], pa.int64())], names=["a", "b"])

    return members.repartition("block").sortWithinPartitions("block").mapInArrow(compare, "a long, b long")


def minhash_groups(docs: DataFrame, percent: int = 85, size: int = 5, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows of ``docs`` as doc_id, n_shingles and component_id, the smallest doc_id reachable over
    documents whose sets of shingles have at least ``percent`` of their union in common.

    A link at exactly that similarity is missed about once in 50,000 pairs, others less often.
    Null texts and texts without words are linked with nothing, so their component is their own
    id. Repeated rows stay. Null ids are in no component_id unless the whole component has none.
    Other columns play no part."""
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("text_hash"))
    own = kept(document_sets(texts, size), "document-sets")
    alike = own.where("set_key is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("least"), F.min(F.struct("doc_id", "text_hash")).alias("example"), F.first("sketch").alias("sketch"), F.first("n_shingles").alias("n_shingles"))
    sets = kept(alike.withColumn("node", F.monotonically_increasing_id()), "distinct-sets")
    members = kept(candidates(sets, percent), "minhash-candidates")

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            values, bounds = shingle_sets(batch.column("text"), size)
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array([values[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())], names=["node", "shingles"])

    examples = members.select("node").distinct().join(sets, "node").select("node", F.col("example.doc_id").alias("example_id"), F.col("example.text_hash").alias("example_text"))
    found = texts.join(examples, F.col("doc_id").eqNullSafe(F.col("example_id")) & (F.col("text_hash") == F.col("example_text")))
    full = found.select("node", "text").mapInArrow(shingles, "node long, shingles binary")
    roots = connected(kept(confirmed(members.join(full, "node"), percent), "minhash-links"))
    rooted = sets.join(roots, "node", "left").select("set_key", "least", F.coalesce("root", "node").alias("root"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "root").select("set_key", "component_id")
    return own.join(kept(named, "minhash-groups"), "set_key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def minhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their five-word shingles: doc_id, n_shingles,
    component_id, and kept, which marks the one document of each group to keep."""
    groups = minhash_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("kept", F.coalesce(F.expr("doc_id = component_id"), F.lit(False)))
