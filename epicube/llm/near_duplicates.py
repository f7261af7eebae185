"""Near-duplicate documents by SimHash.

A document's fingerprint has 64 bits, each the majority of that bit among the hashes of its
word shingles. Fingerprints that differ in few bits are found by multi-index hashing: each half is
the key of a table of its own, and fingerprints at two bits or fewer differ by at most one bit in
one of their halves. So each fingerprint looks up the values within one bit of its halves, and the
complete distance decides. Halves that very many fingerprints share would give too many pairs;
those who meet there are told apart by their whole fingerprints instead."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epicube.llm.texts import UPPER, WHITE, kept, read_table

BITS = 64
#: Fingerprints that may share a half before they are told apart by the whole.
SHARED = 1000


def shingle_hashes(text: str, words: int) -> Column:
    """XXH64 (seed 42) of each run of ``words`` lowered words, or of all words if fewer."""
    own = F.array_remove(F.split(F.translate(F.coalesce(F.col(text), F.lit("")), UPPER, UPPER.lower()), WHITE), "")
    runs = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("shingle_words") - (words - 1), F.lit(1))),
        lambda i: F.xxhash64(F.concat_ws(" ", *(F.get("shingle_words", i + (k - 1)) for k in range(words)))))
    return own, F.when(F.size("shingle_words") > 0, runs).otherwise(F.array().cast("array<bigint>"))


def majority_bits(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each run of hashes, the bits that are set in more than half of them."""
    rows, many = len(bounds) - 1, np.diff(bounds)
    row = np.repeat(np.arange(rows), many) * 256
    values = hashes.view(np.uint8).reshape(-1, 8)
    bits_of = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)
    out = np.zeros((rows, 8), np.uint8)
    for k in range(8):
        counts = np.bincount(row + values[:, k], minlength=rows * 256).reshape(rows, 256)
        out[:, k] = np.packbits(counts @ bits_of * 2 > many[:, None], axis=1)[:, 0]
    return out.view(np.int64)[:, 0]


def fingerprints(docs: DataFrame, text: str = "text", words: int = 3) -> DataFrame:
    """``docs`` without ``text``, with simhash (long) and text_hash. A text without words has
    fingerprint zero."""
    own, hashes = shingle_hashes(text, words)
    rest = [c for c in docs.columns if c not in (text, "simhash", "text_hash")]
    hashed = docs.withColumn("text_hash", F.xxhash64(text)).withColumn("shingle_words", own).select(*rest, "text_hash", hashes.alias("shingle_hashes"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                lists = batch.column("shingle_hashes")
                bounds = lists.offsets.to_numpy().astype(np.int64)
                simhash = majority_bits(np.ascontiguousarray(lists.flatten().to_numpy()), bounds - bounds[0])
                yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in rest), batch.column("text_hash"), pa.array(simhash)], names=[*rest, "text_hash", "simhash"])

    schema = hashed.drop("shingle_hashes").schema.add("simhash", "long")
    return hashed.mapInArrow(vote, schema)


def one_bit(bits: int) -> list[int]:
    """Zero and all integers of so many bits with a single one, as signed 64-bit integers."""
    return [0, *((1 << bit) - (1 << BITS if bit == BITS - 1 else 0) for bit in range(bits))]


def close_fingerprints(distinct: DataFrame, most_bits: int = 2) -> DataFrame:
    """Links (a, b) that connect all fingerprints of column ``simhash`` at ``most_bits`` (1 or 2)
    or fewer differing bits. Not every pair is listed."""
    if most_bits not in (1, 2):
        raise ValueError("fingerprints are searched at a distance of 1 or 2 bits")
    half = (1 << BITS // 2) - 1
    halves = F.array(F.col("simhash").bitwiseAND(F.lit(half)), F.shiftrightunsigned("simhash", BITS // 2))
    table = distinct.select("simhash", F.posexplode(halves).alias("half", "value"))
    ball = F.array(*(F.lit(x).cast("long") for x in one_bit(BITS // 2)))
    lookups = table.select(F.col("simhash").alias("a"), "half", "value", F.explode(ball).alias("flip")).select("a", "half", F.col("value").bitwiseXOR(F.col("flip")).alias("value"))
    crowded = kept(table.groupBy("half", "value").count().where(F.col("count") > SHARED).select("half", "value"), "crowded-halves")
    # Both sides hold many rows for each fingerprint, which Spark doesn't expect, so they are never broadcast.
    spread = table.join(crowded, ["half", "value"], "left_anti").withColumnRenamed("simhash", "b").hint("merge")
    found = lookups.join(spread, ["half", "value"])
    links = found.where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= most_bits)).select("a", "b")
    if crowded.isEmpty():
        return links.distinct()
    there = lookups.join(crowded, ["half", "value"], "left_semi").select(F.col("a").alias("simhash")).distinct()
    return links.union(close_in_crowd(there, most_bits)).distinct()


def close_in_crowd(distinct: DataFrame, most_bits: int) -> DataFrame:
    """The same without tables of halves: each fingerprint is entered under itself and all values one
    bit away. All that meet under one key are at most two bits apart, so for two bits they are
    linked to the least of them; for one bit they are linked to the key, if it is a fingerprint
    itself. Keys hold few different fingerprints, whatever the data."""
    keys = F.array(*(F.lit(x).cast("long") for x in one_bit(BITS)))
    probes = distinct.select("simhash", F.explode(keys).alias("flip")).select("simhash", F.col("simhash").bitwiseXOR(F.col("flip")).alias("key"))
    middle = F.min("simhash") if most_bits == 2 else F.max(F.when(F.col("simhash") == F.col("key"), F.col("key")))
    met = probes.groupBy("key").agg(middle.alias("a"), F.collect_set("simhash").alias("all")).where(F.size("all") > 1)
    pairs = met.select("a", F.explode("all").alias("b")).where("a < b")
    return pairs.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= most_bits)


def connected(links: DataFrame) -> DataFrame:
    """Components of the undirected links (a, b): node and root, the component's least node.

    Each round gives every node the least root among its neighbours' and its own, hooks that
    onto the old root, and then follows roots of roots, so long chains shrink fast."""
    both = kept(links.union(links.select("b", "a")).toDF("node", "other"), "links")
    roots = kept(both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("root")), "roots")
    while True:
        seen = both.join(roots.select(F.col("node").alias("other"), F.col("root").alias("near")), "other").groupBy("node").agg(F.min("near").alias("near"))
        lower = roots.join(seen, "node").select("node", "root", F.least("root", "near").alias("least"))
        lower = kept(lower, "roots")
        hooks = lower.where("least < root").groupBy(F.col("root").alias("node")).agg(F.min("least").alias("hook"))
        if hooks.isEmpty():
            return roots
        hooked = lower.join(hooks, "node", "left").select("node", F.least("least", "hook").alias("root"))
        hooked = kept(hooked, "roots")
        above = hooked.select(F.col("node").alias("root"), F.col("root").alias("top"))
        roots = kept(hooked.join(above, "root", "left").select("node", F.coalesce("top", "root").alias("root")), "roots")


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 3, most_bits: int = 2) -> DataFrame:
    """Rows of ``docs`` as doc_id, text_hash, simhash and component_id, the smallest doc_id
    reachable over fingerprints that differ in ``most_bits`` or fewer.

    Null and empty texts have fingerprint zero and link like any other. Null ids are in no
    component_id unless the whole component has none. Repeated rows stay, and other columns
    play no part."""
    own = kept(fingerprints(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), "text", words), "fingerprints")
    distinct = kept(own.groupBy("simhash").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    roots = connected(close_fingerprints(distinct, most_bits)).withColumnRenamed("node", "simhash")
    rooted = distinct.join(roots, "simhash", "left").select("simhash", "least", F.coalesce("root", "simhash").alias("root"))
    groups = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = kept(rooted.join(groups, "root").select("simhash", "component_id"), "fingerprint-groups")
    return own.join(named, "simhash")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: doc_id, fingerprint (16 hex digits), component_id."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")
