"""Benchmark passages inside training documents.

Winnowing: of the word grams in each window of ``window`` words, the least hash is the window's
fingerprint. A window that occurs in both texts has the same fingerprint in both, so joining the
documents' fingerprints to the benchmark's finds every shared span of that length. A find counts
if the whole window agrees, and neighbouring windows extend it to the whole span. Benchmark items
shorter than a window are looked up whole.

Before the join, a bit table of fixed size holds back most fingerprints that the benchmark lacks.
With a very large benchmark it holds back fewer; the join decides in any case."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epicube.llm.texts import LETTERS_AND_DIGITS, kept, read_table, slices, span_hashes, split_words, text_bytes

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: The table of fingerprints has two to this power bits.
TABLE_BITS = 26
PASSAGES = "key string, at int, size int, fingerprint long, passage long"


def run_hashes(words: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` word hashes from each start on."""
    out = np.full(len(starts), size, np.uint64)
    for k in range(size):
        out = (out ^ words[starts + k]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


def windows(words: np.ndarray, bounds: np.ndarray, size: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and fingerprint of each run of ``size`` words inside one text."""
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    starts = np.flatnonzero(row[size - 1 :] == row[: len(row) - size + 1]) if len(row) >= size else np.zeros(0, np.int64)
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    grams = run_hashes(words, np.arange(len(words) - gram + 1), gram)
    return starts, sliding_window_view(grams, size - gram + 1).min(axis=1)[starts]


def passages(texts: DataFrame, window: int, gram: int, sizes: list[int] | None = None, table: np.ndarray | None = None, block: int = 1 << 20) -> DataFrame:
    """All windows of the texts (key, text), with their first word's position, fingerprint and
    hash: those of ``window`` words and of the shorter ``sizes``. Without ``sizes``, a shorter text
    is one window. Only fingerprints whose bit is set in ``table`` are given, if there is one.
    Texts are cut in runs of about ``block`` bytes."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", block):
            found, bounds = split_words(batch.column("text"), LETTERS_AND_DIGITS)
            data, edges = text_bytes(found)
            words, many = span_hashes(data, edges[:-1], np.diff(edges)), np.diff(bounds)
            for size in [window, *(np.unique(many[(many > 0) & (many < window)]) if sizes is None else sizes)]:
                starts, fingerprint = windows(words, bounds, int(size), min(gram, int(size)))
                row = np.searchsorted(bounds, starts, "right") - 1
                wanted = np.ones(len(starts), bool) if sizes is not None or size == window else many[row] == size
                if table is not None:
                    bit = fingerprint >> np.uint64(64 - TABLE_BITS)
                    wanted &= (table[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)
                starts, fingerprint, row = starts[wanted], fingerprint[wanted], row[wanted]
                yield pa.RecordBatch.from_pydict({
                    "key": batch.column("key").take(pa.array(row)).cast(pa.string()), "at": pa.array((starts - bounds[row]).astype(np.int32)),
                    "size": pa.array(np.full(len(starts), size, np.int32)), "fingerprint": pa.array(fingerprint.view(np.int64)),
                    "passage": pa.array(run_hashes(words, starts, int(size)).view(np.int64))})

    return texts.select("key", "text").mapInArrow(cut, PASSAGES)


def bit_table(fingerprints: DataFrame) -> np.ndarray:
    """A set bit for the leading bits of each fingerprint, in cells of 64."""
    bit = F.shiftrightunsigned("fingerprint", 64 - TABLE_BITS)
    cells = fingerprints.groupBy(F.shiftright(bit, 6).alias("cell")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(fingerprint, {64 - TABLE_BITS}) & 63 as int))")).alias("bits")).toPandas()
    table = np.zeros(1 << TABLE_BITS - 6, np.int64)
    table[cells["cell"].to_numpy(np.int64)] = cells["bits"].to_numpy(np.int64)
    return table.view(np.uint64)


def covered(spans: str) -> F.Column:
    """How many positions the spans (at, end) cover together."""
    def add(seen, span):
        new = F.greatest(F.lit(0), span["end"] - F.greatest(seen["reach"], span["at"]))
        return F.struct(F.greatest(seen["reach"], span["end"]).alias("reach"), (seen["total"] + new).alias("total"))

    return F.aggregate(F.sort_array(spans), F.struct(F.lit(0).alias("reach"), F.lit(0).alias("total")), add, lambda seen: seen["total"].cast("long"))


def mark_benchmark_words(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text",
    window: int = 10, gram: int = 5, block_characters: int = 1 << 20, keep_text: bool = True,
) -> DataFrame:
    """``docs`` with n_words, n_hit (words inside a shared window), n_items, items_sha256 (of
    the found item ids, sorted as strings and joined by commas) and contaminated.

    Words are runs of letters, digits and non-ASCII characters, A-Z lowered. Finds are gathered
    for each different text, and the items for each different set of shared windows, so copies
    and passages that very many documents share are worked on once. Texts are read in runs of
    about ``block_characters``, which bound what each task holds. Null and empty texts have no
    words, an item without words is never found, items that share an id count once, a null item
    id counts as empty, and repeated rows stay. Input columns with the names of the added ones are
    replaced."""
    items = benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("key"), F.col(item_text).alias("text"))
    known = kept(passages(items, window, gram, block=block_characters).select("key", "size", "fingerprint", "passage").distinct(), "benchmark-passages")
    sizes = sorted(r[0] for r in known.where(F.col("size") < window).select("size").distinct().collect())
    table = bit_table(known)

    texts = docs.select(F.md5(F.col(text).cast("binary")).alias("key"), F.col(text).alias("text"))
    shared = passages(texts, window, gram, sizes, table, block_characters).join(known.select("fingerprint", "passage").distinct(), ["fingerprint", "passage"], "left_semi")
    spans = F.collect_set(F.struct("at", (F.col("at") + F.col("size")).alias("end")))
    marks = shared.groupBy("key").agg(spans.alias("spans"), F.sort_array(F.collect_set("passage")).alias("passages"))
    marks = kept(marks.select("key", covered("spans").alias("n_hit"), F.xxhash64("passages").alias("together"), "passages"), "shared-passages")
    each = marks.groupBy("together").agg(F.first("passages").alias("passages")).select("together", F.explode("passages").alias("passage"))
    named = each.join(known.select("passage", F.col("key").alias("item")).distinct(), "passage").groupBy("together").agg(F.sort_array(F.collect_set("item")).alias("items"))
    named = named.select("together", F.size("items").cast("long").alias("n_items"), F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"))
    marks = kept(marks.drop("passages").join(named, "together").select(F.col("key").alias("shared_text_key"), "n_hit", "n_items", "items_sha256"), "shared-passages")

    added = {
        "n_words": F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long"),
        "n_hit": F.coalesce(marks["n_hit"], F.lit(0)), "n_items": F.coalesce(marks["n_items"], F.lit(0)),
        "items_sha256": F.coalesce(marks["items_sha256"], F.sha2(F.lit("").cast("binary"), 256)), "contaminated": marks["n_hit"].isNotNull(),
    }
    rest = [c for c in docs.columns if c not in added and (keep_text or c != text)]
    own = docs.select(*dict.fromkeys([*rest, text]))
    found = own.join(marks, F.md5(own[text].cast("binary")) == marks["shared_text_key"], "left")
    return found.select(*(own[c] for c in rest), *(column.alias(name) for name, column in added.items()))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in a passage of ten words shared with a benchmark item."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return mark_benchmark_words(docs, read_table(spark, data_dir, "benchmark"), keep_text=False)
