"""How text filters interact: what each one removes in every order of applying them.

One pass of a byte transducer over each text gives what the filters ask: words, different words,
capitals, characters and symbols. Its tables map a state and a byte class to marks and to the next
state. Every class leads to one state from any other, so the pass runs over all bytes of many
texts at once. The words it marks go into a hash table that compares them byte by byte.

Each text then fails a set of filters. Counts of these sets are all that the orders need, so the
audit's size follows the number of groups and not that of the documents."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epicube.llm.texts import append, read_table, slices, span_cells, span_hashes, text_bytes, with_columns

SYMBOLS = b"#$%&*|"
#: Classes of bytes: between words, A-Z, a symbol, another character's first byte, a later byte.
GAP, CAPITAL, SYMBOL, OTHER, LATER = range(5)
CLASS_OF_BYTE = np.array([GAP if b == 32 or 9 <= b <= 13 else CAPITAL if 65 <= b <= 90 else SYMBOL if b in SYMBOLS else LATER if b >> 6 == 2 else OTHER for b in range(256)], np.uint8)
#: States: between words, inside a word. The next state by class.
BETWEEN, INSIDE = 0, 1
NEXT_STATE = np.array([BETWEEN, INSIDE, INSIDE, INSIDE, INSIDE], np.uint8)
#: Marks: a character, a capital, a symbol, a word's start, the byte after a word. By state and class.
CHARACTER, IS_CAPITAL, IS_SYMBOL, WORD_START, WORD_END = 1, 2, 4, 8, 16
_OF_CLASS = np.array([CHARACTER, CHARACTER | IS_CAPITAL, CHARACTER | IS_SYMBOL, CHARACTER, 0], np.uint8)
MARKS = np.stack([_OF_CLASS | np.array([0, *[WORD_START] * 4], np.uint8), _OF_CLASS | np.array([WORD_END, 0, 0, 0, 0], np.uint8)])
MEASURES = "n_words long, n_distinct_words long, n_capitals long, n_characters long, n_symbols long"


def same_spans(data: np.ndarray, a: np.ndarray, b: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Whether the spans of equal lengths at ``a`` and ``b`` hold the same bytes."""
    same, rows = np.ones(len(a), bool), np.arange(len(a))
    while len(rows):
        equal = span_cells(data, a, lengths) == span_cells(data, b, lengths)
        same[rows[~equal]] = False
        more = equal & (lengths > 8)
        rows, a, b, lengths = rows[more], a[more] + 8, b[more] + 8, lengths[more] - 8
    return same


def first_of_kind(data: np.ndarray, owner: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Marks one of all equal spans of the same owner.

    The spans enter an open-addressing hash table together. Equal ones look at the same slots, so
    in each step they find it empty and one of them takes it, or meet their equal there, or move
    on to the next slot together."""
    hashes = span_hashes(data, starts, lengths) ^ owner.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    hashes ^= hashes >> np.uint64(32)
    size = 1 << max(4, int(2 * len(starts)).bit_length())
    slots = (hashes & np.uint64(size - 1)).astype(np.int64)
    table, first, left = np.full(size, -1, np.int64), np.zeros(len(starts), bool), np.arange(len(starts))
    while len(left):
        own = slots[left]
        empty = table[own] < 0
        table[own[empty]] = left[empty]
        holder = table[own]
        first[holder[holder == left]] = True
        equal = (hashes[holder] == hashes[left]) & (owner[holder] == owner[left]) & (lengths[holder] == lengths[left])
        equal[equal] = same_spans(data, starts[holder[equal]], starts[left[equal]], lengths[left[equal]])
        left = left[~equal]
        slots[left] = (slots[left] + 1) & (size - 1)
    return first


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """The columns of ``MEASURES`` for each text (null: empty)."""
    data, bounds = text_bytes(texts)
    classes = CLASS_OF_BYTE[data[: bounds[-1] + 1]]
    # A text starts between words; the zero byte after the last text is not part of any.
    states = np.concatenate([[BETWEEN], NEXT_STATE[classes[:-1]]])
    ends_inside = bounds[1:][(states[bounds[1:]] == INSIDE) & (np.diff(bounds) > 0)]
    states[bounds] = BETWEEN
    marks = MARKS[states, classes]
    marks[-1] = 0
    counted = lambda bit: np.diff(np.concatenate([[0], np.cumsum(marks & bit != 0)])[bounds])
    starts = np.flatnonzero(marks & WORD_START)
    ends = np.sort(np.concatenate([np.flatnonzero(marks & WORD_END), ends_inside]))
    words = counted(WORD_START)
    owner = np.repeat(np.arange(len(words)), words)
    distinct = np.bincount(owner[first_of_kind(data, owner, starts, ends - starts)], minlength=len(words))
    return {"n_words": words, "n_distinct_words": distinct, "n_capitals": counted(IS_CAPITAL), "n_characters": counted(CHARACTER), "n_symbols": counted(IS_SYMBOL)}


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without ``text``, with the columns of ``MEASURES``."""
    rest = docs.drop(text, *(m.split()[0] for m in MEASURES.split(", ")))
    names = rest.columns

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            yield append(batch.select(names), {n: pa.array(v, pa.int64()) for n, v in measure(batch.column(text)).items()})

    return docs.select(*names, text).mapInArrow(scan, with_columns(rest, MEASURES))


#: Filters by letter: when a text fails. E, a text that a smaller id has, needs the whole table.
FAILURES = {
    "A": "n_words < 100",
    "B": "100 * n_distinct_words < 80 * n_words",
    "C": "100 * n_capitals > 10 * n_characters",
    "D": "n_symbols > 0",
    "E": "repeated",
}


def failed_filters(docs: DataFrame) -> DataFrame:
    """doc_id, part and failed (the letters of ``FAILURES`` that apply) of each row of ``docs``
    (doc_id, text, part). Null texts are empty. Rows that repeat an id don't repeat each other,
    and null ids neither repeat a text nor make others repeat it."""
    texts = docs.select("doc_id", "part", F.coalesce("text", F.lit("")).alias("text"))
    rows = measured(texts.withColumn("digest", F.unhex(F.sha2("text", 256))))
    # The join is on the id and the text, so that a text that many documents have is no hot key.
    firsts = texts.where("doc_id is not null").groupBy(F.unhex(F.sha2("text", 256)).alias("digest")).agg(F.min("doc_id").alias("doc_id"))
    marked = rows.join(firsts.withColumn("first", F.lit(True)), ["doc_id", "digest"], "left").withColumn("repeated", F.expr("doc_id is not null and first is null"))
    return marked.select("doc_id", "part", F.concat(*(F.when(F.expr(test), letter).otherwise("") for letter, test in FAILURES.items())).alias("failed"))


def audit_orders(failures: DataFrame, letters: str = "ABCDE") -> DataFrame:
    """What each filter does at each step of every order, within each part.

    ``failures`` has part, failed (letters of the filters that a document fails), n (documents),
    n_good and n_toxic. Returns part, filter_order, step, kept, removed, redundant (failing, but
    removed before), unique_fails (failing this filter only), good_lost, toxic_lost and shapley
    (removed by this filter, summed over all orders)."""
    orders = F.explode(F.array(*(F.lit("".join(p)) for p in permutations(letters))))
    totals = failures.groupBy("part", "failed").agg(*(F.sum(c).alias(c) for c in ("n", "n_good", "n_toxic")))
    # In a share of the orders that is the same for each failed filter, that filter comes first.
    share = F.expr(f"{len(list(permutations(letters)))} div greatest(length(failed), 1)")
    by_order = totals.withColumn("share", share).withColumn("filter_order", orders)
    out_at = F.least(*(F.when(F.contains("failed", F.lit(x)), F.expr(f"instr(filter_order, '{x}')")).otherwise(len(letters) + 1) for x in letters))
    steps = by_order.withColumn("out_at", out_at).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(letters)))))
    own = steps.withColumn("fails", F.expr("contains(failed, substring(filter_order, step, 1))"))
    when = lambda test, value="n": F.sum(F.when(F.expr(test), F.col(value)).otherwise(0))
    return own.groupBy("part", "filter_order", "step").agg(
        when("out_at > step").alias("kept"), when("out_at = step").alias("removed"), when("fails and out_at < step").alias("redundant"),
        when("fails and length(failed) = 1").alias("unique_fails"), when("out_at = step", "n_good").alias("good_lost"),
        when("out_at = step", "n_toxic").alias("toxic_lost"), F.sum(F.when(F.col("fails"), F.col("n") * F.col("share")).otherwise(0)).alias("shapley"))


def audit_filters(docs: DataFrame, labels: DataFrame, part: Column | str = "lang") -> DataFrame:
    """The orders' audit of ``docs`` (doc_id, text) within the values of ``part`` (null: empty
    text), with ``labels`` (doc_id, quality, toxic) telling good and toxic documents. Labels that
    repeat an id count once, as good or toxic if one of them is. No documents give no rows."""
    failed = failed_filters(docs.select("doc_id", "text", F.coalesce(F.col(part) if isinstance(part, str) else part, F.lit("")).alias("part")))
    known = labels.groupBy("doc_id").agg(F.max(F.expr("int(quality = 1)")).alias("good"), F.max(F.expr("int(toxic = 1)")).alias("toxic"))
    counted = failed.join(known, "doc_id", "left").groupBy("part", "failed").agg(
        F.count("*").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("n_good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("n_toxic"))
    return audit_orders(counted)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The filters' interaction on all documents, by language."""
    return audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
