"""Documents turned into fill-in-the-middle examples.

A text is cut in two places, and its parts are written in another order, between marks, so that a
model learns to write the middle from what stands on both sides. Cuts fall between characters,
words or lines. They are found in a wavelet matrix over the classes of all bytes of many texts:
ranks of the classes that begin a unit add up to the number of units before a byte, and bisection
on that number gives the byte of a cut."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epicube.llm.texts import append, read_table, slices, text_bytes, with_columns

#: Marks before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Bits of a byte's class: it begins a character, a word, a line.
UNITS = {"characters": 1, "words": 2, "lines": 4}
ADDED = "n long, form string, prefix_units long, middle_units long, output string"


def byte_classes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The class of each byte: the sum of the bits in ``UNITS`` that it begins."""
    gap = (data == 32) | (data >= 9) & (data <= 13)
    first = np.zeros(len(data) + 1, bool)
    first[starts] = True
    first = first[:-1]
    after_gap, after_line = np.roll(gap, 1) | first, np.roll(data == 10, 1) | first
    return ((data & 0xC0) != 0x80) + 2 * (~gap & after_gap) + 4 * after_line.astype(np.uint8)


class WaveletMatrix:
    """Ranks of small symbols: one row of bits for each bit of the symbols, the highest first.
    After each row the symbols are dealt anew, those with bit 0 before those with bit 1."""

    def __init__(self, symbols: np.ndarray, bits: int) -> None:
        self.levels = []
        for bit in reversed(range(bits)):
            ones = (symbols >> bit & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            words = np.concatenate([packed, np.zeros(16 - len(packed) % 8, np.uint8)]).view("<u8")
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
            self.levels.append((bit, words, before, len(ones) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: int, at: np.ndarray) -> np.ndarray:
        """How often ``symbol`` stands before each position."""
        at = np.concatenate([[0], at])
        for bit, words, before, zeros in self.levels:
            word, rest = at >> 6, (at & 63).astype(np.uint64)
            ones = before[word] + np.bitwise_count(words[word] & (np.uint64(1) << rest) - np.uint64(1))
            at = zeros + ones if symbol >> bit & 1 else at - ones
        return at[1:] - at[0]


class Cutter:
    """Numbers of units in texts, and the bytes at which units begin."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, unit: str) -> None:
        self.symbols = [s for s in range(8) if s & UNITS[unit]]
        self.matrix = WaveletMatrix(byte_classes(data, starts), 3)
        self.starts, self.before = starts, self.units_before(starts)

    def units_before(self, at: np.ndarray) -> np.ndarray:
        return sum(self.matrix.rank(s, at) for s in self.symbols)

    def sizes(self) -> np.ndarray:
        return np.diff(self.before)

    def cut(self, units: np.ndarray) -> np.ndarray:
        """For each text, the byte after its first ``units`` units."""
        low, high = self.starts[:-1].copy(), self.starts[1:].copy()
        want = self.before[:-1] + units
        while (open_ := low < high).any():
            middle = (low + high) // 2
            enough = self.units_before(middle + 1) > want
            low, high = np.where(open_ & ~enough, middle + 1, low), np.where(open_ & enough, middle, high)
        return np.where(units == 0, self.starts[:-1], low)


def draws(doc_id: int | None, seed: int) -> tuple[int, ...]:
    """Four unsigned 32-bit numbers that depend on the seed and the id alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return tuple(int.from_bytes(digest[k : k + 4]) for k in range(0, 16, 4))


def fill_in_middle(docs: DataFrame, unit: str = "characters", plain_percent: int = 10, suffix_first_percent: int = 20, seed: int = 1,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with n (the text's units), form, prefix_units, middle_units and output.

    Form ``psm`` has prefix, suffix, middle, form ``spm`` suffix, prefix, middle, each after its
    mark. ``plain_percent`` of the texts stay as they are (form ``plain``, null units), as do all
    that are null, empty or contain a mark. The cuts depend on seed and id alone, so rows that
    repeat an id and a text give the same output, and null ids share theirs. Other columns stay;
    one that has the name of an added one gives way."""

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            data, starts = text_bytes(batch.column(text))
            cutter, whole = Cutter(data, starts, unit), data.tobytes()
            n = cutter.sizes()
            drawn = np.array([draws(i, seed) for i in batch.column(doc_id).to_pylist()], np.int64).reshape(-1, 4)
            ends = np.sort(drawn[:, :2] % (n + 1)[:, None], axis=1)
            first, second = cutter.cut(ends[:, 0]), cutter.cut(ends[:, 1])
            forms, outputs = [], []
            for k, (a, b) in enumerate(zip(starts, starts[1:])):
                own = whole[a:b]
                if not own or drawn[k, 2] % 100 >= 100 - plain_percent or any(m.encode() in own for m in (PREFIX, SUFFIX, MIDDLE)):
                    forms.append("plain")
                    outputs.append(own)
                    continue
                prefix, suffix = PREFIX.encode() + whole[a : first[k]], SUFFIX.encode() + whole[second[k] : b]
                suffix_first = drawn[k, 3] % 100 < suffix_first_percent
                forms.append("spm" if suffix_first else "psm")
                outputs.append((suffix + prefix if suffix_first else prefix + suffix) + MIDDLE.encode() + whole[first[k] : second[k]])
            plain = np.array([f == "plain" for f in forms], bool)
            yield append(batch, {
                "n": pa.array(n, pa.int64()), "form": pa.array(forms, pa.string()), "prefix_units": pa.array(ends[:, 0], pa.int64(), mask=plain),
                "middle_units": pa.array(ends[:, 1] - ends[:, 0], pa.int64(), mask=plain), "output": pa.array(outputs, pa.binary()).cast(pa.string())})

    return docs.mapInArrow(rewrite, with_columns(docs, ADDED))


def restored(output: Column, form: Column) -> Column:
    """The text that an output was made from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    part = lambda k: F.get(parts, F.lit(k))
    return F.when(form == "psm", F.concat(part(1), part(3), part(2))).when(form == "spm", F.concat(part(2), part(3), part(1))).otherwise(output)


def middle_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as fill-in-the-middle examples cut between characters: doc_id, n, form,
    prefix_chars, middle_chars, and checksums of the output and of the text restored from it."""
    made = fill_in_middle(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return made.select(
        "doc_id", "n", "form", F.col("prefix_units").alias("prefix_chars"), F.col("middle_units").alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
