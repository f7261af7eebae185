"""Helpers shared by the text operators: words of whole Arrow columns, and kept tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epicube.sources.storage import shared_dir
from epicube.sources.tables import table_path

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WHITE = r"[\x20\x09-\x0D]+"


def _byte_table(is_gap) -> bytes:
    return bytes(32 if is_gap(b) else b + 32 if 65 <= b <= 90 else b for b in range(256))


#: Byte maps that lower A-Z and turn every byte between words into a space.
BETWEEN_WHITE_SPACE = _byte_table(lambda b: b == 32 or 9 <= b <= 13)
LETTERS_AND_DIGITS = _byte_table(lambda b: b < 128 and not chr(b).isalnum())


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def kept(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder in the shared folder and read from there. Later steps
    start from its files, so a lost executor costs no more than the step it was working on."""
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/epicube-llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def fold(column: str, size: int) -> Column:
    """Remainder of the CRC32 of an id as text, which splits rows into fixed folds. A null
    id counts as the empty text."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % size


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of whole rows holding about ``size`` bytes of ``column``,
    so that memory follows the longest text and not the number of rows."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(at, to - at)
            at = to


def split_words(texts: pa.Array, table: bytes) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts in order, and the position of each text's first word (with the
    number of words as last entry). ``table`` maps bytes to word bytes or spaces."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int32)
    mapped = (data.slice(starts[0], starts[-1] - starts[0]).to_pybytes() if data else b"").translate(table)
    own = pa.Array.from_buffers(pa.string(), len(texts), [None, pa.py_buffer((starts - starts[0]).astype(np.int32)), pa.py_buffer(mapped)])
    lists = pc.ascii_split_whitespace(own)
    words = lists.flatten()
    real = pc.not_equal(words, "")
    before = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))])
    return words.filter(real), before[lists.offsets.to_numpy() - lists.offsets[0].as_py()]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts (null: empty), eight zero bytes after them, and the position
    of each text's first byte, with the end of the last text."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64) if len(texts) else np.zeros(1, np.int64)
    own = data.slice(starts[0], starts[-1] - starts[0]).to_pybytes() if data else b""
    return np.frombuffer(own + bytes(8), np.uint8), starts - starts[0]


def span_cells(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The first eight bytes of each span as one integer; bytes after its end count as zero.
    ``data`` has eight bytes after the last span."""
    cells = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))[starts]
    spare = 64 - 8 * np.minimum(lengths, 8).astype(np.uint64)
    return np.where(lengths > 0, cells & (np.uint64(2**64 - 1) >> np.minimum(spare, 63)), 0)


def span_hashes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, eight bytes a step for all spans at once."""
    hashes = lengths.astype(np.uint64)
    rows = np.arange(len(starts))
    while len(rows):
        mixed = (hashes[rows] ^ span_cells(data, starts, lengths)) * np.uint64(0x9E3779B97F4A7C15)
        hashes[rows] = mixed ^ mixed >> np.uint64(29)
        more = lengths > 8
        rows, starts, lengths = rows[more], starts[more] + 8, lengths[more] - 8
    mixed = hashes * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ mixed >> np.uint64(32)


def append(batch: pa.RecordBatch, columns: dict[str, pa.Array]) -> pa.RecordBatch:
    """The batch with more columns; one that it has already under such a name gives way."""
    rest = [n for n in batch.schema.names if n not in columns]
    return pa.RecordBatch.from_arrays([*(batch.column(n) for n in rest), *columns.values()], names=[*rest, *columns])


def with_columns(df: DataFrame, added: str) -> str:
    """Schema of ``df`` after ``append`` of the columns that ``added`` declares."""
    names = {part.split()[0] for part in added.split(", ")}
    own = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema if f.name not in names]
    return ", ".join([*own, added])
