"""Token files: a corpus as Huffman-coded token ids.

Format of a token file folder:

* ``code``: one row; ``lengths`` has one byte for each token id, the length of its code word in
  bits (0: unused). Code words are canonical: by length, then by id, counting up.
* ``chunks``: rows of whole documents in order. ``part`` and ``chunk`` give the order,
  ``first_token`` the number of ids before the chunk, ``doc_ids`` and ``n_tokens`` its
  documents, ``bits`` the code words one after another (first bit highest), and
  ``checkpoints`` the bit offset of every block of ``BLOCK`` ids, so blocks decode apart."""

from __future__ import annotations

import functools
import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epicube.llm.texts import kept, read_table, slices
from epicube.sources.storage import shared_dir

#: Longest code word in bits, ids between two checkpoints, bytes of text in a chunk.
LONGEST, BLOCK, CHUNK = 16, 1024, 1 << 20
#: Bytes of encoded pieces that a worker remembers, and what each takes besides its letters.
REMEMBERED, OWN = 1 << 25, 128
#: A space that has white space or a text's edge beside it; such texts are encoded whole.
UNEVEN = r"(?:^|[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]) | (?:[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]|$)"


class Encoder:
    """Token ids of texts by a byte-level tokenizer of the tokenizers library.

    Such a tokenizer never joins a word with what stands before the single space in front of
    it, so a text's ids are those of its pieces between spaces, and each different piece is
    encoded once. New pieces are encoded as one long text, whose ids are told apart by the
    number of bytes that each stands for."""

    def __init__(self, tokenizer: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.size = self.tokenizer.get_vocab_size()
        vocabulary, added = self.tokenizer.get_vocab(), self.tokenizer.get_added_tokens_decoder()
        self.bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():  # a letter of a token is a byte, but for those added as plain text
            self.bytes[i] = len(token.encode()) if i in added else len(token)
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.held = 0
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def remember(self, pieces: list[str], ids: np.ndarray, sizes: np.ndarray) -> None:
        self.known.update(zip(pieces, range(len(self.known), len(self.known) + len(pieces))))
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])
        self.ids = np.concatenate([self.ids, ids])

    def apart(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the pieces, each encoded by itself, and the number of ids of each."""
        found = [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        return np.array([i for ids in found for i in ids], np.uint32), np.array([len(ids) for ids in found], np.int64)

    def together(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for pieces that begin with a space, encoded as one text."""
        ids = np.array(self.tokenizer.encode_batch_fast(["".join(pieces)], add_special_tokens=False)[0].ids, np.uint32)
        ends, wanted = np.cumsum(self.bytes[ids]), np.cumsum(pc.binary_length(pa.array(pieces, pa.string())).to_numpy())
        at = np.searchsorted(ends, wanted)
        if len(ends) and ends[-1] == wanted[-1] and (ends[at] == wanted).all():
            return ids, np.diff(np.concatenate([[0], at + 1]))
        return self.apart(pieces)  # an id that reaches over a border, as a token added with spaces might

    def learn(self, spaced: list[str], others: list[str]) -> None:
        """Remember the ids of all these pieces, and of earlier ones as far as there is room."""
        size = sum(len(p) + OWN for pieces in (spaced, others) for p in pieces if p not in self.known)
        if self.held + size > REMEMBERED:
            self.forget()
            size = sum(len(p) + OWN for pieces in (spaced, others) for p in pieces)
        self.held += size
        for pieces, encode in ((spaced, self.together), (others, self.apart)):
            new = [p for p in pieces if p not in self.known]
            for k in range(0, len(new), 4096):
                self.remember(new[k : k + 4096], *encode(new[k : k + 4096]))

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids, ``end`` after each text, and the number of ids of each text."""
        uneven = pc.match_substring_regex(texts, UNEVEN)
        whole = pc.if_else(uneven, "", texts)
        first = pc.split_pattern(whole, " ", max_splits=1)
        heads = pc.list_element(first, 0)
        pieces = pc.split_pattern(whole, " ")
        starts = pieces.offsets.to_numpy() - pieces.offsets[0].as_py()
        coded = pieces.flatten().dictionary_encode()
        # Pieces after the first of a text carry their space; the first ones stand apart.
        names = pc.binary_join_element_wise(" ", coded.dictionary, "").to_numpy(zero_copy_only=False).tolist()
        opening = [t if odd else h for t, h, odd in zip(pc.if_else(uneven, texts, "").to_pylist(), heads.to_pylist(), uneven.to_pylist())]
        self.learn(names, list(dict.fromkeys(opening)))
        codes = np.append(np.fromiter(map(self.known.__getitem__, [*names, *opening]), np.int64), -1)
        order = coded.indices.to_numpy().astype(np.int64)
        order[starts[:-1]] = len(names) + np.arange(len(texts))
        order = codes[np.insert(order, starts[1:], len(codes) - 1)]
        # The last of all ids is the end id, as a piece of its own.
        flat, offsets, sizes = np.append(self.ids, np.uint32(end)), np.append(self.ends[:-1], len(self.ids)), np.append(np.diff(self.ends), 1)
        many = sizes[order]
        ends = np.cumsum(many)
        out = flat[np.repeat(offsets[order] - (ends - many), many) + np.arange(ends[-1] if len(ends) else 0)]
        return out, np.diff(np.concatenate([[0], ends[starts[1:] + np.arange(len(texts))]]))


@functools.lru_cache(maxsize=1)
def encoder_of(tokenizer: str) -> Encoder:
    """One encoder for all tasks of a worker process."""
    return Encoder(tokenizer)


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Lengths of an optimal prefix code with words of at most ``longest`` bits (package-merge)."""
    used = np.flatnonzero(counts)
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} different ids do not fit in {longest} bits")
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.float64)
    merged, leaves = weights, []
    is_leaf = np.ones(len(weights), bool)
    for _ in range(longest - 1):
        leaves.append(is_leaf)
        pairs = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([weights, pairs])
        place = np.argsort(both, kind="stable")
        merged, is_leaf = both[place], place < len(weights)
    leaves.append(is_leaf)
    taken = 2 * len(weights) - 2
    for is_leaf in reversed(leaves):  # of what is taken, the leaves get one bit more and the packages open up
        own = int(is_leaf[:taken].sum())
        lengths[order[:own]] += 1
        taken = 2 * (taken - own)
    return lengths


def code_words(lengths: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Canonical code words, by token id."""
    used = np.flatnonzero(lengths)
    order = used[np.argsort(lengths[used], kind="stable")]
    spare = longest - lengths[order].astype(np.int64)
    steps = np.int64(1) << spare
    words = np.zeros(len(lengths), np.int64)
    words[order] = (np.cumsum(steps) - steps) >> spare
    return words


def pack(ids: np.ndarray, lengths: np.ndarray, words: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The ids' code words as bytes, and the bit offset of each block."""
    size = lengths[ids].astype(np.int64)
    ends = np.cumsum(size)
    at = ends - size
    total = int(ends[-1]) if len(ends) else 0
    # Each word of at most 16 bits falls into one 32-bit cell or, moved by half a cell, into the next.
    shifted = words[ids] << (32 - (at & 15) - size)
    cells = np.zeros((total >> 4) + 3, np.int64)
    cells += np.bincount(at >> 4, shifted >> 16, len(cells)).astype(np.int64)
    cells += np.bincount((at >> 4) + 1, shifted & 0xFFFF, len(cells)).astype(np.int64)
    return cells.astype(">u2").tobytes(), at[::BLOCK]


def unpack(bits: bytes, checkpoints: np.ndarray, count: int, lengths: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The ids of a chunk. All blocks are decoded side by side, one table look-up for each id."""
    used = np.flatnonzero(lengths)
    order = used[np.argsort(lengths[used], kind="stable")]
    table = np.repeat(order, 1 << (LONGEST - lengths[order].astype(np.int64)))
    table = np.concatenate([table, np.full((1 << LONGEST) - len(table), order[-1] if len(order) else 0)])
    cells = np.frombuffer(bits, ">u2").astype(np.int64)
    at, out = checkpoints.astype(np.int64), np.zeros((BLOCK, len(checkpoints)), np.uint32)
    last = count - (len(checkpoints) - 1) * BLOCK
    for k in range(BLOCK if len(at) > 1 else last):
        if k == last:
            at = at[:-1]
        cell = at >> 4
        seen = ((cells[cell] << 16 | cells[cell + 1]) >> (16 - (at & 15))) & 0xFFFF
        found = table[seen]
        out[k, : len(at)] = found
        at = at + lengths[found]
    return out.T.reshape(-1)[:count]


IDS = "part int, chunk int, doc_ids array<long>, n_tokens array<int>, ids binary"
CHUNKS = "part int, chunk int, doc_ids array<long>, n_tokens array<int>, bits binary, checkpoints array<long>"


def write_token_files(docs: DataFrame, tokenizer_path: str, end: int = 0, doc_id: str = "doc_id", text: str = "text") -> str:
    """Encode every text, ``end`` after each, and write token files in ascending doc_id order;
    returns their folder. Null texts are empty. Null ids come first, rows that share an id are
    ordered by their text's hash, and other columns play no part. The tokenizer is read once,
    on the driver."""
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = spark.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = encoder_of(tokenizer.value), TaskContext.get().partitionId()
        for chunk, batch in enumerate(slices(batches, "text", CHUNK)):
            ids, many = encoder.encode(batch.column("text").cast(pa.string()), end)
            small = ids.astype("<u2" if encoder.size <= 1 << 16 else "<u4")
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "chunk": pa.array([chunk], pa.int32()), "doc_ids": pa.array([batch.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                "n_tokens": pa.array([many], pa.list_(pa.int32())), "ids": pa.array([small.tobytes()], pa.binary())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in batches:
            for ids, many in zip(batch.column("ids"), batch.column("n_tokens")):
                own = np.bincount(stored_ids(ids, many))
                counts, own = (counts, own) if len(counts) >= len(own) else (own, counts)
                counts[: len(own)] += own
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"id": pa.array(used, pa.int64()), "count": pa.array(counts[used], pa.int64())})

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"), F.xxhash64(text).alias("tie"))
    ordered = rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text")
    chunks = kept(ordered.mapInArrow(encode, IDS), "token-ids")
    totals = chunks.select("ids", "n_tokens").mapInArrow(count, "id long, count long").groupBy("id").agg(F.sum("count").alias("count")).toPandas()
    counts = np.zeros(int(totals["id"].max()) + 1 if len(totals) else 1, np.int64)
    counts[totals["id"]] = totals["count"]
    lengths = code_lengths(counts)
    words = code_words(lengths)

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1)
                bits, checkpoints = pack(stored_ids(row.column("ids")[0], row.column("n_tokens")[0]), lengths, words)
                yield pa.RecordBatch.from_arrays([*row.columns[:4], pa.array([bits], pa.binary()), pa.array([checkpoints], pa.list_(pa.int64()))], names=[*row.schema.names[:4], "bits", "checkpoints"])

    folder = f"{shared_dir(spark)}/epicube-llm/token-files-{uuid.uuid4().hex}"
    sizes = chunks.select("part", "chunk", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, x: a + x).alias("size"))
    parts = sizes.groupBy("part").agg(F.sum("size").alias("size"))
    before = parts.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))
    inside = F.sum("size").over(Window.partitionBy("part").orderBy("chunk")) - F.col("size")
    firsts = sizes.withColumn("inside", inside).join(before, "part").select("part", "chunk", (F.col("before") + F.col("inside")).alias("first_token"))
    chunks.mapInArrow(compress, CHUNKS).write.parquet(f"{folder}/chunks")
    firsts.write.parquet(f"{folder}/positions")
    spark.createDataFrame([(bytearray(lengths.tobytes()),)], "lengths binary").write.parquet(f"{folder}/code")
    return folder


def stored_ids(ids: pa.Scalar, many: pa.Scalar) -> np.ndarray:
    data, count = ids.as_buffer(), int(pc.sum(many.values).as_py() or 0)
    return np.frombuffer(data, "<u2" if len(data) == 2 * count else "<u4")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of token files: doc_id, start (ids of all documents before it), n_tokens, and
    ids, little-endian unsigned 32-bit integers."""
    lengths = np.frombuffer(spark.read.parquet(f"{folder}/code").first()["lengths"], np.uint8)
    words = code_words(lengths)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                many = batch.column("n_tokens")[k].values.to_numpy().astype(np.int64)
                ends = np.cumsum(many)
                ids = unpack(batch.column("bits")[k].as_py(), batch.column("checkpoints")[k].values.to_numpy(), int(ends[-1]), lengths, words).astype("<u4")
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_ids")[k].values, "start": pa.array(batch.column("first_token")[k].as_py() + ends - many),
                    "n_tokens": pa.array(many), "ids": pa.array([ids[a:b].tobytes() for a, b in zip(ends - many, ends)], pa.binary())})

    chunks = spark.read.parquet(f"{folder}/chunks").join(spark.read.parquet(f"{folder}/positions"), ["part", "chunk"])
    return chunks.select("doc_ids", "n_tokens", "bits", "checkpoints", "first_token").mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")


def token_files(spark: SparkSession, data_dir: str, tokenizer: str = "byte_bpe_50k.json") -> DataFrame:
    """All documents written as token files with the tokenizer of that name in the folder that
    TOKENIZER_DIR names, and read back: doc_id, start, n_tokens, ids_crc32."""
    return token_digests(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], tokenizer))


def token_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    folder = write_token_files(docs, tokenizer_path)
    return read_token_files(docs.sparkSession, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
