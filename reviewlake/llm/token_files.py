"""Token files: all documents' token ids in one long array, with compressed document boundaries.

A token file is a Parquet folder whose rows are blocks. A block holds the ids of consecutive
documents as one little-endian array of 2- or 4-byte numbers, the documents' ids, and where each
document ends, as an Elias-Fano sequence: about two bits a document above the entropy of the
lengths, with constant-time access to any boundary. Parquet carries the blocks so that Spark's
committer makes each write all-or-nothing on every store Spark can reach.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

END_ID = 1
BLOCK_IDS = 1 << 20
NO_ID = -(1 << 63)  # stored for a null document id
MAX_CACHED_WORDS = 1 << 18
BLOCK_SCHEMA = "shard int, block int, offset long, n_ids long, width int, doc_ids binary, ends binary, ids binary"
_STRIDE = 512
_ONES = np.array([bin(i).count("1") for i in range(256)], np.uint8)


class EliasFano:
    """A non-decreasing sequence of numbers in near-minimal space, readable at any index.

    The low bits of every value are packed side by side; the high bits are a unary bit string
    with one set bit a value. A count of set bits every 512 bits leads ``select`` to its place.
    """

    def __init__(self, n: int, low_bits: int, low: np.ndarray, high: np.ndarray):
        self.n, self.low_bits, self.low, self.high = n, low_bits, low, high
        counts = np.add.reduceat(_ONES[high].astype(np.int64), np.arange(0, len(high), _STRIDE // 8)) if len(high) else np.zeros(0, np.int64)
        self.before = np.append(0, np.cumsum(counts))

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.uint64)
        n = len(values)
        low_bits = max(0, (int(values[-1]) // n).bit_length() - 1) if n else 0
        shifts = np.arange(low_bits, dtype=np.uint64)
        low = np.packbits((values[:, None] >> shifts & np.uint64(1)).astype(np.uint8).ravel(), bitorder="little")
        places = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        bits = np.zeros(int(places[-1]) + 1 if n else 0, np.uint8)
        bits[places] = 1
        return cls(n, low_bits, low, np.packbits(bits, bitorder="little"))

    def to_bytes(self) -> bytes:
        return np.array([self.n, self.low_bits, len(self.low)], "<u8").tobytes() + self.low.tobytes() + self.high.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        n, low_bits, size = (int(x) for x in np.frombuffer(data, "<u8", 3))
        rest = np.frombuffer(data, np.uint8, offset=24)
        return cls(n, low_bits, rest[:size], rest[size:])

    def _with_low(self, high: np.ndarray, index: np.ndarray) -> np.ndarray:
        if not self.low_bits:
            return high
        at = index[:, None] * self.low_bits + np.arange(self.low_bits)
        bits = self.low[at >> 3] >> (at & 7).astype(np.uint8) & 1
        return high << self.low_bits | (bits.astype(np.int64) << np.arange(self.low_bits)).sum(axis=1)

    def select(self, i: int) -> int:
        """The value at index ``i``."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        group = int(np.searchsorted(self.before, i, side="right")) - 1
        first = group * (_STRIDE // 8)
        bits = np.unpackbits(self.high[first : first + _STRIDE // 8], bitorder="little")
        place = first * 8 + int(np.flatnonzero(bits)[i - self.before[group]])
        return int(self._with_low(np.array([place - i]), np.array([i]))[0])

    def values(self) -> np.ndarray:
        index = np.arange(self.n)
        return self._with_low(np.flatnonzero(np.unpackbits(self.high, bitorder="little")) - index, index)


class WordEncoder:
    """Encodes texts with a tokenizer whose tokens never span ASCII white space.

    Each piece of text between white space then has the same ids wherever it stands, so the
    tokenizer sees every distinct piece once and a text's ids are looked up and joined.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.known: dict[bytes, bytes] = {}

    def encode(self, text: str | None) -> bytes:
        pieces = (text or "").encode("utf-8", "replace").split()
        new = set(pieces).difference(self.known)
        if len(self.known) + len(new) > MAX_CACHED_WORDS:
            self.known.clear()
            new = set(pieces)
        if new:
            order = list(new)
            found = self.tokenizer.encode_batch_fast([p.decode() for p in order], add_special_tokens=False)
            self.known.update((p, np.array(e.ids, self.dtype).tobytes()) for p, e in zip(order, found, strict=True))
        return b"".join(map(self.known.__getitem__, pieces))


def write_token_file(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID, block_ids: int = BLOCK_IDS) -> None:
    """Write the ids of every text of ``docs`` (``doc_id, text``), each followed by ``end_id``.

    Documents are stored by ascending ``doc_id``, those without an id first; rows that share an id
    stay side by side, in the order of their texts. A null text counts as empty. The tokenizer file
    is sent to the executors, which need no copy of their own.
    """
    sc = docs.sparkSession.sparkContext
    sc.addFile(tokenizer_file)
    name = os.path.basename(tokenizer_file)

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import SparkFiles

        encoder = WordEncoder(SparkFiles.get(name))
        end = np.array([end_id], encoder.dtype).tobytes()
        width, shard = encoder.dtype.itemsize, TaskContext.get().partitionId()
        ids, sizes, parts, held, offset, n_blocks = [], [], [], 0, 0, 0

        def block() -> pd.DataFrame:
            ends = np.cumsum(sizes) // width
            row = (shard, n_blocks, offset, int(ends[-1]), width, np.array(ids, "<i8").tobytes(), EliasFano.of(ends).to_bytes(), b"".join(parts))
            return pd.DataFrame([row], columns=[c.split()[0] for c in BLOCK_SCHEMA.split(", ")])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                data = encoder.encode(text) + end
                if parts and held + len(data) > block_ids * width:
                    out = block()
                    yield out
                    offset, n_blocks = offset + int(out["n_ids"][0]), n_blocks + 1
                    ids, sizes, parts, held = [], [], [], 0
                ids.append(doc_id)
                sizes.append(len(data))
                parts.append(data)
                held += len(data)
        if parts:
            yield block()

    # A null among the ids would turn all of a batch into floating point.
    (
        docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInPandas(blocks, BLOCK_SCHEMA)
        .write.parquet(path)
    )


def _ids(stored: bytes) -> pd.Series:
    doc_ids = np.frombuffer(stored, "<i8")
    return pd.Series(doc_ids, dtype="Int64").mask(doc_ids == NO_ID)


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a token file: ``doc_id, start, n_tokens, ids_crc32``, read from its blocks.

    ``start`` counts the ids of all documents before it in the whole file; ``ids_crc32`` is the
    unsigned crc32 of its ids as little-endian 4-byte numbers. Only one total per shard, a task's
    output, passes through the driver.
    """
    file = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    starts, total = {}, 0
    for shard, n in sorted(map(tuple, file.groupBy("shard").agg(F.sum("n_ids")).collect())):
        starts[shard], total = total, total + n

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for b in batch.itertuples():
                ids = np.frombuffer(b.ids, f"<u{b.width}").astype("<u4")
                ends = EliasFano.from_bytes(b.ends).values()
                begins = np.append(0, ends[:-1])
                yield pd.DataFrame({
                    "doc_id": _ids(b.doc_ids),
                    "start": starts[b.shard] + b.offset + begins,
                    "n_tokens": ends - begins,
                    "ids_crc32": [zlib.crc32(ids[i:j].tobytes()) for i, j in zip(begins, ends, strict=True)],
                })

    return file.mapInPandas(documents, "doc_id long, start long, n_tokens long, ids_crc32 long")


def read_texts(spark: SparkSession, path: str, tokenizer_file: str) -> DataFrame:
    """The documents of a token file decoded again: ``doc_id, text`` as the tokenizer renders them."""
    file = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    spark.sparkContext.addFile(tokenizer_file)
    name = os.path.basename(tokenizer_file)

    def texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import SparkFiles
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(SparkFiles.get(name))
        for batch in batches:
            for b in batch.itertuples():
                ids = np.frombuffer(b.ids, f"<u{b.width}")
                ends = EliasFano.from_bytes(b.ends).values()
                pieces = [ids[i : j - 1].tolist() for i, j in zip(np.append(0, ends[:-1]), ends, strict=True)]
                yield pd.DataFrame({"doc_id": _ids(b.doc_ids), "text": tokenizer.decode_batch(pieces)})

    return file.mapInPandas(texts, "doc_id long, text string")
