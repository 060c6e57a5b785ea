"""Token ids of a corpus in compressed, searchable shards.

Documents are tokenized in ascending id order and cut into shards of about a
million tokens. A shard is one row of a Parquet table: the wavelet matrix of
its ids, one bit plane per bit of an id, each plane with the number of set
bits before every 512th bit. Any token can be read, and the occurrences of any
id counted or found, without unpacking the shard.

Defined results: a NULL text counts as empty, so its document holds only the
end id. Rows without an id come first. Documents with equal ids keep all their
rows, in no particular order among themselves. An empty table gives no shards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scrubline.llm.word_ids import text_encoder

SHARD_TOKENS = 1 << 20
#: Bits between two rank samples of a plane.
SAMPLE = 512
SCHEMA = (
    "first_doc long, partition int, start long, n_tokens long, doc_ids array<long>, doc_tokens array<int>, "
    "zeros array<int>, planes array<binary>, samples array<binary>"
)


class WaveletMatrix:
    """A sequence of non-negative integers as bit planes, from the highest bit down."""

    def __init__(self, length: int, zeros: list[int], planes: list[bytes], samples: list[bytes]):
        self.length, self.zeros, self.planes = length, [int(z) for z in zeros], [np.frombuffer(p, np.uint8) for p in planes]
        self.samples = [np.frombuffer(s, np.uint32) for s in samples]
        self.packed = (zeros, planes, samples)

    @classmethod
    def of(cls, values: np.ndarray) -> WaveletMatrix:
        bits = max(int(values.max(initial=0)).bit_length(), 1)
        values = values.astype(np.uint16 if bits <= 16 else np.uint32)
        zeros, planes, samples = [], [], []
        for bit in reversed(range(bits)):
            ones = (values >> bit & 1).astype(bool)
            plane = np.packbits(ones)
            padded = np.zeros(-(-len(plane) // 64) * 64, np.uint8)
            padded[: len(plane)] = plane
            counts = np.bitwise_count(padded.view(np.uint64)).reshape(-1, SAMPLE // 64).sum(axis=1, dtype=np.uint32)
            samples.append((np.cumsum(counts, dtype=np.uint32) - counts).tobytes())
            planes.append(plane.tobytes())
            low = values[~ones]
            zeros.append(len(low))
            values = np.concatenate([low, values[ones]])
        return cls(len(values), zeros, planes, samples)

    def _ones(self, level: int, end: int) -> int:
        """Set bits of a plane before position ``end``."""
        block = min(end // SAMPLE, len(self.samples[level]) - 1)
        if block < 0:
            return 0
        piece = np.unpackbits(self.planes[level][block * SAMPLE // 8 : -(-end // 8)], count=end - block * SAMPLE)
        return int(self.samples[level][block]) + int(piece.sum())

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < self.length:
            raise IndexError(i)
        value = 0
        for level, plane in enumerate(self.planes):
            bit = int(plane[i // 8]) >> (7 - i % 8) & 1
            ones = self._ones(level, i)
            i = self.zeros[level] + ones if bit else i - ones
            value = value << 1 | bit
        return value

    def _range(self, value: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``value`` before ``end`` lie below the last plane."""
        start, bits = 0, len(self.planes)
        if value >> bits:
            return 0, 0
        for level in range(bits):
            below, until = self._ones(level, start), self._ones(level, end)
            if value >> (bits - 1 - level) & 1:
                start, end = self.zeros[level] + below, self.zeros[level] + until
            else:
                start, end = start - below, end - until
        return start, end

    def count(self, value: int, end: int | None = None) -> int:
        """Occurrences of ``value`` before position ``end``."""
        start, end = self._range(value, self.length if end is None else end)
        return end - start

    def find(self, value: int, k: int) -> int:
        """The position of occurrence ``k`` (from 0) of ``value``: the first with k + 1 occurrences up to it."""
        if not 0 <= k < self.count(value):
            raise IndexError(k)
        low, high = 0, self.length - 1
        while low < high:
            middle = (low + high) // 2
            low, high = (low, middle) if self.count(value, middle + 1) > k else (middle + 1, high)
        return low

    def values(self) -> np.ndarray:
        """The whole sequence, by undoing the planes from the last to the first."""
        out = np.zeros(self.length, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for bit, (zeros, plane) in enumerate(zip(reversed(self.zeros), reversed(self.planes), strict=True)):
            ones = np.unpackbits(plane, count=self.length).view(bool)
            above = np.empty_like(out)
            above[~ones] = out[:zeros]
            above[ones] = out[zeros:] | out.dtype.type(1 << bit)
            out = above
        return out


def write_shards(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Tokenize every document, append ``end_id`` to each, and write the shards to the folder ``path``."""

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode, end = text_encoder(tokenizer), end_id.to_bytes(4, "little")
        partition, start = TaskContext.get().partitionId(), 0
        ids: list[int | None] = []
        tokens: list[bytes] = []
        held = 0

        def shard() -> pa.RecordBatch:
            matrix = WaveletMatrix.of(np.frombuffer(b"".join(tokens), "<u4"))
            zeros, planes, samples = matrix.packed
            row = {
                "first_doc": ids[0], "partition": partition, "start": start, "n_tokens": matrix.length, "doc_ids": ids,
                "doc_tokens": [len(x) // 4 for x in tokens], "zeros": zeros, "planes": planes, "samples": samples,
            }
            return pa.RecordBatch.from_pylist([row], schema=arrow)

        for batch in batches:
            for doc_id, ids_of_text in zip(batch.column(0).to_pylist(), encode(t.as_py() for t in batch.column(1)), strict=True):
                ids.append(doc_id)
                tokens.append(ids_of_text + end)
                held += len(tokens[-1]) // 4
                if held >= SHARD_TOKENS:
                    yield shard()
                    ids, tokens, held, start = [], [], 0, start + held
        if ids:
            yield shard()

    arrow = pa.schema(
        [("first_doc", pa.int64()), ("partition", pa.int32()), ("start", pa.int64()), ("n_tokens", pa.int64())]
        + [("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int32())), ("zeros", pa.list_(pa.int32()))]
        + [("planes", pa.list_(pa.binary())), ("samples", pa.list_(pa.binary()))]
    )
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange(F.col("id")).sortWithinPartitions("id")
    ordered.mapInArrow(shards, SCHEMA).write.option("compression", "zstd").parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the shards in ``path``: ``doc_id``, ``start`` (tokens before it), ``n_tokens``, ``ids`` packed."""
    shards = spark.read.parquet(path)
    # Shards know their place in the part that one task wrote; there are no more parts than such tasks.
    parts = shards.groupBy("partition").agg(F.sum("n_tokens").alias("n_tokens"))
    before = F.sum("n_tokens").over(Window.orderBy("partition")) - F.col("n_tokens")
    placed = shards.join(F.broadcast(parts.select("partition", before.alias("before"))), "partition")

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                values = WaveletMatrix(row["n_tokens"], row["zeros"], row["planes"], row["samples"]).values().astype("<u4")
                ends = np.cumsum(row["doc_tokens"])
                first = ends - row["doc_tokens"]
                columns = [row["doc_ids"], first + row["start"], ends - first, [values[a:b].tobytes() for a, b in zip(first, ends, strict=True)]]
                types = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["doc_id", "start", "n_tokens", "ids"])

    return placed.withColumn("start", F.col("start") + F.col("before")).mapInArrow(unpack, "doc_id long, start long, n_tokens long, ids binary")
