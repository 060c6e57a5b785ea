"""Pack documents into as few training sequences of a fixed length as possible.

Only the lengths matter for the plan, and there are at most as many lengths as
a sequence has tokens. So the histogram of lengths goes to the driver, never
the documents: patterns of one to three lengths that fill a sequence exactly
are enumerated, non-negative least squares fits how often to repeat each one,
the counts are rounded down, and the documents left over are packed best-fit,
longest first. Every document then finds its place by its rank among those of
equal length.

Defined results: a NULL text counts as empty and holds only the end id.
Documents with equal ids are packed as separate documents. An empty table
gives an empty result.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scrubline.llm.word_ids import text_encoder
from scrubline.scratch import scratch_root

#: Partner lengths tried for each length when patterns of three are enumerated.
PARTNERS = 24
#: Documents of one length that are ranked in one task at most, on average.
RANKED = 500_000
#: Words whose ids a worker keeps: few, as packing often shares its workers with steps that need their memory.
REMEMBERED = 200_000

Pattern = tuple[tuple[int, ...], int]


def _patterns(lengths: np.ndarray, room: int) -> np.ndarray:
    """Rows of up to three of ``lengths`` (0: none) that add up to ``room``."""
    there = np.zeros(room + 1, bool)
    there[lengths] = True
    there[0] = True
    partners = np.unique(lengths[np.linspace(0, len(lengths) - 1, min(PARTNERS, len(lengths))).astype(int)])
    a, b = (x.ravel() for x in np.meshgrid(lengths, np.append(partners, 0), indexing="ij"))
    c = room - a - b
    fits = c >= 0
    fits[fits] = there[c[fits]]
    return np.unique(np.sort(np.stack([a, b, c], axis=1)[fits], axis=1), axis=0)


def _repeats(patterns: np.ndarray, counts: np.ndarray, steps: int = 300) -> np.ndarray:
    """How often to use each pattern: non-negative least squares by accelerated projected gradient."""
    size = len(counts)
    uses = lambda x: np.bincount(patterns.ravel(), np.repeat(x, 3), size) * (np.arange(size) > 0)
    slope = lambda r: np.append(0, r[1:])[patterns].sum(axis=1)
    x = momentum = np.zeros(len(patterns))
    vector = np.ones(len(patterns))
    for _ in range(30):  # power iteration for the largest curvature
        vector = slope(uses(vector))
        norm = np.linalg.norm(vector) or 1.0
        vector /= norm
    t = 1.0
    for _ in range(steps):
        new = np.maximum(momentum - slope(uses(momentum) - counts) / (1.05 * norm), 0)
        t, old = (1 + np.sqrt(1 + 4 * t * t)) / 2, t
        momentum, x = new + (old - 1) / t * (new - x), new
    return x


def plan_packing(histogram: dict[int, int], room: int) -> list[Pattern]:
    """Patterns of document lengths and how many sequences follow each; every counted document is in one."""
    counts = np.zeros(room + 1, np.int64)
    for length, n in histogram.items():
        counts[length] = n
    plan: list[Pattern] = []
    lengths = np.flatnonzero(counts)
    if len(lengths):
        patterns = _patterns(lengths, room)
        repeats = np.floor(_repeats(patterns, counts.astype(float)) + 1e-6).astype(np.int64) if len(patterns) else []
        for k in np.argsort(-np.asarray(repeats), kind="stable"):
            pattern = tuple(int(x) for x in patterns[k][::-1] if x)
            times = min([int(repeats[k]), *(int(counts[x]) // pattern.count(x) for x in pattern)])
            if times > 0:
                for x in pattern:
                    counts[x] -= times
                plan.append((pattern, times))
    left = [int(x) for x in np.flatnonzero(counts)]
    while left:
        space, pattern = room, []
        while (k := bisect_right(left, space) - 1) >= 0:
            taken = pattern.count(left[k])
            while k >= 0 and counts[left[k]] <= taken:
                k -= 1
                taken = pattern.count(left[k]) if k >= 0 else 0
            if k < 0:
                break
            more = min(space // left[k], int(counts[left[k]]) - taken)
            pattern += [left[k]] * more
            space -= left[k] * more
        times = min(int(counts[x]) // pattern.count(x) for x in set(pattern))
        for x in pattern:
            counts[x] -= times
        plan.append((tuple(pattern), times))
        left = [x for x in left if counts[x]]
    return plan


def tokenized_pieces(docs: DataFrame, tokenizer: str, end_id: int, room: int, id_col: str, text_col: str) -> DataFrame:
    """One row for each piece: documents longer than ``room`` tokens are cut, others stay whole."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = text_encoder(tokenizer, REMEMBERED), end_id.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for doc_id, ids_of_text in zip(batch.column(0).to_pylist(), encode(t.as_py() for t in batch.column(1)), strict=True):
                ids = ids_of_text + end
                for piece, at in enumerate(range(0, len(ids), 4 * room)):
                    part = ids[at : at + 4 * room]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, crc32(part)))
            frame = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield pa.RecordBatch.from_pandas(frame, schema=arrow, preserve_index=False)

    arrow = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(pieces, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack(docs: DataFrame, tokenizer: str, end_id: int, room: int = 4096, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every piece with the sequence it goes to and its offset there."""
    scratch_root(docs.sparkSession)
    pieces = tokenized_pieces(docs, tokenizer, end_id, room, id_col, text_col).withColumn(
        "row", F.monotonically_increasing_id()
    ).checkpoint()
    histogram = {row.length: row["count"] for row in pieces.groupBy("length").count().collect()}
    plan = plan_packing(histogram, room)

    # Each slot takes a run of ranks of one length; runs of all lengths stand one after another.
    slots = []
    sequence = 0
    for pattern, times in plan:
        offset = 0
        for length in pattern:
            slots.append((length, sequence, times, offset))
            offset += length
        sequence += times
    slots.sort()
    table = np.array(slots, np.int64).reshape(-1, 4)
    firsts = np.cumsum(table[:, 2]) - table[:, 2]
    bases = {int(length): int(firsts[k]) for k, length in reversed(list(enumerate(table[:, 0])))}
    base_of = np.zeros(room + 1, np.int64)
    for length, base in bases.items():
        base_of[length] = base

    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        at = base_of[lengths.to_numpy()] + ranks.to_numpy()
        slot = np.searchsorted(firsts, at, side="right") - 1
        return pd.DataFrame({"sequence_id": table[slot, 1] + at - firsts[slot], "offset": table[slot, 3]})

    salts = 1 + max(histogram.values(), default=0) // RANKED
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("row"), F.lit(salts)).cast("int"))
    groups = salted.groupBy("length", "salt").count()
    before = groups.select(
        "length", "salt", (F.sum("count").over(Window.partitionBy("length").orderBy("salt")) - F.col("count")).alias("before")
    )
    ranked = salted.withColumn("within", F.row_number().over(Window.partitionBy("length", "salt").orderBy("row")) - 1)
    placed = ranked.join(before, ["length", "salt"]).withColumn(
        "place", F.pandas_udf(place, "sequence_id long, offset long")("length", F.col("before") + F.col("within"))
    )
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset")
