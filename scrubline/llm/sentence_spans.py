"""Remove passages that an earlier document already holds, by whole sentences.

Every run of a few consecutive sentences is hashed; short ones make longer runs. A run that occurs again in
a document with a larger id, or again in the same document, is removed there:
its sentences go, the first occurrence stays. Sentences are cut after
punctuation and line breaks, and long ones into parts at places that their own
words choose. So a passage is found wherever it starts, also in the middle of a
sentence, and texts without punctuation take part.

Defined results: a NULL text counts as empty and stays so. Rows with equal ids
count as one document: what they share is kept in each. A row without an id
comes after all others. Texts of fewer sentences than a run are never changed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubline.llm.text_arrays import mix, range_hashes, sentences_of, slices
from scrubline.llm.word_ids import release_encoders

SENTENCES = 3
#: Runs with fewer words than this are too common to count as copies, so they take in further sentences.
#: In scripts without spaces, two characters count as a word.
MIN_WORDS = 12
#: Sentences with more words than this are cut into parts.
PART_WORDS = 12
LAST = (1 << 63) - 1


def _runs(data: np.ndarray, bounds: np.ndarray, size: int, min_words: int):
    """The sentences, and for each run: its first sentence, the one after its last, two hashes, and whether its text had it before.

    From each sentence on, and back from each, a run takes in ``size`` sentences and more until it has ``min_words``.
    """
    found = sentences_of(data, bounds, PART_WORDS)
    n = len(found.hashes)
    length = np.append(0, np.cumsum(found.half_words))
    at = np.arange(n)
    onward = np.maximum(at + size, np.searchsorted(length, length[:-1] + 2 * min_words))
    back = np.minimum(at + 1 - size, np.searchsorted(length, length[1:] - 2 * min_words, side="right") - 1)
    starts, ends = np.concatenate([at, back]), np.concatenate([onward, at + 1])
    there = np.flatnonzero((starts >= 0) & (ends <= n))
    there = there[found.texts[starts[there]] == found.texts[ends[there] - 1]]
    starts, ends = np.divmod(np.unique(starts[there] * (n + 1) + ends[there]), n + 1)
    keys = range_hashes(found.hashes, starts, ends)
    checks = (range_hashes(mix(found.hashes), starts, ends) >> np.uint64(33)).astype(np.int32)
    texts = found.texts[starts]
    order = np.lexsort((starts, keys, texts))
    again = np.zeros(len(starts), bool)
    again[order[1:]] = (keys[order][1:] == keys[order][:-1]) & (texts[order][1:] == texts[order][:-1])
    return found, starts, ends, keys.view(np.int64), checks, again


def remove_repeated_spans(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = SENTENCES, min_words: int = MIN_WORDS
) -> DataFrame:
    """``docs`` with repeated sentences cut from ``text_col``; ``_sentences`` and ``_removed`` count them."""
    place = F.coalesce(F.col(id_col).cast("long"), F.lit(LAST))
    texts = docs.select(place.alias("place"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_encoders()
        for batch in batches:
            places, text_keys = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for first, _, data, bounds in slices(batch.column(2)):
                found, starts, _, keys, checks, again = _runs(data, bounds, size, min_words)
                owners = found.texts[starts]
                numbers = (np.arange(len(owners)) - np.searchsorted(owners, owners))[~again]
                rows, keys, checks = owners[~again] + first, keys[~again], checks[~again]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (keys, checks, places[rows], text_keys[rows], numbers.astype(np.int32))],
                    ["span", "check", "place", "text_key", "number"],
                )

    found = texts.mapInArrow(spans, "span long, check int, place long, text_key long, number int")
    repeated = (
        found.groupBy("span", "check")
        .agg(F.min("place").alias("first"), F.max("place").alias("last"))
        .where("first < last")
        .drop("last")
    )
    later = (
        found.join(repeated, ["span", "check"])
        .where("place > first")
        .groupBy("place", "text_key")
        .agg(F.collect_set("number").alias("_numbers"))
    )
    marked = docs.withColumns({"_place": place, "_text_key": F.xxhash64(text_col)}).join(
        later.withColumnsRenamed({"place": "_place", "text_key": "_text_key"}), ["_place", "_text_key"], "left"
    )

    def cut(texts: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        column = pa.array(texts, pa.string())
        out: list[str | None] = []
        counts, cuts = [], []
        for first, last, data, bounds in slices(column):
            found, starts, ends, _, _, again = _runs(data, bounds, size, min_words)
            begins = np.searchsorted(found.texts, np.arange(last - first + 1))
            runs = np.searchsorted(found.texts[starts], np.arange(last - first))
            marks = [np.flatnonzero(again)]
            marks += [runs[i - first] + np.asarray(numbers[i], np.int64) for i in range(first, last) if numbers[i] is not None]
            marked = np.concatenate(marks)
            edges = np.zeros(len(found.texts) + 1, np.int64)
            np.add.at(edges, starts[marked], 1)
            np.add.at(edges, ends[marked], -1)
            gone = np.cumsum(edges[:-1]) > 0
            raw = data.tobytes()
            for i in range(first, last):
                a, b = begins[i - first], begins[i - first + 1]
                counts.append(b - a)
                cuts.append(int(gone[a:b].sum()))
                if not cuts[-1]:
                    out.append(texts[i])
                else:
                    keep = np.flatnonzero(~gone[a:b]) + a
                    out.append(b"".join(raw[found.starts[j] : found.ends[j]] for j in keep).decode())
        return pd.DataFrame({"text": out, "sentences": counts, "removed": cuts})

    # Called nondeterministic so that a filter on the result does not cut every text a second time.
    cut_once = F.pandas_udf(cut, "text string, sentences long, removed long").asNondeterministic()
    cleaned = cut_once(F.col(text_col), F.col("_numbers"))
    return (
        marked.withColumn("_cut", cleaned)
        .withColumns({text_col: F.col("_cut.text"), "_sentences": F.col("_cut.sentences"), "_removed": F.col("_cut.removed")})
        .drop("_cut", "_numbers", "_place", "_text_key")
    )
