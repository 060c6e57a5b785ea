"""Remove every stretch of text that an earlier document already holds, byte by byte.

A byte goes if it lies in a string of 50 bytes that also starts in a document
with a smaller id. Windows of 50 bytes are dealt out by their anchor, the
smallest hash among the 20-byte strings inside them: equal windows have equal
anchors, and a run of windows with one anchor travels as one piece of text.

1. Only anchors that occur in two documents or more can belong to repeats.
   They are found from four bytes per anchor, before any text is moved.
2. The text around them meets by anchor. There all windows are sorted by their
   bytes, and equal ones by document. A window goes if the first of its equals
   is in a smaller document.

Pieces that are equal within one batch are settled there, so a passage that
many documents share is sent once per batch.

Defined results: a NULL text counts as empty. Rows with equal ids count as one
document and do not match each other. A row without an id comes after all
others. Texts shorter than a window stay whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubline.llm.text_arrays import mix, slices

WINDOW = 50
GRAM = 20
#: Bytes of text whose anchors, or whose repeated pieces, meet in one task.
ANCHOR_TEXT, PIECE_TEXT = 32 << 20, 8 << 20
#: Bytes of text within which equal pieces are settled before they are sent.
SETTLED_TEXT = 1 << 21
LAST = (1 << 63) - 1
RESULT = "n_bytes long, n_removed long, n_spans long, kept binary"


def _eights(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one integer that sorts like them."""
    padded = np.append(data, np.zeros(WINDOW + 8, np.uint8))
    return np.lib.stride_tricks.as_strided(padded[: len(data) + WINDOW].view(), (len(data) + WINDOW, 8), (1, 1)).copy().view(">u8").ravel().astype(np.uint64)


def anchor_runs(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows with equal anchors: the anchor, the first and last window start, and the text."""
    n = len(data)
    if n < WINDOW:
        return (np.zeros(0, np.uint64),) + (np.zeros(0, np.int64),) * 3
    eights = _eights(data)
    grams = mix(
        eights[:n] * np.uint64(0x9E3779B97F4A7C15)
        ^ mix(eights[8 : n + 8] * np.uint64(0xC2B2AE3D27D4EB4F) ^ eights[GRAM - 8 : n + GRAM - 8] + np.uint64(1))
    )
    least, width = grams, 1
    span = WINDOW - GRAM + 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[: n - WINDOW + 1], least[span - width : span - width + n - WINDOW + 1])
    texts = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    inside = texts[: n - WINDOW + 1] == texts[WINDOW - 1 :]
    opens = inside.copy()
    opens[1:] &= (least[1:] != least[:-1]) | ~inside[:-1]
    opens[1:] |= inside[1:] & (texts[1 : len(inside)] != texts[: len(inside) - 1])
    closes = inside.copy()
    closes[:-1] &= np.append(opens, False)[1 : len(inside)] | ~inside[1:]
    first, last = np.flatnonzero(opens), np.flatnonzero(closes)
    return least[first], first, last, texts[first]


def previous_factors(pieces: list[bytes], places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every window of ``pieces``: its piece, its start, and whether a piece with a smaller place has it too.

    Window starts are sorted by their bytes and, where those are equal, by
    place. So the first of a run of equal windows has the smallest place.
    """
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    windows = sizes - WINDOW + 1
    owners = np.repeat(np.arange(len(pieces)), windows)
    offsets = np.arange(len(owners)) - np.repeat(np.cumsum(windows) - windows, windows)
    at = np.repeat(np.cumsum(sizes) - sizes, windows) + offsets
    eights = _eights(np.frombuffer(b"".join(pieces), np.uint8))
    depths = [*range(0, WINDOW - 8, 8), WINDOW - 8]
    suffixes = np.lexsort([places[owners], *(eights[at + depth] for depth in reversed(depths))])
    at = at[suffixes]
    same = np.ones(len(at) - 1, bool)
    for depth in depths:
        key = eights[at + depth]
        same &= key[1:] == key[:-1]
    place = places[owners[suffixes]]
    run = np.maximum.accumulate(np.where(np.append(True, ~same), np.arange(len(at)), 0))
    found = np.zeros(len(at), bool)
    found[suffixes] = place > place[run]
    return owners, offsets, found


def _packed(rows: np.ndarray, values: np.ndarray, parts: int) -> pa.Table:
    """``values`` of documents ``rows``, as one row for each of ``parts`` groups of documents."""
    part = rows % parts
    order = np.argsort(part, kind="stable")
    there, opens = np.unique(part[order], return_index=True)
    cuts = np.append(opens, len(order))
    pieces = [order[a:b] for a, b in zip(cuts, cuts[1:], strict=False)] if len(there) else []
    columns = [pa.array(there, pa.int64()), pa.array([rows[x].tobytes() for x in pieces], pa.binary()), pa.array([values[x].tobytes() for x in pieces], pa.binary())]
    return pa.table(dict(zip(("part", "rows", "values"), columns, strict=True)))


PACKED = "part long, rows binary, values binary"


def _by_document(packed: DataFrame, width: int, name: str) -> DataFrame:
    """``row`` and all its values of ``width`` bytes in one binary column called ``name``."""

    def gather(table: pa.Table) -> pa.Table:
        rows = np.frombuffer(b"".join(table.column("rows").to_pylist()), np.int64)
        values = np.frombuffer(b"".join(table.column("values").to_pylist()), f"V{width}")
        order = np.argsort(rows, kind="stable")
        there, opens = np.unique(rows[order], return_index=True)
        groups = np.split(values[order], opens[1:]) if len(there) else []
        return pa.table({"row": pa.array(there, pa.int64()), name: pa.array([x.tobytes() for x in groups], pa.binary())})

    return packed.groupBy("part").applyInArrow(gather, f"row long, {name} binary")


def _buckets(docs: DataFrame, text: int) -> int:
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return int(size // text) + 1


def _shared_anchors(texts: DataFrame, buckets: int) -> DataFrame:
    """``row`` and packed 32-bit ``anchors``: those of its anchors that another document may have."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, rows = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for first, _, data, bounds in slices(batch.column(2), SETTLED_TEXT):
                anchors, _, _, owners = anchor_runs(data, bounds)
                # One entry for each anchor of each text, by bucket and anchor.
                bucket = (anchors % np.uint64(buckets)).astype(np.int32)
                short = (anchors >> np.uint64(32)).astype(np.uint32)
                order = np.lexsort([owners, short, bucket])
                bucket, short, owners = bucket[order], short[order], owners[order]
                new = np.ones(len(order), bool)
                new[1:] = (bucket[1:] != bucket[:-1]) | (short[1:] != short[:-1]) | (owners[1:] != owners[:-1])
                bucket, short, owners = bucket[new], short[new], owners[new] + first
                starts = np.searchsorted(bucket, np.arange(buckets + 1))
                out = []
                for k in range(buckets):
                    a, b = starts[k], starts[k + 1]
                    if a < b:
                        there, local = np.unique(owners[a:b], return_inverse=True)
                        out.append((k, short[a:b].tobytes(), local.astype(np.uint16 if len(there) < 1 << 16 else np.uint32).tobytes(), places[there].tobytes(), rows[there].tobytes()))
                yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in out], kind) for k, kind in enumerate(kinds)], names)

    def meet(table: pa.Table) -> pa.Table:
        short, places, rows = [], [], []
        for _, anchors, local, place, row in zip(*(c.to_pylist() for c in table.columns), strict=True):
            anchors = np.frombuffer(anchors, np.uint32)
            local = np.frombuffer(local, np.uint16 if len(local) == 2 * len(anchors) else np.uint32)
            short.append(anchors)
            places.append(np.frombuffer(place, np.int64)[local])
            rows.append(np.frombuffer(row, np.int64)[local])
        short, places, rows = map(np.concatenate, (short, places, rows))
        order = np.argsort(short, kind="stable")
        opens = np.flatnonzero(np.append(True, short[order][1:] != short[order][:-1]))
        shared = np.minimum.reduceat(places[order], opens) < np.maximum.reduceat(places[order], opens)
        kept = order[np.repeat(shared, np.diff(np.append(opens, len(order))))]
        return _packed(rows[kept], short[kept], buckets)

    names, kinds = ["bucket", "anchors", "local", "places", "rows"], [pa.int32(), *[pa.binary()] * 4]
    sent = texts.mapInArrow(send, "bucket int, anchors binary, local binary, places binary, rows binary")
    return _by_document(sent.groupBy("bucket").applyInArrow(meet, PACKED), 4, "anchors")


def _removals(texts: DataFrame, shared: DataFrame, buckets: int) -> DataFrame:
    """``row`` and packed ranges ``starts``, ``ends`` of its bytes that earlier documents hold."""
    marked = texts.join(shared, "row", "left").select("place", "row", "text", "anchors")

    def packed(bucket: int, rows: np.ndarray, places: np.ndarray, starts: np.ndarray, sizes: np.ndarray, text: bytes) -> tuple:
        return bucket, rows.tobytes(), places.tobytes(), starts.astype(np.int64).tobytes(), sizes.astype(np.int64).tobytes(), text

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column(3).is_valid())
            places, rows, known = batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(3)
            for first, last, data, bounds in slices(batch.column(2), SETTLED_TEXT):
                anchors, begins, ends, owners = anchor_runs(data, bounds)
                short = (anchors >> np.uint64(32)).astype(np.uint32)
                limits = np.searchsorted(owners, np.arange(last - first + 1))
                wanted = np.zeros(len(anchors), bool)
                for i in range(last - first):
                    listed = np.frombuffer(known[first + i].as_py(), np.uint32)
                    wanted[limits[i] : limits[i + 1]] = np.isin(short[limits[i] : limits[i + 1]], listed)
                raw = data.tobytes()
                earliest: dict[bytes, tuple[int, int]] = {}
                own = owners + first
                whole, pieces = [], []
                for k in np.flatnonzero(wanted)[np.argsort(places[own[wanted]], kind="stable")].tolist():
                    text = raw[begins[k] : ends[k] + WINDOW]
                    place = int(places[own[k]])
                    if earliest.setdefault(text, (place, k))[0] < place:
                        whole.append(k)
                    else:
                        pieces.append((int(anchors[k] % np.uint64(buckets)), k, text))
                out = []
                if whole:
                    k = np.array(whole)
                    out.append(packed(int(rows[own[k[0]]] % buckets), rows[own[k]], places[own[k]], begins[k] - bounds[owners[k]], ends[k] + WINDOW - begins[k], b""))
                pieces.sort(key=lambda x: x[0])
                opens = np.flatnonzero(np.diff([x[0] for x in pieces], prepend=-1)).tolist()
                for a, b in zip(opens, [*opens[1:], len(pieces)], strict=True):
                    k = np.array([x[1] for x in pieces[a:b]])
                    # Most of what is sent is this text, and the shuffle by itself packs it less tightly.
                    text = pa.compress(b"".join(x[2] for x in pieces[a:b]), "zstd", asbytes=True)
                    out.append(packed(pieces[a][0], rows[own[k]], places[own[k]], begins[k] - bounds[owners[k]], ends[k] + WINDOW - begins[k], text))
                yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in out], kind) for i, kind in enumerate(kinds)], names)

    def meet(table: pa.Table) -> pa.Table:
        found = [np.zeros((0, 3), np.int64)]
        distinct: dict[bytes, int] = {}
        places, owners = [], []
        for _, row, place, start, size, text in zip(*(c.to_pylist() for c in table.columns), strict=True):
            row, place, start, size = (np.frombuffer(x, np.int64) for x in (row, place, start, size))
            if not text:
                found.append(np.stack([row, start, start + size], axis=1))
                continue
            cuts = np.append(0, np.cumsum(size)).tolist()
            text = pa.decompress(text, cuts[-1], "zstd", asbytes=True)
            numbers = [distinct.setdefault(text[a:b], len(distinct)) for a, b in zip(cuts, cuts[1:], strict=False)]
            owners.append(np.stack([row, start, size, np.array(numbers)], axis=1))
            places.append(place)
        if distinct:
            owners, places = np.concatenate(owners), np.concatenate(places)
            least = np.full(len(distinct), LAST)
            np.minimum.at(least, owners[:, 3], places)
            later = places > least[owners[:, 3]]
            found.append(np.stack([owners[later, 0], owners[later, 1], owners[later, 1] + owners[later, 2]], axis=1))
            # What is left are first copies: parts of them may still stand in other pieces of earlier documents.
            piece, offset, repeated = previous_factors(list(distinct), least)
            piece, offset = piece[repeated], offset[repeated]
            opens = np.flatnonzero(np.append(True, (piece[1:] != piece[:-1]) | (offset[1:] != offset[:-1] + 1))) if len(piece) else np.zeros(0, np.int64)
            closes = np.append(opens[1:], len(piece)) - 1 if len(opens) else opens
            firsts = owners[~later]
            firsts = firsts[np.argsort(firsts[:, 3], kind="stable")]
            a, b = np.searchsorted(firsts[:, 3], piece[opens]), np.searchsorted(firsts[:, 3], piece[opens], side="right")
            copies = b - a
            which = np.repeat(a, copies) + np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
            begin = firsts[which, 1] + np.repeat(offset[opens], copies)
            end = firsts[which, 1] + np.repeat(offset[closes] + WINDOW, copies)
            found.append(np.stack([firsts[which, 0], begin, end], axis=1))
        ranges = np.concatenate(found)
        return _packed(ranges[:, 0], ranges[:, 1:].copy().view("V16").ravel(), buckets)

    names, kinds = ["bucket", "rows", "places", "starts", "sizes", "text"], [pa.int32(), *[pa.binary()] * 5]
    sent = marked.mapInArrow(send, "bucket int, rows binary, places binary, starts binary, sizes binary, text binary")
    return _by_document(sent.groupBy("bucket").applyInArrow(meet, PACKED), 16, "ranges")


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_bytes``, ``n_removed``, ``n_spans`` and the bytes ``kept``."""
    place = F.coalesce(F.col(id_col).cast("long"), F.lit(LAST))
    rows = docs.select(place.alias("place"), F.xxhash64(place, text_col).alias("row"), F.coalesce(text_col, F.lit("")).alias("text"))
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # One exchange of the texts serves both joins.
    texts = rows.repartition(partitions, "row")
    shared = _shared_anchors(rows, _buckets(rows, ANCHOR_TEXT))
    removals = _removals(texts, shared, _buckets(rows, PIECE_TEXT))

    def cut(texts: pd.Series, ranges: pd.Series) -> pd.DataFrame:
        out = []
        for text, found in zip(texts, ranges, strict=True):
            data = text.encode()
            if not found:
                out.append((len(data), 0, 0, data))
                continue
            spans = np.frombuffer(found, np.int64).reshape(-1, 2)
            edges = np.bincount(spans[:, 0], minlength=len(data) + 1) - np.bincount(spans[:, 1], minlength=len(data) + 1)
            gone = np.cumsum(edges[:-1]) > 0
            spans = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[0])
            out.append((len(data), int(gone.sum()), spans, np.frombuffer(data, np.uint8)[~gone].tobytes()))
        return pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    done = texts.join(removals, "row", "left").withColumn("cut", F.pandas_udf(cut, RESULT)("text", "ranges"))
    return done.select(F.when(F.col("place") < LAST, F.col("place")).alias(id_col), "cut.*")
