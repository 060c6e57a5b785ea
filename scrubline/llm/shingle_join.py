"""Join documents whose sets of word shingles are similar, and name the groups.

Two sets are linked when their Jaccard similarity reaches a percentage. The
links are found exactly:

1. Documents with equal sets become one set.
2. Linked sets share one of their rarest shingles (the prefix rule), so sets
   meet by prefix shingle. Frequent shingles, counted over all documents, are
   ordered last. Larger sets must share several shingles of a slightly longer
   prefix, and a histogram of 32 shingle classes bounds how much two sets
   differ; both drop chance meetings before any set is moved. Where many sets
   near each other meet, each is tied to one of them, so that the links grow
   with the sets and not with their pairs.
3. The sets that still meet form candidate clusters. Where these are large, their
   sets meet again with more classes, as 32 do not tell large sets apart. Then
   each set is sent once to its cluster. There a T-occurrence search (DivideSkip) merges the short
   inverted lists of a set, probes the long ones by binary search, and keeps
   the sets that reach the required overlap. Large clusters are searched in
   pairs of blocks, so no task holds more than two blocks.

Defined results: NULL and empty texts have no shingles and no links. Texts of
fewer words than a shingle are one shingle. Repeated rows are linked. Rows
without an id take part; a group's name is its smallest id. Sets are compared
by 64-bit hashes of their shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubline.llm.components import connected_components
from scrubline.llm.text_arrays import mix, shingle_sets, slices
from scrubline.llm.word_ids import release_encoders
from scrubline.scratch import new_run_dir, scratch_root

#: Frequent shingles that are ordered last, and how many sets make a shingle frequent. Any choice gives the same links.
FREQUENT, FREQUENT_SETS = 1 << 16, 100
#: Bytes of text whose shingles are counted together, and how many small counters a task keeps to notice repeated ones.
COUNTED_BYTES, COUNTERS = 1 << 22, 1 << 25
#: Sets that meet at one shingle are compared pair by pair up to this many, and sent to one cluster beyond it.
COMPARED = 1_000
#: More sets than this that are near each other at one shingle are tied to one of them instead of each to each.
PAIRED = 32
#: Shingles in one block of a cluster, over all its sets.
BLOCK = 1 << 21
#: Entries of inverted lists that are counted together.
MERGED = 1 << 20
CLASSES = 32
#: Shingles a class of a large set, and the most classes: with fewer classes, sets by chance seem no further apart than links.
PER_CLASS, FINE_CLASSES = 16, 1 << 10
#: One more common prefix shingle is asked for with every so many shingles of a set.
PER_SHARED = 64


def set_key(shingles: np.ndarray) -> int:
    """A signed 64-bit hash of a set of shingles."""
    with np.errstate(over="ignore"):
        return int(mix(np.array([shingles.sum(dtype=np.uint64) + mix(shingles).sum(dtype=np.uint64) * np.uint64(3)])).view(np.int64)[0])


def histogram(shingles: np.ndarray, classes: int) -> bytes:
    """How many shingles fall in each class (a power of two), up to 255."""
    counted = np.bincount((shingles & np.uint64(classes - 1)).astype(np.int64), minlength=classes)
    return np.minimum(counted, 255).astype(np.uint8).tobytes()


def fine_histogram(shingles: np.ndarray) -> bytes:
    """A histogram with classes in proportion to the set; empty where ``CLASSES`` are enough."""
    classes = min(1 << (-(-len(shingles) // PER_CLASS) - 1).bit_length(), FINE_CLASSES)
    return histogram(shingles, classes) if classes > CLASSES else b""


def finely_near(fine: np.ndarray, x: np.ndarray, y: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Which pairs ``(x, y)`` of rows differ in at most ``most`` shingles by their fine histograms, or have none."""
    near = np.ones(len(x), bool)
    widths = np.array([len(f) for f in fine])
    common = np.minimum(widths[x], widths[y])
    for width in np.unique(common[common > 0]):
        at = np.flatnonzero(common == width)
        rows, places = np.unique(np.concatenate([x[at], y[at]]), return_inverse=True)
        # Classes are taken modulo a power of two, so a longer histogram folds into a shorter one.
        counts = np.stack([np.frombuffer(f, np.uint8).reshape(-1, width).sum(axis=0, dtype=np.int16) for f in fine[rows]])
        one, two = places[: len(at)], places[len(at) :]
        for part in np.array_split(np.arange(len(at)), len(at) * width // (1 << 22) + 1):
            differ = np.abs(counts[one[part]] - counts[two[part]]).sum(axis=1, dtype=np.int64)
            near[at[part]] = differ <= most[at[part]]
    return near


def _sets(docs: DataFrame, size: int) -> DataFrame:
    """Each document's shingle count and set key; now and then a row also lists the frequent shingles near it."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(ids: pa.Array, sets: list[np.ndarray]) -> pa.RecordBatch:
            keys = [set_key(x) if len(x) else None for x in sets]
            own = list({k: x for k, x in zip(keys, sets, strict=True) if k is not None}.values())
            values, counts = np.unique(np.concatenate(own or [np.zeros(0, np.uint64)]), return_counts=True)
            at = (values % np.uint64(COUNTERS)).astype(np.int64)
            earlier = seen[at].astype(np.int64)
            seen[at] = np.minimum(earlier + counts, 255)
            common = earlier + counts >= 3
            counts = np.where(earlier < 3, earlier + counts, counts)
            # The first row carries the whole list, as Arrow arrays: Python objects would take many times the room.
            entries = pa.StructArray.from_arrays([pa.array(values[common].view(np.int64)), pa.array(counts[common].astype(np.int64))], ["shingle", "sets"])
            ends = pa.array(np.append(0, np.full(len(sets), len(entries))), pa.int32())
            columns = [ids, pa.array([len(x) for x in sets], pa.int64()), pa.array(keys, pa.int64()), pa.ListArray.from_arrays(ends, entries)]
            return pa.RecordBatch.from_arrays(columns, ["id", "n_shingles", "set_key", "common"])

        release_encoders()
        seen = np.zeros(COUNTERS, np.uint8)
        for batch in batches:
            begin, size_held, held = 0, 0, []
            for _, last, data, bounds in slices(batch.column(1)):
                held += shingle_sets(data, bounds, size)
                size_held += len(data)
                if size_held >= COUNTED_BYTES or last == batch.num_rows:
                    yield rows(batch.column(0).slice(begin, last - begin), held)
                    begin, size_held, held = last, 0, []

    return docs.mapInArrow(measure, "id long, n_shingles long, set_key long, common array<struct<shingle: long, sets: long>>")


def _meetings(docs: DataFrame, size: int, percent: int, frequent: np.ndarray, order: np.ndarray, parts: int = 0) -> DataFrame:
    """Pairs of set keys that may be linked, as few as connect every candidate cluster.

    ``frequent`` shingles (sorted) come last in every set, by their place in ``order``.
    With ``parts``, shingles are dealt to so many parts, and each set's fine histogram goes once to each.

    If a set of n shingles shares T or more with another, its first n - T + k
    shingles hold k of them; T is at least ``percent`` of n for both sets.
    """

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, bounds in slices(batch.column(1)):
                sets = {set_key(x): x for x in shingle_sets(data, bounds, size) if len(x)}
                out: list[tuple[np.ndarray, int, int, bytes, bytes]] = []
                for key, x in sets.items():
                    n = len(x)
                    rank = np.searchsorted(frequent, x)
                    last = frequent[np.minimum(rank, len(frequent) - 1)] == x if len(frequent) else np.zeros(n, bool)
                    prefix = np.concatenate([x[~last], x[last][np.argsort(order[rank[last]])]])[: n - -(-percent * n // 100) + 1 + n // PER_SHARED]
                    out.append((prefix, key, n, histogram(x, CLASSES), fine_histogram(x) if parts else b""))
                repeats = [len(x[0]) for x in out]
                rows = np.repeat(np.arange(len(out)), repeats)
                column = lambda k, kind, rows=rows, out=out: pa.array([x[k] for x in out], kind).take(pa.array(rows))
                shingles = np.concatenate([x[0] for x in out]).view(np.int64) if out else np.zeros(0, np.int64)
                fine = column(4, pa.binary())
                if parts and len(rows):
                    # Parts are read by rising shingle, so a set's least shingle there brings the histogram.
                    part = shingles % parts
                    by_part = np.lexsort((shingles, part, rows))
                    first = np.append(True, (np.diff(rows[by_part]) != 0) | (np.diff(part[by_part]) != 0))
                    brings = np.zeros(len(rows), bool)
                    brings[by_part[first]] = True
                    fine = pc.if_else(pa.array(brings), fine, pa.scalar(b"", pa.binary()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shingles), column(1, pa.int64()), column(2, pa.int32()), column(3, pa.binary()), fine],
                    ["shingle", "set_key", "n", "classes", "fine"],
                )

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pairs(shingles, keys, sizes, classes) -> pa.RecordBatch:
            opens = np.flatnonzero(np.append(True, shingles[1:] != shingles[:-1]))
            lengths = np.diff(np.append(opens, len(shingles)))
            found = [np.zeros((0, 3), np.int64)]
            fine = np.array([known.get(key, b"") for key in keys.tolist()], object) if known else None
            for length in np.unique(lengths[lengths > 1]):
                starts = opens[lengths == length]
                if length > COMPARED:
                    members = starts[:, None] + np.arange(length)
                    first, other = np.repeat(keys[starts], length), keys[members.ravel()]
                    found.append(np.stack([first, other, np.zeros(len(first), np.int64)], axis=1))
                    continue
                a, b = np.triu_indices(length, 1)
                for part in np.array_split(starts, len(starts) * len(a) // 500_000 + 1):
                    x, y = (part[:, None] + a).ravel(), (part[:, None] + b).ravel()
                    differ = np.zeros(len(x), np.int64)
                    for k in range(CLASSES):
                        differ += np.abs(classes[x, k] - classes[y, k])
                    most = (sizes[x] + sizes[y]) * (100 - percent) // (100 + percent)
                    near = np.flatnonzero(differ <= most)
                    if fine is not None:
                        near = near[finely_near(fine, x[near], y[near], most[near])]
                    x, y = x[near], y[near]
                    if length > PAIRED:
                        members = (part[:, None] + np.arange(length)).ravel()
                        group, many = near_groups(keys, members, x, y)
                        ties = members[many]
                        found.append(np.stack([group[many], keys[ties], np.zeros(len(ties), np.int64)], axis=1))
                        single = ~np.isin(x, ties)
                        x, y = x[single], y[single]
                    found.append(np.stack([keys[x], keys[y], 1 + np.minimum(sizes[x], sizes[y]) // PER_SHARED], axis=1))
            edges = np.concatenate(found)
            edges = edges[edges[:, 0] != edges[:, 1]]
            edges[:, :2].sort(axis=1)
            edges, shared = np.unique(edges, axis=0, return_counts=True)
            return pa.RecordBatch.from_arrays([*map(pa.array, edges.T.copy()), pa.array(shared)], ["a", "b", "needed", "shared"])

        held = None
        known: dict[int, bytes] = {}
        for batch in batches:
            now = [
                batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(2).to_numpy().astype(np.int64),
                np.frombuffer(b"".join(batch.column(3).to_pylist()), np.uint8).reshape(-1, CLASSES).astype(np.int16),
            ]
            if parts:
                known.update((key, f) for key, f in zip(now[1].tolist(), batch.column(4).to_pylist(), strict=True) if f)
            if held is not None:
                now = [np.concatenate(x) for x in zip(held, now, strict=True)]
            if not len(now[0]):
                continue
            # The last shingle may go on in the next batch; a long list is compared with its first set meanwhile.
            cut = int(np.searchsorted(now[0], now[0][-1]))
            if len(now[0]) - cut > 4 * COMPARED:
                yield pairs(*now)
                held = [np.concatenate([x[cut : cut + 1]] * (COMPARED + 1)) for x in now]
                continue
            if cut:
                yield pairs(*(x[:cut] for x in now))
            held = [x[cut:] for x in now]
        if held is not None:
            yield pairs(*held)

    rows = docs.mapInArrow(prefixes, "shingle long, set_key long, n int, classes binary, fine binary")
    met = rows.repartition(F.pmod("shingle", F.lit(parts)) if parts else F.col("shingle")).sortWithinPartitions("shingle").mapInArrow(meet, "a long, b long, needed long, shared long")
    return met.groupBy("a", "b").agg(F.min("needed").alias("needed"), F.sum("shared").alias("shared")).where("shared >= needed")


def near_groups(keys: np.ndarray, members: np.ndarray, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest key that near pairs ``(x, y)`` lead to from each of ``members``, and which are in groups of over PAIRED."""
    places = np.zeros(members.max() + 1, np.int64)
    places[members] = np.arange(len(members))
    x, y, least = places[x], places[y], np.arange(len(members))
    while True:
        before = least.copy()
        np.minimum.at(least, x, before[y])
        np.minimum.at(least, y, before[x])
        least = least[least]
        if (least == before).all():
            break
    names = np.full(len(members), np.iinfo(np.int64).max)
    np.minimum.at(names, least, keys[members])
    return names[least], np.bincount(least, minlength=len(members))[least] > PAIRED


def search(sets: list[np.ndarray], percent: int, blocks: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that connect all linked ``sets`` (sorted arrays) of one cluster, by T-occurrence search.

    A pair that earlier links connect already is not searched again. If
    ``blocks`` is given, only pairs from two different blocks are looked for.
    """
    sizes = np.array([len(x) for x in sets])
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values = values[order]
    postings = np.repeat(np.arange(len(sets), dtype=np.int32), sizes)[order]
    opens = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
    keys, ends = values[opens], np.append(opens[1:], len(values))
    # These are as large as all sets together, and not needed during the search.
    del values, order
    group = np.arange(len(sets))
    links = []
    for query, own in enumerate(sets):
        lists = np.searchsorted(keys, own)
        lengths = ends[lists] - opens[lists]
        by_length = np.argsort(lengths, kind="stable")
        needed = -(-percent * len(own) // 100)
        # DivideSkip: long lists are set aside, as many as leave the short ones a threshold of at least one.
        aside = min(int(needed / (0.01 * np.log2(max(lengths.max(), 2)) + 1)), needed - 1)
        short, long = lists[by_length[: len(own) - aside]], lists[by_length[len(own) - aside :]]
        counts = np.zeros(len(sets), np.int64)
        merged = np.cumsum(ends[short] - opens[short])
        for part in np.split(short, np.searchsorted(merged, np.arange(MERGED, merged[-1], MERGED))):
            if len(part):
                counts += np.bincount(np.concatenate([postings[opens[k] : ends[k]] for k in part]), minlength=len(sets))
        wanted = (counts >= needed - aside) & (group != group[query]) & (100 * sizes >= percent * len(own)) & (100 * len(own) >= percent * sizes)
        if blocks is not None:
            wanted &= blocks != blocks[query]
        found = np.flatnonzero(wanted)
        overlap = counts[found]
        required = -(-percent * (len(own) + sizes[found]) // (100 + percent))
        for done, k in enumerate(long):
            alive = overlap + (len(long) - done) >= required
            if not alive.all():
                found, overlap, required = found[alive], overlap[alive], required[alive]
            if not len(found):
                break
            listed = postings[opens[k] : ends[k]]
            at = np.minimum(np.searchsorted(listed, found), len(listed) - 1)
            overlap = overlap + (listed[at] == found)
        for other in found[overlap >= required]:
            if group[other] != group[query]:
                links.append((query, int(other)))
                group[group == group[other]] = group[query]
    return links


def _written(df: DataFrame, label: str) -> DataFrame:
    """``df`` from a file, so that its size is known when joins with it are planned."""
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _texts_of(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """The documents that sets are read from; where their ids are few, the other texts are not shuffled."""
    return docs.join(clusters.select("from_id"), F.col("id").eqNullSafe(F.col("from_id")), "left_semi")


def _links(docs: DataFrame, size: int, percent: int, clusters: DataFrame) -> DataFrame:
    """Links between set keys; ``clusters`` gives each set's size and the document to read it from."""
    blocks = clusters.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / BLOCK).cast("int").alias("blocks"))
    placed = clusters.join(blocks, "cluster").withColumn("block", F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int"))
    texts = _texts_of(docs, clusters).join(placed, F.col("id").eqNullSafe(F.col("from_id"))).drop("from_id")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(2).to_numpy()
            for first, last, data, bounds in slices(batch.column(1)):
                sets = shingle_sets(data, bounds, size)
                # Rows with equal ids may hold other texts.
                kept = [i for i, x in enumerate(sets) if len(x) and set_key(x) == keys[first + i]]
                rows = batch.slice(first, last - first).take(pa.array(kept, pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [rows.column(3), rows.column(4), rows.column(5), rows.column(2), pa.array([sets[i].tobytes() for i in kept], pa.binary())],
                    ["cluster", "blocks", "block", "set_key", "shingles"],
                )

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(rows: list[dict]) -> list[tuple[int, int]]:
            rows = list({r["set_key"]: r for r in rows}.values())
            mixed = np.array([r["block"] for r in rows]) if rows[0]["two"] - rows[0]["one"] > 1 else None
            sets = [np.frombuffer(r["shingles"], np.uint64) for r in rows]
            return [(rows[i]["set_key"], rows[j]["set_key"]) for i, j in search(sets, percent, mixed)] if len(rows) > 1 else []

        release_encoders()
        held: list[dict] = []
        name = lambda r: (r["cluster"], r["one"], r["two"])
        for batch in batches:
            found: list[tuple[int, int]] = []
            # Large sets take much room, so only a few are copied out of the batch at a time.
            for row in (row for at in range(0, batch.num_rows, 64) for row in batch.slice(at, 64).to_pylist()):
                if held and name(held[0]) != name(row):
                    found += links(held)
                    held = []
                held.append(row)
            yield pa.RecordBatch.from_pylist([{"a": a, "b": b} for a, b in found], schema=arrow)
        if held:
            yield pa.RecordBatch.from_pylist([{"a": a, "b": b} for a, b in links(held)], schema=arrow)

    arrow = pa.schema([("a", pa.int64()), ("b", pa.int64())])
    sets = texts.select("id", "text", "set_key", "cluster", "blocks", "block").mapInArrow(
        read, "cluster long, blocks int, block int, set_key long, shingles binary"
    )
    # Neighbouring blocks are searched as one, so no block needs a search of its own unless it is the only one.
    others = sets.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).where("blocks = 1 OR other <> block")
    paired = others.withColumns(
        {"one": F.least("block", "other"), "two": F.greatest("block", "other")}
    )
    dealt = paired.drop("blocks", "other").repartition("cluster", "one", "two").sortWithinPartitions("cluster", "one", "two")
    return dealt.mapInArrow(look, "a long, b long")


def similar_groups(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``n_shingles``, and ``component_id``, the smallest id that links lead to."""
    scratch_root(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    measured = _sets(texts, size).checkpoint()
    counted = measured.select(F.inline("common")).groupBy("shingle").agg(F.sum("sets").alias("sets"))
    top = counted.where(F.col("sets") >= FREQUENT_SETS).orderBy(F.desc("sets"), "shingle").limit(FREQUENT).collect()
    by_count = np.array([row.shingle for row in reversed(top)], np.int64).view(np.uint64)
    order = np.argsort(by_count)
    frequent = by_count[order]

    meetings = connected_components(_meetings(texts, size, percent, frequent, order))
    sets = measured.where("set_key IS NOT NULL").groupBy("set_key").agg(F.min("id").alias("from_id"), F.max("n_shingles").alias("n_shingles"))
    cluster_of = lambda met: met.select(F.col("node").alias("set_key"), F.col("component").alias("cluster"))
    clusters = _written(cluster_of(meetings).join(sets, "set_key"), "clusters")
    large = clusters.groupBy("cluster").agg(F.sum("n_shingles").alias("held")).where(F.col("held") > BLOCK)
    held = large.agg(F.sum("held")).first()[0]
    if held:
        members = _written(clusters.join(large, "cluster", "left_semi").drop("cluster"), "members")
        again = connected_components(_meetings(_texts_of(texts, members), size, percent, frequent, order, parts=-(-held // BLOCK)))
        small = clusters.join(large, "cluster", "left_anti")
        clusters = _written(small.unionByName(cluster_of(again).join(members, "set_key")), "clusters")
    groups = connected_components(_links(texts, size, percent, clusters))

    named = sets.join(groups.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn(
        "component", F.coalesce("component", "set_key")
    )
    names = named.groupBy("component").agg(F.min("from_id").alias("component_id"))
    members = named.join(names, "component").select("set_key", "component_id")
    return measured.join(members, "set_key", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    )
