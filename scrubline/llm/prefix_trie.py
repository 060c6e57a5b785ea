"""Which conversations begin alike: a trie of all their prefixes.

Every distinct sequence of first turns is a node. The conversations that begin
with it are its members, so a node tells how often its turns could be computed
once instead of again.

Conversations are reduced to digests of their turns, equal ones to one path.
Paths are sorted over the whole cluster and cut into shards. A shard's part of
the trie is written as balanced parentheses, one pair for each node, with the
lowest depth of each block kept. The closing parenthesis of a node, found by
skipping blocks, delimits its subtree; counting adjacent pairs there gives its
leaves, and differences of running sums its members and savings. Nodes on the
way to a shard's first or last path may go on in the next shard. Each shard
knows how many turns it shares with its neighbours, counts such nodes once, and
their parts are added up at the end.

Defined results: turns are ordered by ``turn``, NULL first, ties by content. A
NULL role or text is empty. Repeated turns count as turns. Rows without a
conversation id are left out. A conversation's digests (20 bytes a turn) are
held in memory as one value; its texts are not. Without conversations there is
no node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubline.scratch import scratch_root

#: Bytes of a turn on a path: an MD5 digest and the length of its text.
TURN = 20
#: Parentheses of a block, and nodes of a shard that are encoded together.
BLOCK, PIECE_NODES = 64, 1 << 18
#: A node with very many children passes its name on in so many groups.
SALTS = 64
#: Bytes of joined ids that are handed on as one value.
IDS_BYTES = 1 << 20
PARTS = (
    "node binary, depth long, conv_id long, parent_conv_id long, shared_parent binary, shared boolean, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long"
)


class BalancedParentheses:
    """A tree in preorder: every node opens, holds its children, and closes."""

    def __init__(self, depths: np.ndarray):
        """``depths`` of the nodes in preorder; each is at most one more than the one before."""
        closed = np.append(depths[:-1] - depths[1:], depths[-1] - depths[0]) + 1
        self.opens = np.arange(len(depths)) + np.cumsum(closed) - closed
        self.open = np.zeros(2 * len(depths), bool)
        self.open[self.opens] = True
        self.excess = np.cumsum(np.where(self.open, 1, -1))
        # A heap over blocks: the lowest excess of each block, of each pair of blocks, and so on up to entry 1.
        blocks = -(-len(self.excess) // BLOCK)
        self.leaves = 1 << (blocks - 1).bit_length()
        self.lowest = np.full(2 * self.leaves, len(depths) + 1)
        self.lowest[self.leaves : self.leaves + blocks] = np.minimum.reduceat(self.excess, np.arange(blocks) * BLOCK)
        first = self.leaves
        while first > 1:
            self.lowest[first // 2 : first] = self.lowest[first : 2 * first].reshape(-1, 2).min(axis=1)
            first //= 2

    def find_close(self, at: np.ndarray) -> np.ndarray:
        """Where the nodes that open at ``at`` close: the first place after it with an excess lower by one."""
        wanted, place = self.excess[at] - 1, at + 1

        def scan(going: np.ndarray) -> np.ndarray:
            """Move on inside blocks; returns the nodes that do not close in theirs."""
            ended = [going[:0]]
            while len(going):
                going = going[self.excess[place[going]] != wanted[going]]
                place[going] += 1
                outside = place[going] % BLOCK == 0
                ended.append(going[outside])
                going = going[~outside]
            return np.concatenate(ended)

        left = scan(np.arange(len(at)))
        entry, wanted_left = self.leaves + (place[left] - 1) // BLOCK, wanted[left]
        going = np.arange(len(left))
        while len(going):
            now = entry[going]
            done_with_pair = now % 2 == 1
            entry[going] = np.where(done_with_pair, now // 2, now + 1)
            going = going[done_with_pair | (self.lowest[entry[going]] > wanted_left[going])]
        while len(inner := np.flatnonzero(entry < self.leaves)):
            entry[inner] *= 2
            entry[inner] += self.lowest[entry[inner]] > wanted_left[inner]
        place[left] = (entry - self.leaves) * BLOCK
        scan(left)
        return place


def shared_turns(a: bytes, b: bytes) -> int:
    """How many first turns two paths have in common."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n // TURN
    return int(np.argmax(np.frombuffer(a, np.uint8, n) != np.frombuffer(b, np.uint8, n))) // TURN


def _nodes(paths: list[tuple[bytes, int, int]], before: int, after: int) -> pa.RecordBatch:
    """The nodes of one shard of sorted distinct paths ``(path, conversations, smallest id)``.

    ``before`` and ``after`` say how many turns the neighbouring paths share with the first and last one; -1: no
    neighbour. Counts are parts that add up with those of other shards.
    """
    names, depths, sizes, ends, least, parents = [], [], [], [], [], []
    way: list[tuple[int, object]] = []
    previous = None
    for path, n, conversation in paths:
        common = -1 if previous is None else shared_turns(previous, path)
        del way[common + 1 :]
        for depth in range(common + 1, len(path) // TURN + 1):
            turn = path[(depth - 1) * TURN : depth * TURN] if depth else b""
            parent, digest = way[-1] if way else (0, hashlib.md5())
            digest = digest.copy()
            digest.update(turn)
            way.append((len(names), digest))
            names.append(digest.digest())
            depths.append(depth)
            sizes.append(int.from_bytes(turn[-4:]))
            ends.append(0)
            least.append(conversation)
            parents.append(parent)
        ends[-1] = n
        previous = path
    for node in range(len(names) - 1, 0, -1):
        least[parents[node]] = min(least[parents[node]], least[node])

    tree = BalancedParentheses(np.array(depths))
    closes = tree.find_close(tree.opens)
    until = np.cumsum(tree.open)[closes]
    nodes, sizes, up = np.arange(len(names)), np.array(sizes), np.array(parents)

    def total(values: np.ndarray) -> np.ndarray:
        """Sums over subtrees, as differences of the running sum."""
        sums = np.append(0, np.cumsum(values))
        return sums[until] - sums[nodes]

    counted, shared = np.ones(len(names), bool), np.zeros(len(names), bool)
    counted[: before + 1] = False
    shared[: before + 1] = True
    shared[[node for node, _ in way[: after + 1]]] = True
    pairs = tree.open & ~np.append(tree.open[1:], False)
    # The last path may go on in the next shard; then its end is no leaf.
    pairs[tree.opens[-1]] = after < len(previous) // TURN
    leaves = np.cumsum(pairs)
    members = total(np.array(ends))
    below_shared = shared[up]
    below_shared[0] = False
    inside = ~below_shared
    inside[0] = False
    columns = [
        pa.array(names, pa.binary()),
        pa.array(depths, pa.int64()),
        pa.array(least, pa.int64()),
        pa.array(np.array(least)[up], mask=~inside),
        pa.array([names[p] if b else None for p, b in zip(parents, below_shared, strict=True)], pa.binary()),
        pa.array(shared),
        pa.array(members),
        pa.array(np.bincount(up[1:][counted[1:]], minlength=len(names))),
        pa.array(leaves[closes] - leaves[tree.opens] + pairs[tree.opens]),
        pa.array(total((members - counted) * sizes)),
    ]
    return pa.RecordBatch.from_arrays(columns, [part.split()[0] for part in PARTS.split(", ")])


def _paths(turns: DataFrame, ids: DataFrame | None, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Every conversation's turns as digests in order."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    digest = F.concat(F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text)), F.lpad(F.hex(F.octet_length(text)), 8, "0"))
    turn = F.struct(F.col(turn_col).isNotNull().alias("numbered"), F.col(turn_col).alias("turn"), digest.alias("digest"))
    rows = turns.select(F.col(id_col).cast("long").alias("conv_id"), turn.alias("turn"))
    if ids is not None:
        rows = rows.unionByName(ids.select(F.col(id_col).cast("long").alias("conv_id")), allowMissingColumns=True)
    ordered = F.transform(F.array_sort(F.collect_list("turn")), lambda t: t["digest"])
    return rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.unhex(F.array_join(ordered, "")).alias("path"))


def _neighbours(paths: DataFrame) -> dict[int, tuple[int, int]]:
    """For each shard, the turns its first and last path share with the paths before and after it."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        earlier = None
        for row in (row for batch in batches for row in batch.to_pylist()):
            if earlier is not None:
                common = shared_turns(earlier["last"], row["first"])
                yield pa.RecordBatch.from_pylist([{"earlier": earlier["shard"], "later": row["shard"], "common": common}])
            earlier = row

    borders = paths.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    pairs = borders.repartition(1).sortWithinPartitions("shard").mapInArrow(compare, "earlier long, later long, common long").collect()
    before, after = {p.later: p.common for p in pairs}, {p.earlier: p.common for p in pairs}
    return {shard: (before.get(shard, -1), after.get(shard, -1)) for shard in before.keys() | after.keys()}


def _id_digests(ends: DataFrame) -> DataFrame:
    """For every node where conversations end: the SHA-256 of their ids in ascending order, joined by commas.

    Ids are joined side by side, however many a node has; only the digest itself runs through them in turn.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, first, ids, size = None, None, [], 0
        for batch in batches:
            out = []
            for now, conversation in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if now != node or size >= IDS_BYTES:
                    if ids:
                        out.append({"node": node, "first": first, "ids": ",".join(ids)})
                    node, first, ids, size = now, conversation, [], 0
                ids.append(str(conversation))
                size += len(ids[-1]) + 1
            yield pa.RecordBatch.from_pylist(out, schema=joined)
        if ids:
            yield pa.RecordBatch.from_pylist([{"node": node, "first": first, "ids": ",".join(ids)}], schema=joined)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if row["node"] == node:
                    state.update(b",")
                else:
                    if state:
                        out.append({"node": node, "ends_sha256": state.hexdigest()})
                    node, state = row["node"], hashlib.sha256()
                state.update(row["ids"].encode())
            yield pa.RecordBatch.from_pylist(out, schema=digests)
        if state:
            yield pa.RecordBatch.from_pylist([{"node": node, "ends_sha256": state.hexdigest()}], schema=digests)

    joined = pa.schema([("node", pa.binary()), ("first", pa.int64()), ("ids", pa.string())])
    digests = pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())])
    sorted_ends = ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
    pieces = sorted_ends.mapInArrow(join, "node binary, first long, ids string")
    return pieces.repartition("node").sortWithinPartitions("node", "first").mapInArrow(digest, "node binary, ends_sha256 string")


def prefix_trie(
    turns: DataFrame,
    ids: DataFrame | None = None,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns``, the empty one included.

    ``ids`` may name conversations that have no turns. A node is named by its smallest member ``conv_id`` and its
    ``depth`` in turns. ``saved_tokens`` counts the bytes of text that members of its subtree share, each beyond its
    first use; ``ends_sha256`` digests the ids of the members that have no further turn.
    """
    scratch_root(turns.sparkSession)
    conversations = _paths(turns, ids, id_col, turn_col, role_col, text_col).checkpoint()
    distinct = conversations.groupBy("path").agg(F.count("*").alias("n"), F.min("conv_id").alias("conv_id"))
    paths = distinct.repartitionByRange("path").sortWithinPartitions("path").withColumn("shard", F.spark_partition_id()).checkpoint()
    neighbours = _neighbours(paths)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[bytes, int, int]] = []
        nodes, before, after = 0, -1, -1
        for batch in batches:
            for path, n, conversation, shard in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if not held:
                    before, after = neighbours.get(shard, (-1, -1))
                elif nodes >= PIECE_NODES:
                    common = shared_turns(held[-1][0], path)
                    yield _nodes(held, before, common)
                    held, nodes, before = [], 0, common
                held.append((path, n, conversation))
                nodes += len(path) // TURN + 1
        if held:
            yield _nodes(held, before, after)

    ends = _id_digests(conversations.select(F.unhex(F.md5("path")).alias("node"), "conv_id"))
    parts = paths.select("path", "n", "conv_id", "shard").mapInArrow(build, PARTS).unionByName(ends, allowMissingColumns=True)
    sums = {c: F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")}
    single = {c: F.max(c).alias(c) for c in ("depth", "parent_conv_id", "shared_parent", "shared", "ends_sha256")}
    nodes = parts.groupBy("node").agg(F.min("conv_id").alias("conv_id"), *sums.values(), *single.values()).checkpoint()

    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")
    names = nodes.where("shared").select(F.col("node").alias("shared_parent"), F.col("conv_id").alias("parent_name"), salts)
    named = nodes.withColumn("salt", F.pmod(F.xxhash64("node"), F.lit(SALTS)).cast("int")).join(names, ["shared_parent", "salt"], "left")
    return named.select(
        F.col("conv_id").alias(id_col),
        "depth",
        F.coalesce("parent_conv_id", "parent_name").alias("parent_conv_id"),
        *sums,
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
