"""The tree of conversation beginnings: which conversations start with the same turns, and what sharing them saves.

Every distinct sequence of first turns is a node; its members are the conversations that start with it.  Conversations are
hashed turn by turn, sorted, and cut into shards.  In each shard an index leads from a place and the turn there to a
bitmap of conversations; starting from the root's bitmap, its intersections with these postings are the children, their bit
counts the members, and what no child takes ends there.  The shards' nodes are then added up.

What a node's whole subtree holds needs no walk through the merged tree.  In each subtree every node belongs to its
smallest member, and from some depth on a conversation is the smallest member of all nodes on its way.  So each
conversation adds one figure to the nodes above that depth.

Turns and beginnings are compared by 64-bit hashes.  Long conversations are cut into pieces of ``PIECE_TURNS`` turns that
shards treat like conversations of their own, so no conversation or beginning gathers its turns in one task.

Defined cases: turns are taken in the order of ``turn``, nulls first, and equal ones in a fixed order; a null role or text
is an empty one; repeated rows are turns of their own; rows without ``conv_id`` are left out; further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billing_audit.llm.frames import documents, looked_up, written

#: Turns of one conversation that lie together.
PIECE_TURNS = 512
#: Pieces whose bitmaps are intersected together.
SHARD_PIECES = 2048

NODE = ["depth", "node"]
WORD = r"[^\x20\x09-\x0D]+"


def _offsets(lengths: np.ndarray) -> np.ndarray:
    return np.r_[0, np.cumsum(lengths)]


def _lists(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces of sorted turns: neighbours of one conversation."""
    for batch in batches:
        ids = batch.column("conv_id").to_numpy()
        first = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]][: len(ids)])
        since = np.arange(len(ids)) - np.repeat(first, np.diff(np.r_[first, len(ids)]))
        first = np.flatnonzero(since % PIECE_TURNS == 0)
        cuts = np.r_[first, len(ids)]
        yield pa.RecordBatch.from_pydict(
            {
                "conv_id": pa.array(ids[first]),
                "place": batch.column("place").take(pa.array(first)),
                "turns": _lists(batch.column("turn_hash").to_numpy(), cuts),
                "words": _lists(batch.column("n_words").to_numpy(), cuts),
            }
        )


def conversation_pieces(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The hashed turns of all conversations in pieces.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` may list further ``conv_id`` that have no
    turn.  Returns ``conv_id``, ``start`` (turns before the piece), ``before`` (the beginning that it goes on from),
    ``turns``, ``words``, ``later`` (words in later pieces) and ``last`` (whether the conversation ends with it).
    """
    text = F.coalesce("text", F.lit(""))
    hashed = documents(turns, "conv_id", "turn", "role", "text").filter("conv_id IS NOT NULL").select(
        "conv_id",
        "turn",
        F.xxhash64(F.coalesce("role", F.lit("")), text).alias("turn_hash"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words"),
    )
    order = ["conv_id", "turn", "turn_hash"]
    pieces = (
        hashed.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("conv_id", "turn_hash", "n_words", F.monotonically_increasing_id().alias("place"))
        .mapInArrow(_cut, "conv_id long, place long, turns array<long>, words array<long>")
    )
    if conversations is not None:
        silent = documents(conversations, "conv_id").filter("conv_id IS NOT NULL").distinct()
        silent = silent.join(hashed.select("conv_id").distinct(), "conv_id", "left_anti")
        none = F.array().cast("array<long>")
        pieces = pieces.unionByName(silent.select("conv_id", F.lit(0).cast("long").alias("place"), none.alias("turns"), none.alias("words")))
    in_order = Window.partitionBy("conv_id").orderBy("place")
    earlier, following = in_order.rowsBetween(Window.unboundedPreceding, -1), in_order.rowsBetween(1, Window.unboundedFollowing)
    zero = F.lit(0).cast("long")
    sum_of = lambda c: F.aggregate(c, zero, lambda total, x: total + x)
    return written(
        pieces.withColumn("start", F.coalesce(F.sum(F.size("turns")).over(earlier), zero))
        .withColumn("turns", F.transform("turns", lambda h, i: F.xxhash64(h, F.col("start") + i)))
        .withColumn("own", F.aggregate("turns", zero, lambda key, h: key.bitwiseXOR(h)))
        .select(
            "conv_id",
            "start",
            F.coalesce(F.bit_xor("own").over(earlier), zero).alias("before"),
            "turns",
            "words",
            F.coalesce(F.sum(sum_of(F.col("words"))).over(following), zero).alias("later"),
            F.lead("place").over(in_order).isNull().alias("last"),
        ),
        "conversation-pieces",
    )


class _Pieces:
    """The pieces of a batch as flat arrays: piece p has the turns ``cuts[p]`` to ``cuts[p + 1]`` (exclusive)."""

    def __init__(self, batch: pa.RecordBatch):
        turns, words = batch.column("turns"), batch.column("words")
        self.cuts = turns.offsets.to_numpy() - turns.offsets[0].as_py()
        self.lengths = np.diff(self.cuts)
        self.ids, self.start, self.before, self.later = (
            batch.column(c).to_numpy() for c in ("conv_id", "start", "before", "later")
        )
        self.last = batch.column("last").to_numpy(zero_copy_only=False)
        self.turns, self.words = turns.flatten().to_numpy(), words.flatten().to_numpy()
        self.piece = np.repeat(np.arange(len(self.ids)), self.lengths)
        self.depth = self.start[self.piece] + np.arange(len(self.turns)) - self.cuts[self.piece] + 1
        running = np.r_[0, np.bitwise_xor.accumulate(self.turns)] if len(self.turns) else np.zeros(1, np.int64)
        #: The beginning that ends with each turn, and the one before it.
        self.node = running[1:] ^ running[self.cuts[self.piece]] ^ self.before[self.piece]
        self.parent = self.node ^ self.turns
        total = _offsets(self.words)
        #: Words of the conversation from each turn on.
        self.left = total[self.cuts[self.piece + 1]] - total[:-1] + self.later[self.piece]
        self.words_of_piece = total[self.cuts[1:]] - total[self.cuts[:-1]] + self.later


def _shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of each shard: members, smallest member, and the conversations that end there."""
    for batch in batches:
        for at in range(0, batch.num_rows, SHARD_PIECES):
            shard = batch.slice(at, SHARD_PIECES)
            yield _nodes(_Pieces(shard.take(pa.array(np.argsort(shard.column("conv_id").to_numpy(), kind="stable")))))


def _nodes(p: _Pieces) -> pa.RecordBatch:
    # Postings: for each depth and turn the bitmap of its pieces.  Where only one piece has a turn, no bitmap is needed.
    order = np.lexsort((p.turns, p.depth))
    same = (p.turns[order][1:] == p.turns[order][:-1]) & (p.depth[order][1:] == p.depth[order][:-1])
    number = np.zeros(len(order), np.int64)
    number[order] = _offsets(~same)[: len(order)]
    shared = np.bincount(number, minlength=1) > 1
    postings: dict[int, int] = {}
    of_piece = p.piece.tolist()
    numbers = np.where(shared[number], number, -1).tolist() if len(order) else []
    for turn in np.flatnonzero(shared[number]).tolist() if len(order) else []:
        postings[numbers[turn]] = postings.get(numbers[turn], 0) | 1 << of_piece[turn]

    roots: dict[tuple[int, int], int] = {}
    for piece, root in enumerate(zip(p.start.tolist(), p.before.tolist())):
        roots[root] = roots.get(root, 0) | 1 << piece
    cuts, lengths, ids = p.cuts.tolist(), p.lengths.tolist(), p.ids.tolist()
    last = p.last.tolist()
    turn_at, members, ended_at, ended = [], [], [], []  # nodes by the turn of their smallest member
    chains = []  # turns from which on a piece is alone
    top = None
    stack = [(bits, 0) for bits in roots.values()]
    for (start, _), bits in roots.items():
        if start == 0:
            top = (bits.bit_count(), ids[(bits & -bits).bit_length() - 1])
    top_ended = []
    while stack:
        bits, place = stack.pop()
        smallest = (bits & -bits).bit_length() - 1
        rest = bits
        while rest:
            piece = (rest & -rest).bit_length() - 1
            if lengths[piece] == place:  # it ends at this node
                rest &= rest - 1
                if last[piece]:
                    if place:
                        ended_at.append(cuts[smallest] + place - 1)
                        ended.append(ids[piece])
                    else:
                        top_ended.append(ids[piece])
                continue
            turn = cuts[piece] + place
            posting = postings.get(numbers[turn])
            child = rest & posting if posting else 1 << piece
            rest &= ~child
            count = child.bit_count()
            if count == 1:
                chains.append((turn, cuts[piece + 1]))
                if last[piece]:
                    ended_at.append(cuts[piece + 1] - 1)
                    ended.append(ids[piece])
            else:
                turn_at.append(turn)
                members.append(count)
                stack.append((child, place + 1))

    begin, end = np.array(chains, np.int64).reshape(-1, 2).T
    alone = np.repeat(begin - _offsets(end - begin)[:-1], end - begin) + np.arange((end - begin).sum())
    turns = np.r_[np.array(turn_at, np.int64), alone]
    members = np.r_[np.array(members, np.int64), np.ones(len(alone), np.int64)]
    where = np.full(len(p.turns), -1)
    where[turns] = np.arange(len(turns))
    at = where[np.array(ended_at, np.int64)]
    by_node = np.argsort(at, kind="stable")
    ends = np.array(ended, np.int64)[by_node]
    sizes = np.bincount(at, minlength=len(turns))
    columns = {
        "depth": p.depth[turns],
        "node": p.node[turns],
        "parent": p.parent[turns],
        "n_convs": members,
        "conv_id": p.ids[p.piece[turns]],
        "n_words": p.words[turns],
        "left": p.left[turns],
    }
    if top:
        own = {"depth": 0, "node": 0, "parent": 0, "n_convs": top[0], "conv_id": top[1], "n_words": 0, "left": 0}
        columns = {c: np.r_[v, own[c]] for c, v in columns.items()}
        ends, sizes = np.r_[ends, np.array(top_ended, np.int64)], np.r_[sizes, len(top_ended)]
    return pa.RecordBatch.from_pydict({c: pa.array(v) for c, v in columns.items()} | {"ends": _lists(ends, _offsets(sizes))})


def _added_above(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each conversation adds to the nodes whose smallest member it is not."""
    for batch in batches:
        p = _Pieces(batch)
        own_from, own_words, leaf = (batch.column(c).to_numpy() for c in ("own_from", "own_words", "leaf"))
        above = np.flatnonzero(p.depth < own_from[p.piece])
        top = np.flatnonzero((p.start == 0) & (own_from > 0))
        piece = np.r_[p.piece[above], top]
        yield pa.RecordBatch.from_pydict(
            {
                "depth": pa.array(np.r_[p.depth[above], 0 * top]),
                "node": pa.array(np.r_[p.node[above], 0 * top]),
                "saved": pa.array(np.r_[p.left[above], p.words_of_piece[top]] - own_words[piece]),
                "leaves": pa.array(leaf[piece]),
            }
        )


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """All nodes, and the conversations that end at each; see :func:`conversation_pieces` for the arguments.

    Nodes: ``node`` and ``depth`` (which name it), ``conv_id`` (its smallest member), ``parent_conv_id`` (that of its
    parent, null for the root), ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes in its subtree) and
    ``saved_tokens`` (words that need not be processed again if each node of its subtree is processed once).
    Ends: ``node``, ``depth`` and ``ended``, a conversation.
    """
    pieces = conversation_pieces(turns, conversations)
    order = ["start", "before", F.get("turns", F.lit(0)), "conv_id"]
    shards = written(
        pieces.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(
            _shard_nodes,
            "depth long, node long, parent long, n_convs long, conv_id long, n_words long, left long, ends array<long>",
        ),
        "prefix-shards",
    )
    nodes = shards.groupBy(*NODE, "parent").agg(
        F.sum("n_convs").alias("n_convs"), F.min(F.struct("conv_id", "left")).alias("smallest"), F.max("n_words").alias("n_words")
    )
    nodes = written(nodes.select(*NODE, "parent", "n_convs", "n_words", "smallest.*"), "prefix-nodes")
    children = (
        nodes.filter("depth > 0")
        .groupBy((F.col("depth") - 1).alias("depth"), F.col("parent").alias("node"))
        .agg(F.count(F.lit(1)).alias("n_children"))
    )
    nodes = written(
        nodes.join(children.hint("merge"), NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long"))),
        "prefix-nodes",
    )
    # From the depth `own_from` on, a conversation is the smallest member of all nodes on its way.
    owners = nodes.groupBy("conv_id").agg(
        F.min("depth").alias("own_from"),
        F.min_by("left", "depth").alias("own_words"),
        F.max((F.col("n_children") == 0).cast("long")).alias("leaf"),
        F.count(F.lit(1)).alias("nodes"),
    )
    owners = written(owners, "prefix-owners")
    none = F.lit(0).cast("long")
    above = (
        pieces.join(owners.hint("merge"), "conv_id", "left")
        .withColumn("own_from", F.coalesce("own_from", F.lit(2**62)))
        .withColumns({c: F.coalesce(c, none) for c in ("own_words", "leaf")})
        .drop("nodes")
        .mapInArrow(_added_above, "depth long, node long, saved long, leaves long")
        .groupBy(*NODE)
        .agg(F.sum("saved").alias("saved"), F.sum("leaves").alias("leaves"))
    )
    parents = nodes.filter("n_children > 0").select(
        (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"), "n_children", F.col("conv_id").alias("parent_conv_id")
    )
    found = nodes.join(above.hint("merge"), NODE, "left")
    found = looked_up(found, parents, ["depth", "parent"], "n_children").withColumnRenamed("found", "above")
    found = looked_up(found, owners, ["conv_id"], "nodes")
    found = found.select(
        *NODE,
        "conv_id",
        F.col("above.parent_conv_id").alias("parent_conv_id"),
        "n_convs",
        "n_children",
        (F.coalesce("leaves", none) + F.col("found.leaf")).alias("n_leaves"),
        F.coalesce("saved", none).alias("saved_tokens"),
    )
    return found, shards.select(*NODE, F.explode("ends").alias("ended"))


def end_digests(ends: DataFrame) -> DataFrame:
    """``node``, ``depth`` and ``ends_sha256``: the hash of the ascending, comma-joined conversations that end there.

    The conversations of a node stream through its task in order, so that a list of any length takes no memory.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import hashlib

        current, state = None, None
        for batch in batches:
            depth, node, ended = (batch.column(c).to_numpy() for c in (*NODE, "ended"))
            first = np.flatnonzero(np.r_[True, (node[1:] != node[:-1]) | (depth[1:] != depth[:-1])][: len(node)])
            done = []
            for a, b in zip(first.tolist(), [*first[1:].tolist(), len(node)]):
                text = ",".join(map(str, ended[a:b].tolist())).encode()
                if (depth[a], node[a]) == current:
                    state.update(b"," + text)
                    continue
                if current:
                    done.append((*current, state.hexdigest()))
                current, state = (depth[a], node[a]), hashlib.sha256(text)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], [*NODE, "ends_sha256"])
        if current:
            yield pa.RecordBatch.from_arrays([pa.array([c]) for c in (*current, state.hexdigest())], [*NODE, "ends_sha256"])

    return (
        ends.repartition(*NODE).sortWithinPartitions(*NODE, "ended").mapInArrow(digest, "depth long, node long, ends_sha256 string")
    )
