"""The trie of conversations that begin alike.

A node is a sequence of first turns that one or more conversations share; below it are
the turns with which they go on. A model that caches a shared beginning reads it once,
so the tokens that each node saves are summed over its subtree.

1. Turns are sorted over all tasks, and each gets a hash of everything up to it, which
   a slice can compute alone: what came before is added afterwards. Equal hashes of
   equal depth make a node.
2. The tree is contracted. A round rakes the leaves, whose totals go to their parents,
   and compresses chains: a node with a single child gives its own figures to its
   parent and leaves, if it precedes both neighbours by a rule that takes out every
   second node of a chain. So rounds grow with the logarithm of the longest chain.
3. The rounds are taken back in reverse: a node taken out of a chain has its own figures
   at that time plus the total of the child below it.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm import arrays
from tessera.session import materialize

#: Modulus and base of the hash of a sequence.
PRIME, BASE = (1 << 127) - 1, 0x9E3779B97F4A7C15F39CC0605CEDC835
ROOT = bytes(16)
#: Ids of conversations that are joined into one piece of text.
PIECE = 50_000
CHAINED = "part int, conv_id long, depth long, node binary, up binary, words long, last boolean"


def _chain(source):
    """Number a task's sorted turns and hash each conversation up to each turn."""
    schema = pa.schema([("part", pa.int32()), ("conv_id", pa.int64()), ("depth", pa.int64()), ("node", pa.binary()), ("up", pa.binary()), ("words", pa.int64()), ("last", pa.bool_())])
    part, conversation, depth, value, held = TaskContext.get().partitionId(), object(), 0, 0, None
    for batch in arrays.batches(source):
        if held:
            yield held
        rows = []
        for conv_id, digest, words in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "digest", "words")), strict=True):
            if conv_id != conversation:
                conversation, depth, value = conv_id, 0, 0
            up, depth, value = value, depth + 1, (value * BASE + int.from_bytes(digest, "big") + 1) % PRIME
            rows.append((part, conv_id, depth, value.to_bytes(16, "big"), up.to_bytes(16, "big"), words, False))
        held = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)
    if held:
        final = pa.array([k == held.num_rows - 1 for k in range(held.num_rows)])
        yield held.set_column(held.num_columns - 1, schema.field("last"), final)


def _carried(last_rows) -> dict[int, tuple[int, int, int]]:
    """For each slice, the conversation that began before it, with its turns and hash so far."""
    before, carry = {}, None
    for row in sorted(last_rows, key=lambda r: r.part):
        depth, value = row.depth, int.from_bytes(row.node, "big")
        if carry:
            before[row.part] = carry
            if carry[0] == row.conv_id:
                depth, value = carry[1] + depth, (carry[2] * pow(BASE, depth, PRIME) + value) % PRIME
        carry = (row.conv_id, depth, value)
    return before


def _continue(before: dict[int, tuple[int, int, int]]):
    """Add to the first conversation of each slice what came before it."""
    schema = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("node", pa.binary()), ("up", pa.binary()), ("words", pa.int64())])

    def after(value: int, more: bytes, n: int) -> bytes:
        return ((value * pow(BASE, n, PRIME) + int.from_bytes(more, "big")) % PRIME).to_bytes(16, "big")

    def run(source):
        for batch in arrays.batches(source):
            rows = batch.select(["conv_id", "depth", "node", "up", "words"])
            conv_id, turns, value = before.get(batch.column("part")[0].as_py(), (None, 0, 0))
            if conv_id is not None and conv_id in (batch.column("conv_id")[0].as_py(), batch.column("conv_id")[-1].as_py()):
                changed = [
                    (c, d + turns, after(value, node, d), after(value, up, d - 1), w) if c == conv_id else (c, d, node, up, w)
                    for c, d, node, up, w in zip(*(c.to_pylist() for c in rows.columns), strict=True)
                ]
                rows = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*changed, strict=True), schema, strict=True)], schema=schema)
            yield rows

    return run


def prefixes(turns: DataFrame) -> DataFrame:
    """Each turn with its ``depth`` in the conversation and the hashes of all turns up to it (``node``) and before it (``up``)."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), digest.alias("digest"), F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words")
    )
    order = ["conv_id", "turn", "role", "digest"]
    # A conversation may spread over several slices.
    slices = materialize(rows.repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", "digest", "words").mapInArrow(_chain, CHAINED))
    # One row for each slice.
    before = _carried(slices.where("last").select("part", "conv_id", "depth", "node").collect())
    return slices.mapInArrow(_continue(before), "conv_id long, depth long, node binary, up binary, words long")


def _priority(node: str, depth: str, number: int):
    """Odd depths come first, then odd multiples of two, and so on; the rest is left to chance."""
    return F.struct(F.expr(f"bit_count(({depth} & -{depth}) - 1)"), F.xxhash64(node, F.lit(number)))


def subtree_sums(nodes: DataFrame) -> DataFrame:
    """Sum figures over every subtree of a tree or forest, by contraction.

    ``nodes`` has ``node`` (unique), ``depth``, ``up`` (its parent, null at the root),
    ``n_children`` and ``saved``. Returns ``node``, ``n_leaves`` (nodes without children
    in its subtree, itself included) and ``saved``, summed over the subtree.
    """
    leaf = F.col("n") == 0
    state = nodes.select("node", "depth", "up", (F.col("depth") - 1).alias("up_depth"), F.col("n_children").alias("n"), F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long").alias("leaves"), F.col("saved").cast("long").alias("saved"))
    state = materialize(state.withColumns({"child": F.lit(None).cast("struct<node: binary, depth: bigint>"), "spliced": F.lit(False)}))
    rounds = [state]
    while not state.isEmpty():
        left = state.where(~F.col("spliced"))
        if len(rounds) > 1:
            gone = state.where("spliced")
            change = gone.select(F.col("child.node").alias("node"), F.struct("up", "up_depth").alias("moved"), F.lit(0).alias("more_leaves"), F.lit(0).alias("more_saved")).union(
                gone.select("up", F.lit(None), "leaves", "saved")
            )
            change = change.groupBy("node").agg(F.max("moved").alias("moved"), F.sum("more_leaves").alias("more_leaves"), F.sum("more_saved").alias("more_saved"))
            left = left.join(change, "node", "left").select(
                "node", "depth", *(F.when(F.col("moved").isNotNull(), F.col(f"moved.{c}")).otherwise(F.col(c)).alias(c) for c in ("up", "up_depth")), "n",
                *((F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).alias(c) for c in ("leaves", "saved")),
            )
        # Leaves give their totals to their parents; parents learn which children stay.
        below = left.where("up is not null").groupBy(F.col("up").alias("node")).agg(
            F.sum(F.when(leaf, F.col("leaves"))).alias("raked_leaves"), F.sum(F.when(leaf, F.col("saved"))).alias("raked_saved"), F.count(F.when(~leaf, 1)).alias("n"), F.min(F.when(~leaf, F.struct("node", "depth"))).alias("child")
        )
        kept = left.where(~leaf).drop("n", "child", "spliced").join(below, "node").select(
            "node", "depth", "up", "up_depth", "n", *((F.col(c) + F.coalesce(f"raked_{c}", F.lit(0))).alias(c) for c in ("leaves", "saved")), "child"
        )
        own = _priority("node", "depth", len(rounds))
        first = (own < _priority("up", "up_depth", len(rounds))) & (own < _priority("child.node", "child.depth", len(rounds)))
        state = materialize(kept.withColumn("spliced", F.coalesce((F.col("n") == 1) & F.col("up").isNotNull() & first, F.lit(False))))
        rounds.append(state)
    totals = rounds[-1].select("node", "leaves", "saved")
    for state in reversed(rounds[:-1]):
        totals = totals.union(state.where(leaf).select("node", "leaves", "saved"))
        if state is rounds[0]:
            break
        below = totals.select(F.col("node").alias("child_node"), F.col("leaves").alias("child_leaves"), F.col("saved").alias("child_saved"))
        again = state.where("spliced").withColumn("child_node", F.col("child.node")).join(below, "child_node")
        totals = totals.union(materialize(again.select("node", F.col("leaves") + F.col("child_leaves"), F.col("saved") + F.col("child_saved"))))
    return totals.select("node", F.col("leaves").alias("n_leaves"), "saved")


def _join_ids(source):
    """Consecutive ids of a node as one text."""
    node, ids = None, []

    def piece():
        return pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([ids[0]], pa.int64()), pa.array([",".join(map(str, ids))])], ["node", "first", "ids"])

    for batch in arrays.batches(source):
        for own, conv_id in zip(batch.column("node").to_pylist(), batch.column("conv_id").to_pylist(), strict=True):
            if ids and (own != node or len(ids) == PIECE):
                yield piece()
                ids = []
            node = own
            ids.append(conv_id)
    if ids:
        yield piece()


def _digest_ids(source):
    node, digest = None, None

    def row():
        return pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])

    for batch in arrays.batches(source):
        for own, ids in zip(batch.column("node").to_pylist(), batch.column("ids"), strict=True):
            if own != node:
                if digest:
                    yield row()
                node, digest = own, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(ids.as_buffer())
    if digest:
        yield row()


def ending_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at each ``node``, ascending and joined by commas.

    Ids are sorted and joined over all tasks, so that a node where very many end leaves
    one task nothing but the digest of the joined pieces.
    """
    pieces = ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id").mapInArrow(_join_ids, "node binary, first long, ids string")
    return pieces.repartition("node").sortWithinPartitions("node", "first").select("node", "ids").mapInArrow(_digest_ids, "node binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie over ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conversations`` may name, by ``conv_id``, conversations that have no turns; they
    belong to the root only. Null roles and texts are empty; turns with equal or null
    numbers are ordered by role and a digest of the text, nulls first; turns without a
    conversation take no part. Without conversations there is no root.

    Returns per node ``conv_id`` (the smallest of its conversations), ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves``, ``saved_tokens`` (in
    words: those of a node's last turn once for each conversation beyond the first,
    summed over its subtree) and ``ends_sha256`` (see ``ending_digests``).
    """
    steps = materialize(prefixes(turns))
    last = steps.groupBy("conv_id").agg(F.max(F.struct("depth", "node")).alias("end")).select("conv_id", "end.node")
    if conversations is not None:
        others = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(ROOT).alias("node")).where("conv_id is not null")
        last = last.union(others).groupBy("conv_id").agg(F.max("node").alias("node"))
    last = materialize(last)
    root = last.groupBy().agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    nodes = steps.groupBy("depth", "node").agg(F.min(F.struct("conv_id", "up", "words")).alias("least"), F.count("*").alias("n_convs"))
    nodes = nodes.select("node", "depth", "least.up", "least.conv_id", "n_convs", "least.words").union(
        root.select(F.lit(ROOT), F.lit(0).cast("long"), F.lit(None).cast("binary"), "conv_id", "n_convs", F.lit(0).cast("long"))
    )
    nodes = materialize(nodes)
    children = nodes.where("up is not null").groupBy(F.col("up").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = materialize(nodes.join(children, "node", "left").na.fill(0, ["n_children"]))
    sums = subtree_sums(nodes.withColumn("saved", (F.col("n_convs") - 1) * F.col("words")))

    # Parents with very many children are a thousand at most, since each has at least as many turns; their children need no shuffle.
    many = max(steps.count() // 1000, 1)
    parents = nodes.select(F.col("node").alias("up"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    large = nodes.join(F.broadcast(parents.where(F.col("n_children") > many).drop("n_children")), "up", "left")
    small = large.where("parent_conv_id is null").drop("parent_conv_id").join(parents.where(F.col("n_children") <= many).drop("n_children"), "up", "left")
    placed = large.where("parent_conv_id is not null").unionByName(small)
    nothing = hashlib.sha256().hexdigest()
    return placed.join(sums, "node").join(ending_digests(last), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(nothing)).alias("ends_sha256")
    )
