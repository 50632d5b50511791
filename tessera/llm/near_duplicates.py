"""Near-duplicate classes by one-permutation MinHash.

1. Each text becomes its set of word shingles (hashed), and the set a signature
   of ``BANDS * BAND_ROWS`` bins: one hash function deals the shingles to bins and
   each bin keeps its smallest. An empty bin copies a bin chosen by a fixed random
   probing of its own (optimal densification), so short texts get full signatures.
2. Texts with equal sets form one class and go on as a single representative.
3. Bins are hashed in bands. Everything in a bucket gets one edge to the bucket's
   smallest id, so edges grow with the bucket, not with its square.
4. Connected buckets are candidate clusters. Inside a cluster an inverted index
   over the full sets finds the true links; only edges that join two parts are
   returned. Clusters over ``BLOCK`` texts or ``BLOCK_SHINGLES`` shingles are split
   in blocks and compared block by block in separate tasks.
5. Connected components of the links are the result.

A pair at similarity 0.8 shares no bucket with probability 1.3e-7.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm import arrays
from tessera.operators.components import connected_components
from tessera.session import ensure_checkpoint_dir

BANDS, BAND_ROWS = 40, 5
BINS = BANDS * BAND_ROWS
#: What one task compares, at most twice: texts, and shingles of all of them.
BLOCK, BLOCK_SHINGLES = 4096, 1 << 21
SPACES = arrays.byte_set(b" \t\n\x0b\x0c\r")
FOLD = arrays.ascii_lower()


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each row, end to end, and the row ends.

    Fewer than ``words`` words make one shingle; no words make an empty set.
    """
    tokens, _, _, first = arrays.word_hashes(data, offsets, SPACES, FOLD)
    n_words = np.diff(first)
    sets = []
    weights = np.cumprod(np.full(words, arrays.MIX_A, np.uint64))
    rolled = np.full(max(len(tokens) - words + 1, 0), words, np.uint64)
    for j in range(words):
        rolled += tokens[j : j + len(rolled)] * weights[j]
    rolled = arrays.mix(rolled)
    for row, n in enumerate(n_words):
        if n >= words:
            own = np.sort(rolled[first[row] : first[row + 1] - words + 1])
            own = own[np.concatenate([[True], own[1:] != own[:-1]])] if len(own) > 1 else own
        else:
            own = tokens[first[row] : first[row + 1]]
            own = arrays.mix(np.array([(own * weights[:n]).sum() + np.uint64(n)], np.uint64)) if n else own
        sets.append(own)
    return np.concatenate(sets) if sets else tokens, np.cumsum([len(s) for s in sets], dtype=np.int64)


def probes(bins: int, rounds: int) -> np.ndarray:
    """For each bin, the bins it copies from when empty, in order."""
    return np.random.default_rng(7).integers(0, bins, (rounds, bins))


PROBES = probes(BINS, 64)


def signatures(shingles: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The densified one-permutation signature of each non-empty set."""
    rows = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    bins = ((shingles >> np.uint64(32)) * np.uint64(BINS) >> np.uint64(32)).astype(np.int64)
    spot = rows * BINS + bins
    least = np.concatenate([[True], spot[1:] != spot[:-1]])  # sets are sorted, so a bin's first is its smallest
    bins_of = np.zeros(len(ends) * BINS, np.uint64)
    full = np.zeros(len(ends) * BINS, bool)
    bins_of[spot[least]], full[spot[least]] = shingles[least], True
    result, empty, turn = bins_of.copy(), np.flatnonzero(~full), 0
    while len(empty):
        # Beyond the table, the probing goes on with bins shifted by one for each pass.
        source = empty // BINS * BINS + (PROBES[turn % len(PROBES)][empty % BINS] + turn // len(PROBES)) % BINS
        hit = full[source]
        result[empty[hit]] = bins_of[source[hit]]
        empty, turn = empty[~hit], turn + 1
    return result.reshape(len(ends), BINS)


def band_keys(signature: np.ndarray) -> np.ndarray:
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(signature), 1))
    for j in range(BAND_ROWS):
        keys = arrays.mix(keys * arrays.MIX_A + signature[:, j::BAND_ROWS])
    return keys


def _sign(words: int):
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_a", pa.int64()), ("set_b", pa.int64()), ("bands", pa.list_(pa.int64()))])

    def run(source):
        for batch in arrays.batches(source):
            for rows, data, offsets in arrays.text_pieces(batch):
                shingles, ends = shingle_sets(data, offsets, words)
                sizes = np.diff(ends, prepend=0)
                some = np.flatnonzero(sizes)
                sums = np.zeros((2, len(sizes)), np.uint64)
                keys = np.zeros((0, BANDS), np.uint64)
                if len(some):
                    starts = (ends - sizes)[some]
                    sums[0, some] = np.add.reduceat(arrays.mix(shingles), starts)
                    sums[1, some] = np.add.reduceat(arrays.mix(shingles ^ arrays.MIX_A), starts)
                    keys = band_keys(signatures(shingles, ends[some]))
                list_ends = np.concatenate([[0], np.cumsum((sizes > 0) * BANDS)]).astype(np.int32)
                bands = pa.ListArray.from_arrays(pa.array(list_ends), pa.array(keys.ravel().view(np.int64)))
                ids = rows.column(0).cast(pa.int64())
                yield pa.RecordBatch.from_arrays([ids, pa.array(sizes), pa.array(sums[0].view(np.int64)), pa.array(sums[1].view(np.int64)), bands], schema=schema)

    return run


def spanning_links(shingles: np.ndarray, ends: np.ndarray, clusters: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join the given sets into their components of similar sets.

    The first set of a cluster is compared with all others, then each set that
    is not yet connected to it. What is never compared is connected to the first
    already, and every set outside has been compared with all: no link is missed.
    """
    parent = list(range(len(ends)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    sizes = np.diff(ends, prepend=0)
    owners = np.repeat(np.arange(len(ends)), sizes)
    _, term, df = np.unique(shingles, return_inverse=True, return_counts=True)
    holders = owners[np.argsort(term, kind="stable")]
    begins = np.cumsum(df) - df
    heads: dict[int, int] = {}
    links = []
    for i in range(len(ends)):
        head = heads.setdefault(int(clusters[i]), i)
        if head != i and root(head) == root(i):
            continue
        own = term[ends[i] - sizes[i] : ends[i]]
        own = own[df[own] > 1]
        if not len(own):
            continue
        counts = df[own]
        spots = np.arange(int(counts.sum())) + np.repeat(begins[own] - np.cumsum(counts) + counts, counts)
        shared = np.bincount(holders[spots])
        others = np.flatnonzero(shared)
        both = shared[others]
        for j in others[100 * both >= percent * (sizes[i] + sizes[others] - both)].tolist():
            if (x := root(i)) != (y := root(j)):
                parent[max(x, y)] = min(x, y)
                links.append((i, j))
    return links


def _verify(words: int, percent: int):
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def run(table: pa.Table) -> pa.Table:
        arrays.release_unused()
        nodes, clusters, shingles, sizes = [], [], [], []
        for batch in table.combine_chunks().to_batches():
            for rows, data, offsets in arrays.text_pieces(batch):
                own, ends = shingle_sets(data, offsets, words)
                shingles.append(own)
                sizes.append(np.diff(ends, prepend=0))
                nodes.append(rows.column("node").to_numpy())
                clusters.append(rows.column("component").to_numpy())
        node = np.concatenate(nodes)
        links = np.array(spanning_links(np.concatenate(shingles), np.cumsum(np.concatenate(sizes)), np.concatenate(clusters), percent), np.int64).reshape(-1, 2)
        return pa.Table.from_arrays([pa.array(node[links[:, 0]]), pa.array(node[links[:, 1]])], schema=schema)

    return run


def near_duplicate_classes(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets overlap by ``percent`` of their union or more.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one
    row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id
    that can be reached by links), ``kept`` (whether that is the row's own id).
    Null, empty and blank texts are linked with nothing. Rows that share an id
    count as one document. A row without an id is kept and has no component,
    unless it has the same words as a row with one.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    arrays.bound_batches(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = texts.mapInArrow(_sign(words), "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>").checkpoint()
    equal = signed.where("n_shingles > 0 and doc_id is not null").groupBy("set_a", "set_b").agg(F.min("doc_id").alias("node"), F.min_by("bands", "doc_id").alias("bands"), F.max("n_shingles").alias("n_shingles"))
    banded = equal.select("node", F.explode("bands").alias("bucket"))
    buckets = banded.groupBy("bucket").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub != last")
    clusters = connected_components(banded.join(buckets, "bucket").where("node != hub").select("node", "hub").distinct(), "node", "hub")

    clusters = clusters.join(equal.groupBy("node").agg(F.sum("n_shingles").alias("n_shingles")), "node").checkpoint()
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")
    sizes = clusters.groupBy("component").agg(blocks.alias("blocks"))
    total = clusters.agg(F.greatest(F.count("*") / BLOCK, F.coalesce(F.sum("n_shingles"), F.lit(0)) / BLOCK_SHINGLES)).first()[0]
    blocks = F.col("blocks")
    block = F.pmod(F.xxhash64("node"), blocks).cast("int")
    small = F.struct(F.pmod(F.xxhash64("component"), F.lit(int(total) * 4 + 4)).alias("part"), F.lit(0).alias("i"), F.lit(0).alias("j"))
    pairs = F.transform(F.sequence(F.lit(0), blocks - 1), lambda k: F.struct(F.col("component").alias("part"), F.least(k, block).alias("i"), (F.greatest(k, block) + 1).alias("j")))
    dealt = clusters.join(sizes, "component").select("node", "component", F.explode(F.when(blocks == 1, F.array(small)).otherwise(pairs)).alias("g"))
    links = (
        texts.join(dealt, texts.doc_id == dealt.node)
        .select("node", "component", "text", "g.part", "g.i", "g.j")
        .groupBy("part", "i", "j")
        .applyInArrow(_verify(words, percent), "a long, b long")
    )
    found = connected_components(links)
    classes = equal.select("set_a", "set_b", "node").join(found, "node", "left").select("set_a", "set_b", F.coalesce("component", "node").alias("class_id"))
    return (
        signed.drop("bands")
        .join(classes, ["set_a", "set_b"], "left")
        .select("doc_id", "n_shingles", F.coalesce("class_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def near_duplicate_report(spark, root: str) -> DataFrame:
    """Near-duplicate class of every document, on four-word shingles."""
    return near_duplicate_classes(spark.read.parquet(f"{root}/documents.parquet"), words=4)
