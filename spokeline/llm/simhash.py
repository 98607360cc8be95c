"""SimHash fingerprints of documents and groups of near-duplicates by their distance.

A text's fingerprint has 64 bits; each is the majority vote of that bit over
the XXH64 hashes of the text's word shingles.  Two documents are linked if their
fingerprints differ in few bits, and links join into groups.

The search works on distinct fingerprints, so exact copies cost nothing.
Fingerprints at most d bits apart agree on at least b - d of any b blocks of
bits; each choice of so many blocks is a key, and only fingerprints with a
common key meet.  There every fingerprint has a row in a *pivot table*, its
distances to a set of reference fingerprints.  By the triangle inequality two
fingerprints differ by at least the largest difference between their rows, which
discards most pairs; the rest are compared bit by bit.  A linked set is reported
as a star rather than as all its pairs, and a key that many fingerprints share
is split into pairs of slices, so no task holds more than two slices of it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeline.llm.shards import PER_PARTITION, groups, partitions
from spokeline.llm.words import release_memory, text_buffer

#: Reference fingerprints: any fixed, well-spread values do.
PIVOTS = np.array([xxhash.xxh64_intdigest(str(i), 7) for i in range(16)], dtype=np.uint64)
#: Fingerprints with one key that are compared in one go; larger sets are split into slices.
SLICE = 4096
#: Over how many join keys a linked set is dealt when its smallest member is sent to all others.
PARTS = 32


def _fingerprint(text: bytes, shingle: int, seed: int) -> int:
    words = text.split()  # bytes.split() parts at the six ASCII spaces only
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])
    runs = max(1, len(words) - shingle + 1)
    ends = (ends[-runs:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], seed) for a, b in zip(starts[:runs].tolist(), ends, strict=True)], dtype="<u8")
    bits = np.zeros(64, dtype=np.int64)
    for at in range(0, runs, 1 << 16):
        bits += np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * bits > runs, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4, seed: int = 42) -> DataFrame:
    """(doc_id, version, fingerprint) of every row; the fingerprint's 64 bits are held in a signed long.

    ``version`` is a hash of the text, which tells rows with one id apart.

    A-Z count as a-z.  A text with fewer words than a shingle is one shingle;
    null text and text without words have fingerprint zero.
    """
    lower = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column("text"))
            values = [_fingerprint(data[a:b].tobytes().translate(lower), shingle, seed) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("version"), pa.array(np.array(values, dtype=np.uint64).view(np.int64))], names=["doc_id", "version", "fingerprint"])
        release_memory()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), _version().alias("version")).mapInArrow(work, "doc_id long, version long, fingerprint long")


def _version() -> Column:
    return F.xxhash64(F.col("text").cast("string"))


def _blocks(count: int, distance: int) -> int:
    """How many blocks to cut fingerprints into, so that few of ``count`` unrelated ones share a key."""
    blocks = distance + 1
    while blocks < distance + 4 and 8 << (64 * (blocks - distance) // blocks) < count:
        blocks += 1
    return blocks


def _keys(blocks: int, distance: int) -> Column:
    """One key for each choice of blocks that two near fingerprints may agree on."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum(((1 << (b - a)) - 1) << a for a, b in chosen) for chosen in combinations(list(zip(edges, edges[1:], strict=False)), blocks - distance)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    return F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)])


def linked_sets(values: np.ndarray, distance: int) -> np.ndarray:
    """For each fingerprint the position of its linked set's first member, found by pivot table."""
    table = np.bitwise_count(values[:, None] ^ PIVOTS).astype(np.int8)
    label = np.full(len(values), -1)
    rest = np.arange(len(values))
    while len(rest):
        seed, rest = rest[0], rest[1:]
        label[seed], front = seed, [seed]
        while front and len(rest):
            x = front.pop()
            near = np.abs(table[rest] - table[x]).max(axis=1) <= distance
            near[near] = np.bitwise_count(values[rest[near]] ^ values[x]) <= distance
            found = rest[near]
            label[found] = seed
            front.extend(found.tolist())
            rest = rest[~near]
    return label


def _stars(distance: int):
    """(node, hub) for the linked fingerprints of a cell, key by key."""

    def work(table: pa.Table) -> pa.Table:
        keys, values = table.column("run").to_numpy(), table.column("fingerprint").to_numpy().view(np.uint64)
        order = np.argsort(keys, kind="stable")
        first, _ = groups(keys[order])
        nodes, hubs = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
        for a, b in zip(first, np.append(first[1:], len(order)), strict=True):
            if b - a > 1:
                run = values[order[a:b]]
                hub = linked_sets(run, distance)
                several = np.bincount(hub, minlength=len(run))[hub] > 1
                nodes.append(run[several])
                hubs.append(run[hub[several]])
        return pa.table({"node": pa.array(np.concatenate(nodes).view(np.int64)), "grp": pa.array(np.concatenate(hubs).view(np.int64))})

    return work


def _components(stars: DataFrame) -> DataFrame:
    """(node, component) of each node of ``stars`` (``node``, ``grp``), component being the smallest node that links reach.

    Each round sends the smallest label of a star to all its nodes, then takes
    the label of the node that a label points to.
    """
    labels = stars.select("node").distinct().withColumn("label", F.col("node"))
    part = F.pmod(F.xxhash64("node"), F.lit(PARTS)).cast("int")
    while True:
        smallest = stars.join(labels, "node").groupBy("grp").agg(F.min("label").alias("label"))
        sent = smallest.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
        nearer = stars.withColumn("part", part).join(sent, ["grp", "part"]).groupBy("node").agg(F.min("label").alias("label"))
        onward = nearer.select(F.col("node").alias("label"), F.col("label").alias("next"))
        jumped = nearer.join(onward, "label").select("node", F.least("label", "next").alias("label"))
        moved = jumped.join(labels.withColumnRenamed("label", "old"), "node").checkpoint(eager=True)
        labels = moved.select("node", "label")
        if moved.where(F.col("label") != F.col("old")).isEmpty():
            return labels.withColumnRenamed("label", "component")


def near_groups(prints: DataFrame, distance: int = 4) -> DataFrame:
    """(fingerprint, component, component_id) of each distinct fingerprint.

    ``prints`` has (doc_id, fingerprint).  ``component`` names the group.  ``component_id`` is the smallest
    doc_id that links of at most ``distance`` differing bits reach; null if no
    member of the group has an id.
    """
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")).checkpoint(eager=True)
    blocks = _blocks(distinct.count(), distance)
    keyed = distinct.select("fingerprint", F.explode(_keys(blocks, distance)).alias("key"))
    crowded = keyed.groupBy("key").count().where(F.col("count") > SLICE).select("key", F.ceil(F.col("count") / SLICE).cast("int").alias("slices"))
    slices = F.coalesce("slices", F.lit(1))
    own = F.pmod(F.xxhash64("fingerprint", F.lit(1)), slices).cast("int")
    runs = (
        keyed.join(crowded, "key", "left")
        .select("fingerprint", "key", own.alias("own"), F.explode(F.sequence(F.lit(0), slices - 1)).alias("other"))
        .select("fingerprint", F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("run"))
    )
    cell = F.pmod("run", F.lit(partitions(prints) * PER_PARTITION)).cast("int")
    stars = runs.select(cell.alias("cell"), "run", "fingerprint").groupBy("cell").applyInArrow(_stars(distance), "node long, grp long").distinct().checkpoint(eager=True)
    linked = _components(stars).withColumnRenamed("node", "fingerprint")
    named = distinct.join(linked, "fingerprint", "left").select("fingerprint", "doc_id", F.coalesce("component", "fingerprint").alias("component"))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return named.join(smallest, "component").select("fingerprint", "component", "component_id")


def group_near_duplicates(docs: DataFrame, shingle: int = 4, seed: int = 42, distance: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of ``docs`` (``doc_id``, ``text``).

    Repeated rows come back as often as they came; other columns are ignored.
    """
    prints = fingerprints(docs, shingle, seed).checkpoint(eager=True)
    return prints.join(near_groups(prints, distance), "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = 4, seed: int = 42, distance: int = 4) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, that with the smallest id.

    Different texts under one id count as documents of their own, and a group
    keeps only one of them.  Rows without an id cannot be told apart and all stay.
    """
    prints = fingerprints(docs, shingle, seed).checkpoint(eager=True)
    members = prints.where("doc_id is not null").join(near_groups(prints, distance), "fingerprint")
    first = members.groupBy("component").agg(F.min(F.struct("doc_id", "version")).alias("first")).select("first.*")
    marked = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col("doc_id").cast("long").alias("doc_id"), _version().alias("version"))
    kept = marked.join(first, ["doc_id", "version"], "left_semi").dropDuplicates(["doc_id", "version"])
    return kept.select("row.*").unionByName(docs.where("doc_id is null"))
