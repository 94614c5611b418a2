"""Near-duplicate documents by a multi-index Hamming join of b-bit MinHash signatures.

A document is the set of its distinct word shingles. Its signature holds, for
``CHUNKS * WIDTH`` hash functions, 16 bits of the smallest hash of the set, so
two sets of similarity s differ in a share 1 - s of the positions. Signatures
are cut into ``CHUNKS`` chunks. If two of them differ in fewer than
``2 * CHUNKS`` positions, some chunk has one error at most (pigeonhole), so a
key is made for every chunk and every position left out of it, and such pairs
meet under a key for certain. Pairs further apart may still meet and are looked
at up to ``MAX_DISTANCE``. At similarity 0.8, the least that links, both steps
together miss a pair about three times in a million.

Documents with equal sets are one class and are compared once. All members of
a key are first compared with a few hubs, which joins large groups of near
copies without listing their pairs. Only where a hub's members end up in
different groups are they compared with each other, in blocks, by counting
common shingles with matrix products. Every link is confirmed on the full sets.
Texts are read where they are and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlekit.functions.components import connected_components
from settlekit.llm.shipping import shipped
from settlekit.llm.text_statistics import repeats
from settlekit.llm.word_arrays import FOLDED, TextBlock, mix, segment_hashes, text_blocks
from settlekit.session import work_dir

CHUNKS = 10
WIDTH = 5
#: Pairs whose signatures differ in more positions are not looked at: similarity 0.8 passes all but once in a million.
MAX_DISTANCE = 24
#: Orders in which hubs are chosen: a large group of near copies gets about so many hubs.
HUBS = 4
#: Members of a hub that are compared with others at once.
BLOCK_ROWS = 512
#: Bits of the map that tells most documents that need no set from those that do; its size never grows.
MAP_BITS = 1 << 26
#: Bytes of each shingle's hash in a set: two sets of 20,000 shingles share a wrong one in 2,500 comparisons.
HASH_BYTES = 5

_POSITIONS = CHUNKS * WIDTH
_FACTORS = mix(np.arange(1, _POSITIONS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(block: TextBlock, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of every text: text index (ascending) and 64-bit hash.

    A shingle is ``words`` words in a row with A-Z in lower case; a text with
    fewer words has one shingle, all of it. Texts without words have none.
    """
    text, starts, ends = block.words()
    hashes = segment_hashes(block.data, starts, ends, FOLDED)
    if not len(text):
        return text, hashes
    sizes = np.bincount(text, minlength=block.n)
    first = np.cumsum(sizes) - sizes
    place = np.arange(len(text)) - first[text]
    whole = np.flatnonzero((place + words <= sizes[text]) | (place == 0))
    shingles = np.zeros(len(whole), dtype=np.uint64)
    for k in range(words):
        here = place[whole] + k < sizes[text[whole]]
        step = np.where(here, hashes[np.minimum(whole + k, len(hashes) - 1)], np.uint64(0))
        shingles = mix(shingles + step + np.uint64(k + 1))
    text = text[whole]
    once = ~repeats(text, shingles)[1]
    return text[once], shingles[once]


def fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """Per row: ``doc_id``, ``n_shingles``, two 64-bit digests of the set and its ``signature``."""
    schema = "doc_id bigint, n_shingles bigint, digest_1 bigint, digest_2 bigint, signature array<smallint>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            text, shingles = shingle_sets(block, words)
            sizes = np.bincount(text, minlength=block.n)
            filled = np.flatnonzero(sizes)
            digests = np.zeros((2, block.n), dtype=np.uint64)
            signature = np.zeros((block.n, _POSITIONS), dtype=np.int16)
            if len(filled):
                first = (np.cumsum(sizes) - sizes)[filled]
                digests[0, filled] = np.add.reduceat(mix(shingles), first)
                digests[1, filled] = np.add.reduceat(mix(~shingles), first)
                for k, factor in enumerate(_FACTORS):
                    least = np.minimum.reduceat((shingles ^ (factor >> np.uint64(7))) * factor, first)
                    signature[filled, k] = (mix(least) & np.uint64(0xFFFF)).astype(np.uint16).view(np.int16)
            lists = pa.ListArray.from_arrays(
                pa.array(np.arange(block.n + 1, dtype=np.int32) * _POSITIONS), pa.array(signature.ravel())
            )
            columns = [sizes.astype(np.int64), digests[0].view(np.int64), digests[1].view(np.int64)]
            yield pa.RecordBatch.from_arrays(
                [block.rows.column("doc_id").cast(pa.int64()), *map(pa.array, columns), lists],
                ["doc_id", "n_shingles", "digest_1", "digest_2", "signature"],
            )

    return shipped(docs.select("doc_id", "text")).mapInArrow(run, schema)


def _members(classes: DataFrame) -> DataFrame:
    """One row per class and key: every chunk with every one of its positions left out."""
    keys = [
        F.xxhash64(F.lit(WIDTH * chunk + out), *(F.col("signature")[WIDTH * chunk + k] for k in range(WIDTH) if k != out))
        for chunk in range(CHUNKS)
        for out in range(WIDTH)
    ]
    return classes.select("node", F.explode(F.array(*keys)).alias("key"))


def _plausible(a: str, b: str, percent: int) -> Column:
    """Whether sizes and signatures allow a similarity of ``percent``."""
    smaller, larger = F.least(f"{a}.n_shingles", f"{b}.n_shingles"), F.greatest(f"{a}.n_shingles", f"{b}.n_shingles")
    errors = F.aggregate(
        F.zip_with(f"{a}.signature", f"{b}.signature", lambda x, y: (x != y).cast("int")), F.lit(0), lambda n, x: n + x
    )
    return (100 * smaller >= percent * larger) & (errors <= MAX_DISTANCE)


def _shingle_sets(docs: DataFrame, pairs: DataFrame, words: int) -> DataFrame:
    """Stored ``node`` and ``shingles`` (distinct hashes) of every document in ``pairs``, and of a few others.

    The documents are picked by a map of hashed ids that is sent to all workers.
    When very many are needed it lets more of the others pass; joins drop them.
    """
    folder = work_dir(docs.sparkSession, "shingle-sets")
    place = lambda node: F.pmod(F.xxhash64(node), F.lit(MAP_BITS))
    needed = pairs.select(F.explode(F.array(place(F.col("a")), place(F.col("b")))).alias("place"))
    longs = needed.groupBy((F.col("place") / 64).cast("int").alias("k")).agg(
        F.bit_or(F.expr("shiftleft(1L, CAST(place % 64 AS INT))")).alias("bits")
    ).toPandas()
    marked = np.zeros(MAP_BITS // 64, dtype=np.int64)
    marked[longs["k"].to_numpy(dtype=np.int64)] = longs["bits"].to_numpy(dtype=np.int64)
    sent = docs.sparkSession.sparkContext.broadcast(marked.view(np.uint64))

    def collect_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def chosen() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                place = batch.column("place").to_numpy().astype(np.uint64)
                yield batch.filter(pa.array(sent.value[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1) == 1))

        for block in text_blocks(chosen()):
            text, shingles = shingle_sets(block, words)
            ends = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=block.n))]) * HASH_BYTES
            short = np.ascontiguousarray(shingles.view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES])
            sets = pa.Array.from_buffers(
                pa.large_binary(), block.n, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(short)]
            )
            yield pa.RecordBatch.from_arrays([block.rows.column("node"), sets.cast(pa.binary())], ["node", "shingles"])

    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("bigint").alias("node"), "text")
    shipped(texts.withColumn("place", place(F.col("node")))).mapInArrow(collect_sets, "node bigint, shingles binary").write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def _unpack(column: pa.Array) -> list[np.ndarray]:
    """The sets of a column, each sorted."""
    found = []
    for packed in column:
        short = np.frombuffer(packed.as_buffer(), dtype=np.uint8).reshape(-1, HASH_BYTES)
        whole = np.zeros((len(short), 8), dtype=np.uint8)
        whole[:, :HASH_BYTES] = short
        found.append(np.sort(whole.view(np.uint64).ravel()))
    return found


def _linked_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose sets are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(_unpack(batch.column("one")), _unpack(batch.column("other")), strict=True):
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    one = sets.select(F.col("node").alias("a"), F.col("shingles").alias("one"))
    other = sets.select(F.col("node").alias("b"), F.col("shingles").alias("other"))
    joined = pairs.join(one, "a").join(other, "b").select("a", "b", "one", "other")
    return joined.mapInArrow(compare, "a bigint, b bigint")


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections of ``sets``, a few thousand shingles at a time."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[column] > 1
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    counts = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        first, last = np.searchsorted(column, [low, low + 4096])
        part = np.zeros((len(sets), 4096), dtype=np.float32)
        part[owner[first:last], column[first:last] - low] = 1
        counts += part @ part.T
    return counts.astype(np.int64)


def _linked_members(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between documents of different groups among the members of each hub.

    ``members`` has ``hub``, ``node`` and ``group``. A hub's members are dealt
    into blocks and every two blocks meet in one task, so no task grows with
    their number. Of a document's links into one group, one is returned.
    """
    sizes = members.groupBy("hub").agg(
        F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("blocks"), F.min("group").alias("x"), F.max("group").alias("y")
    )
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    met = (
        members.join(sizes.where("x <> y").select("hub", "blocks"), "hub")
        .select("hub", "node", "group", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select("hub", "node", "group", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    )

    def compare(table: pa.Table) -> pa.Table:
        node, group = table.column("node").to_numpy(), table.column("group").to_numpy()
        if (group == group[0]).all():
            return pa.table({"a": node[:0], "b": node[:0]})
        unpacked = _unpack(table.column("shingles").combine_chunks())
        size, common = np.array([len(s) for s in unpacked]), common_counts(unpacked)
        linked = 100 * common >= percent * (size[:, None] + size[None, :] - common)
        a, b = np.nonzero(linked & (group[:, None] != group[None, :]))
        once = np.unique(np.stack([a, group[b]]), axis=1, return_index=True)[1]
        return pa.table({"a": node[a[once]], "b": node[b[once]]})

    return met.join(sets, "node").groupBy("hub", "i", "j").applyInArrow(compare, "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Per row: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable over links.

    Two documents are linked when their sets have 100 * intersection >= percent *
    union. Null and empty texts have empty sets and no links. Rows with one
    ``doc_id`` count as versions of one document. Rows without a ``doc_id`` get
    the group of their exact copies, or null. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "near-duplicates")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    prints = stored(fingerprints(docs, words), "fingerprints")
    identity = ["digest_1", "digest_2", "n_shingles"]
    classes = stored(
        prints.where("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy(*identity, "signature")
        .agg(F.min("doc_id").alias("node")),
        "classes",
    )
    side = lambda name: classes.select(F.col("node").alias(name), F.struct("n_shingles", "signature").alias(f"of_{name}"))

    # Every member of a key against the key's hub.
    members = _members(classes)
    order = F.xxhash64(F.pmod("key", F.lit(HUBS)))
    least = members.groupBy("key").agg(F.min(F.col("node").bitwiseXOR(order)).alias("hub"), F.count(F.lit(1)).alias("n"))
    hubs = stored(least.where("n > 1").select("key", F.col("hub").bitwiseXOR(order).alias("hub"), "n"), "hubs")
    met = stored(members.join(hubs, "key").where("node <> hub"), "members-with-hubs")
    stars = met.select(F.col("node").alias("a"), F.col("hub").alias("b"))
    # Two documents may be hubs of each other, under different keys; they are compared once.
    once = stars.groupBy(F.least("a", "b"), F.greatest("a", "b")).agg(F.min(F.struct("a", "b")).alias("pair")).select("pair.*")
    near = once.join(side("a"), "a").join(side("b"), "b").where(_plausible("of_a", "of_b", percent))
    pairs = stored(near.select("a", "b"), "hub-pairs")
    crowded = stored(met.where("n > 2").select("hub", "node").distinct(), "hub-members")
    sets = _shingle_sets(docs, pairs.union(crowded.select("hub", "node")), words)
    links = stored(_linked_pairs(pairs, sets, percent), "hub-links")
    groups = connected_components(links)

    # Members that met under one hub and are in different groups, against each other.
    group = F.coalesce("component", "node").alias("group")
    members_by_hub = crowded.join(groups, "node", "left").select("hub", "node", group)
    by_hub = stored(_linked_members(members_by_hub, sets, percent), "member-links")
    if not by_hub.isEmpty():
        groups = connected_components(links.union(by_hub))

    labelled = classes.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = labelled.groupBy("component").agg(F.min("node").alias("component_id"))
    found = stored(labelled.join(smallest, "component").select(*identity, "component_id"), "groups")
    return prints.join(found, identity, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def keep_one_of_each_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near copies: the smallest ``doc_id`` of each group stays.

    Rows without a ``doc_id`` stay; of repeated rows (same id and text) one stays.
    """
    groups = near_duplicate_groups(docs, words, percent)
    folder = work_dir(docs.sparkSession, "near-copies")
    groups.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.min("component_id").alias("component_id"), F.count(F.lit(1)).alias("n")
    ).where("doc_id <> component_id OR n > 1").write.parquet(folder)
    marked = docs.sparkSession.read.parquet(folder)
    kept = docs.join(marked.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)
    repeated = marked.where("doc_id = component_id").select("doc_id")
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(once).select(*docs.columns)
