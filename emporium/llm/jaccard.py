"""Documents that share most of their five-word shingles, by a vertically partitioned set-similarity join.

Shingles have one global order, rare ones first, and are cut into fragments. A fragment holds its part of every set,
counts in how many sets each shingle occurs, and drops those of a single set. Sets that share enough to have a partner
are then paired by their first shared shingles; each fragment counts its part of a pair's overlap, and the parts are
summed per pair. In a large class most sets resemble the text they were made from and little else, so every set is
first compared with the most typical one it meets; what that leaves apart is paired in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.components import components
from emporium.llm.exchange import PACKED, PACKED_SCHEMA, bucket_count, packed, unpacked
from emporium.llm.scratch import stored
from emporium.llm.words import U64, Words, mix, pieces

#: Parts in which the sets of candidates travel.
FRAGMENTS = 8
NODE = "struct<n: int, digest: long>"


def near_duplicates(docs: DataFrame, k: int = 5, percent: int = 75) -> DataFrame:
    """Class of near-duplicates of every document of ``docs(doc_id, text)``.

    Returns ``doc_id``, ``n_shingles`` (distinct runs of ``k`` words, A-Z as a-z; a shorter text is one run) and
    ``component_id``, the smallest ``doc_id`` reachable over pairs whose overlap is at least ``percent`` % of their
    union. Texts that are null or have no words have no shingles and no links. Every input row gives one row, repeated
    rows and null ids included; a class is named by a null only if none of its documents has an id. Other columns are
    ignored.

    Texts with equal sets count once, so a group of copies costs no comparison. Equal sets are known by their size and
    a 64-bit digest; with 30 billion documents the chance that two different sets agree in both is a few percent.
    """
    docs = docs.select("doc_id", "text")
    known = stored(docs.mapInArrow(_identities(k), "doc_id long, n int, digest long")
                   .select("doc_id", F.struct("n", "digest").alias("node")))
    buckets = bucket_count(docs)
    sets = stored(docs.mapInArrow(_fragments(k, buckets), PACKED).groupBy("bucket").applyInArrow(_shared(buckets), PACKED)
                  .groupBy("bucket").applyInArrow(_able(percent), f"node {NODE}, fragment int, common long, shingles array<long>"))
    probes = stored(_probes(sets, percent))

    typical = probes.groupBy("probe").agg(F.max(F.struct("common", "node")).getField("node").alias("b"))
    near = probes.join(typical, "probe").select(F.least("node", "b").alias("a"), F.greatest("node", "b").alias("b"))
    roots = components(_similar(sets, near.where(f"a < b and 100 * a.n >= {percent} * b.n").distinct(), percent))
    more = _similar(sets, _apart(probes, roots, percent), percent)
    roots = components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(more))

    named = known.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    first = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return named.join(first, "root").select(
        "doc_id", F.col("node.n").cast("long").alias("n_shingles"),
        F.when(F.col("node.n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def _probes(sets: DataFrame, percent: int) -> DataFrame:
    """First shared shingles of each set, as many as can be missing from a partner, and one; with their positions.

    ``largest`` is the size of the largest set that can still be a partner if this is the first shingle they share.
    """
    whole = (sets.groupBy("node").agg(F.sort_array(F.flatten(F.collect_list("shingles"))).alias("shingles"), F.sum("common").alias("common"))
             .withColumn("alone", F.col("node.n") - F.size("shingles"))
             .withColumn("first", F.expr(f"node.n - ceil({percent} * node.n / 100) + 1 - alone").cast("int")).where("first > 0"))
    return (whole.select("node", (F.col("common") / F.col("node.n")).alias("common"), "alone",
                         F.posexplode(F.slice("shingles", F.lit(1), F.col("first"))).alias("place", "probe"))
            .select("probe", "node", "common", F.expr(
                f"floor((node.n - alone - place) * {100 + percent} / {percent}) - node.n").cast("int").alias("largest")))


def _apart(probes: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """Possible partners that have different roots so far.

    One of such a pair is outside the most frequent root of the probe they share, so members of a large class are not
    paired with one another.
    """
    named = probes.drop("common").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    main = (named.groupBy("probe", "root").agg(F.count("*").alias("size"))
            .groupBy("probe").agg(F.max(F.struct("size", "root")).getField("root").alias("main"), F.count("*").alias("roots")).where("roots > 1"))
    named = stored(named.join(main.drop("roots"), "probe"))
    other = named.where("root <> main").select("probe", *(F.col(c).alias(f"{c}_b") for c in ("node", "root", "largest")))
    return stored(named.join(other, "probe")
                  .where(f"""root <> root_b and node.n <= largest_b and node_b.n <= largest
                             and 100 * least(node.n, node_b.n) >= {percent} * greatest(node.n, node_b.n)""")
                  .select(F.least("node", "node_b").alias("a"), F.greatest("node", "node_b").alias("b")).distinct())


def _similar(sets: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs that are similar enough: overlaps counted by fragment, then summed."""
    left = sets.select(F.col("node").alias("a"), "fragment", F.col("shingles").alias("left"))
    right = sets.select(F.col("node").alias("b"), "fragment", F.col("shingles").alias("right"))
    return (pairs.join(left, "a").join(right, ["b", "fragment"])
            .groupBy("a", "b").agg(F.sum(F.size(F.array_intersect("left", "right"))).alias("both"))
            .where(f"100 * both >= {percent} * (a.n + b.n - both)").select("a", "b"))


def shingle_sets(texts: pa.Array, k: int) -> Iterator[tuple[int, np.ndarray]]:
    """Digest and sorted distinct shingle hashes of every text; A-Z count as a-z."""
    for _, part in pieces(texts):
        words = Words(part, fold_case=True)
        _, hashes, own = words.runs(k)
        for low, high in zip(own[:-1], own[1:], strict=True):
            found = np.sort(hashes[low:high])
            if len(found) > 1:
                found = found[np.concatenate(([True], found[1:] != found[:-1]))]
            yield int(np.add.reduce(mix(found + U64(77))).view(np.int64)) if len(found) else 0, found


def _identities(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(s), digest) for digest, s in shingle_sets(batch["text"], k)]
            n, digest = zip(*found, strict=True) if found else ((), ())
            yield pa.record_batch([batch["doc_id"], pa.array(n, pa.int32()), pa.array(digest, pa.int64())], ["doc_id", "n", "digest"])
    return run


def _fragments(k: int, buckets: int):
    """All sets, cut by bucket."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for digest, s in shingle_sets(batch["text"], k):
                if len(s):
                    yield np.array([[len(s), digest]]), np.array([len(s)]), s, False

    return lambda batches: packed(found(batches), buckets)


def _shared(buckets: int):
    """Of one bucket, the shingles that each set shares with others, packed by set.

    Their names sort rare ones first: the number of sets in quarter powers of two, the bucket, 32 bits of the shingle.
    """
    def run(table: pa.Table) -> pa.Table:
        owners, owner, prints, *_ = unpacked(table, 2)
        sets, rank = np.unique(owners, axis=0, return_inverse=True)
        held = np.unique((prints.astype(U64) << U64(32)) | rank.reshape(-1)[owner].astype(U64))
        prints, rank = held >> U64(32), (held & U64(0xFFFFFFFF)).astype(np.int64)
        begins = np.flatnonzero(np.concatenate(([True], prints[1:] != prints[:-1])))
        size = np.diff(begins, append=len(prints))
        size = np.repeat(size, size)
        home = (mix(sets[:, 1].astype(U64)) % U64(buckets)).astype(np.int64)
        order = np.flatnonzero(size > 1)
        order = order[np.argsort((home[rank[order]] << 32) | rank[order], kind="stable")]
        rank, home = rank[order], home[rank[order]]
        names = ((4 * np.log2(size[order])).astype(np.int64) << 56) | (int(table["bucket"][0].as_py()) << 32) | prints[order].astype(np.int64)
        cuts = np.flatnonzero(np.diff(home, prepend=-1, append=-1))
        rows = []
        for low, high in zip(cuts[:-1], cuts[1:], strict=True):
            begins = np.flatnonzero(np.diff(rank[low:high], prepend=-1))
            sizes = np.diff(begins, append=high - low).astype(np.uint32)
            rows.append({"bucket": int(home[low]), "marked": False, "owners": sets[rank[low:high][begins]].tobytes(),
                         "sizes": sizes.tobytes(), "prints": names[low:high].tobytes(), "places": b""})
        return pa.Table.from_pylist(rows, schema=PACKED_SCHEMA)
    return run


def _able(percent: int):
    """The sets that share enough of their shingles to have a partner, each cut into fragments."""
    def run(table: pa.Table) -> pa.Table:
        owners, sizes, names = (np.concatenate([np.frombuffer(x, kind) for x in table[c].to_pylist()])
                                for c, kind in (("owners", np.int64), ("sizes", np.uint32), ("prints", np.int64)))
        sets, rank = np.unique(owners.reshape(-1, 2), axis=0, return_inverse=True)
        rank = np.repeat(rank.reshape(-1), sizes)
        enough = 100 * np.bincount(rank, minlength=len(sets)) >= percent * sets[:, 0]
        names, rank = names[enough[rank]], rank[enough[rank]]
        place = rank * FRAGMENTS + names % FRAGMENTS
        order = np.argsort(place, kind="stable")
        names, place = names[order], place[order]
        begins = np.flatnonzero(np.diff(place, prepend=-1))
        n, digest = sets[place[begins] // FRAGMENTS].T
        return pa.table({
            "node": pa.StructArray.from_arrays([pa.array(n.astype(np.int32)), pa.array(digest)], ["n", "digest"]),
            "fragment": (place[begins] % FRAGMENTS).astype(np.int32),
            "common": np.add.reduceat(names >> 56, begins) if len(begins) else names,
            "shingles": pa.ListArray.from_arrays(pa.array(np.append(begins, len(place)).astype(np.int32)), pa.array(names))})
    return run
