"""Group documents whose word shingles overlap almost entirely.

Two documents link when the Jaccard similarity of their shingle sets reaches
a percentage; the result is the connected components of those links, and no
link between different sets is missed.

Sets are treated by size.  A light set is looked up by subsets: two sets of
given sizes link exactly if they share a subset of one fixed size, so each
enumerates its subsets of that size.  That number explodes with size; from
where it costs more than scanning lists, sets are heavy.  A heavy set is filed in
inverted lists.  Lists of single shingles would be as long as a common passage
is frequent, so one list belongs to one slice of the hash range together with
all shingles a set has there: linked sets differ in fewer shingles than there
are slices and so agree on one slice at least.

Sets that meet in lists are then compared block by block: scanning the inverted
lists of a block counts the overlaps of a set with all of its sets at once.  Pairs
within a group are never written out, only links that connect something new, and
equal sets are handled as one.

Sets and shingles are known by 64-bit hashes.  A text of fewer words than a
shingle is one shingle; a text that is null or has no words links with nothing
and is a component of its own.  Null ids are allowed; a component's id is its
smallest non-null one.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache
from itertools import combinations
from math import ceil, comb, exp, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from agora.llm.arrow import map_columns
from agora.llm.components import connected_components
from agora.llm.sizes import broadcast_if_small
from agora.operators.materialize import free_shuffles, materialize
from agora.session import scratch_path

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
ODD = np.uint64(0x9E3779B97F4A7C15)
# A subset needs no check afterwards, a list entry may; so it may cost more.
SUBSETS_PER_LIST = 4
LEVEL_RATIO = 1.5
# Shingles compared at once, on either side.
BLOCK_SHINGLES = 400_000


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words."""
    words = (text or "").encode("utf-8", "replace").translate(LOWER).split()
    hashed = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    rolling = np.zeros(len(words), np.uint64)
    for n in range(size):
        rolling = rolling[:len(words) - n] * ODD + hashed[n:]
    return np.unique(mix(rolling + np.uint64(size)))


def least_overlap(a: int, b: int, percent: int) -> int:
    """Shingles that sets of these sizes share if they link."""
    return -(-percent * (a + b) // (100 + percent))


def partners(n: int, percent: int) -> range:
    """Sizes of sets that one of size ``n`` can link with."""
    return range(-(-percent * n // 100), 100 * n // percent + 1)


@cache
def levels(first: int, percent: int, most: int) -> list[tuple[int, int, int, int]]:
    """``(smallest, largest, slices, differences)`` for heavy sizes from ``first`` to ``most``.

    There are more slices than the largest difference of linked sets, and some to spare
    for slices that a set leaves empty by chance.
    """
    found, low = [], first
    while low <= most:
        high = max(low, int(low * LEVEL_RATIO))
        differ = 2 * high - 2 * least_overlap(high, high, percent) + 1
        spare = lambda k: k - differ - (empty := k * exp(-percent * low / 100 / k)) - 3 * sqrt(empty)
        slices = next((k for k in range(differ + 1, 2 * differ + 2, 1 + differ // 50) if spare(k) > 0), differ + 1)
        found.append((low, high, slices, differ))
        low = high + 1
    return found


@cache
def light_limit(percent: int) -> int:
    """The largest size at which enumerating subsets is the cheaper way."""
    n = 1
    while True:
        subsets = sum(comb(n + 1, least_overlap(n + 1, m, percent)) for m in partners(n + 1, percent))
        if subsets > SUBSETS_PER_LIST * levels(n + 1, percent, n + 1)[0][2]:
            return n
        n += 1


@cache
def _left_out(n: int, count: int) -> np.ndarray:
    return np.array(list(combinations(range(n), count)), np.int64).reshape(comb(n, count), count)


def signature_keys(own: np.ndarray, percent: int) -> np.ndarray:
    """Keys of the subsets and lists of one set; linked sets share a key."""
    n, light = len(own), light_limit(percent)
    if not n:
        return np.zeros(0, np.int64)
    mixed, keys = mix(own + ODD), []
    if n <= light:
        for m in partners(n, percent):
            if m <= light:
                rest = mixed.sum() - mixed[_left_out(n, n - least_overlap(n, m, percent))].sum(axis=1, dtype=np.uint64)
                keys.append(mix(rest + np.uint64(min(n, m) * 1000 + max(n, m))))
    sums = np.append(np.uint64(0), np.cumsum(mixed, dtype=np.uint64))
    for low, high, slices, differ in levels(light + 1, percent, 1 << (2 * n).bit_length()):
        if percent * low > 100 * n:
            break
        if n <= high:
            edges = (np.arange(1, slices, dtype=np.float64) * (2.0 ** 64 / slices)).astype(np.uint64)
            cuts = np.concatenate([[0], np.searchsorted(own, edges), [n]])
            held = np.diff(cuts) > 0
            if slices - held.sum() >= slices - differ:
                held[:] = True
            tags = np.arange(slices, dtype=np.uint64) * ODD + np.uint64(low)
            keys.append(mix(mix(sums[cuts[1:]] - sums[cuts[:-1]]) + tags)[held])
    return np.concatenate(keys).view(np.int64)


def set_id(own: np.ndarray) -> int:
    return int(np.uint64(xxh3_64_intdigest(own.tobytes())).view(np.int64))


def overlaps(query: np.ndarray, shingle: np.ndarray, owner: np.ndarray, n_sets: int) -> np.ndarray:
    """Shared shingles of ``query`` with each set whose sorted postings these are."""
    first, last = np.searchsorted(shingle, query, "left"), np.searchsorted(shingle, query, "right")
    lengths = last - first
    at = np.repeat(first - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
    return np.bincount(owner[at], minlength=n_sets)


def linked(shared: np.ndarray | int, a: int, b: np.ndarray | int, percent: int) -> np.ndarray | bool:
    """Whether sets of sizes ``a`` and ``b`` with so many shared shingles link."""
    return (shared > 0) & (100 * shared >= percent * (a + b - shared))


def links_within(percent: int, size: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Compare the sets of one block with those of another (or the same).

    Sets that links connect are returned as links to the smallest of them, so there
    are fewer links than sets.  As only what is connected counts, a set that
    belongs to the largest group so far is looked up only among sets outside it.
    """

    def run(sets: pd.DataFrame) -> pd.DataFrame:
        sets = sets.drop_duplicates("id")
        ids = sets["id"].to_numpy()
        own = [shingles(text, size) for text in sets["text"]]
        sizes = np.array([len(s) for s in own])
        target = np.flatnonzero(sets["block"] == sets["other"])
        shingle, owner = np.concatenate([own[k] for k in target] or [own[0][:0]]), np.repeat(target, sizes[target])
        order = np.argsort(shingle, kind="stable")
        shingle, owner = shingle[order], owner[order]
        joined = np.arange(len(own))
        # The largest group, how many sets the lists of the others leave out, and one set of it.
        group, left_out, member, others = -1, 1, -1, (shingle, owner)

        def join(k: int, found: np.ndarray) -> None:
            nonlocal group
            new = np.unique(joined[found])
            if group in new:
                group = joined[k]
            joined[np.isin(joined, new)] = joined[k]

        for k in np.flatnonzero(sets["block"] == sets["this"]):
            if member >= 0 and joined[k] != group:
                shared = np.isin(own[k], own[member], assume_unique=True).sum()
                if linked(shared, sizes[k], sizes[member], percent):
                    join(k, np.array([member]))
            lists = others if joined[k] == group else (shingle, owner)
            found = np.flatnonzero(linked(overlaps(own[k], *lists, len(own)), sizes[k], sizes, percent))
            if len(found):
                join(k, found)
                inside = joined[target] == joined[k]
                if inside.sum() > 2 * left_out:
                    group, left_out, member = joined[k], inside.sum(), k
                    outside = joined[owner] != group
                    others = shingle[outside], owner[outside]
        least = ids.copy()
        np.minimum.at(least, joined, ids)
        least = least[joined]
        return pd.DataFrame({"a": ids[least != ids], "b": least[least != ids]})

    return run


def blocks_of(size: Column) -> Column:
    """Into how many blocks a group of so many shingles is cut."""
    return F.ceil(size / BLOCK_SHINGLES).cast("int")


def same_row(own: str, other: str) -> Column:
    """Whether a row of documents is the one with the other side's ``doc_id`` and ``text_hash``."""
    return (F.col(f"{own}.doc_id").cast("long").eqNullSafe(F.col(f"{other}.doc_id"))
            & (F.xxhash64(f"{own}.text") == F.col(f"{other}.text_hash")))


def find_links(candidates: DataFrame, sets: DataFrame, documents: DataFrame, percent: int, size: int) -> DataFrame:
    """Links ``(a, b)`` that connect all sets that any chain of links connects.

    ``sets`` has ``id``, ``size`` and the ``doc_id`` and ``text_hash`` of one row of
    ``documents``.  Only those rows travel, so that copies stay where they are, and
    as texts, which compress, while shingles do not.

    Sets whose lists have one lead form a star, and comparing each star whole misses
    no pair.  A set is in many stars, though, mostly with the same others; so the stars
    whose leads have the same smallest lead themselves are compared as one cluster,
    unless that copies more shingles.  Small groups are put together in piles; a
    large one is cut into blocks, and every two blocks are compared in a task of
    their own.
    """
    leads = candidates.select(F.col("a").alias("id"), F.col("b").alias("star")).union(candidates.select("b", "b"))
    clusters = broadcast_if_small(materialize(leads.groupBy(F.col("id").alias("star")).agg(F.min("star").alias("cluster"))))
    members = materialize(leads.distinct().join(clusters, "star").join(broadcast_if_small(sets), "id")
                          .select("id", "doc_id", "text_hash", "size", "star", "cluster"))
    copied = F.sum(F.col("size") * blocks_of(F.col("size")))
    stars = members.groupBy("cluster", "star").agg(F.sum("size").alias("size")).groupBy("cluster").agg(copied.alias("copied"))
    whole = members.select("cluster", "id", "size").distinct().groupBy("cluster").agg(F.sum("size").alias("size"))
    apart = materialize(whole.where(F.col("size") > BLOCK_SHINGLES).join(stars, "cluster")
                        .where(F.col("copied") < F.col("size") * blocks_of(F.col("size"))).select("cluster", F.lit(True).alias("apart")))
    group = F.xxhash64("cluster", F.when(F.col("apart"), F.col("star")))
    grouped = materialize(members.join(broadcast_if_small(apart), "cluster", "left")
                          .select("id", "doc_id", "text_hash", "size", group.alias("group")).distinct())
    sizes = materialize(grouped.groupBy("group").agg(F.sum("size").alias("size")).withColumn("blocks", blocks_of(F.col("size"))))
    small = sizes.where("blocks = 1").agg(F.sum("size")).first()[0] or 0
    large = broadcast_if_small(sizes.where("blocks > 1").select("group", "blocks"))
    pile = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("group"), F.lit(2 * small // BLOCK_SHINGLES + 1)))
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    each = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    placed = (grouped.join(large, "group", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
              .select("id", "doc_id", "text_hash", F.coalesce(pile, "group").alias("pile"), block.alias("block"), each.alias("with"))
              .select("id", "doc_id", "text_hash", "pile", "block", F.least("block", "with").alias("this"),
                      F.greatest("block", "with").alias("other"))
              .distinct())
    placed = broadcast_if_small(materialize(placed))
    return (documents.select("doc_id", "text").alias("own").join(placed.alias("found"), same_row("own", "found"))
            .select("id", "text", "pile", "block", "this", "other")
            .groupBy("pile", "this", "other").applyInPandas(links_within(percent, size), "a long, b long"))


def group_similar(documents: DataFrame, percent: int, size: int) -> DataFrame:
    """``(doc_id, text_hash, n_shingles, component, component_id)`` of every row;
    ``component`` tells components apart even where all ids are null."""
    spark = documents.sparkSession

    def sign(ids: list, hashes: list, texts: list) -> dict:
        own = [shingles(t, size) for t in texts]
        return {"doc_id": ids, "text_hash": hashes, "n_shingles": [len(s) for s in own], "id": [set_id(s) for s in own]}

    filed: set[int] = set()  # each task has its own

    def file(texts: list) -> dict:
        own = {set_id(found): found for found in (shingles(t, size) for t in texts)}
        new = [key for key in own if key not in filed]
        filed.update(new)
        keys = [signature_keys(own[key], percent) for key in new]
        ids = np.repeat(np.array(new, np.int64), np.array([len(k) for k in keys], np.int64))
        return {"id": ids, "key": np.concatenate([np.zeros(0, np.int64), *keys])}

    path = scratch_path(spark, "signatures")
    schema = "doc_id long, text_hash long, n_shingles long, id long"
    (map_columns(documents.select(F.col("doc_id").cast("long"), F.xxhash64("text"), "text"), sign, schema)
     .write.parquet(path))
    signed = spark.read.schema(schema).parquet(path)
    # The keys take more room than the texts, so they are shuffled once and their files freed.
    listed = map_columns(documents.select("text"), file, "id long, key long")
    led = listed.select("id", F.min("id").over(Window.partitionBy("key")).alias("lead"))
    candidates = materialize(led.where("id != lead").select(F.col("id").alias("a"), F.col("lead").alias("b")).distinct())
    free_shuffles(spark)
    nodes = candidates.select(F.col("a").alias("id")).union(candidates.select("b")).distinct()
    row = F.min(F.struct("doc_id", "text_hash", F.col("n_shingles").alias("size"))).alias("row")
    chosen = materialize(signed.join(broadcast_if_small(materialize(nodes)), "id", "left_semi")
                         .groupBy("id").agg(row).select("id", "row.*"))
    links = materialize(find_links(candidates, chosen, documents, percent, size))
    free_shuffles(spark)
    groups = connected_components(links).select(F.col("node").alias("id"), "component")
    first = signed.where("n_shingles > 0").groupBy("id").agg(F.min("doc_id").alias("first"))
    first = materialize(first.join(groups, "id", "left").select("id", "first", F.coalesce("component", "id").alias("component")))
    smallest = first.groupBy("component").agg(F.min("first").alias("component_id"))
    known = first.join(smallest, "component").select("id", "component", "component_id")
    columns = ("doc_id", "text_hash", "n_shingles")
    return (signed.where("n_shingles > 0").join(known, "id").select(*columns, "component", "component_id")
            .union(signed.where("n_shingles = 0").select(*columns, F.lit(None).cast("long"), "doc_id")))


def one_of_each_group(documents: DataFrame, percent: int = 80, size: int = 5) -> DataFrame:
    """``documents`` with the row of the smallest id for each component; texts
    without words all stay, each id once."""
    rows = group_similar(documents, percent, size).groupBy("component", "doc_id", "text_hash").agg(F.count("*").alias("copies"))
    row = F.struct("doc_id", "text_hash", "copies")
    kept = materialize(rows.where("component IS NOT NULL").groupBy("component").agg(F.min(row).alias("row")).select("row.*")
                       .union(rows.where("component IS NULL").select("doc_id", "text_hash", "copies")))
    found = documents.alias("own").join(broadcast_if_small(kept).alias("kept"), same_row("own", "kept"), "left_semi")
    # Rows that come once, as they should, need no shuffle of their texts.
    return found if kept.where("copies > 1").isEmpty() else found.dropDuplicates(["doc_id", "text"])


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share 90 % of their three-word shingles."""
    return group_similar(spark.read.parquet(f"{folder}/documents.parquet"), 90, 3).drop("text_hash", "component")
