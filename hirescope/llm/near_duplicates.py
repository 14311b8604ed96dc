"""Near-duplicate documents by a grouped prefix join on word shingles.

A document is the set of its runs of ``width`` words, in an order that puts
common runs last. Two sets as similar as required share a run within short
prefixes of that order. Documents with the same prefix and size form one group,
so copies take part once. Groups are joined on the runs of their prefixes;
pairs whose sizes rule out the similarity, or that share too few of these runs,
are dropped. What remains falls into clusters of groups. Clusters are expanded
to their documents, and every pair is verified on the whole sets.

Only texts in a cluster are read again. A large cluster is dealt out as pairs
of blocks, so no task gets all of it. Verified links reach Spark as a spanning
forest of each block pair, never as all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from hirescope.llm.components import connected_components
from hirescope.llm.storage import joinable, written
from hirescope.llm.text import ShingleHasher


@dataclass(frozen=True)
class Similarity:
    """Shingles of ``width`` words; documents link at ``percent`` of intersection over union."""

    width: int = 5
    percent: int = 80

    def shared(self, size):
        """How many shingles of its prefix a set of this size shares with any linked one, at least.

        Chance matches of a few words stay below this in all but short texts.
        A linked set of few shingles may not have as many: see ``overlap``.
        """
        return F.floor(size / 50) + 3 if isinstance(size, Column) else size // 50 + 3

    def overlap(self, size):
        """How many shingles a set of this size has in common with any linked one, at least."""
        return size * self.percent / 100 if isinstance(size, Column) else (size * self.percent + 99) // 100

    def prefix(self, size: int) -> int:
        """How many shingles, in order, are sure to hold the shared ones."""
        return min(size, size - self.overlap(size) + self.shared(size))


def set_hash(shingles: np.ndarray) -> int:
    """Equal for equal sets; as a signed 64-bit number."""
    with np.errstate(over="ignore"):
        value = shingles.sum(dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) ^ np.bitwise_xor.reduce(shingles)
    return int(value.astype(np.int64))


@dataclass(frozen=True)
class CommonShingles:
    """Which shingles many documents share, in memory that hardly grows with their number.

    The most common ones are ranked, from rare to common. All others are marks
    in a table of bits, whose number is a power of two; a few rare shingles may
    hit a mark by chance.
    """

    ranked: np.ndarray
    marks: np.ndarray

    def order(self) -> Callable[[np.ndarray], np.ndarray]:
        """A function from shingles to numbers that are higher for more common ones, and 0 for rare ones."""
        by_value = np.argsort(self.ranked)
        values = self.ranked[by_value]
        shift = np.uint64(65 - (64 * len(self.marks)).bit_length())

        def ranks(shingles: np.ndarray) -> np.ndarray:
            rank = np.zeros(len(shingles), np.int64)
            if len(self.marks):
                place = shingles >> shift
                rank = (self.marks[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(np.int64)
            if len(values):
                at = np.minimum(np.searchsorted(values, shingles), len(values) - 1)
                rank = np.where(values[at] == shingles, by_value[at] + 2, rank)
            return rank

        return ranks


def common_shingles(texts: DataFrame, rule: Similarity, chunk: int = 4_000_000, ranked: int = 500_000) -> CommonShingles:
    """The shingles that documents share by chance or custom.

    They are counted over all texts, in chunks of whole documents. A chunk
    reports those that repeat within it and, of the others, those of a quarter
    of all values, which differs from chunk to chunk. So a shingle that many
    texts share is noticed even if they are spread over as many chunks, however
    many texts there are. The order that the common shingles give decides
    how much work the join has, not what it finds. All of them count: were some
    taken for rare, prefixes would hold them, and the pairs that meet by chance
    would grow with the square of the texts.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, sets, held = ShingleHasher(rule.width), {}, 0

        def reported() -> pa.RecordBatch:
            values = np.concatenate([*sets.values(), np.empty(0, np.uint64)])
            # The texts decide, so a repeated task reports the same.
            quarter = np.uint64(sum(sets) % 4)
            sets.clear()
            values.sort()
            # Every occurrence but the first; the others are most of the values and need no more memory.
            shingles, counts = np.unique(values[1:][values[1:] == values[:-1]], return_counts=True)
            drawn = np.setdiff1d(values[values >> np.uint64(62) == quarter], shingles)
            return pa.RecordBatch.from_arrays(
                [np.concatenate([shingles, drawn]).view(np.int64),
                 np.concatenate([counts + 1, np.zeros(len(drawn), np.int64)]),
                 np.concatenate([np.zeros(len(shingles), np.int64), np.ones(len(drawn), np.int64)])],
                ["shingle", "n", "drawn"])

        for batch in batches:
            for text in batch.column("text"):
                own = hasher.distinct(text.as_py())
                if len(own) and (key := set_hash(own)) not in sets:
                    sets[key] = own
                    held += len(own)
                if held >= chunk:
                    yield reported()
                    held = 0
        yield reported()

    counted = written(texts.select("text").mapInArrow(count, "shingle long, n long, drawn long").groupBy("shingle")
                      .agg(F.sum("n").alias("n"), F.sum("drawn").alias("drawn")).where("n >= 4 or drawn >= 3")
                      .select("shingle", (F.col("n") + 4 * F.col("drawn")).alias("n")), "common-shingles")
    most = counted.orderBy(F.desc("n"), "shingle").limit(ranked).toPandas()["shingle"].to_numpy(np.int64)[::-1].copy()
    marks = np.empty(0, np.int64)
    if (total := counted.count()) > ranked:
        # Eight bits for each shingle, or up to twice as many.
        bits = max(6, (8 * total - 1).bit_length())
        place = F.shiftrightunsigned("shingle", 64 - bits)
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(63).cast("int"))
        words = counted.groupBy(F.shiftright(place, 6).alias("word")).agg(F.bit_or(bit).alias("marks")).toPandas()
        marks = np.zeros(1 << bits - 6, np.int64)
        marks[words["word"].to_numpy()] = words["marks"].to_numpy()
    return CommonShingles(most.view(np.uint64), marks.view(np.uint64))


def prefixes(texts: DataFrame, rule: Similarity, common: CommonShingles) -> DataFrame:
    """For each row its ``id`` and ``key``, the size of its set, and hashes of the set and the ordered prefix."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, ranks = ShingleHasher(rule.width), common.order()
        for batch in batches:
            rows, heads = [], [np.empty(0, np.uint64)]
            for text in batch.column("text"):
                own = hasher.distinct(text.as_py())
                if not len(own):
                    rows.append((0, None, None, 0))
                    continue
                rank = ranks(own)
                order = np.argsort(rank, kind="stable") if rank.any() else slice(None)
                head = own[order][:rule.prefix(len(own))]
                heads.append(head)
                rows.append((len(own), set_hash(own), set_hash(head) ^ len(own), len(head)))
            n, content, group, lengths = zip(*rows, strict=True) if rows else ((), (), (), ())
            bounds = pa.array(np.concatenate([[0], np.cumsum(np.array(lengths, np.int64))]).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("key"), *(pa.array(c, pa.int64()) for c in (n, content, group)),
                 pa.ListArray.from_arrays(bounds, np.concatenate(heads).view(np.int64))],
                ["id", "key", "n", "content", "group", "prefix"])

    return texts.select(F.col("id").cast("long"), "key", "text").mapInArrow(
        read, "id long, key long, n long, content long, group long, prefix array<long>")


def candidate_clusters(read: DataFrame, rule: Similarity, few: int = 32) -> DataFrame:
    """Groups connected by pairs that may be similar.

    A shingle with up to ``few`` groups yields its pairs, and a pair counts when
    it has come up as often as the prefixes of linked sets require. With more
    groups, they stand in order of size and only neighbours are paired, at
    once: if two of them are near enough in size, so are all neighbours between
    them. Either way every pair that can be similar ends up in one cluster.
    """
    same = W.partitionBy("shingle")
    along = same.orderBy("n", "group")
    posted = (read.select("n", "group", F.explode("prefix").alias("shingle"))
              .withColumn("holders", F.count("*").over(same)).where("holders > 1").select("shingle", "n", "group").distinct()
              .withColumn("holders", F.count("*").over(same)).where("holders > 1"))
    following = F.collect_list(F.struct("n", "group")).over(along.rowsBetween(1, few - 1))
    near = F.when(F.col("holders") <= few, following).otherwise(F.slice(following, 1, 1))
    pairs = (posted.withColumn("near", near).select("group", "n", "holders", F.explode("near").alias("next"))
             .where(100 * F.col("n") >= rule.percent * F.col("next.n"))
             .groupBy(F.least("group", "next.group").alias("a"), F.greatest("group", "next.group").alias("b"))
             .agg(F.count("*").alias("times"), F.max("holders").alias("holders"), F.min("n").alias("n"),
                  F.max("next.n").alias("n_next")))
    needed = F.least(rule.shared(F.col("n")), rule.overlap(F.col("n_next")))
    return connected_components(pairs.where((F.col("times") >= needed) | (F.col("holders") > few)), "a", "b")


def links_between(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """A spanning forest of the links among sets, as pairs of their numbers."""
    sizes = np.array([len(s) for s in sets])
    values = np.concatenate(sets)
    # Places fit in 32 bits, which halves what a task holds.
    order = np.argsort(values, kind="stable").astype(np.int32)
    values = values[order]
    first = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])).astype(np.int32)
    holders = np.diff(np.append(first, np.int32(len(values))))
    del values
    number = np.empty(len(order), np.int32)
    number[order] = np.repeat(np.arange(len(first), dtype=np.int32), holders)
    owners = np.repeat(np.arange(len(sets), dtype=np.int32), sizes)[order]
    del order
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    root = np.arange(len(sets))
    forest = []
    for i in range(len(sets)):
        own = number[bounds[i]:bounds[i + 1]]
        own = own[holders[own] > 1]
        if not len(own):
            continue
        many = holders[own]
        places = np.repeat(first[own] - np.cumsum(many) + many, many) + np.arange(many.sum())
        shared = np.bincount(owners[places], minlength=len(sets))
        near = np.flatnonzero((100 * shared >= percent * (sizes + sizes[i] - shared)) & (root != root[i]))
        for j in near.tolist():
            if root[j] != root[i]:
                forest.append((i, j))
                root[root == root[j]] = root[i]
    return forest


def verified_links(texts: DataFrame, members: DataFrame, rule: Similarity, block: int) -> DataFrame:
    """Links between the different texts of each cluster, verified on whole sets.

    ``members`` has ``key``, ``content``, ``n`` and ``cluster`` of one row for each
    different text. Clusters of up to ``block`` shingles share a task with
    others; a larger one is split into blocks, and each pair of blocks is a
    task.
    """
    sizes = members.groupBy("cluster").agg(F.sum("n").alias("size"))
    total = sizes.agg(F.sum("size")).first()[0] or 0
    parts = F.ceil(F.col("size") / block).cast("int")
    chosen = written(members.join(sizes, "cluster").select(
        "key", "content", "cluster", parts.alias("parts"),
        F.pmod("content", parts.cast("long")).cast("int").alias("part")), "cluster-members")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = ShingleHasher(rule.width)
        for batch in batches:
            sets = pa.array([hasher.distinct(t.as_py()).tobytes() for t in batch.column("text")], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], sets], [*batch.schema.names[:-1], "shingles"])

    fetched = texts.select("key", "text").join(joinable(chosen, 40), "key").select(
        "content", "cluster", "parts", "part", "text").mapInArrow(
        read, "content long, cluster long, parts int, part int, shingles binary")
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: other != F.col("part"))
    shared = F.pmod(F.xxhash64("cluster"), F.lit(total // block + 1))
    tasks = F.when(F.col("parts") == 1, F.array(shared)).otherwise(F.transform(others, lambda other: F.xxhash64(
        "cluster", F.least("part", other), F.greatest("part", other))))

    def verify(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("content")
        content = group["content"].to_numpy()
        forest = links_between([np.frombuffer(s, np.uint64) for s in group["shingles"]], rule.percent)
        return pd.DataFrame([(content[i], content[j]) for i, j in forest], columns=["a", "b"], dtype="int64")

    return (fetched.select("content", "shingles", F.explode(tasks).alias("task"))
            .groupBy("task").applyInPandas(verify, "a long, b long"))


def near_duplicates(docs: DataFrame, rule: Similarity = Similarity(), text: str = "text", doc_id: str = "doc_id",
                    block: int = 2_000_000) -> DataFrame:
    """The near-duplicate class of every row.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id that
    links lead to, the row's own included) and ``key``, a hash of id and text.
    White space separates words and A-Z counts as a-z. A text with fewer words
    than a shingle is one shingle; a text without words, or null, links with
    nothing. Equal texts always share a class.
    """
    texts = docs.select(docs[doc_id].alias("id"), F.xxhash64(docs[doc_id], docs[text]).alias("key"),
                        docs[text].alias("text"))
    read = written(prefixes(texts, rule, common_shingles(texts, rule)), "prefixes")
    different = (read.where("n > 0").groupBy("content").agg(
        F.min("id").alias("id"), F.min("key").alias("key"), F.min("n").alias("n"), F.min("group").alias("group")))
    different = written(different, "contents")
    clusters = candidate_clusters(read, rule)
    alike = different.groupBy("group").agg(F.count("*").alias("texts"))
    members = (different.join(alike, "group").join(clusters.withColumnRenamed("node", "group"), "group", "left")
               .where("component is not null or texts > 1")
               .select("key", "content", "n", F.coalesce("component", "group").alias("cluster")))
    linked = connected_components(verified_links(texts, members, rule, block))
    classes = different.select("content", "id").join(linked.withColumnRenamed("node", "content"), "content", "left")
    classes = classes.withColumn("component", F.coalesce("component", "content"))
    least = classes.groupBy("component").agg(F.min("id").alias("component_id"))
    named = written(classes.join(least, "component").select("content", "component_id"), "classes")
    return read.join(joinable(named, 24), "content", "left").select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"),
        F.coalesce("component_id", "id").alias("component_id"), "key")


def without_near_duplicates(docs: DataFrame, rule: Similarity = Similarity(), text: str = "text",
                            doc_id: str = "doc_id", **settings) -> DataFrame:
    """``docs`` with one row of each near-duplicate class: that with the smallest id.

    Rows without words are all kept, except repeats of one row.
    """
    judged = written(near_duplicates(docs, rule, text, doc_id, **settings), "duplicate-classes")
    with_words = judged.where("n_shingles > 0")
    first = with_words.groupBy("component_id").agg(F.min_by("key", F.struct("doc_id", "key")).alias("key"))
    stays = first.select("key").unionByName(judged.where("n_shingles = 0").select("key").distinct())
    rows = judged.groupBy("key").agg(F.count("*").alias("rows"))
    key = F.xxhash64(docs[doc_id], docs[text])
    goes = written(rows.join(stays, "key", "left_anti").select(F.col("key").alias("goes")), "removed")
    repeats = written(rows.where("rows > 1").join(stays, "key", "left_semi").select(F.col("key").alias("again")), "repeated")
    kept = docs.join(joinable(goes, 16), key == F.col("goes"), "left_anti")
    if repeats.isEmpty():
        return kept
    once = kept.join(joinable(repeats, 16), key == F.col("again"), "left_semi").dropDuplicates([doc_id, text])
    return kept.join(joinable(repeats, 16), key == F.col("again"), "left_anti").unionByName(once)
