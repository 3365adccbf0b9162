"""Near-duplicate documents by MinHash with one permutation.

A document is its set of word shingles.  One hash per shingle fills all minima of
the sketch: the hash's top bits choose a bin, and the bin keeps its smallest
hash.  Empty bins copy the bin that a fixed random sequence of their own visits
first (optimal densification), so that short documents compare like long ones.
Bands of the sketch are bucket keys.

Large buckets never produce all their pairs.  Each bucket first proposes a star:
its members are compared with the one that shares the largest buckets, which in a
family of edited copies is the text closest to all others.  Where that leaves a
bucket in several components, the members outside the largest one, its strays, are
compared with all others inside the tasks, which return only the links that join
components.  A bucket with many strays is split by what its members don't have in
common.  Buckets with the same members are one.

For the split, a member is described by its differences from the shingles that
most members have: those it has besides, and those it lacks.  Two similar members
either share a difference, or both are similar to the member with the smallest
differences.  So that member is compared with all, and members that share a
difference form the next, smaller groups, until every group is settled.
Every link is confirmed on the full shingle sets.  Documents with equal sets are
one row throughout, so exact copies cost nothing but their own row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellspark.llm.components import components
from cellspark.llm.words import ODD, hash_words, mix, shingle_sets, text_slices
from cellspark.session import drop_staged, stage_table

SHINGLE = 5
PERCENT = 75
BINS = 128
ROWS = 4
#: Sketches that agree in a smaller share of bins aren't compared in full.  At a similarity of 0.75 the
#: share deviates by 0.04, so this lies five deviations below the threshold.
LIKELY = 0.55
#: Up to so many strays of a group are compared with all its members; with more, the group is split.
STRAYS = 1024
#: Members of a group that are compared with its strays in one task, about.
PIECE = 4096
#: Members, about, that tell which shingles most of a group have.
DRAWN = 64
#: Shared differences, on average, by which a similar pair still meets where members differ much.  None is left by a chance of 1 in 9 million.
MEETINGS = 16


def _visits(block: int) -> np.ndarray:
    """Bins that each bin looks at for a value while it is empty: 64 tries in a row."""
    tries = np.arange(64 * BINS, dtype=np.uint64) + np.uint64(block * 64 * BINS + 1)
    return (mix(tries * ODD) >> np.uint64(64 - BINS.bit_length() + 1)).astype(np.int64).reshape(64, BINS)


def sketch(hashes: np.ndarray, visits: dict[int, np.ndarray]) -> np.ndarray:
    """Densified minima of a sorted, non-empty set of hashes; ``visits`` keeps the tries between calls."""
    shift = np.uint64(64 - BINS.bit_length() + 1)
    bounds = np.searchsorted(hashes, np.arange(BINS, dtype=np.uint64) << shift)
    filled = np.diff(np.append(bounds, len(hashes))) > 0
    minima = hashes[np.minimum(bounds, len(hashes) - 1)]
    empty, block = np.flatnonzero(~filled), 0
    while len(empty):
        if block not in visits:
            visits[block] = _visits(block)
        tries = visits[block][:, empty]
        hit = filled[tries]
        found = hit.any(axis=0)
        minima[empty[found]] = minima[tries[hit.argmax(axis=0), np.arange(len(empty))][found]]
        empty, block = empty[~found], block + 1
    return minima


def sketches(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, shingle_digest, sketch, bands`` for every row of ``docs(doc_id, text)``.

    The digest identifies the whole set, the sketch keeps one byte per bin and
    each band is a bucket key.  Documents without words have none of the three.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        visits: dict[int, np.ndarray] = {}
        powers = np.cumprod(np.full(ROWS, ODD), dtype=np.uint64)
        salts = mix(np.arange(1, BINS // ROWS + 1, dtype=np.uint64) * ODD)
        for batch in batches:
            for rows, offsets, data in text_slices(batch):
                sets = shingle_sets(hash_words(offsets, data, lower=True), SHINGLE)
                minima = [sketch(x, visits) if len(x) else None for x in sets]
                full = np.array([x for x in minima if x is not None], np.uint64).reshape(-1, BINS)
                keys = iter(mix((full.reshape(-1, BINS // ROWS, ROWS) * powers).sum(axis=2, dtype=np.uint64) + salts).view(np.int64))
                small = iter((mix(full) >> np.uint64(56)).astype(np.uint8))
                yield pa.RecordBatch.from_arrays([
                    rows.column("doc_id"), pa.array([len(x) for x in sets], pa.int64()),
                    pa.array([hashlib.blake2b(x, digest_size=16).digest() if len(x) else None for x in sets], pa.binary()),
                    pa.array([None if x is None else next(small).tobytes() for x in minima], pa.binary()),
                    pa.array([None if x is None else next(keys) for x in minima], pa.list_(pa.int64())),
                ], ["doc_id", "n_shingles", "shingle_digest", "sketch", "bands"])

    return docs.select("doc_id", "text").mapInArrow(
        work, "doc_id long, n_shingles long, shingle_digest binary, sketch binary, bands array<long>")


def _likely(pairs: DataFrame, sketched: DataFrame) -> DataFrame:
    """Pairs whose sketches agree in at least ``LIKELY`` of the bins."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, other = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, BINS) for c in ("one", "other"))
            near = (one == other).mean(axis=1) >= LIKELY
            yield batch.select(["a", "b"]).filter(pa.array(near))

    one = sketched.select(F.col("id").alias("a"), F.col("sketch").alias("one"))
    other = sketched.select(F.col("id").alias("b"), F.col("sketch").alias("other"))
    return pairs.join(one, "a").join(other, "b").select("a", "b", "one", "other").mapInArrow(work, "a long, b long")


def _similar(one: np.ndarray, other: np.ndarray) -> bool:
    """Whether two sorted sets share enough of their union."""
    merged = np.sort(np.concatenate([one, other]))
    common = int((merged[1:] == merged[:-1]).sum())
    return common > 0 and 100 * common >= PERCENT * (len(one) + len(other) - common)


def _sets(batch: pa.RecordBatch, column: str) -> list[np.ndarray]:
    values = batch.column(column)
    numbers, offsets = values.values.to_numpy(), values.offsets.to_numpy()
    return [numbers[begin:end] for begin, end in zip(offsets[:-1], offsets[1:], strict=True)]


def confirmed_links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of rows of ``sets(id, shingles)`` whose full sets are similar enough."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = [_similar(x, y) for x, y in zip(_sets(batch, "one"), _sets(batch, "other"), strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    one = sets.select(F.col("id").alias("a"), F.col("shingles").alias("one"))
    other = sets.select(F.col("id").alias("b"), F.col("shingles").alias("other"))
    return pairs.join(one, "a").join(other, "b").select("a", "b", "one", "other").mapInArrow(work, "a long, b long")


def _joining_links(strays: tuple, members: tuple, root: dict[int, int]) -> Iterator[tuple[int, int]]:
    """Links between strays and members that join their components, those with the closest sketches first.

    Both hold ids, components, sketches and sets; ``root`` follows the components joined so far.
    """
    def find(component: int) -> int:
        while component in root:
            component = root[component]
        return component

    agree = (strays[2][:, None] == members[2]).mean(axis=2)
    one, other = np.nonzero((agree >= LIKELY) & (strays[1][:, None] != members[1]))
    for k in np.argsort(-agree[one, other], kind="stable").tolist():
        i, j = one[k], other[k]
        low, high = find(int(strays[1][i])), find(int(members[1][j]))
        if low != high and _similar(strays[3][i], members[3][j]):
            root[low] = high
            yield int(strays[0][i]), int(members[0][j])


def _stray_links(members: DataFrame, sketched: DataFrame, sets: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that join each group's strays with members of other components.

    ``members(key, id, component, stray, size)`` has few strays per group.  A
    large group is dealt out in pieces, each with all its strays.  Pairs are
    compared inside the tasks and are never rows: a piece gives fewer links
    than it has components.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, root, strays = None, {}, None
        for batch in batches:
            keys, pieces, ids, components, stray = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("key", "piece", "id", "component", "stray"))
            minima = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint8).reshape(-1, BINS)
            full = _sets(batch, "shingles")
            starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]) | (pieces[1:] != pieces[:-1])]) if len(keys) else []
            found: list[tuple[int, int]] = []
            for begin, end in zip(starts, [*starts[1:], len(keys)], strict=True):
                if (keys[begin], pieces[begin]) != group:
                    group, root, strays = (keys[begin], pieces[begin]), {}, (ids[:0], components[:0], minima[:0], [])
                # Strays come first within a piece; they are copied, as the next batch has other memory.
                own = begin + int(stray[begin:end].sum())
                strays = (*(np.concatenate([x, y[begin:own]]) for x, y in zip(strays[:3], (ids, components, minima), strict=True)),
                          strays[3] + [x.copy() for x in full[begin:own]])
                for low in range(begin, end, 128):
                    rows = slice(low, min(low + 128, end))
                    found += _joining_links(strays, (ids[rows], components[rows], minima[rows], full[rows]), root)
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    pieces = F.ceil(F.col("size") / PIECE).cast("int")
    dealt = members.select("*", F.explode(F.when(F.col("stray"), F.sequence(F.lit(0), pieces - 1)).otherwise(
        F.array(F.pmod(F.xxhash64("id"), pieces).cast("int")))).alias("piece"))
    return (dealt.join(sketched.select("id", "sketch"), "id").join(sets, "id").select("key", "piece", "id", "component", "stray", "sketch", "shingles")
            .repartition("key", "piece").sortWithinPartitions("key", "piece", F.desc("stray")).mapInArrow(work, "a long, b long"))


def _shingles(texts: DataFrame) -> DataFrame:
    """``id, shingles`` of every row of ``texts(id, text)``."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, offsets, data in text_slices(batch):
                sets = shingle_sets(hash_words(offsets, data, lower=True), SHINGLE)
                yield pa.RecordBatch.from_arrays([rows.column("id"), pa.array([x.view(np.int64) for x in sets], pa.list_(pa.int64()))], ["id", "shingles"])

    return texts.mapInArrow(work, "id long, shingles array<long>")


def _shared_bands(sketched: DataFrame) -> DataFrame:
    """``band, id, size, who`` of every band that two rows or more have; ``who`` tells which rows those are.

    The rows are gathered by band once, for the sizes and for the join with them.
    """
    members = sketched.select("id", F.explode("bands").alias("band")).repartition("band")
    shared = members.groupBy("band").agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("id")).alias("who")).filter("size > 1")
    return members.join(shared, "band")


def _buckets(sketched: DataFrame) -> DataFrame:
    """``key, id, weight`` of all buckets with two members or more; the weight is the size of all the member's buckets.

    Buckets with the same members are one.
    """
    sized = stage_table(_shared_bands(sketched).groupBy(F.xxhash64("size", "who").alias("key"), "id").agg(F.sum("size").alias("weight")), "buckets")
    weights = sized.groupBy("id").agg(F.sum("weight").alias("weight"))
    weighted = stage_table(sized.select("key", "id").join(weights, "id"), "members")
    drop_staged(sized)
    return weighted


def _pairs(one: Column, other: Column) -> list[Column]:
    return [F.least(one, other).alias("a"), F.greatest(one, other).alias("b")]


def _centres(buckets: DataFrame) -> DataFrame:
    """``key, centre``: the member of each bucket with the largest weight, then the smallest id."""
    return buckets.groupBy("key").agg((-F.max(F.struct("weight", (-F.col("id")).alias("low")))["low"]).alias("centre"))


def _unsettled(members: DataFrame, groups: DataFrame) -> DataFrame:
    """``key, id, component, stray, strays, size`` of the groups whose members lie in several components.

    Strays are the members outside a group's largest component.  Groups with the same members are one.
    """
    placed = members.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    several = (placed.groupBy("key", "component").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("id")).alias("who"))
               .groupBy("key").agg(F.sum("n").alias("size"), F.bit_xor("who").alias("who"), F.max(F.struct("n", "component")).alias("main"))
               .filter("main.n < size").select("key", "size", F.xxhash64("size", "who").alias("same"), F.col("main.component").alias("main"),
                                               (F.col("size") - F.col("main.n")).alias("strays")))
    return placed.join(several, "key").select(F.col("same").alias("key"), "id", "component", (F.col("component") != F.col("main")).alias("stray"),
                                              "strays", "size").distinct()


def _split(members: DataFrame, sets: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Pairs of each key's most usual member with all others, and ``key, id`` of the smaller groups that share a difference.

    Comes with the stored table that both read.

    A similar pair without a shared difference is found in any case: ``away``
    adds up over both its members to no more than the common shingles allow, so
    it does for either of them with the member whose ``away`` is smallest.

    Similar sets differ in no more shingles than a share of either one's size, so
    they have all differences beyond that number in common.  The more these are,
    the fewer are looked at, drawn by a hash.
    """
    drawn = members.filter(F.pmod(F.xxhash64("id", "key"), F.col("size")) < DRAWN).select("key", "id").join(sets, "id")
    common = (drawn.select("key", F.explode("shingles").alias("shingle")).groupBy("key", "shingle").agg(F.count("*").alias("n"))
              .join(drawn.groupBy("key").agg(F.count("*").alias("drawn")), "key").filter("2 * n > drawn")
              .groupBy("key").agg(F.collect_list("shingle").alias("common")))
    common = stage_table(common, "common")
    usual = F.coalesce("common", F.array().cast("array<long>"))
    apart = stage_table(
        members.join(sets, "id").join(common, "key", "left")
        .select("key", "id", "component", F.array_except("shingles", usual).alias("more"), F.array_except(usual, "shingles").alias("lacks"),
                F.size("shingles").alias("size"))
        .withColumn("shared", F.size("more") + F.size("lacks") - F.col("size") * (100 - PERCENT) / PERCENT)
        .select("key", "id", "component", (PERCENT * F.size("more") + 100 * F.size("lacks")).alias("away"),
                F.filter(F.concat("more", "lacks"), lambda x: F.pmod(F.xxhash64(x), F.lit(1 << 20)) * F.col("shared") < MEETINGS << 20).alias("differences")), "differences")
    drop_staged(common)
    centres = apart.groupBy("key").agg(F.min(F.struct("away", "id"))["id"].alias("centre"))
    stars = apart.join(centres, "key").filter("id <> centre").select(*_pairs(F.col("centre"), F.col("id")))
    parts = apart.select("id", "component", "key", F.explode("differences").alias("difference")).select(
        "id", "component", F.xxhash64("key", "difference").alias("part"))
    # Differences that the same members share make one group.
    shared = (parts.groupBy("part").agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("id")).alias("who"),
                                        F.min("component").alias("low"), F.max("component").alias("high"))
              .filter("low < high").select("part", F.xxhash64("size", "who").alias("key")))
    return apart, stars, parts.join(shared, "part").select("key", "id").distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept``, one row per row of ``docs(doc_id, text)``.

    Documents are linked when their sets of ``SHINGLE``-word shingles, with A-Z
    in lower case, share at least ``PERCENT`` percent of their union.  The
    component is the smallest ``doc_id`` reachable over links.  A null or blank
    text links with nothing.  Rows that repeat a ``doc_id`` are one document and
    share its component; a row without ``doc_id`` is its own component, null,
    and is kept.
    """
    all_sketches = stage_table(sketches(docs), "sketches")
    classes = stage_table(all_sketches.filter("shingle_digest is not null and doc_id is not null")
                          .groupBy("shingle_digest").agg(F.min("doc_id").alias("id")), "classes")
    sketched = stage_table(all_sketches.withColumnRenamed("doc_id", "id").join(classes, ["id", "shingle_digest"])
                           .select("id", "sketch", "bands"), "representatives")
    buckets = _buckets(sketched)
    # Few documents share a bucket.  Their ids are stored by themselves: this size tells the planner that the texts need no shuffle.
    sharing = stage_table(buckets.select("id").distinct(), "sharing")
    sets = stage_table(_shingles(docs.select(F.col("doc_id").alias("id"), "text").join(sharing, "id", "left_semi")), "shingles")
    drop_staged(sharing)
    centres = stage_table(_centres(buckets), "centres")
    pairs = buckets.join(centres, "key").filter("id <> centre").select(*_pairs(F.col("centre"), F.col("id"))).distinct()
    links = stage_table(confirmed_links(_likely(pairs, sketched), sets), "links")
    groups = components(links)
    # Large buckets around the same centre hold much the same members, and are split as one.
    several = _unsettled(buckets.select("key", "id"), groups).filter("size > 2").join(centres, "key")
    members = stage_table(several.select(F.when(F.col("strays") > STRAYS, F.col("centre")).otherwise(F.col("key")).alias("key"), "id").distinct(), "members")
    drop_staged(buckets, centres)
    while True:
        unsettled = stage_table(_unsettled(members, groups), "unsettled")
        drop_staged(members)
        if unsettled.isEmpty():
            drop_staged(unsettled)
            break
        few, many = unsettled.filter(F.col("strays") <= STRAYS), unsettled.filter(F.col("strays") > STRAYS)
        # Groups with few strays are settled by this; those with many go on as smaller groups.
        found, replaced = _stray_links(few, sketched, sets), [links, groups, unsettled]
        split = not many.isEmpty()
        if split:
            apart, stars, parts = _split(many, sets)
            found = found.unionByName(confirmed_links(_likely(stars.distinct(), sketched), sets))
            members = stage_table(parts, "parts")
            replaced.append(apart)
        links = stage_table(links.unionByName(found), "links")
        drop_staged(*replaced)
        groups = components(links)
        if not split:
            break
    drop_staged(links, sets, sketched)
    # Rows that repeat an id with other texts tie their classes together.
    reached = classes.join(groups, "id", "left").select("shingle_digest", F.coalesce("component", "id").alias("component_id"))
    return (all_sketches.select("doc_id", "n_shingles", "shingle_digest").join(reached, "shingle_digest", "left")
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")))
            .select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that are near copies of one with a smaller ``doc_id``."""
    dropped = near_duplicates(docs).filter("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
