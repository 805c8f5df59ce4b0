"""Near-duplicate documents: similarity sketches, banding and exact verification.

A document is the set of its word shingles. Its sketch has a fixed number of coordinates, filled in rounds:
each round hashes every shingle to one coordinate, and a coordinate keeps the smallest value of the first
round that reaches it. A last series of rounds sends all shingles to one coordinate each, so none stays
empty. The share of equal coordinates estimates the Jaccard similarity of two sets.

Documents that agree in a whole band of coordinates are candidates. Within a bucket of candidates:

* equal sets are one candidate, whatever the number of copies;
* a small bucket is compared pair by pair;
* in a large one every member is compared with its most central member only.

Two members that are not both joined to the centre may still be linked to each other. So the members of such
buckets get an exact search: each set's shingles are put in one order, rarest first, and linked sets must share
one near the beginning. Pairs that are in one component already are left out.

Every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm.components import connected_components
from candela.llm.text import corpus_table, stored, words
from candela.session import ship_package

#: Coordinates per band and number of bands: a pair of similarity 0.8 shares no band with probability 2e-5.
BAND, BANDS = 6, 36
COORDINATES = BAND * BANDS
#: Buckets of at most so many distinct sets are compared pair by pair.
SMALL = 8
#: Slots in which shingles are counted to order them; shingles that share one are ordered by hash.
SLOTS = 1 << 20
#: Sets with a common shingle that one part of the exact search holds.
PART = 1000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: every input bit changes each output bit half of the time."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: Column) -> Column:
    """64-bit hashes of the text's words, A to Z lower-cased."""
    return F.transform(words(F.translate(text, _UPPER, _LOWER)), lambda w: F.xxhash64(w))


def shingle_sets(tokens: np.ndarray, sizes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of several texts whose word hashes lie end to end, and which text each is of.

    A text with fewer than ``width`` words has one shingle, all of them; one without words has none.
    """
    begins = np.cumsum(sizes) - sizes
    count = np.where(sizes >= width, sizes - width + 1, np.minimum(sizes, 1))
    owner = np.repeat(np.arange(len(sizes)), count)
    start = np.repeat(begins - (np.cumsum(count) - count), count) + np.arange(len(owner))
    length = np.minimum(sizes[owner], width)
    hashed = _mix(length.astype(np.uint64))
    padded = np.concatenate([tokens.view(np.uint64), np.zeros(width, np.uint64)])
    for i in range(width):
        hashed = np.where(i < length, _mix(hashed ^ padded[start + i]) + np.uint64(i + 1), hashed)
    order = np.lexsort((hashed, owner))
    hashed, owner = hashed[order], owner[order]
    first = np.ones(len(owner), bool)
    first[1:] = (hashed[1:] != hashed[:-1]) | (owner[1:] != owner[:-1])
    return hashed[first], owner[first]


def sketches(shingles: np.ndarray, owner: np.ndarray, n_sets: int, size: int = COORDINATES) -> np.ndarray:
    """One row of ``size`` coordinates per set; rows of empty sets stay at the largest value."""
    empty = np.uint64(2**64 - 1)
    flat = np.full(n_sets * size, empty)
    for n in range(2 * size):
        hashed = _mix(shingles + _mix(np.uint64([n + 1])))
        # The round's number leads the value, so an earlier round always wins.
        value = (np.uint64(n) << np.uint64(52)) | (hashed >> np.uint64(12))
        place = (hashed & np.uint64(0xFFF)) * np.uint64(size) >> np.uint64(12) if n < size else np.uint64(n - size)
        np.minimum.at(flat, owner * size + place.astype(np.int64), value)
        if n % 2 or n >= size - 1:  # go on with the sets that have gaps
            open_sets = (flat.reshape(n_sets, size) == empty).any(axis=1)
            left = open_sets[owner]
            shingles, owner = shingles[left], owner[left]
        if not len(shingles):
            break
    return flat.reshape(n_sets, size)


def _sets(rows: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    sizes = rows.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    return shingle_sets(rows.flatten().to_numpy(zero_copy_only=False).astype(np.int64, copy=False), sizes, width)


def sketched(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, n_shingles, same, bands): the set's size, a 128-bit key of the set, and a hash per band."""

    @F.arrow_udf("struct<n_shingles:bigint,same:array<bigint>,bands:array<bigint>>")
    def sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for whole in batches:
            parts = []
            for i in range(0, max(len(whole), 1), 500):
                rows = whole.slice(i, 500)
                shingles, owner = _sets(rows, width)
                count = np.bincount(owner, minlength=len(rows))
                keys = np.zeros((len(rows), 2), np.uint64)
                np.add.at(keys[:, 0], owner, _mix(shingles + np.uint64(1)))
                np.add.at(keys[:, 1], owner, _mix(shingles ^ np.uint64(0x9E3779B97F4A7C15)))
                grid = sketches(shingles, owner, len(rows)).reshape(len(rows), BANDS, BAND)
                bands = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(rows), BANDS))
                for k in range(BAND):
                    bands = _mix(bands ^ grid[:, :, k]) + np.uint64(k)
                lists = [
                    pa.FixedSizeListArray.from_arrays(pa.array(a.reshape(-1).view(np.int64)), n).cast(pa.list_(pa.int64()))
                    for a, n in ((keys, 2), (bands, BANDS))
                ]
                parts.append(pa.StructArray.from_arrays([pa.array(count), *lists], ["n_shingles", "same", "bands"]))
            yield pa.concat_arrays(parts)

    return docs.select("doc_id", sketch(word_hashes(F.col("text"))).alias("s")).select("doc_id", "s.*")


def bucket_pairs(buckets: DataFrame) -> DataFrame:
    """Distinct pairs (a, b, star) to compare in buckets (key, id); ``a`` is the centre where ``star`` is true.

    The centre of a large bucket is the member that shares most buckets with most others. Rows grow with the
    members of the buckets, not with their squares.
    """
    shared = buckets.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(buckets.join(shared, "key"), "buckets")
    small = members.where(F.col("n") <= SMALL)
    pairs = small.select("key", F.col("id").alias("a")).join(small.select("key", F.col("id").alias("b")), "key")
    pairs = pairs.where("a < b").select("a", "b", F.lit(False).alias("star"))
    large = members.where(F.col("n") > SMALL)
    weight = large.groupBy("id").agg(F.sum("n").alias("weight"))
    rank = F.struct("weight", (-F.col("id")).alias("low"))
    centre = large.join(weight, "id").groupBy("key").agg((-F.max(rank)["low"]).alias("a"))
    stars = large.join(centre, "key").where("a <> id").select("a", F.col("id").alias("b"), F.lit(True).alias("star"))
    return pairs.union(stars).groupBy("a", "b").agg(F.max("star").alias("star"))


def compare(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``pairs`` (a, b, star) with ``linked``."""

    @F.arrow_udf("boolean")
    def verify(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for left, right in batches:
            linked = []
            for i in range(0, len(left), 500):
                (a, of_a), (b, of_b) = (_sets(rows.slice(i, 500), width) for rows in (left, right))
                n = len(left.slice(i, 500))
                ends_a, ends_b = np.searchsorted(of_a, np.arange(n + 1)), np.searchsorted(of_b, np.arange(n + 1))
                for k in range(n):
                    one, other = a[ends_a[k] : ends_a[k + 1]], b[ends_b[k] : ends_b[k + 1]]
                    common = int(np.isin(other, one, assume_unique=True).sum())
                    linked.append(100 * common >= percent * (len(one) + len(other) - common) and common > 0)
            yield pa.array(linked, pa.bool_())

    texts = docs.select("doc_id", "text")
    with_b = pairs.join(texts.toDF("b", "text_b"), "b")
    both = with_b.join(texts.toDF("a", "text_a"), "a")
    return both.select("a", "b", "star", verify(word_hashes(F.col("text_a")), word_hashes(F.col("text_b"))).alias("linked"))


def _reaches(common: Column, n_a: Column, n_b: Column, percent: int) -> Column:
    """Whether sets of these sizes with so many common shingles are linked."""
    return (common > 0) & ((100 + percent) * common >= percent * (n_a + n_b))


def _linked_sets(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The linked ones of ``pairs`` (a, b) of ``sets`` (id, shingles)."""
    both = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a")), "a")
    both = both.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b")), "b")
    common = F.size(F.array_intersect("of_a", "of_b"))
    return both.where(_reaches(common, F.size("of_a"), F.size("of_b"), percent)).select("a", "b")


def rarest_first(sets: DataFrame, percent: int) -> DataFrame:
    """(id, n, at, shingle): the rarest shingles of each set, of which linked sets have one in common."""
    slot = F.col("shingle").bitwiseAND(F.lit(SLOTS - 1))
    counted = sets.select(F.explode("shingles").alias("shingle")).groupBy(slot.alias("slot")).count().toArrow()
    counts = np.zeros(SLOTS, np.int64)
    counts[counted["slot"].to_numpy()] = counted["count"].to_numpy()
    shared = sets.sparkSession.sparkContext.broadcast(counts)

    @F.arrow_udf("array<bigint>")
    def beginning(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for rows in batches:
            found = []
            for row in rows:
                shingles = row.values.to_numpy(zero_copy_only=False)
                order = np.lexsort((shingles, shared.value[shingles & (SLOTS - 1)]))
                found.append(shingles[order[: len(shingles) - -(-percent * len(shingles) // 100) + 1]])
            yield pa.array(found, pa.list_(pa.int64()))

    return sets.select("id", F.size("shingles").alias("n"), F.posexplode(beginning("shingles")).alias("at", "shingle"))


def _enough(a: str, b: str, percent: int) -> Column:
    """Whether entries of two sets leave room for a link: they share at most the shingles from their places on."""
    left = F.least(F.col(f"{a}n") - F.col(f"{a}at"), F.col(f"{b}n") - F.col(f"{b}at"))
    return _reaches(left, F.col(f"{a}n"), F.col(f"{b}n"), percent)


def pairs_across(entries: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of sets in different components that share an entry, one of the two being ``apart``.

    Most sets with a shingle are usually in one component, that of the set which has it earliest. Only the others are
    paired with all sets, so pairs do not grow with the square of a family that hangs together.
    """
    most = F.min_by("component", F.struct("at", "id")).alias("most")
    mixed = entries.groupBy("shingle").agg(most, F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    entries = entries.join(mixed.select("shingle", "most"), "shingle").withColumn("outside", F.col("component") != F.col("most"))
    parts = F.ceil(F.col("sharing") / PART).cast("int")
    columns = F.struct("id", "n", "at", "component", "apart", "outside")
    one = entries.where("outside").select("shingle", F.pmod(F.xxhash64("id"), parts).cast("int").alias("part"), columns.alias("x"))
    other = entries.select("shingle", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"), columns.alias("y"))
    wanted = (F.col("x.component") != F.col("y.component")) & (F.col("x.apart") | F.col("y.apart"))
    once = ~F.col("y.outside") | (F.col("x.id") < F.col("y.id"))
    pairs = one.join(other, ["shingle", "part"]).where(wanted & once & _enough("x.", "y.", percent))
    return pairs.select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct()


def family_entries(members: DataFrame, docs: DataFrame, width: int, percent: int) -> tuple[DataFrame, tuple[DataFrame, DataFrame]]:
    """The rarest shingles of ``members`` that sets share, in the components that a first comparison leaves; its links and all sets.

    The first comparison is of every set with the one that has a common shingle earliest, which joins most of a family.
    """

    @F.arrow_udf("array<bigint>")
    def shingles_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for whole in batches:
            parts = []
            for i in range(0, len(whole), 500):
                rows = whole.slice(i, 500)
                shingles, owner = _sets(rows, width)
                ends = np.searchsorted(owner, np.arange(len(rows) + 1)).astype(np.int32)
                parts.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(shingles.view(np.int64))))
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int64()))

    texts = docs.join(members.select(F.col("id").alias("doc_id")), "doc_id")
    sets = stored(texts.select(F.col("doc_id").alias("id"), shingles_of(word_hashes(F.col("text"))).alias("shingles")), "sets")
    entries = stored(rarest_first(sets, percent).join(members, "id"), "rarest")
    earliest = F.min(F.struct("at", "id", "n", "component")).alias("first")
    shared = entries.groupBy("shingle").agg(F.count("*").alias("sharing"), earliest).where("sharing > 1")
    entries = stored(entries.join(shared, "shingle"), "shared")

    stars = entries.where((F.col("first.component") != F.col("component")) & _enough("first.", "", percent))
    stars = stars.select(F.col("first.id").alias("a"), F.col("id").alias("b")).distinct()
    found = stored(_linked_sets(stars, sets, percent), "family-links")

    # Components that these links join, as one.
    of = members.select("id", "component")
    joins = found.join(of.toDF("a", "of_a"), "a").join(of.toDF("b", "of_b"), "b").select(F.col("of_a").alias("a"), F.col("of_b").alias("b"))
    joined = connected_components(joins).toDF("component", "joined")
    return entries.join(joined, "component", "left").withColumn("component", F.coalesce("joined", "component")), (found, sets)


def links_between(members: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """All links (a, b) that join components of ``members`` (id, component, apart), one of the two being ``apart``.

    Sets whose first common shingle stands at places i and j share at most the shingles from there on, which must
    be enough for a link.
    """
    entries, (found, sets) = family_entries(members, docs, width, percent)
    return found.union(_linked_sets(pairs_across(stored(entries, "joined"), percent), sets, percent))


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every document of ``docs`` (doc_id, text).

    Documents are linked when ``100 * intersection >= percent * union`` of their sets of ``width``-word shingles.
    ``component_id`` is the smallest doc_id reachable over links, and the document that has it is kept. A null
    text or one without words is linked with nothing. ``doc_id`` is unique; rows without one stay alone.
    """
    ship_package(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    every = stored(sketched(docs, width), "sketches")
    filled = every.where("n_shingles > 0 AND doc_id IS NOT NULL")
    sets = filled.groupBy("same").agg(F.min("doc_id").alias("first"), F.first("bands").alias("bands"))
    buckets = sets.select(F.col("first").alias("id"), F.explode("bands").alias("key"))
    checked = stored(compare(bucket_pairs(buckets), docs, width, percent), "links")
    links = checked.where("linked").select("a", "b")

    groups = stored(connected_components(links), "components")

    # Large buckets whose centre is not joined to all members.
    of = lambda name: groups.select(F.col("id").alias(name), F.col("component").alias(f"of_{name}"))
    stars = checked.where("star").join(of("a"), "a", "left").join(of("b"), "b", "left")
    stars = stars.select("a", "b", F.coalesce("of_a", "a").alias("of_a"), F.coalesce("of_b", "b").alias("of_b"))
    stars = stars.withColumn("apart", F.col("of_a") != F.col("of_b"))
    around = stars.join(stars.where("apart").select("a").distinct(), "a", "left_semi")
    members = around.select(F.col("b").alias("id"), F.col("of_b").alias("component"), "apart")
    members = members.union(around.select("a", "of_a", F.lit(False))).groupBy("id", "component").agg(F.max("apart").alias("apart"))
    members = stored(members, "members")
    if not members.isEmpty():
        links = links.union(links_between(members, docs, width, percent))
        groups = connected_components(links)

    groups = groups.select(F.col("id").alias("first"), "component")
    by_set = filled.groupBy("same").agg(F.min("doc_id").alias("first")).where("first IS NOT NULL")
    by_set = by_set.join(groups, "first", "left").select("same", F.coalesce("component", "first").alias("found"))
    labelled = filled.join(by_set, "same").select("doc_id", "n_shingles", F.col("found").alias("component_id"))
    alone = every.where("n_shingles = 0 OR doc_id IS NULL").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return labelled.union(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on four-word shingles."""
    return near_duplicate_groups(corpus_table(spark, data_dir, "documents"), width=4)
