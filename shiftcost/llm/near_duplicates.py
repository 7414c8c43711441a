"""Group near-duplicate documents by weighted MinHash signatures made from hashed darts.

A text is the weighted set of its five-word shingles. A shingle that occurs n
times weighs 1 + ln n, so that a line repeated many times does not outweigh the
rest of a text. Darts are thrown, by hashing, onto every element's
region of weight and rank; a text keeps the darts that fall within its weights,
and per signature coordinate the one of least rank. Two texts agree on a
coordinate with the probability of their weighted Jaccard similarity, at a cost
that does not multiply the number of shingles by that of coordinates. Texts that
agree on a whole band of coordinates are compared exactly, and linked texts
form classes.

Equal texts are merged first. Within a band, all members of a large group are
compared with a central one, and those that stay apart from the rest are compared
again within groups that share two bands. That joins most of what belongs
together. Where a large group still holds several classes, an exact search over
the shingles finds every pair between them that can be similar enough, so no link
is lost and texts that are already joined are not compared again.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftcost.operators.components import connected_components
from shiftcost.session import materialise

SHINGLE_WORDS = 5
SIMILARITY = 0.8
COORDINATES = 256
BANDS, BAND_ROWS = 36, 7
# Groups up to this size are compared pair by pair.
SMALL_GROUP = 8
# Each band is combined with so many of the next ones for the second comparison.
NEXT_BANDS = 3

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
# Chances of at most 0, 1, 2, ... darts in a region of area 1.
_DARTS_UP_TO = np.cumsum([np.exp(-1) / np.prod(np.arange(1.0, n + 1)) for n in range(15)])


def _mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: equal inputs give equal, otherwise unrelated outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _spaced_words(text: str | None) -> bytes:
    """The words of a text with single blanks between them; null has none."""
    return " ".join((text or "").split()).encode("utf-8", "surrogatepass")


def weighted_shingles(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct five-word shingles in order, and their weights.

    A text of one to four words has one shingle; one without words has none.
    """
    return _shingles(_spaced_words(text))


def _shingles(spaced_words: bytes) -> tuple[np.ndarray, np.ndarray]:
    if not spaced_words:
        return np.empty(0, np.uint64), np.empty(0)
    words = spaced_words.split(b" ")
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = min(len(words), SHINGLE_WORDS)
    rolled = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        rolled = _mix(rolled * _GOLDEN + hashes[i:len(hashes) - n + 1 + i])
    elements, counts = np.unique(rolled, return_counts=True)
    return elements, 1 + np.log(counts)


@functools.lru_cache(maxsize=256)
def _recent_shingles(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of a text that is compared with many others in a row."""
    return weighted_shingles(text)


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity: shared weight over joint weight; 0 where a text has no words."""
    _, at_a, at_b = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = np.minimum(a[1][at_a], b[1][at_b]).sum()
    joint = a[1].sum() + b[1].sum() - shared
    return float(shared / joint) if joint else 0.0


def dart_signature(elements: np.ndarray, weights: np.ndarray, k: int = COORDINATES) -> np.ndarray:
    """The least-ranked dart per coordinate of a non-empty weighted set, as ``k`` integers.

    Darts lie in unit squares of weight and rank, one per square on average, and
    are the same for every set. Ranks are searched up to a limit that yields
    enough darts for all coordinates, given the set's weight; while a
    coordinate is empty, the limit is doubled.
    """
    limit = k * (np.log(k) + 2) / weights.sum()
    cells = np.ceil(weights).astype(np.int64)
    element = np.repeat(elements, cells)
    low = np.arange(len(element)) - np.repeat(np.cumsum(cells) - cells, cells)
    room = np.repeat(weights, cells) - low
    column = _mix(element + low.astype(np.uint64) * _GOLDEN)
    while True:
        ranks = np.arange(int(np.ceil(limit)), dtype=np.uint64)
        square = _mix(column[:, None] ^ _mix(ranks + _GOLDEN)[None, :]).ravel()
        darts = np.searchsorted(_DARTS_UP_TO, square / 2.0 ** 64)
        which = np.repeat(np.arange(len(square)), darts)
        nth = np.arange(len(which)) - np.repeat(np.cumsum(darts) - darts, darts)
        dart = _mix(square[which] + (nth + 1).astype(np.uint64) * _GOLDEN)
        rank = (ranks[which % len(ranks)] << np.uint64(32)) | (dart >> np.uint64(32))
        place = _mix(dart)
        height = (place >> np.uint64(16)) / 2.0 ** 48
        hit = (height < room[which // len(ranks)]) & (rank < limit * 2.0 ** 32)
        # Sorted by coordinate and then rank, a coordinate's first dart is its least.
        coordinate = (place[hit] & np.uint64(0xFFFF)) % np.uint64(k)
        ordered = np.sort(coordinate << np.uint64(48) | rank[hit])
        first = np.flatnonzero(np.diff(ordered >> np.uint64(48), prepend=np.uint64(k)))
        if len(first) == k:
            return ordered[first]
        limit *= 2


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One integer per band, equal for two texts if they agree on the band's coordinates."""
    rows = signature[:BANDS * BAND_ROWS].reshape(BANDS, BAND_ROWS)
    key = np.arange(BANDS, dtype=np.uint64)
    for i in range(BAND_ROWS):
        key = _mix(key * _GOLDEN + rows[:, i])
    return key.view(np.int64)


def sketches(docs: DataFrame) -> DataFrame:
    """(doc_id, digest, bands) per row; texts with equal words have equal digests, texts without words no bands."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, bands = [], []
            for text in batch.column(1).to_pylist():
                words = _spaced_words(text)
                elements, weights = _shingles(words)
                digests.append(xxhash.xxh3_128_digest(words))
                bands.append(band_keys(dart_signature(elements, weights)) if len(elements) else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "digest", "bands"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sketch, "doc_id long, digest binary, bands array<long>")


def _ordered(a: str, b: str) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def _small_group_pairs(members: DataFrame) -> DataFrame:
    """All pairs within groups (key, doc, n) of at most SMALL_GROUP documents."""
    small = members.where(F.col("n") <= SMALL_GROUP)
    other = small.select("key", F.col("doc").alias("other"))
    return small.join(other, "key").where("doc < other").select(*_ordered("doc", "other"))


def _candidates(members: DataFrame) -> DataFrame:
    """Pairs to compare from band groups: small groups pair by pair, large ones around their central member.

    The central member is the one that shares most groups with others, which
    tends to be the text that the others were copied from.
    """
    shared = members.groupBy("doc").agg(F.sum("n").alias("shared"))
    large = members.where(F.col("n") > SMALL_GROUP)
    centres = materialise(large.join(shared, "doc").groupBy("key")
                          .agg(F.max_by("doc", F.struct("shared", "doc")).alias("centre")), "near_duplicates")
    around = large.join(centres, "key").where("doc <> centre").select(*_ordered("doc", "centre"))
    return _small_group_pairs(members).union(around).distinct()


def _similar(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose whole texts are similar enough."""
    @F.pandas_udf("boolean")
    def similar(one: pd.Series, other: pd.Series) -> pd.Series:
        return pd.Series([similarity(_recent_shingles(x), _recent_shingles(y)) >= SIMILARITY for x, y in zip(one, other)], dtype=bool)

    text = lambda side: docs.select(F.col("doc_id").cast("long").alias(side), F.col("text").alias(f"text_{side}"))
    return (pairs.join(text("a"), "a").join(text("b"), "b")
            .where(similar("text_a", "text_b")).select("a", "b").distinct())


def _second_look(members: DataFrame, classes: DataFrame) -> DataFrame:
    """Pairs between classes that still meet in a large group, from narrower groups that share two bands.

    Each class in such a group sends one member, which is compared with that of
    the class seen most there.
    """
    by_doc = (members.where(F.col("n") > SMALL_GROUP).groupBy("doc")
              .agg(F.array_sort(F.collect_list(F.struct("band", "key"))).alias("held")))
    joined = by_doc.join(classes, "doc", "left").select("doc", F.coalesce("class", "doc").alias("class"), "held")
    near = lambda x, y: (y["band"] > x["band"]) & (y["band"] <= x["band"] + NEXT_BANDS)
    double = F.flatten(F.transform("held", lambda x: F.transform(
        F.filter("held", lambda y: near(x, y)), lambda y: F.xxhash64(x["key"], y["key"]))))
    groups = joined.select("doc", "class", F.explode(double).alias("key"))
    sent = materialise(groups.groupBy("key", "class").agg(
        F.count(F.lit(1)).alias("n"), F.min_by("doc", F.xxhash64("doc", "key")).alias("doc")), "near_duplicates")
    centre = materialise(sent.groupBy("key").agg(F.max_by("doc", F.struct("n", "doc")).alias("centre"),
                                                 F.count(F.lit(1)).alias("classes")).where("classes > 1"), "near_duplicates")
    return sent.join(centre, "key").where("doc <> centre").select(*_ordered("doc", "centre")).distinct()


def _shingle_rows(members: DataFrame, docs: DataFrame) -> DataFrame:
    """(doc, class, size, shingle, weight) per distinct shingle of the members (doc, class); size is the text's whole weight."""
    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, label, text in zip(*(column.to_pylist() for column in batch.columns)):
                elements, weights = weighted_shingles(text)
                n = len(elements)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, doc, np.int64)), pa.array(np.full(n, label, np.int64)), pa.array(np.full(n, weights.sum())),
                     pa.array(elements.view(np.int64)), pa.array(weights)], ["doc", "class", "size", "shingle", "weight"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc"), "text")
    return (members.join(texts, "doc").select("doc", "class", "text")
            .mapInArrow(explode, "doc long, class long, size double, shingle long, weight double"))


def _pairs_between_classes(members: DataFrame, classes: DataFrame, docs: DataFrame) -> DataFrame:
    """Every pair of different classes within a large group that can be similar enough, by an exact prefix filter.

    Only shingles found in several classes can be shared by such a pair. Ordered
    from rare to common, the first one that two texts share is followed by all
    others they share. So the weight from there on, in either text, is at least
    the shared weight that the similarity takes, and only pairs that meet at such
    a shingle are returned. Common passages are last in the order and rarely met.
    """
    large = members.where(F.col("n") > SMALL_GROUP).join(classes, "doc", "left").select("key", "doc", F.coalesce("class", "doc").alias("class"))
    mixed = materialise(large.groupBy("key").agg(F.min("class").alias("least"), F.max("class").alias("most"))
                        .where("least < most").select("key"), "near_duplicates")
    apart = materialise(large.join(mixed, "key").select("doc", "class").distinct(), "near_duplicates")
    rows = materialise(_shingle_rows(apart, docs), "near_duplicates")
    common = materialise(rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("texts"), F.min("class").alias("least"), F.max("class").alias("most"))
                         .where("least < most").select("shingle", "texts"), "near_duplicates")
    onwards = Window.partitionBy("doc").orderBy(F.desc("texts"), "shingle").rowsBetween(Window.unboundedPreceding, 0)
    # Sums of the same weights in another order may differ in their last digits.
    least = SIMILARITY - 1e-9
    met = materialise(rows.join(common, "shingle").withColumn("rest", F.sum("weight").over(onwards))
                      .where(F.col("rest") >= least * F.col("size")).select("shingle", "doc", "class", "size", "rest"), "near_duplicates")
    # A pair has at least one text outside the class that holds a shingle most often; members of that class never meet.
    main = materialise(met.groupBy("shingle", "class").agg(F.count(F.lit(1)).alias("n")).groupBy("shingle")
                       .agg(F.max_by("class", F.struct("n", "class")).alias("main"), F.count(F.lit(1)).alias("classes"))
                       .where("classes > 1").select("shingle", "main"), "near_duplicates")
    met = materialise(met.join(main, "shingle"), "near_duplicates")
    # The smaller text of a pair shares more of its own weight than the larger one has to.
    smaller = met.where(F.col("rest") >= 2 * least / (1 + least) * F.col("size"))
    outside, inside = F.col("class") != F.col("main"), F.col("class") == F.col("main")
    enough = ((F.col("x.size") >= F.col("y.size") * (1 - 1e-9)) & (F.col("x.class") != F.col("y.class"))
              & (F.least("x.rest", "y.rest") >= least / (1 + least) * (F.col("x.size") + F.col("y.size"))))
    pairs = [x.alias("x").join(y.alias("y"), (F.col("x.shingle") == F.col("y.shingle")) & enough).select(*_ordered("x.doc", "y.doc"))
             for x, y in ((met, smaller.where(outside)), (met.where(outside), smaller.where(inside)))]
    return pairs[0].union(pairs[1]).distinct()


def _classes(links: DataFrame) -> DataFrame:
    """(doc, class) of all linked documents."""
    return materialise(connected_components(links).select(F.col("v").alias("doc"), F.col("label").alias("class")), "near_duplicates")


def duplicate_classes(docs: DataFrame) -> DataFrame:
    """(doc_id, class_id) per row of ``docs``; class_id is the least doc_id of the class.

    Two texts are linked from a weighted Jaccard similarity of 0.8 on, or if
    their words are the same; texts without words are copies of each other. Rows
    without a doc_id get the class of equal texts, and none if there are none.
    """
    sketched = materialise(sketches(docs), "near_duplicates")
    first = materialise(sketched.groupBy("digest").agg(F.min("doc_id").alias("first")), "near_duplicates")
    copies = sketched.join(first, "digest")
    bands = (copies.where("doc_id = first").select(F.col("doc_id").alias("doc"), F.posexplode("bands").alias("band", "key")))
    groups = (bands.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("doc").alias("least"), F.max("doc").alias("most"))
              .where("least < most").select("key", "n"))
    members = materialise(bands.join(groups, "key"), "near_duplicates")
    links = materialise(_similar(materialise(_candidates(members), "near_duplicates"), docs), "near_duplicates")
    classes = _classes(links)
    for pairs in (lambda: _second_look(members, classes), lambda: _pairs_between_classes(members, classes, docs)):
        more = materialise(_similar(materialise(pairs(), "near_duplicates"), docs), "near_duplicates")
        if not more.isEmpty():
            links = links.union(more)
            classes = _classes(links)
    return (copies.join(classes.select(F.col("doc").alias("first"), "class"), "first", "left")
            .select("doc_id", F.coalesce("class", "first").alias("class_id")))


def one_of_each_class(docs: DataFrame) -> DataFrame:
    """``docs`` with one row per class, that of the least doc_id; all columns stay, and so do rows without a doc_id."""
    kept = duplicate_classes(docs).where("doc_id = class_id").select("doc_id").distinct()
    chosen = docs.join(kept, "doc_id", "left_semi")
    names = [F.col(f"`{c}`") for c in docs.columns]
    nth = F.row_number().over(Window.partitionBy("doc_id").orderBy("doc_id"))
    once = chosen.select(F.struct(*names).alias("row"), nth.alias("nth")).where("nth = 1").select("row.*")
    return once.unionByName(docs.where(F.col("doc_id").isNull()))
