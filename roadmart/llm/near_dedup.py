"""Near-duplicate groups by SuperMinHash signatures, banding, verification and union-find.

A document is the set of its distinct word shingles.  SuperMinHash gives every element one
permutation of the signature's slots and offers it the slot at rank 0, then 1, and so on,
each rank's values above the last one's.  The ranks of one element are thus correlated,
which lowers the variance against independent hashes, and a signature is complete as soon as
every slot is held by a lower rank than the next: one or two passes for a long text.

Documents whose signatures agree on a whole band are candidates.  Equal sets are one class
from the start, so copies meet only once.  In each bucket every class is compared with one
centre, the class that shares buckets with the most others: among altered copies of a text, that
is the text itself.  The verified links give groups, and only classes of a bucket that are then
still in different groups are compared with each other.  Every comparison is of the full shingle
sets, or rules a link out by the shingles that few sets hold.  A candidate pair is thus
compared, ruled out or already in one group, and no pairs are made inside a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadmart.llm.words import mix, shingle_set
from roadmart.operators.graph import connected_components
from roadmart.session import stored

SLOTS = 97  # a prime, so that start + rank * step visits every slot once
BANDS, ROWS = 24, 4
RARE = 64


def super_min_hash(elements: np.ndarray) -> np.ndarray:
    """The signature of a non-empty set of 64-bit hashes: in each slot (rank << 56) + a random part."""
    start = (mix(elements ^ np.uint64(0xA5A5)) % np.uint64(SLOTS)).astype(np.int64)
    step = (mix(elements ^ np.uint64(0x5A5A)) % np.uint64(SLOTS - 1)).astype(np.int64) + 1
    best = np.full(SLOTS, np.iinfo(np.uint64).max, np.uint64)
    for rank in range(SLOTS):
        drawn = mix(elements + np.uint64((rank + 1) * 0xD1342543DE82EF95 % 2 ** 64)) >> np.uint64(8)
        np.minimum.at(best, (start + rank * step) % SLOTS, drawn | np.uint64(rank << 56))
        if best.max() < (rank + 1) << 56:
            break
    return best


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One hash for each band of the signature."""
    bands = signature[: BANDS * ROWS].reshape(BANDS, ROWS)
    out = np.arange(1, BANDS + 1, dtype=np.uint64)
    for k in range(ROWS):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + bands[:, k])
    return out


def _set_key(elements: np.ndarray) -> int:
    """A hash of a set as a whole."""
    total = np.add.reduce(mix(elements ^ np.uint64(0xC0FFEE)), dtype=np.uint64)
    return int(mix(np.array([total], np.uint64) + np.uint64(len(elements))).view(np.int64)[0])


def _shingles_of(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    for text in texts:
        yield shingle_set((text.as_py() or "").encode(), size)


def _sketches(docs: DataFrame, size: int) -> DataFrame:
    """``id, n_shingles, set_key, bands``; key and bands are NULL for an empty set."""
    def run(batches):
        for batch in batches:
            counts, keys, bands = [], [], []
            for s in _shingles_of(batch.column("text"), size):
                counts.append(len(s))
                keys.append(_set_key(s) if len(s) else None)
                bands.append(band_keys(super_min_hash(s)).view(np.int64) if len(s) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(counts, pa.int64()), pa.array(keys, pa.int64()),
                 pa.array(bands, pa.list_(pa.int64()))], ["id", "n_shingles", "set_key", "bands"])

    id_type = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {id_type}, n_shingles long, set_key long, bands array<long>")


def _full_sets(docs: DataFrame, size: int) -> DataFrame:
    """``set_key, shingles`` of each document."""
    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                sets = list(_shingles_of(batch.column("text").slice(start, 500), size))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_set_key(s) for s in sets], pa.int64()),
                     pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], ["set_key", "shingles"])

    return docs.mapInArrow(run, "set_key long, shingles array<long>")


def _sets_of(keys: DataFrame, docs: DataFrame, classes: DataFrame, size: int) -> DataFrame:
    """``set_key, shingles`` of the classes with these keys, from the text of one document each."""
    one_each = classes.join(keys.distinct(), "set_key").select(F.col("first_id").alias("id"))
    texts = docs.join(one_each, docs.id.eqNullSafe(one_each.id), "left_semi")
    return stored(_full_sets(texts, size), "shingle-sets")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` of classes whose full sets are similar enough."""
    both = (pairs.join(sets.toDF("a", "of_a"), "a").join(sets.toDF("b", "of_b"), "b")
            .withColumn("common", F.size(F.array_intersect("of_a", "of_b"))))
    return both.where(100 * F.col("common") >= percent * (F.size("of_a") + F.size("of_b") - F.col("common"))
                      ).select("a", "b").distinct()


def _may_link(common, n_a: str, n_b: str, percent: int):
    """Whether sets of these sizes with at most so much in common can be similar enough."""
    return 100 * common >= percent * (F.col(n_a) + F.col(n_b) - common)


def _possible_pairs(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` of different groups in one bucket that their rare shingles still allow to be links.

    A shingle is rare if at most ``RARE`` of the sets hold it.  Pairs that share rare shingles meet in a join on
    these.  All others have only frequent shingles in common, at most the smaller number of them.  If
    that allows a link, it also allows one between one of the two and an equal of it, so one side of the
    join on buckets has only such sets.  A pair meets once: in the first of the buckets that both are in, and
    from one side if either could be it.
    """
    held = sets.select("set_key", F.explode("shingles").alias("shingle")).distinct()
    rare = stored(held.join(held.groupBy("shingle").agg(F.count(F.lit(1)).alias("sets")).where(F.col("sets") <= RARE), "shingle"),
                  "rare-shingles")
    own = rare.groupBy("set_key").agg(F.count(F.lit(1)).alias("own"))
    sizes = sets.select("set_key", F.size("shingles").alias("n")).distinct().join(own, "set_key", "left").select(
        "set_key", "n", (F.col("n") - F.coalesce("own", F.lit(0))).alias("frequent"))
    sized = stored(members.join(sizes, "set_key").select("band", "set_key", "component", "n", "frequent"), "open-buckets")
    buckets = sized.groupBy("set_key").agg(F.collect_set("band").alias("bands"))  # at most BANDS
    placed = stored(sized.join(buckets, "set_key"), "open-buckets")

    def side(rows: DataFrame, key: str, name: str, *more: str) -> DataFrame:
        return rows.select(key, *[F.col(c).alias(f"{c}_{name}") for c in ("set_key", "component", "n", "frequent", *more)])

    both_frequent = F.least("frequent_a", "frequent_b")
    apart = F.col("component_a") != F.col("component_b")
    able = side(placed, "band", "a", "bands").where(_may_link(F.col("frequent_a"), "n_a", "n_a", percent))
    once = (F.col("set_key_a") < F.col("set_key_b")) | ~_may_link(F.col("frequent_b"), "n_b", "n_b", percent)
    first = F.array_min(F.array_intersect("bands_a", "bands_b")) == F.col("band")
    met = able.join(side(placed, "band", "b", "bands"), "band").where(
        apart & once & _may_link(both_frequent, "n_a", "n_b", percent) & first)
    known = rare.where("sets > 1").join(sized.drop("band").distinct(), "set_key")
    sharing = (side(known, "shingle", "a").join(side(known, "shingle", "b"), "shingle")
               .where(apart & (F.col("set_key_a") < F.col("set_key_b")))
               .groupBy("set_key_a", "set_key_b", "n_a", "n_b", "frequent_a", "frequent_b")
               .agg(F.count(F.lit(1)).alias("together"))
               .where(_may_link(F.col("together") + both_frequent, "n_a", "n_b", percent)))
    return (met.select("set_key_a", "set_key_b").union(sharing.select("set_key_a", "set_key_b"))
            .select(F.least("set_key_a", "set_key_b").alias("a"), F.greatest("set_key_a", "set_key_b").alias("b")).distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5,
                    percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    Words are separated by ASCII white space, with A-Z taken as a-z.  Documents whose sets of
    distinct ``shingle_words``-word shingles share at least ``percent`` of their union are linked;
    ``component_id`` is the smallest id that links lead to, and ``kept`` marks the document of
    that id.  A text with fewer words is one shingle.  A NULL, empty or blank text has no
    shingles, is linked with nothing and stays.  Repeated rows give equal results.  A row without
    an id takes part in the links; it gets the smallest id of its group, or NULL and ``kept`` if
    no row of the group has one.  A pair of exactly 85 % similarity misses all of the bands with
    a probability of about 2 in 100 million; 80 % of 5-word shingles, about 3 in a million.
    Ids are whole numbers, or structs, which are ordered by their fields.
    """
    own_id = F.col(id_col)
    if not isinstance(docs.schema[id_col].dataType, StructType):
        own_id = own_id.cast("long")
    docs = docs.select(own_id.alias("id"), F.col(text_col).alias("text"))
    sketches = stored(_sketches(docs, shingle_words), "sketches")
    classes = sketches.where("set_key is not null").groupBy("set_key").agg(F.min("id").alias("first_id"))
    members = sketches.where("set_key is not null").select("set_key", F.explode("bands").alias("band")).distinct()

    shared = members.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    together = members.join(shared, "band")
    company = together.groupBy("set_key").agg(F.sum("size").alias("company"))
    together = stored(together.select("band", "set_key").join(company, "set_key"), "buckets")
    centres = together.groupBy("band").agg(F.max(F.struct("company", "set_key"))["set_key"].alias("centre"))
    pairs = stored(together.join(centres, "band").where("set_key <> centre").select(
        F.least("set_key", "centre").alias("a"), F.greatest("set_key", "centre").alias("b")).distinct(), "pairs")
    compared = pairs.select(F.col("a").alias("set_key")).union(pairs.select("b"))
    links = stored(_verified(pairs, _sets_of(compared, docs, classes, shingle_words), percent), "links")
    groups = stored(connected_components(links, "a", "b"), "groups")

    # Classes of one bucket that are still apart, and have not been compared yet.
    grouped = together.join(groups, together.set_key == groups.node, "left").select(
        "band", "set_key", F.coalesce("component", "set_key").alias("component"))
    apart = grouped.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")
                                        ).where("low < high").select("band")
    open_members = stored(grouped.join(apart, "band"), "open-buckets")
    sets = _sets_of(open_members.select("set_key"), docs, classes, shingle_words)
    rest = stored(_possible_pairs(open_members, sets, percent).join(pairs, ["a", "b"], "left_anti"), "pairs")
    if not rest.isEmpty():
        groups = stored(connected_components(links.union(_verified(rest, sets, percent)), "a", "b"), "groups")

    named = classes.join(groups, classes.set_key == groups.node, "left").select(
        "set_key", "first_id", F.coalesce("component", "set_key").alias("component"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = named.join(smallest, "component").select("set_key", "component_id")
    full = sketches.where("set_key is not null").join(found, "set_key").select("id", "n_shingles", "component_id")
    empty = sketches.where("set_key is null").select("id", "n_shingles", F.col("id").alias("component_id"))
    return full.unionByName(empty).select(F.col("id").alias("doc_id"), "n_shingles", "component_id",
                                          F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
