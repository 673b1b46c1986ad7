"""Find benchmark passages in documents by a prefix-filtered set join over words.

A window of an item can only occur in a document that holds all of its words, so one necessary
word is enough to find it: the window's rarest in the corpus.  Documents meet windows on that
word alone.  Its place in the window fixes where the window would begin, which must lie inside
the document; there the words are compared one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadmart.session import stored

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Windows sent to every executor at once: a few hundred bytes each.
BLOCK = 100_000


def words(text: Column) -> Column:
    """The words of a text: runs of a-z, digits and characters beyond ASCII, with A-Z as a-z; none for NULL."""
    parts = F.split(F.translate(text, _UPPER, _LOWER), _BETWEEN_WORDS)
    return F.coalesce(F.array_remove(parts, ""), F.array().cast("array<string>"))


def _windows(items: DataFrame, size: int) -> DataFrame:
    """``window, item_ids``: each run of ``size`` words of an item, or all words of a shorter one."""
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    cut = (items.select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0)
           .select("item_id", F.explode(F.transform(starts, lambda k: F.slice("words", k, size))).alias("window")))
    return cut.groupBy("window").agg(F.collect_set("item_id").alias("item_ids"))


def _with_prefix(windows: DataFrame, docs: DataFrame) -> DataFrame:
    """The windows with ``word``, their rarest word over all documents, and its place ``at`` (from 0)."""
    placed = windows.select("window", "item_ids", F.posexplode("window").alias("at", "word"))
    wanted = placed.select("word").distinct()
    # Counted before the join: a frequent word is then one row of each task, not one for each occurrence.
    times = (docs.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("times"))
             .join(wanted, "word", "left_semi"))
    rarest = F.min(F.struct(F.coalesce("times", F.lit(0)).alias("times"), "at", "word")).alias("rarest")
    return (placed.join(times, "word", "left").groupBy("window").agg(rarest, F.first("item_ids").alias("item_ids"))
            .where("rarest.times > 0").select("window", "item_ids", "rarest.word", "rarest.at"))


def _covered(places: Column) -> Column:
    """How many words the windows at these ``(start, length)`` places cover together."""
    def add(done, place):
        end = place["start"] + place["length"]
        return F.struct((done["words"] + F.greatest(end - F.greatest(place["start"], done["end"]), F.lit(0))).alias("words"),
                        F.greatest(end, done["end"]).alias("end"))

    zero = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
    return F.aggregate(F.array_sort(places), zero, add, lambda done: done["words"])


def benchmark_hits(docs: DataFrame, items: DataFrame, window: int = 10, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, n_hit, n_items, items_sha256, contaminated`` for every row of ``docs``.

    ``items`` has ``item_id`` and ``text``.  A window is ``window`` consecutive words of an item, or all
    of a shorter item; ``n_hit`` counts the document's words inside any occurrence of a window, and
    ``items_sha256`` is the SHA-256 of the found items' ids, sorted as strings and joined by commas.
    NULL and wordless texts have no words and no hits; a wordless item is found nowhere.  An item
    without an id marks words but is not among ``n_items``.  Repeated rows give equal results.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), words(F.col(text_col)).alias("words"),
                       F.xxhash64(text_col).alias("text_key"))
    found = stored(_with_prefix(stored(_windows(items, window), "windows"), docs), "windows")
    blocks = -(-found.count() // BLOCK)
    hits = None
    for block in range(blocks):
        part = found.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block)
        start = F.col("place") - F.col("at")
        matched = (docs.select("doc_id", "text_key", "words", F.posexplode("words").alias("place", "word"))
                   .join(F.broadcast(part), "word")
                   .where((start >= 0) & (F.slice("words", F.greatest(start, F.lit(0)) + 1, F.size("window")) == F.col("window")))
                   .select("doc_id", "text_key", start.alias("start"), F.size("window").alias("length"), "item_ids"))
        hits = matched if hits is None else hits.unionByName(matched)
    counted = docs.select("doc_id", "text_key", F.size("words").cast("long").alias("n_words"))
    if hits is None:
        counted = counted.select("*", F.lit(0).alias("n_hit"), F.array().cast("array<string>").alias("items"))
    else:
        per_doc = hits.groupBy("doc_id", "text_key").agg(
            _covered(F.collect_set(F.struct("start", "length"))).alias("n_hit"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids"))).cast("array<string>")).alias("items"))
        same = counted.doc_id.eqNullSafe(per_doc.doc_id) & (counted.text_key == per_doc.text_key)
        counted = counted.join(per_doc, same, "left").select(counted.doc_id, "n_words", "n_hit", "items")
    items_found = F.coalesce("items", F.array().cast("array<string>"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return counted.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size(items_found).cast("long").alias("n_items"),
                          F.sha2(F.array_join(items_found, ","), 256).alias("items_sha256"),
                          (n_hit > 0).alias("contaminated"))
