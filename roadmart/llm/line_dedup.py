"""Remove lines that many sites share, by HyperLogLog sketches of each line's sites.

The sketches are merged by aggregation, so a line on every page of every site costs no more
than any other.  A sketch is an estimate: lines near the threshold are counted again exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadmart.session import stored

_LOG_REGISTERS = 8
_MARGIN = 3 * 1.04 / 2 ** (_LOG_REGISTERS / 2)  # three standard errors


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def shared_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """``line_key, first`` of the lines on at least ``min_sites`` distinct sites; ``first`` is the smallest place."""
    sketched = (lines.groupBy("line_key")
                .agg(F.hll_sketch_agg("site", F.lit(_LOG_REGISTERS)).alias("sites"), F.min("place").alias("first"),
                     F.count("site").alias("times"))
                .where(F.col("times") >= min_sites)
                .select("line_key", "first", F.hll_sketch_estimate("sites").alias("about")))
    sketched = stored(sketched.where(F.col("about") >= min_sites * (1 - _MARGIN)), "line-sites")
    sure = F.col("about") > min_sites * (1 + _MARGIN)
    near = lines.join(sketched.where(~sure), "line_key", "left_semi").select("line_key", "site").distinct()
    exact = near.groupBy("line_key").agg(F.count("site").alias("sites")).where(F.col("sites") >= min_sites)
    return sketched.where(sure).select("line_key", "first").unionByName(
        sketched.join(exact, "line_key").select("line_key", "first"))


def remove_shared_lines(docs: DataFrame, min_sites: int = 5, min_words: int = 3, id_col: str = "doc_id",
                        text_col: str = "text", site_col: str = "source") -> DataFrame:
    """``docs`` with shared lines cut from the text, and ``n_lines_removed``.

    A line counts without its outer white space and is shared if it has ``min_words`` words or more and
    occurs on ``min_sites`` distinct sites.  Its first occurrence, in the document with the smallest id,
    stays, so nothing is lost from the corpus as a whole.  A document whose lines all go has an empty
    text.  NULL texts stay NULL, a NULL site counts as none, rows without an id come last in order, and
    repeated rows are treated alike.  Other columns stay as they are, whatever their names; only one named
    ``n_lines_removed`` is replaced.
    """
    doc = F.struct(*[F.col(f"`{c}`") for c in docs.columns])  # apart from the columns made here
    keyed = docs.select(doc.alias("doc"), F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                        F.col(site_col).cast("string").alias("site"), F.xxhash64(text_col).alias("text_key"))
    place = F.struct(F.col("id").isNull().alias("no_id"), "id", "text_key", "at")
    trimmed = F.regexp_replace("line", r"^\s+|\s+$", "")
    lines = (keyed.select("id", "site", "text_key", F.posexplode(_lines(F.col("text"))).alias("at", "line"))
             .where(F.size(F.split(trimmed, r"\s+")) >= min_words)
             .select(F.xxhash64(trimmed).alias("line_key"), "site", place.alias("place")))
    lines = stored(lines, "lines")
    cut = (lines.join(shared_lines(lines, min_sites), "line_key").where("place <> first")
           .groupBy(F.col("place.id").alias("cut_id"), F.col("place.text_key").alias("cut_key"))
           .agg(F.collect_set("place.at").alias("cut")))
    same = F.col("id").eqNullSafe(F.col("cut_id")) & (F.col("text_key") == F.col("cut_key"))
    left = F.filter(_lines(F.col("text")), lambda line, at: ~F.array_contains("cut", at))
    text = F.when(F.col("cut").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    return keyed.join(cut, same, "left").select(
        *[(text if c == text_col else F.col("doc").getField(c)).alias(c) for c in docs.columns if c != "n_lines_removed"],
        F.coalesce(F.size("cut"), F.lit(0)).alias("n_lines_removed"))
