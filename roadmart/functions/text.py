"""Text expressions: trimming, name composition and street-address standardisation."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def normalize_text(col: Column, trim: bool = True, upper: bool = False) -> Column:
    """Strip outer spaces and/or upper-case a text column; NULL stays NULL."""
    out = col
    if trim:
        out = F.trim(out)
    if upper:
        out = F.upper(out)
    return out


def default_blank(col: Column, default: str) -> Column:
    """Replace the empty string by ``default``; NULL and other text pass through."""
    return F.when(col == F.lit(""), F.lit(default)).otherwise(col)


def compose_name(*parts: Column) -> Column:
    """Join the non-NULL parts with single spaces and strip the outer spaces."""
    return F.trim(F.concat_ws(" ", *parts))


def zero_pad(col: Column, width: int = 4) -> Column:
    """Decimal text of an integer, left-padded with zeros to at least ``width`` digits.

    Unlike ``lpad`` this never cuts a longer number; NULL gives NULL (not the text 'null').
    """
    return F.when(col.isNotNull(), F.format_string(f"%0{width}d", col))


def lenient_int(col: Column) -> Column:
    """Text to int, NULL when the text is not an integer."""
    return col.try_cast("int")


@dataclass(frozen=True)
class Rule:
    """One rewrite rule.

    ``kind`` is ``"end"`` (the text ends with ``find``; only that ending is
    replaced) or ``"has"`` (the text contains ``find``; every occurrence is
    replaced).  ``unless_end`` skips the rule when the text already ends with it.
    """

    kind: str
    find: str
    replace: str
    unless_end: str | None = None


# Street-name corrections, applied in this order; the first rule that applies wins.
NAME_CORRECTIONS = (
    Rule("end", "PULASKI AVENUE", "PULASKI RD"),
    Rule("end", "PULASKI", "PULASKI RD"),
    Rule("has", "LAKESHORE", "LAKE SHORE"),
    Rule("end", "MARTIN LUTHER KING", "DR MARTIN LUTHER KING", unless_end="DR MARTIN LUTHER KING"),
    Rule("end", "DR MARTIN L KING", "DR MARTIN LUTHER KING"),
    Rule("end", "MARTIN L KING", "DR MARTIN LUTHER KING"),
    Rule("end", "UPPER WACKER DR", "WACKER DR"),
    Rule("has", "LASALLE", "LA SALLE"),
)

# Long or cut-off street types and their abbreviations, applied after the corrections,
# in this order; the first ending that matches wins.
SUFFIX_ABBREVIATIONS = (
    Rule("end", "STREET", "ST"),
    Rule("end", "STREE", "ST"),
    Rule("end", "AVENUE", "AVE"),
    Rule("end", "AVENU", "AVE"),
    Rule("end", "AVEN", "AVE"),
    Rule("end", "PARKWAY", "PKWY"),
    Rule("end", "PARKWA", "PKWY"),
    Rule("end", "ROAD", "RD"),
    Rule("end", "ROA", "RD"),
    Rule("end", "BOULEVARD", "BLVD"),
    Rule("end", "BOUL", "BLVD"),
    Rule("end", "BOULEV", "BLVD"),
    Rule("end", "DRIVE", "DR"),
    Rule("end", "DRIV", "DR"),
    Rule("end", "PK", "PARK"),
)


def apply_rules(col: Column, rules: tuple[Rule, ...] = NAME_CORRECTIONS, anchored: bool = True) -> Column:
    """Fold an ordered rule list into one CASE expression: the first rule that applies fires.

    The input is referenced by every branch, so pass a column reference (not a
    large expression); ``with_standard_address`` keeps each pass in its own
    projection for that reason.  With ``anchored=False`` an "end" rule replaces
    every occurrence of its text and ignores ``unless_end``, which reproduces the
    older, looser behaviour (``BROADWAY ROAD`` would become ``BRDWAY RD``).
    """
    expr = None
    for rule in rules:
        test = col.endswith(rule.find) if rule.kind == "end" else col.contains(rule.find)
        if rule.unless_end and anchored:
            test = test & ~col.endswith(rule.unless_end)
        if rule.kind == "end" and anchored:
            value = F.concat(F.left(col, F.length(col) - F.lit(len(rule.find))), F.lit(rule.replace))
        else:
            value = F.replace(col, F.lit(rule.find), F.lit(rule.replace))
        expr = F.when(test, value) if expr is None else expr.when(test, value)
    return expr.otherwise(col)


def standardize_address(col: Column, anchored: bool = True) -> Column:
    """Upper-case an address, then run the name corrections and the suffix abbreviations.

    For whole tables prefer ``with_standard_address``, which keeps the two passes
    in separate projections so the generated code stays small.
    """
    upper = F.upper(col)
    return apply_rules(apply_rules(upper, NAME_CORRECTIONS, anchored), SUFFIX_ABBREVIATIONS, anchored)


def standard_address_map(df: DataFrame, source: str, anchored: bool = True) -> DataFrame:
    """Each distinct non-NULL value of ``source`` (``_raw``) with its standardised form (``_std``).

    The rules run once per distinct address, not once per row, and the small
    result is checkpointed: later filters and joins see stored rows and never
    re-derive (or inline) the rule expressions.
    """
    from roadmart.session import checkpoint_dir

    checkpoint_dir(df.sparkSession)
    raw = df.select(F.col(source).alias("_raw")).where(F.col("_raw").isNotNull()).distinct()
    return with_standard_address(raw, "_raw", "_std", anchored).checkpoint(eager=True)


def with_standard_address(df: DataFrame, source: str, target: str, anchored: bool = True) -> DataFrame:
    """Add ``target``: ``source`` upper-cased, corrected, then abbreviated.

    Each pass is its own projection over a materialised column; folding both
    passes into one expression would repeat the first pass inside every branch of
    the second.
    """
    out = df.withColumn(target, F.upper(F.col(source)))
    out = out.withColumn(target, apply_rules(F.col(target), NAME_CORRECTIONS, anchored))
    return out.withColumn(target, apply_rules(F.col(target), SUFFIX_ABBREVIATIONS, anchored))


def address_tokens(col: Column) -> Column:
    """Split at every single space; double and trailing spaces give empty tokens."""
    return F.split(col, " ", -1)


def house_number(col: Column) -> Column:
    """The first space-separated token as an integer, NULL if it is not one."""
    return F.get(address_tokens(col), 0).try_cast("int")


def street_part(col: Column) -> Column:
    """Everything after the first space, i.e. the tokens after the house number joined
    by single spaces; empty text for a one-token address and NULL for NULL."""
    pos = F.instr(col, " ")
    return F.when(pos > 0, col.substr(pos + 1, F.length(col))).when(pos == 0, F.lit(""))
