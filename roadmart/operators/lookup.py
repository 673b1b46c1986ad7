"""Lookups from facts to dimensions: equality, ranked, prefix and substring matches.

Prefix and substring matches are theta joins.  Instead of comparing every row
with every dimension member (a nested-loop join), each dimension name is
expanded into the set of texts it would match - all of its prefixes, or all of
its substrings - and the lookup becomes an equi-join on that text.  Only the
distinct probe texts take part in the match; the chosen key is then joined back
to the rows with an ordinary equi-join.  Matching is literal and case-sensitive:
``%`` and ``_`` are ordinary characters, and an empty or NULL probe matches
nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadmart.operators.relational import bounded_broadcast, keep_one_per_key


def equi_lookup(df: DataFrame, dim: DataFrame, on: Sequence[str] | Column, how: str = "inner") -> DataFrame:
    """Equality join to a dimension of checked size; NULL keys never match."""
    return df.join(bounded_broadcast(dim), on, how)


def ranked_lookup(df: DataFrame, dim: DataFrame, on: Sequence[str], order: Sequence[Column],
                  how: str = "inner") -> DataFrame:
    """Join to the first dimension row per key in ``order``, so nothing fans out."""
    return equi_lookup(df, keep_one_per_key(dim, list(on), order), list(on), how)


def semi_filter(df: DataFrame, keys: DataFrame, on: Sequence[str] | str) -> DataFrame:
    """Rows whose key occurs in ``keys`` (an uncorrelated ``IN`` subquery)."""
    return df.join(keys, on, "left_semi")


def prefix_candidates(dim: DataFrame, target: str, key: str, text: str = "_text") -> DataFrame:
    """Every non-empty prefix of each dimension name, with the member's key."""
    prefixes = F.transform(F.sequence(F.lit(1), F.length(target)), lambda i: F.substring(F.col(target), 1, i))
    return (
        dim.where(F.length(target) > 0)
        .select(F.explode(prefixes).alias(text), F.col(key))
        .distinct()
    )


def substring_candidates(dim: DataFrame, target: str, key: str, text: str = "_text") -> DataFrame:
    """Every non-empty substring of each dimension name, with the member's key."""
    name = F.col(target)
    pieces = F.flatten(F.transform(
        F.sequence(F.lit(1), F.length(name)),
        lambda i: F.transform(F.sequence(i, F.length(name)), lambda j: F.substring(name, i, j - i + 1)),
    ))
    return (
        dim.where(F.length(target) > 0)
        .select(F.explode(pieces).alias(text), F.col(key))
        .distinct()
    )


def theta_matches(probes: DataFrame, probe: Column, candidates: DataFrame, key: str,
                  text: str = "_text") -> DataFrame:
    """All (probe row, key) pairs where the probe text equals a candidate text.

    Probe rows whose text is NULL or empty, or that match nothing, keep one row with
    a NULL key (a left join).
    """
    probed = probes.withColumn(text, probe)
    return probed.join(bounded_broadcast(candidates), text, "left").drop(text)


def prefix_lookup(df: DataFrame, dim: DataFrame, probe: Column, target: str, key: str,
                  pick: str | None = "min") -> DataFrame:
    """Left lookup: dimension members whose ``target`` starts with the row's probe text.

    ``pick="min"`` attaches the lowest matching key (NULL if none) and never fans
    out; ``pick=None`` keeps one row per match.
    """
    return _theta_lookup(df, probe, prefix_candidates(dim, target, key), key, pick)


def contains_lookup(df: DataFrame, dim: DataFrame, probe: Column, target: str, key: str,
                    pick: str | None = "min") -> DataFrame:
    """Left lookup: dimension members whose ``target`` contains the row's probe text."""
    return _theta_lookup(df, probe, substring_candidates(dim, target, key), key, pick)


def _theta_lookup(df: DataFrame, probe: Column, candidates: DataFrame, key: str, pick: str | None) -> DataFrame:
    text = "_probe_text"
    rows = df.withColumn(text, probe)
    # Candidates are never empty and NULL never equals anything, so empty and NULL
    # probes match nothing without a filter (which would be pushed into the probe's
    # own derivation).
    names = rows.select(text).distinct()
    matched = names.join(bounded_broadcast(candidates.withColumnRenamed("_text", text)), text, "inner")
    if pick == "min":
        matched = matched.groupBy(text).agg(F.min(key).alias(key))
    elif pick is not None:
        raise ValueError(f"unknown pick {pick!r}")
    # One row per distinct probe (per match without a pick): broadcasting it keeps the
    # rows from being shuffled by name, where one popular name could hold a large share.
    return rows.join(bounded_broadcast(matched, materialize=True), text, "left").drop(text)
