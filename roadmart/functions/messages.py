"""Message expressions: topic envelopes and the live feed's JSON records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadmart.schemas import FEED_FIELDS, FEED_RECORD

CORRUPT = "_corrupt_record"


def decode_envelope(df: DataFrame) -> DataFrame:
    """Turn the binary message key and value into UTF-8 text; NULL stays NULL."""
    return df.withColumns({"key": F.col("key").cast("string"), "value": F.col("value").cast("string")})


#: A JSON string, or a number, true or false where a value may stand.
_VALUES = (r'("[^"\\]*+(?:\\.[^"\\]*+)*+")'
           r"|(?<=[\s,:\[])(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false)(?=[\s,}\]])")
_EDGE = "\x01"  # never part of JSON text, which must escape it
_MARK = "\uffff"  # no character; tells values that were written without quotes


def as_written(text: Column) -> Column:
    """JSON text with its numbers and literals as strings behind a mark, so that a parser leaves them as they are."""
    edged = F.regexp_replace(text, _VALUES, f"$1{_EDGE}$2{_EDGE}")
    return F.regexp_replace(F.replace(edged, F.lit(2 * _EDGE), F.lit("")), f"{_EDGE}([^{_EDGE}]*){_EDGE}", f'"{_MARK}$1"')


def json_record(text: Column, schema: T.StructType = FEED_RECORD) -> Column:
    """Parse JSON text against ``schema`` with a corrupt-record field added.

    Missing fields and JSON null are NULL and unknown fields are ignored.  Text
    that is not one JSON object yields a NULL struct or a filled
    ``_corrupt_record`` field.
    """
    with_corrupt = T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType(), True)])
    return F.from_json(text, with_corrupt, {
        "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT,
        "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})


def is_one_value(text: Column) -> Column:
    """Whether JSON text that begins with a value holds nothing after it.

    Parsers stop after the first value.  Inside an array and inside an object, only a closing bracket and
    only a comma may follow it, so no further text passes both.
    """
    in_object = F.from_json(F.concat(F.lit('{"value":'), text, F.lit(',"end":1}')), "end int")["end"]
    in_array = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    return F.coalesce((in_array == 1) & (in_object == 1), F.lit(False))


def decode_feed(df: DataFrame, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Flatten each message value into the fourteen feed fields plus ``is_corrupt``.

    A field is its value's text: a string without quotes, a number, ``true`` or ``false`` as written.
    ``is_corrupt`` is true when the message is not UTF-8 text of one JSON object
    (invalid bytes, truncated, plain text, empty or NULL); all fields are then NULL.
    """
    text = df.select(*keep, F.col(value).cast("string").alias("_text"))
    parsed = text.select(*keep, json_record(as_written(F.col("_text"))).alias("_rec"), "_text")
    ok = (
        F.is_valid_utf8(F.col("_text"))
        & F.col("_rec").isNotNull()
        & F.col(f"_rec.{CORRUPT}").isNull()
        & F.col("_text").rlike(r"^[ \t\r\n]*\{[\s\S]*\}[ \t\r\n]*\z")
        & ~F.col("_text").contains(_EDGE)
        & is_one_value(F.col("_text"))
    )

    def written(name: str) -> Column:
        # In a nested value the mark stands before each of its numbers and literals.
        field = F.col(f"_rec.{name}")
        return F.when(field.startswith(_MARK), F.substring(field, 2, 1 << 30)).when(
            field.contains(_MARK), F.regexp_replace(field, f'"{_MARK}([^"]*)"', "$1")).otherwise(field)

    fields = [F.when(ok, written(name)).alias(name) for name in FEED_FIELDS]
    return parsed.select(*keep, *fields, (~ok | ok.isNull()).alias("is_corrupt"))


def encode_json(*cols: str) -> Column:
    """One JSON object per row from the named columns; NULL fields are left out."""
    return F.to_json(F.struct(*cols))
