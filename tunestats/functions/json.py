"""JSON expressions: strict parsing of landing lines and flattening of metadata.

All parsing goes through Spark's built-in JSON reader (``from_json``), so it
runs in the JVM, vectorised per task, with no Python in the hot path.  The
reader is made strict: single quotes and NaN/Infinity are refused, and every
leaf is read as text so that our own expressions decide what a valid
``listened_at`` is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Options for every JSON parse in the package.  PERMISSIVE turns an invalid
# document into NULL instead of failing the task; validation decides later
# whether that NULL is an error.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
}

# A valid listen time as text: an optional minus sign and digits only.  A JSON
# number such as 1.5 or 1e3 reaches us as "1.5" or "1000.0" and fails here.
INTEGER_TEXT = r"^-?[0-9]+$"

# JSON's white space characters: space, tab, line feed, carriage return.
JSON_WHITESPACE = " \t\n\r"

BLANK = r"^\s*$"

# Field that marks the end of a wrapped text; see ``with_objects``.
END_MARK = "_end"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def with_objects(
    df: DataFrame,
    text: str | Column,
    kind: T.StructType,
    name: str,
    allow_array: bool = False,
    drop: tuple[str, ...] = (),
) -> DataFrame:
    """Add column ``name``: the JSON objects that make up a whole text, as structs of ``kind``.

    One object gives an array of one; with ``allow_array`` an array of objects
    gives its elements.  Anything else is NULL, and so is an object that other
    text follows: the JSON reader stops after the first complete value, so the
    text is read as the first of two inner arrays, and counts only if there are
    exactly two and the second holds a hash of the text.

    The parse runs once per row.  Catalyst pushes filters down through
    projections by substituting the projected expression, which would repeat
    the parse for each reference; filters stay above the output of ``explode``.
    Columns in ``drop`` (such as the parsed text) are not carried through it.
    """
    kept = [c for c in df.columns if c not in drop]
    text = _col(text)
    mark = F.xxhash64(text).cast("string")
    listed = F.lit(False)
    if allow_array:
        listed = F.startswith(F.btrim(text, F.lit(JSON_WHITESPACE)), F.lit("["))
    inner = F.when(listed, text).otherwise(F.concat(F.lit("["), text, F.lit("]")))
    marked = T.StructType([*kind.fields, T.StructField(END_MARK, T.StringType())])
    parsed = F.from_json(
        F.concat(F.lit("["), inner, F.lit(f',[{{"{END_MARK}":"'), mark, F.lit('"}]]')),
        T.ArrayType(T.ArrayType(marked)),
        JSON_OPTIONS,
    )
    once = df.select(
        *kept,
        F.explode(
            F.array(F.struct(parsed.alias("parts"), mark.alias("mark"), listed.alias("listed")))
        ).alias(name),
    )
    parts = F.col(name)["parts"]
    values = F.get(parts, F.lit(0))
    end = F.get(F.get(parts, F.lit(1)), F.lit(0))[END_MARK]
    whole = (
        (F.size(parts) == 2)
        & (F.col(name)["listed"] | (F.size(values) == 1))
        & (end == F.col(name)["mark"])
    )
    return once.select(*kept, F.when(whole, values).alias(name))


def json_text(value: Column) -> Column:
    """A parsed value of any type as JSON text, NULL for a missing one or JSON null."""
    return F.nullif(F.to_json(value), F.lit("null"))


def valid_listen_time(text: Column) -> Column:
    """Raw ``listened_at`` text is NULL or an integer that fits a bigint."""
    return text.isNull() | (text.rlike(INTEGER_TEXT) & text.try_cast("long").isNotNull())
