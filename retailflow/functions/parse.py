"""Decoding of JSON text and coercion of text members to typed values.

Feeds carry ids as JSON numbers or as quoted digits, money and times as text.
Members are first read as text, then coerced with ``try_`` casts so a bad
value becomes null (and its row a reject) instead of failing the batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

TEXT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
TEXT_DATE_FORMAT = "yyyy-MM-dd"
_WHOLE = r"^-?[0-9]+$"
_DIGITS = r"^[0-9]+$"
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
JSON_BLANKS = " \t\r\n"


def once(rows: DataFrame, value: Column, name: str) -> DataFrame:
    """Add a column that is computed once per row, however often it is used.

    Spark copies a column's expression into every later filter; it doesn't move
    filters below an explode, here of a single value.
    """
    return rows.select("*", F.explode(F.array(value)).alias(name))


def with_json(rows: DataFrame, schema: StructType, name: str, value: str = "value") -> DataFrame:
    """Add the JSON object that a text column holds, parsed once; null for any other text.

    The text is read as the only element of an array, so that text after the object
    shows.  A member of another type than the schema's is null and leaves the others alone.
    """
    text = F.col(value)
    parsed = once(rows, F.from_json(F.concat(F.lit("["), text, F.lit("]")), ArrayType(schema), STRICT_JSON), name)
    closed = text.endswith("}") | F.rtrim(text, F.lit(JSON_BLANKS)).endswith("}")  # trimming is dear and rarely needed
    whole = (F.size(name) == 1) & closed
    return parsed.withColumn(name, F.when(whole, F.get(name, F.lit(0))))


def may_hold(text: Column, *names: str) -> Column:
    """Whether a JSON text can hold one of the names as a key or value; far cheaper than parsing it.

    A name stands in quotes, unless some of its characters are escaped.
    """
    found = text.contains("\\")
    for name in names:
        found = text.contains(f'"{name}"') | found
    return found


def text_member(member: Column) -> Column:
    """The text of a variant member that is a text; null for numbers, objects and absent members."""
    return F.when(F.schema_of_variant(member) == "STRING", member.cast("string"))


def object_text(text: Column) -> Column:
    """The JSON text of a variant if it is an object with at least one key, else null."""
    return F.when(text.startswith("{") & (text != "{}"), text)  # a quoted text keeps its quotes


def whole_number(text: Column, trim_blanks: bool = False) -> Column:
    """A whole number from a JSON number or quoted digits; null otherwise."""
    t = F.trim(text) if trim_blanks else text
    return F.when(t.rlike(_WHOLE), t.try_cast("bigint"))


def digits_number(text: Column) -> Column:
    """A quantity that must be plain digits once blanks are trimmed."""
    t = F.trim(text)
    return F.when(t.rlike(_DIGITS), t.try_cast("bigint"))


def decimal_text(text: Column, precision: int = 16, scale: int = 2) -> Column:
    """Money or price text as a decimal; null when it does not read."""
    return text.try_cast(f"decimal({precision},{scale})")


def text_time(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text as a timestamp in the session zone (UTC)."""
    return F.try_to_timestamp(text, F.lit(TEXT_TIME_FORMAT))


def text_date(text: Column) -> Column:
    """``yyyy-MM-dd`` text as a date; null when it does not read."""
    return F.try_to_date(text, TEXT_DATE_FORMAT)


def epoch_millis(text: Column) -> Column:
    """Epoch milliseconds given as a JSON number or quoted digits."""
    return whole_number(text)


def two_digit_hour(ts: Column) -> Column:
    """Zero-padded UTC hour of a timestamp, ``'00'`` to ``'23'``."""
    return F.lpad(F.hour(ts).cast("string"), 2, "0")
