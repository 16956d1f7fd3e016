"""Column expressions that split CSV text into records and fields.

Records end in LF or CRLF, and empty lines are skipped. A double quote opens a quoted field only at the start of
a field. Inside a quoted field, commas and line breaks are literal and a doubled quote is an escaped quote.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values that are read as null.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "-NaN",
    "nan",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# All quantifiers are possessive, so matching never backtracks and fields of any length are safe.
QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
QUOTED_FIELD_PATTERN = rf'"{QUOTED_TEXT_PATTERN}"?+'
RECORD_PATTERN = rf'(?!\r?\n|\z)(?:{QUOTED_FIELD_PATTERN})?+(?:[^"\r\n]++|(?<=,){QUOTED_FIELD_PATTERN}|"|\r(?!\n))*+'
FIELD_AFTER_COMMA_PATTERN = rf",((?:{QUOTED_FIELD_PATTERN})?+[^,]*+)"
UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:(?:{QUOTED_FIELD_PATTERN})?+[^,]*+,)*+"{QUOTED_TEXT_PATTERN}\z'
)
BYTE_ORDER_MARK = "\ufeff"


def is_utf8(content: Column) -> Column:
    """Check whether binary content is valid UTF-8."""
    return F.is_valid_utf8(content.cast("string"))


def detect_encoding(content: Column) -> Column:
    """Return the name of the encoding used to decode a file's content."""
    return F.when(is_utf8(content), "UTF-8").otherwise("ISO-8859-1")


def decode(content: Column, use_utf8: Column) -> Column:
    """Decode binary content as UTF-8 where ``use_utf8`` is true, otherwise as Latin-1."""
    return F.when(use_utf8, content.cast("string")).otherwise(
        F.decode(content, "ISO-8859-1")
    )


def split_records(text: Column) -> Column:
    """Split CSV text into an array of records, preserving quotes."""
    return F.regexp_extract_all(text, F.lit(RECORD_PATTERN), 0)


def _unquote(field: Column) -> Column:
    quoted, suffix = (
        F.regexp_extract(field, rf'(?s)\A"({QUOTED_TEXT_PATTERN})"?(.*)', group)
        for group in (1, 2)
    )
    return F.when(
        field.startswith('"'),
        F.concat(F.replace(quoted, F.lit('""'), F.lit('"')), suffix),
    ).otherwise(field)


def split_fields(record: Column) -> Column:
    """Split a record into an array of unquoted fields."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(FIELD_AFTER_COMMA_PATTERN), 1
    )
    return F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(record, ",", -1)
    )


def nullify_tokens(field: Column, null_tokens: Sequence[str]) -> Column:
    """Replace the field with null if it is one of ``null_tokens``."""
    return F.when(~field.isin(*null_tokens), field)
