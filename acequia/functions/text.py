"""Text normalization. Trimming removes ASCII spaces only; tabs and non-breaking spaces are preserved."""

from __future__ import annotations

import operator
import re
import unicodedata
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

# Translation table for accent folding. Other accented letters are preserved.
ACCENTED_LETTERS = "áéíóúäëïöüñÁÉÍÓÚÄËÏÖÜÑ"
PLAIN_LETTERS = "aeiouaeiounAEIOUAEIOUN"


def column(value: Column | str) -> Column:
    """Reference a column by its literal name, even if it contains dots. Column expressions pass through."""
    return (
        F.col("`" + value.replace("`", "``") + "`") if isinstance(value, str) else value
    )


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Returns false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Returns true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def empty_to_null(text: Column | str) -> Column:
    """Convert empty strings to null, without trimming."""
    return F.nullif(column(text), F.lit(""))


def blank_to_null(text: Column | str) -> Column:
    """Trim the text and convert empty strings to null."""
    return empty_to_null(F.trim(column(text)))


def upper_trimmed(text: Column | str) -> Column:
    """Trim and uppercase, keeping accents."""
    return F.upper(F.trim(column(text)))


def fold(text: Column | str) -> Column:
    """Strip Spanish accents, trim and uppercase, so that spelling variants of a name compare equal."""
    text = column(text)
    # translate() works one character at a time, so skip it for ASCII text.
    is_ascii = F.octet_length(text) == F.length(text)
    return upper_trimmed(
        F.when(is_ascii, text).otherwise(
            F.translate(text, ACCENTED_LETTERS, PLAIN_LETTERS)
        )
    )


def fold_or_null(text: Column | str) -> Column:
    """Apply ``fold`` and convert empty strings to null."""
    return empty_to_null(fold(text))


def first_non_blank(*texts: Column | str, default: str) -> Column:
    """Return the first non-blank value, trimmed, or ``default`` if there is none."""
    return F.coalesce(*map(blank_to_null, texts), F.lit(default))


def matches_regex(text: Column | str, pattern: str) -> Column:
    """Check whether the entire text matches a regular expression."""
    return column(text).rlike(rf"\A(?:{pattern})\z")


def like_any(text: Column | str, patterns: Iterable[str]) -> Column:
    """Check whether the text matches any of the LIKE patterns."""
    return any_of(column(text).like(pattern) for pattern in patterns)


def canonicalize(
    text: Column | str, patterns_by_name: Mapping[str, Sequence[str]], default: Column
) -> Column:
    """Return the first canonical name with a LIKE pattern matching the trimmed, uppercased text, or ``default``."""
    normalized = upper_trimmed(text)
    candidates = [
        F.when(like_any(normalized, patterns), name)
        for name, patterns in patterns_by_name.items()
    ]
    return F.coalesce(*candidates, default)


def entity_key(
    natural_key: Column | str, fallback_cols: Sequence[Column | str]
) -> Column:
    """Return the natural key or, if it is null or empty, the MD5 hash of ``fallback_cols`` joined by ``|``."""
    hash_input = F.concat_ws(
        "|", *[F.coalesce(column(col), F.lit("")) for col in fallback_cols]
    )
    return F.coalesce(empty_to_null(natural_key), F.md5(hash_input))


def normalize_header_name(header: str) -> str:
    """A header as a column name: ``' Año (Muestra) '`` becomes ``ano_muestra_``."""
    decomposed = unicodedata.normalize("NFKD", header.strip().lower())
    return re.sub(r"\W+", "_", "".join(filter(str.isascii, decomposed)))


def normalize_header_array(headers: Column) -> Column:
    """Apply ``normalize_header_name`` to an array of headers.

    Spark has no Unicode decomposition, so this uses a pandas UDF. It runs once per file or page, not per record.
    """

    @F.pandas_udf(ArrayType(StringType()))
    def normalize_headers(batch: pd.Series) -> pd.Series:
        return batch.map(
            lambda names: [normalize_header_name(name) for name in names],
            na_action="ignore",
        )

    return normalize_headers(headers)
