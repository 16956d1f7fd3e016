"""DuckDB SQL equivalents of the column functions, used by the ``*_sql`` modules that reimplement the jobs."""

DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
PLAIN_DECIMAL_PATTERN = r"-?[0-9]+(\.[0-9]+)?"


def trimmed(text: str) -> str:
    """Return SQL that trims ASCII spaces and converts empty strings to null."""
    return f"nullif(trim({text}, ' '), '')"


def fold(text: str) -> str:
    """Return SQL that trims, uppercases and strips Spanish accents."""
    return f"translate(upper(trim({text}, ' ')), 'ÁÉÍÓÚÄËÏÖÜÑ', 'AEIOUAEIOUN')"


def normalize_text_sql(text: str) -> str:
    """Return SQL that applies ``fold`` and converts empty strings to null."""
    return f"nullif({fold(text)}, '')"


def number(text: str, pattern: str = DECIMAL_PATTERN) -> str:
    """Return SQL that parses a full match of ``pattern`` as a finite number, yielding null otherwise."""
    value = f"try_cast({text} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') AND isfinite({value}) THEN {value} END"


def loose_number(text: str) -> str:
    """Return SQL that parses an amount or percentage with a dot or comma as the decimal separator."""
    cleaned = f"regexp_replace({text}, '[^0-9,.-]', '', 'g')"
    normalized = f"""CASE right(regexp_replace({cleaned}, '[^,.]', '', 'g'), 1)
        WHEN ',' THEN replace(replace({cleaned}, '.', ''), ',', '.') ELSE replace({cleaned}, ',', '') END"""
    return rf"({number(normalized)}) / if(regexp_matches({text}, '%[\s\pZ]*$'), 100, 1)"


def out_of_range_sql(value: str, low: str, high: str) -> str:
    """Return a SQL predicate for values outside the bounds, with a relative tolerance of 1e-12."""
    return f"({value} < ({low}) - 1e-12 * abs({low}) OR {value} > ({high}) + 1e-12 * abs({high}))"


def group_mode_sql(table: str, keys: str, label: str) -> str:
    """Return a query for each group's most frequent non-empty label, aliased as ``usual``."""
    return f"""
        SELECT {keys}, {label} AS usual FROM {table} WHERE {label} <> '' GROUP BY {keys}, {label}
        QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY count(*) DESC, {label}) = 1"""


def union_for_each(template: str, names: tuple[str, ...]) -> str:
    """Substitute each name for ``@`` in the template and combine the queries with UNION ALL."""
    return " UNION ALL ".join(f"({template.replace('@', name)})" for name in names)
