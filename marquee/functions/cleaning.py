"""Column expressions for empty cells, white space and identifier keys.

Everything here returns a ``Column`` built from native Spark expressions, so the logic runs
inside whole-stage generated code and never in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text values the catalog treats as an empty cell once surrounding white space is removed.
# The comparison is case-sensitive: 'Null' and 'NA' are real values.
EMPTY_TOKENS = ["", "None", "none", "nan", "NaN", "NULL", "null", "N/A", "n/a", "<NA>", "undefined"]

# The older ingest rule set did not know the 'undefined' token.
LEGACY_EMPTY_TOKENS = [t for t in EMPTY_TOKENS if t != "undefined"]

_WS_EDGES = r"(?U)^\s+|\s+$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (tabs, newlines, Unicode blanks)."""
    return F.regexp_replace(col_of(c), _WS_EDGES, "")


def is_empty(c: Column | str, dtype: T.DataType | None = None,
             tokens: list[str] = EMPTY_TOKENS) -> Column:
    """True when a cell is empty: null, NaN, or text that strips to an empty token.

    ``dtype`` selects the test; 0 and false are values, never empty.
    """
    c = col_of(c)
    if dtype is None or isinstance(dtype, T.StringType):
        return c.isNull() | strip_ws(c).isin(tokens)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def nullify_empty(c: Column | str, dtype: T.DataType | None = None,
                  tokens: list[str] = EMPTY_TOKENS) -> Column:
    """The cell, or null when it is empty."""
    c = col_of(c)
    return F.when(is_empty(c, dtype, tokens), F.lit(None).cast(dtype or T.StringType())).otherwise(c)


def imdb_from_digits(digits: Column) -> Column:
    """'tt' plus the digits, left-padded with zeros to at least seven (longer ids are kept)."""
    return F.concat(
        F.lit("tt"),
        F.when(F.length(digits) < 7, F.lpad(digits, 7, "0")).otherwise(digits),
    )


def imdb_strict(c: Column | str) -> Column:
    """Strict IMDb key: stripped; 'tt...' kept; digits padded; anything else null."""
    s = strip_ws(c)
    return (
        F.when(s.rlike(r"^tt.+"), s)
        .when(s.rlike(r"^[0-9]+\z"), imdb_from_digits(s))
        .otherwise(F.lit(None).cast("string"))
    )


def imdb_lenient(c: Column | str, truncate_floats: bool = False) -> Column:
    """Lenient IMDb key: unstripped; digits padded; other text (and '') kept unchanged.

    With ``truncate_floats`` a numeric text such as '76759.0' loses its fraction first,
    which is how numeric ids arriving from feeds are read.
    """
    c = col_of(c)
    digits = F.regexp_extract(c, r"^([0-9]+)\.[0-9]*\z", 1) if truncate_floats else None
    out = F.when(c.rlike(r"^[0-9]+\z"), imdb_from_digits(c))
    if truncate_floats:
        out = out.when(c.rlike(r"^[0-9]+\.[0-9]*\z"), imdb_from_digits(digits))
    return out.otherwise(c)


def imdb_catalog_key(c: Column | str) -> Column:
    """IMDb key as the catalog indexes it: stripped, empty values none."""
    s = strip_ws(c)
    return F.when(is_empty(c), F.lit(None).cast("string")).otherwise(s)


def imdb_catalog_key_padded(c: Column | str) -> Column:
    """Stripped catalog IMDb key where digit-only ids become 'tt' plus seven digits."""
    s = strip_ws(c)
    return (
        F.when(is_empty(c), F.lit(None).cast("string"))
        .when(s.rlike(r"^[0-9]+\z"), imdb_from_digits(s))
        .otherwise(s)
    )


def tmdb_key(c: Column | str) -> Column:
    """TMDB key: the id when positive; 0, negatives and null own nothing."""
    c = col_of(c)
    return F.when(c > 0, c).otherwise(F.lit(None).cast("bigint"))


def clip_0_100(c: Column) -> Column:
    """Clip to 0..100; NaN is treated as missing rather than as a large number."""
    c = F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c.cast("double"))
    return F.when(c < 0, F.lit(0.0)).when(c > 100, F.lit(100.0)).otherwise(c)


def text_of(c: Column | str) -> Column:
    """A value as text, for change logs and key columns of mixed types."""
    return col_of(c).cast("string")
