"""Text cleaning as Column expressions (all JVM-side, no Python UDF)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word character for word-boundary title case: a Unicode letter, a decimal
# digit or the underscore.  Written out rather than ``\w`` so that Java and RE2
# regex engines agree on it.
WORD_CLASS = r"\p{L}\p{Nd}_"
_WORD_RUNS = rf"[{WORD_CLASS}]+|[^{WORD_CLASS}]+"
_STARTS_WITH_WORD = rf"^[{WORD_CLASS}]"


def trim_text(c: Column) -> Column:
    """Strip outer U+0020 spaces only; tabs and other white space stay."""
    return F.trim(c)


def normalize_text(c: Column) -> Column:
    """Lower-case, then strip outer spaces (place names)."""
    return F.trim(F.lower(c))


def title_case(c: Column) -> Column:
    """Trim, lower-case, then capitalise the first character and every
    character that follows a U+0020 space.  'anna-maria o'neil' becomes
    'Anna-maria O'neil'."""
    return F.initcap(F.trim(c))


def title_case_words(c: Column) -> Column:
    """Capitalise at every word boundary, then trim outer spaces.

    The lower-cased text is cut into alternating runs of word and non-word
    characters; the first character of every word run is upper-cased.  So
    'anna-maria o'neil jl.mawar' becomes 'Anna-Maria O'Neil Jl.Mawar'.
    """
    runs = F.regexp_extract_all(F.lower(c), F.lit(_WORD_RUNS), 0)
    capped = F.transform(
        runs,
        lambda run: F.when(
            run.rlike(_STARTS_WITH_WORD),
            F.concat(F.upper(F.substring(run, 1, 1)), F.substring(run, 2, 1 << 30)),
        ).otherwise(run),
    )
    return F.trim(F.array_join(capped, ""))


def folded(c: Column) -> Column:
    """Text in lower case without white space; NULL when nothing is left."""
    text = F.translate(F.lower(c), "\t\n\x0b\x0c\r ", "")
    return F.when(text != "", text)


def is_blank(c: Column) -> Column:
    """True for text that is empty after stripping outer spaces."""
    return F.trim(c) == F.lit("")


def is_padded(c: Column) -> Column:
    """True for text that starts or ends with a U+0020 space."""
    return c.startswith(" ") | c.endswith(" ")


def first_non_null(*cols: Column) -> Column:
    """The first non-NULL value among ``cols``."""
    return F.coalesce(*cols)
