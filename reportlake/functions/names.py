"""Expressions for normalizing institution names and section titles."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_ACCENTED = "áéíóúüñ"
_UNACCENTED = "aeiouun"
_FOOTNOTE_MARK = r"\([0-9]+\)"
_LETTER_OR_DIGIT = r"\p{L}0-9"


def _normalize_name(name: Column) -> Column:
    return F.regexp_replace(
        F.translate(F.lower(name), _ACCENTED, _UNACCENTED), _FOOTNOTE_MARK, ""
    )


def name_key(name: Column) -> Column:
    """Build a lowercase match key without accents, footnote marks, whitespace or punctuation."""
    return F.regexp_replace(_normalize_name(name), f"[^{_LETTER_OR_DIGIT}]", "")


def tokenize_name(name: Column) -> Column:
    """Split a name into lowercase tokens without accents or footnote marks."""
    return F.regexp_extract_all(
        _normalize_name(name), F.lit(f"[{_LETTER_OR_DIGIT}]+"), 0
    )


def type_key(title: Column) -> Column:
    """Trim and uppercase a section title."""
    return F.upper(F.trim(title))
