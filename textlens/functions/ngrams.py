"""Parse and validate raw n-gram records: ``w1 w2<TAB>year<TAB>count[<TAB>...]``."""

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, pmod, split, when

_PAIR_PATTERN = r"\A[^ \t]++ [^ \t][^\t]*+\t"
_YEAR_PATTERN = r"[0-9]{4}\t"
_FIELD_END_PATTERN = r"(?:\t|\z)"


def piece(text: Column, separator: str, index: int) -> Column:
    """Split ``text`` and return field ``index``, counting empty fields; null if out of range."""
    return get(split(text, separator), index)


def is_valid_record(line: Column) -> Column:
    """Check that a line has two words, a year of four ASCII digits and a 64-bit count."""
    # Fast path: up to 18 digits always fit a bigint, so nearly every line needs only one match.
    has_short_count = line.rlike(
        _PAIR_PATTERN + _YEAR_PATTERN + "[0-9]{1,18}+" + _FIELD_END_PATTERN
    )
    is_well_formed = line.rlike(
        _PAIR_PATTERN + _YEAR_PATTERN + "[0-9]++" + _FIELD_END_PATTERN
    )
    return has_short_count | (
        is_well_formed & piece(line, "\t", 2).try_cast("bigint").isNotNull()
    )


def reject_reason(line: Column) -> Column:
    """Return the first validation failure for a line already known to be invalid."""
    return (
        when(~line.rlike(r"\t[^\t]*\t"), "too_few_fields")
        .when(~line.rlike(_PAIR_PATTERN), "bad_pair")
        .when(~line.rlike(_PAIR_PATTERN + _YEAR_PATTERN), "bad_year")
        .otherwise("bad_count")
    )


def year_to_decade(year: Column) -> Column:
    """Round a year down to the start of its decade."""
    return year - pmod(year, lit(10))
