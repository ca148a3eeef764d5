"""Convert raw n-gram records or archive rows to typed rows of ``w1, w2, decade, occurrences``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from textlens.functions.ngrams import (
    is_valid_record,
    piece,
    reject_reason,
    year_to_decade,
)


def parse_ngram_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``raw_line`` into ``ngram, pub_year, occurrences``, dropping invalid lines."""
    line = col("raw_line")
    fields = {
        "ngram": piece(line, "\t", 0),
        "pub_year": piece(line, "\t", 1).try_cast("int"),
        "occurrences": piece(line, "\t", 2).try_cast("bigint"),
    }
    return lines.filter(is_valid_record(line)).withColumns(fields).drop("raw_line")


def split_bigram(ngrams: DataFrame) -> DataFrame:
    """Replace the ``ngram`` column with its first two words, ``w1`` and ``w2``."""
    words = {"w1": piece(col("ngram"), " ", 0), "w2": piece(col("ngram"), " ", 1)}
    return ngrams.withColumns(words).drop("ngram")


def parse_valid_ngrams(lines: DataFrame) -> DataFrame:
    """Return one typed row per valid ``raw_line``, preserving all other columns."""
    return _with_decade(split_bigram(parse_ngram_lines(lines)))


def rejected_ngrams(lines: DataFrame) -> DataFrame:
    """Return the lines that ``parse_valid_ngrams`` drops, each with its rejection ``reason``."""
    line = col("raw_line")
    return lines.filter(~is_valid_record(line)).withColumn(
        "reason", reject_reason(line)
    )


def filter_valid_ngrams(archive: DataFrame) -> DataFrame:
    """Keep archive rows with two words, a four-digit year and a non-negative count."""
    return _with_decade(
        archive.filter(
            (col("w1") != "")
            & (col("w2") != "")
            & col("pub_year").between(1000, 9999)
            & (col("occurrences") >= 0)
        )
    )


def _with_decade(ngrams: DataFrame) -> DataFrame:
    return ngrams.withColumn("decade", year_to_decade(col("pub_year")))
