"""Sentence splitting and tokenization."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    concat_ws,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    transform,
)

WHITE_SPACE = " \t\r\n"
SENTENCE_BOUNDARY_PATTERN = f"(?<=[.!?])[{WHITE_SPACE}]+"

# The ASCII ranges are only a fast path: they skip the Unicode lookups for most characters.
LETTER_PATTERN = r"[a-zA-Z\p{L}\p{M}]"
TOKEN_PATTERN = f"{LETTER_PATTERN}+"

_BLANK = f"[{WHITE_SPACE}]"
_INK = f"[^{WHITE_SPACE}]"
_FIRST_SENTENCE_PATTERN = (
    rf"(?s)(?={_INK}).*?(?:[.!?](?={_BLANK})|{_INK}(?={_BLANK}*+\z))"
)


def is_non_blank(text: Column) -> Column:
    """Check whether the text contains a non-whitespace character; null for null input."""
    return text.rlike(_INK)


def sentences(text: Column) -> Column:
    """Split non-blank text into trimmed sentences where whitespace follows one of ``.!?``.

    Abbreviations are not recognised, so ``Dr. X`` is split while ``3.5`` is not.
    """
    return split(btrim(text, lit(WHITE_SPACE)), SENTENCE_BOUNDARY_PATTERN)


def first_sentence(text: Column) -> Column:
    """Extract the first element of ``sentences`` without splitting the rest of the text."""
    return regexp_extract(text, _FIRST_SENTENCE_PATTERN, 0)


def tokens(text: Column) -> Column:
    """Extract maximal runs of letters and combining marks in any script, preserving case."""
    return regexp_extract_all(text, lit(TOKEN_PATTERN), 0)


def lower_tokens(text: Column) -> Column:
    """Tokenize the text and lowercase each token.

    Tokenization comes first because the lowercase form of a Greek sigma depends on its context.
    """
    return transform(tokens(text), lambda token: lower(token))


def lower_pairs(sentence: Column) -> Column:
    """Return the bigrams of ``lower_tokens``, joined by a space (tokens never contain one)."""

    def build_bigrams(words: Column) -> Column:
        next_words = F.slice(words, 2, size(words))
        return transform(next_words, lambda word, i: concat_ws(" ", words[i], word))

    # Bind the tokens to a lambda argument so they are evaluated once, not on every reference.
    return transform(array(lower_tokens(sentence)), build_bigrams)[0]
