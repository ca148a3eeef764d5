"""Map-side word list lookups that avoid a shuffle.

A word list has a unique ``word`` and an integer ``value``. The hash table and the bitmap are both
embedded in the query plan as size-bounded literals, which Spark sends to each executor once.
"""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    from_json,
    getbit,
    lit,
    octet_length,
    pmod,
    shiftright,
    try_element_at,
    when,
)

from textlens.operators.joins import get_table_size
from textlens.settings import BROADCAST_BYTES

# A list is inlined only if it would fit the broadcast limit with every word at this byte length.
_MAX_WORD_LENGTH = 256
_WORDS_PER_BUCKET = 8

_FILTER_BITS_PER_WORD = 32
_MOST_FILTER_BITS = 1 << 25


def build_hash_lookup(words: DataFrame) -> Callable[[Column], Column] | None:
    """Build a hash lookup from a token to its value or null. Return None if the list is too large."""
    max_words = max(BROADCAST_BYTES.of(words.sparkSession) // _MAX_WORD_LENGTH, 0)
    short_word = when(octet_length("word") <= _MAX_WORD_LENGTH, col("word"))
    entries = (
        words.dropna()
        .select(F.hash("word"), short_word, "value")
        .limit(max_words + 1)
        .toArrow()
    )
    if len(entries) > max_words or entries[1].null_count:
        return None
    buckets = [{} for _ in range(len(entries) // _WORDS_PER_BUCKET + 1)]
    for word_hash, word, value in zip(
        *(column.to_pylist() for column in entries.columns)
    ):
        buckets[word_hash % len(buckets)][word] = value
    table = from_json(lit(json.dumps(buckets)), "array<map<string, bigint>>")
    return lambda token: try_element_at(
        table[pmod(F.hash(token), lit(len(buckets)))], token
    )


def build_bitmap_filter(words: DataFrame) -> Callable[[Column], Column]:
    """Build a single-hash Bloom filter predicate: few false positives and no false negatives."""
    num_blocks = (
        min(get_table_size(words).rows * _FILTER_BITS_PER_WORD, _MOST_FILTER_BITS) // 64
        + 1
    )

    def get_block_index(token: Column) -> Column:
        return pmod(shiftright(F.hash(token), 6), lit(num_blocks))

    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), F.hash("word").bitwiseAND(63)
    )
    blocks = dict(
        words.groupBy(get_block_index(col("word"))).agg(bit_or(bit_mask)).collect()
    )
    bitmap_json = json.dumps([blocks.get(i, 0) for i in range(num_blocks)])
    bitmap = from_json(lit(bitmap_json), "array<bigint>")
    return (
        lambda token: getbit(
            bitmap[get_block_index(token)], F.hash(token).bitwiseAND(63)
        )
        == 1
    )
