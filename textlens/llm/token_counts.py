"""Exact BPE token counts, skipping merges for pre-tokens known to encode as a single token.

A string can be in the vocabulary without being reachable through the BPE merges, so each vocabulary
string is tokenized once before the job. Pre-tokens verified to encode as one token are counted with
a set lookup; only the rest go through BPE.
"""

import struct

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from textlens.llm.arrays import row_sums
from textlens.llm.documents import text_bytes
from textlens.llm.tasks import kept_for_step, with_computed_columns
from textlens.llm.tokenizer import ChunkCache, broadcast_tokenizer, load_tokenizer


def find_single_token_strings(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the vocabulary strings that the model encodes as a single token in isolation."""
    tokenize = tokenizer.model.tokenize
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    return frozenset(string for string in vocabulary if len(tokenize(string)) == 1)


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_tokens``, the token count of each text under the given ``tokenizers`` file.

    No BOS, EOS or padding tokens are added, and texts are never truncated. A special token that
    appears literally in a text counts as that token. No shuffle is required.

    Null and empty texts have 0 tokens. Document IDs are not read, so they may be null or
    duplicated, and duplicate rows get equal counts. Empty input returns an empty result. Other
    columns are preserved, except that an existing ``n_tokens`` column is replaced.
    """
    spark = docs.sparkSession
    definition = broadcast_tokenizer(spark, tokenizer_path)
    single_token_strings = spark.sparkContext.broadcast(
        find_single_token_strings(load_tokenizer(definition.value))
    )

    def count_block_tokens(texts: pa.Array) -> list[np.ndarray]:
        chunk_counts, offsets = _get_worker_cache(
            definition.value, single_token_strings.value
        ).values(texts)
        return [row_sums(chunk_counts.astype(np.int64), offsets)]

    return with_computed_columns(
        docs, count_block_tokens, "n_tokens long", text_bytes()
    )


@kept_for_step
def _get_worker_cache(definition: str, proven: frozenset[str]) -> ChunkCache:
    tokenizer = load_tokenizer(definition)
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer
    tokenize = tokenizer.model.tokenize

    def count_chunk_tokens(chunk: str) -> int:
        normalized = chunk if normalizer is None else normalizer.normalize_str(chunk)
        for added_token in added_tokens:
            # Added tokens are extracted before pre-tokenization; defer to the library's rules.
            if added_token in chunk or added_token in normalized:
                return len(tokenizer.encode(chunk, add_special_tokens=False))
        pre_tokens = (
            [(normalized, None)]
            if pre_tokenizer is None
            else pre_tokenizer.pre_tokenize_str(normalized)
        )
        return sum(
            [
                1 if pre_token in proven else len(tokenize(pre_token))
                for pre_token, _ in pre_tokens
            ]
        )

    return ChunkCache(
        tokenizer,
        lambda chunks: [
            struct.pack("I", count_chunk_tokens(chunk)) for chunk in chunks
        ],
    )
