from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm.corpus import reference_token_ids, rows_match
from tests.support import collect_rows
from textlens.llm import queries
from textlens.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from textlens.llm.token_counts import count_tokens, find_single_token_strings
from textlens.llm.tokenizer import Encoder, splits_at_spaces, resolve_tokenizer_path

FRAGMENTS = [
    *" " * 6,
    *"\n\t\x1c\x85\xa0\u2003\u3000\u180e\u200b\u0301aAΣİé1²'.🙂",
    "'s",
    "the",
]
texts = st.lists(
    st.sampled_from([*FRAGMENTS, "<|endoftext|>"]) | st.characters(codec="utf-8")
)


@pytest.fixture(scope="module", params=[BYTE_TOKENIZER, WORD_TOKENIZER])
def name(request):
    return request.param


@pytest.fixture(scope="module")
def encoder(name):
    return Encoder(Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8"))


@settings(max_examples=500, deadline=None)
@given(st.lists(texts.map("".join), min_size=1, max_size=4))
def test_chunked_encoding_matches_reference_tokenizer(name, encoder, batch):
    ids, offsets = encoder.encode(pa.array([text.encode() for text in batch]), end_id=7)
    encoded = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert encoded == [[*reference_token_ids(name, text), 7] for text in batch]


def test_edge_case_token_counts_match_reference_tokenizer(name, awkward, awkward_rows):
    actual = collect_rows(
        count_tokens(awkward, resolve_tokenizer_path(name)), "doc_id", "n_tokens"
    )
    assert rows_match(
        actual,
        [
            (doc_id, len(reference_token_ids(name, text)))
            for doc_id, text in awkward_rows
        ],
    )


def test_single_token_fast_path_excludes_tokens_unreachable_by_merges(
    documents, tmp_path
):
    vocabulary = {
        token: n for n, token in enumerate(["a", "b", "c", "ab", "bc", "abc"])
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, [("a", "b"), ("b", "c"), ("a", "bc")]))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.save(path := str(tmp_path / "tokenizer.json"))
    assert find_single_token_strings(tokenizer) == set(vocabulary) - {"abc"}
    assert collect_rows(count_tokens(documents([(1, "abc bc")]), path), "n_tokens") == [
        (3,)
    ]


def test_text_is_not_chunked_when_tokenizer_merges_across_spaces(documents, tmp_path):
    tokenizer = Tokenizer(models.BPE({"a": 0, " ": 1, "a ": 2}, [("a", " ")]))
    tokenizer.save(path := str(tmp_path / "tokenizer.json"))
    assert not splits_at_spaces(tokenizer)
    assert collect_rows(count_tokens(documents([(1, "a a a")]), path), "n_tokens") == [
        (3,)
    ]


def test_token_counts_report_matches_reference_tokenizer(spark, small_dir, small_rows):
    counts = [len(reference_token_ids(BYTE_TOKENIZER, text)) for _, text in small_rows]
    expected = [
        (doc_id, len(text.encode()), n, n > 512)
        for (doc_id, text), n in zip(small_rows, counts)
    ]
    assert rows_match(
        collect_rows(queries.document_token_counts(spark, small_dir)), expected
    )
