import math
from collections import Counter, defaultdict
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import generate_text
from tests.support import assert_same_rows, collect_rows
from textlens.llm import language, queries
from textlens.llm.language import identify_language, train_language_model

ORDER = 3
TRAINING_ROWS = [
    (generate_text(1, 300), "xx"),
    (generate_text(2, 40), "xx"),
    (generate_text(2, 40), "xx"),
    ("abracadabra cadabra abra bar", "yy"),
    ("", "yy"),
    (None, "zz"),
    ("never learned", None),
]


def reference_code_length(training, text):
    """Compute the code length in bits using a naive implementation of PPM-C with exclusion."""

    def get_contexts(data, i):
        padded = (None,) * ORDER + tuple(data)
        return [padded[i + ORDER - n : i + ORDER] for n in range(ORDER, -1, -1)]

    counts_by_context = defaultdict(Counter)
    for data in training:
        for i, byte in enumerate(data):
            for context in get_contexts(data, i):
                counts_by_context[context][byte] += 1
    bits = 0
    for i, byte in enumerate(text):
        excluded = set()
        for counts in filter(None, map(counts_by_context.get, get_contexts(text, i))):
            total = sum(
                n for symbol, n in counts.items() if symbol not in excluded
            ) + len(counts)
            bits -= math.log2((counts[byte] or len(counts)) / total)
            if counts[byte]:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def training(frame):
    return frame(TRAINING_ROWS, "text string, lang string")


@pytest.fixture(scope="module")
def model(training):
    return train_language_model(training, ORDER)


@pytest.fixture(scope="module", params=[10**6, 300], ids=["whole", "sharded"])
def shards(model, request):
    model_shards = list(model.shards(request.param))
    assert (len(model_shards) > 1) == (request.param == 300)
    return model_shards


def code_lengths(shards, texts):
    return sum(shard.code_lengths(pa.array(texts)) for shard in shards)


@pytest.mark.parametrize("stretch", [1 << 21, 7, 2])
def test_code_lengths_match_reference_implementation(shards, stretch):
    texts = [
        generate_text(3, 30).encode(),
        b"",
        b"abracadabra",
        "cab \x00 漢".encode(),
        b"a",
        b"",
    ]
    corpora = [
        [text.encode() for text, lang in TRAINING_ROWS if lang == name]
        for name in ("xx", "yy")
    ]
    assert all(list(shard.trees) == ["xx", "yy"] for shard in shards)
    with mock.patch.object(language, "_BYTES_AT_ONCE", stretch):
        actual = code_lengths(shards, texts)
    assert np.allclose(
        actual,
        [[reference_code_length(corpus, text) for corpus in corpora] for text in texts],
    )


def test_next_byte_probabilities_sum_to_one(shards):
    for prefix in (b"", b"kalo", b"abra", b"qq"):
        bits = code_lengths(
            shards, [prefix, *(prefix + bytes([n]) for n in range(256))]
        )
        assert np.allclose(np.exp2(bits[0] - bits[1:]).sum(axis=0), 1)


def test_shards_have_bounded_size_and_cover_all_ngrams(model):
    shard_grams = [
        {
            (lang, gram)
            for lang, tree in shard.trees.items()
            for gram in tree.grams.tolist()
        }
        for shard in model.shards(300)
    ]
    shared_grams = set.intersection(*shard_grams)
    all_grams = set.union(*shard_grams)
    assert all_grams == set(collect_rows(model.counts, "lang", "gram"))
    branch_sizes = Counter(
        (gram >> 9) % (1 << 18) for _, gram in all_grams - shared_grams
    )
    assert all(
        len(grams - shared_grams) <= 300 + max(branch_sizes.values())
        for grams in shard_grams
    )


def test_sharded_model_matches_single_broadcast_model(model, awkward):
    columns = "doc_id", "lang_pred", "score", "bits_per_byte"
    with mock.patch.object(
        language, "_stored_bits", wraps=language._stored_bits
    ) as spy:
        sharded_df = identify_language(
            awkward, model, shard_grams=model.counts.count() // 4
        )
    assert spy.call_count >= 2
    unsharded_df = identify_language(awkward, model)
    assert sharded_df.columns == unsharded_df.columns
    assert_same_rows(
        collect_rows(sharded_df, *columns), collect_rows(unsharded_df, *columns)
    )


def test_only_texts_without_letters_are_undetermined(model, awkward):
    predictions_df = identify_language(awkward, model)
    for text, predicted, score in collect_rows(
        predictions_df, "text", "lang_pred", "score"
    ):
        if any(map(str.isalpha, text or "")):
            assert predicted in ("xx", "yy") and 0.5 <= score <= 1
        else:
            assert (predicted, score) == ("und", 0)


def test_ties_are_broken_alphabetically(frame):
    docs = frame([("same", "b"), ("same", "a")], "text string, lang string")
    predictions_df = identify_language(docs, train_language_model(docs))
    assert collect_rows(predictions_df, "lang_pred", "score") == [("a", 0.5)] * 2


def test_empty_model_predicts_undetermined(training, awkward):
    predictions_df = identify_language(awkward, train_language_model(training.limit(0)))
    assert set(collect_rows(predictions_df, "lang_pred", "score")) == {("und", 0)}


def test_held_out_accuracy_meets_threshold(spark, sample_dir):
    truth_df = queries.read_table(spark, sample_dir, "documents")
    predictions_df = (
        queries.document_languages(spark, sample_dir)
        .filter("held_out")
        .join(truth_df, "doc_id")
    )
    correct = [
        predicted == lang
        for predicted, lang in collect_rows(predictions_df, "lang_pred", "lang")
    ]
    assert len(correct) > 250 and np.mean(correct) >= 0.98
