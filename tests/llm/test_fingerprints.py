import numpy as np
import pytest
from pyspark.sql.functions import xxhash64

from tests.llm.corpus import generate_text, get_shingles, apply_random_edits
from tests.support import collect_rows
from textlens.llm.fingerprints import Fingerprinter, with_fingerprints


def compute_estimation_errors(frame, pairs, fingerprinter):
    pairs_df = frame(pairs, "a string, b string")
    similarity = fingerprinter.likeness(
        *(fingerprinter.fingerprint(pairs_df[side]) for side in "ab")
    )
    errors = []
    for a, b, estimate in collect_rows(pairs_df, "a", "b", similarity):
        left = get_shingles(a, 5)
        right = get_shingles(b, 5)
        errors.append(estimate - len(left & right) / len(left | right))
    return np.array(errors)


@pytest.mark.parametrize("bits", [1, 4, 16])
def test_jaccard_estimate_is_unbiased(frame, bits):
    pairs = [
        (generate_text(n, 600), apply_random_edits(generate_text(n, 600), n, n))
        for n in range(1, 80)
    ]
    errors = compute_estimation_errors(frame, pairs, Fingerprinter(bits=bits))
    assert abs(errors.mean()) < 0.02
    assert errors.std() < 0.07


@pytest.mark.parametrize("n_words", [6, 12, 60])
def test_densification_keeps_short_text_estimates_unbiased(frame, n_words):
    pairs = [
        (generate_text(n, n_words), generate_text(n, n_words * 3 // 2))
        for n in range(80)
    ]
    errors = compute_estimation_errors(frame, pairs, Fingerprinter())
    assert abs(errors.mean()) < 0.02
    assert errors.std() < 0.07


def test_unrelated_texts_have_near_zero_similarity(frame):
    pairs = [
        (generate_text(n, 300), generate_text(f"other {n}", 5 * n))
        for n in range(1, 60)
    ]
    errors = compute_estimation_errors(frame, pairs, Fingerprinter())
    assert 0 <= errors.min() and errors.mean() < 0.02


def test_non_empty_bins_store_low_bits_of_min_hash(frame, documents):
    words = generate_text(1, 200).split()
    shingles_df = frame([(words[i : i + 5],) for i in range(196)], "run array<string>")
    min_hashes = {}
    for (hash_value,) in sorted(
        collect_rows(shingles_df, xxhash64("run")), reverse=True
    ):
        min_hashes[(hash_value >> 56) + 128] = hash_value
    ((fingerprint,),) = collect_rows(
        with_fingerprints(documents([(1, " ".join(words))])), "fingerprint"
    )
    assert len(fingerprint) == 256
    assert all(
        int(fingerprint[i], 16) == hash_value & 15
        for i, hash_value in min_hashes.items()
    )


def test_every_text_has_a_deterministic_fingerprint(awkward):
    fingerprints = {}
    for text, fingerprint in collect_rows(
        with_fingerprints(awkward), "text", "fingerprint"
    ):
        assert len(fingerprint) == 256
        assert fingerprints.setdefault(text, fingerprint) == fingerprint
    assert (
        fingerprints[None]
        == fingerprints[""]
        != fingerprints["one"]
        == fingerprints["One"]
    )


def test_plan_has_no_python_udfs_or_shuffles(spark, small_dir):
    result_df = with_fingerprints(spark.read.parquet(f"{small_dir}/documents.parquet"))
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Exchange"))
