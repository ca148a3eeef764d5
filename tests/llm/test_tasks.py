"""Tests for state cached between tasks in a reused Python worker."""

import weakref
from pathlib import Path
from unittest import mock

from textlens.llm.queries import BYTE_TOKENIZER
from textlens.llm.tasks import map_partitions
from textlens.llm.tokenizer import resolve_tokenizer_path, worker_encoder


def test_worker_encoder_cache_is_scoped_to_one_step(spark):
    tokenizer_json = Path(resolve_tokenizer_path(BYTE_TOKENIZER)).read_text(
        encoding="utf-8"
    )
    encoder_refs = []

    def encode(batches):
        encoder_refs.append(weakref.ref(worker_encoder(tokenizer_json)))
        return batches

    def run_in_process(partition_fn, num_tasks):
        mock_df = mock.Mock(sparkSession=spark)
        map_partitions(mock_df, partition_fn, "n long")
        for _ in range(num_tasks):
            list(mock_df.mapInArrow.call_args.args[0]([]))

    run_in_process(encode, num_tasks=2)
    assert encoder_refs[0]() is encoder_refs[1]() is not None
    run_in_process(iter, num_tasks=1)
    assert encoder_refs[0]() is None
