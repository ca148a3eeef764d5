import numpy as np
import pytest

import corpus_pipeline
from tests.llm.corpus import library_tokenizer, generate_text, apply_random_edits
from tests.support import collect_rows
from textlens.llm.queries import BYTE_TOKENIZER, SCHEMAS, read_table
from textlens.scratch import materialize

PASSAGE = generate_text("passage", 60)
QUESTION = generate_text("first", 30)
OTHER_QUESTION = generate_text("second", 14)

CLEAN_DOCS = {n: generate_text(n, 30 + 9 * n) for n in range(60)}
# Synthetic low-quality and benchmark-contaminated documents.
LOW_QUALITY_DOCS = {
    n: generate_text(n, 50).replace(" ", "### ") for n in range(100, 120)
}
INJECTED_DOCS = {
    200: CLEAN_DOCS[40],
    201: apply_random_edits(CLEAN_DOCS[41], 0, 2),
    202: f"{generate_text('a', 80)} x {PASSAGE}",
    203: f"{PASSAGE} {generate_text('b', 80)}",
    204: PASSAGE,
    205: f"{generate_text('c', 100)} {QUESTION}",
    206: f"{OTHER_QUESTION} {generate_text('d', 400)}",
}
EXPECTED_DOCS = CLEAN_DOCS | {
    202: f"{generate_text('a', 80)} x ",
    203: generate_text("b", 80),
    206: generate_text("d", 400),
}


@pytest.fixture(scope="module")
def tables(frame, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS
    rows_by_table = {
        "documents": [(n, text, "en", "web", len(text)) for n, text in texts.items()],
        "labels": [
            (n, int(n in CLEAN_DOCS)) for n in CLEAN_DOCS | LOW_QUALITY_DOCS if n % 2
        ],
        "benchmark": [(1, QUESTION), (2, OTHER_QUESTION)],
    }
    for name, rows in rows_by_table.items():
        frame(rows, SCHEMAS[name]).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_removes_only_expected_documents(spark, tables):
    docs = read_table(spark, tables, "documents")
    removed_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs, tables))
        assert output_df.dtypes == docs.dtypes
        assert all(
            len(text) == n_chars
            for text, n_chars in collect_rows(output_df, "text", "n_chars")
        )
        removed_ids.append(
            {
                n
                for (n,) in collect_rows(
                    docs.join(output_df, "doc_id", "anti"), "doc_id"
                )
            }
        )
        docs = output_df
    assert removed_ids == [set(LOW_QUALITY_DOCS), {200, 201}, {204}, {205}]
    assert dict(collect_rows(docs, "doc_id", "text")) == EXPECTED_DOCS


def test_packed_sequences_decode_to_retained_documents(spark, tables):
    pieces = sorted(
        (
            piece["doc_id"],
            piece["start"],
            data[4 * piece["offset"] :][: 4 * piece["length"]],
        )
        for data, sequence_pieces in collect_rows(
            corpus_pipeline.run(spark, tables), "ids", "pieces"
        )
        for piece in sequence_pieces
    )
    ids_by_doc = {}
    for doc_id, _, data in pieces:
        ids_by_doc.setdefault(doc_id, []).extend(np.frombuffer(data, "<u4").tolist())
    decode = library_tokenizer(BYTE_TOKENIZER).decode
    assert {
        doc_id: decode(token_ids[:-1]) for doc_id, token_ids in ids_by_doc.items()
    } == EXPECTED_DOCS


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stage_handles_edge_cases_without_adding_rows(
    spark, tables, awkward, awkward_rows, name, stage
):
    output_rows = collect_rows(stage(spark, awkward, tables))
    assert 0 < len(output_rows) <= len(awkward_rows)
    assert max(len(text or "") for _, text in output_rows) > 100_000
    if name != "quality":
        assert {(0, None), (1, ""), (None, None)} <= set(output_rows)
