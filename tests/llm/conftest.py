import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import make_edge_case_documents


@pytest.fixture(scope="session")
def documents(frame):
    """Return a factory that builds a documents DataFrame from ``(doc_id, text)`` tuples."""
    return lambda rows: frame(rows, "doc_id long, text string")


@pytest.fixture(scope="session")
def awkward_rows():
    return make_edge_case_documents()


@pytest.fixture(scope="session")
def awkward(documents, awkward_rows):
    return documents(awkward_rows)


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small_rows(small_dir):
    table = pq.read_table(f"{small_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
