import os
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.awkward import GAZETTEER, LEXICON, write_edge_case_tables
from tests.support import LARGE_DATA_CONF, settings
from textlens.models.annotator import Annotator
from textlens.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.driver.memory": "6g",
            "spark.log.level": "ERROR",
            "spark.ui.showConsoleProgress": "false",
        },
    )


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds small DataFrames from tuples, avoiding Python worker startup."""

    def create_df(rows, schema):
        struct_type = StructType.fromDDL(schema)
        records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
        )

    return create_df


@pytest.fixture
def large_data_plans(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(params=["broadcast", "salted"])
def either_plan(request):
    if request.param == "salted":
        request.getfixturevalue("large_data_plans")


@pytest.fixture(scope="session")
def records(frame):
    """Return a factory that builds a DataFrame of raw n-gram lines for a single corpus."""
    return lambda lines: frame(
        [("eng", line) for line in lines], "corpus string, raw_line string"
    )


@pytest.fixture(scope="session")
def stop_words(frame):
    return frame([("the",), ("of",)], "word string")


@pytest.fixture(scope="session")
def annotator(frame):
    lexicon = frame(LEXICON.items(), "word string, weight int")
    return Annotator(
        lexicon, frame(GAZETTEER.items(), "word string, entity_type string")
    )
