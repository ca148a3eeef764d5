"""Tests for importing externally written SequenceFiles. All records are synthetic."""

from decimal import Decimal
from pathlib import Path

import pytest

from tests.support import crash_at, collect_rows
from textlens.filesystem import Location
from textlens.plans.corpus_import import CorpusImport
from textlens.sources.ngram_files import read_ngram_sequencefile

INT64_MAX = 2**63 - 1
LINES = [
    f"\ufeffa b\t1990\t{INT64_MAX}",
    f"a b\t2001\t{INT64_MAX}",
    "a b\t2002\t1",
    "two\nlines",
    "",
]
EXPECTED_STATS = (
    5,
    len("".join(LINES).encode()),
    3,
    2,
    2,
    Decimal(2 * INT64_MAX + 1),
    1990,
    2002,
)


@pytest.fixture
def ship(spark, tmp_path):
    """Return a function that writes ``LINES`` to a SequenceFile using Hadoop's writer."""

    def write_sequencefile(
        directory: str, compression: str, filename: str = "data"
    ) -> Path:
        hadoop = spark._jvm.org.apache.hadoop
        path = tmp_path / directory / filename
        hadoop_conf = spark._jsc.hadoopConfiguration()
        writer = hadoop.io.SequenceFile.createWriter(
            hadoop.fs.FileSystem.getLocal(hadoop_conf).getRaw(),
            hadoop_conf,
            hadoop.fs.Path(str(path)),
            hadoop.io.LongWritable().getClass(),
            hadoop.io.Text().getClass(),
            hadoop.io.SequenceFile.CompressionType.valueOf(compression),
        )
        for key, line in enumerate(LINES):
            writer.append(hadoop.io.LongWritable(key), hadoop.io.Text(line))
        writer.close()
        return path

    return write_sequencefile


def test_import_is_lossless_and_idempotent_for_all_compression_types(
    spark, ship, tmp_path
):
    compression_types = ["NONE", "RECORD", "BLOCK"]
    deliveries = {
        ("eng", n): str(ship(name, name).parent)
        for n, name in enumerate(compression_types)
    }
    for directory in deliveries.values():
        assert [
            line for (line,) in collect_rows(read_ngram_sequencefile(spark, directory))
        ] == LINES

    importer = CorpusImport(spark, str(tmp_path / "corpus"))
    importer.load({("eng", 0): deliveries["eng", 0]})
    with crash_at(Location, "create_json"):
        importer.load(deliveries)
    assert importer.ngrams().count() == 3
    for _ in range(2):
        importer.load(deliveries)
    assert sorted(collect_rows(importer.report())) == [
        (*delivery, *EXPECTED_STATS) for delivery in deliveries
    ]
    assert importer.ngrams().count() == 9
    assert set(collect_rows(importer.rejects(), "record_id", "raw_line")) == {
        (3, LINES[3]),
        (4, ""),
    }


@pytest.mark.parametrize(
    "old, new", [(b"DefaultCodec", b"UnknownCodec"), (b"SEQ", b"???")]
)
def test_corrupt_file_fails_only_its_own_delivery(spark, ship, tmp_path, old, new):
    ship("bad", "BLOCK", "intact")
    # Deliberately corrupt the file header.
    corrupt_file = ship("bad", "BLOCK", "spoiled")
    corrupt_file.write_bytes(corrupt_file.read_bytes().replace(old, new, 1))
    importer = CorpusImport(spark, str(tmp_path / "corpus"))
    with pytest.raises(OSError, match="bad/spoiled"):
        importer.load(
            {
                ("eng", 1): str(corrupt_file.parent),
                ("eng", 2): str(ship("good", "NONE").parent),
            }
        )
    assert collect_rows(importer.report()) == [("eng", 2, *EXPECTED_STATS)]
    assert set(collect_rows(importer.ngrams(), "delivery_no")) == {(2,)}
