"""Read and write raw n-gram records as text or as SequenceFiles of ``LongWritable`` and ``Text``.

Plain text cannot represent every record: a line feed terminates the record, and a U+FEFF at the
start of a file is read as a byte-order mark. The library therefore writes ``escaped-text``, which
percent-encodes both. External text files are read without unescaping.
"""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit

from textlens.filesystem import Location, partition_folder
from textlens.functions.markup import replace_each
from textlens.sources.queues import file_stream_options
from textlens.sources.stored import empty_table, split_by

_ESCAPES = {"%": "%25", "\n": "%0A", "\ufeff": "%EF%BB%BF"}
_UNESCAPES = {escape: character for character, escape in reversed(_ESCAPES.items())}


def _raw_line(escaped: bool) -> Column:
    return replace_each(col("value"), _UNESCAPES if escaped else {}).alias("raw_line")


def read_ngram_text(spark: SparkSession, path: str, escaped: bool = False) -> DataFrame:
    """Read each line as ``raw_line``, splitting only on line feeds and without trimming."""
    return spark.read.text(path, lineSep="\n").select(_raw_line(escaped))


def read_ngram_sequencefile(spark: SparkSession, path: str) -> DataFrame:
    """Read each SequenceFile value as ``raw_line``, ignoring the keys.

    SequenceFiles have no DataFrame source, and the Python reader would pickle the whole corpus
    to and from Python workers. Calling Spark's Java API keeps the records in the JVM.
    """
    sc = spark.sparkContext
    key_class, text_class = (
        sc._jvm.java.lang.Class.forName(f"org.apache.hadoop.io.{name}")
        for name in ("LongWritable", "Text")
    )
    records = sc._jsc.sequenceFile(path, key_class, text_class, sc.defaultParallelism)
    text_df = DataFrame(
        spark._jsparkSession.createDataFrame(records.values(), text_class), spark
    )
    # Hadoop's Text reuses its buffer, so only the first ``length`` bytes belong to the record.
    line = col("bytes").substr(lit(1), col("length")).cast("string")
    return text_df.select(line.alias("raw_line"))


def read_keyed_sequencefile(spark: SparkSession, path: str) -> DataFrame:
    """Read SequenceFile records as ``record_id, raw_line`` using Spark's typed JVM reader."""
    jvm_spark = spark._jvm.org.apache.spark
    sc = spark.sparkContext
    key_enc = jvm_spark.sql.Encoders.LONG()
    value_enc = jvm_spark.sql.Encoders.STRING()
    rdd = sc._jsc.sc().sequenceFile(
        path,
        sc.defaultMinPartitions,
        key_enc.clsTag(),
        value_enc.clsTag(),
        jvm_spark.WritableConverter.longWritableConverterFn(),
        jvm_spark.WritableConverter.stringWritableConverterFn(),
    )
    ds = spark._jsparkSession.createDataset(
        rdd, jvm_spark.sql.Encoders.tuple(key_enc, value_enc)
    )
    return DataFrame(ds.toDF(), spark).toDF("record_id", "raw_line")


def write_ngram_text(
    lines: DataFrame, path: str, partition_cols: Sequence[str] = ()
) -> None:
    """Write each ``raw_line`` as a line of ``escaped-text``."""
    escaped = replace_each(col("raw_line"), _ESCAPES)
    lines.select(*partition_cols, escaped).write.partitionBy(*partition_cols).text(path)


def write_ngram_sequencefile(
    lines: DataFrame, path: str, compressed: bool = False
) -> None:
    """Write ``record_id`` and ``raw_line`` as key and value, with optional block compression.

    Uses the typed JVM writer because the Python writer would give small ids 32-bit keys and
    large ids 64-bit keys, and a SequenceFile cannot mix key types.
    """
    jvm = lines.sparkSession._jvm
    jvm_spark = jvm.org.apache.spark
    key_enc = jvm_spark.sql.Encoders.LONG()
    value_enc = jvm_spark.sql.Encoders.STRING()
    as_dataset = getattr(lines.select("record_id", "raw_line")._jdf, "as")
    codec = jvm.java.lang.Class.forName("org.apache.hadoop.io.compress.DefaultCodec")
    jvm_spark.rdd.RDD.rddToSequenceFileRDDFunctions(
        as_dataset(jvm_spark.sql.Encoders.tuple(key_enc, value_enc)).rdd(),
        key_enc.clsTag(),
        value_enc.clsTag(),
        jvm_spark.WritableFactory.longWritableFactory(),
        jvm_spark.WritableFactory.stringWritableFactory(),
    ).saveAsSequenceFile(path, jvm.scala.Option.apply(codec if compressed else None))


READERS = {
    "sequencefile": read_ngram_sequencefile,
    "text": read_ngram_text,
    "escaped-text": partial(read_ngram_text, escaped=True),
}


def read_corpora(
    spark: SparkSession, paths: Mapping[str, str], file_format: str
) -> DataFrame:
    """Read ``corpus, raw_line`` rows, given a mapping from language to input directory."""
    reader = READERS[file_format]
    dfs = [
        reader(spark, path).withColumn("corpus", lit(name))
        for name, path in paths.items()
    ]
    empty_df = empty_table(spark, "corpus string, raw_line string")
    return reduce(DataFrame.unionByName, dfs, empty_df)


def write_corpora(
    lines: DataFrame, output_dir: str, file_format: str
) -> dict[str, str]:
    """Export a table of records as ``escaped-text`` or ``sequencefile``, reading it only once.

    Each corpus gets a folder. Returns what ``read_corpora`` takes.
    """
    records_dir = f"{output_dir}/records"
    if file_format == "escaped-text":
        write_ngram_text(lines, records_dir, ["corpus"])
    elif file_format == "sequencefile":
        corpora = split_by(lines.select("corpus", "record_id", "raw_line"), "corpus")
        for name, corpus_df in corpora.items():
            write_ngram_sequencefile(
                corpus_df, partition_folder(records_dir, "corpus", name)
            )
    else:
        raise ValueError(f"records cannot be exported as {file_format!r}")
    return Location(lines.sparkSession, records_dir).partitions()


def write_deliveries(lines: DataFrame, output_dir: str) -> dict[tuple[str, int], str]:
    """Export block-compressed SequenceFiles, with one directory per corpus and ``delivery_no``."""
    delivery_key = concat_ws("_", "corpus", "delivery_no").alias("delivery")
    paths = {}
    for name, df in split_by(
        lines.select(delivery_key, "record_id", "raw_line"), "delivery"
    ).items():
        corpus, _, delivery_no = name.rpartition("_")
        path = paths[corpus, int(delivery_no)] = partition_folder(
            output_dir, "delivery", name
        )
        write_ngram_sequencefile(df, path, compressed=True)
    return paths


def stream_deliveries(
    spark: SparkSession, input_dir: str, escaped: bool = False
) -> DataFrame:
    """Stream records from text files in ``input_dir/delivery_no=<number>/corpus=<language>/``."""
    reader = spark.readStream.schema("value string, delivery_no int, corpus string")
    lines = reader.options(**file_stream_options(spark)).text(input_dir, lineSep="\n")
    # Partition directory names do not distinguish empty strings from nulls.
    return lines.select(_raw_line(escaped), "delivery_no", "corpus").fillna(
        "", ["corpus"]
    )
