"""Small metadata operations on any Hadoop-compatible file system.

Data is always read and written through Spark. This module only handles marker files,
manifests and folder names.
"""

import json
import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import SparkSession

# The characters that Spark percent-escapes in the name of a partition folder.
_ESCAPED_IN_FOLDER_NAMES = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
_EMPTY_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def partition_name(column: str, value: object) -> str:
    """Return the Hive-style ``column=value`` folder name, escaping the value as Spark does."""
    escaped = _ESCAPED_IN_FOLDER_NAMES.sub(
        lambda match: f"%{ord(match[0]):02X}", str(value)
    )
    return f"{column}={escaped or _EMPTY_PARTITION_VALUE}"


def partition_folder(parent: str, column: str, value: object) -> str:
    return f"{parent}/{partition_name(column, value)}"


class Location:
    """A file or folder, accessed through the Hadoop configuration of a Spark session."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._spark = spark
        self._handle = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, which resolves identically on every node."""
        return self._fs.makeQualified(self._handle).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._handle)

    def children(self) -> list[str]:
        """Return the sorted names in this folder, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._handle)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def partitions(self) -> dict[str, str]:
        """Return the partition paths under this folder, keyed by unescaped partition value."""
        values = {name: unquote(name.partition("=")[2]) for name in self.children()}
        return {
            "" if value == _EMPTY_PARTITION_VALUE else value: f"{self.path}/{name}"
            for name, value in values.items()
        }

    def make_folder(self) -> None:
        self._fs.mkdirs(self._handle)

    def move_to(self, path: str) -> None:
        """Rename this file or folder to a path that must not exist yet."""
        target = Location(self._spark, path)
        if target.exists():
            raise FileExistsError(path)
        if not self._fs.rename(self._handle, target._handle):
            raise OSError(f"could not move {self.path} to {path}")

    def read_json(self) -> Any:
        stream = self._fs.open(self._handle)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, content: Any) -> None:
        self.create(json.dumps(content, indent=1).encode())

    def create(self, content: bytes) -> None:
        """Create this file atomically, so that readers never see a partial write."""
        temp_file = Location(
            self._spark, f"{self._handle.getParent().toString()}/_{uuid4().hex}"
        )
        stream = self._fs.create(temp_file._handle, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self.path)


class ManagedFolder(Location):
    """A folder with a unique random name. The library never deletes any other kind of folder."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")

    def remove(self) -> None:
        self._fs.delete(self._handle, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._handle)


@contextmanager
def listing_in_bulk(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap partition discovery at a few tasks per core instead of one per folder.

    An explicit session setting is left unchanged.
    """
    is_unset = spark.conf.get(_LISTING_PARALLELISM_KEY, None) is None
    if is_unset:
        spark.conf.set(
            _LISTING_PARALLELISM_KEY, 4 * spark.sparkContext.defaultParallelism
        )
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(_LISTING_PARALLELISM_KEY)
