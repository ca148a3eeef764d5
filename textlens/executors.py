"""Helpers for shipping this package to executors and accessing filesystems from Python workers."""

import io
import re
from pathlib import Path
from weakref import WeakSet
from zipfile import ZipFile

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import SparkContext
from pyspark.sql import SparkSession

from textlens.filesystem import Location, ManagedFolder
from textlens.scratch import get_checkpoint_dir

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Zip this package and distribute it to executors, once per SparkContext.

    Skipped if the package was imported from a zip file, since executors already have it.
    """
    package_dir = Path(__file__).parent
    if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.write(source_file, source_file.relative_to(package_dir.parent))
    staging_dir = ManagedFolder(spark, get_checkpoint_dir(spark), "library")
    zip_location = Location(spark, f"{staging_dir.path}/{staging_dir.name}.zip")
    zip_location.create(buffer.getvalue())
    staging_dir.remove_at_exit()
    spark.sparkContext.addPyFile(zip_location.qualified())
    _shipped_contexts.add(spark.sparkContext)


def resolve_arrow_path(uri: str) -> tuple[FileSystem, str]:
    """Return the PyArrow filesystem and path for a URI from ``Location.qualified``."""
    scheme, host, path = re.fullmatch(r"(?s)([^:]+):(?://([^/]*))?(.*)", uri).groups("")
    if scheme == "file":
        return LocalFileSystem(), path
    filesystem, root = FileSystem.from_uri(
        f"{re.sub('^s3[an]$', 's3', scheme)}://{host}/"
    )
    return filesystem, root.rstrip("/") + path


def arrow_reaches(uri: str) -> bool:
    """Return whether PyArrow can resolve a filesystem for a URI from ``Location.qualified``."""
    try:
        resolve_arrow_path(uri)
    except (pa.ArrowException, OSError):
        return False
    return True
