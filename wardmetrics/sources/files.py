"""File utilities for any Hadoop-compatible file system (HDFS, object stores, local)."""

import json
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import Any

from pyspark.sql import SparkSession


def _locate(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or folder exists."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _locate(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Concatenate the paths in the JVM to avoid several Py4J calls per entry.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
    return sorted(path.rpartition("/")[2] for path in listing.splitlines())


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    fs, hadoop_path = _locate(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(bytes(stream.readAllBytes()))


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a JSON document to a single file, overwriting any existing file."""
    content = json.dumps(document, indent=2, allow_nan=False) + "\n"
    fs, hadoop_path = _locate(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(content.encode())


def publish_json(spark: SparkSession, path: str, document: Any) -> None:
    """Atomically create a JSON file. The path must not already exist."""
    fs, hadoop_path = _locate(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}")
    write_json(spark, temp_path.toString(), document)
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"Another writer has published {path}")


def copy_file(spark: SparkSession, source: str, destination: str) -> None:
    """Copy a file, overwriting the destination if it exists."""
    source_fs, source_path = _locate(spark, source)
    destination_fs, destination_path = _locate(spark, destination)
    with (
        closing(source_fs.open(source_path)) as reader,
        closing(destination_fs.create(destination_path, True)) as writer,
    ):
        reader.transferTo(writer)


def commit_table_folder(spark: SparkSession, folder: str, destination: str) -> None:
    """Add a ``_SUCCESS`` marker to a fully written folder and move it to a new path."""
    fs, hadoop_path = _locate(spark, folder)
    fs.create(hadoop_path.suffix("/_SUCCESS"), True).close()
    if not fs.rename(hadoop_path, _locate(spark, destination)[1]):
        raise OSError(f"Could not move {folder} to {destination}")


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder that is deleted when the Spark application exits."""
    folder = f"{parent}/{prefix}_{uuid.uuid4().hex}"
    fs, hadoop_path = _locate(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder. Use only on folders the caller created during this run."""
    fs, hadoop_path = _locate(spark, folder)
    fs.delete(hadoop_path, True)
    fs.cancelDeleteOnExit(hadoop_path)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Create a uniquely named folder and delete it when the context exits."""
    folder = make_temporary_folder(spark, parent, prefix)
    try:
        yield folder
    finally:
        remove_own_folder(spark, folder)
