"""File and directory operations missing from the DataFrame API, for any Hadoop file system."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly inside ``folder``, or an empty list if it doesn't exist."""
    file_system, hadoop_path = _resolve_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    # Concatenate the paths in the JVM to avoid one Py4J call per entry.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.listStatus(hadoop_path)
    )
    listing = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
    return sorted(path.rpartition("/")[2] for path in listing.splitlines())


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and its parent directories, unless the file already exists."""
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.createNewFile(hadoop_path)


def write_line(spark: SparkSession, path: str, line: str) -> None:
    """Create a file containing one line of ASCII text."""
    file_system, hadoop_path = _resolve_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.writeBytes(f"{line}\n")


def read_line(spark: SparkSession, path: str) -> str:
    """Read the line written by :func:`write_line`."""
    file_system, hadoop_path = _resolve_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readLine()


class OwnFolder:
    """A uniquely named directory owned by this run. A run may only delete directories it owns."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"

    def create(self) -> "OwnFolder":
        file_system, hadoop_path = _resolve_path(self._spark, self.path)
        file_system.mkdirs(hadoop_path)
        return self

    def remove(self) -> None:
        file_system, hadoop_path = _resolve_path(self._spark, self.path)
        file_system.delete(hadoop_path, True)


def create_temp_dir(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named directory in ``parent`` that is deleted on application exit."""
    folder = OwnFolder(spark, parent, prefix).create().path
    file_system, hadoop_path = _resolve_path(spark, folder)
    file_system.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def folder_for_block(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Create a uniquely named directory in ``parent`` that is deleted when the context exits."""
    folder = OwnFolder(spark, parent, prefix).create()
    try:
        yield folder.path
    finally:
        folder.remove()
