"""Hadoop FileSystem helpers for operations that the DataFrame API does not provide."""

import io
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

_BYTES_PER_CALL = 1 << 20


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at the location."""
    filesystem, path = _resolve(spark, location)
    return filesystem.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether the location is a single file."""
    filesystem, path = _resolve(spark, location)
    return filesystem.isFile(path)


def qualify_location(spark: SparkSession, location: str) -> str:
    """Return the fully qualified location, as Spark's readers and writers would resolve it."""
    filesystem, path = _resolve(spark, str(location))
    return filesystem.makeQualified(path).toString()


def list_child_names(
    spark: SparkSession, location: str, pattern: str = "*"
) -> list[str]:
    """Return the sorted child names that match a glob; empty if the folder does not exist."""
    filesystem, path = _resolve(spark, location)
    if not filesystem.exists(path):
        return []
    matcher = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    return sorted(
        status.getPath().getName() for status in filesystem.listStatus(path, matcher)
    )


def total_bytes(spark: SparkSession, location: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    filesystem, path = _resolve(spark, location)
    return filesystem.getContentSummary(path).getLength()


@contextmanager
def created(spark: SparkSession, location: str) -> Iterator[io.RawIOBase]:
    """Create a file and yield a binary output stream that accepts writes of any size."""
    filesystem, path = _resolve(spark, location)
    with closing(filesystem.create(path)) as stream:
        yield _Sink(stream)


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file, overwriting any existing content."""
    with created(spark, location) as file:
        file.write(text.encode())


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small text file."""
    filesystem, path = _resolve(spark, location)
    with closing(filesystem.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


class UniqueFolder:
    """A uniquely named folder under ``parent`` that can be safely deleted after use."""

    def __init__(self, spark: SparkSession, parent: str):
        self._spark = spark
        self.location = f"{parent}/{uuid.uuid4().hex}"

    def remove(self) -> None:
        """Recursively delete the folder if it exists."""
        filesystem, path = _resolve(self._spark, self.location)
        filesystem.delete(path, True)


def make_temporary_folder(spark: SparkSession, location: str) -> None:
    """Create a folder that is removed when the application ends. It must not exist yet."""
    filesystem, path = _resolve(spark, location)
    if filesystem.exists(path):
        raise FileExistsError(location)
    filesystem.mkdirs(path)
    filesystem.deleteOnExit(path)


class _Sink(io.RawIOBase):
    def __init__(self, stream):
        self._stream = stream

    def writable(self) -> bool:
        return True

    def write(self, data) -> int:
        view = memoryview(data)
        for start in range(0, len(view), _BYTES_PER_CALL):
            self._stream.write(bytes(view[start : start + _BYTES_PER_CALL]))
        return view.nbytes


def _resolve(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
