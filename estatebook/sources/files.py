"""Direct file I/O from tasks, for formats that Spark has no source or sink for.

Locations come from `filesystem.qualify_location`, so executors resolve them the same way as Spark.
"""

import posixpath
import re
import sys
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LOCATION_PATTERN = re.compile(
    r"(?P<scheme>[\w+.-]+):(?://(?P<host>[^/]*))?(?P<path>.*)", re.DOTALL
)

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def locate(location: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a fully qualified location."""
    scheme, host, path = _LOCATION_PATTERN.fullmatch(location).groups("")
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{host}{quote(path)}"
    )


@contextmanager
def create(location: str) -> Iterator[pa.NativeFile]:
    """Open an output stream to a temporary file that is moved to ``location`` on success.

    A failed task leaves at most a hidden file, and each attempt writes to its own temporary file.
    """
    filesystem, path = locate(location)
    folder = posixpath.dirname(path)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    filesystem.move(temp_path, path)
