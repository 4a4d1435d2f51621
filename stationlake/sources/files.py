"""Opening files on executors by the paths Spark uses."""

from __future__ import annotations

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Schemes that Hadoop and Arrow name differently.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3", "wasbs": "abfss", "wasb": "abfs"}


def filesystem(uri: str):
    """The Arrow file system and the path in it for a Hadoop path or URI."""
    from pyarrow import fs

    scheme, colon, rest = uri.partition(":")
    if not colon or "/" in scheme:
        return fs.LocalFileSystem(), uri
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(f"{ARROW_SCHEMES.get(scheme, scheme)}:{rest}")


def open_input(uri: str):
    """A readable stream over the bytes of the file at `uri`, whatever its name ends in."""
    system, path = filesystem(uri)
    return system.open_input_stream(path, compression=None)


def open_output(uri: str):
    """A writable stream to a new file at `uri`; missing folders are created."""
    system, path = filesystem(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    return system.open_output_stream(path, compression=None)
