"""File system helpers for accessing Spark paths from Python."""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote, urlparse

from py4j.java_gateway import JavaObject
from pyarrow import NativeFile
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop file system and fully qualified path, using the session's Hadoop configuration."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return fs, fs.makeQualified(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path as Spark resolves it, so it refers to the same location on every node.

    Only Spark knows its ViewFs mount tables, so mounted paths are resolved to their targets. They need not exist yet.
    """
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if hadoop_path.toUri().getScheme() != "viewfs":
        return hadoop_path.toString()
    missing_parts = []
    while not fs.exists(hadoop_path):
        hadoop_path, missing_parts = hadoop_path.getParent(), [
            hadoop_path.getName(),
            *missing_parts,
        ]
    return posixpath.join(fs.resolvePath(hadoop_path).toString(), *missing_parts)


def resolve_arrow_path(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a URI from ``qualify_path``."""
    if not urlparse(uri).scheme:
        raise ValueError(f"{uri!r} names no file system; qualify it first")
    return FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", uri), safe=":/@"))


@contextmanager
def new_file(uri: str) -> Iterator[NativeFile]:
    """Open an output stream to a temporary file that is moved to ``uri`` on success, so task retries are safe."""
    fs, path = resolve_arrow_path(uri)
    parent_dir = posixpath.dirname(path)
    fs.create_dir(parent_dir)
    temp_path = posixpath.join(parent_dir, f".{uuid.uuid4().hex}.part")
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    fs.move(temp_path, path)
