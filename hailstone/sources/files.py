"""File utilities for any Hadoop-compatible file system: HDFS, object store or local disk."""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import NamedTuple
from urllib.parse import unquote, urlsplit

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class FileVersion(NamedTuple):
    """Identifies a version of a file by its path, size and modification time."""

    path: str
    size: int
    modified: int


def literal_path(uri: str) -> str:
    """Decode a file URI reported by Spark and escape glob characters so it matches only that file."""
    scheme, host, path, _, _ = urlsplit(uri)
    return f"{scheme}://{host}" + re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(path))


class SharedPath:
    """A path resolved through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI."""
        return self._files.makeQualified(self._path).toUri().toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self._files.getFileStatus(self._path).isDirectory()

    def first_data_file(self) -> FileVersion | None:
        """Return the first non-hidden file at or below this path, without a full listing."""
        return self._first_data_file(self._files.getFileStatus(self._path))

    def names(self) -> list[str]:
        """Return the sorted names of the entries in this directory."""
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def read_bytes(self) -> bytes:
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes())

    def create_text(self, text: str) -> None:
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Create the file atomically by renaming a temporary file. It must not already exist."""
        temp_path = self._new_path(self._path.getParent(), f"_draft-{uuid.uuid4().hex}")
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(bytearray(content))
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(self._path.toString())

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    @contextmanager
    def as_temporary_folder(self) -> Iterator[None]:
        """Create this directory on entry and delete it on exit. It must not already exist."""
        if self.exists():
            raise FileExistsError(self._path.toString())
        self.make_folder()
        try:
            yield
        finally:
            self._files.delete(self._path, True)

    def _first_data_file(self, status: JavaObject) -> FileVersion | None:
        path = status.getPath()
        if status.isFile():
            return FileVersion(
                path.toString(), status.getLen(), status.getModificationTime()
            )
        children = self._files.listStatusIterator(path)
        while children.hasNext():
            child = children.next()
            is_hidden = child.getPath().getName().startswith(("_", "."))
            if not is_hidden and (file := self._first_data_file(child)):
                return file
        return None
