"""Basic file operations on any storage accessible to the Spark session."""

from __future__ import annotations

import re
from collections.abc import Iterable
from contextlib import closing

from pyspark.sql import SparkSession


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters so that readers treat ``path`` as a literal path."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class FileSystem:
    """A wrapper for the Hadoop file system at ``location``. Creates but never deletes files."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._files.isFile(self._path(path))

    def glob(self, pattern: str) -> list[str]:
        matches = self._files.globStatus(self._path(pattern)) or []
        return [match.getPath().toString() for match in matches]

    def first_data_file(self, pattern: str) -> str | None:
        """Find a non-empty file that Spark would read at ``pattern``, without a full listing."""

        def search(entries: Iterable) -> str | None:
            for entry in entries:
                path = entry.getPath()
                if path.getName().startswith(("_", ".")):
                    continue
                if entry.isFile() and entry.getLen():
                    return path.toString()
                if entry.isDirectory() and (
                    data_file := search(self._files.listStatus(path))
                ):
                    return data_file
            return None

        return search(self._files.globStatus(self._path(pattern)) or [])

    def rename(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, failing if ``target`` already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._files.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not rename {source} to {target}.")

    def write_text(self, path: str, text: str) -> None:
        """Write ``text`` to a new UTF-8 file, failing if it already exists."""
        self.write_pieces(path, [text.encode()])

    def write_pieces(self, path: str, chunks: Iterable[bytes]) -> None:
        """Stream ``chunks`` to a new file one at a time, failing if it already exists."""
        with closing(self._files.create(self._path(path), False)) as stream:
            for chunk in chunks:
                stream.write(chunk)

    def read_text(self, path: str) -> str:
        with closing(self._files.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def starts_with(self, path: str, prefix: bytes) -> bool:
        with closing(self._files.open(self._path(path))) as stream:
            return bytes(stream.readNBytes(len(prefix))) == prefix
