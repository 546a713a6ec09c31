"""Directory operations and small control files on any file system supported by Spark."""

from __future__ import annotations

import re
import uuid
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Storage:
    """Wrapper around the Hadoop FileSystem API, using the session's configuration plus `options`."""

    def __init__(self, spark: SparkSession, options: Mapping[str, str] | None = None):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()
        for name, value in (options or {}).items():
            self._configuration.set(name, value)
        self._made: set[str] = set()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at `path`."""
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        fs, hadoop_path = self._resolve(directory)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        fs, hadoop_path = self._resolve(path)
        if not fs.isFile(hadoop_path):
            raise FileNotFoundError(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically by writing to a staging path and renaming it."""
        staging_path = staging_path_for(path)
        fs, hadoop_path = self._resolve(staging_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        self.move(staging_path, path)

    def move(self, source: str, destination: str) -> None:
        """Rename a file or directory. Fails if the destination exists."""
        fs, hadoop_path = self._resolve(destination)
        if fs.exists(hadoop_path):
            raise FileExistsError(f"{destination} already exists")
        if not fs.exists(hadoop_path.getParent()):
            fs.mkdirs(hadoop_path.getParent())
        if not fs.rename(self._path_class(source), hadoop_path):
            raise OSError(f"could not rename {source} to {destination}")

    def make_folder(self, parent: str, prefix: str = "") -> str:
        """Create a uniquely named directory. An instance only ever deletes directories it created this way."""
        directory = f"{parent}/{prefix}{uuid.uuid4().hex}"
        fs, hadoop_path = self._resolve(directory)
        fs.mkdirs(hadoop_path)
        self._made.add(directory)
        return directory

    def remove_own_folders(self, keep: Collection[str]) -> None:
        """Delete the directories created by this instance, except those in `keep`."""
        for directory in self._made - set(keep):
            self._remove_own(directory)

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Yield a uniquely named temporary directory and delete it on exit."""
        directory = self.make_folder(parent, "temporary-")
        try:
            yield directory
        finally:
            self._remove_own(directory)

    def _remove_own(self, directory: str) -> None:
        self._made.remove(directory)
        fs, hadoop_path = self._resolve(directory)
        fs.delete(hadoop_path, True)

    def _resolve(self, path: str):
        hadoop_path = self._path_class(path)
        fs = hadoop_path.getFileSystem(self._configuration)
        return fs, fs.makeQualified(hadoop_path)


def staging_path_for(path: str) -> str:
    """Return a unique sibling of `path`, ignored by Spark's readers, for staging output before a rename."""
    parent, separator, _ = path.rstrip("/").rpartition("/")
    return f"{parent}{separator}_draft-{uuid.uuid4().hex}"
