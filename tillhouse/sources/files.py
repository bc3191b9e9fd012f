"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

LISTING_SCHEMA = "path string, length bigint, modified bigint"


def list_files(spark: SparkSession, location: str) -> DataFrame:
    """List the files Spark would read at a location as ``LISTING_SCHEMA``, without opening them."""
    files = spark.read.format("binaryFile").load(escape_glob(location))
    return files.selectExpr(
        "path", "length", "unix_micros(modificationTime) AS modified"
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat ``path`` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A folder on any storage accessible to Spark: local disk, HDFS or a cloud object store."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.location = location.rstrip("/")
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._file_system = self._path_class(self.location).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, name: str = "") -> bool:
        """Return whether the named entry exists, or the folder itself if ``name`` is omitted."""
        return self._file_system.exists(self._path(name))

    def last_match(self, pattern: str) -> str | None:
        """Return the relative path of the last glob match in sort order, or None if none match."""
        matches = self._file_system.globStatus(self._path(pattern))
        if not matches:
            return None
        segments = matches[len(matches) - 1].getPath().toString().split("/")
        return "/".join(segments[-1 - pattern.count("/") :])

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._file_system.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it.

        Raises:
            FileExistsError: If the file already exists.
        """
        temp_name = f".{uuid.uuid4().hex}.draft"
        stream = self._file_system.create(self._path(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or folder without overwriting the target.

        Raises:
            FileExistsError: If the target already exists.
        """
        source = self._path(name)
        target = self._path(new_name)
        if self._file_system.exists(target) or not self._file_system.rename(
            source, target
        ):
            raise FileExistsError(f"{self.location}/{new_name}")

    def create_for_this_run(self) -> None:
        """Create the folder and mark it for deletion on application exit.

        Raises:
            FileExistsError: If the folder already exists, since this run must not delete it.
        """
        path = self._path_class(self.location)
        if self._file_system.exists(path):
            raise FileExistsError(self.location)
        self._file_system.mkdirs(path)
        self._file_system.deleteOnExit(path)

    def _path(self, name: str):
        return self._path_class(f"{self.location}/{name}")
