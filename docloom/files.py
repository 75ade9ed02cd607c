"""Utilities for small files on the cluster's shared file system: HDFS, an object store or a local disk."""

import json
import re
import uuid
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class SharedPath:
    """A path resolved using the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, for readers that do not know the session's default file system."""
        return (
            self._file_system.makeQualified(self._hadoop_path).toUri().toASCIIString()
        )

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def names(self) -> list[str]:
        """List this directory's entry names in one bulk fetch. Return an empty list if it does not exist."""
        if not self.exists():
            return []
        jvm = self.spark._jvm
        statuses = self._file_system.listStatus(self._hadoop_path)
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = getattr(jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )[1:-1]
        return f",{joined_paths}".split(
            f",{self._file_system.makeQualified(self._hadoop_path).toString()}/"
        )[1:]

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def read_text(self) -> str:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8", errors="replace")
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create the file atomically by renaming a temporary file. Raise ``FileExistsError`` if it exists."""
        parent_dir, _, name = self.path.rpartition("/")
        temp_path = SharedPath(
            self.spark, f"{parent_dir}/.{name}.{uuid.uuid4().hex}"
        )._hadoop_path
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        if self.exists() or not self._file_system.rename(temp_path, self._hadoop_path):
            self._file_system.delete(temp_path, False)
            raise FileExistsError(f"{self.path} was written by another job")


class UniqueDirectory:
    """A uniquely named directory under ``parent``. The current run owns it and can safely delete it."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = ""):
        self.name = f"{prefix}{uuid.uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"
        self._shared = SharedPath(spark, self.path)

    def hand_over(self, name: str, destination_dir: str) -> None:
        """Move the entry ``name``, if it exists, from this directory to ``destination_dir``."""
        src, dst = (
            SharedPath(self._shared.spark, f"{directory}/{name}")
            for directory in (self.path, destination_dir)
        )
        if src.exists() and not src._file_system.rename(
            src._hadoop_path, dst._hadoop_path
        ):
            raise OSError(f"could not move {src.path} to {dst.path}")

    def remove(self) -> None:
        self._shared._file_system.delete(self._shared._hadoop_path, True)

    def remove_on_exit(self) -> None:
        self._shared.make_folder()
        self._shared._file_system.deleteOnExit(self._shared._hadoop_path)


class Journal:
    """An append-only log of numbered JSON files. Only the latest record is read, so older ones may be deleted.

    Records are immutable, so a crash cannot corrupt the previous record.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = SharedPath(spark, folder.rstrip("/"))

    def _file(self, sequence_number: int) -> SharedPath:
        return SharedPath(
            self._folder.spark, f"{self._folder.path}/{sequence_number:012d}.json"
        )

    def _newest_number(self) -> int:
        return max(
            (
                int(name[:12])
                for name in self._folder.names()
                if re.fullmatch(r"\d{12}\.json", name)
            ),
            default=0,
        )

    def newest_text(self) -> str | None:
        sequence_number = self._newest_number()
        return self._file(sequence_number).read_text() if sequence_number else None

    def newest(self) -> dict | None:
        text = self.newest_text()
        return None if text is None else json.loads(text)

    def append_text(self, text: str) -> None:
        self._file(self._newest_number() + 1).create_text(text)

    def append(self, record: dict) -> None:
        self.append_text(json.dumps(record, ensure_ascii=False))
