"""Paths on cluster storage, backed by the Hadoop FileSystem API."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from functools import cached_property

from pyspark.sql import SparkSession

_CONCAT_CAPABILITY = "fs.capability.paths.concat"


class Location:
    """A file or folder on local disk, HDFS or an object store, used like ``pathlib.Path``.

    There is no delete method. Only a :class:`StagingFolder` supports deletion.
    """

    def __init__(self, spark: SparkSession, uri: object):
        self.spark = spark
        self.uri = str(uri).rstrip("/")

    def __str__(self) -> str:
        return self.uri

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri}/{name}")

    @property
    def name(self) -> str:
        return self.uri.rsplit("/", 1)[-1]

    @property
    def parent(self) -> Location:
        return Location(self.spark, self._qualified.getParent().toString())

    def absolute(self) -> Location:
        """Return the fully qualified location, with its scheme and absolute path."""
        return Location(self.spark, self._qualified.toString())

    def exists(self) -> bool:
        return self._filesystem.exists(self._path)

    def is_folder(self) -> bool:
        return self._filesystem.isDirectory(self._path)

    def is_complete(self) -> bool:
        """Return whether this folder has the ``_SUCCESS`` marker of a completed write."""
        return (self / "_SUCCESS").exists()

    def mark_complete(self) -> None:
        """Write the ``_SUCCESS`` marker, unless Spark's committer already has."""
        if not self.is_complete():
            (self / "_SUCCESS").write_text("")

    def size(self) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._filesystem.getContentSummary(self._path).getLength()

    def children(self, prefix: str = "") -> list[Location]:
        """List the entries starting with ``prefix``, sorted by name; empty if not a folder."""
        if not self.is_folder():
            return []
        entries = self._filesystem.listStatus(self._path)
        names = sorted(entry.getPath().getName() for entry in entries)
        return [self / name for name in names if name.startswith(prefix)]

    def replaceable(self, allowed_suffixes: tuple[str, ...] = ()) -> str:
        """Return the path to overwrite. Fail if it holds files not written by Spark or the job."""
        for name in (entry.name for entry in self.children()):
            is_spark_output = name.startswith(("part-", "_", ".")) or "=" in name
            if not is_spark_output and not name.endswith(allowed_suffixes):
                raise FileExistsError(f"Replacing {self} would lose {name}")
        return self.uri

    def make_folder(self) -> None:
        self._filesystem.mkdirs(self._path)

    def write_text(self, text: str) -> None:
        """Create a small text file. Fail if it already exists."""
        with closing(self._filesystem.create(self._path, False)) as stream:
            stream.write(text.encode())

    def join_from(self, sources: Sequence[tuple[Location, int]]) -> None:
        """Create this file by concatenating files in the same folder, each from a byte offset.

        The sources may be consumed. File systems with native concat, such as HDFS, relink sources
        with a zero offset without copying. All other bytes are streamed once, in constant memory.
        """
        if not self._filesystem.hasPathCapability(self._path, _CONCAT_CAPABILITY):
            self._copy_from(sources)
            return
        parts = []
        for source, offset in sources:
            parts.append(self.parent / f"rest-of-{source.name}" if offset else source)
            if offset:
                parts[-1]._copy_from([(source, offset)])
        self.write_text("")
        self._filesystem.concat(
            self._path, self._java_array("Path", [x._path for x in parts])
        )

    def _copy_from(self, sources: Sequence[tuple[Location, int]]) -> None:
        with closing(self._filesystem.create(self._path, False)) as target:
            for source, offset in sources:
                with closing(self._filesystem.open(source._path)) as stream:
                    stream.seek(offset)
                    stream.transferTo(target)

    def move_to(self, target: Location) -> None:
        """Rename within one file system, atomically replacing any existing file."""
        target.parent.make_folder()
        if not target.exists() and self._filesystem.rename(self._path, target._path):
            return
        context = self._java("FileContext").getFileContext(
            self._qualified.toUri(), self._settings
        )
        overwrite = self._java_array(
            "Options$Rename", [self._java("Options$Rename").OVERWRITE]
        )
        context.rename(self._qualified, target._qualified, overwrite)

    @cached_property
    def _settings(self):
        return self.spark.sparkContext._jsc.hadoopConfiguration()

    @cached_property
    def _path(self):
        return self._java("Path")(self.uri)

    @cached_property
    def _qualified(self):
        return self._filesystem.makeQualified(self._path)

    @cached_property
    def _filesystem(self):
        return self._path.getFileSystem(self._settings)

    def _java(self, name: str):
        return getattr(self.spark.sparkContext._jvm, f"org.apache.hadoop.fs.{name}")

    def _java_array(self, type_name: str, items: Sequence):
        array = self.spark.sparkContext._gateway.new_array(
            self._java(type_name), len(items)
        )
        for index, item in enumerate(items):
            array[index] = item
        return array


class StagingFolder(Location):
    """A uniquely named folder. It only holds data from this run, so it is safe to delete."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent.spark, parent / f"{prefix}-{uuid.uuid4().hex[:16]}")

    def remove(self) -> None:
        self._filesystem.delete(self._path, True)

    def remove_child(self, child: Location) -> None:
        """Delete a direct child of this folder, as listed by :meth:`children`."""
        if child.uri not in {entry.uri for entry in self.children()}:
            raise ValueError(f"{child} is not an entry of {self}")
        self._filesystem.delete(child._path, True)

    def remove_on_exit(self) -> None:
        """Mark the folder for deletion when the application exits. It must already exist."""
        self._filesystem.deleteOnExit(self._path)


@contextmanager
def staging_folder(parent: Location) -> Iterator[StagingFolder]:
    """Yield a new staging folder under ``parent`` and delete it when the block exits."""
    folder = StagingFolder(parent, "staging")
    try:
        yield folder
    finally:
        folder.remove()
