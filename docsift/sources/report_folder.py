"""A folder of report files as a table, empty files included.

Spark's binary file source leaves out files without bytes, so an ingest run
would never report them as failed. This source lists the folder itself: the
driver looks at its first level only, and tasks list and read what is below.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fnmatch import fnmatchcase

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from docsift.session import ship_package

FILES_PER_TASK = 256

#: Bytes of content that a task hands over at once; a larger file goes alone.
BATCH_BYTES = 32 << 20


@dataclass
class Part(InputPartition):
    """Files to read, or a folder to list and read."""

    files: tuple[str, ...] = ()
    folder: str | None = None


class FolderReader(DataSourceReader):
    def __init__(self, path: str, glob: str):
        self.path, self.glob = path, glob

    def _open(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(self.path) if ":" in self.path.split("/")[0] else (fs.LocalFileSystem(), self.path)

    def partitions(self) -> list[Part]:
        files, root = self._open()
        if files.get_file_info(root).type == fs.FileType.File:
            return [Part((root,))]
        found = sorted(files.get_file_info(fs.FileSelector(root)), key=lambda f: f.path)
        loose = [f.path for f in found if f.type == fs.FileType.File]
        parts = [Part(tuple(loose[i:i + FILES_PER_TASK])) for i in range(0, len(loose), FILES_PER_TASK)]
        return parts + [Part(folder=f.path) for f in found if f.type == fs.FileType.Directory] or [Part()]

    def read(self, part: Part) -> Iterator[pa.RecordBatch]:
        files, root = self._open()
        found = files.get_file_info(list(part.files)) if part.folder is None else files.get_file_info(
            fs.FileSelector(part.folder, recursive=True))
        prefix = self.path.rstrip("/")
        rows: list[tuple] = []
        size = 0
        for info in found:
            if info.type != fs.FileType.File or not fnmatchcase(info.base_name, self.glob):
                continue
            with files.open_input_stream(info.path) as stream:
                content = stream.read()
            rows.append((prefix + info.path[len(root.rstrip("/")):], info.mtime, len(content), content))
            size += len(content)
            if size > BATCH_BYTES:
                yield _batch(rows)
                rows, size = [], 0
        if rows:
            yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string(), pa.timestamp("us", "UTC"), pa.int64(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                                      ["path", "modification_time", "length", "content"])


class ReportFolder(DataSource):
    """Options: ``path``, the folder, and ``glob``, which file names must match (all by default)."""

    @classmethod
    def name(cls) -> str:
        return "report_folder"

    def schema(self) -> str:
        return "path string, modification_time timestamp, length bigint, content binary"

    def reader(self, schema) -> FolderReader:
        return FolderReader(self.options["path"], self.options.get("glob", "*"))


def read_folder(spark: SparkSession, path: str, glob: str = "*") -> DataFrame:
    """Every file below ``path`` whose name matches ``glob``: ``path, modification_time, length, content``."""
    ship_package(spark)
    spark.dataSource.register(ReportFolder)
    return spark.read.format(ReportFolder.name()).option("glob", glob).load(path)
