"""Streaming sources: a resumable UTF-8 line-file source and a socket source.

``LineFilesSource`` (format name ``shoplens_lines``) reads the text files
under a folder as a stream of ``value`` rows. Its offset is the byte position
reached in every file, so it picks up new files and lines appended to known
files, and a restart from the checkpoint continues exactly after the last
delivered line. Only complete lines (ending in a newline) are delivered.

Each micro-batch is split into byte ranges that the executors read in parallel.
Small files share a task, which reads at most ``splitBytes``. A range that starts
mid-line skips to the next line, and a line crossing the range end belongs to the
range it starts in.
The folder must be visible to every executor at the same path.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from shoplens.workspace import local_path, ship_package

SOURCE_NAME = "shoplens_lines"
DEFAULT_SPLIT_BYTES = 16 * 1024 * 1024


def _files(root: str) -> list[str]:
    found = []
    for folder, _, names in os.walk(root):
        for name in names:
            if name.startswith((".", "_")) or name.endswith(".crc"):
                continue
            found.append(os.path.join(folder, name))
    return sorted(found)


def _complete_end(path: str, size: int) -> int:
    """Position just after the last newline within the first ``size`` bytes."""
    if size == 0:
        return 0
    block = 1 << 16
    with open(path, "rb") as fh:
        pos = size
        while pos > 0:
            start = max(0, pos - block)
            fh.seek(start)
            chunk = fh.read(pos - start)
            nl = chunk.rfind(b"\n")
            if nl >= 0:
                return start + nl + 1
            pos = start
    return 0


class LineRange(NamedTuple):
    """Bytes ``[start, end)`` of one file; ``floor`` is where complete lines begin."""

    path: str
    floor: int
    start: int
    end: int
    stop: int


class LineRanges(InputPartition):
    """The ranges that one task reads."""

    def __init__(self, ranges: list[LineRange]):
        self.ranges = ranges


class LineFilesReader(DataSourceStreamReader):
    def __init__(self, options: dict):
        self.root = local_path(options["path"])
        if not os.path.isdir(self.root):
            raise FileNotFoundError(f"{self.root} is not a folder on a path that every machine mounts")
        self.split_bytes = int(options.get("splitBytes", DEFAULT_SPLIT_BYTES))

    def initialOffset(self) -> dict:
        return {"files": {}}

    def latestOffset(self) -> dict:
        ends = {}
        for path in _files(self.root):
            ends[path] = _complete_end(path, os.path.getsize(path))
        return {"files": ends}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        done = start.get("files", {})
        parts: list[InputPartition] = []
        ranges, room = [], self.split_bytes
        for path, stop in sorted(end.get("files", {}).items()):
            begin = int(done.get(path, 0))
            pos = begin
            while pos < stop:
                upto = min(stop, pos + room)
                ranges.append(LineRange(path, begin, pos, upto, stop))
                room -= upto - pos
                pos = upto
                if not room:
                    parts.append(LineRanges(ranges))
                    ranges, room = [], self.split_bytes
        return parts + [LineRanges(ranges)] if ranges else parts

    def read(self, partition: LineRanges) -> Iterator[tuple]:
        for part in partition.ranges:
            yield from self._lines(part)

    def _lines(self, part: LineRange) -> Iterator[tuple]:
        with open(part.path, "rb") as fh:
            pos = part.start
            if pos > part.floor:
                fh.seek(pos - 1)
                pos += len(fh.readline()) - 1
            else:
                fh.seek(pos)
            while pos < part.end and pos < part.stop:
                raw = fh.readline()
                if not raw:
                    break
                pos += len(raw)
                yield (raw[:-1].decode("utf-8", errors="replace") if raw.endswith(b"\n") else raw.decode("utf-8", errors="replace"),)

    def commit(self, end: dict) -> None:
        """Nothing to release: the files are never changed by the source."""


class LineFilesSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return SOURCE_NAME

    def schema(self) -> str:
        return "value string"

    def streamReader(self, schema) -> DataSourceStreamReader:
        return LineFilesReader(self.options)


def register_line_source(spark: SparkSession) -> None:
    """Make ``format('shoplens_lines')`` available in this session."""
    ship_package(spark)
    spark.dataSource.register(LineFilesSource)


def line_files_stream(spark: SparkSession, folder: str, split_bytes: int | None = None) -> DataFrame:
    """The lines of the text files under ``folder`` as a stream of ``value`` rows."""
    register_line_source(spark)
    reader = spark.readStream.format(SOURCE_NAME).option("path", folder)
    if split_bytes:
        reader = reader.option("splitBytes", str(split_bytes))
    return reader.load()


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Newline-delimited text from a TCP socket as a stream of ``value`` rows.

    Spark's socket source keeps no offsets, so it cannot replay after a
    failure; use it for interactive feeds, not for ingestion.
    """
    return spark.readStream.format("socket").option("host", host).option("port", port).load()
