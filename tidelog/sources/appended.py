"""Lines of text logs from a given byte on, so that a grown file costs only its new part.

Files are cut into byte ranges, and Spark spreads the ranges over its tasks.  A
line belongs to the range it starts in.  A first pass counts the lines of each
range; sums of these counts number the lines of the second, so one large file is
read by many tasks and no line is shuffled.

Lines end at ``\\n``, ``\\r\\n`` or ``\\r``, a leading byte-order mark is dropped and
invalid UTF-8 is kept, as by :func:`tidelog.sources.text.scan_logs`.  Files are
opened by their URI through Arrow, on local disks and on shared storage alike.
"""

from __future__ import annotations

import hashlib
import re
import string
from collections.abc import Callable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidelog.operators.sequence import materialize

#: What one task reads: little, as parsing a line costs far more than reading it.
RANGE_BYTES = 4 << 20
#: What opening a file costs, as bytes read in that time.
OPEN_BYTES = 64 << 10
#: Most tasks that ranges are spread over.
MOST_TASKS = 20_000
#: Bytes at the start and at the end of what was read that a file is recognised by.
MARK_BYTES = 4096

_STEP = 1 << 20
_BATCH_BYTES = 4 << 20
_LINE_END = re.compile(rb"\r\n|\n|\r")
_BYTE_ORDER_MARK = b"\xef\xbb\xbf"


def open_log(uri: str) -> pa.NativeFile:
    # Spark leaves letters beyond ASCII as they are, Arrow wants them escaped
    system, path = fs.FileSystem.from_uri(quote(uri, safe=string.punctuation))
    return system.open_input_file(path)


def lines_between(log: pa.NativeFile, first: int, at: int, stop: int, size: int) -> Iterator[tuple[bytes, int | None]]:
    """The lines that start in ``[at, stop)``, each with the byte after its end; None if the file ends within it.

    A line starts at ``first``; bytes from ``size`` on don't count.
    """
    begin = max(first, at - 1)  # the byte before tells whether a line starts here
    log.seek(begin)
    data = bytearray(log.read(stop - begin))
    searched = max(0, len(data) - 1)
    while begin + len(data) < size:  # the last line ends in a later range
        end = _LINE_END.search(data, searched)
        if end and end.end() < len(data):
            break
        searched = end.start() if end else len(data)
        data += log.read(min(_STEP, size - begin - len(data)))
    place = 0
    if at > first:
        end = _LINE_END.search(data)
        place = end.end() if end else len(data)
    skip = len(_BYTE_ORDER_MARK) if at == 0 and data.startswith(_BYTE_ORDER_MARK) else 0
    for end in _LINE_END.finditer(data, place):
        if begin + place >= stop:
            return
        yield bytes(data[place + skip:end.start()]), begin + end.end()
        place, skip = end.end(), 0
    if place + skip < len(data) and begin + place < stop:
        yield bytes(data[place + skip:]), None


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = []
        for r in batch.to_pylist():
            with open_log(r["path"]) as log:
                counts.append(sum(1 for _ in lines_between(log, r["first"], r["at"], r["stop"], r["size"])))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(counts, pa.int64())], names=[*batch.schema.names, "lines"])


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def batch_of(name: str, before: int, lines: list[bytes], stops: list[int | None]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({
            "file_name": pa.array([name] * len(lines), pa.string()), "line_pos": pa.array(range(before + 1, before + len(lines) + 1), pa.int64()),
            "line": pa.array(lines, pa.binary()), "stop": pa.array(stops, pa.int64())})

    for batch in batches:
        for r in batch.to_pylist():
            lines, stops, held, before = [], [], 0, r["before"]
            with open_log(r["path"]) as log:
                for line, stop in lines_between(log, r["first"], r["at"], r["stop"], r["size"]):
                    lines.append(line)
                    stops.append(stop)
                    held += len(line) + 64
                    if held > _BATCH_BYTES:
                        yield batch_of(r["file_name"], before, lines, stops)
                        lines, stops, held, before = [], [], 0, before + len(lines)
            if lines:
                yield batch_of(r["file_name"], before, lines, stops)


def tasks_for(ranges: int, length: int, cores: int) -> int:
    """How many tasks read so many ranges of ``length`` bytes in all: a task reads one large range or many small files."""
    work = -(-(length + ranges * OPEN_BYTES) // RANGE_BYTES)
    return max(1, min(MOST_TASKS, ranges, max(work, cores)))


def _spread(ranges: DataFrame, length: Column, task: Callable, schema: str) -> DataFrame:
    count, total = ranges.agg(F.count("*"), F.coalesce(F.sum(length), F.lit(0))).first()
    tasks = tasks_for(count, total, ranges.sparkSession.sparkContext.defaultParallelism)
    return ranges.repartition(tasks, "path", "at").mapInArrow(task, schema)


def read_from(files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """``file_name, line_pos, line, stop`` of what files hold from a byte on.

    ``files`` has ``path`` (a URI), ``file_name``, ``size``, ``first`` (the byte to
    start at, where a line starts) and ``lines_before`` (how many lines stand
    before it).  ``stop`` is the byte after the line's end; null for a last line
    that nothing ends.  Files without new bytes give no lines.
    """
    ranges = files.where("size > first").select(
        "path", "file_name", "size", "first", "lines_before", F.explode(F.sequence("first", F.col("size") - 1, F.lit(range_bytes))).alias("at"))
    ranges = ranges.withColumn("stop", F.least(F.col("at") + range_bytes, "size"))
    length = F.col("stop") - F.col("at")
    counted = _spread(ranges, length, _count, "path string, file_name string, size long, first long, lines_before long, at long, stop long, lines long")
    earlier = Window.partitionBy("path").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("lines_before") + F.coalesce(F.sum("lines").over(earlier), F.lit(0))
    numbered = materialize(counted.withColumn("before", before))
    lines = _spread(numbered, length, _read, "file_name string, line_pos long, line binary, stop long")
    return lines.withColumn("line", F.col("line").cast("string"))


def _mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        marks = []
        for r in batch.to_pylist():
            with open_log(r["path"]) as log:
                start = log.read(min(MARK_BYTES, r["at"]))
                log.seek(max(0, r["at"] - MARK_BYTES))
                marks.append(hashlib.sha256(start + log.read(min(MARK_BYTES, r["at"]))).hexdigest())
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(marks, pa.string())], names=[*batch.schema.names, "mark"])


def marks(places: DataFrame) -> DataFrame:
    """``path, at, mark``: a hash of the bytes around the start of each file and before its byte ``at``."""
    return _spread(places.select("path", "at").distinct(), F.least("at", F.lit(2 * MARK_BYTES)), _mark, "path string, at long, mark string")
