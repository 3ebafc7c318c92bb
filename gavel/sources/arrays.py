"""JSON files that hold one array of records each, read by many tasks.

Spark splits text at any separator, here the closing brace. Whether a brace ends a record
depends on what comes before it: it may stand in a text or close an inner record. So each
block of a file first reports how it changes the depth of braces, once for a start outside and once for one inside a
text. Chained in order, these few numbers give every block its true start, and then each
task cuts out its records alone. Of a record that reaches over blocks, the parts are joined.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Tasks run this module's functions; ship them by value so executors need no install of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: A whole text with its quotes, or one that doesn't end here.
QUOTED = re.compile(r'"[^"\\]*(?:\\.[^"\\]*)*("|$)', re.DOTALL)
#: The rest of a text that began earlier.
REST = re.compile(r'[^"\\]*(?:\\.[^"\\]*)*("|$)', re.DOTALL)


class MalformedRecords(ValueError):
    """A file isn't one JSON array of records."""


def after(piece: str, inside: bool) -> tuple[bool, int]:
    """Whether a text is open after ``piece`` and the brace that ends it, and the change in depth."""
    at = 0
    if inside:
        end = REST.match(piece)
        if not end[1]:
            return True, 0
        at = end.end()
    opened = 0
    while True:
        quote = piece.find('"', at)
        opened += piece.count("{", at, quote if quote >= 0 else len(piece))
        if quote < 0:
            return False, opened - 1
        text = QUOTED.match(piece, quote)
        if not text[1]:
            return True, opened
        at = text.end()


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    now: dict[tuple[str, int], list[tuple[bool, int, int]]] = {}  # open text, depth, and the least depth so far
    for batch in batches:
        for path, block, piece in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            state = now.setdefault((path, block), [(False, 0, 0), (True, 0, 0)])
            for i, (inside, depth, least) in enumerate(state):
                inside, change = after(piece, inside)
                state[i] = inside, depth + change, min(least, depth + change)
    rows = [(path, block, *(v for way in state for v in way)) for (path, block), state in now.items()]
    yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(ENDS.values())], list(ENDS))


#: What a block reports: for a start outside and inside a text, whether one is open at its end, and the change and least change in depth.
ENDS = {"path": pa.string(), "block": pa.int64(), "inside_0": pa.bool_(), "depth_0": pa.int64(), "least_0": pa.int64(),
        "inside_1": pa.bool_(), "depth_1": pa.int64(), "least_1": pa.int64()}


def starts(ends: list[tuple]) -> dict[tuple[str, int], tuple[bool, int, int]]:
    """For each block of a file: whether it starts in a text, at which depth, and in which block that record began."""
    found: dict[tuple[str, int], tuple[bool, int, int]] = {}
    path, state, origin = None, (False, -1), 0
    for name, block, *after_block in [*sorted(ends), (None, 0)]:
        if name != path:
            if state != (False, -1):  # the end of the array counts as one brace
                raise MalformedRecords(f"{path} doesn't end where its array of records does")
            path, state, origin = name, (False, 0), block
        if name is None:
            break
        if state[1] == 0 and not state[0]:
            origin = block
        if state[1] < 0:
            raise MalformedRecords(f"{path} has more closing braces than opening ones")
        found[name, block] = (*state, origin)
        inside, change, least = after_block[3:] if state[0] else after_block[:3]
        if state[1] + least <= 0:  # a record ended here, so the next began here
            origin = block
        state = inside, state[1] + change
    return found


def _records(begin: dict[tuple[str, int], tuple[bool, int, int]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now: dict[tuple[str, int], list] = {}  # open text, depth, parts of the record, block where it began, seen the end
        for batch in batches:
            out: list[tuple] = []
            for path, block, piece in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (path, block) not in now:
                    inside, depth, origin = begin[path, block]
                    now[path, block] = [inside, depth, [], origin, False, block == 0]
                state = now[path, block]
                inside, depth, parts, origin, ended, first = state
                if ended:
                    raise MalformedRecords(f"{path} goes on after its array of records")
                if depth == 0 and not inside:
                    head, brace, rest = piece.partition("{")
                    mark = "".join(head.split())
                    if mark != (("[" if first else ",") if brace else ("[]" if first else "]")):
                        raise MalformedRecords(f"{path} has {head.strip()[:40]!r} between records")
                    state[5] = False
                    if not brace:
                        state[4] = True
                        continue
                    piece, state[3] = brace + rest, block
                inside, change = after(piece, inside)
                state[0], state[1] = inside, depth + change
                parts.append(piece + "}")
                if state[1] == 0 and not inside:
                    whole = state[3] == block
                    out.append((path, None if whole else state[3], block, "".join(parts)))
                    parts.clear()
            yield _batch(out)
        yield _batch([(path, state[3], block, "".join(state[2])) for (path, block), state in now.items() if state[2]])
    return run


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = {"path": pa.string(), "origin": pa.int64(), "block": pa.int64(), "record": pa.string()}
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types.values())], list(types))


def read_record_array(spark: SparkSession, path: str) -> DataFrame:
    """The text of each record, column ``record``, of all files at ``path``. Fails if one isn't a JSON array of records."""
    pieces = spark.read.option("lineSep", "}").text(path).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"), "value")
    kinds = {pa.string(): "string", pa.int64(): "long", pa.bool_(): "boolean"}
    ends = pieces.mapInArrow(_ends, ", ".join(f"{name} {kinds[kind]}" for name, kind in ENDS.items()))
    begin = starts([tuple(r) for r in ends.collect()])  # one row for each block of a file
    rows = pieces.mapInArrow(_records(begin), "path string, origin long, block long, record string")
    if all(depth == 0 and not inside for inside, depth, _ in begin.values()):
        return rows.select("record")
    parts = F.array_sort(F.collect_list(F.struct("block", "record")))
    joined = rows.where("origin is not null").groupBy("path", "origin").agg(F.array_join(F.transform(parts, lambda p: p["record"]), "").alias("record"))
    return rows.where("origin is null").select("record").unionByName(joined.select("record"))
