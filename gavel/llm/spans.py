"""Spans of pattern matches in texts, found with Spark's own functions.

Positions are code points, the end exclusive. Spark returns the matches of a
pattern but not where they stand; the gaps between matches come from splitting
the text at the same pattern, and running sums of the lengths give the positions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Running sums copy what they have so far, so they work in chunks of this many values.
CHUNK = 1000
#: Spans that are searched together.
BLOCK = 100

SPAN = "struct<start:int,order:int,end:int,kind:string,hit:string>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    start = F.struct(F.lit(None).cast("int").alias("now"), F.array().cast("array<int>").alias("out"))

    def step(acc: Column, x: Column) -> Column:
        return let(F.when(acc["now"].isNull(), x).otherwise(combine(acc["now"], x)),
                   lambda now: F.struct(now.alias("now"), F.concat(acc["out"], F.array(now)).alias("out")))
    return F.aggregate(values, start, step, lambda acc: acc["out"])


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """What ``combine`` makes of each value of an int array and all before it, in time near the array's length."""
    chunks = F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / CHUNK).cast("int")),
                         lambda i: _scan(F.slice(values, i * CHUNK + 1, F.lit(CHUNK)), combine))
    return F.when(F.size(values) == 0, F.array().cast("array<int>")).otherwise(let(chunks, lambda parts: let(
        _scan(F.transform(parts, lambda p: F.element_at(p, -1)), combine),
        lambda ends: F.flatten(F.transform(parts, lambda p, i: F.when(i == 0, p).otherwise(
            F.transform(p, lambda x: combine(ends[i - 1], x))))))))


def running_sums(values: Column) -> Column:
    """Running sums of an array of ints."""
    return running(values, lambda a, b: a + b)


def find(text: Column, pattern: str, kind: str, order: int,
         keep: Callable[[Column], Column] | None = None) -> Column:
    """All matches of ``pattern`` in ``text``, leftmost and non-overlapping, as an array of SPAN structs.

    ``keep`` drops matches by their text after they were found, without another try
    inside them. ``text`` must not be null; a pattern must not match the empty string.
    """
    def placed(hits: Column) -> Column:
        def spans(gaps: Column) -> Column:
            return let(
                running_sums(F.transform(hits, lambda h, i: F.length(gaps[i]) + F.length(h))),
                lambda ends: F.transform(hits, lambda h, i: F.struct(
                    (ends[i] - F.length(h)).alias("start"), F.lit(order).alias("order"), ends[i].alias("end"),
                    F.lit(kind).alias("kind"), h.alias("hit"))))
        found = let(F.split(text, pattern, -1), spans)
        return F.filter(found, lambda s: keep(s["hit"])) if keep else found
    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
               lambda hits: F.when(F.size(hits) > 0, placed(hits)).otherwise(F.array().cast(f"array<{SPAN}>")))


def count_kind(spans: Column, kind: str) -> Column:
    """How many spans are of ``kind``."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def listing(spans: Column) -> Column:
    """``kind:start:end`` of each span by start, then kind in its listed order; joined by commas."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def apart_from(spans: Column, others: Column) -> Column:
    """Those of ``spans`` that share no character with any of ``others``.

    The others are sorted into blocks, and a span looks only into those that reach it.
    """
    def block(part: Column) -> Column:
        return F.struct(part[0]["start"].alias("start"), F.array_max(F.transform(part, lambda o: o["end"])).alias("end"), part.alias("spans"))

    def meets(s: Column, o: Column) -> Column:
        return (o["start"] < s["end"]) & (s["start"] < o["end"])
    parts = let(F.array_sort(others), lambda rows: F.transform(
        F.sequence(F.lit(0), F.floor((F.size(rows) - 1) / BLOCK).cast("int")), lambda i: F.slice(rows, i * BLOCK + 1, F.lit(BLOCK))))
    return F.when(F.size(others) == 0, spans).otherwise(let(F.transform(parts, block), lambda blocks: F.filter(
        spans, lambda s: ~F.exists(blocks, lambda b: meets(s, b) & F.exists(b["spans"], lambda o: meets(s, o))))))


#: Finding a place in a text takes time up to there, so texts are first cut at every so many spans.
SECTION = 100


def replace_spans(text: Column, spans: Column, mark: str) -> Column:
    """``text`` with every stretch that ``spans`` cover replaced by ``mark`` (overlapping spans become one)."""
    def marked(ordered: Column) -> Column:
        return let(running(F.transform(ordered, lambda s: s["end"]), F.greatest), lambda ends: let(
            F.filter(F.transform(ordered, lambda s, i: F.struct(F.when(i == 0, 0).otherwise(ends[i - 1]).alias("from"), s["start"].alias("to"))),
                     lambda gap: gap["to"] >= gap["from"]), lambda gaps: F.concat(sections(gaps), F.substring(text, F.element_at(ends, -1) + 1, F.length(text)))))

    def sections(gaps: Column) -> Column:
        return F.array_join(F.transform(F.sequence(F.lit(0), F.floor((F.size(gaps) - 1) / SECTION).cast("int")), lambda n: let(
            F.slice(gaps, n * SECTION + 1, F.lit(SECTION)), section)), "")

    def section(gaps: Column) -> Column:
        first, last = gaps[0]["from"], F.element_at(gaps, -1)["to"]
        return let(F.substring(text, first + 1, last - first), lambda part: F.array_join(F.transform(gaps, lambda gap: F.concat(
            F.substring(part, gap["from"] - first + 1, gap["to"] - gap["from"]), F.lit(mark))), ""))
    return F.when(F.size(spans) == 0, text).otherwise(let(F.array_sort(spans), marked))
