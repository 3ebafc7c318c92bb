"""Documents packed into training sequences of one length, tightest fit first.

Documents are dealt evenly to shards of bounded size, and each shard packs its own
sequences. There the longest piece goes first. Open sequences stand in order of the
room they have left, and each carries bitmaps of the sources and duplicate clusters
in it. The search starts at the least sufficient room and moves on to the next larger
one until a sequence is compatible, so no sequence holds two documents of one source
or two copies of one text.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.llm.common import settled
from gavel.operators.ranking import global_positions

#: Limits of a shard: rows, and characters if it carries texts.
SHARD_ROWS, SHARD_CHARS = 8192, 16_000_000


def pack(pieces: list[tuple[int, int, object, object]], capacity: int) -> list[int]:
    """The sequence number of each (document, length, source, cluster), best fit by decreasing length.

    Pieces of one document may not share a sequence either, as they have one source.
    A null source or cluster conflicts with nothing. No length may exceed ``capacity``.
    """
    bits: dict[object, int] = {}

    def bit(kind: str, value: object) -> int:
        return 0 if value is None else 1 << bits.setdefault((kind, value), len(bits))

    open_bins: list[tuple[int, int]] = []  # (room left, sequence), in order of room
    inside: list[int] = []
    chosen = [0] * len(pieces)
    for i in sorted(range(len(pieces)), key=lambda i: (-pieces[i][1], i)):
        doc, length, source, cluster = pieces[i]
        mark = bit("source", source) | bit("cluster", cluster)
        at = bisect_left(open_bins, (length, -1))
        while at < len(open_bins) and inside[open_bins[at][1]] & mark:
            at += 1
        if at < len(open_bins):
            room, number = open_bins.pop(at)
        else:
            room, number = capacity, len(inside)
            inside.append(0)
        chosen[i] = number
        inside[number] |= mark
        if room > length:
            insort(open_bins, (room - length, number))
    return chosen


def _pack_shards(capacity: int, gap: int, schema: pa.Schema, with_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in batch.to_pylist()]
        if not rows:
            return
        shard, room = rows[0]["shard"], capacity - gap
        # A text longer than a sequence is cut; an empty one still takes its separator.
        pieces = [(n, start, min(start + room, row["n"]))
                  for n, row in enumerate(rows) for start in range(0, max(row["n"], 1), room)]
        numbers = pack([(n, end - start + gap, rows[n]["source"], rows[n]["cluster"]) for n, start, end in pieces], capacity)
        order = sorted(range(len(pieces)), key=lambda i: (numbers[i], i))
        for at in range(0, len(order), 1000):
            out = []
            for i in order[at:at + 1000]:
                n, start, end = pieces[i]
                out.append({"doc_id": rows[n]["doc_id"], "start": start, "end": end, "sequence_id": (shard << 32) + numbers[i]}
                           | ({"text": (rows[n]["text"] or "")[start:end]} if with_text else {}))
            yield pa.RecordBatch.from_pylist(out, schema)
    return run


def pack_documents(docs: DataFrame, capacity: int = 8192, gap: int = 1, id_col: str = "doc_id", text_col: str = "text",
                   source_col: str = "source", cluster_col: str | None = None, with_text: bool = False) -> DataFrame:
    """One row per piece: ``doc_id``, ``start``, ``end`` (characters of the text), ``sequence_id``, and ``text`` if asked for.

    A sequence holds at most ``capacity`` characters, ``gap`` of them after each piece
    for a separator. Longer texts are cut into pieces that fill sequences of their own
    but for the last. Null and empty texts give one empty piece; every row is packed.
    """
    if not 0 <= gap < capacity:
        raise ValueError("gap must be at least 0 and less than capacity")
    text = F.col(f"`{text_col}`")
    cluster = F.col(f"`{cluster_col}`") if cluster_col else F.lit(None)
    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.coalesce(F.length(text), F.lit(0)).alias("n"),
                       F.col(f"`{source_col}`").cast("string").alias("source"), cluster.cast("string").alias("cluster"),
                       *([text.alias("text")] if with_text else []))
    count, chars = rows.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    shards = max(1, -(-count // SHARD_ROWS), -(-chars // SHARD_CHARS) if with_text else 1)
    schema = "doc_id long, start int, end int, sequence_id long" + ", text string" * with_text
    arrow = pa.schema([("doc_id", pa.int64()), ("start", pa.int32()), ("end", pa.int32()), ("sequence_id", pa.int64()),
                       *([("text", pa.string())] if with_text else [])])
    return (rows.repartition(shards).withColumn("shard", F.spark_partition_id().cast("long"))
            .mapInArrow(_pack_shards(capacity, gap, arrow, with_text), schema))


def training_sequences(docs: DataFrame, capacity: int = 8192, separator: str = "\n", **columns: str) -> DataFrame:
    """One row per sequence: ``sequence_id``, the ``doc_ids`` in it, its ``text`` and ``n_chars``."""
    pieces = pack_documents(docs, capacity, len(separator), with_text=True, **columns)
    parts = F.array_sort(F.collect_list(F.struct("doc_id", "start", "text")))
    return pieces.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.col("parts.doc_id").alias("doc_ids"),
        F.concat(F.array_join("parts.text", separator), F.lit(separator)).alias("text")).withColumn("n_chars", F.length("text"))


def pack_pieces(docs: DataFrame, capacity: int = 8192, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: ``doc_id``, ``piece`` (from 0), ``length`` and ``sequence_id``; equal pieces never share a sequence.

    Texts are cut every ``capacity`` characters. Null and empty ones have no piece. Pieces are
    dealt to shards in order of length and digest, so all shards get nearly the same lengths and the same
    number of copies of each piece, and together they need hardly more sequences than one shard of all.
    """
    cut = F.regexp_extract_all(F.coalesce(F.col(f"`{text_col}`"), F.lit("")), F.lit(f"(?s).{{1,{capacity}}}"), F.lit(0))
    pieces = settled(docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.posexplode(cut).alias("piece", "part"))
                     .select("doc_id", F.col("piece").cast("long").alias("piece"), F.length("part").cast("long").alias("length"), F.xxhash64("part").alias("digest")))
    shards = max(1, -(-pieces.count() // SHARD_ROWS))

    def run(shard: pa.Table) -> pa.Table:
        lengths, digests = shard["length"].to_pylist(), shard["digest"].to_pylist()
        numbers = pack([(n, length, None, digest) for n, (length, digest) in enumerate(zip(lengths, digests, strict=True))], capacity)
        first = shard["shard"][0].as_py() << 32
        return shard.select(["doc_id", "piece", "length"]).append_column("sequence_id", pa.array([first + n for n in numbers], pa.int64()))
    dealt = global_positions(pieces, ["length", "digest", "doc_id", "piece"]).withColumn("shard", F.col("position") % shards)
    return (dealt.select("shard", "doc_id", "piece", "length", "digest").groupBy("shard")
            .applyInArrow(run, "doc_id long, piece long, length long, sequence_id long"))
