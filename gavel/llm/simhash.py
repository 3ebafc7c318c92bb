"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Candidates meet at anchor points: the codewords of the Hamming code of length 63,
which cover the space, since every point is within one bit of a codeword. Two
fingerprints within ``max_bits`` of each other have a point midway, within half of
that from both, and the midpoint has an anchor one bit away. So it is enough to copy
each fingerprint to all anchors within the covering radius plus half the threshold
and to compare the fingerprints of each anchor. For two bits that is 32 anchors, and
an anchor can hold at most a few thousand different fingerprints, whatever the input.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavel.llm.common import broadcast_if_few, settled
from gavel.llm.components import connected_components

#: Bits that the code spans; the last bit takes part in comparisons only.
LENGTH = 63
#: Shingles hashed at a time, which bounds the memory for a very long text.
BLOCK = 1 << 16


def fingerprint(text: str | None, words: int = 3) -> int:
    """Signed 64-bit SimHash of the word shingles of ``text``; 0 for a text without words."""
    lower = (text or "").encode().lower()  # bytes.lower changes A-Z only
    parts = lower.split()
    last = max(len(parts) - words + 1, 1 if parts else 0)
    votes = np.zeros(64, np.int64)
    for at in range(0, last, BLOCK):
        hashes = [xxhash.xxh64_intdigest(b" ".join(parts[i:i + words]), 42) for i in range(at, min(at + BLOCK, last))]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > last, bitorder="little").view("<i8")[0])


def _fingerprints(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = pa.array([fingerprint(t.as_py(), words) for t in batch.column("text")], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), prints], ["doc_id", "print"])
    return run


def anchor_flips(max_bits: int) -> list[list[int]]:
    """For each syndrome, the bits to flip (as a mask) to reach every anchor in range."""
    reach = 1 + (max_bits + 1) // 2
    flips: list[list[int]] = [[] for _ in range(LENGTH + 1)]
    for size in range(reach + 1):
        for places in combinations(range(1, LENGTH + 1), size):
            syndrome = mask = 0
            for p in places:
                syndrome ^= p
                mask |= 1 << (p - 1)
            flips[syndrome].append(mask)
    return flips


def _syndrome(value: Column) -> Column:
    """Which bit to flip for the nearest codeword (0: it is one)."""
    total = F.lit(0)
    for bit in range(6):
        members = sum(1 << (p - 1) for p in range(1, LENGTH + 1) if p >> bit & 1)
        total = total + F.bit_count(value.bitwiseAND(F.lit(members))) % 2 * (1 << bit)
    return total


def _links(max_bits: int):
    def run(groups: pd.Series) -> pd.Series:
        """Links that connect what is connected within each group: at most one for each member."""
        out = []
        for group in groups:
            left, pairs = np.asarray(group, np.int64), []
            ahead: list[int] = []
            while len(left):
                here = ahead.pop() if ahead else int(left[0])
                left = left[left != here]
                near = np.bitwise_count((left ^ here).view(np.uint64)) <= max_bits  # signed numbers count without their sign
                pairs += [{"a": here, "b": int(x)} for x in left[near]]
                ahead += left[near].tolist()
                left = left[~near]
            out.append(pairs)
        return pd.Series(out)
    return F.pandas_udf(run, "array<struct<a:long,b:long>>")


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3,
                max_bits: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (hexadecimal) and ``component_id`` for each row of ``docs``.

    A component holds all documents that links of at most ``max_bits`` differing bits
    connect; its id is the smallest doc_id in it, null if all are null. Texts that are
    null or have no words have fingerprint 0 and are linked like any other.
    """
    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    prints = settled(texts.mapInArrow(_fingerprints(words), "doc_id long, print long"))
    # Each row becomes many at the anchors, so the few bytes here are dealt to as many tasks as a shuffle has.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    first = settled(prints.groupBy("print").agg(F.min("doc_id").alias("first")).repartition(tasks))
    flips = F.array(*[F.array(*[F.lit(m) for m in masks]) for masks in anchor_flips(max_bits)])
    within = F.col("print").bitwiseAND(F.lit((1 << LENGTH) - 1))
    at_anchors = (first.select("print", within.alias("within"), F.explode(flips[_syndrome(within)]).alias("flip"))
                  .select("print", F.col("within").bitwiseXOR(F.col("flip")).alias("anchor")))
    groups = at_anchors.groupBy("anchor").agg(F.collect_list("print").alias("prints")).where("size(prints) > 1")
    links = groups.select(F.explode(_links(max_bits)("prints")).alias("link")).select("link.*")
    roots = connected_components(links)
    label = F.coalesce("root", "print")
    labelled = first.join(roots.withColumnRenamed("node", "print"), "print", "left").select("print", "first", label.alias("root"))
    component = labelled.groupBy("root").agg(F.min("first").alias("component_id"))
    return (prints.join(labelled.join(component, "root").select("print", "component_id"), "print")
            .select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3,
                     max_bits: int = 2) -> DataFrame:
    """The documents of which each is the first of its component; all columns stay.

    Documents without an id cannot be told apart by id and all stay.
    """
    found = near_copies(docs, id_col, text_col, words, max_bits)
    dropped = settled(found.where("doc_id != component_id").select(F.col("doc_id").alias("_dropped")).distinct())
    return docs.join(broadcast_if_few(dropped, 1_000_000), F.col(f"`{id_col}`") == F.col("_dropped"), "left_anti")
