"""Tokenized documents packed into sequences of one length, by the histogram of their lengths.

A plan needs to know only how many pieces there are of each length. The longest go first,
each to the sequence that is filled least, and equally filled sequences are handled as
one group, so planning takes the same time for a thousand pieces as for a trillion.
Pieces are then numbered in order of length, and the plan says for each stretch of
numbers which sequences it goes to.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gavel.llm.common import broadcast_object, settled
from gavel.operators.ranking import global_positions

#: Words, and parts of words, that a process remembers, and the longest worth it.
REMEMBERED, LONGEST = 1_000_000, 64
#: How the tokenizer parts a word of ASCII letters, digits and signs.
PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")


class Words(dict):
    """From each word (bytes, A-Z in lower case) to its ids (little-endian numbers); learns new words when asked.

    For tokenizers that drop white space, as word_bpe_49k does, so each word can be encoded on its own.
    """

    def __init__(self, definition: str):
        super().__init__()
        self.definition = definition
        self.library = Tokenizer.from_str(definition)
        self.library.encode_special_tokens = True  # their names in a text are ordinary text
        self.model, self.parts = self.library.model, {}

    def __reduce__(self):
        return Words, (self.definition,)

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if text.isascii() and text.isprintable() and len(text) <= LONGEST:
            ids = b"".join([self.parts.get(p) or self._part(p) for p in PARTS.findall(text)])
        else:
            ids = np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if len(word) <= LONGEST:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = ids
        return ids

    def _part(self, part: str) -> bytes:
        ids = np.array([t.id for t in self.model.tokenize(part)], "<u4").tobytes()
        if len(self.parts) >= REMEMBERED:
            self.parts.clear()
        self.parts[part] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.encode().lower().split()))


def pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """``doc_id``, ``start``, ``length``, ``ids_crc32`` and ``doc_tokens`` of stretches of at most ``capacity`` tokens.

    ``tokenizer`` is the text of a tokenizer file. ``end_id`` follows the tokens of each document.
    """
    words = broadcast_object(docs.sparkSession, Words(tokenizer))  # a process keeps it, and what it has learnt, over its tasks
    end = np.array([end_id], "<u4").tobytes()
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, starts, lengths, sums, totals = [], [], [], [], []
            for row, text in enumerate(batch.column("text")):
                ids = words.value.encode(text.as_py() or "") + end
                total = len(ids) // 4
                for at in range(0, total, capacity):
                    part = ids[4 * at:4 * (at + capacity)]
                    rows.append(row)
                    starts.append(at)
                    lengths.append(len(part) // 4)
                    sums.append(zlib.crc32(part))
                    totals.append(total)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int32())), *[pa.array(c, pa.int64()) for c in (starts, lengths, sums, totals)]], names)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(cut, f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long")


def plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where pieces go, shortest sequence first, for ``counts`` of pieces by length.

    Rows of (first piece, times, length, first sequence, offset): from that piece on, each
    of the following sequences takes ``times`` pieces, from ``offset`` on. Pieces are
    numbered by increasing length. There are a few rows for each length and room, however
    many pieces.
    """
    first, number = {}, 0
    for length in sorted(counts):
        first[length], number = number, number + counts[length]
    rows, used = [], 0
    groups: list[tuple[int, int, int]] = []  # (-room, first sequence, sequences), the most room first
    for length in sorted(counts, reverse=True):
        piece, left = first[length], counts[length]
        while left:
            if groups and -groups[0][0] >= length:
                room, sequence, size = heapq.heappop(groups)
                room = -room
                # As many at once as it takes to be fuller than the next group.
                times = (room + groups[0][0]) // length + 1 if groups else room // length
                times = min(times, room // length, left)
                taken = min(size, left // times)
                if taken < size:
                    heapq.heappush(groups, (-room, sequence + taken, size - taken))
            else:
                room, sequence, times = capacity, used, min(capacity // length, left)
                taken = left // times
                used += taken
            rows.append((piece, times, length, sequence, capacity - room))
            piece, left = piece + taken * times, left - taken * times
            if room > times * length:
                heapq.heappush(groups, (times * length - room, sequence, taken))
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 2, id_col: str = "doc_id",
         text_col: str = "text") -> DataFrame:
    """One row per piece of a document, with its ``sequence_id`` and its ``offset`` there.

    ``start`` and ``length`` are counted in tokens of the document, ``doc_tokens`` are all of
    them and ``ids_crc32`` is the checksum of the piece's ids. Documents longer than a
    sequence are cut; a null or empty text is its end token alone. Repeated rows and ids,
    and null ids, are packed like any other.
    """
    rows = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    cut = settled(pieces(rows, tokenizer, capacity, end_id))
    numbered = global_positions(cut, ["length", "doc_id", "start"], "_piece")
    counts = {r.length: r["count"] for r in cut.groupBy("length").count().collect()}  # at most one row per length
    shared = docs.sparkSession.sparkContext.broadcast(plan(counts, capacity))
    names = [*cut.columns, "sequence_id", "offset"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            piece = batch.column("_piece").to_numpy()
            first, times, length, sequence, offset = shared.value[np.searchsorted(shared.value[:, 0], piece, "right") - 1].T
            ahead = piece - first
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in names[:-2]], pa.array(sequence + ahead // times),
                                              pa.array(offset + ahead % times * length)], names)
    kind = cut.schema["doc_id"].dataType.simpleString()
    return numbered.mapInArrow(place, f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")
