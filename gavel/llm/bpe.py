"""Byte-level BPE: texts to token ids and back.

The tokenizers library merges; it works on characters, so each byte stands for one
printable character. Texts are cut at the split pattern, and only pieces a task has
not met before reach the library, which makes natural text cheap. Decoding turns the
characters back into bytes, so characters that are split over tokens come out whole.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from gavel.llm.common import broadcast_object

#: Pieces, and words, that a process remembers, and the longest worth it.
REMEMBERED, LONGEST = 300_000, 64
#: White space that a word can't be parted from: more than one in a row next to a space, or at either end.
SPACED = re.compile(r"^\s| \s|\s |\s$")


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if printable, else one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens and ids of a file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merges(ranks: dict[bytes, int]) -> list[tuple[bytes, bytes]]:
    """The two parts that each token is merged from, by rank.

    The parts are what is left when the merges of lower rank have been made.
    """
    found = []
    for token, rank in sorted(ranks.items(), key=lambda x: x[1]):
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            scores = [ranks.get(a + b, rank) for a, b in zip(parts, parts[1:], strict=False)]
            at = scores.index(min(scores))
            if scores[at] >= rank:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        if len(parts) == 2:
            found.append((parts[0], parts[1]))
    return found


class Codec:
    """Encodes and decodes with the given ranks; every single byte must have one."""

    def __init__(self, ranks: dict[bytes, int], pairs: list[tuple[bytes, bytes]], pattern: str):
        self.table = str.maketrans(dict(enumerate(byte_characters())))
        tokens = {rank: token for token, rank in ranks.items()}
        self.sizes = np.array([len(tokens.get(i, b"")) for i in range(max(tokens) + 1)], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.table_bytes = np.frombuffer(b"".join(tokens[i] for i in sorted(tokens)), np.uint8)
        vocabulary = {self._shown(t): r for t, r in ranks.items()}
        self.library = Tokenizer(models.BPE(vocabulary, [(self._shown(a), self._shown(b)) for a, b in pairs]))
        self.pieces, self.known, self.words = regex.compile(pattern), {}, {}

    def _shown(self, raw: bytes) -> str:
        return raw.decode("latin-1").translate(self.table)

    def _merged(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian numbers, each piece merged on its own."""
        out = []
        for piece in self.pieces.findall(text):
            ids = self.known.get(piece)
            if ids is None:
                shown = self._shown(piece.encode())
                ids = np.array(self.library.encode(shown, add_special_tokens=False).ids, "<u4").tobytes()
                self._remember(piece, ids)
            out.append(ids)
        return b"".join(out)

    def _remember(self, text: str, ids: bytes) -> None:
        if len(self.known) >= REMEMBERED:
            self.known.clear()
        if len(text) <= LONGEST:
            self.known[text] = ids

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text``.

        The split pattern must also split before a single space between two words, as
        SPLIT does. So words can be looked up with the space before them, and only new
        ones are split further.
        """
        if SPACED.search(text):
            return np.frombuffer(self._merged(text), "<u4")
        words = text.split(" ")
        out = [self._merged(words[0])]
        for word in words[1:]:
            ids = self.words.get(word)
            if ids is None:
                ids = self._merged(" " + word)
                if len(self.words) >= REMEMBERED:
                    self.words.clear()
                if len(word) <= LONGEST:
                    self.words[word] = ids
            out.append(ids)
        return np.frombuffer(b"".join(out), "<u4")

    def decode_bytes(self, ids: np.ndarray) -> bytes:
        """The bytes of ``ids``, gathered from one table of all tokens."""
        sizes = self.sizes[ids]
        shift = self.starts[ids] - np.cumsum(sizes) + sizes
        return self.table_bytes[np.repeat(shift, sizes) + np.arange(sizes.sum())].tobytes()

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; bytes that make no character, as at a cut, become U+FFFD."""
        return self.decode_bytes(ids).decode(errors="replace")

    def offsets(self, ids: np.ndarray) -> np.ndarray:
        """First character and end (exclusive) of each token; tokens that share a character overlap."""
        raw = np.frombuffer(self.decode_bytes(ids), np.uint8)
        character = np.cumsum((raw & 0xC0) != 0x80) - 1  # of each byte
        ends = np.cumsum(self.sizes[ids])
        if not len(ends):
            return np.zeros((0, 2), np.int64)
        return np.stack([character[np.r_[0, ends[:-1]]], character[ends - 1] + 1], 1)


def _shared_codec(docs: DataFrame, path: str, pattern: str):
    """A broadcast Codec, so executors need no file; a process keeps it, and what it remembers, over its tasks."""
    ranks = read_ranks(path)
    return broadcast_object(docs.sparkSession, Codec(ranks, merges(ranks), pattern))


#: Splits a text before merging: contractions, letters, digits and other signs with a space before them, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def encode(docs: DataFrame, path: str, text_col: str = "text", pattern: str = SPLIT) -> DataFrame:
    """Add ``ids`` and ``offsets`` (pairs of character positions) to each row; a null text counts as empty.

    Columns that already have these names are replaced.
    """
    codec = _shared_codec(docs, path, pattern)

    def run(texts: pd.Series) -> pd.DataFrame:
        ids = [codec.value.encode(t or "") for t in texts]
        return pd.DataFrame({"ids": [x.astype(int) for x in ids], "offsets": [codec.value.offsets(x).tolist() for x in ids]})
    coded = F.pandas_udf(run, "ids array<int>, offsets array<array<int>>")(F.col(f"`{text_col}`"))
    rest = [f"`{c}`" for c in docs.columns if c.lower() not in ("ids", "offsets")]
    return docs.withColumn("_coded", coded).select(*rest, "_coded.*")


def decode(rows: DataFrame, path: str, ids_col: str = "ids", pattern: str = SPLIT) -> DataFrame:
    """Add ``decoded``, the text of each row's ids; null ids give an empty text."""
    codec = _shared_codec(rows, path, pattern)

    def run(ids: pd.Series) -> pd.Series:
        return pd.Series([codec.value.decode(np.asarray([] if x is None else x, np.int64)) for x in ids])
    return rows.withColumn("decoded", F.pandas_udf(run, "string")(F.col(f"`{ids_col}`")))


def round_trip(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text", pattern: str = SPLIT) -> DataFrame:
    """``n_tokens`` and digests of the ids and of the decoded bytes for each document, a null text as empty.

    Encodes and decodes in one pass, so ids that nobody needs are not kept.
    """
    codec = _shared_codec(docs, path, pattern)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text in batch.column("text"):
                ids = codec.value.encode(text.as_py() or "")
                out.append((len(ids), hashlib.sha256(ids.tobytes()).hexdigest(),
                            hashlib.sha256(codec.value.decode_bytes(ids)).hexdigest()))
            n, coded, decoded = zip(*out, strict=True) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(coded, pa.string()), pa.array(decoded, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
    rows = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
