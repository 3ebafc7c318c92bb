"""Quality rules: fixed counts over words and lines, and a likelihood ratio of hashed n-grams.

Two multinomials over hashed byte n-grams are counted from the whole input: one over
trusted documents, one over all. A document's score is its log-likelihood ratio per
n-gram, so that length does not matter. Ordinary prose scores near 0, whatever its
language; mark-up debris, shouting and symbol noise score near -1 and below.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.llm.common import broadcast_if_few

#: Bytes in an n-gram, and the number of slots that n-grams are hashed to.
GRAM, SLOTS = 4, 1 << 16
#: A document stays if its score, in nats per n-gram, is at least this.
LEAST_RATIO = -0.25
#: Words in a window that counts as repeated, the least words of a document, and the most repeated words in percent.
REPEAT_WINDOW, LEAST_WORDS, MOST_REPEATED = 8, 20, 30
#: Bytes hashed at a time, which bounds the memory for a very long text.
BLOCK = 1 << 22
SYMBOLS = "#*$%&|<>"


def slot_counts(text: str) -> np.ndarray:
    """How many n-grams of ``text`` fall in each slot."""
    raw = np.frombuffer(f" {text} ".encode(), np.uint8)
    counts = np.zeros(SLOTS, np.int64)
    for at in range(0, len(raw) - GRAM + 1, BLOCK):
        part = raw[at:at + BLOCK + GRAM - 1].astype(np.uint32)
        n = len(part) - GRAM + 1
        code = part[:n].copy()
        for k in range(1, GRAM):
            code = (code << np.uint32(8)) | part[k:k + n]
        counts += np.bincount((code * np.uint32(2654435761)) >> np.uint32(16), minlength=SLOTS)
    return counts


def repeated_words(words: list[bytes], size: int = REPEAT_WINDOW) -> int:
    """Words that lie in some window of ``size`` words which the text has more than once."""
    if len(words) <= size:
        return 0
    # Give equal windows equal numbers, doubling the window from one word to ``size``.
    ids, width = pd.factorize(np.array(words, object))[0].astype(np.int64), 1
    while width < size:
        step = min(width, size - width)
        pairs = ids[:len(ids) - step] * (int(ids.max()) + 1) + ids[step:]
        ids, width = pd.factorize(pairs)[0].astype(np.int64), width + step
    twice = np.bincount(ids)[ids] > 1
    if not twice.any():
        return 0
    change = np.zeros(len(words) + 1, np.int64)
    at = np.flatnonzero(twice)
    np.add.at(change, at, 1)
    np.add.at(change, at + size, -1)
    return int((np.cumsum(change) > 0).sum())


def base_counts(text: str) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, lines equal to an earlier one, and repeated words."""
    raw = text.encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return (len(words), len(b"".join(words).decode()), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)),
            repeated_words(words))


def _count_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slot counts of a partition: all documents, and the trusted ones."""
    total = np.zeros((2, SLOTS), np.int64)
    for batch in batches:
        for text, trusted in zip(batch.column("text"), batch.column("trusted").to_pylist(), strict=True):
            counts = slot_counts(text.as_py() or "")
            total[0] += counts
            if trusted:
                total[1] += counts
    used = np.flatnonzero(total[0])
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[0][used]), pa.array(total[1][used])],
                                     ["slot", "n", "trusted"])


def fit_ratio(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> np.ndarray:
    """Log ratio of the trusted to the overall share of each slot, from every document.

    ``trusted`` has the ids of the trusted documents in its only column. Without any, all ratios are 0.
    """
    good = trusted.toDF("_trusted").where("_trusted is not null").distinct()
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    marked = rows.join(broadcast_if_few(good, 4_000_000), F.col("id") == F.col("_trusted"), "left").select(
        "text", F.col("_trusted").isNotNull().alias("trusted"))
    counted = (marked.mapInArrow(_count_slots, "slot int, n long, trusted long").groupBy("slot")
               .agg(F.sum("n").alias("n"), F.sum("trusted").alias("trusted")).toPandas())
    shares = np.ones((2, SLOTS))  # one added count each, so that no share is 0
    shares[0, counted["slot"]] += counted["n"]
    shares[1, counted["slot"]] += counted["trusted"]
    if not counted["trusted"].sum():
        return np.zeros(SLOTS)
    return np.log(shares[1] / shares[1].sum()) - np.log(shares[0] / shares[0].sum())


def _judge(ratio: np.ndarray, least: float):
    def run(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            text = text or ""
            counts, (words, chars, symbols, lines, repeats) = slot_counts(text), base_counts(text)
            score = float(counts @ ratio) / max(int(counts.sum()), 1)
            failed = words < LEAST_WORDS or 100 * repeats > MOST_REPEATED * words
            rows.append((words, chars, symbols, lines, repeats, failed, not failed and score >= least, score))
        return pd.DataFrame(rows, columns=["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                           "base_failed", "kept", "log_ratio"])
    return F.pandas_udf(run, "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                             "base_failed boolean, kept boolean, log_ratio double")


def judge(docs: DataFrame, ratio: np.ndarray, text_col: str = "text", least: float = LEAST_RATIO) -> DataFrame:
    """Add the struct ``verdict`` to each row: counts, ``base_failed``, ``kept`` and ``log_ratio``.

    A null text counts as empty and fails for its few words. A column named ``verdict`` is replaced.
    """
    return docs.withColumn("verdict", _judge(ratio, least)(F.col(f"`{text_col}`")))


def report(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its counts and verdict."""
    rows = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    return judge(rows, fit_ratio(rows, trusted)).select("doc_id", "verdict.*")


def keep_good(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that pass; all columns stay."""
    rows = docs.select(F.struct(*[f"`{c}`" for c in docs.columns]).alias("row"), F.col(f"`{text_col}`").alias("text"))
    return judge(rows, fit_ratio(docs, trusted, id_col, text_col)).where("verdict.kept").select("row.*")
