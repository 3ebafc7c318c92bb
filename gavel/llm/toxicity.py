"""Toxicity scores from two character-level Kneser-Ney models, one per class.

Each model predicts the next character of a word from the four before it. Counts of
full n-grams belong to the class; below them both classes back off to the same
continuation counts, so an expression that neither class has seen often weighs
little. A document is scored by the difference of its two log-likelihoods, over all its
words. Toxic texts are mostly ordinary words, so there a word comes from the toxic model
only now and then, and else from the ordinary one. The difference is taken per character,
and also by the root of the number of words, as chance differences add up to that. A
logistic curve over both, fitted on labelled documents that the counts leave out, turns
them into a probability.

The models are one table of n-grams with their log-ratios. Executors get a copy of it if it
is small; otherwise the words of the texts are joined to it, with the same result.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gavel.llm.common import broadcast_if_few, broadcast_object, settled

ORDER, DISCOUNT = 5, 0.75
#: Share of a toxic text's words that come from the toxic model.
SHARE = 0.01
#: Up to this many rows of the n-gram table are copied to the executors; a larger one is joined.
COPIED = 2_000_000
#: Word scores that a process remembers.
REMEMBERED = 400_000
FOLDS = 5
WORD = re.compile(r"[^\W\d_]+")


def fold(doc_id: Column) -> Column:
    """Which of the FOLDS a document belongs to; a null id counts as empty text."""
    return F.pmod(F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")), F.lit(FOLDS))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = (Counter(), Counter())
        for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist(), strict=True):
            counts[toxic].update(WORD.findall((text.as_py() or "").lower()))
        words = list(counts[0].keys() | counts[1].keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array(words, pa.string()), *[pa.array([c[w] for w in words], pa.int64()) for c in counts]],
            ["word", "ordinary", "toxic"])


def _grams(word: Column) -> Column:
    """The n-grams of a word, one for each character and its end."""
    padded = F.concat(F.lit("^" * (ORDER - 1)), word, F.lit("$"))
    return F.transform(F.sequence(F.lit(1), F.length(word) + 1), lambda i: F.substring(padded, i, F.lit(ORDER)))


def gram_counts(labelled: DataFrame) -> DataFrame:
    """Character n-grams of the words of ``labelled`` (``text``, ``toxic`` 0 or 1) with their count in each class."""
    words = (labelled.mapInArrow(_count_words, "word string, ordinary long, toxic long").groupBy("word")
             .agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")))
    return (words.select(F.explode(_grams(F.col("word"))).alias("gram"), "ordinary", "toxic").groupBy("gram")
            .agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")))


def _shared(grams: DataFrame) -> DataFrame:
    """``ending`` and ``shared``: the continuation probability, over both classes, of each n-gram without its first character."""
    levels = [grams]
    for size in range(ORDER - 1, 0, -1):
        levels.append(levels[-1].groupBy(F.substring("gram", 2, size).alias("gram")).agg(F.count("*").alias("n")))
    characters = levels.pop()
    every = characters.agg(F.sum("n").alias("total"), F.count("*").alias("kinds"))
    lower = characters.crossJoin(F.broadcast(every)).select(
        F.col("gram").alias("ending"),
        ((F.col("n") - DISCOUNT + DISCOUNT * F.col("kinds") / (F.col("kinds") + 1)) / F.col("total")).alias("shared"))
    for size, level in zip(range(2, ORDER), reversed(levels[1:]), strict=True):
        context = Window.partitionBy(F.substring("gram", 1, size - 1))
        counted = level.select("gram", "n", F.sum("n").over(context).alias("total"), F.count("*").over(context).alias("kinds"),
                               F.substring("gram", 2, size - 1).alias("ending"))
        lower = counted.join(lower, "ending").select(
            F.col("gram").alias("ending"),
            ((F.col("n") - DISCOUNT + DISCOUNT * F.col("kinds") * F.col("shared")) / F.col("total")).alias("shared"))
    return lower


def log_ratios(grams: DataFrame) -> DataFrame:
    """``gram`` and ``ratio``: toxic minus ordinary log-probability of each n-gram, and of any other n-gram after each context.

    After a context, n-grams that no class has seen differ only in the weight that each class
    gives the shared backoff; its probabilities cancel out. Contexts are one character shorter.
    """
    context = F.substring("gram", 1, ORDER - 1)
    within = Window.partitionBy(context)
    table = grams.select("gram", context.alias("context"), F.substring("gram", 2, ORDER - 1).alias("ending"), *[
        column for c in ("ordinary", "toxic") for column in (
            F.coalesce(F.try_divide(F.greatest(F.col(c) - DISCOUNT, F.lit(0.0)), F.sum(c).over(within)), F.lit(0.0)).alias(c),
            F.coalesce(F.try_divide(DISCOUNT * F.count_if(F.col(c) > 0).over(within), F.sum(c).over(within)), F.lit(1.0))
            .alias(f"{c}_rest"))])
    ordinary, toxic = (F.col(c) + F.col(f"{c}_rest") * F.col("shared") for c in ("ordinary", "toxic"))
    seen = table.join(_shared(grams), "ending").select("gram", (F.log(toxic) - F.log(ordinary)).alias("ratio"))
    others = table.groupBy(F.col("context").alias("gram")).agg(
        (F.log(F.first("toxic_rest")) - F.log(F.first("ordinary_rest"))).alias("ratio"))
    return seen.union(others)


def _codes(characters: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit code for each ``size`` characters in a row."""
    n = max(len(characters) - size + 1, 0)
    code = np.zeros(n, np.uint64)
    for k in range(size):
        code = code * np.uint64(6364136223846793005) + characters[k:k + n]
    return code


def _characters(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64)


class Scorer:
    """Log-ratios of words and documents, from the table of ``log_ratios`` as sorted arrays."""

    def __init__(self, ratios: pd.DataFrame):
        self.tables = []
        for size in (ORDER, ORDER - 1):
            table = ratios[ratios["gram"].str.len() == size]
            codes = _codes(_characters("".join(table["gram"])), size)[::size]
            order = np.argsort(codes)
            self.tables.append((codes[order], table["ratio"].to_numpy(np.float32)[order]))
        self.known: dict[str, float] = {}

    def words(self, words: list[str]) -> np.ndarray:
        """The sum of the log-ratios of each word's n-grams."""
        sizes = np.array([len(w) + 1 for w in words])
        text = _characters("".join(["^" * (ORDER - 1) + w + "$" for w in words]))
        first = np.cumsum(sizes) - sizes  # of each word's n-grams; its padding shifts them in the text
        at = np.arange(sizes.sum()) + np.repeat(np.arange(len(words)) * (ORDER - 1), sizes)
        values = np.zeros(len(at))
        for size, (codes, ratios) in zip((ORDER - 1, ORDER), reversed(self.tables), strict=True):
            if len(codes):
                wanted = _codes(text, size)[at]
                place = np.minimum(np.searchsorted(codes, wanted), len(codes) - 1)
                values = np.where(codes[place] == wanted, ratios[place], values)
        return np.add.reduceat(values, first)

    def score(self, text: str | None) -> tuple[float, float]:
        """Log-ratio of the whole text for each character, and for the root of its number of words; 0 without words."""
        words = WORD.findall((text or "").lower())
        if not words:
            return 0.0, 0.0
        new = list(set(words).difference(self.known))
        if len(self.known) + len(new) > REMEMBERED:
            self.known, new = {}, list(set(words))
        if new:
            mixed = np.logaddexp(math.log(1 - SHARE), math.log(SHARE) + self.words(new))
            self.known.update(zip(new, mixed.tolist(), strict=True))
        total = math.fsum(self.known[w] for w in words)
        return total / (sum(map(len, words)) + len(words)), total / math.sqrt(len(words))


def fit_curve(values: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[list[float], float]:
    """Slopes and offset of a logistic curve by Newton steps; a light penalty keeps separable data finite.

    ``values`` has a column for each input.
    """
    if not len(values):
        return [0.0] * values.shape[1], 0.0
    middle = np.average(values, axis=0, weights=weights)
    spread = np.sqrt(np.average((values - middle) ** 2, axis=0, weights=weights))
    spread[spread == 0] = 1
    design = np.column_stack([(values - middle) / spread, np.ones(len(values))])
    curve, penalty = np.zeros(design.shape[1]), np.diag([1e-2] * values.shape[1] + [1e-4])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ curve, -30, 30)))
        slope = design.T @ (weights * (labels - p)) - penalty @ curve
        bend = (design * (weights * p * (1 - p))[:, None]).T @ design + penalty
        curve = curve + np.linalg.solve(bend, slope)
    slopes = curve[:-1] / spread
    return slopes.tolist(), float(curve[-1] - slopes @ middle)


def _score_with_copies(rows: DataFrame, ratios: DataFrame) -> DataFrame:
    """``doc_id``, ``log_ratio`` and ``by_root`` of each row, by a copy of the table in each process."""
    model = broadcast_object(rows.sparkSession, Scorer(ratios.toPandas()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([model.value.score(t.as_py()) for t in batch.column("text")], float).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, found.T.copy())], ["doc_id", "log_ratio", "by_root"])
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, log_ratio double, by_root double")


def _words_of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for digest, text in zip(batch.column("digest"), batch.column("text"), strict=True):
            counts = Counter(WORD.findall((text.as_py() or "").lower()))
            yield pa.RecordBatch.from_arrays(
                [pa.array([digest.as_py()] * len(counts), pa.string()), pa.array(list(counts), pa.string()),
                 pa.array(list(counts.values()), pa.int64())], ["digest", "word", "n"])


def _score_with_joins(rows: DataFrame, ratios: DataFrame) -> DataFrame:
    """The same as ``_score_with_copies`` for a table of any size. Equal texts are scored once."""
    rows = rows.withColumn("digest", F.md5(F.col("text").cast("binary")))
    held = settled(rows.select("digest", "text").mapInArrow(_words_of_texts, "digest string, word string, n long").distinct())
    grams = (held.select("word").distinct().select("word", F.explode(_grams(F.col("word"))).alias("gram"))
             .withColumn("context", F.substring("gram", 1, ORDER - 1)))
    others = ratios.select(F.col("gram").alias("context"), F.col("ratio").alias("other"))
    words = (grams.join(ratios, "gram", "left").join(others, "context", "left")
             .groupBy("word").agg(F.sum(F.coalesce("ratio", "other", F.lit(0.0))).alias("ratio")))
    ordinary, toxic = F.lit(math.log(1 - SHARE)), F.col("ratio") + math.log(SHARE)
    mixed = F.greatest(ordinary, toxic) + F.log1p(F.exp(-F.abs(ordinary - toxic)))
    texts = held.join(words, "word").groupBy("digest").agg(
        F.sum(F.col("n") * mixed).alias("total"), F.sum("n").alias("words"), F.sum(F.col("n") * (F.length("word") + 1)).alias("size"))
    return rows.select("doc_id", "digest").join(texts, "digest", "left").select(
        "doc_id", F.coalesce(F.col("total") / F.col("size"), F.lit(0.0)).alias("log_ratio"),
        F.coalesce(F.col("total") / F.sqrt("words"), F.lit(0.0)).alias("by_root"))


def score_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1), ``predicted`` and ``log_ratio`` (per character) for each row of ``docs``.

    ``labels`` has ``doc_id`` and ``toxic``; a document labelled both ways counts as toxic.
    Documents of fold 0 are held out: their labels are never read. Fold 1 fits the curve,
    the others the counts. Null and empty texts score like a text without evidence; if no
    toxic document is labelled, all score 0.
    """
    rows = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    learnt = (labels.where((fold(F.col("doc_id")) > 0) & F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
              .groupBy(F.col("doc_id").alias("labelled")).agg(F.max("toxic").cast("int").alias("toxic")))
    learnt = broadcast_if_few(settled(learnt), 4_000_000)
    same = F.col("doc_id") == F.col("labelled")
    grams = settled(gram_counts(rows.where(fold(F.col("doc_id")) > 1).join(learnt, same).select("text", "toxic")))
    ratios = settled(log_ratios(grams))
    scored = settled((_score_with_copies if ratios.count() <= COPIED else _score_with_joins)(rows, ratios))
    tally = (scored.where(fold(F.col("doc_id")) == 1).join(learnt, same)
             .groupBy(F.round("log_ratio", 4).alias("x"), F.round("by_root", 2).alias("y"), "toxic").count().toPandas())
    held_out = (fold(F.col("doc_id")) == 0).alias("held_out")
    if grams.where("toxic > 0").isEmpty():
        return scored.select("doc_id", held_out, F.lit(0.0).alias("score"), F.lit(0).alias("predicted"), "log_ratio")
    slopes, offset = fit_curve(tally[["x", "y"]].to_numpy(float), tally["toxic"].to_numpy(float), tally["count"].to_numpy(float))
    score = 1 / (1 + F.exp(-(F.col("log_ratio") * slopes[0] + F.col("by_root") * slopes[1] + offset)))
    return (scored.select("doc_id", held_out, score.alias("score"), "log_ratio")
            .select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "log_ratio"))
