"""Credentials in texts: known forms by pattern, unknown ones by their entropy.

Besides three fixed forms, any long unbroken string is a candidate. A window
slides over it; its Shannon entropy is kept up to date from the counts of the
two characters that leave and enter. The bar depends on which characters the
string uses, since sixteen symbols cannot reach the entropy of sixty. Strings
that fit the allow-list (identifiers, placeholders) are left out.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavel.llm.spans import apart_from, count_kind, find, let, listing, replace_spans

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
#: A long string starts where a run of its characters starts or where the last match ended.
LONG = r"(?:\G|(?<![A-Za-z0-9+/_-]))[A-Za-z0-9+/_-]{20,}"

WINDOW = 20
#: Character class, and the least entropy in bits that some window must reach. The first that fits counts.
CLASSES = (("[0-9]+", 9.0), ("[0-9a-fA-F]+", 3.0), ("[A-Za-z/_-]+", 4.1), ("[0-9a-z]+|[0-9A-Z]+", 3.5), (".*", 3.8))
#: Strings that look random but are no secrets: UUIDs, placeholders, paths of several lower-case names.
ALLOWED = (r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}", r"(?i).*(example|placeholder|changeme|x{8}|0{8}|12345678).*",
           r"/?+(?:[a-z0-9_-]{1,15}+/){2,}+[a-z0-9_-]*+")  # possessive, since Java matches a repeated group by recursion


def _weight(count: Column) -> Column:
    """``count * log2(count)`` from a table; counts never exceed the window."""
    table = F.array(*[F.lit(c * math.log2(c) if c else 0.0) for c in range(WINDOW + 1)])
    return table[count]


def _occurrences(window: Column, char: Column) -> Column:
    return F.length(window) - F.length(F.replace(window, char, F.lit("")))


def top_entropy(text: Column) -> Column:
    """The highest Shannon entropy in bits of any WINDOW characters of ``text`` (at least that long)."""
    first = F.substring(text, 1, WINDOW)
    total = F.aggregate(F.array_distinct(F.split(first, "")), F.lit(0.0),
                        lambda acc, c: acc + _weight(_occurrences(first, c)))
    start = F.struct(first.alias("window"), total.alias("sum"), total.alias("least"))

    def slide(acc: Column, new: Column) -> Column:
        def moved(shared: Column) -> Column:
            gone, come = _occurrences(shared, F.left(acc["window"], F.lit(1))), _occurrences(shared, new)
            total = acc["sum"] - _weight(gone + 1) + _weight(gone) + _weight(come + 1) - _weight(come)
            return let(total, lambda t: F.struct(F.concat(shared, new).alias("window"), t.alias("sum"),
                                                 F.least(acc["least"], t).alias("least")))
        return let(F.substring(acc["window"], 2, WINDOW - 1), moved)
    rest = F.slice(F.split(text, ""), F.lit(WINDOW + 1), F.greatest(F.length(text) - WINDOW, F.lit(0)))
    return F.aggregate(rest, start, slide, lambda acc: F.lit(math.log2(WINDOW)) - acc["least"] / WINDOW)


def _random_looking(allowed: tuple[str, ...]):
    def keep(hit: Column) -> Column:
        bar = F.lit(None).cast("double")
        for chars, least in reversed(CLASSES):
            bar = F.when(hit.rlike(f"^(?:{chars})$"), F.lit(least)).otherwise(bar)
        listed = F.lit(False)
        for pattern in allowed:
            listed = listed | hit.rlike(f"^(?:{pattern})$")
        return ~listed & (top_entropy(hit) >= bar)
    return keep


def known_forms(text: Column) -> Column:
    """Spans of assigned passwords or tokens, access keys, and long hexadecimal strings."""
    return F.concat(
        find(text, ASSIGN, "assign", 0, lambda h: F.length(F.regexp_extract(h, ASSIGN, 2)) >= 6),
        find(text, ACCESS, "access", 1), find(text, HEX, "hex", 2))


def scan(docs: DataFrame, text_col: str = "text", allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """Add ``known`` (spans of the fixed forms) and ``found`` (those plus high-entropy strings) to each row.

    Whole texts are read; a null text has no spans. Rows keep all their columns; a
    column already named ``known`` or ``found`` is replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    spans = let(known_forms(text), lambda known: F.struct(known.alias("known"), F.concat(
        known, apart_from(find(text, LONG, "entropy", 3, _random_looking(allowed)), known)).alias("found")))
    rest = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("known", "found")]
    return docs.select(*rest, spans.alias("_spans")).select(*rest, "_spans.known", "_spans.found")


def report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: counts of the fixed forms, a digest of their places, and all spans."""
    return scan(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))).select(
        "doc_id", count_kind(F.col("known"), "assign").alias("n_assign"),
        count_kind(F.col("known"), "access").alias("n_access"), count_kind(F.col("known"), "hex").alias("n_hex"),
        F.sha2(listing(F.col("known")), 256).alias("base_sha256"), listing(F.col("found")).alias("spans"))


def redact(docs: DataFrame, text_col: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """The same rows with every secret in the text replaced by ``mark``; null texts stay null."""
    names = docs.columns
    clean = replace_spans(F.col(f"`{text_col}`"), F.col("_found"), mark)
    hidden = scan(docs.select(F.col(f"`{text_col}`").alias("text"), F.struct(*[f"`{c}`" for c in names]).alias("_row")))
    rows = hidden.select("_row.*", F.col("found").alias("_found"))
    return rows.select(*[clean.alias(c) if c == text_col else F.col(f"`{c}`") for c in names])
