"""Personal data in texts: fixed forms, and more spans by weak supervision.

Besides the fixed forms, tighter patterns propose spans, for instance a phone number
that the fixed form misses because another number follows it. Three labelers vote on
every span: its form, lists of known values (country codes, card issuers, domains,
reserved networks) and the words before it. Nobody labels spans by hand, so
expectation-maximisation estimates from agreement alone how reliable each labeler is.
Its posteriors then train a logistic classifier on the traits of a span, which
decides about the spans beyond the fixed forms.
"""

from __future__ import annotations

from math import exp

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavel.llm.common import settled
from gavel.llm.spans import apart_from, count_kind, find, let, listing

KINDS = ("email", "ip", "card", "phone")

#: A run of the first characters starts a match only at its start or where the last match ended.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9]){13,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"

#: Tighter forms that may stand beside other numbers.
NEAR_CARD = r"(?<![0-9])(?:[0-9]{4}([\x20-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}|3[47][0-9]{2}([\x20-]?)[0-9]{6}\2[0-9]{5})(?![0-9])"
NEAR_PHONE = r"(?<![0-9])(?:\+[0-9]{1,3}[\x20.-]?)?(?:\([0-9]{2,4}\)[\x20.-]?|[0-9]{3}[\x20.-])[0-9]{3,4}[\x20.-][0-9]{4}(?![0-9])"

#: Known values by kind: they start with one of these, or for e-mail end with it.
LISTED = {"email": r"(?i)\.(com|org|net|edu|gov|info|io|de|fr|es|it|uk|eu|ch|at|nl)$", "ip": r"^(?!0|10\.|127\.|169\.254\.|192\.168\.|2[2-5])",
          "card": r"^(4|5[1-5]|2[2-7]|3[47]|6(011|5))", "phone": r"^(\+(1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])|\()"}
#: Words before a span that speak for it, and any that speak against all kinds.
CONTEXT = {"email": r"(?i)(e-?mail|mailto|contact|write to)\W*$", "ip": r"(?i)\b(ip|address|host|server|from)\W*$",
           "card": r"(?i)\b(card|visa|mastercard|amex|payment)( number| no)?\W*$", "phone": r"(?i)\b(phone|tel|call|mobile|fax|cell)\W*$"}
AGAINST = r"(?i)\b(version|release|isbn|order|invoice|section|serial|doi|id|no|ref)\W*$"
#: Characters before a span that count as its context, and those of a stretch of text where they are looked up.
BEFORE, STRETCH = 24, 512
ROUNDS = 50


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether the check digit of a string of digits is right."""
    doubled = F.transform(F.reverse(F.split(number, "")), lambda d, i: d.cast("int") * (1 + i % 2))
    return F.aggregate(doubled, F.lit(0), lambda acc, x: acc + x - F.when(x > 9, 9).otherwise(0)) % 10 == 0


def _is_card(hit: Column) -> Column:
    return let(digits(hit), lambda d: F.length(d).between(14, 19) & passes_luhn(d))


def fixed_forms(text: Column) -> Column:
    """Spans of the four fixed forms."""
    return F.concat(find(text, EMAIL, "email", 0), find(text, IP, "ip", 1, lambda h: h.rlike(rf"^{OCTET}(\.{OCTET}){{3}}$")),
                    find(text, CARD, "card", 2, _is_card),
                    find(text, PHONE, "phone", 3, lambda h: F.length(digits(h)).between(10, 15)))


def _by_kind(kind: Column, patterns: dict[str, str], text: Column) -> Column:
    found = F.lit(False)
    for name, pattern in patterns.items():
        found = F.when(kind == name, text.rlike(pattern)).otherwise(found)
    return found


def _before(stretches: Column, place: Column) -> Column:
    """The BEFORE characters ahead of a place in a text that is cut into stretches."""
    number = F.floor(place / STRETCH).cast("int")
    here = F.left(F.coalesce(F.get(stretches, number), F.lit("")), place % STRETCH)
    return F.right(F.concat(F.when(number > 0, F.get(stretches, number - 1)).otherwise(""), here), F.lit(BEFORE))


def _judged(stretches: Column, span: Column, fixed: bool) -> Column:
    """The span with its votes: 1 for, 0 against, null for none."""
    before = _before(stretches, span["start"])
    form = F.when(span["kind"] == "card", _is_card(span["hit"])).when(
        span["kind"] == "phone", F.length(digits(span["hit"])).between(10, 15)).otherwise(True)
    context = let(before, lambda b: F.when(_by_kind(span["kind"], CONTEXT, b), 1).when(b.rlike(AGAINST), 0))
    return F.struct(span["start"].alias("start"), span["order"].alias("order"), span["end"].alias("end"), span["kind"].alias("kind"),
                    F.lit(fixed).alias("fixed"), form.cast("int").alias("form"),
                    _by_kind(span["kind"], LISTED, span["hit"]).cast("int").alias("listed"), context.alias("context"))


def candidates(text: Column) -> Column:
    """All proposed spans with their votes; those of a fixed form first."""
    near = F.concat(find(text, NEAR_CARD, "card", 2), find(text, NEAR_PHONE, "phone", 3))
    stretches = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{STRETCH}}}"), F.lit(0))
    return let(fixed_forms(text), lambda base: let(stretches, lambda cut: F.concat(
        F.transform(base, lambda s: _judged(cut, s, True)),
        F.transform(apart_from(near, base), lambda s: _judged(cut, s, False)))))


def reliabilities(patterns: list[tuple[tuple, int]]) -> list[float]:
    """The posterior of each vote pattern ((vote or None, ...), count), by expectation-maximisation.

    Labelers err independently, each with a rate of its own for true and for false spans.
    """
    labelers = range(len(patterns[0][0])) if patterns else range(0)
    share, right, wrong = 0.7, [0.8 for _ in labelers], [0.3 for _ in labelers]  # chance of a vote for: if true, if false
    posterior: list[float] = []
    for _ in range(ROUNDS):
        posterior = []
        for votes, _count in patterns:
            yes, no = share, 1 - share
            for j, vote in enumerate(votes):
                if vote is not None:
                    yes, no = yes * (right[j] if vote else 1 - right[j]), no * (wrong[j] if vote else 1 - wrong[j])
            posterior.append(yes / (yes + no))

        def rate(j: int, weights: list[float], prior: float) -> float:
            voted = [(w * n, votes[j]) for w, (votes, n) in zip(weights, patterns, strict=True) if votes[j] is not None]
            return (sum(w for w, vote in voted if vote) + 2 * prior) / (sum(w for w, _ in voted) + 2)
        total = sum(n for _, n in patterns)
        share = (sum(p * n for p, (_, n) in zip(posterior, patterns, strict=True)) + 1) / (total + 2)
        right = [rate(j, posterior, 0.8) for j in labelers]
        wrong = [rate(j, [1 - p for p in posterior], 0.3) for j in labelers]
    return posterior


def traits(kind: object, form: object, listed: object, context: object) -> list[float]:
    """What the classifier sees of a span."""
    return [1.0, *(float(kind == k) for k in KINDS), float(form or 0), float(listed or 0), float(context == 1), float(context == 0)]


def train_classifier(rows: list[tuple[list[float], float, int]], rounds: int = 500) -> list[float]:
    """Logistic weights for (traits, probability, count) rows, by gradient steps with a light penalty."""
    weights = [0.0] * (len(rows[0][0]) if rows else len(traits("", 0, 0, None)))
    total = sum(n for *_, n in rows)
    for _ in range(rounds):
        slope = [-1e-3 * w for w in weights]
        for x, p, n in rows:
            miss = (p - 1 / (1 + exp(-sum(w * v for w, v in zip(weights, x, strict=True))))) * n / total
            slope = [s + miss * v for s, v in zip(slope, x, strict=True)]
        weights = [w + 2.0 * s for w, s in zip(weights, slope, strict=True)]
    return weights


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``known`` (spans of the fixed forms) and ``found`` (those and the accepted others) per document.

    Whole texts are read once; a null text has no spans. What reaches the driver is the
    number of spans for each combination of kind and votes, at most 72 rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    spans = settled(docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
                    .select("doc_id", candidates(text).alias("spans")))
    votes = ["kind", "form", "listed", "context"]
    counted = [tuple(r) for r in spans.select(F.explode("spans").alias("s")).groupBy(*[F.col(f"s.{v}").alias(v) for v in votes])
               .count().orderBy(*votes).collect()]
    rows = []
    for kind in KINDS:  # labelers differ in how well they know each kind
        own = [r for r in counted if r[0] == kind]
        rows += [(traits(*r[:4]), p, r[4]) for r, p in zip(own, reliabilities([(r[1:4], r[4]) for r in own]), strict=True)]
    weights = train_classifier(rows)

    def accepted(s: Column) -> Column:
        seen = [F.lit(True), *(s["kind"] == k for k in KINDS), s["form"] == 1, s["listed"] == 1, s["context"] == 1, s["context"] == 0]
        score = F.lit(0.0)
        for w, x in zip(weights, seen, strict=True):
            score = score + F.when(x, F.lit(w)).otherwise(0.0)
        return s["fixed"] | ((s["form"] == 1) & (score > 0))
    return spans.select("doc_id", F.filter("spans", lambda s: s["fixed"]).alias("known"), F.filter("spans", accepted).alias("found"))


def report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: counts of the fixed forms, a digest of their places, and all spans."""
    return scan(docs, id_col, text_col).select(
        "doc_id", *[count_kind(F.col("known"), kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(listing(F.col("known")), 256).alias("base_sha256"), listing(F.col("found")).alias("spans"))
