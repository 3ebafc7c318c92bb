"""Scalar column functions.

Each returns a ``Column`` made only of built-in Spark expressions, so it stays
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "col", "text_date", "safe_log1p", "floor_zero", "truthy_flag", "clean_label", "region_of",
    "round_even", "recency_decay", "quarter_end", "years_between", "months_between_days",
    "clip", "clamp01", "source_weight", "contains_any", "is_museum_id", "safe_ratio",
    "nan_to_null", "TOP_CITIES", "SOURCE_WEIGHTS", "TRUTHY", "INSTITUTION_WORDS",
    "METHOD_WORDS", "year_end",
]


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_date(c) -> Column:
    """Date of a text field whose first ten characters form a valid YYYY-MM-DD date; else null.

    Records deliver dates as text, sometimes with a time after the date and
    sometimes as junk such as ``unknown`` or ``2019-02-30``.
    """
    head = F.substring(col(c), 1, 10)
    return F.when(head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(head, "yyyy-MM-dd"))


def nan_to_null(c) -> Column:
    return F.nanvl(col(c), F.lit(None).cast("double"))


def floor_zero(c) -> Column:
    """Values below 0 become 0; null stays null."""
    x = col(c)
    return F.when(x < 0, F.lit(0.0)).otherwise(x)


def safe_log1p(c) -> Column:
    """ln(1 + x), with 0 for a null or negative input."""
    x = col(c).cast("double")
    return F.when(x.isNull() | (x < 0), F.lit(0.0)).otherwise(F.log1p(x))


# Text values that mean "signed" / "true" once lower-cased and stripped.
TRUTHY = ["1", "true", "yes", "y", "t"]


def truthy_flag(c) -> Column:
    """1 when the text, lower-cased and stripped of white space, is truthy, else 0 (null too)."""
    s = F.lower(F.regexp_replace(col(c).cast("string"), r"^\s+|\s+$", ""))
    return F.when(s.isin(*TRUTHY), F.lit(1)).otherwise(F.lit(0)).cast("long")


def clean_label(c) -> Column:
    """Lower-case, runs of white space as one space, trimmed; null stays null."""
    s = F.lower(F.regexp_replace(col(c), r"\s+", " "))
    return F.regexp_replace(s, r"^ | $", "")


def region_of(c) -> Column:
    """Last comma-separated part of a location, cleaned; null stays null."""
    return clean_label(F.substring_index(col(c), ",", -1))


def round_even(c, digits: int = 0) -> Column:
    """Round half to even at ``digits`` places, as scores are published."""
    scale = 10.0 ** digits
    x = col(c)
    if digits == 0:
        return F.rint(x)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def recency_decay(years) -> Column:
    """exp(-max(years, 0) / 3): 1 for an event at the horizon, decaying over years."""
    y = col(years)
    return F.exp(-F.when(y < 0, F.lit(0.0)).otherwise(y) / F.lit(3.0))


def year_end(year: int) -> Column:
    return F.make_date(F.lit(year), F.lit(12), F.lit(31))


def quarter_end(d) -> Column:
    """Last day of the calendar quarter of a date."""
    return F.last_day(F.add_months(F.trunc(col(d), "quarter"), 2))


def years_between(start, end) -> Column:
    """Whole days from start to end divided by 365.25."""
    return F.datediff(col(end), col(start)).cast("double") / F.lit(365.25)


def months_between_days(start, end) -> Column:
    """Whole days from start to end divided by 30.4375."""
    return F.datediff(col(end), col(start)).cast("double") / F.lit(30.4375)


def clip(c, lo, hi) -> Column:
    """Clip to [lo, hi]; a null value stays null (unlike ``greatest``/``least``)."""
    x = col(c)
    return F.when(x < lo, lo).when(x > hi, hi).otherwise(x)


def clamp01(c) -> Column:
    return clip(c, F.lit(0.0), F.lit(1.0))


def safe_ratio(num, den) -> Column:
    """num / den, null when den is 0 or null."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


# Leading art cities: a gallery located in one of these gets a bonus.
TOP_CITIES = ["Marenport, Averland", "Tessaly, Orrin", "Valdoro, Pell", "Haldane, Kelm",
              "São Aurel, Dastria"]

# Credibility weight of each kind of provenance record, by source name lower-cased
# and stripped; any other or missing source weighs 0.5.
SOURCE_WEIGHTS = {
    "catalogue raisonne": 1.0,
    "catalogue raisonné": 1.0,
    "museum record": 0.95,
    "museum records": 0.95,
    "archival record": 0.9,
    "archive": 0.9,
    "gallery invoice": 0.8,
    "gallery letter": 0.75,
    "auction catalogue": 0.7,
    "published monograph": 0.7,
    "exhibition catalogue": 0.65,
    "press clipping": 0.6,
    "private note": 0.4,
    "oral history": 0.35,
}
DEFAULT_SOURCE_WEIGHT = 0.5

# Owners naming an institution, and acquisition methods that earn a bonus.
INSTITUTION_WORDS = ["museum", "institute", "university"]
METHOD_WORDS = ["commissioned", "bequest", "gift"]


def source_weight(c) -> Column:
    """Credibility weight of a provenance source (see ``SOURCE_WEIGHTS``)."""
    key = F.lower(F.trim(col(c)))
    pairs = []
    for name, weight in SOURCE_WEIGHTS.items():
        pairs += [F.lit(name), F.lit(weight)]
    table = F.create_map(*pairs)
    return F.coalesce(F.try_element_at(table, key), F.lit(DEFAULT_SOURCE_WEIGHT))


def contains_any(c, words) -> Column:
    """True when the lower-cased text contains one of the words; false for null."""
    s = F.lower(col(c))
    cond = F.lit(False)
    for w in words:
        cond = cond | F.coalesce(s.contains(w), F.lit(False))
    return cond


def is_museum_id(c) -> Column:
    """True for owner ids that start with ``MUSEUM-`` in any letter case."""
    return F.coalesce(F.upper(col(c)).startswith("MUSEUM-"), F.lit(False))
