"""Identifier profiles for header and label text.

Workbook headers, utility CSV headers and ledger dictionary labels each have
their own naming profile.  Every profile is a chain of native string
expressions, so a whole column of names is normalised in one projection.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accented vowels and their plain forms, used by every profile's "fold" step.
ACCENTED_VOWELS = "áéíóú"
PLAIN_VOWELS = "aeiou"


def _lit_replace(col: Column, old: str, new: str) -> Column:
    """Replace every non-overlapping occurrence of ``old``, left to right."""
    return F.replace(col, F.lit(old), F.lit(new))


def strip_ws(col: Column) -> Column:
    """Trim all leading and trailing white space (tabs and newlines included)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def collapse_ws(col: Column) -> Column:
    """Trim and turn each inner run of white space into one space."""
    return F.regexp_replace(strip_ws(col), r"\s+", " ")


def sheet_name(col: Column) -> Column:
    """Workbook header profile: ``Ropa de niños`` -> ``ropa_de_ninos``."""
    c = strip_ws(F.lower(col))
    c = _lit_replace(c, "-", " ")
    c = _lit_replace(c, "=", "")
    c = _lit_replace(c, "  ", "_")
    c = _lit_replace(c, " ", "_")
    c = F.regexp_replace(c, r"[*,]", "")
    c = _lit_replace(c, "__", "_")
    c = F.regexp_replace(c, r"[()]", "")
    c = F.translate(c, ACCENTED_VOWELS, PLAIN_VOWELS)
    return _lit_replace(c, "ñ", "n")


def energy_name(col: Column) -> Column:
    """Utility CSV header profile: ``Costo (¢/kWh)`` -> ``costo_cent_kwh``; ñ is kept."""
    c = collapse_ws(F.lower(col))
    c = F.regexp_replace(c, r"[()]", "")
    c = _lit_replace(c, "$", "dollar")
    c = _lit_replace(c, "¢", "cent")
    c = _lit_replace(c, "#", "amount")
    c = _lit_replace(c, "%", "porcentage")
    c = F.translate(c, ACCENTED_VOWELS, PLAIN_VOWELS)
    c = F.regexp_replace(c, r"[/\- ]", "_")
    c = F.regexp_replace(c, r"_+", "_")
    return F.regexp_replace(c, r"^_+|_+$", "")


def ledger_name(col: Column) -> Column:
    """Ledger label profile: ``Ley #9, $2.50`` -> ``ley_number9_dollar2_50``."""
    c = collapse_ws(F.lower(col))
    c = F.translate(c, ACCENTED_VOWELS, PLAIN_VOWELS)
    c = _lit_replace(c, "ñ", "n")
    c = F.regexp_replace(c, r"[(),]", "")
    c = _lit_replace(c, "$", "dollar")
    c = _lit_replace(c, "%", "porcentaje")
    c = _lit_replace(c, "#", "number")
    c = F.regexp_replace(c, r"[./\- ]", "_")
    c = F.regexp_replace(c, r"_+", "_")
    return F.regexp_replace(c, r"^_+|_+$", "")


def macro_name(col: Column) -> Column:
    """Macro workbook header profile: lowercase and trim."""
    return strip_ws(F.lower(col))


def agency_slug(col: Column) -> Column:
    """Agency key: lowercase, trimmed, each run of white space one underscore."""
    return F.regexp_replace(strip_ws(F.lower(col)), r"\s+", "_")


PROFILES = {
    "sheet": sheet_name,
    "energy": energy_name,
    "ledger": ledger_name,
    "macro": macro_name,
}
