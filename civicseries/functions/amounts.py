"""Amount parsing profiles for statistical grids, macro workbooks and utility CSVs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicseries.functions.names import strip_ws

# Cell texts that mean "no value" in the statistical workbooks (case-sensitive).
MISSING_TOKENS = ["n/d", "**", "-", "no disponible", ""]

_DECIMAL = r"^(\d+\.?\d*|\.\d+)$"
_SIGNED_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

# Characters deleted before a workbook amount is read, per profile.
_DELETED = {"panel": r"[$,()\-]", "macro": r"[$,()\-']"}


def _fail(message: str, text: Column) -> Column:
    return F.raise_error(F.concat(F.lit(message), F.coalesce(text, F.lit("<null>")))).cast("double")


def workbook_amount(text: Column, profile: str = "panel", sign: str = "keep",
                    on_error: str = "raise", guard: Column | None = None) -> Column:
    """Parse a workbook amount such as ``$1,200.5`` or ``(35.0)``.

    Missing-value tokens give null.  A leading minus or enclosing parentheses
    mark a negative unless ``sign="drop"``.  After deleting currency marks,
    commas, parentheses and minus signs (and apostrophes for ``macro``) the
    rest must be a decimal number; otherwise the expression raises, or gives
    null with ``on_error="null"``.

    ``guard`` limits the raise to rows where it holds.  Pass a column that
    comes from the other side of the join that selects the cells to parse:
    the optimizer may push filters on the parsed value below that join, and
    the guard keeps the check from firing on cells the join would drop.
    """
    if profile not in _DELETED:
        raise ValueError(f"unknown amount profile {profile!r}")
    t = strip_ws(text)
    no_dollar = F.regexp_replace(t, r"\$", "")
    negative = no_dollar.startswith("-") | (no_dollar.startswith("(") & no_dollar.endswith(")"))
    body = strip_ws(F.regexp_replace(t, _DELETED[profile], ""))
    magnitude = F.when(body.rlike(_DECIMAL), body.cast("double"))
    signed = F.when(negative & F.lit(sign == "keep"), -magnitude).otherwise(magnitude)
    bad = _fail(f"not a {profile} amount: ", text) if on_error == "raise" else F.lit(None).cast("double")
    if guard is not None and on_error == "raise":
        bad = F.when(guard, bad)
    return (F.when(text.isNull() | t.isin(MISSING_TOKENS), F.lit(None).cast("double"))
            .when(magnitude.isNotNull(), signed)
            .otherwise(bad))


def energy_amount(text: Column, on_error: str = "raise", guard: Column | None = None) -> Column:
    """Utility CSV value: commas deleted, trimmed; empty or ``-`` is null; sign kept."""
    t = strip_ws(F.regexp_replace(text, ",", ""))
    bad = _fail("not a number: ", text) if on_error == "raise" else F.lit(None).cast("double")
    if guard is not None and on_error == "raise":
        bad = F.when(guard, bad)
    return (F.when(text.isNull() | t.isin("", "-"), F.lit(None).cast("double"))
            .when(t.rlike(_SIGNED_NUMBER), t.cast("double"))
            .otherwise(bad))


AWARD_AMOUNT_PATTERN = r"^-?\d+(\.\d{1,2})?\z"
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"


def award_amount_ok(text: Column) -> Column:
    """Award amounts: empty or null, or an optional minus, digits and up to two decimals that fit the type."""
    return text.isNull() | (text == "") | award_amount(text).isNotNull()


def award_amount(text: Column) -> Column:
    """The validated award amount as ``decimal(20,2)``; empty is null."""
    return F.when(text.rlike(AWARD_AMOUNT_PATTERN), text.try_cast("decimal(20,2)"))


def iso_date(text: Column) -> Column:
    """A real calendar date written ``yyyy-MM-dd``, else null."""
    return F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))
