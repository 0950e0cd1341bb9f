"""Display rules: money labels, sentence and title case, metric units."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sentence_case(col: Column) -> Column:
    """First character upper-case, every other character lower-case."""
    return F.concat(F.upper(F.substr(col, F.lit(1), F.lit(1))),
                    F.lower(F.substr(col, F.lit(2), F.lit(1 << 30))))


def title_case(col: Column) -> Column:
    """Title case in which every letter after a non-letter is raised.

    Unlike ``initcap``, a letter that follows a digit or punctuation is also
    upper-case (``e2110`` -> ``E2110``).  Runs per character with higher-order
    functions, so it stays inside the JVM.
    """
    chars = F.split(col, "")
    return F.array_join(
        F.transform(
            chars,
            lambda c, i: F.when(
                (i == 0) | ~F.get(chars, i - 1).rlike(r"^\p{L}$"), F.upper(c)
            ).otherwise(F.lower(c)),
        ),
        "",
    )


def _pattern(x: Column, pattern: str) -> Column:
    """``format_number`` with a decimal pattern (half-even, no grouping)."""
    return F.call_function("format_number", x, F.lit(pattern))


def format_money(amount: Column) -> Column:
    """Compact dollar label: ``-$1.5M``, ``$1000.0K``, ``$2``.

    The unit (B, M, K) is picked from the absolute value before rounding; one
    decimal with a unit, none below a thousand.  Rounding is half-even on the
    binary value.
    """
    a = F.abs(amount)
    sign = F.when(amount < 0, F.lit("-")).otherwise(F.lit(""))
    body = (F.when(a >= 1e9, F.concat(_pattern(a / 1e9, "0.0"), F.lit("B")))
            .when(a >= 1e6, F.concat(_pattern(a / 1e6, "0.0"), F.lit("M")))
            .when(a >= 1e3, F.concat(_pattern(a / 1e3, "0.0"), F.lit("K")))
            .otherwise(_pattern(a, "0")))
    return F.when(amount.isNotNull(), F.concat(sign, F.lit("$"), body))


def metric_label(metric: Column) -> Column:
    """Menu label of a metric: underscores become spaces, then sentence case."""
    return sentence_case(F.regexp_replace(metric, "_", " "))


def metric_unit(metric: Column) -> Column:
    """Unit of an electricity metric by its name; the first matching rule wins."""
    return (F.when(metric.endswith("_mkwh"), F.lit("kWh"))
            .when(metric.endswith("_mw"), F.lit("MW"))
            .when(metric.endswith("_mdollar"), F.lit("Millones USD"))
            .when(metric.contains("cent_kwh") | metric.endswith("_centkwh"), F.lit("¢/kWh"))
            .when(metric.endswith("_cent"), F.lit("¢"))
            .when(metric.startswith("clientes_activos"), F.lit("# Clientes"))
            .otherwise(metric_label(metric)))


def ledger_display(account: Column) -> Column:
    """Chart label of a ledger account: ``agua_e2110`` -> ``Agua (2110)``.

    A final spending code (``_e`` and exactly four digits) is shown in
    parentheses; revenue codes are left as words (``Agua R2110``).
    """
    coded = F.regexp_replace(account, r"_e(\d{4})$", " ($1)")
    return title_case(F.regexp_replace(coded, "_", " "))


def category_label(col: Column) -> Column:
    """Award category: trimmed, underscores to spaces, sentence case."""
    trimmed = F.regexp_replace(col, r"^\s+|\s+$", "")
    return sentence_case(F.regexp_replace(trimmed, "_", " "))
