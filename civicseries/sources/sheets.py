"""Statistical workbooks as cell tables ``(path, sheet, row, col, text)``.

A spreadsheet's meaning is positional (header rows, month-by-year blocks,
footers).  Position is carried explicitly by ``row`` and ``col``, so every
step here is a filter, a small per-sheet aggregate or an equi-join on
``(path, sheet, row|col)``; nothing depends on the physical order of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicseries.functions.amounts import workbook_amount
from civicseries.functions.names import macro_name, sheet_name, strip_ws
from civicseries.functions.periods import (
    SPANISH_MONTH_NAMES, activity_period_date, calendar_columns, price_label_date, safe_date,
)

PRICE_BOOK = "precios.xlsx"
INDICATOR_BOOK = "indicadores.xlsx"
ACTIVITY_BOOK = "actividad.xlsx"
MACRO_BOOKS = ("macro_a.xlsx", "macro_b.xlsx")
INDICATOR_SHEETS = (3, 19)

# Capitalised month names that mark the rows of an indicator block, with the year row's label.
BLOCK_LABELS = ["Meses"] + [m.capitalize() for m in SPANISH_MONTH_NAMES]


def book(cells: DataFrame, suffixes: str | Sequence[str], sheets: Sequence[int] | tuple | int) -> DataFrame:
    """Cells of the workbooks whose path ends with one of ``suffixes``, on the given sheets."""
    suffixes = [suffixes] if isinstance(suffixes, str) else list(suffixes)
    cond = F.lit(False)
    for s in suffixes:
        cond = cond | F.col("path").endswith(s)
    if isinstance(sheets, int):
        sheet_cond = F.col("sheet") == sheets
    elif isinstance(sheets, tuple) and len(sheets) == 2:
        sheet_cond = F.col("sheet").between(*sheets)
    else:
        sheet_cond = F.col("sheet").isin(list(sheets))
    return cells.where(cond & sheet_cond)


def last_rows(cells: DataFrame) -> DataFrame:
    """``(path, sheet, last_row)``: the last non-empty row of each sheet."""
    return cells.groupBy("path", "sheet").agg(F.max("row").alias("last_row"))


def body_between(cells: DataFrame, first_row: F.Column | int, keep_last: bool = False) -> DataFrame:
    """Cells from ``first_row`` up to, not including, each sheet's last row."""
    lim = last_rows(cells)
    out = (cells.join(lim, ["path", "sheet"])
                .where((F.col("row") >= first_row) & (F.col("row") < F.col("last_row"))))
    return out if keep_last else out.drop("last_row")


def promote_header(cells: DataFrame, header_row: int = 2) -> DataFrame:
    """Body cells named by the header row of their column.

    Price books have one skipped row after the header (body from row 4),
    macro books none (body from row 3); the footer row is dropped.
    """
    sheets = book(cells, [PRICE_BOOK, *MACRO_BOOKS], 1)
    header = sheets.where(F.col("row") == header_row).select("path", "sheet", "col", F.col("text").alias("header"))
    start = F.when(F.col("path").endswith(PRICE_BOOK), header_row + 2).otherwise(header_row + 1)
    body = body_between(sheets, start)
    return body.join(header, ["path", "sheet", "col"]).select("path", "sheet", "row", "col", "header", "text")


def data_rows(cells: DataFrame) -> DataFrame:
    """``(path, sheet, row, label)`` of activity and macro rows whose period cell has a real length.

    Activity labels (sheet 3) have 6 to 8 characters, macro labels (sheet 1)
    exactly 4, counted before cleaning.
    """
    first = cells.where(F.col("col") == 1)
    activity = book(first, ACTIVITY_BOOK, 3).where(F.length("text").between(6, 8))
    macro = book(first, list(MACRO_BOOKS), 1).where(F.length("text") == 4)
    return activity.unionByName(macro).select("path", "sheet", "row", F.col("text").alias("label"))


def keep_data_rows(cells: DataFrame) -> DataFrame:
    """Every cell of the rows kept by ``data_rows``, unchanged."""
    kept = data_rows(cells).select("path", "sheet", "row")
    return cells.join(kept, ["path", "sheet", "row"], "left_semi")


def activity_index(cells: DataFrame) -> DataFrame:
    """``(path, date, index)`` from sheet 3 of activity books."""
    rows = data_rows(book(cells, ACTIVITY_BOOK, 3))
    values = book(cells, ACTIVITY_BOOK, 3).where(F.col("col") == 2).select(
        "path", "sheet", "row", F.col("text").alias("v"))
    return (rows.join(values, ["path", "sheet", "row"], "left")
                .select("path", activity_period_date(F.col("label")).alias("date"),
                        strip_ws(F.col("v")).cast("double").alias("index")))


def indicator_blocks(cells: DataFrame, as_of_year: int = 2024) -> DataFrame:
    """First month-by-year block of each indicator sheet and its valid year columns.

    Rows whose column-2 text is ``Meses`` or a capitalised Spanish month are
    candidates; the first 13 by row form the block, the first being the year
    row.  A year column is valid when its text is an integer from 2000 to
    ``as_of_year + 1``; a repeated year keeps its leftmost column.  Returns
    ``(path, sheet, title, row, month_name, year, text)`` for every block row after
    the year row and valid column; ``title`` is the heading in row 1, column 2.

    Each sheet row is packed into one record and windows over the sheet find its
    heading and year row, so the cells are scanned once.
    """
    rows = (book(cells, INDICATOR_BOOK, INDICATOR_SHEETS).groupBy("path", "sheet", "row")
            .agg(F.sort_array(F.collect_set(F.struct("col", "text"))).alias("cells")))
    second = F.get(F.filter("cells", lambda c: c["col"] == 2), 0)["text"]
    sheet = Window.partitionBy("path", "sheet")
    so_far = sheet.orderBy("row").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("second", second).withColumn("month_name", F.when(F.col("second").isin(BLOCK_LABELS), F.col("second")))
    rows = rows.withColumn("nth", F.count("month_name").over(so_far))
    is_year_row = F.col("month_name").isNotNull() & (F.col("nth") == 1)
    rows = (rows.withColumn("title", F.max(F.when(F.col("row") == 1, F.col("second"))).over(sheet))
            .withColumn("heads", F.max(F.when(is_year_row, F.filter("cells", lambda c: c["col"] > 2))).over(sheet))
            .where(F.col("month_name").isNotNull() & F.col("nth").between(2, 13)))

    def year(cell: F.Column) -> F.Column:
        number = F.when(strip_ws(cell["text"]).rlike(r"^\d+$"), strip_ws(cell["text"]).try_cast("int"))
        return F.when(number.between(2000, as_of_year + 1), number)

    columns = (rows.withColumn("years", F.transform("heads", year))
               .select("*", F.posexplode("years").alias("at", "year"))
               .where(F.array_position("years", F.col("year")) == F.col("at") + 1)
               .withColumn("col", F.get("heads", F.col("at"))["col"]))
    here = F.filter("cells", lambda c: c["col"] == F.col("col"))
    return columns.select("path", "sheet", "title", "row", "month_name", "year", F.get(here, 0)["text"].alias("text"))


def year_grid(cells: DataFrame, as_of_year: int = 2024) -> DataFrame:
    """``indicator_blocks`` without the headings."""
    return indicator_blocks(cells, as_of_year).drop("title")


def month_number(name: F.Column) -> F.Column:
    """1-12 for a full Spanish month name in any case, else null."""
    low = F.lower(strip_ws(name))
    out = None
    for i, m in enumerate(SPANISH_MONTH_NAMES, start=1):
        out = F.when(low == m, F.lit(i)) if out is None else out.when(low == m, F.lit(i))
    return out


def grid_series(grid: DataFrame, *names: str) -> DataFrame:
    """``(path, sheet, date, value)`` and ``names`` of a block; values by the panel profile, signs kept."""
    return grid.select("path", "sheet", *names, safe_date(F.col("year"), month_number(F.col("month_name"))).alias("date"),
                       workbook_amount(F.col("text"), "panel", guard=F.col("year").isNotNull()).alias("value"))


def align(series: DataFrame) -> DataFrame:
    """Align ``(path, metric, date, value)`` on the union of each path's dates.

    Every metric of a path gets a row for every anchor date, null where it has
    no value.  A metric with two rows at one date raises.  A path has few metrics,
    so each date carries the list of them and the series is read once.
    """
    dates = (series.withColumn("__metrics", F.collect_set("metric").over(Window.partitionBy("path")))
             .groupBy("path", "date").agg(F.first("__metrics").alias("__metrics"),
                                          F.collect_list(F.struct("metric", "value")).alias("__points")))
    rows = (dates.select("path", "date", "__points", F.explode("__metrics").alias("metric"))
            .withColumn("__own", F.filter("__points", lambda p: p["metric"] == F.col("metric"))))
    repeated = F.raise_error(F.concat(F.lit("metric "), F.col("metric"), F.lit(" repeats date "),
                                      F.col("date").cast("string"), F.lit(" in "), F.col("path")))
    return rows.select("path", "metric", "date", F.when(F.size("__own") > 1, repeated.cast("double"))
                       .otherwise(F.get("__own", F.lit(0))["value"]).alias("value"))


def indicator_long(cells: DataFrame, as_of_year: int = 2024) -> DataFrame:
    """Aligned monthly indicators with calendar columns."""
    titled = indicator_blocks(cells, as_of_year).where(F.col("title").isNotNull())
    series = grid_series(titled.withColumn("metric", sheet_name(F.col("title"))), "metric")
    aligned = align(series.select("path", "metric", "date", "value"))
    cal = calendar_columns(F.col("date"))
    return aligned.select("path", "metric", "date", *[c.alias(k) for k, c in cal.items()], "value")


def price_long(cells: DataFrame, strict: bool = True) -> DataFrame:
    """Monthly price indices of sheet 1 of price books, long, with calendar columns.

    Row 2 names the metrics (columns 2 on, sheet profile); body rows run from
    row 4 to the row before the footer; column 1 holds the month label.
    """
    sheets = book(cells, PRICE_BOOK, 1)
    header = (sheets.where((F.col("row") == 2) & (F.col("col") > 1) & (strip_ws(F.col("text")) != ""))
              .select("path", "sheet", "col", sheet_name(F.col("text")).alias("metric")))
    body = body_between(sheets, 4, keep_last=True)
    in_body = F.col("row") < F.col("last_row")
    labels = body.where(F.col("col") == 1).select(
        "path", "sheet", "row", price_label_date(F.col("text"), strict=strict, guard=in_body).alias("date"))
    values = body.where(F.col("col") > 1).select("path", "sheet", "row", "col", "text")
    cells_of = labels.join(header, ["path", "sheet"]).join(values, ["path", "sheet", "row", "col"], "left")
    t = strip_ws(F.col("text"))
    number = F.when(t.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"), t.cast("double"))
    if strict:
        # The metric column comes from the header side, so the check cannot be
        # evaluated on cells outside the header's columns.
        number = F.when(F.col("text").isNull(), F.lit(None).cast("double")).when(number.isNotNull(), number) \
            .when(F.col("metric").isNotNull(),
                  F.raise_error(F.concat(F.lit("not a price value: "), F.col("text"))).cast("double"))
    cal = calendar_columns(F.col("date"))
    return cells_of.select("path", "metric", "date", *[c.alias(k) for k, c in cal.items()],
                           number.alias("value"))


def macro_long(cells: DataFrame) -> DataFrame:
    """Annual macro series of both vintages: ``(path, vintage, metric, fiscal_year, value)``."""
    sheets = book(cells, list(MACRO_BOOKS), 1)
    header = (sheets.where((F.col("row") == 2) & (F.col("col") >= 2))
              .select("path", "sheet", "col", macro_name(F.col("text")).alias("metric")))
    rows = data_rows(sheets)
    cleaned = F.regexp_replace(strip_ws(F.col("label")), r"[$(),\-']", "").cast("int")
    vintage = F.when(F.col("path").endswith("macro_b.xlsx"), F.lit("b")).otherwise(F.lit("a"))
    rows = rows.select("path", "sheet", "row", vintage.alias("vintage"),
                       (cleaned + F.when(vintage == "b", 2000).otherwise(0)).cast("int").alias("fiscal_year"))
    values = sheets.where(F.col("col") >= 2).select("path", "sheet", "row", "col", "text")
    joined = rows.join(header, ["path", "sheet"]).join(values, ["path", "sheet", "row", "col"], "left")
    return joined.select("path", "vintage", "metric", "fiscal_year",
                         workbook_amount(F.col("text"), "macro", guard=F.col("metric").isNotNull()).alias("value"))
