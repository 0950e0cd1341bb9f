"""Training windows of conversations under a token budget.

Prefix sums of turn tokens cut a conversation into spans of whole turns.  Every
window repeats the system turn and a limited stretch of the turns before it;
what is repeated carries no loss, so each assistant turn is a target once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_END = "</turn>\n"
HEAD, HEAD_END = '<turn role="', '">'
#: Turns of one conversation that are summed together; totals of such runs are summed next.
RUN = 512
#: Pieces that windows are filled with, in one window of full length.
PIECES = 16


def escape(text: Column) -> Column:
    """``text`` without the characters that control strings are made of."""
    for plain, coded in (("&", "&amp;"), ("<", "&lt;"), ('"', "&quot;")):
        text = F.replace(text, F.lit(plain), F.lit(coded))
    return text


def unescape(text: Column) -> Column:
    for plain, coded in (('"', "&quot;"), ("<", "&lt;"), ("&", "&amp;")):
        text = F.replace(text, F.lit(coded), F.lit(plain))
    return text


def _offsets(turns: DataFrame) -> DataFrame:
    """Adds ``start``: the tokens before a turn in its conversation.

    Sums run over ``RUN`` turn numbers at a time and then over the totals, so a very
    long conversation is spread over many tasks.
    """
    order = [F.col(c).asc_nulls_first() for c in ("turn", "role", "text")]
    turns = turns.withColumn("run", F.floor(F.coalesce("turn", F.lit(-1)) / RUN))
    inner = Window.partitionBy("conv_id", "run").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    outer = Window.partitionBy("conv_id").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    totals = (turns.groupBy("conv_id", "run").agg(F.sum("tokens").alias("total"))
              .select(F.col("conv_id").alias("c"), F.col("run").alias("r"),
                      F.coalesce(F.sum("total").over(outer), F.lit(0)).alias("before")))
    return (turns.withColumn("within", F.coalesce(F.sum("tokens").over(inner), F.lit(0)))
            .join(totals, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("run") == F.col("r")))
            .select("conv_id", "role", "text", "tokens", (F.col("before") + F.col("within")).alias("start")))


def _filled(own: DataFrame) -> DataFrame:
    """``own`` turns with neighbouring pieces joined into windows of up to ``room`` tokens.

    Only the pieces' sizes of ``RUN`` pieces come together in a row, never their text.
    """
    sizes = own.groupBy("conv_id", "piece").agg(F.sum("tokens").alias("n"), F.first("room").alias("room"))
    runs = sizes.groupBy("conv_id", F.floor(F.col("piece") / RUN).alias("run")).agg(
        F.sort_array(F.collect_list(F.struct("piece", "n", "room"))).alias("pieces"))
    start = F.struct(F.lit(0).cast("bigint").alias("sum"), F.lit(-1).cast("bigint").alias("window"),
                     F.array().cast("array<struct<piece:bigint,window:bigint>>").alias("done"))

    def add(state: Column, p: Column) -> Column:
        fits = (state["window"] >= 0) & (state["sum"] + p["n"] <= p["room"])
        window = F.when(fits, state["window"]).otherwise(p["piece"])
        return F.struct((F.when(fits, state["sum"]).otherwise(0) + p["n"]).alias("sum"), window.alias("window"),
                        F.array_append(state["done"], F.struct(p["piece"].alias("piece"), window.alias("window"))).alias("done"))

    windows = runs.select(F.col("conv_id").alias("c"), F.inline(F.aggregate("pieces", start, add)["done"]).alias("p", "window"))
    return own.join(windows, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("piece") == F.col("p"))).drop("c", "p", "piece")


def training_windows(conversations: DataFrame, budget: int = 2048, history: int = 256, tokens: Column | None = None) -> DataFrame:
    """Windows of at most ``budget`` tokens, in which every turn is new exactly once.

    ``conversations`` has conv_id, turn, role and text.  ``tokens`` counts a row's tokens;
    by default a turn counts one for four characters and four for its marks.  Returns conv_id, window (rising with the
    turns), n_repeated (leading turns repeated from earlier windows), text and
    loss_spans (start and end, in characters of ``text``, of new assistant turns).

    A window repeats the system turn and up to ``history`` tokens of the turns before it, as
    far as the budget reaches.  Only a turn that does not fit beside the system turn exceeds
    it, in a window without history.  Null texts and roles count
    as empty, rows with a null conv_id form one conversation, and rows with equal turn
    numbers follow each other by role and text, repeated rows included.  An empty table
    gives no windows; other columns are ignored.
    """
    counted = F.ceil(F.length(F.coalesce("text", F.lit(""))) / 4) + 4 if tokens is None else F.coalesce(tokens, F.lit(0))
    turns = _offsets(conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        counted.cast("bigint").alias("tokens")))
    opening = (F.col("start") == 0) & (F.col("role") == "system")
    system = turns.filter(opening).select(
        F.col("conv_id").alias("s"), F.col("text").alias("system_text"), F.col("tokens").alias("system_tokens"))
    turns = turns.join(system.drop("system_text"), F.col("conv_id").eqNullSafe(F.col("s")), "left").drop("s")
    left = F.greatest(F.lit(budget) - F.coalesce("system_tokens", F.lit(0)), F.lit(0))
    room = left - F.least(F.lit(history), F.floor(left / 2))
    stretch = F.greatest(F.floor(room / PIECES), F.lit(1))
    first, last = F.floor(F.col("start") / stretch), F.floor((F.col("start") + F.greatest("tokens", F.lit(1)) - 1) / stretch)
    # Even pieces hold the turns inside one stretch of tokens, odd ones the turn across its end.
    own = _filled(turns.select("conv_id", "start", "role", "text", "tokens", opening.alias("opening"), room.alias("room"), left.alias("left"),
                               (2 * first + (last > first).cast("int")).cast("bigint").alias("piece")))
    own = own.withColumn("repeated", F.lit(False))
    begins = own.groupBy("conv_id", "window").agg(
        F.min("start").alias("begin"), F.least(F.lit(history), F.first("left") - F.sum("tokens")).alias("history")).select(
        F.col("conv_id").alias("c"), F.col("window").alias("w"), "begin", "history")
    order = Window.partitionBy("c").orderBy("w")
    # History reaches back over few windows, as two neighbours together are longer than it.
    later = begins.select("c", "w", F.array(*[F.lead(F.struct("w", "begin", "history"), k).over(order) for k in range(1, 5)]).alias("later"))
    recent = (own.filter(~F.col("opening")).join(later, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("window") == F.col("w")))
              .select("conv_id", "start", "role", "text", F.explode(F.filter(
                  "later", lambda x: x.isNotNull() & (F.col("start") + x["history"] >= x["begin"]))).alias("next"))
              .select("conv_id", "start", "role", "text", F.col("next.w").alias("window"), F.lit(True).alias("repeated")))
    kept = (begins.filter("begin > 0").join(system, F.col("c").eqNullSafe(F.col("s")))
            .select(F.col("c").alias("conv_id"), F.lit(0).cast("bigint").alias("start"), F.lit("system").alias("role"),
                    F.col("system_text").alias("text"), F.col("w").alias("window"), F.lit(True).alias("repeated")))
    head = F.concat(F.lit(HEAD), escape(F.col("role")), F.lit(HEAD_END))
    rows = own.drop("opening", "tokens", "room", "left").unionByName(recent).unionByName(kept).select(
        "conv_id", "window", "start", "repeated", "role", head.alias("head"), escape(F.col("text")).alias("body"))
    before = Window.partitionBy("conv_id", "window").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    size = F.length("head") + F.length("body") + len(TURN_END)
    placed = rows.withColumn("at", F.coalesce(F.sum(size).over(before), F.lit(0)) + F.length("head"))
    target = ~F.col("repeated") & (F.col("role") == "assistant")
    span = F.when(target, F.struct(F.col("at").alias("start"), (F.col("at") + F.length("body")).alias("end")))
    return (placed.groupBy("conv_id", "window").agg(
        F.sum(F.col("repeated").cast("int")).alias("n_repeated"),
        F.sort_array(F.collect_list(F.struct("start", F.concat("head", "body", F.lit(TURN_END)).alias("piece")))).alias("turns"),
        F.sort_array(F.collect_list(span)).alias("loss_spans"))
        .select("conv_id", "window", "n_repeated", F.array_join(F.col("turns.piece"), "").alias("text"), "loss_spans"))


def new_turns(windows: DataFrame) -> DataFrame:
    """Adds ``turns`` (role and text of the turns that are new) and ``targets``, read from the window's text."""
    pieces = F.split("text", TURN_END)
    fresh = F.slice(pieces, F.col("n_repeated") + 1, F.size(pieces) - 1 - F.col("n_repeated"))

    def parts(piece: Column) -> Column:
        cut = F.split(piece, HEAD_END, 2)
        return F.struct(unescape(F.substring(cut[0], len(HEAD) + 1, 2**31 - 1)).alias("role"), unescape(cut[1]).alias("text"))

    return windows.withColumns({
        "turns": F.transform(fresh, parts),
        "targets": F.transform("loss_spans", lambda s: unescape(
            F.substring("text", (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))))})


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Per conversation, what its windows say when read back: a check that nothing was lost or doubled.

    Returns conv_id, n_turns, turns_sha256 (role, newline, text, newline for each new
    turn), loss_chars and loss_sha256 (all text under loss) and formatted_chars.  A
    digest needs its conversation's text in one row.
    """
    read = new_turns(windows).select(
        "conv_id", F.length("text").alias("chars"), F.size("turns").alias("n"),
        F.struct(
            "window",
            F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("said"),
            F.array_join("targets", "").alias("loss")).alias("part"))
    whole = read.groupBy("conv_id").agg(
        F.sum("n").cast("bigint").alias("n_turns"), F.sum("chars").cast("bigint").alias("formatted_chars"),
        F.sort_array(F.collect_list("part")).alias("parts"))
    loss = F.array_join(F.col("parts.loss"), "")
    return whole.select(
        "conv_id", "n_turns", F.sha2(F.array_join(F.col("parts.said"), ""), 256).alias("turns_sha256"),
        F.length(loss).cast("bigint").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"), "formatted_chars")
