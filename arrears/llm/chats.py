"""Chats formatted as training windows of bounded length.

Running sums of the turns' tokens cut a chat into spans of whole turns.  Each window
holds the chat's system turn, the last turns of the span before as far as the
history budget goes, and the turns of its own span.  Repeated turns are context only:
the loss covers each assistant text in the one window where it is new.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrears.llm.common import running_totals, staged

#: A turn is written as OPEN role MIDDLE text CLOSE.
OPEN, MIDDLE, CLOSE = "### ", ":\n", "</turn>\n"

TURNS_PER_BLOCK = 1_000


def escape(text: Column) -> Column:
    """Put a backslash into control strings, and before every backslash, so that none is left in the text."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    text = F.replace(text, F.lit("###"), F.lit("\\###"))
    return F.replace(text, F.lit("</turn>"), F.lit("<\\/turn>"))


def unescape(text: Column) -> Column:
    """Take away each backslash that ``escape`` put in."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def estimated_tokens(text: Column) -> Column:
    """A quarter of the bytes, rounded up, and the markers' share."""
    return (F.ceil(F.octet_length(text) / 4) + 6).cast("long")


def format_chats(
    turns: DataFrame, budget: int = 2_048, history: int = 512, tokens: Column | None = None, learned: str = "assistant"
) -> DataFrame:
    """Windows of at most ``budget`` tokens from (conv_id, turn, role, text): conv_id, window, text, repeated, loss.

    ``repeated`` is the number of leading turns that earlier windows hold too,
    and ``loss`` lists the places of the texts to learn, as (start, chars).
    A turn too long for a window gets one of its own and stays whole.
    ``tokens`` counts a row's tokens, at least 1 (default: an estimate from
    the text's bytes).  A chat's first turn is its system turn if its role is
    ``system``.

    Turns without a ``conv_id`` form one chat, whose ``conv_id`` is null.  Null
    roles and texts count as empty.  Null turns come last; repeated rows
    stay repeated turns.  Windows of a chat are numbered upwards, with gaps.
    Other columns aren't read.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    rows = turns.select(
        F.struct("conv_id").alias("conv"),  # never null itself, so joins find the chat without an id too
        F.coalesce(F.floor(F.col("turn") / TURNS_PER_BLOCK), F.lit(2**62)).cast("long").alias("block"),
        "turn",
        role.alias("role"),
        text.alias("text"),
        (estimated_tokens(text) if tokens is None else tokens).cast("long").alias("tokens"),
    )
    rows = running_totals(rows, "conv", "block", ["turn", "role", "text"], F.col("tokens"), "start").drop("block", "turn")
    rows = staged(rows, "turns")  # the steps below read the sums several times, but the texts once
    is_system = (F.col("start") == 0) & (F.col("role") == "system")
    heads = rows.filter(is_system).select("conv", F.col("tokens").alias("head"))
    rows = rows.join(heads, "conv", "left").withColumn("head", F.coalesce("head", F.lit(0)))
    room = F.greatest(F.lit(1), F.lit(budget - history) - F.col("head"))
    first = F.floor((F.col("start") - F.col("head")) / room)
    last = F.floor((F.col("start") + F.col("tokens") - 1 - F.col("head")) / room)
    # Turns within one stretch of the sum share a window; one that crosses into the next has its own.
    own = F.when(is_system, 0).otherwise(2 * first + (last > first).cast("long"))
    rows = rows.withColumns({"system": is_system, "own": own.cast("long"), "end": F.col("start") + F.col("tokens")})
    spans = rows.groupBy("conv", "own").agg(F.max("end").alias("span_end"))
    spans = spans.withColumn("next", F.lead("own").over(Window.partitionBy("conv").orderBy("own")))
    # A turn near its span's end is in the next span's window too, and the system turn in every window.
    repeats = (F.col("span_end") - F.col("start") <= history) & F.col("next").isNotNull()
    turn = ["start", "own", "role", "text"]
    others = rows.filter(~F.col("system")).join(spans, ["conv", "own"])
    others = others.select("conv", F.explode(F.when(repeats, F.array("own", "next")).otherwise(F.array("own"))).alias("window"), *turn)
    systems = rows.filter("system").join(spans.select("conv", F.col("own").alias("window")), "conv").select("conv", "window", *turn)
    piece = F.concat(F.lit(OPEN), F.replace(escape(F.col("role")), F.lit(MIDDLE), F.lit(":\\\n")), F.lit(MIDDLE))
    held = others.union(systems).select(
        "conv",
        "window",
        "start",
        "own",
        piece.alias("marker"),
        escape(F.col("text")).alias("body"),
        (F.col("role") == learned).alias("learned"),
    )
    return _written(held)


def _written(held: DataFrame) -> DataFrame:
    """One row for each window, with its turns' text and the places to learn."""
    turn = F.struct(
        "start",
        F.concat("marker", "body", F.lit(CLOSE)).alias("text"),
        (F.col("own") < F.col("window")).alias("repeated"),
        F.char_length("marker").alias("before"),
        F.char_length("body").alias("chars"),
        (F.col("learned") & (F.col("own") == F.col("window"))).alias("learned"),
    )
    grouped = held.groupBy("conv", "window").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    state = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,chars:int>>").alias("loss"))

    def add(done: Column, t: Column) -> Column:
        place = F.struct((done["at"] + t["before"]).alias("start"), t["chars"].alias("chars"))
        loss = F.when(t["learned"], F.concat(done["loss"], F.array(place))).otherwise(done["loss"])
        return F.struct((done["at"] + F.char_length(t["text"])).alias("at"), loss.alias("loss"))

    return grouped.select(
        F.col("conv.conv_id"),
        "window",
        F.array_join(F.col("turns.text"), "").alias("text"),
        F.size(F.filter("turns", lambda t: t["repeated"])).alias("repeated"),
        F.aggregate("turns", state, add, lambda done: done["loss"]).alias("loss"),
    )


def read_turns(text: Column) -> Column:
    """The turns of a window's text, as an array of (role, text)."""
    pieces = F.split(text, CLOSE)

    def turn(piece: Column) -> Column:
        middle = F.call_function("instr", piece, F.lit(MIDDLE))
        role = F.substring(piece, F.lit(len(OPEN) + 1), middle - len(OPEN) - 1)
        return F.struct(unescape(role).alias("role"), unescape(F.substring(piece, middle + len(MIDDLE), F.char_length(piece))).alias("text"))

    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)


def chat_digests(turns: DataFrame) -> DataFrame:
    """What the windows of each chat hold, read back from their text, without repeated turns.

    Columns: conv_id, n_turns, turns_sha256 (of role, line end, text, line end
    for each turn), loss_chars, loss_sha256 (of the texts to learn),
    formatted_chars.
    """
    windows = format_chats(turns).withColumn("turns", read_turns(F.col("text")))
    found = F.col("turns")
    new = F.slice(found, F.col("repeated") + 1, F.greatest(F.size(found) - F.col("repeated"), F.lit(0)))
    learned = F.transform("loss", lambda s: unescape(F.substring(F.col("text"), s["start"] + 1, s["chars"])))
    read = windows.select(
        "conv_id",
        "window",
        (F.size(found) - F.col("repeated")).cast("long").alias("n"),
        F.array_join(F.transform(new, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("turns"),
        F.array_join(learned, "").alias("learned"),
        F.char_length("text").cast("long").alias("chars"),
    )
    chats = read.groupBy("conv_id").agg(
        F.sum("n").alias("n_turns"),
        F.array_sort(F.collect_list(F.struct("window", "turns", "learned"))).alias("windows"),
        F.sum("chars").alias("formatted_chars"),
    )
    joined = F.array_join(F.col("windows.learned"), "")
    return chats.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join(F.col("windows.turns"), ""), 256).alias("turns_sha256"),
        F.char_length(joined).cast("long").alias("loss_chars"),
        F.sha2(joined, 256).alias("loss_sha256"),
        "formatted_chars",
    )
