"""Chats formatted for training, in windows of a token budget, and read back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

START, END = "<|im_start|>", "<|im_end|>\n"
#: The first sign of a control string of this or another common template, and what follows it.
CONTROL = r"(<)(?=\||/?s>|/?<)|(\[)(?=/?INST\])"


def escape(text: Column) -> Column:
    """The text without control strings: a backslash goes into each, and backslashes are doubled."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), CONTROL, r"$1$2\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def token_estimate(text: Column) -> Column:
    """Tokens of a turn without a tokenizer: words by length, other signs, and the turn's markers."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{M}]{1,6}+|\p{N}{1,3}+|[^\s\p{L}\p{M}\p{N}]")) + 5


def format_chats(conversations: DataFrame, budget: int = 1024, history: int = 256) -> DataFrame:
    """``conv_id``, ``window``, ``text``, ``repeated`` and ``loss`` of each window of each chat.

    Turns go to windows whole and in order. Prefix sums of their tokens choose the window: with
    the system turn and the repeated turns it keeps to ``budget``, unless a single turn and the
    system turn exceed that. Each window but the first repeats the system turn, if the chat begins with one, and
    the last turns before it that have ``history`` tokens together at most, and at most half of
    what the system turn leaves. A system turn beyond the budget is repeated with up to ``budget``
    tokens of turns. All tokens are estimates (:func:`token_estimate`).

    ``repeated`` is the number of turns repeated. ``loss`` has the spans (``start``, ``end`` in
    characters of ``text``) to learn: the assistant's texts, where they aren't repeated.

    Null texts and roles count as empty, turns with a null number come first, and turns of
    equal number are ordered by role and text. Chats with a null id form one.
    """
    turns = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    ).withColumn("tokens", token_estimate(F.col("text")).cast("bigint"))
    ordered = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    sums = turns.withColumns(
        {
            "until": F.sum("tokens").over(ordered.rowsBetween(Window.unboundedPreceding, 0)) - F.col("tokens"),
            "kept": F.first(F.expr("IF(role = 'system', tokens, 0L)")).over(ordered.rowsBetween(Window.unboundedPreceding, 0)),
        }
    )
    # The sums are cut into cells of 7/8 of a window's room. A turn belongs to the cell in which
    # it begins; the last one of a cell gets a window of its own if the room doesn't hold it.
    opening = budget - budget // 8
    placed = (
        sums.withColumn("back", F.expr(f"greatest(least({history}, ({budget} - kept) DIV 2), 0)"))
        .withColumn("room", F.expr(f"IF(until < {opening} OR kept >= {budget}, {budget}, {budget} - back - kept)"))
        .withColumn("step", F.expr("greatest(room - room DIV 8, 1)"))
        .withColumn("cell", F.expr(f"IF(until < {opening}, 0, 1 + (until - {opening}) DIV step)"))
        .withColumn("begin", F.expr(f"IF(cell = 0, 0, {opening} + (cell - 1) * step)"))
        .withColumn("place", F.expr("2 * cell + IF(until - begin + tokens > room, 1, 0)"))
    )
    along = Window.partitionBy("conv_id").orderBy("until")
    placed = placed.withColumn("opens", F.coalesce(F.col("place") != F.lag("place").over(along), F.lit(True)))
    placed = placed.withColumn("window", F.sum(F.col("opens").cast("int")).over(along).cast("int") - 1)
    # A turn is repeated in the windows that open within the next ``back`` tokens and have room to spare.
    spare = (budget - F.col("kept") - F.sum("tokens").over(Window.partitionBy("conv_id", "window"))).alias("spare")
    opening_turn = F.when(F.col("opens"), F.struct("window", "until", spare))
    placed = placed.withColumn("opening_turn", opening_turn)
    opened = F.collect_list("opening_turn").over(along.rangeBetween(1, history))
    later = F.transform(F.filter(opened, lambda o: o.until - F.col("until") <= F.least("back", o.spare)), lambda o: o.window)
    is_system = (F.col("until") == 0) & (F.col("role") == "system")
    placed = placed.withColumn("later", F.when(is_system, F.array().cast("array<int>")).otherwise(later))
    part = F.struct(
        "until",
        F.concat(F.lit(START), escape(F.col("role")), F.lit("\n")).alias("head"),
        escape(F.col("text")).alias("text"),
        (F.col("role") == "assistant").alias("learn"),
        is_system.alias("system"),
    )
    copies = placed.select("conv_id", "window", "later", part.alias("part")).select(
        "conv_id", "part", F.posexplode(F.concat(F.array("window"), "later")).alias("copy", "window")
    )
    own = F.struct("part.until", "part.head", "part.text", (F.col("part.learn") & (F.col("copy") == 0)).alias("learn"), "part.system")
    windows = copies.groupBy("conv_id", "window").agg(
        F.array_sort(F.collect_list(own)).alias("parts"), F.count_if(F.col("copy") > 0).cast("int").alias("back")
    )
    lead = F.first(F.expr("filter(slice(parts, 1, 1), p -> p.system)")).over(Window.partitionBy("conv_id").orderBy("window"))
    windows = windows.withColumn("lead", lead).select(
        "conv_id",
        "window",
        F.expr("back + IF(window = 0, 0, size(lead))").alias("repeated"),
        F.expr("IF(window = 0, parts, concat(lead, parts))").alias("parts"),
    )
    loss = F.expr(
        f"""aggregate(parts, named_struct('at', 0, 'spans', CAST(array() AS array<struct<start:int,end:int>>)), (done, p) ->
            named_struct('at', done.at + length(p.head) + length(p.text) + {len(END)}, 'spans', IF(p.learn, array_append(done.spans,
                named_struct('start', done.at + length(p.head), 'end', done.at + length(p.head) + length(p.text))), done.spans)),
            done -> done.spans)"""
    )
    text = F.array_join(F.transform("parts", lambda p: F.concat(p.head, p.text, F.lit(END))), "")
    return windows.select("conv_id", "window", text.alias("text"), "repeated", loss.alias("loss"))


def read_chats(windows: DataFrame) -> DataFrame:
    """``conv_id``, ``turns`` (``role``, ``text``), ``learned`` (text under the loss mask) and ``chars``, read from formatted windows."""
    sections = F.split("text", r"<\|im_end\|>\n", -1)
    own = F.expr("slice(sections, repeated + 1, size(sections) - 1 - repeated)")
    turns = F.transform(
        own,
        lambda s: F.struct(
            unescape(F.substring_index(F.substring(s, len(START) + 1, F.length(s)), "\n", 1)).alias("role"),
            unescape(F.substring(s, F.instr(s, "\n") + 1, F.length(s))).alias("text"),
        ),
    )
    learned = F.array_join(F.transform("loss", lambda x: unescape(F.substring(F.col("text"), x.start + 1, x.end - x.start))), "")
    read = windows.withColumn("sections", sections).select(
        "conv_id", F.struct("window", turns.alias("turns"), learned.alias("learned"), F.length("text").alias("chars")).alias("read")
    )
    return read.groupBy("conv_id").agg(F.array_sort(F.collect_list("read")).alias("read")).select(
        "conv_id",
        F.flatten("read.turns").alias("turns"),
        F.array_join("read.learned", "").alias("learned"),
        F.expr("aggregate(read.chars, 0L, (sum, n) -> sum + n)").alias("chars"),
    )


def chat_report(conversations: DataFrame) -> DataFrame:
    """What the formatted windows of each chat hold: turns, text under the loss mask, and size."""
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read_chats(format_chats(conversations)).select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(turns.cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.col("chars").alias("formatted_chars"),
    )
