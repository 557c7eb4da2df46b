"""Format conversations as training windows of bounded length.

A conversation becomes one or more windows.  Running sums of turn tokens cut it
at turns; every window repeats the system turn and a few turns of history, so
that the model sees the context, and the loss mask covers each assistant text
exactly once, in the window where it is new.

A turn is written as ``<|im_start|>role``, a newline, the text, ``<|im_end|>``
and a newline.  Control strings inside roles and texts get a tilde after their
opening bracket (``<|`` becomes ``<~|``), and one more if they have some
already, so that reading a window back is exact.

Everything is built-in column functions and window functions over the turns of
a conversation; formatting gathers only the turns of one window in a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.native_counts import with_token_counts

START, END = "<|im_start|>", "<|im_end|>\n"
# Control strings of this template and of other common ones.
OPENING, CLOSING = r"(</?|\[/?|<</?)", r"(\||s>|INST\]|SYS>>)"

BUDGET_TOKENS = 2048
HISTORY_TURNS = 2


def escape(text: Column) -> Column:
    """``text`` without control strings; `unescape` restores it."""
    return F.regexp_replace(text, f"{OPENING}(~*){CLOSING}", "$1~$2$3")


def unescape(text: Column) -> Column:
    """Undo `escape`."""
    return F.regexp_replace(text, f"{OPENING}~(~*){CLOSING}", "$1$2$3")


def _header(role: Column) -> Column:
    return F.concat(F.lit(START), escape(F.coalesce(role.cast("string"), F.lit(""))), F.lit("\n"))


def written_turn(role: Column, text: Column) -> Column:
    """A turn as it stands in a window, markers included."""
    return F.concat(_header(role), escape(F.coalesce(text.cast("string"), F.lit(""))), F.lit(END))


def format_windows(
    turns: DataFrame, budget: int = BUDGET_TOKENS, history_turns: int = HISTORY_TURNS, tokens: Column | None = None
) -> DataFrame:
    """Cut conversations into windows of at most ``budget`` tokens.

    ``turns`` holds ``conv_id``, ``turn``, ``role`` and ``text``; ``tokens`` is
    the token count of the `written_turn`.  By default, or where it is null, each
    byte counts as a token: no byte-level vocabulary needs more, but windows
    then hold less than they could.  Turns
    follow each other by ``turn``, then role, then text, nulls first; a null
    role or text is empty.  A turn that exceeds the budget alone has a window
    of its own, whole; no other window exceeds it.  The system turn is repeated
    where it fits, unless it takes more than half of the budget, and history as
    far as the budget then allows.

    Returns one row per window: ``conv_id``, ``window`` (0, 1, ...), ``text``,
    ``n_repeated`` (leading turns repeated from earlier windows), ``n_tokens``
    and ``loss_spans``, an array of ``start`` and ``length`` in code points of
    ``text`` for each new assistant text.
    """
    written = written_turn(F.col("role"), F.col("text"))
    most = F.octet_length(written).cast("long")
    plain = turns.select(
        "conv_id",
        "turn",
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        written.alias("piece"),
        (most if tokens is None else F.coalesce(tokens.cast("long"), most)).alias("tokens"),
    )
    ready = plain.select(
        "conv_id", "turn", "role", "text", "tokens", "piece",
        F.char_length(_header(F.col("role"))).alias("skip"),
        F.char_length(escape(F.col("text"))).alias("length"),
    )

    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = ready.withColumn("place", F.row_number().over(order))
    # The first turn, if it is a system turn, is repeated in every later window.
    first = F.first(F.when(F.col("role") == "system", F.struct("piece", "tokens"))).over(so_far)
    placed = placed.withColumn("system", first)
    room = F.lit(budget) - F.when(_repeatable(budget), F.col("system.tokens")).otherwise(0)
    # Half of the room per stretch of the running sum: the last turn of a
    # stretch reaches at most another half beyond it.  Longer turns stand alone.
    long = F.col("tokens") * 2 > room
    before = F.sum("tokens").over(so_far) - F.col("tokens")
    placed = placed.withColumns({"room": room, "long": long, "stretch": F.floor(before * 2 / room)})
    changed = (
        F.col("long")
        | F.lag("long").over(order)
        | (F.col("stretch") != F.lag("stretch").over(order))
    )
    placed = placed.withColumn("opens", F.coalesce(changed, F.lit(False)) & (F.col("place") > 1))
    # The last turns before each one, nearest last; the system turn is kept apart.
    recent = order.rowsBetween(-history_turns, -1)
    history = F.collect_list(F.when(~((F.col("place") == 1) & F.col("system").isNotNull()), F.struct("piece", "tokens"))).over(recent)
    placed = placed.withColumns(
        {"window": F.sum(F.col("opens").cast("int")).over(so_far), "history": F.when(F.col("opens"), history)}
    )

    new = F.struct("place", "role", "skip", "length", "piece", "tokens")
    windows = placed.groupBy("conv_id", "window").agg(
        F.array_sort(F.collect_list(new)).alias("new"),
        F.max("system").alias("system"),
        F.max("history").alias("history"),
    )
    return _written(windows, budget)


def _repeatable(budget: int) -> Column:
    """Whether there is a system turn that leaves room for others; null without one."""
    return F.col("system.tokens") * 2 <= budget


def _total(turns: Column) -> Column:
    return F.aggregate(turns, F.lit(0).cast("long"), lambda total, t: total + t["tokens"])


def _written(windows: DataFrame, budget: int) -> DataFrame:
    """Join the turns of each window to its text and mark the new assistant texts."""
    none = F.expr("array()").cast("array<struct<piece:string,tokens:bigint>>")
    left = F.lit(budget) - _total(F.col("new"))
    with_system = (F.col("window") > 0) & _repeatable(budget) & (F.col("system.tokens") <= left)
    free = left - F.when(with_system, F.col("system.tokens")).otherwise(0)
    history = F.coalesce("history", none)
    # Take history from its end for as long as it fits.
    fitting = F.filter(history, lambda t, i: _total(F.slice(history, i + 1, F.size(history))) <= free)
    repeated = F.concat(F.when(with_system, F.array(F.col("system"))).otherwise(none), fitting)
    joined = windows.withColumn("repeated", repeated)
    lead = F.array_join(F.transform("repeated", lambda t: t["piece"]), "")
    begin = F.struct(F.char_length(lead).cast("long").alias("at"), F.expr("array()").cast("array<struct<start:bigint,length:bigint>>").alias("spans"))
    return joined.select(
        "conv_id",
        "window",
        F.concat(lead, F.array_join(F.transform("new", lambda t: t["piece"]), "")).alias("text"),
        F.size("repeated").alias("n_repeated"),
        (_total(F.col("repeated")) + _total(F.col("new"))).alias("n_tokens"),
        F.aggregate(
            "new",
            begin,
            lambda done, t: F.struct(
                (done["at"] + F.char_length(t["piece"])).alias("at"),
                F.when(
                    t["role"] == "assistant",
                    F.concat(
                        done["spans"],
                        F.array(F.struct((done["at"] + t["skip"]).alias("start"), t["length"].cast("long").alias("length"))),
                    ),
                ).otherwise(done["spans"]).alias("spans"),
            ),
            lambda done: done["spans"],
        ).alias("loss_spans"),
    )


def read_windows(windows: DataFrame) -> DataFrame:
    """Read formatted windows back into their new turns and masked texts.

    Adds ``turns``, an array of ``role`` and ``text`` without the repeated
    turns, and ``loss_text``, the unescaped text under the loss mask.
    """
    # Every turn ends with END, so the last part is empty.
    parts = F.split("text", r"<\|im_end\|>\n")
    new = F.slice(parts, F.col("n_repeated") + 1, F.size(parts) - 1 - F.col("n_repeated"))
    turn = lambda part: F.struct(
        unescape(F.substring_index(F.substr(part, F.lit(len(START) + 1)), "\n", 1)).alias("role"),
        unescape(F.substr(part, F.locate("\n", part) + 1)).alias("text"),
    )
    masked = F.transform("loss_spans", lambda s: unescape(F.substr("text", s["start"] + 1, s["length"])))
    return windows.withColumns({"turns": F.transform(new, turn), "loss_text": F.array_join(masked, "")})


def counted_turns(turns: DataFrame, ranks_file: str) -> DataFrame:
    """Add ``n_tokens`` to ``turns``: what each turn costs in a window, markers as plain text.

    It replaces a column of that name; all others stay.
    """
    written = turns.withColumn("_written", written_turn(F.col("role"), F.col("text")))
    return with_token_counts(written, "_written", ranks_file).drop("_written")


def conversation_digests(turns: DataFrame, tokens: Column | None = None) -> DataFrame:
    """Format conversations, read them back, and return digests of what was read.

    One row per conversation: ``conv_id``, ``n_turns``, ``turns_sha256`` (of
    role, newline, text, newline per turn), ``loss_chars`` and ``loss_sha256``
    (of the text under the loss mask), and ``formatted_chars`` over all
    windows.  A null ``conv_id`` is a conversation of its own.  ``tokens`` is
    that of `format_windows`.

    A digest covers the whole conversation, so that all its text is gathered in
    one row: each must fit into 2 GB and into the memory of a task.
    """
    read = read_windows(format_windows(turns, tokens=tokens)).select(
        "conv_id",
        F.struct(
            "window",
            F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("turns"),
            "loss_text",
        ).alias("part"),
        F.size("turns").alias("n_turns"),
        F.char_length("text").alias("chars"),
    )
    whole = read.groupBy("conv_id").agg(
        F.sum("n_turns").alias("n_turns"),
        F.array_sort(F.collect_list("part")).alias("parts"),
        F.sum("chars").alias("formatted_chars"),
    )
    told = F.array_join(F.transform("parts", lambda p: p["turns"]), "")
    loss = F.array_join(F.transform("parts", lambda p: p["loss_text"]), "")
    return whole.select(
        "conv_id",
        "n_turns",
        F.sha2(told.cast("binary"), 256).alias("turns_sha256"),
        F.char_length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss.cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
