"""Formatting conversations as training windows within a token budget, with SQL functions alone.

A turn is written as ``<turn>ROLE<says>TEXT</turn>`` and a line break. Where a role or text has one
of these markers, a backslash is put after its ``<``; a marker that has backslashes there already
gets one more. So a text cannot forge a turn, the escape can be undone, and all else is unchanged.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.frames import text_or_empty

WINDOW_TOKENS = 2048
HISTORY_TOKENS = 512

OPEN = "<turn>"
SAYS = "<says>"
CLOSE = "</turn>\n"
_MARKER_TOKENS = 3
_MARKER_SUFFIX_PATTERN = r"(?=\\*+(?:turn|says|/turn)>)"
# Prefix sums are taken within slices of 1,024 turn numbers, and then across the slices.
_SLICE_BITS = 10
_SLICE_KEYS = ["conversation", "slice"]
_MAX_SLICE_ID = (1 << 63) - 1


def estimate_tokens(text: Column) -> Column:
    """About how many tokens a text has: one per mark, and one per four letters or digits."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{N}]{1,4}|\S"))


def build_chat_windows(
    turns: DataFrame,
    window_tokens: int = WINDOW_TOKENS,
    history_tokens: int = HISTORY_TOKENS,
    count_tokens: Callable[[Column], Column] = estimate_tokens,
) -> DataFrame:
    """Cut conversations (``conv_id``, ``turn``, ``role``, ``text``) into windows of whole turns.

    Every turn is new in exactly one window. Before its new turns, a window repeats the system turn
    that opens the conversation, and as many of the latest turns as fit in ``history_tokens``.

    A row has ``conv_id``, the position ``first_turn`` of its first new turn among the
    conversation's ``conv_turns``, the formatted ``text``, its ``n_turns``, how many of them are
    repeated (``n_repeated``) and its ``n_tokens``. The loss mask ``loss_spans`` covers the texts of
    the new assistant turns, in code points from 0. Nothing is cut short: a turn that cannot fit
    stands alone with the system turn and is ``over_budget``.

    A null role or text is empty. Null turn numbers come last, ties go by role and then text, and
    repeated rows are repeated turns. Rows without an id form one conversation. Other columns are
    ignored, and no rows give no rows. Texts are shuffled once, and a second time only where a long
    conversation is spread over tasks.
    """
    if window_tokens < 1 or history_tokens < 0:
        raise ValueError(
            "a window needs at least one token, and its history cannot be negative"
        )
    room = F.greatest(window_tokens - F.coalesce("system.tokens", F.lit(0)), F.lit(1))
    history = F.least(F.lit(history_tokens), F.floor(room / 2))

    def cell(offset: Column) -> Column:
        return F.floor(F.greatest(offset - history, F.lit(0)) / (room - history))

    # A turn belongs to the cell in which it starts, and is lent to the next if it may be history.
    start = F.col("turn.start")
    cells = _collect_window_turns(
        _add_turn_offsets(turns, count_tokens)
        .withColumn("cell", F.explode(F.sequence(cell(start), cell(start + history))))
        .withColumn(
            "own", F.when(F.col("cell") == cell(start), F.greatest(start, F.lit(0)))
        )
    )
    # Only a cell's last turn can overrun the room. It then gets a span of its own.
    begin = F.col("begin")
    last = F.element_at("turns", -1)
    end = last["start"] + last["tokens"]
    spans = F.when(
        (end - begin <= room) | (last["start"] <= begin),
        F.array(_span_struct(begin, end)),
    )
    spans = spans.otherwise(
        F.array(_span_struct(begin, last["start"]), _span_struct(last["start"], end))
    )

    begin, end = F.col("span.start"), F.col("span.end")
    earliest = F.least(begin, F.greatest(begin - history, end - room, F.lit(0)))
    members = F.filter(
        "turns", lambda turn: (turn["start"] >= earliest) & (turn["start"] < end)
    )
    windows = cells.withColumn("span", F.explode(spans)).select(
        "conversation",
        "conv_turns",
        begin.alias("begin"),
        F.concat(F.array_compact(F.array("system")), members).alias("turns"),
    )
    return _render_windows(windows).withColumn(
        "over_budget", F.col("n_tokens") > window_tokens
    )


def escape(text: Column) -> Column:
    return F.regexp_replace(text, "<" + _MARKER_SUFFIX_PATTERN, r"<\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\" + _MARKER_SUFFIX_PATTERN, "<")


def parse_turns(formatted: Column) -> Column:
    """The array of ``role`` and ``text`` that a formatted window stands for."""

    def parse(block: Column) -> Column:
        parts = F.split(F.substr(block, F.lit(len(OPEN) + 1)), SAYS)
        return F.struct(
            unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text")
        )

    return F.transform(F.array_remove(F.split(formatted, CLOSE), ""), parse)


def compute_conversation_digests(windows: DataFrame) -> DataFrame:
    """Read ``chat_windows`` back, to show that no turn or target was lost, doubled or changed.

    Per ``conv_id``: ``n_turns``, ``turns_sha256`` (role and text, each with a line break after it),
    ``loss_chars`` and ``loss_sha256`` (all text under the mask), ``formatted_chars`` and
    ``n_windows``. SHA-256 cannot be split, so each conversation must fit in a row here.
    """
    text = F.col("text")
    new_turns = F.slice(parse_turns(text), F.col("n_repeated") + 1, F.col("n_turns"))
    targets = F.transform(
        "loss_spans",
        lambda span: unescape(
            text.substr(span["start"] + 1, span["end"] - span["start"])
        ),
    )
    lines = F.transform(
        "new_turns", lambda one: F.concat_ws("\n", one.role, one.text, F.lit(""))
    )
    # Most conversations are a single window, of which only the digests need to be shuffled.
    is_whole = F.size("new_turns") == F.col("conv_turns")
    whole = F.when(is_whole, _digest_struct(F.col("turns"), F.col("loss")))
    part = F.when(~is_whole, F.struct("first_turn", "turns", "loss"))
    joined = _digest_struct(
        F.array_join("parts.turns", ""), F.array_join("parts.loss", "")
    )
    return (
        windows.withColumn("new_turns", new_turns)
        .withColumns(
            {"turns": F.array_join(lines, ""), "loss": F.array_join(targets, "")}
        )
        .groupBy("conv_id")
        .agg(
            F.any_value(whole).alias("whole"),
            F.sort_array(F.collect_list(part)).alias("parts"),
            F.sum(F.size("new_turns")).alias("n_turns"),
            F.sum(F.length("loss")).alias("loss_chars"),
            F.sum(F.length(text)).alias("formatted_chars"),
            F.count("*").alias("n_windows"),
        )
        .withColumn("digests", F.coalesce("whole", joined))
        .select(
            "conv_id",
            "n_turns",
            F.lower(F.hex("digests.turns")).alias("turns_sha256"),
            "loss_chars",
            F.lower(F.hex("digests.loss")).alias("loss_sha256"),
            "formatted_chars",
            "n_windows",
        )
    )


def _digest_struct(turns: Column, loss: Column) -> Column:
    return F.struct(
        F.unhex(F.sha2(turns, 256)).alias("turns"),
        F.unhex(F.sha2(loss, 256)).alias("loss"),
    )


def _add_turn_offsets(
    turns: DataFrame, count_tokens: Callable[[Column], Column]
) -> DataFrame:
    """Each formatted ``turn`` with its place, beside its ``conversation`` and its ``system`` turn.

    Token offsets count from the end of the system turn. The rows are partitioned by ``slice``, and
    a conversation of several slices ``is_split``.
    """
    rows = turns.select(
        F.struct("conv_id").alias("conversation"),
        F.coalesce(F.shiftright("turn", _SLICE_BITS), F.lit(_MAX_SLICE_ID)).alias(
            "slice"
        ),
        "turn",
        text_or_empty("role"),
        text_or_empty(),
    )
    tokens = count_tokens(F.col("role")) + count_tokens(F.col("text")) + _MARKER_TOKENS
    rows = rows.withColumn("tokens", tokens.cast("long")).repartition(*_SLICE_KEYS)

    in_slice = Window.partitionBy(*_SLICE_KEYS, "is_split").orderBy(
        "turn", "role", "text"
    )
    so_far = in_slice.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = in_slice.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sums = {
        "position": F.zeroifnull("turns_before") + F.row_number().over(so_far) - 1,
        "reached": F.zeroifnull("tokens_before") + F.sum("tokens").over(so_far),
        "opening": F.coalesce("opening", F.first(_first_turn_candidate()).over(so_far)),
        "conv_turns": F.coalesce("conv_turns", F.count("*").over(whole)),
    }

    opening = F.col("opening")
    system = F.when(
        opening.role == "system", _turn_struct(opening, -opening.tokens, F.lit(0))
    )
    turn = _turn_struct(
        F.struct("role", "text", "tokens"),
        start=F.col("reached") - F.col("tokens") - F.zeroifnull(system.tokens),
        position=F.col("position"),
    )
    # Were the turns broadcast, they would follow the offsets into one task per conversation.
    return (
        rows.join(_compute_slice_offsets(rows).hint("merge"), _SLICE_KEYS, "left")
        .withColumn("is_split", F.isnotnull("turns_before"))
        .withColumns(sums)
        .select(
            *_SLICE_KEYS,
            "is_split",
            "conv_turns",
            system.alias("system"),
            turn.alias("turn")
        )
    )


def _compute_slice_offsets(rows: DataFrame) -> DataFrame:
    """What each slice must know of the others, for the conversations that have several."""
    whole = Window.partitionBy("conversation")
    across = whole.orderBy("slice")
    return (
        rows.groupBy(*_SLICE_KEYS)
        .agg(
            F.count("*").alias("turns"),
            F.sum("tokens").alias("tokens"),
            F.min(_first_turn_candidate()).alias("opening"),
        )
        .withColumns(
            {
                "turns_before": F.sum("turns").over(across) - F.col("turns"),
                "tokens_before": F.sum("tokens").over(across) - F.col("tokens"),
                "opening": F.first("opening").over(across),
                "conv_turns": F.sum("turns").over(whole),
            }
        )
        .filter("conv_turns > turns")
        .drop("turns", "tokens")
    )


def _first_turn_candidate() -> Column:
    """A turn as a candidate for the first one. Only a system turn needs its text."""
    system_text = F.when(F.col("role") == "system", F.col("text")).alias("text")
    return F.struct("turn", "role", system_text, "tokens")


def _collect_window_turns(placed: DataFrame) -> DataFrame:
    """The sorted ``turns`` of each cell that has turns of its own, and where these ``begin``."""

    def gather(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.groupBy(*keys, "cell").agg(
            F.any_value("conv_turns").alias("conv_turns"),
            F.any_value("system").alias("system"),
            F.sort_array(F.collect_list("turn")).alias("turns"),
            F.min("own").alias("begin"),
        )

    in_place = gather(placed.filter("NOT is_split"), *_SLICE_KEYS).drop("slice")
    shuffled = gather(placed.filter("is_split"), "conversation")
    return in_place.union(shuffled).filter("begin IS NOT NULL")


def _turn_struct(row: Column, start: Column, position: Column) -> Column:
    return F.struct(
        start.alias("start"),
        position.cast("long").alias("position"),
        row.tokens.alias("tokens"),
        (row.role == "assistant").alias("is_target"),
        F.concat(F.lit(OPEN), escape(row.role), F.lit(SAYS)).alias("head"),
        escape(row.text).alias("body"),
    )


def _render_windows(windows: DataFrame) -> DataFrame:
    """The text and the loss mask of windows whose new ``turns`` start at the offset ``begin``."""

    def is_new(turn: Column) -> Column:
        return F.greatest(turn.start, F.lit(0)) >= F.col("begin")

    def advance(so_far: Column, turn: Column) -> Column:
        start = so_far.chars + F.length(turn.head)
        end = start + F.length(turn.body)
        extended = F.array_append(so_far.spans, _span_struct(start, end))
        spans = F.when(turn.is_target & is_new(turn), extended).otherwise(so_far.spans)
        return F.struct((end + len(CLOSE)).alias("chars"), spans.alias("spans"))

    no_spans = F.array().cast("array<struct<start:int,end:int>>")
    nothing = F.struct(F.lit(0).alias("chars"), no_spans.alias("spans"))
    blocks = F.transform(
        "turns", lambda turn: F.concat(turn.head, turn.body, F.lit(CLOSE))
    )
    new_turns = F.filter("turns", is_new)
    return windows.select(
        "conversation.conv_id",
        new_turns[0].position.alias("first_turn"),
        "conv_turns",
        F.array_join(blocks, "").alias("text"),
        F.size("turns").alias("n_turns"),
        (F.size("turns") - F.size(new_turns)).alias("n_repeated"),
        F.aggregate("turns.tokens", F.lit(0).cast("long"), lambda a, b: a + b).alias(
            "n_tokens"
        ),
        F.aggregate("turns", nothing, advance).spans.alias("loss_spans"),
    )


def _span_struct(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))
