r"""Format conversations as training windows that fit a token budget, using only built-in Spark functions.

Each turn is serialized as ``### role: text</turn>`` followed by a newline. Within a turn, ``\``, ``###`` and
``</turn>`` are escaped, which prevents turn injection and lets every text round-trip exactly.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.operators.core.ordering import HOT_GROUP_ROWS, with_preceding_aggregates
from logloom.operators.core.projection import with_columns_no_pushdown

_OPEN, _SEPARATOR, _CLOSE = "### ", ": ", "</turn>\n"
# Escape backslashes first, so that every backslash in the output starts an escape sequence.
_TEXT_ESCAPES = {"\\": r"\b", "###": r"\h", "</turn>": r"\e"}
_ROLE_ESCAPES = _TEXT_ESCAPES | {":": r"\c"}
_WINDOWS_PER_SEGMENT = 16


def count_words_and_signs(text: Column) -> Column:
    """Count tokens without a vocabulary: one per alphanumeric run and one per other non-whitespace character."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{M}\p{N}]+|\S"))


def format_windows(
    turns: DataFrame,
    max_tokens: int = 1024,
    history_tokens: int = 256,
    count_tokens: Callable[[Column], Column] = count_words_and_signs,
    hot_rows: int = HOT_GROUP_ROWS,
) -> DataFrame:
    """Split conversations, given as ``conv_id``, ``turn``, ``role``, ``text`` rows, into windows of whole turns.

    Each window repeats the latest system turn and up to ``history_tokens`` of later turns as context, then adds new
    turns while they fit. ``repeated_turns`` counts the context turns, and ``first_turn`` is the 0-based index of the
    first new turn. ``loss_spans`` holds the 0-based start and the length, in characters of ``text``, of each new
    assistant text, so each is a training target exactly once. Turns are never truncated: one that does not fit
    alongside the system turn gets a window flagged ``over_budget``.

    Null roles and texts are treated as empty. Null turn numbers sort last, ties are broken by role and text, and
    duplicate rows count as separate turns. A null ``conv_id`` is a regular grouping key. To bound task memory, long
    conversations are split into segments of about sixteen times ``max_tokens``; each segment starts a new window.
    """
    if not 0 <= history_tokens < max_tokens:
        raise ValueError("The history must be shorter than a window.")
    indexed_turns = _with_turn_positions(turns, count_tokens, hot_rows)
    segments = _split_into_segments(
        indexed_turns, max_tokens * _WINDOWS_PER_SEGMENT, history_tokens
    )
    spans = segments.select(
        "conv_id",
        "turns",
        "system",
        F.explode(_window_spans(max_tokens, history_tokens)).alias("span"),
    )

    def is_in_window(turn: Column) -> Column:
        span = F.col("span")
        in_range = (turn["before"] >= span["history"]) & (
            turn["after"] <= span["limit"]
        )
        return (
            in_range
            | (turn["before"] == span["start"])
            | turn["before"].eqNullSafe(span["system"])
        )

    candidate_turns = F.concat(F.array_compact(F.array("system")), F.col("turns.own"))
    windows = with_columns_no_pushdown(
        spans, {"turns": F.filter(candidate_turns, is_in_window)}
    )
    n_repeated = F.size(
        F.filter("turns", lambda turn: turn["before"] < F.col("span.start"))
    )
    n_tokens = F.aggregate(
        "turns",
        F.lit(0).cast("bigint"),
        lambda acc, turn: acc + turn["after"] - turn["before"],
    )
    return windows.select(
        "conv_id",
        F.col("span.place").alias("first_turn"),
        n_repeated.alias("repeated_turns"),
        n_tokens.alias("n_tokens"),
        (n_tokens > max_tokens).alias("over_budget"),
        F.array_join("turns.written", "").alias("text"),
        _loss_spans().alias("loss_spans"),
    )


def parse_new_turns(text: Column, repeated_turns: Column) -> Column:
    """Parse a window into the ``role`` and ``text`` of each turn, skipping the repeated context turns."""

    def parse_turn(turn: Column) -> Column:
        separator_pos = F.instr(turn, _SEPARATOR)
        role = F.substr(turn, F.lit(len(_OPEN) + 1), separator_pos - len(_OPEN) - 1)
        body = F.substr(turn, separator_pos + len(_SEPARATOR))
        return F.struct(
            _unescape(role, _ROLE_ESCAPES).alias("role"),
            _unescape(body, _TEXT_ESCAPES).alias("text"),
        )

    turns = F.split(text, _CLOSE)
    return F.transform(
        F.filter(turns, lambda turn, index: (index >= repeated_turns) & (turn != "")),
        parse_turn,
    )


def extract_loss_texts(text: Column, loss_spans: Column) -> Column:
    """Return the unescaped texts covered by a window's loss mask."""
    targets = F.transform(
        loss_spans, lambda span: F.substr(text, span["start"] + 1, span["length"])
    )
    return F.transform(targets, lambda target: _unescape(target, _TEXT_ESCAPES))


def _escape(text: Column, escapes: dict[str, str]) -> Column:
    for raw, escaped in escapes.items():
        text = F.replace(text, F.lit(raw), F.lit(escaped))
    return text


def _unescape(text: Column, escapes: dict[str, str]) -> Column:
    return _escape(text, {escaped: raw for raw, escaped in reversed(escapes.items())})


def _with_turn_positions(
    turns: DataFrame, count_tokens: Callable[[Column], Column], hot_rows: int
) -> DataFrame:
    """Serialize each turn and add its index ``place``, token offset ``before`` and latest preceding ``system`` turn."""
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    df = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    body = _escape(F.col("text"), _TEXT_ESCAPES)
    serialized = F.concat(
        F.lit(_OPEN),
        _escape(F.col("role"), _ROLE_ESCAPES),
        F.lit(_SEPARATOR),
        body,
        F.lit(_CLOSE),
    )
    df = df.withColumn(
        "tokens", F.greatest(count_tokens(serialized), F.lit(1)).cast("bigint")
    )
    indexed = with_preceding_aggregates(
        df,
        ["conv_id"],
        [F.col("turn").isNull(), "turn", "role", "text"],
        totals={"before": F.col("tokens"), "place": F.lit(1)},
        latest={
            "system": F.when(
                F.col("role") == "system",
                F.struct("tokens", serialized.alias("written")),
            )
        },
        hot_rows=hot_rows,
    )
    return indexed.withColumns(
        {
            "written": serialized,
            "target": F.when(F.col("role") == "assistant", F.length(body)),
        }
    )


def _split_into_segments(
    indexed_turns: DataFrame, segment_tokens: int, history_tokens: int
) -> DataFrame:
    """Group turns into segments starting at token offset ``begin``. Each has its ``turns``, preceded by any history,
    and the ``system`` turn in effect before them, which gets a negative offset so it cannot overlap another turn.
    """
    offset = F.col("before")
    payload = F.struct(
        "before", (offset + F.col("tokens")).alias("after"), "written", "target"
    )
    turn = F.struct(
        payload.alias("own"),
        "place",
        (F.col("role") == "system").alias("is_system"),
        F.coalesce("system.tokens", F.lit(0)).alias("system_tokens"),
    )
    segment_ids = F.sequence(
        F.floor(offset / segment_tokens),
        F.floor((offset + history_tokens) / segment_tokens),
    )
    exploded = indexed_turns.select(
        "conv_id",
        "before",
        "system",
        turn.alias("turn"),
        F.explode(segment_ids).alias("segment"),
    )
    segments = exploded.groupBy("conv_id", "segment").agg(
        F.sort_array(F.collect_list("turn")).alias("turns"),
        F.min_by("system", "before").alias("system"),
    )
    system_turn = F.struct(
        (-F.col("system.tokens")).alias("before"),
        F.lit(0).cast("bigint").alias("after"),
        "system.written",
        F.lit(None).cast("int").alias("target"),
    )
    return segments.withColumns(
        {
            "begin": F.col("segment") * segment_tokens,
            "system": F.when(F.col("system").isNotNull(), system_turn),
        }
    )


def _window_spans(max_tokens: int, history_tokens: int) -> Column:
    """Return the ``system``, ``history``, ``start`` and ``limit`` token offsets of each window in a segment."""

    def start_window(turn: Column) -> Column:
        start = turn["own"]["before"]
        end = turn["own"]["after"]
        system_turns = F.filter(
            "turns",
            lambda other: other["is_system"] & (other["own"]["before"] <= start),
        )
        system_turn = F.coalesce(
            F.try_element_at(system_turns, F.lit(-1))["own"], "system"
        )
        token_budget = max_tokens - F.when(turn["is_system"], 0).otherwise(
            turn["system_tokens"]
        )
        min_offset = F.least(
            F.greatest(
                start - history_tokens, end - token_budget, system_turn["after"]
            ),
            start,
        )
        history_start = F.transform(
            F.array(min_offset),
            lambda bound: F.array_min(
                F.filter("turns.own.before", lambda offset: offset >= bound)
            ),
        )[0]
        return F.struct(
            turn["place"].alias("place"),
            system_turn["before"].alias("system"),
            history_start.alias("history"),
            start.alias("start"),
            (history_start + token_budget).alias("limit"),
        )

    def pack_turn(spans: Column, turn: Column) -> Column:
        fits_window = (
            turn["own"]["after"] <= F.try_element_at(spans, F.lit(-1))["limit"]
        )
        return F.when(fits_window, spans).otherwise(
            F.array_append(spans, start_window(turn))
        )

    initial = F.array().cast(
        "array<struct<place bigint, system bigint, history bigint, start bigint, limit bigint>>"
    )
    return F.aggregate(
        F.filter("turns", lambda turn: turn["own"]["before"] >= F.col("begin")),
        initial,
        pack_turn,
    )


def _loss_spans() -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        end = acc["end"] + F.length(turn["written"])
        span = F.struct(
            (end - len(_CLOSE) - turn["target"]).alias("start"),
            turn["target"].alias("length"),
        )
        is_target = turn["target"].isNotNull() & (turn["before"] >= F.col("span.start"))
        spans = F.when(is_target, F.array_append(acc["spans"], span)).otherwise(
            acc["spans"]
        )
        return F.struct(end.alias("end"), spans.alias("spans"))

    initial = F.struct(F.lit(0), F.array()).cast(
        "struct<end int, spans array<struct<start int, length int>>>"
    )
    return F.aggregate("turns", initial, accumulate_spans, lambda acc: acc["spans"])
