"""DuckDB expressions shared by the ``*_SQL`` constants."""

# The standard masking rules for a regex engine without lookaround. Underscores are temporarily replaced
# so that \b matches the same boundaries.
_MASKS = (
    (r"\b[0-9a-f]{2,}(?::[0-9a-f]{2,}){3,}\b", "<:ID:>"),
    (r"\b\d{1,3}(?:\.\d{1,3}){3}\b", "<:IP:>"),
    (r"\b(?:[0-9a-f]{6,} ?){2,}[0-9a-f]{6,}(?: \B|\b)", "<:SEQ:>"),
    (r"\b(?:[0-9A-F]{4} ?){3,}[0-9A-F]{4}(?: \B|\b)", "<:SEQ:>"),
    (r"\b0x[0-9A-Fa-f]+\b", "<:HEX:>"),
    (r"(?:\B[-+])?\b\d+\b", "<:NUM:>"),
    (r'executed cmd ".+?"', "executed cmd <:CMD:>"),
)


def masked(text: str) -> str:
    text = f"replace({text}, '_', chr(1))"
    for pattern, placeholder in _MASKS:
        text = f"regexp_replace({text}, '{pattern}', '{placeholder}', 'g')"
    return f"replace({text}, chr(1), '_')"


def tokens(text: str) -> str:
    return rf"regexp_extract_all({masked(text)}, '[^\t-\r\x{{85}}\p{{Z}}_]+')"


def pattern(text: str) -> str:
    return f"coalesce(array_to_string({tokens(text)}, ' '), '')"


def covers(template_tokens: str, line_tokens: str) -> str:
    """Build a predicate that checks whether a template matches a line token by token, allowing wildcards."""
    mismatches = f"list_filter(list_zip({template_tokens}, {line_tokens}), lambda pair: pair[1] NOT IN ('<:*:>', pair[2]))"
    return f"len({template_tokens}) = len({line_tokens}) AND len({mismatches}) = 0"


def wildcards(template_tokens: str) -> str:
    return f"len(list_filter({template_tokens}, lambda token: token = '<:*:>'))"


def json_value(text: str) -> str:
    return f"CASE WHEN json_valid({text}) THEN {text} END"


def json_text(value: str, path: str) -> str:
    return f"CASE WHEN json_type({value}, '$.{path}') = 'VARCHAR' THEN json_extract_string({value}, '$.{path}') END"


def json_integer(value: str, path: str) -> str:
    cast_expr = f"try_cast(json_extract_string({value}, '$.{path}') AS BIGINT)"
    return f"CASE WHEN json_type({value}, '$.{path}') IN ('BIGINT', 'UBIGINT') THEN {cast_expr} END"


def json_number(value: str, path: str) -> str:
    cast_expr = f"try_cast(json_extract_string({value}, '$.{path}') AS DOUBLE)"
    return f"CASE WHEN json_type({value}, '$.{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN {cast_expr} END"


def json_texts(value: str, path: str) -> str:
    json_strings = f"list_filter(json_extract({value}, '$.{path}[*]'), lambda one: json_type(one) = 'VARCHAR')"
    decoded = (
        f"list_transform({json_strings}, lambda one: json_extract_string(one, '$'))"
    )
    return f"CASE WHEN json_type({value}, '$.{path}') = 'ARRAY' THEN {decoded} END"


def utc_date(ts: str) -> str:
    return f"timezone('UTC', {ts})::DATE"


def slot_start(ts: str, bucket_seconds: int) -> str:
    return f"to_timestamp(floor(epoch({ts}) / {bucket_seconds}) * {bucket_seconds})"


def keyword_level(text: str) -> str:
    """Build an expression that mirrors the offline model's keyword-based severity classification."""
    return (
        f"CASE WHEN regexp_matches({text}, '[Ff][Aa][Tt][Aa][Ll]') THEN 'CRITICAL'"
        f" WHEN regexp_matches({text}, '[Ff][Aa][Ii][Ll]') THEN 'ERROR'"
        f" WHEN regexp_matches({text}, '[Ss][Ll][Oo][Ww]') THEN 'WARNING' ELSE 'INFO' END"
    )


def events(table: str = "raw_lines", column: str = "raw") -> str:
    """Build a subquery with the table's columns, the JSON object as ``doc`` and the parsed event fields."""
    string_fields = (
        "service",
        "event",
        "request_id",
        "user_id",
        "ip",
        "target_service",
    )
    message_exprs = ", ".join(
        f"nullif({json_text('doc', path)}, '')"
        for path in ("error.message", "error", "event")
    )
    timestamp_regex = r"^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[-+]\d\d(:?\d\d)?)$"
    return f"""(
        SELECT *, doc IS NOT NULL AS is_event,
            try_cast(regexp_extract({json_text("doc", "ts")}, '{timestamp_regex}') AS TIMESTAMPTZ) AS ts,
            nullif(regexp_extract(upper({json_text("doc", "lvl")}), '^(DEBUG|INFO|WARN|ERROR)$'), '') AS level,
            {json_text("doc", "error.type")} AS error_type,
            coalesce({message_exprs}, {column}) AS message,
            {", ".join(f"{json_text('doc', key)} AS {key}" for key in string_fields)}
        FROM (SELECT *, CASE WHEN json_type({json_value(column)}) = 'OBJECT' THEN {column} END AS doc FROM {table})
    )"""
