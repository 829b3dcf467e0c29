"""Parse JSON log lines into typed events."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions.json_values import (
    as_number,
    as_text,
    get_field,
    parse_wrapped_object,
    unwrap_object,
)
from logloom.functions.levels import parse_log_level
from logloom.functions.times import parse_iso_timestamp
from logloom.operators.core.projection import with_columns_no_pushdown

EVENT_FIELDS = (
    "ts",
    "service",
    "level",
    "event",
    "message",
    "error_type",
    "request_id",
    "user_id",
    "ip",
)

# Source JSON keys for the fields that are not read directly from a key of the same name.
_SOURCE_KEYS_BY_FIELD = {
    "level": ("lvl",),
    "message": ("error", "event"),
    "error_type": ("error",),
}


def with_json_object(
    df: DataFrame, column: str, keys: Sequence[str] | None = None
) -> DataFrame:
    """Add ``object``: the variants for ``keys`` (default: a map of all keys), or null unless it is one JSON object."""
    text = F.col(column)
    parsed = df.withColumn("object", parse_wrapped_object(text, keys))
    return with_columns_no_pushdown(
        parsed, {"object": unwrap_object(F.col("object"), text)}
    )


def parse_events(
    lines: DataFrame,
    fields: Sequence[str] = EVENT_FIELDS,
    numbers: Sequence[str] = (),
    column: str = "raw",
    level_aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add ``is_event`` and the requested fields. Lines that are not JSON objects are kept, with null fields.

    ``ts`` is a valid ISO-8601 timestamp, ``level`` is a known level from ``lvl`` (or a key of ``level_aliases``),
    ``error_type`` is ``error.type``, and ``message`` is the first non-empty string among ``error.message``,
    ``error``, ``event`` and the raw line. Other fields are read by name as JSON strings, and ``numbers`` as JSON
    numbers. Each line is parsed once, and only the requested keys are decoded.
    """
    keys = [
        key for field in fields for key in _SOURCE_KEYS_BY_FIELD.get(field, (field,))
    ]
    record = F.col("object")
    columns = {"is_event": record.isNotNull()}
    columns |= {
        field: _event_field(field, record, F.col(column), level_aliases or {})
        for field in fields
    }
    columns |= {name: as_number(record[name]) for name in numbers}
    return with_columns_no_pushdown(
        with_json_object(lines, column, [*keys, *numbers]), columns
    ).drop("object")


def _event_field(
    field: str, record: Column, line: Column, level_aliases: Mapping[str, str]
) -> Column:
    if field == "ts":
        return parse_iso_timestamp(as_text(record["ts"]))
    if field == "level":
        raw_level = as_text(record["lvl"])
        aliases = (
            F.when(raw_level == alias, level) for alias, level in level_aliases.items()
        )
        return F.coalesce(parse_log_level(raw_level), *aliases)
    if field == "error_type":
        return as_text(get_field(record["error"], "type"))
    if field == "message":
        sources = (
            get_field(record["error"], "message"),
            record["error"],
            record["event"],
        )
        return F.coalesce(
            *(F.nullif(as_text(source), F.lit("")) for source in sources), line
        )
    return as_text(record[field])
