"""Trace requests across services and files. Input DataFrames must have ``line_id`` and ``raw`` columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.json_values import may_contain_key
from logloom.functions.times import MICROS_PER_SECOND, micros_between
from logloom.functions.tokens import fingerprint
from logloom.operators.core.joins import (
    null_safe_join,
    sized_for_join,
    with_group_aggregates,
)
from logloom.operators.core.ordering import HOT_GROUP_ROWS, with_preceding_aggregates
from logloom.operators.events import parse_events
from logloom.session import materialize


def build_request_traces(
    lines: DataFrame, skew_threshold: int = HOT_GROUP_ROWS
) -> DataFrame:
    """Summarize each request: its time range, counts, first error and the event immediately before that error."""
    events = _parse_request_events(lines, ["service", "level", "message"])
    is_error = F.col("level") == "ERROR"
    sequences = _build_event_sequences(
        events.withColumn("message", F.when(is_error, F.col("message"))), skew_threshold
    )
    error = F.when(
        is_error, F.struct("ts", "line_id", "service", "message", "previous.event")
    )
    return sequences.groupBy("request_id").agg(
        F.min("ts").alias("started_at"),
        F.max("ts").alias("ended_at"),
        F.count("*").alias("event_count"),
        F.count_distinct("service").alias("service_count"),
        F.count_if(is_error).alias("error_count"),
        F.min(error)["service"].alias("first_error_service"),
        F.min(error)["message"].alias("first_error_message"),
        F.min(error)["event"].alias("event_before_error"),
    )


def compute_event_transitions(
    lines: DataFrame, skew_threshold: int = HOT_GROUP_ROWS
) -> DataFrame:
    """Compute the count, probability and mean time gap of each event-to-event transition within requests."""
    gap = micros_between(F.col("previous.ts"), F.col("ts"))
    transitions = (
        _build_named_event_sequences(lines, skew_threshold)
        .filter(F.col("previous").isNotNull())
        .groupBy(
            F.col("previous.event").alias("from_event"),
            F.col("event").alias("to_event"),
        )
        .agg(
            F.count("*").alias("transition_count"),
            (F.avg(gap) / MICROS_PER_SECOND).alias("mean_gap_seconds"),
        )
    )
    probability = (F.col("transition_count") / F.col("departures")).alias("probability")
    return with_group_aggregates(
        transitions, ["from_event"], departures=F.sum("transition_count")
    ).select(
        "from_event", "to_event", "transition_count", probability, "mean_gap_seconds"
    )


def score_request_anomalies(
    lines: DataFrame, skew_threshold: int = HOT_GROUP_ROWS
) -> DataFrame:
    """Score each request under a first-order Markov chain fitted to all requests, including start and end transitions."""
    origin = F.col("previous.event").alias("origin")
    events = materialize(
        _build_named_event_sequences(lines, skew_threshold).select(
            "request_id", "ts", "line_id", origin, "event"
        )
    )
    # A null origin marks the start of a request. An event's end count is its incoming minus its outgoing transitions.
    transitions = materialize(
        events.groupBy("origin", "event").agg(F.count("*").alias("moves"))
    )
    state_counts = F.array(
        F.struct(
            F.col("event").alias("state"),
            F.col("moves").alias("entered"),
            F.lit(0).alias("left"),
        ),
        F.struct(
            F.col("origin").alias("state"),
            F.lit(0).alias("entered"),
            F.col("moves").alias("left"),
        ),
    )
    totals = (F.sum(name).alias(name) for name in ("entered", "left"))
    states = transitions.select(F.inline(state_counts)).groupBy("state").agg(*totals)
    origin_totals = states.select(
        F.col("state").alias("origin"),
        F.greatest("entered", "left").alias("departures"),
    )
    end_surprisal = F.log(F.try_divide("entered", F.col("entered") - F.col("left")))
    end_scores = states.select(
        F.col("state").alias("event"), end_surprisal.alias("surprise_of_end")
    )
    transition_scores, _ = sized_for_join(
        null_safe_join(
            null_safe_join(transitions, origin_totals, ["origin"]),
            end_scores,
            ["event"],
        ).select(
            "origin",
            "event",
            F.log(F.col("departures") / F.col("moves")).alias("surprise"),
            "surprise_of_end",
        )
    )
    final_surprisal = F.max_by("surprise_of_end", F.struct("ts", "line_id"))
    return (
        null_safe_join(events, transition_scores, ["origin", "event"])
        .groupBy("request_id")
        .agg(
            F.count("*").alias("event_count"),
            ((F.sum("surprise") + final_surprisal) / (F.count("*") + 1)).alias(
                "mean_surprise"
            ),
            F.greatest(F.max("surprise"), final_surprisal).alias("max_surprise"),
        )
    )


def _parse_request_events(
    lines: DataFrame, extra_fields: Sequence[str] = ()
) -> DataFrame:
    fields = ["request_id", "ts", "event", *extra_fields]
    events = parse_events(
        lines.filter(may_contain_key(F.col("raw"), "request_id")), fields
    )
    digest = fingerprint(F.col("raw")).alias("digest")
    return events.dropna(subset=["request_id", "ts"]).select(digest, "line_id", *fields)


def _build_named_event_sequences(lines: DataFrame, skew_threshold: int) -> DataFrame:
    return _build_event_sequences(
        _parse_request_events(lines).filter(F.col("event") != ""), skew_threshold
    )


def _build_event_sequences(events: DataFrame, skew_threshold: int) -> DataFrame:
    """Deduplicate resent lines and add ``previous``, the preceding event and its timestamp within the request."""
    deduped = (
        events.groupBy(*events.drop("line_id").columns)
        .agg(F.min("line_id").alias("line_id"))
        .drop("digest")
    )
    previous = {"previous": F.struct("event", "ts")}
    return with_preceding_aggregates(
        materialize(deduped),
        ["request_id"],
        ["ts", "line_id"],
        latest=previous,
        hot_rows=skew_threshold,
    )
