"""Tests for chat formatting and context windows. All conversations are synthetic."""

import hashlib
from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F

from logloom.llm import chat
from logloom.llm.queries import chat_round_trip, read_corpus
from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)


def table(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(
            rows, "conv_id bigint, turn bigint, role string, text string"
        )
    )


def compute_conversation_digests(rows):
    for conv_id in {row[0] for row in rows}:
        turns = sorted(
            (turn is None, turn, role or "", text or "")
            for row_conv_id, turn, role, text in rows
            if row_conv_id == conv_id
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        turns_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        yield conv_id, len(turns), turns_digest, len(loss_text), loss_digest


def compute_reference_windows(turns, budget, history_budget):
    """Yield the expected context windows for turns that need no escaping, measuring length in characters."""
    formatted_turns = [f"### {role}: {text}</turn>\n" for role, text in turns]
    windows = []
    system_indices = []
    offset = 0
    segment = None

    def count_chars(indices):
        return sum(len(formatted_turns[index]) for index in indices)

    for index, (role, _) in enumerate(turns):
        if (
            offset // (16 * budget) == segment
            and count_chars([*windows[-1][1], index]) <= budget
        ):
            windows[-1][1].append(index)
        elif role == "system":
            windows.append((index, [index]))
        else:
            history = list(range(system_indices[0] + 1 if system_indices else 0, index))
            while history and (
                count_chars(history) > history_budget
                or count_chars([*system_indices, *history, index]) > budget
            ):
                history.pop(0)
            windows.append((index, [*system_indices, *history, index]))
        system_indices = [index] if role == "system" else system_indices
        segment = offset // (16 * budget)
        offset = offset + len(formatted_turns[index])
    for first_index, indices in windows:
        loss_texts = [
            turns[index][1]
            for index in indices
            if index >= first_index and turns[index][0] == "assistant"
        ]
        text = "".join(formatted_turns[index] for index in indices)
        yield first_index, indices.index(first_index), len(text), len(
            text
        ) > budget, text, loss_texts


@pytest.mark.parametrize("hot_rows", [10**6, 20], ids=["usual", "hot"])
def test_windows_match_reference_implementation(spark, many_partitions, hot_rows):
    rng, rows, expected = Random(3), [], []
    for conv_id, num_turns in enumerate([1, 2, 9, 40, 600]):
        roles = ["system"] * (conv_id % 2) + rng.choices(
            ["user", "assistant", "system"], [50, 50, 1], k=num_turns
        )
        turns = [
            (role, generate_text(rng.random(), rng.choice([0, 1, 3, 8, 8, 60])))
            for role in roles
        ]
        rows += [(conv_id, 3 * index, *turn) for index, turn in enumerate(turns)]
        expected += [
            (conv_id, *window) for window in compute_reference_windows(turns, 300, 120)
        ]
    rng.shuffle(rows)
    windows_df = chat.format_windows(table(spark, rows), 300, 120, F.length, hot_rows)
    assert_same_rows(
        windows_df.withColumn(
            "loss_spans", chat.extract_loss_texts(F.col("text"), F.col("loss_spans"))
        ),
        expected,
    )


def test_delimiters_in_text_or_role_cannot_inject_turns(spark):
    fragments = [
        "",
        "\\",
        "#",
        "###",
        "### user: ",
        "</turn>",
        "</turn",
        ">\n",
        r"\h",
        r"\b",
        "e",
        ":",
    ]
    texts = ["".join(combination) for combination in product(fragments, repeat=3)]
    rows = [
        (index % 7, index, "assistant" if index % 2 else text, text)
        for index, text in enumerate(texts * 2)
    ]
    assert_same_rows(
        chat_round_trip(table(spark, rows)).drop("formatted_chars"),
        compute_conversation_digests(rows),
    )


def test_round_trip_handles_nulls_ties_duplicates_and_long_turns(spark):
    rows = [
        (1, index, "assistant", text)
        for index, text in enumerate([*EDGE_CASE_TEXTS, generate_text(1, 100_000)])
    ]
    rows += [
        (2, None, "assistant", "last"),
        (2, 5, None, "b"),
        (2, 5, "user", "a"),
        (2, 5, "user", "a"),
    ]
    rows += [(None, 0, "system", None), (3, None, None, None)]
    assert_same_rows(
        chat_round_trip(table(spark, rows)).drop("formatted_chars"),
        compute_conversation_digests(rows),
    )
    assert chat_round_trip(table(spark, [])).isEmpty()


def test_sample_conversations_round_trip_without_python_udfs(spark, medium_data):
    result_df = chat_round_trip(read_corpus(spark, medium_data, "conversations"))
    rows = [
        tuple(row.values()) for row in read_table_rows(medium_data, "conversations")
    ]
    plan = get_physical_plan(result_df)
    assert (
        not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))
        and plan.count("Exchange") == 1
    )
    assert_same_rows(
        result_df.drop("formatted_chars"), compute_conversation_digests(rows)
    )
