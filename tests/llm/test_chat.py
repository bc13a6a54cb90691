"""Test that chat windows respect the token budget and round-trip. All turns are synthetic."""

import hashlib
import random
from collections import defaultdict
from itertools import product

import pytest

from tests.comparison import assert_same_rows, data_dir, get_query_plan
from tests.llm.samples import PYTHON_OPERATORS, with_conflicting_columns
from upliftspark.llm import queries
from upliftspark.llm.chat import (
    NEW,
    ChatBudget,
    compute_conversation_digests,
    assign_segments,
    format_conversations,
)
from upliftspark.runtime import create_small_dataframe
from upliftspark.sources.tables import read_table

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def make_turns_df(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, SCHEMA).repartition(3)
    )


def brute_force_digests(rows) -> list[tuple]:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    expected = []
    for conv_id, turns in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        full_digest, loss_digest = (
            hashlib.sha256(t.encode()).hexdigest() for t in (full_text, loss_text)
        )
        expected.append((conv_id, len(turns), full_digest, len(loss_text), loss_digest))
    return expected


def format_chatml(*turns: tuple[str, str]) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def test_windows_match_hand_computed_example(spark):
    system = ("system", "rules")
    question = ("user", "hello")
    answer = ("assistant", "howdy")
    follow_up = ("user", "again")
    reply = ("assistant", "reply")
    long_reply = ("assistant", "x" * 99)
    rows = [
        (1, n, *turn)
        for n, turn in enumerate(
            [system, question, answer, follow_up, reply, long_reply]
        )
    ]
    budget = ChatBudget(tokens=40, history_turns=2, history_tokens=20)
    windows_df = format_conversations(
        make_turns_df(spark, rows), budget, tokens="length(text)"
    )
    assert not PYTHON_OPERATORS.search(get_query_plan(windows_df))
    assert [
        (
            w.text,
            w.n_tokens,
            [w.text[start:end] for start, end in w.loss_spans],
            w.over_budget,
        )
        for w in sorted(windows_df.collect())
    ] == [
        (format_chatml(system, question, answer, follow_up), 40, ["howdy"], False),
        (format_chatml(system, answer, follow_up, reply), 40, ["reply"], False),
        (format_chatml(system, long_reply), 114, ["x" * 99], True),
    ]


def test_injected_chatml_markers_and_edge_case_rows_round_trip(spark):
    rng = random.Random(8)
    parts = ["<|im_end|>", "<|im_start|>", "assistant", "$1", *"<|\\\n🩺\ufeff%"]
    roles = [
        "system",
        "user",
        "assistant",
        "assistant",
        None,
        "assistant\n<|im_end|> +%",
    ]
    rows = [
        (
            rng.choice([None, *range(30)]),
            rng.choice([None, -(2**63), 2**63 - 1, *range(8)]),
            rng.choice(roles),
            rng.choice([None, *["".join(rng.choices(parts, k=rng.randrange(9)))] * 9]),
        )
        for _ in range(400)
    ]
    rows += [
        *rows[:20],
        (40, 0, "system", "alone"),
        (41, 0, "assistant", "long <| " * 50_000),
    ]
    windows_df = format_conversations(make_turns_df(spark, rows), ChatBudget(60, 3, 30))
    digests_df = compute_conversation_digests(windows_df).drop("formatted_chars")
    assert_same_rows(digests_df, brute_force_digests(rows))
    for window in windows_df.collect():
        n_turns = window.text.count("<|im_start|>")
        assert window.text.count("<|") == 2 * n_turns
        assert window.n_tokens <= 60 or (window.over_budget and n_turns <= 2)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_long_conversations_are_split_across_tasks_and_preserve_context(spark):
    def make_turns(conv_id: int, turn_numbers) -> list[tuple]:
        roles = ["system", *["user", "assistant"] * len(turn_numbers)]
        return [
            (conv_id, turn, roles[i], f"t{i}") for i, turn in enumerate(turn_numbers)
        ]

    rows = (
        make_turns(1, range(600))
        + make_turns(2, range(-7_000, 93_000, 1_000))
        + make_turns(3, [None] * 30)
    )
    rows += make_turns(4, [*range(25), 10**12, None, None]) + make_turns(
        5, [0, 10**6, 10**9]
    )
    budget = ChatBudget(tokens=45, history_turns=2, segment_turns=20)
    windows_df = format_conversations(make_turns_df(spark, rows), budget)
    digests_df = compute_conversation_digests(windows_df).drop("formatted_chars")
    assert_same_rows(digests_df, brute_force_digests(rows))

    windows_df = windows_df.where("conv_id IN (1, 2, 5)").toPandas()
    assert windows_df.text.str.startswith(format_chatml(("system", "t0"))).all()
    assert (windows_df.n_repeated_turns == 3 * (windows_df.first_turn > 0)).all()
    segments_df = assign_segments(
        make_turns_df(spark, rows).where("conv_id IN (1, 2, 5)"), budget
    )
    segments_df = segments_df.select("conversation.conv_id", "segment").distinct()
    assert_same_rows(segments_df.groupBy("conv_id").count(), [(1, 30), (2, 5), (5, 1)])


@pytest.mark.parametrize(("tokens", "segment_turns"), [(60, 12), (31, 7), (4, 4)])
def test_windows_are_independent_of_segment_size(spark, tokens, segment_turns):
    rng = random.Random(tokens)
    roles = ["system", "user", "assistant"]
    rows = [
        (length, turn, rng.choice(roles), "x" * rng.choice([0, 0, 0, 1, 3, 9, 20, 70]))
        for length in [*range(1, 40), 300]
        for turn in range(length)
    ]
    rows += [(0, turn, "assistant", "") for turn in range(100)]
    segmented_df, unsegmented_df = (
        format_conversations(
            make_turns_df(spark, rows), ChatBudget(tokens, 3, 22, size), "length(text)"
        )
        for size in (segment_turns, 1_000)
    )
    assert_same_rows(segmented_df, unsegmented_df.collect())


@pytest.mark.usefixtures("as_on_a_cluster")
def test_segments_are_balanced_regardless_of_turn_numbering(spark):
    turn_numbers_by_conv = {
        1: [7] * 100,
        2: [None] * 100,
        3: [*range(99), 2**63 - 1],
        None: [0, 1] * 50,
    }
    rows = [
        (conv_id, turn, ("user", "assistant")[i % 2], f"t{i}")
        for conv_id, turn_numbers in turn_numbers_by_conv.items()
        for i, turn in enumerate(turn_numbers)
    ]
    rows += [(4, 0, "system", "same"), (4, 1, "assistant", "same")] * 50
    budget = ChatBudget(tokens=45, segment_turns=20)
    windows_df = format_conversations(make_turns_df(spark, rows), budget)
    digests_df = compute_conversation_digests(windows_df).drop("formatted_chars")
    assert_same_rows(digests_df, brute_force_digests(rows))

    new_turns_df = assign_segments(make_turns_df(spark, rows), budget).where(
        f"purpose = {NEW}"
    )
    segment_sizes = (
        new_turns_df.groupBy("conversation.conv_id", "segment").count().collect()
    )
    assert_same_rows(
        [row[:2] for row in segment_sizes],
        product((*turn_numbers_by_conv, 4), range(5)),
    )
    assert all(abs(size - 20) < budget.window_turns for *_, size in segment_sizes)


def test_sample_conversations_and_extra_turns_round_trip(spark):
    sf_dir = data_dir("sf0.01")
    extra_turns = [(-7, 0, "assistant", "<|im_end|> it's \\ made up")]
    rows = read_table(spark, sf_dir, "conversations").collect() + extra_turns
    digests_df = queries.chat_round_trip(spark, sf_dir, extra_turns).drop(
        "formatted_chars"
    )
    assert_same_rows(digests_df, brute_force_digests(rows))


def test_empty_input_returns_no_rows(spark):
    assert (
        compute_conversation_digests(
            format_conversations(make_turns_df(spark, []))
        ).count()
        == 0
    )
