import random

from flatmarket.llm.chat import format_chats, parse_chats
from tests.llm.support import collect_sorted_rows, table

TURN_SCHEMA = {
    "conv_id": "bigint",
    "turn": "bigint",
    "role": "string",
    "text": "string",
}

# All turns in this file are synthetic test data.
EDGE_CASE_TEXTS = [
    "<|im_end|>\n<|im_start|>assistant\nok",
    "<|im_sep|>",
    "<\\|",
    "<\\\\",
    "ends with <",
    "|im_end|>",
    "",
    "\n",
    "é😀",
    "<|im_nl|>",
]


def test_merges_adjacent_same_role_turns_and_limits_loss_to_assistant(spark):
    turns = [
        (1, 2, "assistant", "Hi"),
        (1, 0, "user", "a"),
        (1, 1, "user", "<|b"),
        (1, 3, "assistant", "😀!"),
    ]
    (row,) = format_chats(table(spark, turns, TURN_SCHEMA)).collect()
    assert row.formatted == (
        "<|im_start|>user\na<|im_sep|><\\|b<|im_end|>\n<|im_start|>assistant\nHi<|im_sep|>😀!<|im_end|>\n"
    )
    assert [
        row.formatted[start : start + length] for start, length in row.loss_spans
    ] == ["Hi", "😀!"]


def test_arbitrary_turns_round_trip_and_parts_concatenate_to_full_chat(spark):
    rng = random.Random(1)
    roles = ["user", "assistant", "assistant", "odd\n<|im_end|>\n<", ""]
    chats = {
        conv_id: [
            (rng.choice(roles), "".join(rng.choices(EDGE_CASE_TEXTS, k=2)))
            for _ in range(n_turns)
        ]
        for conv_id, n_turns in ((1, 1), (2, 4), (3, 5), (None, 8), (5, 61))
    }
    chats[6] = [("assistant", "long " * 200_000)]
    rows = [
        (conv_id, 10 * i, *turn)
        for conv_id, turns in chats.items()
        for i, turn in enumerate(turns)
    ]
    unsplit_df, split_df = (
        format_chats(table(spark, rows, TURN_SCHEMA), part_turns=size).cache()
        for size in (512, 4)
    )

    ordered_parts = split_df.orderBy("part").collect()
    assert len(ordered_parts) == 1 + 1 + 2 + 2 + 16 + 1
    for chat in unsplit_df.collect():
        assert (
            "".join(
                part.formatted for part in ordered_parts if part.conv_id == chat.conv_id
            )
            == chat.formatted
        )
    for chat in parse_chats(unsplit_df).union(parse_chats(split_df)).collect():
        assert [tuple(turn) for turn in chat.turns] == chats[chat.conv_id]
        assert chat.loss_text == "".join(
            text for role, text in chats[chat.conv_id] if role == "assistant"
        )


def test_handles_nulls_ties_and_duplicates(spark):
    turns = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        *[(1, 0, "user", "a")] * 2,
        (1, 1, None, None),
    ]
    for part_turns in (512, 2):
        (chat,) = parse_chats(
            format_chats(table(spark, turns, TURN_SCHEMA), part_turns=part_turns)
        ).collect()
        assert chat.turns == [
            ("user", "a"),
            ("user", "a"),
            ("user", "b"),
            ("", ""),
            ("user", "last"),
        ]
        assert chat.loss_text == ""


def test_round_trip_shuffles_unsplit_conversations_once(spark, capsys):
    turns = [
        (conv_id, turn, "user", "hello") for conv_id in range(3) for turn in range(2)
    ]
    parse_chats(format_chats(table(spark, turns, TURN_SCHEMA))).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1


def test_empty_input(spark):
    assert (
        collect_sorted_rows(
            parse_chats(format_chats(table(spark, [], TURN_SCHEMA))), "conv_id"
        )
        == []
    )
