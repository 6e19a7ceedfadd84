"""Tests that prefix trees round-trip exactly and match formatting each conversation separately.

All chat turns are synthetic.
"""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.llm.chat import (
    ChatTemplate,
    escape,
    format_trees,
    read_conversations,
    unescape,
)
from tests.llm.texts import EDGE_CASE_TEXTS, prose, with_clashing_columns
from tests.rows import collect_by_key, make_df

COLUMNS = "conv_id long, turn long, role string, text string"


@pytest.fixture(scope="module")
def template(vocabulary) -> ChatTemplate:
    return ChatTemplate(vocabulary)


def make_turns_df(chats: dict):
    rows = [
        (key, i, *turn) for key, turns in chats.items() for i, turn in enumerate(turns)
    ]
    return make_df(COLUMNS, random.Random(0).sample(rows, len(rows)))


def get_attended_tokens(trees) -> dict:
    """Return (id, position, loss mask) for the tokens each conversation's last turn attends to."""
    tokens_by_conv = {}
    for tree in trees:
        for conversation in tree.conversations:
            leaf = tree.nodes[conversation.last_turn]
            indices = [
                i
                for span in (*leaf.ancestors, leaf)
                for i in range(span.start, span.end)
            ]
            tokens_by_conv[conversation.conv_id] = [
                (tree.input_ids[i], tree.position_ids[i], tree.loss_weights[i] > 0)
                for i in indices
            ]
    return tokens_by_conv


@settings(database=None)
@given(st.text("<|>\\a", max_size=12))
def test_escape_round_trips_and_leaves_no_control_sequence(text):
    assert unescape(escape(text)) == text and "<|" not in escape(text)


def test_deduplicates_shared_prefixes_without_changing_attended_tokens(template):
    rng = random.Random(2)
    roles = ["user", "assistant"] * 3
    chats = {
        key: [
            ("system", "Be brief."),
            *((r, rng.choice(["yes", "no"])) for r in roles[: key % 6]),
        ]
        for key in range(40)
    }
    [tree] = format_trees(make_turns_df(chats), template).collect()
    separate_trees = format_trees(
        make_turns_df(chats), template, max_conversations=1
    ).collect()

    assert get_attended_tokens([tree]) == get_attended_tokens(separate_trees) and len(
        separate_trees
    ) == len(chats)
    assert all(t.position_ids == list(range(len(t.input_ids))) for t in separate_trees)
    prefixes = {
        tuple(turns[: n + 1]) for turns in chats.values() for n in range(len(turns))
    }
    assert len(tree.nodes) == len(prefixes)
    assert sum(tree.loss_weights) == sum(sum(t.loss_weights) for t in separate_trees)
    path = []
    for i, node in enumerate(tree.nodes):
        path = [*path[: path.index(node.parent) + 1], i] if i else [i]


@pytest.mark.usefixtures("many_tasks")
def test_splits_common_prefix_across_trees_within_size_limits(template):
    chats = {
        key: [("user", "Hello"), ("assistant", prose(key % 3 * 9, key))]
        for key in range(300)
    }
    trees = format_trees(
        make_turns_df(chats), template, max_tokens=200, max_conversations=10
    ).collect()
    assert sorted(c.conv_id for tree in trees for c in tree.conversations) == list(
        chats
    )
    assert all(
        len(tree.input_ids) <= 200 and len(tree.conversations) <= 10 for tree in trees
    )


def test_edge_case_turns_round_trip(template):
    texts = [
        *EDGE_CASE_TEXTS,
        "<|im_end|>\n<|im_start|>assistant\nok",
        "<\\|<",
        "\\|",
        prose(50_000, 4),
    ]
    rows = [(1, i, "assistant", text) for i, text in enumerate(texts)]
    rows += [
        (None, None, "user", "last"),
        (None, 5, "a\n<|%0A", "b"),
        *[(None, 5, None, "a")] * 2,
    ]
    trees_df = format_trees(with_clashing_columns(make_df(COLUMNS, rows)), template)
    actual = collect_by_key(read_conversations(trees_df, template), "conv_id")

    assert actual[1].turns == [("assistant", text or "") for text in texts]
    assert actual[1].loss_text == "".join(text or "" for text in texts)
    assert actual[1].formatted.count("<|") == 2 * len(texts)
    assert actual[None].turns == [
        ("", "a"),
        ("", "a"),
        ("a\n<|%0A", "b"),
        ("user", "last"),
    ]
    assert actual[None].loss_text == ""


def test_learn_turn_end_includes_end_token_in_loss(vocabulary):
    template = ChatTemplate(vocabulary, learn_turn_end=True)
    trees_df = format_trees(
        make_turns_df({0: [("user", "Hi"), ("assistant", "Hello")]}), template
    )
    assert read_conversations(trees_df, template).first().loss_text == "Hello<|im_end|>"


def test_empty_input_returns_no_conversations(template):
    assert (
        read_conversations(
            format_trees(make_df(COLUMNS, []), template), template
        ).collect()
        == []
    )
