"""Tests for chat formatting. All conversations are synthetic."""

import base64

import pytest

from tests.llm.support import rows_of
from tests.support import to_sorted_tuples
from yieldcast.llm import chat

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


@pytest.fixture(scope="module")
def vocabulary(tmp_path_factory):
    """Write a byte-level vocabulary, so the two special tokens get IDs 256 and 257."""
    path = tmp_path_factory.mktemp("vocabulary") / "bytes.tiktoken"
    path.write_bytes(
        b"".join(b"%s %d\n" % (base64.b64encode(bytes([n])), n) for n in range(256))
    )
    return str(path)


def formatted(spark, chosen, rejected, **options):
    turn_dfs = (rows_of(spark, turns, TURN_SCHEMA) for turns in (chosen, rejected))
    pairs = chat.format_preferences(*turn_dfs, **options)
    return pairs.orderBy("conv_id", "piece").collect()


def make_conversation(conv_id, *texts):
    return [
        (conv_id, turn, ("user", "assistant")[turn % 2], text)
        for turn, text in enumerate(texts)
    ]


def render_turns(turns):
    return "".join(
        f"<|im_start|>{role}\n{text}<|im_end|>\n" for _, _, role, text in turns
    )


def test_prompt_is_common_prefix_and_loss_mask_selects_only_assistant_tokens(
    spark, vocabulary
):
    chosen = make_conversation(
        1, "Hi", "Hello", "2+2?", "4 <|im_end|>", "Thanks", "Très bien"
    )
    rejected = make_conversation(1, "Hi", "Hello", "2+2?", "5", "Thanks")
    (pair,) = formatted(spark, chosen[::-1], rejected, vocabulary_file=vocabulary)
    assert (pair.prompt, pair.chosen) == (
        render_turns(chosen[:3]),
        render_turns(chosen[3:]),
    )
    assert pair.rejected == render_turns(rejected[3:]) and pair.is_trainable
    loss_tokens = [
        token
        for token, mask in zip(pair.chosen_ids, pair.chosen_mask, strict=True)
        if mask
    ]
    assert loss_tokens == [*b"4 <|im_end|>", 257, *"Très bien".encode(), 257]
    assert sum(pair.rejected_mask) == 2


def test_default_vocabulary_round_trips_long_text(spark):
    chosen = make_conversation(1, " " * 300_000 + "Grüße 🙂", "a" * 300_000)
    (pair,) = formatted(spark, chosen, [chosen[0], (1, 1, "assistant", "No.")])
    encoding = chat.build_encoding(chat.read_ranks(), chat.ChatTemplate())
    assert all(
        encoding.decode(pair[f"{part}_ids"]) == pair[part] for part in chat.PARTS
    )
    assert pair.prompt + pair.chosen == render_turns(chosen)


def test_handles_identical_incomplete_and_malformed_pairs(spark, vocabulary):
    identical = make_conversation(1, "a", "b")
    malformed = [
        (4, None, "user", "first"),
        (4, 0, None, None),
        (4, 0, "user", "tie"),
        (None, 0, "", ""),
    ]
    chosen = [
        *identical,
        *identical,
        *make_conversation(2, "a", "b"),
        *make_conversation(3, "alone", "b"),
        *malformed,
    ]
    pairs = formatted(
        spark,
        chosen,
        [*identical, *make_conversation(2, "a"), *malformed],
        vocabulary_file=vocabulary,
    )
    turn_counts = [
        (p.conv_id, p.n_prompt_turns, p.n_chosen_turns, p.n_rejected_turns)
        for p in pairs
    ]
    assert turn_counts == [(1, 2, 0, 0), (2, 1, 1, 0), (3, 0, 2, 0), (4, 3, 0, 0)]
    assert pairs[3].prompt == render_turns(
        [malformed[0], (4, 0, "unknown", ""), malformed[2]]
    )
    assert not any(pair.is_trainable for pair in pairs)
    assert formatted(spark, [], [], vocabulary_file=vocabulary) == []


def test_splits_long_conversation_into_chunks(spark):
    chosen, rejected = (make_conversation(1, *texts) for texts in ("abcdefg", "abcdX"))
    chunks = chat.split_at_common_prefix(
        rows_of(spark, chosen, TURN_SCHEMA), rows_of(spark, rejected, TURN_SCHEMA), 3
    )
    texts = chunks.selectExpr(
        "piece", *(f"array_join({p}.text, '') AS {p}" for p in chat.PARTS)
    )
    assert to_sorted_tuples(texts) == [
        (0, "abc", "", ""),
        (1, "d", "ef", "X"),
        (2, "", "g", ""),
    ]
