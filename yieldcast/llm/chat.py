"""Preference formatting: one shared prompt and two masked completions per pair of conversations.

A conversation is rows of ``conv_id``, ``turn``, ``role`` and ``text``. The chosen and the rejected
conversation of a pair have the same ``conv_id`` and number their turns from 0.

Rows without a ``conv_id`` are left out. Repeated rows count once; different rows under one turn
number all stay, in order of role and text. Rows without a turn number come first. A null role is
``unknown`` and a null text is empty. A conversation that lacks its partner has an empty prompt and
an empty other completion. Nothing is cut for its length.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yieldcast.llm.tables import text_or_empty
from yieldcast.session import BroadcastValue
from yieldcast.settings import setting

PARTS = ("prompt", "chosen", "rejected")

# How the public byte-level vocabularies split a text before they merge its bytes.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
_PAIRS_PER_BATCH = 256
_ENCODED_CHARS = 50_000


@setting
class ChatTemplate:
    """A turn is ``start``, its role, a line break, its text, ``end`` and a line break.

    The two marks take the first ids after the vocabulary. Inside a role or a text they are ordinary
    characters, so no text can forge a turn. The loss covers a ``trained_role``'s text and ``end``.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained_role: str = "assistant"


class _RenderedTurns(NamedTuple):
    text: str
    ids: np.ndarray
    mask: np.ndarray


def split_at_common_prefix(
    chosen: DataFrame, rejected: DataFrame, piece_turns: int = 4_096
) -> DataFrame:
    """``conv_id``, ``piece``, and the turns of the ``prompt``, ``chosen`` and ``rejected`` parts.

    The prompt is the longest common prefix of turns. A pair is one row, piece 0, unless its turn
    numbers reach ``piece_turns``; then it continues in further pieces, whose parts add up to the
    whole. Texts are shuffled once, by piece.
    """
    turns = _turns(chosen, "chosen").union(_turns(rejected, "rejected"))

    def said(side: str) -> Column:
        own = F.when(F.col("side") == side, F.struct("turn", "message"))
        return F.sort_array(F.collect_set(own))["message"].alias(side)

    # With a key that is known not to be null, the join below adds no filter to one of its sides
    # only, so both read the same shuffle.
    piece = F.expr(f"coalesce(turn DIV {piece_turns}, 0) AS piece")
    pieces = turns.groupBy("conv_id", piece).agg(said("chosen"), said("rejected"))
    agrees = F.zip_with("chosen", "rejected", lambda one, other: one.eqNullSafe(other))
    pieces = pieces.withColumn("agrees", agrees)

    in_order = Window.partitionBy("conv_id").orderBy("piece")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    has_forked = (
        F.bool_or(F.array_contains("agrees", False)).over(earlier).alias("has_forked")
    )
    pieces = pieces.join(
        pieces.select("conv_id", "piece", has_forked), ["conv_id", "piece"]
    )
    n_agreeing = (
        F.array_position(F.array_append("agrees", False), False).cast("int") - 1
    )
    n_common = F.when(F.col("has_forked"), 0).otherwise(n_agreeing)
    prompt = F.slice("chosen", 1, n_common).alias("prompt")
    completions = (
        F.slice(side, n_common + 1, F.size(side)).alias(side) for side in PARTS[1:]
    )
    return pieces.select("conv_id", "piece", prompt, *completions)


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    *,
    vocabulary_file: str | None = None,
    template: ChatTemplate = ChatTemplate(),
    piece_turns: int = 4_096,
) -> DataFrame:
    """The rows of ``split_at_fork`` as text and tokens, with the prompt rendered once.

    Each part has its text, ``<part>_ids`` and ``n_<part>_turns``. The two completions also have a
    ``<part>_mask``: 1 for each token that the loss covers. ``is_trainable`` says that both have
    such tokens. ``vocabulary_file`` holds tiktoken ranks; the default lies in ``TOKENIZER_DIR``.
    """
    pairs = split_at_common_prefix(chosen, rejected, piece_turns)
    ranks = BroadcastValue(pairs.sparkSession, read_ranks(vocabulary_file))
    counts = [F.size(part).alias(f"n_{part}_turns") for part in PARTS]
    pairs = pairs.select("conv_id", "piece", *counts, *PARTS)
    carried = pairs.drop(*PARTS).schema

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = build_encoding(ranks(), template)
        for batch in batches:
            for start in range(0, len(batch), _PAIRS_PER_BATCH):
                rows = batch.slice(start, _PAIRS_PER_BATCH)
                columns = {name: rows[name] for name in carried.names}
                for part in PARTS:
                    own = (
                        _render(turns, encoding, template)
                        for turns in rows[part].to_pylist()
                    )
                    texts, ids, masks = zip(*own, strict=True)
                    columns |= {part: texts, f"{part}_ids": ids, f"{part}_mask": masks}
                yield pa.record_batch(columns)

    added = (
        f"{part} string, {part}_ids array<int>, {part}_mask array<byte>"
        for part in PARTS
    )
    rendered = pairs.mapInArrow(render, ", ".join([carried.toDDL(), *added]))
    is_trainable = F.array_contains("chosen_mask", 1) & F.array_contains(
        "rejected_mask", 1
    )
    return rendered.drop("prompt_mask").withColumn("is_trainable", is_trainable)


def read_ranks(vocabulary_file: str | None = None) -> dict[bytes, int]:
    """A vocabulary in the tiktoken format: a line per token, in base 64, with its rank."""
    path = Path(
        vocabulary_file or Path(os.environ["TOKENIZER_DIR"], _DEFAULT_VOCABULARY)
    )
    lines = (line.split() for line in path.read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def build_encoding(
    ranks: dict[bytes, int], template: ChatTemplate
) -> tiktoken.Encoding:
    """The tokenizer of a vocabulary with a template's two marks."""
    first_free = max(ranks.values()) + 1
    marks = {template.start: first_free, template.end: first_free + 1}
    return tiktoken.Encoding(
        "chat", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=marks
    )


def _turns(conversations: DataFrame, side: str) -> DataFrame:
    role = F.when(F.col("role").isNull(), "unknown").otherwise(text_or_empty("role"))
    return conversations.where(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.coalesce(F.col("turn").cast("long"), F.lit(-1)).alias("turn"),
        F.lit(side).alias("side"),
        F.struct(role.alias("role"), text_or_empty().alias("text")).alias("message"),
    )


def _render(
    turns: list[dict], encoding: tiktoken.Encoding, template: ChatTemplate
) -> _RenderedTurns:
    def encode(text: str) -> list[int]:
        # The tokenizer's stack overflows on a very long run of like characters, so it gets parts.
        parts = (
            text[at : at + _ENCODED_CHARS] for at in range(0, len(text), _ENCODED_CHARS)
        )
        return list(chain.from_iterable(map(encoding.encode_ordinary, parts)))

    start, end = map(encoding.encode_single_token, (template.start, template.end))
    texts, ids, mask = [], [], []
    for turn in turns:
        texts.append(f"{template.start}{turn['role']}\n{turn['text']}{template.end}\n")
        for tokens, is_trained in (
            ([start, *encode(turn["role"] + "\n")], False),
            ([*encode(turn["text"]), end], turn["role"] == template.trained_role),
            (encode("\n"), False),
        ):
            ids += tokens
            mask += [is_trained] * len(tokens)
    return _RenderedTurns(
        "".join(texts), np.array(ids, np.int32), np.array(mask, np.int8)
    )
