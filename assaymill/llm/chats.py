"""Chat formatting: convert conversations to token sequences with a loss mask over the assistant's turns.

Each conversation is rendered in full and tokenized once. The mask is then computed by intersecting the byte spans
of the assistant's turns with the token offsets, so the tokens are exactly those that a model sees when it is given
the same text.
"""

from __future__ import annotations

import os
import re
from base64 import b64decode
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from hashlib import sha256
from itertools import groupby, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tiktoken import Encoding

from assaymill.llm.arrays import sizes_to_offsets, ranges
from assaymill.llm.frames import column, sanitize_text
from assaymill.operators.joins import Lookup
from assaymill.session import shuffle_partitions

_TOKENIZER_FILE = "byte_bpe_50k.tiktoken"
_END_OF_TEXT = "<|endoftext|>"
# Standard byte-level BPE pre-tokenizer. Whitespace is matched in chunks so long runs don't overflow the regex stack.
_PRETOKENIZE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?:\s{256})*\s+(?!\S)|\s+"
# Maximum number of rows converted to Python objects at a time.
_BATCH_ROWS = 64


class ByteTokenizer:
    """Byte-level BPE tokenizer for the rank file at ``path``, with end-of-text and ``markers`` tokens appended.

    Tokens cover a text's UTF-8 bytes without gaps or overlap, so offsets are the cumulative sums of token lengths.
    """

    def __init__(self, path: str, markers: Sequence[str]) -> None:
        entries = map(bytes.split, Path(path).read_bytes().splitlines())
        ranks = {b64decode(token): int(rank) for token, rank in entries}
        special_tokens = dict.fromkeys([_END_OF_TEXT, *markers])
        ids = {
            token: token_id
            for token_id, token in enumerate(special_tokens, max(ranks.values()) + 1)
        }
        self._encoding = Encoding(
            "chat",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=ids,
        )
        self._lengths = np.zeros(self._encoding.n_vocab, np.int64)
        self._lengths[[*ranks.values(), *ids.values()]] = [
            *map(len, ranks),
            *(len(token.encode()) for token in ids),
        ]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the token IDs and each token's (start, stop) byte offsets."""
        ids = self._encoding.encode_to_numpy(text, allowed_special="all").astype(
            np.int32
        )
        offsets = sizes_to_offsets(self._lengths[ids])
        return ids, np.column_stack([offsets[:-1], offsets[1:]])

    def decode(self, ids: np.ndarray) -> str:
        return self._encoding.decode(ids.tolist(), errors="strict")


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as ``turn_start``, role, ``text_start``, text and ``turn_end``. Each marker is one token.

    Markers and ``reserved`` strings are control strings. When one occurs in a role or text, ``escape`` is inserted
    after its first character, and ``escape`` itself is doubled. This prevents text from injecting a turn, and is
    reversed by dropping each ``escape`` and keeping the character after it.
    """

    turn_start: str = "<s>"
    text_start: str = "<sep>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", _END_OF_TEXT)
    escape: str = "\N{SYMBOL FOR ESCAPE}"

    def __post_init__(self) -> None:
        controls = (*self.markers, *self.reserved)
        if len(self.escape) != 1 or any(
            len(control) < 2 or self.escape in control for control in controls
        ):
            raise ValueError(
                "The escape is one character, and control strings are two or more other characters."
            )
        suffixes = [
            control[start:] for control in controls for start in range(len(control))
        ]
        for marker in self.markers:
            if (
                sum(
                    marker.startswith(suffix) or suffix.startswith(marker)
                    for suffix in suffixes
                )
                > 1
            ):
                raise ValueError(
                    "A marker must not overlap itself or another control string."
                )

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.turn_start, self.text_start, self.turn_end

    @cached_property
    def _needs_escape(self) -> re.Pattern:
        patterns = [
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in (*self.markers, *self.reserved)
        ]
        return re.compile("|".join([re.escape(self.escape), *patterns]))

    def escaped(self, text: str) -> str:
        return self._needs_escape.sub(lambda match: match[0] + self.escape, text)

    def unescaped(self, text: str) -> str:
        return re.sub(f"(?s){re.escape(self.escape)}(.)", r"\1", text)

    def render(self, turns: Sequence[tuple[str, str]]) -> tuple[str, np.ndarray]:
        """Return the formatted conversation and the (start, stop) UTF-8 byte offsets of each turn's text."""
        segments = []
        for role, text in turns:
            segments += [
                self.turn_start + self.escaped(role) + self.text_start,
                self.escaped(text),
                self.turn_end,
            ]
        return (
            "".join(segments),
            np.cumsum([len(segment.encode()) for segment in segments]).reshape(-1, 3)[
                :, :2
            ],
        )

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse text produced by ``render`` back into (role, text) pairs."""
        turns = (
            turn[len(self.turn_start) :].split(self.text_start)
            for turn in formatted.split(self.turn_end)[:-1]
        )
        return [(self.unescaped(role), self.unescaped(text)) for role, text in turns]

    def tokenizer(self, path: str | None = None) -> ByteTokenizer:
        """Load a tokenizer from the rank file at ``path`` (default: the one in TOKENIZER_DIR) and add the markers."""
        if _END_OF_TEXT not in (*self.markers, *self.reserved):
            raise ValueError(
                f"The template must reserve the tokenizer's special token {_END_OF_TEXT}."
            )
        return ByteTokenizer(
            path or os.path.join(os.environ["TOKENIZER_DIR"], _TOKENIZER_FILE),
            self.markers,
        )


def loss_mask(token_spans: np.ndarray, turn_spans: np.ndarray) -> np.ndarray:
    """Flag tokens that overlap a turn, with two binary searches per turn. Both inputs are sorted (start, stop) rows."""
    starts, stops = turn_spans[turn_spans[:, 0] < turn_spans[:, 1]].T
    first_token_idx = np.searchsorted(token_spans[:, 1], starts, "right")
    mask = np.zeros(len(token_spans), bool)
    mask[
        ranges(
            first_token_idx, np.searchsorted(token_spans[:, 0], stops) - first_token_idx
        )
    ] = True
    return mask


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    tokenizer_path: str | None = None,
    *,
    key: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    loss_roles: Sequence[str] = ("assistant",),
    learn_to_stop: bool = False,
    part_turns: int = 1024,
) -> DataFrame:
    """Tokenize conversations into rows of key, ``part``, ``n_parts``, ``formatted``, ``input_ids`` and ``loss_mask``.

    The mask covers the text of ``loss_roles`` turns, plus their end-of-turn markers if ``learn_to_stop`` is set. A
    conversation whose integer turn numbers reach ``part_turns`` is split across rows, so no task has to hold all of
    it in memory. Tokens never span a marker, so concatenating the parts in order gives exactly the full encoding.

    Turns with a null number come last, in a null part. Ties are broken by role and text, and duplicate rows are
    kept. A null role or text is treated as empty, and rows with a null key form one conversation. Nothing is
    truncated. Other columns are dropped, and empty input returns an empty result.
    """
    turn_number = column(turn).cast("bigint")
    df = turns.select(
        column(key).alias("id"),
        F.call_function("div", turn_number, F.lit(part_turns)).alias("part"),
        turn_number.alias("turn"),
        sanitize_text(role).alias("role"),
        sanitize_text(text).alias("text"),
    )
    part_counts = (
        df.select("id", "part")
        .distinct()
        .groupBy("id")
        .agg(F.count("*").alias("n_parts"))
    )
    df = (
        Lookup(part_counts.where("n_parts > 1"), ["id"])
        .join(df, "left")
        .fillna(1, ["n_parts"])
    )
    sorted_df = df.repartition(shuffle_partitions(turns.sparkSession), "id", "part")
    sorted_df = sorted_df.sortWithinPartitions("id", "part", "turn", "role", "text")
    broadcast_tokenizer = turns.sparkSession.sparkContext.broadcast(
        template.tokenizer(tokenizer_path)
    )

    def encode(
        group_rows: Iterator[tuple[str, str]],
    ) -> tuple[str, np.ndarray, np.ndarray]:
        conversation = list(group_rows)
        formatted, spans = template.render(conversation)
        spans = spans[[name in loss_roles for name, _ in conversation]] + [
            0,
            learn_to_stop * len(template.turn_end),
        ]
        ids, token_spans = broadcast_tokenizer.value.encode(formatted)
        return formatted, ids, loss_mask(token_spans, spans)

    result_ddl = "formatted string, input_ids array<int>, loss_mask array<boolean>"
    chats = _reduce_sorted_groups(
        sorted_df.select("id", "part", "n_parts", "role", "text"), 3, encode, result_ddl
    )
    return chats.withColumnRenamed("id", key)


def audit_chats(
    chats: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    tokenizer_path: str | None = None,
    key: str = "conv_id",
) -> DataFrame:
    """Decode the output of ``format_chats`` and compute checksums for reconciliation with the source turns.

    Returns, per conversation: ``n_turns`` and ``turns_sha256`` over each parsed turn's role, LF, text and LF;
    ``loss_chars`` and ``loss_sha256`` over the decoded, unescaped tokens selected by the mask; ``formatted_chars``;
    and ``n_tokens``. Single-part conversations are hashed before the shuffle. Hashing is sequential, so the parts of
    a multi-part conversation are decoded before the shuffle and then streamed through one task.
    """
    broadcast_tokenizer = chats.sparkSession.sparkContext.broadcast(
        template.tokenizer(tokenizer_path)
    )

    def decode_part(formatted: pa.StringScalar, loss_ids: pa.ListScalar) -> dict:
        turns = template.parse(formatted.as_py())
        return {
            "n_turns": len(turns),
            "turns": "".join(f"{role}\n{text}\n" for role, text in turns),
            "learned": template.unescaped(
                broadcast_tokenizer.value.decode(loss_ids.values.to_numpy())
            ),
        }

    @F.arrow_udf("n_turns bigint, turns string, learned string")
    def decode_parts(formatted: pa.Array, loss_ids: pa.Array) -> pa.Array:
        return pa.array(map(decode_part, formatted, loss_ids))

    decoded_df = chats.select(
        column(key).alias("id"),
        "part",
        (F.col("n_parts") == 1).alias("is_digested"),
        decode_parts(
            "formatted",
            F.expr("filter(input_ids, (token, position) -> loss_mask[position])"),
        ).alias("read"),
        F.length("formatted").alias("formatted_chars"),
        F.size("input_ids").alias("n_tokens"),
    )
    text_exprs = (
        f"if(is_digested, sha2(read.{name}, 256), read.{name}) AS {name}"
        for name in ("turns", "learned")
    )
    sizes_expr = (
        "array(read.n_turns, length(read.learned), formatted_chars, n_tokens) AS sizes"
    )
    parts_df = decoded_df.selectExpr(
        "id", "part", "is_digested", *text_exprs, sizes_expr
    )
    sorted_df = parts_df.repartition(shuffle_partitions(chats.sparkSession), "id")
    sorted_df = sorted_df.sortWithinPartitions("id", F.asc_nulls_last("part")).drop(
        "part"
    )
    digest_ddl = (
        "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string"
    )
    audit_df = _reduce_sorted_groups(
        sorted_df,
        1,
        _digest_parts,
        f"{digest_ddl}, formatted_chars bigint, n_tokens bigint",
    )
    return audit_df.withColumnRenamed("id", key)


def _digest_parts(parts: Iterator[tuple]) -> tuple:
    turns_digest = sha256()
    loss_digest = sha256()
    counts = np.zeros(4, np.int64)
    for is_digested, turns_text, loss_text, sizes in parts:
        if is_digested:
            return sizes[0], turns_text, sizes[1], loss_text, *sizes[2:]
        turns_digest.update(turns_text.encode())
        loss_digest.update(loss_text.encode())
        counts += sizes
    return (
        counts[0],
        turns_digest.hexdigest(),
        counts[1],
        loss_digest.hexdigest(),
        *counts[2:],
    )


def _reduce_sorted_groups(
    sorted_df: DataFrame,
    n_keys: int,
    reducer: Callable[[Iterator[tuple]], tuple],
    result_ddl: str,
) -> DataFrame:
    """Group consecutive rows by their first ``n_keys`` columns and stream each group through ``reducer`` to one row."""
    schema = StructType([*sorted_df.schema[:n_keys], *StructType.fromDDL(result_ddl)])
    arrow_schema = to_arrow_schema(schema)

    def iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, len(batch), _BATCH_ROWS):
                yield from zip(*batch.slice(start, _BATCH_ROWS).to_pydict().values())

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(iter_records(batches), lambda record: record[:n_keys])
        reduced = (
            (*group_key, *reducer(record[n_keys:] for record in group_rows))
            for group_key, group_rows in groups
        )
        while rows := list(islice(reduced, _BATCH_ROWS)):
            yield pa.record_batch(
                [list(values) for values in zip(*rows)], schema=arrow_schema
            )

    return sorted_df.mapInArrow(reduce_partition, schema)
