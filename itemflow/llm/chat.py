"""Encode conversations as token ids with a loss mask, and decode them again.

Roles and texts are encoded separately and the template's markers are inserted as special token
ids, so no token spans a boundary and no text can inject a marker. Marker strings inside a text are
also escaped, which keeps the rendered form unambiguous.
"""

import base64
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    floor,
    lit,
    octet_length,
    sort_array,
    struct,
)

from itemflow.llm.expressions import null_to_empty, make_struct
from itemflow.llm.vocabularies import broadcast_vocabulary
from itemflow.operators.joins import skew_safe_join
from itemflow.operators.sequence import running_total
from itemflow.runtime import materialize_and_coalesce, configure_arrow_batch_size

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern used by GPT-2-style byte-level BPE tokenizers.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Long texts are encoded in chunks that end at a word boundary, where the pre-tokenizer splits anyway.
# Only an oversized run with no boundary is split elsewhere, as it would overflow the encoder's stack.
_CHUNK_PATTERN = re.compile(r".{1,8192}(?:\Z|(?<=\S)(?= ))|.{1,8192}", re.DOTALL)
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_TURN_ORDER = ["unnumbered", "turn", "role", "text"]


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as `begin_role`, role, `end_role`, text and `end_turn`.

    The three markers are assigned the first ids after the vocabulary. The loss mask covers the
    texts of `trained_roles`, plus their `end_turn` marker if `train_end` is set.
    """

    begin_role: str = "[INST]"
    end_role: str = "[/INST]"
    end_turn: str = "</s>"
    trained_roles: Sequence[str] = ("assistant",)
    train_end: bool = False

    def __post_init__(self):
        if len(set(self.markers)) < 3 or any(
            len(marker) < 2 or "\\" in marker for marker in self.markers
        ):
            raise ValueError(
                "Markers must differ, have two characters or more and hold no backslash."
            )

    @property
    def markers(self) -> tuple[str, str, str]:
        """The special token strings, in token id order."""
        return self.begin_role, self.end_role, self.end_turn

    def escape(self, text: str) -> str:
        """Double each backslash and insert a backslash after the first character of each marker."""
        marker_pattern = "|".join(
            f"{re.escape(marker[0])}(?={re.escape(marker[1:])})"
            for marker in self.markers
        )
        return re.sub(rf"\\|{marker_pattern}", lambda match: f"{match[0]}\\", text)

    @staticmethod
    def unescape(text: str) -> str:
        """Undo `escape`."""
        return _ESCAPE_PATTERN.sub(r"\1", text)


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    ranks_file: str | None = None,
    part_bytes: int = 1 << 18,
) -> DataFrame:
    """Tokenize turns (`conv_id`, `turn`, `role`, `text`) into `conv_id`, `part`, `input_ids`, `loss_mask`, `formatted`.

    Each conversation becomes one row with part 0. Conversations larger than `part_bytes` are split
    at turn boundaries into rows with increasing part numbers, so no row or task has to hold a whole
    one. `ranks_file` is a byte-level BPE vocabulary in tiktoken format.

    Null roles and texts are treated as empty, and rows with a null `conv_id` form one conversation.
    Turns are sorted by number (nulls last), then role and text; duplicate rows count as separate
    turns. A turn is never split. Other columns are ignored, and empty input gives empty output.
    """
    configure_arrow_batch_size(turns_df.sparkSession)
    ranks_broadcast = broadcast_vocabulary(
        turns_df.sparkSession, ranks_file, DEFAULT_RANKS_FILE
    )

    @arrow_udf(
        "struct<input_ids: array<int>, loss_mask: array<boolean>, formatted: string>"
    )
    def assemble(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = _ChatTokenizer(ranks_broadcast.value, template)
        for batch in batches:
            ids, masks, texts = zip(
                *(tokenizer.assemble(part.as_py()) for part in batch)
            )
            columns = (
                pa.array(ids, pa.list_(pa.int32())),
                pa.array(masks, pa.list_(pa.bool_())),
                pa.array(texts),
            )
            yield pa.StructArray.from_arrays(
                columns, ["input_ids", "loss_mask", "formatted"]
            )

    normalized_df = turns_df.select(
        make_struct(conv_id=col("conv_id")).alias("conversation"),
        col("turn").isNull().alias("unnumbered"),
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    turn_bytes = (
        octet_length("role").cast("long")
        + octet_length("text")
        + len("".join(template.markers))
    )
    by_part = _assign_parts(normalized_df, turn_bytes, part_bytes).groupBy(
        col("conversation.conv_id").alias("conv_id"), "part"
    )
    parts_df = by_part.agg(
        sort_array(collect_list(struct(*_TURN_ORDER))).alias("turns")
    )
    return parts_df.select("conv_id", "part", assemble("turns").alias("result")).select(
        "conv_id", "part", "result.*"
    )


def parse_conversations(
    formatted_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    ranks_file: str | None = None,
    output_col: str = "parsed",
) -> DataFrame:
    """Add a struct of `turns` (`role`, `text`) and `loss_text`, decoded from `input_ids` and `loss_mask` only."""
    configure_arrow_batch_size(formatted_df.sparkSession)
    ranks_broadcast = broadcast_vocabulary(
        formatted_df.sparkSession, ranks_file, DEFAULT_RANKS_FILE
    )

    @arrow_udf(
        "struct<turns: array<struct<role: string, text: string>>, loss_text: string>"
    )
    def parse(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        tokenizer = _ChatTokenizer(ranks_broadcast.value, template)
        turn_type = pa.struct({"role": pa.string(), "text": pa.string()})
        for batch_ids, batch_masks in batches:
            parts = [
                tokenizer.parse(np.asarray(ids.values), np.asarray(mask.values))
                for ids, mask in zip(batch_ids, batch_masks)
            ]
            yield pa.array(
                parts,
                pa.struct({"turns": pa.list_(turn_type), "loss_text": pa.string()}),
            )

    return formatted_df.withColumn(output_col, parse("input_ids", "loss_mask"))


def _assign_parts(
    turns_df: DataFrame, turn_bytes: Column, part_bytes: int
) -> DataFrame:
    """Assign each turn a `part` number. The distributed running total is only computed for long conversations."""
    totals_df = turns_df.groupBy("conversation").agg(F.sum(turn_bytes).alias("bytes"))
    long_conversations_df = materialize_and_coalesce(
        totals_df.filter(col("bytes") > part_bytes)
    )
    short_df = skew_safe_join(
        turns_df, long_conversations_df, "conversation", "left_anti"
    ).withColumn("part", lit(0).cast("long"))
    if long_conversations_df.isEmpty():
        return short_df
    long_df = skew_safe_join(
        turns_df, long_conversations_df, "conversation", "left_semi"
    )
    offsets_df = running_total(
        long_df, ["conversation", *_TURN_ORDER], turn_bytes, "end"
    ).withColumn("start", col("end") - turn_bytes)
    offsets_df = skew_safe_join(
        offsets_df,
        offsets_df.groupBy("conversation").agg(F.min("start").alias("origin")),
        "conversation",
    )
    part = floor((col("start") - col("origin")) / part_bytes)
    return short_df.unionByName(
        offsets_df.select(*turns_df.columns, part.alias("part"))
    )


class _ChatTokenizer:
    """A BPE tokenizer extended with a chat template's special tokens."""

    def __init__(self, ranks_bytes: bytes, template: ChatTemplate):
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, ranks_bytes.splitlines())
        }
        special_tokens = {
            marker: max(ranks.values()) + 1 + index
            for index, marker in enumerate(template.markers)
        }
        self._template = template
        self._begin_role, self._end_role, self._end_turn = special_tokens.values()
        self._encoding = tiktoken.Encoding(
            "chat",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )

    def assemble(self, turns: list[dict]) -> tuple[np.ndarray, np.ndarray, str]:
        """Return the token ids, loss mask and rendered text for consecutive turns."""
        segments, trained_indices = [], []
        for turn in turns:
            segments += [self._begin_role], self._encode(turn["role"]), [self._end_role]
            if turn["role"] in self._template.trained_roles:
                trained_indices.append(len(segments))
            segments += self._encode(turn["text"]), [self._end_turn]
        ids = [token for segment in segments for token in segment]
        # One prefix sum gives the segment offsets; another turns a difference array of trained spans into the mask.
        offsets = np.cumsum([0, *map(len, segments)])
        start_segments = np.array(trained_indices, int)
        mask_deltas = np.zeros(len(ids) + 1, int)
        mask_deltas[offsets[start_segments]] += 1
        mask_deltas[offsets[start_segments + 1 + self._template.train_end]] -= 1
        return (
            np.array(ids, np.int32),
            mask_deltas[:-1].cumsum() > 0,
            self._encoding.decode(ids),
        )

    def parse(self, ids: np.ndarray, mask: np.ndarray) -> dict:
        """Decode the turns and the text covered by the loss mask."""
        marker_positions = np.flatnonzero(ids >= self._begin_role).reshape(-1, 3)
        turns = [
            {
                "role": self._decode(ids[role_start + 1 : role_end]),
                "text": self._decode(ids[role_end + 1 : turn_end]),
            }
            for role_start, role_end, turn_end in marker_positions
        ]
        return {
            "turns": turns,
            "loss_text": self._decode(ids[mask & (ids < self._begin_role)]),
        }

    def _encode(self, text: str) -> list[int]:
        chunks = _CHUNK_PATTERN.findall(self._template.escape(text))
        return [
            token for chunk in chunks for token in self._encoding.encode_ordinary(chunk)
        ]

    def _decode(self, ids: np.ndarray) -> str:
        return self._template.unescape(self._encoding.decode(ids.tolist()))
