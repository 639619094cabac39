"""Token-level conversion of conversations to training sequences, and back.

Roles and texts are encoded separately with a vocabulary that has no special tokens, and the template's markers
are inserted as reserved ids. Text can therefore never encode to a marker or share a token with an adjacent
segment, and the loss mask is derived exactly from the segment lengths. Control strings in the text are also
escaped, so the formatted string stays safe if another tool tokenises it.
"""

import hashlib
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.llm.documents import sha256, text_of
from lodgelens.llm.tasks import (
    Columns,
    to_numpy_arrays,
    lengths_to_offsets,
    map_batches,
    map_partitions,
    prepare_session,
)
from lodgelens.operators.joins import join_lookup
from lodgelens.operators.ranking import with_running_totals
from lodgelens.schemas import to_ddl
from lodgelens.sources.workspace import stage

# Split into letters, digits, other symbols and whitespace. BPE merging is quadratic, so run lengths are capped.
_PRETOKENIZE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}{1,64}| ?\p{N}{1,64}| ?[^\s\p{L}\p{N}]{1,64}|\s{1,64}(?!\S)|\s{1,64}"

# Control strings of widely used chat templates.
COMMON_CONTROL_TOKENS = (
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
    "<|im_start|>",
    "<|im_end|>",
    "<|endoftext|>",
)

_PART_SCHEMA = {"conv_id": "bigint", "part": "bigint", "is_cut": "boolean"}
_DIGEST_SCHEMA = {
    "conv_id": "bigint",
    "n_turns": "bigint",
    "turns_sha256": "string",
    "loss_chars": "bigint",
    "loss_sha256": "string",
    "formatted_chars": "bigint",
}

_TURN_OVERHEAD_BYTES = 32
_DIGESTS_PER_BATCH = 4096


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format: ``begin``, then ``before_role``, role, ``before_text``, text and ``after_text`` for each turn.

    The loss mask covers the texts of ``trained_roles``, plus their end marker if ``trains_end`` is set.
    ``foreign`` lists control strings from other templates, which are escaped along with this template's markers.
    """

    begin: str = "<s>"
    before_role: str = "<|role|>"
    before_text: str = "<|text|>"
    after_text: str = "</s>"
    trained_roles: tuple[str, ...] = ("assistant",)
    trains_end: bool = False
    foreign: tuple[str, ...] = COMMON_CONTROL_TOKENS

    def __post_init__(self) -> None:
        if any(
            len(control) < 2 or "\\" in control
            for control in (*self.markers, *self.foreign)
        ):
            raise ValueError(
                "a control string needs at least two characters and no backslash"
            )

    @property
    def markers(self) -> tuple[str, str, str, str]:
        return self.begin, self.before_role, self.before_text, self.after_text

    def escape(self, text: str) -> str:
        """Double each backslash, then insert a backslash after the first character of each control string."""
        text = text.replace("\\", "\\\\")
        for control in (*self.markers, *self.foreign):
            while control in text:
                text = text.replace(control, f"{control[0]}\\{control[1:]}")
        return text

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


class ChatCodec:
    """Encodes and decodes conversations using a template and a byte-level vocabulary.

    The four ids after the vocabulary's highest id are reserved for the template's markers.
    """

    def __init__(
        self, ranks: Mapping[bytes, int], template: ChatTemplate = ChatTemplate()
    ) -> None:
        self.template = template
        self.encoding = tiktoken.Encoding(
            "chat",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=dict(ranks),
            special_tokens={},
        )
        self.reserved = (
            np.arange(len(template.markers), dtype=np.int32) + max(ranks.values()) + 1
        )

    def assemble(
        self, turns: list[dict], begins: bool
    ) -> tuple[np.ndarray, np.ndarray, str]:
        """Return the token ids, loss mask and formatted string for the given turns."""
        template, (begin, before_role, before_text, after_text) = (
            self.template,
            self.reserved[:, None],
        )
        segments, strings, loss_indices = (
            [begin] if begins else [],
            [template.begin] if begins else [],
            [],
        )
        for turn in turns:
            role = template.escape(turn["role"])
            text = template.escape(turn["text"])
            segments += [
                before_role,
                self._encode(role),
                before_text,
                self._encode(text),
                after_text,
            ]
            strings += [
                template.before_role,
                role,
                template.before_text,
                text,
                template.after_text,
            ]
            if turn["role"] in template.trained_roles:
                loss_indices.append(len(segments) - 2)

        offsets = lengths_to_offsets([len(segment) for segment in segments])
        mask_deltas = np.zeros(offsets[-1] + 1, np.int8)
        for segment_idx in loss_indices:
            mask_deltas[offsets[segment_idx]] += 1
            mask_deltas[offsets[segment_idx + 1 + template.trains_end]] -= 1
        return (
            np.concatenate(segments),
            np.cumsum(mask_deltas[:-1]) > 0,
            "".join(strings),
        )

    def read(self, ids: np.ndarray, mask: np.ndarray) -> tuple[list[dict], str]:
        """Decode token ids into turns and the text selected by the loss mask."""
        marker_positions = (
            np.flatnonzero(ids > self.reserved[0]).reshape(-1, 3).tolist()
        )
        turns = [
            {"role": self._decode(ids[a + 1 : b]), "text": self._decode(ids[b + 1 : c])}
            for a, b, c in marker_positions
        ]
        return turns, self._decode(ids[mask & (ids < self.reserved[0])])

    def _encode(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text, disallowed_special=()).view(np.int32)

    def _decode(self, ids: np.ndarray) -> str:
        return self.template.unescape(self.encoding.decode(ids.tolist()))


def format_conversations(
    df: DataFrame, codec: ChatCodec, part_bytes: int = 2**20
) -> DataFrame:
    """Build one sequence per ``conv_id``: ``input_ids``, ``loss_mask`` and the matching ``formatted`` string.

    A conversation larger than ``part_bytes`` is flagged ``is_cut`` and split at turn boundaries into rows ordered by
    ``part``, so no task has to hold all of it. Turns are ordered by ``turn`` with nulls last, then by role and text.
    A null role or text is treated as empty, duplicate rows are kept as separate turns, and all rows with a null
    ``conv_id`` form one conversation.
    """
    prepare_session(df.sparkSession)
    broadcast_codec = df.sparkSession.sparkContext.broadcast(codec)

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        parts = zip(batch["turns"].to_pylist(), batch["part"].to_pylist(), strict=True)
        ids, masks, strings = zip(
            *(broadcast_codec.value.assemble(turns, part == 0) for turns, part in parts)
        )
        keys = {name: batch[name] for name in _PART_SCHEMA}
        return keys | {
            "input_ids": list(ids),
            "loss_mask": list(masks),
            "formatted": list(strings),
        }

    sorted_turns = F.sort_array(
        F.collect_list(
            F.struct(F.expr("turn IS NULL AS unplaced"), "turn", "role", "text")
        )
    )
    parts = (
        _assign_parts(df, part_bytes)
        .groupBy(*_PART_SCHEMA)
        .agg(sorted_turns.alias("turns"))
    )
    schema = f"{to_ddl(_PART_SCHEMA)}, input_ids array<int>, loss_mask array<boolean>, formatted string"
    return map_batches(parts, encode_batch, schema)


def decode_conversations(sequences: DataFrame, codec: ChatCodec) -> DataFrame:
    """Decode each part's unescaped ``turns`` and ``loss_text`` from ids and masks only, and add ``formatted_chars``."""
    prepare_session(sequences.sparkSession)
    broadcast_codec = sequences.sparkSession.sparkContext.broadcast(codec)

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        turns, texts = zip(
            *map(
                broadcast_codec.value.read,
                to_numpy_arrays(batch["input_ids"]),
                to_numpy_arrays(batch["loss_mask"]),
            )
        )
        passthrough_cols = {
            name: batch[name] for name in (*_PART_SCHEMA, "formatted_chars")
        }
        return passthrough_cols | {"turns": list(turns), "loss_text": list(texts)}

    with_lengths = sequences.withColumn(
        "formatted_chars", F.length("formatted").cast("long")
    ).drop("formatted")
    turns_ddl = "turns array<struct<role: string, text: string>>"
    return map_batches(
        with_lengths,
        decode_batch,
        f"{to_ddl(_PART_SCHEMA)}, formatted_chars long, {turns_ddl}, loss_text string",
    )


def compute_conversation_digests(parts: DataFrame) -> DataFrame:
    """Compute counts and SHA-256 digests for each decoded conversation, for comparison with its source.

    Unsplit conversations are hashed before the shuffle. Only the texts of split conversations are shuffled,
    because they must be hashed in order; they are fed to the hash one part at a time.
    """
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    texts = {"turns_sha256": F.concat_ws("", lines), "loss_sha256": F.col("loss_text")}
    summary_cols = {
        name: F.when(F.col("is_cut"), text).otherwise(sha256(text))
        for name, text in texts.items()
    }
    summary_cols |= {"n_turns": F.size("turns"), "loss_chars": F.length("loss_text")}

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (row for batch in batches for row in batch.to_pylist())
        results = (
            _digest(conv_parts)
            for _, conv_parts in groupby(rows, itemgetter("conv_id"))
        )
        while batch := list(islice(results, _DIGESTS_PER_BATCH)):
            yield {name: [result[name] for result in batch] for name in _DIGEST_SCHEMA}

    summaries = parts.withColumns(summary_cols).select(*(_PART_SCHEMA | _DIGEST_SCHEMA))
    return map_partitions(
        summaries.repartition("conv_id").sortWithinPartitions("conv_id", "part"),
        digest_partition,
        to_ddl(_DIGEST_SCHEMA),
    )


def _assign_parts(df: DataFrame, part_bytes: int) -> DataFrame:
    """Assign each turn a ``part`` by its starting byte offset. Only oversized conversations need running totals."""
    turns = df.select(
        F.col("conv_id").cast("long"),
        "turn",
        text_of("role").alias("role"),
        text_of().alias("text"),
    )
    turn_bytes = F.octet_length("role") + F.octet_length("text") + _TURN_OVERHEAD_BYTES
    turns = turns.withColumn("bytes", turn_bytes)
    turns = turns.selectExpr(
        "*", "struct(conv_id) AS conversation", "0L AS part", "false AS is_cut"
    )
    sizes = turns.groupBy("conversation").agg(
        F.sum("bytes").alias("total"), F.count("*").alias("n_turns")
    )
    oversized = stage(sizes.filter(F.col("total") > part_bytes))
    if oversized.rows == 0:
        return turns
    joined = join_lookup(turns, oversized, ["conversation"], fact_count="n_turns")
    with_tiebreaker = joined.filter("total IS NOT NULL").withColumn(
        "copy", F.monotonically_increasing_id()
    )
    with_offsets = with_running_totals(
        with_tiebreaker,
        ["conv_id"],
        [F.asc_nulls_last("turn"), "role", "text", "copy"],
        ["bytes"],
    )
    split_turns = with_offsets.withColumns(
        {"part": F.expr(f"bytes_before DIV {part_bytes}"), "is_cut": F.lit(True)}
    )
    return (
        joined.filter("total IS NULL")
        .select(turns.columns)
        .union(split_turns.select(turns.columns))
    )


def _digest(parts: Iterator[dict]) -> dict:
    """Aggregate one conversation's counts and digests. If it was split, its digest columns still hold raw text."""
    summary = next(parts)
    if not summary["is_cut"]:
        return summary
    hashers = {
        name: hashlib.sha256(summary[name].encode())
        for name in ("turns_sha256", "loss_sha256")
    }
    for part in parts:
        for name, hasher in hashers.items():
            hasher.update(part[name].encode())
        for name in ("n_turns", "loss_chars", "formatted_chars"):
            summary[name] += part[name]
    return summary | {name: hasher.hexdigest() for name, hasher in hashers.items()}
