"""Byte-level BPE encoding in overlapping chunks, and decoding.

A regex splits text into *pieces* (pre-tokens), and BPE merges are applied to each piece separately.
Every text is divided into overlapping chunks that are pre-tokenized independently. A chunk may
start mid-piece, so its first pieces can be wrong, as can its last two. However, two scans agree
from their first shared boundary onward. Each chunk's body is therefore encoded immediately, while
the overlapping pieces are stitched at their first shared boundary before being encoded. The
resulting ids match those of a single pass over the whole text.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, expr, lit, sha2, struct

from upliftspark.errors import ModelError
from upliftspark.functions.sql import aggregate, project
from upliftspark.llm.batches import (
    limit_arrow_batch_size,
    sizes_to_offsets,
    iter_text_batches,
)
from upliftspark.llm.expressions import between, to_utf32, let
from upliftspark.llm.words import WORD_CHARACTERS, build_unicode_table

# Pre-tokenization pattern for the default rank file: contractions, words, numbers, other
# characters and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"

# A chunk's last piece may be truncated, and the piece before it may be split differently.
UNSURE_PIECES = 2

UNASSIGNED = "\uffff"

MAX_CACHED_PIECES = 150_000
MAX_CACHED_CHARS = 64

CHUNK = (
    "struct<head: array<string>, body: binary, tail: array<string>, tail_start: int>"
)


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes indexed by id (lower ids merge first), and the pre-tokenization pattern.

    The pattern must match every character and must not use lookbehind.
    """

    tokens: tuple[bytes, ...]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(cls, path: str | None = None, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a ``.tiktoken`` rank file, defaulting to the one in ``$TOKENIZER_DIR``."""
        rank_file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
        )
        lines = (line.split() for line in rank_file.read_bytes().splitlines() if line)
        tokens = {int(rank): base64.b64decode(token) for token, rank in lines}
        if sorted(tokens) != list(range(len(tokens))):
            raise ModelError(f"The ranks in {rank_file} have gaps")
        if len({token for token in tokens.values() if len(token) == 1}) < 256:
            raise ModelError(f"{rank_file} lacks a token for some bytes")
        return cls(tuple(tokens[rank] for rank in range(len(tokens))), pattern)


@dataclass(frozen=True)
class ChunkingSettings:
    """Chunks start every ``chars`` characters and overlap by ``overlap`` characters.

    Texts with more than ``chunks_per_task`` chunks are distributed across the cluster. Shorter ones
    are split and stitched within their partition. These settings do not affect the token ids.
    """

    chars: int = 2_048
    overlap: int = 64
    chunks_per_task: int = 32

    def __post_init__(self) -> None:
        if not 0 < self.overlap <= self.chars or self.chunks_per_task < 1:
            raise ValueError(f"Out of range: {self}")


def encode_documents(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    chunking: ChunkingSettings = ChunkingSettings(),
    keep: Sequence[str] = ("doc_id",),
    text: str = "text",
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each row of ``docs_df``, returning the ``keep`` columns and ``token_ids``.

    ``round_trip`` adds ``decoded``, the result of ``decode``, without a second Python worker.

    Only very long texts are shuffled. If an overlap has no shared boundary (e.g. inside a very long
    word), the rest of that text is pre-tokenized in one pass. Null and empty texts have no ids.
    Special tokens such as ``<|endoftext|>`` are treated as plain text. Duplicate rows are
    preserved, empty input gives empty output, and output columns overwrite those of the same name.
    """
    limit_arrow_batch_size(docs_df.sparkSession)
    rows_df = docs_df.select(
        struct(*keep).alias("kept"),
        coalesce(col(text).cast("string"), lit("")).alias("text"),
    )
    encoder = _Encoder(vocabulary, chunking, round_trip)
    max_task_chars = chunking.chars * chunking.chunks_per_task + chunking.overlap
    is_long = expr(
        f"octet_length(text) > {max_task_chars} AND length(text) > {max_task_chars}"
    )

    chunk_expr = arrow_udf(encoder.split_chunks, CHUNK)("text", "chunk_no")
    chunks_df = aggregate(
        _split_into_chunks(rows_df.filter(is_long), chunking).withColumn(
            "chunk", chunk_expr
        ),
        "kept",
        "digest",
        copies="max(copies)",
        chunks="array_sort(collect_list(struct(chunk_no, chunk))).chunk",
    )
    output_types = {"token_ids": "array<int>"} | (
        {"decoded": "binary"} if round_trip else {}
    )
    null_columns = {
        name: f"CAST(NULL AS {data_type})" for name, data_type in output_types.items()
    }
    schema = project(rows_df, "kept", **null_columns).schema
    chunks_df = chunks_df.selectExpr("kept", "chunks", "explode(sequence(1, copies))")
    stitched_df = chunks_df.mapInArrow(encoder.stitch_texts, schema)
    encoded_df = rows_df.filter(~is_long).mapInArrow(encoder.encode_texts, schema)
    passthrough_cols = [
        col("kept")[name].alias(name)
        for name in keep
        if name.lower() not in output_types
    ]
    return encoded_df.union(stitched_df).select(*passthrough_cols, *output_types)


def decode(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Concatenate the bytes of the tokens. Only a complete text is guaranteed to be valid UTF-8.

    Returns null if the list is null or contains a null or unknown id.
    """
    tokens = pa.array(vocabulary.tokens, pa.binary())

    def decode_id_lists(id_lists: pa.Array) -> pa.Array:
        batches = (
            pa.concat_arrays([id_lists[start : start + 256]])
            for start in range(0, len(id_lists), 256)
        )
        decoded = [_concatenate(batch, tokens) for batch in batches]
        return pa.chunked_array(decoded, pa.binary()).combine_chunks()

    return arrow_udf(decode_id_lists, "binary")(token_ids)


def _concatenate(id_lists: pa.Array, tokens: pa.Array) -> pa.Array:
    ids = id_lists.values
    in_vocabulary = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens)))
    token_bytes = tokens.take(pc.if_else(in_vocabulary, ids, None))
    joined = pc.binary_join(
        pa.ListArray.from_arrays(id_lists.offsets, token_bytes), b""
    )
    return pc.if_else(id_lists.is_valid(), joined, None)


def _split_into_chunks(rows: DataFrame, chunking: ChunkingSettings) -> DataFrame:
    """Explode each distinct row into chunks and shuffle them. ``copies`` counts identical rows."""
    stride = chunking.chars
    chunk_size = chunking.chars + chunking.overlap
    starts_sql = f"sequence(0, length(text) - {chunking.overlap} - 1, {stride})"
    chunks_sql = let(
        f"transform({starts_sql}, at -> {between('points', 'at', f'at + {chunk_size}')})",
        points=to_utf32("text"),
    )
    chunks_df = rows.withColumn("digest", sha2("text", 256)).selectExpr(
        "kept", "digest", f"posexplode({chunks_sql}) AS (chunk_no, text)"
    )
    return aggregate(chunks_df, "kept", "digest", "chunk_no", "text", copies="count(*)")


def _chars_unknown_to_tiktoken() -> frozenset[str]:
    """Return the letters, digits and marks unassigned in the Unicode version ``tiktoken`` uses."""
    single_bytes = {bytes([byte]): byte for byte in range(256)}
    unassigned_encoding = tiktoken.Encoding(
        "unassigned", pat_str=r"\p{Cn}", mergeable_ranks=single_bytes, special_tokens={}
    )
    word_chars = "".join(regex.findall(WORD_CHARACTERS, build_unicode_table()))
    return frozenset(
        unassigned_encoding.decode(unassigned_encoding.encode_ordinary(word_chars))
    )


class _PieceCache(dict):
    """Cache of each piece's token ids as packed 32-bit integers. Cleared when full."""

    def __init__(self, tokens: Sequence[bytes]) -> None:
        ranks = {token: rank for rank, token in enumerate(tokens)}
        self.merges = tiktoken.Encoding(
            "one_piece", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
        )

    def __missing__(self, piece: str) -> bytes:
        packed = array("i", self.merges.encode_ordinary(piece)).tobytes()
        if len(self) >= MAX_CACHED_PIECES:
            self.clear()
        if len(piece) <= MAX_CACHED_CHARS:
            self[piece] = packed
        return packed


class _Encoder:
    """The encoding steps that run on executors."""

    def __init__(
        self, vocabulary: Vocabulary, chunking: ChunkingSettings, round_trip: bool
    ) -> None:
        self.tokens = vocabulary.tokens
        self.chunking = chunking
        self.round_trip = round_trip
        self.pattern = regex.compile(vocabulary.pattern)
        self.too_new = _chars_unknown_to_tiktoken()

    def encode_texts(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, texts in iter_text_batches(batch["text"]):
                yield self._stitched_rows(
                    batch["kept"][row_slice], map(self._chunks_of, texts)
                )

    def split_chunks(self, texts: pa.Array, chunk_numbers: pa.Array) -> pa.Array:
        texts = (text for _, batch in iter_text_batches(texts) for text in batch)
        pieces_type = pa.list_(pa.string())
        fields = {
            "head": pieces_type,
            "body": pa.binary(),
            "tail": pieces_type,
            "tail_start": pa.int32(),
        }
        return pa.array(
            map(self._split_chunk, texts, chunk_numbers.to_pylist()), pa.struct(fields)
        )

    def stitch_texts(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for row in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
            yield self._stitched_rows(row["kept"], row["chunks"].to_pylist())

    def _stitched_rows(
        self, kept: pa.Array, chunked_texts: Iterable[list[dict]]
    ) -> pa.RecordBatch:
        ids = _unpack_id_lists([self._stitch(chunks) for chunks in chunked_texts])
        decoded = (
            {"decoded": _concatenate(ids, self._token_bytes)} if self.round_trip else {}
        )
        return pa.record_batch({"kept": kept, "token_ids": ids, **decoded})

    def _chunks_of(self, text: str) -> list[dict]:
        stride = self.chunking.chars
        overlap = self.chunking.overlap
        starts = enumerate(range(0, max(len(text) - overlap, 1), stride))
        return [
            self._split_chunk(text[start : start + stride + overlap], number)
            for number, start in starts
        ]

    def _split_chunk(self, text: str, number: int) -> dict:
        pieces = self._split(text)
        n_stable = len(pieces) - UNSURE_PIECES
        tail_idx = len(pieces)
        tail_start = len(text)
        while tail_idx and (tail_idx > n_stable or tail_start > self.chunking.chars):
            tail_idx -= 1
            tail_start -= len(pieces[tail_idx])
        body_idx = head_end = 0
        while number and body_idx < tail_idx and head_end < self.chunking.overlap:
            head_end += len(pieces[body_idx])
            body_idx += 1
        body = self._encode(pieces[body_idx:tail_idx])
        return dict(
            head=pieces[:body_idx],
            body=body,
            tail=pieces[tail_idx:],
            tail_start=tail_start,
        )

    def _stitch(self, chunks: list[dict]) -> bytes:
        parts = [chunks[0]["body"]]
        for i in range(1, len(chunks)):
            overlap_pieces = self._seam(chunks[i - 1], chunks[i])
            if overlap_pieces is None:
                remaining_text = self._text_of(chunks[i - 1 :])[
                    chunks[i - 1]["tail_start"] :
                ]
                return b"".join([*parts, self._encode(self._split(remaining_text))])
            parts += [self._encode(overlap_pieces), chunks[i]["body"]]
        return b"".join([*parts, self._encode(chunks[-1]["tail"])])

    def _seam(self, left: dict, right: dict) -> list[str] | None:
        """Return the pieces between two chunk bodies, or None if the chunks share no boundary."""
        tail, head = left["tail"], right["head"]
        left_boundaries = accumulate(
            map(len, tail[:-UNSURE_PIECES]),
            initial=left["tail_start"] - self.chunking.chars,
        )
        right_boundaries = {
            start: i for i, start in enumerate(accumulate(map(len, head), initial=0))
        }
        for i, start in enumerate(left_boundaries):
            if start in right_boundaries:
                return tail[:i] + head[right_boundaries[start] :]
        return None

    def _text_of(self, chunks: list[dict]) -> str:
        texts = []
        for chunk in chunks:
            body = b"".join(
                self.tokens[token_id] for token_id in array("i", chunk["body"])
            )
            texts.append("".join([*chunk["head"], body.decode(), *chunk["tail"]]))
        return "".join(text[: self.chunking.chars] for text in texts[:-1]) + texts[-1]

    def _split(self, text: str) -> list[str]:
        """Pre-tokenize as ``tiktoken`` would, including characters its Unicode version lacks."""
        if self.too_new.isdisjoint(text):
            return self.pattern.findall(text, concurrent=False)
        masked = "".join(UNASSIGNED if char in self.too_new else char for char in text)
        return [
            text[match.start() : match.end()] for match in self.pattern.finditer(masked)
        ]

    def _encode(self, pieces: list[str]) -> bytes:
        return b"".join(map(self._cache.__getitem__, pieces))

    @cached_property
    def _cache(self) -> _PieceCache:
        return _PieceCache(self.tokens)

    @cached_property
    def _token_bytes(self) -> pa.Array:
        return pa.array(self.tokens, pa.binary())


def _unpack_id_lists(packed: list[bytes]) -> pa.Array:
    offsets = sizes_to_offsets([len(ids) // 4 for ids in packed]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(packed), np.int32))
