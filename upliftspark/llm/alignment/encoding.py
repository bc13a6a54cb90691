"""Spelling texts with a byte-level BPE tokenizer, A, and a SentencePiece model, B.

Neither lets a token run from a visible character into a following space, nor looks across that
place. Texts are cut there into *words*, and each distinct word of a batch is encoded only once.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers

from upliftspark.errors import ModelError
from upliftspark.llm.batches import expand_ranges, sizes_to_offsets
from upliftspark.llm.bpe import SPLIT_PATTERN

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"

SPACE = ord(" ")
PIECE_SPACE = "▁"

# The characters beyond ASCII that either tokenizer may take for white space.
UNICODE_SPACES = (
    "\x85\xa0\u1680\u180e\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f▁\u3000"
)

# Latin, Greek, Cyrillic and common punctuation, which libraries class alike whatever their version
# of Unicode. The length keeps a run of spaces within what their pattern engines can backtrack over.
TIKTOKEN_SAFE_PATTERN = re.compile(r"[\x00-\u052f\u2010-\u2027]{,100000}")

# Stands for each byte of a word whose tokens do not add up to it.
UNENCODABLE_ID = -1
WORDS_PER_CALL = 64
CALLS_PER_BATCH = 128


@dataclass(frozen=True)
class TokenizerPair:
    """The contents of a ``tokenizers`` JSON file and of a SentencePiece model file."""

    byte_level: str = field(repr=False)
    pieces: bytes = field(repr=False)
    merges_follow_ids: bool = False

    @classmethod
    def load(
        cls, byte_level: str | None = None, pieces: str | None = None
    ) -> TokenizerPair:
        """Read both files, by default those in the folder ``$TOKENIZER_DIR``.

        Fails for a tokenizer whose tokens could cross words.
        """
        byte_level = byte_level or os.path.join(
            os.environ["TOKENIZER_DIR"], BYTE_LEVEL_FILE
        )
        pieces = pieces or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE)
        definition = Path(byte_level).read_text("utf-8")
        model = Path(pieces).read_bytes()

        splitter = json.loads(definition).get("pre_tokenizer") or {}
        if splitter.get("type") != "ByteLevel" or not splitter.get("use_regex", True):
            raise ModelError(
                f"{byte_level} is not a byte-level tokenizer that splits words"
            )
        if any(
            b" " in token.lstrip(b" ")
            for token in _load_sentencepiece_tokenizer(model).tokens.to_pylist()
        ):
            raise ModelError(f"{pieces} has pieces that cross words")
        return cls(definition, model, _merges_match_id_order(definition))


class Tokens(NamedTuple):
    """The ids of a passage, and the byte offset at which each ends."""

    ids: np.ndarray
    ends: np.ndarray


class PairEncoder:
    """Both tokenizers, loaded in a task."""

    def __init__(self, pair: TokenizerPair) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.spellers = _load_byte_level_tokenizer(pair), _load_sentencepiece_tokenizer(
            pair.pieces
        )

    def encode(self, passages: Sequence[bytes]) -> Iterator[tuple[Tokens, Tokens]]:
        """The A and B tokens of passages of whole words, each of which starts with a space."""
        data = b"".join(passages)
        borders = sizes_to_offsets([len(passage) for passage in passages])
        is_start = word_start_mask(data)
        is_start[borders] = True
        starts = np.flatnonzero(is_start)
        buffers = [None, pa.py_buffer(starts), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, buffers)
        words, first_words = words.dictionary_encode(), np.searchsorted(starts, borders)
        runs = _find_run_boundaries(words.dictionary)

        def spelled_by(speller: _TokenizerAdapter) -> Iterator[Tokens]:
            spelled, offsets = speller.spell(words.dictionary, runs)
            sizes = np.diff(offsets)
            for own in np.split(words.indices.to_numpy(), first_words[1:-1]):
                ids = spelled.take(expand_ranges(offsets.take(own), sizes.take(own))[1])
                yield Tokens(ids, speller.lengths.take(ids).cumsum())

        return zip(*map(spelled_by, self.spellers), strict=True)


def word_start_mask(data: bytes) -> np.ndarray:
    """For each offset up to the length of ``data``, whether a space follows a visible character."""
    padded = np.frombuffer(bytes(3) + data + bytes(1), np.uint8)
    is_start = (padded[3:] == SPACE) & (padded[2:-1] > SPACE)
    after_wide = np.flatnonzero(is_start & (padded[2:-1] > 0x7F))
    last_three = padded[after_wide[:, None] + np.arange(3)] @ np.array(
        [1 << 16, 1 << 8, 1]
    )
    spaces = [int.from_bytes(space.encode()) for space in UNICODE_SPACES]
    is_start[after_wide] = ~(
        np.isin(last_three, spaces) | np.isin(last_three & 0xFFFF, spaces)
    )
    return is_start


def _find_run_boundaries(words: pa.Array) -> np.ndarray:
    """The borders of runs of words that can be encoded as one text. White space ends a run."""
    data = _join_binary(words, np.array([0, len(words)]))[0].as_py()
    ends_run = ~word_start_mask(data)[
        sizes_to_offsets(pc.binary_length(words).to_numpy())
    ]
    ends_run[::WORDS_PER_CALL] = True
    return np.flatnonzero(ends_run)


class _TokenizerAdapter:
    """One tokenizer, as a function from text to ids and the bytes of each id."""

    def __init__(self, encode: Callable[[str], list[int]], tokens: list[bytes]) -> None:
        self.encode = encode
        self.tokens = pa.array(tokens, pa.large_binary())
        self.lengths = np.array([*map(len, tokens), 1], np.int32)

    def spell(self, words: pa.Array, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, and their offsets. The words of each of ``runs`` take one call."""
        some = (
            runs[at : at + CALLS_PER_BATCH + 1]
            for at in range(0, len(runs), CALLS_PER_BATCH)
        )
        ids = np.concatenate([self._ids(words, borders) for borders in some])
        word_ends = sizes_to_offsets(pc.binary_length(words).to_numpy())
        return ids, sizes_to_offsets(self.lengths[ids]).searchsorted(word_ends)

    def _ids(self, words: pa.Array, runs: np.ndarray) -> np.ndarray:
        texts = _join_binary(words, runs)
        lists = [
            self.encode(text.decode(errors="replace")) for text in texts.to_pylist()
        ]
        ids = pa.array(lists, pa.large_list(pa.int32()))
        differs = pc.not_equal(
            _join_binary(self.tokens.take(ids.values), ids.offsets), texts
        )
        for at in pc.indices_nonzero(differs).to_pylist():
            run = words[runs[at] : runs[at + 1]]
            if len(run) > 1:
                lists[at] = self._ids(run, np.arange(len(run) + 1))
            else:
                lists[at] = [UNENCODABLE_ID] * len(texts[at].as_py())
        return (
            pa.array(lists, ids.type) if differs.true_count else ids
        ).values.to_numpy()


def _join_binary(parts: pa.Array, offsets: np.ndarray | pa.Array) -> pa.Array:
    return pc.binary_join(
        pa.LargeListArray.from_arrays(offsets, parts), pa.scalar(b"", parts.type)
    )


def _merges_match_id_order(definition: str) -> bool:
    """Whether merging the two neighbours that make the smallest id is what the merge list does.

    That is so if the merges come in the order of their ids, and each entry merges into itself.
    """
    model = json.loads(definition)["model"]
    merged = ["".join(pair).replace(" ", "") for pair in model.get("merges", ())]
    ids = [model["vocab"][entry] for entry in merged]
    tokenize = tokenizers.Tokenizer.from_str(definition).model.tokenize
    is_ordered = bool(ids) and ids == list(range(256, 256 + len(ids)))
    return is_ordered and all(len(tokenize(entry)) == 1 for entry in merged)


def _load_byte_level_tokenizer(pair: TokenizerPair) -> _TokenizerAdapter:
    """Entries write a printable byte as itself, and the others as the characters from U+0100 on.

    ``tiktoken`` is several times faster, and takes the texts for which its ids must be the same.
    """
    tokenizer = tokenizers.Tokenizer.from_str(pair.byte_level)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    hidden = [
        byte for byte in range(256) if byte == SPACE or not chr(byte).isprintable()
    ]
    shown = dict(enumerate(hidden, start=256))
    entries = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
    tokens = [entry.translate(shown).encode("latin-1", "ignore") for entry in entries]

    added = tokenizer.get_added_tokens_decoder()
    is_plain = tokenizer.normalizer is None and all(
        token.special for token in added.values()
    )
    ranks = {token: rank for rank, token in enumerate(tokens) if rank not in added}
    quick = tiktoken.Encoding(
        "a", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    def encode(text: str) -> list[int]:
        if (
            is_plain
            and pair.merges_follow_ids
            and TIKTOKEN_SAFE_PATTERN.fullmatch(text)
        ):
            return quick.encode_ordinary(text)
        return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    return _TokenizerAdapter(encode, tokens)


def _load_sentencepiece_tokenizer(model_file: bytes) -> _TokenizerAdapter:
    """The model puts a space before any text. A word of our own takes it, and is then cut off."""
    model = sentencepiece.SentencePieceProcessor(model_proto=model_file)

    def bytes_of(token: int) -> bytes:
        piece = model.id_to_piece(token)
        if model.is_byte(token):
            return bytes([int(piece.strip("<>"), 16)])
        return piece.replace(PIECE_SPACE, " ").encode()

    own = len(model.encode("a"))
    tokens = [bytes_of(token) for token in range(model.get_piece_size())]
    return _TokenizerAdapter(lambda text: model.encode(f"a{text}")[own:], tokens)
