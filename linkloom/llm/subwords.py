"""Encode texts as token ids using a public byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from linkloom.errors import InputError
from linkloom.llm.arrays import RaggedArray
from linkloom.llm.words import TokenizedTexts, as_bytes

DEFAULT_RANK_FILE = "byte_bpe_multi_50k.tiktoken"
PIECE_TYPE = np.uint16

# BPE runs on each word, including its leading space. Very long words are chunked because merging is quadratic.
_PRETOKENIZE_PATTERN = r" ?[^ ]{1,64}"


@dataclass(frozen=True)
class Subwords:
    """A BPE vocabulary holding the bytes of each subword piece, indexed by token id."""

    pieces: list[bytes]

    @classmethod
    def load(cls, rank_file: str | None = None) -> Subwords:
        """Load a tiktoken rank file, defaulting to `DEFAULT_RANK_FILE` under `$TOKENIZER_DIR`.

        The file is only needed on the driver.
        """
        if rank_file is None and "TOKENIZER_DIR" not in os.environ:
            raise InputError("name a tiktoken rank file, or set TOKENIZER_DIR")
        lines = (
            Path(rank_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE))
            .read_bytes()
            .splitlines()
        )
        pieces_by_rank = {
            int(rank): base64.b64decode(piece)
            for piece, rank in map(bytes.split, lines)
        }
        if len(pieces_by_rank) >= np.iinfo(PIECE_TYPE).max:
            raise InputError(
                f"a vocabulary of {len(pieces_by_rank)} pieces does not fit into 16-bit ids"
            )
        return cls([pieces_by_rank[rank] for rank in range(len(pieces_by_rank))])

    @cached_property
    def opens_word(self) -> np.ndarray:
        """Boolean mask of the token ids that start a word."""
        return np.array([piece.startswith(b" ") for piece in self.pieces])

    def encode(self, words: TokenizedTexts) -> pa.Array:
        """Return each text's token ids in `RaggedArray.to_binary` format. Each distinct word is tokenized once."""
        vocabulary_text = b" ".join([b"", *as_bytes(words.vocabulary)]).decode(
            errors="replace"
        )
        ids = self._encoding.encode_to_numpy(
            vocabulary_text, disallowed_special=()
        ).astype(PIECE_TYPE)
        pieces_by_word = RaggedArray(
            ids, np.diff(np.flatnonzero(self.opens_word[ids]), append=len(ids))
        )
        encoded_words = pieces_by_word.take(words.ids.values)
        return RaggedArray(
            encoded_words.values, words.ids.holding(encoded_words.lengths).reduce()
        ).to_binary()

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        ranks = {piece: rank for rank, piece in enumerate(self.pieces)}
        return tiktoken.Encoding(
            "words",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
