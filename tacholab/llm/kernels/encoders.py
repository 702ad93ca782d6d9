"""Tokenize batches of texts with the tokenizer's native library, encoding each distinct word once.

A *word* starts at a space that follows a non-whitespace character and ends before the next such space. Supported
tokenizers never emit a token that crosses this boundary, so a text's tokens are the concatenation of its words' tokens.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from itertools import chain, count
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tacholab.llm.kernels.arrays import lengths_to_offsets
from tacholab.llm.kernels.texts import to_binary_column, flatten_column

Encode = Callable[[list[str]], list[list[int]]]

_WORDS_PER_STRING = 32
_STRINGS_PER_CALL = 256
# Second-to-last UTF-8 bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)
_MULTIWORD_PATTERN = re.compile(r"[^\s\ufffd] ")


class TokenizerFile(NamedTuple):
    """A `.json` byte-level BPE tokenizer or a SentencePiece model, in a form that can be sent to executors."""

    name: str
    content: bytes

    @staticmethod
    def read(path: str) -> TokenizerFile:
        return TokenizerFile(Path(path).name, Path(path).read_bytes())


class Words(NamedTuple):
    """Space-prefixed texts, dictionary-encoded as `indices` into their `distinct` words. `offsets` delimits the texts."""

    distinct: pa.Array
    indices: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def of(texts: pa.Array) -> Words:
        data, offsets = flatten_column(
            pc.binary_join_element_wise("", texts.cast(pa.string()), " ")
        )
        is_word_start = data == ord(" ")
        space_positions = np.flatnonzero(is_word_start)
        is_word_start[space_positions] = _follows_non_whitespace(data, space_positions)
        is_word_start[offsets[:-1]] = True
        starts = np.flatnonzero(is_word_start)
        words = to_binary_column(data, np.append(starts, len(data))).dictionary_encode()
        return Words(
            words.dictionary, words.indices.to_numpy(), np.searchsorted(starts, offsets)
        )


class WordEncoder:
    """Encodes words with a loaded tokenizer. `lengths` holds the byte length of each token, indexed by id."""

    def __init__(self, file: TokenizerFile) -> None:
        self._encode, vocab_bytes = (
            _load_byte_level_bpe if file.name.endswith(".json") else _load_sentencepiece
        )(file.content)
        if any(
            _MULTIWORD_PATTERN.search(token_bytes.decode(errors="replace"))
            for token_bytes in vocab_bytes
        ):
            raise ValueError(
                f"{file.name} has tokens that reach from one word into the next"
            )
        self._spellings = pa.array(vocab_bytes, pa.binary())
        self.lengths = pc.binary_length(self._spellings).to_numpy()

    def tokens(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word, or an empty list if they do not decode back to that word."""
        batched_ids = self._tokens(words, _WORDS_PER_STRING)
        retry_indices = np.flatnonzero(np.diff(batched_ids.offsets) == 0)
        if not len(retry_indices):
            return batched_ids
        result_indices = np.arange(len(words))
        result_indices[retry_indices] = len(words) + np.arange(len(retry_indices))
        return pa.concat_arrays(
            [batched_ids, self._tokens(words.take(retry_indices), 1)]
        ).take(result_indices)

    def _tokens(self, words: pa.Array, words_per_string: int) -> pa.ListArray:
        """Encode several words per string for speed. If one fails to round-trip, no word in that string gets ids."""
        data, offsets = flatten_column(words)
        string_starts = np.flatnonzero(
            (np.arange(len(words)) % words_per_string == 0)
            | ~_follows_non_whitespace(data, offsets[:-1])
        )
        strings = to_binary_column(data, np.append(offsets[string_starts], len(data)))
        batches = (
            strings.slice(start, _STRINGS_PER_CALL)
            for start in range(0, len(strings), _STRINGS_PER_CALL)
        )
        ids = [
            pa.array(
                self._encode(batch.view(pa.string()).to_pylist()), pa.list_(pa.int32())
            )
            for batch in batches
        ]
        ids = pa.concat_arrays(ids)

        decoded = pc.binary_join(
            pa.ListArray.from_arrays(ids.offsets, self._spellings.take(ids.values)), b""
        )
        is_valid = pc.equal(decoded, strings).to_numpy(zero_copy_only=False)
        valid_ids = ids.filter(is_valid).flatten().to_numpy()
        word_offsets = lengths_to_offsets(
            np.diff(offsets)
            * np.repeat(is_valid, np.diff(string_starts, append=len(words)))
        )
        token_offsets = np.searchsorted(
            lengths_to_offsets(self.lengths[valid_ids]), word_offsets
        )
        return pa.ListArray.from_arrays(token_offsets.astype(np.int32), valid_ids)


def _follows_non_whitespace(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return a mask of the positions whose preceding character is guaranteed not to be whitespace."""
    last_byte, second_last_byte = (
        data.take(positions - lookback, mode="clip") for lookback in (1, 2)
    )
    return (last_byte > ord(" ")) & (
        (last_byte < 0x80) | ~np.isin(second_last_byte, _UNICODE_SPACE_BYTES)
    )


def _load_byte_level_bpe(content: bytes) -> tuple[Encode, list[bytes]]:
    from tokenizers import Tokenizer

    # Disable tokenizer parallelism by default, since Spark allocates one core per task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Byte-level vocabularies map printable bytes to themselves and the rest to code points starting at U+0100.
    printable = set(chain(range(0x21, 0x7F), range(0xA1, 0xAD), range(0xAE, 0x100)))
    substitutes = count(0x100)
    codepoint_to_byte = {
        byte if byte in printable else next(substitutes): byte for byte in range(256)
    }
    vocab = [
        tokenizer.id_to_token(token_id) or ""
        for token_id in range(tokenizer.get_vocab_size())
    ]

    def encode(strings: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]

    return encode, [
        token.translate(codepoint_to_byte).encode("latin-1", "replace")
        for token in vocab
    ]


def _load_sentencepiece(content: bytes) -> tuple[Encode, list[bytes]]:
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_proto=content)
    # Prepend a dummy letter to absorb the prefix space that SentencePiece adds, then drop its tokens.
    n_prefix_tokens = len(model.encode("a"))

    def encode(strings: list[str]) -> list[list[int]]:
        return [
            ids[n_prefix_tokens:]
            for ids in model.encode([f"a{string}" for string in strings], num_threads=1)
        ]

    def id_to_bytes(token_id: int) -> bytes:
        piece = model.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:-1])
            if model.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    return encode, [id_to_bytes(token_id) for token_id in range(model.vocab_size())]
