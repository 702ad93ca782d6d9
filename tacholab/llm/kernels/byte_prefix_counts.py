"""Token counts for every prefix of a text under a byte-level BPE tokenizer.

Applies the recurrence from `prefix_counts` to the bytes of each *chunk* produced by the pre-tokenizer.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache
from itertools import accumulate, pairwise, permutations

import numpy as np
import pyarrow as pa

from tacholab.llm.kernels.arrays import lengths_to_offsets

# Chunks never cross this boundary, either in the full text or in any of its prefixes.
_WORD_BREAK_PATTERN = re.compile(r"(?<=\S)(?=[ \n])")
# Truncating this close to a chunk's start can change the split: whitespace joins the previous chunk and "'ll" is split.
_UNSTABLE_TAIL_CHARS = 2
_MAX_CACHE_ENTRIES = 1 << 17
_MAX_CACHED_WORD_LENGTH = 64


class BytePrefixCounter:
    """Prefix token counter for tokenizers with no normalisation and the standard byte-level pre-tokenizer."""

    def __init__(self, model: bytes) -> None:
        import tokenizers

        config = json.loads(model)
        if not _is_plain_byte_bpe(
            config, tokenizers.pre_tokenizers.ByteLevel.alphabet()
        ):
            raise ValueError(
                "The tokenizer must be a byte-level BPE with the standard split and no normalisation"
            )
        self._tokenizer = tokenizers.Tokenizer.from_buffer(model)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._pieces = set(config["model"]["vocab"])
        self._tails = {
            piece[start:] for piece in self._pieces for start in range(len(piece))
        }
        self._special = re.compile(
            "|".join(re.escape(t["content"]) for t in config["added_tokens"]) or "(?!)"
        )
        self._short_word_steps = lru_cache(_MAX_CACHE_ENTRIES)(self._word_steps)
        self._can_follow = lru_cache(_MAX_CACHE_ENTRIES)(self._encodes_as_given)

    def encoded_length(self, text: str) -> int:
        """Return the token count reported by the `tokenizers` library."""
        return len(self._tokenizer.encode(text, add_special_tokens=False))

    def steps(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-character token count deltas and the offsets that delimit each text."""
        texts, deltas = column.to_pylist(), bytearray()
        for text in texts:
            for word in _WORD_BREAK_PATTERN.split(text):
                deltas += (
                    self._short_word_steps(word)
                    if len(word) <= _MAX_CACHED_WORD_LENGTH
                    else self._word_steps(word)
                )
        return np.frombuffer(deltas, np.int8), lengths_to_offsets(list(map(len, texts)))

    def _word_steps(self, word: str) -> bytes:
        """Return a word's token count deltas. A special token is treated as plain text until it is complete."""
        counts = [0]
        for special_match in self._special.finditer(word):
            counts += self._plain_counts(
                word[len(counts) - 1 : special_match.end() - 1], counts[-1]
            )
            counts.append(counts[special_match.start()] + 1)
        counts += self._plain_counts(word[len(counts) - 1 :], counts[-1])
        return np.array(
            [after - before for before, after in pairwise(counts)], np.int8
        ).tobytes()

    def _plain_counts(self, text: str, base_count: int) -> list[int]:
        """Return the running token count after each character of a text that contains no special tokens."""
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        counts = []
        previous_start = 0
        previous_base_count = base_count
        for chunk, (start, end) in pre_tokenize(text):
            counts_by_byte = self._chunk_counts(chunk)
            counts += (
                base_count + counts_by_byte[n]
                for n in accumulate(len(c.encode()) for c in text[start:end])
            )
            for pos in range(start, min(start + _UNSTABLE_TAIL_CHARS, end)):
                parts = pre_tokenize(text[previous_start : pos + 1])
                counts[pos] = previous_base_count + sum(
                    self._chunk_counts(part)[-1] for part, _ in parts
                )
            previous_start, previous_base_count, base_count = (
                start,
                base_count,
                base_count + counts_by_byte[-1],
            )
        return counts

    def _chunk_counts(self, chunk: str) -> list[int]:
        """Return the token count of every prefix, including the empty one. `chunk` has one character per byte."""
        counts, last_tokens = [0], [""]
        for end in range(1, len(chunk) + 1):
            start = end - 1
            while start and chunk[start - 1 : end] in self._tails:
                start -= 1
            while start < end - 1:
                if chunk[start:end] in self._pieces and self._can_follow(
                    last_tokens[start], chunk[start:end]
                ):
                    break
                start += 1
            counts.append(counts[start] + 1)
            last_tokens.append(chunk[start:end])
        return counts

    def _encodes_as_given(self, left: str, right: str) -> bool:
        tokens = [token.value for token in self._tokenizer.model.tokenize(left + right)]
        return tokens == ([left, right] if left else [right])


def _is_plain_byte_bpe(config: dict, alphabet: list[str]) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    return (
        (model.get("type"), pre_tokenizer.get("type"), config["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model["vocab"].keys() >= set(alphabet)
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            )
        )
        and not any(
            t["lstrip"]
            or t["rstrip"]
            or t["single_word"]
            or _WORD_BREAK_PATTERN.search(t["content"])
            for t in added_tokens
        )
        and not any(
            token["content"] in other["content"]
            for token, other in permutations(added_tokens, 2)
        )
    )
