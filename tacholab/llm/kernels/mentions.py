"""Detect candidate PII mentions in text and hash their surrounding context."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tacholab.llm.kernels.arrays import (
    GOLDEN_RATIO_64,
    differs_from_previous,
    merge_spans,
    lengths_to_offsets,
    find_runs,
    mix64,
)
from tacholab.llm.kernels.texts import WHITESPACE, Texts, Tokens

MENTIONS_SCHEMA = "array<struct<kind: string, start: long, end: long, instance: long, patterns: array<long>>>"

_PUNCTUATION = "=:;,\"'<>()[]{}"
_SENTENCE_ENDS = ".!?"
# Token offsets for each context pattern: negative from the start of a mention, positive from its end.
_CONTEXT_OFFSETS = ((-1,), (-2, -1), (-3, -2, -1), (1, 2))
# Tokens at least this long that contain a hint character are distinctive enough to track across the corpus.
_MIN_IDENTIFIER_LENGTH = 6
_IDENTIFIER_HINT_PATTERN = "[0-9@]"
_TOKEN_CHAR_PATTERN = rf"[^\x20\x09-\x0D{re.escape(_PUNCTUATION)}]"
_IDENTIFIER_PATTERN = re.compile(
    rf"(?<!{_TOKEN_CHAR_PATTERN}){_TOKEN_CHAR_PATTERN}*?{_IDENTIFIER_HINT_PATTERN}{_TOKEN_CHAR_PATTERN}*"
)


def _extract_digits(found: str) -> str:
    return re.sub("[^0-9]", "", found)


def _is_ip_address(found: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in found.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card_number(found: str) -> bool:
    digits = _extract_digits(found)
    luhn_terms = (
        int(digit) << index % 2 for index, digit in enumerate(reversed(digits))
    )
    return (
        13 <= len(digits) <= 19
        and sum(sum(divmod(value, 10)) for value in luhn_terms) % 10 == 0
    )


# Seed kind -> (character class of the leading run, if any; rest of the regex; validator).
_SEED_RULES = {
    "email": (
        "[A-Za-z0-9._%+-]",
        r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++",
        lambda found: True,
    ),
    "ip": ("[0-9]", r"(?:\.[0-9]+){3}", _is_ip_address),
    "card": ("", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    "phone": (
        "",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda found: 9 <= len(_extract_digits(found)) <= 15,
    ),
}
# Match a quoted hexadecimal key in an assignment, or an access token with a well-known prefix.
_SECRET_PATTERN = re.compile(
    r"""[=:]\x20?["'](?=[a-f]*[0-9])([0-9a-f]{32,})["']"""
    r"|\b(?=[A-Za-z_-]{0,255}[0-9])((?:AKIA|gh[opsu]_|xox[bp]-|sk_live_)[0-9A-Za-z-]{16,})"
)
FORMAT_KINDS = tuple(_SEED_RULES)
KINDS = (*FORMAT_KINDS, "secret")


def find_seed_spans(text: str) -> list[tuple[str, int, int]]:
    """Return each kind's leftmost non-overlapping matches that pass validation, as (kind, start, end) in code points."""
    return [
        (kind, *match.span())
        for kind, (prefix_class, suffix_pattern, is_valid) in _SEED_RULES.items()
        for match in _iter_matches(prefix_class, suffix_pattern, text)
        if is_valid(match[0])
    ] + [
        ("secret", *match.span(match.lastindex))
        for match in _SECRET_PATTERN.finditer(text)
    ]


def mentions(column: pa.Array) -> pa.Array:
    """Return the mentions in each text: seed matches, plus other identifier-like tokens with a null `kind`."""
    rows = np.flatnonzero(
        pc.match_substring_regex(column, _IDENTIFIER_HINT_PATTERN).to_numpy(
            zero_copy_only=False
        )
    )
    candidate_texts = column.take(rows)
    spans_by_text = [
        _find_candidate_spans(text) for text in candidate_texts.to_pylist()
    ]
    counts = np.zeros(len(column), np.int64)
    counts[rows] = list(map(len, spans_by_text))
    kinds, starts, ends = (
        [span[field] for spans in spans_by_text for span in spans] for field in range(3)
    )
    starts = np.array(starts, np.int64)
    ends = np.array(ends, np.int64)

    texts, tokens = _tokenise(candidate_texts)
    char_byte_offsets = np.flatnonzero(texts.character_starts())
    text_starts = np.repeat(
        np.searchsorted(char_byte_offsets, texts.offsets[:-1]), counts[rows]
    )
    byte_starts = char_byte_offsets[text_starts + starts]
    byte_ends = char_byte_offsets[text_starts + ends]
    first_tokens = np.searchsorted(tokens.ends, byte_starts, "right")
    last_tokens = np.searchsorted(tokens.starts, byte_ends) - 1
    patterns = [
        _hash_context_patterns(tokens, window)[
            first_tokens if window[0] < 0 else last_tokens
        ]
        for window in _CONTEXT_OFFSETS
    ]
    fields = {
        "kind": pa.array(kinds, pa.string()),
        "start": starts,
        "end": ends,
        "instance": texts.hashes(byte_starts, byte_ends).view(np.int64),
        "patterns": pa.ListArray.from_arrays(
            np.arange(len(starts) + 1) * len(patterns), np.stack(patterns, 1).ravel()
        ),
    }
    return pa.ListArray.from_arrays(
        lengths_to_offsets(counts),
        pa.StructArray.from_arrays(list(fields.values()), list(fields)),
    )


def find_context_matches(
    column: pa.Array, pattern_filter: Callable[[np.ndarray], np.ndarray]
) -> pa.RecordBatch:
    """Find tokens that overlap no mention and have a context pattern accepted by `pattern_filter`.

    The result has the columns `row`, `start`, `end`, `token` and `pattern`.
    """
    texts, tokens = _tokenise(column)
    patterns = np.stack(
        [_hash_context_patterns(tokens, window) for window in _CONTEXT_OFFSETS], 1
    )
    token_indices, window_indices = np.nonzero(pattern_filter(patterns))
    rows = tokens.rows[token_indices]
    char_byte_offsets = np.flatnonzero(texts.character_starts())
    text_starts = np.searchsorted(char_byte_offsets, texts.offsets[rows])
    keep_mask = np.ones(len(rows), bool)
    starts, ends = (
        np.searchsorted(
            char_byte_offsets,
            [tokens.starts[token_indices], tokens.ends[token_indices]],
        )
        - text_starts
    )
    for run_start, run_length in zip(*find_runs(differs_from_previous(rows))):
        run, text = (
            slice(run_start, run_start + run_length),
            column[rows[run_start]].as_py(),
        )
        ends[run] = [
            start + len(text[start:end].rstrip(_SENTENCE_ENDS))
            for start, end in zip(starts[run], ends[run])
        ]
        keep_mask[run] = _is_outside_spans(
            _find_candidate_spans(text), starts[run], ends[run]
        ) & (starts[run] < ends[run])
    fields = [
        rows,
        starts,
        ends,
        tokens.hashes[token_indices].view(np.int64),
        patterns[token_indices, window_indices],
    ]
    return pa.record_batch(
        [field[keep_mask] for field in fields],
        ["row", "start", "end", "token", "pattern"],
    )


def all_tokens(column: pa.Array) -> np.ndarray:
    return _tokenise(column)[1].hashes.view(np.int64)


def all_patterns(column: pa.Array) -> np.ndarray:
    """Return the context pattern hashes of every token, whether or not it is a mention."""
    _, tokens = _tokenise(column)
    return np.concatenate(
        [_hash_context_patterns(tokens, window) for window in _CONTEXT_OFFSETS]
    )


def _iter_matches(
    prefix_class: str, suffix_pattern: str, text: str
) -> Iterator[re.Match]:
    """Yield matches of a run of `prefix_class` followed by `suffix_pattern`, like `finditer` but in linear time.

    A run that fails to match from its start is not retried from later positions within it.
    """
    regex = re.compile(
        f"{prefix_class}++{suffix_pattern}" if prefix_class else suffix_pattern
    )
    run_start_regex = (
        re.compile(f"(?<!{prefix_class}){regex.pattern}") if prefix_class else regex
    )
    position = 0
    while match := regex.match(text, position) or run_start_regex.search(
        text, position
    ):
        yield match
        position = match.end()


def _find_candidate_spans(text: str) -> list[tuple[str | None, int, int]]:
    seeds = find_seed_spans(text)
    identifier_spans = [
        (m.start(), m.start() + len(m[0].rstrip(_SENTENCE_ENDS)))
        for m in _IDENTIFIER_PATTERN.finditer(text)
    ]
    identifier_spans = [
        (start, end)
        for start, end in identifier_spans
        if end - start >= _MIN_IDENTIFIER_LENGTH
    ]
    is_outside_seeds = _is_outside_spans(
        seeds, *np.array(identifier_spans, np.int64).reshape(-1, 2).T
    )
    return seeds + [
        (None, *span)
        for span, is_outside in zip(identifier_spans, is_outside_seeds)
        if is_outside
    ]


def _is_outside_spans(
    spans: list[tuple[str | None, int, int]], starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    if not (spans and len(starts)):
        return np.ones(len(starts), bool)
    merged_starts, merged_ends = merge_spans(
        *np.array(sorted(span[1:] for span in spans)).T
    )
    return np.searchsorted(merged_ends, starts, "right") == np.searchsorted(
        merged_starts, ends
    )


def _tokenise(column: pa.Array) -> tuple[Texts, Tokens]:
    texts = Texts.of(pc.ascii_lower(column))
    return texts, texts.tokens(WHITESPACE + _PUNCTUATION.encode())


def _hash_context_patterns(tokens: Tokens, window: tuple[int, ...]) -> np.ndarray:
    hashes = np.full(len(tokens.hashes), 1 + _CONTEXT_OFFSETS.index(window), np.uint64)
    for offset in window:
        hashes = hashes * GOLDEN_RATIO_64 + tokens.shifted(offset)
    return mix64(hashes).view(np.int64)
