"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter, defaultdict
from itertools import accumulate, combinations

from tests.llm.corpus import to_sorted_tuples, split_words


def remove_repeated_spans(rows, window):
    texts = [
        (doc_id, (text or "").encode()) for doc_id, text in rows if doc_id is not None
    ]
    first_doc_ids = {}
    for doc_id, data in sorted(texts):
        for start in range(len(data) - window + 1):
            first_doc_ids.setdefault(data[start : start + window], doc_id)
    for doc_id, data in texts:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if first_doc_ids[data[start : start + window]] < doc_id:
                duplicate_mask[start : start + window] = b"\x01" * window
        spans = [match.span() for match in re.finditer(b"\x01+", duplicate_mask)]
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )


def count_shingles(text):
    tokens = split_words((text or "").lower())
    return Counter(
        tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
    )


def probability_jaccard(x, y):
    pairs = Counter((x[shingle], y[shingle]) for shingle in x.keys() | y.keys())
    return sum(
        n / sum(m * max(a / p, b / q) for (a, b), m in pairs.items())
        for (p, q), n in pairs.items()
        if p and q
    )


def connected_components(ids, edges):
    labels = {node: node for node in ids}
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = {node: low if root == high else root for node, root in labels.items()}
    return labels


def cluster_all_pairs(rows):
    shingle_counts = [
        (doc_id, count_shingles(text)) for doc_id, text in rows if doc_id is not None
    ]
    pairs = (
        (a, b, x, y)
        for (a, x), (b, y) in combinations(shingle_counts, 2)
        if not x.keys().isdisjoint(y)
    )
    edges = [(a, b) for a, b, x, y in pairs if probability_jaccard(x, y) >= 0.8 - 1e-9]
    return connected_components([doc_id for doc_id, _ in shingle_counts], edges)


def compute_cluster_stats(rows):
    clusters = cluster_all_pairs(rows)
    shingle_counts = {}
    for doc_id, text in rows:
        shingle_counts.setdefault(doc_id, []).append(count_shingles(text))
    similarity = {
        n: max(
            probability_jaccard(x, y)
            for x in shingle_counts[n]
            for y in shingle_counts[root]
        )
        for n, root in clusters.items()
    }
    sizes = Counter(clusters.values())
    link_counts = Counter(
        root
        for n, root in clusters.items()
        if n != root and similarity[n] >= 0.8 - 1e-9
    )
    return [
        {
            "doc_id": n,
            "class_id": root,
            "class_size": sizes[root],
            "class_links": link_counts[root],
            "similarity": similarity[n],
        }
        for n, root in clusters.items()
    ]


def edit_distance(a, b, limit):
    """Return the Levenshtein distance, capped at `limit + 1`, by trying every edit at the first mismatch."""
    if abs(len(a) - len(b)) > limit:
        return limit + 1
    mismatch_idx = next((n for n, (x, y) in enumerate(zip(a, b)) if x != y), None)
    if mismatch_idx is None:
        return abs(len(a) - len(b))
    return 1 + min(
        edit_distance(a[mismatch_idx + i :], b[mismatch_idx + j :], limit - 1)
        for i, j in ((1, 1), (0, 1), (1, 0))
    )


def find_first_occurrences(rows):
    first_seen = {}
    for doc_id, text in rows:
        for line_no, line in enumerate(
            (text or "").split("\n") if doc_id is not None else []
        ):
            first_seen[line] = min(
                first_seen.get(line, (doc_id, line_no)), (doc_id, line_no)
            )
    return {
        line: position for line, position in first_seen.items() if split_words(line)
    }


def find_similar_line_pairs(first_seen, limit):
    lines = sorted((position, line) for line, position in first_seen.items())
    return [
        (later, earlier, distance)
        for (earlier, a), (later, b) in combinations(lines, 2)
        if (distance := edit_distance(a, b, limit))
        <= min(limit, len(a) // 10, len(b) // 10)
    ]


def passes_luhn(digits):
    doubled = "".join(
        str(int(digit) * (1 + position % 2))
        for position, digit in enumerate(reversed(digits))
    )
    return sum(map(int, doubled)) % 10 == 0


def find_pii_seeds(text):
    detectors = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value, digits: 13 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value, digits: 9 <= len(digits) <= 15,
        ),
    }
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.findall("[0-9]", match[0]))
    ]


def redistribute_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + rank % 3 for rank, source in enumerate(sources)}
    targets = {}
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        capped_sources = [
            source
            for source, weight in weights.items()
            if scale * weight > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def assert_valid_packing(chunks, sizes, capacities):
    """Assert that each (doc_id, size) is covered once and each sequence is contiguous with the smallest capacity that fits."""
    documents = defaultdict(list)
    sequences = defaultdict(list)
    for chunk in chunks:
        documents[chunk.doc_id, chunk.size, chunk.copy].append(
            (chunk.start, chunk.length)
        )
        sequences[chunk.sequence_id, chunk.capacity, chunk.used].append(
            (chunk.offset, chunk.length)
        )
    assert to_sorted_tuples(key[:2] for key in documents) == to_sorted_tuples(sizes)
    assert len({key[0] for key in sequences}) == len(sequences)
    for total, spans in [
        *((k[1], v) for k, v in documents.items()),
        *((k[2], v) for k, v in sequences.items()),
    ]:
        starts, lengths = zip(*sorted(spans))
        assert [*starts, total] == list(accumulate(lengths, initial=0))
    assert all(
        len(spans) == max(-(-size // max(capacities)), 1)
        for (_, size, _), spans in documents.items()
    )
    assert all(
        capacity == min(c for c in capacities if c >= used)
        for _, capacity, used in sequences
    )
    return sum(used for _, _, used in sequences) / sum(
        capacity for _, capacity, _ in sequences
    )
