"""Compact windows (Peng, Wang and Deng, SIGMOD 2023) and related interval operations.

In the Cartesian tree of a text's token hashes, the minimum hash is the root and the ranges to its left and
right are the subtrees. A node at ``centre`` whose subtree spans ``left`` to ``right`` is the min-hash of every
passage that lies within those bounds and contains the centre. One window thus represents all of those passages,
and a text of n tokens has only about 2n / span windows that are wide enough to hold ``span`` tokens.
"""

from bisect import bisect_right
from operator import itemgetter
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from milepost.llm.arrays import (
    grouping_order,
    counts_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    run_offsets,
)

_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)
# Prevents floating-point error from rounding an integer-valued quotient down to the previous integer.
_EPSILON = 1e-9


class Windows(NamedTuple):
    """Window bounds, as inclusive positions in the flattened array of all texts.

    A token that repeats with no smaller hash in between, as in highly repetitive text, forms a single node
    from its first ``centre`` to its ``last_centre``.
    """

    text: np.ndarray
    left: np.ndarray
    centre: np.ndarray
    last_centre: np.ndarray
    right: np.ndarray

    def starts(self, span: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the half-open interval of start positions of each window's passages of ``span`` tokens."""
        return (
            np.maximum(self.left, self.centre - span + 1),
            np.minimum(self.last_centre, self.right - span + 1) + 1,
        )


def compact_windows(hashes: np.ndarray, offsets: np.ndarray, span: int) -> Windows:
    """Return the nodes of each text's Cartesian tree whose subtree has at least ``span`` tokens.

    Tokens are ordered by the upper 32 bits of their hash, then by position.
    """
    ranks = (hashes & ~_LOW_32_BITS_MASK) | np.arange(len(hashes), dtype=np.uint64)
    # Prune narrower subtrees before building the tree: their roots are not the minimum of any span.
    minima = _sliding_minimum(ranks, span)
    tails = np.minimum(np.diff(offsets), span - 1)
    is_start = np.tile([True, False], len(tails)).repeat(
        np.column_stack([np.diff(offsets) - tails, tails]).ravel()
    )
    minima = minima[is_start[: len(minima)]]
    roots = (minima[run_offsets(minima)[:-1]] & _LOW_32_BITS_MASK).astype(np.int64)
    text_indices = offsets.searchsorted(roots, "right") - 1
    node_offsets = run_offsets(hashes[roots], text_indices)
    text = text_indices[node_offsets[:-1]]
    centre = roots[node_offsets[:-1]]
    last_centre = roots[node_offsets[1:] - 1]

    # A subtree ends at the nearest ancestor on either side, or at the text boundary.
    left_ancestor = _previous_smaller_indices(ranks[centre], text)
    right_ancestor = (
        len(centre)
        - 1
        - _previous_smaller_indices(ranks[centre][::-1], text[::-1])[::-1]
    )
    left = np.maximum(np.append(last_centre, -1)[left_ancestor] + 1, offsets[text])
    right = (
        np.minimum(np.append(centre, len(hashes))[right_ancestor], offsets[text + 1])
        - 1
    )
    return Windows(text, left, centre, last_centre, right)


def covered_intervals(
    intervals: list[tuple[int, int]] | np.ndarray, depth: int = 1
) -> list[tuple[int, int]]:
    """Return the sorted ranges covered by at least ``depth`` of the half-open intervals."""
    # The lowest bit of a sweep-line event is 0 for a start and 1 for an end.
    events = np.sort(
        np.asarray(intervals, np.int64).reshape(-1, 2) * 2 + [0, 1], axis=None
    )
    positions = events >> 1
    coverage = np.cumsum(1 - 2 * (events & 1))
    last_events = run_offsets(positions)[1:] - 1
    boundaries = positions[
        last_events[np.diff(coverage[last_events] >= depth, prepend=False)]
    ].tolist()
    return list(zip(boundaries[::2], boundaries[1::2]))


def intersect_intervals(
    intervals: list[tuple[int, int]], others: list[tuple[int, int]]
) -> list[tuple[int, int]]:
    """Return the intersection of two sorted lists of disjoint half-open intervals."""
    intersection = []
    for start, end in intervals:
        index = bisect_right(others, start, key=itemgetter(1))
        while index < len(others) and others[index][0] < end:
            intersection.append(
                (max(start, others[index][0]), min(end, others[index][1]))
            )
            index += 1
    return intersection


def sliding_jaccard(tokens: np.ndarray, others: np.ndarray, span: int) -> np.ndarray:
    """Compute the exact Jaccard similarity of the ``span``-token passages at each position of two equal-length arrays."""
    # With the arrays interleaved, the union of two passages is one passage of twice the span.
    union_sizes = _set_sizes(np.column_stack([tokens, others]).ravel(), 2 * span)[::2]
    return (
        _set_sizes(tokens, span) + _set_sizes(others, span) - union_sizes
    ) / union_sizes


def lined_up_matches(
    tokens: np.ndarray, others: np.ndarray, span: int, threshold: float
) -> tuple[np.ndarray, ...]:
    """Find the best match, if any, for each passage of ``tokens``, and return both start positions and the similarity.

    A match is a passage of ``others`` that meets the threshold and has at least one equal token at the same offset.
    """
    is_equal = tokens[:, None] == others
    shared = np.unique(others[is_equal.any(axis=0)])
    overlaps = (
        _token_presence_matrix(tokens, shared, span)
        @ _token_presence_matrix(others, shared, span).T
    )
    similarities = overlaps / (
        _set_sizes(tokens, span)[:, None] + _set_sizes(others, span) - overlaps
    )
    rows, columns = np.nonzero(similarities >= threshold)
    if not len(rows):
        return rows, columns, np.zeros(0)
    aligned_counts = (
        sliding_window_view(is_equal, (span, span))
        .diagonal(0, 2, 3)[rows, columns]
        .sum(axis=1)
    )
    order = np.lexsort((-aligned_counts, -similarities[rows, columns], rows))
    order = order[aligned_counts[order] > 0]
    best = order[run_offsets(rows[order])[:-1]]
    return rows[best], columns[best], similarities[rows[best], columns[best]]


def filter_candidate_texts(
    tokens: np.ndarray,
    starts: np.ndarray,
    others: np.ndarray,
    offsets: np.ndarray,
    span: int,
    threshold: float,
) -> np.ndarray:
    """Return the indices of the texts in ``others`` that overlap ``tokens`` enough to possibly contain a match.

    Each text is compared with the passages of ``tokens`` in its own half-open interval of ``starts``.
    """
    text_indices = offsets_to_parent_indices(offsets)
    vocabulary, codes = np.unique(tokens, return_inverse=True)
    occurrences = np.sort(codes * len(tokens) + np.arange(len(tokens)))
    other_codes = vocabulary[:-1].searchsorted(others)
    first, end = (
        occurrences.searchsorted(other_codes * len(tokens) + bound[text_indices])
        for bound in (starts + [0, span - 1]).T
    )
    shared_counts = _count_distinct_selected(
        others, (vocabulary[other_codes] == others) & (first < end), span
    )

    passage_starts = concat_ranges(offsets[:-1], np.diff(offsets) - span + 1)
    min_sizes = np.minimum.reduceat(
        np.append(_set_sizes(tokens, span), span), starts.ravel()
    )[::2]
    overlaps, text_indices = shared_counts[passage_starts], text_indices[passage_starts]
    union_sizes = _set_sizes(others, span)[passage_starts] + np.maximum(
        min_sizes[text_indices] - overlaps, 0
    )
    return np.unique(text_indices[overlaps / union_sizes >= threshold])


def filter_candidate_passages(
    tokens: np.ndarray,
    offsets: np.ndarray,
    min_sizes: np.ndarray,
    span: int,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts of passages with enough shared tokens to possibly match. The rest have no prefix tokens.

    The second array flags edge passages, which can only match sets of fewer than ``span`` tokens.
    """
    starts = concat_ranges(offsets[:-1], np.diff(offsets) - span + 1)
    sizes = _set_sizes(tokens, span)[starts]
    cumulative_shared = counts_to_offsets(min_sizes > 0)
    max_overlaps = np.minimum(
        cumulative_shared[starts + span] - cumulative_shared[starts], sizes
    )
    min_match_sizes = _sliding_minimum(np.where(min_sizes > 0, min_sizes, span), span)[
        starts
    ]
    is_candidate = max_overlaps / threshold + _EPSILON >= sizes + np.maximum(
        min_match_sizes - max_overlaps, 0
    )
    starts = starts[is_candidate]
    sizes = sizes[is_candidate]
    shared_counts = _count_distinct_selected(tokens, min_sizes > 0, span)[starts]
    return starts, shared_counts / (sizes + span - shared_counts) < threshold


def prefix_tokens(
    tokens: np.ndarray,
    stats: np.ndarray,
    starts: np.ndarray,
    is_edge: np.ndarray,
    span: int,
    threshold: float,
    rare_limit: int,
) -> list[list[int]]:
    """Select the prefix-filter tokens of each passage from :func:`filter_candidate_passages`.

    A prefix holds enough of a passage's rarest tokens that any similar passage must contain one of them. Each entry
    has one position of the token, the maximum size of a set that can match without containing a rarer token, and
    the interval of passage starts to which this applies. ``stats`` has three rows: each token's frequency in other
    texts, their minimum set size, and the total shortfall of their set sizes from ``span``. Tokens with zero
    frequency rank as the rarest and are omitted.

    Any token order finds every similar passage. Frequencies above ``rare_limit`` are bucketed on a log2 scale, with
    ties broken by position modulo ``span``, so that neighbouring passages select the same few tokens. A passage that
    only small sets can match, as at the edge of a heavily duplicated text, ranks such tokens by shortfall instead.
    """
    frequencies, min_sizes, shortfall = stats
    _, positions, codes = np.unique(tokens, return_index=True, return_inverse=True)
    vocab_freqs = frequencies[positions]
    is_frequent = vocab_freqs > rare_limit
    log_buckets = np.ceil(np.log2(np.maximum(vocab_freqs / rare_limit, 1)))
    costs = (
        np.where(is_frequent, rare_limit + 1 + cost, vocab_freqs)
        for cost in (log_buckets, shortfall[positions])
    )
    orders = np.stack(
        [np.lexsort((positions % span * is_frequent, cost)) for cost in costs]
    )
    ranks = np.argsort(orders).astype(np.int32)[:, codes]
    ranks[1] += len(positions)
    passage_ranks = np.sort(
        ranks.take((starts + is_edge * len(tokens))[:, None] + np.arange(span))
    )
    positions = positions[orders].ravel()
    cumulative_distinct = np.cumsum(np.diff(passage_ranks, prepend=-1) > 0, axis=1)
    sizes = cumulative_distinct[:, -1:]
    suffix_sizes = sizes - cumulative_distinct + 1
    rows, columns = np.nonzero(
        (suffix_sizes / sizes >= threshold)
        & (frequencies[positions] > 0)[passage_ranks]
    )
    prefix_ranks = passage_ranks[rows, columns]
    max_overlaps = suffix_sizes[rows, columns]

    max_sizes = np.minimum(
        (max_overlaps / threshold + _EPSILON).astype(int)
        + max_overlaps
        - sizes[rows, 0],
        span,
    )
    passes_size_filter = min_sizes[positions[prefix_ranks]] <= max_sizes
    probes = np.stack([positions[prefix_ranks], max_sizes, starts[rows]])[
        :, passes_size_filter
    ]
    probes = probes[:, np.lexsort(probes[::-1])]
    runs = run_offsets(*probes[:2])
    return np.column_stack(
        [*probes[:, runs[:-1]], probes[2, runs[1:] - 1] + 1]
    ).tolist()


def min_set_sizes(
    tokens: np.ndarray,
    offsets: np.ndarray,
    span: int,
    start_mask: np.ndarray | bool = True,
) -> np.ndarray:
    """Return, for each token, the minimum distinct token count of the passages that contain it.

    Texts must have at least ``span`` tokens. A passage excluded by ``start_mask`` counts as ``span`` tokens.
    """
    starts = concat_ranges(offsets[:-1], np.diff(offsets) - span + 1)
    sizes = np.full(len(tokens) + span - 1, span)
    sizes[starts + span - 1] = np.where(start_mask, _set_sizes(tokens, span), span)[
        starts
    ]
    return _sliding_minimum(sizes, span)


def shared_token_fractions(
    tokens: np.ndarray, is_shared: np.ndarray, span: int
) -> np.ndarray:
    """Return the fraction of each passage's distinct tokens found in other texts, an upper bound on its similarity."""
    return _count_distinct_selected(tokens, is_shared, span) / _set_sizes(tokens, span)


def _count_distinct_selected(
    tokens: np.ndarray, is_selected: np.ndarray, span: int
) -> np.ndarray:
    """Count the distinct selected tokens in each passage."""
    counts = counts_to_offsets(is_selected)
    return (
        counts[span:]
        - counts[:-span]
        - _count_repeated_tokens(tokens, np.flatnonzero(is_selected), span)
    )


def _set_sizes(tokens: np.ndarray, span: int) -> np.ndarray:
    """Count the distinct tokens in each passage."""
    return span - _count_repeated_tokens(tokens, np.arange(len(tokens)), span)


def _count_repeated_tokens(
    tokens: np.ndarray, positions: np.ndarray, span: int
) -> np.ndarray:
    """Count the repeat occurrences of tokens within each passage, considering only the ascending ``positions``."""
    order = positions[grouping_order(tokens[positions])]
    grouped_tokens = tokens[order]
    earlier = order[:-1]
    later = order[1:]
    is_repeat = (grouped_tokens[:-1] == grouped_tokens[1:]) & (later - earlier < span)
    if not is_repeat.any():
        return np.zeros(max(len(tokens) - span + 1, 0), np.int64)
    entering = np.bincount(
        np.maximum(later[is_repeat] - span + 1, 0), minlength=len(tokens)
    )
    leaving = np.bincount(earlier[is_repeat] + 1, minlength=len(tokens))
    return (entering - leaving).cumsum()[: len(tokens) - span + 1]


def _token_presence_matrix(
    tokens: np.ndarray, vocabulary: np.ndarray, span: int
) -> np.ndarray:
    """Build a binary matrix with one row per passage, marking the ``vocabulary`` tokens that it contains."""
    cumulative_counts = np.zeros((len(tokens) + 1, len(vocabulary)), np.int32)
    np.cumsum(tokens[:, None] == vocabulary, axis=0, out=cumulative_counts[1:])
    return (cumulative_counts[span:] > cumulative_counts[:-span]).astype(float)


def _sliding_minimum(values: np.ndarray, span: int) -> np.ndarray:
    width = 1
    while width < span:
        step = min(width, span - width)
        values = np.minimum(values[:-step], values[step:])
        width = width + step
    return values


def _previous_smaller_indices(
    values: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Find the index of the previous smaller value in the same text, or -1, by pointer jumping. Values must be distinct."""
    pointers = np.arange(len(values)) - 1
    pointers[run_offsets(text_indices)[:-1]] = -1
    pending = np.flatnonzero(pointers >= 0)
    while len(pending):
        targets = pointers[pending]
        larger = np.flatnonzero((targets >= 0) & (values[targets] > values[pending]))
        pending = pending[larger]
        pointers[pending] = pointers[targets[larger]]
    return pointers
