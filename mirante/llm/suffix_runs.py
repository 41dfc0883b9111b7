"""Sorted runs of suffixes: front coding for the shuffle, and a k-way merge that reuses the encoded prefix lengths.

The merge uses the longest common prefix (LCP) loser tree of Bingmann, Eberle and Sanders, "Engineering Parallel
String Sorting" (2017).
"""

import struct
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple


class Suffix(NamedTuple):
    """A truncated suffix at ``position`` in a document (``ahead``) and its reversed preceding context (``behind``)."""

    ahead: bytes
    behind: bytes
    doc_id: int
    position: int


# Per-suffix header: document id, position, and the lengths of the omitted prefix, the remainder and ``behind``.
HEADER_FORMAT = "<qiBBB"


def common_prefix(first: bytes, second: bytes, known: int = 0) -> int:
    """Return the length of the longest common prefix, assuming the first ``known`` bytes already match."""
    end = min(len(first), len(second))
    diff_bits = int.from_bytes(first[known:end]) ^ int.from_bytes(second[known:end])
    return end - (diff_bits.bit_length() + 7) // 8


def compute_lcp_array(sorted_strings: Iterable[bytes]) -> list[int]:
    """Return the length of each string's longest common prefix with its predecessor."""
    return [
        common_prefix(previous, current)
        for previous, current in pairwise([b"", *sorted_strings])
    ]


def front_code(run: Sequence[Suffix]) -> tuple[bytes, bytes]:
    """Encode a sorted run as headers and text, omitting the prefix each suffix shares with its predecessor."""
    headers, text_parts = [], []
    for lcp, (ahead, behind, doc_id, position) in zip(
        compute_lcp_array(suffix.ahead for suffix in run), run
    ):
        headers.append(
            struct.pack(
                HEADER_FORMAT, doc_id, position, lcp, len(ahead) - lcp, len(behind)
            )
        )
        text_parts += ahead[lcp:], behind
    return b"".join(headers), b"".join(text_parts)


def read_run(heads: bytes, text: bytes) -> Iterator[tuple[int, Suffix]]:
    """Decode a front-coded run into ``(lcp, suffix)`` pairs, where ``lcp`` is relative to the previous suffix."""
    ahead, offset = b"", 0
    for doc_id, position, lcp, remainder_len, behind_len in struct.iter_unpack(
        HEADER_FORMAT, heads
    ):
        ahead = ahead[:lcp] + text[offset : offset + remainder_len]
        offset += remainder_len + behind_len
        yield lcp, Suffix(ahead, text[offset - behind_len : offset], doc_id, position)


def merge_runs(
    runs: Sequence[Iterator[tuple[int, Suffix]]],
) -> Iterator[tuple[int, Suffix]]:
    """Merge sorted runs of ``(lcp, suffix)`` pairs, as yielded by ``read_run``, into one run of the same form.

    Each tree node stores the loser of its comparison and that loser's LCP with the winner. After a winner is
    emitted, every candidate on its path has an LCP relative to that same suffix, so the one with the longer LCP
    sorts first. Bytes are compared only on a tie, and only beyond the common prefix.
    """
    num_runs, sentinel = len(runs), (-1, None)
    lcps, heads = map(list, zip(*(next(run, sentinel) for run in runs)))

    def compare_heads(first: int, second: int) -> tuple[int, int]:
        known_lcp = lcps[first]
        if known_lcp != lcps[second] or known_lcp < 0:
            return (first, second) if known_lcp > lcps[second] else (second, first)
        first_key = heads[first].ahead
        second_key = heads[second].ahead
        lcp = common_prefix(first_key, second_key, known_lcp)
        winner, loser = (
            (first, second)
            if first_key[lcp : lcp + 1] <= second_key[lcp : lcp + 1]
            else (second, first)
        )
        lcps[loser] = lcp
        return winner, loser

    winners = [0] * num_runs + list(range(num_runs))
    losers = [0] * num_runs
    for node in range(num_runs - 1, 0, -1):
        winners[node], losers[node] = compare_heads(
            winners[2 * node], winners[2 * node + 1]
        )
    winner = winners[1]
    while heads[winner]:
        yield lcps[winner], heads[winner]
        lcps[winner], heads[winner] = next(runs[winner], sentinel)
        node = num_runs + winner
        while node := node >> 1:
            winner, losers[node] = compare_heads(winner, losers[node])
