"""Exact edit distance up to a limit, in linear time for texts that are a few edits apart."""

from __future__ import annotations

import math

_BLOCK_SIZE = 8
_INITIAL_STRIDE = 4
_COLUMN_BATCH_SIZE = 128


def edit_distance(left: str, right: str, limit: int) -> int | None:
    """Return the Levenshtein distance between two texts, or None if it exceeds ``limit``.

    The diagonal algorithm is quadratic in the edit count, so it is only tried for small distances.
    """
    left, right = _strip_common_affixes(left, right)
    diagonal_limit = math.isqrt(len(left)) // 2
    distance = _diagonal_edit_distance(left, right, min(limit, diagonal_limit))
    if distance is None and limit > diagonal_limit:
        return _bit_vector_edit_distance(left, right, limit)
    return distance


def _diagonal_edit_distance(left: str, right: str, limit: int) -> int | None:
    """Compute the edit distance up to a small limit.

    For each edit count, tracks only the furthest row reached on each diagonal of the DP matrix
    (Ukkonen, "Algorithms for Approximate String Matching", 1985) and skips matching runs in bulk.
    """
    target_diagonal = len(right) - len(left)
    if abs(target_diagonal) > limit:
        return None
    furthest = [_find_first_mismatch(left, right, 0, 0)]
    if _has_too_many_unmatched_blocks(left, right, furthest[0], limit):
        return None
    for edits in range(limit + 1):
        if abs(target_diagonal) <= edits and furthest[target_diagonal + edits] >= len(
            left
        ):
            return edits
        padded = [-2, -2, *furthest, -2, -2]
        transitions = zip(range(-edits - 1, edits + 2), padded, padded[1:], padded[2:])
        furthest = [
            _find_first_mismatch(
                left, right, max(insertion, substitution + 1, deletion + 1), diagonal
            )
            for diagonal, insertion, substitution, deletion in transitions
        ]
    return None


def _bit_vector_edit_distance(left: str, right: str, limit: int) -> int | None:
    """Compute the edit distance up to any limit in O(length * limit) time.

    A column of the DP matrix is encoded as two bit vectors, ``vp`` and ``vn``, marking its positive
    and negative vertical deltas (Myers, "A Fast Bit-Vector Algorithm for Approximate String
    Matching Based on Dynamic Programming", 1999). ``d0`` marks zero diagonal deltas and ``hp``
    positive horizontal deltas. Only the band of rows reachable within the limit is kept.
    """
    length_diff = abs(len(right) - len(left))
    if length_diff > limit:
        return None
    rows, columns = sorted((left, right), key=len)
    slack, char_masks = (limit - length_diff) // 2, {}
    top = bottom = top_score = vp = vn = distance = 0
    for start in range(0, len(columns), _COLUMN_BATCH_SIZE):
        end = min(start + _COLUMN_BATCH_SIZE, len(columns))
        shift, new_rows = (
            max(start - length_diff - slack, 0) - top,
            rows[bottom : end + slack],
        )
        top = top + shift
        top_score = top_score + _sum_vertical_deltas(vp, vn, shift)
        num_retained = bottom - top
        bottom = bottom + len(new_rows)
        char_masks = {
            char: shifted
            for char, mask in char_masks.items()
            if (shifted := mask >> shift)
        }
        for char, mask in _build_char_bitmasks(new_rows).items():
            char_masks[char] = char_masks.get(char, 0) | (mask << num_retained)
        retained_mask = (1 << num_retained) - 1
        band_mask = (1 << (bottom - top)) - 1
        vp = ((vp >> shift) & retained_mask) | (band_mask ^ retained_mask)
        vn = (vn >> shift) & retained_mask
        for char in columns[start:end]:
            match_or_vn = char_masks.get(char, 0) | vn
            d0 = (((match_or_vn & vp) + vp) ^ vp) | match_or_vn
            hp = ((vn | (band_mask ^ (d0 | vp))) << 1) | 1
            vp = ((d0 & vp) << 1) | (band_mask ^ (d0 | hp))
            vn = d0 & hp
        top_score += end - start
        # Values never decrease along a diagonal, so the final cell's diagonal gives a lower bound.
        distance = top_score + _sum_vertical_deltas(
            vp, vn, max(end - length_diff, 0) - top
        )
        if distance > limit:
            return None
    return distance


def _sum_vertical_deltas(vp: int, vn: int, num_rows: int) -> int:
    """Sum a column's vertical deltas over its first ``num_rows`` rows."""
    mask = (1 << num_rows) - 1
    return (vp & mask).bit_count() - (vn & mask).bit_count()


def _build_char_bitmasks(text: str) -> dict[str, int]:
    """Map each character to a bitmask of its positions in ``text``."""
    char_masks = dict.fromkeys(text, 0)
    for pos, char in enumerate(text):
        char_masks[char] |= 1 << pos
    return char_masks


def _strip_common_affixes(left: str, right: str) -> tuple[str, str]:
    for _ in range(2):
        prefix_length = _find_first_mismatch(left, right, 0, 0)
        left = left[prefix_length:][::-1]
        right = right[prefix_length:][::-1]
    return left, right


def _find_first_mismatch(left: str, right: str, pos: int, offset: int) -> int:
    """Return the first index from ``pos`` where ``left[i]`` differs from ``right[i + offset]``."""
    end = min(len(left), len(right) - offset)
    if pos >= end or left[pos] != right[pos + offset]:
        return pos
    stride = _INITIAL_STRIDE
    while stride:
        if pos + stride <= end and right.startswith(
            left[pos : pos + stride], pos + offset
        ):
            pos, stride = pos + stride, 2 * stride
        else:
            stride //= 2
    return pos


def _has_too_many_unmatched_blocks(
    left: str, right: str, start: int, limit: int
) -> bool:
    """Check for early rejection: each block with no nearby match requires at least one edit."""
    unmatched = 0
    for pos in range(
        start, min(len(left), start + 4 * _BLOCK_SIZE * limit), _BLOCK_SIZE
    ):
        unmatched += (
            right.find(
                left[pos : pos + _BLOCK_SIZE],
                max(pos - limit, 0),
                pos + _BLOCK_SIZE + limit,
            )
            < 0
        )
        if unmatched > limit:
            return True
    return False
