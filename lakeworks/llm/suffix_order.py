"""Suffix sorting in tasks: shallow by multikey quicksort, deep by blind tries.

Strings are rows of a byte matrix.  The quicksort takes eight bytes as one letter
and splits all open groups by their next letter at once.  Groups that still agree
after a few letters have long prefixes in common, over which it would go again and
again; these are ordered in blind tries, which look only at the bytes where strings
part and compare each new string with one other.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SHALLOW = 4  # letters of eight bytes
_lengths = np.array([1 << 8 * i for i in range(1, 8)], np.uint64)


def sort_suffixes(groups: np.ndarray, strings: np.ndarray, shallow: int = SHALLOW) -> tuple[np.ndarray, np.ndarray]:
    """Order of the strings within their groups, and how many bytes each shares with the one before it.

    ``groups`` holds equal numbers side by side.  The first string of a group
    shares -1.  The width of ``strings`` must be a multiple of 8.
    """
    n, width = strings.shape
    letters = np.ascontiguousarray(strings).view(">u8").astype(np.uint64)
    order, shared = np.arange(n), np.full(n, width, np.int64)
    shared[:1] = -1
    shared[1:][groups[1:] != groups[:-1]] = -1
    for depth in range(min(shallow, width // 8)):
        block = np.cumsum(shared < width)
        unsure = np.flatnonzero(np.bincount(block)[block] > 1)
        letter = letters[order[unsure], depth]
        by = np.lexsort((letter, block[unsure]))
        order[unsure], letter = order[unsure][by], letter[by]
        apart = np.flatnonzero((letter[1:] != letter[:-1]) & (shared[unsure[1:]] == width)) + 1
        shared[unsure[apart]] = 8 * depth + 7 - np.searchsorted(_lengths, letter[apart] ^ letter[apart - 1], "right")
    begins = np.flatnonzero(shared < width)
    ends = np.append(begins[1:], n)
    deep = ends - begins > 1
    for a, b in zip(begins[deep], ends[deep]):
        by, shared[a + 1:b] = blind_trie([s.tobytes() for s in strings[order[a:b]]])
        order[a:b] = order[a:b][by]
    return order, shared


@dataclass
class Branch:
    depth: int  # where the strings below part
    children: dict  # by their byte there; a leaf is the list of its equal strings


def blind_trie(strings: list[bytes]) -> tuple[list[int], list[int]]:
    """Order of strings of one length, and the bytes shared by neighbours in it."""
    numbers = [int.from_bytes(s) for s in strings]
    top = [0]
    for i, s in enumerate(strings[1:], 1):
        node = top
        while isinstance(node, Branch):  # blindly: bytes between the branches are not looked at
            node = node.children.get(s[node.depth]) or next(iter(node.children.values()))
        differ = (numbers[i] ^ numbers[node[0]]).bit_length()
        if not differ:
            node.append(i)
            continue
        common, other = len(s) - (differ + 7) // 8, strings[node[0]]
        above, node = None, top
        while isinstance(node, Branch) and node.depth < common:
            above, node = node, node.children[s[node.depth]]
        if isinstance(node, Branch) and node.depth == common:
            node.children[s[common]] = [i]
            continue
        new = Branch(common, {other[common]: node, s[common]: [i]})
        if above is None:
            top = new
        else:
            above.children[s[above.depth]] = new
    order, shared, left = [], [], [(top, 0)]
    while left:
        node, before = left.pop()
        if isinstance(node, Branch):
            first, *rest = sorted(node.children)
            left += [(node.children[c], node.depth) for c in reversed(rest)]
            left.append((node.children[first], before))
        else:
            order += node
            shared += [before] + [len(strings[0])] * (len(node) - 1)
    return order, shared[1:]
