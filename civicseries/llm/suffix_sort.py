"""Deep-shallow sorting of byte strings with their common prefix lengths.

Multikey quicksort orders strings by their first bytes.  Strings that still agree at
the shallow depth have long common prefixes; a blind trie, which looks at branching
bytes only and compares each string once, orders those.
"""

from __future__ import annotations

from bisect import bisect_left

#: Bytes that one step of the quicksort compares, and the depth at which tries take over.
STEP, SHALLOW = 4, 16


def common(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    n = min(len(a), len(b))
    differ = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (differ.bit_length() + 7) // 8


def trie_order(strings: list[bytes], items: list[int]) -> list[int]:
    """``items`` in the order of their strings, by a blind trie.

    An inner node is [depth, keys, children] with one child for each byte at ``depth``
    (-1 where a string ends); a leaf is a list of items with equal strings, in a tuple.
    """
    def byte(s: bytes, depth: int) -> int:
        return s[depth] if depth < len(s) else -1

    def leaf(node):
        while not isinstance(node, tuple):
            node = node[2][0]
        return node

    root: list | tuple = ([items[0]],)
    for item in items[1:]:
        s, node = strings[item], root
        while not isinstance(node, tuple):
            k = bisect_left(node[1], byte(s, node[0]))
            node = node[2][k if k < len(node[1]) and node[1][k] == byte(s, node[0]) else 0]
        like = strings[node[0][0]]
        depth = common(s, like)
        if depth == len(s) == len(like):
            node[0].append(item)
            continue
        above, node = None, root
        while not isinstance(node, tuple) and node[0] < depth:
            k = bisect_left(node[1], byte(s, node[0]))
            above, node = (node, k), node[2][k]
        new = ([item],)
        if not isinstance(node, tuple) and node[0] == depth:
            k = bisect_left(node[1], byte(s, depth))
            node[1].insert(k, byte(s, depth))
            node[2].insert(k, new)
            continue
        pair = sorted([(byte(s, depth), 0, new), (byte(strings[leaf(node)[0][0]], depth), 1, node)], key=lambda p: p[:2])
        inner = [depth, [p[0] for p in pair], [p[2] for p in pair]]
        if above:
            above[0][2][above[1]] = inner
        else:
            root = inner
    out, stack = [], [root]
    while stack:
        node = stack.pop()
        if isinstance(node, tuple):
            out += node[0]
        else:
            stack += reversed(node[2])
    return out


def sort_suffixes(strings: list[bytes]) -> tuple[list[int], list[int]]:
    """Order of ``strings``, and each one's common prefix with the one before (0 for the first)."""
    order: list[int] = []
    stack = [(list(range(len(strings))), 0)]
    while stack:
        items, depth = stack.pop()
        if len(items) < 2:
            order += items
        elif depth >= SHALLOW:
            order += trie_order(strings, items)
        else:
            pivot = strings[items[len(items) // 2]][depth:depth + STEP]
            parts: tuple[list[int], ...] = ([], [], [])
            for i in items:
                key = strings[i][depth:depth + STEP]
                parts[(key > pivot) - (key < pivot) + 1].append(i)
            done = len(pivot) < STEP
            stack += [(parts[2], depth), (parts[1], SHALLOW if done else depth + STEP), (parts[0], depth)]
    return order, [0, *(common(strings[a], strings[b]) for a, b in zip(order, order[1:]))][:len(order)]
