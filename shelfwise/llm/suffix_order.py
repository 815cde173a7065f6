"""Deep-shallow sorting of suffixes.

Multikey quicksort orders the suffixes by one word of eight bytes after another,
down to a shallow depth. Groups that are still equal there have long common
prefixes, which would be compared again and again. Each of these groups goes
into a blind trie, which looks only at the bytes where its suffixes differ
(Manzini and Ferragina, 2004).
"""

from __future__ import annotations

from dataclasses import dataclass, field

WORD = 8
SHALLOW_DEPTH = 16


def common_prefix(a: bytes, b: bytes) -> int:
    """Length of the common prefix of two strings of equal length."""
    differing = int.from_bytes(a) ^ int.from_bytes(b)
    return len(a) - (differing.bit_length() + 7) // 8


@dataclass
class _Branch:
    """Suffixes that agree below ``depth`` and differ there."""

    depth: int
    children: dict[int, _Branch | list[int]] = field(default_factory=dict)


def _blind_trie(strings: list[bytes], group: list[int]) -> list[int]:
    """The numbers in ``group`` in the order of their strings."""
    top: _Branch | list[int] = [group[0]]
    for new in group[1:]:
        string, node = strings[new], top
        while isinstance(node, _Branch):
            # Blind: only the branching byte is looked at, and any child will do.
            node = node.children.get(string[node.depth]) or next(iter(node.children.values()))
        agree = common_prefix(strings[node[0]], string)
        if agree == len(string):
            node.append(new)
            continue
        above, node = None, top
        while isinstance(node, _Branch) and node.depth < agree:
            above, node = node, node.children[string[node.depth]]
        if isinstance(node, _Branch) and node.depth == agree:
            node.children[string[agree]] = [new]
            continue
        some = node
        while isinstance(some, _Branch):
            some = next(iter(some.children.values()))
        branch = _Branch(agree, {strings[some[0]][agree]: node, string[agree]: [new]})
        if above:
            above.children[string[above.depth]] = branch
        else:
            top = branch
    out, todo = [], [top]
    while todo:
        node = todo.pop()
        if isinstance(node, _Branch):
            todo += [child for _, child in sorted(node.children.items(), reverse=True)]
        else:
            out += node
    return out


def deep_shallow_order(strings: list[bytes], group: list[int], shallow: int = SHALLOW_DEPTH) -> list[int]:
    """The numbers in ``group`` ordered by ``strings``, which have equal lengths."""
    out: list[int] = []
    todo = [(group, 0)]
    while todo:
        some, depth = todo.pop()
        if len(some) < 2:
            out += some
        elif depth >= shallow:
            out += _blind_trie(strings, some)
        else:
            words = [strings[i][depth : depth + WORD] for i in some]
            pivot = words[len(words) // 2]
            low = [i for i, w in zip(some, words, strict=True) if w < pivot]
            same = [i for i, w in zip(some, words, strict=True) if w == pivot]
            high = [i for i, w in zip(some, words, strict=True) if w > pivot]
            todo += [(high, depth), (same, depth + WORD), (low, depth)]
    return out
