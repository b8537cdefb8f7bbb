"""Order windows of text by deep-shallow sorting.

The shallow step is a multikey quicksort with characters of eight bytes: windows
are sorted by one character, and only those still equal go on to the next.  After
``SHALLOW`` bytes, windows that are still together share a long prefix; a blind
trie orders each such group, looking at one byte per branch and comparing each
window in full only once.
"""

from __future__ import annotations

import os

import numpy as np

SHALLOW = 64


class BlindTrie:
    """Strings of equal length.  A branch knows only where its strings first differ."""

    def __init__(self) -> None:
        self.root: list | int | None = None   # a leaf, or [place, {byte: branch or leaf}]
        self.strings: list[bytes] = []        # one per leaf
        self.members: list[list[int]] = []    # of each leaf: all who have this string

    def add(self, text: bytes, member: int) -> None:
        node = self.root
        while isinstance(node, list):         # blind descent: any leaf below a missing branch will do
            node = node[1].get(text[node[0]], next(iter(node[1].values())))
        shared = -1 if node is None else len(os.path.commonprefix((text, self.strings[node])))
        if shared == len(text):
            self.members[node].append(member)
            return
        leaf = len(self.strings)
        self.strings.append(text)
        self.members.append([member])
        if node is None:
            self.root = leaf
            return
        above, at, branch = None, self.root, None
        while isinstance(at, list) and at[0] < shared:
            above, branch = at, text[at[0]]
            at = at[1][branch]
        if isinstance(at, list) and at[0] == shared:
            at[1][text[shared]] = leaf
            return
        split = [shared, {self.strings[node][shared]: at, text[shared]: leaf}]
        if above is None:
            self.root = split
        else:
            above[1][branch] = split

    def in_order(self) -> list[list[int]]:
        """Members of each different string, in the strings' order."""
        out, todo = [], [self.root]
        while todo:
            node = todo.pop()
            if isinstance(node, list):
                todo += [node[1][b] for b in sorted(node[1], reverse=True)]
            elif node is not None:
                out.append(self.members[node])
        return out


def sort_windows(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of the windows ``data[s:s + length]``, and where each different one begins in it."""
    n = len(starts)
    padded = np.append(data, np.zeros(8, np.uint8))
    characters = np.ndarray((len(data) + 1,), ">u8", padded.tobytes(), strides=(1,))
    order, fresh = np.arange(n), np.zeros(n, bool)
    fresh[:1] = True
    # The last character ends with the window, whatever the length.
    steps = [min(at, length - 8) for at in range(0, length, 8)]
    shallow = [at for at in steps if at < SHALLOW]
    settled = np.zeros(n, bool)      # in groups whose members are equal to the end

    def unequal(places: np.ndarray, rest: list[int]) -> np.ndarray:
        """Whether each differs from the one before it in the characters left."""
        out, here, before = np.zeros(len(places), bool), starts[order[places]], starts[order[places - 1]]
        for at in rest:
            out |= characters[here + at] != characters[before + at]
        return out

    for step, at in enumerate(shallow):
        if step == 2:
            tied = np.flatnonzero(~fresh)
            groups = np.cumsum(fresh) - 1
            open_groups = np.zeros(groups[-1] + 1 if n else 0, bool)
            open_groups[groups[tied[unequal(tied, steps[step:])]]] = True
            settled = ~open_groups[groups]
        tied = np.flatnonzero((~fresh | ~np.append(fresh[1:], True)) & ~settled)
        if not len(tied):
            return order, fresh
        group = np.cumsum(fresh)[tied]
        key = characters[starts[order[tied]] + at].astype(np.uint64)
        by = np.lexsort((key, group))
        order[tied], key = order[tied][by], key[by]
        fresh[tied[1:]] |= (key[1:] != key[:-1]) | (group[1:] != group[:-1])
    # Groups whose members are all equal to the end need no trie.
    tied = np.flatnonzero(~fresh & ~settled)
    differ = unequal(tied, steps[len(shallow):])
    opens = np.append(np.flatnonzero(fresh), n)
    text = data.tobytes()
    for group in np.unique(np.searchsorted(opens, tied[differ], side="right") - 1).tolist():
        first, last = int(opens[group]), int(opens[group + 1])
        trie = BlindTrie()
        for member in order[first:last].tolist():
            at = int(starts[member])
            trie.add(text[at + SHALLOW:at + length], member)
        for members in trie.in_order():
            order[first:first + len(members)] = members
            fresh[first] = True
            first += len(members)
    return order, fresh
