"""An online suffix automaton that tracks the most recent end position of each suffix.

The suffix links form a tree, and appending a word sets the same last end position on the whole path from
the newest state to the root. This is the access operation of a link-cut tree (Sleator and Tarjan, 1983): each
preferred path has one colour, its last end position, and an access visits an amortised O(log n) such paths.
"""

from array import array
from collections.abc import Iterator, Sequence

_ROOT, _NONE = 0, -1


class _ColouredPaths:
    """Link-cut tree over the suffix links, with one splay tree per preferred path and shallower states on the left.

    The root of each splay tree stores the path's colour, and its `above` entry is the path-parent
    pointer. Each array ends with a sentinel element that absorbs writes to index `_NONE`.
    """

    def __init__(self, num_states: int):
        self.left, self.right, self.above, self.colour = (
            array("i", [_NONE]) * (num_states + 1) for _ in range(4)
        )

    def _splay(self, node: int) -> None:
        left = self.left
        right = self.right
        parents = self.above
        old_root = node
        while left[parent := parents[node]] == node or right[parent] == node:
            grandparent = parents[parent]
            if left[grandparent] != parent and right[grandparent] != parent:
                old_root, nodes_to_rotate = parent, (node,)
            else:
                old_root = grandparent
                nodes_to_rotate = (
                    (
                        parent
                        if (left[grandparent] == parent) == (left[parent] == node)
                        else node
                    ),
                    node,
                )
            for child in nodes_to_rotate:
                parent = parents[child]
                grandparent = parents[child] = parents[parent]
                if left[grandparent] == parent:
                    left[grandparent] = child
                elif right[grandparent] == parent:
                    right[grandparent] = child
                same_side, opposite_side = (
                    (left, right) if left[parent] == child else (right, left)
                )
                same_side[parent] = inner_subtree = opposite_side[child]
                opposite_side[child] = parents[inner_subtree] = parent
                parents[parent] = child
        self.colour[node] = self.colour[old_root]

    def insert_above(self, node: int, new_node: int) -> None:
        """Allocate the next state and insert it between `node` and its suffix link, on the same preferred path."""
        for values in (self.left, self.right, self.above, self.colour):
            values.append(_NONE)
        self._splay(node)
        self.left[new_node] = left_subtree = self.left[node]
        self.left[node] = self.above[left_subtree] = new_node
        self.above[new_node] = node

    def access(self, leaf: int, link: int, colour: int) -> list[tuple[int, int]]:
        """Attach `leaf` under `link`, recolour its path to the root, and return each segment's deepest state and old colour."""
        right = self.right
        parents = self.above
        colours = self.colour
        segments, child, node = [], leaf, link
        parents[leaf] = link
        while node != _NONE:
            self._splay(node)
            segments.append((node, colours[node]))
            colours[right[node]] = colours[node]
            right[node], child, node = child, node, parents[node]
        colours[child] = colour
        self._splay(leaf)
        return segments


def iter_repeated_suffixes(words: Sequence[int]) -> Iterator[tuple[int, int, int]]:
    """Yield (end, distance, length) for every path segment recoloured by each word, in word order.

    The `length` words ending at `end` last occurred `distance` words earlier, and the match cannot be extended left.
    """
    num_words = len(words)
    # State i is the prefix of i words and transitions to state i + 1 on the next word. Clones are numbered after these.
    lengths = array("i", range(num_words + 1))
    links = array("i", [_NONE]) * (num_words + 1)
    transitions: list[dict[int, int] | None] = [None] * (num_words + 1)
    paths = _ColouredPaths(num_words + 1)
    for end, word in enumerate(words):
        state, link = links[end], _ROOT
        while state != _NONE:
            if state < num_words and words[state] == word:
                link = state + 1
                break
            if (outgoing := transitions[state]) is None:
                outgoing = transitions[state] = {}
            if word in outgoing:
                link = outgoing[word]
                break
            outgoing[word] = end + 1
            state = links[state]

        if state != _NONE and lengths[link] > lengths[state] + 1:
            split_state, link = link, len(lengths)
            lengths.append(lengths[state] + 1)
            links.append(links[split_state])
            transitions.append(dict(transitions[split_state] or ()))
            if split_state < num_words:
                transitions[link][words[split_state]] = split_state + 1
            links[split_state] = link
            paths.insert_above(split_state, link)
            while (
                state != _NONE
                and (outgoing := transitions[state])
                and outgoing.get(word) == split_state
            ):
                outgoing[word] = link
                state = links[state]

        links[end + 1] = link
        for deepest_state, last_end in paths.access(end + 1, link, end):
            if deepest_state != _ROOT:
                yield end, end - last_end, lengths[deepest_state]
