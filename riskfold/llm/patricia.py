"""A compressed radix trie of byte strings that tracks the minimum id for each key."""

from __future__ import annotations

from collections.abc import Iterator

# (key, minimum id of the rows with that key, row count)
Entry = tuple[bytes, int | None, int]

# Approximate memory overhead per node, excluding its label.
_NODE_OVERHEAD_BYTES = 400


class _Node:
    def __init__(self, label: bytes):
        self.label = label
        self.children: dict[int, _Node] = {}
        self.owner: int | None = None
        self.rows = 0
        self.weight = 0
        self.spilled = False


class PatriciaTrie:
    """Maps keys to their minimum id and row count. Spilled subtrees reject further inserts."""

    def __init__(self) -> None:
        self._root = _Node(b"")
        self.keys = 0

    @property
    def weight(self) -> int:
        """Estimated memory usage of the keys, in bytes."""
        return self._root.weight

    def insert(self, key: bytes, row_id: int | None, row_count: int) -> bool:
        """Add ``row_count`` rows for ``key``, or return False if it falls in a spilled subtree."""
        path, depth = [self._root], 0
        while depth < len(key):
            siblings = path[-1].children
            node = siblings.get(key[depth])
            if node is None:
                node = siblings[key[depth]] = _Node(key[depth:])
            elif not key.startswith(node.label, depth):
                node = siblings[key[depth]] = _split_node(
                    node, _common_prefix_length(node.label, key, depth)
                )
            if node.spilled:
                return False
            path.append(node)
            depth += len(node.label)

        terminal = path[-1]
        if not terminal.rows:
            self.keys += 1
            for node in path:
                node.weight += len(key) + _NODE_OVERHEAD_BYTES
        if terminal.owner is None or (row_id is not None and row_id < terminal.owner):
            terminal.owner = row_id
        terminal.rows += row_count
        return True

    def spill(self) -> list[Entry]:
        """Evict the largest subtree that does not hold every key, and return its entries.

        Requires at least two keys.
        """
        path = [self._root]
        while path[-1].weight == self.weight:
            path.append(max(path[-1].children.values(), key=lambda child: child.weight))
        subtree = path.pop()
        entries = list(_iter_entries(subtree, b"".join(node.label for node in path)))
        for node in path:
            node.weight -= subtree.weight
        self.keys -= len(entries)
        marker = path[-1].children[subtree.label[0]] = _Node(subtree.label[:1])
        marker.spilled = True
        return entries

    def entries(self) -> Iterator[Entry]:
        """Iterate over the entries that have not been spilled."""
        return _iter_entries(self._root, b"")


def _iter_entries(root: _Node, prefix: bytes) -> Iterator[Entry]:
    stack = [(prefix, root)]
    while stack:
        parent_key, node = stack.pop()
        key = parent_key + node.label
        if node.rows:
            yield key, node.owner, node.rows
        stack.extend((key, child) for child in node.children.values())


def _common_prefix_length(label: bytes, key: bytes, depth: int) -> int:
    """Return the common prefix length of ``label`` and ``key[depth:]``, using binary search.

    Assumes that ``label`` does not match in full.
    """
    low, high = 0, len(label)
    while high - low > 1:
        mid = (low + high) // 2
        if key.startswith(label[low:mid], depth + low):
            low = mid
        else:
            high = mid
    return low


def _split_node(node: _Node, length: int) -> _Node:
    """Move the first ``length`` bytes of the node's label into a new parent, and return it."""
    parent = _Node(node.label[:length])
    node.label = node.label[length:]
    parent.children[node.label[0]] = node
    parent.weight = node.weight
    return parent
