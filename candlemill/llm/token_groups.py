"""Groups of similar token sets, stored as the union of their tokens and one bitmap per member."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from candlemill.llm.shingles import Similarity
from candlemill.operators.components import to_star_edges

GROUP_SCHEMA = "tokens binary, bits binary, ids array<long>, weights array<long>"
LINKS_TYPE = "array<struct<id long, root long, n_links long>>"

_COLUMN_BATCH_SIZE = 2**14


def pack_group(members: list[dict], similarity: Similarity) -> tuple:
    """Serialise members, each with an id, a weight and a text, into a ``GROUP_SCHEMA`` row."""
    token_sets = list(
        similarity.token_sets(
            pa.array([member["text"] for member in members], pa.large_string())
        )
    )
    union, columns = np.unique(np.concatenate(token_sets), return_inverse=True)
    membership = np.zeros((len(token_sets), len(union)), bool)
    membership[
        np.repeat(np.arange(len(token_sets)), list(map(len, token_sets))), columns
    ] = True
    ids, weights = ([member[name] for member in members] for name in ("id", "weight"))
    return (
        union.tobytes(),
        np.packbits(membership, axis=1, bitorder="little").tobytes(),
        ids,
        weights,
    )


@dataclass(frozen=True)
class _Group:
    tokens: np.ndarray
    bits: np.ndarray
    ids: np.ndarray
    weights: np.ndarray
    sizes: np.ndarray

    @classmethod
    def unpack(cls, packed: dict) -> "_Group":
        bits = np.frombuffer(packed["bits"], np.uint8).reshape(len(packed["ids"]), -1)
        sizes = np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
        tokens = np.frombuffer(packed["tokens"], np.uint64)
        return cls(
            tokens, bits, np.array(packed["ids"]), np.array(packed["weights"]), sizes
        )

    def blocks(self, members: np.ndarray, columns: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the membership matrix for the given members and token columns, in blocks of bounded width."""
        bits = self.bits[members]
        for batch in np.split(
            columns, range(_COLUMN_BATCH_SIZE, len(columns), _COLUMN_BATCH_SIZE)
        ):
            yield (bits[:, batch >> 3] >> (batch & 7).astype(np.uint8) & 1).astype(
                np.float32
            )

    def qualifying(
        self, columns: np.ndarray, numerator: int, denominator: int
    ) -> np.ndarray:
        """Select members with enough overlap with another group's union, an upper bound on any pairwise overlap."""
        members = np.arange(len(self.ids))
        max_overlap = sum(
            block.sum(axis=1).astype(np.int64)
            for block in self.blocks(members, columns)
        )
        return members[
            (max_overlap > 0) & (denominator * max_overlap >= numerator * self.sizes)
        ]


def group_links(
    queries: dict, group: dict | None, similarity: Similarity
) -> list[tuple]:
    """Find the links between two packed groups, or within ``queries`` if ``group`` is None.

    Returns one ``LINKS_TYPE`` entry per linked member, with the smallest id in its local connected component and the
    total weight of its neighbours.
    """
    numerator, denominator = similarity.ratio
    left = _Group.unpack(queries)
    right = _Group.unpack(group) if group else left
    _, left_columns, right_columns = np.intersect1d(
        left.tokens, right.tokens, assume_unique=True, return_indices=True
    )
    left_rows = left.qualifying(left_columns, numerator, denominator)
    if not len(left_rows):
        return []
    right_rows = right.qualifying(right_columns, numerator, denominator)
    blocks = zip(
        left.blocks(left_rows, left_columns), right.blocks(right_rows, right_columns)
    )
    overlap = sum(
        (left_block @ right_block.T).astype(np.int64)
        for left_block, right_block in blocks
    )
    is_link = denominator * overlap >= numerator * (
        left.sizes[left_rows, None] + right.sizes[right_rows] - overlap
    )
    left_idx, right_idx = np.nonzero(is_link if group else np.triu(is_link, 1))
    left_idx = left_rows[left_idx]
    right_idx = right_rows[right_idx]

    ids, endpoints = np.unique(
        np.r_[left.ids[left_idx], right.ids[right_idx]], return_inverse=True
    )
    counts = np.zeros(len(ids), np.int64)
    root = np.arange(len(ids))
    np.add.at(
        counts, endpoints, np.r_[right.weights[right_idx], left.weights[left_idx]]
    )
    children, parents = to_star_edges(*endpoints.reshape(2, -1))
    root[children] = parents
    return list(zip(ids.tolist(), ids[root].tolist(), counts.tolist()))
