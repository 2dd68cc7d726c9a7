"""Packed token-id matrices for training.

Documents are tokenized and overlong ones cut without losing an id.  The pieces
are dealt evenly into groups of about the same amount of text, however the table
was partitioned, and each group is packed by best fit decreasing.  A segment tree
over the free room of the open sequences finds the fullest one that still takes
a piece.  Splitting the table costs at most about one sequence per group, which
has over a thousand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tokens import document_ids

# Bytes of text packed together by one task; an id stands for one byte at least.
GROUP_BYTES = 1 << 23
# Ids and positions are stored in 16 bits.
MAX_ID = (1 << 16) - 1

MATRIX_SCHEMA = (
    "sequence_id long, ids binary, n_ids int, segment_bounds array<int>, positions binary, "
    "doc_ids array<long>, doc_starts array<long>"
)


class RoomTree:
    """How many open sequences have each amount of room, as a segment tree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._count = [0] * (2 * self._leaves)

    def add(self, room: int, change: int) -> None:
        node = room + self._leaves
        while node:
            self._count[node] += change
            node >>= 1

    def least(self, length: int) -> int | None:
        """The smallest room of at least ``length`` that some sequence has."""
        node = length + self._leaves
        if not self._count[node]:
            while node & 1 or not self._count[node + 1]:  # up, until something lies to the right
                node >>= 1
                if node <= 1:
                    return None
            node += 1
        while node < self._leaves:
            node = 2 * node if self._count[2 * node] else 2 * node + 1
        return node - self._leaves


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """The rows of ``lengths`` that share each sequence."""
    tree, by_room, sequences = RoomTree(capacity), {}, []
    for row in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[row])
        room = tree.least(length)
        if room is None:
            room, own = capacity, []
            sequences.append(own)
        else:
            own = by_room[room].pop()
            tree.add(room, -1)
        own.append(row)
        by_room.setdefault(room - length, []).append(own)
        tree.add(room - length, 1)
    return sequences


def _matrix(pieces: list[tuple], length: int, pad_id: int, first: int) -> pa.RecordBatch:
    """Pack pieces, each a document's id, the ids before the piece, and its own ids."""
    sizes = np.array([len(ids) for _, _, ids in pieces])
    columns = [[] for _ in range(7)]
    for number, rows in enumerate(best_fit_decreasing(sizes, length)):
        bounds = np.concatenate(([0], np.cumsum(sizes[rows])))
        ids = np.full(length, pad_id, dtype="<u2")
        ids[: bounds[-1]] = np.concatenate([pieces[row][2] for row in rows])
        starts = np.zeros(length, dtype=np.int64)
        starts[bounds[:-1]] = np.diff(bounds, prepend=0)[:-1]
        positions = np.arange(length) - np.cumsum(starts)
        positions[bounds[-1] :] = 0
        row = (
            first + number, ids.tobytes(), int(bounds[-1]), bounds.tolist(),
            positions.astype("<u2").tobytes(), [pieces[r][0] for r in rows], [pieces[r][1] for r in rows],
        )
        for column, value in zip(columns, row, strict=True):
            column.append(value)
    types = [
        pa.int64(), pa.binary(), pa.int32(), pa.list_(pa.int32()), pa.binary(),
        pa.list_(pa.int64()), pa.list_(pa.int64()),
    ]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
        names=[field.split()[0] for field in MATRIX_SCHEMA.split(", ")],
    )


def token_matrices(
    docs: DataFrame, vocabulary: str, length: int = 2048, end_id: int = 0, pad_id: int = 0
) -> DataFrame:
    """Rows of the packed id matrix, one per sequence of ``length`` ids.

    Reads ``doc_id`` and ``text``; a null or empty text is its end id alone.
    ``ids`` and ``positions`` are little-endian unsigned 16-bit arrays, padded at
    the end; ids or a ``length`` that don't fit raise an error.  ``segment_bounds``
    are the cumulative segment lengths from 0 to ``n_ids``; ``positions`` start
    again from 0 at each.  ``doc_ids`` and ``doc_starts`` say where each segment
    comes from.  An empty table gives no rows.
    """
    if length > MAX_ID + 1 or pad_id > MAX_ID:
        raise ValueError(f"length {length} or padding {pad_id} does not fit 16 bits")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, starts, parts = [], [], []
            for row, ids in enumerate(document_ids(vocabulary, batch.column("text"), end_id)):
                if ids.max() > MAX_ID:
                    raise ValueError(f"id {ids.max()} does not fit 16 bits")
                small = ids.astype("<u2")
                for start in range(0, len(ids), length):
                    rows.append(row)
                    starts.append(start)
                    parts.append(small[start : start + length].tobytes())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(rows, pa.int64())),
                    pa.array(starts, pa.int64()), pa.array(parts, pa.binary()),
                ],
                names=["doc_id", "start", "ids"],
            )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = []
        for batch in batches:
            names, starts, parts = (batch.column(name).to_pylist() for name in ("doc_id", "start", "ids"))
            pieces += zip(names, starts, (np.frombuffer(part, "<u2") for part in parts), strict=True)
        if pieces:
            yield _matrix(pieces, length, pad_id, TaskContext.get().partitionId() << 33)

    pieces = docs.select("doc_id", "text").mapInArrow(cut, "doc_id long, start long, ids binary")
    # One more for each document's end id.
    size = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)).first()[0] or 0
    return pieces.repartition(max(1, -(-size // GROUP_BYTES))).mapInArrow(run, MATRIX_SCHEMA)


def write_matrices(matrices: DataFrame, path: str) -> None:
    """Write the rows of ``token_matrices`` as Parquet to the new folder ``path``."""
    matrices.write.mode("errorifexists").parquet(path)
