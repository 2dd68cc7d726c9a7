"""Packing token pieces into sequences by bin completion.

Sequences are filled one after another: the longest piece left is completed
with a set of shorter ones.  Only fillings that no swap for a longer spare
piece could improve are tried, least waste first.  Branches that waste more
than a packing better than the best known one can afford are cut.  The first
known packing is that of best fit decreasing.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.settings import cut_lineage

# Pieces packed together; splitting the table costs at most about one sequence per group.
GROUP_PIECES = 8192
# Fillings looked at per sequence.
FILLINGS = 48
# Sequences tried per group: so many at least, and so many times those of a whole packing.
SEQUENCES, PACKINGS = 4_000, 4


def best_fit_decreasing(lengths: Counter, capacity: int) -> list[tuple[int, ...]]:
    """Put each piece, longest first, where it leaves the least room."""
    open_bins: dict[int, list[list[int]]] = {}
    rooms = 0  # bit r is set while some sequence has room for exactly r more ids
    bins: list[list[int]] = []
    for length in sorted(lengths, reverse=True):
        for _ in range(lengths[length]):
            fitting = rooms >> length
            if fitting:
                room = length + (fitting & -fitting).bit_length() - 1
                own = open_bins[room].pop()
                if not open_bins[room]:
                    rooms ^= 1 << room
            else:
                room, own = capacity, []
                bins.append(own)
            own.append(length)
            room -= length
            if room:
                open_bins.setdefault(room, []).append(own)
                rooms |= 1 << room
    return [tuple(own) for own in bins]


class _Pieces:
    """The pieces left: how many of each length, and a bit for each length at hand."""

    def __init__(self, lengths: Counter):
        self.count = Counter(lengths)
        self.bits = sum(1 << length for length in lengths)

    def take(self, lengths: tuple[int, ...]) -> None:
        for length in lengths:
            self.count[length] -= 1
            if not self.count[length]:
                self.bits ^= 1 << length

    def give(self, lengths: tuple[int, ...]) -> None:
        for length in lengths:
            if not self.count[length]:
                self.bits ^= 1 << length
            self.count[length] += 1

    def longest(self, limit: int) -> int:
        """The longest piece of at most ``limit`` ids, 0 if there is none."""
        return max(0, (self.bits & ((2 << max(0, limit)) - 1)).bit_length() - 1)


def _fillings(pieces: _Pieces, room: int, most: float) -> list[tuple[int, tuple[int, ...]]]:
    """Undominated ways to fill ``room``, as (waste, lengths), least waste first.

    Fillings are made from long pieces to short ones; ``most`` of them are looked at.
    """
    found = []
    chosen: list[int] = []
    length = pieces.longest(room)
    while length:
        while length:
            pieces.take((length,))
            chosen.append(length)
            room -= length
            length = pieces.longest(min(room, length))
        # A spare piece a little longer than a chosen one would fill better.
        if all(pieces.longest(x + room) <= x for x in set(chosen)):
            found.append((room, tuple(chosen)))
        most -= 1
        while chosen and not length:
            last = chosen.pop()
            pieces.give((last,))
            room += last
            length = pieces.longest(last - 1) if most > 0 else 0
    return sorted(found, key=lambda filling: filling[0])


def complete_bins(
    lengths: Counter, capacity: int, sequences: float = SEQUENCES, fillings: float = FILLINGS
) -> list[tuple[int, ...]]:
    """Pack ``lengths`` (how many pieces of each length) into few sequences of ``capacity`` ids.

    Every piece must be 1 to ``capacity`` ids long.  Pieces of full length have
    a sequence each and take no part in the search.  It ends when the packing
    reaches the lower bound, or when ``sequences`` sequences, and ``PACKINGS``
    times those of a whole packing, have been tried with ``fillings`` ways to
    fill each.  With both limits at ``math.inf`` no packing can be better; that
    takes a time that grows exponentially with the pieces.
    """
    full = [(capacity,)] * lengths[capacity]
    lengths = Counter({length: n for length, n in lengths.items() if length < capacity})
    best = best_fit_decreasing(lengths, capacity)
    sequences = max(sequences, PACKINGS * len(best))
    total = sum(length * n for length, n in lengths.items())
    least = max(-(-total // capacity), sum(n for length, n in lengths.items() if 2 * length > capacity))
    pieces = _Pieces(lengths)
    path: list[tuple[tuple[int, ...], int, Iterator]] = []
    waste = 0
    while len(best) > least and sequences:
        spare = (len(best) - 1) * capacity - total
        longest = pieces.longest(capacity)
        if longest:
            pieces.take((longest,))
            choices = iter(_fillings(pieces, capacity - longest, fillings) or [(capacity - longest, ())])
            path.append(((longest,), 0, choices))
        else:
            best = [own for own, _, _ in path]
            spare -= capacity
        while path:  # the next filling that wastes little enough, of the last sequence that has one
            own, lost, choices = path.pop()
            pieces.give(own[1:])
            waste -= lost
            lost, filling = next(choices, (None, ()))
            if lost is not None and waste + lost <= spare:
                pieces.take(filling)
                path.append(((own[0], *filling), lost, choices))
                waste += lost
                sequences -= 1
                break
            pieces.give(own[:1])
        else:
            break
    return full + best


def pack(pieces: DataFrame, capacity: int, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Give every piece a place in a sequence of at most ``capacity`` ids.

    ``pieces`` has a ``length`` column (1 to ``capacity``); its other columns
    are kept.  Adds ``sequence_id`` and ``offset``; the pieces of a sequence
    follow each other without gaps from offset 0.  The table is dealt into
    groups of about ``group_pieces``, each packed by one task; an empty table
    stays empty.
    """
    pieces = cut_lineage(pieces, "packing")
    groups = max(1, -(-pieces.count() // group_pieces))
    names = [c for c in pieces.columns if c != "length"]
    keyed = pieces.withColumn("_group", F.pmod(F.xxhash64("length", *names), F.lit(groups)))

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop(columns="_group")
        own = rows["length"].to_numpy()
        order = np.argsort(own, kind="stable")
        ends = dict(zip(*np.unique(own[order], return_index=True), strict=True))
        sequence, offset = np.empty(len(own), np.int64), np.empty(len(own), np.int64)
        for number, lengths in enumerate(complete_bins(Counter(own.tolist()), capacity)):
            at = 0
            for length in lengths:
                row = order[ends[length]]
                ends[length] += 1
                sequence[row], offset[row] = (key[0] << 32) + number, at
                at += length
        return rows.assign(sequence_id=sequence, offset=offset)

    schema = ", ".join(f"`{name}` {kind}" for name, kind in pieces.dtypes)
    return keyed.groupBy("_group").applyInPandas(run, f"{schema}, sequence_id long, offset long")
