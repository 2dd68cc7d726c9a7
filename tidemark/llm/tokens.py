"""Token ids of whole texts, from a public tokenizer's own vocabulary file.

The tokenizers meant here split at white space before anything else, so a
text's ids are the ids of its words in a row.  Each worker keeps the ids of the
words it has met; only new words go through the tokenizer.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidemark.llm.words import Block, blocks

# Words kept per worker (about 15 MB, also while it does other work); the memory starts anew beyond it.
KNOWN_WORDS = 400_000

_LATIN_WORD = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")


class Encoder:
    """Encodes texts to ids, word by word.

    Words are told apart by their hash without regard to ASCII case, which ids
    don't depend on, and end where letters meet punctuation, as the tokenizer
    parts them.
    """

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._letters = {
            ord(letter): self._tokenizer.pre_tokenizer.pre_tokenize_str(letter.lower())[0][0]
            for letter in map(chr, range(0x100)) if letter.isalpha()
        }
        self._forget()

    def _forget(self) -> None:
        # The hashes of the known words in order, and the number of each; plain arrays take a quarter of a dict's room.
        self._known, self._number = np.empty(0, np.uint64), np.empty(0, np.int32)
        self._ids, self._ends = array("I"), array("Q", [0])

    def _learn(self, word: bytes) -> int:
        text = word.decode()
        if _LATIN_WORD.fullmatch(text):  # one plain word: only the merges remain to be done
            found = self._tokenizer.model.tokenize(text.translate(self._letters))
            self._ids.extend([token.id for token in found])
        else:
            self._ids.extend(self._tokenizer.encode(text, add_special_tokens=False).ids)
        self._ends.append(len(self._ids))
        return len(self._ends) - 2

    def _numbers(self, words: np.ndarray, first: np.ndarray, block: Block) -> np.ndarray:
        """The number of each word; ``words`` are ordered hashes, ``first`` where each stands in the block."""
        at = np.searchsorted(self._known, words)
        new = np.ones(len(words), dtype=bool)
        inside = at < len(self._known)
        new[inside] = self._known[at[inside]] != words[inside]
        if new.any():
            learned = [
                self._learn(block.data[start:end].tobytes())
                for start, end in zip(block.starts[first[new]].tolist(), block.ends[first[new]].tolist(), strict=True)
            ]
            self._number = np.insert(self._number, at[new], learned)
            self._known = np.insert(self._known, at[new], words[new])
            at = np.searchsorted(self._known, words)
        return self._number[at]

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text; a null text has none."""
        for block in blocks(texts, marks_apart=True):
            if len(self._known) > KNOWN_WORDS:
                self._forget()
            words, first, which = np.unique(block.hashes, return_index=True, return_inverse=True)
            number = self._numbers(words, first, block)[which]
            ends = np.array(self._ends, dtype=np.int64)
            lengths = ends[number + 1] - ends[number]
            stops = np.concatenate(([0], np.cumsum(lengths)))
            ids = np.frombuffer(self._ids, dtype="<u4")[
                np.repeat(ends[number] - stops[:-1], lengths) + np.arange(stops[-1])
            ]
            bounds = stops[block.bounds]
            whole = self._with_special(block)
            for i in range(len(bounds) - 1):
                yield whole[i] if i in whole else ids[bounds[i] : bounds[i + 1]]

    def _with_special(self, block: Block) -> dict[int, np.ndarray]:
        """Texts that may name a special token, which counts only as it is written."""
        at = np.flatnonzero((block.data[:-1] == ord("<")) & (block.data[1:] == ord("|")))
        found = {}
        for i in np.unique(np.searchsorted(block.offsets, at, side="right") - 1).tolist():
            text = block.data[block.offsets[i] : block.offsets[i + 1]].tobytes().decode()
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
            found[i] = np.array(ids, dtype="<u4")
        return found


@cache
def encoder(vocabulary: str) -> Encoder:
    """One encoder per worker process."""
    return Encoder(vocabulary)


def read_vocabulary(path: str) -> str:
    """The tokenizer file's content, which travels to the workers with the job."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def document_ids(vocabulary: str, texts: pa.Array, end_id: int) -> Iterator[np.ndarray]:
    """The ids of each text followed by ``end_id``; a null text is empty."""
    for ids in encoder(vocabulary).encode(texts):
        yield np.append(ids, np.uint32(end_id))


def token_pieces(docs: DataFrame, vocabulary: str, length: int, end_id: int = 0) -> DataFrame:
    """One row per piece of at most ``length`` ids of every document.

    Reads ``doc_id`` and ``text``.  Returns ``doc_id``, ``piece``, ``start``
    (ids of the document before the piece), ``length`` and ``ids_crc32``.  A
    null or empty text is one piece that holds only the end id.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, pieces, starts, lengths, sums = [], [], [], [], []
            for row, ids in enumerate(document_ids(vocabulary, batch.column("text"), end_id)):
                for start in range(0, len(ids), length):
                    part = ids[start : start + length]
                    rows.append(row)
                    pieces.append(start // length)
                    starts.append(start)
                    lengths.append(len(part))
                    sums.append(zlib.crc32(part))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(rows, pa.int64())),
                    pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()),
                    pa.array(lengths, pa.int64()), pa.array(sums, pa.int64()),
                ],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long"
    )
