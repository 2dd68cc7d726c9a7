"""Toxic documents by non-negative positive-unlabelled learning.

Only confirmed toxic examples are labelled; all other training text is
unlabelled and holds toxic documents too, in a known share (the class prior).
The risk of calling clean text toxic is estimated from the unlabelled texts less
the toxic ones' part in them, and is not let below zero, which would mean that
the classifier has started to learn its examples by heart.

A text is scored by its distinct words and by their first letters, so that the
rare forms of a word count together in languages that inflect or compound.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.labelled import sample_documents
from tidemark.llm.words import blocks

# Confirmed toxic documents and unlabelled ones to learn from, at most.
TOXIC_DOCUMENTS, UNLABELLED_DOCUMENTS = 3000, 6000
BUCKET_BITS = 20
# A word must occur in so many training documents to count.
LEAST_DOCUMENTS = 10
# Its share of toxic texts must differ from the expected one by so many standard deviations.
DEVIATIONS = 4
# Letters of a word's beginning.
BEGINNING = 4
# Every step uses the whole sample: the share of toxic texts in a small batch strays so
# far from the prior that the estimated risk falls below zero and learning stalls.
STEPS, RATE, DECAY = 400, 0.02, 1e-3


def word_buckets(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per block of texts: the hash buckets of every word and of its beginning, and each text's bounds.

    Words come without their punctuation.
    """
    shift = np.uint64(64 - BUCKET_BITS)
    for block in blocks(column, marks_apart=True):
        # Complemented, so that a short word and its beginning have different buckets.
        beginnings = ~block.beginnings(BEGINNING)
        yield (block.hashes >> shift).astype(np.int64), (beginnings >> shift).astype(np.int64), block.bounds


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each stretch, 0 for an empty one."""
    return np.diff(np.concatenate(([0.0], np.cumsum(values)))[bounds])


class WordModel:
    """A linear score over the distinct words of a text and their beginnings."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights, bias

    def score(self, buckets: np.ndarray, beginnings: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        weight = self.weights[buckets] + self.weights[beginnings]
        weighty = np.flatnonzero(weight)
        text = np.searchsorted(bounds, weighty, side="right") - 1
        distinct, first = np.unique((text << BUCKET_BITS) | buckets[weighty], return_index=True)
        total = np.bincount(distinct >> BUCKET_BITS, weight[weighty[first]], len(bounds) - 1)
        return 1 / (1 + np.exp(-np.clip(total + self.bias, -50, 50)))


def _telling(words: np.ndarray, in_toxic: np.ndarray, n_toxic: int, n_texts: int) -> np.ndarray:
    """Which words occur in toxic and in other texts at clearly different rates.

    ``words`` has each word or beginning once for every text that holds it.
    """
    everywhere = np.bincount(words)
    among_toxic = np.bincount(words, in_toxic)
    share = everywhere / n_texts
    expected = n_toxic * share
    spread = np.sqrt(expected * (1 - share) * (1 - n_toxic / n_texts)) + 1e-9
    return (everywhere >= LEAST_DOCUMENTS) & (np.abs(among_toxic - expected) > DEVIATIONS * spread)


def fit(texts: list[np.ndarray], toxic: np.ndarray, prior: float) -> WordModel:
    """Learn from texts, each the buckets of a document's distinct words and of their beginnings.

    ``toxic`` marks the confirmed examples; ``prior`` is the share of toxic
    documents among the unlabelled ones.
    """
    order = np.argsort(~toxic, kind="stable")  # the toxic ones first
    texts, n_toxic, n_other = [texts[i] for i in order], int(toxic.sum()), int((~toxic).sum())
    used, words = np.unique(np.concatenate(texts), return_inverse=True)
    text = np.repeat(np.arange(len(texts)), [len(own) for own in texts])
    once = np.unique(text * len(used) + words)
    telling = _telling(once % len(used), once // len(used) < n_toxic, n_toxic, len(texts))
    kept = telling[words]
    words, text = (np.cumsum(telling) - 1)[words[kept]], text[kept]
    bounds = np.searchsorted(text, np.arange(len(texts) + 1))
    weights, bias = np.zeros(int(telling.sum())), 0.0
    mean, square = np.zeros(len(weights) + 1), np.zeros(len(weights) + 1)
    for step in range(1, STEPS + 1):
        score = 1 / (1 + np.exp(-np.clip(_sums(weights[words], bounds) + bias, -50, 50)))
        toxic_score, other_score = score[:n_toxic], score[n_toxic:]
        # Logistic losses of calling the unlabelled texts, less the toxic ones' part, clean.
        clean_risk = -np.log1p(-other_score + 1e-12).mean() + prior * np.log1p(-toxic_score + 1e-12).mean()
        if clean_risk >= 0:
            slope = np.concatenate((np.full(n_toxic, -prior / n_toxic), other_score / n_other))
        else:
            slope = np.concatenate((prior * toxic_score / n_toxic, -other_score / n_other))
        gradient = np.append(np.bincount(words, slope[text], len(weights)) + DECAY * weights, slope.sum())
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        change = RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        weights -= change[:-1]
        bias -= change[-1]
    full = np.zeros(1 << BUCKET_BITS)
    full[used[telling]] = weights
    return WordModel(full, float(bias))


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for buckets, beginnings, bounds in word_buckets(batch.column("text")):
            for start, end in zip(bounds, bounds[1:]):
                own, first = np.unique(buckets[start:end], return_index=True)
                found.append(np.concatenate((own, beginnings[start:end][first])).astype("<i4").tobytes())
        yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(found, pa.binary())], names=["toxic", "words"])


def train(
    docs: DataFrame, toxic: DataFrame, unlabelled: DataFrame, prior: float,
    toxic_documents: int = TOXIC_DOCUMENTS, unlabelled_documents: int = UNLABELLED_DOCUMENTS,
) -> WordModel:
    """Fit the classifier on bounded samples, chosen by a hash of the ids.

    ``toxic`` and ``unlabelled`` have ``doc_id``.  Without toxic examples, or
    without any other text, every document scores 0.
    """
    sample = sample_documents(docs, toxic.select("doc_id", F.lit(True).alias("toxic")), toxic_documents).union(
        sample_documents(docs, unlabelled.select("doc_id", F.lit(False).alias("toxic")), unlabelled_documents)
    )
    rows = sample.select("text", "toxic").mapInArrow(_distinct_words, "toxic boolean, words binary").toPandas()
    marks = rows["toxic"].to_numpy(dtype=bool)
    if not marks.any() or marks.all():
        return WordModel(np.zeros(1 << BUCKET_BITS), -50.0)
    return fit([np.frombuffer(own, dtype="<i4") for own in rows["words"]], marks, prior)


def score_toxicity(docs: DataFrame, model: WordModel) -> DataFrame:
    """Add ``score``, how likely each whole text is toxic; a null text has no words."""
    columns = [c for c in docs.columns if c != "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [np.empty(0), *(model.score(*words) for words in word_buckets(batch.column("text")))]
            yield batch.append_column("score", pa.array(np.concatenate(scores)))

    fields = ", ".join(f"`{name}` {kind}" for name, kind in docs.select(*columns).dtypes)
    return docs.select(*columns).mapInArrow(run, f"{fields}, score double")
