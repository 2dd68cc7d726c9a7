"""Document quality by attention over passages (multiple-instance learning).

Labels say whether a document is good, not which of its passages make it so.
Every passage is encoded; a gated attention network, learned from the document
labels alone, weighs the passages; and the weighted mean of their encodings
gives the score.  The network is small and trains in numpy on a bounded sample;
scoring runs over whole texts in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.labelled import sample_documents
from tidemark.llm.words import Block, blocks, mix, repeated

PASSAGE_WORDS = 128
# Labelled documents to learn from, at most.
TRAINING_DOCUMENTS = 6000
HIDDEN, ATTENTION = 24, 12
EPOCHS, BATCH, RATE = 30, 256, 0.01

# One class per ASCII punctuation mark, and one each for lower case, upper case,
# digits, blanks, line ends and all bytes beyond ASCII.
_CLASS = np.zeros(256, dtype=np.int64)
_MARKS = [b for b in range(0x21, 0x7F) if not chr(b).isalnum()]
_CLASS[_MARKS] = np.arange(len(_MARKS))
for _number, _bytes in enumerate(
    (range(97, 123), range(65, 91), range(48, 58), (32, 9), (10, 11, 12, 13), range(128, 256)), len(_MARKS)
):
    _CLASS[list(_bytes)] = _number
_CLASSES = len(_MARKS) + 6
FEATURES = _CLASSES + 4


def passages(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage, and the first passage of each text.

    A passage is ``PASSAGE_WORDS`` words in a row, the text's last one may be
    shorter; a text without words is one empty passage.
    """
    words = np.diff(block.bounds)
    count = np.maximum(1, -(-words // PASSAGE_WORDS))
    first = np.concatenate(([0], np.cumsum(count)))
    text = block.text_of_word()
    passage = first[text] + (np.arange(len(text)) - block.bounds[text]) // PASSAGE_WORDS
    features = np.zeros((first[-1], FEATURES))
    n = np.bincount(passage, minlength=first[-1])
    if len(text):
        opens = np.flatnonzero(np.diff(passage, prepend=-1))
        edges = np.append(block.starts[opens], len(block.data))
        of_byte = np.repeat(passage[opens], np.diff(edges))
        kinds = np.bincount(
            of_byte * _CLASSES + _CLASS[block.data[edges[0] :]], minlength=first[-1] * _CLASSES
        ).reshape(-1, _CLASSES)
        features[:, :_CLASSES] = np.sqrt(kinds / np.maximum(1, kinds.sum(axis=1, keepdims=True)))
        same = np.zeros(len(text), dtype=bool)
        same[1:] = (block.hashes[1:] == block.hashes[:-1]) & (text[1:] == text[:-1])
        pairs = mix(block.hashes + np.uint64(1)) + np.roll(block.hashes, -1) + mix(text.astype(np.uint64))
        share = lambda flags: np.bincount(passage, flags, minlength=first[-1]) / np.maximum(1, n)
        features[:, _CLASSES] = share(same)
        features[:, _CLASSES + 1] = share(repeated(pairs))
        features[:, _CLASSES + 2] = share(block.ends - block.starts) / 10
    features[:, _CLASSES + 3] = np.log1p(n) / 5
    return features, first[:-1]


class PassageModel:
    """Passage encoder, gated attention and output layer."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray, seed: int = 7):
        random = np.random.default_rng(seed)
        draw = lambda *shape: random.normal(size=shape) / np.sqrt(shape[0])
        self.mean, self.scale = mean, scale
        self.weights = {
            "encode": draw(FEATURES, HIDDEN), "encode_bias": np.zeros(HIDDEN),
            "value": draw(HIDDEN, ATTENTION), "gate": draw(HIDDEN, ATTENTION), "attend": draw(ATTENTION),
            "out": draw(HIDDEN), "out_bias": np.zeros(1),
        }

    def _forward(self, features: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        w, r = self.weights, {"x": np.clip((features - self.mean) / self.scale, -8, 8)}
        r["code"] = np.tanh(r["x"] @ w["encode"] + w["encode_bias"])
        r["value"] = np.tanh(r["code"] @ w["value"])
        r["gate"] = 1 / (1 + np.exp(-(r["code"] @ w["gate"])))
        r["sizes"] = np.diff(np.append(first, len(features)))
        strength = (r["value"] * r["gate"]) @ w["attend"]
        strength = np.exp(strength - np.repeat(np.maximum.reduceat(strength, first), r["sizes"]))
        r["share"] = strength / np.repeat(np.add.reduceat(strength, first), r["sizes"])
        r["text"] = np.add.reduceat(r["share"][:, None] * r["code"], first)
        r["score"] = 1 / (1 + np.exp(-(r["text"] @ w["out"] + w["out_bias"])))
        return r

    def score(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        return self._forward(features, first)["score"]

    def gradients(self, features: np.ndarray, first: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy over the texts."""
        w, r = self.weights, self._forward(features, first)
        error = (r["score"] - labels) / len(labels)
        spread = np.repeat(error, r["sizes"])[:, None] * w["out"]
        pull = (spread * r["code"]).sum(axis=1)
        mean_pull = np.add.reduceat(r["share"] * pull, first)
        strength = r["share"] * (pull - np.repeat(mean_pull, r["sizes"]))
        both = strength[:, None] * w["attend"]
        value = both * r["gate"] * (1 - r["value"] ** 2)
        gate = both * r["value"] * r["gate"] * (1 - r["gate"])
        code = r["share"][:, None] * spread + value @ w["value"].T + gate @ w["gate"].T
        code *= 1 - r["code"] ** 2
        return {
            "encode": r["x"].T @ code, "encode_bias": code.sum(axis=0),
            "value": r["code"].T @ value, "gate": r["code"].T @ gate,
            "attend": (r["value"] * r["gate"]).T @ strength,
            "out": r["text"].T @ error, "out_bias": error.sum(keepdims=True),
        }


def fit(texts: list[np.ndarray], labels: np.ndarray, seed: int = 7) -> PassageModel:
    """Learn from texts, each a matrix of passage features, and their labels (0 or 1)."""
    together = np.concatenate(texts)
    model = PassageModel(together.mean(axis=0), together.std(axis=0) + 1e-3, seed)
    random = np.random.default_rng(seed)
    mean = {name: np.zeros_like(w) for name, w in model.weights.items()}
    square = {name: np.zeros_like(w) for name, w in model.weights.items()}
    step = 0
    for _ in range(EPOCHS):
        order = random.permutation(len(texts))
        for at in range(0, len(order), BATCH):
            rows = order[at : at + BATCH]
            sizes = [len(texts[row]) for row in rows]
            first = np.concatenate(([0], np.cumsum(sizes)[:-1])).astype(np.int64)
            step += 1
            for name, slope in model.gradients(
                np.concatenate([texts[row] for row in rows]), first, labels[rows]
            ).items():
                slope = slope + 1e-4 * model.weights[name]
                mean[name] = 0.9 * mean[name] + 0.1 * slope
                square[name] = 0.99 * square[name] + 0.01 * slope**2
                model.weights[name] -= RATE * (mean[name] / (1 - 0.9**step)) / (
                    np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8
                )
    return model


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for block in blocks(batch.column("text")):
            features, first = passages(block)
            found += [part.astype("<f4").tobytes() for part in np.split(features, first[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch.column("label"), pa.array(found, pa.binary())], names=["label", "passages"]
        )


def train(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> PassageModel:
    """Fit the model on up to ``documents`` labelled documents, chosen by a hash of their ids.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1; others are ignored).
    Without any labelled document the model scores one half everywhere.
    """
    sample = sample_documents(docs, labels.where("label in (0, 1)").select("doc_id", "label"), documents)
    rows = sample.select("text", F.col("label").cast("int").alias("label")).mapInArrow(
        _features, "label int, passages binary"
    ).toPandas()
    if rows.empty:
        model = PassageModel(np.zeros(FEATURES), np.ones(FEATURES))
        model.weights["out"][:] = 0
        return model
    texts = [np.frombuffer(own, dtype="<f4").reshape(-1, FEATURES).astype(float) for own in rows["passages"]]
    return fit(texts, rows["label"].to_numpy(dtype=float))


def score_quality(docs: DataFrame, model: PassageModel) -> DataFrame:
    """``doc_id``, ``_row`` columns aside, and ``score``: how likely each text is a good one.

    All other columns of ``docs`` are kept.  A null or empty text is scored as
    one empty passage.
    """
    columns = [c for c in docs.columns if c != "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [np.empty(0)]
            for block in blocks(batch.column("text")):
                scores.append(model.score(*passages(block)))
            yield batch.append_column("score", pa.array(np.concatenate(scores)))

    fields = ", ".join(f"`{name}` {kind}" for name, kind in docs.select(*columns).dtypes)
    return docs.select(*columns).mapInArrow(run, f"{fields}, score double")
