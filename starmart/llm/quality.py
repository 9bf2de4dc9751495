"""A supervised text classifier on hashed subword vectors.

Every word, pair of words and short run of bytes is hashed to a learned vector.
A text is the average of its vectors, from which a linear softmax layer gives
the probability of each label.  Vectors and layer are trained together by
stochastic gradient descent on a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.text import hash_words, uniform

BUCKET_BITS, WIDTH = 15, 8
BYTE_RUNS = (3, 5)
# Labelled texts used for training, for each label.
EXAMPLES = 1000
# Long texts are read in parts of about this many bytes.
_PART = 1 << 20
# Stands for a word that repeats the one before it.
_DITTO = np.uint64(1)


def _parts(data: bytes) -> Iterator[bytes]:
    """``data`` in parts cut at blanks, so that only words longer than a part
    are cut themselves."""
    start = 0
    while len(data) - start > _PART:
        end = data.rfind(b" ", start + 1, start + _PART)
        end = end if end > 0 else start + _PART
        yield data[start:end]
        start = end
    yield data[start:]


def features(text: str | None) -> Iterator[np.ndarray]:
    """The buckets of all features of a text, part by part.  A text without
    any words or runs has none."""
    shift = np.uint64(64 - BUCKET_BITS)
    for part in _parts((text or "").encode()):
        words = hash_words(part.split())
        words[1:][words[1:] == words[:-1]] = _DITTO
        found = [words * np.uint64(0x9E3779B97F4A7C15),
                 (words[:-1] * np.uint64(31) + words[1:]) * np.uint64(0xD6E8FEB86659FD93)]
        data = np.frombuffer(part, np.uint8).astype(np.uint64)
        for size in BYTE_RUNS:
            runs = np.full(max(0, len(data) - size + 1), size, np.uint64)
            for i in range(size):
                runs = (runs << np.uint64(8)) | data[i:len(runs) + i]
            found.append(runs * np.uint64(0xC2B2AE3D27D4EB4F))
        yield (np.concatenate(found) >> shift).astype(np.int32)


def histogram(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The buckets that a text's features fall in, and the share of each."""
    counts = sum((np.bincount(part, minlength=1 << BUCKET_BITS) for part in features(text)))
    buckets = np.flatnonzero(counts)
    return buckets.astype(np.int32), (counts[buckets] / max(1, counts.sum())).astype(np.float32)


@dataclass
class Classifier:
    """Labels, and for each bucket what its vector adds to each label's logit."""

    labels: list
    logits: np.ndarray
    bias: np.ndarray

    def probabilities(self, text: str | None) -> np.ndarray:
        total, n = np.zeros(len(self.labels)), 0
        for part in features(text):
            # Counting first is faster than a gather for each feature.
            total += np.bincount(part, minlength=len(self.logits)) @ self.logits
            n += len(part)
        return _softmax(total / max(1, n) + self.bias)


def _softmax(logits: np.ndarray) -> np.ndarray:
    raised = np.exp(logits - logits.max())
    return raised / raised.sum()


def fit(examples: list[tuple], epochs: int = 12, rate: float = 0.5, seed: int = 42) -> Classifier:
    """Train on (label, buckets, shares) triples; without any, the model has no
    labels."""
    if not examples:
        return Classifier([], np.zeros((1 << BUCKET_BITS, 0), np.float32), np.zeros(0, np.float32))
    random = np.random.default_rng(seed)
    labels = sorted({label for label, _, _ in examples})
    vectors = random.normal(0, 0.1, (1 << BUCKET_BITS, WIDTH)).astype(np.float32)
    layer, bias = np.zeros((WIDTH, len(labels)), np.float32), np.zeros(len(labels), np.float32)
    goal = {label: np.eye(len(labels), dtype=np.float32)[i] for i, label in enumerate(labels)}
    steps, done = epochs * len(examples), 0
    for _ in range(epochs):
        for i in random.permutation(len(examples)):
            label, buckets, shares = examples[i]
            mean = shares @ vectors[buckets]
            step = rate * (1 - done / steps) * (goal[label] - _softmax(mean @ layer + bias))
            # Shares are small, so vectors take longer steps than the layer.
            vectors[buckets] += np.outer(shares / max(1e-9, float(shares @ shares)) ** 0.5, layer @ step)
            layer += np.outer(mean, step)
            bias += step
            done += 1
    return Classifier(labels, vectors @ layer, bias)


def learn(docs: DataFrame, labels: DataFrame, label: str, examples: int = EXAMPLES) -> Classifier:
    """Learn to tell the values of ``label`` apart from about ``examples``
    texts of each, chosen by hash.

    ``labels`` has doc_id and the label; rows where it is NULL are left out.
    Histograms of the chosen texts, of at most 2^15 numbers each, reach the
    driver.
    """
    known = labels.where(F.col(label).isNotNull()).select(F.col("doc_id").alias("_of"), F.col(label).alias("_label"))
    counts = {row["_label"]: row["count"] for row in known.groupBy("_label").count().collect()}
    if not counts:
        return fit([])
    share = F.create_map(*[F.lit(x) for value, n in counts.items() for x in (value, min(1.0, examples / n))])
    chosen = known.where(uniform("_of") < share[F.col("_label")])

    def histograms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [histogram(text) for text in batch["text"]]
            yield pd.DataFrame({"_label": batch["_label"], "buckets": [b.tobytes() for b, _ in found],
                                "shares": [s.tobytes() for _, s in found]})

    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_of"))
            .select("_label", "text")
            .mapInPandas(histograms, f"_label {known.schema['_label'].dataType.simpleString()}, buckets binary, shares binary"))
    return fit([(row["_label"], np.frombuffer(row["buckets"], np.int32), np.frombuffer(row["shares"], np.float32))
                for row in rows.collect()])


def probability(text: str | Column, model: Classifier, label) -> Column:
    """The probability that a text has ``label``.  NULL and empty texts get
    what the model gives for no features at all.  A label that no example had
    gets 0, or 0.5 where there were no examples."""
    if label not in model.labels:
        return F.lit(0.0 if model.labels else 0.5)
    place = model.labels.index(label)
    return F.pandas_udf(lambda texts: pd.Series([float(model.probabilities(t)[place]) for t in texts], dtype="float64"),
                        "double")(text)
