"""A document quality score learned from preference pairs (Bradley-Terry)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotmetrics.llm.buffers import utf8_bytes

_KINDS = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\r\n", b".,;:'\"()-", b"!?", bytes(range(128, 192)), bytes(range(192, 256)))
_KIND_OF_BYTE = np.full(256, len(_KINDS), np.int64)
for _number, _bytes in enumerate(_KINDS):
    _KIND_OF_BYTE[list(_bytes)] = _number


def features(text: bytes) -> list[float]:
    """What a text looks like: kinds of characters, length, word lengths and repetition."""
    shares = np.bincount(_KIND_OF_BYTE[np.frombuffer(text, np.uint8)], minlength=len(_KINDS) + 1) / max(1, len(text))
    words, lines = text.split(), text.split(b"\n")
    count = max(1, len(words))
    repeated = sum(map(bytes.__eq__, words, words[1:]))
    return [
        *np.sqrt(shares),
        np.log1p(len(text)),
        np.log1p(len(text) / count),
        repeated / count,
        np.log1p(count / max(1, len(set(words)))),
        len(set(lines)) / len(lines),
    ]


@dataclass(frozen=True)
class QualityModel:
    """Weights of standardised features; the score is ``threshold`` where the worth equals ``cut``."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float
    threshold: float

    def worth(self, found: np.ndarray) -> np.ndarray:
        return np.clip((found - self.mean) / self.scale, -8, 8) @ self.weights

    def scores(self, found: np.ndarray) -> np.ndarray:
        logit = self.worth(found) - self.cut + np.log(self.threshold / (1 - self.threshold))
        return 1 / (1 + np.exp(-np.clip(logit, -500, 500)))


def fit_pairs(good: np.ndarray, bad: np.ndarray, pairs: int = 20_000, threshold: float = 0.3) -> QualityModel:
    """Learn weights by which the better document of each pair is worth more.

    Logistic loss on the feature differences of pairs of a good and a bad document, minimised by
    Newton steps with a small ridge. The cut is the score quantile that parts the two kinds best,
    each kind counting the same.
    """
    every = np.concatenate([good, bad])
    mean, scale = every.mean(axis=0), every.std(axis=0) + 1e-6
    flat = QualityModel(mean, scale, np.eye(every.shape[1]), 0, threshold)
    rng = np.random.default_rng(0)
    better, worse = flat.worth(good)[rng.integers(len(good), size=pairs)], flat.worth(bad)[rng.integers(len(bad), size=pairs)]
    apart, weights = better - worse, np.zeros(every.shape[1])
    for _ in range(25):
        wrong = 1 / (1 + np.exp(np.clip(apart @ weights, -30, 30)))
        slope = apart.T @ wrong / pairs - 1e-3 * weights
        bend = (apart * (wrong * (1 - wrong))[:, None]).T @ apart / pairs + 1e-3 * np.eye(len(weights))
        weights = weights + np.linalg.solve(bend, slope)
    model = QualityModel(mean, scale, weights, 0, threshold)
    of_good, of_bad = np.sort(model.worth(good)), np.sort(model.worth(bad))
    cuts = np.quantile(np.concatenate([of_good, of_bad]), np.linspace(0, 1, 1001))
    right = np.searchsorted(of_bad, cuts) / len(bad) - np.searchsorted(of_good, cuts) / len(good)
    best = cuts[right >= right.max() - 1e-9]
    return QualityModel(mean, scale, weights, float((best[0] + best[-1]) / 2), threshold)


def _with_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, starts = utf8_bytes(batch["text"])
        found = [features(data[a:b].tobytes()) for a, b in zip(starts[:-1], starts[1:])]
        yield pa.RecordBatch.from_arrays([batch["quality"], pa.array(found, pa.list_(pa.float64()))], ["quality", "found"])


def fit_quality(docs: DataFrame, labels: DataFrame, key: str, text: str = "text", sample: int = 10_000, threshold: float = 0.3) -> QualityModel:
    """Fit on at most ``sample`` documents of each kind that ``labels`` (``key``, ``quality`` 0 or 1) marks.

    The rows taken are those with the least hash of their key, so they are the same in every run.
    Without documents of both kinds nothing is learned, and every document just reaches ``threshold``.
    """
    marked = labels.where(F.col(key).isNotNull())
    chosen = [marked.where(F.col("quality") == kind).select(key, "quality").orderBy(F.xxhash64(key), key).limit(sample) for kind in (0, 1)]
    taken = F.broadcast(chosen[0].unionByName(chosen[1]).withColumnsRenamed({key: "id"}))
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).join(taken, "id").select("text", "quality")
    found = rows.mapInArrow(_with_features, "quality int, found array<double>").toArrow()
    good, bad = (np.array(found.filter(pc.field("quality") == kind)["found"].to_pylist()) for kind in (1, 0))
    if not len(good) or not len(bad):
        size = len(features(b""))
        return QualityModel(np.zeros(size), np.ones(size), np.zeros(size), -1e-6, threshold)
    return fit_pairs(good, bad, threshold=threshold)


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", column: str = "quality_score") -> DataFrame:
    """``docs`` with a score from 0 to 1, higher for better documents.

    Only the text counts; a null text scores as an empty one. A column of the score's name is
    replaced.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = utf8_bytes(pc.struct_field(batch["doc"], text))
            found = np.array([features(data[a:b].tobytes()) for a, b in zip(starts[:-1], starts[1:])])
            scores = model.scores(found) if len(found) else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch["doc"], pa.array(scores)], ["doc", "score"])

    kept = [c for c in docs.columns if c != column]
    rows = docs.select(F.struct(*kept).alias("doc"))
    fields = rows.select("doc").schema.add("score", "double")
    return rows.mapInArrow(scored, fields).select("doc.*", F.col("score").alias(column))
