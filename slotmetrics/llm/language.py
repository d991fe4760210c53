"""The language of web pages, from their text, markup, address and host together."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotmetrics.llm.buffers import blocks, utf8_bytes
from slotmetrics.session import cut_lineage

_GRAMS = 1 << 16
_BLOCK_BYTES = 1 << 21


def _grams(text: np.ndarray) -> np.ndarray:
    """A number for the three bytes from each position on."""
    wide = text.astype(np.uint32)
    return ((wide[:-2] * 40503 + wide[1:-1] * 9973 + wide[2:] * 257) * np.uint32(2654435761) >> np.uint32(16)).astype(np.int64)


@dataclass(frozen=True)
class TextModel:
    """Log-likelihood of every three-byte gram in each language."""

    languages: list[str]
    grams: np.ndarray


def fit_text_model(docs: DataFrame, key: str, text: str, language: str, sample: int = 500) -> TextModel:
    """Gram frequencies of at most ``sample`` documents of each language, those of the least hash.

    Without documents of known language the model knows no language.
    """
    known = docs.select(F.col(key).alias("id"), F.col(text).alias("text"), F.col(language).alias("language")).dropna(subset=["id", "language"])
    names = sorted(r[0] for r in known.select("language").distinct().collect())
    if not names:
        return TextModel([], np.zeros((0, _GRAMS)))
    chosen = [known.where(F.col("language") == name).select("id").orderBy(F.xxhash64("id"), "id").limit(sample) for name in names]
    ids = chosen[0]
    for more in chosen[1:]:
        ids = ids.unionByName(more)
    rows = known.join(F.broadcast(ids.distinct()), "id").select("language", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            data, starts = utf8_bytes(batch["text"])
            for name, a, b in zip(batch["language"].to_pylist(), starts[:-1], starts[1:]):
                if b - a > 2:
                    counts[name] = counts.get(name, 0) + np.bincount(_grams(data[a:b]), minlength=_GRAMS)
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array([c.astype("<i8").tobytes() for c in counts.values()], pa.binary())], ["language", "counts"])

    total = {name: np.full(_GRAMS, 0.5) for name in names}
    for name, counts in rows.repartition(4).mapInArrow(count, "language string, counts binary").collect():
        total[name] += np.frombuffer(counts, "<i8")
    return TextModel(names, np.array([np.log(total[n] / total[n].sum()) for n in names]))


def _likelihoods(batches: Iterator[pa.RecordBatch], model: TextModel, most: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, starts = utf8_bytes(batch["text"])
        sums, counts = np.zeros((len(model.languages), len(batch))), np.zeros(len(batch))
        for begin, end in blocks(starts, _BLOCK_BYTES, 2):
            if end - begin < 3:
                continue
            grams = _grams(data[begin:end])
            text = np.searchsorted(starts, np.arange(begin, end - 2), "right") - 1
            inside = np.arange(begin, end - 2) + 2 < starts[text + 1]
            grams, text = grams[inside], text[inside]
            counts += np.bincount(text, minlength=len(batch))
            for row, likelihood in zip(sums, model.grams):
                row += np.bincount(text, likelihood[grams], minlength=len(batch))
        tempered = sums * np.minimum(1, most / np.maximum(counts, 1))
        yield pa.RecordBatch.from_arrays([batch["page"], pa.array(list(tempered.T), pa.list_(pa.float64()))], ["page", "likelihoods"])


def _posterior(logs: Column) -> Column:
    raised = F.transform(F.array(logs), lambda x: F.transform(x, lambda v: F.exp(v - F.array_max(x))))[0]
    return F.transform(F.array(raised), lambda x: F.transform(x, lambda v: v / F.aggregate(x, F.lit(0.0), lambda a, b: a + b)))[0]


def identify_languages(
    pages: DataFrame, model: TextModel, text: str, declared: str, suffix: str, host: str, domain: str, smoothing: float = 5.0, most_grams: int = 60
) -> DataFrame:
    """``pages`` with ``language`` and its ``probability``, by Bayesian fusion of all evidence.

    The text's likelihood comes from ``model``; as neighbouring grams say much the same, a text
    counts as ``most_grams`` of them at most. How well a declared language or an address suffix
    tells the true one is counted over all pages, each page weighing in by its text. The prior is
    the host's mix of languages, smoothed towards its domain's and that towards the whole table's;
    a page does not count towards its own prior. Null evidence says nothing, a null text is empty.
    Columns named ``language`` or ``probability`` are replaced. Ties go to the first language.
    Both are null if the model knows no language.
    """
    count = len(model.languages)
    kept = [c for c in pages.columns if c not in ("language", "probability")]
    if not count:
        return pages.select(*kept, F.lit(None).cast("string").alias("language"), F.lit(None).cast("double").alias("probability"))
    evidence = {"declared": declared, "suffix": suffix, "host": host, "domain": domain}
    page = F.struct(F.struct(*kept).alias("row"), *(F.col(c).cast("string").alias(name) for name, c in evidence.items())).alias("page")
    rows = pages.select(page, F.col(text).alias("text"))
    schema = rows.select("page").schema.add("likelihoods", T.ArrayType(T.DoubleType()))
    scored = rows.mapInArrow(lambda b: _likelihoods(b, model, most_grams), schema)
    scored = cut_lineage(scored.select("page.*", "likelihoods", _posterior(F.col("likelihoods")).alias("own")))
    sums = F.array(*(F.coalesce(F.sum(F.col("own")[i]), F.lit(0.0)) for i in range(count)))
    every = scored.agg(sums.alias("every")).first()[0]
    whole = [(n + 1) / (sum(every) + count) for n in every]
    fused = scored
    for name in evidence:
        fused = fused.join(scored.where(F.col(name).isNotNull()).groupBy(name).agg(sums.alias(f"by_{name}")), name, "left")

    def told(name: str, i: int) -> Column:
        """How much likelier the value is in language i than it is overall."""
        of = F.col(f"by_{name}")
        total = F.aggregate(of, F.lit(0.0), lambda a, b: a + b)
        return F.coalesce(F.log((of[i] + smoothing * F.lit(whole[i])) / (total + smoothing) / F.lit(whole[i])), F.lit(0.0))

    def mix(name: str, i: int, above: Column) -> Column:
        of = F.col(f"by_{name}")
        total = F.aggregate(of, F.lit(0.0), lambda a, b: a + b)
        return F.coalesce((F.greatest(of[i] - F.col("own")[i], F.lit(0.0)) + smoothing * above) / (F.greatest(total - 1, F.lit(0.0)) + smoothing), above)

    prior = [F.log(mix("host", i, mix("domain", i, F.lit(whole[i])))) for i in range(count)]
    logs = F.array(*(F.col("likelihoods")[i] + told("declared", i) + told("suffix", i) + prior[i] for i in range(count)))
    result = fused.select("row", _posterior(logs).alias("chances")).withColumn("probability", F.array_max("chances"))
    names = F.array(*map(F.lit, model.languages))
    return result.select(*(F.col("row")[c].alias(c) for c in kept), names[F.array_position("chances", F.col("probability")).cast("int") - 1].alias("language"), "probability")
