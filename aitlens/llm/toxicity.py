"""Toxicity scores from confirmed toxic texts and unlabelled ones (non-negative PU learning).

Confirmed toxic texts are few, and nobody confirms harmless ones: the rest of the corpus is a blend that
holds toxic texts too. The classifier is trained on that pair. With ``prior`` as the share of toxic texts
in the corpus, the loss on harmless texts is the loss of the unlabelled ones taken as harmless, less
``prior`` times the same loss of the toxic ones; where this estimate would turn negative, which only
overfitting can cause, it is held at zero and the step that caused it is undone.

A text is described by its words and by the first 4 to 7 bytes of each word, so that inflected forms of one
stem count together. Spark counts in how many sampled texts each description occurs; those that are clearly
more frequent in toxic texts become the inputs of a logistic model, fitted with numpy on bounded samples.

Defined results: NULL and empty texts get the score of a text without any telling word; without confirmed
toxic texts every score is 0. Repeated rows score alike.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aitlens.llm.columns import append, fold, sampled
from aitlens.llm.textbytes import RangeHash, blocks, lower_case, word_spans
from aitlens.session import materialize

PREFIXES = (4, 5, 6, 7)


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words and word beginnings of lower-case texts, and the row of each."""
    starts, ends = word_spans(data)
    rows = np.searchsorted(offsets, starts, "right") - 1
    hashes = RangeHash(data)
    found, owners = [hashes.ranges(starts, ends)], [rows]
    for size in PREFIXES:
        longer = ends - starts > size
        found.append(hashes.ranges(starts[longer], starts[longer] + size) + np.uint64(size))
        owners.append(rows[longer])
    return np.concatenate(found).view(np.int64), np.concatenate(owners)


@dataclass
class ToxicityModel:
    """A logistic model over the presence of ``features`` (sorted hashes)."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, column: pa.Array) -> np.ndarray:
        """Probability of being toxic for every text of a column."""
        out = np.full(len(column), self.bias)
        if not len(self.features):
            return np.zeros(len(column)) if self.bias == -np.inf else 1 / (1 + np.exp(-out))
        maybe = np.zeros(1 << 20, bool)
        maybe[self.features & 0xFFFFF] = True
        for first, _, data, offsets in blocks(lower_case(column)):
            found, rows = _features(data, offsets)
            likely = maybe[found & 0xFFFFF]
            found, rows = found[likely], rows[likely]
            place = np.minimum(np.searchsorted(self.features, found), len(self.features) - 1)
            hit = self.features[place] == found
            pairs = np.unique(rows[hit] * len(self.features) + place[hit])
            np.add.at(out, first + pairs // len(self.features), self.weights[pairs % len(self.features)])
        return 1 / (1 + np.exp(-np.clip(out, -60, 60)))


def fit_non_negative(toxic: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 600,
                     rate: float = 0.05, decay: float = 3e-5) -> tuple[np.ndarray, float]:
    """Weights and bias of the logistic model with the least non-negative PU risk, by Adam on full batches.

    ``toxic`` and ``unlabelled`` are matrices of 0 and 1, one row per text.
    """
    weights = np.zeros(toxic.shape[1] + 1, np.float32)
    toxic, unlabelled = (np.column_stack([x, np.ones(len(x))]).astype(np.float32) for x in (toxic, unlabelled))
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        on_toxic, on_unlabelled = toxic @ weights, unlabelled @ weights
        p, u = 1 / (1 + np.exp(-on_toxic)), 1 / (1 + np.exp(-on_unlabelled))
        harmless = np.logaddexp(0, on_unlabelled).mean() - prior * np.logaddexp(0, on_toxic).mean()
        grad_harmless = unlabelled.T @ u / len(u) - prior * (toxic.T @ p) / len(p)
        grad = prior * (toxic.T @ (p - 1)) / len(p) + grad_harmless if harmless >= 0 else -grad_harmless
        grad = grad + decay * weights
        first, second = 0.9 * first + 0.1 * grad, 0.999 * second + 0.001 * grad * grad
        move = first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        weights = (weights - rate * move).astype(np.float32)
    return weights[:-1].astype(np.float64), float(weights[-1])


def train(docs: DataFrame, labels: DataFrame | None = None, toxic: str = "toxic", key: str = "doc_id", text: str = "text",
          prior: float | None = None, positives: int = 3000, unlabelled: int = 6000,
          features: int = 300) -> ToxicityModel:
    """Fit a model on about ``positives`` confirmed toxic texts (where ``toxic`` is 1) and ``unlabelled`` others.

    The unlabelled sample is drawn from all rows, whatever their label. ``prior`` is the share of toxic texts
    in the corpus; by default the share among the rows that carry a label. ``features`` bounds the inputs. ``labels``
    holds the labels by ``key`` where the texts do not carry them. Texts are only fetched for the sampled keys.
    """
    marked = docs.select(key, toxic) if labels is None else docs.select(key).join(labels.select(key, toxic), key, "left")
    total, labelled, confirmed = marked.select(F.count("*"), F.count(toxic), F.count(F.when(F.col(toxic) == 1, 1))).first()
    if not confirmed:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), -np.inf)
    prior = confirmed / labelled if prior is None else prior
    chosen = marked.select(key, F.explode(F.array(
        F.when((F.col(toxic) == 1) & sampled(key, F.lit(min(1.0, positives / confirmed))), 1),
        F.when(sampled(key, F.lit(min(1.0, unlabelled / total))), 0))).alias("confirmed")).where("confirmed is not null").distinct()
    # About ``positives + unlabelled`` rows, whatever the size of the corpus.
    parts = docs.select(key, F.col(text).alias("text")).join(F.broadcast(chosen), key).select("text", "confirmed")

    def describe(batches):
        for batch in batches:
            for first, end, data, offsets in blocks(lower_case(batch.column("text"))):
                found, rows = _features(data, offsets)
                found = found[np.argsort(rows, kind="stable")]
                lists = [np.unique(x) for x in np.split(found, np.cumsum(np.bincount(rows, minlength=end - first))[:-1])]
                yield pa.RecordBatch.from_arrays([batch.column("confirmed").slice(first, end - first),
                                                  pa.array(lists, pa.list_(pa.int64()))], ["confirmed", "found"])

    described = materialize(parts.mapInArrow(describe, "confirmed int, found array<long>").distinct())
    sizes = {r[0]: r[1] for r in described.groupBy("confirmed").count().collect()}
    counted = (described.select("confirmed", F.explode("found").alias("feature")).groupBy("feature")
               .agg(F.sum("confirmed").alias("toxic"), F.sum(1 - F.col("confirmed")).alias("other"))
               .withColumn("lift", F.col("toxic") / sizes[1] / ((F.col("other") + 1) / (sizes.get(0, 0) + 1)))
               .where((F.col("toxic") >= max(2, sizes[1] // 200)) & (F.col("lift") >= 3)))
    chosen = np.sort(counted.orderBy(F.desc(F.col("toxic") * F.log("lift")), "feature").limit(features)
                     .select("feature").toArrow().column(0).to_numpy())
    wanted = F.array_intersect("found", F.lit(chosen.tolist())) if len(chosen) else F.array().cast("array<long>")
    rows = described.select("confirmed", wanted.alias("found")).toArrow()
    matrix = np.zeros((rows.num_rows, len(chosen)), np.float32)
    for row, found in enumerate(rows.column("found").to_pylist()):
        matrix[row, np.searchsorted(chosen, found)] = 1
    is_toxic = rows.column("confirmed").to_numpy() == 1
    weights, bias = fit_non_negative(matrix[is_toxic], matrix[~is_toxic], prior)
    return ToxicityModel(chosen, weights, bias)


def score(docs: DataFrame, model: ToxicityModel, text: str = "text", threshold: float = 0.7,
          keep_text: bool = True) -> DataFrame:
    """Add ``score`` (0 to 1, higher: more likely toxic) and ``predicted`` (1 from ``threshold`` on)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        def compute(column: pa.Array) -> dict[str, object]:
            scores = shared.value.scores(column)
            return {"score": scores, "predicted": (scores >= threshold).astype(np.int32)}
        return compute

    return append(docs, text, "score double, predicted int", start, keep_text)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document; the labels of a third of them, held out, take no part in training."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    model = train(docs.where("not held_out"), labels)
    return score(docs, model, keep_text=False)
