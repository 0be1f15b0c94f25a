"""Score documents for toxicity from confirmed toxic examples and unlabelled text.

A linear model over words and word beginnings is trained with the non-negative
positive-unlabelled risk of Kiryo et al. (2017): the risk of calling unlabelled
text toxic is corrected by the share of toxic text that it must contain, and
the corrected part may not fall below zero, which keeps the model from
memorising the unlabelled sample.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from costscope.llm.decontamination import words_of

POSITIVES = 4_000      # most confirmed toxic documents that a model is trained on
UNLABELLED = 12_000    # most unlabelled documents
FEATURES = 1 << 20
BEGINNINGS = (4, 5, 6, 7, 8)   # bytes
LEAST = 5              # toxic documents that a feature with a weight occurs in, whatever the size of the sample
STEPS = 400
RATE = 0.05


def _features(text: str | None, known: dict[bytes, list[int]]) -> np.ndarray:
    """Hashed features of a text: its distinct words and the beginning of each."""
    out: list[int] = []
    for word in set(words_of((text or "").lower().encode())):
        features = known.get(word)
        if features is None:
            parts = [word, *(b"^" + word[:size] for size in BEGINNINGS if len(word) > size)]
            features = [xxh3_64_intdigest(part) % FEATURES for part in parts]
            if len(known) < 200_000:
                known[word] = features
        out += features
    return np.array(out, np.int32)


def _counts(documents: list[np.ndarray]) -> np.ndarray:
    """How often each feature occurs, added up over a few documents at a time."""
    counts = np.zeros(FEATURES, np.int64)
    for i in range(0, len(documents), 256):
        counts += np.bincount(np.concatenate(documents[i:i + 256]), minlength=FEATURES)
    return counts


def train(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float) -> tuple[np.ndarray, float]:
    """Weights per feature and the bias, by full-batch Adam on the corrected risk.

    Only features that are clearly more or less frequent in toxic text than in
    unlabelled text get a weight.
    """
    weights = np.zeros(FEATURES, np.float32)
    bias = float(np.log(prior / (1 - prior)))
    if not toxic or not unlabelled:
        return weights, bias
    in_toxic, in_rest = _counts(toxic), _counts(unlabelled)
    expected = in_rest * (len(toxic) / len(unlabelled))
    informative = (in_toxic >= LEAST) & (in_toxic - expected > 4 * np.sqrt(expected + 1))
    chosen = np.flatnonzero(informative)
    if not len(chosen):
        return weights, bias
    documents = [features[informative[features]] for features in toxic + unlabelled]
    rows = np.repeat(np.arange(len(documents)), [len(features) for features in documents])
    columns = np.searchsorted(chosen, np.concatenate(documents))

    parameters = np.r_[np.zeros(len(chosen)), bias]
    first, second = np.zeros_like(parameters), np.zeros_like(parameters)
    positive = np.arange(len(documents)) < len(toxic)
    for step in range(1, STEPS + 1):
        margin = np.bincount(rows, parameters[columns], len(documents)) + parameters[-1]
        chance = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        # logistic loss: -log(chance) if toxic, -log(1 - chance) if not
        rest = np.logaddexp(0, margin)
        corrected = rest[~positive].mean() - prior * rest[positive].mean()
        slope = np.where(positive, -prior * chance / len(toxic), chance / len(unlabelled))
        if corrected < 0:
            slope = -slope
        else:
            slope = slope + np.where(positive, prior * (chance - 1) / len(toxic), 0)
        gradient = np.r_[np.bincount(columns, slope[rows], len(chosen)), slope.sum()]
        gradient[:-1] += 1e-5 * parameters[:-1]
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        parameters -= RATE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    weights[chosen] = parameters[:-1]
    return weights, float(parameters[-1])


def _sample(ids: DataFrame, size: int) -> DataFrame:
    """``size`` ids at most, chosen by hash."""
    return ids.select("doc_id").distinct().orderBy(F.xxhash64(F.lit(5), "doc_id"), "doc_id").limit(size)


def fit(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, float]:
    """Train on at most POSITIVES toxic and UNLABELLED other documents.

    ``labels`` has (doc_id, toxic); only its rows are learned from, and its
    share of toxic documents is the prior. Unlabelled text comes from ``docs``
    without regard to labels. Without toxic examples every document scores
    below one half.
    """
    known = labels.where("toxic is not null and doc_id is not null")
    share = known.agg(F.avg(F.expr("if(toxic = 1, 1.0, 0.0)"))).first()[0] or 0.0
    prior = min(max(float(share), 0.001), 0.4)
    positives = _sample(known.where("toxic = 1"), POSITIVES).withColumn("toxic", F.lit(True))
    chosen = positives.union(_sample(docs, UNLABELLED).withColumn("toxic", F.lit(False)))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache: dict[bytes, list[int]] = {}
        for batch in batches:
            features = [_features(text.as_py(), cache) for text in batch.column(1)]
            yield pa.RecordBatch.from_pydict({"toxic": batch.column(0), "features": pa.array(features, pa.list_(pa.int32()))})

    table = texts.mapInArrow(extract, "toxic boolean, features array<int>").toArrow()
    groups: dict[bool, list[np.ndarray]] = {True: [], False: []}
    for toxic, features in zip(table["toxic"].to_pylist(), table["features"]):
        groups[toxic].append(features.values.to_numpy())
    return train(groups[True], groups[False], prior)


def toxicity_score(docs: DataFrame, labels: DataFrame) -> Callable[[str], Column]:
    """A function that gives the score of a text column, from a model fitted to these tables."""
    weights, bias = fit(docs, labels)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        cache: dict[bytes, list[int]] = {}
        margins = [weights[_features(text, cache)].sum(dtype=np.float64) + bias for text in texts]
        return pd.Series(1 / (1 + np.exp(-np.clip(np.array(margins, float), -30, 30))))

    return score


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, score, predicted): the chance that a document is toxic, and 1 where it is at least one half.

    Only the text is scored; null and empty texts get the score of a text
    without any telling word. All rows are returned.
    """
    score = toxicity_score(docs, labels)
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), score("text").alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
