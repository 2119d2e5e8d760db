"""Document quality: logistic regression on hashed word n-grams, trained by FTRL.

Words and runs of punctuation are tokens; single tokens and pairs of neighbours are hashed
into a fixed table of weights. A document's score is the sparse dot product of its n-gram
shares with the weights, so scoring is one pass over the text with no shuffle.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.labelled import held_out, training_sample

TOKEN = re.compile(r"\w+|[^\w\s]+")
SLOTS = 1 << 18
# Shares of n-grams are small numbers; this brings a typical feature near one.
SCALE = 20.0
MAX_CACHED_TOKENS = 400_000
THRESHOLD = 0.7  # documents below it are rejected


class TokenHashes(dict):
    """Token to 32-bit hash, computed once per distinct token."""

    def __missing__(self, token: str) -> int:
        found = zlib.crc32(token.encode("utf-8", "surrogatepass"))
        if len(self) < MAX_CACHED_TOKENS:
            self[token] = found
        return found


def ngram_slots(text: str, hashes: TokenHashes) -> np.ndarray:
    """Slots of all single tokens and neighbouring pairs of a text, repeats included.

    All pairs of twice the same token share one slot: stuttering is a sign in any language.
    """
    tokens = TOKEN.findall(text)
    one = np.fromiter(map(hashes.__getitem__, tokens), np.uint32, len(tokens))
    two = (one[:-1] * np.uint32(0x9E3779B1)) ^ (one[1:] * np.uint32(0x85EBCA6B) + np.uint32(1))
    two[one[:-1] == one[1:]] = 0
    return np.concatenate([one, two ^ (two >> np.uint32(15))]) % np.uint32(SLOTS)


@dataclass
class QualityModel:
    """Weights by slot and the intercept, which alone scores an empty text."""

    weights: np.ndarray
    intercept: float

    def scores(self, texts: list[str], hashes: TokenHashes) -> np.ndarray:
        logits = np.full(len(texts), self.intercept)
        for i, text in enumerate(texts):
            slots = ngram_slots(text, hashes)
            if len(slots):
                logits[i] += SCALE * self.weights[slots].mean(dtype=np.float64)
        return 1.0 / (1.0 + np.exp(-np.clip(logits, -35, 35)))


def fit(
    texts: list[str],
    labels: list[int],
    epochs: int = 3,
    alpha: float = 0.5,
    beta: float = 1.0,
    l1: float = 0.02,
    l2: float = 0.1,
) -> QualityModel:
    """Follow-the-regularised-leader: per-slot learning rates, L1 keeps rare n-grams at zero.

    With no rows the model is neutral and scores every text 0.5.
    """
    z, n = np.zeros(SLOTS + 1), np.zeros(SLOTS + 1)  # the last entry is the intercept
    hashes = TokenHashes()
    rows = []
    for text in texts:
        slots, counts = np.unique(ngram_slots(text, hashes), return_counts=True)
        values = SCALE * counts / max(1, counts.sum())
        rows.append((np.append(slots.astype(np.int64), SLOTS), np.append(values, 1.0)))

    def leader(at: np.ndarray | slice) -> np.ndarray:
        zs, shrink = z[at], np.full_like(z[at], l1)
        if isinstance(at, np.ndarray):
            shrink[-1] = 0.0
        return np.where(
            np.abs(zs) <= shrink, 0.0, -(zs - np.sign(zs) * shrink) / ((beta + np.sqrt(n[at])) / alpha + l2)
        )

    order = np.random.default_rng(7)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            at, x = rows[i]
            w = leader(at)
            p = 1.0 / (1.0 + np.exp(-np.clip(w @ x, -35, 35)))
            g = (p - labels[i]) * x
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) * alpha**-1 * w
            n[at] += g * g
    intercept = float(-z[SLOTS] / ((beta + np.sqrt(n[SLOTS])) / alpha + l2))
    return QualityModel(leader(slice(0, SLOTS)).astype(np.float32), intercept)


def train(documents: DataFrame, labels: DataFrame, max_rows: int = 3000) -> QualityModel:
    """Fit on at most ``max_rows`` labelled documents outside the held-out part."""
    sample = training_sample(documents, labels, "quality", max_rows)
    return fit(sample["text"].tolist(), sample["label"].tolist())


def score(documents: DataFrame, model: QualityModel) -> DataFrame:
    """All columns of ``documents`` plus ``quality_score``; a null text scores as an empty one."""

    @F.pandas_udf("double")
    def scores(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = TokenHashes()
        for batch in texts:
            yield pd.Series(model.scores(batch.tolist(), known))

    return documents.withColumn("quality_score", scores(F.coalesce("text", F.lit(""))))


def keep_good(documents: DataFrame, model: QualityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score ``threshold`` or more, with their own columns only."""
    rows = documents.select(F.struct("*").alias("row"), "text")
    return score(rows, model).where(F.col("quality_score") >= threshold).select("row.*")


def score_quality(spark: SparkSession, source_dir: str, threshold: float = THRESHOLD) -> DataFrame:
    """Quality of every document, from its whole text only.

    Returns ``doc_id``, ``held_out`` (true where labels were not used for fitting), ``score``
    (0 to 1, higher is better) and ``predicted`` (1 from ``threshold`` on). Repeated rows are
    scored each; an empty table gives no rows.
    """
    documents = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    model = train(documents, spark.read.parquet(f"{source_dir}/labels.parquet"))
    return score(documents, model).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= threshold).cast("int").alias("predicted"),
    )
