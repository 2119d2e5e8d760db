"""Toxicity: averaged subword embeddings under a linear softmax.

Each word is the mean of the embeddings of its character n-grams (and of itself), so a
misspelling shares most of its vectors with the word it hides. Short runs of words are
averaged and classified; a document is as toxic as its worst run, since one insult in a long
text is enough. Embeddings and softmax are trained together with numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.labelled import held_out, training_sample

BUCKETS = 1 << 17
RUN = 6  # words averaged together
GRAMS = (3, 4, 5)
MAX_CACHED_WORDS = 300_000
EDGE = "\x01"  # marks both ends of a word inside its n-grams
STRIP = ".,;:!?\"'()[]{}|"


def subwords(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all character n-grams of the words, and the word each belongs to.

    The whole word counts as one more n-gram, so no word is without a bucket.
    """
    marked = [EDGE + w.strip(STRIP) + EDGE for w in words]
    lengths = np.fromiter(map(len, marked), np.int64, len(marked))
    codes = np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    owner = np.repeat(np.arange(len(words)), lengths)
    ends = np.cumsum(lengths)
    left = np.repeat(ends, lengths) - np.arange(len(codes))  # characters up to the word's end
    buckets, owners = [], []
    rolling = np.zeros(len(codes), np.uint64)
    for size in range(1, max(GRAMS) + 1):
        reach = len(codes) - size + 1
        if reach <= 0:
            break
        rolling = rolling[:reach] * np.uint64(0x100000001B3) + codes[size - 1 :]
        if size in GRAMS:
            inside = left[:reach] >= size
            mixed = rolling[inside] * np.uint64(0x9E3779B97F4A7C15)
            buckets.append(mixed >> np.uint64(47))
            owners.append(owner[:reach][inside])
    powers = np.uint64(31) ** (np.arange(len(codes), dtype=np.uint64) - np.repeat(ends - lengths, lengths).astype(np.uint64))
    whole = np.add.reduceat(codes * powers, ends - lengths) * np.uint64(0xC2B2AE3D27D4EB4F)
    buckets.append(whole >> np.uint64(47))
    owners.append(np.arange(len(words)))
    return np.concatenate(buckets).astype(np.int64), np.concatenate(owners)


@dataclass
class ToxicityModel:
    """One number per bucket: its embedding's share in the softmax's log odds."""

    odds: np.ndarray
    bias: float
    slope: float
    offset: float

    def word_odds(self, words: list[str]) -> np.ndarray:
        buckets, owner = subwords(words)
        sums = np.bincount(owner, self.odds[buckets], len(words))
        return sums / np.bincount(owner, minlength=len(words))

    def run_odds(self, text: str, known: dict[str, float]) -> np.ndarray:
        """Log odds of the run that starts at each word; a short text is one run."""
        words = text.lower().split()
        if not words:
            return np.zeros(0)
        if new := list({w for w in words if w not in known}):
            if len(known) + len(new) > MAX_CACHED_WORDS:
                known.clear()
                new = list(set(words))
            known.update(zip(new, self.word_odds(new).tolist()))
        values = np.fromiter(map(known.__getitem__, words), np.float64, len(words))
        values = values[np.append(True, values[1:] != values[:-1])]  # a stuttered word counts once
        total = np.append(0.0, np.cumsum(values))
        length = min(RUN, len(values))
        return (total[length:] - total[:-length]) / RUN + self.bias

    def scores(self, texts: list[str], known: dict[str, float]) -> np.ndarray:
        worst = np.array([self.run_odds(t, known).max(initial=-20.0) for t in texts])
        return 1.0 / (1.0 + np.exp(-np.clip(self.slope * worst + self.offset, -35, 35)))


def pieces(starts: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the slices ``starts[i]:starts[i + 1]`` for all ids, and each one's row in ids."""
    lengths = starts[ids + 1] - starts[ids]
    row = np.repeat(np.arange(len(ids)), lengths)
    return np.arange(len(row)) + np.repeat(starts[ids] - np.cumsum(lengths) + lengths, lengths), row


def mixed(vectors: np.ndarray, weights: np.ndarray, groups: np.ndarray, count: int) -> np.ndarray:
    """Weighted sum of the vectors of each group."""
    return np.column_stack([np.bincount(groups, v * weights, count) for v in vectors.T])


def fit(texts: list[str], labels: list[int], dims: int = 8, epochs: int = 8, rate: float = 0.6) -> ToxicityModel:
    """Train embeddings and softmax on runs of words.

    Runs of clean documents are clean. In a toxic document only some runs are toxic, so after
    two passes over all of them each epoch keeps the runs that the model itself finds worst.
    Without examples of both classes the model scores every text alike.
    """
    rng = np.random.default_rng(11)
    number: dict[str, int] = {}
    words, starts, toxic, doc = [], [0], [], []
    for i, (text, label) in enumerate(zip(texts, labels)):
        found = [w for w, _ in groupby(text.lower().split())]
        runs = range(0, len(found), RUN)
        if not label and len(runs) > 40:  # clean documents give more than enough runs
            runs = rng.choice(len(runs), 40, replace=False) * RUN
        for a in runs:
            words += [number.setdefault(w, len(number)) for w in found[a : a + RUN]]
            starts.append(len(words))
            toxic.append(label)
            doc.append(i)
    toxic, doc, words, starts = np.array(toxic, int), np.array(doc), np.array(words), np.array(starts)
    if not len(toxic) or toxic.min() == toxic.max():
        return ToxicityModel(np.zeros(BUCKETS), 0.0, 0.0, 2.0 if toxic.any() else -2.0)
    buckets, owner = subwords(list(number))
    buckets = buckets[np.argsort(owner, kind="stable")]
    grams = np.bincount(owner)
    first = np.append(0, np.cumsum(grams))

    table = rng.normal(0, 0.1, (BUCKETS, dims))
    head, bias = rng.normal(0, 0.5, (dims, 2)), np.zeros(2)
    moved, moved_head = np.full(BUCKETS, 1e-4), 1e-4
    clean, dirty = np.flatnonzero(toxic == 0), np.flatnonzero(toxic == 1)
    for epoch in range(epochs):
        if epoch > 1:
            odds = (table @ (head[:, 1] - head[:, 0]))[buckets]
            odds = np.add.reduceat(odds, first[:-1]) / grams
            odds = np.add.reduceat(odds[words], starts[:-1]) / RUN + bias[1] - bias[0]
            best = pd.Series(odds[dirty]).groupby(doc[dirty]).transform("max").to_numpy()
            chosen = dirty[odds[dirty] >= np.minimum(best, 2.0)]
            hard = clean[np.argsort(-odds[clean])[: 2 * len(chosen)]]
            other = rng.choice(clean, min(len(clean), 4 * len(chosen)), replace=False)
            pool = np.concatenate([np.repeat(chosen, 2), hard, other])
        else:
            pool = np.concatenate([dirty, rng.choice(clean, min(len(clean), 2 * len(dirty)), replace=False)])
        pool = rng.permutation(pool)
        for a in range(0, len(pool), 256):
            part = pool[a : a + 256]
            at, run_of = pieces(starts, part)
            slot_at, word_of = pieces(first, words[at])
            slots, rows = buckets[slot_at], run_of[word_of]
            weights = 1.0 / (grams[words[at]][word_of] * RUN)
            used, where = np.unique(slots, return_inverse=True)
            mean = mixed(table[slots], weights, rows, len(part))
            logits = mean @ head + bias
            p = np.exp(logits - logits.max(axis=1, keepdims=True))
            p /= p.sum(axis=1, keepdims=True)
            p[np.arange(len(part)), toxic[part]] -= 1.0
            p /= len(part)
            total, up_head = mixed((p @ head.T)[rows], weights, where, len(used)), mean.T @ p
            moved[used] += (total**2).mean(axis=1)
            table[used] -= rate * total / np.sqrt(moved[used])[:, None]
            moved_head += float((up_head**2).mean())
            head -= 0.3 * rate * up_head / np.sqrt(moved_head)
            bias -= 0.3 * rate * p.sum(axis=0)

    model = ToxicityModel(table @ (head[:, 1] - head[:, 0]), float(bias[1] - bias[0]), 1.0, 0.0)
    known: dict[str, float] = {}
    worst = np.clip([model.run_odds(t, known).max(initial=-20.0) for t in texts], -20, 20)
    return calibrated(model, worst, np.array(labels, float))


def calibrated(model: ToxicityModel, worst: np.ndarray, labels: np.ndarray) -> ToxicityModel:
    """Turn the worst run's log odds into a document probability (logistic fit by Newton steps)."""
    x = np.column_stack([worst, np.ones(len(worst))])
    w = np.array([1.0, 0.0])
    for _ in range(30):
        p = 1.0 / (1.0 + np.exp(-np.clip(x @ w, -35, 35)))
        slope = x.T @ (p - labels) + 1e-2 * w
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2), slope)
        w = np.clip(w, -50, 50)
    model.slope, model.offset = max(float(w[0]), 0.0), float(w[1])
    return model


def train(documents: DataFrame, labels: DataFrame, max_rows: int = 5000) -> ToxicityModel:
    """Fit on at most ``max_rows`` labelled documents outside the held-out part."""
    sample = training_sample(documents, labels, "toxic", max_rows)
    return fit(sample["text"].tolist(), sample["label"].tolist())


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """All columns of ``documents`` plus ``toxicity``; a null text scores as an empty one."""

    @F.pandas_udf("double")
    def scores(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = {}
        for batch in texts:
            yield pd.Series(model.scores(batch.tolist(), known))

    return documents.withColumn("toxicity", scores(F.coalesce("text", F.lit(""))))


def score_toxicity(spark: SparkSession, source_dir: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity of every document, from its whole text only.

    Returns ``doc_id``, ``held_out`` (true where labels were not used for fitting), ``score``
    (0 to 1, higher is more toxic) and ``predicted`` (1 from ``threshold`` on). Repeated rows
    are scored each; an empty table gives no rows.
    """
    documents = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    model = train(documents, spark.read.parquet(f"{source_dir}/labels.parquet"))
    return score(documents, model).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= threshold).cast("int").alias("predicted"),
    )
