"""Secrets in texts: exact patterns, and long random strings found by character Markov models.

Assignments to words like "password", access keys and long hexadecimal strings have fixed forms.
Other secrets are told from ordinary identifiers by the ratio of two likelihoods: one model
has learnt which characters follow each other in random strings, the other in identifiers,
paths and words. A string is a secret if the random model explains it far better.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.labelled_strings import labelled_strings

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
# The words an assignment can start with, in lower case: a text without any of them has none.
NAMES = ("passw", "secret", "token", "key")

# Strings the models judge: long enough, and not only lower-case letters or only digits.
LEAST = 16
STRING = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
PER_CHARACTER = 0.4  # how much likelier, as a logarithm, each character of a secret is at least
SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])


@dataclass
class MarkovModels:
    """For each character and the one before it: log-likelihood in random strings less that in identifiers."""

    ratios: np.ndarray

    def score(self, string: str) -> float:
        """Mean log-likelihood ratio of a character; above 0 the string looks random."""
        codes = coded(string)
        return float(self.ratios[codes[:-1], codes[1:]].mean())


def coded(string: str) -> np.ndarray:
    """Places in the alphabet, after a mark for the start of the string."""
    return np.array([len(ALPHABET), *map(ALPHABET.index, string)])


def train(strings: list[str], is_random: list[int], smoothing: float = 0.5) -> MarkovModels:
    """Fit both models on strings labelled 1 (random) or 0 (ordinary)."""
    size = len(ALPHABET)
    counts = np.full((2, size + 1, size), smoothing)
    for string, label in zip(strings, is_random):
        codes = coded(string)
        np.add.at(counts[label], (codes[:-1], codes[1:]), 1)
    likelihood = np.log(counts / counts.sum(axis=2, keepdims=True))
    return MarkovModels(likelihood[1] - likelihood[0])


@cache
def default_models() -> MarkovModels:
    return train(*labelled_strings())


def pattern_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Assignments, access keys and hexadecimal strings, by kind and then by position."""
    lower = text.lower()
    if any(name in lower for name in NAMES):
        for m in ASSIGN.finditer(text):
            if m.end() - m.start(1) >= 8:
                yield "assign", *m.span()
    if "AKIA" in text:
        for m in ACCESS.finditer(text):
            if m.end() - m.start() >= 16:
                yield "access", *m.span()
    for m in HEX.finditer(text):
        yield "hex", *m.span()


def random_spans(text: str, models: MarkovModels) -> Iterator[tuple[str, int, int]]:
    for m in STRING.finditer(text):
        string = m[0].rstrip("=")
        plain = string.isdigit() or string.isalpha() and string[1:].islower()
        if len(string) >= LEAST and not plain and models.score(string) >= PER_CHARACTER:
            yield "random", *m.span()


def spans_of(text: str, models: MarkovModels) -> list[tuple[str, int, int]]:
    """All pattern spans, and random strings that overlap none of them, in order of position."""
    spans = sorted(pattern_spans(text), key=lambda s: (s[1], KINDS.index(s[0])))
    starts, ends = [s for _, s, _ in spans], [0, *accumulate((e for *_, e in spans), max)]
    free = [s for s in random_spans(text, models) if ends[bisect_left(starts, s[2])] <= s[1]]
    return sorted(spans + free, key=lambda s: (s[1], KINDS.index(s[0]))) if free else spans


def find(documents: DataFrame, models: MarkovModels | None = None) -> DataFrame:
    """``doc_id`` and ``spans`` of every document: kind, start and end (exclusive) in characters.

    Spans are in order of position. A null or empty text has none; repeated rows are read each.
    """
    models = models or default_models()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [[{"kind": k, "start": a, "end": b} for k, a, b in spans_of(text, models)] for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.list_(SPAN))], ["doc_id", "spans"])

    texts = documents.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(run, "doc_id bigint, spans array<struct<kind: string, start: bigint, end: bigint>>")


def joined(spans: Column) -> Column:
    """Spans as ``kind:start:end``, separated by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def counted(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")


def find_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in every document.

    Returns ``doc_id``, the number of spans of each pattern kind (``n_assign``, ``n_access``,
    ``n_hex``), ``base_sha256`` (checksum of those spans) and ``spans``, all spans as
    ``kind:start:end`` separated by commas.
    """
    found = find(spark.read.parquet(f"{source_dir}/documents.parquet"))
    base = F.filter("spans", lambda s: s["kind"].isin(*PATTERN_KINDS))
    counts = [counted(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
