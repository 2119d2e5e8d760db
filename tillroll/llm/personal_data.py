"""Personal data in texts: exact patterns, and a conditional random field over word shapes.

E-mail and network addresses, payment cards and phone numbers have fixed forms and are found
by pattern. Names, postal addresses, account numbers and secrets are found by a linear-chain
field that looks at the shape of each word and its neighbours, trained on a small labelled
table. It reads every word of a text; what a word adds to the scores of itself and of its
neighbours is looked up in a table.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import crf
from tillroll.llm.labelled_phrases import GIVEN_NAMES, KINDS, labelled_phrases

PATTERN_KINDS = ("email", "ip", "card", "phone")
# What an address may have before and after its at sign.
LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match never starts within a number: if it fails at the first digit, it fails at the others.
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

MAX_CACHED_WORDS = 300_000
MAX_CHARACTERS = 1 << 20  # texts are read together up to this length
WORD = re.compile(r"\S+")
TRIM = ".,;:!?()[]"
SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])


def emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        found = DOMAIN.match(text, at) if start < at else None
        if found:
            free = found.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """E-mail addresses, IP addresses, cards and phone numbers, by kind and then by position."""
    spans = [("email", *span) for span in emails(text)]
    for m in IP.finditer(text):
        if all(len(n.lstrip("0")) <= 3 and int(n.lstrip("0") or 0) <= 255 for n in m[0].split(".")):
            spans.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append(("card", *m.span()))
    for m in PHONE.finditer(text):
        if 8 <= sum(c.isdecimal() for c in m[0]) <= 15:
            spans.append(("phone", *m.span()))
    return spans


def shape(word: str) -> str:
    """The word's form: letters as X and x, digits as d, repeats written once."""
    if word.isalpha():
        if word.islower():
            return "x"
        if word[1:].islower() and word[0].isupper():
            return "Xx"
    coded = "".join("X" if c.isupper() else "x" if c.isalpha() else "d" if c.isdecimal() else c for c in word[:60])
    return re.sub(r"(.)\1+", r"\1", coded)[:12]


def mix(name: str) -> str:
    """Whether a word has letters, digits or both, and its length."""
    digits = 0 if name.isalpha() else sum(map(str.isdecimal, name))
    mixed = "mixed" if 0 < digits < len(name) else "digits" if digits else "letters"
    return f"{mixed} long" if len(name) > 13 else f"{mixed} medium" if len(name) > 6 else f"{mixed} short"


def key(name: str) -> str:
    return name.split("=")[0] if "=" in name else ""


def word_parts(word: str) -> tuple[list[str], list[str], list[str], list[str]]:
    """What a word tells about itself, the word after it, the second word after it, and the word before it."""
    bare = word.strip(TRIM)
    form, name = shape(bare), bare.lower()
    given = name in GIVEN_NAMES and form[:1] == "X"
    ends = word[-1:] if word[-1:] in TRIM else ""
    own = ["bias", f"shape {form}", mix(name), f"first {form[:1]}", f"key {key(name)}", f"given {given}"]
    return (
        own,
        [f"before {name}", f"before is {form}", f"before {name} {ends}", f"before is given {given} {ends}"],
        [f"second before {name}"],
        [f"after is {form}", f"after {name}"],
    )


def word_features(words: list[str]) -> list[list[str]]:
    """Shape, length and mix of characters of each word, with its neighbours' words and shapes."""
    parts = [word_parts(w) for w in ("", "", *words, "")]
    return [parts[i][0] + parts[i - 1][1] + parts[i - 2][2] + parts[i + 1][3] for i in range(2, len(parts) - 1)]


class WordScores(dict):
    """Word to its row in a table of what it adds to the label scores around it.

    Words that differ only in what the model never saw share a row, so the table stays small.
    """

    def __init__(self, model: crf.Crf):
        self.model = model
        self.rows: dict[tuple[str, ...], int] = {}
        self.table = np.zeros((0, 4, len(model.steps)))
        self.names = GIVEN_NAMES.union(*({f.removeprefix(p) for f in model.rows if f.startswith(p)} for p in ("before ", "second before ", "after ")))

    def __missing__(self, word: str) -> int:
        bare = word.strip(TRIM)
        form, name = shape(bare), bare.lower()
        alike = (
            name if name in self.names else "",
            form if f"shape {form}" in self.model.rows else form[:1] if f"first {form[:1]}" in self.model.rows else "?",
            f"shape {form}" in self.model.rows,
            mix(name),
            key(name) if f"key {key(name)}" in self.model.rows else "?",
            word[-1:] if word[-1:] in TRIM else "",
        )
        row = self.rows.get(alike)
        if row is None:
            row = self.rows[alike] = len(self.rows)
            if row >= len(self.table):
                self.table = np.concatenate([self.table, np.zeros((row + 1024, *self.table.shape[1:]))])
            self.table[row] = [self.model.scores([part])[0] for part in word_parts(word)]
        if len(self) < MAX_CACHED_WORDS:
            self[word] = row
        return row

    def of(self, words: list[str]) -> np.ndarray:
        """Label scores of each word but the first two and the last."""
        rows = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        own, before, second, after = (np.ascontiguousarray(part) for part in self.table.transpose(1, 0, 2))
        return own[rows[2:-1]] + before[rows[1:-2]] + second[rows[:-3]] + after[rows[3:]]


@cache
def default_model() -> crf.Crf:
    return train(labelled_phrases())


def train(phrases: list[tuple[list[str], list[int]]]) -> crf.Crf:
    """Fit on phrases given as words and labels (0, or the place of the kind in ``KINDS`` from 1)."""
    return crf.train([word_features(["", *words, ""]) for words, _ in phrases], [[0, *labels, 0] for _, labels in phrases], len(KINDS) + 1, epochs=12)


def read_together(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Ranges of texts of at most ``MAX_CHARACTERS`` in all, or of one longer text."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > MAX_CHARACTERS:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def word_labels(texts: list[str], known: WordScores) -> Iterator[np.ndarray]:
    """The label of each word of each text."""
    for start, end in read_together(texts):
        # Empty words keep the texts apart.
        words, ends = ["", "", ""], []
        for text in texts[start:end]:
            words += text.split()
            ends.append(len(words) - 2)
            words += ("", "", "")
        labels = known.model.decode_mostly_first(known.of(words))
        at = 1
        for to in ends:
            yield labels[at:to]
            at = to + 3


def field_spans(texts: list[str], known: WordScores) -> list[list[tuple[str, int, int]]]:
    """Names, postal addresses, accounts and secrets in each text, in order."""
    found: list[list[tuple[str, int, int]]] = [[] for _ in texts]
    for i, labels in enumerate(word_labels(texts, known)):
        if not labels.any():
            continue
        previous = 0
        for match, label in zip(WORD.finditer(texts[i]), labels.tolist()):
            if not label:
                previous = 0
                continue
            (start, end), word = match.span(), match[0]
            start += len(word) - len(word.lstrip(TRIM))
            end -= len(word) - len(word.rstrip(TRIM))
            if start < end:
                if label == previous and label < 3:  # names and addresses run over several words
                    found[i][-1] = (*found[i][-1][:2], end)
                else:
                    found[i].append((KINDS[label - 1], start, end))
            previous = label if start < end else 0
    # Names of people and places have a capital letter.
    proper = KINDS[:2]
    return [
        [(k, a, b) for k, a, b in own if k not in proper or any(map(str.isupper, text[a:b]))]
        for text, own in zip(texts, found)
    ]


def all_spans(texts: list[str], known: WordScores) -> list[list[tuple[str, int, int]]]:
    """Pattern spans of each text, then those of the field that overlap none of them."""
    result = []
    for text, more in zip(texts, field_spans(texts, known)):
        spans = pattern_spans(text)
        free = [m for m in more if all(m[2] <= start or end <= m[1] for _, start, end in spans)]
        result.append(spans + sorted(free, key=lambda s: (KINDS.index(s[0]), s[1])))
    return result


def find(documents: DataFrame, model: crf.Crf | None = None) -> DataFrame:
    """``doc_id`` and ``spans`` of every document: kind, start and end (exclusive) in characters.

    Pattern kinds come first, in the order of ``PATTERN_KINDS``, then those of the field; each
    kind in order of position. A null or empty text has no spans; repeated rows are read each.
    """
    model = model or default_model()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordScores(model)
        for batch in batches:
            spans = all_spans(batch.column("text").to_pylist(), known)
            rows = [[{"kind": k, "start": a, "end": b} for k, a, b in own] for own in spans]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.list_(SPAN))], ["doc_id", "spans"])

    texts = documents.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(run, "doc_id bigint, spans array<struct<kind: string, start: bigint, end: bigint>>")


def redact(documents: DataFrame, model: crf.Crf | None = None) -> DataFrame:
    """``doc_id`` and ``text`` with every span replaced by its kind in angle brackets."""
    model = model or default_model()

    @F.pandas_udf("string")
    def cleaned(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = WordScores(model)
        for batch in batches:
            texts = batch.tolist()
            out = []
            for text, spans in zip(texts, all_spans(texts, known)):
                at, parts = 0, []
                for kind, start, end in sorted(spans, key=lambda s: s[1:]):
                    if start >= at:
                        parts += [text[at:start], f"<{kind}>"]
                    at = max(at, end)
                out.append("".join([*parts, text[at:]]))
            yield pd.Series(out, dtype=object)

    return documents.withColumn("text", cleaned(F.coalesce("text", F.lit(""))))


def joined(spans: Column) -> Column:
    """Spans as ``kind:start:end``, separated by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def counted(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")


def find_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document.

    Returns ``doc_id``, the number of spans of each pattern kind (``n_email``, ``n_ip``,
    ``n_card``, ``n_phone``), ``base_sha256`` (checksum of those spans) and ``spans``, all
    spans as ``kind:start:end`` separated by commas.
    """
    found = find(spark.read.parquet(f"{source_dir}/documents.parquet"))
    base = F.filter("spans", lambda s: s["kind"].isin(*PATTERN_KINDS))
    counts = [counted(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
