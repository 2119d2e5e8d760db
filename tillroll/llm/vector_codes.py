"""Compress embeddings to a few bytes each: every part of a vector becomes the number of a codebook entry.

Codebooks are refined in rounds over the whole table. All arithmetic is on whole numbers, so
the codes do not depend on how Spark divides the rows. The nearest entry is found after an
integer Walsh-Hadamard transform, which multiplies all squared distances by the same factor:
squared differences are added in order of sequency (number of sign changes), and an entry is
out as soon as its sum exceeds the whole distance of a likely one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.skew import join_groups
from tillroll.llm.tables import saved
from tillroll.llm.vectors import comparable, whole_components

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
LARGEST = 1 << 24  # of a component times the scale; sums of squares then fit 64 bits
ROWS_AT_ONCE = 128


def transformed(vectors: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of the zero-padded rows, columns in order of sequency.

    Squared distances between rows become the padded length times what they were.
    """
    length = 1 << max(vectors.shape[1] - 1, 0).bit_length()
    result = np.zeros((len(vectors), length), vectors.dtype)
    result[:, : vectors.shape[1]] = vectors
    signs = np.ones((1, 1), np.int8)
    step = 1
    while step < length:
        pairs = result.reshape(len(vectors), -1, 2, step)
        low, high = pairs[:, :, 0], pairs[:, :, 1]
        result = np.stack([low + high, low - high], axis=2).reshape(len(vectors), length)
        signs = np.block([[signs, signs], [signs, -signs]])
        step *= 2
    changes = (signs[:, 1:] != signs[:, :-1]).sum(axis=1)
    return result[:, np.argsort(changes)]


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each point, the first one of equals, and its squared distance.

    Both are transformed rows; the distances are those of the transformed rows, too.
    """
    length = points.shape[1]
    found, distance = np.zeros(len(points), np.int64), np.zeros(len(points), np.int64)
    largest = max(int(np.abs(points).max(initial=0)), int(np.abs(entries).max(initial=0)))
    kind = np.int32 if length * (2 * largest) ** 2 < 1 << 31 else np.int64
    columns, by_entry = entries.T.astype(kind), entries.astype(kind)
    for at in range(0, len(points), ROWS_AT_ONCE):
        rows = points[at : at + ROWS_AT_ONCE].astype(kind)
        sums, difference = np.zeros((2, len(rows), len(entries)), kind)
        done = 0
        while done < length:
            for j in range(done, done + max(length // 4, 1)):
                np.subtract(rows[:, j, None], columns[j], out=difference)
                np.multiply(difference, difference, out=difference)
                sums += difference
            done += max(length // 4, 1)
            likely = sums.argmin(axis=1)
            whole = ((rows - by_entry[likely]) ** 2).sum(axis=1, dtype=kind)
            is_open = sums <= whole[:, None]
            if np.count_nonzero(is_open) * 16 < is_open.size:
                break
        # The few entries left are followed one by one; each point keeps its likely one.
        point, entry = np.nonzero(is_open)
        left = sums[is_open]
        for j in range(done, length):
            left += (rows[point, j] - by_entry[entry, j]) ** 2
            stays = left <= whole[point]
            point, entry, left = point[stays], entry[stays], left[stays]
        order = np.lexsort((entry, left, point))
        first = order[np.searchsorted(point[order], np.arange(len(rows)))]
        found[at : at + len(rows)], distance[at : at + len(rows)] = entry[first], left[first]
    return found, distance


def assigned(vectors: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entry of each part of each vector, and the squared distances summed over the parts."""
    codes, errors = np.zeros((len(vectors), len(codebooks)), np.int64), np.zeros(len(vectors), np.int64)
    for part, (own, entries) in enumerate(zip(np.split(vectors, len(codebooks), axis=1), codebooks)):
        entries = transformed(entries)
        codes[:, part], distance = nearest(transformed(own), entries)
        errors += distance // entries.shape[1]
    return codes, errors


def refined(rows: DataFrame, codebooks: np.ndarray, scale: int) -> np.ndarray:
    """Each entry replaced by the mean of the parts nearest to it, rounded down; unused ones stay.

    Every task adds up its own rows first, so what is shuffled does not depend on how many rows
    there are or how many of them are equal.
    """
    parts, entries, width = codebooks.shape
    names = [f"sum{i}" for i in range(width)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            vectors = whole_components(batch.column(0), scale, LARGEST)
            codes, _ = assigned(vectors, codebooks)
            for part, own in enumerate(np.split(vectors, parts, axis=1)):
                np.add.at(sums[part], codes[:, part], np.insert(own, width, 1, axis=1))
        flat = sums.reshape(-1, width + 1)
        used = np.flatnonzero(flat[:, -1])
        yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, flat[used].T)], ["slot", *names, "n"])

    schema = ", ".join(f"{name} bigint" for name in ("slot", *names, "n"))
    totals = rows.select("embedding").mapInArrow(run, schema).groupBy("slot").agg(*(F.sum(c).alias(c) for c in (*names, "n")))
    result = codebooks.reshape(-1, width).copy()
    for slot, *total, n in totals.collect():  # one row for each entry in use
        result[slot] = [t // n for t in total]
    return result.reshape(codebooks.shape)


def train(rows: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE) -> np.ndarray:
    """Codebooks for the comparable ``rows``, as an array by part, entry and component.

    They start as the parts of the rows with the smallest ids, one entry for each of up to
    ``entries`` rows, and are refined over all rows in each round.
    """
    first = rows.select("vec_id", "embedding").orderBy("vec_id", "embedding").limit(entries).toArrow()
    vectors = whole_components(first.column("embedding").combine_chunks(), scale, LARGEST)
    if vectors.shape[1] % parts:
        raise ValueError(f"vectors of {vectors.shape[1]} components cannot be cut into {parts} equal parts")
    codebooks = np.stack(np.split(vectors, parts, axis=1))
    for _ in range(rounds):
        codebooks = refined(rows, codebooks, scale)
    return codebooks


def encode(rows: DataFrame, codebooks: np.ndarray, scale: int = SCALE) -> DataFrame:
    """``vec_id``, ``label``, ``codes`` (entry of each part) and ``error`` (squared distance) of each row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, errors = assigned(whole_components(batch.column("embedding"), scale, LARGEST), codebooks)
            columns = [batch.column("vec_id"), batch.column("label"), pa.array(list(codes), pa.list_(pa.int64())), pa.array(errors)]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "codes", "error"])

    rows = rows.select("vec_id", "label", "embedding")
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema[:2])
    return rows.mapInArrow(run, f"{kinds}, codes array<bigint>, error bigint")


def decode(codes: np.ndarray, codebooks: np.ndarray, scale: int = SCALE) -> np.ndarray:
    """The vectors that rows of codes stand for, in the units of the original components."""
    return np.concatenate([entries[codes[:, part]] for part, entries in enumerate(codebooks)], axis=1) / scale


def compress_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Codes of all usable rows of the table ``embeddings``.

    Returns ``vec_id``, ``code`` (two hexadecimal digits for each part), ``error``,
    ``label_error`` (errors summed over the rows of the same label, null being one too) and
    ``codebooks_sha256`` (checksum of all entries). Repeated rows are coded each; rows without
    a usable vector are left out, and an empty table has no codes.
    """
    rows = comparable(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
    if rows.isEmpty():
        return spark.createDataFrame([], "vec_id bigint, code string, error bigint, label_error bigint, codebooks_sha256 string")
    codebooks = train(rows)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    # A struct equals another one when both hold null, so rows without a label meet, too.
    coded = saved(encode(rows, codebooks)).withColumn("of", F.struct("label"))
    totals = coded.groupBy("of").agg(F.sum("error").alias("label_error"))
    code = F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    return join_groups(coded, totals, "of").select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
