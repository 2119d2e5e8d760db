"""Pack tokenised documents into as few training sequences of fixed length as possible.

How pieces combine depends only on how many there are of each length, so the packing is
solved on that histogram (one count per possible length, however large the corpus): pairs and
single pieces that provably belong to some best packing are fixed first, after Martello and
Toth, and best fit packs what remains. Spark then numbers the pieces of each length and looks
up their places.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache
from itertools import chain
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm.tables import saved

LENGTH = 4096
END_OF_TEXT = 1
MAX_KNOWN_WORDS = 1_000_000
CHARACTERS_AT_ONCE = 1 << 22
WORDS_AT_ONCE = 10_000
PIECES_PER_TASK = 1_000_000
PIECE_SCHEMA = "doc_id bigint, copy bigint, piece int, start bigint, length bigint, ids binary"


@dataclass
class KnownWords:
    """A tokenizer and the ids of the words it has encoded, in a few flat arrays.

    The tokenizer ignores case and never joins characters across a space or line break, so each
    distinct word is encoded once. One table serves all tasks of a worker process.
    """

    encoder: Tokenizer
    words: pa.Array = field(default_factory=lambda: pa.array([], pa.large_string()))
    ids: np.ndarray = field(default_factory=lambda: np.zeros(0, "<u4"))
    starts: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int64))

    def places(self, words: pa.Array) -> np.ndarray:
        """Where each of the distinct words stands in the table; new ones are added."""
        places = pc.index_in(words, value_set=self.words)
        new = words.filter(pc.is_null(places))
        if not len(new):
            return places.to_numpy(zero_copy_only=False)
        if len(self.words) + len(new) > MAX_KNOWN_WORDS:  # start again with the words at hand
            self.words, self.ids, self.starts, new = self.words[:0], self.ids[:0], self.starts[:1], words
        ids, sizes = [self.ids], []
        # The tokenizer's own results take about a hundred times the memory of the ids, so few are held at once.
        for first in range(0, len(new), WORDS_AT_ONCE):
            some = new.slice(first, WORDS_AT_ONCE).to_pylist()
            encoded = [e.ids for e in self.encoder.encode_batch_fast(some, add_special_tokens=False)]
            ids.append(np.fromiter(chain.from_iterable(encoded), "<u4"))
            sizes += map(len, encoded)
        self.words = pa.concat_arrays([self.words, new])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])
        self.ids = np.concatenate(ids)
        return pc.index_in(words, value_set=self.words).to_numpy()

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts one after the other, and the number of tokens before each text."""
        split = pc.split_pattern(pa.array([lowered(t).replace("\n", " ") for t in texts], pa.large_string()), " ")
        words = split.flatten().dictionary_encode()
        places = self.places(words.dictionary)[words.indices.to_numpy()]
        sizes = (self.starts[1:] - self.starts[:-1])[places]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.arange(ends[-1]) + np.repeat(self.starts[places] - ends[:-1], sizes)]
        return ids, ends[split.offsets.to_numpy()]


@cache
def known_words(path: str) -> KnownWords:
    return KnownWords(Tokenizer.from_file(path))


def lowered(text: str) -> str:
    """The text in lower case where the tokenizer would read the same, so that more words are known."""
    plain = text.isascii() or is_normalized("NFC", text) and not any(c in text for c in ("\u0130", "\u03a3"))
    return text.lower() if plain and "<|" not in text else text


def runs_of_texts(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``CHARACTERS_AT_ONCE`` in all."""
    start = size = 0
    for i, text in enumerate(texts, 1):
        size += len(text)
        if size >= CHARACTERS_AT_ONCE or i == len(texts):
            yield start, i
            start, size = i, 0


def tokenised(documents: DataFrame, tokenizer_file: str | None = None, length: int = LENGTH) -> DataFrame:
    """The documents' tokens in pieces of at most ``length``.

    Returns ``doc_id``, ``copy``, ``piece`` (from 0), ``start`` (tokens of the document before
    it), ``length`` and ``ids`` (little-endian 32-bit numbers). Rows that repeat a document are
    packed each; ``copy`` tells them apart. Each document ends with an end-of-text token; a null
    or empty text is that token alone. Only documents longer than a sequence are cut.
    ``tokenizer_file`` defaults to the lower-case word vocabulary in the folder that
    TOKENIZER_DIR names.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for first, last in runs_of_texts(texts):
                ids, before = known_words(path).encode(texts[first:last])
                ids = np.insert(ids, before[1:], END_OF_TEXT)
                before = before + np.arange(len(before))
                sizes = np.diff(before)
                pieces = -(-sizes // length)
                own = np.repeat(np.arange(len(sizes)), pieces)
                piece = np.arange(len(own)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                starts = before[own] + piece * length
                ends = pa.array(np.append(starts, len(ids)) * 4, pa.int64())
                columns = {
                    "doc_id": batch.column("doc_id")[first:last].take(pa.array(own)),
                    "copy": batch.column("copy")[first:last].take(pa.array(own)),
                    "piece": pa.array(piece, pa.int32()),
                    "start": pa.array(piece * length),
                    "length": pa.array(np.minimum(length, sizes[own] - piece * length)),
                    "ids": pa.Array.from_buffers(pa.large_binary(), len(own), [None, ends.buffers()[1], pa.py_buffer(ids.astype("<u4"))]).cast(pa.binary()),
                }
                yield pa.RecordBatch.from_pydict(columns)

    texts = documents.select(F.col("doc_id").cast("bigint"), F.monotonically_increasing_id().alias("copy"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(run, PIECE_SCHEMA)


def reduced(counts: np.ndarray, room: int) -> list[tuple[dict[int, int], int]]:
    """Fix sequences that some best packing contains, and take their pieces off ``counts``.

    For the longest pieces in turn: if nothing fits beside one, it stands alone. If its best
    single partner fills the gap, or no two other pieces fit in the gap together, or none that
    do fill it better than the partner, the pair is at least as good as any other choice.
    """
    fixed = []
    for long in range(room, 0, -1):
        while counts[long]:
            counts[long] -= 1  # so that a piece is not its own partner
            gap = room - long
            fits = np.flatnonzero(counts[: gap + 1])
            counts[long] += 1
            if not len(fits):
                fixed.append(({long: 1}, int(counts[long])))
                counts[long] = 0
                break
            partner = int(fits[-1])
            if partner < gap and best_pair(counts, fits, gap) > partner:
                break
            times = int(counts[long] // 2 if partner == long else min(counts[long], counts[partner]))
            fixed.append(({long: 2} if partner == long else {long: 1, partner: 1}, times))
            counts[long] -= times
            counts[partner] -= times
    return fixed


def best_pair(counts: np.ndarray, fits: np.ndarray, gap: int) -> int:
    """What two or more of the fitting lengths fill at most: 0 if no two fit, ``gap`` if three do."""
    least = np.repeat(fits[:3], np.minimum(counts[fits[:3]], 3))[:3]
    if len(least) > 2 and least.sum() <= gap:
        return gap
    other = np.searchsorted(fits, gap - fits, side="right") - 1
    other -= (other >= 0) & (fits[other] == fits) & (counts[fits] < 2)  # a single piece is no pair
    return int(np.where(other >= 0, fits + fits[other], 0).max())


def best_fit(counts: np.ndarray, room: int) -> list[tuple[dict[int, int], int]]:
    """Best fit decreasing on counts: equal sequences are kept once, with their number."""
    gaps: dict[int, list[tuple[dict[int, int], int]]] = defaultdict(list)
    for long in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[long])
        for gap in sorted(g for g in gaps if g >= long and gaps[g]):
            each = gap // long
            while left and gaps[gap]:
                pattern, number = gaps[gap].pop()
                full = min(number, left // each)
                if full:
                    gaps[gap - each * long].append((pattern | {long: each}, full))
                left, number = left - full * each, number - full
                if number and left:  # fewer pieces than one sequence takes
                    gaps[gap - left * long].append((pattern | {long: left}, 1))
                    left, number = 0, number - 1
                if number:
                    gaps[gap].append((pattern, number))
            if not left:
                break
        each = room // long
        if left >= each:
            gaps[room - each * long].append(({long: each}, left // each))
        if left % each:
            gaps[room - left % each * long].append(({long: left % each}, 1))
    return [sequence for group in gaps.values() for sequence in group]


def packing_plan(counts: np.ndarray, room: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for the pieces of each length: ``(length, first, last, each, sequence, offset)``.

    The pieces of a length numbered ``first`` to ``last`` go ``each`` to a sequence, starting
    with that sequence, one after the other from the offset on.
    """
    counts = counts.copy()
    places, used, sequence = [], defaultdict(int), 0
    for pattern, times in reduced(counts, room) + best_fit(counts, room):
        offset = 0
        for length, each in pattern.items():
            first = used[length]
            used[length] += each * times
            places.append((length, first, used[length] - 1, each, sequence, offset))
            offset += each * length
        sequence += times
    return places


def packed(pieces: DataFrame, room: int = LENGTH) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` where each one goes.

    ``pieces`` needs ``doc_id``, ``copy``, ``piece`` and ``length`` (1 to ``room``). The driver sees one
    count per length and plans at most a few places for each, whatever the number of pieces.
    """
    spark = pieces.sparkSession
    pieces = saved(pieces)
    histogram = pieces.groupBy("length").agg(F.count("*").alias("n")).collect()
    counts = np.zeros(room + 1, np.int64)
    for row in histogram:
        counts[row["length"]] = row["n"]
    schema = "length bigint, first bigint, last bigint, each bigint, sequence bigint, at bigint"
    places = spark.createDataFrame(packing_plan(counts, room), schema)
    # Number the pieces of a length in as many parts as the largest count needs.
    parts = max(16, int(counts.sum()) // PIECES_PER_TASK)
    parted = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "copy", "piece"), F.lit(parts)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        parted.groupBy("length", "part")
        .agg(F.count("*").alias("n"))
        .select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    )
    number = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "copy", "piece")) - 1
    return (
        parted.withColumn("number", number)
        .join(starts, ["length", "part"])
        .withColumn("number", F.col("number") + F.col("before"))
        .join(F.broadcast(places.withColumnRenamed("length", "of")), F.expr("length = of and number between first and last"))
        .withColumn("sequence_id", F.expr("sequence + (number - first) div each"))
        .withColumn("offset", F.expr("at + (number - first) % each * length"))
        .select(*pieces.columns, "sequence_id", "offset")
    )


def pack_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every piece of every document goes in the packed sequences.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``sequence_id``, ``offset`` and
    ``ids_crc32`` (checksum of the piece's token ids).
    """
    pieces = tokenised(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return packed(pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32"))


def packed_documents(documents: DataFrame) -> DataFrame:
    """The documents' pieces with their token ids and their places in the packed sequences."""
    return packed(tokenised(documents))
