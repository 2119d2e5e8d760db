"""Remove passages that occur earlier in the corpus, to the byte.

Positions are ranked by the text that follows them, in growing lengths: the rank of 2n bytes
combines the ranks at a position and n bytes further on. Most positions are dropped after 16
bytes, because every 100-byte string holds an anchor, its smallest 16-byte rank, and an anchor
seen once in the corpus rules out every string around it. Neighbouring positions with one anchor
form stretches, whose strings share 72 bytes, the core. Spark sorts whole stretches first, and all
but the first of equal stretches are settled. A first stretch is settled too when no different one
has its core. Spark sorts the
positions of the others by the pair of ranks that spans 100 bytes, and within equal pairs all but
the first position start a repeat.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.exact_duplicates import BITMAP_BITS, filtered
from tillroll.llm.skew import join_groups
from tillroll.llm.tables import saved

LENGTH = 100  # bytes; 64 to 128
SHORT = 16
WINDOW = LENGTH - SHORT + 1  # 16-byte ranks in a string
STARTS = 29  # most starts of a stretch, so that two ranks of 64 bytes cover it
CORE = LENGTH - STARTS + 1
FILTER_BITS = 1 << 28  # size of each filter: 32 MB at any corpus size
BLOCK_BYTES = 1 << 20
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def ranked(ranks: np.ndarray, offset: int) -> np.ndarray:
    """Ranks of the pairs (rank here, rank ``offset`` further on): equal exactly for equal pairs.

    A rank is a 64-bit hash, so each task ranks its own positions and all tasks agree.
    """
    return paired(ranks[:-offset], ranks[offset:])


def paired(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One rank for each pair of ranks."""
    x = a * FACTOR + b
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """Minimum or maximum of every ``width`` neighbours."""
    reach = 1
    while reach * 2 <= width:
        values = pick(values[:-reach], values[reach:])
        reach *= 2
    return pick(values[: len(values) - (width - reach)], values[width - reach :]) if width > reach else values


class Block:
    """Some texts end to end, with the ranks of their positions."""

    def __init__(self, texts: list[bytes]):
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.ends = np.cumsum(lengths)
        data = np.frombuffer(b"".join(texts), np.uint8)
        ranks = data.astype(np.uint64) + np.uint64(1)
        for offset in (1, 2, 4, 8):
            ranks = ranked(ranks, offset)
        self.short = ranks
        self.long = ranked(ranked(ranks, 16), 32)
        count = len(data) - LENGTH + 1
        self.owner = np.repeat(np.arange(len(texts)), lengths)[:count]
        self.inside = np.arange(count) + LENGTH <= self.ends[self.owner]
        # Where the anchor of the string that starts at each position lies: the leftmost smallest rank.
        low = np.uint64(0x7FFFFFFF)
        smallest = sliding((self.short & ~low) | np.arange(len(self.short), dtype=np.uint64), WINDOW, np.minimum)
        self.place = (smallest & low).astype(np.int64)
        self.anchor = self.short[self.place]

    def anchors(self) -> np.ndarray:
        """Ranks at all positions that are the anchor of some string, repeats included."""
        places = self.place[self.inside]
        return self.short[places[np.append(True, np.diff(places) != 0)[: len(places)]]]

    def part(self, at: np.ndarray) -> np.ndarray:
        """Which part of a string, in steps of ``STARTS`` bytes, its anchor lies in."""
        return (self.place[at] - at) // STARTS

    def stretches(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Neighbouring starts with one anchor and part: the index in ``at`` of the first, and how many follow."""
        moved = (np.diff(at) != 1) | (np.diff(self.place[at]) != 0) | (np.diff(self.part(at)) != 0)
        first = np.flatnonzero(np.append(True, moved)[: len(at)])
        return first, np.diff(np.append(first, len(at))) - 1

    def cores(self, at: np.ndarray) -> np.ndarray:
        """Ranks of the bytes that all strings of a stretch share; equal strings have equal cores."""
        start = self.place[at] - self.part(at) * STARTS
        return paired(self.long[start], self.long[start + CORE - 64])

    def keys(self, at: np.ndarray, more: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Two ranks that stand for all bytes of the strings at ``at`` and the ``more`` starts after it."""
        return self.long[at] + more.astype(np.uint64), self.long[at + more + LENGTH - 64]


def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[list[int], Block]]:
    """Texts of at least ``LENGTH`` bytes, about ``BLOCK_BYTES`` at a time, with their ids."""
    for batch in batches:
        ids, texts, size = [], [], 0
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            data = text.encode("utf-8", "surrogatepass")
            if len(data) >= LENGTH:
                ids.append(doc_id)
                texts.append(data)
                size += len(data)
            if size >= BLOCK_BYTES:
                yield ids, Block(texts)
                ids, texts, size = [], [], 0
        if texts:
            yield ids, Block(texts)


def cells(anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two cells of the anchor filter for each anchor."""
    return (anchors & np.uint64(FILTER_BITS - 1)).astype(np.int64), (anchors >> np.uint64(34)).astype(np.int64) % FILTER_BITS


def place_cell(doc_id: np.ndarray, start: np.ndarray) -> np.ndarray:
    """The cell of the filter of open stretches for the stretch that starts here."""
    return cells(paired(paired(doc_id.astype(np.uint64), start.astype(np.uint64)), FACTOR))[0]


def bitmap(found: DataFrame) -> np.ndarray:
    """A filter with a bit set for every value of column ``cell``; its size is fixed."""
    parts = found.groupBy(F.expr(f"cell div {BITMAP_BITS}").alias("part")).agg(
        F.bitmap_construct_agg(F.expr(f"cell % {BITMAP_BITS}")).alias("bits")
    )
    bits = np.zeros((FILTER_BITS // BITMAP_BITS, BITMAP_BITS // 8), np.uint8)
    for row in parts.toLocalIterator():
        bits[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return bits.reshape(-1)


def marked(bits: np.ndarray, cell: np.ndarray) -> np.ndarray:
    return (bits[cell >> 3] >> (cell & 7).astype(np.uint8)) & 1 == 1


def repeated_anchors(texts: DataFrame) -> np.ndarray:
    """The anchor filter: a bit for every cell that anchors of the corpus hit more than once.

    In a corpus too large for it more positions are ranked to the end, and the result stays the
    same.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, block in blocks(batches):
            found, hits = np.unique(np.concatenate(cells(block.anchors())), return_counts=True)
            yield pd.DataFrame({"cell": found, "hits": np.minimum(hits, 2).astype(np.int8)})

    hits = texts.mapInPandas(run, "cell bigint, hits tinyint").groupBy("cell").agg(F.sum("hits").alias("hits"))
    return bitmap(hits.where("hits > 1"))


def sorted_repeats(texts: DataFrame, anchors: Broadcast, opened: Broadcast | None) -> DataFrame:
    """Sort stretches, or the single starts of ``opened`` stretches, and tell repeats from firsts.

    Returns ``doc_id``, ``run`` (the start plus, times 2 to the 32nd, the number of further starts
    right after it) and ``core``, which is null for repeats. What repeats within one block of texts
    is settled in its task, so a passage that fills the corpus sends one row per block to the
    comparison, not one per document.
    """

    def candidates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for ids, block in blocks(batches):
            first, second = cells(block.anchor)
            at = np.flatnonzero(block.inside & marked(anchors.value, first) & marked(anchors.value, second))
            ids, begins = np.asarray(ids, np.int64), np.append(0, block.ends)
            head, more = block.stretches(at)
            if opened is None:
                at = at[head]
            else:
                owner = block.owner[at[head]]
                still = marked(opened.value, place_cell(ids[owner], at[head] - begins[owner]))
                at = at[np.repeat(still, more + 1)]
                more = np.zeros(len(at), np.int64)
            a, b = block.keys(at, more)
            doc_id, start = ids[block.owner[at]], at - begins[block.owner[at]]
            order = np.lexsort((start, doc_id, b, a))
            again = np.zeros(len(at), bool)
            again[order[1:]] = (a[order[1:]] == a[order[:-1]]) & (b[order[1:]] == b[order[:-1]])
            new = ~again
            yield pd.DataFrame({"a": a[new].view(np.int64), "b": high_bits(b[new]), "doc_id": doc_id[new], "run": start[new] + (more[new] << 32), "known": False} | ({"core": block.cores(at[new]).view(np.int64)} if opened is None else {}))
            # Settled repeats leave as runs of neighbouring starts, spread by their document.
            at, doc_id, start, more = at[again], doc_id[again], start[again], more[again]
            if len(at):
                head = np.flatnonzero(np.append(True, (at[1:] != at[:-1] + more[:-1] + 1) | (np.diff(doc_id) != 0)))
                more = np.add.reduceat(more + 1, head) - 1
                yield pd.DataFrame({"a": doc_id[head], "b": 0, "doc_id": doc_id[head], "run": start[head] + (more << 32), "known": True} | ({"core": 0} if opened is None else {}))

    def later(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for batch in batches:
            if len(batch):
                a, b, known = (batch[c].to_numpy() for c in ("a", "b", "known"))
                same = np.append(last == (a[0], b[0], known[0]), (a[1:] == a[:-1]) & (b[1:] == b[:-1]) & (known[1:] == known[:-1]))
                last = (a[-1], b[-1], known[-1])
                if opened is None:
                    yield batch[["doc_id", "run", "core"]].assign(core=batch["core"].astype("Int64").mask(same | known))
                else:
                    yield batch.loc[same | known, ["doc_id", "run"]]

    core = ", core bigint" if opened is None else ""
    found = texts.mapInPandas(candidates, f"a bigint, b int, doc_id bigint, run bigint, known boolean{core}")
    ordered = found.repartition("a", "b").sortWithinPartitions("a", "known", "b", "doc_id", "run")
    return ordered.mapInPandas(later, f"doc_id bigint, run bigint{core}")


def open_stretches(firsts: DataFrame) -> np.ndarray:
    """The filter of first stretches whose core also lies in a different stretch."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"cell": place_cell(batch["doc_id"].to_numpy(), batch["run"].to_numpy() & 0xFFFFFFFF)})

    several = firsts.groupBy("core").agg(F.count("*").alias("stretches")).where("stretches > 1")
    return bitmap(join_groups(firsts, several, "core", "left_semi").select("doc_id", "run").mapInPandas(run, "cell bigint"))


def repeats(texts: DataFrame) -> DataFrame:
    """Every ``LENGTH`` bytes that also start earlier in the corpus, as ``doc_id`` and ``run``.

    A stretch that equals an earlier one repeats as a whole. Equal strings have equal cores, so the
    first of equal stretches stays open only if a different stretch has its core; the strings of open stretches are sorted one by one.
    """
    context = texts.sparkSession.sparkContext
    anchors = context.broadcast(repeated_anchors(texts))
    stretches = saved(sorted_repeats(texts, anchors, None))
    opened = context.broadcast(open_stretches(stretches.where("core is not null")))
    settled = stretches.where("core is null").select("doc_id", "run")
    return settled.unionByName(sorted_repeats(texts, anchors, opened))


def high_bits(ranks: np.ndarray) -> np.ndarray:
    return (ranks >> np.uint64(32)).astype(np.uint32).view(np.int32)


def without_runs(data: bytes, runs: np.ndarray) -> tuple[bytes, int]:
    """What is left of a text, and the number of stretches taken out."""
    start, more = runs & 0xFFFFFFFF, runs >> 32
    edges = np.zeros(len(data) + 1, np.int32)
    np.add.at(edges, start, 1)
    np.add.at(edges, start + more + LENGTH, -1)
    gone = np.cumsum(edges[:-1]) > 0
    spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
    return np.frombuffer(data, np.uint8)[~gone].tobytes(), spans


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """Take out every byte that lies in a ``LENGTH``-byte string which also starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or further up in the same one. Strings
    never cross documents and are judged on the original texts. Returns ``doc_id``, ``n_bytes``,
    ``n_spans`` (stretches taken out) and ``kept``, the remaining bytes: cuts may fall within a
    character, so they are no string. Null texts count as empty. Rows without an id are left
    out, and rows that repeat both id and text appear once.

    Exact copies are settled by their checksum: all but the first vanish entirely.
    """
    rows = filtered(documents.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    rows = rows.select("row.*", "digest", "repeated")
    copies = rows.where("repeated")
    firsts = copies.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.max("text").alias("text"))
    texts = rows.where("not repeated").select("doc_id", "text").unionByName(firsts.select(F.col("first_id").alias("doc_id"), "text"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t.encode("utf-8", "surrogatepass") for t in batch["text"]]
            left = [(t, 0) if r is None else without_runs(t, r) for t, r in zip(texts, batch["runs"])]
            kept, spans = [k for k, _ in left], [n for _, n in left]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_bytes": list(map(len, texts)), "n_spans": spans, "kept": kept})

    runs = repeats(texts).groupBy("doc_id").agg(F.collect_list("run").alias("runs"))
    first = texts.join(runs, "doc_id", "left").mapInPandas(cut, "doc_id bigint, n_bytes bigint, n_spans bigint, kept binary")
    long = F.octet_length("text") >= LENGTH
    again = join_groups(copies.select("doc_id", "digest", "text"), firsts.select("digest", "first_id"), "digest").where("doc_id != first_id")
    again = again.select("doc_id", F.octet_length("text").cast("bigint").alias("n_bytes"), long.cast("bigint").alias("n_spans"), F.when(long, F.lit(b"")).otherwise(F.col("text").cast("binary")).alias("kept"))
    return first.unionByName(again)


def remove_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What passage removal leaves of every document.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256``, the checksum
    of the remaining bytes.
    """
    left = remove_repeated_passages(spark.read.parquet(f"{source_dir}/documents.parquet"))
    removed = (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed")
    return left.select("doc_id", "n_bytes", removed, "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
