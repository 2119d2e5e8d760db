"""Hard negatives for contrastive training: rows of another label that score close to a positive.

A score is the inner product of two vectors of whole numbers. Each row is stored with its norm
and its angles to a few reference directions. By the triangle inequality these angles bound the
angle between any two rows, and with the norms their score. Rows lie in windows of similar
angles, and only windows whose bounds reach into the wanted range of scores are scored.

All anchors meet all rows: rows are dealt over blocks, a copy of the anchors goes to each
block, and a task streams the anchors past the block it holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.tables import saved
from tillroll.llm.vectors import comparable, whole_components

SCALE = 256
LARGEST = 1 << 22  # of a component times the scale; scores are then exact in 64-bit floating point
POSITIVES = 5
NEGATIVES = 3
REFERENCES = 16
SAMPLE = 4096
ROWS_PER_BLOCK = 250_000
ROWS_PER_WINDOW = 1024
ANCHORS_AT_ONCE = 256
SLACK = 1e-6  # far above the rounding error of an angle
ANYWHERE = (-(1 << 62), 1 << 62)


def reference_directions(rows: DataFrame) -> np.ndarray:
    """Up to ``REFERENCES`` unit vectors that lie far apart, picked from at most ``SAMPLE`` rows.

    Any directions give right results; those near dense groups of rows rule out more windows.
    """
    sample = rows.select("vec_id", "embedding").orderBy(F.xxhash64("vec_id"), "vec_id", "embedding").limit(SAMPLE).toArrow()
    vectors = whole_components(sample.column("embedding").combine_chunks(), SCALE, LARGEST).astype(float)
    norms = np.linalg.norm(vectors, axis=1)
    vectors = vectors[norms > 0] / norms[norms > 0, None]
    chosen = vectors[:1]
    while 0 < len(chosen) < min(REFERENCES, len(vectors)):
        chosen = np.concatenate([chosen, vectors[[(vectors @ chosen.T).max(axis=1).argmin()]]])
    return chosen


def angles_to(vectors: np.ndarray, norms: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Angle of each vector to each reference direction; a zero vector may have any."""
    return np.arccos(np.clip(vectors @ references.T / np.maximum(norms, 1)[:, None], -1, 1))


def stored(rows: DataFrame, references: np.ndarray) -> DataFrame:
    """Saved table of ``vec_id``, ``label``, ``vector`` (whole numbers), ``norm`` and ``angles``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = whole_components(batch.column("embedding"), SCALE, LARGEST)
            norms = np.linalg.norm(vectors.astype(float), axis=1)
            angles = angles_to(vectors, norms, references).astype("<f4")
            columns = (
                pa.array([v.tobytes() for v in vectors.astype("<i4")], pa.binary()),
                pa.array(norms),
                pa.array([a.tobytes() for a in angles], pa.binary()),
            )
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), *columns], ["vec_id", "label", "vector", "norm", "angles"])

    wanted = rows.select(F.col("vec_id").cast("bigint"), F.col("label").cast("string"), "embedding")
    return saved(wanted.mapInArrow(run, "vec_id bigint, label string, vector binary, norm double, angles binary"))


def score_bounds(norm: np.ndarray, angles: np.ndarray, norms: np.ndarray, nearest: np.ndarray, farthest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score that each anchor can have with a row of each window.

    ``norms`` holds the least and greatest norm of each window, ``nearest`` and ``farthest`` its
    angles to each reference. Of all references the one with the tightest bound counts.
    """
    own = angles[:, None, :]
    apart = np.maximum(nearest - own, own - farthest).max(axis=2, initial=0) - SLACK
    widest = np.where((own + nearest <= np.pi) & (own + farthest >= np.pi), np.pi, np.maximum(folded(own + nearest), folded(own + farthest)))
    widest = widest.min(axis=2, initial=np.pi) + SLACK
    most, least = np.cos(np.clip(apart, 0, np.pi)), np.cos(np.clip(widest, 0, np.pi))
    low, high = norms
    greatest = norm[:, None] * most * np.where(most > 0, high, low)
    smallest = norm[:, None] * least * np.where(least > 0, low, high)
    return smallest - 1 - np.abs(smallest) * SLACK, greatest + 1 + np.abs(greatest) * SLACK


def folded(angle: np.ndarray) -> np.ndarray:
    """The angle between two directions that lie ``angle`` apart on a full circle."""
    return np.minimum(angle, 2 * np.pi - angle)


class Block:
    """Rows in windows of similar angles, ready to be searched."""

    def __init__(self, rows: pd.DataFrame, per_window: int):
        # Rows that repeat an id count once, as for the anchors.
        rows = rows.sort_values(["vec_id", "label", "vector"], ignore_index=True).drop_duplicates("vec_id")
        angles = unpacked(rows["angles"], "<f4")
        if angles.shape[1]:
            near = angles.argmin(axis=1)
            order = np.lexsort((angles[np.arange(len(angles)), near], near))
            rows, angles = rows.iloc[order], angles[order]
        self.vectors = unpacked(rows["vector"], "<i4")
        self.ids = rows["vec_id"].to_numpy()
        self.codes, self.labels = pd.factorize(rows["label"])
        starts = np.arange(0, len(rows), per_window)
        self.per_window = per_window
        norms = rows["norm"].to_numpy()
        self.norms = np.minimum.reduceat(norms, starts), np.maximum.reduceat(norms, starts)
        self.nearest, self.farthest = np.minimum.reduceat(angles, starts), np.maximum.reduceat(angles, starts)

    def search(self, anchors: pd.DataFrame, same: bool, count: int) -> pd.DataFrame:
        """The ``count`` best rows of the same or another label in each range of scores of each anchor."""
        vectors, norm = unpacked(anchors["vector"], "<i4"), anchors["norm"].to_numpy()
        # Below 2**24 all sums of products are exact in single precision, too.
        kind = np.float32 if norm.max() * self.norms[1].max() < 1 << 24 else np.float64
        vectors = vectors.astype(kind)
        ids, labels = anchors["vec_id"].to_numpy(), pd.Index(self.labels).get_indexer(anchors["label"])
        ranges = np.stack(anchors["ranges"].map(np.stack)).astype(kind)
        low, high = ranges[:, :, 0].copy(), ranges[:, :, 1]
        smallest, greatest = score_bounds(norm, unpacked(anchors["angles"], "<f4"), self.norms, self.nearest, self.farthest)
        best = [tuple(np.zeros(0, np.int64) for _ in range(3)) for _ in range(ranges.shape[1])]
        for window in np.argsort(-greatest.max(axis=0)):
            reached = (greatest[:, window, None] >= low) & (smallest[:, window, None] <= high) & (low <= high)
            who = np.flatnonzero(reached.any(axis=1))
            if not len(who):
                continue
            at = slice(window * self.per_window, (window + 1) * self.per_window)
            scores = vectors[who] @ self.vectors[at].T.astype(kind)
            fits = (labels[who, None] == self.codes[at]) == same
            if same:
                fits &= ids[who, None] != self.ids[at]
            for place, (anchor, other, score) in enumerate(best):
                inside = fits & (scores >= low[who, place, None]) & (scores <= high[who, place, None])
                hit, row = np.nonzero(inside)
                if not len(hit):
                    continue
                anchor = np.concatenate([anchor, who[hit]])
                other = np.concatenate([other, self.ids[at][row]])
                score = np.concatenate([score, scores[hit, row].astype(np.int64)])
                order = np.lexsort((other, -score, anchor))
                anchor, other, score = anchor[order], other[order], score[order]
                rank = np.arange(len(anchor)) - np.searchsorted(anchor, anchor)
                full = rank == count - 1
                low[anchor[full], place] = score[full]  # a later row must reach the last one kept
                kept = rank < count
                best[place] = anchor[kept], other[kept], score[kept]
        found = [pd.DataFrame({"anchor_id": ids[anchor], "place": place, "other_id": other, "score": score}) for place, (anchor, other, score) in enumerate(best)]
        return pd.concat(found)


def unpacked(column: pd.Series, kind: str) -> np.ndarray:
    flat = np.frombuffer(b"".join(column), kind)
    return flat.reshape(len(column), len(flat) // max(len(column), 1))


def best_rows(rows: DataFrame, anchors: DataFrame, same: bool, count: int, per_window: int = ROWS_PER_WINDOW) -> DataFrame:
    """For each range of scores of each anchor, its ``count`` best rows of the same or another label.

    ``rows`` is a stored table, and ``anchors`` rows of it with ``ranges``, an array of least and
    greatest scores of the same length everywhere. Returns ``anchor_id``, ``place`` (of the
    range), ``other_id``, ``score`` and ``rank`` (from 1; equal scores by id).
    """
    spark = rows.sparkSession
    blocks = max(spark.sparkContext.defaultParallelism, -(-rows.count() // ROWS_PER_BLOCK))
    columns = ["block", "kind", "vec_id", "label", "vector", "norm", "angles", "ranges"]
    held = rows.withColumns({"block": F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"), "kind": F.lit(0), "ranges": F.lit(None).cast("array<array<bigint>>")})
    sent = anchors.withColumns({"block": F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))), "kind": F.lit(1)})
    dealt = held.select(columns).unionByName(sent.select(columns)).repartitionById(blocks, "block").sortWithinPartitions("kind")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, block = [], None
        for batch in batches:
            is_anchor = batch["kind"] == 1
            if block is None:
                held.append(batch[~is_anchor].drop(columns="ranges"))
            if not is_anchor.any():
                continue
            if block is None:  # all rows of the block come before the first anchor
                rows, held = pd.concat(held), []
                if not len(rows):
                    return
                block = Block(rows, per_window)
            batch = batch[is_anchor]
            for at in range(0, len(batch), ANCHORS_AT_ONCE):
                yield block.search(batch.iloc[at : at + ANCHORS_AT_ONCE], same, count)

    found = dealt.mapInPandas(run, "anchor_id bigint, place int, other_id bigint, score bigint")
    return found.withColumn("rank", ranked("anchor_id", "place")).where(F.col("rank") <= count)


def ranked(*keys: str) -> Column:
    return F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "other_id"))


def mine(rows: DataFrame, is_anchor: Column, least_percent: int = 50, most_percent: int = 95, positives: int = POSITIVES, negatives: int = NEGATIVES, per_window: int = ROWS_PER_WINDOW) -> DataFrame:
    """Hard negatives for the best positives of each anchor.

    ``rows`` needs ``vec_id``, ``label`` and ``embedding``; rows without a label or a usable
    vector take no part, and rows that repeat an id count once (the least by label and vector).
    An anchor's positives are the ``positives`` best other rows of its label. The negatives of
    a positive are the ``negatives`` best rows of other labels whose score is between the two
    percentages of the positive's. Returns ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score`` and ``negative_score``; no rows for an empty table.
    """
    rows = comparable(rows.where(F.col("label").isNotNull()))
    table = stored(rows, reference_directions(rows))
    anchors = table.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "vector", "norm", "angles")).alias("row")).select("vec_id", "row.*")
    everywhere = F.array(F.array(*(F.lit(n).cast("bigint") for n in ANYWHERE)))
    pairs = best_rows(table, anchors.withColumn("ranges", everywhere), True, positives, per_window)
    # A range that no score lies in stands for each positive an anchor lacks.
    none = F.struct(F.lit(None).cast("bigint").alias("id"), F.lit(-1).cast("bigint").alias("score"))
    chosen = pairs.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "other_id", "score"))).alias("own"))
    filled = F.concat(F.transform("own", lambda p: F.struct(p["other_id"].alias("id"), p["score"].alias("score"))), F.array_repeat(none, F.lit(positives) - F.size("own")))
    chosen = saved(chosen.select(F.col("anchor_id"), filled.alias("positives")))

    def between(positive: Column) -> Column:
        score = positive["score"]
        least, most = F.ceil(score * least_percent / 100), F.floor(score * most_percent / 100)
        return F.array(least.cast("bigint"), most.cast("bigint"))

    searching = anchors.join(chosen, F.col("vec_id") == F.col("anchor_id")).withColumn("ranges", F.transform("positives", between))
    found = best_rows(table, searching, False, negatives, per_window)
    positive = F.element_at("positives", F.col("place") + 1)
    return found.join(chosen, "anchor_id").select(
        "anchor_id", positive["id"].alias("positive_id"), "rank", F.col("other_id").alias("negative_id"), positive["score"].alias("positive_score"), F.col("score").alias("negative_score")
    )
