"""Vector codes and hard negatives against plain versions in whole-number arithmetic."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from tillroll.llm import hard_negatives, vector_codes

SCHEMA = "vec_id bigint, embedding array<float>, label int, error string, of string"


def rows(count, length, seed=3, copies=0):
    """Made-up vectors in clusters, some equal, with null labels and unusable vectors among them."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, length))
    found = []
    for i in range(count):
        vector = (centres[i % 6] + rng.normal(size=length) * 0.4).round(3).tolist()
        found.append((i, vector, i % 4 or None, "x", "y"))
    found += [(count + i, found[5][1], 1, "x", "y") for i in range(copies)]
    broken = [None, [None] + [0.5] * (length - 1), [float("nan")] * length, [float("inf")] + [0.0] * (length - 1), [], [1.0]]
    return found + [(-1 - i if i < 4 else 10_000 + i, v, 2, "x", "y") for i, v in enumerate(broken)]


def usable(data, scale):
    length = max(len(v or []) for _, v, *_ in data)
    kept = [r for r in data if r[1] and len(r[1]) == length and None not in r[1] and np.isfinite(r[1]).all()]
    return {r[0]: (np.floor(scale * np.float32(r[1]).astype(float)).astype(int).tolist(), r[2]) for r in sorted(kept, key=lambda r: r[0])}


def plain_codes(vectors, entries):
    """Codebooks and codes by trying every entry for every part."""
    cut = [[v[p * len(v) // 4 : (p + 1) * len(v) // 4] for p in range(4)] for v in vectors]
    books = [[own[p] for own in cut[:entries]] for p in range(4)]

    def best(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), i) for i, entry in enumerate(book))

    for _ in range(4):
        for p, book in enumerate(books):
            members = defaultdict(list)
            for own in cut:
                members[best(own[p], book)[1]].append(own[p])
            books[p] = [[sum(c) // len(c) for c in zip(*members[i])] if i in members else e for i, e in enumerate(book)]
    return books, [[best(own[p], books[p]) for p in range(4)] for own in cut]


@pytest.mark.parametrize("length", [12, 32])
def test_codes_equal_a_plain_search(spark, tmp_path, length):
    data = rows(420, length, copies=80)
    random.Random(1).shuffle(data)
    spark.createDataFrame(data, SCHEMA).repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    kept = usable(data, 1024)
    books, codes = plain_codes([v for v, _ in kept.values()], 256)
    digest = hashlib.sha256(",".join(str(c) for book in books for e in book for c in e).encode()).hexdigest()
    errors = {i: sum(d for d, _ in own) for i, own in zip(kept, codes)}
    totals = defaultdict(int)
    for i, (_, label) in kept.items():
        totals[label] += errors[i]
    expected = {(i, "".join(f"{e:02x}" for _, e in own), errors[i], totals[kept[i][1]], digest) for i, own in zip(kept, codes)}
    assert {tuple(r) for r in vector_codes.compress_vectors(spark, str(tmp_path)).collect()} == expected


def test_codes_of_repeated_rows_and_of_no_rows(spark, tmp_path):
    few = [(1, [1.0, 2.0, 3.0, 4.0], None, "", ""), (1, [1.0, 2.0, 3.0, 4.0], None, "", ""), (2, None, 1, "", "")]
    for name, data in (("few", few), ("none", [])):
        spark.createDataFrame(data, SCHEMA).write.parquet(f"{tmp_path}/{name}/embeddings.parquet")
    found = vector_codes.compress_vectors(spark, f"{tmp_path}/few").collect()
    assert [tuple(r)[:4] for r in found] == [(1, "00000000", 0, 0)] * 2
    assert vector_codes.compress_vectors(spark, f"{tmp_path}/none").collect() == []


def test_transform_keeps_distances_and_orders_by_sequency():
    vectors = np.random.default_rng(2).integers(-900, 900, (20, 12))
    changed = vector_codes.transformed(vectors)
    assert (((changed[0] - changed) ** 2).sum(1) == 16 * ((vectors[0] - vectors) ** 2).sum(1)).all()
    signs = vector_codes.transformed(np.eye(8, dtype=int)).T
    assert [(np.diff(row) != 0).sum() for row in signs] == list(range(8))


def test_vectors_can_be_rebuilt_from_codes(spark):
    data = spark.createDataFrame(rows(300, 8)[:300], SCHEMA)
    books = vector_codes.train(data, parts=2, entries=64, rounds=3)
    coded = {r.vec_id: r.codes for r in vector_codes.encode(data, books).collect()}
    near = vector_codes.decode(np.array([coded[i] for i in range(300)]), books)
    truth = np.array([r[1] for r in rows(300, 8)[:300]])
    assert np.linalg.norm(near - truth, axis=1).mean() < 0.5 * np.linalg.norm(truth - truth.mean(0), axis=1).mean()


def test_components_too_large_for_exact_sums_are_refused(spark):
    with pytest.raises(Exception, match="would not fit"):
        vector_codes.train(spark.createDataFrame([(1, [1e9] * 4, 1, "", "")], SCHEMA))


def plain_negatives(vectors, anchors):
    """Positives and negatives of each anchor by scoring every row."""
    found = set()
    for a in anchors:
        scores = sorted((-sum(x * y for x, y in zip(vectors[a][0], v)), i) for i, (v, _) in vectors.items() if i != a)
        own = [(i, -s) for s, i in scores if vectors[i][1] == vectors[a][1]][:5]
        for i, best in own:
            near = [(j, -s) for s, j in scores if vectors[j][1] != vectors[a][1] and 50 * best <= -100 * s <= 95 * best][:3]
            found |= {(a, i, rank, j, best, score) for rank, (j, score) in enumerate(near, 1)}
    return found


def labelled(data):
    return {i: row for i, row in usable(data, 256).items() if row[1] is not None}


def test_hard_negatives_equal_a_plain_search(spark):
    data = rows(700, 8, copies=120)
    data = [(i, v, (i * 7) % 3 if label and i % 5 == 0 else label, *rest) for i, v, label, *rest in data]  # labels and clusters disagree in places
    data += [(20_000 + i, [0.0] * 8, 3, "x", "y") for i in range(3)] + [(30_000 + i, [-4.0] * 8, 77, "x", "y") for i in range(2)]
    random.Random(1).shuffle(data)
    vectors = labelled(data)
    expected = plain_negatives(vectors, [i for i in vectors if i % 50 == 0])
    found = hard_negatives.mine(spark.createDataFrame(data, SCHEMA).repartition(3), hard_negatives.F.col("vec_id") % 50 == 0)
    assert {tuple(r) for r in found.collect()} == expected
    assert len(expected) > 100


def test_repeated_ids_count_once_and_no_rows_have_no_negatives(spark):
    data = [r for r in rows(60, 8)[:60] if r[2]]
    frame = spark.createDataFrame(data + data[:20], SCHEMA)
    everyone = {i: (v, label) for i, (v, label) in usable(data, 256).items()}
    found = hard_negatives.mine(frame, hard_negatives.F.col("vec_id") % 3 == 0, per_window=8)
    assert {tuple(r) for r in found.collect()} == plain_negatives(everyone, [i for i in everyone if i % 3 == 0])
    assert hard_negatives.mine(frame.limit(0), hard_negatives.F.lit(True)).collect() == []


def test_windows_out_of_reach_are_not_scored():
    """Bounds hold for all rows of a window, and they do rule out windows of clustered rows."""
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(8, 16)) * 300
    vectors = np.concatenate([c + rng.normal(size=(50, 16)) * 30 for c in centres]).astype(int)
    norms = np.linalg.norm(vectors, axis=1)
    angles = hard_negatives.angles_to(vectors, norms, vectors[::50] / norms[::50, None])
    starts = np.arange(0, 400, 50)
    low, high = hard_negatives.score_bounds(
        norms, angles, (np.minimum.reduceat(norms, starts), np.maximum.reduceat(norms, starts)), np.minimum.reduceat(angles, starts), np.maximum.reduceat(angles, starts)
    )
    scores = vectors @ vectors.T
    by_window = scores.reshape(400, 8, 50)
    assert (by_window.min(axis=2) >= low).all() and (by_window.max(axis=2) <= high).all()
    wanted = np.sort(scores, axis=1)[:, -40]
    assert (high < wanted[:, None]).mean() > 0.5
