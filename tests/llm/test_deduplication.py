"""Duplicates, near duplicates, shared passages and shared lines, against plain Python."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tillroll.llm import exact_duplicates, line_frequency, near_duplicates, repeated_passages
from tillroll.llm.components import connected_components

SCHEMA = "doc_id bigint, text string, source string, row string, digest string"


def words(seed, count):
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghé", k=rng.randint(2, 8))) for _ in range(count)]


@pytest.fixture(scope="module")
def rows():
    """Invented texts: copies, near copies, a shared passage, nulls, empty and repeated rows."""
    base = words(1, 120)
    near = [*base[:60], "changed", *base[61:]]
    passage = " ".join(words(2, 40))
    texts = [" ".join(base), " ".join(near), " ".join(base), None, "", "word", "WORD", f"first {passage} end", f"other start {passage}\n{passage} more", "la " * 90]
    found = [(i, t, "a" if i % 3 else None, "x", "y") for i, t in enumerate(texts)]
    return found + [(20 + i, " ".join(words(30 + i, 80)), "b", "x", "y") for i in range(12)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_exact_duplicates(documents, rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[text or ""].append(doc_id)
    expected = {(d, max(g), len(g), d == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for d in g}
    assert {tuple(r) for r in exact_duplicates.exact_duplicates(documents).collect()} == expected
    kept = exact_duplicates.drop_exact_duplicates(documents.unionAll(documents))
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(max(g) for g in groups.values())


def test_a_full_filter_misses_no_duplicate(documents):
    marked = exact_duplicates.filtered(documents, filter_bits=8)
    assert {r.row.doc_id for r in marked.where("repeated").collect()} >= {0, 2, 3, 4}


def shingles(text, width):
    w = (text or "").encode().lower().split()
    return {tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set()


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates(documents, rows, width):
    sets = {r[0]: shingles(r[1], width) for r in rows}
    group = {d: d for d in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if sets[a] and 100 * both >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates.near_duplicates(documents, width).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == {(d, len(s), group[d]) for d, s in sets.items()}


def test_two_similar_texts_are_found_among_thousands_that_share_a_template(spark):
    # Invented texts: only the two with a short end are similar enough to be linked.
    template = words(3, 100)
    rows = [(i, " ".join([*template, *(f"{i}e{k}" for k in range(5 if i in (700, 2100) else 30))])) for i in range(3000)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4)
    found = near_duplicates.near_duplicates(documents, 1).where("component_id != doc_id").collect()
    assert [(r.doc_id, r.component_id) for r in found] == [(2100, 700)]


def test_rare_shingles_find_every_similar_pair_between_groups(spark):
    rng = random.Random(8)
    common = words(4, 30)
    texts = [" ".join(dict.fromkeys([*rng.sample(common, rng.randint(20, 30)), *rng.choices("uvwxyz", k=2)])) for _ in range(60)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    groups = spark.createDataFrame([(i, i % 7) for i in range(40)], "node bigint, component bigint")
    group = {i: i % 7 if i < 40 else i for i in range(60)}
    sets = [shingles(t, 1) for t in texts]
    similar = {(a, b) for a in range(60) for b in range(a) if group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    found = {tuple(r) for r in near_duplicates.pairs_apart(documents, groups, 1, 80).collect()}
    assert similar and similar <= found and all(group[a] != group[b] for a, b in found)


@pytest.mark.parametrize("size", [5, 50, 1000])
def test_registers_estimate_the_similarity_of_texts_of_any_length(size):
    rng = np.random.default_rng(size)
    for _ in range(200):
        whole = np.unique(rng.integers(0, 1 << 63, size, np.uint64) * np.uint64(2))
        part = np.sort(rng.permutation(whole)[: size * 4 // 5])
        a, b = (near_duplicates.sketch(near_duplicates.registers(s))[None] for s in (whole, part))
        assert abs(near_duplicates.estimated_similarity(a, b)[0] - 0.8) < near_duplicates.MARGIN


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a bigint, b bigint")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_repeated_passages(documents, rows):
    seen, expected = set(), {}
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = set()
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone.update(range(i, i + 100))
            seen.add(data[i : i + 100])
        expected[doc_id] = bytes(b for i, b in enumerate(data) if i not in gone)
    found = repeated_passages.remove_repeated_passages(documents).collect()
    assert {r.doc_id: bytes(r.kept) for r in found} == expected


def test_text_measures(documents, rows):
    expected = {}
    for doc_id, text, *_ in rows:
        w = (text or "").split()
        lines = [line for line in (text or "").split("\n") if line.strip()]
        runs = Counter(zip(w, w[1:], w[2:]))
        again = {i + k for i in range(len(w) - 2) for k in range(3) if runs[tuple(w[i : i + 3])] > 1}
        expected[doc_id] = (len(w), sum(map(len, w)), 0, len(lines) - len(set(lines)), len(again))
    assert {r[0]: tuple(r)[1:] for r in line_frequency.text_measures(documents).collect()} == expected


def test_shared_lines_are_removed_and_reject_their_documents(spark):
    prose = [" ".join(words(i, 70)) for i in range(5)]
    rows = [(i, f"Home | About  us\n{p}", "h") for i, p in enumerate(prose)]
    rows += [(9, "\n".join(["home | about us"] * 20 + words(50, 9)), "h"), (10, "Home | About us", "other"), (11, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    verdicts = {r.doc_id: r.kept for r in line_frequency.check_quality(docs, limit=3).collect()}
    assert verdicts == {**dict.fromkeys(range(5), True), 9: False, 10: False, 11: False}
    cleaned = {r.doc_id: r.text for r in line_frequency.remove_frequent_lines(docs, limit=3).collect()}
    assert [cleaned[i] for i in range(5)] == prose and cleaned[10] == "Home | About us" and cleaned[11] is None


def test_rows_that_repeat_an_id_are_judged_each(spark):
    menu = [(i, f"home and contact pages\nnumber {i}", "a") for i in range(5)]
    mostly_own = "home and contact pages\n" + " ".join(f"own{i}" for i in range(6))
    mostly_shared = "home and contact pages\nshort end"
    docs = spark.createDataFrame([*menu, (9, mostly_own, "a"), (9, mostly_own, "a"), (9, mostly_shared, "a"), (None, mostly_own, "a")], "doc_id long, text string, source string")
    rows = line_frequency.check_quality(docs, limit=3, min_words=1).where("doc_id = 9 or doc_id is null").collect()
    assert sorted((r.n_words, r.n_frequent_words, r.kept) for r in rows) == [(6, 4, False)] + [(10, 4, True)] * 3


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    for result in (exact_duplicates.exact_duplicates(none), near_duplicates.near_duplicates(none), repeated_passages.remove_repeated_passages(none), line_frequency.check_quality(none)):
        assert result.count() == 0
