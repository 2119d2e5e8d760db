"""Source weights and sequence packing on small corpora."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from tillroll.llm import mixing, packing


def corpus(spark):
    rng = random.Random(8)
    rows = [(i, "w " * rng.randint(0, 40), rng.choice(("a", "a", "a", "b", "c", None)), i) for i in range(900)]
    return spark.createDataFrame([*rows, (900, None, "d", 0), (900, None, "d", 0)], "doc_id bigint, text string, source string, size int")


def test_sources_reach_their_targets(spark):
    docs = corpus(spark)
    taken, targets, sizes = Counter(), {}, Counter()
    rows = mixing.mix(docs).collect()
    for r in rows:
        assert len(r.deals) <= 3
        taken[r.row.source] += len(r.deals) * r.size
        sizes[r.row.source] += r.size
        targets[r.row.source] = r.target
    assert len(rows) == 902 and all(abs(taken[s] - targets[s]) <= 40 for s in targets)
    assert abs(sum(targets.values()) - sum(sizes.values())) < 1e-6 * sum(sizes.values())
    assert all(t <= 3 * sizes[s] + 1e-6 for s, t in targets.items())
    again = {r.row.doc_id: len(r.deals) for r in mixing.mix(docs.repartition(5)).collect()}
    assert again == {r.row.doc_id: len(r.deals) for r in rows}
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(len(r.deals) for r in rows)


def test_many_new_words_are_encoded_a_few_at_a_time():
    encoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    asked = []

    class Counting:
        def encode_batch_fast(self, words, **options):
            asked.append(len(words))
            return encoder.encode_batch_fast(words, **options)

    texts = [" ".join(f"w{i}" for i in range(25_000)), "w3 w24999", ""]
    ids, before = packing.KnownWords(Counting()).encode(texts)
    assert max(asked) <= 10_000 and sum(asked) == 25_001  # the empty text is a word too
    assert [ids[a:b].tolist() for a, b in zip(before, before[1:])] == [encoder.encode(t, add_special_tokens=False).ids for t in texts]


def test_plan_places_every_piece_once():
    rng = np.random.default_rng(3)
    for _ in range(20):
        room = 50
        counts = np.bincount(rng.integers(1, room + 1, rng.integers(1, 200)), minlength=room + 1)
        filled, pieces = defaultdict(int), Counter()
        for length, first, last, each, sequence, offset in packing.packing_plan(counts, room):
            for number in range(first, last + 1):
                filled[sequence + (number - first) // each] += length
                pieces[length] += 1
        assert pieces == Counter({i: int(n) for i, n in enumerate(counts) if n})
        assert max(filled.values()) <= room
        assert len(filled) <= np.ceil((counts * np.arange(room + 1)).sum() / room) * 1.25 + 1


def test_packed_documents(spark):
    rng = random.Random(2)
    parts = ["Hello,", "World's", "it'", "\n", "\t", " ", "é", "e\u0301", "İ", "ΣΑΣ", "12", "...", "<|endoftext|>", "日本", "a.b"]
    odd = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(300)]
    texts = [None, "", "again " * 9000, "again " * 9000, *odd]
    rows = [(max(i, 3), t, "x", "y") for i, t in enumerate(texts, 1)]  # the long one is there twice
    pieces = packing.packed_documents(spark.createDataFrame(rows, "doc_id bigint, text string, piece string, ids string")).collect()
    encoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found = defaultdict(list)
    for p in sorted(pieces, key=lambda p: p.piece):
        own = found[p.doc_id, p.copy]
        assert (p.start, p.length) == (len(own), len(p.ids) // 4)
        own += np.frombuffer(p.ids, "<u4").tolist()
    expected = [(doc_id, encoder.encode(text or "", add_special_tokens=False).ids + [1]) for doc_id, text, *_ in rows]
    assert sorted((doc_id, ids) for (doc_id, _), ids in found.items()) == sorted(expected)
    places = defaultdict(list)
    for p in pieces:
        places[p.sequence_id].append((p.offset, p.length))
    for own in places.values():
        ends = [a + n for a, n in sorted(own)]
        assert [a for a, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= 4096


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string, source string")
    assert mixing.mixed_documents(none).count() == packing.packed_documents(none).count() == 0
