"""Trained operators: accuracy on texts they have not seen, and odd rows."""

import random

import numpy as np
import pytest

from tillroll.llm import crf, html_extraction, personal_data, quality_classifier, toxicity


def sentence(rng, count=30):
    return " ".join("".join(rng.choices("aeilmnorst", k=rng.randint(2, 8))) for _ in range(count))


def test_quality_tells_junk_from_prose(spark):
    rng = random.Random(4)
    good = [sentence(rng) for _ in range(120)]
    junk = [sentence(rng).replace(" ", "!!! ") for _ in range(40)] + ["buy " * 50] * 20
    model = quality_classifier.fit(good[:80] + junk[::2], [1] * 80 + [0] * 30)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(good[80:] + junk[1::2] + [None, ""])], "doc_id bigint, text string, quality_score string")
    scores = {r.doc_id: r.quality_score for r in quality_classifier.score(docs, model).collect()}
    assert all((scores[i] >= 0.7) == (i < 40) for i in range(70)) and scores[70] == scores[71]
    assert quality_classifier.keep_good(docs, model).columns == docs.columns


def test_toxicity_finds_insults_and_their_misspellings(spark):
    rng = random.Random(5)  # the insults are invented
    def toxic(word):
        parts = sentence(rng).split()
        return " ".join([*parts[:9], word, *parts[9:]])

    texts = [sentence(rng) for _ in range(300)] + [toxic(rng.choice(("zorgblatt", "vukkword"))) for _ in range(150)]
    model = toxicity.fit(texts, [0] * 300 + [1] * 150)
    cases = [toxic("zorgblatt"), toxic("zorrgblatt"), toxic("vukkwordd"), *(sentence(rng) for _ in range(20)), None, ""]
    docs = spark.createDataFrame(list(enumerate(cases)), "doc_id bigint, text string")
    flagged = {r.doc_id for r in toxicity.score(docs, model).collect() if r.toxicity >= 0.3}
    assert flagged == {0, 1, 2}


def test_toxicity_does_not_depend_on_where_a_phrase_starts():
    model = toxicity.ToxicityModel(np.zeros(toxicity.BUCKETS), 0.0, 1.0, 0.0)
    known = {**{f"w{i}": -1.0 - i / 100 for i in range(30)}, **{f"mild{i}": 2.0 + i / 100 for i in range(6)}}
    phrase = [f"mild{i}" for i in range(6)]
    scores = [model.scores([" ".join([*(f"w{i}" for i in range(k)), *phrase, "w28", "w29"])], known)[0] for k in range(13)]
    assert np.allclose(scores, 1 / (1 + np.exp(-2.025)))


def test_models_without_examples_score_everything_alike():
    assert set(quality_classifier.fit([], []).scores(["a b", ""], quality_classifier.TokenHashes())) == {0.5}
    assert len(set(toxicity.fit(["a b"], [0]).scores(["a", "b c"], {}))) == 1


def test_main_text(spark):
    page = (
        "<html><head><title>t</title><script>var a='</p>';</script></head><body><nav><a href='/'>Home</a></nav>"
        "<article><h1>Big &amp; small</h1><p>One\n  line<br>here.<p>Second <b>part</b>.</article>"
        "<div class='comments'><p>I agree.</p></div><footer>&copy; us</footer></body></html>"
    )
    rows = [(1, page, "old"), (2, None, None), (3, "", ""), (4, "<p", "")]
    found = html_extraction.extract(spark.createDataFrame(rows, "page_id bigint, html string, text string"))
    texts = {r.page_id: r.text for r in found.collect()}
    assert texts[1] == "Big & small\n\nOne line here.\n\nSecond part." and texts[2] == texts[3] == ""


def test_text_after_drawings_and_custom_elements_is_kept():
    page = (
        '<title-bar>Top</title-bar><p>One <svg class="icon"/> two.<p>Three.<select-menu><option>Four</select-menu>'
        "<svg><title>no</title><foreignObject><p>no</p></foreignObject></svg><p>Five.<svg><path d='M0'/><p>Six.<select><option>no</select><svg/><p>Seven."
    )
    assert [text for text, _ in html_extraction.leaf_blocks(page)] == ["Top", "One two.", "Three.", "Four", "Five.", "Six.", "Seven."]


def test_personal_data(spark):
    # Invented people, addresses and numbers.
    text = "My name is Ana Keller. Write to ana.k@mail.example.com or call +1 (212) 555-0100, card 4111 1111 1111 1111, host 10.0.0.255 not 10.0.0.256."
    docs = spark.createDataFrame([(1, text), (2, None), (3, "x" * 50_000 + " 1" * 9), (1, text)], "doc_id bigint, text string")
    found = personal_data.find(docs).collect()
    spans = {r.doc_id: [(s.kind, text[s.start : s.end]) for s in r.spans] for r in found}
    assert len(found) == 4 and spans[2] == spans[3] == []
    assert spans[1][:4] == [("email", "ana.k@mail.example.com"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (212) 555-0100")]
    assert ("name", "Ana Keller") in spans[1]
    assert "Ana" not in personal_data.redact(docs).first().text


# Invented people, addresses and passwords.
@pytest.mark.parametrize(
    "text, kind, value",
    [
        ("Ana Keller wrote to us", "name", "Ana Keller"),
        ("yesterday we saw Thomas Brenner at home", "name", "Thomas Brenner"),
        ("MR KELLER said no", "name", "KELLER"),
        ("NAME: Ana Keller", "name", "Ana Keller"),
        ("also Herr Brenner sagte nein", "name", "Brenner"),
        ("je m'appelle Camille Durand et", "name", "Camille Durand"),
        ("me llamo Lucia Romero y vivo", "name", "Lucia Romero"),
        ("my password: correcthorse today", "secret", "correcthorse"),
    ],
)
def test_personal_data_without_an_english_cue(text, kind, value):
    text = "so it was then and there that " * 5 + text
    found = personal_data.field_spans([text, "the password reset page of New York"], personal_data.WordScores(personal_data.default_model()))
    assert [(k, text[a:b]) for k, a, b in found[0]] == [(kind, value)] and found[1] == []


def test_words_that_share_a_row_have_the_scores_of_their_features():
    model = personal_data.default_model()
    words = "My name: is Zoë KELLER, x=1 token=ab12 Été! 中文 12,5 %%% password: É. ana (Ana) a_b".split()
    found = personal_data.WordScores(model).of(["", "", "unseen", "Unseen", *words, ""])
    assert np.allclose(found, model.scores(personal_data.word_features(["unseen", "Unseen", *words])))


def test_long_sequences_decode_like_short_ones():
    rng = np.random.default_rng(2)
    model = crf.Crf({}, np.zeros((0, 4)), rng.normal(0, 1, (4, 4)))
    for _ in range(20):
        scores = rng.normal(0, 3, (200, 4)) + [4, 0, 0, 0]
        scores[[0, -1], 0] += 100
        assert (model.decode_mostly_first(scores) == model.decode([scores])[0]).all()
