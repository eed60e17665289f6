"""Language, toxicity and quality models on small invented texts."""

import random

import numpy as np
import pytest

from venuespread.llm import languages, quality, toxicity
from venuespread.llm.words import word_hashes

SENTENCES = {  # ordinary words of four languages
    "en": "the house and the garden of my brother are where the children would play with their friends every evening".split(),
    "de": "das haus und der garten meines bruders sind wo die kinder jeden abend mit ihren freunden spielen würden".split(),
    "fr": "la maison et le jardin de mon frère sont où les enfants joueraient avec leurs amis chaque soir toujours".split(),
    "es": "la casa y el jardín de mi hermano están donde los niños jugarían con sus amigos cada tarde siempre".split(),
}


def text(rng, lang, n=30):
    return " ".join(rng.choices(SENTENCES[lang], k=n))


def test_languages_and_odd_texts(spark):
    rng = random.Random(1)
    rows = [(i, text(rng, lang), lang, 0.5) for i in range(60) for lang in SENTENCES]
    model = languages.train(spark.createDataFrame(rows, "doc_id long, text string, lang string, score double"))
    fresh = [(i, text(rng, lang), lang, 0.5) for i in range(20) for lang in SENTENCES]
    fresh += [(100, None, None, 0.5), (101, "", None, 0.5), (102, "12 !? 34", None, 0.5), (103, "Der Garten " * 20000, "de", 0.5)]
    out = languages.identify(spark.createDataFrame(fresh, "doc_id long, text string, lang string, score double"), model).collect()
    assert len(out) == len(fresh) and all(0 <= r.score <= 1 for r in out)
    assert np.mean([r.lang_pred == (r.lang or "und") for r in out]) > 0.97
    assert {r.lang_pred for r in out if r.lang is None} == {"und"}


def test_one_language_or_none(spark):
    df = spark.createDataFrame([(1, "a b c", "xx"), (2, "b c d", "xx")], "doc_id long, text string, lang string")
    assert [r.lang_pred for r in languages.identify(df, languages.train(df)).collect()] == ["xx", "xx"]
    assert [r.lang_pred for r in languages.identify(df, languages.train(df.limit(0))).collect()] == ["und", "und"]


def edits_to_a_beginning(term, word):
    row = list(range(len(word) + 1))
    for i, a in enumerate(term, 1):
        row, last = [i], row
        for j, b in enumerate(word, 1):
            row.append(min(last[j] + 1, row[j - 1] + 1, last[j - 1] + (a != b)))
    edits = min(row[max(0, len(term) - 1) :], default=9)
    return row[-1] if edits and len(term) < 6 else edits  # short terms: the whole word


def test_misspellings_equal_brute_force():
    rng = random.Random(5)
    terms = sorted({"".join(rng.choices("abc", k=rng.randrange(4, 9))) for _ in range(25)})
    matcher = toxicity.Matcher({(t, e): 0.9 for t in terms for e in (0, 1)})
    for _ in range(3000):
        word = "".join(rng.choices("abc", k=rng.randrange(1, 11)))
        edits = {t: edits_to_a_beginning(t, word[:9]) for t in terms}
        near = {t: e for t, e in edits.items() if e <= 1}
        matcher.new_words({word})
        found = matcher.seen[word]
        assert (found is None) == (not near), word
        if found:
            assert near[found[0]] == found[1] == min(near.values())


def test_quotations_and_windows_of_any_length():
    matcher = toxicity.Matcher({("blockhead", 0): 0.9, ("twerp", 0): 0.01})
    plain, cited = matcher.score("blockhead"), 0.27
    assert plain == pytest.approx(0.9)
    long = "some words " * 100
    for text in (f"“{long} blockhead {long}”", f'"{long} blockhead {long}"', "İ" * 60 + " “blockhead”", "„a“ and „blockhead“", "“a «b» blockhead”"):
        assert matcher.score(text) == pytest.approx(cited), text
    for text in ("“a” blockhead “b”", '"a" blockhead "b"', "“blockhead\n”", "” blockhead “", "“blockhead"):
        assert matcher.score(text) == plain, text
    # Every match of a window counts, and none outside it.
    assert matcher.score("twerp " * 100) == pytest.approx(1 - 0.99**100)
    assert matcher.score("twerp " * 5000) == pytest.approx(1 - 0.99**200)
    assert matcher.score("“ " * 300_000 + "blockhead") == plain


def test_toxic_terms_misspellings_and_quotations(spark):
    rng = random.Random(2)
    bad = ["blockhead", "nitwits"]  # made up for the test: stands for abuse
    rows = [(i, text(rng, "en") + (f" you {rng.choice(bad)} " + text(rng, "en") if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(200)]
    weights = toxicity.learn(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    matcher = toxicity.Matcher(weights)
    assert matcher.score("what a blockhead he is") > 0.9
    assert 0.5 < matcher.score("what a blokhead he is") < 0.9
    assert matcher.score("they wrote “you blockhead” in the report") < 0.5
    assert matcher.score(text(rng, "en")) == matcher.score("") == matcher.score(None) == 0
    assert matcher.score("ordinary words " * 30000 + "Blockhead!") > 0.9
    clean = spark.createDataFrame([(1, None, 0), (2, "a", 0)], "doc_id long, text string, toxic int")
    assert toxicity.learn(clean) == toxicity.learn(clean.limit(0)) == {}
    assert [r.score for r in toxicity.rate(clean, {}).collect()] == [0, 0]


def test_misspelled_short_terms(spark):
    rng = random.Random(4)
    # Made up for the test: "twerp" stands for abuse.
    rows = [(i, text(rng, "en") + (" you twerp " + text(rng, "en") if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(200)]
    matcher = toxicity.Matcher(toxicity.learn(spark.createDataFrame(rows, "doc_id long, text string, toxic int")))
    for word in ("twerp", "tw3rp", "dwerp", "twrp", "tweerp"):
        assert matcher.score(f"what a {word} he is") >= 0.7, word
    assert matcher.score("what a tw3rpish thing") == 0


def test_pair_sum_identity():
    rng = np.random.default_rng(0)
    x, w, v = rng.normal(size=(5, 7)), rng.normal(size=7), rng.normal(size=(7, 3))
    pairs = [sum(v[i] @ v[j] * r[i] * r[j] for i in range(7) for j in range(i)) for r in x]
    assert quality.raw_score(x, 0.5, w, v) == pytest.approx(0.5 + x @ w + pairs)


def test_quality_of_held_out_texts(spark):
    rng = random.Random(3)

    def junk():
        return text(rng, "en").upper().replace(" ", "!! ")

    rows = [(i, junk() if i % 5 == 0 else text(rng, "en"), int(i % 5 > 0), i, None) for i in range(300)]
    schema = "doc_id long, text string, quality int, n_chars long, score string"
    model = quality.train(spark.createDataFrame(rows[:200], schema), "quality")
    out = quality.score(spark.createDataFrame(rows[200:] + [(900, None, 0, None, "x"), (901, "", 0, -5, "x")], schema), model).collect()
    assert len(out) == 102 and all(0 <= r.score <= 1 for r in out)
    assert np.mean([(r.score > 0.5) == r.quality for r in out if r.doc_id < 900]) > 0.97
    assert quality.fit(np.zeros((0, 4), np.float32), np.zeros(0))[0] == 0


def test_word_hashes_split_like_white_space():
    texts = ["a b  a\n", None, "", " ", "b a\tc", "über a", "x" * 5000 + " a"]
    ids = {}
    for t, hashes in zip(texts, word_hashes(texts), strict=True):
        words = (t or "").split()
        assert len(words) == len(hashes)
        for w, h in zip(words, hashes.tolist(), strict=True):
            assert ids.setdefault(w, h) == h
    assert len(set(ids.values())) == len(ids)
