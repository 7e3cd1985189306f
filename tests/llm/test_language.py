"""Languages of sentences put together from made-up vocabularies, judged on documents not learned from."""

import random

import numpy as np
import pytest
from lograft.llm import language

STEMS = {"aa": "tho ing wer and ste ble", "bb": "ção não esta para com ões", "cc": "ung sch ein über ßen kei"}


def sentence(pick, lang, words=40):
    return " ".join("".join(pick.choices(STEMS[lang].split(), k=pick.randint(1, 3))) for _ in range(words)) + "."


def test_held_out_accuracy_and_rejection(spark):
    pick = random.Random(5)
    schema = "doc_id bigint, text string, lang string, score string"
    rows = [(i, sentence(pick, lang), lang, "x") for i, lang in enumerate(pick.choices(list(STEMS), k=150))]
    odd = [(900, None, "aa", "x"), (901, "", None, "x"), (902, "12 34 !?", "bb", "x"), (903, sentence(pick, "aa", 1), None, "x")]
    model = language.learn(spark.createDataFrame(rows[:100] + odd, schema))
    held_out = spark.createDataFrame(rows[100:] + odd + rows[-1:] + [(904, "жчя щъы " * 100, None, "x")], schema)
    found = {r.doc_id: r for r in language.identify(held_out, model).collect()}
    assert all(found[i].lang_pred == lang and not found[i].rejected for i, _, lang, _ in rows[100:])
    assert all(found[i].lang_pred == "und" and found[i].score == 0 for i in (900, 901, 902))
    assert found[903].lang_pred == "aa" and not found[903].rejected and found[904].rejected
    kept = language.in_known_language(held_out, model)
    assert kept.schema == held_out.schema and kept.count() == 52


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some words", None)], "doc_id bigint, text string, lang string")
    for table in (docs, docs.limit(0)):
        assert language.identify(docs, language.learn(table)).first().lang_pred == "und"


def test_long_texts_are_counted_in_parts(monkeypatch):
    text = "Several words, é and more " * 30
    whole = language.ngram_counts(text)
    monkeypatch.setattr(language, "_AT_ONCE", 7)
    assert (language.ngram_counts(text) == whole).all()


def test_short_texts_do_not_lower_the_rejection_floor(spark):
    pick = random.Random(6)
    schema = "doc_id bigint, text string, lang string"
    rows = [(i, sentence(pick, lang), lang) for i, lang in enumerate(pick.choices(list(STEMS), k=120))]
    # Made-up words of letters that no other text has.
    short = [(500 + i, "".join(pick.choices("jkqxyzåøæ", k=4)), "aa") for i in range(20)]
    floor = language.learn(spark.createDataFrame(rows, schema)).floor
    assert language.learn(spark.createDataFrame(rows + short, schema)).floor > 0.8 * floor


def test_prediction_is_the_nearest_centroid():
    rng = np.random.default_rng(0)
    centroids = rng.random((6, language.SIZE)).astype(np.float32)
    centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    model = language.Model(list("aabbcc"), centroids, rng.random(language.SIZE), 0.0)
    for text in ("one text", "ein anderer Text", "é" * 50, "abc def " * 40):
        vector = np.log1p(language.ngram_counts(text)) * model.weights
        cosines = [sum(c * vector) / np.sqrt(sum(vector ** 2)) for c in centroids.astype(float)]
        found, score, _ = model.predict(text)
        assert found == model.languages[int(np.argmax(cosines))] and score == pytest.approx(max(cosines), abs=1e-5)
