"""Language profiles: accuracy on texts they have not seen, and their algebra."""

import random

import numpy as np

from streamtally.llm import languages
from tests.llm import rows

# Made-up languages: syllables that their words are drawn from.
SYLLABLES = {"aa": ["ka", "to", "mi", "re"], "bb": ["sch", "ung", "el", "or"], "cc": ["ña", "ci", "ón", "re"],
             "dd": ["при", "вет", "ка", "на"]}


def prose(language, words, draw):
    return " ".join("".join(draw.choices(SYLLABLES[language], k=draw.randint(1, 4))) for _ in range(words))


def test_unseen_texts_get_their_language(spark):
    draw = random.Random(4)
    learnt = [(prose(name, 40, draw), name) for name in SYLLABLES for _ in range(30)]
    learnt += [(None, "aa"), ("", "bb"), ("text of no known language", None)]
    prototypes = languages.learn_languages(spark.createDataFrame(learnt, "text string, lang string").repartition(4))
    assert prototypes.languages == sorted(SYLLABLES)
    unseen = [(i, prose(name, words, draw).upper(), name, "x") for i, (name, words) in
              enumerate((name, words) for name in SYLLABLES for words in [5] * 20 + [50_000])]
    unseen += [(None, None, "und", "x"), (None, "", "und", "x"), (None, "12 :-) \n", "und", "x")]
    df = spark.createDataFrame(unseen, "doc_id long, text string, lang string, score string")
    got = languages.identify_languages(df, prototypes).collect()
    assert len(got) == len(unseen)
    assert np.mean([r.language.lang_pred == r.lang for r in got]) > 0.97
    assert all(0 <= r.language.score <= 1 and r.score == "x" for r in got)
    assert all(r.language.lang_pred == "und" and r.language.score == 0 for r in got if r.lang == "und")


def test_nothing_learnt_and_nothing_to_predict(spark):
    prototypes = languages.learn_languages(rows.empty(spark))
    assert [r.language.lang_pred for r in languages.identify_languages(rows.odd(spark), prototypes).collect()] == ["und"] * 4
    assert languages.identify_languages(rows.empty(spark), prototypes).count() == 0
    single = languages.learn_languages(spark.createDataFrame([("only text", "aa")], "text string, lang string"))
    assert single.predict(["only text"])[0] == ["aa"]


def test_vectors_are_nearly_orthogonal_and_pieces_add_up(monkeypatch):
    grams = np.array([(a << 42) | (b << 21) | c for a, b, c in [(97, 98, 99), (98, 97, 99), (99, 98, 97), (97, 97, 98)]])
    vectors = languages.gram_vectors(grams)
    likeness = vectors @ vectors.T / languages.DIMENSIONS
    assert np.abs(likeness - np.eye(4)).max() < 0.15
    text = prose("aa", 3000, random.Random(1))
    whole = languages.text_vectors([text])
    monkeypatch.setattr(languages, "PIECE_CHARS", 500)
    assert (whole @ languages.text_vectors(["x", text])[1]).item() > 0.995
