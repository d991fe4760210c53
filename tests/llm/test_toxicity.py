"""Term matching compared with the edit distance to every term, and scores with held-out labels."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from slotmetrics.llm import toxicity
from slotmetrics.llm.toxicity import Lexicon, Term


def _edits(one: str, two: str) -> int:
    row = list(range(len(two) + 1))
    for i, a in enumerate(one, 1):
        last, row[0] = row[0], i
        for j, b in enumerate(two, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (a != b))
    return row[-1]


def test_matches_are_all_words_one_edit_away():
    rng = random.Random(3)
    letters = "abcä"
    terms = {"".join(rng.choices(letters, k=rng.randrange(2, 8))): rng.random() for _ in range(60)}
    lexicon = Lexicon([Term(text, False, weight) for text, weight in terms.items()])
    words = ["".join(rng.choices(letters + "x", k=rng.randrange(1, 9))) for _ in range(3000)] + list(terms)
    for word in words:
        near = [(_edits(word, text), -weight, text) for text, weight in terms.items() if _edits(word, text) <= (len(text) >= 5)]
        found = lexicon.match(word)
        assert (found and (found[1], found[0].text)) == (min(near)[::2] if near else None)


def test_stems_match_words_that_start_with_them():
    lexicon = Lexicon([Term("grub", True, 1.0), Term("grubby", False, 2.0)])
    assert [lexicon.match(word) and lexicon.match(word)[0].text for word in ("grub", "grubs", "grubbing", "gruby", "gru", "xgrub", "")] == ["grub", "grub", "grub", "grubby", None, None, None]
    assert Lexicon([]).match("word") is None


def test_quoted_and_reported_terms_are_told_from_abuse():
    lexicon = Lexicon([Term("nitwit", False, 1.0)])
    quoted = lambda text: [hit["quoted"] for hit in lexicon.hits(text)[1]]
    assert quoted('Someone shouted "you nitwit" at the bus.') == [True]
    assert quoted("The word nitwit is old, and the insult nitwitt too.") == [True, True]
    assert quoted("You nitwit! Don't call me, NITWIT.") == [False, False]
    words, hits = lexicon.hits("Ä, nitvit")
    assert (words, hits[0]["start"], hits[0]["length"], hits[0]["edits"]) == (2, 3, 6, 1)


def _corpus(spark):
    """Texts made up for the test: the toxic ones insult, some of the others report an insult.

    Every fourth text writes the insults with a wrong letter.
    """
    rng = random.Random(8)
    plain = ["you"] + ["".join(rng.choices("aeioulmnrst", k=6)) for _ in range(300)]
    insults = ["dunghead", "wretchling", "nitwit"]
    rows = []
    for i in range(600):
        words = rng.choices(plain, k=rng.randrange(20, 80))
        toxic = int(i % 5 == 0)
        if toxic:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), rng.choice(insults))
            if i % 4 == 0:
                words = [w.replace("dung", "dumg").replace("wit", "wiit").replace("ling", "lng") for w in words]
        elif i % 7 == 0:
            words.insert(5, f'"{rng.choice(insults)}"')
        rows.append((i, " ".join(words), toxic))
    return spark.createDataFrame(rows, "key long, text string, toxic int")


def test_scores_tell_unseen_toxic_texts(spark):
    rows = _corpus(spark).withColumn("hits", F.lit("a column of that name"))
    seen = F.col("key") % 4 != 0
    model = toxicity.fit_toxicity(rows, rows.where(seen).select("key", "toxic"), "key")
    assert {"nitwit", "dunghead", "wretchling"} == {term.text for term in model.terms}
    unseen = toxicity.score_toxicity(rows.where(~seen), model, "key").join(rows.select(F.col("key").alias("id"), "toxic"), "id")
    right = unseen.where((F.col("score") >= 0.5) == (F.col("toxic") == 1)).count()
    assert right >= 0.95 * unseen.count()


def test_odd_rows(spark):
    rows = _corpus(spark)
    model = toxicity.fit_toxicity(rows, rows.select("key", "toxic"), "key")
    odd = spark.createDataFrame([(None, None), (1, None), (1, ""), (2, "nitwit " * 200_000), (2, "nitwit " * 200_000), (3, "x" * 1_000_000)], "key long, text string")
    scores = [(r.id, r.score) for r in toxicity.score_toxicity(odd, model, "key").collect()]
    assert len(scores) == 6 and all(0 <= score <= 1 for _, score in scores)
    assert len({score for key, score in scores if key != 2}) == 1 and min(score for key, score in scores if key == 2) > 0.5
    assert toxicity.score_toxicity(odd.limit(0), model, "key").count() == 0


def test_nothing_to_learn_from(spark):
    rows = _corpus(spark)
    for labels in (rows.limit(0), rows.where("toxic = 0"), rows.withColumn("toxic", F.lit(None).cast("int"))):
        model = toxicity.fit_toxicity(rows, labels.select("key", "toxic"), "key")
        assert model.terms == [] and toxicity.score_toxicity(rows.limit(3), model, "key").agg(F.max("score")).first()[0] == 0
