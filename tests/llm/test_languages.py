"""Language profiles: held-out accuracy on the given texts, exact counts and odd rows."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from curbside.llm import language_id
from curbside.llm.tables import read_table


def test_held_out_documents_are_named_right(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    found = language_id.document_languages(spark, root).join(read_table(spark, root, "documents").select("doc_id", "lang"), "doc_id")
    right, total = found.where("held_out").agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert total > 200 and right >= 0.99 * total
    assert found.where("score < 0 or score > 1 or score is null").count() == 0


@pytest.fixture(scope="module")
def learned(spark):
    # made-up texts, with a null language and a null text
    rows = [("der hund und die katze", "de"), ("Der Wald, DER Baum!", "de"), ("the dog and the cat", "en"), ("où est le château", "fr"),
            ("nothing", None), (None, "it"), ("12 34", "xx")]
    return language_id.learn_languages(spark.createDataFrame(rows, "text string, lang string").repartition(3), 30)


def test_profiles_hold_the_most_frequent_ngrams(learned):
    assert learned.languages == ["de", "en", "fr"]
    counts = Counter()
    for word in "der hund und die katze der wald der baum".split():
        padded = f"\0{word}\0"
        counts.update(padded[i:i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1) if padded[i:i + n] != "\0")
    best = sorted(counts.values(), reverse=True)[:30]
    places = learned.places[0][:-1]
    assert sorted(places[places < 30]) == list(range(30))

    def number(gram):
        value = 0
        for c in gram:
            value = value << 21 | ord(c)
        return value | {1: 0, 2: 1 << 62, 3: -1 << 63}[len(gram)]

    by_number = {number(g): n for g, n in counts.items()}
    assert [by_number[learned.grams[i]] for i in np.argsort(places)[:30]] == best


def test_counts_do_not_depend_on_how_letters_are_cut(monkeypatch):
    letters = np.random.default_rng(1).integers(0, 5, 1000).astype(np.uint32)
    whole = language_id._gram_counts([letters])
    monkeypatch.setattr(language_id, "LETTERS", 7)
    assert all((a == b).all() for a, b in zip(whole, language_id._gram_counts([letters[:300], letters[300:]])))


def test_odd_texts(spark, learned):
    rows = [(0, None), (1, ""), (2, "123 !? \n"), (3, "Die Katze"), (4, "the " * 50_000), (5, "x" * 200_000), (6, "Château"), (7, "日本語"), (8, "Die Katze")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.l for r in table.select("doc_id", language_id.language(F.col("text"), learned).alias("l")).collect()}
    assert [found[i].lang for i in (0, 1, 2)] == ["und"] * 3 and found[0].score == 0
    assert [found[i].lang for i in (3, 4, 6, 8)] == ["de", "en", "fr", "de"]
    assert all(0 <= f.score <= 1 for f in found.values())


def test_nothing_learned(spark):
    nothing = language_id.learn_languages(spark.createDataFrame([], "text string, lang string"))
    table = spark.createDataFrame([("some text",)], "text string")
    assert table.select(language_id.language(F.col("text"), nothing)["lang"]).first()[0] == "und"
