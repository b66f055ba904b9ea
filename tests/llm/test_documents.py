"""Document operators against brute-force versions, on made-up texts with odd rows among them."""

import collections
import hashlib
import os
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from curbside.llm import near_duplicates, personal_data, repeated_passages, toxicity
from curbside.llm.decontamination import benchmark_matches
from curbside.llm.id_filter import without
from curbside.llm.packing import pack_documents, plan_packing, token_ids

WORD = re.compile(r"[^ \t-\r]+")
SCHEMA = "doc_id long, text string, doc string"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: random words, edited copies, a shared passage, runs, and odd rows."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeföß") for _ in range(rng.randint(1, 5)))
    passage = " ".join(word() for _ in range(60))
    found = {}
    for i in range(0, 300, 3):
        words = [word() for _ in range(rng.randint(1, 200))]
        found[i] = " ".join(words)
        for copy in (1, 2):
            edited = [word() if rng.random() < 0.03 * copy else w for w in words]
            found[i + copy] = "\n".join(edited) if copy == 1 else " ".join(edited).upper()
        if i % 5 == 0:
            found[i + 1] += " " + passage
    found |= {900: None, 901: "", 902: " \t\n", 903: "one", 904: "One", 905: "a " * 500, 906: "x y " * 300,
              907: "long" * 50_000, 908: found[0], 909: found[0]}
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "extra") for i, t in texts.items()], SCHEMA).repartition(5)


def test_near_duplicates_are_all_found(docs, texts):
    sets = {}
    for i, text in texts.items():
        w = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
        sets[i] = {tuple(w[k:k + 3]) for k in range(len(w) - 2)} or ({tuple(w)} if w else set())
    component = {i: i for i in sets}
    for _ in range(6):
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 85 * (len(sets[a]) + len(sets[b]) - common):
                    component[a] = component[b] = min(component[a], component[b])
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(docs, 3, 85).collect()}
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in found.items()} == {
        i: (len(sets[i]), component[i], component[i] == i) for i in sets}


@pytest.mark.parametrize("percent", [70, 80, 85, 90, 100])
def test_pairs_at_the_threshold_share_a_band(percent):
    bands = near_duplicates.band_count(percent)
    assert (1 - (percent / 100) ** near_duplicates.ROWS) ** bands <= 1 / 80_000
    text = pa.RecordBatch.from_arrays([pa.array([1]), pa.array(["one two three four"])], names=["doc_id", "text"])
    sketch = next(near_duplicates._sketches(3, bands)(iter([text])))
    assert len(set(sketch.column("bands")[0].as_py())) == bands


def test_near_duplicates_of_no_documents(docs):
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_repeated_passages_match_a_count_of_all_windows(docs, texts):
    words = {i: WORD.findall(t or "") for i, t in texts.items()}
    count = collections.Counter(tuple(w[k:k + 35]) for w in words.values() for k in range(len(w) - 34))
    for row in repeated_passages.remove_repeated_passages(docs, 35).collect():
        w, gone = words[row.doc_id], set()
        for k in range(len(w) - 34):
            if count[tuple(w[k:k + 35])] > 1:
                gone.update(range(k, k + 35))
        assert (row.n_words, row.n_removed) == (len(w), len(gone))
        assert row.text == " ".join(x for k, x in enumerate(w) if k not in gone)


def test_packing_is_an_exact_round_trip(docs, texts):
    folder = os.environ["TOKENIZER_DIR"]
    rows = pack_documents(docs, capacity=128, end_id=0, with_ids=True).collect()
    sequences, documents = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        documents[r.doc_id].append(r)
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 128
    for i, text in texts.items():
        pieces = sorted(documents[i], key=lambda r: r.piece)
        assert sum((r.ids for r in pieces), []) == [*token_ids(text or "", folder).tolist(), 0]
        assert all(r.length == 128 for r in pieces[1:])
    assert len(sequences) <= 1.02 * sum(r.length for r in rows) / 128 + 1


def test_both_tokenizers_agree():
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    full = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for text in ("It's  a\n\n test, 123 ½ of «naïve» cafés…", "<|endoftext|> 你好   👋", "Ωmega\tЖук  ", "  ", "don't we'll I'D"):
        assert token_ids(text, folder).tolist() == full.encode(text, add_special_tokens=False).ids


def test_packing_plan_places_every_piece_once():
    rng = random.Random(1)
    counts = {n: rng.randint(1, 50) for n in rng.sample(range(1, 101), 60)}
    plan = plan_packing(counts, 100)
    fill = collections.Counter()
    for k, (length, first, sequence, offset, each) in enumerate(plan.tolist()):
        end = plan[k + 1][1] if k + 1 < len(plan) and plan[k + 1][0] == length else counts[length]
        for rank in range(first, end):
            fill[sequence + (rank - first) // each] += length
    assert sum(fill.values()) == sum(n * c for n, c in counts.items()) and max(fill.values()) <= 100


def test_personal_data_spans():
    # every value below is made up for this test
    text = ("mail a.b@c.org_d@e.fr, ip 10.0.0.256 or 10.1.2.3; card 4111 1111 1111 1111, not 4111 1111 1111 1112; "
            "call +1 (555) 010-9999. IBAN GB82 WEST 1234 5698 7654 32, ssn 123-45-6789")
    kinds = [(s.kind, text[s.start:s.end]) for s in personal_data.find_spans(text)]
    assert kinds == [("email", "a.b@c.org"), ("email", "_d@e.fr"), ("ip", "10.1.2.3"), ("card", "4111 1111 1111 1111"),
                     ("phone", "+1 (555) 010-9999"), ("iban", "GB82 WEST 1234 5698 7654 32"), ("national_id", "123-45-6789")]
    assert personal_data.redact("to a@b.org!") == "to <EMAIL>!"
    assert personal_data.redact(None) is None and personal_data.find_spans("9" * 200_000) == []


@pytest.mark.parametrize("before, iban, after", [
    # account numbers from the standard's public examples, in sentences made up for this test
    ("", "DE89370400440532013000", " BIC COBADEFFXXX"), ("", "DE89 3704 0044 0532 0130 00", " 2024 EUR"),
    ("IBAN ", "GB82 WEST 1234 5698 7654 32", " AND MORE"), ("REF AB12 ", "DE89370400440532013000", " BIC"),
    ("", "NO9386011117947", " A B C D E F G H I J K L M N O P Q R S T"), ("", "DE89370400440532013000", ""),
])
def test_ibans_among_capitals_and_numbers(before, iban, after):
    text = before + iban + after
    assert [text[s.start:s.end] for s in personal_data.find_spans(text) if s.kind == "iban"] == [iban]
    assert iban not in personal_data.redact(text)


def test_redaction_keeps_rows_and_columns(docs):
    hidden = personal_data.redact_personal_data(docs)
    assert hidden.columns == docs.columns and hidden.count() == docs.count()
    assert hidden.where("text is null").count() == 1


def test_toxicity_learns_offending_sentences(spark):
    rng = random.Random(2)
    plain = lambda: " ".join(rng.choice(["sun", "rain", "tree", "road", "house", "river"]) for _ in range(8))
    rows = []
    for i in range(600):
        sentences = [plain() for _ in range(rng.randint(1, 8))]
        if i % 4 == 0:
            sentences[rng.randrange(len(sentences))] += " grumbleword"  # made up for this test
        rows.append((i, ". ".join(sentences), int(i % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity(table.where("doc_id < 400").select("doc_id", "text"),
                                    table.select("doc_id", "toxic").union(spark.createDataFrame([(None, 1), (3, None)], "doc_id long, toxic int")))
    for r in table.where("doc_id >= 400").select("toxic", toxicity.toxicity(F.col("text"), model).alias("t")).collect():
        assert (r.t.score >= 0.5) == bool(r.toxic)
        assert all("grumbleword" in s for s in r.t.offending) and len(r.t.offending) == r.toxic
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "...")], "doc_id long, text string")
    assert [r.s for r in odd.select(toxicity.toxicity(F.col("text"), model)["score"].alias("s")).collect()] == [0, 0, 0]


def test_long_clean_texts_are_not_toxic(spark):
    rng = random.Random(6)
    plain = lambda: " ".join(rng.choice(["sun", "rain", "tree", "road", "house", "river"]) for _ in range(8))
    rows = []
    for i in range(600):
        # made up for this test: "grumbleword" always offends, "perhapsword" is only more frequent in toxic texts
        extra = (" grumbleword" if i % 4 == 0 else "") + (" perhapsword" if rng.random() < (0.6 if i % 4 == 0 else 0.2) else "")
        rows.append((i, ". ".join([plain(), plain() + extra, plain()]), int(i % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    neutral, ordinary = "The sun is out. " * 100_000, "The sun is out perhapsword. " * 100_000
    long = spark.createDataFrame([(1, neutral), (2, ordinary), (3, neutral + "A grumbleword.")], "doc_id long, text string")
    found = {r.doc_id: r.t for r in long.select("doc_id", toxicity.toxicity(F.col("text"), model).alias("t")).collect()}
    assert found[1].score < 0.5 and found[2].score < 0.5 and not found[1].offending and not found[2].offending
    assert found[3].score >= 0.5 and found[3].offending == ["A grumbleword."]


def test_benchmark_items_are_found_despite_edits(spark):
    rng = random.Random(4)
    text = lambda n: " ".join("".join(rng.choice("aeionrst") for _ in range(rng.randint(2, 7))) for _ in range(n))
    items = [(i, text(30)) for i in range(20)] + [(98, None), (99, "short")]
    rows = [(100, None), (101, ""), (102, text(2000)), (103, "short")]
    for i, item in items[:20]:
        letters = list(item)
        for _ in range(i // 2):
            letters[rng.randrange(len(letters))] = "x"
        rows.append((i, text(i) + "\n\n" + "".join(letters).upper().replace(" ", "  ") + " " + text(50)))
    found = benchmark_matches(spark.createDataFrame(rows, "doc_id long, text string"),
                              spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i) for i in range(20)] + [(103, 99)]
    for r in found:
        assert r.edits <= r.doc_id // 2
        if not r.edits:
            assert " ".join(dict(rows)[r.doc_id][r.start:r.end].lower().split()) == dict(items)[r.item_id]


def test_short_benchmark_items_are_found_as_whole_words(spark):
    items = [(1, "What is  7 x 8?"), (2, "tree"), (3, "Tree"), (4, " "), (5, ""), (6, None), (7, "你好吗"), (8, "x" * 39)]
    docs = [(10, "He asked: what is 7\nx 8? Nobody knew."), (11, "trees, street, subtree"), (12, "“tree” tre"), (13, "e tree"),
            (14, "他说你好吗然后"), (15, "x" * 40), (16, "é " + "X" * 39), (17, ""), (18, None), (19, "What is 7 x 9?")]
    found = benchmark_matches(spark.createDataFrame(docs, "doc_id long, text string").coalesce(1),
                              spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.start, r.end, r.edits) for r in found) == [
        (10, 1, 10, 24, 0), (12, 2, 1, 5, 0), (12, 3, 1, 5, 0), (13, 2, 2, 6, 0), (13, 3, 2, 6, 0),
        (14, 7, 2, 5, 0), (16, 8, 2, 41, 0)]


def test_without_drops_only_the_named_rows(docs, spark):
    ids = spark.createDataFrame([(0,), (900,), (None,), (12345,)], "doc_id long")
    left = {r.doc_id for r in without(docs, ids).collect()}
    assert left == {r.doc_id for r in docs.collect()} - {0, 900}
