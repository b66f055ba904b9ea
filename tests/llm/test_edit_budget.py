"""Benchmark items with many edits, against a plain edit-distance search."""

import random

import numpy as np
import pytest

from curbside.llm.decontamination import benchmark_matches


def fewest_edits(item: str, text: str) -> int:
    """Edits that turn ``item`` into the stretch of ``text`` that is most like it."""
    letters = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    cost, steps = np.zeros(len(letters) + 1, int), np.arange(len(letters) + 1)
    for char in item:
        below = cost + 1
        below[1:] = np.minimum(below[1:], cost[:-1] + (letters != ord(char)))
        cost = np.minimum.accumulate(below - steps) + steps
    return int(cost.min())


@pytest.mark.parametrize("max_error", [0.05, 0.1, 0.2, 0.3])
def test_every_item_within_its_budget_is_found(spark, max_error):
    rng = random.Random(int(100 * max_error))
    words = lambda chars: "".join(rng.choice("aeinorst   ") for _ in range(2 * chars + 9))
    text = lambda chars: " ".join(words(chars).split())[:chars - 1] + "z"
    items, docs = [], []
    for i, chars in enumerate([10, 11, 15, 19, 20, 27, 39, 40, 41, 60, 60, 80, 99, 100, 120, 139, 140, 200, 333, 500]):
        items.append((i, text(chars)))
        for more in (-1, 0, 1, 2):  # edits just within and just beyond the budget
            letters = list(items[-1][1])
            for _ in range(max(int(max_error * chars + 1e-9) + more, 0)):
                at = rng.randrange(len(letters))
                letters[at:at + 1] = rng.choice([["x"], [], [letters[at], "x"]])
            docs.append((len(docs), " ".join((text(50) + " " + "".join(letters) + " " + text(300)).split())))
    found = benchmark_matches(spark.createDataFrame(docs, "doc_id long, text string"),
                              spark.createDataFrame(items, "item_id long, text string"), max_error, min_chars=10).collect()
    want = {(d, i) for d, doc in docs for i, item in items if fewest_edits(item, doc) <= int(max_error * len(item) + 1e-9)}
    assert {(r.doc_id, r.item_id) for r in found} == want and len(want) >= 40
    for r in found:
        assert fewest_edits(dict(items)[r.item_id], dict(docs)[r.doc_id]) <= r.edits <= max_error * len(dict(items)[r.item_id]) + 1e-9


def test_a_budget_that_fits_anything_is_refused(spark):
    table = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    with pytest.raises(ValueError):
        benchmark_matches(table, table.withColumnRenamed("doc_id", "item_id"), 0.5)
