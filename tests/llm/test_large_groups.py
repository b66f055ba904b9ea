"""Large groups and large rule sets are split over tasks without changing the answer."""

import random

import numpy as np
from pyspark.sql import functions as F

from curbside.llm import near_duplicates, top_matches, url_rules


def test_a_large_group_of_copies_is_dealt_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "PART", 4)
    rnd = random.Random(5)
    base = [f"w{i}" for i in range(60)]
    texts = {}
    for i in range(120):  # copies that each differ a little, some of them just too much
        words = list(base)
        for at in rnd.sample(range(60), rnd.choice((0, 1, 2, 3))):
            words[at] = f"x{rnd.randrange(1000)}"
        texts[i] = " ".join(words)
    texts |= {200: None, 201: "", 202: "one two", 203: "One  two"}
    sets = {i: {tuple(w[j:j + 3]) for j in range(max(1, len(w) - 2))} if w else set()
            for i, t in texts.items() for w in [(t or "").lower().split()]}
    group = {i: i for i in texts}
    changed = True
    links = [(a, b) for a in texts for b in texts if a < b and sets[a]
             and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    found = near_duplicates.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), 3, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in texts}


def test_more_vectors_get_more_pivots(spark, monkeypatch):
    for name, value in {"PIVOTS": 2, "CELL": 20, "BLOCK": 15, "GROUP": 3}.items():
        monkeypatch.setattr(top_matches, name, value)
    x = np.random.default_rng(2).integers(-3, 4, size=(400, 3)).astype(float)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = sorted(tuple(r) for r in top_matches.top_matches(table, F.col("vec_id") % 50 == 0, k=3, scale=1).collect())
    want = [(q, place, i, -s) for q in range(0, 400, 50)
            for place, (s, i) in enumerate(sorted((-int(v), i) for i, v in enumerate(x @ x[q]) if i != q)[:3], 1)]
    assert found == want


def test_ten_thousand_rules_equal_trying_every_rule(spark):
    rnd = random.Random(8)
    word = lambda: "".join(rnd.choice("abcdeAB1") for _ in range(rnd.randint(1, 4)))
    rules = []
    for _ in range(10_000):
        kind = rnd.choice(("site", "word"))
        name = f"{word().lower()}.{rnd.choice(('org', 'net'))}/{word()}" if kind == "site" else rnd.choice((word(), f"{word()}-{word()}", "é" + word()))
        rules.append((rnd.choice(("allow", "block")), kind, name))
    odd = [("allow", "word", None), ("block", "word", ""), ("ask", "word", "a"), (None, "site", "a.org/"), ("block", "host", "a"), rules[0]]
    read = url_rules.read_rules(spark.createDataFrame(rules + odd, "verdict string, kind string, name string"))
    assert len(read) == len(set(rules))
    urls = [f"http://{word()}.{word()}.{rnd.choice(('org', 'net'))}/{word()}/{word()}-{word()}?{word()}" for _ in range(150)] + [None, "a", "http://"]
    table = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "id int, url string, rule string")
    found = {r.id: (r.rule, r.verdict) for r in url_rules.judge_urls(table, read).collect()}
    import re
    ordered = [(r, re.compile(r.pattern)) for r in sorted(read, key=lambda r: (not r.site, -len(r.name), r.name, r.verdict))]
    for i, url in enumerate(urls):
        place = "".join(url_rules.split_url(url))
        rule = next((r for r, pattern in ordered if pattern.search(place)), None)
        assert found[i] == (rule.name if rule and rule.site else None, rule.verdict if rule else "allow")
    assert {v for _, v in found.values()} == {"allow", "block"} and any(r for r, _ in found.values())
