"""Vectors, URLs, archives and tool calls, on made-up rows with odd ones among them."""

import hashlib
import json
import os
import random

import numpy as np
from pyspark.sql import functions as F

from curbside.llm import top_matches, url_rules, warc
from curbside.llm.components import connected_components
from curbside.llm.tool_calls import link_tool_calls


def test_top_matches_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(top_matches, "BLOCK", 100)
    monkeypatch.setattr(top_matches, "GROUP", 7)
    rng = np.random.default_rng(1)
    x = np.concatenate([rng.normal(size=(300, 4)), np.repeat(rng.normal(size=(1, 4)), 200, axis=0)]).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(1000, None), (1050, []), (1100, [1.0, None, 1.0, 1.0]), (1150, [float("nan")] * 4), (1200, [float("inf")] * 4), (1250, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = sorted(tuple(r) for r in top_matches.top_matches(table, F.col("vec_id") % 50 == 0).collect())
    y = np.floor(256 * x.astype(float)).astype(int)
    expected = []
    for q in range(0, 500, 50):
        best = sorted((-int(s), i) for i, s in enumerate(y @ y[q]) if i != q)[:5]
        expected += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert found == expected
    assert top_matches.top_matches(table.limit(0), F.lit(True)).count() == 0


def test_url_rules(spark):
    rules = [url_rules.site_rule("block", "net/"), url_rules.site_rule("allow", "example.net/en/"), *url_rules.UNWANTED]
    cases = {
        "https://www.Example.NET/en/1?x#y": ("www.example.net", "/en/1", "example.net/en/", "allow"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://a.org/casino/1": ("a.org", "/casino/1", None, "block"),
        "http://a.org/casinos": ("a.org", "/casinos", None, "allow"),
        "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    table = spark.createDataFrame([(u,) for u in cases], "url string")
    assert {r.url: tuple(r)[1:] for r in url_rules.judge_urls(table, rules).collect()} == cases


def test_archives_give_back_what_was_written(spark, tmp_path):
    rng = random.Random(3)
    big = "".join(rng.choice("abc é") for _ in range(200_000))
    html = {1: "x" * 1000, 2: "x" * 1000, 3: "x" * 1000, 4: "y" * 999, 5: "y" * 999, 6: None, 7: "", 8: big, 9: "a\r\n\r\nb"}
    table = spark.createDataFrame([(i, f"http://a.org/{i}\n" if i > 1 else None, h) for i, h in html.items()], "page_id long, url string, html string")
    path = os.path.join(tmp_path, "archive")
    warc.write_warc(table.repartition(3), path)
    rows = {int(r.record_id.split(":")[-1]): r for r in warc.read_warc(spark, path).collect()}
    assert {i for i, r in rows.items() if r.record_type == "revisit"} == {1, 2} and rows[1].refers_to == "urn:page:3"
    for i, r in rows.items():
        data = (html[i] or "").encode()
        assert r.payload_digest == hashlib.sha1(data).hexdigest() and r.payload_bytes == len(data)
        assert r.payload is None if i in (1, 2) else bytes(r.payload) == data
    one = warc.read_warc(spark, path, payload=False).where("record_id = 'urn:page:8'").collect()
    assert len(one) == 1 and one[0].payload is None and one[0].payload_bytes == len(big.encode())


def test_tool_calls_are_linked_ordered_and_checked(spark):
    # conversations made up for this test
    calls = [("c", "a", 1, "f", '{"n": 1, "b": "x"}', None), ("c", "b", 3, "f", '{"n": "1"}', "a"), ("c", "d", 5, "f", "[1]", "b"),
             ("c", "b", 4, "f", "{}", None), ("c", "p", 6, "g", "{}", "q"), ("c", "q", 7, "g", "{}", "p"), ("c", None, 8, "f", "{}", None)]
    results = [("c", "a", 2, "ok"), ("c", "a", 9, "late"), ("c", "z", 3, "lost"), ("c", "d", 6, None)]
    schemas = [("f", "n", "integer", True), ("f", "b", "string", False)]
    found = {r.call_id: r for r in link_tool_calls(
        spark.createDataFrame(calls, "conv_id string, call_id string, turn int, tool string, arguments string, after string"),
        spark.createDataFrame(results, "conv_id string, call_id string, turn int, content string"),
        spark.createDataFrame(schemas, "tool string, parameter string, type string, required boolean")).collect()}
    assert {i: (r.step, r.status, r.errors) for i, r in found.items()} == {
        "a": (0, "linked", []), "b": (1, "no_result", ["not integer n"]), "d": (2, "linked", ["not an object"]),
        "p": (None, "no_result", ["unknown tool"]), "q": (None, "no_result", ["unknown tool"]), "z": (None, "no_call", [])}
    assert found["a"].message == '{"arguments":{"b":"x","n":1},"id":"a","name":"f","result":"ok"}'
    assert json.loads(found["d"].message)["arguments"] is None


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(10, 200)] + [(500, 300), (300, 400), (7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 10 for i in range(10, 201)} | {300: 300, 400: 300, 500: 300}
