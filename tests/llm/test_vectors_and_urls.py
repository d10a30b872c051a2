"""Vector search against brute force, and URL rules on single addresses."""

import numpy as np
from pyspark.sql import functions as F

from gridflex.llm import url_rules, vector_search


def test_nearest_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "QUERIES", 5)
    monkeypatch.setattr(vector_search, "VECTORS", 40)
    r = np.random.default_rng(0)
    vectors = {i: (r.normal(size=6) if i % 3 else np.full(6, 0.5)).tolist() for i in range(200)}
    odd = [(1000, None), (1020, []), (1040, [1.0, None]), (1060, [float("nan")] * 6), (None, [1.0] * 6)]
    schema = "vec_id long, embedding array<double>"
    got = vector_search.nearest(spark.createDataFrame([*vectors.items(), *odd], schema), F.col("vec_id") % 20 == 0, 7)
    whole = {i: np.floor(64 * np.array(v)) for i, v in vectors.items()}
    want = []
    for q in range(0, 200, 20):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:7]
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert sorted(map(tuple, got.collect())) == want
    assert vector_search.nearest(spark.createDataFrame([], schema), F.lit(True)).count() == 0
    assert vector_search.nearest(spark.createDataFrame([(1, [1.0])], schema), F.lit(True)).count() == 0


def test_longest_rule_decides(spark):
    urls = {
        "http://A.Example.org/en/123": ("a.example.org", "/en/123", "example.org/en/1", "block"),
        "http://notexample.org/en/1?x=/es/": ("notexample.org", "/en/1", "org/", "allow"),
        "https://shop.com/de/#a": ("shop.com", "/de/", "com/de/", "block"),
        "https://shop.com/DE/": ("shop.com", "/DE/", None, "allow"),
        "http://org": ("org", "", None, "allow"),
        "http://my.casino-win.net/": ("my.casino-win.net", "/", None, "block"),
        "http://casinos.net/": ("casinos.net", "/", None, "allow"),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(i, u, "h") for i, u in enumerate(urls)] * 2
    pages = spark.createDataFrame(rows, "page_id long, url string, host string")
    want = sorted(((i, *x) for i, x in enumerate(urls.values())), key=str)
    assert sorted(map(tuple, url_rules.judge_urls(pages).distinct().collect()), key=str) == want
    assert url_rules.judge_urls(pages).count() == len(rows)
    assert url_rules.judge_urls(pages.limit(0)).count() == 0
