import math
from collections import Counter

import numpy as np
import pyarrow as pa

from tessera.llm.scan import text_slices
from tessera.llm.url_filter import BACKOFF, ORDER, SITE_RULES, judge_urls, log_likelihoods, train

from .rows import words

SCHEMA = "page_id long, url string"


def judged(spark, urls, **options):
    rows = spark.createDataFrame(list(enumerate(urls)), SCHEMA).selectExpr("*", "'x' as rule", "'y' as score", "'z' as Host")
    return [r.asDict() for r in judge_urls(rows, **options).orderBy("page_id").collect()]


def test_host_path_and_longest_rule(spark):
    cases = {
        "http://example.NET/en/1?x=/": ("example.net", "/en/1", "example.net/en/", "allow"),
        "https://m.example.net/enough": ("m.example.net", "/enough", "net/", "block"),
        "https://a.example.com/de/": ("a.example.com", "/de/", "example.com/de/", "block"),
        "https://badexample.com/de/": ("badexample.com", "/de/", None, None),
        "ftp://x.org/fr/a://b/": ("x.org", "/fr/a://b/", "org/fr/", "allow"),
        "http://example.net?en/": ("example.net", "", None, None),
        "http://a.net#/x": ("a.net", "", None, None),
        "no link": ("", "", None, None), "": ("", "", None, None), None: ("", "", None, "allow"),
        "http://É.net/\n?": ("É.net", "/\n", "net/", "block"),
    }
    for row, (url, (host, path, rule, verdict)) in zip(judged(spark, list(cases)), cases.items(), strict=True):
        assert (row["url"], row["host"], row["path"], row["rule"]) == (url, host, path, rule)
        assert row["verdict"] == verdict or verdict is None


def test_likelihood_equals_a_direct_sum(spark):
    urls = ["http://a.b/abab", "http://a.b/ab", "é", ""]
    counts = train(spark.createDataFrame([(u, "block") for u in urls], "url string, verdict string"))["block"]
    seen = Counter()
    for url in urls:
        text = b"\1" + url.encode() + b"\2"
        seen.update(text[i - k:i] for i in range(1, len(text) + 1) for k in range(min(i, ORDER + 1) + 1))

    def direct(url):
        text, total = b"\1" + url.encode() + b"\2", 0.0
        for i in range(1, len(text)):
            p = 1 / 256
            for k in range(min(i, ORDER) + 1):
                p = (seen[text[i - k:i + 1]] + BACKOFF * p) / (seen[text[i - k:i]] + BACKOFF)
            total += math.log(p)
        return total

    probes = [*urls, "http://b.a/new"]
    _, part = next(text_slices(pa.array(probes)))
    assert np.allclose(log_likelihoods(part, counts), [direct(u) for u in probes])


def test_urls_without_a_rule_follow_those_they_resemble(spark):
    import random
    rng = random.Random(1)

    def some(n, name, top):
        return [f"http://{w}.{top}/{name}-{rng.choice(words(rng, 3))}/{i}" for i, w in enumerate(words(rng, n))]

    rules = {"bad/": "block", "good/": "allow"}
    urls = some(1500, "casino", "bad") + some(1500, "library", "good") + some(200, "casino", "new") + some(200, "library", "new")
    verdicts = [r["verdict"] for r in judged(spark, urls, rules=rules)]
    assert verdicts[3000:3200].count("block") >= 190 and verdicts[3200:].count("allow") >= 190


def test_nothing_to_learn_from(spark):
    assert [r["verdict"] for r in judged(spark, ["http://a.org/x", "http://b.net/"])] == ["allow", "block"]
    assert judged(spark, []) == [] and SITE_RULES
