import math
from collections import Counter

from tessera.llm.secrets import find_secrets, random_windows, scan_secrets

from .rows import by_id, documents, odd_texts

# All credentials here are made up for the tests.
KEY = "AKIA" + "Q3EGRIA7XVBT5MNP"
DIGEST = "9f86d081884c7d659a2feaa0c55ad015"


def test_incremental_entropy_equals_a_fresh_count():
    text = "aaaaaaaaaabcdefghijklmnopqrstuvwxyz0123456789aaaaaaaaaaaaaaaaaaaaaaaaaaaaZ9xK2qLm8Rt4Wv7Yb3Nc6P"
    want = []
    for i in range(len(text) - 19):
        counts = Counter(text[i:i + 20]).values()
        if -sum(n / 20 * math.log2(n / 20) for n in counts) >= 3.7 - 1e-9:
            if want and i <= want[-1][1]:
                want[-1] = (want[-1][0], i + 20)
            else:
                want.append((i, i + 20))
    assert random_windows(text, 3.7) == want and want


def test_known_formats_and_positions(spark):
    texts = [f'é Password = "hunter2hunter2" and {KEY}', f"sum {DIGEST}", "token: short", "secret=example_placeholder", *odd_texts()]
    found = {i: [(s["kind"], s["start"], s["end"]) for s in r["secrets"]]
             for i, r in by_id(scan_secrets(documents(spark, texts, extra="secrets"))).items()}
    start = texts[0].index(KEY)
    assert {("assign", 2, 28), ("access", start, start + len(KEY))} <= set(found[1])
    assert ("hex", 4, 36) in found[2]
    assert found[3] == [] and found[4] == [("assign", 0, len(texts[3]))]
    assert all(found[i] == [] for i in range(5, 5 + len(odd_texts())))


def test_random_strings_without_a_known_format():
    assert [k for k, *_ in find_secrets("key xQ7vP2mK9sLw4Zt8RbN3 end")] == ["entropy"]
    harmless = "123e4567-e89b-12d3-a456-426614174000 /usr/share/doc/readme/changes/of/the/package antidisestablishmentarianism"
    assert find_secrets(harmless) == []


def test_a_name_in_front_does_not_hide_a_secret():
    digits = "9F86D081884C7D659A2FEAA0C55AD015A3BF4F1B"
    for secret in (digits, digits[:28].lower()):
        for name in ("KEY=", "session=", "my-", "a_", "v/"):
            spans = [(a, b) for kind, a, b in find_secrets(name + secret) if kind == "entropy"]
            assert len(spans) == 1 and spans[0][0] <= len(name) and spans[0][1] == len(name + secret)
    assert find_secrets("order=20270109123456789012345") == []


def test_empty_table(spark):
    assert scan_secrets(documents(spark, [])).collect() == []
