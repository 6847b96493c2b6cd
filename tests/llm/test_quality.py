import random
import re

from pyspark.sql import functions as F

from tessera.llm.quality import MEASURES, judge_quality

from .rows import SPACE, by_id, documents, odd_texts, words


def brute_force(text):
    text = text or ""
    found, lines = re.findall(SPACE, text), [x for x in text.split("\n") if re.search(SPACE, x)]
    windows = [tuple(found[i:i + 8]) for i in range(len(found) - 7)]
    twice = {w for w in windows if windows.count(w) > 1} if len(windows) < 5_000 else set()
    covered = {i + k for i, w in enumerate(windows) if w in twice for k in range(8)}
    return [len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)]


def test_counts_equal_a_direct_count(spark):
    rng, texts = random.Random(2), odd_texts()
    for _ in range(25):
        text = words(rng, rng.randint(5, 80))
        part = text[: rng.randint(0, 20)]
        texts.append(rng.choice([" ", "\n", " # "]).join(text + part + words(rng, 2) + part))
    found = by_id(judge_quality(documents(spark, texts, extra="kept")))
    for i, text in enumerate(texts, 1):
        want, row = brute_force(text), found[i]
        assert [row[m] for m in MEASURES] == want
        assert row["base_failed"] == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert not (row["kept"] and row["base_failed"])


def test_plain_prose_is_kept_and_junk_is_not(spark):
    prose = ("The river rises in the hills and runs to the sea. It was the only road for most of the people who lived "
             "in the valley, and they used it for their trade with the towns that lay along it.")
    junk = " ".join(f"#{i}|" for i in range(40))
    found = by_id(judge_quality(documents(spark, [prose, junk])))
    assert found[1]["kept"] and not found[2]["kept"] and "symbols_per_word" in found[2]["failed_rules"]


def test_no_user_function_runs_and_empty_tables_work(spark):
    judged = judge_quality(documents(spark, []))
    assert judged.collect() == []
    plan = judged.where(F.col("kept"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
