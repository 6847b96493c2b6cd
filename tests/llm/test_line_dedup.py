import random

from tessera.llm.line_dedup import without_repeated_passages

from .rows import by_id, documents, odd_texts, words


def test_later_copies_of_a_passage_go_and_the_rest_stays(spark):
    rng = random.Random(3)
    passage, own = words(rng, 120), [words(rng, 80) for _ in range(6)]
    texts = [" ".join(o[:40] + passage + o[40:]) for o in own[:3]] + [" ".join(o) for o in own[3:]]
    found = by_id(without_repeated_passages(documents(spark, texts)))
    assert found[1]["text"] == texts[0] and found[1]["removed_words"] == 0
    for i in (2, 3):
        left = found[i]["text"].split()
        assert set(own[i - 1]) <= set(left)
        assert len(left) + found[i]["removed_words"] == 200
        assert found[i]["removed_words"] == 120
    assert all(found[i]["text"] == texts[i - 1] for i in (4, 5, 6))


def test_whole_copies_become_empty_and_short_repeats_stay(spark):
    rng = random.Random(4)
    copy, phrase = " ".join(words(rng, 90)), " ".join(words(rng, 12))
    texts = [copy, copy, f"{phrase}. {' '.join(words(rng, 50))}", f"{phrase}. {' '.join(words(rng, 50))}"]
    found = by_id(without_repeated_passages(documents(spark, texts)))
    assert [found[i]["text"] for i in (1, 2, 3, 4)] == [copy, "", *texts[2:]]
    assert found[2]["removed_words"] == 90


def test_every_passage_of_over_fifty_words_is_found(spark):
    rng = random.Random(8)
    passages, own = [words(rng, 51) for _ in range(60)], [words(rng, 60) for _ in range(120)]
    texts = [" ".join(own[i] + p) for i, p in enumerate(passages)]
    # The later copies are wrapped after every word and have other words on both sides.
    texts += ["\n ".join(own[60 + i][:30] + p + own[60 + i][30:]) for i, p in enumerate(passages)]
    found = by_id(without_repeated_passages(documents(spark, texts)))
    assert all(found[i]["text"] == texts[i - 1] for i in range(1, 61))
    assert all(found[61 + i]["text"].split() == own[60 + i] and found[61 + i]["removed_words"] == 51 for i in range(60))


def test_a_text_that_repeats_itself_keeps_its_first_words(spark):
    found = by_id(without_repeated_passages(documents(spark, ["la la li " * 100, "no " * 200])))
    for i, period in ((1, 3), (2, 1)):
        left = len(found[i]["text"].split())
        assert 25 <= left < 75 + period and left + found[i]["removed_words"] == (300, 200)[i - 1]


def test_odd_rows(spark):
    texts = odd_texts()
    docs = documents(spark, texts, extra="removed_words")
    result = without_repeated_passages(docs.unionByName(docs))
    assert result.columns == ["doc_id", "text", "source", "removed_words"]
    rows = result.collect()
    assert len(rows) == 2 * len(texts) and all(r["text"] == texts[r["doc_id"] - 1] and r["removed_words"] == 0 for r in rows)
    assert without_repeated_passages(documents(spark, [])).collect() == []


def test_carried_columns_may_have_any_name(spark):
    copy = " ".join(words(random.Random(6), 70))
    names = ["_row_key", "_matches", "_no_text", "_source_text", "row_key", "run", "word"]
    docs = documents(spark, [copy, copy]).selectExpr("*", *(f"'{n}' as `{n}`" for n in names))
    found = by_id(without_repeated_passages(docs))
    assert found[2]["text"] == "" and all(found[i][n] == n for n in names for i in (1, 2))
