"""Importing broken JSON lines, and matching messages with their answers."""

import datetime as dt
import random

from tessera.operators.replies import with_replies
from tessera.sources.delimited import import_json_lines


def test_whole_lines_are_imported_and_others_kept_as_they_stand(spark, tmp_path):
    whole = ['{"id":9007199254740993,"at":"2024-03-01T23:59:59.123456Z","text":"a\\n\\"b\\" \\\\ ü 日本","tags":[]}',
             '{"id":2,"at":null,"text":null,"tags":null}', '{"id":3}']
    broken = ['{"id":4,"text":"cut o', '{"id":"many","text":"wrong type"}', "not json", ""]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "posts.txt").write_text("\n".join(whole + broken) + "\n", encoding="utf-8")
    schema = "id bigint, at timestamp, text string, tags array<string>"
    found = {r.id: r for r in import_json_lines(spark, str(tmp_path / "in"), schema, str(tmp_path / "bad"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").collect()}
    assert found.keys() == {9007199254740993, 2, 3}
    first = found[9007199254740993]
    assert first.text == 'a\n"b" \\ ü 日本' and first.tags == [] and found[2].tags is None
    assert first["at"].astimezone(dt.timezone.utc) == dt.datetime(2024, 3, 1, 23, 59, 59, 123456, dt.timezone.utc)
    assert sorted(r.value for r in spark.read.text(str(tmp_path / "bad")).collect()) == sorted(broken)


def test_replies_equal_a_direct_search(spark):
    rng = random.Random(4)
    day = 86_400_000_000
    rows = [(*rng.sample("abc", 2), rng.choice([0, 1, day - 1, day, rng.randrange(5 * day)])) for _ in range(400)]
    want = sorted((f, t, at, min((x for g, u, x in rows if (g, u) == (t, f) and x > at), default=-1)) for f, t, at in rows)
    found = with_replies(spark.createDataFrame(rows, "f string, t string, at long")).collect()
    assert sorted((r.f, r.t, r["at"], -1 if r.replied is None else r.replied) for r in found) == want
