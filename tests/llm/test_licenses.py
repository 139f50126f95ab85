"""License notices against a plain search, on small made-up texts."""

from __future__ import annotations

import random
import re

import pytest

from hostalytics.llm import licenses, queries

MIT = licenses.NOTICES[9].text


def word_list(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())


def test_names_are_found_at_each_place(spark):
    rng = random.Random(1)
    pool = ["mit", "license", "MIT", "License,", "cc", "by-", "Apache", "gnu", "general", "Public", "ñu", "x"]
    texts = ["", None, "mit", "MIT license mit-license", "GNU General\tPublic License v3", "ümit license"] + [" ".join(rng.choices(pool, k=rng.randint(0, 80))) for _ in range(80)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(3, texts[3]), (None, texts[3])]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = licenses.find_licenses(table, ["doc_id", "text"], notices=licenses.NAMES).collect()
    expected = set()
    for doc, text in rows:
        own = word_list(text)
        for notice in licenses.NAMES:
            name = notice.text.split()
            expected |= {(doc, notice.label, at, at + len(name), 1.0) for at in range(len(own)) if own[at:at + len(name)] == name}
    assert sorted(map(str, expected)) == sorted(str((r.doc_id, r.label, r.first_word, r.end_word, r.share)) for r in found)


def test_changed_notices_are_one_place(spark):
    own = MIT.split()
    texts = [" ".join(["so"] * 9 + own), " ".join(own[:8] + ["and", "more"] + own[8:]), " ".join(own[:5] + own[7:]), " ".join(own[:9]), " ".join(own + ["x"] * 5 + own), " ".join(sorted(own))]
    found = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "id int, body string"), ["id"], "body").where("label = 'mit'").collect()
    assert sorted((r.id, r.first_word, r.end_word) for r in found) == [
        (0, 9, 9 + len(own)), (1, 0, len(own) + 2), (2, 0, len(own)), (4, 0, len(own)), (4, len(own) + 5, 2 * len(own) + 5)]
    assert {r.id: r.share for r in found}[0] == 1.0


def test_notices_must_have_runs(spark):
    with pytest.raises(ValueError):
        licenses.find_licenses(spark.createDataFrame([(1, "a")], "id int, text string"), ["id"], notices=(licenses.Notice("one", "word"),))


def test_query_has_one_row_per_document(spark, tmp_path):
    rows = [(1, "Released under the MIT License. MIT License", "x"), (2, None, "x"), (2, "", "y"), (3, "cc by nc", None), (3, "cc by nc", None)]
    folder = str(tmp_path)
    spark.createDataFrame(rows, "doc_id long, text string, label string").write.parquet(f"{folder}/documents.parquet")
    got = sorted(tuple(r) for r in queries.license_notices(spark, folder).collect())
    assert got == [(1, 7, 2, 3, 5, "mit", "mit", 1.0), (2, 0, 0, None, None, "", "", 0.0), (2, 0, 0, None, None, "", "", 0.0),
                   *[(3, 3, 1, 0, 0, "cc-by", "cc-by,cc-by-nc", 1.0)] * 2]
    empty = f"{folder}/empty"
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{empty}/documents.parquet")
    assert queries.license_notices(spark, empty).count() == 0
