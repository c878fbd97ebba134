"""The filter audit against a plain run of every order over every document."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from fleetlake.llm import filter_audit
from fleetlake.session import fresh_folder
from fleetlake.streaming.common import landed_stream

SCHEMA = "doc_id long, text string, source string, failed string, part string"


def _failed(text: str, repeated: bool) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    tests = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
             "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)), "E": repeated}
    return {name for name, fails in tests.items() if fails}


def _expected(rows, labels):
    first = {}
    for doc_id, text, *_ in rows:
        first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    want = Counter()
    for doc_id, text, source, *_ in rows:
        fails, (good, toxic) = _failed(text or "", first[text or ""] < doc_id), labels.get(doc_id, (0, 0))
        for order in map("".join, permutations("ABCDE")):
            gone = False
            for step, name in enumerate(order, 1):
                key = source or "", order, step
                want[key, "removed"] += not gone and name in fails
                want[key, "redundant"] += gone and name in fails
                want[key, "good_lost"] += not gone and name in fails and good == 1
                want[key, "toxic_lost"] += not gone and name in fails and toxic == 1
                want[key, "unique_fails"] += fails == {name}
                want[key, "share", name] += not gone and name in fails
                gone = gone or name in fails
                want[key, "kept"] += not gone
    shapley = Counter()
    for (key, what, *name), count in want.items():
        if what == "share":
            shapley[key[0], name[0]] += count
    return want, shapley


def _check(spark, state, rows, labels):
    want, shapley = _expected(rows, labels)
    found = filter_audit.filter_report(spark, state).collect()
    assert len(found) == 600 * len({row[2] or "" for row in rows})
    for r in found:
        key = r.part, r.filter_order, r.step
        for column in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"):
            assert r[column] == want[key, column], (key, column)
        assert r.shapley == shapley[r.part, r.filter_order[r.step - 1]]


def test_every_order_while_files_arrive(spark):
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [None, "", " \n", "A&B", "x" * 40_000] + [
        " ".join(rng.choices(vocabulary[:rng.choice([20, 400])], k=rng.choice([49, 50, 90]))) + rng.choice(["", " #", " BIG" * 12]) for _ in range(30)]
    ids = rng.sample(range(-50, 5000), 240)
    rows = [(i, rng.choice(texts), rng.choice([None, "", "web", "books"]), "clash", "clash") for i in ids]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in ids[::2]}
    marks = spark.createDataFrame([(i, *pair) for i, pair in labels.items()], "doc_id long, quality int, toxic int")
    landed, state = fresh_folder(spark, "landed"), fresh_folder(spark, "audit")

    for upto in (150, 240):  # the second run goes on from the first
        new = rows[:150] if upto == 150 else rows[150:]
        spark.createDataFrame(new, SCHEMA).repartition(5).write.mode("append").parquet(landed)
        stream = landed_stream(spark, landed, spark.read.parquet(landed).schema, 2)
        filter_audit.count_failures(stream, marks, state)
        _check(spark, state, rows[:upto], labels)


def test_an_empty_table(spark):
    landed, state = fresh_folder(spark, "landed"), fresh_folder(spark, "audit")
    spark.createDataFrame([], SCHEMA).write.parquet(landed)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    filter_audit.count_failures(landed_stream(spark, landed, spark.read.parquet(landed).schema), labels, state)
    assert filter_audit.filter_report(spark, state).isEmpty()
