"""The whole pipeline over a small table made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline

OWN = "id copy copies found kept region island own guest".split()


def test_every_stage_takes_effect(spark, tmp_path):
    rng = random.Random(3)
    stems = {"en": "river stone walk house light morning garden winter".split(), "de": "fluss straße gehen häuser licht früh garten schnee".split()}
    small = {"en": "the of and with a to".split(), "de": "der und mit ein zu über".split()}
    notice = "Printed for the readers of this page."

    def text(lang, count=120):
        return " ".join(rng.choice(rng.choice((stems, small))[lang]) for _ in range(count))

    rows = [(i, f"{text(lang)}\n{notice}", lang, f"s{i % 12}") for i, lang in enumerate(["en", "de"] * 60)]
    first = rows[0][1]
    rows += [(200, first, "en", "s3"), (201, "again " + first, None, "s4"), (202, None, None, None), (203, "", "en", "s1"), (204, "12 + 3", None, "s2")]
    folder = str(tmp_path)
    table = spark.createDataFrame([(*r, len(r[1] or ""), *OWN) for r in rows],
                                  "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in OWN))
    table.write.parquet(f"{folder}/documents.parquet")

    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == table.columns
        kept[name] = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    known = {i for i, *_ in kept["language"]}
    assert known == {r[0] for r in rows} - {202, 203, 204}
    assert not any(notice in t for _, t in kept["boilerplate lines"]) and {i for i, _ in kept["boilerplate lines"]} == known
    assert len(known & {0, 200, 201}) == 3 and len({i for i, _ in kept["near duplicates"]} & {0, 200, 201}) == 1
    assert len(kept["near duplicates"]) == 120
    assert {i for i, _ in kept["mixing"]} <= {i for i, _ in kept["near duplicates"]} and len(kept["mixing"]) > 120

    packed = corpus_pipeline.run(spark, folder).toPandas()
    assert sorted(packed["doc_id"]) == sorted(i for i, _ in kept["mixing"])
    assert packed.groupby("sequence_id")["length"].sum().max() <= 1024
