"""The Merkle manifest against a recursive version over plain lists."""

from __future__ import annotations

from hashlib import sha256

import pytest

from fleetlake.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, rank string, digest string"


def _hash(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(doc_id, text, lang, source, n_chars) -> str:
    values = [doc_id, source, lang, n_chars, text]
    return _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _climb(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root, and for each node the siblings before and after it at every level."""
    paths: list[list[tuple[str, str]]] = [[] for _ in nodes]
    owners = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for i in run:
                beside = "".join(nodes[k] for k in run if k < i), "".join(nodes[k] for k in run if k > i)
                for leaf in owners[i]:
                    paths[leaf].append(beside)
        owners = [sum((owners[i] for i in run), []) for run in runs]
        nodes = [_hash(*(nodes[i] for i in run)) for run in runs]
    return nodes[0], paths


@pytest.mark.parametrize("sizes", [{"de": 1}, {"de": 9}, {None: 3, "de": 70, "en": 1, "ä": 8, "z": 17},
                                   {**{f"l{i:02}": 1 + i % 3 for i in range(11)}, "en": 520}])
def test_every_proof(spark, sizes):
    rows = []
    for lang, size in sizes.items():
        for i in range(size):
            doc_id = len(rows) * 7 - 40
            text = [None, "", f"Größe {i}\n" * (1 + i % 5), f"plain {i}", "Long " * 20_000 if i == 3 else "A"][i % 5]
            rows.append((doc_id, text, lang, None if i % 4 == 0 else "web", i or None, "clash", "clash"))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    leaves = docs.select("lang", "doc_id", manifest.leaf_digest().alias("digest"))
    false = "f" * 64
    claimed = leaves.selectExpr("*", f"if(doc_id % 3 = 0, '{false}', digest) as claim")
    got = {r.doc_id: r for r in manifest.prove(manifest.build_manifest(claimed), "claim").collect()}
    assert len(got) == len(rows)

    langs = sorted(sizes, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: _climb([_leaf(*r[:5]) for r in sorted((r for r in rows if r[2] == lang), key=lambda r: r[0])]) for lang in langs}
    root, upper = _climb([trees[lang][0] for lang in langs])
    for at, lang in enumerate(langs):
        for row, path in zip(sorted((r for r in rows if r[2] == lang), key=lambda r: r[0]), trees[lang][1]):
            found, up = got[row[0]], path + upper[at]
            assert (found.digest, found.subroot, found.root) == (_leaf(*row[:5]), trees[lang][0], root)
            assert found.proof_sha256 == _hash(*(part for pair in up for part in pair))
            folded = false if row[0] % 3 == 0 else found.digest
            for before, after in up:
                folded = _hash(before, folded, after)
            assert found.folded_root == folded and found.verified == (row[0] % 3 != 0)


def test_repeated_rows_and_an_empty_table(spark):
    same = spark.createDataFrame([(5, "x", "en", None, 1, "", "")] * 20, SCHEMA)
    leaves = same.select("lang", "doc_id", manifest.leaf_digest().alias("digest"))
    assert manifest.prove(manifest.build_manifest(leaves), "digest").where("verified").count() == 20
    assert manifest.prove(manifest.build_manifest(leaves.where("false")), "digest").isEmpty()
