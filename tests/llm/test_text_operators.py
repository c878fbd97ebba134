"""The text operators on small tables made up for the tests, each against a
brute-force version, an exact round trip or held-out accuracy; every table has
null, empty, repeated and very long texts and a column with a clashing name."""

from __future__ import annotations

import hashlib
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetlake.llm import language, lines, mixing, neighbours, packing, repeats, similar, spots, tokens, toxicity
from fleetlake.llm.components import connected_components
from fleetlake.llm.textset import prefix_hashes

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, label string"
WORDS = {"en": "the of river stone walking house and light morning with a garden".split(),
         "de": "der und fluss stein gehen haus licht morgen mit ein garten über".split()}


def _sentence(rng: random.Random, lang: str, count: int) -> str:
    return " ".join(rng.choice(WORDS[lang]) + rng.choice(["", "", "s", "en"]) for _ in range(count))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    texts = [(_sentence(rng, lang, rng.randint(3, 200)), lang) for lang in ("en", "de") for _ in range(40)]
    long_text = _sentence(rng, "en", 9000)
    notice = "All rights reserved by the owners."
    texts += [(None, None), ("", "en"), ("  \n\t", None), ("?!", "de"), (long_text, "en"), (long_text, "en"),
              (texts[3][0] + " once more", "en"), (texts[5][0], "en"), ("one two", "en"), ("One  TWO", "en")]
    texts += [(_sentence(rng, "en", 30) + "\n" + notice, "en") for _ in range(12)]
    return [(3 * i - 7, text, lang, None if i % 17 == 0 else f"s{i % 12}", len(text or ""), "clash")
            for i, (text, lang) in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_language_of_held_out_texts(docs, nothing, rows):
    model = language.fit_languages(docs.where("doc_id % 2 = 0"))
    found = {r.doc_id: r for r in language.identify_documents(docs, model).collect()}
    assert len(found) == len(rows)
    for doc_id, text, lang, *_ in rows:
        if not any(c.isalpha() for c in text or ""):
            assert found[doc_id].lang_pred == "und" and found[doc_id].score == 0
        elif len(text) > 40:
            assert found[doc_id].lang_pred == lang
    assert language.keep_identified(docs, model).count() == len(rows) - 4
    assert language.identify_documents(docs, language.fit_languages(nothing)).where("lang_pred <> 'und'").isEmpty()


def test_toxicity_on_held_out_texts(spark, nothing):
    rng = random.Random(9)  # the insults are made up for the test
    data = [(i, _sentence(rng, "en", 60) + (" you filthy blockhead " * 2 if i % 4 == 0 else " ") + _sentence(rng, "en", 20), int(i % 4 == 0))
            for i in range(400)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in data] + [(1000, None), (1001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in data if i % 5] + [(7, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    scores = {r.doc_id: r.s for r in docs.select("doc_id", toxicity.toxicity(docs["text"], model).alias("s")).collect()}
    held_out = [(scores[i] >= 0.5) == bool(y) for i, _, y in data if i % 5 == 0]
    assert np.mean(held_out) > 0.9
    assert scores[1000] == scores[1001] and all(0 <= s <= 1 for s in scores.values())
    assert toxicity.fit_toxicity(nothing, labels).score("x") == 0.5


def test_fingerprints_follow_the_next_document(docs, nothing, rows):
    found = {r.doc_id: r for r in spots.fingerprint_stability(docs).collect()}
    ordered = sorted(rows)
    for row, after in zip(ordered, ordered[1:] + ordered[:1]):
        text, cut = row[1] or "", len(row[1] or "") // 4
        edited = text[:len(text) - cut] + (after[1] or "")[:cut]
        got = found[row[0]]
        assert got.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and got.n_chars == len(text)
        assert got.near_edited == spots.jaccard(spots.signatures(text), spots.signatures(edited))
        own, following = (set(spots.signatures(t).tolist()) for t in (text, after[1]))
        assert got.near_next == (len(own & following) / len(own | following) if own | following else 1)
    assert spots.fingerprint_stability(nothing).isEmpty()


def test_one_common_word_does_not_change_a_whole_fingerprint():
    # Made-up words of no language, and common words only.
    rare = " ".join(f"{a}{b}" for a in ("ka", "lo", "mi", "tu") for b in ("ra", "no", "ve", "si", "pu"))
    common = "to be or not to be that is it and this was the one for it is as it was and not to be"
    for text in (rare, common.replace(" one", "")):
        before = spots.signatures(text)
        assert spots.jaccard(before, spots.signatures(text + " the river stone")) > 0.5
        assert spots.jaccard(before, spots.signatures("walking house of light " + text)) > 0.5


def test_similar_fingerprints_equal_brute_force(docs, rows):
    sets = {}
    for doc_id, text, *_ in sorted(rows):
        found = spots.signatures(text)
        if len(found):
            sets.setdefault(found.tobytes(), (doc_id, found))
    named = sorted(sets.values(), key=lambda x: x[0])
    want = {(a, b) for i, (a, x) in enumerate(named) for b, y in named[i + 1:] if spots.jaccard(x, y) >= 0.8}
    got = {(r.doc_id, r.other_id) for r in spots.similar_pairs(docs).collect()}
    assert got == want and want


def test_boilerplate_lines_go_everywhere(docs, nothing, rows):
    got = {r.doc_id: r for r in lines.remove_boilerplate(docs).collect()}
    assert len(got) == len(rows)
    for doc_id, text, *_ in rows:
        notice = (text or "").endswith("\nAll rights reserved by the owners.")
        assert got[doc_id].text == (text.rsplit("\n", 1)[0] if notice else text)
        assert got[doc_id].lines_removed == int(notice) and got[doc_id].label == "clash"
    assert lines.remove_boilerplate(nothing).isEmpty()


def test_boilerplate_goes_from_short_pages_but_copies_stay_whole(spark):
    rng = random.Random(8)
    notice = "All rights reserved by the owners of this site."
    article = "\n".join(_sentence(rng, "en", 20) for _ in range(6))
    pages = {i: (_sentence(rng, "en", 40), f"s{i}") for i in range(12)}
    pages |= {20: ("Closed on this day.", "s1"), 21: ("", "s2")}
    table = [(i, f"{own}\n{notice}", site) for i, (own, site) in pages.items()]
    copies = [(100 + i, article + (f"\nSeen by reader number {i}." if i % 2 else ""), f"s{i}") for i in range(24)]
    docs = spark.createDataFrame(table + copies, "doc_id long, text string, source string")
    got = {r.doc_id: r.text for r in lines.remove_boilerplate(docs).collect()}
    assert got == {i: own for i, (own, _) in pages.items()} | {i: text for i, text, _ in copies}


def test_short_lines_shared_by_many_sites_go_too(spark):
    rng = random.Random(12)
    own = {i: _sentence(rng, "en", 20) for i in range(10)}
    table = [(i, f"Home\r\n\r\n{text}\n\t\nNext {i}", f"s{i}") for i, text in own.items()]
    got = lines.remove_boilerplate(spark.createDataFrame(table, "doc_id long, text string, source string")).collect()
    assert {r.doc_id: r.text for r in got} == {i: f"\r\n{text}\n\t\nNext {i}" for i, text in own.items()}


@pytest.mark.parametrize("crowd", [5000, 3, 1])
def test_repeats_equal_brute_force(docs, nothing, rows, crowd):
    length = 100
    places: dict[bytes, int] = {}
    data = {row[0]: (row[1] or "").encode() for row in rows}
    for text in data.values():
        for i in range(len(text) - length + 1):
            places[text[i:i + length]] = places.get(text[i:i + length], 0) + 1
    got = {r.doc_id: r for r in repeats.without_repeats(docs, length, bodies_per_task=crowd).collect()}
    assert len(got) == len(rows)
    for doc_id, text in data.items():
        gone = np.zeros(len(text), dtype=bool)
        for i in range(len(text) - length + 1):
            if places[text[i:i + length]] > 1:
                gone[i:i + length] = True
        kept = bytes(np.frombuffer(text, np.uint8)[~gone])
        assert (bytes(got[doc_id].kept), got[doc_id].n_removed) == (kept, int(gone.sum()))
    assert repeats.without_repeats(nothing, length).isEmpty()


def test_texts_with_equal_hashes_are_not_repeats(spark):
    # Made up: the Thue-Morse sequence and its opposite have equal polynomial
    # hashes modulo 2**64 from 2**11 letters on, with any base.
    bits = [bin(i).count("1") % 2 for i in range(4096)]
    one, two = ("".join("ab"[b ^ flip] for b in bits) for flip in (0, 1))
    hashes = {int(prefix_hashes(np.frombuffer(t.encode(), np.uint8))[-1]) for t in (one, two)}
    assert len(hashes) == 1
    length = 4096
    docs = spark.createDataFrame([(1, one), (2, two), (3, "x" + two)], "doc_id long, text string")
    got = {r.doc_id: r.n_removed for r in repeats.without_repeats(docs, length).collect()}
    assert got == {1: 0, 2: length, 3: length}
    both = spark.createDataFrame([(1, one), (1, two), (1, one[:-1])], docs.schema)
    assert [r.n_spans for r in repeats.without_repeats(both.where("length(text) > 0"), length).collect()] == [0, 0, 0]


def test_strings_shared_with_several_bodies():
    # The left part is shared with one body, the right part with another, and
    # one string in the middle with a third.
    rng = np.random.default_rng(1)
    a, b, c, d = (bytes(rng.integers(97, 123, 40, dtype=np.uint8)) for _ in range(4))
    core = b"anchor"
    bodies = [a + core + b, a + core + c, d + core + b, d[:35] + a[35:] + core + b[:9] + c[9:]]
    got = repeats.repeated_starts(bodies, np.full(4, 40), np.zeros(4, dtype=np.int64), 20)
    covered = {(i, s) for i, first, last in got for s in range(first, last + 1)}
    want = {(i, s) for i in range(4) for s in range(67)
            if any(j != i and bodies[j][s:s + 20] == bodies[i][s:s + 20] for j in range(4)) and s <= 40 and s + 20 > 40}
    assert want <= covered
    assert all(any(j != i and bodies[j][s:s + 20] == bodies[i][s:s + 20] for j in range(4)) for i, s in covered)


def test_token_files_round_trip(spark, docs, rows, tmp_path):
    vocabulary = tokens.vocabulary()
    tokenizer = Tokenizer.from_str(vocabulary)
    docs = docs.unionByName(spark.createDataFrame([(10_000, "a <|endoftext|> b", None, None, 17, "")], SCHEMA))
    rows = [*rows, (10_000, "a <|endoftext|> b")]
    path = str(tmp_path / "files")
    tokens.write_token_files(docs, path, vocabulary, rows_per_block=20)
    files = tokens.read_token_files(spark, path)
    got = {r.doc_id: r for r in tokens.document_index(files).collect()}
    everything: list[int] = []
    for doc_id, text, *_ in sorted(rows):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        check = zlib.crc32(np.array(ids, dtype="<u4").tobytes())
        assert (got[doc_id].start, got[doc_id].n_tokens, got[doc_id].ids_crc32) == (len(everything), len(ids), check)
        everything += ids
    for position in (0, 511, 512, len(everything) - 1):
        assert tokens.token_at(files, position) == everything[position]


def test_remembered_words_give_the_ids_of_the_whole_text():
    vocabulary = tokens.vocabulary()
    signs = [" ", " ", "\n", "\r", "\t", "\x1c", "\x85", "\xa0", "\u3000", "a", "B", "é", "世", "1", "'s", "'", ".", "ÿ",
             "<|endoftext|>", "😀", "x" * 70]
    rng = random.Random(2)
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 12))) for _ in range(20000)]
    whole = Tokenizer.from_str(vocabulary).encode_batch(texts, add_special_tokens=False)
    encoder = tokens.text_encoder(vocabulary)
    for start in range(0, len(texts), 1000):
        for ids, want in zip(encoder.encode(texts[start:start + 1000]), whole[start:]):
            assert ids.tolist() == want.ids


def test_direct_codes_hold_any_number():
    ids = np.array([0, 255, 256, 65535, 65536, 2**32 - 1, 5] * 300, dtype=np.uint32)
    codes = tokens.DirectCodes.from_bytes(tokens.DirectCodes.encode(ids).to_bytes())
    assert codes.decode().tolist() == ids.tolist() == [codes[i] for i in range(len(codes))]
    assert len(tokens.DirectCodes.from_bytes(tokens.DirectCodes.encode(ids[:0]).to_bytes())) == 0


def test_packing_is_complete_and_gapless(docs, nothing, rows):
    got = packing.pack_documents(docs).toPandas().sort_values(["sequence_id", "offset"])
    sums = got.groupby("sequence_id")["length"]
    assert (sums.cumsum() - got["length"] == got["offset"]).all() and sums.sum().max() <= 1024
    assert got["doc_id"].nunique() == len(rows)
    assert len(sums) <= -(-got["length"].sum() // 1024) + 1
    tokenizer = Tokenizer.from_str(tokens.vocabulary())
    pieces = {key: part.sort_values("piece") for key, part in got.groupby("doc_id")}
    for doc_id, text, *_ in rows:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], dtype="<u4")
        part = pieces[doc_id]
        assert part["piece"].tolist() == list(range(-(-len(ids) // 1024))) and part["length"].sum() == len(ids)
        assert part["start"].tolist() == [0, *part["length"].cumsum()[:-1]] and (part["length"][1:] == 1024).all()
        assert part["ids_crc32"].tolist() == [zlib.crc32(ids[s:s + n].tobytes()) for s, n in zip(part["start"], part["length"])]
    assert packing.pack_documents(nothing).isEmpty()


def test_repeated_rows_are_packed_within_capacity(spark):
    rng = random.Random(6)
    pieces = [(i, 0, rng.randint(1, 1000), copy) for i in range(4000) for copy in range(1 + i % 2)]
    pieces += [row for row in pieces if row[0] % 3 == 0]
    table = spark.createDataFrame(pieces, "doc_id long, piece int, length long, other int").repartition(3)
    got = packing.pack(table).toPandas().sort_values(["sequence_id", "offset"])
    sums = got.groupby("sequence_id")["length"]
    assert sorted(got[table.columns].itertuples(index=False, name=None)) == sorted(pieces)
    assert (sums.cumsum() - got["length"] == got["offset"]).all() and sums.sum().max() <= 1024


def test_components_equal_brute_force(docs, nothing, rows):
    def shingles(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {row[0]: shingles(row[1]) for row in rows}
    component = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    component[a] = component[b] = min(component[a], component[b])
    for size in (5000, 3):
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar.similar_components(docs, size).collect()}
        assert got == {i: (len(sets[i]), component[i]) for i in sets}
    assert similar.similar_components(nothing).isEmpty()
    assert similar.keep_one_of_each(docs).count() == len(set(component.values()))


def test_long_chains_are_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_mix_meets_targets(spark, docs, nothing, rows):
    plan = mixing.plan_mix(docs).toPandas()
    assert len(plan) == len(rows) and plan["copies"].between(0, 2).all()
    sources = plan.groupby("source", dropna=False).agg(target=("target", "first"), size=("source_size", "first"))
    assert abs(sources["target"].sum() - 1.5 * sources["size"].sum()) < 1e-6
    assert (sources["target"] <= 2 * sources["size"] + 1e-9).all()
    assert mixing.mix(docs).count() == plan["copies"].sum() and mixing.mix(docs).columns == docs.columns
    sizes = spark.createDataFrame([("a", 100), ("b", 10), (None, 100)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert got == pytest.approx({"a": 177.0, "b": 20.0, None: 118.0})
    assert mixing.plan_mix(nothing).isEmpty()


@pytest.mark.parametrize("rows_per_piece", [100_000, 7])
def test_mix_emits_one_copy_for_each_boundary(spark, rows_per_piece):
    rng = random.Random(15)
    table = [(i, " ".join(["word"] * rng.choice([0, 3, 3, 3, rng.randint(1, 60)])), rng.choice(["a", "a", "b", None])) for i in range(900)]
    docs = spark.createDataFrame(table, "doc_id long, text string, source string")
    plan = mixing.plan_mix(docs, rows_per_piece=rows_per_piece).toPandas()
    assert sorted(plan["doc_id"]) == list(range(900))
    for _, part in plan.groupby("source", dropna=False):
        expected = part["target"].iloc[0] / part["source_size"].iloc[0]
        taken = (part["size"] * part["copies"]).sum()
        assert part["source_size"].iloc[0] == part["size"].sum()
        assert abs(taken - part["target"].iloc[0]) <= 2 * part["size"].max()
        # Up to any size, the copies so far are the documents so far times the expectation.
        by_size = part[part["size"] > 0].groupby("size")["copies"].agg(["sum", "count"]).cumsum()
        assert ((by_size["sum"] - by_size["count"] * expected).abs() < 2).all()


def test_columns_may_have_any_name(spark, docs, rows):
    names = ["_id", "id", "found", "_found", "kept", "copies", "_copies", "copy", "_copy", "size", "piece"]
    wide = docs.select("*", *[F.lit(name).alias(name) for name in names])

    def others(df):
        return {tuple(r) for r in df.select(*names).distinct().collect()}

    cleaned, mixed = lines.remove_boilerplate(wide), mixing.mix(wide)
    assert cleaned.columns == [*wide.columns, "lines_removed"] and cleaned.count() == len(rows)
    assert mixed.columns == wide.columns and mixed.count() == mixing.mix(docs).count()
    assert others(cleaned) == others(mixed) == {tuple(names)}
    pieces = spark.createDataFrame([(i, 0, 300, "r", i, "c", "o", "g") for i in range(9)],
                                   "doc_id long, piece int, length long, region string, island long, copy string, own string, _own string")
    packed = packing.pack(pieces)
    assert packed.columns == [*pieces.columns, "sequence_id", "offset"]
    assert sorted(map(tuple, packed.select(*pieces.columns).collect())) == sorted(map(tuple, pieces.collect()))


def test_neighbours_by_recall(spark):
    rng = np.random.default_rng(2)
    data = rng.normal(size=(600, 16))
    data[5] = data[4]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(data)]
    rows += [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), index_rows=250, query_rows=20).toPandas()
    unit = data / np.linalg.norm(data, axis=1, keepdims=True)
    hits = 0
    for query, part in got.groupby("query_id"):
        near = unit @ unit[query]
        near[query] = -2
        hits += len(set(np.argsort(-near)[:5]) & set(part["vec_id"]))
        assert part.sort_values("rank")["score"].is_monotonic_decreasing and len(part) == 5
    assert got["query_id"].nunique() == 30 and hits / 150 >= 0.9
    assert neighbours.nearest(vectors.where("vec_id >= 900"), vectors).isEmpty()
