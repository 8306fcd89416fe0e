"""Each operator against a brute-force version, an exact round trip or held-out accuracy, odd rows included."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from telestrata.llm import bpe, language, near_documents, near_vectors, packing, quality, repeats, sharding, topk, toxicity
from telestrata.llm.queries import document_languages, document_quality, document_toxicity
from telestrata.llm.samples import labelled_sample
from telestrata.session import fresh_folder

SCHEMA = "doc_id long, text string, source string, lang string, n_bytes int, kept string, score string, rank int"


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Texts invented for these tests: prose of random words with copies, near copies, shared lines and odd ones."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeéñ", k=rng.randint(1, 9))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    shared = prose(14)
    made = [prose(rng.randint(20, 90)) + (f"\n{shared}\n" if i % 4 == 0 else "") + prose(10) for i in range(50)]
    near = [t.replace(" ", "  ", 1).upper() + " end" for t in made[:8]]
    return [*made, *made[:6], *near, None, "", " \n\t", "one two", "ONE  two", "x" * 3000, "日本 語 😀" * 20, "a<|endoftext|>b", "one two three four five"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 9 == 0 else f"s{i % 3}", "en", 1, "k", "s", 2) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3]], SCHEMA).repartition(3)  # one row twice


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def vocabulary(name: str) -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no vocabulary folder")
    return os.path.join(folder, name)


def test_shards_have_equal_counts_and_the_same_mixture(spark, docs, empty, texts):
    rows = sharding.interleave_shards(docs, 4).collect()
    assert sorted(r.doc_id for r in rows) == sorted([*range(len(texts)), 3])
    by_shard = [[r for r in rows if r.shard == s] for s in range(4)]
    assert max(map(len, by_shard)) - min(map(len, by_shard)) <= 1
    assert all(sorted(r.slot for r in part) == list(range(len(part))) for part in by_shard)
    many = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"), F.when(F.col("id") % 3 == 0, "hot").otherwise(
        F.concat(F.lit("s"), F.col("id") % 7)).alias("source"))
    shares = (sharding.interleave_shards(many, 8).join(many, "doc_id").groupBy("source").pivot("shard").count().fillna(0).collect())
    assert all(max(r[1:]) - min(r[1:]) <= 2 for r in shares)
    assert sharding.interleave_shards(empty, 4).count() == 0


def test_top_matches_equal_a_full_scan(spark):
    rng = np.random.default_rng(1)
    rows = [(int(i), [int(x) for x in rng.integers(-3, 4, 6 if i % 5 else 4)]) for i in range(300)]
    rows += [(7, rows[7][1]), (None, [1, 2]), (900, None), (901, [])]
    table = spark.createDataFrame(rows, "vec_id long, terms array<long>")
    got = topk.top_matches(table.where("vec_id % 50 = 0"), table, 5).collect()
    score = lambda a, b: sum(x * y for x, y in zip(a, b))  # a missing position counts as 0
    usable = [(i, v) for i, v in rows if i is not None and v is not None]
    for query, vector in [r for r in usable if r[0] % 50 == 0]:
        best = sorted((-score(vector, v), i) for i, v in usable if i != query)[:5]
        assert [(-r.score, r.vec_id) for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == query] == best
    assert topk.top_matches(table.limit(0), table, 5).count() == 0


def test_byte_pairs_match_the_public_library_and_round_trip(docs, empty, texts):
    from tokenizers import Tokenizer
    path = vocabulary("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    for row in bpe.decode_ids(bpe.encode_texts(docs, path), path).collect():
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert row.decoded == text
    assert bpe.encode_texts(empty, path).count() == 0


def test_packing_uses_every_token_once_and_fills_windows(docs, empty, texts):
    from tokenizers import Tokenizer
    path = vocabulary("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    pieces = packing.pack_sequences(docs, path, window=64).collect()
    for i, text in enumerate(texts):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        if i != 3:  # the row that is there twice
            assert np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist() == ids
        assert {p.doc_tokens for p in own} == {len(ids)}
    windows: dict[int, list] = {}
    for p in pieces:
        windows.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for placed in windows.values():
        placed.sort()
        assert [o for o, _ in placed] == np.cumsum([0, *(n for _, n in placed)])[:-1].tolist()
    assert sum(sum(n for _, n in placed) < 64 for placed in windows.values()) <= 1
    assert packing.pack_sequences(empty, path).count() == 0


def test_windows_follow_the_mixture():
    from collections import deque
    queues = {0: deque((i, 100) for i in range(600)), 1: deque((1000 + i, 50) for i in range(400))}
    pieces = list(packing.fill_windows(queues, {0: 0.75, 1: 0.25}, {0: 0.0, 1: 0.0}, 2048))
    placed = [0, 0]
    for document, _, length, number, _ in pieces:
        placed[document >= 1000] += length
        if number < 35:
            assert abs(placed[0] - 0.75 * sum(placed)) <= 2048 + 100


def test_single_windows_hold_the_mixture_of_long_documents():
    from collections import deque
    queues = {0: deque((i, 5000) for i in range(60)), 1: deque((100 + i, 5000) for i in range(60))}
    placed: dict[int, list[int]] = {}
    for document, _, length, number, _ in packing.fill_windows(queues, {0: 0.5, 1: 0.5}, {0: 0.0, 1: 0.0}, 2048):
        placed.setdefault(number, [0, 0])[document >= 100] += length
    assert all(min(pair) >= 1024 - 2 * 2048 // packing.LEAST_PIECES for pair in list(placed.values())[:-3])


def test_near_vectors_match_a_full_scan(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(60, 16))
    vectors = [*base, *(base[:30] + rng.normal(size=(30, 16)) * 0.03), *(base[:10] * 2), np.zeros(16), np.zeros(16)]
    rows = [(i, [float(x) for x in v], i % 2 if i < 60 else (i - 60) % 30 % 2) for i, v in enumerate(vectors)]
    rows += [(200, None, 0), (201, [1.0, None], 0), (202, [float("nan")] * 16, 0), (203, rows[0][1], None), (204, [], 1)]
    got = {r.vec_id: r for r in near_vectors.link_near_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), 0.98).collect()}
    usable = [(i, np.array(v), b) for i, v, b in rows if v and b is not None and None not in v and np.isfinite(v).all() and any(v)]
    links = {i: {j for j, w, c in usable if j != i and b == c and len(v) == len(w) and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.98}
             for i, v, b in usable}
    assert {i: r.n_links for i, r in got.items()} == {r[0]: len(links.get(r[0], ())) for r in rows}
    assert {i: r.component_id for i, r in got.items()} == {r[0]: _smallest(links, r[0]) for r in rows}


def test_small_world_search_reaches_the_recall_target():
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(500, 32))
    unit = np.concatenate([centres + rng.normal(size=centres.shape) * 0.05 for _ in range(6)])
    rng.shuffle(unit)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    truth = unit @ unit.T >= 0.98
    found = near_vectors.near_pairs(near_vectors.SmallWorld(unit), unit, unit, 0.98)
    assert not (found & ~truth).any()
    assert (found & truth).sum() >= 0.98 * truth.sum()


def _smallest(links: dict, start) -> int:
    seen, front = {start}, [start]
    while front:
        for other in links.get(front.pop(), ()):
            if other not in seen:
                seen.add(other)
                front.append(other)
    return min(seen)


def _shingles(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_documents_match_a_full_scan(docs, empty, texts):
    links = near_documents.link_near_documents(docs)
    got = {r.doc_id: r for r in links.collect()}
    sets = [_shingles(t) for t in texts]
    near = {i: {j for j, b in enumerate(sets) if i != j and a and b and 100 * len(a & b) >= 75 * len(a | b)} for i, a in enumerate(sets)}
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in enumerate(sets)}
    assert {i: r.component_id for i, r in got.items()} == {i: _smallest(near, i) for i in near}
    kept = [r.doc_id for r in near_documents.keep_one(docs, links).collect()]
    assert sorted(kept) == sorted(i for i in near if _smallest(near, i) == i)
    assert near_documents.link_near_documents(empty).count() == 0


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_documents, "SMALL_NODE", 10)
    monkeypatch.setattr(near_documents, "BLOCK", 12)
    monkeypatch.setattr(near_documents, "CLUSTER_SHINGLES", 900)
    body = [f"w{i}" for i in range(100)]
    table = spark.createDataFrame([(i, " ".join([*body[:i], f"own{i}", *body[i + 1:]])) for i in range(60)], "doc_id long, text string")
    assert {r.component_id for r in near_documents.link_near_documents(table).collect()} == {0}


def test_repeats_match_a_full_scan(docs, empty, texts):
    got = repeats.remove_repeats(docs).collect()
    seen: set[bytes] = set()
    expected = {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        own = [data[j:j + 50] for j in range(len(data) - 49)]
        gone = bytearray(len(data))
        for j, string in enumerate(own):
            if string in seen:
                gone[j:j + 50] = b"\1" * 50
        seen.update(own)
        expected[i] = (len(data), sum(gone), len(re.findall(b"\1+", gone)), bytes(b for b, g in zip(data, gone) if not g))
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == expected
    assert len(got) == len(texts) + 1 and {r.lang for r in got} == {"en"}
    assert repeats.remove_repeats(empty).count() == 0


def test_cuts_drop_split_characters_only(spark):
    """Made-up texts: the shared passage ends inside a character, and one text holds a replacement character."""
    shared = "".join(random.Random(4).choices("abcdefgh ", k=80))
    docs = spark.createDataFrame([(0, f"{shared}é", 81), (1, f"a\ufffd {shared}è end", 90)], "doc_id long, text string, n_chars int")
    left = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.without_repeated_passages(spark, docs, "").collect()}
    assert left == {0: (f"{shared}é", 81), 1: ("a\ufffd  end", 7)}


def test_every_corpus_step_keeps_all_columns(spark, docs):
    """Columns called like results or inner columns of the operators come through; a text named by no language gets one."""
    names = ["kept", "language", "_order", "_known", "_found", "found", "n_removed", "_toxicity", "_0"]
    rng = random.Random(6)
    words = {"en": "the of and to in is that it was for".split(), "fr": "le la les des et une est dans pour que".split()}
    rows = [(i, " ".join(rng.choices(words[lang], k=40)), lang if i else None, "s", 1) for i in range(60) for lang in [("en", "fr")[i % 2]]]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").withColumns(
        {name: F.concat(F.lit(name), F.col("doc_id")) for name in names})
    labels_folder = f"{fresh_folder(spark, 'labels')}"
    spark.createDataFrame([(i, 1, 0) for i in range(9)], "doc_id long, quality int, toxic int").write.parquet(f"{labels_folder}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, table, labels_folder)
        assert left.columns == table.columns and left.schema.simpleString() == table.schema.simpleString()
        found = left.collect()
        assert found and all(r[name] == f"{name}{r.doc_id}" for r in found for name in names)
        assert stage(spark, table.limit(0), labels_folder).count() == 0
    assert corpus_pipeline.known_language(spark, table, "").where("doc_id = 0").first().lang == "en"


def test_the_whole_pipeline_packs_what_the_steps_keep(spark, sf001):
    vocabulary("word_bpe_49k.json")
    packed = corpus_pipeline.run(spark, sf001).toPandas()
    given = spark.read.parquet(f"{sf001}/documents.parquet").count()
    ends = packed.assign(end=packed["start"] + packed["length"]).groupby("doc_id").agg({"end": "max", "length": "sum", "doc_tokens": "first"})
    assert 0 < len(ends) < given
    assert (ends["end"] == ends["doc_tokens"]).all() and (ends["length"] == ends["doc_tokens"]).all()


def test_maximal_repeats_list_all_places():
    text = np.frombuffer(b"xabcdyabcdzabcw", np.uint8)
    places = np.arange(len(text))
    rank, common = repeats.suffix_array(text, np.full(len(text), len(text)), places, len(text))
    before = np.where(places > 0, text[places - 1].astype(int), -1)[rank]
    found = {(text[rank[a]:rank[a] + n].tobytes(), tuple(sorted(rank[a:b + 1].tolist())))
             for n, a, b, _ in repeats.maximal_repeats(common, before, np.zeros(len(text), int), 3)}
    assert found == {(b"abcd", (1, 6)), (b"abc", (1, 6, 11))}


def test_models_predict_held_out_documents(spark, sf01):
    truth = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang")
    named = document_languages(spark, sf01).where("held_out").join(truth, "doc_id").toPandas()
    assert (named["lang_pred"] == named["lang"]).mean() > 0.97
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    good = document_quality(spark, sf01).where("held_out").join(labels, "doc_id").toPandas()
    assert (good["predicted"] == good["quality"]).mean() > 0.93
    toxic = document_toxicity(spark, sf01).where("held_out").join(labels, "doc_id").toPandas()
    rank = toxic["score"].rank()
    ones = toxic["toxic"] == 1
    area = (rank[ones].sum() - ones.sum() * (ones.sum() + 1) / 2) / (ones.sum() * (~ones).sum())
    assert area > 0.7  # this table teaches from about 40 toxic documents


def test_models_accept_odd_rows(spark, docs, empty, texts):
    model = language.fit_languages(docs)
    found = {r.doc_id: r for r in language.identify_languages(docs, model).collect()}
    assert {i for i, r in found.items() if r.lang_pred == "und"} == {i for i, t in enumerate(texts) if not re.search(r"[^\W\d_]", t or "")}
    assert all(0 <= r.score <= 1 for r in found.values())
    assert language.identify_languages(docs, language.fit_languages(empty)).where("lang_pred <> 'und'").count() == 0
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"), (F.col("doc_id") % 2).cast("int").alias("quality"))
    for taught in (labels, labels.limit(0)):
        tox = toxicity.fit_toxicity(docs, taught, language="lang")
        good = quality.fit_quality(docs, taught)
        for table in (docs, empty):
            for scored in (toxicity.score_toxicity(table, tox, language="lang"), quality.score_quality(table, good)):
                assert scored.where("score is null or score < 0 or score > 1").count() == 0
                assert scored.count() == table.count()


def test_short_documents_in_a_known_language_stay(spark, data_root):
    root = os.path.join(data_root, "sf0.1")
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang")
    rng = random.Random(8)  # the foreign texts are made up of random letters
    foreign = [(-1 - i, " ".join("".join(rng.choices(letters, k=6)) for _ in range(200)), None)
               for i, letters in enumerate(["абвгдежзиклмнопрст", "αβγδεζηθικλμνοπρσ", "bcdfghjklmnpqrstvwxz"])]
    kept = corpus_pipeline.known_language(spark, docs.union(spark.createDataFrame(foreign, docs.schema)), root)
    assert docs.where(r"text rlike '\\p{L}'").join(kept, "doc_id", "left_anti").count() == 0
    assert kept.where("doc_id < 0").count() == 0


def test_toxicity_thresholds_count_labelled_texts_beyond_the_sample(spark, monkeypatch):
    """Made-up texts: one word marks the toxic ones. Few of the rarer language's are in the sample."""
    rng = random.Random(5)
    rows = [(i, " ".join([*rng.choices("abcdefgh", k=9), *["grunk"] * (i % 2)]), "rare" if i % 12 < 2 else "hot", i % 2) for i in range(480)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, language string, toxic int")
    monkeypatch.setattr(toxicity, "TRAINING_TEXTS", 80)
    model = toxicity.fit_toxicity(docs, docs)
    assert set(model.shifts) == {"", "hot", "rare"}
    assert toxicity.score_toxicity(docs, model).where("(score >= 0.5) <> (toxic = 1)").count() == 0


def test_training_samples_are_bounded_and_repeatable(spark):
    labels = spark.range(20_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 500 == 0, "rare").otherwise("hot").alias("lang"))
    odd = spark.createDataFrame([(None, "hot"), (1, None), (0, "rare")], "doc_id long, lang string")  # NULLs and a repeated row
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"))
    sample = lambda rows: sorted((r.lang, r.doc_id) for r in labelled_sample(docs, rows, "doc_id", "lang", "text", 100).collect())
    found = sample(labels.union(odd))
    assert [sum(lang == name for lang, _ in found) for name in ("hot", "rare")] == [100, 40]
    assert len(set(found)) == 140 and found == sample(labels.repartition(7))
