"""Corpus operators on small made-up rows, each against a brute-force version, a round trip or known classes."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from stratiform.llm import bpe, embeddings, fm_index, language, mixing, ngrams, quality, repeats, search, suffixes, warc

DOCS = "doc_id long, text string, source string, score string"


@pytest.fixture(scope="module")
def words() -> list[str]:
    draw = random.Random(4)
    return ["".join(draw.choices("abcdefgé", k=draw.randint(1, 7))) for _ in range(400)]


@pytest.fixture(scope="module")
def rows(words) -> list[tuple]:
    """Documents with shared passages, copies, repeated rows and keys, NULLs, blank and very long texts."""
    draw = random.Random(5)
    text = lambda n: " ".join(draw.choices(words, k=n))
    shared, base = text(60), text(300)
    out = [(i, text(draw.randint(1, 200)), f"s{i % 3}", "x") for i in range(30)]
    out += [(40 + i, f"{text(30)}\n {shared} {text(20)}", None, "x") for i in range(5)]
    out += [(50 + i, base, "s1", "x") for i in range(4)] + [(60 + i, base + f" {words[i]}", "s2", "x") for i in range(4)]
    out += [(70, None, "s0", None), (71, "", "s0", None), (72, " \n\t", None, None), (None, text(50), "s0", None),
            (73, "ab " * 3000, "s1", None), (74, text(20_000), "s1", None), (0, text(80), "s0", None)]
    return out + out[:2]


def _repeats(texts: list, window: int) -> list[tuple[int, int, bytes]]:
    count = Counter(tuple(t[i:i + window]) for t in texts for i in range(len(t) - window + 1))
    out = []
    for t in texts:
        hit = np.zeros(len(t), bool)
        for i in range(len(t) - window + 1):
            if count[tuple(t[i:i + window])] > 1:
                hit[i:i + window] = True
        kept = [x for x, h in zip(t, hit) if not h]
        out.append((len(t), int(hit.sum()), bytes(kept) if isinstance(t, bytes) else b" ".join(kept)))
    return out


@pytest.mark.parametrize("remove, cut, window", [(fm_index.remove_repeated_words, bytes.split, 35), (suffixes.remove_repeated_bytes, bytes, 200)])
def test_repeated_passages_match_brute_force(spark, rows, remove, cut, window):
    got = remove(spark.createDataFrame(rows, DOCS).repartition(5), window).collect()
    want = _repeats([cut((r[1] or "").encode()) for r in rows], window)
    size = lambda spans: sum(b - a for a, b in zip(spans[::2], spans[1::2]))
    assert Counter((r.row.doc_id, r.size, size(r.removed), bytes(r.kept)) for r in got) == Counter((r[0], *w) for r, w in zip(rows, want))
    assert remove(spark.createDataFrame([], DOCS), window).count() == 0


def test_similar_documents_match_brute_force(spark, rows):
    got = ngrams.similar_documents(spark.createDataFrame(rows, DOCS)).collect()
    sets = []
    for r in rows:
        w = (r[1] or "").encode().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    links = [sum(j != i and len(a & b) >= 0.8 * len(a | b) > 0 for j, b in enumerate(sets)) for i, a in enumerate(sets)]
    assert Counter((r.doc_id, r.n_links) for r in got) == Counter((r[0], n) for r, n in zip(rows, links))
    assert {r.component_id for r in got if r.doc_id in range(50, 64)} == {50}
    left = ngrams.without_similar(spark.createDataFrame(rows, DOCS))
    assert left.columns == ["doc_id", "text", "source", "score"] and left.where("doc_id between 50 and 63").count() == 1
    assert ngrams.similar_documents(spark.createDataFrame([], DOCS)).count() == 0


@pytest.fixture(scope="module")
def vectors() -> list[tuple]:
    draw = np.random.default_rng(2)
    centre = draw.normal(size=(60, 16))
    x = [*centre, *(centre[0] + draw.normal(size=(30, 16)) * 0.1), *centre[:5], *(3 * centre[:3])]
    odd = [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15]
    return [(i, [float(f) for f in v]) for i, v in enumerate(x)] + [(900 + i, v) for i, v in enumerate(odd)]


def test_near_vectors_and_top_k_match_brute_force(spark, vectors):
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    x = np.array([v for i, v in vectors if i < 900])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    want = {i: int(n) - 1 for i, n in enumerate((unit @ unit.T >= 0.95).sum(axis=1))} | {i: 0 for i, _ in vectors if i >= 900}
    assert {r.vec_id: r.n_links for r in embeddings.near_duplicates(df).collect()} == want

    whole = np.floor(256 * x).astype(int)
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in search.top_k(df, df.where("vec_id % 10 = 0")).collect()}
    zero = {902: np.zeros(16, int)}  # a zero vector can be searched
    every = dict(enumerate(whole)) | zero
    for q in [i for i in every if i % 10 == 0]:
        best = sorted((-int(v @ every[q]), i) for i, v in every.items() if i != q)[:5]
        assert [got[q, r] for r in range(1, 6)] == [(i, -s) for s, i in best]


@pytest.mark.parametrize("table", [None, "sf0.1"])
def test_index_stops_early_and_stays_exact(data_dir, table):
    if table:
        stored = pq.read_table(os.path.join(data_dir, table, "embeddings.parquet"))["embedding"].to_pylist()
        x = np.array([v for v in stored if v and None not in v and np.isfinite(v).all()])
    else:
        x = np.random.default_rng(3).normal(size=(5000, 32)) / 4
    x = np.floor(256 * x).astype(np.int64)
    index, rescored, read = search.ImpactIndex(np.arange(len(x)), x), [], []
    for q in range(0, len(x), 50):
        ids, scores = index.search(x[q], q, 5)
        best = np.lexsort((np.arange(len(x)), -(x @ x[q])))[:6]
        assert list(ids) == [i for i in best if i != q][:5] and list(scores) == list(x[ids] @ x[q])
        member, segments = index.candidates(x[q], 5)
        rescored.append(len(member) / len(x))
        read.append(segments / index.mean.size)
    assert max(rescored) < 0.1 and np.mean(read) < 0.9


def test_better_documents_join_a_mix_earlier(spark):
    docs = spark.range(4000).selectExpr("id doc_id", "'s' source", "'a b c' text", "if(id % 2 = 0, 0.9D, 0.1D) worth")
    taken = mixing.mix_sources(mixing.measured_table(docs, weight="worth"), share=0.4).where("taken > 0")
    good, bad = taken.where("doc_id % 2 = 0").count(), taken.where("doc_id % 2 = 1").count()
    assert good + bad == 1600 and good > 4 * bad
    odd = docs.selectExpr("doc_id", "source", "text", "case doc_id % 3 when 0 then null when 1 then double('NaN') else 0D end worth")
    assert mixing.mixed_documents(odd, weight="worth").columns == odd.columns
    assert mixing.mixed_documents(odd.limit(0), weight="worth").count() == 0


def test_tokens_equal_those_of_the_library(spark, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    draw = random.Random(1)
    texts = [r[1] for r in rows] + ["<|endoftext|> it's", "İ Σ½²Ⅷ日本 x\x1cy", "a" * 5000, "".join(draw.choices("theinaé", k=6000))]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, decoded string")
    got = {r.doc_id: (r.ids, r.decoded) for r in bpe.decode(bpe.encode(df, path), path).collect()}
    library = bpe.Encoder(path).library
    for i, t in enumerate(texts):
        ids = library.encode(t or "", add_special_tokens=False).ids
        assert got[i] == (ids, library.decode(ids, skip_special_tokens=False))


def test_long_words_join_exactly():
    coder, draw = bpe.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), leaf=8), random.Random(7)
    for letters in ("thein", "a", "ab", "theéan"):
        for _ in range(40):
            text = "".join(draw.choices(letters, k=draw.randint(17, 400)))
            assert np.frombuffer(coder.encode(text), np.int32).tolist() == coder.library.encode(text, add_special_tokens=False).ids


def test_archives_round_trip(spark, tmp_path):
    long = "<p>é</p>" * 50
    pages = [(5, "http://a/?q= b", long), (3, None, long), (7, "u", long), (8, "u", "short"), (9, "u", "short"), (10, "u", None), (None, "u", long)]
    back = warc.archive_round_trip(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "w")).collect()
    digest = lambda t: hashlib.sha256((t or "").encode()).hexdigest()
    want = {(k, "revisit" if t == long and k != 3 else "response", 3 if t == long and k != 3 else None, digest(t), len((t or "").encode())) for k, _, t in pages}
    assert {(r.key, r.record_type, r.refers_to, r.payload_digest, r.payload_bytes) for r in back} == want
    assert {r.payload for r in back if r.key == 3} == {long}


def test_mix_reaches_its_targets(spark, rows):
    docs = spark.createDataFrame(rows, DOCS)
    got = mixing.mix_sources(mixing.measured_table(docs)).collect()
    assert sorted((r.size for r in got)) == sorted(len((r[1] or "").encode().split()) for r in rows)
    targets = {r.source: (r.target, r.source_size) for r in got}
    assert sum(t for t, _ in targets.values()) == pytest.approx(1.5 * sum(s for _, s in targets.values()))
    for source, (target, size) in targets.items():
        own = [r for r in got if r.source == source]
        assert target <= 2 * size and all(r.taken <= 2 * r.size for r in own)
        assert abs(sum(r.taken for r in own) - target) <= max(r.size for r in own)
    again = mixing.mix_sources(mixing.measured_table(docs.repartition(3))).collect()
    assert Counter((r.doc_id, r.taken) for r in again) == Counter((r.doc_id, r.taken) for r in got)
    assert mixing.mixed_documents(docs).columns == docs.columns


def test_languages_and_quality_are_learned(spark, words):
    draw = random.Random(8)
    other = ["".join(draw.choices("mnoprstü", k=draw.randint(1, 7))) for _ in range(400)]
    texts = [(i, " ".join(draw.choices(words if i % 2 else other, k=60)), "ab"[i % 2]) for i in range(300)]
    docs = spark.createDataFrame([*texts, (900, None, "a"), (901, "12 !", None)], "doc_id long, text string, lang string")
    filters = language.learn_filters(docs.where("doc_id % 5 > 0"))
    found = {r.doc_id: r.lang_pred for r in language.identify(docs, filters).collect()}
    assert all(found[i] == lang for i, _, lang in texts) and found[900] == found[901] == "und"
    assert {r.lang_pred for r in language.identify(docs, language.Filters({})).collect()} == {"und"}

    noisy = docs.selectExpr("doc_id", "if(doc_id % 3 = 0, replace(text, ' ', '%% '), text) text", "'x' _text")
    labels = docs.selectExpr("doc_id", "int(doc_id % 3 > 0) quality").where("doc_id % 4 > 0 and doc_id < 900")
    scored = quality.score(noisy, quality.train(noisy, labels)).where("doc_id < 900 and doc_id % 4 = 0").collect()
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 3 > 0) for r in scored]) > 0.95


def test_frequent_lines_do_not_fill_a_shard(spark):
    """One line between ever different neighbours, and texts made of nothing but eight lines in any order."""
    draw, window = random.Random(6), 200
    text = lambda n: "".join(draw.choices("abcdefgh ", k=n))
    line, lines = text(170), [text(60) for _ in range(8)]
    alone = [text(200) + line + text(200) for _ in range(15_000)]
    mixed = ["".join(draw.choices(lines, k=10)) for _ in range(6000)]
    seen = Counter(t[i:i + window] for t in mixed for i in range(len(t) - window + 1))

    def index(symbols, first, weights, window):
        assert len(symbols) < 1.9 * repeats.SHARD_SYMBOLS
        return suffixes.repeated_windows(symbols, first, weights, window)

    def kept(texts):
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        left = repeats.without_repeats(docs, repeats.Unit(words=False, window=window, gram=24), index)
        return {r.doc_id: bytes(r.kept).decode() for r in left.select("row.doc_id", "kept").collect()}

    assert kept([*alone, alone[0]]) == dict(enumerate(["", *alone[1:], ""]))
    want = {}
    for k, t in enumerate(mixed):
        hit = np.zeros(len(t), bool)
        for i in range(len(t) - window + 1):
            if seen[t[i:i + window]] > 1:
                hit[i:i + window] = True
        want[k] = "".join(c for c, h in zip(t, hit) if not h)
    assert kept(mixed) == want


def test_a_common_passage_costs_few_rows(spark, monkeypatch):
    """3,000 different texts around one passage of 60 words; rows that repeat key and text are judged once."""
    draw = random.Random(9)
    text = lambda n: " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(n))
    common, ranges, judged = text(60), fm_index.repeated_windows, []
    docs = [(i, f"{text(40)} {common} {text(40)}") for i in range(3000)]
    docs += [(9000, docs[0][1] + " " + text(300))] * 400
    found = repeats.repeated_ranges(spark.createDataFrame(docs, "doc_id long, text string"), repeats.Unit(words=True, window=35, gram=8), ranges, "doc_id", "text")
    rows = found.collect()
    size = {r.k: {x for a, b in zip(r.ranges[::2], r.ranges[1::2]) for x in range(a, b)} for r in rows}
    assert all(size[i] >= set(range(40, 100)) for i in range(3000)) and size[1] == set(range(40, 100)) and len(size[9000]) == 440
    folder = found.inputFiles()[0].partition("/level=")[0]
    assert sum(spark.read.parquet(f"{folder}/level={n}/places").where("k < 9000").count() for n in range(3)) < 40_000
