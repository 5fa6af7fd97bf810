"""The corpus jobs over small tables that the tests write: columns, flags and digests, with NULLs, repeats, one long text and empty tables."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import pytest

import corpus_pipeline
from stratiform.llm import queries
from tests.conftest import write_tables

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
TABLES = {"documents": DOCS, "labels": "doc_id long, quality int, toxic int", "embeddings": "vec_id long, label int, embedding array<float>",
          "pages": "page_id long, url string, html string"}
COLUMNS = {
    queries.quality_scores: ["doc_id", "held_out", "score", "predicted"],
    queries.embedding_links: ["vec_id", "n_links", "component_id", "kept"],
    queries.nearest_vectors: ["query_id", "rank", "vec_id", "score"],
    queries.token_round_trip: ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
    queries.archived_pages: ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"],
    queries.repeated_words: ["doc_id", "n_words", "n_removed", "kept_sha256"],
    queries.repeated_bytes: ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
    queries.source_mix: ["doc_id", "size", "source_size", "target", "taken"],
    queries.document_languages: ["doc_id", "held_out", "lang_pred", "score"],
}


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts() -> dict:
    """Good and bad texts in two made-up languages, two with a passage of 40 words in common, and odd ones."""
    draw = random.Random(12)
    words = [["".join(draw.choices(letters, k=draw.randint(2, 7))) for _ in range(300)] for letters in ("mnoprstu", "abcdefgh")]
    out = {i: ("" if i % 3 else " %%$").join(f" {w}" for w in draw.choices(words[i % 2], k=50)).strip() for i in range(120)}
    passage = " ".join(f"w{i}" for i in range(40))
    return out | {200: f"first {passage}", 201: f"{passage} last", 300: None, 301: "", 302: "long text " * 40_000}


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    docs = [(k, t, "ab"[k % 2], None if k % 10 == 9 else f"s{k % 3}", len(t or "")) for k, t in texts.items()]
    vectors = [(i, i % 3, [float(i % 7), 1.0, -0.5 * (i % 4)]) for i in range(60)] + [(60, 0, None), (61, None, [float("nan"), 1.0, 1.0])]
    page = "<p>page</p>" * 20
    tables = {"documents": [*docs, docs[0]], "labels": [(k, int(k % 3 > 0), 0) for k in range(120)], "embeddings": vectors,
              "pages": [(2, "u", page), (1, None, page), (3, "u", None)]}
    return write_tables(spark, tmp_path_factory.mktemp("corpus"), {t: (r, TABLES[t]) for t, r in tables.items()})


@pytest.mark.parametrize("job", COLUMNS, ids=lambda f: f.__name__)
def test_empty_tables_give_empty_results(spark, tmp_path, job):
    got = job(spark, write_tables(spark, tmp_path, {t: ([], schema) for t, schema in TABLES.items()}))
    assert got.columns == COLUMNS[job] and got.count() == 0


def test_held_out_rows_are_flagged_and_learned(spark, folder, texts):
    rest = lambda key, n: zlib.crc32(str(key).encode()) % n
    scores = queries.quality_scores(spark, folder).collect()
    assert len(scores) == len(texts) + 1 and all(r.held_out == (rest(r.doc_id, 4) == 2) for r in scores)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= queries.GOOD_SCORE) for r in scores)
    held = [r for r in scores if r.held_out and r.doc_id < 120]
    assert sum(r.predicted == (r.doc_id % 3 > 0) for r in held) >= 0.9 * len(held)
    langs = queries.document_languages(spark, folder).collect()
    assert all(r.held_out == (rest(r.doc_id, 5) == 0) for r in langs)
    assert all(r.lang_pred == "ab"[r.doc_id % 2] for r in langs if r.doc_id < 120)
    assert {r.lang_pred for r in langs if r.doc_id in (300, 301)} == {"und"}


def test_repeated_passages_are_cut_and_digested(spark, folder, texts):
    words = {r.doc_id: r for r in queries.repeated_words(spark, folder).collect()}
    assert (words[200].n_words, words[200].n_removed, words[200].kept_sha256) == (41, 40, sha("first"))
    assert (words[0].n_removed, words[302].n_removed, words[300].n_words) == (words[0].n_words, 80_000, 0)
    assert words[1].n_removed == 0 and words[1].kept_sha256 == sha(texts[1])
    found = {r.doc_id: r for r in queries.repeated_bytes(spark, folder).collect()}
    assert (found[302].n_bytes, found[302].n_removed, found[302].n_spans) == (400_000, 400_000, 1)
    assert found[301].n_spans == 0 and found[301].kept_sha256 == sha("")


def test_tokens_pages_mix_and_vectors(spark, folder, texts):
    coded = {r.doc_id: r for r in queries.token_round_trip(spark, folder).collect()}
    assert coded[300].n_tokens == 0 and coded[300].ids_sha256 == sha("") and coded[1].n_tokens > 50
    pages = {r.page_id: r for r in queries.archived_pages(spark, folder).collect()}
    assert [(pages[i].record_type, pages[i].refers_to) for i in (1, 2, 3)] == [("response", None), ("revisit", 1), ("response", None)]
    mix = queries.source_mix(spark, folder).collect()
    assert sorted(mix) == sorted(queries.source_mix(spark, folder).collect())
    assert len(mix) == len(texts) + 1 and all(r.taken <= 2 * r.size for r in mix)
    best = queries.nearest_vectors(spark, folder).collect()
    assert {(r.query_id, r["rank"]) for r in best} == {(q, k) for q in (0, 50) for k in range(1, 6)}
    links = {r.vec_id: r for r in queries.embedding_links(spark, folder).collect()}
    assert len(links) == 62 and links[28].component_id == 0 and links[60].n_links == links[61].n_links == 0


def test_pipeline_stages_keep_columns_and_end_in_tokens(spark, folder, texts):
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns
        assert stage(spark, docs.limit(0), folder).count() == 0
    fresh = {r.doc_id: r.text for r in corpus_pipeline.fresh_text(spark, docs, folder).collect()}
    assert fresh[200] == "first" and fresh[1] == texts[1] and 302 not in fresh
    assert corpus_pipeline.distinct_documents(spark, docs, folder).where("doc_id = 0").count() == 1
    tokens = corpus_pipeline.run(spark, folder)
    assert tokens.columns == ["doc_id", "source", "n_tokens", "ids"] and tokens.where("n_tokens = size(ids)").count() == tokens.count() > 0
