"""The queries over whole tables give the same rows as plain Python."""

from __future__ import annotations

import base64
import hashlib
import os
import zlib

import pytest
import tokenizers
from tests.llm.brute import best_products, components, kept_lines, sha256, without_repeats

from wardmart.llm import queries
from wardmart.llm.staging import read_table


@pytest.fixture(params=["sf0.001", "odd"], scope="module")
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def texts(spark, folder):
    return [tuple(r) for r in read_table(spark, folder, "documents").select("doc_id", "text").collect()]


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_deduplicated_lines(spark, folder, texts):
    expected = [(i, n, d, sha256(t)) for i, n, d, t in kept_lines(texts)]
    assert any(r[2] for r in expected)
    assert rows(queries.deduplicated_lines(spark, folder)) == sorted(expected, key=str)


def test_removed_repeats(spark, folder, texts):
    expected = [(i, n, r, s, sha256(kept)) for i, n, r, s, kept in without_repeats(texts)]
    assert any(r[2] for r in expected)
    assert rows(queries.removed_repeats(spark, folder)) == sorted(expected, key=str)


def test_near_duplicate_documents(spark, folder, texts):
    expected = components(texts)
    assert len({c for _, _, c in expected}) < len(expected)
    assert rows(queries.near_duplicate_documents(spark, folder)) == sorted(expected, key=str)


def test_encoded_documents(spark, folder, texts):
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = [(i, library.encode(t or "", add_special_tokens=False).ids) for i, t in texts]
    expected = [(i, len(x), sha256(" ".join(map(str, x))), sha256(library.decode(x, skip_special_tokens=False))) for i, x in ids]
    assert rows(queries.encoded_documents(spark, folder)) == sorted(expected, key=str)


def test_sharded_documents(spark, folder, texts):
    found = queries.sharded_documents(spark, folder).collect()
    expected = [(i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in texts]
    assert sorted((tuple(r[:3]) for r in found), key=str) == sorted(expected, key=str)
    for shard in range(16):
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert all(r.grown_shard in (r.shard, 16) for r in found)
    assert any(r.grown_shard == 16 for r in found)


def test_archived_pages(spark, folder):
    pages = [(r.page_id, (r.html or "").encode()) for r in read_table(spark, folder, "pages").collect()]
    first = {}
    for i, b in pages:
        if i is not None:
            first[b] = min(i, first.get(b, i))
    expected = [
        (i, len(b), base64.b32encode(hashlib.sha1(b).digest()).decode(), *(("response", None) if first.get(b, i) == i else ("revisit", first[b])))
        for i, b in pages
    ]
    assert rows(queries.archived_pages(spark, folder)) == sorted(expected, key=str)


def test_nearest_vectors(spark, folder):
    vectors = [tuple(r) for r in read_table(spark, folder, "embeddings").select("vec_id", "embedding").collect()]
    if len({i for i, _ in vectors}) < len(vectors):
        pytest.skip("repeated ids have no single answer")
    assert rows(queries.nearest_vectors(spark, folder)) == sorted(best_products(vectors), key=str)


def test_language_predictions(spark, folder):
    known = {r.doc_id: r.lang for r in read_table(spark, folder, "documents").where("length(text) > 60").collect()}
    held = [r for r in queries.language_predictions(spark, folder).collect() if r.held_out and known.get(r.doc_id)]
    assert sum(r.lang_pred == known[r.doc_id] for r in held) > 0.95 * len(held)
