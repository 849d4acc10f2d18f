"""The queries on whole small tables, against libraries, hashes and brute force."""

import hashlib
import os
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from pipewatch.llm import queries


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def texts(spark, tables):
    return {r.doc_id: r.text or "" for r in queries.table(spark, tables, "documents").collect()}


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_token_counts_and_encodings(spark, tables, texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    library.no_truncation()
    library.no_padding()
    ids = {i: library.encode(t, add_special_tokens=False).ids for i, t in texts.items()}
    counts = queries.document_token_counts(spark, tables)
    assert counts.columns == ["doc_id", "n_bytes", "n_tokens", "over_limit"]
    assert {tuple(r) for r in counts.collect()} == {(i, len(t.encode()), len(ids[i]), len(ids[i]) > 512) for i, t in texts.items()}
    coded = queries.document_encodings(spark, tables)
    assert coded.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    assert {tuple(r) for r in coded.collect()} == {
        (i, len(v), sha(",".join(map(str, v))), sha(library.decode(v, skip_special_tokens=False))) for i, v in ids.items()
    }


def test_held_out_folds(spark, tables, texts):
    fold = lambda i, n: crc32(str(i).encode()) % n
    found = queries.document_languages(spark, tables).collect()
    assert {(r.doc_id, r.held_out) for r in found} == {(i, fold(i, 4) == 2) for i in texts}
    assert all(0 <= r.score <= 1 for r in found)
    scored = queries.document_toxicity(spark, tables).collect()
    assert {(r.doc_id, r.held_out) for r in scored} == {(i, fold(i, 5) == 0) for i in texts}
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5) for r in scored)


def test_shards(spark, tables, texts):
    found = queries.document_shards(spark, tables).collect()
    assert {(r.doc_id, r.size, r.text_crc32) for r in found} == {(i, len(t.encode()) + 1, crc32(t.encode())) for i, t in texts.items()}
    slots = {}
    for r in found:
        assert r.law == "bytes" and 0 <= r.shard < 16 and r.grown_shard is None
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_nearest_embeddings(spark, tables):
    rows = [r for r in queries.table(spark, tables, "embeddings").collect() if r.embedding and None not in r.embedding]
    ids, vectors = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], np.float64)
    usable = np.isfinite(vectors).all(axis=1) & vectors.any(axis=1)
    ids, vectors = ids[usable], vectors[usable]
    want = set()
    for q in np.flatnonzero(ids % 100 == 0):
        far = np.linalg.norm(vectors - vectors[q], axis=1)
        far[q] = np.inf
        want |= {(ids[q], ids[i]) for i in np.lexsort((ids, far))[:10]}
    found = queries.nearest_embeddings(spark, tables).collect()
    place = {v: i for i, v in enumerate(ids)}
    assert len(found) == len(want) and len(want & {(r.query_id, r.vec_id) for r in found}) >= 0.9 * len(want)
    assert all(abs(r.score - np.linalg.norm(vectors[place[r.query_id]] - vectors[place[r.vec_id]])) < 1e-9 for r in found)
