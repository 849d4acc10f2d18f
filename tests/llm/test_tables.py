"""Embeddings, mixing, sharding and URL verdicts on small made-up tables."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pipewatch.llm import blocks, mixing
from pipewatch.llm.embedding_dedup import embedding_dedup
from pipewatch.llm.mixing import mix_sources, shared_out
from pipewatch.llm.nearest import nearest_neighbours
from pipewatch.llm.sharding import shard_by_bytes
from pipewatch.llm.url_filter import Rule, judge_urls

VECTORS = "vec_id long, embedding array<float>, label int, id string"


@pytest.fixture(scope="module")
def vectors(spark):
    """Clusters of near copies, exact copies, and vectors that take no part."""
    rng = np.random.default_rng(3)
    rows = []
    for label in (0, 1):
        for size in (1, 2, 40, 90):
            centre = rng.standard_normal(16)
            rows += [(centre + rng.standard_normal(16) * 0.05).tolist() + [label] for _ in range(size)]
    rows += [rows[0]] * 3
    table = [(i, r[:-1], r[-1], "clash") for i, r in enumerate(rows)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0]]
    table += [(1000 + i, v, 0, None) for i, v in enumerate(odd)] + [(2000, rows[0][:-1], None, None)]
    return spark.createDataFrame(table, VECTORS)


def fit_vectors(vectors):
    ok = lambda v: v is not None and len(v) == 16 and None not in v and np.isfinite(v).all() and any(v)
    return [(r.vec_id, np.array(r.embedding, float), r.label) for r in vectors.collect() if ok(r.embedding)]


@pytest.mark.parametrize("block_rows", [1024, 16])
def test_embedding_links_against_all_pairs(vectors, monkeypatch, block_rows):
    monkeypatch.setattr(blocks, "BLOCK_ROWS", block_rows)
    expected = {r.vec_id: (0, r.vec_id) for r in vectors.collect()}
    rows = fit_vectors(vectors)
    cosine = lambda a, b: a @ b / np.linalg.norm(a) / np.linalg.norm(b)
    near = defaultdict(set)
    for i, a, label in rows:
        near[i] = {j for j, b, other in rows if label is not None and label == other and i != j and cosine(a, b) >= 0.98}
    for i, _, _ in rows:
        reached, todo = {i}, [i]
        while todo:
            new = near[todo.pop()] - reached
            reached |= new
            todo += new
        expected[i] = (len(near[i]), min(reached))
    got = {r.vec_id: (r.n_links, r.component_id) for r in embedding_dedup(vectors).collect()}
    assert got == expected


def test_nearest_neighbours_are_exact_without_relaxation(vectors):
    rows = fit_vectors(vectors)
    got = defaultdict(list)
    for r in nearest_neighbours(vectors, F.col("vec_id") % 10 == 0, relaxation=1.0).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.score, r.vec_id))
    for i, a, _ in rows:
        if i % 10 == 0:
            expected = sorted((float(np.sqrt(((a - b) ** 2).sum())), j) for j, b, _ in rows if j != i)[:10]
            assert [j for _, j in got[i]] == [j for _, j in expected]
            assert [d for d, _ in got[i]] == pytest.approx([d for d, _ in expected])
    assert all(i < 1000 or i == 1006 or i == 2000 for i in got)


def test_vectors_that_share_an_id(spark):
    """An id under two labels, with one true link in each, and twice as a query."""
    a, near_a, b, near_b = [1.0, 0.0, 0.0], [1.0, 0.01, 0.0], [0.0, 0.0, 2.0], [0.0, 0.02, 2.0]
    rows = [(5, a, 0), (7, near_a, 0), (5, b, 1), (9, near_b, 1), (9, near_b, 0)]
    table = spark.createDataFrame([(*r, "clash") for r in rows], VECTORS)
    got = Counter(map(tuple, embedding_dedup(table).collect()))
    assert got == Counter([(5, 1, 5, True), (7, 1, 5, False), (5, 1, 5, True), (9, 1, 5, False), (9, 0, 9, True)])
    found = nearest_neighbours(table, F.col("vec_id") == 5, k=2, relaxation=1.0).collect()
    assert Counter((r.query_id, r["rank"], r.vec_id) for r in found) == Counter([(5, 1, 7), (5, 2, 5), (5, 1, 9), (5, 2, 9)])


def test_no_vectors(spark):
    none = spark.createDataFrame([], VECTORS)
    assert embedding_dedup(none).collect() == []
    assert nearest_neighbours(none, F.col("vec_id") == 0).collect() == []


DOCS = "doc_id long, text string, source string, size string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, " ".join(["wörd"] * (1 + i * 7 % 50)), ["big", "big", "big", "small", None][i % 5], "clash") for i in range(1500)]
    return spark.createDataFrame([*rows, (5000, None, "big", ""), (5001, "", "small", ""), (5002, "a\u2003b", "tiny", "")], DOCS)


def test_mix_meets_its_targets(docs):
    rows = mix_sources(docs).collect()
    assert mix_sources(docs).exceptAll(mix_sources(docs)).count() == 0
    sizes, taken, target = Counter(), Counter(), {}
    for r in rows:
        assert r["size"] == len((r.text or "").encode().split()) and 0 <= r.copies <= 3
        sizes[r.source] += r["size"]
        taken[r.source] += r["size"] * r.copies
        target[r.source] = r.target
    assert len(rows) == docs.count() and all(r.source_size == sizes[r.source] for r in rows)
    assert sum(target.values()) == pytest.approx(sum(sizes.values())) and target["tiny"] == 3 * sizes["tiny"]
    assert all(abs(taken[s] - target[s]) <= max(1, 0.002 * target[s]) for s in sizes)


def test_a_long_text_on_the_threshold(spark, monkeypatch):
    """One text holds most of its source's words, wherever the threshold falls. The
    tables that scans are counted by have columns of clashing names."""
    rows = [(i, "w " * (4000 if i == 7 else 1 + i % 9), "a", i) for i in range(800)] + [(2000 + i, "w " * 5, "b", i) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, plan int")
    scans, plain = [], mixing.with_plan
    monkeypatch.setattr(mixing, "with_plan", lambda *args: scans.append(1) or plain(*args))
    for weights in ((1.0, 1.0), (1.0, 2.0), (2.0, 1.0), (1.0, 5.0)):
        scans.clear()
        taken, target = Counter(), {}
        for r in mix_sources(docs, weights=weights).collect():
            taken[r.source] += r["size"] * r.copies
            target[r.source] = r.target
        assert all(abs(taken[s] - target[s]) <= max(5, 0.002 * target[s]) for s in target), (weights, taken, target)
        assert len(scans) <= 1 + mixing.LEVELS * mixing.ROUNDS / 2


def test_shares_are_cut_off_and_shared_again():
    assert shared_out(100, [70, 20, 10], [1, 2, 3], 3) == pytest.approx([70 / 3, 140 / 3, 30])
    assert shared_out(0, [0, 0], [1, 1], 3) == [0, 0]
    assert shared_out(0, [], [], 3) == []


def test_shards_are_equal_and_keep_copies_together(docs, spark):
    copies = spark.createDataFrame([(9000 + i, "same " * 40, "x", None) for i in range(600)], DOCS)
    rows = shard_by_bytes(docs.union(copies), shards=8).collect()
    shards, texts = defaultdict(list), {r.doc_id: r.text for r in docs.union(copies).collect()}
    for r in rows:
        assert r["size"] == len((texts[r.doc_id] or "").encode()) + 1
        assert r.text_crc32 == zlib.crc32((texts[r.doc_id] or "").encode())
        shards[r.shard].append(r)
    assert len(rows) == len(texts) and set(shards) == set(range(8))
    total = sum(r["size"] for r in rows)
    for part in shards.values():
        assert sum(r["size"] for r in part) == pytest.approx(total / 8, rel=0.11)
        assert sorted(r.slot for r in part) == list(range(len(part)))


def test_no_documents(spark):
    none = spark.createDataFrame([], DOCS)
    assert mix_sources(none).collect() == [] and shard_by_bytes(none).collect() == []


def test_url_verdicts(spark):
    rules = (Rule("net", "/", "block"), Rule("a.net", "/en/", "allow"), Rule("b.com", "/ads/", "block"))
    urls = {
        None: ("", "", None, "allow"), "": ("", "", None, "allow"), "no scheme": ("", "", None, "allow"),
        "HTTP://X.A.Net/en/1?q#f": ("x.a.net", "/en/1", "a.net/en/", "allow"), "http://ba.net/en/1": ("ba.net", "/en/1", "net/", "block"),
        "http://a.net": ("a.net", "", None, "allow"), "http://a.net?x=/en/": ("a.net", "", None, "allow"), "x://b.com/ads": ("b.com", "/ads", None, "block"),
        "x://b.com/new/1/2/3/4/5": ("b.com", "/new/1/2/3/4/5", None, "allow"), "http://internet/x\ny": ("internet", "/x\ny", None, "allow"),
    }
    rows = [(i, url) for i, url in enumerate(urls)] + [(100 + i, f"http://b.com/{part}/{i}") for i in range(60) for part in ("ads", "shop")]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules=rules).where("page_id < 100").collect()}
    assert got == dict(enumerate(urls.values()))
    assert judge_urls(spark.createDataFrame([], "page_id long, url string")).collect() == []


def test_deep_sections_are_rejected(spark):
    """A made-up host: what lies in its deepest `ads` folders is known to be blocked
    for most pages, under ever other names above, and rare among all pages."""
    rules = [Rule("h.org", f"/a/b/{i}/d/ads/old", "block") for i in range(10)]
    urls = [f"x://h.org/a/b/{i}/d/ads/old{j}" for i in range(10) for j in range(4)]
    urls += [f"x://h.org/a/b/{i}/d/{part}/{j}" for i in range(10) for part in ("news", "shop") for j in range(60)]
    probes = {"x://h.org/a/b/3/d/ads/new": "block", "x://h.org/a/b/99/d/shop/new": "allow", "x://h.org/a/b/3/d/news/new": "allow", "x://h.org/ads": "allow", "x://g.org/a/b/3/d/ads/new": "allow"}
    pages = spark.createDataFrame(list(enumerate([*probes, *urls])), "page_id long, url string")
    got = {r.page_id: r.verdict for r in judge_urls(pages, rules=rules).where(f"page_id < {len(probes)}").collect()}
    assert got == dict(enumerate(probes.values()))
