"""Fill-in-middle, importance resampling and archives on small made-up tables,
against plain Python."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest
import zstandard

from pipewatch.llm import importance, warc
from pipewatch.llm.fill_in_middle import fill_in_middle, restored
from pipewatch.llm.importance import importance_resample

# Invented texts: line ends in all places, several scripts, sentinels.
TEXTS = [
    None, "", "\n", "\n\n\n", "one line", "one line\n", "a\nb\nc", "a\nb\nc\n", "é\n日本語\n🙂🙂\nend", "\r\n \r\n", "holds <S> itself\nb\n",
    "x" * 7 + "\n", "x" * 8 + "\n" + "y" * 8, "\x0b\n\x0a\x8a\nਊ\n", "long\n" * 5000, *("w%d\n" % i * (i % 23) + "tail" * (i % 2) for i in range(60)),
]


def draws(key, seed):
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    return [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]


@pytest.mark.parametrize("unit, pattern", [("line", r"[^\n]*\n|[^\n]+"), ("character", r"(?s).")])
def test_fill_in_middle(spark, unit, pattern):
    rows = [(i, t, "clash", 1) for i, t in enumerate(TEXTS)] + [(None, "a\nb\nc\n", None, None), (3, "a\nb", "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, n int")
    expected = []
    for key, text, *_ in rows:
        text = text or ""
        units, (h1, h2, h3, h4) = re.findall(pattern, text), draws(key, 7)
        n = len(units)
        a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
        p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
        if not text or re.search("<[PSM]>", text) or h3 % 100 >= 80:
            expected.append((key, n, "plain", None, None, text))
        elif h4 % 100 < 50:
            expected.append((key, n, "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"))
        else:
            expected.append((key, n, "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"))
    made = fill_in_middle(docs, unit=unit, percent=80)
    got = made.withColumn("back", restored("output", "form")).collect()
    assert Counter(tuple(r)[:-1] for r in got) == Counter(expected)
    assert Counter(r["back"] for r in got) == Counter(t or "" for _, t, *_ in rows)
    assert fill_in_middle(docs.limit(0)).collect() == []


def test_unknown_unit(spark):
    with pytest.raises(ValueError):
        fill_in_middle(spark.createDataFrame([], "doc_id long, text string"), unit="word")


@pytest.mark.parametrize("longest", [1, 2, 5])
def test_long_texts_are_read_in_parts(monkeypatch, longest):
    texts = pa.array(["a bc  def " * 30, None, "x", " ", "one two three four five six " * 9])
    found = lambda: Counter(pair for rows, buckets in importance.features(texts, longest, 10**9) for pair in zip(rows.tolist(), buckets.tolist()))
    whole = found()
    monkeypatch.setattr(importance, "PART_BYTES", 17)
    assert found() == whole and whole.total() > 100


@pytest.mark.parametrize("longest", [1, 3])
def test_importance_resampling(spark, longest):
    words = ["The", "cat", "SAT", "über", "日本", "x9", "--", "on", "mats,", "É"]
    rows = [(i, " ".join(words[(i * j) % 10 : (i * j) % 10 + 2 + i % 3][0] for j in range(i % 40)), "clash") for i in range(300)]
    rows += [(1000, None, ""), (1001, "", ""), (1002, " .,\t", ""), (7, rows[35][1], ""), (None, rows[39][1], ""), (None, rows[39][1], "")]
    target = ["the cat sat on 日本 mats", None, "Cat on über"]

    def runs(text):
        # Lower-cases A to Z only.
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        return len(w), [zlib.crc32(" ".join(w[i : i + n]).encode()) % 500 for n in range(1, longest + 1) for i in range(len(w) - n + 1)]

    s, t = (Counter(b for x in texts for b in runs(x)[1]) for texts in ([x for _, x, _ in rows], target))
    size_s, size_t = s.total(), t.total()
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (size_s + 500) / ((s[b] + 1) * (size_t + 500))))
    scored = []
    for key, text, _ in rows:
        n, found = runs(text)
        weight = sum(map(gain, found))
        noise = math.floor(-1000 * math.log(-math.log((draws(key, 2024)[0] + 0.5) / 4294967296)))
        scored.append((n < 20, -(weight + noise), key is None, key or 0, len(found), weight))
    scored.sort()
    drawn = sum(not x[0] for x in scored) * 25 // 100
    expected = Counter((None if x[2] else x[3], x[4], x[5], -x[1], i + 1 if i < drawn else None) for i, x in enumerate(scored))
    docs, benchmark = spark.createDataFrame(rows, "doc_id long, text string, score string"), spark.createDataFrame([(x,) for x in target], "text string")
    got = importance_resample(docs, benchmark, longest=longest, buckets=500, percent=25)
    assert Counter(map(tuple, got.collect())) == expected
    assert importance_resample(docs.limit(0), benchmark).collect() == []


def test_archives_hold_all_pages(spark, tmp_path):
    long = "<p>long enough to be stored only once</p>" * 5
    pages = [(i, f"http://x.example/{i}", f"<html>page {i % 40} {long}</html>" if i % 3 else "short") for i in range(200)]
    pages += [(500, None, None), (501, "http://x.example/a b\r\nWARC-Type: no", ""), (502, "http://é.example/", "日本" * 40), (503, "u", "日本" * 40)]
    pages += [(4, "again", pages[4][2]), (None, "no key", pages[4][2]), (600, "x", "word " * 400_000), (601, "y", "\r\n\r\nWARC/1.1\r\n\r\n" * 9)]
    df = spark.createDataFrame([(*p, "clash") for p in pages], "page_id long, url string, html string, digest string").repartition(5)
    first = {}
    for key, _, html in pages:
        if html and len(html.encode()) >= 100 and key is not None:
            first[html] = min(first.get(html, key), key)
    expected = Counter()
    for key, _, html in pages:
        data, at = (html or "").encode(), first.get(html)
        revisit = at is not None and at != key
        expected[None if key is None else str(key), "revisit" if revisit else "response", None if revisit else data, len(data), hashlib.sha256(data).hexdigest(), str(at) if revisit else None] += 1
    warc.archive_pages(df, f"{tmp_path}/a")
    rows = warc.read_archives(spark, f"{tmp_path}/a").collect()
    assert Counter((r.key, r.record_type, None if r.payload is None else bytes(r.payload), r.payload_bytes, r.payload_digest, r.refers_to) for r in rows) == expected
    assert {r.url for r in rows if r.key in ("500", "501", "502")} == {None, "http://x.example/a%20b%0D%0AWARC-Type:%20no", "http://é.example/"}
    warc.archive_pages(df.limit(0), f"{tmp_path}/none")
    assert warc.read_archives(spark, f"{tmp_path}/none").collect() == []


def test_every_record_is_a_frame_of_its_own(tmp_path):
    """Any frame can be read with nothing but the dictionary."""
    records = [warc.encoded(str(i), "u", b"payload %d " % i * 20, "0" * 64, None, "2024-01-01T00:00:00Z") for i in range(300)]
    dictionary = warc.build_dictionary(records)
    frames = [warc.compressor(dictionary).compress(r) for r in records]
    alone = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
    assert [alone.decompress(f) for f in frames] == records
    assert sum(map(len, frames)) < 0.8 * sum(len(warc.compressor(b"").compress(r)) for r in records)
