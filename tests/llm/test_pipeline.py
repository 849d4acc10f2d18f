"""Stages of the corpus pipeline on small made-up tables."""

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string"


def test_documents_stay_if_no_language_is_known(spark):
    rows = [(1, "a clean text", None, "web"), (2, "日本語", None, "web"), (3, None, None, "web"), (4, "12 !?", None, "web"), (5, "", None, "web")]
    kept = corpus_pipeline.drop_undetermined(spark, spark.createDataFrame(rows, DOCS), "")
    assert sorted(map(tuple, kept.collect())) == rows[:2]


def test_certain_predictions_correct_a_language(spark):
    """Made-up documents, one of them under a wrong language."""
    rows = [(i, " ".join(["the", "cats", "walked", "home"][(i + j) % 4] for j in range(40)), "en", "web") for i in range(30)]
    rows += [(100 + i, " ".join(["der", "Hund", "geht", "über"][(i + j) % 4] for j in range(40)), "de", "web") for i in range(30)]
    rows += [(500, rows[3][1], "de", "web"), (501, rows[40][1], None, "web"), (502, "home", "de", "web"), (503, "12", "en", "web")]
    kept = corpus_pipeline.drop_undetermined(spark, spark.createDataFrame(rows, DOCS), "")
    found = {r.doc_id: r.lang for r in kept.collect()}
    assert found == {r[0]: r[2] for r in rows[:60]} | {500: "en", 501: "de", 502: "de"}


def test_whole_pipeline(spark, tmp_path):
    """Made-up documents: copies, empty texts and toxic ones with an invented insult."""
    words = [f"{a}{b}" for a in ("la", "mo", "ti", "ren") for b in ("na", "ro", "sil", "ku")]
    text = lambda i: " ".join(words[(i * (j + 3) + j * j) % 16] for j in range(30))
    rows = [(i, text(i) + (" you zorken. zorken!" * 3 if i % 4 == 0 else "."), "xx", ["web", "books"][i % 2]) for i in range(200)]
    rows += [(900, rows[1][1], "xx", "web"), (901, None, None, None), (902, "", "xx", "web")]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(r[0], 1, int("zork" in (r[1] or ""))) for r in rows], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = {r.doc_id for r in out}
    assert ids and all(i % 4 for i in ids) and not ids & {900, 901, 902}
    assert all(r.token_ids and r.lang == "xx" for r in out)
