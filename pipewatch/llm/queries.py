"""The operators applied to the tables of a folder, with their working
parameters. Each query takes (spark, tables_dir) and covers the whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pipewatch.llm import bpe, embedding_dedup, fill_in_middle, importance, language, mixing, nearest, ngram_join, sharding, token_counts, toxicity, url_filter, warc
from pipewatch.session import job_folder, new_run_id

TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
LANGUAGE_FOLDS, LANGUAGE_HELD_OUT = 4, 2
TOXICITY_FOLDS, TOXICITY_HELD_OUT = 5, 0


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def held_out(key: str, folds: int, fold: int) -> Column:
    """Whether a row is kept from training, by the CRC-32 of its key as text."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold, F.lit(False))


def language_model(docs: DataFrame) -> language.LanguageModel:
    return language.train(docs.where(~held_out("doc_id", LANGUAGE_FOLDS, LANGUAGE_HELD_OUT)))


def toxicity_grammar(docs: DataFrame, labels: DataFrame) -> toxicity.Grammar:
    return toxicity.train(docs, labels.where(~held_out("doc_id", TOXICITY_FOLDS, TOXICITY_HELD_OUT)))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's class of near copies and its number of links."""
    return ngram_join.ngram_jaccard_join(table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, and whether training left it out."""
    docs = table(spark, tables_dir, "documents")
    found = docs.select("doc_id", language.identify(spark, "text", language_model(docs)).alias("found"))
    return found.select(
        "doc_id", held_out("doc_id", LANGUAGE_FOLDS, LANGUAGE_HELD_OUT).alias("held_out"), F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")
    )


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of
    TOKEN_LIMIT tokens."""
    docs = table(spark, tables_dir, "documents")
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), token_counts.token_count(spark, "text", tokenizer_file()).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_encodings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    ids = table(spark, tables_dir, "documents").select("doc_id", bpe.encode(spark, "text", tokenizer_file()).alias("ids"))
    return ids.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(bpe.decode(spark, "ids", tokenizer_file()), 256).alias("decoded_sha256"),
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, and whether training left it out."""
    docs = table(spark, tables_dir, "documents")
    grammar = toxicity_grammar(docs, table(spark, tables_dir, "labels"))
    scored = docs.select("doc_id", held_out("doc_id", TOXICITY_FOLDS, TOXICITY_HELD_OUT).alias("held_out"), toxicity.toxicity(spark, "text", grammar).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's links and component, and whether deduplication keeps it."""
    return embedding_dedup.embedding_dedup(table(spark, tables_dir, "embeddings"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    mixed = mixing.mix_sources(table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document, the shards being of equal bytes."""
    placed = sharding.shard_by_bytes(table(spark, tables_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return nearest.nearest_neighbours(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which rule."""
    return url_filter.judge_urls(table(spark, tables_dir, "pages"))


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the rank of those
    that are drawn towards their distribution."""
    return importance.importance_resample(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the archives of all pages hold, read back from them."""
    folder = f"{job_folder(spark, 'page_archives')}/{new_run_id()}"
    warc.archive_pages(table(spark, tables_dir, "pages"), folder)
    return warc.read_archives(spark, folder).select(
        F.col("key").cast("long").alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"),
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )


def fill_in_middle_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document is rearranged, with digests of the result and of the
    text restored from it."""
    made = fill_in_middle.fill_in_middle(table(spark, tables_dir, "documents"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(fill_in_middle.restored("output", "form"), 256).alias("restored_sha256"),
    )
