"""From crawled documents to token ids for training, in five stages.

Toxic documents and documents without language go, one document of each group
of near copies stays, the sources are mixed to their target weights, and what
remains is encoded. Every stage is written before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipewatch.llm import bpe, language, mixing, ngram_join, queries, toxicity
from pipewatch.session import job_folder, new_run_id

CERTAIN = 0.9999
LONG_TEXT = 100


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes documents that are likelier toxic than not."""
    grammar = queries.toxicity_grammar(docs, queries.table(spark, sf_dir, "labels"))
    return docs.where(toxicity.toxicity(spark, "text", grammar) < 0.5)


def drop_undetermined(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes documents without any language, fills in missing languages, and
    corrects those that the text contradicts.

    Short texts are seldom certain, so a low score alone removes nothing, and only
    a score of CERTAIN on a text of LONG_TEXT characters overrules a document's own
    `lang`. If no document tells its language, all that hold a letter stay as they
    are."""
    model = queries.language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.withColumn("found", language.identify(spark, "text", model))
    known = found.where(F.col("found.lang") != language.UNDETERMINED)
    overruled = (F.col("found.score") >= CERTAIN) & (F.char_length("text") >= LONG_TEXT)
    return known.withColumn("lang", F.when(overruled, F.col("found.lang")).otherwise(F.coalesce("lang", "found.lang"))).drop("found")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document, of the smallest id, of each group of near copies."""
    return ngram_join.drop_near_copies(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes each document as often as the mix of sources asks for."""
    taken = mixing.mix_sources(docs)
    return taken.withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces each text by its token ids."""
    return docs.select("doc_id", "lang", "source", bpe.encode(spark, "text", queries.tokenizer_file()).alias("token_ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language ID", drop_undetermined),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources to target weights", mix),
    ("BPE encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to `documents` and returns the last one's table."""
    docs = queries.table(spark, sf_dir, "documents")
    folder = f"{job_folder(spark, 'corpus_pipeline')}/{new_run_id()}"
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
