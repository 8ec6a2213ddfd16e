"""A training corpus in five stages, from raw documents to token files.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which is written as Parquet
and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm import contamination, jobs, languages, mixing, near_duplicates, token_files
from reviewlake.llm.common import free_name, prepare, read_table, staged
from reviewlake.sources.tables import new_run_dir


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language; those without a text or a letter go. ``lang`` becomes the language found.

    Where no document has both an id and a label there is nothing to learn from, and ``lang`` stays as it is.
    """
    prepare(spark)
    model = languages.fit_languages(docs.select("doc_id", "text", "lang"))
    if not model.families:
        return docs.where(languages.has_letter(F.col("text")))
    found = free_name(docs, "found")
    judged = docs.withColumn(found, languages.language_of(F.col("text"), model)["lang_pred"])
    return judged.where(F.col(found) != languages.UNDETERMINED).withColumn("lang", F.col(found)).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near duplicates: the one with the smallest id.

    Documents without an id belong to no class and all stay.
    """
    prepare(spark)
    classes = near_duplicates.near_duplicate_classes(docs.select("doc_id", "text"))
    heads = classes.where("doc_id = class_id").select("doc_id").distinct()
    return docs.join(heads, "doc_id", "left_semi").dropDuplicates(["doc_id"]).unionByName(docs.where("doc_id is null"))


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark. One without an id is known by its text."""
    prepare(spark)
    key = free_name(docs, "key")
    keyed = docs.withColumn(key, F.coalesce(F.col("doc_id").cast("string"), F.sha2("text", 256)))
    leaks = contamination.contaminated(keyed.select(F.col(key).alias("doc_id"), "text"), read_table(spark, tables_dir, "benchmark"))
    return keyed.join(staged(leaks.select(F.col("doc_id").alias(key)).distinct(), "leaks"), key, "left_anti").select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The weighted mix of all sources; a document comes once for every pass that takes words of it."""
    return mixing.mixed_documents(docs)


def token_file(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Writes the token file and returns each document's place in it."""
    prepare(spark)
    path = f"{new_run_dir(spark, 'corpus')}/tokens"
    token_files.write_token_file(docs, path, jobs.tokenizer_file())
    return token_files.read_token_file(spark, path)


STAGES = [
    ("languages", known_language),
    ("near duplicates", without_near_duplicates),
    ("benchmark", without_benchmark),
    ("mixing", mixed_sources),
    ("tokens", token_file),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; returns the last one's result."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), "corpus")
    return docs
