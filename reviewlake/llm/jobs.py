"""Corpus operators over whole tables: one ``(spark, tables_dir) -> DataFrame`` function each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import new_run_dir
from . import contamination, languages, mixing, near_duplicates, pages, piece_codec, quality, repeated_lines, repeated_strings, search, token_files, toxicity, word_runs
from .common import id_bucket, prepare, read_table


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, tables_dir, "documents")


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, by a model fitted on the labels of four folds in five."""
    docs = documents(spark, tables_dir)
    held_out = id_bucket(F.col("doc_id"), 5) == 0
    model = toxicity.fit_toxicity(docs.where(~held_out), read_table(spark, tables_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_of(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the adaptive quality rules for every document."""
    return quality.judge(documents(spark, tables_dir))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-duplicate texts that each document belongs to."""
    return near_duplicates.near_duplicate_classes(documents(spark, tables_dir))


def find_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold items of the benchmark, with the items."""
    return contamination.contaminated(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))


def remove_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without the 100-byte strings that occurred before."""
    return repeated_strings.remove_repeated_strings(documents(spark, tables_dir)).drop("kept")


def remove_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines of every document are later copies of repeated runs, and which."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    gone = repeated_lines.repeated_line_runs(docs).groupBy("doc_id").agg(F.sort_array(F.collect_set("line")).alias("removed_lines"))
    lines = docs.select("doc_id", F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).alias("n_lines"))
    none = F.array().cast("array<int>")
    return lines.join(gone, "doc_id", "left").select("doc_id", "n_lines", F.coalesce("removed_lines", none).alias("removed_lines"))


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page, by a labeller fitted on a sample of them."""
    prepare(spark)
    rows = read_table(spark, tables_dir, "pages")
    text = pages.main_text(F.col("html"), pages.fit_pages(rows))
    return rows.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, by a model fitted on the labels of two folds in three."""
    docs = documents(spark, tables_dir)
    held_out = id_bucket(F.col("doc_id"), 3) == 1
    model = languages.fit_languages(docs.where(~held_out).select("doc_id", "text", "lang"))
    return docs.select("doc_id", held_out.alias("held_out"), languages.language_of(F.col("text"), model).alias("p")).select(
        "doc_id", "held_out", "p.lang_pred", "p.score"
    )


def tokenizer_file() -> str:
    """The tokenizer that token files use, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def write_and_read_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as a token file and read each one's place, length and checksum back."""
    path = f"{new_run_dir(spark, 'tokens')}/documents"
    token_files.write_token_file(documents(spark, tables_dir), path, tokenizer_file())
    return token_files.read_token_file(spark, path)


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    taken = mixing.taken_words(*mixing.mix(documents(spark, tables_dir)))
    return taken.select("doc_id", "size", "source_size", "target", "taken")


def report_word_runs(docs: DataFrame) -> DataFrame:
    """Per document its number of periodic word runs, the longest one, and digests of all runs and of the text without them.

    Of equally long runs the one that starts first counts, then the one with the shortest period.
    """
    found = docs.select("doc_id", word_runs.word_runs(F.col("text")).alias("w")).select("doc_id", "w.*")
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        "longest.length",
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def piece_model_file() -> str:
    """The SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_and_decode_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's piece ids and of the text that they decode to."""
    model = piece_model_file()
    encoded = documents(spark, tables_dir).select("doc_id", piece_codec.piece_ids(F.col("text"), model).alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(piece_codec.text_of_pieces(F.col("ids"), model), 256).alias("decoded_sha256"),
    )


def rank_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that best match each item of the benchmark."""
    return search.search(search.index_documents(documents(spark, tables_dir)), read_table(spark, tables_dir, "benchmark"), k=10)
