"""The corpus jobs as functions of (spark, tables folder), with the parameters used in production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthledger.llm.licenses import scanned
from hearthledger.llm.lines import without_repeated_lines
from hearthledger.llm.mixing import mixed
from hearthledger.llm.ngram_join import ngram_groups
from hearthledger.llm.packing import pack
from hearthledger.llm.periodic import without_periodic_runs
from hearthledger.llm.quality import judged
from hearthledger.llm.repeats import without_repeats
from hearthledger.llm.toxicity import scored, train
from hearthledger.llm.vector_search import top_inner_products
from hearthledger.llm.warc import archived
from hearthledger.llm.wrappers import main_texts


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Each document's group of documents that share 80 % of their five-word shingles."""
    return ngram_groups(table(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4,096 tokens."""
    return pack(table(spark, root, "documents"), tokenizer_file())


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 largest inner products of every twentieth embedding with all others."""
    return top_inner_products(table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How many words each document loses to earlier copies of its 20-word passages, and a hash of the rest."""
    found = without_repeats(table(spark, root, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and verdict of each document."""
    found = judged(table(spark, root, "documents"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rule")


def licence_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence labels found in each document."""
    return scanned(table(spark, root, "documents"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of each document; a third of the ids is held out from training."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = table(spark, root, "labels").select("doc_id", F.col("toxic").alias("label"))
    weights = train(docs, labels.where(~held_out))
    return scored(docs, weights).select("doc_id", held_out.alias("held_out"), "score", "predicted")


# Shares of the training mix; sources weigh alike within a language.
MIX = {"form": {"long": 0.7, "short": 0.3}, "lang": {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}}


def with_form(docs: DataFrame) -> DataFrame:
    """Add the topmost level of the mix: long or short texts."""
    return docs.withColumn("form", F.when(F.length("text") >= 2000, "long").otherwise("short"))


def training_mix(spark: SparkSession, root: str) -> DataFrame:
    """Documents chosen, some more than once, so that text forms, languages and sources reach their weights."""
    return mixed(with_form(table(spark, root, "documents")), ["form", "lang", "source"], MIX)


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the lines that nearly repeat an earlier one."""
    return without_repeated_lines(table(spark, root, "documents")).select("doc_id", "text", "n_lines", "n_removed")


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """The capture index of all pages, read back from the archives they were written to."""
    # Pages carry no time of capture; they were fetched one a second in the order of their ids.
    second = F.timestamp_seconds(F.lit(1767225600) + F.col("page_id"))
    captured = F.date_format(F.to_utc_timestamp(second, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    found = archived(table(spark, root, "pages").withColumn("captured", captured))
    first = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return found.select(*first, "url_key", "captured", "archive")


def periodic_runs(docs: DataFrame) -> DataFrame:
    """How many runs of repeating words each document has, the strongest one, and hashes of all runs and of the rest."""
    found = without_periodic_runs(docs, least=24, times=3)
    order = F.transform("runs", lambda r: F.struct((-r.length / r.period).alias("turns"), r.start.alias("start"), r.period.alias("period"), r.length.alias("length")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    found = found.withColumn("top", F.array_min(order))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "top.start",
        "top.length",
        "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("kept", 256).alias("collapsed_sha256"),
        "n_words",
    )


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of each page, by wrappers of its host."""
    return main_texts(table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))
