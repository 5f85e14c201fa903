"""Jobs of ``(spark, data_dir) -> DataFrame`` that apply the operators to whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm import (
    decontamination,
    packing,
    quality,
    sharding,
    simhash,
    tokenalign,
    tokenids,
    toxicity,
    urlrules,
    vectorgraph,
    warc,
)
from roadpulse.session import run_dir
from roadpulse.sources.tables import read_table

SHARDS = 16


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place all documents in 16 shards of nearly equal bytes."""
    return sharding.shard_records(read_table(spark, data_dir, "documents"), SHARDS)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into padded batches for a byte-level model."""
    return packing.pack_texts(read_table(spark, data_dir, "documents"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity after training on the labels that are not held out."""
    return toxicity.score_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents by near-equal SimHash fingerprints."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of the documents that reviewers labelled as good."""
    return read_table(spark, data_dir, "labels").where("quality = 1").select("doc_id")


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of every document under a model of the trusted ones, and whether to keep it."""
    return quality.judge_documents(read_table(spark, data_dir, "documents"), trusted_documents(spark, data_dir))


def match_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in how many items."""
    found = decontamination.find_contamination(read_table(spark, data_dir, "documents"),
                                               read_table(spark, data_dir, "benchmark"))
    items = F.array_sort(F.array_distinct("matches.item_id"))
    return found.select("doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"), "contaminated")


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to compressed WARC archives in the shared folder and read them back."""
    return warc.archive_pages(read_table(spark, data_dir, "pages"), run_dir(spark, "archives"))


def search_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest rows for every twentieth embedding."""
    return vectorgraph.nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by the default rules and its equivalent addresses."""
    rules = spark.createDataFrame(urlrules.RULES, urlrules.RULES_SCHEMA)
    return urlrules.judge_pages(read_table(spark, data_dir, "pages"), rules)


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents with the word tokenizer of ``TOKENIZER_DIR`` and write them as token-id files."""
    vocabulary = tokenids.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return tokenids.encode_documents(read_table(spark, data_dir, "documents"), vocabulary, run_dir(spark, "token-ids"))


def align_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the tokens of two tokenizers of ``TOKENIZER_DIR`` over all documents, with a digest of each one's groups."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    aligned = tokenalign.align_documents(read_table(spark, data_dir, "documents"), tokenalign.load_tokenizers(*files))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))
