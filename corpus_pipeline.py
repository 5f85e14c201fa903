"""The corpus pipeline: from raw documents to packed training batches.

Each stage takes the documents that its predecessor kept, as written to the shared
folder, and returns those it keeps; the last returns the batches. Stages cut the
lineage, so a lost executor never sends the work back beyond the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm import decontamination, packing, quality, simhash, toxicity
from roadpulse.llm.jobs import trusted_documents
from roadpulse.llm.tables import written
from roadpulse.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose perplexity or repetition is above their language's threshold."""
    return quality.accepted(docs, quality.train(docs, trusted_documents(spark, sf_dir)))


def keep_civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents."""
    labels = read_table(spark, sf_dir, "labels")
    model = toxicity.train(docs, labels.where(~toxicity.held_out(labels["doc_id"])))
    return docs.where(toxicity.score(docs["text"], model, spark) < toxicity.THRESHOLD)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: one with the smallest id, or any if all ids are null.

    Ids may be null or repeated, so rows get keys of their own, written with them.
    """
    rows = written(docs.select(F.monotonically_increasing_id().alias("key"), F.struct(*docs.columns).alias("row")),
                   "keyed-documents")
    groups = simhash.near_duplicates(rows.select(F.col("key").alias("doc_id"), "row.text"))
    ids = rows.select("key", F.col("row.doc_id").alias("id"))
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "key"))
    kept = (groups.select(F.col("doc_id").alias("key"), "component_id").join(ids, "key")
            .groupBy("component_id").agg(first.alias("first")).select("first.key"))
    return rows.join(kept, "key", "left_semi").select("row.*")


def keep_unseen(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a passage with the benchmark."""
    return decontamination.decontaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into padded batches."""
    return packing.pack_texts(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("toxicity", keep_civil),
    ("near-duplicate removal", keep_one_of_each),
    ("benchmark decontamination", keep_unseen),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
