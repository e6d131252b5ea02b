"""Prepare a training corpus: screen, deduplicate, decontaminate, redact and mix the documents.

``run`` applies the stages in order. Each stage is written as Parquet to the
session's shared folder and read again, so a lost executor repeats at most one
stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cardwatch.llm import decontamination, mixing, near_duplicates, personal_data, queries, toxicity
from cardwatch.session import scratch_dir
from cardwatch.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents with a toxicity of 0.3 or more; null texts stay."""
    model = queries.toxicity_model(docs, read_table(spark, data_dir, "labels"))
    return toxicity.with_toxicity(docs.select(COLUMNS), model, into="toxicity").filter("toxicity < 0.3").select(COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest ID.

    Rows are told apart by ID and text, so documents without an ID and different
    texts under one ID all stay unless they are near duplicates.
    """
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text"))
    docs = docs.select(*COLUMNS, row.alias("_row"))
    groups = near_duplicates.near_duplicate_groups(docs, doc_id="_row", shingle=3, distance=3)
    kept = groups.filter(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias("_row")).distinct()
    return docs.join(kept, "_row", "left_semi").dropDuplicates(["_row"]).select(COLUMNS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that contain a passage of a benchmark item."""
    hits = decontamination.with_benchmark_hits(docs.select(COLUMNS), read_table(spark, data_dir, "benchmark"))
    return hits.filter(F.size("hits.words") == 0).select(COLUMNS)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind, such as <EMAIL>; all documents stay."""
    found = personal_data.with_personal_data(docs.select(COLUMNS), personal_data.learn_cues(docs), into="spans")
    text = personal_data.redacted(F.col("text"), F.col("spans"))
    return found.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the mix takes, with ``size`` and ``taken`` in words; ``taken`` counts repetitions."""
    sized = docs.select(*COLUMNS, F.array("source").alias("sources"), mixing.word_count("text").alias("size"))
    mixed = mixing.mix_sources(sized, queries.source_weights)
    return mixed.filter("taken > 0").select(*COLUMNS, "size", F.col("group_size").alias("source_size"), "target", "taken")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_contaminated),
    ("personal data", redact_personal_data),
    ("source mix", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mixed corpus of the documents in ``data_dir``."""
    docs, folder = read_table(spark, data_dir, "documents"), scratch_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
