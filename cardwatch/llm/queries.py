"""The package's operators applied to the stored tables, each a job from a data folder to its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cardwatch.llm import (decontamination, language, mixing, near_duplicates, nearest_neighbours, page_text,
                            personal_data, quality, ranked_search, repeated_passages, toxicity, vector_file)
from cardwatch.llm.training import fold, labelled_sample
from cardwatch.sources.tables import read_table

TRAINING_TEXTS = 10_000


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint and group of near duplicates, to keep one text of each group."""
    return near_duplicates.near_duplicate_groups(read_table(spark, data_dir, "documents"), shingle=3, distance=3)


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Learn from at most TRAINING_TEXTS labelled documents; every fourth fold is held out."""
    return toxicity.fit_toxicity(labelled_sample(docs, labels.filter(fold("doc_id", 4) != 2), "toxic", TRAINING_TEXTS))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity, to keep abusive texts out of the training data."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity.with_toxicity(docs, toxicity_model(docs, read_table(spark, data_dir, "labels")), into="score")
    return scored.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def source_weights(names: list) -> list[int]:
    """Sources weigh 5, 2 and 1 in turn."""
    return [(5, 2, 1)[k % 3] for k in range(len(names))]


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix with weighted sources takes."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", F.array("source").alias("sources"), mixing.word_count("text").alias("size"))
    return mixing.mix_sources(docs, source_weights).select(
        "doc_id", "size", F.col("group_size").alias("source_size"), "target", "taken")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents contain passages of benchmark items, and of which items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    hits = decontamination.with_benchmark_hits(docs, read_table(spark, data_dir, "benchmark"), window=10)
    n_hit = F.aggregate("hits.words", F.lit(0).cast("long"), lambda n, r: n + r["stop"] - r["start"])
    return hits.select("doc_id", F.col("hits.n_words").alias("n_words"), n_hit.alias("n_hit"),
                       F.size("hits.items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("hits.items", ","), 256).alias("items_sha256"),
                       (F.size("hits.words") > 0).alias("contaminated"))


def personal_data_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = personal_data.with_personal_data(docs, personal_data.learn_cues(docs), into="spans")
    fixed = F.filter("spans", lambda s: s["known_format"])

    def count(kind: str):
        return F.size(F.filter(fixed, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in personal_data.FORMATS]
    return found.select("doc_id", *counts, F.sha2(personal_data.span_text(fixed), 256).alias("base_sha256"),
                        personal_data.span_text(F.col("spans")).alias("spans"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality, to keep spam and debris out; every third fold is held out of the learning."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").filter((fold("doc_id", 3) != 1) & (F.col("quality") == 1))
    good = labelled_sample(docs, labels, "quality", TRAINING_TEXTS)
    listed = docs.filter(fold("doc_id", 3) != 1).select("doc_id", F.lit(0).alias("any"))
    model = quality.learn_quality(good, labelled_sample(docs, listed, "any", 2 * TRAINING_TEXTS))
    return quality.with_quality(docs, model, into="score").select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, to balance languages and drop texts without any."""
    docs = read_table(spark, data_dir, "documents")
    model = language.learn_language(docs.filter(fold("doc_id", 4) != 2))
    found = language.with_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), F.col("language.name").alias("lang_pred"),
                        F.col("language.score").alias("score"))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, to inspect and balance topics."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours.nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 100 == 0), k=10)


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty documents closest in words to each benchmark item, to look for rewritten items by eye."""
    return ranked_search.ranked_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), k=50)


def highest_scoring_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the highest inner product with every fiftieth one, in 256ths, to check other searches."""
    vectors = vector_file.whole_numbers(read_table(spark, data_dir, "embeddings"), 256)
    return vector_file.highest_products(vectors, vectors.filter(F.col("vec_id") % 50 == 0), k=5)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of each web page, as raw material for documents."""
    pages = page_text.with_main_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"), into="text")
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 200 bytes that the corpus repeats."""
    docs = repeated_passages.without_repeats(read_table(spark, data_dir, "documents"), length=200)
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["stop"] - r["start"])
    return docs.select("doc_id", "n_bytes", n_removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))
