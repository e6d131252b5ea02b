"""Bounded training samples and folds shared by the text classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def fold(doc_id: str, folds: int) -> Column:
    """A document's fold, 0 to ``folds`` - 1, from the CRC-32 of its ID as text; null IDs are in fold 0."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds, F.lit(0))


def thinned(rows: DataFrame, limit: int, key: str) -> DataFrame:
    """Rows with about twice ``limit`` different keys, those of the lowest hashes; all rows if there are fewer keys.

    Before the first ``limit`` rows by hash are taken, this leaves out rows where
    they are read, so that what tasks pass on does not grow with their number.
    """
    at = F.xxhash64(key)
    share = 2 * limit / max(1, rows.select(F.approx_count_distinct(at)).first()[0])
    return rows if share >= 1 else rows.filter(at <= int(share * 2 ** 64) - 2 ** 63)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """At most ``limit`` labelled texts, as ``text`` and ``label``, each text once.

    The sample follows a hash of the ID, so it is the same in every run. Only its
    IDs and labels (at most ``limit`` rows) are broadcast to the documents.
    Null texts, IDs and labels are left out.
    """
    known = labels.select("doc_id", F.col(label).alias("label")).dropna()
    chosen = (thinned(known, limit, "doc_id").dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    rows = docs.select("doc_id", "text").dropna().join(F.broadcast(chosen), "doc_id")
    return rows.groupBy(F.xxhash64("text").alias("copy")).agg(
        F.min_by("text", "doc_id").alias("text"), F.min_by("label", "doc_id").alias("label")).drop("copy")
