"""Rank documents by the words that they share with each of many questions.

An index keeps, for each term, its documents in compressed blocks, each with the
counts and lengths from which the block's highest possible score follows. A
question's rare terms alone can lift a document among the best; documents are
taken from their lists only. For common terms the blocks' highest scores reject
most documents before a block is unpacked (Block-Max MaxScore). Each segment of
the index is searched by itself, and the best of all segments are merged.
"""

from __future__ import annotations

import math
import zlib
from array import array
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from cardwatch.session import checkpoint_root

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Bytes as they count in terms: digits, letters (A-Z as a-z) and everything beyond ASCII; a space for the rest.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()

INDEX = "segment long, block long, term string, documents long, words long, tf array<long>, n array<long>, packed binary"
INDEX_ARROW = pa.schema([("segment", pa.int64()), ("block", pa.int64()), ("term", pa.string()), ("documents", pa.int64()),
                         ("words", pa.int64()), ("tf", pa.list_(pa.int64())), ("n", pa.list_(pa.int64())),
                         ("packed", pa.binary())])


def terms_of(text: str | None) -> list[bytes]:
    """Runs of letters, digits and characters beyond ASCII; only A-Z is lower-cased."""
    return (text or "").encode().translate(TERM_BYTES).split()


def packed(ascending: np.ndarray, values: np.ndarray) -> bytes:
    return zlib.compress(np.append(np.diff(ascending, prepend=0), values).tobytes(), 1)


def unpacked(block: bytes) -> tuple[np.ndarray, np.ndarray]:
    gaps, values = np.frombuffer(zlib.decompress(block), np.int64).reshape(2, -1)
    return np.cumsum(gaps), values


class Segment:
    """The part of the index over some documents of one task."""

    def __init__(self, block_rows: int):
        self.block_rows, self.ids, self.sizes, self.numbers = block_rows, array("q"), array("q"), {}
        self.term, self.doc, self.tf = array("q"), array("q"), array("q")

    def add(self, doc_id: int, words: list[bytes], wanted: set[bytes] | None) -> None:
        counts = Counter(words if wanted is None else filter(wanted.__contains__, words))
        self.term.extend(self.numbers.setdefault(t, len(self.numbers)) for t in counts)
        self.doc.extend([len(self.ids)] * len(counts))
        self.tf.extend(counts.values())
        self.ids.append(doc_id)
        self.sizes.append(len(words))

    def rows(self, segment: int) -> pa.RecordBatch:
        """One row per block of documents, without a term, and one per term and block."""
        ids, sizes, term, doc, tf = (np.array(a, np.int64) for a in (self.ids, self.sizes, self.term, self.doc, self.tf))
        order = np.argsort(ids, kind="stable")
        place = np.argsort(order)
        ids, sizes, doc = ids[order], sizes[order], place[doc]
        out = []
        for at in range(0, len(ids), self.block_rows):
            n = sizes[at:at + self.block_rows]
            out.append((segment, at // self.block_rows, None, len(n), n.sum(), [], [],
                        packed(ids[at:at + self.block_rows], n)))
        order = np.lexsort((doc, term))
        term, doc, tf = term[order], doc[order], tf[order]
        block, names = doc // self.block_rows, [t.decode() for t in self.numbers]
        starts = np.flatnonzero((np.diff(term, prepend=-1) != 0) | (np.diff(block, prepend=-1) != 0))
        for a, b in zip(starts, np.append(starts[1:], len(term))):
            best = unbeaten(tf[a:b], sizes[doc[a:b]])
            out.append((segment, block[a], names[term[a]], b - a, tf[a:b].sum(), tf[a:b][best], sizes[doc[a:b]][best],
                        packed(doc[a:b] % self.block_rows, tf[a:b])))
        return pa.record_batch([pa.array(column, kind.type) for column, kind in zip(zip(*out), INDEX_ARROW)],
                               schema=INDEX_ARROW)


def unbeaten(tf: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Positions with more occurrences than any document that is as short; one of them scores highest in any corpus."""
    order = np.lexsort((-tf, n))
    return order[np.diff(np.maximum.accumulate(tf[order]), prepend=0) > 0]


def index_texts(docs: DataFrame, wanted: set[bytes] | None = None, block_rows: int = 1024, segment_rows: int = 65_536,
                segment_entries: int = 1_000_000) -> DataFrame:
    """An index of ``docs`` (``doc_id``, ``text``), of all terms or only the ``wanted`` ones.

    Tasks index the documents they read, without a shuffle. A segment ends after
    ``segment_rows`` documents or ``segment_entries`` entries, so its size is bounded.
    """
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def build(batches):
        number, segment = TaskContext.get().partitionId() << 32, Segment(block_rows)
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = terms_of(text.as_py())
                if words:
                    segment.add(doc_id, words, shared.value)
                if len(segment.ids) >= segment_rows or len(segment.term) >= segment_entries:
                    yield segment.rows(number)
                    number, segment = number + 1, Segment(block_rows)
        if segment.ids:
            yield segment.rows(number)

    texts = docs.select(F.col("doc_id").cast("long"), "text").dropna()
    return texts.mapInArrow(build, INDEX)


def share(tf: np.ndarray, m: np.ndarray) -> np.ndarray:
    """A term's part in a score before its weight: more for more occurrences, less in long documents."""
    return 1_000_000_000 * tf // (1000 * tf + 20 * m)


class Search:
    """Search in one segment of the index."""

    def __init__(self, rows: pd.DataFrame, documents: int, words: int):
        def length(n):
            return 50 + 50 * n * documents // words

        self.docs, self.blocks, self.most, self.ready = {}, {}, {}, {}
        for r in rows.itertuples():
            if r.term is None:
                ids, n = unpacked(r.packed)
                self.docs[r.block] = ids, length(n)
            else:
                self.blocks[r.term, r.block] = r.packed
                self.most.setdefault(r.term, {})[r.block] = int(share(r.tf, length(r.n)).max())

    def entries(self, term: str, block: int) -> tuple[np.ndarray, np.ndarray]:
        """Places of the term's documents in a block, and its share there; unpacked on first use."""
        if (term, block) not in self.ready:
            at, tf = unpacked(self.blocks[term, block])
            self.ready[term, block] = at, share(tf, self.docs[block][1][at])
        return self.ready[term, block]

    def best(self, weights: dict[str, int], k: int) -> tuple[np.ndarray, np.ndarray]:
        """IDs and scores of the ``k`` highest documents; equal scores go to smaller IDs."""
        bound = {t: w * max(self.most[t].values()) for t, w in weights.items() if t in self.most}
        terms = sorted(bound, key=lambda t: (bound[t], t))
        reach = np.cumsum([bound[t] for t in terms])
        ids, scores, floor = np.zeros(0, np.int64), np.zeros(0, np.int64), 0
        for block in sorted(self.docs):  # IDs ascend, so a later document must beat the floor
            common = int(np.searchsorted(reach, floor, "right"))  # these terms together cannot
            total = np.zeros(len(self.docs[block][0]), np.int64)
            for t in terms[common:]:
                if block in self.most[t]:
                    at, part = self.entries(t, block)
                    total[at] += weights[t] * part
            left = np.flatnonzero(total)
            rest = [(t, weights[t] * self.most[t][block]) for t in terms[:common] if block in self.most[t]]
            open_score = sum(most for _, most in rest)
            for t, most in reversed(rest):
                left = left[total[left] + open_score > floor]
                if not len(left):
                    break
                at, part = self.entries(t, block)
                total[at] += weights[t] * part
                open_score -= most
            left = left[total[left] > floor]
            if len(left):
                ids, scores = np.append(ids, self.docs[block][0][left]), np.append(scores, total[left])
                order = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[order], scores[order]
                floor = int(scores[-1]) if len(scores) == k else 0
        return ids, scores


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 50, item_terms: int = 1_000_000) -> DataFrame:
    """The ``k`` highest-scoring documents of each item, as ``item_id``, ``rank``, ``doc_id`` and ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``. A
    document scores for each different term that it shares with the item: more for
    rare terms and repeated ones, less if it is long. Equal scores rank by ID.
    Texts of one item ID count as one item. Null texts have no terms. Documents
    without an ID are left out. Repeated documents each take a rank.

    Items are searched in blocks of about ``item_terms`` terms, the most that is
    sent to executors at once. The index holds only the items' terms, or all terms
    if the items have more than ``item_terms``.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    asked = items.select("item_id", F.explode(F.regexp_extract_all(lower, F.lit(TERM), F.lit(0))).alias("term")).distinct()
    blocks = 1 + asked.count() // item_terms
    wanted = {r["term"].encode() for r in asked.select("term").distinct().collect()} if blocks == 1 else None
    index = index_texts(docs, wanted).checkpoint()
    corpus = index.filter("term is null").agg(F.sum("documents"), F.sum("words")).first()
    documents, words = corpus[0] or 0, corpus[1] or 1
    schema = StructType([StructField("item_id", items.schema["item_id"].dataType), StructField("doc_id", LongType()),
                         StructField("score", LongType())])
    kinds = to_arrow_schema(schema)

    def search_block(block: int) -> DataFrame:
        part = asked.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        held = index.join(part.select("term").distinct(), "term", "left_semi")
        weights, questions = {}, {}
        for r in held.groupBy("term").agg(F.sum("documents").alias("df")).collect():
            weights[r["term"]] = math.floor(1000 * math.log((2 * documents + 2) / (2 * r["df"] + 1)))
        for r in part.collect():
            if weights.get(r["term"]):
                questions.setdefault(r["item_id"], {})[r["term"]] = weights[r["term"]]
        shared = spark.sparkContext.broadcast(questions)

        def search(segment: pa.Table) -> pa.Table:
            index_part, found = Search(segment.to_pandas(), documents, words), [kinds.empty_table()]
            for item, terms in shared.value.items():
                ids, scores = index_part.best(terms, k)
                found.append(pa.table([pa.array([item] * len(ids), kinds.field(0).type), ids, scores], schema=kinds))
            return pa.concat_tables(found).combine_chunks()

        return held.unionByName(index.filter("term is null")).groupBy("segment").applyInArrow(search, schema)

    found = search_block(0)
    for block in range(1, blocks):
        found = found.unionByName(search_block(block))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "item_id", "rank", "doc_id", "score")
