"""Predefined queries that run each operator with production settings on a table in ``data_dir``.

Queries return sizes and digests in place of large operator outputs. Vocabulary files are loaded
from ``tokenizer_dir``, which defaults to the directory set by ``TOKENIZER_DIR``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, sha2, size

from tickloom.llm.datasets import load, load_repartitioned
from tickloom.llm.embedding_dedup import cluster_embeddings
from tickloom.llm.jaccard import jaccard_classes
from tickloom.llm.neighbours import VectorIndex
from tickloom.llm.packing import pack_documents
from tickloom.llm.pieces import encode_pieces
from tickloom.llm.quality import score_quality, train_quality
from tickloom.llm.repeats import remove_repeated_spans
from tickloom.llm.support.arrays import TOKEN_ID_DTYPE
from tickloom.llm.support.tokenization import resolve_tokenizer_path
from tickloom.llm.token_store import read_tokens, write_tokens
from tickloom.llm.toxicity import score_toxicity, train_toxicity
from tickloom.sources.scratch import create_scratch_dir


@dataclass(frozen=True)
class LabelTask:
    """Classification task settings: label column, held-out fold and decision threshold."""

    column: str
    folds: int
    held_fold: int
    threshold: float

    def held_out(self) -> Column:
        fold = crc32(col("doc_id").cast("string").cast("binary")) % self.folds
        return fold.eqNullSafe(self.held_fold)

    def training_labels(self, spark: SparkSession, data_dir: str) -> DataFrame:
        train_df = load(spark, data_dir, "labels").filter(~self.held_out())
        return train_df.select("doc_id", col(self.column).alias("label"))

    def report(self, scores: DataFrame, *extra_columns: Column) -> DataFrame:
        predicted = (col("score") >= self.threshold).cast("int").alias("predicted")
        return scores.select(
            "doc_id",
            self.held_out().alias("held_out"),
            "score",
            predicted,
            *extra_columns,
        )


TOXICITY_TASK = LabelTask("toxic", folds=4, held_fold=2, threshold=0.3)
QUALITY_TASK = LabelTask("quality", folds=5, held_fold=0, threshold=0.3)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 20 approximate nearest neighbours by inner product for every twentieth vector."""
    embeddings = load(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % 20 == 0)
    index = VectorIndex.build(embeddings)
    return index.search(queries, 20, index.tune(queries, 20))


def packed_windows(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack related documents into 2,048-token sequences and return each chunk's position."""
    return build_training_pieces(
        load_repartitioned(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack sequences of 2,048 word-level tokens; return the chunks with their ids and checksums."""
    vocab_path = resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    chunks = pack_documents(docs, vocab_path, end_id=1, window=2048)
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and number of toxic passages."""
    docs = load_repartitioned(spark, data_dir, "documents")
    model = train_toxicity(docs, TOXICITY_TASK.training_labels(spark, data_dir))
    return TOXICITY_TASK.report(
        score_toxicity(docs, model), size("passages").alias("n_passages")
    )


def sentencepiece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's SentencePiece ids and decoded text."""
    docs = load_repartitioned(spark, data_dir, "documents")
    model_path = resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    return encode_pieces(docs, model_path, decoded=True).select(
        "doc_id",
        _n_tokens(),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors within each label, linking pairs with cosine similarity of at least 0.93."""
    return cluster_embeddings(load(spark, data_dir, "embeddings"), 0.93, within="label")


EMBEDDING_CLUSTERS_SQL = """
WITH RECURSIVE usable AS (
  SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
  WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
    AND list_bool_or([x <> 0 FOR x IN embedding])),
links AS (
  SELECT a.vec_id AS one, b.vec_id AS other FROM usable a JOIN usable b USING (label)
  WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.v, b.v) >= 0.93),
reach AS (
  SELECT vec_id, vec_id AS reached FROM embeddings
  UNION SELECT vec_id, other FROM reach JOIN links ON reached = one)
SELECT vec_id, (SELECT count(*) FROM links WHERE one = vec_id) AS n_links,
       min(reached) AS component_id, vec_id = min(reached) AS kept
FROM reach GROUP BY vec_id"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of at least 200 bytes and summarise the result per document."""
    n_removed = col("n_bytes") - length("kept")
    return remove_repeated_spans(
        load_repartitioned(spark, data_dir, "documents"), min_bytes=200
    ).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def shingle_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 0.9 on three-word shingles."""
    clusters = jaccard_classes(
        load(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    )
    return clusters.select("doc_id", "n_shingles", "component_id")


SHINGLE_CLUSTERS_SQL = r"""
WITH RECURSIVE words AS (
  SELECT doc_id, regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x20\x09-\x0D]+') AS w
  FROM documents),
shingles AS (
  SELECT DISTINCT doc_id,
         unnest([concat_ws(' ', w[i], w[i + 1], w[i + 2])
                 FOR i IN generate_series(1, greatest(len(w) - 2, 1))]) AS shingle
  FROM words WHERE len(w) > 0),
sizes AS (
  SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
pairs AS (
  SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
  FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
  SELECT one, other FROM pairs JOIN sizes a ON one = a.doc_id JOIN sizes b ON other = b.doc_id
  WHERE 100 * shared >= 90 * (a.n + b.n - shared)),
reach AS (
  SELECT doc_id, n, doc_id AS reached FROM sizes
  UNION SELECT doc_id, n, other FROM reach JOIN links ON reached = one)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id FROM reach GROUP BY ALL"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality."""
    docs = load_repartitioned(spark, data_dir, "documents")
    model = train_quality(docs, QUALITY_TASK.training_labels(spark, data_dir))
    return QUALITY_TASK.report(score_quality(docs, model))


def token_store_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write entropy-coded token files and read back each document's offset, length and checksum."""
    store_dir = create_scratch_dir(spark, "tokens")
    docs = load(spark, data_dir, "documents")
    write_tokens(
        docs,
        store_dir,
        resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir),
        end_id=0,
    )
    tokens_df = read_tokens(spark, store_dir)
    return tokens_df.select(
        "doc_id", "start", _n_tokens(), crc32("ids").alias("ids_crc32")
    )


def _n_tokens() -> Column:
    return (length("ids") / TOKEN_ID_DTYPE.itemsize).cast("long").alias("n_tokens")
