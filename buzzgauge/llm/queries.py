"""Predefined corpus queries. Each takes (spark, data_dir) and runs over the full tables in that directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzgauge.llm.decontamination import find_leaks
from buzzgauge.llm.language_model import score_texts
from buzzgauge.llm.near_duplicates import cluster_near_duplicates
from buzzgauge.llm.piece_model import PieceModel
from buzzgauge.llm.pieces import encode_and_verify
from buzzgauge.llm.quality import MIN_QUALITY, fit_quality, score_quality
from buzzgauge.llm.sharding import assign_shards
from buzzgauge.llm.tables import (
    has_held_out_label,
    in_fold,
    read_table,
    training_labels,
)
from buzzgauge.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity, score_toxicity


def piece_encoding(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode every document as SentencePiece ids and check that the round trip is lossless."""
    return encode_and_verify(
        read_table(spark, data_dir, "documents"), PieceModel.load(model_path)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on six of seven folds."""
    scores = score_texts(
        read_table(spark, data_dir, "documents"), trains=~in_fold(2, 7)
    )
    return scores.withColumn("trained", ~F.col("trained")).withColumnRenamed(
        "trained", "held_out"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the quality classifier on the training labels and score every document."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality(docs, training_labels(spark, data_dir, "quality"))
    return _with_predictions(score_quality(docs, model), MIN_QUALITY)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn toxic terms from the training labels and score every document."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(docs, training_labels(spark, data_dir, "toxic"))
    return _with_predictions(score_toxicity(docs, model), TOXICITY_THRESHOLD)


def balanced_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Build a manifest that assigns documents to shards of similar byte size, co-locating identical texts."""
    checksum = F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")
    passthrough_cols = [checksum, F.lit("bytes").alias("law")]
    manifest = assign_shards(
        read_table(spark, data_dir, "documents"), shards, carry=passthrough_cols
    )
    # Balancing by bytes gives no guarantee about a row's assignment when a shard is added.
    return manifest.withColumn("grown_shard", F.lit(None).cast("int"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, verbatim or with different numbers, names and units."""
    return find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to a near-duplicate cluster and flag one representative per cluster to keep."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE lowered AS (
  SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents),
words AS (
  SELECT doc_id, len(listed) AS n_words, unnest(listed) AS word, generate_subscripts(listed, 1) AS place
  FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS listed FROM lowered)),
shingles AS (
  SELECT DISTINCT doc_id,
    string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
  FROM words QUALIFY place <= greatest(n_words - 4, 1)),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
sized AS (FROM shingles JOIN sizes USING (doc_id)),
links AS (
  SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
  GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
  HAVING 100 * count(*) >= 75 * (a.n_shingles + b.n_shingles - count(*))),
reached AS (
  SELECT doc_id, doc_id AS other FROM sizes
  UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""


def _with_predictions(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    extra_cols = scores.drop("doc_id", "score").columns
    return scores.select(
        "doc_id",
        has_held_out_label().alias("held_out"),
        "score",
        predicted,
        *extra_cols
    )
