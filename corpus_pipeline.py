"""Corpus pipeline: drop low-quality, toxic, near-duplicate and contaminated documents, then tokenize the rest.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the data directory with the `labels` and `benchmark` tables.
Every stage except the last filters rows without modifying them. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from buzzgauge.llm.decontamination import drop_contaminated
from buzzgauge.llm.near_duplicates import drop_near_duplicates
from buzzgauge.llm.piece_model import PieceModel
from buzzgauge.llm.pieces import encode_and_verify
from buzzgauge.llm.quality import drop_low_quality, fit_quality
from buzzgauge.llm.tables import read_table, training_labels
from buzzgauge.llm.toxicity import drop_toxic, fit_toxicity
from buzzgauge.session import materialize


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with no words."""
    return drop_low_quality(
        docs, fit_quality(docs, training_labels(spark, sf_dir, "quality"))
    )


def keep_harmless(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents. Documents with no words are kept."""
    return drop_toxic(docs, fit_toxicity(docs, training_labels(spark, sf_dir, "toxic")))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest ID in each near-duplicate cluster. Documents with no words are not deduplicated."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that leak a benchmark item. Documents with no words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def to_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece `ids` and flag whether they decode to the original text.

    Null or empty text produces no tokens.
    """
    return encode_and_verify(docs, PieceModel.load())


STAGES = [
    ("quality", keep_good),
    ("toxicity", keep_harmless),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("sentencepiece", to_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing intermediate results as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    _, last_stage = STAGES[-1]
    return last_stage(spark, docs, sf_dir)
