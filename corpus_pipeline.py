"""Five-stage pipeline that turns raw documents into packed training windows.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output; the
classifiers are trained on the labels in ``sf_dir``. All stages except the last preserve the input
columns, regardless of their names, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tickloom.llm.datasets import load_repartitioned
from tickloom.llm.jaccard import drop_near_duplicates
from tickloom.llm.quality import keep_good, train_quality
from tickloom.llm.queries import QUALITY_TASK, TOXICITY_TASK, build_training_pieces
from tickloom.llm.repeats import remove_repeated_text
from tickloom.llm.support.tasks import stored
from tickloom.llm.toxicity import drop_toxic, train_toxicity


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with toxic passages, regardless of id. Null and empty texts have none."""
    model = train_toxicity(docs, TOXICITY_TASK.training_labels(spark, sf_dir))
    return drop_toxic(docs, model, TOXICITY_TASK.threshold)


def without_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents, regardless of id. Null text is scored as an empty string."""
    model = train_quality(docs, QUALITY_TASK.training_labels(spark, sf_dir))
    return keep_good(docs, model, QUALITY_TASK.threshold)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster and deduplicate identical rows.

    Null and blank texts never match other documents, and null ids rank last.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 200-byte substring that occurs more than once and recompute ``n_chars``.

    All rows are kept, even if their text becomes empty. Null text stays null, with a null count.
    """
    return remove_repeated_text(docs, min_bytes=200).withColumn(
        "n_chars", length("text").cast("long")
    )


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row's tokens into windows of related texts. Null text yields only an EOS token."""
    return build_training_pieces(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("quality", without_junk),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage."""
    docs = load_repartitioned(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
