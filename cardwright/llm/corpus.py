"""Read the tables in a corpus directory and fit models on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from cardwright.llm.quality import QualityModel, fit_quality
from cardwright.plans.basics import MAX_BROADCAST_IDS, join_skewed
from cardwright.session import configure_session


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``pages`` or ``embeddings`` from any storage that Spark supports."""
    return configure_session(spark).read.parquet(f"{data_dir}/{name}.parquet")


def get_trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text`` for the documents whose non-null quality labels are all positive."""
    min_quality = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    trusted_ids = min_quality.where(col("quality") == 1).select("doc_id")
    texts = docs.select("doc_id", "text")
    if trusted_ids.count() <= MAX_BROADCAST_IDS:
        return texts.join(broadcast(trusted_ids), "doc_id", "left_semi")
    return join_skewed(texts, trusted_ids, "doc_id", "left_semi")


def fit_quality_on_labels(docs: DataFrame, data_dir: str) -> QualityModel:
    """Fit a quality model on ``docs``, using the ``labels`` table in ``data_dir`` to select trusted documents."""
    return fit_quality(
        get_trusted_documents(docs, read_table(docs.sparkSession, data_dir, "labels")),
        docs,
    )
