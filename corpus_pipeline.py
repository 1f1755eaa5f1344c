"""Pipeline that converts raw documents into packed training sequences.

    spark-submit --py-files cardwright.zip corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

Each stage takes a SparkSession, the previous stage's output, and the corpus directory. Order matters: cheap filters
run first, deduplication precedes PII masking because masking can make distinct texts look alike, and packing runs on
the final text. Every stage except the last preserves its input columns, including nulls and extra columns. Duplicate
rows are processed normally until the third stage removes them, and empty input produces empty output. No stage
truncates text, regardless of length; only packing splits it, into chunks that together cover the full text.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, size, struct, when

from cardwright.llm import languages, packing, personal_data, quality, simhash
from cardwright.llm.corpus import fit_quality_on_labels, read_table
from cardwright.llm.vocabulary import Vocabulary
from cardwright.session import build_session, new_scratch_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules (including null or empty text) or the label-trained quality model."""
    scored_df = quality.score_quality(
        _pack_rows_with_text(docs), fit_quality_on_labels(docs, sf_dir)
    )
    return scored_df.where("kept").select("row.*")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or whose dominant language is not among the ``lang`` values in ``docs``."""
    classified_df = languages.identify_languages(
        _pack_rows_with_text(docs), languages.fit_languages(docs)
    )
    return classified_df.where("accepted").select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash (Hamming distance <= 2), keeping one row per connected component: the lowest ``doc_id``."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]`` and update ``n_chars`` for changed texts. Keeps all rows."""
    masked_df = personal_data.redact(_pack_rows_with_text(docs))
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars",
            when(size("spans") > 0, length("text")).otherwise(col("row.n_chars")),
        )
    return masked_df.select(row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk with its token ``ids`` and sequence position, for ``packing.assemble_sequences``."""
    chunks_df = packing.chunk_documents(docs, Vocabulary())
    return packing.pack_chunks(chunks_df.withColumn("ids_crc32", crc32("ids"))).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", keep_good_quality),
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("pii", mask_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks.

    Each stage's output is written as Parquet to a new directory under ``spark.checkpoint.dir`` and read back. This
    truncates the lineage, so losing an executor only requires recomputing the current stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    checkpoint_dir = new_scratch_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{checkpoint_dir}/{name}")
        docs = spark.read.parquet(f"{checkpoint_dir}/{name}")
    return docs


def _pack_rows_with_text(docs: DataFrame) -> DataFrame:
    """Nest each row in a struct alongside ``text`` to avoid name collisions with columns added by operators."""
    return docs.select(struct("*").alias("row"), "text")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn a corpus into packed training sequences."
    )
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args(argv)
    packing.assemble_sequences(run(build_session(), args.corpus)).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
