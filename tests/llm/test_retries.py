"""Test operators whose tasks fail midway and are retried, as happens after executor loss."""

import numpy as np
import pyarrow as pa
from pyspark import TaskContext

from cardwright.llm import divergence, languages, packing, quality, simhash, toxicity
from cardwright.llm.embedding_dedup import find_similar_vectors
from cardwright.llm.prefix_trie import build_prefix_trie
from cardwright.plans.basics import run_concurrently
from tests.llm.samples import documents, embeddings, prose


def inject_task_failures(df):
    """Return the same rows from tasks that fail midway on the first attempt and reorder their output on retry."""

    def fail_then_reorder(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch.slice(0, len(batch) // 2)
                raise OSError("This failure is made up for the test.")
            yield batch.take(pa.array(np.random.default_rng().permutation(len(batch))))

    return df.coalesce(2).mapInArrow(fail_then_reorder, df.schema)


def test_task_retries_do_not_change_results(spark, word_tokenizer):
    langs = [("north", "south")[i % 2] for i in range(60)]
    texts = [prose(i % 40, 60 + 25 * (i % 40), lang) for i, lang in enumerate(langs)]
    docs_df = spark.createDataFrame(documents(texts, lang=langs))
    vectors = np.random.default_rng(1).normal(size=(40, 16))
    # The chat turns are synthetic.
    turns_df = docs_df.selectExpr(
        "doc_id div 3 AS conv_id",
        "doc_id % 3 AS turn",
        "lang AS role",
        "left(text, 1) AS text",
    )
    source_docs_df, labels_df = (
        docs_df.selectExpr("*", f"doc_id % 2 + doc_id % 3 AS {name}")
        for name in ("source", "toxic")
    )
    small_settings = toxicity.TrainingSettings(bits=12, steps=5)
    cases = [
        (turns_df, lambda df: build_prefix_trie(df, task_nodes=30).nodes),
        (
            source_docs_df,
            lambda df: divergence.audit_sources(
                divergence.profile_sources(df, min_documents=5)
            ),
        ),
        (
            docs_df,
            lambda df: toxicity.score_toxicity(
                df, toxicity.fit_toxicity(df, labels_df, settings=small_settings)
            ),
        ),
        (
            docs_df,
            lambda df: packing.pack_chunks(
                packing.chunk_documents(df, word_tokenizer[0])
            ),
        ),
        (docs_df, simhash.find_near_duplicates),
        (
            docs_df,
            lambda df: languages.identify_languages(
                docs_df, languages.fit_languages(df)
            ),
        ),
        (
            docs_df,
            lambda df: quality.score_quality(
                docs_df, quality.fit_quality(docs_df.where("doc_id < 20"), df)
            ),
        ),
        (
            spark.createDataFrame(embeddings([*vectors, *vectors + 0.01])),
            find_similar_vectors,
        ),
    ]

    def assert_retry_safe(case):
        input_df, operator = case
        expected, actual = (
            sorted(map(str, operator(df).toArrow().to_pylist()))
            for df in (input_df, inject_task_failures(input_df))
        )
        assert actual == expected != []

    run_concurrently(spark, assert_retry_safe, cases)
