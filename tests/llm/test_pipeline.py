"""End-to-end pipeline tests, plus empty-table and column-name-conflict tests for every operator and stage."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from cardwright.llm import (
    languages,
    main_text,
    packing,
    personal_data,
    quality,
    queries,
    simhash,
    transducer,
    url_filter,
)
from cardwright.llm.embedding_dedup import find_similar_vectors
from cardwright.llm.token_counts import count_tokens
from cardwright.plans.basics import run_concurrently
from tests.builders import collect_by_key, collect_rows
from tests.llm.samples import (
    documents,
    embeddings,
    labels,
    pages,
    prose,
    write_language_corpus,
)

# Output and intermediate column names used by the operators, plus one name that needs quoting.
CONFLICTING_COLUMNS = """
    fields row identity place rank _place _wanted _join_hash spans ids n_tokens kept accepted score fingerprint key node
    piece pieces offset shard host path rule count content N_WORDS a.b
""".split()


def add_conflicting_columns(df):
    return df.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    """Write 40 clean documents plus test cases for each stage and return the directory. Contact data is synthetic."""
    texts = [prose(seed, 150, ("north", "south")[seed % 2]) for seed in range(39)] + [
        prose(39, 6000)
    ]
    texts += [
        None,
        "",
        "too short",
        "again and " * 100,
        *(prose(n, 150).replace(" ", " | ") for n in range(50, 56)),
    ]
    texts += [
        " ".join(map(str, range(100))),
        texts[3],
        texts[4].upper(),
        f"{texts[39]} more",
    ]
    texts += [f"{prose(60, 150)} write to ana@mail.example"]
    lang_labels = [
        None if doc_id > 40 else ("north", "south")[doc_id % 2]
        for doc_id in range(len(texts))
    ]
    table = documents(
        texts,
        lang=lang_labels,
        source=[None, *["web"] * 54],
        n_chars=[len(text or "") for text in texts],
    )
    corpus_dir = tmp_path_factory.mktemp("corpus")
    return write_language_corpus(
        corpus_dir,
        documents=table,
        labels=labels({doc_id: 1 for doc_id in range(30)} | {44: 0}),
    )


def test_each_stage_filters_or_modifies_only_targeted_documents(
    spark, planted, tmp_path, word_tokenizer
):
    docs_df = spark.read.parquet(f"{planted}/documents.parquet")
    docs_df = add_conflicting_columns(docs_df.union(docs_df.where("doc_id = 7")))
    input_dtypes = docs_df.dtypes
    expected_rows = {row["doc_id"]: row for row in collect_rows(docs_df)}
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, planted).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        ids_by_stage[name] = sorted(row["doc_id"] for row in collect_rows(docs_df))
        assert docs_df.dtypes == input_dtypes

    assert ids_by_stage["quality_rules"] == sorted([*range(40), 7, 50, 51, 52, 53, 54])
    assert ids_by_stage["language_id"] == sorted([*range(40), 7, 51, 52, 53, 54])
    assert ids_by_stage["simhash_near_dedup"] == ids_by_stage["pii"] == [*range(40), 54]
    redacted_text = expected_rows[54]["text"].replace("ana@mail.example", "[EMAIL]")
    expected_rows[54] |= {"text": redacted_text, "n_chars": len(redacted_text)}
    assert all(row == expected_rows[row["doc_id"]] for row in collect_rows(docs_df))

    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, planted)
    n_tokens = collect_by_key(
        packed_df.groupBy("doc_id").sum("length"), "doc_id", "sum(length)"
    )
    assert n_tokens == {
        doc_id: len(word_tokenizer[1].encode(expected_rows[doc_id]["text"])) + 1
        for doc_id in ids_by_stage["pii"]
    }


def test_cli_writes_sequences_with_email_redacted(
    spark, planted, tmp_path, monkeypatch, word_tokenizer
):
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda: spark)
    corpus_pipeline.main([planted, str(tmp_path / "sequences")])
    sequences = [
        np.frombuffer(row["ids"], "<u4")
        for row in collect_rows(spark.read.parquet(str(tmp_path / "sequences")))
    ]
    decoded = word_tokenizer[1].decode(np.concatenate(sequences))
    assert max(map(len, sequences)) == 2048
    assert "[</w> email</w> ]</w>" in decoded and "@" not in decoded


def test_pipeline_does_not_truncate_very_long_text(spark, tmp_path, word_tokenizer):
    # The contact data is synthetic. Suffix each word with its index so a text this long is not repetitive.
    long_text = " ".join(
        f"{word}{i}" for i, word in enumerate(prose(1, 150_000).split())
    )
    table = documents(
        [f"{long_text} ana@mail.example", f"{long_text} ana@mail.example again"],
        lang=["north"] * 2,
    )
    chunks = collect_rows(
        corpus_pipeline.run(
            spark,
            write_language_corpus(tmp_path, documents=table, labels=labels({0: 1})),
        )
    )
    token_bytes = b"".join(
        chunk["ids"] for chunk in sorted(chunks, key=lambda chunk: chunk["piece"])
    )
    assert np.frombuffer(token_bytes, "<u4").tolist() == [
        *word_tokenizer[1].encode(f"{long_text} [EMAIL]").ids,
        0,
    ]


def test_empty_tables_give_empty_results(spark, tmp_path):
    docs_table = documents(
        [], lang=pa.array([], pa.string()), source=pa.array([], pa.string())
    )
    labels_table = labels({}).append_column("toxic", pa.array([], pa.int32()))
    corpus_dir = write_language_corpus(
        tmp_path,
        documents=docs_table,
        labels=labels_table,
        pages=pages([]),
        embeddings=embeddings([]),
    )
    all_queries = [
        value
        for value in vars(queries).values()
        if getattr(value, "__module__", "") == queries.__name__
    ]
    results = run_concurrently(
        spark,
        lambda query: query(spark, corpus_dir).collect(),
        [corpus_pipeline.run, *all_queries],
    )
    assert results == [[]] * 13


def test_conflicting_columns_are_overwritten_or_preserved_without_affecting_results(
    spark, word_tokenizer
):
    vocabulary = word_tokenizer[0]
    rules = url_filter.build_rule_table(spark, queries.URL_RULES)
    docs_df = spark.createDataFrame(
        documents([prose(1, 60), prose(1, 60), None], [1, 1, None], lang=["north"] * 3)
    )
    pages_df = spark.createDataFrame(
        pages(["<article>some words</article>", None], ["http://a.org/", None])
    )
    language_model = languages.fit_languages(add_conflicting_columns(docs_df))
    quality_model = quality.fit_quality(docs_df, docs_df)
    weights = main_text.fit_weights(
        main_text.label_by_markup(add_conflicting_columns(pages_df))
    )
    cases = [
        (docs_df, lambda df: count_tokens(df, vocabulary)),
        (
            docs_df,
            lambda df: transducer.decode(transducer.encode(df, vocabulary), vocabulary),
        ),
        (docs_df, lambda df: packing.chunk_documents(df, vocabulary)),
        (
            docs_df.withColumn("length", lit(5)),
            lambda df: packing.pack_chunks(df, order=["doc_id"]),
        ),
        (docs_df, personal_data.redact),
        (docs_df, lambda df: languages.identify_languages(df, language_model)),
        (docs_df, lambda df: quality.score_quality(df, quality_model)),
        (docs_df, simhash.find_near_duplicates),
        (pages_df, lambda df: url_filter.filter_urls(df, rules)),
        (pages_df, lambda df: main_text.extract_main_text(df, weights)),
        (spark.createDataFrame(embeddings([[1, 0], [2, 0]])), find_similar_vectors),
    ]

    def check_operator(case):
        df, operator = case
        baseline = operator(df).toArrow()
        with_conflicts = operator(add_conflicting_columns(df)).toArrow()
        assert sorted(
            map(str, with_conflicts.select(baseline.column_names).to_pylist())
        ) == sorted(map(str, baseline.to_pylist()))
        assert all(
            set(column.to_pylist()) == {"mine"}
            for column in with_conflicts.drop_columns(baseline.column_names)
        )

    run_concurrently(spark, check_operator, cases)
