"""Queries that run each corpus operator with production settings on a full table in a corpus directory.

Each query is a function of ``(spark, data_dir)``. Large outputs such as token ids are reduced to digests so that two
runs can be compared row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    map_entries,
    sha2,
    size,
    transform,
)

from cardwright.llm import (
    divergence,
    main_text,
    packing,
    personal_data,
    toxicity,
    transducer,
    url_filter,
)
from cardwright.llm.corpus import fit_quality_on_labels, read_table
from cardwright.llm.embedding_dedup import find_similar_vectors
from cardwright.llm.languages import fit_languages, identify_languages
from cardwright.llm.quality import score_quality
from cardwright.llm.simhash import find_near_duplicates
from cardwright.llm.token_counts import count_tokens
from cardwright.llm.vocabulary import Vocabulary

URL_RULES = (
    (url_filter.ALLOW, "org/"),
    (url_filter.BLOCK, "example.org/es/"),
    (url_filter.BLOCK, "example.org/en/1"),
    (url_filter.ALLOW, "com/fr/"),
    (url_filter.BLOCK, "com/de/"),
)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the training sequence length."""
    counts = count_tokens(read_table(spark, data_dir, "documents"), Vocabulary())
    over_limit = col("n_tokens") > packing.DEFAULT_CAPACITY
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    chunks = packing.chunk_documents(
        read_table(spark, data_dir, "documents"), Vocabulary()
    )
    return packing.pack_chunks(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts for the four base kinds."""
    base_kinds = [recognizer.kind for recognizer in personal_data.BASE_RECOGNIZERS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return personal_data.find_personal_data(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(serialize_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
        col("spans.score").alias("scores"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    vocabulary = Vocabulary()
    encoded = transducer.encode(read_table(spark, data_dir, "documents"), vocabulary)
    return transducer.decode(encoded, vocabulary).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one third of the documents from training."""
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out)
    predictions = identify_languages(docs, fit_languages(docs.where(~col("held_out"))))
    proportions = map_entries("proportions").cast(
        "array<struct<lang: string, share: double>>"
    )
    return predictions.select(
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
        proportions.alias("proportions"),
        "converged",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base metrics, filter flags and log-likelihood ratio against those labelled as good."""
    docs = read_table(spark, data_dir, "documents")
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    scored = score_quality(docs, fit_quality_on_labels(docs, data_dir))
    return scored.select("doc_id", *metric_cols, "base_failed", "kept", "log_ratio")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed or blocked, based on its URL and aliases."""
    verdicts = url_filter.filter_urls(
        read_table(spark, data_dir, "pages"),
        url_filter.build_rule_table(spark, URL_RULES),
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict", "blocked_by")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights fitted on pages whose markup identifies the article."""
    pages = read_table(spark, data_dir, "pages")
    extracted = main_text.extract_main_text(
        pages, main_text.fit_weights(main_text.label_by_markup(pages))
    )
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest document id in its near-duplicate group."""
    groups = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's count of near duplicates with the same label, and the first vector in its group."""
    return find_similar_vectors(read_table(spark, data_dir, "embeddings"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise distances between sources of the same language, and each one's top 50 overrepresented terms."""
    return divergence.audit_sources(
        divergence.profile_sources(read_table(spark, data_dir, "documents"))
    )


SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
  SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
  FROM documents
), said AS MATERIALIZED (
  SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
), vocabulary AS (
  SELECT lang, term, count(*) AS lang_n FROM said GROUP BY lang, term HAVING count(DISTINCT doc) >= 30
), sources AS (
  SELECT DISTINCT lang, source FROM docs
), counts AS (
  SELECT lang, source, term, lang_n, coalesce(n, 0) AS n
  FROM sources JOIN vocabulary USING (lang)
  LEFT JOIN (SELECT lang, source, term, count(*) AS n FROM said GROUP BY ALL) USING (lang, source, term)
), shares AS (
  SELECT lang, source, term, n,
    1 + 1000000000::HUGEINT * (n + 5) // sum(n + 5) OVER own AS p,
    1 + 1000000000::HUGEINT * (lang_n + 5) // sum(lang_n + 5) OVER own AS q
  FROM counts WINDOW own AS (PARTITION BY lang, source)
), distances AS (
  SELECT a.lang, a.source, b.source AS item, sum(abs(a.p - b.p)) AS value
  FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term GROUP BY ALL
), items AS (
  SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
  FROM sources JOIN (SELECT lang, source AS item FROM sources) USING (lang)
  LEFT JOIN distances USING (lang, source, item)
  WHERE source <> item
  UNION ALL
  SELECT lang, source, 'term', term, p - q FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
  row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
FROM items QUALIFY part = 'pair' OR rank <= 50
"""


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out one fifth of the labels from training."""
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )
