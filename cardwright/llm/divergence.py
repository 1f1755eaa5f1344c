"""Measure how much term distributions diverge between the sources of a corpus, per language.

Each language's common terms are assigned ids by descending frequency. A source's long tail then consists mostly of
identical ranges of zeros and ones, which its segment tree (``count_trees``) stores and evaluates once. Spark splits
the trees into subtrees of ``SEGMENT_TERMS`` terms and hashes the sources into buckets (panels), so a task compares
two panels on one segment and never holds an entire vocabulary or source in memory. All arithmetic is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from cardwright.errors import ConfigurationError
from cardwright.llm.batches import (
    limit_arrow_batch_size,
    row_indices,
    slices,
    split_runs,
    text_of,
)
from cardwright.llm.count_trees import build_trees, sum_pair_costs
from cardwright.plans.basics import join_skewed, materialize, union_all
from cardwright.plans.numbering import assign_ids

# Fixed-point scale: term shares are integers in units of 1 / SCALE.
SCALE = 1_000_000_000
# These three settings bound per-task memory and never affect results.
SEGMENT_TERMS = 2048
PANEL_SOURCES = 24
BUFFER_ROWS = 1 << 20

# A term is a run of ASCII letters and any non-ASCII characters.
_TERM_BYTES = bytes(byte >= 0x80 or chr(byte).isalpha() for byte in range(256))
# Sentinel term emitted for every source, so that sources without any terms are not dropped.
_NO_TERM = ""
_GROUP = ["lang", "source"]


class TermProfiles(NamedTuple):
    """Per-source term statistics, from which both reports are built without rescanning the texts.

    ``counts`` has ``lang``, ``source``, ``term``, ``term_id``, the non-zero count ``n``, and the language-wide
    count ``lang_n``. ``sources`` has one row per ``lang`` and ``source``, with the language's ``n_sources``
    and ``n_terms``, and the smoothed totals ``mass`` and ``lang_mass``.
    """

    counts: DataFrame
    sources: DataFrame
    pseudo_count: int


def profile_sources(
    docs: DataFrame,
    lang: str = "lang",
    source: str = "source",
    text: str = "text",
    min_documents: int = 30,
    pseudo_count: int = 5,
) -> TermProfiles:
    """Count the terms found in at least ``min_documents`` documents of a language, in one pass over the full texts.

    Only A to Z are lowercased. Given a vocabulary of ``V`` terms with ``N`` total occurrences in a source or language,
    a term with ``n`` occurrences has the share ``1 + SCALE * (n + pseudo_count) // (N + pseudo_count * V)``.

    A null text, language or source is treated as an empty string. Sources without terms are included, and duplicate
    rows count as separate documents. Other columns are not read, and empty input yields no sources.
    """
    if pseudo_count < 1:
        raise ConfigurationError(
            "The pseudo count must be at least 1, or a source without terms has no shares."
        )
    texts = docs.select(
        text_of(lang).alias("lang"),
        text_of(source).alias("source"),
        text_of(text).alias("text"),
    )
    schema = (
        "lang string, term string, n_docs long, source array<string>, n array<long>"
    )
    is_sentinel = col("term") == _NO_TERM
    n_docs = F.sum("n_docs").over(Window.partitionBy("lang", "term"))
    common_terms = materialize(
        limit_arrow_batch_size(texts)
        .mapInArrow(_count_terms, schema)
        .withColumn("is_common", n_docs >= min_documents)
        .where(col("is_common") | is_sentinel)
        .select("lang", "term", inline(arrays_zip("source", "n")))
        .groupBy("lang", "term", "source")
        .agg(F.sum("n").alias("n"))
    )

    term_totals = (
        common_terms.where(~is_sentinel)
        .groupBy("lang", "term")
        .agg(F.sum("n").alias("lang_n"))
    )
    vocabulary = assign_ids(
        term_totals, "place", -1, ["lang", desc("lang_n"), "term"]
    ).rows
    languages = vocabulary.groupBy("lang").agg(
        F.min("place").alias("first"), count("*").alias("n_terms")
    )
    term_ids = join_skewed(vocabulary, languages, "lang").withColumn(
        "term_id", col("place") - col("first")
    )
    counts = common_terms.join(
        term_ids.select("lang", "term", "term_id", "lang_n"), ["lang", "term"]
    )

    source_totals = common_terms.groupBy(*_GROUP).agg(F.sum("n").alias("n"))
    lang_totals = source_totals.groupBy("lang").agg(
        count("*").alias("n_sources"), F.sum("n").alias("lang_n")
    )
    smoothing = pseudo_count * col("n_terms")
    sources = join_skewed(
        source_totals,
        lang_totals.join(languages, "lang", "left").fillna(0, ["n_terms"]),
        "lang",
    ).select(
        *_GROUP,
        "n_sources",
        "n_terms",
        (col("n") + smoothing).alias("mass"),
        (col("lang_n") + smoothing).alias("lang_mass"),
    )
    return TermProfiles(counts, materialize(sources), pseudo_count)


def compute_source_distances(
    profiles: TermProfiles,
    segment_terms: int = SEGMENT_TERMS,
    panel_sources: int = PANEL_SOURCES,
) -> DataFrame:
    """Return ``(lang, source, other, distance, rank)`` for every ordered pair of distinct sources in a language.

    The distance is the L1 distance between their term shares: at most about ``2 * SCALE``, and 0 in a language
    without common terms. Rank 1 is the most distant source, and ties are broken by the UTF-8 bytes of ``other``.
    """
    if segment_terms.bit_count() != 1:
        raise ConfigurationError("The terms of a segment must be a power of two.")
    pseudo_count = profiles.pseudo_count
    n_panels = ceil(col("n_sources") / panel_sources)
    leaf = struct((col("term_id") % segment_terms).cast("int").alias("slot"), "n")
    counts_by_segment = profiles.counts.groupBy(
        *_GROUP, expr(f"term_id div {segment_terms}").alias("segment")
    )
    segments = sequence(lit(0), expr(f"greatest(n_terms - 1, 0) div {segment_terms}"))
    subtrees = (
        profiles.sources.withColumn("segment", explode(segments))
        .join(
            counts_by_segment.agg(collect_list(leaf).alias("leaves")),
            [*_GROUP, "segment"],
            "left",
        )
        .withColumn("panel", pmod(xxhash64("source"), n_panels))
        .withColumn("faces", explode(sequence(lit(0), n_panels - 1)))
        .withColumn(
            "meeting", least("panel", "faces") * n_panels + greatest("panel", "faces")
        )
        .select(
            *_GROUP,
            "segment",
            "meeting",
            "panel",
            "faces",
            "n_terms",
            "mass",
            "leaves.slot",
            "leaves.n",
        )
    )

    def compare_panels(panel_pair: pa.Table) -> pa.Table:
        return _compute_segment_distances(
            panel_pair.sort_by("source"), segment_terms, pseudo_count
        )

    # Panel pairs are small but compute-heavy, so set the partition count explicitly to stop Spark coalescing them.
    keys = ["lang", "segment", "meeting"]
    n_partitions = subtrees.sparkSession.conf.get("spark.sql.shuffle.partitions")
    panel_pairs = subtrees.repartition(int(n_partitions), *keys).groupBy(*keys)
    return (
        panel_pairs.applyInArrow(
            compare_panels, "lang string, low string, high string, distance long"
        )
        .groupBy("lang", "low", "high")
        .agg(F.sum("distance").alias("distance"))
        .selectExpr(
            "lang", "stack(2, low, high, high, low) AS (source, other)", "distance"
        )
        .withColumn("rank", _rank("distance", "other"))
    )


def top_overrepresented_terms(profiles: TermProfiles, top: int = 50) -> DataFrame:
    """Return ``(lang, source, term, excess, rank)`` for the ``top`` most overrepresented terms of each source.

    ``excess`` is the term's share in the source minus its share in the language. Only terms that occur in the source
    are considered. Ties are broken by the UTF-8 bytes of the term.
    """

    def compute_share(count_col: str, mass_col: str) -> Column:
        return expr(
            f"1 + CAST({count_col} + {profiles.pseudo_count} AS decimal(20, 0)) * {SCALE} div {mass_col}"
        )

    return (
        join_skewed(profiles.counts, profiles.sources, _GROUP)
        .select(
            *_GROUP,
            "term",
            (compute_share("n", "mass") - compute_share("lang_n", "lang_mass")).alias(
                "excess"
            ),
        )
        .where(col("excess") > 0)
        .withColumn("rank", _rank("excess", "term"))
        .where(col("rank") <= top)
    )


def audit_sources(profiles: TermProfiles, top: int = 50) -> DataFrame:
    """Union both reports as ``(lang, source, part, item, value, rank)``, where ``part`` is ``pair`` or ``term``."""
    reports = {
        "pair": compute_source_distances(profiles),
        "term": top_overrepresented_terms(profiles, top),
    }
    return union_all(
        df.toDF(*_GROUP, "item", "value", "rank").withColumn("part", lit(part))
        for part, df in reports.items()
    ).select(*_GROUP, "part", "item", "value", "rank")


def _rank(value_col: str, tiebreaker_col: str) -> Column:
    return row_number().over(
        Window.partitionBy(*_GROUP).orderBy(desc(value_col), tiebreaker_col)
    )


def _compute_segment_distances(
    panel_pair: pa.Table, segment_terms: int, pseudo_count: int
) -> pa.Table:
    """Compute one segment's contribution to the source distances across two panels, or within a single panel.

    Terms absent from both sources all have the same baseline cost. The first segment adds that baseline for every
    term in the language, and each traversal adds only the remaining terms' difference from the baseline.
    """
    slots, counts = (panel_pair[name].combine_chunks() for name in ("slot", "n"))
    matrix = np.zeros((len(panel_pair), segment_terms), np.int64)
    matrix[slots.value_parent_indices().to_numpy(), slots.flatten().to_numpy()] = (
        counts.flatten().to_numpy()
    )
    trees = build_trees(matrix)
    # Use Python integers to avoid overflow. Each share is computed only once per source and distinct count.
    masses = panel_pair["mass"].to_numpy().clip(1).astype(object)
    shares = (
        1 + SCALE * (trees.counts.astype(object) + pseudo_count) // masses[:, None]
    ).clip(max=SCALE + 1)
    shares = shares.astype(np.int64)

    lows, highs = np.nonzero(
        np.triu(
            panel_pair["faces"].to_numpy()[:, None] == panel_pair["panel"].to_numpy(), 1
        )
    )
    baseline = np.abs(shares[lows, 0] - shares[highs, 0])

    def compute_cost_delta(
        pairs: np.ndarray, low_leaves: np.ndarray, high_leaves: np.ndarray
    ) -> np.ndarray:
        return (
            np.abs(shares[lows[pairs], low_leaves] - shares[highs[pairs], high_leaves])
            - baseline[pairs]
        )

    distances = sum_pair_costs(trees, lows, highs, compute_cost_delta)
    is_first_segment = panel_pair["segment"][0].as_py() == 0
    if is_first_segment:
        distances += panel_pair["n_terms"][0].as_py() * baseline
    sources = panel_pair["source"]
    pairs = {
        "lang": panel_pair["lang"].take(lows),
        "low": sources.take(lows),
        "high": sources.take(highs),
    }
    return pa.table({**pairs, "distance": distances}).filter(
        is_first_segment | (distances != 0)
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate every few megabytes of text to one row per language and term, avoiding source and term skew."""
    buffered = []
    for batch in batches:
        start = 0
        for texts in slices(batch["text"]):
            buffered += _count_slice(batch.slice(start, len(texts)))
            start += len(texts)
            if sum(map(len, buffered)) >= BUFFER_ROWS:
                yield from _to_term_batches(buffered)
                buffered = []
    if buffered:
        yield from _to_term_batches(buffered)


def _count_slice(docs: pa.RecordBatch) -> list[pa.Table]:
    langs, sources = (
        docs[name].dictionary_encode().indices.to_numpy().astype(np.int64)
        for name in _GROUP
    )
    _, first_rows, groups = np.unique(
        langs << 32 | sources, return_index=True, return_inverse=True
    )

    def build_table(
        group_ids: np.ndarray, terms: pa.Array, n: np.ndarray, n_docs: np.ndarray
    ) -> pa.Table:
        group_columns = {
            name: docs[name].take(first_rows[group_ids]) for name in _GROUP
        }
        return pa.table(
            {
                **group_columns,
                "term": terms.cast(pa.string()),
                "n": n.astype(np.int64),
                "n_docs": n_docs,
            }
        )

    runs = split_runs(pc.ascii_lower(docs["text"]), _TERM_BYTES)
    terms, term_indices = runs.numbered()
    doc_term_keys, n = np.unique(
        row_indices(runs.lengths) << 32 | term_indices, return_counts=True
    )
    encoded = pa.array(
        groups[doc_term_keys >> 32] << 32 | doc_term_keys & 0xFFFFFFFF
    ).dictionary_encode()
    keys = encoded.dictionary.to_numpy()
    indices = encoded.indices.to_numpy()
    zeros = np.zeros(len(first_rows), np.int64)
    return [
        build_table(
            keys >> 32,
            terms.take(keys & 0xFFFFFFFF),
            np.bincount(indices, n),
            np.bincount(indices),
        ),
        build_table(
            np.arange(len(first_rows)),
            pa.repeat(_NO_TERM, len(first_rows)),
            zeros,
            zeros,
        ),
    ]


def _to_term_batches(partial_counts: list[pa.Table]) -> list[pa.RecordBatch]:
    by_source_term = pa.concat_tables(partial_counts).group_by(
        [*_GROUP, "term"], use_threads=False
    )
    by_term = by_source_term.aggregate([("n", "sum"), ("n_docs", "sum")]).group_by(
        ["lang", "term"], use_threads=False
    )
    table = by_term.aggregate(
        [("n_docs_sum", "sum"), ("source", "list"), ("n_sum", "list")]
    )
    renames = {"n_docs_sum_sum": "n_docs", "source_list": "source", "n_sum_list": "n"}
    return (
        table.select(["lang", "term", *renames])
        .rename_columns(["lang", "term", *renames.values()])
        .to_batches(1 << 15)
    )
