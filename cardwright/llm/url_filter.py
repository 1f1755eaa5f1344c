"""URL allowlist and blocklist filtering that propagates blocks to page aliases. Uses only built-in Spark functions.

Redirects and canonical links identify two URLs as the same page. The connected components of those links form
alias groups. If a rule blocks any URL in a group, crawled or not, the whole group is blocked, except for
URLs that a rule explicitly allows.
"""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    broadcast,
    btrim,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    left,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    struct,
    substr,
    transform,
    translate,
    when,
)

from cardwright.plans.basics import join_skewed, materialize
from cardwright.plans.components import connected_components

ALLOW, BLOCK = "allow", "block"
# Rule tables larger than this use a shuffle join instead of a broadcast join.
MAX_BROADCAST_BYTES = 32 << 20
_BYTES_PER_RULE = 64

# Query parameters used only for visitor tracking.
_TRACKING = r"(?i)^(?:utm_[a-z]*|fbclid|gclid|msclkid)(?:=|\z)"
# Also match comments and elements whose content is not markup, so that tags inside them are skipped.
_QUOTING = "script|style|textarea|title|xmp|iframe|noembed|noframes|template"
_HEAD_TAGS = rf"(?is)<(?:((?:link|meta)\s[^<>]*+)|!--.*?(?:-->|\z)|({_QUOTING})[\s/>].*?(?:</\2|\z))"


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """``(action, host, path)`` rows from a short list of pairs such as ``("block", "example.org/es/")``."""
    rows = lit([[action, *rule.partition("/")] for action, rule in rules]).cast(
        "array<array<string>>"
    )
    parts = spark.range(1, numPartitions=1).select(explode(rows).alias("part"))
    return parts.selectExpr(
        "part[0] AS action", "part[1] AS host", "part[2] || part[3] AS path"
    )


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Apply URL rules and return ``(key, url, host, path, rule, verdict, blocked_by)`` for every page.

    ``rules`` has ``action``, ``host`` and ``path`` columns. A rule matches its host and all subdomains by path
    prefix. The longest match determines the verdict, and ``allow`` wins ties. An unmatched page is blocked if an
    alias is, with ``blocked_by`` set to the first such URL in sort order; otherwise it is allowed. Aliases come from
    canonical links and meta refresh redirects in ``html``, and from ``redirects``, a crawl log of ``source`` and
    ``target``. URLs that differ only in scheme, host case, fragment or tracking parameters are treated as equal.

    A URL that is null or lacks ``://`` has an empty host and path, no aliases and no matching rule. Null HTML has no
    links. Rules with a null field or an unknown action are ignored. Duplicate pages are preserved, other columns are
    not read, and empty input returns an empty DataFrame. URLs and HTML are never truncated.
    """
    url_col = col(url).cast("string")
    crawled = materialize(
        pages.select(
            col(key).alias("key"),
            url_col.alias("url"),
            _extract_link_targets(col(html)).alias("targets"),
        )
    )
    links = crawled.select(
        col("url").alias("source"), explode("targets").alias("target")
    )
    if redirects is not None:
        links = links.unionByName(redirects.select("source", "target"))
    links = materialize(_resolve_links(links))

    page_urls = crawled.select(
        "key",
        "url",
        extract_host(col("url")).alias("host"),
        extract_path(col("url")).alias("path"),
    )
    link_urls = links.select(explode(array("source", "target")).alias("url"))
    link_urls = link_urls.select(
        "url",
        extract_host(col("url")).alias("host"),
        extract_path(col("url")).alias("path"),
    )
    rule_matches = materialize(
        _match_best_rules(
            page_urls.drop("key")
            .unionByName(link_urls)
            .select("host", "path")
            .distinct(),
            rules,
        )
    )

    annotated = join_skewed(
        page_urls, rule_matches, ["host", "path"], "left"
    ).withColumn("node", _normalize_url(col("url")))
    blocked_urls = join_skewed(
        link_urls, rule_matches.where(col("action") == BLOCK), ["host", "path"]
    )
    annotated = join_skewed(
        annotated, _propagate_blocks(links, blocked_urls), "node", "left"
    )
    blocked_by = when(col("rule").isNull(), col("blocked_by"))
    verdict = coalesce("action", when(blocked_by.isNotNull(), BLOCK), lit(ALLOW))
    return annotated.select(
        col("key").alias(key),
        "url",
        "host",
        "path",
        "rule",
        verdict.alias("verdict"),
        blocked_by.alias("blocked_by"),
    )


def extract_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, with ASCII letters lowercased."""
    return _ascii_lower(_extract_or_empty(url, "://([^/?#]*)"))


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_or_empty(url, "://[^/?#]*([^?#]*)")


def _match_best_rules(host_paths: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best match as ``(host, path, rule, action)`` for each distinct host and path that matches a rule."""
    rules = rules.select(
        "action", _ascii_lower(col("host")).alias("domain"), col("path").alias("prefix")
    )
    rules = rules.dropna().where(
        col("action").isin(ALLOW, BLOCK) & (col("domain") != "")
    )
    rule_name = concat("domain", "prefix")
    estimated_bytes, max_labels = rules.agg(
        F.sum(octet_length(rule_name) + _BYTES_PER_RULE),
        F.max(size(split("domain", r"\."))),
    ).first()

    label_counts = sequence(lit(1), lit(max_labels or 1))
    domains = transform(
        label_counts,
        lambda n: call_function("substring_index", col("host"), lit("."), -n),
    )

    def join_rules(
        df: DataFrame, rules_df: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        if (estimated_bytes or 0) <= MAX_BROADCAST_BYTES:
            return df.join(broadcast(rules_df), join_keys)
        return join_skewed(df, rules_df, join_keys)

    # Truncate each path to every prefix length used by its domain's rules, so it only joins to matching rules.
    prefix_lengths = rules.groupBy("domain").agg(
        collect_set(length("prefix")).alias("lengths")
    )
    candidates = join_rules(
        host_paths.withColumn("domain", explode(array_distinct(domains))),
        prefix_lengths,
        ["domain"],
    )
    prefixes = transform(
        F.filter("lengths", lambda n: n <= length("path")),
        lambda n: left(col("path"), n),
    )
    matches = join_rules(
        candidates.withColumn("prefix", explode(prefixes)), rules, ["domain", "prefix"]
    )
    best = F.max(
        struct(
            length(rule_name), col("action") == ALLOW, rule_name.alias("rule"), "action"
        )
    ).alias("best")
    return (
        matches.groupBy("host", "path")
        .agg(best)
        .select("host", "path", "best.rule", "best.action")
    )


def _propagate_blocks(links: DataFrame, blocked_urls: DataFrame) -> DataFrame:
    """Return ``(node, blocked_by)`` for every URL in an alias group that contains a blocked ``url``."""
    leaves = connected_components(
        links.select(
            *(_normalize_url(col(end)).alias(end) for end in ("source", "target"))
        )
    )
    members = leaves.unionByName(
        leaves.select(col("component").alias("node"), "component").distinct()
    )
    seeds = blocked_urls.groupBy(_normalize_url(col("url")).alias("node")).agg(
        F.min("url").alias("url")
    )
    blocked_components = (
        members.join(seeds, "node")
        .groupBy("component")
        .agg(F.min("url").alias("blocked_by"))
    )
    return join_skewed(members, blocked_components, "component").drop("component")


def _normalize_url(url: Column) -> Column:
    """Normalize a URL so that equivalent forms compare equal. Return null if it has no host."""
    parameters = split(_extract_or_empty(url, r"://[^?#]*\??([^#]*)"), "&")
    query = array_join(
        F.filter(parameters, lambda parameter: ~parameter.rlike(_TRACKING)), "&"
    )
    path = coalesce(nullif(extract_path(url), lit("")), lit("/"))
    return concat(nullif(extract_host(url), lit("")), path, lit("?"), query)


def _extract_link_targets(html: Column) -> Column:
    """Extract the unresolved targets of a page's canonical links and meta refresh redirects."""

    def extract_attribute(tag: Column, name: str) -> Column:
        value = _extract_or_empty(
            tag, rf"""(?is)\s{name}\s*+=\s*+("[^"]*"|'[^']*'|\S*)"""
        )
        return regexp_replace(value, r"""(?s)^(["'])(.*)\1\z""", "$2")

    def extract_target(tag: Column) -> Column:
        is_canonical = tag.rlike("(?i)^link") & extract_attribute(tag, "rel").rlike(
            r"(?i)(?<!\S)canonical(?!\S)"
        )
        is_refresh = tag.rlike("(?i)^meta") & (
            lower(extract_attribute(tag, "http-equiv")) == "refresh"
        )
        refresh_url = _extract_or_empty(
            extract_attribute(tag, "content"),
            r"""(?is)^[\s0-9.]*+[;,]\s*+(?:url\s*+=\s*+)?["']?([^"']*)""",
        )
        raw_target = when(is_canonical, extract_attribute(tag, "href")).when(
            is_refresh, refresh_url
        )
        return replace(btrim(raw_target, lit(" \t\r\n")), lit("&amp;"), lit("&"))

    tags = array_remove(regexp_extract_all(html, lit(_HEAD_TAGS), 1), "")
    return array_compact(transform(tags, extract_target))


def _resolve_links(links: DataFrame) -> DataFrame:
    """Resolve each target against its source URL, dropping links where either URL has no host."""
    source, target = col("source"), col("target")
    origin = _extract_or_empty(source, "(?s)^(.*?://[^/?#]*)")
    base_path = coalesce(
        nullif(_extract_or_empty(extract_path(source), "(?s)^(.*/)"), lit("")), lit("/")
    )
    absolute_url = (
        when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*+:"), target)
        .when(
            target.startswith("//"),
            concat(_extract_or_empty(source, "(?s)^(.*?:)//"), target),
        )
        .when(target.startswith("/"), concat(origin, target))
        .when(target.startswith("?"), concat(origin, extract_path(source), target))
        .when(target.rlike("^[^#]"), concat(origin, base_path, target))
    )
    links = links.withColumn("target", absolute_url).where(
        (extract_host(source) != "") & (extract_host(target) != "")
    )
    target_origin, query = _extract_or_empty(
        target, "(?s)^(.*?://[^/?#]*)"
    ), _extract_or_empty(target, "://[^?#]*([^#]*)")
    return links.withColumn(
        "target",
        concat(target_origin, _remove_dot_segments(extract_path(target)), query),
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        appended = when(segment == ".", acc).otherwise(concat(acc, lit("/"), segment))
        return when(segment == "..", _extract_or_empty(acc, "(?s)^(.*)/")).otherwise(
            appended
        )

    segments = split(substr(regexp_replace(path, r"/\.\.?\z", "$0/"), lit(2)), "/")
    return when(
        path.contains("/."), aggregate(segments, lit(""), apply_segment)
    ).otherwise(path)


def _extract_or_empty(text: Column, pattern: str) -> Column:
    return coalesce(regexp_extract(text, pattern, 1), lit(""))


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
