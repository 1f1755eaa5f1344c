"""Test URL rule matching and the propagation of blocks to aliases. All URLs are synthetic."""

import random
import re
from urllib.parse import urljoin

import pyarrow as pa

from cardwright.llm import queries, url_filter
from tests.brute_force import lowest_connected
from tests.builders import collect_by_key, physical_plan, stored_rows
from tests.llm.samples import collect_ordered_values, pages, write_language_corpus


def canonical(target):
    return f'<html><head><link rel="canonical" href="{target}"></head></html>'


def judge_plainly(url):
    match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (re.sub("[A-Z]", lambda letter: letter[0].lower(), match[1]), match[2])
        if match
        else ("", "")
    )
    matching_rules = [
        (len(rule), rule, action)
        for action, rule in queries.URL_RULES
        if f".{host}".endswith(f".{rule[: rule.index('/')]}")
        and path.startswith(rule[rule.index("/") :])
    ]
    return host, path, *max(matching_rules, default=(0, None, "allow"))[1:]


def test_longest_matching_rule_takes_precedence(spark, sample_dir, tmp_path):
    urls = [
        *[
            None,
            "",
            "example.org/es/",
            "://",
            "http://org",
            "http://org/",
            "http://example.org?/es/",
            "a://b://org/",
        ],
        *[
            "HTTP://WWW.Example.ORG/es/x?a=/#b",
            "http://example.org/ES/",
            "http://example.org/es",
            "x://É.org/\n#y",
        ],
        *[
            "http://notexample.org/es/",
            "http://example.org:80/es/",
            "http://example.org/en/19",
            "http://a.com/de/",
        ],
        *[
            "http://a.com/fr/",
            "http://a.com/fr/",
            "http://a.com.net/de/",
            "http://.com/de/",
        ],
        f"h://{'a.' * 50_000}org/",
        *(row["url"] for row in stored_rows(sample_dir, "pages")),
    ]
    verdicts_df = queries.url_verdicts(
        spark, write_language_corpus(tmp_path, pages=pages([None] * len(urls), urls))
    )
    assert collect_by_key(
        verdicts_df, "page_id", "host", "path", "rule", "verdict"
    ) == dict(enumerate(map(judge_plainly, urls)))
    assert not re.search("Python|Arrow", physical_plan(verdicts_df))


def test_block_propagates_to_aliases_unless_explicitly_allowed(spark):
    blocked_url = "http://bad.test/page"
    cases = [
        ("http://a.test/1", canonical(blocked_url), "block"),
        (
            "http://a.test/2",
            "<META content='0; URL=/1#top' HTTP-EQUIV=Refresh>",
            "block",
        ),
        ("https://A.test/1?utm_source=feed#x", None, "block"),
        ("http://a.test/1?page=2", None, "allow"),
        ("http://good.test/", canonical(blocked_url), "allow"),
        ("http://a.test/through-good", canonical("//good.test"), "block"),
        (
            "http://bad.test/other",
            "<link href=http://a.test/named?a=1&amp;b=2 rel=canonical>",
            "block",
        ),
        ("http://a.test/named?a=1&b=2", "", "block"),
        ("http://bad.test/pardoned/", canonical(blocked_url), "allow"),
        (
            "http://a.test/3",
            f"<!-- {canonical(blocked_url)} --><script>'{canonical(blocked_url)}'</script>",
            "allow",
        ),
        (
            "http://a.test/7",
            f"<TEXTAREA>{canonical(blocked_url)}</textarea><xmp>{canonical(blocked_url)}",
            "allow",
        ),
        (
            "http://a.test/8",
            f"<title>a</title><title-bar>{canonical(blocked_url)}",
            "block",
        ),
        (
            "http://a.test/4",
            f'<link rel="stylesheet" href="{blocked_url}"><a href="{blocked_url}">',
            "allow",
        ),
        (
            "http://a.test/5",
            canonical("/6") + canonical("/5") + "<link " * 20_000,
            "allow",
        ),
        (
            "http://a.test/6",
            canonical("/5") + canonical("mailto:x") + canonical(""),
            "allow",
        ),
        (None, canonical(blocked_url), "allow"),
        ("no address", canonical(blocked_url), "allow"),
    ]
    urls, htmls, expected = map(list, zip(*cases))
    rules = [
        ("block", "bad.test/"),
        ("allow", "bad.test/pardoned/"),
        ("allow", "good.test/"),
        ("block", "good.test/"),
    ]
    verdicts_df = url_filter.filter_urls(
        spark.createDataFrame(pages(htmls, urls)),
        url_filter.build_rule_table(spark, rules),
    )
    assert collect_ordered_values(verdicts_df, "verdict") == expected
    assert set(collect_ordered_values(verdicts_df, "blocked_by")) == {
        None,
        blocked_url,
        "http://bad.test/other",
    }


def test_relative_url_resolution_matches_urljoin(spark):
    targets = [
        "x",
        "./x",
        "../x",
        "../../../../x",
        "/x/./y/../z",
        "?q=1",
        "x/..",
        ".",
        ".hidden/x?a=/../b",
    ]
    sources = [f"http://site{i}.test/a/b/c?old=1" for i in range(len(targets))]
    rules_df = url_filter.build_rule_table(
        spark, [("block", "test/x"), ("block", "bad.test/")]
    )
    resolved = list(map(urljoin, sources, targets))
    pages_table = pages(
        [*map(canonical, targets), *[canonical("http://bad.test/")] * len(targets)],
        sources + resolved,
    )
    assert set(
        collect_ordered_values(
            url_filter.filter_urls(spark.createDataFrame(pages_table), rules_df),
            "verdict",
        )
    ) == {"block"}


def test_handles_long_redirect_chain_and_hub_with_rules_too_large_to_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(url_filter, "MAX_BROADCAST_BYTES", 0)
    chain = [f"http://hop.test/{i}" for i in random.Random(1).sample(range(60), 60)]
    spokes = [f"http://spoke.test/{i}" for i in range(400)]
    edges = [
        *zip(chain, [*chain[1:], "http://bad.test/"]),
        *((spoke, "http://hub.test/") for spoke in spokes),
    ]
    redirects_df = spark.createDataFrame(
        pa.table(list(zip(*edges, (None, chain[0]))), ["source", "target"])
    )
    rules = pa.table(
        {
            "action": ["block", "block", "drop"],
            "host": ["BAD.test", None, "test"],
            "path": ["/"] * 3,
        }
    )

    pages_df = spark.createDataFrame(pages([None] * 460, chain + spokes))
    verdicts_df = url_filter.filter_urls(
        pages_df, spark.createDataFrame(rules), redirects_df
    )
    assert (
        collect_ordered_values(verdicts_df, "verdict")
        == ["block"] * 60 + ["allow"] * 400
    )


def test_block_propagation_matches_union_find_on_random_graph(spark):
    rng = random.Random(2)
    hosts = ["a.com", "b.net", "c.net", "d.net", "example.org"]
    path_prefixes = ["de/", "es/", "fr/", "it/"]
    urls = [
        f"http://{rng.choice(hosts)}/{rng.choice(path_prefixes)}{i}" for i in range(500)
    ]
    canonical_urls = {url: rng.choice(urls) for url in rng.sample(urls[:400], 130)}
    redirects = [rng.sample(urls, 2) for _ in range(110)]
    components = lowest_connected(
        [*zip(urls, urls), *canonical_urls.items(), *redirects]
    )
    blocked_components = {
        components[url] for url in urls if judge_plainly(url)[-1] == "block"
    }
    explicit_verdicts = {
        url: verdict
        for url in urls
        for _, _, rule, verdict in [judge_plainly(url)]
        if rule
    }
    expected = [
        explicit_verdicts.get(
            url, "block" if components[url] in blocked_components else "allow"
        )
        for url in urls[:400]
    ]

    pages_table = pages(
        [
            canonical(canonical_urls[url]) if url in canonical_urls else None
            for url in urls[:400]
        ],
        urls[:400],
    )
    input_dfs = map(
        spark.createDataFrame,
        (pages_table, pa.table(list(zip(*redirects)), ["source", "target"])),
    )
    verdicts_df = url_filter.filter_urls(
        next(input_dfs),
        url_filter.build_rule_table(spark, queries.URL_RULES),
        next(input_dfs),
    )
    assert collect_ordered_values(verdicts_df, "verdict") == expected
    assert (
        expected.count("block") > list(explicit_verdicts.values()).count("block") + 30
    )
