"""Tests for URL rules and the propagation of blocks to aliases. All URLs are synthetic."""

import random
from urllib.parse import urljoin

from pyspark.sql import functions as F

from presslens.llm.url_filter import ALLOW, BLOCK, apply_url_rules, build_rule_table
from presslens.llm.urls import extract_alias_targets, resolve
from presslens.operators import distribution
from tests.llm.support import table, sorted_tuples
from tests.llm.test_simhash import reference_components
from tests.support import evaluate_column_function

PAGES_SCHEMA = "page_id bigint, url string, html string"


def html_with_canonical_link(target: str) -> str:
    return f'<html><head><link rel="canonical" href="{target}"></head></html>'


def test_url_resolution_matches_urljoin(spark):
    base = "http://a.test/b/c/d?q"
    references = [
        "g",
        "./g",
        "g/",
        "/g",
        "//g.test/x",
        "?y",
        "g?y#s",
        "#s",
        ".",
        "..",
        "../g",
        "../../../g",
        "g/../h",
    ]
    expected = [
        urljoin(base, reference).removeprefix("http").partition("#")[0]
        for reference in references
    ]
    actual = evaluate_column_function(
        spark,
        lambda reference: resolve(F.lit(base), reference),
        [*references, "mailto:a@b.test"],
    )
    assert actual == [*expected, None]


def test_extracts_canonical_and_meta_refresh_targets_from_markup_variants(spark):
    cases = {
        "<LINK\nHREF='/x?a=1&amp;b=2' REL='alternate Canonical'/>": [
            "://a.test/x?a=1&b=2"
        ],
        "<link rel=canonical href=HTTPS://B.test/Y>": ["://b.test/Y"],
        """<meta content="0; URL='next'" http-equiv="Refresh">""": ["://a.test/next"],
        '<meta http-equiv="refresh" content="30"><link rel="stylesheet" href="/css">': [],
        f"<!-- {html_with_canonical_link('/old')} --><script>'{html_with_canonical_link('/code')}'</script>"
        + "<!--" * 50_000: [],
        html_with_canonical_link(""): [],
    }
    assert evaluate_column_function(
        spark, lambda html: extract_alias_targets(F.lit("http://a.test/p"), html), cases
    ) == list(cases.values())


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark):
    rules = [
        (BLOCK, "bad.test/"),
        (ALLOW, "bad.test/ok"),
        (ALLOW, "good.test"),
        (None, "x.test/"),
        (BLOCK, None),
    ]
    rules += [(BLOCK, "tie.test/"), (ALLOW, "tie.test/"), ("other", "x.test/")]
    pages = [
        (
            1,
            "http://mirror.test/1",
            html_with_canonical_link("https://www.bad.test/never-crawled"),
        ),
        (
            2,
            "http://short.test/2",
            '<meta http-equiv="refresh" content="0;url=//mirror.test/1#top">',
        ),
        (3, "http://good.test/3", html_with_canonical_link("http://mirror.test/1")),
        (4, "https://moved.test/4", None),
        (5, "http://bad.test/ok/5", ""),
        (6, "http://x.test/6", html_with_canonical_link("http://bad.test/ok/5")),
        (6, "http://x.test/6", html_with_canonical_link("http://bad.test/ok/5")),
        (7, "http://tie.test/", html_with_canonical_link("/")),
        (None, None, html_with_canonical_link("http://bad.test/")),
    ]
    redirects = [("http://good.test/3", "http://moved.test/4"), (None, "x")]
    redirects_df = table(spark, redirects, "source string, target string")
    verdicts_df = apply_url_rules(
        table(spark, pages, PAGES_SCHEMA), build_rule_table(spark, rules), redirects_df
    )
    assert sorted_tuples(verdicts_df.drop("host", "path").collect()) == sorted_tuples(
        [
            (1, None, BLOCK, "bad.test/"),
            (2, None, BLOCK, "bad.test/"),
            (3, "good.test", ALLOW, None),
            (4, None, BLOCK, "bad.test/"),
            (5, "bad.test/ok", ALLOW, None),
            (6, None, ALLOW, None),
            (6, None, ALLOW, None),
            (7, "tie.test/", ALLOW, None),
            (None, None, ALLOW, None),
        ]
    )


def test_skewed_alias_graph_matches_reference_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(distribution, "MAX_SMALL_ROWS", 3)
    rng = random.Random(10)
    urls = [f"http://s{n % 40}.test/{n}" for n in range(600)]
    links = {
        n: 0 if n % 3 == 0 else rng.randrange(600) for n in range(600) if n % 3 < 2
    }
    actions = {site: rng.choice([ALLOW, BLOCK]) for site in range(1, 9)}
    pages = [
        (n, url, html_with_canonical_link(urls[links[n]]) if n in links else "")
        for n, url in enumerate(urls)
    ]
    rules = build_rule_table(
        spark, [(action, f"s{site}.test/") for site, action in actions.items()]
    )

    components = reference_components(range(600), links.items())
    blocked_components = {
        components[n] for n in range(600) if actions.get(n % 40) == BLOCK
    }
    expected = {
        n: actions.get(n % 40)
        or (BLOCK if components[n] in blocked_components else ALLOW)
        for n in range(600)
    }
    assert (
        dict(
            apply_url_rules(table(spark, pages, PAGES_SCHEMA), rules)
            .select("page_id", "verdict")
            .collect()
        )
        == expected
    )


def test_empty_rule_table_allows_all_pages(spark):
    pages_df = table(spark, [(1, "http://a.test/", None)], PAGES_SCHEMA)
    assert apply_url_rules(pages_df, build_rule_table(spark, [])).collect() == [
        (1, "a.test", "/", None, ALLOW, None)
    ]
