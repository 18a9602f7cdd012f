import random
from collections import Counter
from urllib.parse import urljoin

import pytest

from docklens.llm.queries import URL_RULES
from docklens.llm.stars import find_connected_components
from docklens.llm.url_filter import extract_declared_links, classify_urls
from tests.llm.corpus import collect_multiset, documents


def run_url_filter(spark, pages, links=(), rules=URL_RULES, **options):
    return classify_urls(
        documents(spark, pages, "page_id long, url string"),
        spark.createDataFrame(rules, "host string, path string, verdict string"),
        spark.createDataFrame(list(links), "source string, target string"),
        **options,
    )


@pytest.mark.parametrize("broadcast_rule_bytes", [1 << 20, 0])
def test_longest_matching_rule_classifies_edge_case_urls(spark, broadcast_rule_bytes):
    allow_match = ("www.example.com/en/", "allow")
    cases = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "://": ("", "", None, "allow"),
        "http://a.com": ("a.com", "", None, "allow"),
        "http://a.com?x=/": ("a.com", "", None, "allow"),
        "http://com/": ("com", "/", "com/", "allow"),
        "http://telecom/": ("telecom", "/", None, "allow"),
        "HTTP://É.Example.COM/en/A?b#c": (
            "É.example.com",
            "/en/A",
            "example.com/en/",
            "block",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "http://a.www.example.com/en/": ("a.www.example.com", "/en/", *allow_match),
        "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
        "x\n://a.net/fr/\n://b.com/": ("a.net", "/fr/\n://b.com/", "net/fr/", "block"),
        "http://a.net/es/"
        + "x" * 50_000: ("a.net", "/es/" + "x" * 50_000, "net/es/", "block"),
        "http://tie.org/a": ("tie.org", "/a", "tie.org", "allow"),
    }
    edge_case_rules = [
        ("TIE.org", None, "block"),
        ("tie.org", "", "allow"),
        (None, "/", "block"),
    ]
    pages = [(page_id, url) for url in cases for page_id in (None, 1, 1)]
    rules = URL_RULES + edge_case_rules
    result_df = run_url_filter(
        spark, pages, (), rules, broadcast_rule_bytes=broadcast_rule_bytes
    )
    expected = Counter((page_id, *cases[url]) for page_id, url in pages)
    assert (
        collect_multiset(result_df, "page_id", "host", "path", "rule", "verdict")
        == expected
    )


def test_block_propagates_to_aliases_unless_explicitly_allowed(spark):
    blocked_url = "http://never-crawled.net/fr/x"
    links = [
        ("http://one.org/", "http://two.org/"),
        ("https://TWO.org/#top", "http://allowed.com/"),
        ("http://allowed.com/", blocked_url),
        (blocked_url, "http://target.org/"),
        ("http://clean.org/", "http://clean.org/b"),
        ("http://clean.org/", None),
        ("no url", blocked_url),
        *[(f"http://mirror.org/{n}", blocked_url) for n in range(150)],
    ]
    expected = {
        "http://one.org/": "block",
        "http://target.org/": "block",
        "http://mirror.org/149": "block",
        "http://one.org/?other": "allow",
        "http://allowed.com/": "allow",
        "http://clean.org/": "allow",
        "no url": "allow",
    }
    result_df = run_url_filter(spark, list(enumerate(expected)) * 110, links)
    alias_by_verdict = {"block": "never-crawled.net/fr/x", "allow": None}
    assert collect_multiset(result_df, "page_id", "verdict", "blocked_alias") == {
        (page_id, verdict, alias_by_verdict[verdict]): 110
        for page_id, verdict in enumerate(expected.values())
    }


def test_declared_link_resolution_matches_urljoin(spark):
    base_url = "https://a.test/x/y/z?q=1"
    hrefs = ["http://b.test/", "//c.test/p", "/top", "next?a=1"]
    hrefs += ["../up", "./", "../../..", "?b"]
    pages = [(base_url, f'<LINK href="{href}" rel=canonical>') for href in hrefs]
    pages += [
        (
            base_url,
            """<meta http-equiv="Refresh" content="0; URL='/moved?a=1&amp;b=2'">""",
        ),
        (
            base_url,
            '<!-- <link rel="canonical" href="/a"> --><link rel="icon" href="/canonical">',
        ),
        (base_url, '<script>"<link rel=canonical href=/a>"</script>'),
        (base_url, "<meta http-equiv=refresh content=5>"),
        (
            base_url,
            '<link rel="canonical" href="mailto:someone"><link rel="canonical" href="#top">',
        ),
        (None, '<link rel="canonical" href="http://b.test/">'),
        (base_url, None),
    ]
    links_df = extract_declared_links(
        documents(spark, pages, "url string, html string")
    )
    expected = Counter(
        (base_url, urljoin(base_url, href)) for href in [*hrefs, "/moved?a=1&b=2"]
    )
    assert collect_multiset(links_df, "source", "target") == expected


def test_finds_connected_components_of_random_graph(spark):
    rng = random.Random(1)
    edges = [(rng.randrange(150), rng.randrange(150)) for _ in range(110)]
    component_ids = {node: node for a, b in edges if a != b for node in (a, b)}
    for a, b in edges * len(edges):
        if a != b:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    assert (
        dict(
            find_connected_components(
                spark.createDataFrame(edges, "a int, b int")
            ).collect()
        )
        == component_ids
    )


def test_empty_pages_and_rules_return_no_rows(spark):
    assert run_url_filter(spark, [], rules=[]).collect() == []
