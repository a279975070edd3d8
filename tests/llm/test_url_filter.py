"""Test URL rules on handwritten cases and propagation against a linear solve. Hosts are fake."""

import random

import numpy as np
import pytest

from fareweather.llm import queries
from fareweather.llm.url_filter import (
    ALLOW,
    BLOCK,
    Propagation,
    Rule,
    extract_host_links,
    compute_host_reputation,
    classify_urls,
)
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import create_df, read_table_rows, add_conflicting_columns

URL_RULE_CASES = {
    "http://A.Example.COM/en/X?q": ("a.example.com", "/en/X", "example.com/en/", BLOCK),
    "http://m.www.example.com/en/": (
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        ALLOW,
    ),
    "http://notexample.com/en/#x": ("notexample.com", "/en/", "com/", ALLOW),
    "http://b.example.com/EN/": ("b.example.com", "/EN/", "com/", ALLOW),
    "http://c.example.com?/en/": ("c.example.com", "", None, ALLOW),
    "x://net/es/a://b\nc": ("net", "/es/a://b\nc", "net/es/", BLOCK),
    "http://É.example.net:80/fr/": ("É.example.net:80", "/fr/", None, ALLOW),
    "example.com/en/": ("", "", None, ALLOW),
    "": ("", "", None, ALLOW),
    None: ("", "", None, ALLOW),
}


def pages(spark, rows):
    return add_conflicting_columns(
        create_df(spark, rows, "page_id long, url string, html string")
    )


def build_links_html(*hosts):
    return "".join(
        f'<a class="x" href="https://{host}.test/page">link</a>' for host in hosts
    )


def test_applies_longest_matching_rule_to_each_row(spark):
    rows = [
        (None, url, html)
        for url in URL_RULE_CASES
        for html in (None, "<a " * 50_000 + "//")
    ]
    result_df = classify_urls(pages(spark, rows), queries.URL_RULES)
    assert_same_rows(
        result_df.select("host", "path", "rule", "verdict"),
        list(URL_RULE_CASES.values()) * 2,
    )


@pytest.mark.parametrize("broadcast_rows", [-1, 1000])
def test_blocking_propagates_to_link_sources_but_not_targets(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("fareweather.llm.hot_keys.MAX_BROADCAST_ROWS", broadcast_rows)
    cases = {
        "bad": (build_links_html("victim"), BLOCK),
        "farm": (build_links_html("bad"), BLOCK),
        "feeder": (build_links_html("farm"), BLOCK),
        "good": (build_links_html("news"), ALLOW),
        "news": (build_links_html("bad"), ALLOW),
        "victim": ("", ALLOW),
        "unknown": ("", ALLOW),
    }
    rows = [
        (n, f"http://{host}.test/", html)
        for n, (host, (html, _)) in enumerate(cases.items())
    ]
    result_df = classify_urls(
        pages(spark, rows), [Rule(BLOCK, "bad.test"), Rule(ALLOW, "good.test")]
    )
    expected = [(f"{host}.test", verdict) for host, (_, verdict) in cases.items()]
    assert_same_rows(result_df.select("host", "verdict"), expected)


def test_unrelated_seeds_do_not_cause_premature_convergence(spark):
    links_df = create_df(
        spark, [("feeder", "farm"), ("farm", "0")], "source string, target string"
    )
    seeds_df = create_df(
        spark, [(str(n), BLOCK) for n in range(5000)], "host string, verdict string"
    )
    result_df = compute_host_reputation(links_df, seeds_df).filter(
        "host IN ('farm', 'feeder')"
    )
    assert_same_rows(
        result_df, [("farm", 0.0, 0.85, True), ("feeder", 0.0, 0.7225, True)]
    )


@pytest.mark.parametrize("size", [9, 1000])
def test_blocks_link_farm_regardless_of_size(spark, size):
    farm_hosts = [f"farm{index}" for index in range(size)]
    links = [(host, "bad") for host in (*farm_hosts, "news", "directory")]
    links += [("feeder", "farm0"), ("remote", "feeder"), ("good", "news")]
    links += [("directory", f"other{index}") for index in range(50)]
    result_df = compute_host_reputation(
        create_df(spark, links, "source string, target string"),
        create_df(
            spark, [("bad", BLOCK), ("good", ALLOW)], "host string, verdict string"
        ),
    )
    expected = [(host,) for host in (*farm_hosts, "bad", "feeder", "remote")]
    assert_same_rows(result_df.filter("blocked").select("host"), expected)


def test_reputation_matches_forward_and_reverse_personalized_pagerank(spark):
    rng, num_hosts = random.Random(1), 25
    links = {tuple(rng.sample(range(num_hosts), 2)) for _ in range(50)}
    matrix = np.zeros((num_hosts, num_hosts))
    matrix[tuple(zip(*links))] = 1

    def solve_pagerank(adjacency, seeds):
        transition = adjacency / np.maximum(adjacency.sum(axis=1, keepdims=True), 1)
        return np.linalg.solve(
            np.identity(num_hosts) - 0.4 * transition.T,
            np.isin(range(num_hosts), seeds),
        )

    result_df = compute_host_reputation(
        create_df(
            spark,
            [tuple(map(str, link)) for link in links],
            "source string, target string",
        ),
        create_df(
            spark,
            [("0", ALLOW), ("1", ALLOW), ("2", BLOCK)],
            "host string, verdict string",
        ),
        Propagation(damping=0.4, tolerance=1e-4),
    )
    scores = np.zeros((num_hosts, 2))
    for host, trust, distrust, _ in collect_rows(result_df):
        scores[int(host)] = trust, distrust
    np.testing.assert_allclose(
        scores.T,
        [solve_pagerank(matrix, [0, 1]), solve_pagerank(matrix.T, [2])],
        atol=2e-4,
    )


def test_extracts_only_rendered_external_links(spark):
    html = (
        "<A HREF=//One.test><a href='/own'><a href='http://own.test/'><a data-href='//no.test'>"
        f"<!-- {build_links_html('hidden')} --><script>{build_links_html('scripted')}</script>{build_links_html('two', 'two')}"
    )
    result_df = extract_host_links(
        pages(spark, [(1, "http://own.test/", html), (2, None, html)])
    )
    assert_same_rows(result_df, [("own.test", "one.test"), ("own.test", "two.test")])


def test_query_classifies_every_page(spark, small_dir):
    actual = collect_rows(
        queries.url_verdicts(spark, small_dir).select("page_id", "verdict")
    )
    assert sorted(dict(actual)) == sorted(
        row["page_id"] for row in read_table_rows(small_dir, "pages")
    )
    assert {verdict for _, verdict in actual} == {ALLOW, BLOCK}


def test_empty_input_returns_no_verdicts(spark):
    assert collect_rows(classify_urls(pages(spark, []), [])) == []
