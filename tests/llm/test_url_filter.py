"""Tests for URL filtering. All hosts and pages are synthetic."""

from random import Random

import numpy as np
import pytest

from tapewatch.llm.queries import URL_RULES
from tapewatch.llm.url_filter import (
    ALLOW,
    BLOCK,
    PropagationConfig,
    Rule,
    filter_urls,
    extract_host_links,
    compute_host_reputation,
)
from tests.comparing import values
from tests.llm.corpus import make_df, collect_sorted_rows, with_clashing_columns


def make_pages(spark, *rows: tuple[str | None, str | None]):
    return with_clashing_columns(
        make_df(
            spark,
            "page_id bigint, url string, html string",
            [(i, *row) for i, row in enumerate(rows)],
        )
    )


def make_page_with_links(host: str, *targets: str) -> tuple[str, str]:
    return f"https://{host}/", "".join(
        f'<a href="https://{target}/page">more</a>' for target in targets
    )


def test_longest_matching_rule_takes_precedence(spark):
    expected_by_url = {
        "http://shop.com/": ("shop.com", "/", "com/", ALLOW),
        "https://M.Example.COM/en/1?to=/x#y": (
            "m.example.com",
            "/en/1",
            "example.com/en/",
            BLOCK,
        ),
        "https://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        "https://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
        "https://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "x://net/fr/\nhttp://b/": ("net", "/fr/\nhttp://b/", "net/fr/", BLOCK),
        "https://É.com?q=/": ("É.com", "", None, ALLOW),
        "https://a.net:80/es/": ("a.net:80", "/es/", None, ALLOW),
        "example.com/en/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    pages_df = make_pages(spark, *[(url, None) for url in expected_by_url])
    verdicts_df = filter_urls(pages_df.union(pages_df), URL_RULES)
    expected_rows = [row for row in expected_by_url.values() for _ in range(2)]
    assert (
        values(verdicts_df, "host", "path", "rule", "verdict", by="page_id")
        == expected_rows
    )


def test_extracts_only_followable_external_links(spark):
    html = f"""<A class=x HREF = 'HTTP://One.test/a'><a href=//two.test><a href="https://one.test#again">
        <a href="/local//x"><a href="https://own.test/"><a rel="me nofollow" href="https://paid.test">
        <!-- <a href="https://hidden.test"> --><script>'<a href="https://code.test">'</script>
        <abbr href="https://no.test">{"filler " * 100_000}<a href="https://last.test">"""
    links_df = extract_host_links(
        make_pages(spark, ("https://own.test/", html), (None, html))
    )
    assert values(links_df, "source", "target") == [
        ("own.test", f"{name}.test") for name in ("last", "one", "two")
    ]


def test_distrust_propagates_backward_and_trust_forward(spark):
    pages_df = make_pages(
        spark,
        make_page_with_links("good.test", "vouched.test"),
        make_page_with_links("vouched.test", "spam.test"),
        make_page_with_links("spam.test", "victim.test"),
        *[make_page_with_links(f"farm{index}.test", "spam.test") for index in range(3)],
        make_page_with_links("feeder.test", "farm0.test"),
        make_page_with_links("victim.test"),
        make_page_with_links("stranger.test"),
    )
    host_list_df = make_df(
        spark,
        "host string, verdict string",
        [("spam.test", BLOCK), (None, BLOCK), ("victim.test", None)],
    )
    verdicts_df = filter_urls(pages_df, [Rule(ALLOW, "good.test")], host_list_df)
    blocked_hosts = values(verdicts_df.where(f"verdict = '{BLOCK}'"), "host")
    assert blocked_hosts == [
        "farm0.test",
        "farm1.test",
        "farm2.test",
        "feeder.test",
        "spam.test",
    ]


def test_scores_match_personalized_pagerank(spark, large_table_plans):
    rng, num_hosts, damping = Random(8), 40, 0.6
    links = {
        (rng.randrange(num_hosts), rng.choice([0, rng.randrange(num_hosts)]))
        for _ in range(110)
    }
    seeds = {"trust": [1, 2, 3], "distrust": [0, 3]}
    scores_df = compute_host_reputation(
        make_df(
            spark,
            "source string, target string",
            [tuple(map(str, link)) for link in links],
        ),
        make_df(
            spark,
            "host string, verdict string",
            [*zip("123", [ALLOW] * 3), *zip("03", [BLOCK] * 2)],
        ),
        PropagationConfig(damping, tolerance=1e-3),
    )
    scores_by_host = {int(row["host"]): row for row in collect_sorted_rows(scores_df)}

    adjacency = np.zeros((num_hosts, num_hosts))
    adjacency[tuple(zip(*links))] = 1
    for metric, edges in {"trust": adjacency, "distrust": adjacency.T}.items():
        restart = np.isin(np.arange(num_hosts), seeds[metric]).astype(float)
        edges = np.where(edges.any(axis=1, keepdims=True), edges, restart)
        transition_matrix = edges / edges.sum(axis=1, keepdims=True)
        expected = np.linalg.solve(
            np.eye(num_hosts) - damping * transition_matrix.T, (1 - damping) * restart
        )
        l1_error = sum(
            abs(scores_by_host.get(host, {metric: 0})[metric] - expected[host])
            for host in range(num_hosts)
        )
        assert l1_error <= 2e-3 * len(seeds[metric])


def test_empty_input_returns_no_rows(spark):
    assert filter_urls(make_pages(spark), []).isEmpty()


def test_rule_rejects_unknown_verdict():
    with pytest.raises(ValueError):
        Rule("maybe", "com")
