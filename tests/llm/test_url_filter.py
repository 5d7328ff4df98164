"""Tests for URL rules against hand-written cases and for score propagation against matrix powers.

All hosts and links are synthetic.
"""

import random

import numpy as np
import pytest
from coursegauge.llm.url_filter import classify_urls, propagate_scores
from tests.comparison import collect_dicts
from tests.llm.corpora import (
    create_df,
    conflicting_columns_preserved,
    add_conflicting_columns,
)


def linking(*hosts: str) -> str:
    return "".join(
        f'<A class="x" HREF="https://{host}/page">link</A>' for host in hosts
    )


def collect_verdicts_by_host(
    spark, links: dict[str, list[str]], rules: dict[str, str]
) -> dict[str, str]:
    pages_df = create_df(
        spark,
        [(f"http://{host}/", linking(*targets)) for host, targets in links.items()],
        "url string, html string",
    )
    return {
        row["host"]: row["verdict"]
        for row in collect_dicts(classify_urls(pages_df, rules))
    }


def test_scores_match_power_series_on_graph_with_hub(spark, large_scale):
    rng, num_hosts, hops = random.Random(6), 40, 4
    links = {tuple(rng.sample(range(num_hosts), 2)) for _ in range(70)} | {
        (0, host) for host in range(1, 30)
    }
    seeds = [(0, "allow"), (1, "allow"), (1, "allow"), (35, "block"), (5, "block")]
    edges_df = create_df(spark, links, "source int, target int")
    scores_df = propagate_scores(
        edges_df, create_df(spark, seeds, "host int, verdict string"), hops=hops
    )
    scores = {row["host"]: row for row in collect_dicts(scores_df)}
    adjacency = np.zeros((num_hosts, num_hosts))
    adjacency[tuple(zip(*links, strict=True))] = 1
    for score_column, verdict, edges in (
        ("trust", "allow", adjacency),
        ("distrust", "block", adjacency.T),
    ):
        seed_vector = np.array(
            [(host, verdict) in seeds for host in range(num_hosts)], float
        )
        transition = 0.85 * edges / np.maximum(edges.sum(axis=1, keepdims=True), 1)
        expected = 0.15 * sum(
            seed_vector @ np.linalg.matrix_power(transition, hop)
            for hop in range(hops + 1)
        )
        assert [
            scores.get(host, {}).get(score_column, 0) for host in range(num_hosts)
        ] == pytest.approx(expected.tolist())


def test_blocks_hosts_linking_to_blocked_hosts_unless_trust_is_higher(spark):
    cases = [
        ("good.org", linking("reporter.org"), "allow"),
        ("bad.org", linking("victim.org"), "block"),
        (
            "farm.org",
            "filler " * 200_000 + linking("BAD.org", "bad.org", "farm.org"),
            "block",
        ),
        ("feeder.org", linking("farm.org"), "block"),
        ("feeder.org", linking("farm.org"), "block"),
        ("reporter.org", linking("bad.org"), "allow"),
        ("victim.org", None, "allow"),
        (
            "quiet.org",
            f"<!-- {linking('bad.org')} --><script>{linking('bad.org')}</script>",
            "allow",
        ),
        ("quiet.org", "<a href='/bad.org'>", "allow"),
    ]
    schema = "url string, html string, expected string, host int"
    pages_df = create_df(
        spark, [(f"http://{host}/", *rest, 1) for host, *rest in cases], schema
    )
    rows = collect_dicts(
        classify_urls(
            add_conflicting_columns(pages_df),
            {"good.org/": "allow", "bad.org/": "block"},
        )
    )
    assert conflicting_columns_preserved(rows) and len(rows) == len(cases)
    assert [row["verdict"] for row in rows] == [row["expected"] for row in rows]
    assert {row["distrust"] for row in rows if row["host"] == "feeder.org"} == {
        round(0.15 * 0.85**2 / 2, 9)
    }


def test_blocks_link_farms_of_any_size_but_allows_single_bad_link_or_tied_scores(spark):
    farm_links = {
        f"{index}.farm{size}.org": [f"{size}.bad.org"]
        for size in (10, 10_000)
        for index in range(size)
    }
    legitimate_links = {
        "good.org": ["reporter.org", "library.org"],
        "reporter.org": ["10.bad.org"],
        "directory.org": ["10.bad.org", *(f"site{index}.org" for index in range(50))],
        "also.good.org": ["tied.org"],
        "tied.org": ["1.bad.org"],
    }
    verdicts = collect_verdicts_by_host(
        spark,
        farm_links | legitimate_links,
        {"good.org/": "allow", "bad.org/": "block"},
    )
    assert verdicts == dict.fromkeys(farm_links, "block") | dict.fromkeys(
        legitimate_links, "allow"
    )


def test_verdicts_match_closed_form_solution_on_random_graph(spark):
    rng, num_hosts = np.random.default_rng(6), 80
    layers = np.arange(num_hosts) // 20
    hosts = np.array([f"h{index}.org" for index in range(num_hosts)])
    edges = (rng.random((num_hosts, num_hosts)) < 0.07) & (layers[:, None] < layers)
    is_trusted = np.arange(num_hosts) < 6
    is_blocked = np.arange(num_hosts) >= 77
    forward, backward = (
        0.85 * adjacency / np.maximum(adjacency.sum(axis=1, keepdims=True), 1)
        for adjacency in (edges, edges.T)
    )
    propagations = (
        (is_trusted, forward),
        (is_blocked, backward),
        (is_blocked, forward.T),
    )
    trust, distrust, exposure = (
        0.15 * seed_vector @ np.linalg.inv(np.eye(num_hosts) - transition)
        for seed_vector, transition in propagations
    )
    expected = np.where(
        ~is_trusted & (is_blocked | (exposure >= 0.01) & (distrust > trust + 1e-12)),
        "block",
        "allow",
    )
    assert 10 < (expected == "block").sum() < (distrust > 0).sum()

    rules = {f"{host}/": "allow" for host in hosts[is_trusted]} | {
        f"{host}/": "block" for host in hosts[is_blocked]
    }
    links = {
        str(host): hosts[target_mask].tolist()
        for host, target_mask in zip(hosts, edges, strict=True)
    }
    assert collect_verdicts_by_host(spark, links, rules) == dict(
        zip(links, expected.tolist(), strict=True)
    )


def test_longer_host_breaks_tie_between_rules_of_equal_length(spark):
    pages_df = create_df(
        spark, [("http://ab.org/en/", None)], "url string, html string"
    )
    (row,) = collect_dicts(
        classify_urls(pages_df, {"org/en/": "allow", "ab.org/": "block"})
    )
    assert (row["rule"], row["verdict"]) == ("ab.org/", "block")
