"""Tests for URL classification by rules and link scores. All hosts are made up."""

import random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from coppice.llm import defaults, link_graph, queries
from coppice.llm.link_graph import propagate_trust
from coppice.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from tests.llm.support import bag, sample_rows, table
from tests.support import frame


def make_pages_df(spark, rows):
    return table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


def test_longest_matching_rule_takes_precedence(spark):
    rules = [UrlRule.parse(ALLOW, "org/"), UrlRule.parse(BLOCK, "example.org/es/")]
    rules += [UrlRule(ALLOW, "tie.test"), UrlRule(BLOCK, "tie.test")]
    expected = {
        "HTTP://A.Example.ORG/es/1?x=/y#z": (
            "a.example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
        "http://example.org?/es/": ("example.org", "", None, ALLOW),
        "x://É.test/\n://b": ("É.test", "/\n://b", None, ALLOW),
        "http://tie.test#top": ("tie.test", "", "tie.test", BLOCK),
        "example.org/es/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    rows = [(page_id, url, None) for url in expected for page_id in (None, 1, 1)]
    classified_df = classify_urls(make_pages_df(spark, rows), rules).drop(
        "trust", "distrust"
    )
    assert bag(classified_df) == bag(
        (page_id, *expected[url]) for page_id, url, _ in rows
    )


@pytest.mark.usefixtures("either_size")
def test_distrust_propagates_to_link_sources_but_not_targets(spark):
    html_by_host = {
        "good.test": "<a href='https://vouched.test/'>",
        "vouched.test": "<a href=//farm.test>",
        "farm.test": '<A class="x" HREF = "HTTP://Uncrawled.Bad.test/x">' * 3,
        "second.test": '<a href="//farm.test?x">' + "<a " * 50_000,
        "bad.test": '<a href="http://victim.test">',
        "victim.test": '<!-- <a href="http://bad.test"> --><a href="/bad.test"><a data-href="//x">',
    }
    rows = [
        (i, f"http://{host}/", body)
        for i, (host, body) in enumerate(html_by_host.items())
    ]
    rules = [UrlRule(ALLOW, "good.test"), UrlRule(BLOCK, "bad.test")]
    classified = classify_urls(
        make_pages_df(spark, rows + rows[-1:] * 100), rules
    ).collect()
    assert len(classified) == 106
    assert {row.host for row in classified if row.verdict == BLOCK} == {
        "bad.test",
        "farm.test",
        "second.test",
    }


def test_blocked_host_matching_ignores_port_userinfo_and_trailing_dot(spark):
    links = ["bad.test:8080", "good.test@bad.test", "BAD.test.", "bad.test@good.test"]
    rows = [
        (i, f"http://{i}.test/", f'<a href="//{host}/">')
        for i, host in enumerate(links)
    ]
    rows += [(4, "http://0.test:81/", None)]
    classified = classify_urls(
        make_pages_df(spark, rows), [UrlRule(BLOCK, "bad.test")]
    ).collect()
    blocked_hosts = {row.host for row in classified if row.verdict == BLOCK}
    assert blocked_hosts == {"0.test", "1.test", "2.test", "0.test:81"}


@pytest.mark.usefixtures("either_size")
def test_host_list_seeds_graph_and_is_overridden_by_rules(spark):
    entries = [("Bad.test", BLOCK), ("bad.test", ALLOW), ("fine.bad.test", ALLOW)] * 2
    entries += [
        (None, BLOCK),
        ("", BLOCK),
        ("other.test", None),
        ("other.test", "maybe"),
    ]
    host_list_df = table(spark, entries, host=pa.string(), verdict=pa.string())
    link = '<a href="http://uncrawled.bad.test">'
    expected = {
        ("http://bad.test/", None): BLOCK,
        ("http://bad.test/open/1", None): ALLOW,
        (f"http://{'x.' * 20_000}bad.test/", None): BLOCK,
        ("http://www.fine.bad.test/", link): ALLOW,
        ("http://farm.test/", link): BLOCK,
        ("http://notbad.test/", None): ALLOW,
        ("http://other.test/", None): ALLOW,
        (None, link): ALLOW,
        **{(f"http://{i}.bad.test/", None): BLOCK for i in range(100)},
    }
    pages_df = make_pages_df(spark, [(i, *page) for i, page in enumerate(expected)])
    classified_df = classify_urls(
        pages_df, [UrlRule.parse(ALLOW, "bad.test/open/")], host_list=host_list_df
    )
    assert bag(classified_df.select("page_id", "verdict")) == bag(
        enumerate(expected.values())
    )


@pytest.mark.usefixtures("either_size")
def test_scores_solve_the_pagerank_equations(spark, monkeypatch):
    monkeypatch.setattr(link_graph, "_LINKS_PER_CHUNK", 2)
    rng = random.Random(18)
    num_hosts = 30
    damping = 0.5
    links = {tuple(rng.sample(range(num_hosts), 2)) for _ in range(70)}
    seeds = np.zeros((num_hosts, 2))
    seeds[[0, 1, 2, 2], [0, 0, 0, 1]] = 1, 0.5, 0.25, 0.75
    seed_rows = zip(range(num_hosts), *seeds.T.tolist())
    seeds_df = frame(spark, seed_rows, "host int, trust double, distrust double")
    scores_df = propagate_trust(
        frame(spark, links, "source int, target int"), seeds_df, damping
    )
    actual = np.zeros((num_hosts, 2))
    for host, *host_scores in scores_df.collect():
        actual[host] = host_scores

    adjacency = np.zeros((num_hosts, num_hosts))
    adjacency[tuple(zip(*links))] = 1
    for score_idx, edges in enumerate((adjacency, adjacency.T)):
        transition = edges / edges.sum(axis=1, keepdims=True).clip(1)
        expected = np.linalg.solve(
            np.eye(num_hosts) - damping * transition.T,
            (1 - damping) * seeds[:, score_idx],
        )
        assert actual[:, score_idx] == pytest.approx(expected, abs=3e-4)


def test_extrapolation_accelerates_convergence_on_cyclic_graph(spark):
    links = [
        (source, target)
        for source in range(5)
        for target in range(5)
        if source != target
    ]
    seeds_df = frame(spark, [(0, 1.0, 0.0)], "host int, trust double, distrust double")
    with patch.object(link_graph, "_credit", wraps=link_graph._credit) as credit_spy:
        scores_df = propagate_trust(
            frame(spark, links, "source int, target int"), seeds_df, 0.99, 1e-7
        )
    # Without extrapolation, convergence takes about a thousand iterations.
    assert credit_spy.call_count < 30
    non_seed_trust = 0.99 / (4 + 0.99)
    trust = [row.trust for row in sorted(scores_df.collect())]
    assert trust == pytest.approx(
        [1 - 4 * non_seed_trust] + [non_seed_trust] * 4, abs=1e-5
    )


def test_distrust_propagates_through_high_degree_host(spark):
    farm_hosts = [f"farm{i}.test" for i in range(2000)]
    damping = 0.85
    html_by_host = {
        "bad.test": None,
        **dict.fromkeys(farm_hosts, '<a href="//bad.test">'),
    }
    html_by_host["portal.test"] = "".join(
        f'<a href="//{farm_host}">' for farm_host in farm_hosts
    )
    rows = [
        (i, f"http://{host}/", body)
        for i, (host, body) in enumerate(html_by_host.items())
    ]
    classified = classify_urls(
        make_pages_df(spark, rows), [UrlRule(BLOCK, "bad.test")]
    ).collect()

    expected = dict.fromkeys(farm_hosts, (1 - damping) * damping / len(farm_hosts))
    expected |= {"bad.test": 1 - damping, "portal.test": (1 - damping) * damping**2}
    assert {row.host: row.distrust for row in classified} == pytest.approx(expected)
    assert {row.host for row in classified if row.verdict == BLOCK} == {
        "bad.test",
        "portal.test",
    }


def test_empty_input_returns_no_verdicts(spark):
    assert classify_urls(make_pages_df(spark, []), []).collect() == []
    host_list_df = table(spark, [], host=pa.string(), verdict=pa.string())
    assert (
        classify_urls(make_pages_df(spark, []), [], host_list=host_list_df).collect()
        == []
    )


def test_sample_page_verdicts_match_rules_and_link_scores(spark, sample_dir):
    rules = dict.fromkeys(defaults.ALLOWED_URLS, ALLOW)
    rules |= dict.fromkeys(defaults.BLOCKED_URLS, BLOCK)
    urls = dict(sample_rows(sample_dir, "pages", "page_id", "url"))
    classified = queries.url_verdicts(spark, sample_dir).collect()
    assert sorted(row.page_id for row in classified) == sorted(urls)
    for row in classified:
        matching_rules = (
            pattern for pattern in rules if f".{pattern}" in urls[row.page_id]
        )
        rule = max(matching_rules, key=len, default=None)
        link_verdict = (
            BLOCK if row.distrust > row.trust and row.distrust >= 0.01 else ALLOW
        )
        assert (row.rule, row.verdict) == (rule, rules.get(rule, link_verdict))
