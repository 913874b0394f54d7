import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from kithgraph.llm import queries
from kithgraph.llm.queries import URL_RULES
from kithgraph.llm.url_filter import (
    PropagationConfig,
    Rule,
    apply_rules,
    build_domain_links,
    extract_host_links,
    classify_urls,
    propagate_trust,
)
from tests.helpers import collect_by_key, make_df, collect_row_counts, read_table_rows
from tests.llm.samples import with_clashing_columns


def create_pages_df(spark, rows):
    """Create a pages DataFrame from (url, html) tuples. The URLs are made up for the tests."""
    rows_with_ids = [(page_id, *row) for page_id, row in enumerate(rows)]
    return with_clashing_columns(
        make_df(spark, "page_id bigint, url string, html string", rows_with_ids)
    )


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "https://WWW.Example.com/en/A?x=/y#z": (
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            "allow",
        ),
        "http://m.example.com/en/": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?to=http://a.net/es/": ("example.com", "", None, None),
        "x://net/fr/a\nb": ("net", "/fr/a\nb", "net/fr/", "block"),
        "http://É.net:80/es/": ("É.net:80", "/es/", None, None),
        "example.com/en/": ("", "", None, None),
        None: ("", "", None, None),
    }
    pages_df = create_pages_df(spark, [(url, None) for url in expected])
    assert collect_by_key(apply_rules(pages_df, URL_RULES)) == dict(
        enumerate(expected.values())
    )
    assert (
        apply_rules(pages_df, [Rule("allow", "com"), Rule("block", "com")])
        .first()
        .verdict
        == "block"
    )


def test_extracts_links_only_from_anchors_to_other_hosts(spark):
    html = """<A class=x HREF='//B.org/p'> <a href=http://c.org>c</a> <a href="/local"> <a href="https://a.org/">
        <img src="http://d.org/i"> <a data-href="http://e.org"> <a href="http://b.org?q">"""
    pages_df = create_pages_df(
        spark,
        [
            ("http://a.org/1", html),
            ("http://a.org/2", html),
            (None, html),
            ("http://f.org", None),
        ],
    )
    assert collect_row_counts(extract_host_links(pages_df)) == {
        ("a.org", "b.org"): 1,
        ("a.org", "c.org"): 1,
    }


def test_domain_links_are_bidirectional_and_stop_at_second_level_domain(spark):
    edge_case_hosts = [
        None,
        "",
        "localhost",
        "10.0.0.1",
        "[::1]:80",
        "a..b.org",
        "a." * 200 + "org",
        "b.org",
    ]
    hosts_df = make_df(
        spark,
        "host string",
        [
            (host,)
            for host in ["a.a.b.org", "a.a.b.org", "me@c.net.:80", *edge_case_hosts]
        ],
    )
    parent_links = [
        ("a.a.b.org", "a.b.org"),
        ("a.b.org", "b.org"),
        ("me@c.net.:80", "c.net"),
    ]
    assert collect_row_counts(build_domain_links(hosts_df)) == Counter(
        parent_links + [link[::-1] for link in parent_links]
    )


def solve_dense_trust_scores(
    links: list[tuple], seeds: dict, damping: float = 0.85
) -> dict[str, tuple[float, float]]:
    """Compute each host's trust and distrust scores by solving dense linear systems."""
    hosts = sorted({endpoint for link in links for endpoint in link[:2]} | seeds.keys())
    transitions = np.zeros((len(hosts), len(hosts)))
    identity = np.eye(len(hosts))
    for host, target, weight in links:
        transitions[hosts.index(host), hosts.index(target)] += weight
    transitions *= damping / np.maximum(transitions.sum(axis=1, keepdims=True), 1e-9)
    trust_seeds, distrust_seeds = np.array(
        [seeds.get(host, (0, 0)) for host in hosts], float
    ).T
    coefficients = identity - (1 - distrust_seeds)[:, None] * transitions
    return dict(
        zip(
            hosts,
            zip(
                np.linalg.solve(coefficients.T, trust_seeds),
                np.linalg.solve(coefficients, distrust_seeds),
            ),
        )
    )


def assert_matches_dense_solution(result_df, page_rows: list[tuple]) -> None:
    page_matches, flags_by_host, anchor_links = {}, defaultdict(list), set()
    for page_id, url, html in page_rows:
        host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
        host = host.lower()
        matched_rules = [
            rule
            for rule in URL_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        rule = max(
            matched_rules, key=lambda rule: len(rule.host + rule.path), default=None
        )
        page_matches[page_id] = host, path, rule
        flags_by_host[host].append(
            [bool(rule) and rule.verdict == verdict for verdict in ("allow", "block")]
        )
        anchor_links |= {
            (host, target, 1)
            for target in re.findall('<a href="http://(.*?)/', html)
            if target != host
        }
    domains = {
        name.split(".", depth)[-1]
        for name in [*flags_by_host, *(link[1] for link in anchor_links)]
        for depth in range(9)
    }
    parent_links = [
        (name, name.split(".", 1)[1]) for name in domains if name.count(".") > 1
    ]
    domain_links = [
        (*link, 0.25) for edge in parent_links for link in (edge, edge[::-1])
    ]
    scores = solve_dense_trust_scores(
        [*anchor_links, *domain_links],
        {host: np.mean(flags, axis=0) for host, flags in flags_by_host.items()},
    )

    actual = collect_by_key(result_df)
    assert actual.keys() == page_matches.keys()
    for page_id, (host, path, rule) in page_matches.items():
        trust, distrust = scores[host]
        verdict = (
            rule.verdict
            if rule
            else "block" if distrust > 0.5 * (1 + trust) else "allow"
        )
        assert actual[page_id][:4] == (
            host,
            path,
            rule and rule.host + rule.path,
            verdict,
        )
        assert actual[page_id][4:] == pytest.approx((trust, distrust), abs=1e-3)


def anchor(host: str) -> str:
    return f'<a href="http://{host}/">'


def test_scores_satisfy_pagerank_equations_on_graph_with_hub(spark, crowded):
    rng = random.Random(0)
    edges = {(rng.randrange(50), rng.randrange(50)) for _ in range(90)} | {
        (host, 0) for host in range(1, 50)
    }
    links = [(str(src), str(dst), rng.choice([1.0, 0.25])) for src, dst in edges]
    seeds = [
        ("3", 1.0, None),
        ("0", float("nan"), 1.0),
        ("0", -1.0, 1.0),
        ("7", 0.5, 0.5),
        (None, 1.0, 1.0),
    ]
    links_df = spark.createDataFrame(
        [*links, (None, "1", 1.0), ("1", "2", None)], ["host", "target", "weight"]
    )
    scores_df = propagate_trust(
        links_df,
        spark.createDataFrame(seeds, ["host", "trust", "distrust"]),
        PropagationConfig(damping=0.4),
    )
    actual = collect_by_key(scores_df)
    for host, expected in solve_dense_trust_scores(
        links, {"3": (1, 0), "0": (0, 1), "7": (0.5, 0.5)}, 0.4
    ).items():
        assert actual.get(host, (0, 0)) == pytest.approx(expected, abs=1e-3)


def test_link_farms_of_any_size_are_blocked_unless_trust_outweighs_distrust(spark):
    blocked = {
        "casino.org": anchor("victim.org"),
        "pills.org": "",
        "www.pills.org": None,
    }
    blocked |= {
        "shill.org": "x" * 500_000 + anchor("casino.org"),
        "shill.blogs.org": anchor("cdn.casino.org"),
    }
    blocked |= {
        f"farm{n}.org": anchor("pills.org") + anchor(f"farm{(n + 1) % 50}.org")
        for n in range(50)
    }
    allowed = {
        "victim.org": None,
        "news.org": anchor("review.org"),
        "review.org": anchor("pills.org"),
    }
    allowed |= {
        "portal.org": "".join(map(anchor, ["pills.org", "a.org", "b.org"])),
        "best-poker.org": None,
    }
    allowed |= {f"diary{n}.blogs.org": None for n in range(5)}
    allowed |= {"listed.org": None, "school.org": anchor("listed.org")}
    pages_df = create_pages_df(
        spark,
        [(f"http://{host}/", html) for host, html in (blocked | allowed).items()]
        + [(None, None)],
    )
    seeds = [
        ("casino.org", 0, 1),
        ("pills.org", 0, 1),
        ("news.org", 1, 0),
        ("listed.org", 0, 1),
        ("school.org", 20, 0),
    ]

    edge_case_df = pages_df.union(pages_df.filter("page_id = 0")).replace(
        1, None, "page_id"
    )
    classified_df = classify_urls(
        edge_case_df,
        URL_RULES,
        make_df(spark, "host string, trust bigint, distrust bigint", seeds),
    )
    expected = [(host, "block") for host in [*blocked, "casino.org"]] + [
        (host, "allow") for host in [*allowed, ""]
    ]
    assert collect_row_counts(classified_df.select("host", "verdict")) == Counter(
        expected
    )


def test_verdicts_with_anchor_and_domain_links_match_dense_solution(spark):
    rng = random.Random(1)
    domains = ["example.com", "shop.com", "example.net", "other.net", "x.org", "y.org"]
    hosts = [f"{rng.choice(['', 'www.'])}h{n}.{rng.choice(domains)}" for n in range(60)]
    urls = (
        f"http://{rng.choice(hosts)}/{rng.choice(['en', 'es', 'fr'])}/"
        for _ in range(150)
    )
    rows = [
        (url, "".join(map(anchor, rng.sample(hosts, rng.randrange(2))))) for url in urls
    ]
    classified_df = classify_urls(create_pages_df(spark, rows), URL_RULES)
    assert_matches_dense_solution(
        classified_df, [(page_id, *row) for page_id, row in enumerate(rows)]
    )
    assert {
        row.verdict for row in classified_df.filter("host LIKE '%.org'").collect()
    } == {"allow", "block"}


def test_empty_pages_and_rules_yield_no_verdicts(spark):
    assert classify_urls(create_pages_df(spark, []), []).collect() == []


def test_propagation_classifies_sample_pages_without_matching_rule(spark, sample_root):
    classified_df = queries.url_verdicts(spark, str(sample_root / "sf0.1"))
    assert_matches_dense_solution(
        classified_df, read_table_rows(sample_root / "sf0.1", "pages")
    )
    rows = classified_df.collect()
    assert {row.verdict for row in rows if row.rule is None} == {"allow", "block"}
    for host in {
        row.host for row in rows if row.rule is None and row.verdict == "block"
    }:
        assert np.mean([row.rule is not None for row in rows if row.host == host]) < 0.5
