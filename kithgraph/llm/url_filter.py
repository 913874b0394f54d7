"""Classify URLs by rules, falling back to host reputation from the link graph when no rule matches.

Hosts are connected by the anchors in their pages and, with a lower weight, to their parent domains, which
connects sibling hosts. Trust is PageRank personalised to the trusted hosts (Gyöngyi et al., "Combating
web spam with TrustRank", 2004). Distrust propagates backwards from the blocked hosts and measures how much of
a host's own personalised PageRank ends up on them (Andersen et al., "Local computation of PageRank
contributions", 2007). It is therefore not diluted by the number of hosts that link to the same spam.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithgraph.functions.evaluation import evaluate_once
from kithgraph.llm.frames import ascii_lower
from kithgraph.plans.loops import STEPS_PER_CHECKPOINT, clone_session_without_aqe
from kithgraph.plans.scratch import LoopState, materialize
from kithgraph.plans.sizing import estimate_size_bytes
from kithgraph.plans.skew import HotKeys, skew_join

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINK_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
)
# Captures a domain name of two or more labels with a non-numeric TLD, excluding userinfo, trailing dot and port.
_DOMAIN_NAME_PATTERN = r"^(?:[^@]*@)?((?:[^.:@]+\.)+[^.:@\d][^.:@]*)\.?(?::\d*)?$"
_MAX_DOMAIN_NAME_LENGTH = 253


class Rule(NamedTuple):
    """Matches URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class PropagationConfig:
    """Parameters for the random walk over the host graph, and the threshold for blocking a host.

    A walk terminates at a blocked page, so spam can neither propagate trust nor accumulate it in a cycle.
    Otherwise it continues with probability `damping` along an edge chosen by weight: 1 for an anchor, and
    `domain_weight` between a host and its parent. A host's trust is its expected number of visits by walks
    from the trusted seeds, one walk per unit of seed weight. Its distrust is the probability that a walk from
    it reaches a blocked page. A host is blocked if distrust / (1 + trust) exceeds `threshold`. Iteration
    stops once a step increases no score by more than `tolerance`.
    """

    damping: float = 0.85
    tolerance: float = 1e-4
    threshold: float = 0.5
    domain_weight: float = 0.25

    def __post_init__(self):
        if not 0 <= self.damping < 1 or self.tolerance <= 0 or self.domain_weight < 0:
            raise ValueError(
                "damping must be from 0 up to 1, tolerance positive, and domain_weight not negative"
            )


def _extract_url_part(group: int) -> Column:
    return F.regexp_extract(F.coalesce("url", F.lit("")), _URL_PATTERN, group)


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return (page_id, host, path, rule, verdict) using the longest matching rule, or null rule and verdict if none.

    Block rules win ties on length. The rules compile to a single expression, so limit them to a few
    hundred and pass long host lists as seeds instead.
    """
    host, path = F.col("host"), F.col("path")
    outcomes = []
    for rule in sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
    ):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        outcomes.append(F.when(is_match, F.lit([rule.host + rule.path, rule.verdict])))
    outcome = F.coalesce(*outcomes, F.lit(None).cast("array<string>"))
    parsed = pages.select(
        "page_id",
        evaluate_once(ascii_lower(_extract_url_part(1))).alias("host"),
        _extract_url_part(2).alias("path"),
    )
    return parsed.withColumns({"rule": outcome[0], "verdict": outcome[1]})


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return the distinct (host, target) pairs where a page's `html` has an anchor to another host."""
    targets = F.explode(
        F.array_distinct(F.regexp_extract_all("html", F.lit(_LINK_PATTERN), 1))
    )
    anchors = pages.select(_extract_url_part(1).alias("host"), targets.alias("target"))
    links = anchors.select(
        *(ascii_lower(F.col(name)).alias(name) for name in anchors.columns)
    )
    return links.distinct().filter("host <> '' AND host <> target")


def build_domain_links(hosts: DataFrame) -> DataFrame:
    """Return distinct bidirectional (host, target) edges along each host's chain of parent domains, down to two labels.

    IP addresses and overlong names get no edges. A two-label public suffix is treated as a parent, so it
    propagates the mean score of all its hosts.
    """
    domains = hosts.filter(f"length(host) <= {_MAX_DOMAIN_NAME_LENGTH}").distinct()
    domains = domains.withColumn(
        "name", F.regexp_extract("host", _DOMAIN_NAME_PATTERN, 1)
    ).filter("name <> ''")
    parents_sql = r"transform(sequence(size(split(name, '\\.')), 2), labels -> substring_index(name, '.', -labels))"
    domain_chains = domains.selectExpr(
        f"array_distinct(array(host) || {parents_sql}) AS line"
    )
    parent_edges = domain_chains.selectExpr(
        "inline(arrays_zip(line, slice(line, 2, size(line)))) AS (child, parent)"
    ).dropna()
    return parent_edges.distinct().selectExpr(
        "stack(2, child, parent, parent, child) AS (host, target)"
    )


def build_host_graph(
    pages: DataFrame, seeds: DataFrame, domain_weight: float
) -> DataFrame:
    """Return (host, target, weight) edges: anchor links, plus domain links for every page host, link target and seed."""
    anchor_links = materialize(extract_host_links(pages))
    hosts = pages.select(ascii_lower(_extract_url_part(1)).alias("host")).union(
        anchor_links.select("target")
    )
    domain_links = build_domain_links(hosts.union(seeds.select("host"))).withColumn(
        "weight", F.lit(domain_weight)
    )
    return anchor_links.withColumn("weight", F.lit(1.0)).union(domain_links)


def seeds_from_rules(rule_results: DataFrame) -> DataFrame:
    """Return (host, trust, distrust): the fractions of each host's pages that the rules allow and block."""
    fractions = (
        F.avg(F.col("verdict").eqNullSafe(verdict).cast("double"))
        for verdict in (ALLOW, BLOCK)
    )
    return (
        rule_results.filter("host <> ''")
        .groupBy("host")
        .agg(*fractions)
        .toDF("host", "trust", "distrust")
    )


def _sanitize_weight_sql(column: str) -> str:
    return f"if({column} > 0 AND {column} < double('inf'), double({column}), 0D)"


def _build_propagation_edges(
    links: DataFrame, seeds: DataFrame, damping: float
) -> DataFrame:
    """Return (node, receiver, share) edges for a graph with a trust node `+host` and a distrust node `-host` per host."""
    links = materialize(
        links.dropna(subset=["host", "target"]).filter(
            f"{_sanitize_weight_sql('weight')} > 0"
        )
    )
    outgoing_weights = (
        links.groupBy("host")
        .agg(F.sum("weight").alias("exits"))
        .join(seeds, "host", "left")
    )
    transition_prob_sql = (
        f"{damping}D * (1 - coalesce(distrust, 0D)) * weight / exits AS chance"
    )
    edges_sql = "stack(2, '+' || host, '+' || target, chance, '-' || target, '-' || host, chance) AS (node, receiver, share)"
    return (
        skew_join(links, materialize(outgoing_weights), ["host"])
        .selectExpr("host", "target", transition_prob_sql)
        .selectExpr(edges_sql)
    )


def propagate_trust(
    links: DataFrame, seeds: DataFrame, config: PropagationConfig = PropagationConfig()
) -> DataFrame:
    """Return (host, trust, distrust) for every host reachable from the seeds via `links` (host, target, weight).

    Seeds are (host, trust, distrust), where trust is a weight and distrust is the host's blocked fraction. Duplicate
    seeds are summed, with distrust capped at 1, and values that are not positive and finite count as 0. Both scores
    propagate in the same loop. Edges of hot hosts are salted across tasks and shuffled only once every few steps.
    """
    seed_aggs = F.expr(f"sum({_sanitize_weight_sql('trust')}) AS trust"), F.expr(
        f"least(sum({_sanitize_weight_sql('distrust')}), 1D) AS distrust"
    )
    seeds = materialize(seeds.filter("host <> ''").groupBy("host").agg(*seed_aggs))
    edges = materialize(_build_propagation_edges(links, seeds, config.damping))
    hot_keys = HotKeys.find(edges, ["node"])
    session = clone_session_without_aqe(edges.sparkSession, estimate_size_bytes(edges))
    seed_scores = seeds.selectExpr(
        "stack(2, '+' || host, trust, '-' || host, distrust) AS (node, score)"
    ).filter("score > 0")

    def propagate_once(scores: DataFrame) -> DataFrame:
        if hot_keys:
            joined = hot_keys.replicate(scores, ["node"], "lane").join(
                hot_keys.scatter(edges, ["node"], "lane"), ["node", "lane"]
            )
        else:
            joined = scores.join(edges, "node")
        contributions = joined.selectExpr(
            "receiver AS node", "share * score AS score", "share * gain AS gain"
        )
        return (
            contributions.union(seed_scores.selectExpr("*", "0D"))
            .groupBy("node")
            .sum()
            .toDF(*contributions.columns)
        )

    state, scores = LoopState(seed_scores, session=session), seed_scores.withColumn(
        "gain", F.col("score")
    )
    while (
        state.advance(scores, gain="coalesce(max(gain), 0D)")["gain"] > config.tolerance
    ):
        scores = state.rows
        for _ in range(STEPS_PER_CHECKPOINT):
            scores = propagate_once(scores)
    return state.rows.groupBy(F.expr("substring(node, 2) AS host")).agg(
        F.expr("sum(if(startswith(node, '+'), score, 0D)) AS trust"),
        F.expr("sum(if(startswith(node, '-'), score, 0D)) AS distrust"),
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    seeds: DataFrame | None = None,
    config: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Return (page_id, host, path, rule, verdict, trust, distrust) for each (page_id, url, html) row.

    The verdict comes from the matching rule, or otherwise solely from the host's propagated scores. Seeds
    default to `seeds_from_rules`. A URL that is null or lacks `://` gets an empty host and path and is allowed,
    like any host unreachable from the seeds. Null HTML has no links, and long HTML is not truncated. All
    rows are kept, including duplicates, and other columns are ignored. Empty input gives empty output.
    """
    rule_results = apply_rules(pages, rules)
    seeds = materialize(seeds_from_rules(rule_results) if seeds is None else seeds)
    host_scores = materialize(
        propagate_trust(
            build_host_graph(pages, seeds, config.domain_weight), seeds, config
        )
    )
    scored = skew_join(rule_results, host_scores, ["host"], "left").fillna(
        0.0, ["trust", "distrust"]
    )
    host_verdict = F.when(
        F.expr("distrust / (1 + trust)") > config.threshold, BLOCK
    ).otherwise(ALLOW)
    return scored.withColumn("verdict", F.coalesce("verdict", host_verdict)).select(
        *rule_results.columns, "trust", "distrust"
    )
