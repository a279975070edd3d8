"""URL filtering using allow/block rules and link-based host reputation.

Trust propagates from trusted hosts along links as personalised PageRank. Distrust propagates from
blocked hosts along reversed links, so a host is penalised for its outbound links, not its inbound
ones. Everything uses the DataFrame API, so processing stays in the JVM.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    expr,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    translate,
    when,
)

from fareweather.frames import extend, materialize, named, union_all
from fareweather.llm.hot_keys import look_up, with_group_totals

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_UNRENDERED = r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z))"
_LINKED_HOST = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*+=\s*+["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class Propagation:
    """Settings for reputation propagation and the blocking threshold.

    Each seed starts with mass 1. Each iteration multiplies the mass a host received by ``damping``
    and splits it evenly among its neighbours. Iteration stops once the total residual mass is at
    most ``tolerance``. The error per host is then at most tolerance * damping / (1 - damping),
    regardless of the number of seeds.

    Distrust is split across a host's inbound links, so a large link farm dilutes it. Exposure is
    not diluted: it is the probability that a random walk from a host reaches a blocked seed,
    continuing with probability ``damping`` at each step. A host is blocked if its distrust or
    exposure reaches ``threshold``, unless its trust is positive and at least equal to its distrust.
    """

    damping: float = 0.85
    tolerance: float = 1e-3
    threshold: float = 0.1

    def __post_init__(self) -> None:
        if not (0 <= self.damping < 1 and self.tolerance > 0):
            raise ValueError("Damping must be in [0, 1) and the tolerance above 0")


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    seeds: DataFrame | None = None,
    propagation: Propagation = Propagation(),
) -> DataFrame:
    """Return page_id, host, path, rule, verdict, trust and distrust for (page_id, url, html).

    The longest matching rule applies, and block rules win ties. If no rule matches, the verdict
    falls back to host reputation. ``seeds`` has columns (host, verdict). By default, a host is a
    seed if the rules give more than half of its pages the same verdict.

    A null URL, or one without ``://``, has an empty host and path and is allowed, like any unknown
    host. Null HTML has no links, and long HTML is not truncated. Duplicate rows and null ids are
    preserved, other columns are ignored, and empty input returns an empty result.
    """
    rule_results = _apply_rules(pages, rules)
    if seeds is None:
        verdict_counts = (
            rule_results.filter("host != ''").groupBy("host", "verdict").count()
        )
        verdict_shares = extend(
            verdict_counts, share="count / sum(count) OVER (PARTITION BY host)"
        )
        seeds = verdict_shares.filter("share > 0.5")
    reputation = materialize(
        compute_host_reputation(extract_host_links(pages), seeds, propagation)
    )
    return look_up(
        rule_results, reputation, reputation.count(), "host", "page_id, path"
    ).select(
        "page_id",
        "host",
        "path",
        "rule",
        *named(
            verdict=f"coalesce(verdict, if(blocked, '{BLOCK}', '{ALLOW}'))",
            trust="coalesce(trust, 0)",
            distrust="coalesce(distrust, 0)",
        ),
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return distinct (source, target) links between hosts, excluding self-links."""
    visible_html = regexp_replace("html", _UNRENDERED, "")
    targets = explode(
        array_distinct(regexp_extract_all(visible_html, lit(_LINKED_HOST)))
    )
    links = pages.filter(col("html").contains("//")).select(
        _ascii_lower(_extract_url_part(1)).alias("source"), targets.alias("target")
    )
    links = links.withColumn("target", _ascii_lower(col("target")))
    return links.filter("source != '' AND source != target").distinct()


def compute_host_reputation(
    links: DataFrame, seeds: DataFrame, propagation: Propagation = Propagation()
) -> DataFrame:
    """Return host, trust, distrust and blocked for hosts reached from the (host, verdict) seeds.

    ``links`` must contain distinct (source, target) rows.
    """
    links = materialize(links.select("source", "target"))
    seeds = materialize(seeds.select("host", "verdict").dropna().distinct())
    reversed_links = links.select(named(source="target", target="source"))
    trust = _compute_personalised_pagerank(
        links, seeds.filter(f"verdict = '{ALLOW}'"), propagation
    )
    blocked_seeds = seeds.filter(f"verdict = '{BLOCK}'")
    mass_by_kind = {
        "trust": trust,
        "distrust": _compute_personalised_pagerank(
            reversed_links, blocked_seeds, propagation
        ),
        "exposure": _compute_hitting_probability(
            reversed_links, blocked_seeds, propagation
        ),
    }
    stacked = union_all(
        extend(df, kind=f"'{kind}'") for kind, df in mass_by_kind.items()
    )
    # Round so that floating-point summation order cannot affect ties.
    agg_exprs = {
        kind: f"round(sum(if(kind = '{kind}', mass, 0)), 12)" for kind in mass_by_kind
    }
    totals = stacked.groupBy("host").agg(*named(**agg_exprs))
    is_suspect = f"greatest(distrust, exposure) >= {propagation.threshold}"
    is_untrusted = "distrust > trust OR trust = 0 AND exposure > 0"
    return extend(totals, blocked=f"{is_suspect} AND ({is_untrusted})").drop("exposure")


def _compute_personalised_pagerank(
    links: DataFrame, seeds: DataFrame, propagation: Propagation
) -> DataFrame:
    """Return (host, mass) rows that sum to personalised PageRank, up to a constant factor.

    Mass that reaches a dangling node is not redistributed. The number of iterations is at most
    logarithmic in the number of seeds.
    """
    edges = with_group_totals(links, ["source"], "target", degree="count(*)")
    return _propagate_mass(edges, seeds, propagation, "sum(mass)")


def _compute_hitting_probability(
    reversed_links: DataFrame, seeds: DataFrame, propagation: Propagation
) -> DataFrame:
    """Return (host, mass) rows that sum to each host's random-walk probability of hitting a seed.

    Each host averages over the hosts it links to, and a walk stops at its first seed. The maximum
    mass therefore decreases with each iteration and bounds the remaining error for any host.
    """
    edges = with_group_totals(reversed_links, ["target"], "source", degree="count(*)")
    seed_flags = seeds.select(named(target="host", is_seed="true"))
    edges = look_up(edges, seed_flags, seed_flags.count(), "target", "source").filter(
        "is_seed IS NULL"
    )
    return _propagate_mass(edges.drop("is_seed"), seeds, propagation, "max(mass)")


def _propagate_mass(
    edges: DataFrame, seeds: DataFrame, propagation: Propagation, residual_expr: str
) -> DataFrame:
    """Propagate mass along (source, target, degree) until ``residual_expr`` is within tolerance.

    Each iteration propagates only the previous iteration's mass and is checkpointed.
    """
    edges = materialize(edges)
    deltas = [seeds.select("host", lit(1.0).alias("mass"))]
    while True:
        frontier_size, residual = (
            deltas[-1].selectExpr("count(*)", f"coalesce({residual_expr}, 0)").first()
        )
        if residual <= propagation.tolerance:
            return union_all(deltas)
        frontier = deltas[-1].withColumnRenamed("host", "source")
        contributions = look_up(
            edges, frontier, frontier_size, "source", "target", "inner"
        )
        incoming_mass = expr(f"sum({propagation.damping}D * mass / degree) AS mass")
        deltas.append(
            materialize(
                contributions.groupBy(col("target").alias("host")).agg(incoming_mass)
            )
        )


def _apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return page_id, host, path, and the name and verdict of the longest matching rule, if any."""
    host = _ascii_lower(_extract_url_part(1)).alias("host")
    path = _extract_url_part(2).alias("path")
    match_exprs = [lit(None).cast("struct<rule: string, verdict: string>")]
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), r.verdict == BLOCK)):
        if rule.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A rule must {ALLOW} or {BLOCK}, not {rule.verdict!r}")
        host_matches = concat(lit("."), "host").endswith(f".{rule.host.lower()}")
        rule_struct = struct(
            lit(rule.host + rule.path).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        match_exprs.insert(
            0, when(host_matches & col("path").startswith(rule.path), rule_struct)
        )
    rule_results = pages.select("page_id", host, path).withColumn(
        "best", coalesce(*match_exprs)
    )
    return rule_results.select("page_id", "host", "path", "best.*")


def _extract_url_part(group_index: int) -> Column:
    return coalesce(regexp_extract("url", _HOST_AND_PATH, group_index), lit(""))


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
