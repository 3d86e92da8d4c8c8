"""URL filtering with explicit allow/block rules, falling back to link-based host reputation.

Trust propagates forward along links from trusted hosts, as in TrustRank (Gyongyi et al., 2004).
Distrust propagates backward from blocked hosts, because linking to spam is a spam signal while being
linked from it is not (Krishnan and Raj, 2006). Both are personalised PageRank over the host graph.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    inline,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    translate,
    when,
)

from tapewatch.llm.steps import store
from tapewatch.plans.joins import join_summary, join_on_hash

ALLOW, BLOCK = "allow", "block"

_STEPS_PER_CHECK = 4
# Comments and scripts are matched only to skip them; the group captures an anchor tag's attributes.
_ANCHOR_PATTERN = r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|a(\s[^<>]*))"
_HREF_HOST_PATTERN = r"""(?i)\shref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s]+)"""
_NOFOLLOW_PATTERN = r"""(?i)\srel\s*=\s*(?:["'][^"']*)?\b(?:nofollow|sponsored|ugc)\b"""


@dataclass(frozen=True)
class Rule:
    """An allow/block rule matching a lowercase `host` (including subdomains) and a `path` prefix."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a rule must {ALLOW} or {BLOCK}, not {self.verdict!r}")

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class PropagationConfig:
    """Settings for reputation propagation and host blocking.

    `damping` is the probability of following a link. Iteration stops once the remaining iterations
    could add at most a `tolerance` fraction of the total score. Scores are normalised to sum to the
    number of seeds, so thresholds are independent of graph size. A host is blocked if its distrust is
    at least `min_distrust` and exceeds its trust.
    """

    damping: float = 0.85
    tolerance: float = 1e-3
    min_distrust: float = 0.01


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    seeds: DataFrame | None = None,
    config: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Assign a `verdict` to each row of `pages` (page_id, url, html) by rule, or else by host reputation.

    The longest matching rule applies, and block rules win ties. A host becomes a seed when rules give
    most of its pages the same verdict. `seeds` (host, verdict) supplies extra seeds, such as a blocklist.

    Returns `page_id`, `host`, `path`, the matched `rule` name or null, `verdict`, and the host's `trust`
    and `distrust`. A URL that is null or lacks ``://`` has an empty host and path. Hosts unreachable from
    any seed are allowed. Null HTML has no links, and HTML is never truncated. Each row gets its own
    verdict regardless of page_id, and other columns are ignored. Empty input returns no rows.
    """
    urls = pages.select(
        "page_id", url_host("url").alias("host"), url_path("url").alias("path")
    )
    urls = urls.select("*", inline(array(_match_longest_rule(rules))))
    majority_cases = " ".join(
        f"WHEN count_if(verdict = '{v}') * 2 > count(*) THEN '{v}'"
        for v in (ALLOW, BLOCK)
    )
    all_seeds = urls.groupBy("host").agg(expr(f"CASE {majority_cases} END AS verdict"))
    if seeds is not None:
        all_seeds = all_seeds.unionByName(seeds.select("host", "verdict"))
    scored = join_summary(
        urls,
        store(compute_host_reputation(extract_host_links(pages), all_seeds, config)),
        ["host"],
    )
    is_distrusted = (col("distrust") >= config.min_distrust) & (
        col("distrust") > col("trust")
    )
    host_verdict = when(is_distrusted, BLOCK).otherwise(ALLOW)
    return scored.fillna(0, ["trust", "distrust"]).withColumn(
        "verdict", coalesce("verdict", host_verdict)
    )


def url_host(url_col: str) -> Column:
    """Extract the host (after the first ``://``, up to ``/``, ``?`` or ``#``) and lowercase its ASCII letters."""
    return _ascii_lower(regexp_extract(coalesce(url_col, lit("")), "://([^/?#]*)", 1))


def url_path(url_col: str) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return regexp_extract(coalesce(url_col, lit("")), "://[^/?#]*([^?#]*)", 1)


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract distinct (`source`, `target`) host pairs, excluding self-links and nofollow/sponsored/ugc links."""
    anchors = regexp_extract_all("html", lit(_ANCHOR_PATTERN), 1)
    outbound_anchors = F.filter(
        anchors, lambda anchor: anchor.contains("//") & ~anchor.rlike(_NOFOLLOW_PATTERN)
    )
    links = pages.select(
        url_host("url").alias("source"), explode(outbound_anchors).alias("anchor")
    )
    links = links.select(
        "source",
        _ascii_lower(regexp_extract("anchor", _HREF_HOST_PATTERN, 1)).alias("target"),
    )
    return links.where("source <> '' AND target NOT IN ('', source)").distinct()


def compute_host_reputation(
    links: DataFrame, seeds: DataFrame, config: PropagationConfig = PropagationConfig()
) -> DataFrame:
    """Compute `trust` and `distrust` for each `host` reachable from `seeds` via distinct `links` (source, target).

    Both scores propagate in the same iterations, keyed by verdict. Each iteration is one join and one
    partial aggregation, so no single task collects all links of a high-degree host. Score that reaches
    a dangling node is redistributed to the seeds, which is equivalent to normalising the result.
    """
    edges = f"stack(2, '{ALLOW}', source, target, '{BLOCK}', target, source) AS (verdict, host, next)"
    edges = store(links.selectExpr(edges))
    edge_weights = edges.groupBy("verdict", "host").agg(
        (config.damping / count("*")).alias("share")
    )
    edges = store(
        join_summary(edges, edge_weights, ["verdict", "host"]), superseding=edges
    )
    seeds = seeds.where(col("verdict").isin(ALLOW, BLOCK) & (col("host") != "")).select(
        "verdict", "host"
    )
    seeds = store(seeds.distinct()).withColumn("score", lit(1.0))

    def sum_by_verdict(scores: DataFrame) -> dict[str, float]:
        return dict(scores.groupBy("verdict").agg(F.sum("score")).collect())

    scores = seeds
    seed_counts = totals = sum_by_verdict(seeds)
    decay = config.damping**_STEPS_PER_CHECK
    while True:
        next_scores = scores
        for _ in range(_STEPS_PER_CHECK):
            contribs = join_on_hash(edges, next_scores, ["verdict", "host"])
            contribs = contribs.selectExpr(
                "verdict", "next AS host", "score * share AS score"
            )
            next_scores = (
                contribs.unionByName(seeds)
                .groupBy("verdict", "host")
                .agg(F.sum("score").alias("score"))
            )
        scores = store(next_scores, superseding=scores)
        prev_totals, totals = totals, sum_by_verdict(scores)
        # Each further outer iteration adds at most `decay` times the previous increase.
        error_bounds = [
            (1 - prev_totals[verdict] / total) * decay / (1 - decay)
            for verdict, total in totals.items()
        ]
        if max(error_bounds, default=0) <= config.tolerance:
            break

    def normalise_score(verdict: str) -> Column:
        scale = seed_counts.get(verdict, 0) / totals.get(verdict, 1)
        return F.sum(
            when(col("verdict") == verdict, col("score") * scale).otherwise(0.0)
        )

    return scores.groupBy("host").agg(
        normalise_score(ALLOW).alias("trust"), normalise_score(BLOCK).alias("distrust")
    )


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    """Return the `rule` and `verdict` of the longest match on `host` and `path`, both null if none matches."""

    def build_result(name: str | None, verdict: str | None) -> Column:
        return struct(
            lit(name).cast("string").alias("rule"),
            lit(verdict).cast("string").alias("verdict"),
        )

    dotted_host = concat(lit("."), "host")
    matches = [
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            build_result(rule.name, rule.verdict),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK)
        )
    ]
    return coalesce(*matches, build_result(None, None))


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
