"""Allow or block web pages by URL rules, falling back to host link scores if no rule matches."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    concat,
    explode,
    expr,
    get,
    lit,
    max_by,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    when,
    zeroifnull,
)

from coppice.llm.documents import ascii_lower
from coppice.llm.link_graph import propagate_trust
from coppice.operators.frames import literal_structs, materialize
from coppice.operators.joins import lookup_join, anti_join

ALLOW = "allow"
BLOCK = "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_USER_OR_PORT = r"(?s)^.*@|\.?(?::[0-9]*+)?\z"
# HTML comments also match, with an empty capture group, so that links inside them are skipped.
_LINKED_HOST = (
    r"(?is)<(?:!--.*?(?:-->|\z)"
    r"""|a\s(?:[^<>]*?\s)?href\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s<>]+))"""
)


@dataclass(frozen=True)
class UrlRule:
    """A rule matching pages on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK) or not self.host:
            raise ValueError(
                f"a rule needs a host and the verdict {ALLOW} or {BLOCK}: {self}"
            )

    @classmethod
    def parse(cls, verdict: str, text: str) -> Self:
        """The rule for a host and path that are written like ``example.org/es/``."""
        host, slash, rest = text.partition("/")
        return cls(verdict, host, slash + rest)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    min_distrust: float = 0.01,
    damping: float = 0.85,
    tolerance: float = 1e-4,
    host_list: DataFrame | None = None,
) -> DataFrame:
    """Classify every row of ``pages`` (``page_id``, ``url``, ``html``) as allowed or blocked.

    The longest matching rule applies, and block rules take precedence in a tie. The rules also seed
    ``link_graph.propagate_trust``: a host's initial trust and distrust are the fractions of its
    pages that they allow and block. A host that appears only as a link target is seeded from its
    root path. A page with no matching rule is blocked if its host's distrust is at least
    ``min_distrust`` and exceeds its trust. Hosts in the graph are normalised by removing any user
    name, port and trailing dot.

    ``host_list`` (``host``, ``verdict``) supports allowlists and blocklists of any size. Entries
    also match subdomains. The longest match applies, and block takes precedence if a host has
    conflicting entries. A matching entry seeds the host with full weight and sets the verdict for
    pages that match no rule. Entries with a missing host or an unknown verdict are ignored.

    Returns ``page_id``, ``host``, ``path``, the ``rule`` or null, ``verdict``, and the host's
    ``trust`` and ``distrust``. A URL that is null or lacks ``://`` has an empty host and path, is
    excluded from the graph, and is allowed. Null HTML has no links. Rows are classified
    individually, so null and duplicate ids are preserved. Other columns are ignored.
    """
    url = coalesce("url", lit(""))
    parsed_pages = pages.select(
        "page_id",
        "html",
        ascii_lower(regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
    ).withColumn("site", _normalize_host("host"))
    pages_with_rule = parsed_pages.drop("html").withColumn(
        "fitting", _longest_matching_rule(rules)
    )
    edges = materialize(_build_host_edges(parsed_pages)).frame
    seeds = _build_seeds(pages_with_rule, edges, rules)
    if host_list is None:
        scores = propagate_trust(edges, seeds, damping, tolerance)
        scores = scores.withColumn("listed", lit(None).cast("string"))
    else:
        seeds = _apply_host_list(seeds, host_list)
        scores = propagate_trust(edges, seeds, damping, tolerance)
        scores = scores.join(
            seeds.select("host", "listed").hint("merge"), "host", "left"
        )
    scores = materialize(scores.withColumnRenamed("host", "site"))

    is_distrusted = (col("distrust") >= min_distrust) & (col("distrust") > col("trust"))
    link_verdict = when(is_distrusted, BLOCK).otherwise(ALLOW)
    return lookup_join(pages_with_rule, scores, ["site"]).select(
        "page_id",
        "host",
        "path",
        concat("fitting.host", "fitting.path").alias("rule"),
        coalesce("fitting.verdict", "listed", link_verdict).alias("verdict"),
        zeroifnull("trust").alias("trust"),
        zeroifnull("distrust").alias("distrust"),
    )


def _normalize_host(host_column: str) -> Column:
    """Normalise a host for the graph: lowercase it and strip any user, port and trailing dot."""
    return regexp_replace(ascii_lower(col(host_column)), _USER_OR_PORT, "")


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    ranked_rules = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict == ALLOW)
    )
    rule_array = literal_structs(
        ({**vars(rule), "host": rule.host.lower()} for rule in ranked_rules),
        "verdict string, host string, path string",
    )

    def matches_page(rule: Column) -> Column:
        is_subdomain = col("host").endswith(concat(lit("."), rule["host"]))
        return (is_subdomain | (col("host") == rule["host"])) & col("path").startswith(
            rule["path"]
        )

    return get(F.filter(rule_array, matches_page), 0)


def _build_host_edges(parsed_pages: DataFrame) -> DataFrame:
    """Build edges between different hosts, deduplicated so that repeated links add no weight."""
    targets = array_distinct(regexp_extract_all("html", lit(_LINKED_HOST), 1))
    return (
        parsed_pages.select(
            col("site").alias("source"), explode(targets).alias("target")
        )
        .withColumn("target", _normalize_host("target"))
        .filter("source != '' AND target != '' AND source != target")
        .distinct()
    )


def _build_seeds(
    pages_with_rule: DataFrame, edges: DataFrame, rules: Sequence[UrlRule]
) -> DataFrame:
    def compute_verdict_rates(df: DataFrame) -> DataFrame:
        verdict = col("fitting.verdict")
        return df.groupBy("host").agg(
            avg(verdict.eqNullSafe(ALLOW).cast("int")).alias("trust"),
            avg(verdict.eqNullSafe(BLOCK).cast("int")).alias("distrust"),
        )

    crawled_seeds = compute_verdict_rates(
        pages_with_rule.selectExpr("site AS host", "fitting")
    )
    root_pages = edges.selectExpr("target AS host", "'/' AS path").distinct()
    linked_seeds = compute_verdict_rates(
        root_pages.withColumn("fitting", _longest_matching_rule(rules))
    )
    return crawled_seeds.union(anti_join(linked_seeds, crawled_seeds, "host"))


def _apply_host_list(seeds: DataFrame, host_list: DataFrame) -> DataFrame:
    """Add each host's ``host_list`` verdict as ``listed``, overriding its seed weights if set."""
    seeds = materialize(seeds).frame
    entries = materialize(
        host_list.select(_normalize_host("host").alias("domain"), "verdict")
        .filter((col("domain") != "") & col("verdict").isin(ALLOW, BLOCK))
        .groupBy("domain")
        .agg(max_by("verdict", col("verdict") == BLOCK).alias("listed")),
        most_dots=expr("zeroifnull(max(regexp_count(domain, '[.]')))"),
    )
    max_labels_sql = (
        f"1 + least(regexp_count(host, '[.]'), {entries.totals['most_dots']})"
    )
    domains = seeds.selectExpr(
        "host", f"explode(sequence(1, {max_labels_sql})) AS labels"
    )
    domains = domains.withColumn("domain", expr("substring_index(host, '.', -labels)"))
    matched_hosts = materialize(
        lookup_join(domains, entries, ["domain"], "inner")
        .groupBy("host")
        .agg(max_by("listed", "labels").alias("listed"))
    )
    weights = {
        name: coalesce((col("listed") == verdict).cast("double"), name)
        for name, verdict in (("trust", ALLOW), ("distrust", BLOCK))
    }
    return seeds.join(matched_hosts.join_side, "host", "left").withColumns(weights)
