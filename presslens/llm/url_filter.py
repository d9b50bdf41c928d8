"""URL allow and block rules with alias propagation, using only built-in Spark functions.

Addresses connected by redirects or canonical links, transitively and in either direction, are treated as one
resource. If a rule blocks any of them, all are blocked, except those that a rule explicitly allows.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from presslens.llm.components import connected_components
from presslens.llm.urls import address, extract_alias_targets, host, path
from presslens.operators.distribution import lookup_join, salted_lookup
from presslens.sources.storage import materialize

ALLOW, BLOCK = "allow", "block"


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """Build a DataFrame from (action, rule) pairs such as ``("block", "example.org/shop/")``."""
    rows = [
        F.struct(F.lit(action).alias("action"), F.lit(rule).alias("rule"))
        for action, rule in rules
    ]
    rule_array = F.array(*rows).cast("array<struct<action: string, rule: string>>")
    return spark.range(1, numPartitions=1).select(F.inline(rule_array))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return ``host``, ``path``, ``rule`` and ``verdict`` for each (``page_id``, ``url``, ``html``) row.

    ``rules`` has the columns ``action`` and ``rule``. A rule is a host and a path prefix; it matches URLs on that
    host or its subdomains whose path starts with the prefix. The longest rule takes precedence, and ties go to
    allow. An unmatched page is allowed unless one of its aliases is blocked, in which case ``inherited_from``
    holds the blocking rule. Aliases come from the HTML and from the ``source`` and ``target`` URLs of
    ``redirects``, and need not appear in ``pages``.

    A null URL, or one without ``://``, has an empty host and path, no rule and no aliases. HTML is scanned without
    truncation, and null HTML has no links. Rules and redirects containing nulls are ignored, as are unknown
    actions. Duplicate rows are preserved, and empty input produces empty output.
    """
    pages = materialize(
        pages.select(
            "page_id", "url", extract_alias_targets("url", "html").alias("targets")
        )
    )
    edges = pages.select(
        F.col("url").alias("source"), F.explode("targets").alias("target")
    )
    if redirects is not None:
        edges = edges.union(redirects.select("source", "target"))
    edges = materialize(
        edges.select(*(address(name).alias(name) for name in edges.columns))
        .dropna()
        .distinct()
    )

    parsed = pages.select(
        "page_id",
        address("url").alias("address"),
        host("url").alias("host"),
        path("url").alias("path"),
    )
    nodes = edges.select(F.explode(F.array("source", "target")))
    matches = materialize(
        _find_best_matching_rules(
            parsed.select("address").union(nodes).dropna().distinct(), rules
        )
    )
    decisions = matches.join(_propagate_block_rules(edges, matches), "address", "full")

    joined = salted_lookup(parsed, decisions, ["address"], ["page_id"])
    inherited = F.when(F.col("rule").isNull(), F.col("inherited_from"))
    verdict = F.coalesce("action", F.when(inherited.isNull(), ALLOW).otherwise(BLOCK))
    return joined.select(
        "page_id",
        "host",
        "path",
        "rule",
        verdict.alias("verdict"),
        inherited.alias("inherited_from"),
    )


def _find_best_matching_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best matching ``rule`` and its ``action`` for each address, omitting unmatched addresses.

    Each address is exploded into candidate (host suffix, path prefix) join keys for the host depths and path
    lengths used by the rules. This makes matching an equi-join, regardless of the number of rules per host.
    """
    rule_url = F.concat(F.lit("://"), "rule")
    rules = rules.filter(F.col("action").isin(ALLOW, BLOCK) & F.col("rule").isNotNull())
    rules = rules.groupBy(
        host(rule_url).alias("suffix"), path(rule_url).alias("prefix")
    ).agg(F.min(F.struct("action", "rule")).alias("decision"))
    host_depth = F.size(F.split("suffix", r"\."))
    # Safe to collect: the number of distinct values is bounded by the length of the longest rule.
    host_depths, prefix_lengths = rules.agg(
        F.collect_set(host_depth), F.collect_set(F.length("prefix"))
    ).first()

    suffixes = F.array(
        F.col("host"),
        *(F.substring_index("host", ".", -depth) for depth in host_depths)
    )
    prefixes = F.transform(
        _int_array_literal(prefix_lengths), lambda n: F.left("path", n)
    )
    candidates = (
        addresses.select(
            "address", host("address").alias("host"), path("address").alias("path")
        )
        .select(
            "address", "path", F.explode(F.array_distinct(suffixes)).alias("suffix")
        )
        .select(
            "address", "suffix", F.explode(F.array_distinct(prefixes)).alias("prefix")
        )
    )
    matches = lookup_join(candidates, rules, ["suffix", "prefix"], ["address"]).filter(
        F.col("decision").isNotNull()
    )
    precedence = F.struct(
        (-F.length(F.concat("suffix", "prefix"))).alias("shortness"), "decision"
    )
    return (
        matches.groupBy("address")
        .agg(F.min(precedence).alias("best"))
        .select("address", "best.decision.*")
    )


def _propagate_block_rules(edges: DataFrame, matches: DataFrame) -> DataFrame:
    """Return every ``address`` connected to a blocked one, with the lexicographically smallest blocking rule."""
    components = connected_components(edges).withColumnRenamed("node", "address")
    members = components.union(components.select("component", "component").distinct())
    blocked = members.join(matches.filter(F.col("action") == BLOCK), "address")
    block_rules = blocked.groupBy("component").agg(
        F.min("rule").alias("inherited_from")
    )
    return (
        salted_lookup(members, block_rules, ["component"], ["address"])
        .select("address", "inherited_from")
        .dropna()
    )


def _int_array_literal(values: list[int]) -> Column:
    return F.lit(sorted(values)).cast("array<int>")
