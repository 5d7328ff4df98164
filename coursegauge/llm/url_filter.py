"""Allow or block pages using URL rules and host reputation in the link graph.

Explicit rules take precedence and also define the seed hosts. Trust propagates forward along links from
allowed hosts (TrustRank; Gyongyi et al., 2004). Distrust propagates backward from blocked hosts to the hosts
that link to them (Anti-TrustRank; Krishnan and Raj, 2006). Both are personalised PageRanks on the host
graph, and are computed together with joins and aggregations.

A seed's distrust is divided among all hosts that link to it, so no fixed distrust threshold could catch a large
link farm. The threshold applies to a host's exposure instead: the same backward propagation, normalised by the
linking host's out-degree. Exposure is the fraction of the host's own PageRank that ends on blocked seeds
(Andersen et al., 2007), and does not depend on which other hosts link to them.
"""

import re
import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursegauge.functions.expressions import find_all_matches
from coursegauge.llm.corpus import join_group_aggregates, pack_row, stage, unpack_row
from coursegauge.operators.balance import find_hot_keys, join_salted
from coursegauge.operators.keyed import union_by_name

ALLOW, BLOCK = "allow", "block"
SCORE_COLUMNS = ("trust", "distrust", "exposure")

# A host is a blocked seed if its name contains one of these as a whole word.
BLOCKED_WORDS = (
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "porn",
    "spam",
    "warez",
    "xxx",
)

# Also matches HTML comments and scripts, without capturing a host, so that links inside them are skipped.
_LINK_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)"
    r"""|a(?=\s)[^<>]*?\shref\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s<>]+))"""
)


def classify_urls(
    pages: DataFrame,
    rules: Mapping[str, str],
    blocked_words: Sequence[str] = BLOCKED_WORDS,
    min_exposure: float = 0.01,
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and the host's three :data:`SCORE_COLUMNS` to each row.

    ``rules`` maps a host and path prefix, such as ``example.com/en/``, to ``allow`` or ``block``. A rule
    matches that host and its subdomains. The longest matching rule determines the verdict, with ties broken
    by the longer host. If no rule matches, a page is blocked when its host's exposure is at least
    ``min_exposure`` and its distrust exceeds its trust; equal trust and distrust allow it.

    A host is a trusted or blocked seed if the rules allow or block most of its rows. It is also a blocked seed
    if its name contains one of the ``blocked_words``. Hosts that appear only as link targets are classified by
    their root path. A URL that is null or lacks ``://`` has an empty host and path, is excluded from the graph
    and is allowed. Null HTML has no links. Duplicate rows get identical results and add no edges. Input columns
    with the same name as an output column are replaced.
    """
    if not set(rules.values()) <= {ALLOW, BLOCK}:
        raise ValueError(f"A rule's verdict must be {ALLOW} or {BLOCK}")
    host, path = split_url(F.col(url_col))
    rows = pack_row(pages, host=host, path=path, html=F.col(html_col))
    rows = rows.select(
        "*", _match_longest_rule(F.col("host"), F.col("path"), rules).alias("ruled")
    )
    rows_with_host = rows.filter(F.col("host") != "")
    links = stage(extract_host_links(rows_with_host))
    target_hosts = links.select(F.col("target").alias("host")).distinct()
    crawled_hosts = rows_with_host.select("host").distinct()
    uncrawled_hosts = target_hosts.join(crawled_hosts, "host", "left_anti")
    home_pages = uncrawled_hosts.withColumn(
        "ruled", _match_longest_rule(F.col("host"), F.lit("/"), rules)
    )
    scores = stage(
        propagate_scores(
            links,
            _label_seed_hosts(
                rows_with_host.select("host", "ruled").union(home_pages), blocked_words
            ),
        )
    )

    host_stats = stage(
        rows.groupBy("host")
        .agg(F.count("*").alias("members"))
        .join(scores, "host", "left")
    )
    scored = join_group_aggregates(
        rows.drop("html"), host_stats.fillna(0, SCORE_COLUMNS), "host"
    )
    is_suspicious = (F.round("exposure", 9) >= min_exposure) & (
        F.col("distrust") > F.col("trust") * (1 + 1e-9)
    )
    output_columns = {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": F.col("ruled.rule"),
    }
    output_columns["verdict"] = F.coalesce(
        "ruled.verdict", F.when(is_suspicious, BLOCK).otherwise(ALLOW)
    )
    return unpack_row(
        scored, output_columns | {name: F.round(name, 9) for name in SCORE_COLUMNS}
    )


def split_url(url: Column) -> tuple[Column, Column]:
    """Split a URL into its ASCII-lowercased host and its path without query or fragment. Neither is ever null."""
    host, path = (
        F.coalesce(F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group), F.lit(""))
        for group in (1, 2)
    )
    return _ascii_lower(host), path


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract the distinct ``(source, target)`` links between different hosts from the ``host`` and ``html`` columns."""
    links = pages.select(
        F.col("host").alias("source"),
        F.explode(find_all_matches("html", _LINK_PATTERN, 1)).alias("target"),
    )
    return (
        links.withColumn("target", _ascii_lower(F.col("target")))
        .filter("target NOT IN ('', source)")
        .distinct()
    )


def propagate_scores(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, hops: int = 20
) -> DataFrame:
    """Compute the :data:`SCORE_COLUMNS` for each ``host`` within ``hops`` links of the ``(host, verdict)`` seeds.

    Each seed starts with a mass of 1, so scores do not shrink as the graph grows. At each hop, a host retains
    ``1 - damping`` of its incoming mass and distributes the rest to its neighbours. This is the power series
    of personalised PageRank, truncated with a residual mass of ``damping ** hops``. ``links`` is scanned
    several times.
    """
    weighted_links = links
    for endpoint in ("source", "target"):
        degrees = stage(links.groupBy(endpoint).agg(F.count("*").alias("members")))
        weighted_links = join_group_aggregates(
            weighted_links,
            degrees.withColumn(f"of_{endpoint}", 1 / F.col("members")),
            endpoint,
        )
    stack_args = """'trust', source, target, of_source,
               'distrust', target, source, of_target,
               'exposure', target, source, of_source"""
    transitions = stage(
        weighted_links.selectExpr(
            f"stack(3, {stack_args}) AS (score, host, next, share)"
        )
    )
    join_keys = ["score", "host"]
    hot_keys = find_hot_keys(transitions, join_keys)
    seed_score_names = F.when(F.col("verdict") == ALLOW, F.lit(["trust"])).otherwise(
        F.lit(["distrust", "exposure"])
    )
    frontiers = [
        stage(
            seeds.select(F.explode(seed_score_names).alias("score"), "host")
            .distinct()
            .withColumn("mass", F.lit(1.0))
        )
    ]
    while len(frontiers) <= hops and not frontiers[-1].isEmpty():
        contributions = join_salted(
            transitions, frontiers[-1], join_keys, hot_keys
        ).groupBy("score", F.col("next").alias("host"))
        frontiers.append(
            stage(
                contributions.agg(
                    (damping * F.sum(F.col("mass") * F.col("share"))).alias("mass")
                )
            )
        )

    def sum_retained_mass(score_name: str) -> Column:
        return (
            (1 - damping)
            * F.sum(F.when(F.col("score") == score_name, F.col("mass")).otherwise(0))
        ).alias(score_name)

    return (
        union_by_name(*frontiers)
        .groupBy("host")
        .agg(*map(sum_retained_mass, SCORE_COLUMNS))
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _match_longest_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """Return the longest matching rule as a ``(rule, verdict)`` struct, or null if none matches."""
    candidates = []
    for rule in sorted(
        rules, key=lambda rule: (len(rule), len(rule.partition("/")[0])), reverse=True
    ):
        domain, slash, path_prefix = rule.partition("/")
        is_match = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(
            slash + path_prefix
        )
        candidates.append(
            F.when(
                is_match,
                F.struct(
                    F.lit(rule).alias("rule"), F.lit(rules[rule]).alias("verdict")
                ),
            )
        )
    return F.coalesce(
        *candidates, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _label_seed_hosts(pages: DataFrame, blocked_words: Sequence[str]) -> DataFrame:
    def is_majority(verdict: str) -> Column:
        return 2 * F.count_if(F.col("ruled.verdict") == verdict) > F.count("*")

    words_pattern = "|".join(map(re.escape, blocked_words))
    has_blocked_word = (
        F.col("host").rlike(f"(?<![a-z])(?:{words_pattern})(?![a-z])")
        if words_pattern
        else F.lit(False)
    )
    verdict = F.when(has_blocked_word | is_majority(BLOCK), BLOCK).when(
        is_majority(ALLOW), ALLOW
    )
    return pages.groupBy("host").agg(verdict.alias("verdict")).dropna()
