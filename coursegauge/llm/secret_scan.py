"""Secret scanning: detect credentials in text and classify them as live or example by their number of owners.

A key that appears under many owners was copied from documentation. A key that has a single owner and
looks randomly generated is probably real. Only hashes of the values are ever stored or shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursegauge.functions.expressions import let, find_all_matches
from coursegauge.llm.corpus import join_group_aggregates, stage, sanitize_text

LIVE = "live"
EXAMPLE = "example"
SHARED = "shared"


@dataclass(frozen=True)
class SecretPattern:
    """A regex whose leftmost, non-overlapping matches are candidate secrets.

    The secret is capture group ``group``, which must end the match and have at least ``shortest`` characters.
    A ``tentative`` pattern is prone to false positives, so its candidates are reported only if they look
    random, are classified as live and do not overlap a candidate from a non-tentative pattern.
    """

    name: str
    pattern: str
    group: int = 0
    shortest: int = 1
    tentative: bool = False


# A value assigned to a credential-like name, a cloud access key id, a hexadecimal key, and any long opaque token.
SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{14,}"),
    SecretPattern("hex", r"[0-9a-f]{16,}"),
    SecretPattern("opaque", r"[A-Za-z0-9+/_-]{24,}={0,2}", tentative=True),
)

_PLACEHOLDER = (
    r"(?i)example|sample|dummy|placeholder|change_?me|your[_-]|x{6}|0123456789|abcdefgh"
)
_MIN_DISTINCT_CHARACTERS = 5
# Generated tokens switch between digits, uppercase and lowercase letters about every second character.
_MIN_RUNS_PER_CHARACTER = 0.3


def find_secrets(
    documents: DataFrame,
    owner_col: str,
    repository_col: str,
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    example_owners: int = 3,
    example_repositories: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id and its ``secrets``, sorted by start offset and then by the order of ``patterns``.

    Each secret has a ``kind``, the ``start`` and ``end`` of its value (zero-based code points, end exclusive),
    ``match_start`` (the start of the full match, such as the name that the value is assigned to),
    ``fingerprint`` (the value's SHA-256), the ``n_owners`` and ``n_repositories`` that have the value
    anywhere in the corpus, and a ``verdict``:

    * ``example`` if the value looks like a placeholder, has at least ``example_owners`` owners, or has
      multiple owners and at least ``example_repositories`` repositories;
    * otherwise ``live`` if it has one owner, and ``shared`` if it has more.

    Null counts as one owner, and as one repository per owner. Duplicate rows each get a result but do not
    increase the owner or repository counts. A null or empty text has no secrets. Other columns are not read.
    """
    text = F.col("text")
    rows = documents.select(id_col, owner_col, repository_col, sanitize_text(text_col))
    scanned = stage(
        rows.toDF("id", "owner", "repository", "text")
        .withColumn(
            "found",
            F.concat(
                *[
                    _extract_matches(text, rank, secret_pattern)
                    for rank, secret_pattern in enumerate(patterns)
                ]
            ),
        )
        .withColumn("row", F.monotonically_increasing_id())
        .drop("text")
    )
    matches = scanned.select("row", "owner", "repository", F.inline("found"))
    ownership = stage(_count_owners_and_repositories(matches.filter("candidate")))

    # Rejected matches also advance the offset, so filter them out only after the cumulative sum.
    offset_window = Window.partitionBy("row", "rank").orderBy("place")
    spans = matches.withColumn("end", F.sum("advance").over(offset_window)).withColumn(
        "start", F.col("end") - F.col("width")
    )
    n_owners = F.col("n_owners")
    n_repositories = F.col("n_repositories")
    is_widespread = (n_owners >= example_owners) | (
        (n_owners > 1) & (n_repositories >= example_repositories)
    )
    verdict = (
        F.when(is_widespread | F.col("placeholder"), EXAMPLE)
        .when(n_owners == 1, LIVE)
        .otherwise(SHARED)
    )
    classified = join_group_aggregates(
        spans.filter("candidate"), ownership, "fingerprint"
    ).withColumn("verdict", verdict)

    offsets = "start", "end", (F.col("end") - F.col("match_width")).alias("match_start")
    secret = F.struct(
        "kind", *offsets, "fingerprint", "n_owners", "n_repositories", "verdict"
    ).alias("secret")
    sorted_secrets = F.sort_array(F.collect_list(F.struct("start", "rank", secret)))[
        "secret"
    ]
    secrets_by_row = (
        _filter_reportable_spans(classified)
        .groupBy("row")
        .agg(sorted_secrets.alias("secrets"))
    )
    with_secrets = scanned.join(secrets_by_row, "row", "left")
    return with_secrets.select(
        F.col("id").alias(id_col), F.coalesce("secrets", F.array()).alias("secrets")
    )


def _extract_matches(text: Column, rank: int, secret_pattern: SecretPattern) -> Column:
    """Return one struct per match, where ``advance`` is the distance from the previous match's end to this one's."""

    def build_match_struct(match: Column, index: Column) -> Column:
        value = match["value"]
        is_plausible = _looks_random(value) if secret_pattern.tentative else F.lit(True)
        return F.struct(
            F.lit(rank).alias("rank"),
            F.lit(secret_pattern.name).alias("kind"),
            F.lit(secret_pattern.tentative).alias("tentative"),
            index.alias("place"),
            (F.length(match["gap"]) + F.length(match["whole"])).alias("advance"),
            F.length(match["whole"]).alias("match_width"),
            F.length(value).alias("width"),
            ((F.length(value) >= secret_pattern.shortest) & is_plausible).alias(
                "candidate"
            ),
            _is_placeholder(value).alias("placeholder"),
            F.sha2(value, 256).alias("fingerprint"),
        )

    def build_match_array(full_matches: Column) -> Column:
        gaps = F.slice(F.split(text, secret_pattern.pattern), 1, F.size(full_matches))
        parts = F.arrays_zip(
            gaps,
            full_matches,
            find_all_matches(text, secret_pattern.pattern, secret_pattern.group),
        )
        named_parts = parts.cast(
            "array<struct<gap: string, whole: string, value: string>>"
        )
        return F.when(
            F.size(full_matches) > 0, F.transform(named_parts, build_match_struct)
        ).otherwise(F.array())

    return let(find_all_matches(text, secret_pattern.pattern), build_match_array)


def _looks_random(value: Column) -> Column:
    runs = F.regexp_count(value, F.lit("[0-9]+|[A-Z]+|[a-z]+"))
    return value.rlike("[0-9][A-Za-z]+[0-9]") & (
        runs >= _MIN_RUNS_PER_CHARACTER * F.length(value)
    )


def _is_placeholder(value: Column) -> Column:
    return value.rlike(_PLACEHOLDER) | (
        F.size(F.array_distinct(F.split(value, ""))) < _MIN_DISTINCT_CHARACTERS
    )


def _count_owners_and_repositories(candidates: DataFrame) -> DataFrame:
    """Count distinct owners and repositories per fingerprint. Each level is pre-aggregated before its shuffle."""
    total_members = F.sum("members").alias("members")
    repository_counts = candidates.groupBy("fingerprint", "owner", "repository").agg(
        F.count("*").alias("members")
    )
    owner_counts = repository_counts.groupBy("fingerprint", "owner").agg(
        F.count("*").alias("repositories"), total_members
    )
    return owner_counts.groupBy("fingerprint").agg(
        F.count("*").alias("n_owners"),
        F.sum("repositories").alias("n_repositories"),
        total_members,
    )


def _filter_reportable_spans(spans: DataFrame) -> DataFrame:
    """Drop tentative spans that are not live or that overlap a non-tentative span."""
    is_confident = ~F.col("tentative")
    row_window = Window.partitionBy("row")
    overlaps_preceding = F.max(F.when(is_confident, F.col("end"))).over(
        row_window.orderBy("start")
    ) > F.col("start")
    overlaps_following = F.min(F.when(is_confident, F.col("start"))).over(
        row_window.orderBy(F.desc("start"))
    ) < F.col("end")
    flagged = spans.withColumn(
        "covered", F.coalesce(overlaps_preceding | overlaps_following, F.lit(False))
    )
    return flagged.filter(
        is_confident | ((F.col("verdict") == LIVE) & ~F.col("covered"))
    )
