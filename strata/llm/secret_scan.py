"""Detect credentials and distinguish widely copied examples from live secrets, using only DataFrame operations."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
)

from strata.functions.aggregates import row_count
from strata.functions.columns import named
from strata.llm.documents import or_empty
from strata.operators.joins import lookup_join
from strata.plans.reuse import materialize, scratch_tables


@dataclass(frozen=True)
class Rule:
    """A detection rule that finds the leftmost, non-overlapping matches of ``pattern``.

    Capture group ``group`` holds the candidate secret and must end where the match ends. Candidates
    shorter than ``min_length`` characters are dropped. If ``certain`` is false, candidates are
    reported only when classified as live.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    certain: bool = True


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
RULES = (
    *BASE_RULES,
    Rule(
        "url", r"://[^\s:/@]++:([^\s/@]++)(?=@)", group=1, min_length=6, certain=False
    ),
    # A maximal run of key characters that contains digits, lowercase and uppercase letters.
    Rule(
        "opaque",
        r"(?<![\w+/-])(?=[\w+/-]{20})(?=[\w+/-]*[0-9])(?=[\w+/-]*[a-z])(?=[\w+/-]*[A-Z])[\w+/-]+",
        certain=False,
    ),
)

# Matches common placeholder words and values that only repeat a few characters.
_PLACEHOLDER_PATTERN = r"(?i)example|sample|dummy|changeme|placeholder|redacted|your[_-]|xxxxx|^(.{1,3})\1++$"


def find_secrets(
    docs: DataFrame,
    owner: str,
    repository: str,
    rules: Sequence[Rule] = RULES,
    max_owners: int = 1,
    max_repositories: int = 20,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``findings``, with findings sorted by start offset, then rule order.

    Each finding has a ``kind`` and the ``start`` and exclusive ``end`` of the full match, in code points. The
    secret value, excluding any name it is assigned to, spans ``value_start`` to ``end``. A finding also has
    the corpus-wide number of ``owners`` and ``repositories`` with the same value, and a ``verdict``:

    - ``example``: the counts exceed ``max_owners`` or ``max_repositories``, indicating a copied value;
    - ``placeholder``: the counts are within both limits, but the value looks like a placeholder;
    - ``live``: the counts are within both limits and the value looks real.

    ``owner`` and ``repository`` are column names; null counts as a single owner or repository. Null texts
    and texts without findings get an empty list. Candidate values are only stored or shuffled as hashes.
    Rows with null or duplicate ids each get a result, without double-counting owners or repositories.
    Other columns are ignored, and empty input produces empty output.
    """
    with scratch_tables(docs.sparkSession, "secrets") as store:
        scanned = docs.select(
            monotonically_increasing_id().alias("row_no"),
            "doc_id",
            named(owner).alias("owner"),
            named(repository).alias("repository"),
            concat(
                *(
                    _extract_matches(rule, rule_index)
                    for rule_index, rule in enumerate(rules)
                )
            ).alias("matches"),
        )
        scanned = store(scanned)
        candidates = store(_explode_candidates(scanned))
        with_counts = lookup_join(
            candidates,
            store(_count_owners_and_repositories(candidates)),
            ["value_hash"],
            spread_by=["row_no", "start"],
        )
        verdict = (
            when(
                (col("owners") > max_owners) | (col("repositories") > max_repositories),
                "example",
            )
            .when(col("is_placeholder"), "placeholder")
            .otherwise("live")
        )
        findings = _collect_findings_by_row(with_counts.withColumn("verdict", verdict))
        rows = scanned.select("row_no", "doc_id").join(findings, "row_no", "left")
        return materialize(
            rows.select("doc_id", coalesce("findings", array()).alias("findings")),
            "secrets",
        )


def _extract_matches(rule: Rule, rule_index: int) -> Column:
    """Return an array of the rule's matches. ``advance`` is each match's end offset relative to the previous end."""
    text, pattern = or_empty(), lit(rule.pattern)
    parts = arrays_zip(
        split(text, rule.pattern).alias("gap"),
        regexp_extract_all(text, pattern, 0).alias("whole"),
        regexp_extract_all(text, pattern, rule.group).alias("value"),
    )

    def build_match_struct(match: Column) -> Column:
        return struct(
            lit(rule_index).alias("rule"),
            lit(rule.kind).alias("kind"),
            lit(rule.certain).alias("is_certain"),
            (length(match.gap) + length(match.whole)).alias("advance"),
            length(match.whole).alias("length"),
            length(match.value).alias("value_length"),
            when(
                length(match.value) >= rule.min_length, unhex(sha2(match.value, 256))
            ).alias("value_hash"),
            match.value.rlike(_PLACEHOLDER_PATTERN).alias("is_placeholder"),
        )

    matches = transform(
        F.filter(parts, lambda part: part.whole.isNotNull()), build_match_struct
    )
    return when(text.rlike(rule.pattern), matches).otherwise(array())


def _explode_candidates(scanned: DataFrame) -> DataFrame:
    """Return one row per candidate. Matches that are too short are dropped only after offsets are computed."""
    matches = (
        scanned.select("row_no", "owner", "repository", posexplode("matches"))
        .select("*", "col.*")
        .drop("col")
    )
    end = F.sum("advance").over(Window.partitionBy("row_no", "rule").orderBy("pos"))
    starts = {
        "start": col("end") - col("length"),
        "value_start": col("end") - col("value_length"),
    }
    return (
        matches.withColumn("end", end)
        .withColumns(starts)
        .filter(col("value_hash").isNotNull())
    )


def _count_owners_and_repositories(candidates: DataFrame) -> DataFrame:
    """Count distinct owners and repositories per value, with partial aggregation before every shuffle."""
    distinct_sources = candidates.select("value_hash", "owner", "repository").distinct()
    by_owner = distinct_sources.groupBy("value_hash", "owner").agg(
        row_count().alias("repositories")
    )
    return by_owner.groupBy("value_hash").agg(
        row_count().alias("owners"), F.sum("repositories").alias("repositories")
    )


def _collect_findings_by_row(candidates: DataFrame) -> DataFrame:
    """Collect each row's candidates from ``certain`` rules, plus live ones whose value span no earlier rule matched."""
    first_rule = F.min("rule").over(Window.partitionBy("row_no", "value_start", "end"))
    is_first_live_match = (col("verdict") == "live") & (col("rule") == first_rule)
    reported = (
        candidates.repartition("row_no")
        .withColumn("is_added", is_first_live_match)
        .filter("is_certain OR is_added")
    )
    finding = struct(
        "kind", "start", "end", "value_start", "owners", "repositories", "verdict"
    ).alias("finding")
    sorted_findings = sort_array(collect_list(struct("start", "rule", finding)))
    return reported.groupBy("row_no").agg(sorted_findings["finding"].alias("findings"))
