"""Detect credentials and use ownership to distinguish live secrets from copied examples.

A tutorial key appears under many owners, while a leaked key appears under only one. Candidates are
therefore hashed, and their distinct repositories and owners are counted across the corpus. Only
built-in functions are used, and no secret is written or shuffled in plaintext.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    length,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from assayer.execution import evaluate_once, stage
from assayer.llm.corpus import texts_with_row_ids, with_group_aggregates


@dataclass(frozen=True)
class Detector:
    """A secret detector that finds the leftmost, non-overlapping matches of ``pattern``.

    Capture group ``group`` holds the secret and must end the match. The pattern must also match the
    extracted text on its own. Secrets shorter than ``min_length`` characters are dropped. A
    ``tentative`` detector is prone to false positives, so its candidates are reported only when
    they are classified as live.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    tentative: bool = False


DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=12,
    ),
    Detector("access", "AKIA[A-Z0-9]{14,}"),
    Detector("hex", "[0-9a-f]{16,}"),
    # A long string of digits and mixed-case letters, like most issued tokens.
    Detector(
        "opaque",
        r"(?<![\w+-])(?=[\w+-]{20})(?=[\w+-]*\d)(?=[\w+-]*[A-Z])(?=[\w+-]*[a-z])[\w+-]+",
        tentative=True,
    ),
)

_PLACEHOLDER = r"(?i)example|sample|dummy|placeholder|change_?me|your[_-]|(.)\1{5}"
_MIN_DISTINCT_CHARS = 6


def scan(
    docs: DataFrame,
    repository: Column,
    owner: Column,
    detectors: Sequence[Detector] = DETECTORS,
    example_owners: int = 3,
    example_repositories: int = 10,
) -> DataFrame:
    """Return each row's ``doc_id`` and its ``findings``, sorted by start, then detector order.

    A finding has ``kind``, the secret's ``start`` and ``end`` (code points, end exclusive), the
    ``match_start`` of the full match (including any prefix such as ``token=``), ``secret_sha256``,
    the number of ``repositories`` and ``owners`` with the same secret, and a ``verdict``:

    - ``example``: found under at least ``example_owners`` owners, or under multiple owners in at
      least ``example_repositories`` repositories;
    - ``implausible``: a placeholder, or too simple to be a real credential;
    - ``shared``: plausible, and found under more than one owner;
    - ``live``: plausible, and found under a single owner, in any number of repositories.

    A null or empty text has no findings. Null counts as one repository and as one owner. Rows with
    a null or duplicate ID each get their own findings. Empty input returns no rows.
    """
    texts = texts_with_row_ids(
        docs,
        xxhash64(owner, repository).alias("repository"),
        xxhash64(owner).alias("owner"),
    )
    scanned = stage(_match_detectors(texts, detectors))
    with_counts = with_group_aggregates(
        stage(_extract_candidates(scanned)),
        ["secret_sha256"],
        ["row"],
        repositories=count_distinct("repository"),
        owners=count_distinct("owner"),
    )
    n_owners = col("owners")
    n_repos = col("repositories")
    is_example = (n_owners >= example_owners) | (
        (n_owners > 1) & (n_repos >= example_repositories)
    )
    verdict = (
        when(is_example, "example")
        .when(~col("plausible"), "implausible")
        .when(n_owners > 1, "shared")
        .otherwise("live")
    )
    confident_kinds = [
        detector.kind for detector in detectors if not detector.tentative
    ]
    fields = "start detector end kind secret_sha256 repositories owners verdict match_start".split()
    findings_by_row = (
        with_counts.withColumn("verdict", verdict)
        .filter(col("kind").isin(confident_kinds) | (col("verdict") == "live"))
        .groupBy("row")
        .agg(sort_array(collect_list(struct(*fields))).alias("findings"))
    )
    findings = transform("findings", lambda finding: finding.dropFields("detector"))
    joined = scanned.join(findings_by_row.hint("shuffle_hash"), "row", "left")
    return joined.select("doc_id", coalesce(findings, array()).alias("findings"))


def _match_detectors(texts: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Run all detectors and replace each text with an array of match metadata."""
    matches = {
        f"matches{number}": regexp_extract_all("text", lit(detector.pattern), 0)
        for number, detector in enumerate(detectors)
    }
    match_metadata = map(
        _describe_matches, range(len(detectors)), detectors, map(col, matches)
    )
    return evaluate_once(texts, **matches).select(
        "row", "doc_id", "repository", "owner", concat(*match_metadata).alias("matches")
    )


def _describe_matches(number: int, detector: Detector, matches: Column) -> Column:
    """Build a metadata struct for each of a detector's matches.

    Spark does not return match offsets, so each match records a ``step`` to derive them from: its
    length plus the length of the preceding gap.
    """

    def describe_match(match: Column, gap: Column) -> Column:
        secret = regexp_extract(match, detector.pattern, detector.group)
        has_diverse_chars = (
            size(array_distinct(split(secret, ""))) >= _MIN_DISTINCT_CHARS
        )
        has_mixed_chars = secret.rlike("[A-Za-z]") & secret.rlike("[0-9]|[a-z][A-Z]")
        digest = when(length(secret) >= detector.min_length, sha2(secret, 256))
        return struct(
            lit(number).alias("detector"),
            lit(detector.kind).alias("kind"),
            (length(gap) + length(match)).alias("step"),
            length(secret).alias("length"),
            length(match).alias("match_length"),
            digest.alias("secret_sha256"),
            (has_diverse_chars & has_mixed_chars & ~secret.rlike(_PLACEHOLDER)).alias(
                "plausible"
            ),
        )

    gaps = F.slice(split("text", detector.pattern), 1, size(matches))
    return when(size(matches) > 0, zip_with(matches, gaps, describe_match)).otherwise(
        array()
    )


def _extract_candidates(scanned: DataFrame) -> DataFrame:
    """Return one row per match that meets the minimum length, with its offsets in the text."""
    matches = scanned.select("row", "repository", "owner", posexplode("matches"))
    cumulative_window = Window.partitionBy("row", "detector").orderBy("pos")
    return (
        matches.select("row", "repository", "owner", "pos", "col.*")
        .withColumn("end", F.sum("step").over(cumulative_window))
        .withColumn("start", col("end") - col("length"))
        .withColumn("match_start", col("end") - col("match_length"))
        .filter("secret_sha256 IS NOT NULL")
        .drop("pos", "step", "length", "match_length")
    )
