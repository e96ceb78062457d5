"""Detect credentials in text and classify them as likely live secrets or copied examples.

A tutorial key appears under many owners, while a leaked key stays with one owner no matter how
often they copy it. Candidates are therefore hashed, and their repositories and owners are counted
across the corpus. The scan emits only hashes and offsets, so plaintext credentials are never
shuffled or stored.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logfold.functions.lists import let
from logfold.llm.tables import TableStore
from logfold.llm.text import digest, text_or_empty

LIVE, EXAMPLE = "live", "example"


@dataclass(frozen=True)
class Detector:
    """Regex detector where each leftmost, non-overlapping match of ``pattern`` is a candidate.

    ``group`` is the capture group containing the credential. It must end the match and have at
    least ``min_length`` characters. ``tentative`` detectors match random-looking strings, which
    may be public ids or checksums, so their candidates are reported only if they have few owners.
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
        min_length=6,
    ),
    Detector("access", r"AKIA[A-Z0-9]{16,}"),
    Detector("hex", r"[0-9a-f]{24,}"),
    Detector(
        "opaque",
        r"(?<![\w+-])(?=[\w+-]{20})(?=[\w+-]*[0-9])(?=[\w+-]*[a-z])(?=[\w+-]*[A-Z])[\w+-]+",
        tentative=True,
    ),
)


@dataclass(frozen=True)
class SecretScan:
    """Results of a secret scan.

    ``documents`` has one row per input row, with ``doc_id`` and ``findings`` (sorted by start
    offset, then detector). Each finding has ``kind``, the ``start`` and ``end`` of the full match
    (in code points, end exclusive), ``secret`` (the credential's hash), ``verdict`` and
    ``secret_start`` (the offset of the credential itself, after any assignment prefix).

    ``secrets`` has one row per distinct credential, with ``secret``, ``occurrences``,
    ``repositories``, ``owners`` and ``verdict``.
    """

    documents: DataFrame
    secrets: DataFrame


def scan_secrets(
    docs: DataFrame,
    *,
    owner: str = "source",
    repository: str = "doc_id",
    example_owners: int = 3,
    example_repositories: int = 5,
    detectors: Sequence[Detector] = DETECTORS,
) -> SecretScan:
    """Scan the full text of each document for credentials.

    A candidate is classified as an example if it has at least ``example_owners`` owners and
    ``example_repositories`` repositories.

    ``owner`` and ``repository`` are column names, and null counts as a distinct value in each. A
    null or empty text has no findings. Rows with null or duplicate ids each get their own findings,
    but duplicates do not increase repository or owner counts. Empty input produces empty results.
    """
    text = text_or_empty()
    matches = F.concat(
        *(_extract_matches(text, i, detector) for i, detector in enumerate(detectors))
    )
    with TableStore(docs.sparkSession, "secret-scan") as tables:
        scanned_df = tables.step(
            docs.select(
                F.monotonically_increasing_id().alias("row"),
                "doc_id",
                F.col(owner).alias("owner"),
                F.col(repository).alias("repository"),
                matches.alias("matches"),
            )
        )
        candidates_df = tables.step(_locate_candidates(scanned_df))
        is_example = (F.col("owners") >= example_owners) & (
            F.col("repositories") >= example_repositories
        )
        secrets_df = tables.result(
            _count_owners_and_repositories(candidates_df).withColumn(
                "verdict", F.when(is_example, EXAMPLE).otherwise(LIVE)
            )
        )
        findings_df = _aggregate_findings(
            candidates_df.join(secrets_df, "secret"), detectors
        )
        documents_df = scanned_df.join(findings_df, "row", "left").select(
            "doc_id", F.coalesce("findings", F.array()).alias("findings")
        )
        return SecretScan(tables.result(documents_df), secrets_df)


def _extract_matches(text: Column, detector_idx: int, detector: Detector) -> Column:
    """Extract matches with offsets from the previous match's end, as Spark returns no positions."""
    pattern = F.lit(detector.pattern)

    def build_match_array(full_matches: Column) -> Column:
        parts = F.arrays_zip(
            F.slice(F.split(text, pattern), 1, F.size(full_matches)).alias("gap"),
            full_matches.alias("whole"),
            F.regexp_extract_all(text, pattern, detector.group).alias("value"),
        )
        return F.when(
            F.size(full_matches) > 0, F.transform(parts, build_match_struct)
        ).otherwise(F.array())

    def build_match_struct(part: Column) -> Column:
        secret_length = F.length(part["value"])
        return F.struct(
            F.lit(detector_idx).alias("detector"),
            (F.length(part["gap"]) + F.length(part["whole"])).alias("advance"),
            F.length(part["whole"]).alias("length"),
            secret_length.alias("secret_length"),
            F.when(secret_length >= detector.min_length, digest(part["value"])).alias(
                "secret"
            ),
        )

    return let(F.regexp_extract_all(text, pattern, 0), build_match_array)


def _locate_candidates(scanned_df: DataFrame) -> DataFrame:
    """Return one row per candidate, computing offsets before dropping too-short matches."""
    matches_df = scanned_df.select(
        "row", "owner", "repository", F.posexplode("matches").alias("order", "match")
    ).select("row", "owner", "repository", "order", "match.*")
    end = F.sum("advance").over(Window.partitionBy("row", "detector").orderBy("order"))
    return (
        matches_df.withColumn("end", end)
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumn("secret_start", F.col("end") - F.col("secret_length"))
        .where(F.col("secret").isNotNull())
        .drop("order", "advance", "length", "secret_length")
    )


def _count_owners_and_repositories(candidates_df: DataFrame) -> DataFrame:
    """Aggregate counts per secret in stages, so a hot key is spread across many tasks."""
    return (
        candidates_df.groupBy("secret", "owner", "repository")
        .count()
        .groupBy("secret", "owner")
        .agg(F.sum("count").alias("occurrences"), F.count("*").alias("repositories"))
        .groupBy("secret")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.sum("repositories").alias("repositories"),
            F.count("*").alias("owners"),
        )
    )


def _aggregate_findings(
    classified_df: DataFrame, detectors: Sequence[Detector]
) -> DataFrame:
    kind = F.lit([detector.kind for detector in detectors])[F.col("detector")]
    is_tentative = F.lit([detector.tentative for detector in detectors])[
        F.col("detector")
    ]
    finding = F.struct(
        kind.alias("kind"), "start", "end", "secret", "verdict", "secret_start"
    )
    sorted_findings = F.sort_array(
        F.collect_list(F.struct("start", "detector", finding.alias("finding")))
    )
    return (
        classified_df.where(~is_tentative | (F.col("verdict") == LIVE))
        .groupBy("row")
        .agg(sorted_findings["finding"].alias("findings"))
    )
