"""Detect and redact credentials, including multi-part credentials.

A username, short password or hostname reveals little on its own, but together they can grant access. Each pattern
therefore has a role, and a weak match is reported only if a part with a complementary role occurs in the same scope: a
paragraph or a config file section. Scopes never span documents, so this interval join runs as a sort and sweep within
each row. It needs no shuffle and runs entirely in the JVM.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.llm.arrays import slice_between_spans, let, merge_spans, prefix_scan
from cinelake.llm.frames import sanitize_text
from cinelake.operators.grouping import with_column_evaluated_once
from cinelake.workspace import repartition_small_input

PLACEHOLDER = "[REDACTED]"

# A weak part is reported only if one of its complementary roles occurs in the same scope.
COMPLEMENTARY_ROLES = {
    "identifier": ("secret",),
    "secret": ("identifier", "endpoint"),
    "endpoint": ("secret",),
}

_CANDIDATES_SCHEMA = (
    "array<struct<start: bigint, rank: int, end: bigint, kind: string, role: string, weak: boolean, "
    "match_start: bigint>>"
)
_MIN_OFFSET_SENTINEL = -(1 << 62)


@dataclass(frozen=True)
class Detector:
    """A detection rule whose Java regex must end with its first capture group, which captures the credential part.

    Parts shorter than ``least`` characters are dropped. Parts of at least ``strong_from`` characters are reported on
    their own; the rest are weak. Every match must contain one of the ``hints`` literals, which act as a prefilter to
    skip the regex on texts that contain none of them.
    """

    kind: str
    role: str
    pattern: str
    least: int = 1
    strong_from: int | None = None
    hints: tuple[str, ...] = ()


_ASSIGNMENT_OPERATOR_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_ASSIGNMENT_OPERATORS = (":", "=")
_SECRET_ASSIGNMENT_PATTERN = rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR_PATTERN}([A-Za-z0-9+/_.=-]+)"
_HOST_PATTERN = r"[A-Za-z0-9][A-Za-z0-9.-]*[A-Za-z0-9](?::[0-9]+)?"
_BASE64_CHAR_PATTERN = "[A-Za-z0-9+/]"
_MIXED_CHARS_LOOKAHEAD = "(?=.{0,39}[A-Z])(?=.{0,39}[a-z])(?=.{0,39}[0-9])"
_URL_SCHEME_PATTERN = "postgres|postgresql|mysql|mariadb|mongodb|mongodb[+]srv|rediss?|amqps?|s?ftp|ssh|ldaps?|smtps?"
# Published prefixes of access tokens.
_TOKEN_PREFIXES = (
    "ghp_",
    "gho_",
    "ghs_",
    "github_pat_",
    "glpat-",
    "xoxb-",
    "xoxp-",
    "sk_live_",
    "rk_live_",
    "AIza",
)

BASE_DETECTORS = (
    Detector(
        "assign",
        "secret",
        _SECRET_ASSIGNMENT_PATTERN,
        least=12,
        strong_from=12,
        hints=_ASSIGNMENT_OPERATORS,
    ),
    Detector(
        "access", "identifier", "(AKIA[A-Z0-9]{14,})", strong_from=18, hints=("AKIA",)
    ),
    Detector("hex", "secret", "([0-9a-f]{16,})", strong_from=16),
)
DETECTORS = (
    *BASE_DETECTORS,
    Detector(
        "vendor_token",
        "secret",
        rf"\b((?:{'|'.join(_TOKEN_PREFIXES)})[A-Za-z0-9_-]{{20,}})",
        strong_from=24,
        hints=_TOKEN_PREFIXES,
    ),
    Detector(
        "private_key",
        "secret",
        r"(-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s\\]++-----END [A-Z ]{0,20}PRIVATE KEY-----)",
        strong_from=1,
        hints=("PRIVATE KEY",),
    ),
    Detector(
        "short_secret",
        "secret",
        rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR_PATTERN}(?![A-Za-z0-9+/_.=-]{{12}})([^\s\"',;]+)",
        least=6,
        hints=_ASSIGNMENT_OPERATORS,
    ),
    Detector(
        "passphrase",
        "secret",
        rf"(?i)(?<![a-z])(?:pwd|pass|passphrase){_ASSIGNMENT_OPERATOR_PATTERN}([^\s\"',;]+)",
        6,
        hints=_ASSIGNMENT_OPERATORS,
    ),
    Detector(
        "bare_key",
        "secret",
        f"(?={_BASE64_CHAR_PATTERN}{{40}}(?!{_BASE64_CHAR_PATTERN}))(?<!{_BASE64_CHAR_PATTERN}){_MIXED_CHARS_LOOKAHEAD}(.{{40}})",
    ),
    Detector(
        "url_password", "secret", r"://[^\s:/@]*+:([^\s/@]++)(?=@)", hints=("://",)
    ),
    Detector(
        "url_user", "identifier", r"://([^\s:/@]++)(?=:[^\s/@]++@)", hints=("://",)
    ),
    Detector(
        "account",
        "identifier",
        rf"(?i)(?:user(?:_?name|[_ ]?id)?|login|(?:client|app|key)_?id|account_?(?:name|sid)){_ASSIGNMENT_OPERATOR_PATTERN}([\w.@+-]+)",
        least=2,
        hints=_ASSIGNMENT_OPERATORS,
    ),
    Detector(
        "service",
        "endpoint",
        rf"\b(?:{_URL_SCHEME_PATTERN})://(?:[^\s/@]*+@)?({_HOST_PATTERN})",
        hints=("://",),
    ),
    Detector(
        "host",
        "endpoint",
        rf"(?i)(?:host(?:name)?|server|endpoint(?:_url)?){_ASSIGNMENT_OPERATOR_PATTERN}(?:[a-z]+://)?({_HOST_PATTERN})",
        hints=_ASSIGNMENT_OPERATORS,
    ),
)
_SCOPE_END_DETECTOR = Detector(
    "scope_end", "scope_end", r"(\n)(?=[\x20\t\r]*+\n|\[[\w .-]++\]\r?\n|---\r?\n)"
)


def find_credentials(
    docs: DataFrame, text_col: str = "text", detectors: Sequence[Detector] = DETECTORS
) -> DataFrame:
    """Add a ``credentials`` array with each finding's ``kind, role, start, end, linked, match_start``.

    Findings are sorted by start, then by detector. Offsets are zero-based code points with exclusive ends. Each
    detector returns its leftmost non-overlapping matches; matches from different detectors may overlap. ``linked`` is
    true if a complementary part occurs in the same scope, at any distance. ``match_start`` is the offset of the full
    regex match, such as the key that a secret is assigned to.
    Null text has no findings. Rows are scanned independently, so ids may be null or duplicated.
    """
    findings = let(
        sanitize_text(text_col), lambda text: _detect_credentials(text, detectors)
    )
    return with_column_evaluated_once(
        repartition_small_input(docs), "credentials", findings
    )


def redact_credentials(
    scanned_df: DataFrame, text_col: str = "text", placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Replace each merged ``credentials`` span with ``placeholder``. Nulls and texts with no findings are unchanged."""
    # Fixed-width UTF-32 allows slicing by direct offset. The leading space stops U+FEFF from being stripped as a BOM.
    utf32_text = F.encode(sanitize_text(text_col), "UTF-32")
    space = F.lit(" ".encode("utf-32-be"))
    gaps = let(
        merge_spans(F.col("credentials")),
        lambda spans: slice_between_spans(utf32_text, spans, unit=4),
    )
    segments = F.transform(
        gaps, lambda gap: F.substr(F.decode(F.concat(space, gap), "UTF-32"), F.lit(2))
    )
    redacted = F.when(F.size("credentials") > 0, F.array_join(segments, placeholder))
    return scanned_df.withColumn(text_col, redacted.otherwise(F.col(text_col)))


def _detect_credentials(text: Column, detectors: Sequence[Detector]) -> Column:
    def build_findings(parts: Column) -> Column:
        def to_finding(part: Column, linked: Column) -> Column:
            fields = (
                part[name].alias(name) for name in ("kind", "role", "start", "end")
            )
            match_start = part["match_start"].alias("match_start")
            return F.when(
                linked | ~part["weak"],
                F.struct(*fields, linked.alias("linked"), match_start),
            )

        return F.array_compact(F.zip_with(parts, _has_complement(parts), to_finding))

    def with_scope_ends(parts: Column) -> Column:
        return F.when(
            F.size(parts) > 1,
            F.sort_array(
                F.concat(parts, _find_candidates(text, _SCOPE_END_DETECTOR, -1))
            ),
        ).otherwise(parts)

    candidates = F.concat(
        *(
            _find_candidates(text, detector, rank)
            for rank, detector in enumerate(detectors)
        )
    )
    return let(let(candidates, with_scope_ends), build_findings)


def _find_candidates(text: Column, detector: Detector, rank: int) -> Column:
    """Return one detector's candidate parts. End offsets are the cumulative sum of gap and match lengths."""
    pattern = F.lit(detector.pattern)

    def to_candidate(capture: Column, end: Column) -> Column:
        value = capture["value"]
        match_start = end - F.length(capture["match"])
        is_weak = (
            F.lit(True)
            if detector.strong_from is None
            else F.length(value) < detector.strong_from
        )
        labels = F.lit(detector.kind), F.lit(detector.role)
        return F.struct(
            end - F.length(value), F.lit(rank), end, *labels, is_weak, match_start
        )

    gaps = F.split(text, detector.pattern)
    matches = F.regexp_extract_all(text, pattern, 0)
    ends = prefix_scan(
        F.zip_with(gaps, matches, lambda gap, match: F.length(gap) + F.length(match)),
        lambda a, b: a + b,
    )
    captures = F.arrays_zip(F.regexp_extract_all(text, pattern, 1), matches)
    parts = F.zip_with(
        captures.cast("array<struct<value: string, match: string>>"), ends, to_candidate
    ).cast(_CANDIDATES_SCHEMA)
    valid_parts = F.filter(
        parts, lambda part: part["end"] - part["start"] >= detector.least
    )
    has_hint = (
        reduce(or_, map(text.contains, detector.hints))
        if detector.hints
        else F.lit(True)
    )
    return F.when(has_hint & text.rlike(detector.pattern), valid_parts).otherwise(
        F.array().cast(_CANDIDATES_SCHEMA)
    )


def _has_complement(parts: Column) -> Column:
    """Flag each part that has a complementary part before or after it in scope. ``parts`` must be sorted by start."""

    def mirror_span(part: Column) -> Column:
        return part.withField("start", -part["end"]).withField("end", -part["start"])

    has_following = let(
        F.reverse(F.transform(parts, mirror_span)), _has_preceding_complement
    )
    return F.zip_with(
        _has_preceding_complement(parts),
        F.reverse(has_following),
        lambda left, right: left | right,
    )


def _has_preceding_complement(parts: Column) -> Column:
    roles = [*COMPLEMENTARY_ROLES, _SCOPE_END_DETECTOR.role]

    def is_linked(part: Column, last_ends: Column) -> Column:
        scope_start = F.coalesce(
            last_ends[len(COMPLEMENTARY_ROLES)] + 1, F.lit(_MIN_OFFSET_SENTINEL)
        )
        conditions = (
            (part["role"] == role) & (last_ends[roles.index(complement)] >= scope_start)
            for role, complements in COMPLEMENTARY_ROLES.items()
            for complement in complements
        )
        return F.coalesce(reduce(or_, conditions), F.lit(False))

    ends = F.transform(
        parts,
        lambda part: F.array(
            *(F.when(part["role"] == role, part["end"]) for role in roles)
        ),
    )
    last_ends = prefix_scan(
        ends, lambda left, right: F.zip_with(left, right, lambda a, b: F.greatest(a, b))
    )
    return F.zip_with(parts, last_ends, is_linked)
