"""Credential detection, using regex rules for known formats and randomness tests for everything else.

Every long token and subtoken goes through a set of randomness tests. Tokens for which randomness is rejected
are treated as words, names or paths, and the rest are reported. Rejection thresholds are computed over the whole
corpus with the Benjamini-Hochberg procedure, separately for each length band because the tests gain power with
token length. This takes two passes over the data, and only a small histogram is shuffled.
"""

import math
import re
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, inline

from shelflake.llm.arrays import merge_spans
from shelflake.llm.documents import text_bytes, with_struct_fields
from shelflake.llm.randomness import ALPHABETS, randomness_p_value, infer_encoding
from shelflake.llm.tasks import apply_block_udf


class Rule(NamedTuple):
    """A regex rule. A match of `pattern` is reported if capture group `group` has at least `min_length` characters."""

    pattern: str
    group: int
    min_length: int


# Known credential formats: a value assigned to a sensitive name, a cloud access key, and a long hex string.
RULES = {
    "assign": Rule(
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": Rule(r"AKIA[A-Z0-9]+", 0, 20),
    "hex": Rule(r"[0-9a-f]{24,}", 0, 24),
}
REDACTION_MASK = "[SECRET]"

# The tests have too little statistical power on shorter tokens.
_TOKEN_PATTERN = r"[A-Za-z0-9+/_-]{16,}"
# A key may be embedded in a longer token: as a path segment, after a prefix, or as an alphanumeric run.
_SUBTOKEN_PATTERNS = [
    re.compile(f"[A-Za-z0-9{extra_chars}]{{16,}}") for extra_chars in ("_-", "+/", "")
]
# Words and names are common below this length. A separate band stops them biasing the threshold for longer tokens.
_SHORT_TOKEN_THRESHOLD = 20
# P-values are binned into log-scale levels, 20 per power of ten. A higher level means a smaller p-value.
_LEVELS_PER_DECADE = 20
_MAX_LEVEL = 20 * _LEVELS_PER_DECADE


def compute_fdr_thresholds(
    docs: DataFrame, false_discovery_rate: float
) -> dict[int, int]:
    """Return, for each length band, the minimum p-value level at which a token is classified as non-random.

    Among a band's tokens classified as non-random, the expected fraction that is random is at most `false_discovery_rate`.
    """

    def score_tokens(texts: pa.Array) -> list[list]:
        scores_by_row = [[] for _ in range(len(texts))]
        for row_idx, _, band, level in _score_candidate_tokens(texts):
            scores_by_row[row_idx].append((band, level))
        return [scores_by_row]

    scored_df = docs.select(
        apply_block_udf(
            score_tokens, "tokens array<struct<band: int, level: int>>", text_bytes()
        ).alias("found")
    )
    histogram_df = (
        scored_df.select(inline("found.tokens")).groupBy("band", "level").count()
    )
    band_window = Window.partitionBy("band")
    cumulative_fraction = F.sum("count").over(
        band_window.orderBy(desc("level"))
    ) / F.sum("count").over(band_window)
    max_p_value = F.pow(10.0, -col("level") / _LEVELS_PER_DECADE)
    significant_df = histogram_df.withColumn(
        "passes", max_p_value <= false_discovery_rate * cumulative_fraction
    ).filter("passes")
    return dict(significant_df.groupBy("band").min("level").collect())


def scan(docs: DataFrame, false_discovery_rate: float = 0.01) -> DataFrame:
    """Scan each text in full, adding `secrets` (the findings) and `redacted_text` (the text with them masked).

    Each finding has a `kind`, a `start` and an exclusive `end`, with offsets in code points. `kind` is a key of
    `RULES` or `random_<encoding>`. Findings are sorted by `start`; on ties, rule matches come first, in `RULES`
    order. A random token contained in a rule match is not reported separately.

    Null and empty texts have no findings and are left unchanged. Ids are ignored, and duplicate rows get identical
    findings. Existing columns with the output names are overwritten. Empty input returns an empty DataFrame.
    """
    thresholds = compute_fdr_thresholds(docs, false_discovery_rate)

    def detect_and_redact(texts: pa.Array) -> tuple[list, list]:
        findings_by_row = _detect_secrets(texts, thresholds)
        return findings_by_row, [
            _redact_text(_decode_row(texts, row_idx), spans) if spans else None
            for row_idx, spans in enumerate(findings_by_row)
        ]

    output_schema = "secrets array<struct<kind: string, start: long, end: long>>, redacted_text string"
    scanned_df = with_struct_fields(
        docs, apply_block_udf(detect_and_redact, output_schema, text_bytes())
    )
    return scanned_df.withColumn(
        "redacted_text", coalesce("redacted_text", col("text").cast("string"))
    )


def _detect_secrets(
    texts: pa.Array, thresholds: Mapping[int, int]
) -> list[list[tuple[str, int, int]]]:
    findings_by_row = [[] for _ in range(len(texts))]
    for kind, rule in RULES.items():
        for row_idx, match in _find_matches(texts, rule.pattern):
            if len(match[rule.group]) >= rule.min_length:
                findings_by_row[row_idx].append((kind, *match.span()))
    for row_idx, finding, band, level in _score_candidate_tokens(texts):
        if level < thresholds.get(band, math.inf):
            findings_by_row[row_idx].append(finding)
    return [
        list(_deduplicate_findings(sorted(findings, key=lambda finding: finding[1])))
        for findings in findings_by_row
    ]


def _deduplicate_findings(
    findings: list[tuple[str, int, int]],
) -> Iterator[tuple[str, int, int]]:
    """Drop random tokens contained in an earlier finding. `findings` must be sorted by start offset."""
    max_end = 0
    for kind, start, end in findings:
        if kind in RULES or end > max_end:
            yield kind, start, end
        max_end = max(max_end, end)


def _score_candidate_tokens(
    texts: pa.Array,
) -> Iterator[tuple[int, tuple[str, int, int], int, int]]:
    """Yield (row index, candidate finding, length band, p-value level) for each token that matches an encoding."""
    for row_idx, match in _find_matches(texts, _TOKEN_PATTERN):
        subtoken_spans = (
            subtoken.span()
            for pattern in _SUBTOKEN_PATTERNS
            for subtoken in pattern.finditer(match.string, *match.span())
        )
        for start, end in sorted(
            {match.span(), *subtoken_spans}, key=lambda span: (span[0], -span[1])
        ):
            if encoding := infer_encoding(token := match.string[start:end]):
                p_value = max(randomness_p_value(token, ALPHABETS[encoding]), 1e-300)
                level = min(int(-math.log10(p_value) * _LEVELS_PER_DECADE), _MAX_LEVEL)
                band = (
                    0
                    if len(token) < _SHORT_TOKEN_THRESHOLD
                    else int(2 * math.log2(len(token)))
                )
                yield row_idx, (f"random_{encoding}", start, end), band, level


def _find_matches(texts: pa.Array, pattern: str) -> Iterator[tuple[int, re.Match]]:
    """Yield (row index, match) pairs, pre-filtering the rows with Arrow's much faster regex engine."""
    for row_idx in pc.indices_nonzero(
        pc.match_substring_regex(texts, pattern)
    ).to_pylist():
        for match in re.finditer(pattern, _decode_row(texts, row_idx), re.ASCII):
            yield row_idx, match


def _decode_row(texts: pa.Array, row_idx: int) -> str:
    return texts[row_idx].as_py().decode(errors="replace")


def _redact_text(text: str, findings: list[tuple[str, int, int]]) -> str:
    starts, ends = zip(*merge_spans((start, end) for _, start, end in findings))
    return REDACTION_MASK.join(
        text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
    )
