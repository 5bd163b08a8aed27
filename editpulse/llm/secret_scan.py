"""Detect and redact credentials in text, using only native Spark expressions and no shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from editpulse.llm.columns import let
from editpulse.llm.randomness import ordinary_text_p_value, filter_by_fdr

# Known secret formats as (regex, capture group of the secret, minimum secret length).
# The group must extend to the end of the match.
KNOWN_SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}

RANDOM_KIND = "random"
SECRET_KINDS = (*KNOWN_SECRET_PATTERNS, RANDOM_KIND)

# Strings to test for randomness. Shorter ones are indistinguishable from words.
CANDIDATE_PATTERN = r"[A-Za-z0-9+/_-]{20,}"

# A prefix or path can mask a key's encoding, so these parts of a failed candidate are tested too.
ALPHANUMERIC_RUN_PATTERN = r"[A-Za-z0-9]{20,}"

PLACEHOLDER = "[SECRET]"

_CUMSUM_BLOCK_SIZE = 128


def _running_totals(values: Column) -> Column:
    """Return the cumulative sums of a non-empty array, using blocks to avoid quadratic time."""

    def scan(items: Column, initial: Column) -> Column:
        return F.aggregate(
            items,
            F.array(initial),
            lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x),
        )

    def add_block_offsets(blocks: Column) -> Column:
        offsets = scan(
            F.transform(blocks, lambda sums: F.element_at(sums, -1)), F.lit(0)
        )
        return F.zip_with(
            blocks,
            F.slice(offsets, 1, F.size(blocks)),
            lambda sums, offset: F.transform(
                F.slice(sums, 2, _CUMSUM_BLOCK_SIZE), lambda x: x + offset
            ),
        )

    def scan_blocks(items: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(items), F.lit(_CUMSUM_BLOCK_SIZE))
        return F.transform(
            starts,
            lambda start: scan(F.slice(items, start, _CUMSUM_BLOCK_SIZE), F.lit(0)),
        )

    return F.flatten(let(let(values, scan_blocks), add_block_offsets))


def _find_matches(text: Column, pattern: str) -> Column:
    """Return the ``value`` and ``end`` offset of every regex match."""

    def add_end_offsets(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        with_offsets = F.zip_with(
            matches,
            _running_totals(lengths),
            lambda value, end: F.struct(value.alias("value"), end.alias("end")),
        )
        return F.when(F.size(matches) > 0, with_offsets).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), add_end_offsets)


def _find_known_secrets(
    text: Column, pattern: str, group: int, min_length: int, with_names: bool
) -> Column:
    def extract_secret(match: Column) -> Column:
        return match.withField("value", F.regexp_extract(match.value, pattern, group))

    matches = F.filter(
        _find_matches(text, pattern),
        lambda match: F.length(extract_secret(match).value) >= min_length,
    )
    return matches if with_names else F.transform(matches, extract_secret)


def _find_random_secrets(text: Column, fdr: float) -> Column:
    def score_match(match: Column) -> Column:
        return F.struct(
            ordinary_text_p_value(match.value).alias("p"), match.alias("match")
        )

    def expand_candidate(candidate: Column) -> Column:
        value = candidate.match.value
        start = candidate.match.end - F.length(candidate.match.value)
        parts = F.filter(
            _find_matches(value, ALPHANUMERIC_RUN_PATTERN),
            lambda part: part.value != value,
        )
        scored_parts = F.transform(
            parts, lambda part: score_match(part.withField("end", start + part.end))
        )
        return F.when(
            candidate.p > fdr, F.concat(F.array(candidate), scored_parts)
        ).otherwise(F.array(candidate))

    candidates = F.transform(_find_matches(text, CANDIDATE_PATTERN), score_match)
    return filter_by_fdr(F.flatten(F.transform(candidates, expand_candidate)), fdr)[
        "match"
    ]


def _matches_to_spans(matches: Column, kind: str) -> Column:
    return F.transform(
        matches,
        lambda match: F.struct(
            (match.end - F.length(match.value)).alias("start"),
            F.lit(SECRET_KINDS.index(kind)).alias("rank"),
            match.end.alias("end"),
            F.lit(kind).alias("kind"),
        ),
    )


def find_secrets(
    text: Column | str, false_discovery_rate: float = 0.05, *, with_names: bool = False
) -> Column:
    """Return all secrets in the text as an array of ``start``, ``end`` and ``kind`` structs.

    Offsets are zero-based code point positions, and the end is exclusive. Spans are sorted by
    start, then in ``SECRET_KINDS`` order; spans of different kinds may overlap. Null or empty text
    returns an empty array.

    Matches of known patterns are always reported. Any other long string, or failing that a long
    substring between separators, is reported as ``random`` if it passes the tests in
    :mod:`~editpulse.llm.randomness`. The false discovery rate is controlled per text.

    An assignment's span covers only its value, which is the part to redact. With ``with_names`` it
    covers the full match, from a name such as ``password`` to the end of the value.
    """
    if not 0 <= false_discovery_rate < 1:
        raise ValueError("false_discovery_rate must be at least 0 and below 1")
    text = F.coalesce(text, F.lit(""))
    by_kind = {
        kind: _find_known_secrets(text, *spec, with_names)
        for kind, spec in KNOWN_SECRET_PATTERNS.items()
    }
    by_kind[RANDOM_KIND] = _find_random_secrets(text, false_discovery_rate)
    spans = F.sort_array(
        F.concat(
            *(_matches_to_spans(matches, kind) for kind, matches in by_kind.items())
        )
    )
    return F.transform(spans, lambda span: span.dropFields("rank"))


def redact(text: Column, spans: Column, placeholder: str = PLACEHOLDER) -> Column:
    """Replace each run of overlapping or adjacent spans with a single placeholder.

    Text with no spans, including null text, is returned unchanged.
    """

    def find_gaps(secret_spans: Column) -> Column:
        # A gap exists exactly where the i-th end precedes the (i + 1)-th start.
        gap_starts = F.array_prepend(F.sort_array(secret_spans["end"]), 0)
        gap_ends = F.array_append(F.sort_array(secret_spans["start"]), F.length(text))
        gaps = F.zip_with(
            gap_starts,
            gap_ends,
            lambda start, end: F.struct(start.alias("at"), (end - start).alias("n")),
        )
        return F.filter(
            gaps, lambda gap, i: (gap.n > 0) | (i == 0) | (i == F.size(secret_spans))
        )

    def replace_spans(secret_spans: Column) -> Column:
        segments = let(
            F.split(text, ""),
            lambda chars: F.transform(
                find_gaps(secret_spans),
                lambda gap: F.array_join(F.slice(chars, gap.at + 1, gap.n), ""),
            ),
        )
        return F.when(
            F.size(secret_spans) > 0, F.array_join(segments, placeholder)
        ).otherwise(text)

    return let(spans, replace_spans)
