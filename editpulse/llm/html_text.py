"""Extract the main content of web pages using text-to-tag ratios.

Based on Weninger, Hsu and Han, "CETR: Content Extraction via Tag Ratios" (2010). A line here is a
text block rather than a source line, so minified pages need no special handling.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from editpulse.llm.batches import iter_string_batches
from editpulse.llm.html_lines import Line, parse_lines

# Standard deviation of the Gaussian smoothing kernel, in lines.
SIGMA = 1.0

# Weight applied to text that the page marks as its article or main content.
MARKED_WEIGHT = 2.0


def compute_tag_ratios(lines: list[Line]) -> np.ndarray:
    """Return characters per tag for each line, excluding link text and boilerplate."""
    char_counts = [0 if line.context.furniture else line.prose for line in lines]
    return np.array(char_counts) / np.maximum([line.tags for line in lines], 1)


def smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Apply a Gaussian moving average, renormalizing the kernel at the boundaries."""
    radius = int(3 * sigma + 0.5)
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    averages = np.convolve(values, kernel) / np.convolve(np.ones(len(values)), kernel)
    return averages[radius : radius + len(values)]


def cluster_threshold(values: np.ndarray) -> float:
    """Return the threshold between two clusters that minimizes within-cluster variance."""
    sorted_values = np.sort(values)
    low_counts = np.arange(1, len(sorted_values))
    sums = np.cumsum(sorted_values)
    low_means = sums[:-1] / low_counts
    high_means = (sums[-1] - sums[:-1]) / low_counts[::-1]
    best_split = np.argmax(
        low_counts * low_counts[::-1] * (high_means - low_means) ** 2
    )
    return (low_means[best_split] + high_means[best_split]) / 2


def _score_lines(lines: list[Line], sigma: float) -> np.ndarray:
    """Score high-density lines as weighted non-link length times density, and the rest as 0.

    A line is high-density if both its raw and smoothed tag ratios reach the threshold.
    """
    weights = np.where(
        [line.context.article for line in lines], _get_marked_weight(lines), 1
    )
    # Use a log scale so that one very long paragraph does not make the others look like markup.
    ratios = np.log1p(weights * compute_tag_ratios(lines))
    smoothed = smooth(ratios, sigma)
    density = np.minimum(ratios, smoothed)
    # Append a zero to represent pure markup, so that a content-only page is not split in two.
    threshold = min(cluster_threshold(np.append(smoothed, 0)), density.max())
    return np.where(
        density >= threshold, density * weights * [line.prose for line in lines], 0
    )


def _get_marked_weight(lines: list[Line]) -> float:
    """Return the weight for marked text, or 1 if the page title is outside it, as with teasers."""
    contexts = (line.context for line in lines)
    title_article_ids = [
        x.article for x in contexts if x.heading == 1 and not x.furniture
    ]
    return 1.0 if title_article_ids and not any(title_article_ids) else MARKED_WEIGHT


def _select_content_candidates(
    lines: list[Line], sigma: float
) -> tuple[list[Line], set[int]]:
    """Return the candidate content lines and the ids of regions with high-density candidates.

    Unmarked lines are dropped only if a single marked element exceeds their combined score.
    """
    scored = list(zip(lines, _score_lines(lines, sigma).tolist())) if lines else []
    article_scores = Counter()
    for line, score in scored:
        article_scores[line.context.article] += score
    if article_scores[0] < max(article_scores.values(), default=0):
        scored = [(line, score) for line, score in scored if line.context.article]
    return [line for line, _ in scored], {
        line.context.region for line, score in scored if score
    }


def extract_page_text(html: str, sigma: float = SIGMA) -> str:
    """Extract the regions of a page that contain high-density lines, plus the prose between them.

    Regions are kept whole so that short paragraphs, lists and headings stay with their article.
    All regions are scored; text marked as the article only receives a higher weight.
    """
    lines, regions = _select_content_candidates(parse_lines(html), sigma)
    if not regions:
        return ""

    lines = [line for line in lines if not line.context.furniture]
    content_indices = [
        index for index, line in enumerate(lines) if line.context.region in regions
    ]
    start = content_indices[0]
    while start and lines[start - 1].context.heading:
        start -= 1
    return "\n".join(
        line.text
        for line in lines[start : content_indices[-1] + 1]
        if line.context.region in regions or 2 * line.link_chars < len(line.text)
    )


def main_text(html: Column | str, sigma: float = SIGMA) -> Column:
    """Extract article text from full HTML pages, dropping menus, ads, comments, scripts, etc.

    Each block becomes one line, with entities decoded and whitespace collapsed. Null pages and
    pages without main content yield an empty string. Unclosed and unmatched tags are tolerated.
    If a page is truncated inside a tag or comment, the incomplete markup is dropped.
    """
    if sigma <= 0:
        raise ValueError("sigma must be positive")

    @F.arrow_udf("string")
    def extract_main_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in iter_string_batches(batches):
            yield pa.array(
                [extract_page_text(page, sigma) for page in pages], pa.string()
            )

    return extract_main_text(html)
