"""Extract a page's article as its maximum-scoring subsequence of words and tags.

See Pasternack and Roth, "Extracting Article Text from the Web with Maximum Subsequence Segmentation"
(2009). Labelled pages are used to estimate the probability that each token kind is in the article. A
word's score is that probability (positive), and a tag's score is its logarithm (negative). A single
linear scan then finds the contiguous region with the highest sum.
"""

import math
from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tarebook.llm import page_tokens as page
from tarebook.llm.page_tokens import Mark, Token, tokenize_page
from tarebook.llm.texts import to_utf8_bytes, with_text_metrics
from tarebook.operators.schema import require_columns
from tarebook.operators.tasks import Rows, map_rows

SAMPLE_PAGES = 5000

# Smoothing pseudo-count: the prior for a token kind has the weight of this many labelled tokens.
_PRIOR_TOKENS = 20
_MIN_PROBABILITY = 1e-6

TokenKind = tuple[str, bool, str]


@dataclass(frozen=True)
class TokenWeights:
    """In-article and total counts of labelled tokens, per token kind."""

    counts: Mapping[TokenKind, tuple[int, int]] = field(default_factory=dict)

    def score(self, kind: TokenKind) -> float:
        article_count, total_count = self.counts.get(kind, (0, 0))
        probability = (article_count + _PRIOR_TOKENS * _token_prior(*kind)) / (
            total_count + _PRIOR_TOKENS
        )
        return math.log(probability) if kind[1] else probability


def fit_weights(
    pages: DataFrame, sample_pages: int | None = SAMPLE_PAGES
) -> TokenWeights:
    """Fit token weights on about ``sample_pages`` pages, sampled by a hash of ``html``, or on all if ``None``.

    A page's label is its ``main_text`` if that column exists and is not null. Otherwise, a page with
    ``<article>`` or ``<main>`` markup is pseudo-labelled with its best-scoring region under the priors,
    and other pages are skipped. Each marked page is also counted as if it were unmarked, which provides
    the weights for pages without that markup.
    """
    require_columns(pages, ["html"], "Fitting extraction weights")
    label = col("main_text") if "main_text" in pages.columns else lit(None)
    inputs = pages.select(
        to_utf8_bytes("html").alias("html"), label.cast("string").alias("main_text")
    )
    if sample_pages is not None:
        inputs = inputs.filter(
            pmod(xxhash64("html"), lit(max(pages.count(), 1))) < sample_pages
        )
    partial_counts = map_rows(
        inputs,
        _count_token_labels,
        "zone string, is_tag boolean, name string, inside long, seen long",
    )
    # Safe to collect: unknown elements are treated as ``div``, so there are only a few hundred token kinds.
    counts = (
        partial_counts.groupBy("zone", "is_tag", "name").sum("inside", "seen").collect()
    )
    return TokenWeights({tuple(row[:3]): tuple(row[3:]) for row in counts})


def with_main_text(pages: DataFrame, weights: TokenWeights) -> DataFrame:
    """Extract the article from each full ``html`` page into ``text``, replacing any existing column of that name.

    Character references are decoded and whitespace is collapsed to single spaces. Ads and other
    boilerplate within the best region are dropped. Null, empty and boilerplate-only pages produce an
    empty string, and malformed markup is parsed leniently. Ties go to the first region. Rows are
    processed independently, so duplicate rows and empty tables need no special handling.
    """
    require_columns(pages, ["html"], "Extracting main text")

    def extract_batch(htmls: list[bytes]) -> dict[str, list[str]]:
        return {"text": [extract_main_text(html.decode(), weights) for html in htmls]}

    return with_text_metrics(pages, extract_batch, "text string", to_utf8_bytes("html"))


def extract_main_text(html: str, weights: TokenWeights) -> str:
    tokens = tokenize_page(html)
    region = tokens[_find_article_region(tokens, weights)]
    return " ".join(
        "".join(token.text for token in region if token.zone != page.FURNITURE).split()
    )


def find_max_sum_region(scores: Iterable[float]) -> slice:
    """Return the first maximum-sum slice (Kadane's algorithm), or an empty slice if no score is positive."""
    best_sum = 0.0
    best_region = slice(0, 0)
    running_sum = 0.0
    start = 0
    for i, score in enumerate(scores):
        if running_sum <= 0:
            running_sum, start = 0.0, i
        running_sum += score
        if running_sum > best_sum:
            best_sum = running_sum
            best_region = slice(start, i + 1)
    return best_region


def _find_article_region(tokens: list[Token], weights: TokenWeights) -> slice:
    scores = {kind: weights.score(kind) for kind in {token[:3] for token in tokens}}
    return find_max_sum_region(scores[token[:3]] * token.weight for token in tokens)


def _token_prior(zone: str, is_tag: bool, name: str) -> float:
    if zone in (page.OUTSIDE, page.FURNITURE):
        return _MIN_PROBABILITY
    if mark := Mark.of(zone):
        if not is_tag:
            return _word_prior(mark)
        if mark.length == "long" or mark.title == "own":
            return 1 - _MIN_PROBABILITY
    if is_tag:
        return (
            0.8
            if name in page.INLINE_TAGS
            else 0.6 if name in page.PROSE_TAGS else 0.005
        )
    return 0.1 if name == "a" else 0.9 if name in page.PROSE_TAGS else 0.5


def _word_prior(mark: Mark) -> float:
    """Return the prior for words in a marked element, based on its length and the title's location.

    An article element is usually a teaser or a comment if the title is elsewhere on the page.
    """
    if mark.length == "long":
        return (
            0.15
            if mark.claim == "article" and mark.title == "elsewhere"
            else 1 - _MIN_PROBABILITY
        )
    return (
        0.5
        if mark.title == "own" or mark.claim == "article" and mark.title != "elsewhere"
        else 0.05
    )


def _find_labelled_region(tokens: list[Token], main_text: str | None) -> range:
    """Return the token indices from the article's first text run to its last."""
    if main_text is None:
        is_marked = any(map(Mark.of, {token.zone for token in tokens}))
        return (
            range(len(tokens))[_find_article_region(tokens, TokenWeights())]
            if is_marked
            else range(0)
        )

    def score_label_match(token: Token) -> int:
        if token.is_tag or token.zone == page.FURNITURE:
            return 0
        return (
            token.weight if " ".join(token.text.split()) in main_text else -token.weight
        )

    return range(len(tokens))[find_max_sum_region(map(score_label_match, tokens))]


def _count_token_labels(pages: Rows) -> Rows:
    article_counts = Counter()
    total_counts = Counter()
    for row in pages:
        tokens = tokenize_page(row["html"].decode())
        region = _find_labelled_region(tokens, row["main_text"])
        for i, token in enumerate(tokens if region else ()):
            in_article = i in region and token.zone != page.FURNITURE
            for zone in (
                {token.zone}
                if token.zone == page.FURNITURE
                else {token.zone, page.UNMARKED}
            ):
                total_counts[zone, token.is_tag, token.name] += token.weight
                article_counts[zone, token.is_tag, token.name] += (
                    token.weight * in_article
                )
    for kind, count in total_counts.items():
        yield {
            "zone": kind[0],
            "is_tag": kind[1],
            "name": kind[2],
            "inside": article_counts[kind],
            "seen": count,
        }
