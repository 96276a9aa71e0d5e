"""Licence detection using sparse TF-IDF cosine similarity. Runs on the executors."""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise

from repocensus.llm.license_templates import ALL_RIGHTS_RESERVED

# Keywords that mark a lower-cased passage as licence-related, avoiding false positives such as the
# German word "mit". Phrases are reduced to one word, since a notice can be line-wrapped anywhere.
_LICENSE_KEYWORDS = (
    "licen",
    "reserved",
    "domain",
    "released",
    "hereby",
    "redistribution",
    "commons",
    "cc by",
    "cc-by",
    "cc0",
    "gpl",
    "mpl 2",
    "mpl-2",
)

# Words that often precede a licence name but do not help distinguish between licences.
_STOP_WORDS = frozenset(
    "a an available code distributed file is licenced licensed of project released terms the this "
    "under v version work".split()
)
_TERM_PATTERN = re.compile(r"\d+(?:\.\d+)*|[^\W\d_]+?(?=v\d)|[^\W\d_]+")
_COPYRIGHT_PATTERN = re.compile(
    r"(?:copyright|©|\(c\)) *(?:©|\(c\)|\d{4}).*?(?=all rights|\. |$)", re.M
)
_COMMENT_PATTERN = re.compile(r"\s*(?:#|//|/\*|\*|--|;|%|<!--)")
_BLANK_LINE_PATTERN = re.compile(r"\n[^\w\n]*\n")
_SENTENCE_BREAK_PATTERN = re.compile(r"\n|(?<!\bv)\. ")


class LicenseIndex:
    """An inverted index of licence templates, given as ``(spdx_id, text)`` pairs.

    Terms are word unigrams and bigrams, weighted by IDF across licences. Out-of-vocabulary terms
    get the highest IDF, so unrelated words around a licence name lower the cosine similarity.

    ``cues`` lists the prefilter keywords, at least one of which a notice must contain. A template
    with none of the default keywords adds its longest word to the list.
    """

    def __init__(self, templates: Sequence[tuple[str, str]], min_score: float):
        self.cues = _build_prefilter_keywords([text.lower() for _, text in templates])
        self._min_score = min_score
        self._licenses = [spdx_id for spdx_id, _ in templates]
        term_counts = [_count_terms(text.lower()) for _, text in templates]
        term_license_pairs = {
            (term, spdx_id)
            for spdx_id, terms in zip(self._licenses, term_counts)
            for term in terms
        }
        num_licenses = len(set(self._licenses))
        doc_freqs = Counter(term for term, _ in term_license_pairs)
        self._idf = {
            term: math.log(1 + num_licenses / doc_freq)
            for term, doc_freq in doc_freqs.items()
        }
        self._highest_idf = math.log(1 + num_licenses)
        self._postings = defaultdict(list)
        for template_id, terms in enumerate(term_counts):
            for term, weight in self._unit_vector(terms).items():
                self._postings[term].append((template_id, weight))

    def identify(
        self, text: str, *, is_license_file: bool
    ) -> tuple[str | None, float | None]:
        """Return the licence that best matches any passage of ``text``, and its cosine similarity.

        A licence takes precedence over "All rights reserved", which often appears above one. Ties
        are broken by the first identifier in code point order.
        """
        text = _COPYRIGHT_PATTERN.sub("", text.lower())
        passages = {
            passage
            for passage in _iter_passages(text)
            if any(keyword in passage for keyword in self.cues)
        }
        if is_license_file:
            passages.add(text)
        matches = [
            (
                self._licenses[template_id] == ALL_RIGHTS_RESERVED,
                -round(score, 9),
                self._licenses[template_id],
            )
            for passage in passages
            for template_id, score in self.cosines(passage).items()
            if score >= self._min_score
        ]
        if not matches:
            return None, None
        _, negated_score, spdx_id = min(matches)
        return spdx_id, -negated_score

    def cosines(self, passage: str) -> dict[int, float]:
        """Return a lower-case passage's cosine similarity to each template it shares a term with."""
        scores = defaultdict(float)
        for term, weight in self._unit_vector(_count_terms(passage)).items():
            for template_id, template_weight in self._postings.get(term, ()):
                scores[template_id] += weight * template_weight
        return scores

    def _unit_vector(self, term_counts: Counter) -> dict[str, float]:
        weights = {
            term: (1 + math.log(count)) * self._idf.get(term, self._highest_idf)
            for term, count in term_counts.items()
        }
        norm = math.hypot(*weights.values())
        return {term: weight / norm for term, weight in weights.items()}


def _build_prefilter_keywords(template_texts: Sequence[str]) -> list[str]:
    unmatched_texts = (
        text
        for text in template_texts
        if not any(keyword in text for keyword in _LICENSE_KEYWORDS)
    )
    longest_words = {
        max(words, key=len)
        for words in map(_TERM_PATTERN.findall, unmatched_texts)
        if words
    }
    return [*_LICENSE_KEYWORDS, *sorted(longest_words)]


def _iter_passages(text: str) -> Iterator[str]:
    """Yield passages that could be a notice: sentences, lines, paragraphs and comment blocks."""
    lines = text.split("\n")
    yield from _SENTENCE_BREAK_PATTERN.split(text)
    yield from lines
    yield from _BLANK_LINE_PATTERN.split(text)
    for is_comment, block in groupby(
        lines, lambda line: bool(_COMMENT_PATTERN.match(line))
    ):
        if is_comment:
            yield "\n".join(block)


def _count_terms(passage: str) -> Counter:
    tokens = _TERM_PATTERN.findall(passage.replace("licence", "license"))
    words = [token.removesuffix(".0") for token in tokens if token not in _STOP_WORDS]
    return Counter([*words, *map(" ".join, pairwise(words))])
