"""License notice detection using a positional inverted index of rare words.

The index stores each template's anchor words, those with the highest inverse document frequency (IDF)
across templates, along with their offsets. Each anchor word in a text votes for the position where its
template would start. A position with at least two votes is a candidate, which is then verified: the span
must contain all of the template's key phrases and most of its bigrams.

The index is a literal in the query plan, so detection is a single pass of column expressions with no shuffle.
"""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import pairwise
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_intersect,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    forall,
    from_json,
    get,
    greatest,
    lit,
    map_keys,
    size,
    sort_array,
    transform,
    when,
)

from auditlake.llm.expressions import (
    project_struct_once,
    find_all,
    let,
    lower_ascii,
    word_ngrams,
    make_struct,
    text_or_empty,
)
from auditlake.llm.license_templates import TEMPLATES, LicenseTemplate
from auditlake.llm.tables import doc_id

#: Matches runs of digits, a-z and non-ASCII characters. Expects lowercased text.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Common in ordinary text, so they make poor anchors even if few templates contain them.
_STOP_WORDS = frozenset(
    "a all and any are as by for in is it of or that the this to with you".split()
)
#: Number of template words per anchor word, and per tolerated word insertion.
_WORDS_PER_ANCHOR = 3

_POSTINGS_SCHEMA = "map<string, array<struct<template: int, offset: int>>>"
_TEMPLATE_METADATA_SCHEMA = "array<struct<label: string, size: int, slack: int, pairs: array<string>, phrases: array<string>>>"


def find_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_score: float = 0.7,
) -> DataFrame:
    """Detect license notices, returning ``doc_id``, ``n_words`` and ``notices`` per input row.

    Each notice has a zero-based start position (``word``), an index into ``templates`` (``template``), that
    template's ``label``, and a ``score``: the fraction of the template's word bigrams that were found. Words
    are split on non-alphanumeric ASCII characters, and matching is case-insensitive for ASCII letters only.
    Notices are sorted by position. All notices at the same position are reported, in template order.

    Null and empty texts have no words or notices, and long texts are not truncated. Null and duplicate
    ids are passed through. Other columns are ignored, and empty input gives an empty result.
    """
    index = build_rare_word_index(templates)
    postings = _json_literal(index, _POSTINGS_SCHEMA)
    template_metadata = _json_literal(
        [_build_template_metadata(template) for template in templates],
        _TEMPLATE_METADATA_SCHEMA,
    )
    words, rare_words = col("words"), col("rare")

    def get_votes(word: Column, position: Column) -> Column:
        starts = transform(
            postings[word],
            lambda posting: make_struct(
                word=position - posting.offset, template=posting.template
            ),
        )
        return when(array_contains(rare_words, word), starts)

    def select_candidates(votes: Column) -> Column:
        return F.filter(
            votes,
            lambda vote, i: (vote == get(votes, i + 1))
            & ~vote.eqNullSafe(get(votes, i - 1)),
        )

    candidates = let(
        sort_array(flatten(array_compact(transform(words, get_votes)))),
        select_candidates,
    )
    notices = F.filter(
        transform(
            candidates,
            lambda candidate: let(
                template_metadata[candidate.template],
                lambda template: _verify_candidate(candidate, template),
            ),
        ),
        lambda notice: notice.score >= min_score,
    )
    notices = let(
        notices, lambda matches: _deduplicate_notices(matches, template_metadata)
    )
    return (
        documents.select(doc_id(), text_or_empty().alias("text"))
        .select(
            "doc_id",
            project_struct_once(
                make_struct(words=find_all(lower_ascii(col("text")), _WORD_PATTERN))
            ),
        )
        .select(
            "*",
            project_struct_once(
                make_struct(rare=array_intersect(words, map_keys(postings)))
            ),
        )
        .select(
            "doc_id",
            size(words).cast("long").alias("n_words"),
            when(size(rare_words) > 0, notices).otherwise(array()).alias("notices"),
        )
    )


def build_rare_word_index(
    templates: Sequence[LicenseTemplate],
) -> dict[str, list[dict[str, int]]]:
    """Build an inverted index from each template's highest-IDF words to their (template, offset) postings."""
    tokenized_templates = [_tokenize(template.text) for template in templates]
    if any(len(words) < 2 for words in tokenized_templates):
        raise ValueError("A template needs two words or more.")
    doc_frequencies = Counter(
        word for words in tokenized_templates for word in set(words)
    )
    idf = {
        word: -1 if word in _STOP_WORDS else log(len(templates) / frequency)
        for word, frequency in doc_frequencies.items()
    }
    index = defaultdict(list)
    for template_id, words in enumerate(tokenized_templates):
        ranked_words = sorted(
            enumerate(words), key=lambda entry: (-idf[entry[1]], -len(entry[1]))
        )
        for offset, word in ranked_words[: max(2, len(words) // _WORDS_PER_ANCHOR)]:
            index[word].append({"template": template_id, "offset": offset})
    return dict(index)


def _tokenize(text: str) -> list[str]:
    return re.findall(_WORD_PATTERN, text.encode().lower().decode())


def _build_template_metadata(template: LicenseTemplate) -> dict:
    words = _tokenize(template.text)
    return {
        "label": template.label,
        "size": len(words),
        "slack": len(words) // _WORDS_PER_ANCHOR if template.key_phrases else 0,
        "pairs": sorted({" ".join(bigram) for bigram in pairwise(words)}),
        "phrases": [
            f" {' '.join(_tokenize(phrase))} "
            for phrase in template.key_phrases or [template.text]
        ],
    }


def _json_literal(value: object, schema: str) -> Column:
    return from_json(lit(json.dumps(value)), schema)


def _verify_candidate(candidate: Column, template: Column) -> Column:
    """Build the notice struct for a candidate match. Its score is null if a key phrase is missing."""

    def score_span(span: Column) -> Column:
        padded_text = concat(lit(" "), concat_ws(" ", span), lit(" "))
        matched_bigrams = array_intersect(template.pairs, word_ngrams(span, 2))
        has_all_phrases = forall(
            template.phrases, lambda phrase: padded_text.contains(phrase)
        )
        return when(has_all_phrases, size(matched_bigrams) / size(template.pairs))

    span_start = greatest(candidate.word - template.slack, lit(0))
    span = F.slice(
        "words",
        span_start + 1,
        candidate.word + template.size + template.slack - span_start,
    )
    return make_struct(
        word=greatest(candidate.word, lit(0)),
        template=candidate.template,
        label=template.label,
        score=let(span, score_span),
    )


def _deduplicate_notices(notices: Column, template_metadata: Column) -> Column:
    """Drop consecutive matches of the same template at nearby positions.

    An inserted or missing word shifts the subsequent votes, so the same notice can be detected twice.
    """

    def is_duplicate(notice: Column, previous: Column) -> Column:
        is_nearby = (
            notice.word - previous.word <= template_metadata[notice.template].slack
        )
        return coalesce((notice.template == previous.template) & is_nearby, lit(False))

    return F.filter(
        notices, lambda notice, i: ~is_duplicate(notice, get(notices, i - 1))
    )
