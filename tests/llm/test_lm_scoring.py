"""Tests for n-gram language model scoring with Stupid Backoff."""

from __future__ import annotations

import random
from collections import Counter
from math import log10

import pytest

from auditlake.llm.lm_scoring import BLOCKS_PER_BUCKET, score_documents
from tests.llm.corpora import lower_ascii, edge_case_rows, split_words


def count_ngrams(texts, order):
    counts = Counter()
    for words in (tuple(split_words(lower_ascii(text))) for text in texts):
        counts[()] += len(words)
        counts.update(
            words[i : i + n]
            for n in range(1, order + 1)
            for i in range(len(words) - n + 1)
        )
    return counts


def brute_force_score(doc_id, text, counts, held_out_counts, order):
    def score_ngram(ngram):
        if not ngram:
            return 1 / max(counts[()] - held_out_counts[()], 1)
        count = counts[ngram] - held_out_counts[ngram]
        return (
            count / (counts[ngram[:-1]] - held_out_counts[ngram[:-1]])
            if count
            else 0.4 * score_ngram(ngram[1:])
        )

    words = tuple(split_words(lower_ascii(text)))
    log_score = sum(
        log10(score_ngram(words[max(end - order, 0) : end]))
        for end in range(1, len(words) + 1)
    )
    return (
        doc_id,
        len(words),
        sum(counts[word,] == held_out_counts[word,] for word in words),
        log_score,
    )


def assert_same_scores(actual, expected):
    actual, expected = (
        sorted(rows, key=lambda row: (repr(row[:3]), row[3]))
        for rows in (actual, expected)
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx([row[3] for row in expected])
    perplexities = [
        10 ** (-log_score / n_words) if n_words else None
        for _, n_words, _, log_score in expected
    ]
    assert [row.perplexity for row in actual] == pytest.approx(perplexities)


def random_rows(seed):
    rng = random.Random(seed)
    vocabulary = ["the"] * 8 + ["The", "é", "É", *map(str, range(12))]
    return [
        (i, " ".join(rng.choices([*vocabulary, f"own{seed}{i}"], k=rng.randint(0, 40))))
        for i in range(80)
    ]


@pytest.mark.parametrize("lane_blocks", [BLOCKS_PER_BUCKET, 3])
def test_leave_one_out_scores_match_brute_force(documents, lane_blocks):
    rows = random_rows(0) + edge_case_rows()
    counts = count_ngrams((text for _, text in rows), 3)
    expected = [
        brute_force_score(doc_id, text, counts, count_ngrams([text], 3), 3)
        for doc_id, text in rows
    ]
    assert_same_scores(
        score_documents(
            documents(rows), block_bytes=500, lane_blocks=lane_blocks
        ).collect(),
        expected,
    )


@pytest.mark.parametrize("training", [random_rows(1), []], ids=["trained", "untrained"])
@pytest.mark.parametrize("lane_blocks", [BLOCKS_PER_BUCKET, 1])
def test_scores_with_separate_training_corpus_match_brute_force(
    documents, training, lane_blocks
):
    rows = random_rows(2) + edge_case_rows(100)
    counts = count_ngrams((text for _, text in training), 2)
    expected = [
        brute_force_score(doc_id, text, counts, Counter(), 2) for doc_id, text in rows
    ]
    scores = score_documents(
        documents(rows), documents(training), order=2, lane_blocks=lane_blocks
    )
    assert_same_scores(scores.collect(), expected)


def test_perplexity_is_null_for_corpus_without_words(documents):
    assert [
        tuple(row) for row in score_documents(documents([(1, None)]), order=1).collect()
    ] == [(1, 0, 0, 0.0, None)]
