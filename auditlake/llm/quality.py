"""Rule-based quality filtering, as a cascade that short-circuits at the first rule that rejects a document.

Rule order affects only the cost, never whether a document is kept. Each rule is therefore profiled on a
sample, and the rules are ordered by documents rejected per second. All rules are row-level column
expressions, so only the sample is shuffled.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat_ws,
    get,
    greatest,
    isnull,
    least,
    length,
    lit,
    regexp_replace,
    rtrim,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from auditlake.functions.columns import first_matching_label
from auditlake.llm.expressions import (
    array_sum,
    project_struct_once,
    find_all,
    let,
    make_struct,
    text_or_empty,
)
from auditlake.llm.tables import doc_id, materialize, pack_row_struct

SAMPLE_ROWS = 400


def _make_char_counter(char_class: str) -> Callable[[Column, Column], Column]:
    return lambda text, _: length(text) - length(
        regexp_replace(text, f"{char_class}+", "")
    )


def _non_blank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(array_distinct(values))


def _filter_duplicated_by_key(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements whose key occurs more than once. Equal keys must be adjacent after sorting."""

    def filter_duplicates(sorted_values: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            return (key(item) == key(get(sorted_values, i - 1))) | (
                key(item) == key(get(sorted_values, i + 1))
            )

        return F.filter(sorted_values, is_duplicate)

    return let(sort_array(values), filter_duplicates)


def _count_repeated_ngram_words(words: Column, size: int = 3) -> Column:
    """Count the words covered by n-grams that occur more than once.

    N-grams are first sorted as longs, with a hash in the high bits and the start index in the low bits.
    Only those with equal hashes are compared by their text.
    """

    def ngram_at(start: Column) -> list[Column]:
        return [get(words, start + offset) for offset in range(size)]

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = transform(
            starts, lambda start, i: least(start - get(starts, i - 1), lit(size))
        )
        return array_sum(new_word_counts, lambda count: count)

    starts = sequence(lit(0), F.size(words) - size)
    packed_hashes = transform(
        starts, lambda start: shiftleft(xxhash64(*ngram_at(start)), 32) + start
    )
    candidate_starts = transform(
        _filter_duplicated_by_key(packed_hashes, lambda item: shiftright(item, 32)),
        lambda item: item.bitwiseAND(2**32 - 1).cast("int"),
    )
    candidates = transform(
        candidate_starts,
        lambda start: make_struct(window=concat_ws(" ", *ngram_at(start)), start=start),
    )
    repeated_starts = sort_array(
        _filter_duplicated_by_key(candidates, lambda item: item.window).start
    )
    return when(
        F.size(words) > size, let(repeated_starts, count_covered_words)
    ).otherwise(0)


#: Metrics available to rules, each a function of the document's text and its array of words.
METRICS: dict[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda _, words: F.size(words),
    "word_chars": lambda _, words: length(concat_ws("", words)),
    "n_symbols": _make_char_counter("[#*$%&|<>]"),
    "n_digits": _make_char_counter("[0-9]"),
    "n_capitals": _make_char_counter(r"\p{Lu}"),
    "n_garbled": _make_char_counter(r"[\x00-\x08\x0E-\x1F�]"),
    "n_lines": lambda text, _: F.size(_non_blank_lines(text)),
    "n_dup_lines": lambda text, _: let(_non_blank_lines(text), _count_duplicates),
    "n_bullet_lines": lambda text, _: array_sum(
        split(text, "\n"), lambda x: x.rlike(r"^\s*[-*•‣▪]\s")
    ),
    "n_cut_lines": lambda text, _: array_sum(
        split(text, "\n"),
        lambda line: rtrim(line).endswith("...") | rtrim(line).endswith("…"),
    ),
    "n_repeat_words": lambda _, words: _count_repeated_ngram_words(words),
}


class DocumentView:
    """Column accessor for rules, exposing a row's ``text``, its ``words``, and each metric by name.

    Reported metrics are read from their precomputed columns. Other metrics are computed inline, so they
    are evaluated only for documents that reach the rule that uses them.
    """

    def __init__(self, reported: Sequence[str]) -> None:
        self.text = col("text")
        self.words = col("words")
        self._reported = reported

    def __getitem__(self, metric: str) -> Column:
        if metric in self._reported:
            return col(metric)
        return METRICS[metric](self.text, self.words).cast("long")


class Rule(NamedTuple):
    """A named predicate that is true for documents to reject."""

    name: str
    rejects: Callable[[DocumentView], Column]


class RuleEstimate(NamedTuple):
    """A rule's runtime on the sample (``seconds``) and rejection rate among rows passing earlier rules (``rejected``)."""

    rule: Rule
    seconds: float
    rejected: float


BASE_RULES = (
    Rule("too_few_words", lambda doc: doc["n_words"] < 50),
    Rule(
        "repeated_phrases",
        lambda doc: 100 * doc["n_repeat_words"] > 50 * doc["n_words"],
    ),
)
#: These rules are language-independent, provided that words are separated by spaces.
RULES = (
    *BASE_RULES,
    Rule("short_words", lambda doc: doc["word_chars"] < 3 * doc["n_words"]),
    Rule("long_words", lambda doc: doc["word_chars"] > 12 * doc["n_words"]),
    Rule("symbols", lambda doc: 100 * doc["n_symbols"] > 10 * doc["n_words"]),
    Rule("digits", lambda doc: 100 * doc["n_digits"] > 30 * doc["word_chars"]),
    Rule("capitals", lambda doc: 100 * doc["n_capitals"] > 40 * doc["word_chars"]),
    Rule("garbled", lambda doc: 100 * doc["n_garbled"] > 5 * doc["n_words"]),
    Rule("repeated_lines", lambda doc: 100 * doc["n_dup_lines"] > 50 * doc["n_lines"]),
    Rule("bullet_lists", lambda doc: 100 * doc["n_bullet_lines"] > 90 * doc["n_lines"]),
    Rule(
        "teasers",
        lambda doc: 100 * doc["n_cut_lines"] > 30 * greatest(doc["n_lines"], lit(4)),
    ),
)


def order_rules(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    reported: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> list[RuleEstimate]:
    """Profile the rules on at most ``sample_rows`` documents and order them to minimize evaluation cost."""
    fraction = sample_rows / max(documents.count(), sample_rows)
    texts = (
        documents.select(text_or_empty().alias("text"))
        .sample(fraction, seed=0)
        .limit(sample_rows)
    )
    sample = materialize(_with_metrics(texts, reported))
    view = DocumentView(reported)

    def profile_predicate(predicate: Column) -> tuple[float, set[int]]:
        results = sample.select(predicate)
        start = time.perf_counter()
        rejected = {
            row_index
            for row_index, (is_rejected,) in enumerate(results.collect())
            if is_rejected
        }
        return time.perf_counter() - start, rejected

    overhead = min(
        profile_predicate(isnull(view.text) | isnull(view.words))[0] for _ in range(2)
    )
    profiles = {rule: profile_predicate(rule.rejects(view)) for rule in rules}
    seconds = {
        rule: max(elapsed - overhead, overhead / 10)
        for rule, (elapsed, _) in profiles.items()
    }
    return rank_rules(
        seconds,
        {rule: rejected for rule, (_, rejected) in profiles.items()},
        sample.count(),
    )


def rank_rules(
    seconds: dict[Rule, float], rejected: dict[Rule, set[int]], sample_size: int
) -> list[RuleEstimate]:
    """Rank rules greedily by the number of remaining sample rows they reject per second.

    This keeps rules that reject the same documents from all ranking first. Ties go to the cheaper rule.
    """
    remaining_rows, unranked, ranked = set(range(sample_size)), list(seconds), []
    while unranked:
        best = max(
            unranked,
            key=lambda rule: (
                len(rejected[rule] & remaining_rows) / seconds[rule],
                -seconds[rule],
            ),
        )
        ranked.append(
            RuleEstimate(
                best,
                seconds[best],
                len(rejected[best] & remaining_rows) / max(len(remaining_rows), 1),
            )
        )
        remaining_rows -= rejected[best]
        unranked.remove(best)
    return ranked


def assess_quality(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    reported: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return ``doc_id``, the ``reported`` metrics, ``kept`` and ``rejected_by`` for each input row.

    ``rejected_by`` is the first rule in the cascade that rejects the document. Rule order depends on
    timings, so it can vary between runs for a document that fails several rules; ``kept`` is deterministic.

    Each row is evaluated independently on its full text, so null and duplicate ids pass through. Null or
    empty text has zero words. A value exactly at a rule's threshold passes. Other columns are ignored,
    and empty input produces an empty result.
    """
    assessed = _apply_rule_cascade(documents, doc_id(), rules, reported, sample_rows)
    return assessed.select(
        "doc_id", *reported, isnull("rejected_by").alias("kept"), "rejected_by"
    )


def filter_by_quality(
    documents: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, with all columns unchanged."""
    return (
        _apply_rule_cascade(documents, pack_row_struct(), rules, (), sample_rows)
        .where("rejected_by IS NULL")
        .select("row.*")
    )


def _apply_rule_cascade(
    documents: DataFrame,
    passthrough_col: Column,
    rules: Sequence[Rule],
    reported: Sequence[str],
    sample_rows: int,
) -> DataFrame:
    if not rules or len({rule.name for rule in rules}) < len(rules):
        raise ValueError("Give at least one rule, and each under a name of its own.")
    view = DocumentView(reported)
    ordered_rules = [
        estimate.rule
        for estimate in order_rules(documents, rules, reported, sample_rows)
    ]
    first_failed_rule = first_matching_label(
        {rule.name: rule.rejects(view) for rule in ordered_rules}
    )
    metrics_df = _with_metrics(
        documents.select(passthrough_col, text_or_empty().alias("text")), reported
    )
    return metrics_df.withColumn("rejected_by", first_failed_rule)


def _with_metrics(df: DataFrame, reported: Sequence[str]) -> DataFrame:
    view = DocumentView(())
    df = df.select("*", project_struct_once(make_struct(words=find_all(view.text))))
    return (
        df.select(
            "*",
            project_struct_once(make_struct(**{name: view[name] for name in reported})),
        )
        if reported
        else df
    )
