"""Blocklists for the quality cascade: filter documents with one, or learn one from labelled data.

A hand-written blocklist covers a single language. Labelled documents reveal abusive terms in every
language of a corpus: words that are frequent in flagged documents and rare elsewhere.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    desc,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    transform,
    xxhash64,
)

from auditlake.llm.expressions import (
    array_sum,
    find_all,
    let,
    make_struct,
    text_or_empty,
)
from auditlake.llm.quality import DocumentView, Rule
from auditlake.llm.tables import doc_id

#: Maximum number of labelled documents to sample, and maximum number of words in a learnt blocklist.
LABELLED_ROWS, LISTED_WORDS = 5000, 2000

# English terms of abuse.
INSULTS = (
    "asshole",
    "bastard",
    "bitch",
    "clown",
    "cretin",
    "disgusting",
    "dumbass",
    "idiot",
    "imbecile",
    "jerk",
    "loser",
    "moron",
    "pathetic",
    "scum",
    "scumbag",
    "stupid",
    "trash",
    "worthless",
)


def make_blocklist_rule(
    name: str, words: Iterable[str], min_matches: int = 2, min_per_thousand: int = 5
) -> Rule:
    """Build a rule rejecting texts with at least ``min_matches`` matches and ``min_per_thousand`` per 1,000 words.

    Matching is case-insensitive, on whole alphanumeric tokens. An empty blocklist rejects nothing.
    """
    blocklist = sorted({word.lower() for word in words})

    def should_reject(doc: DocumentView) -> Column:
        match_count = array_sum(
            _extract_terms(doc.text), lambda term: term.isin(blocklist)
        )
        return 1000 * match_count >= greatest(
            lit(1000 * min_matches), min_per_thousand * doc["n_words"]
        )

    return Rule(name, should_reject)


def learn_blocklist(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    min_support: int = 5,
    min_precision: float = 0.95,
    max_samples: int = LABELLED_ROWS,
    max_words: int = LISTED_WORDS,
) -> list[str]:
    """Return the words that predict a ``label_col`` value of 1, ordered by descending support.

    The blocklist is fitted on the full text of up to ``max_samples`` ids, sampled by hash, and has at most
    ``max_words`` words. A word's support in a class is the minimum of its document frequency, its number of
    distinct preceding words and its number of distinct following words. This stops one long or heavily
    duplicated document from adding ordinary words to the list. A word is included if its support among flagged
    documents is at least ``min_support`` and makes up at least ``min_precision`` of its total support.

    Null ids and labels are ignored, and an id with conflicting labels counts as flagged. Null and empty texts
    contribute no words, and duplicate rows add no support. Ties are broken alphabetically. Other columns
    are ignored, and the result is empty if either input is empty.
    """
    sampled_labels = (
        labels.select(doc_id(), col(label_col).cast("boolean").alias("flagged"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("flagged").alias("flagged"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_samples)
    )
    texts = documents.select(doc_id(), text_or_empty().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    occurrences = texts.select(
        "doc_id", "flagged", inline(let(_extract_terms(col("text")), _with_neighbours))
    )
    support = least(*map(count_distinct, ("doc_id", "before", "after")))
    blocklist_df = (
        occurrences.groupBy("term", "flagged")
        .agg(support.alias("support"))
        .groupBy("term")
        .agg(
            expr("sum(support) FILTER (WHERE flagged) AS support"),
            F.sum("support").alias("overall"),
        )
        .where(
            (col("support") >= min_support)
            & (col("support") / col("overall") >= min_precision)
        )
        .orderBy(desc("support"), "term")
        .limit(max_words)
    )
    return [row.term for row in blocklist_df.collect()]


def _extract_terms(text: Column) -> Column:
    return find_all(lower(text), r"[\p{L}\p{M}\p{N}]+")


def _with_neighbours(terms: Column) -> Column:
    def build_occurrence(term: Column, i: Column) -> Column:
        return make_struct(
            term=term, before=F.hash(get(terms, i - 1)), after=F.hash(get(terms, i + 1))
        )

    return transform(terms, build_occurrence)
