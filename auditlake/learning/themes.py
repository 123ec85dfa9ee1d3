"""Extract recurring control themes from the text of findings.

Findings share a lot of boilerplate, such as stock phrases on cause and effect, so plain text
similarity clusters them by style. Instead, a finding's subject is taken to be the phrase that appears
in both its title and its description. Subjects are then grouped into themes by co-occurrence within
audits, which matches how a thematic audit would cover them.
"""

from __future__ import annotations

from pyspark.ml.feature import NGram, StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    contains,
    count,
    desc,
    lit,
    sort_array,
    struct,
)

from auditlake.functions.text import words
from auditlake.operators.graphs import connected_components
from auditlake.operators.joins import skew_aware_join
from auditlake.operators.overlaps import count_cooccurrences
from auditlake.operators.ranking import max_row_per_group, top_n_per_group
from auditlake.sources.scratch import materialise

UNCLASSIFIED_THEME = "unclassified"
MAX_SUBJECTS_PER_LABEL = 3


def assign_finding_themes(
    current_findings: DataFrame,
    min_support: int = 5,
    min_lift: float = 2,
    num_neighbours: int = 2,
) -> DataFrame:
    """Return each finding's ``subject``, ``theme`` and the theme's finding count (``theme_findings``).

    A subject must occur in at least ``min_support`` findings. It shares a theme with its ``num_neighbours``
    nearest subjects among those that co-occur with it in at least ``min_support`` audits, with a lift of
    at least ``min_lift``. Each theme is labelled with its most frequent subjects.
    """
    terms = materialise(_extract_candidate_terms(current_findings))
    subjects = materialise(_select_subjects(terms, min_support))
    themes = _assign_theme_labels(
        subjects, _build_subject_edges(subjects, min_support, min_lift, num_neighbours)
    )

    findings = terms.select("finding_id").join(
        subjects.drop("audit_id"), "finding_id", "left"
    )
    findings = materialise(
        skew_aware_join(findings, themes, "subject", how="left").fillna(
            UNCLASSIFIED_THEME, "theme"
        )
    )
    theme_counts = findings.groupBy("theme").agg(count("*").alias("theme_findings"))
    return skew_aware_join(findings, theme_counts, "theme")


def _extract_candidate_terms(findings: DataFrame) -> DataFrame:
    """Extract the unigrams and bigrams shared by title and description, falling back to their union."""
    remover = StopWordsRemover(inputCol="_words", outputCol="_kept", caseSensitive=True)
    bigram = NGram(n=2, inputCol="_kept", outputCol="_pairs")
    for field in ("title", "description"):
        findings = findings.withColumn("_words", words(f"finding_{field}"))
        findings = bigram.transform(remover.transform(findings))
        findings = findings.withColumn(field, concat("_kept", "_pairs")).drop(
            "_kept", "_pairs"
        )
    return findings.withColumn(
        "in_both", array_intersect("title", "description")
    ).selectExpr(
        "finding_id",
        "audit_id",
        "size(in_both) > 0 AS echoed",
        "IF(size(in_both) > 0, in_both, array_union(title, description)) AS terms",
    )


def _select_subjects(terms: DataFrame, min_support: int) -> DataFrame:
    """Select each finding's subject: prefer bigrams, then the term most often in both title and description."""
    mentions = terms.selectExpr(
        "finding_id", "audit_id", "echoed", "explode(terms) AS subject"
    )
    frequent_terms = (
        mentions.where("echoed")
        .groupBy("subject")
        .count()
        .where(col("count") >= min_support)
    )
    candidates = skew_aware_join(mentions.drop("echoed"), frequent_terms, "subject")
    candidates = candidates.withColumn("is_pair", contains("subject", lit(" ")))
    return max_row_per_group(candidates, ["finding_id"], ["is_pair", "count"]).drop(
        "is_pair", "count"
    )


def _build_subject_edges(
    subjects: DataFrame, min_support: int, min_lift: float, num_neighbours: int
) -> DataFrame:
    """Build edges from each subject ``a`` to the co-occurring subjects ``b`` with the highest lift."""
    audit_subjects = materialise(
        subjects.selectExpr("audit_id AS holder", "subject AS item").distinct()
    )
    pairs = count_cooccurrences(audit_subjects, min_support).where(
        col("lift") >= min_lift
    )
    edges = pairs.selectExpr(
        "stack(2, item_a, item_b, item_b, item_a) AS (a, b)", "lift"
    )
    return top_n_per_group(
        edges, ["a"], [desc("lift"), "b"], num_neighbours, "closeness"
    )


def _assign_theme_labels(subjects: DataFrame, edges: DataFrame) -> DataFrame:
    """Map each subject to the ``theme`` label of its connected component."""
    components = connected_components(edges).toDF("subject", "group")
    members = subjects.groupBy("subject").count().join(components, "subject", "left")
    members = materialise(members.withColumn("group", coalesce("group", "subject")))
    top_subjects = top_n_per_group(
        members, ["group"], [desc("count"), "subject"], MAX_SUBJECTS_PER_LABEL, "place"
    )
    label = array_join(
        sort_array(collect_list(struct("place", "subject")))["subject"], ", "
    )
    labels = top_subjects.groupBy("group").agg(label.alias("theme"))
    return skew_aware_join(members, labels, "group").select("subject", "theme")
