"""Streaming jobs that process risk assessments from Parquet files under ``<inbox>/<source>``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, count_if, explode, floor, lit, unix_date

from auditlake.functions.dates import week_start
from auditlake.functions.scores import ScoreSum, is_high_score
from auditlake.operators.copies import (
    COPIES_COLUMN,
    expand_duplicates,
    join_weighted,
    collapse_duplicates,
)
from auditlake.operators.joins import skew_aware_join, union_all
from auditlake.plans.assessments import union_assessments
from auditlake.plans.silver import clean_source, silver_findings
from auditlake.sources.schemas import SOURCE_COLUMNS, text_schema
from auditlake.sources.scratch import materialise
from auditlake.sources.tables import AppendTable, KeyedLog, KeyedTable
from auditlake.streaming.base import StreamingJob

EARLY_WINDOW_DAYS = 30
_FINDING_SIDE_COLUMNS = ("finding_id", "finding_severity", "opened_date")
_RISK_SIDE_COLUMNS = (
    "finding_id",
    "finding_risk_id",
    "risk_id",
    "risk_score",
    "assessment_date",
)


class _SourcesJob(StreamingJob):
    def _source(self, source: str) -> DataFrame:
        return self._arrivals(text_schema(SOURCE_COLUMNS[source]), source)


class WeeklyRiskScores(_SourcesJob):
    """Aggregate audit_risks and finding_risks by week and risk category into the ``weeks`` table.

    Assessments can be entered months late, so there is no watermark: a late record updates its week.
    The state is one small row per week and category.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, inbox: str, folder: str) -> None:
        super().__init__(spark, inbox, folder)
        self.weeks = KeyedTable(
            spark, f"{folder}/weeks", ["week_start", "risk_category"]
        )

    def _stream(self) -> DataFrame:
        sources = ("audit_risks", "finding_risks")
        risks = union_assessments(
            *(
                clean_source(source, self._source(source), carry=())
                for source in sources
            )
        )
        score_sum = ScoreSum("scores")
        return (
            risks.where("assessment_date IS NOT NULL")
            .withColumn("week_start", week_start("assessment_date"))
            .groupBy(*self.weeks.keys)
            .agg(
                count("*").alias("assessments"),
                count("risk_score").alias("scored"),
                count_if(is_high_score()).alias("high_scores"),
                *score_sum.add_up(lit(1)),
                F.max("risk_score").alias("max_score"),
            )
            .withColumn("mean_score", score_sum.mean())
            .select(
                *self.weeks.keys,
                "assessments",
                "scored",
                "high_scores",
                "mean_score",
                "max_score",
            )
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.weeks.replace(batch_df)


class EarlyHighRiskLinks(_SourcesJob):
    """Join findings to high scores assessed within ``EARLY_WINDOW_DAYS`` of opening, and append to ``matches``.

    Findings and finding_risks arrive independently, in either order and with unbounded delay. The columns
    needed for later matches are stored in Parquet rather than streaming state, which could never be
    evicted and would send all rows for a hot ``finding_id`` to one task.
    """

    def __init__(self, spark: SparkSession, inbox: str, folder: str) -> None:
        super().__init__(spark, inbox, folder)
        self.seen = KeyedLog(spark, f"{folder}/seen", ["finding_id"])
        self.matches = AppendTable(spark, f"{folder}/matches")

    def _stream(self) -> DataFrame:
        # None of the selected columns depend on the as-of date used to age findings.
        findings = silver_findings(self._source("findings"), date.max, carry=())
        risks = clean_source(
            "finding_risks", self._source("finding_risks"), carry=()
        ).where(is_high_score())
        tagged_streams = [
            findings.selectExpr("true AS is_finding", *_FINDING_SIDE_COLUMNS),
            risks.selectExpr("false AS is_finding", *_RISK_SIDE_COLUMNS),
        ]
        return union_all(tagged_streams, fill_missing=True)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.seen.append(batch_id, batch_df)
        new_df = self.seen.read([batch_id])
        combined_df = new_df.withColumn("is_new", lit(True))
        if self.seen.parts(until=batch_id - 1):
            affected_ids = new_df.select("finding_id").distinct()
            history_df = skew_aware_join(
                self.seen.history(batch_id - 1, near=new_df),
                affected_ids,
                "finding_id",
                how="semi",
            )
            combined_df = combined_df.unionByName(
                history_df.withColumn("is_new", lit(False))
            )
        self.matches.append(
            batch_id, find_early_links(materialise(collapse_duplicates(combined_df)))
        )


def find_early_links(df: DataFrame) -> DataFrame:
    """Return finding and high-score pairs within ``EARLY_WINDOW_DAYS`` where at least one side ``is_new``.

    ``df`` is the union of both sides, with duplicates collapsed. Each finding's distinct dates are matched
    first, using a range join bucketed by the window length. Rows are then equi-joined on those dates, so
    the cost scales with the input and output sizes, even for a heavily skewed ``finding_id``.
    """
    findings = df.where("is_finding").select(
        *_FINDING_SIDE_COLUMNS, "is_new", COPIES_COLUMN
    )
    risks = df.where("NOT is_finding").selectExpr(
        *_RISK_SIDE_COLUMNS, "is_new AS is_new_risk", COPIES_COLUMN
    )
    finding_keys = ("finding_id", "opened_date", "is_new")
    risk_keys = ("finding_id", "assessment_date", "is_new_risk")

    def to_bucket(date_column: str) -> Column:
        return floor(unix_date(date_column) / (EARLY_WINDOW_DAYS + 1))

    candidate_buckets = explode(
        array(to_bucket("opened_date"), to_bucket("opened_date") + 1)
    )
    date_pairs = skew_aware_join(
        findings.select(*finding_keys)
        .distinct()
        .withColumn("bucket", candidate_buckets),
        risks.select(*risk_keys)
        .distinct()
        .withColumn("bucket", to_bucket("assessment_date")),
        "finding_id",
        "bucket",
    ).where(
        f"(is_new OR is_new_risk) AND datediff(assessment_date, opened_date) BETWEEN 0 AND {EARLY_WINDOW_DAYS}"
    )
    links = join_weighted(
        skew_aware_join(findings, date_pairs, *finding_keys), risks, *risk_keys
    )
    return expand_duplicates(
        links.select(*_FINDING_SIDE_COLUMNS, *_RISK_SIDE_COLUMNS[1:], COPIES_COLUMN)
    )
