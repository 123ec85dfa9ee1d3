"""Convert raw documents to token files: filter, deduplicate, decontaminate, mix and encode.

Every stage takes the Spark session, the previous stage's output and the corpus directory. All but the last
preserve the document schema, so stages can be skipped, reordered or run independently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from auditlake.llm import quality
from auditlake.llm.blocklists import INSULTS, make_blocklist_rule, learn_blocklist
from auditlake.llm.decontamination import drop_contaminated
from auditlake.llm.jaccard import drop_near_duplicates
from auditlake.llm.mixing import mix_sources
from auditlake.llm.queries import export_tokens, read_table
from auditlake.llm.tables import materialize
from auditlake.sources.files import exists
from auditlake.sources.folders import table_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or contain abusive language.

    Abuse is detected with a blocklist of English insults. If ``sf_dir`` has a ``labels`` table, the blocklist
    is extended with terms learned from the documents labelled toxic.
    """
    blocklist = list(INSULTS)
    if exists(spark, table_path(sf_dir, "labels")):
        blocklist += learn_blocklist(docs, read_table(spark, sf_dir, "labels"))
    return quality.filter_by_quality(
        docs, (*quality.RULES, make_blocklist_rule("abuse", blocklist))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of exact and near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, preserving the total word count."""
    return mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files and return each document's location, length and checksum within them.

    Files are written to the new directory configured by ``spark.auditlake.tokens.dir``, or to
    scratch space if it is unset.
    """
    return export_tokens(docs, spark.conf.get("spark.auditlake.tokens.dir", None))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_files", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
