"""Tests for secret scanning. All credentials are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
import string

from pyspark.sql.functions import col
from auditlake.llm.randomness import assess_randomness

ALPHANUMERIC = string.digits + string.ascii_letters
ALPHABETS = {
    "hex": "0123456789ABCDEF",
    "base32": string.ascii_uppercase + "234567",
    "base36": string.digits + string.ascii_lowercase,
    "base62": ALPHANUMERIC,
    "base64": ALPHANUMERIC + "+/",
    "base64url": ALPHANUMERIC + "-_",
}
TERMS = (
    "account balance transaction request handler service internal response settlement interest statement"
    " reference counter register session listener extension generation translation international"
).split()


def expected_span_summary(doc_id, text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    detectors = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = sorted(
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, pattern, group, min_length) in enumerate(detectors)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    counts = [sum(span[1] == rank for span in spans) for rank in range(3)]
    return (
        doc_id,
        *counts,
        hashlib.sha256(",".join(span[2] for span in spans).encode()).hexdigest(),
    )


def test_randomness_score_is_calibrated_and_rejects_patterns(spark):
    rng = random.Random(2)
    tokens = [
        (name, "".join(rng.choices(alphabet, k=300)))
        for name, alphabet in ALPHABETS.items()
        for _ in range(100)
    ]
    skewed_token = "".join(rng.choices("09AZaz5Mm", k=80))
    sorted_token = "".join(sorted(rng.sample(ALPHANUMERIC, 40)))
    tokens += [("pattern", skewed_token), ("pattern", sorted_token)]
    tokens_df = spark.createDataFrame(tokens, "name string, token string")
    results = tokens_df.select("name", assess_randomness(col("token"))).collect()
    assert all(
        result.randomness < 1e-6 for name, result in results if name == "pattern"
    )
    for encoding in ALPHABETS:
        encoding_results = [result for name, result in results if name == encoding]
        assert {result.encoding for result in encoding_results} == {encoding}
        assert (
            0.4
            < sum(result.randomness for result in encoding_results)
            / len(encoding_results)
            < 0.6
        )
