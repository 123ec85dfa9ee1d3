"""Tests for the management chain rollup on synthetic hierarchies: deep chains, trees and cycles."""

from __future__ import annotations

import random

from auditlake.analytics.queries import management_chain_rollup
from auditlake.operators import graphs
from tests.comparison import assert_matches_reference_sql
from tests.registers import make_records, collect_sorted_rows, write_register


def make_auditor_hierarchy(edges):
    return make_records(
        "auditor_id auditor_name manager",
        [(f"U{auditor}", f"P{auditor}", f"P{manager}") for auditor, manager in edges],
    )


def test_deep_chain_materialises_at_most_one_row_per_person(
    spark, tmp_path, monkeypatch
):
    depth, materialised_dfs = 20_000, []

    def spy_materialise(df, original_materialise=graphs.materialise):
        materialised_dfs.append(original_materialise(df))
        return materialised_dfs[-1]

    monkeypatch.setattr(graphs, "materialise", spy_materialise)
    # The two people at the top report to each other, forming a cycle.
    edges = [(n, n + 1) for n in range(depth)] + [(depth, depth - 1)]
    audits = make_records(
        "audit_id lead_auditor_id", [(f"A{n}", f"U{n}") for n in range(depth + 1)]
    )
    result_df = management_chain_rollup(
        spark,
        write_register(
            tmp_path, {"auditors": make_auditor_hierarchy(edges), "audits": audits}
        ),
    )

    expected = {n: (f"P{n}", n, 1, n, n, 0) for n in range(1, depth + 1)}
    expected[depth - 1] = (f"P{depth - 1}", depth, 2, depth - 1, depth, 0)
    assert collect_sorted_rows(result_df) == sorted(expected.values())
    assert (
        len(materialised_dfs) < 25
        and max(df.count() for df in materialised_dfs) == depth + 1
    )


def test_no_double_counting_with_cycles_multiple_managers_or_shared_audits(
    spark, tmp_path
):
    rng, edges, audits = random.Random(5), [], []
    for team_start in range(0, 1200, 12):
        team = range(team_start, team_start + 12)
        edges += [
            (person, rng.randrange(max(team_start, person - 3), person))
            for person in team[1:]
        ]
        edges += [rng.choices(team, k=2) for _ in range(rng.randrange(3))]
        audits += [(f"A{person}", f"U{person}") for person in rng.sample(team, 8)]
        audits += [
            (f"A{rng.choice(team)}", f"U{rng.choice(team)}")
            for _ in range(rng.randrange(2))
        ]
    findings = [
        (f"F{rng.randrange(20_000)}", audit_id, "2024-01-01", "2024-02-01")
        for audit_id, _ in audits
    ]
    tables = {
        "auditors": make_auditor_hierarchy(edges),
        "audits": make_records("audit_id lead_auditor_id", audits),
        "findings": make_records("finding_id audit_id opened_date due_date", findings),
    }
    assert_matches_reference_sql(
        spark, management_chain_rollup, write_register(tmp_path, tables)
    )
