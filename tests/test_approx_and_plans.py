"""Approximate jobs against exact brute force, and the shape of the physical plans."""

import math
import os
from collections import defaultdict

import pytest

from observa import jobs
from observa.plans import labor


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def _paid(spark, tables):
    paid = labor.paid_hirings(jobs._ledger(spark, tables))
    return paid


def test_pay_quantiles_within_rank_bound(spark, tables):
    from observa.functions import pad_code

    exact = defaultdict(list)
    for r in _paid(spark, tables).select(pad_code("subclasse", 7).alias("c"), "ano", "pay").collect():
        exact[(r.c, r.ano)].append(float(r.pay))
    got = jobs.pay_quantiles_by_activity_approx(spark, tables).collect()
    assert len(got) == len(exact)
    for r in got:
        values = sorted(exact[(r.codigo7, r.ano)])
        n = len(values)
        assert r.linhas == n
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (r, q)
            assert min(abs(k - target) for k in ranks) <= max(0.01 * n, 1), (r, q)


def test_distinct_occupations_error_bound(spark, tables):
    exact = defaultdict(set)
    lines = defaultdict(int)
    hires = labor.hirings(jobs._ledger(spark, tables), declared_only=True)
    for r in hires.filter("cbo2002ocupacao is not null").select("municipio", "ano", "cbo2002ocupacao").collect():
        exact[(r.municipio, r.ano)].add(r.cbo2002ocupacao)
        lines[(r.municipio, r.ano)] += 1
    got = jobs.distinct_occupations_by_municipality_approx(spark, tables).collect()
    assert len(got) == len(exact)
    within = sum(abs(r.ocupacoes - len(exact[(r.municipio, r.ano)])) <= 0.05 * len(exact[(r.municipio, r.ano)]) for r in got)
    assert within >= 0.95 * len(got)
    assert all(r.linhas == lines[(r.municipio, r.ano)] for r in got)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_adds_no_shuffle_after_the_ledger(spark, tables):
    plan = _plan(jobs.labor_fact(spark, tables))
    # One exchange: the hash partitioning of the deduplication; lookups are broadcast.
    assert plan.count("Exchange hashpartitioning") == 1
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_no_python_in_labour_and_revenue_plans(spark, tables):
    for job in (jobs.labor_fact, jobs.net_balance_by_region_month, jobs.revenue_by_activity, jobs.provider_registry):
        plan = _plan(job(spark, tables))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "MapInPandas" not in plan


def test_state_filter_reaches_the_scan(spark, tables):
    import re

    plan = _plan(jobs.home_state_ledger(spark, tables))
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", plan)
    assert any("EqualTo(uf,52)" in p and "IsNotNull(uf)" in p for p in pushed), pushed


def test_scans_read_only_needed_columns(spark, tables):
    plan = _plan(jobs.net_balance_by_region_month(spark, tables))
    scan = [line for line in plan.splitlines() if "ReadSchema" in line and "movements" in line]
    assert scan and "salario" not in scan[0] and "idade" not in scan[0]
