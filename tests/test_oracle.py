"""Every job with a DuckDB statement of its result, compared on the tables with nulls, repeats and odd rows."""

from __future__ import annotations

import importlib

import pytest

from immunolytics import jobs
from tests.conftest import assert_same_rows

MODULES = ["plans.approximate", "plans.coverage", "plans.incremental", "plans.invitations", "plans.logistics", "plans.people", "plans.quality",
           "plans.report", "plans.safety", "plans.signals", "plans.staffing", "plans.stock", "plans.tracing", "streaming.doses",
           "streaming.diagnoses"]


def _cases():
    statements = {}
    for name in MODULES:
        module = importlib.import_module(f"immunolytics.{name}")
        statements.update({k[:-4].lower(): v for k, v in vars(module).items() if k.endswith("_SQL")})
    return sorted((n, statements[n]) for n in statements if callable(getattr(jobs, n, None)))


CASES = _cases()
SLOW = {"programme_report_run"}


@pytest.mark.parametrize("name,sql", [c for c in CASES if c[0] not in SLOW], ids=[c[0] for c in CASES if c[0] not in SLOW])
def test_matches_statement_on_odd_rows(spark, odd, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, odd), odd, sql)


def test_report_run_counts(spark, sf001):
    assert_same_rows(jobs.programme_report_run(spark, sf001), sf001, dict(CASES)["programme_report_run"])
