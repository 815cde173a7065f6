"""Every analysis with reference SQL returns the same rows as DuckDB running it.

The SQL beside each analysis is written independently of the DataFrame code,
mostly in the plain join-then-aggregate form, so a shared misreading is
unlikely. Compared on the 0.01 scale tables and on the odd tables (nulls,
repeated rows and keys).
"""

from __future__ import annotations

from pathlib import Path

import pytest

from shelfwise.jobs import invoices, meals, toy_chain
from tests.compare import diff, duckdb_rows

PLANS = Path(__file__).resolve().parent.parent / "shelfwise" / "plans"
SQL_FILES = sorted(PLANS.rglob("*.sql"))
JOB_MODULES = [toy_chain, invoices, meals]


def _job(name: str):
    for module in JOB_MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("sql_file", SQL_FILES, ids=lambda p: p.stem)
def test_matches_reference_sql(spark, data_dir, sql_file, scale):
    tables = f"{data_dir}/{scale}"
    result = _job(sql_file.stem)(spark, tables)
    names, expected = duckdb_rows(tables, sql_file.read_text())
    assert result.columns == names
    problem = diff(result.collect(), expected)
    assert not problem, problem
