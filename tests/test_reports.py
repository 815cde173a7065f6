"""Reports compute what several of their results share only once."""

from __future__ import annotations

from shelfwise.jobs import reports
from shelfwise.plans.invoices import customers


def test_both_spend_tables_share_one_pass(spark, data_dir, scratch, monkeypatch):
    passes, sums = [], customers._per_purchase_time
    monkeypatch.setattr(customers, "_per_purchase_time", lambda lines: passes.append(1) or sums(lines))
    monkeypatch.setattr(reports, "_write_all", lambda spark, results, out_dir, staged: results)
    results = reports.invoice_lines_report(spark, f"{data_dir}/sf0.001", scratch)
    assert len(passes) == 1
    for name in ("customer_spend", "customer_line_spend"):
        alone = getattr(customers, name)(spark.table("clean_invoice_lines"))
        assert sorted(map(tuple, results[name].collect())) == sorted(map(tuple, alone.collect()))
