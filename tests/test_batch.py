"""The report batch writes every report once and resumes after a stop without recomputing."""

import os

from tally.batch import BUSINESS_REPORTS, business_report_batch


def test_batch_writes_all_reports_and_resumes(spark, sf0001, scratch):
    out = f"{scratch}/reports"
    first = {r.report: (r.rows, r.path) for r in business_report_batch(spark, sf0001, out).collect()}
    assert set(first) == set(BUSINESS_REPORTS) and len(BUSINESS_REPORTS) == 37
    assert all(os.path.exists(f"{path}/_SUCCESS") for _, path in first.values())
    # a report whose write was interrupted: made up here by hiding its commit marker
    os.rename(f"{out}/sales_vs_quota/_SUCCESS", f"{out}/sales_vs_quota/_SUCCESS.stopped")
    second = {r.report: (r.rows, r.path) for r in business_report_batch(spark, sf0001, out).collect()}
    assert second["sales_vs_quota"][0] == first["sales_vs_quota"][0]
    assert second["sales_vs_quota"][1].startswith(f"{out}/sales_vs_quota@")
    assert {k: v for k, v in second.items() if k != "sales_vs_quota"} == {
        k: v for k, v in first.items() if k != "sales_vs_quota"
    }


def test_batch_reports_equal_the_standalone_jobs(spark, sf001, scratch):
    from tally import jobs

    manifest = business_report_batch(spark, sf001, f"{scratch}/reports").collect()
    for r in manifest:
        written = spark.read.parquet(r.path)
        alone = getattr(jobs, r.report)(spark, sf001)
        assert written.columns == alone.columns, r.report
        assert written.exceptAll(alone).count() == 0 and alone.exceptAll(written).count() == 0, r.report
