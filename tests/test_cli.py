"""The command line lists every job and gives report parameters their declared types."""

import datetime as dt

import pytest

from tally import jobs
from tally.__main__ import  main, parameters


def test_parameters_take_their_declared_type():
    assert parameters(jobs.products_ordered_every_month, ["year=2013"]) == {"year": 2013}
    assert parameters(jobs.expensive_products_unsold_last_year, ["as_of=2013-02-01"]) == {"as_of": dt.date(2013, 2, 1)}
    assert parameters(jobs.segment_median, ["job_title=Data Scientist"]) == {"job_title": "Data Scientist"}
    assert parameters(jobs.experience_range_label, ["low=5"]) == {"low": 5.0}
    assert parameters(jobs.employees_by_last_name, ["last_name=Smith"]) == {"last_name": "Smith"}
    with pytest.raises(SystemExit):
        parameters(jobs.products_ordered_every_month, ["month=3"])


def test_list_prints_jobs(capsys):
    main(["list"])
    assert "salespeople_above_avg_sales" in capsys.readouterr().out


def test_stream_and_compact_commands(spark, sf0001, scratch):
    from tally.sources.tables import read_table
    from tally.streaming import current_totals

    read_table(spark, sf0001, "sales_order_line").write.parquet(f"{scratch}/source/delivery=0")
    main(["stream", "product_quantity_totals", f"{scratch}/source", f"{scratch}/table", f"{scratch}/ck"])
    main(["compact", "product_quantity_totals", f"{scratch}/table"])
    totals = current_totals(spark, f"{scratch}/table", ["product_id"])
    lines = read_table(spark, sf0001, "sales_order_line").dropDuplicates(["line_id"])
    assert totals.count() == lines.select("product_id").distinct().count()
    assert totals.agg({"line_count": "sum"}).collect()[0][0] == lines.count()
