"""Tables and exports under stable names: readers see the newest complete version as a whole."""

from __future__ import annotations

import pytest

from ledgerlens.plans import jobs, reports
from ledgerlens.sources.tables import load_tables, read_csv
from tests.conftest import duck_for
from tests.helpers import frame, rows_of, same_bag


def test_published_reports_hold_every_number_in_order(spark, odd, tiny):
    jobs.publish_reports(spark, tiny)
    got = rows_of(jobs.publish_reports(spark, odd))
    con, want = duck_for(odd), []
    for report in jobs.REPORTS:
        numbers = [c for c, kind in report(spark, odd).dtypes if kind in ("int", "bigint", "double")]
        found = con.execute(getattr(reports, f"{report.__name__.upper()}_SQL"))
        names = [d[0] for d in found.description]
        for position, row in enumerate(found.fetchall(), 1):
            values = dict(zip(names, row, strict=True))
            want += [(report.__name__, str(position), c, None if values[c] is None else repr(float(values[c])))
                     for c in numbers]
    assert same_bag(got, want), sorted(set(got) ^ set(want), key=str)[:6]


def test_profile_of_csv_tables_equals_that_of_the_stored_tables(spark, odd):
    con, want = duck_for(odd), []
    for name, df in zip(("payment_txns", "customers", "products"), load_tables(spark, odd), strict=True):
        for c in df.columns:
            counts = con.execute(f"SELECT count(*), count(*) - count({c}), count(DISTINCT {c}) FROM {name}").fetchone()
            want.append((name, c, *map(str, counts)))
    assert same_bag(rows_of(jobs.profile_csv_tables(spark, odd)), want)


def test_jobs_run_on_a_plain_csv_file(spark, tmp_path):
    (tmp_path / "products").write_text("product_id,category,unit_price,merchant\nP000001,Toys & Games,12.5,Acme\n")
    assert rows_of(read_csv(spark, str(tmp_path / "products"), "products")) == [("P000001", "Toys & Games", "12.5", "Acme")]
