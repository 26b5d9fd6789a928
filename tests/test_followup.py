import datetime as dt
from decimal import Decimal as D

import pytest

from builders import frame, header, line, sample_journal, sample_master
from ledgerloom.operators import analysis, audit
from ledgerloom.operators.journal import journal
from ledgerloom.operators.periods import start_fiscal_year
from ledgerloom.plans import followup as f
from ledgerloom.sources import schemas
from ledgerloom.sources.tables import LedgerTables
from oracle import assert_same
from pyspark.sql import functions as F

JOBS = [
    (f.reversal_check, f.REVERSAL_CHECK_SQL),
    (f.restated_balances, f.RESTATED_BALANCES_SQL),
    (f.ap_aging, f.AP_AGING_SQL),
    (f.cash_forecast, f.CASH_FORECAST_SQL),
    (f.period_switch, f.PERIOD_SWITCH_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), data_dir, sql)


def test_reversals_by_hand(spark):
    day = dt.date(2025, 5, 2)
    lines = frame(spark, schemas.JOURNAL_LINES, [
        line("A", 2025, "1", 1, "100", "S", 50), line("A", 2025, "1", 2, "200", "H", 50),
        line("A", 2025, "2", 1, "100", "H", 50), line("A", 2025, "2", 2, "200", "S", 50),
        line("A", 2025, "3", 1, "100", "H", 45), line("A", 2025, "3", 2, "200", "S", 45),
    ])
    headers = frame(spark, schemas.JOURNAL_HEADERS, [
        header("A", 2025, "1", day, 2), header("A", 2025, "2", day, 2, reversal_of="1"),
        header("A", 2025, "3", day, 2, reversal_of="1"), header("A", 2025, "4", day, 2, reversal_of="9"),
    ])
    found = {r.doc_no: tuple(r)[4:] for r in audit.reversal_check(lines, headers).collect()}
    assert found == {"3": (False, True, 2, D("10.00")), "4": (True, False, None, None)}


def test_new_year_opens_its_first_period(spark):
    windows = {
        "old": [(2024, 1, 2025, 12)], "across": [(2025, 3, 2026, 2)], "later": [(2026, 5, 2026, 6)],
        "unbounded": [(2025, 1, None, 2)], "none": None,
    }
    companies = frame(spark, schemas.COMPANIES, [(c, "K", "INR", c, "IN", 4, w) for c, w in windows.items()])
    switched = start_fiscal_year(companies, 2026)
    found = {r.company: [tuple(w) for w in r.posting_windows] for r in switched.collect()}
    first = (2026, 1, 2026, 1)
    assert found == {"old": [first], "across": [(2026, 1, 2026, 2)], "later": [(2026, 5, 2026, 6), first],
                     "unbounded": [first], "none": [first]}
    assert sorted(start_fiscal_year(switched, 2026).collect()) == sorted(switched.collect())


def test_chart_lookup_does_not_shuffle_lines_by_account(spark):
    companies, accounts, _ = sample_master(spark)
    lines, headers = sample_journal(spark)
    j = journal(lines, headers, ["account", "dc", "amount", "cost_center"])
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        out = analysis.cost_center_expenses(j, F.broadcast(companies), F.broadcast(accounts))
        plan = out._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    # The one sort-merge join is that of lines and headers.
    assert plan.count("SortMergeJoin") == 1 and plan.count("BroadcastHashJoin") == 2
    assert out.agg(F.sum("amount")).first()[0] == D("664220.00")


def test_companies_from_csv(spark, tiny_dir, tmp_path):
    source = LedgerTables(spark, tiny_dir).companies
    text = source.withColumn("posting_windows", F.to_json("posting_windows"))
    text.write.option("header", True).option("escape", '"').csv(str(tmp_path / "companies.csv"))
    loaded = LedgerTables(spark, str(tmp_path), "csv").companies
    columns = ["company", "chart", "fy_start_month", "posting_windows"]
    assert sorted(loaded.select(columns).collect()) == sorted(source.select(columns).collect())
