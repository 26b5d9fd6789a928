import datetime as dt
from decimal import Decimal as D

from builders import SAMPLE_ACCOUNTS, frame, sample_journal, sample_master
from ledgerloom.operators import assets, checks, close, journal
from ledgerloom.operators import trial_balance as tb
from ledgerloom.sources import schemas


def _journal(spark):
    lines, headers = sample_journal(spark)
    return journal.journal(lines, headers)


def test_chart_trial_balance_balances(spark):
    companies, accounts, texts = sample_master(spark)
    ctb = tb.chart_trial_balance(_journal(spark), companies, accounts, texts, 2024)
    rows = ctb.collect()
    assert len(rows) == 15
    assert sum(r.debit for r in rows) == D("1467125.00")
    assert sum(r.credit for r in rows) == D("1467125.00")
    check = checks.balance_check(_journal(spark)).collect()
    assert [(r.total_debit, r.total_credit, r.difference, r.balanced) for r in check] == [
        (D("1467125.00"), D("1467125.00"), D("0.00"), True)
    ]


def test_report_formats_like_the_sample(spark):
    companies, accounts, texts = sample_master(spark)
    ctb = tb.chart_trial_balance(_journal(spark), companies, accounts, texts, 2024)
    report = {r.account: r for r in tb.trial_balance_report(ctb, companies).collect()}
    assert len(report) == 16
    row = report["120900"]
    assert (row.debit, row.credit, row.net) == ("-", "₹ 96,000", "₹ -96,000")
    assert report["TOTAL"].net == "-" and report["TOTAL"].balanced == "YES"
    assert report["101000"].balanced is None


def test_closing_entry_on_the_trial_balance_as_given(spark):
    companies, accounts, _ = sample_master(spark)
    bal = close.account_balances(_journal(spark), companies, accounts)
    entry = close.closing_postings(bal, 2024, "320000").collect()
    assert len(entry) == 7
    assert sum(r.debit for r in entry) == sum(r.credit for r in entry) == D("700750.00")
    retained = [r for r in entry if r.account == "320000"]
    assert [(r.debit, r.credit) for r in retained] == [(D("0.00"), D("36530.00"))]
    applied = {r.account: r for r in close.apply_entries(bal, frame(spark, "company string, account string, debit decimal(28,2), credit decimal(28,2)", [(r.company, r.account, r.debit, r.credit) for r in entry])).collect()}
    assert applied["320000"].post_close == D("-139265.00")
    assert all(applied[a].post_close == 0 for a, _, g, _ in SAMPLE_ACCOUNTS if g in ("Revenue", "Expenses"))


def test_financial_statements_balance(spark):
    companies, accounts, _ = sample_master(spark)
    fs = close.financial_statements(_journal(spark), companies, accounts, 2024).collect()[0]
    assert fs.assets == D("706905.00")
    assert fs.liabilities == D("267640.00")
    assert fs.equity == D("402735.00")
    assert fs.net_profit == D("36530.00")
    assert fs.balanced


def test_straight_line_depreciation_of_the_ovens(spark):
    companies = frame(spark, schemas.COMPANIES, [("KC01", "CH1", "INR", "Sample Co", "IN", 4, [])])
    asset = frame(
        spark,
        schemas.ASSETS,
        [("KC01", "000000000001", "0", "01", "OVEN", "Oven", "LINR", D("480000.00"), dt.date(2020, 4, 1), 120, None, "540000", "120900", None)],
    )
    run = assets.depreciation_run(asset, companies, "01", dt.date(2024, 4, 1), dt.date(2025, 3, 1)).collect()
    assert [(r.months, r.charge) for r in run] == [(12, D("48000.00"))]
    entry = assets.depreciation_entries(
        assets.depreciation_run(asset, companies, "01", dt.date(2024, 4, 1), dt.date(2025, 3, 1)), 2024, dt.date(2025, 3, 31)
    ).collect()[0]
    assert [(p.account, p.debit, p.credit) for p in entry.postings] == [
        ("540000", D("48000.00"), D("0.00")),
        ("120900", D("0.00"), D("48000.00")),
    ]
