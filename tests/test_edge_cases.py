import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from builders import frame, header, line
from ledgerloom.functions.calendar import fiscal_period_of, fiscal_year_of
from ledgerloom.functions.formatting import display_amount
from ledgerloom.operators import checks, journal, reconcile, subledger
from ledgerloom.operators import trial_balance as tb
from ledgerloom.plans import common
from ledgerloom.sources import schemas

COMPANY = [("KC01", "CH1", "INR", "Sample Co", "IN", 4, [(2025, 1, 2025, 12)])]


def _gl(spark, rows):
    full = []
    for company, year, account, rtype, opening, periods in rows:
        p = [None] * 16
        for k, v in periods.items():
            p[k - 1] = None if v is None else D(v)
        full.append((company, year, account, rtype, None, "INR", None if opening is None else D(opening), *p))
    return frame(spark, schemas.GL_BALANCES, full)


def _dims(spark):
    companies = frame(spark, schemas.COMPANIES, COMPANY)
    accounts = frame(spark, schemas.ACCOUNTS, [("CH1", "100000", "S", "Assets")])
    texts = frame(spark, schemas.ACCOUNT_TEXTS, [("CH1", "100000", "D", "Kasse")])
    return companies, accounts, texts


def test_record_types_and_grouping(spark):
    companies, accounts, texts = _dims(spark)
    gl = _gl(spark, [("KC01", 2024, "100000", "0", "100", {}), ("KC01", 2024, "100000", "1", "40", {}),
                     ("KC01", 2024, "100000", "0", "-30", {})])
    every = tb.trial_balance(gl, companies, accounts, texts, 2024).collect()
    assert [(r.net, r.debit) for r in every] == [(D("110.00"), D("110.00"))]
    actual = tb.trial_balance(gl, companies, accounts, texts, 2024, record_type="0").collect()
    assert [r.net for r in actual] == [D("70.00")]
    extract = sorted(r.net for r in tb.trial_balance_extract(gl, companies, accounts, texts, 2024).collect())
    assert extract == [D("-30.00"), D("100.00")]
    assert every[0].description is None


def test_special_periods_count_only_when_asked(spark):
    companies, accounts, texts = _dims(spark)
    gl = _gl(spark, [("KC01", 2024, "100000", "0", "10", {1: "5", 2: None, 12: "-20", 13: "7"})])

    def net(period, special=False):
        return tb.trial_balance(gl, companies, accounts, texts, 2024, period, include_special=special).collect()[0].net

    assert net(1) == D("15.00")
    assert net(12) == net(16) == D("-5.00")
    assert net(16, True) == D("2.00")


def test_balance_tolerance_is_strict(spark):
    rows = [line("KC01", 2024, f"D{i}", 1, "100000", "S", D("100.00") + gap) for i, gap in enumerate([D("0"), D("0.01"), D("0.02")])]
    rows += [line("KC01", 2024, f"D{i}", 2, "100000", "H", "100.00") for i in range(3)]
    lines = frame(spark, schemas.JOURNAL_LINES, rows)
    check = checks.balance_check(lines, by=("doc_no",)).orderBy("doc_no").collect()
    assert [r.balanced for r in check] == [True, False, False]


def test_aging_buckets_and_unknown_customers(spark):
    as_of = dt.date(2026, 3, 31)
    days = [-1, 0, 1, 30, 31, 60, 61, 90, 91, None]
    items = [
        ("KC01", "C1", 2025, f"{i:010d}", 1, as_of, None if d is None else as_of - dt.timedelta(days=d), "S",
         D("10.00"), "INR", D("10.00"), "NT30", None)
        for i, d in enumerate(days)
    ]
    items.append(("KC01", "UNKNOWN", 2025, "0000000099", 1, as_of, as_of, "S", D("1.00"), "INR", D("1.00"), "NT30", None))
    open_items = frame(spark, schemas.OPEN_ITEMS, items)
    customers = frame(spark, schemas.CUSTOMER_MASTER, [("C1", "Customer one", "IN", None, "DOME", as_of, False)])
    aging = subledger.ar_aging(open_items, customers, as_of)
    counts = {r.bucket: r.items for r in subledger.ar_aging_summary(aging).collect()}
    assert counts == {b: 2 for b in subledger.AGING_BUCKETS}


def test_split_billing_gives_line_exceptions_but_no_po_line_exception(spark):
    gm = frame(spark, schemas.GOODS_MOVEMENTS, [
        ("KC01", "M1", 2025, 1, "PO1", 10, "101", "S", dt.date(2025, 5, 1), "MAT", "P1", D("1.000"), D("100.00"), "INR"),
        ("KC01", "M2", 2025, 1, "PO2", 10, "101", "S", dt.date(2025, 5, 1), "MAT", "P1", D("1.000"), D("100.00"), "INR"),
        ("KC01", "M3", 2025, 1, "PO3", 10, "122", "H", dt.date(2025, 5, 1), "MAT", "P1", D("1.000"), D("50.00"), "INR"),
    ])
    il = frame(spark, schemas.INVOICE_LINES, [
        ("I1", 2025, 1, "PO1", 10, D("0.600"), D("60.00")),
        ("I2", 2025, 1, "PO1", 10, D("0.400"), D("40.00")),
        ("I3", 2025, 1, "PO9", 10, D("1.000"), D("10.00")),
    ])
    ih = frame(spark, schemas.INVOICE_HEADERS, [
        (d, 2025, "KC01", dt.date(2025, 5, 2), "V1", "INR", D("0"), None) for d in ("I1", "I2", "I3")
    ])
    pairs = sorted((r.po, r.difference) for r in reconcile.grir_reconciliation(gm, il, ih).collect())
    assert pairs == [("PO1", D("40.00")), ("PO1", D("60.00")), ("PO2", D("100.00"))]
    per_line = [(r.po, r.ir_amount) for r in reconcile.grir_by_po_line(gm, il, ih).collect()]
    assert per_line == [("PO2", None)]
    status = {r.po: r.status for r in reconcile.grir_clearing(gm, il, ih).collect()}
    assert status == {"PO1": "matched", "PO2": "not invoiced", "PO3": "not invoiced", "PO9": "not received"}


def test_intercompany_net_counts_invalid_indicators(spark):
    rows = [
        line("KC01", 2025, "D1", 1, "120100", "S", "100", trading_partner="KC02"),
        line("KC01", 2025, "D1", 2, "120100", "H", "30", trading_partner="KC02"),
        line("KC01", 2025, "D1", 3, "120100", None, "5", trading_partner="KC02"),
        line("KC01", 2025, "D1", 4, "120100", "S", "7", trading_partner=None),
        line("KC01", 2025, "D1", 5, "120100", "S", "9", trading_partner=""),
    ]
    lines = frame(spark, schemas.JOURNAL_LINES, rows)
    headers = frame(spark, schemas.JOURNAL_HEADERS, [header("KC01", 2025, "D1", dt.date(2025, 4, 1), 1)])
    j = journal.journal(lines, headers)
    out = {r.trading_partner: (r.debit, r.credit, r.net) for r in reconcile.intercompany_balances(j, dt.date(2025, 4, 1), dt.date(2026, 3, 31)).collect()}
    assert out == {"KC02": (D("100.00"), D("30.00"), D("65.00")), "": (D("9.00"), D("0.00"), D("9.00"))}


@pytest.mark.parametrize("value,text", [("0", "-"), ("2.5", "₹ 2"), ("3.5", "₹ 4"), ("-0.4", "₹ -0"), ("-4500000", "₹ -4,500,000")])
def test_display_amount(spark, value, text):
    df = spark.createDataFrame([(D(value),)], "v decimal(28,2)")
    assert df.select(display_amount("v", F.lit("₹"))).first()[0] == text


def test_validation_rules_in_order(spark):
    companies = frame(spark, schemas.COMPANIES, COMPANY)
    rows = [
        header("XX99", 1899, "A", dt.date(2025, 4, 1), 1),
        header("KC01", 1900, "B", dt.date(2025, 4, 1), 1),
        header("KC01", 2999, "C", dt.date(2025, 4, 1), 16),
        header("KC01", 3000, "D", dt.date(2025, 4, 1), 1),
        header("KC01", 2025, "E", dt.date(2025, 4, 1), 0),
        header("KC01", 2025, "F", dt.date(2025, 4, 1), 17),
    ]
    out = {r.doc_no: r.error for r in checks.period_validation(frame(spark, schemas.JOURNAL_HEADERS, rows), companies).collect()}
    assert out == {
        "A": "company does not exist", "B": None, "C": None, "D": "fiscal year out of range",
        "E": "period out of range", "F": "period out of range",
    }


def test_fiscal_periods_of_an_april_year(spark):
    df = spark.createDataFrame([(dt.date(2025, 3, 31),), (dt.date(2025, 4, 1),), (dt.date(2026, 3, 31),)], "d date")
    got = [(r[0], r[1]) for r in df.select(fiscal_year_of("d", 4), fiscal_period_of("d", 4)).collect()]
    assert got == [(2024, 12), (2025, 1), (2025, 12)]


def test_period_lock_windows(spark):
    companies = frame(spark, schemas.COMPANIES, COMPANY + [("KC02", "CH1", "INR", None, "IN", 4, [])])
    rows = [header("KC01", 2025, "A", dt.date(2025, 4, 1), 1), header("KC01", 2025, "B", dt.date(2026, 3, 31), 13),
            header("KC02", 2025, "C", dt.date(2025, 4, 1), 1), header("ZZ01", 2025, "D", dt.date(2025, 4, 1), 1)]
    out = {r.doc_no: (r.status, r.reason) for r in checks.period_lock(frame(spark, schemas.JOURNAL_HEADERS, rows), companies).collect()}
    assert out == {"A": ("accepted", None), "B": ("rejected", "period closed"), "C": ("rejected", "period closed"),
                   "D": ("rejected", "unknown company")}


def test_number_gaps_across_buckets(spark):
    nums = [1, 2, 5, 9, 10, 40]
    rows = [header("KC01", 2025, f"{n:010d}", dt.date(2025, 4, 1), 1) for n in nums]
    gaps = checks.document_number_gaps(frame(spark, schemas.JOURNAL_HEADERS, rows), bucket=4).orderBy("first_missing").collect()
    assert [(g.first_missing, g.last_missing, g.missing) for g in gaps] == [(3, 4, 2), (6, 8, 3), (11, 39, 29)]


def test_intercompany_elimination_by_hand(spark):
    from ledgerloom.operators import close

    # Made-up group: A1 and A2 share INR, B1 is in USD.
    companies = frame(spark, schemas.COMPANIES, [
        ("A1", "CH1", "INR", "A one", "IN", 4, []),
        ("A2", "CH1", "INR", "A two", "IN", 4, []),
        ("B1", "CH1", "USD", "B one", "US", 1, []),
    ])
    accounts = frame(spark, schemas.ACCOUNTS, [
        ("CH1", "140000", "S", "Assets"), ("CH1", "210000", "S", "Liabilities"),
        ("CH1", "400000", "S", "Revenue"), ("CH1", "500000", "S", "Expenses"),
        ("CH1", "100100", "S", "Assets"),
    ])
    rows = [
        # A1 sells 100 to A2: receivable and revenue against A2.
        line("A1", 2024, "1", 1, "140000", "S", "100.00", trading_partner="A2"),
        line("A1", 2024, "1", 2, "400000", "H", "100.00", trading_partner="A2"),
        # A2 books the purchase from A1.
        line("A2", 2024, "2", 1, "500000", "S", "100.00", trading_partner="A1"),
        line("A2", 2024, "2", 2, "210000", "H", "100.00", trading_partner="A1"),
        # A2 books a 5.00 fee from A1 that A1 never booked: left as a difference.
        line("A2", 2024, "3", 1, "500000", "S", "5.00", trading_partner="A1"),
        line("A2", 2024, "3", 2, "100100", "H", "5.00"),
        # Own company as partner and a partner in another currency stay in.
        line("A1", 2024, "4", 1, "100100", "S", "7.00", trading_partner="A1"),
        line("A1", 2024, "4", 2, "400000", "H", "7.00", trading_partner="B1"),
        # An odd row: blank partner.
        line("B1", 2024, "5", 1, "100100", "S", "3.00", trading_partner=""),
        line("B1", 2024, "5", 2, "400000", "H", "3.00"),
    ]
    headers = [header(c, 2024, d, dt.date(2024, 6, 30), 3) for c, d in
               [("A1", "1"), ("A2", "2"), ("A2", "3"), ("A1", "4"), ("B1", "5")]]
    j = journal.journal(frame(spark, schemas.JOURNAL_LINES, rows), frame(spark, schemas.JOURNAL_HEADERS, headers),
                        ["account", "dc", "amount", "trading_partner"], [])
    out = {r.currency: r for r in close.eliminated_group_statements(j, companies, accounts, 2024).collect()}
    inr = out["INR"]
    assert inr.company_count == 2
    assert inr.eliminated_assets == D("100.00")
    assert inr.eliminated_liabilities == D("100.00")
    assert inr.eliminated_revenue == D("100.00")
    assert inr.eliminated_expenses == D("105.00")
    assert inr.elimination_difference == D("5.00")
    # Left after elimination: A1's own-partner cash 7, revenue 7 from B1; A2's fee 5 paid from cash.
    assert inr.assets == D("2.00")
    assert inr.revenue == D("7.00")
    assert inr.expenses == D("0.00")
    assert inr.difference == D("-5.00") and not inr.balanced
    usd = out["USD"]
    assert usd.eliminated_revenue == D("0.00") and usd.revenue == D("3.00") and usd.balanced


def test_busy_purchase_order_line_is_split_over_tasks(spark):
    rows = [
        ("KC01", f"M{i}", 2024, 1, "PO1" if i % 10 else f"PO{i}", 10, "101", "S", dt.date(2024, 5, 1), "m", "p", D(1), D(1), "INR")
        for i in range(4000)
    ]
    movements = reconcile.distinct_movements(frame(spark, schemas.GOODS_MOVEMENTS, rows + rows[:50]))
    # Small partitions would otherwise be merged into one.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        busy = movements.where("po = 'PO1'").groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(r["count"] for r in busy) == 3600
    assert max(r["count"] for r in busy) < 3600


def test_company_codes_of_digits_stay_strings(spark, tmp_path):
    path = str(tmp_path / "lines")
    stored = frame(spark, "company string, fiscal_year int, amount int", [("0100", 2024, 1)])
    common.write_table(stored, path, ["company", "fiscal_year"])
    assert [tuple(r) for r in common.read_back(spark, path, stored.schema, stored.columns).collect()] == [("0100", 2024, 1)]
