"""Small hand-built ledgers for the tests.

The sample ledger is the year end of an invented bakery.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import types as T

from ledgerloom.sources import schemas

D = Decimal

# (account, description, fs_group, net balance): debit positive.
SAMPLE_ACCOUNTS = [
    ("101000", "Till", "Assets", 18_450),
    ("101500", "Current account", "Assets", 263_180),
    ("105000", "Flour and sugar", "Assets", 41_275),
    ("120000", "Ovens", "Assets", 480_000),
    ("120900", "Wear of ovens", "Assets", -96_000),
    ("210000", "Mill invoices", "Liabilities", -57_640),
    ("215000", "Oven loan", "Liabilities", -210_000),
    ("310000", "Bakers' shares", "Equity", -300_000),
    ("320000", "Profit brought forward", "Equity", -102_735),
    ("410000", "Bread", "Revenue", -612_300),
    ("415000", "Catering", "Revenue", -88_450),
    ("510000", "Ingredients", "Expenses", 233_720),
    ("520000", "Wages", "Expenses", 298_500),
    ("530000", "Shop rent", "Expenses", 84_000),
    ("540000", "Yearly wear", "Expenses", 48_000),
]


def frame(spark, schema: T.StructType, rows):
    return spark.createDataFrame(rows, schema)


def sample_master(spark, company="KC01", currency="INR", fy_start=4):
    companies = frame(spark, schemas.COMPANIES, [(company, "CH1", currency, "Sample Co", "IN", fy_start, [])])
    accounts = frame(spark, schemas.ACCOUNTS, [("CH1", a, "S", g) for a, _, g, _ in SAMPLE_ACCOUNTS])
    texts = frame(spark, schemas.ACCOUNT_TEXTS, [("CH1", a, "E", d) for a, d, _, _ in SAMPLE_ACCOUNTS])
    return companies, accounts, texts


def line(company, year, doc, no, account, dc, amount, **kw):
    row = dict(
        company=company, fiscal_year=year, doc_no=doc, line_no=no, account=account, dc=dc,
        amount=None if amount is None else D(str(amount)), trading_partner=None, partner_type=None,
        partner=None, cost_center=None, business_area=None, line_text=None,
    )
    row.update(kw)
    return tuple(row[f.name] for f in schemas.JOURNAL_LINES.fields)


def header(company, year, doc, posting_date, period, doc_type="SA", entered_at=None, reversal_of=None, text=None):
    entered = entered_at or dt.datetime.combine(posting_date, dt.time(9, 0))
    return (company, year, doc, doc_type, posting_date, period, entered, "INR", None, text, reversal_of)


def sample_journal(spark, company="KC01", year=2024, day=dt.date(2025, 3, 31)):
    """The sample balances as one document per account (debit or credit by sign)."""
    lines, headers = [], []
    for i, (a, _, _, net) in enumerate(SAMPLE_ACCOUNTS):
        doc = f"{i + 1:010d}"
        dc = "S" if net > 0 else "H"
        lines.append(line(company, year, doc, 1, a, dc, abs(net)))
        headers.append(header(company, year, doc, day, 12))
    return frame(spark, schemas.JOURNAL_LINES, lines), frame(spark, schemas.JOURNAL_HEADERS, headers)
