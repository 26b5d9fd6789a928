"""Declared schemas of the ledger tables.

Every table is read with one of these schemas, never with inference: identifiers
stay strings (document numbers keep their leading zeros), money is exact
``decimal(18,2)``, quantities ``decimal(18,3)`` and entry times are timestamps
without a time zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
QUANTITY = T.DecimalType(18, 3)
TOTAL = T.DecimalType(28, 2)
TOTAL_QUANTITY = T.DecimalType(28, 3)
RATE = T.DecimalType(18, 6)

PERIOD_COLUMNS = [f"p{n:02d}" for n in range(1, 17)]


def _fields(*specs: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in specs])


S = T.StringType()
I = T.IntegerType()
D = T.DateType()

POSTING_WINDOW = T.StructType(
    [
        T.StructField("from_year", I, True),
        T.StructField("from_period", I, True),
        T.StructField("to_year", I, True),
        T.StructField("to_period", I, True),
    ]
)

COMPANIES = _fields(
    ("company", S),
    ("chart", S),
    ("currency", S),
    ("name", S),
    ("country", S),
    ("fy_start_month", I),
    ("posting_windows", T.ArrayType(POSTING_WINDOW, True)),
)

ACCOUNTS = _fields(("chart", S), ("account", S), ("account_type", S), ("fs_group", S))

ACCOUNT_TEXTS = _fields(("chart", S), ("account", S), ("language", S), ("description", S))

CUSTOMER_MASTER = _fields(
    ("customer", S),
    ("name", S),
    ("country", S),
    ("city", S),
    ("account_group", S),
    ("created_on", D),
    ("blocked", T.BooleanType()),
)

JOURNAL_HEADERS = _fields(
    ("company", S),
    ("fiscal_year", I),
    ("doc_no", S),
    ("doc_type", S),
    ("posting_date", D),
    ("period", I),
    ("entered_at", T.TimestampNTZType()),
    ("currency", S),
    ("reference", S),
    ("header_text", S),
    ("reversal_of", S),
)

JOURNAL_LINES = _fields(
    ("company", S),
    ("fiscal_year", I),
    ("doc_no", S),
    ("line_no", I),
    ("account", S),
    ("dc", S),
    ("amount", MONEY),
    ("trading_partner", S),
    ("partner_type", S),
    ("partner", S),
    ("cost_center", S),
    ("business_area", S),
    ("line_text", S),
)

GL_BALANCES = _fields(
    ("company", S),
    ("fiscal_year", I),
    ("account", S),
    ("record_type", S),
    ("business_area", S),
    ("currency", S),
    ("opening", MONEY),
    *[(c, MONEY) for c in PERIOD_COLUMNS],
)

OPEN_ITEMS = _fields(
    ("company", S),
    ("customer", S),
    ("fiscal_year", I),
    ("doc_no", S),
    ("line_no", I),
    ("posting_date", D),
    ("due_date", D),
    ("dc", S),
    ("amount_doc", MONEY),
    ("doc_currency", S),
    ("amount_local", MONEY),
    ("payment_terms", S),
    ("item_text", S),
)

OPEN_VENDOR_ITEMS = _fields(
    ("company", S),
    ("vendor", S),
    *((f.name, f.dataType) for f in OPEN_ITEMS.fields[2:]),
)

GOODS_MOVEMENTS = _fields(
    ("company", S),
    ("material_doc", S),
    ("doc_year", I),
    ("line_no", I),
    ("po", S),
    ("po_line", I),
    ("movement_type", S),
    ("dc", S),
    ("posting_date", D),
    ("material", S),
    ("plant", S),
    ("quantity", QUANTITY),
    ("amount", MONEY),
    ("currency", S),
)

INVOICE_HEADERS = _fields(
    ("doc_no", S),
    ("fiscal_year", I),
    ("company", S),
    ("posting_date", D),
    ("vendor", S),
    ("currency", S),
    ("gross_amount", MONEY),
    ("reference", S),
)

INVOICE_LINES = _fields(
    ("doc_no", S),
    ("fiscal_year", I),
    ("line_no", I),
    ("po", S),
    ("po_line", I),
    ("quantity", QUANTITY),
    ("amount", MONEY),
)

ASSETS = _fields(
    ("company", S),
    ("asset", S),
    ("sub_number", S),
    ("area", S),
    ("asset_class", S),
    ("description", S),
    ("method", S),
    ("cost", MONEY),
    ("start_date", D),
    ("life_months", I),
    ("rate", T.DecimalType(9, 6)),
    ("expense_account", S),
    ("accumulated_account", S),
    ("retired_on", D),
)

SERVICE_SCHEDULES = _fields(
    ("company", S),
    ("item", S),
    ("kind", S),
    ("partner", S),
    ("service_start", D),
    ("service_end", D),
    ("amount", MONEY),
    ("billed_on", D),
    ("result_account", S),
    ("balance_account", S),
    ("item_text", S),
)

# Long period balances: one row per company, year, account, record type and period
# (0 is the balance carried in, 1..12 the months, 13..16 the year-end special periods).
PERIOD_BALANCES = T.StructType(
    [
        T.StructField("company", S, True),
        T.StructField("fiscal_year", I, True),
        T.StructField("account", S, True),
        T.StructField("record_type", S, True),
        T.StructField("period", I, True),
        T.StructField("amount", TOTAL, True),
    ]
)

# Nested closing or adjustment entries: a header with an ordered list of postings.
POSTING = T.StructType(
    [
        T.StructField("account", S, True),
        T.StructField("name", S, True),
        T.StructField("debit", MONEY, True),
        T.StructField("credit", MONEY, True),
    ]
)

ENTRIES = T.StructType(
    [
        T.StructField("company", S, True),
        T.StructField("fiscal_year", I, True),
        T.StructField("doc_no", S, True),
        T.StructField("description", S, True),
        T.StructField("entry_date", D, True),
        T.StructField("postings", T.ArrayType(POSTING, True), True),
    ]
)

EXCHANGE_RATES = _fields(("from_currency", S), ("to_currency", S), ("valid_from", D), ("rate", RATE))

TABLES: dict[str, T.StructType] = {
    "companies": COMPANIES,
    "accounts": ACCOUNTS,
    "account_texts": ACCOUNT_TEXTS,
    "customer_master": CUSTOMER_MASTER,
    "journal_headers": JOURNAL_HEADERS,
    "journal_lines": JOURNAL_LINES,
    "gl_balances": GL_BALANCES,
    "open_items": OPEN_ITEMS,
    "open_vendor_items": OPEN_VENDOR_ITEMS,
    "goods_movements": GOODS_MOVEMENTS,
    "invoice_headers": INVOICE_HEADERS,
    "invoice_lines": INVOICE_LINES,
    "assets": ASSETS,
    "service_schedules": SERVICE_SCHEDULES,
    "exchange_rates": EXCHANGE_RATES,
}

# Master tables whose size does not grow with the ledger; they are broadcast.
FIXED_SIZE = {"companies": 10_000, "accounts": 1_000_000, "account_texts": 5_000_000, "exchange_rates": 1_000_000}
