"""Customer and vendor sub-ledgers: aging, partner balances, revaluation.

Open items and partner postings are joined to the customer master on the
customer number. A few customers are referenced very often; the join is left to
Spark's adaptive execution, which splits skewed partitions of the item side.
Rankings are computed in two exact stages (per salted bucket, then per company)
so that no company's customers are ranked in a single task.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from ledgerloom.functions.amounts import (
    credit_part,
    debit_part,
    signed,
    sum_total,
    total,
    valid_dc,
)
from ledgerloom.operators import dimensions as dims
from ledgerloom.sources.schemas import RATE, TOTAL

# Aging buckets in report order, with the upper bound of days overdue of each.
AGING_BUCKETS = ["Not Due", "1-30 Days", "31-60 Days", "61-90 Days", "Over 90 Days"]
AGING_EDGES = (0, 30, 60, 90)

ITEM_KEY = ["company", "fiscal_year", "doc_no", "line_no"]


def aging_bucket(days: str = "days_overdue", edges=AGING_EDGES) -> F.Column:
    """Bucket of days overdue; a null (no due date) falls in the last bucket."""
    d = F.col(days)
    expr = F.when(d <= edges[0], F.lit(AGING_BUCKETS[0]))
    for bound, label in zip(edges[1:], AGING_BUCKETS[1:-1]):
        expr = expr.when(d <= bound, F.lit(label))
    return expr.otherwise(F.lit(AGING_BUCKETS[-1]))


def distinct_items(open_items: DataFrame) -> DataFrame:
    """Open items once each, partitioned by item key."""
    return open_items.repartition(*ITEM_KEY).distinct()


def ar_aging(open_items: DataFrame, customers: DataFrame, as_of: dt.date) -> DataFrame:
    """Each open customer item with name, days overdue at ``as_of`` and bucket.

    Items of customers missing from the master drop out; amounts stay unsigned.
    """
    items = distinct_items(
        open_items.select(
            *ITEM_KEY, "customer", "posting_date", "due_date", "dc", "amount_doc", "doc_currency", "amount_local"
        )
    )
    names = customers.select("customer", "name").distinct()
    out = items.join(names, "customer").withColumn(
        "days_overdue", F.datediff(F.lit(as_of), F.col("due_date")).cast("int")
    )
    return out.select(
        "company",
        "customer",
        "name",
        "fiscal_year",
        "doc_no",
        "line_no",
        "posting_date",
        "due_date",
        "amount_doc",
        "doc_currency",
        "amount_local",
        "days_overdue",
        aging_bucket().alias("bucket"),
        "dc",
    )


def ar_aging_summary(aging: DataFrame) -> DataFrame:
    """Items and signed local amount per company and bucket, all five buckets listed."""
    sums = aging.groupBy("company", "bucket").agg(
        F.count(F.lit(1)).alias("items"),
        sum_total(signed("amount_local")).alias("amount_local"),
    )
    grid = aging.select("company").distinct().select(
        "company", F.explode(F.array(*[F.lit(b) for b in AGING_BUCKETS])).alias("bucket")
    )
    out = grid.join(sums, ["company", "bucket"], "left")
    return out.select(
        "company",
        "bucket",
        F.coalesce(F.col("items"), F.lit(0)).cast("bigint").alias("items"),
        F.coalesce(F.col("amount_local"), F.lit(Decimal("0.00"))).cast(TOTAL).alias("amount_local"),
    )


def ap_aging(vendor_items: DataFrame, as_of: dt.date) -> DataFrame:
    """Items, open amount and earliest due date per company, vendor and aging bucket.

    Amounts owed to the vendor are positive. Exact repeated rows count once; an
    item without a due date is in the last bucket.
    """
    aged = distinct_items(vendor_items).withColumn("days_overdue", F.datediff(F.lit(as_of), F.col("due_date")))
    return aged.groupBy("company", "vendor", aging_bucket().alias("bucket")).agg(
        F.count(F.lit(1)).alias("items"),
        sum_total(-signed("amount_local")).alias("amount_local"),
        F.min("due_date").alias("oldest_due"),
    )


def cash_forecast(
    customer_items: DataFrame,
    vendor_items: DataFrame,
    cash_lines: DataFrame,
    companies: DataFrame,
    as_of: dt.date,
    weeks: int = 13,
) -> DataFrame:
    """Expected receipts, payments and cash per company and week after ``as_of``.

    Week 0 holds what is due already or has no due date, the last week all that is
    due later. ``cash_lines`` are the journal lines on cash accounts up to ``as_of``;
    their balance opens week 0. Every company has all weeks.
    """
    days = F.datediff(F.col("due_date"), F.lit(as_of))
    week = F.when(days > 0, F.least(F.ceil(days / 7), F.lit(weeks))).otherwise(0).cast("int").alias("week")

    def due(items: DataFrame, amount: F.Column, name: str) -> DataFrame:
        return distinct_items(items).groupBy("company", week).agg(sum_total(amount).alias(name))

    receipts = due(customer_items, signed("amount_local"), "receipts")
    payments = due(vendor_items, -signed("amount_local"), "payments")
    cash = cash_lines.groupBy("company").agg(sum_total(signed()).alias("cash"))
    grid = dims.company_settings(companies).select(
        "company", F.explode(F.sequence(F.lit(0), F.lit(weeks))).alias("week")
    )
    zero = F.lit(Decimal("0.00"))
    flows = (
        grid.join(receipts, ["company", "week"], "left").join(payments, ["company", "week"], "left")
        .join(cash, "company", "left").na.fill(0, ["receipts", "payments", "cash"])
    )
    upto = Window.partitionBy("company").orderBy("week").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    change = F.col("receipts") - F.col("payments")
    closing = F.col("cash") + F.coalesce(F.sum(change).over(upto), zero)
    return flows.select(
        "company", "week", total(closing - change).alias("opening"), total(F.col("receipts")).alias("receipts"),
        total(F.col("payments")).alias("payments"), total(closing).alias("closing"),
    )


def top_k_per_group(
    df: DataFrame, group: list[str], order: list[F.Column], k: int, tiebreak: str, salts: int = 64
) -> DataFrame:
    """Exact top ``k`` rows per group with a ``ranking`` 1..k.

    Stage one ranks within (group, hash bucket of ``tiebreak``) and keeps k rows
    per bucket; stage two ranks the at most ``k * salts`` survivors per group. A
    group's global top k is always among its buckets' top k, so the result is exact.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(F.col(tiebreak)), F.lit(salts)))
    w1 = Window.partitionBy(*group, "_salt").orderBy(*order)
    local = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k)
    w2 = Window.partitionBy(*group).orderBy(*order)
    return (
        local.withColumn("ranking", F.row_number().over(w2).cast("int"))
        .where(F.col("ranking") <= k)
        .drop("_salt", "_r")
    )


def top_overdue_customers(aging: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the largest overdue amount per company.

    Overdue items have positive days overdue or no due date; credit memos lower
    the amount. Customers whose overdue amount is not positive are not listed.
    """
    overdue = aging.where((F.col("days_overdue") > 0) | F.col("due_date").isNull())
    per_customer = overdue.groupBy("company", "customer").agg(
        F.first("name", ignorenulls=True).alias("name"),
        F.count(F.lit(1)).alias("items"),
        sum_total(signed("amount_local")).alias("overdue_amount"),
        F.max("days_overdue").alias("oldest_days"),
    ).where(F.col("overdue_amount") > 0)
    ranked = top_k_per_group(
        per_customer,
        ["company"],
        [F.col("overdue_amount").desc(), F.col("customer").asc()],
        k,
        "customer",
    )
    return ranked.select(
        "company",
        "ranking",
        "customer",
        "name",
        F.col("items").cast("bigint").alias("items"),
        "overdue_amount",
        F.col("oldest_days").cast("int").alias("oldest_days"),
    )


def partner_balances(
    journal: DataFrame, fiscal_year: int, partner_type: str
) -> DataFrame:
    """Opening, debit, credit and closing per company and partner of one type.

    ``journal`` carries ``partner_type``, ``partner``, ``dc`` and ``amount``. The
    opening is the signed sum of all earlier years; debit and credit are the
    year's gross postings; closing is carried forward.
    """
    lines = journal.where(
        (F.col("partner_type") == partner_type)
        & F.col("partner").isNotNull()
        & valid_dc()
        & (F.col("fiscal_year") <= fiscal_year)
    )
    this_year = F.col("fiscal_year") == fiscal_year
    out = lines.groupBy("company", "partner").agg(
        sum_total(F.when(~this_year, signed())).alias("opening"),
        sum_total(F.when(this_year, debit_part())).alias("debit"),
        sum_total(F.when(this_year, credit_part())).alias("credit"),
    )
    return out.withColumn(
        "closing", total(F.col("opening") + F.col("debit") - F.col("credit"))
    )


def customer_balances(journal: DataFrame, customers: DataFrame, fiscal_year: int) -> DataFrame:
    """Customer balances with the customer's name as stored (null when unknown)."""
    bal = partner_balances(journal, fiscal_year, "D")
    names = customers.select(F.col("customer").alias("partner"), "name").distinct()
    out = bal.join(names, "partner", "left")
    return out.select(
        "company", F.col("partner").alias("customer"), "name", "opening", "debit", "credit", "closing"
    )


def vendor_balances(journal: DataFrame, fiscal_year: int) -> DataFrame:
    bal = partner_balances(journal, fiscal_year, "K")
    return bal.select(
        "company", F.col("partner").alias("vendor"), "opening", "debit", "credit", "closing"
    )


def ar_subledger_reconciliation(
    open_items: DataFrame,
    journal: DataFrame,
    companies: DataFrame,
    accounts: DataFrame,
    key_date: dt.date,
) -> DataFrame:
    """Receivables sub-ledger total against the customer control accounts, per company."""
    items = distinct_items(open_items.select(*ITEM_KEY, "posting_date", "dc", "amount_local"))
    sub = (
        items.where(F.col("posting_date") <= F.lit(key_date))
        .groupBy("company")
        .agg(sum_total(signed("amount_local")).alias("subledger_amount"))
    )
    posted = journal.where(F.col("posting_date") <= F.lit(key_date))
    gl = (
        dims.in_listed_accounts(posted, companies, accounts, F.col("account_type") == "D")
        .groupBy("company")
        .agg(sum_total(signed()).alias("ledger_amount"))
    )
    out = dims.company_settings(companies).join(sub, "company", "left").join(gl, "company", "left")
    s = F.coalesce(F.col("subledger_amount"), F.lit(Decimal("0.00")))
    g = F.coalesce(F.col("ledger_amount"), F.lit(Decimal("0.00")))
    return out.select(
        "company",
        total(s).alias("subledger_amount"),
        total(g).alias("ledger_amount"),
        total(s - g).alias("difference"),
        (s - g == 0).alias("reconciled"),
    )


def latest_rates(rates: DataFrame, as_of: dt.date) -> DataFrame:
    """Latest rate per currency on or before ``as_of``: ``(currency, rate)``."""
    return (
        rates.where(F.col("rate_date") <= F.lit(as_of))
        .groupBy("currency")
        .agg(F.max_by("rate", "rate_date").alias("rate"))
    )


def fx_revaluation(
    open_items: DataFrame, companies: DataFrame, rates: DataFrame, key_date: dt.date
) -> DataFrame:
    """Foreign-currency open items revalued at key-date rates.

    ``rates`` holds ``(currency, rate_date, rate)`` with every rate expressed in
    one common currency. The cross rate is doc-currency rate over company-currency
    rate, rounded half up to 6 places; a missing rate gives null amounts and
    ``rate_missing``. The gain or loss is signed by the item's side.
    """
    latest = latest_rates(rates, key_date)
    doc_rate = latest.select(F.col("currency").alias("doc_currency"), F.col("rate").alias("_doc_rate"))
    co_rate = latest.select("currency", F.col("rate").alias("_co_rate"))
    items = distinct_items(
        open_items.select(*ITEM_KEY, "customer", "posting_date", "dc", "amount_doc", "doc_currency", "amount_local")
    ).where(F.col("posting_date") <= F.lit(key_date))
    items = items.join(dims.company_settings(companies, "currency"), "company").where(
        F.col("doc_currency") != F.col("currency")
    )
    items = items.join(F.broadcast(doc_rate), "doc_currency", "left").join(
        F.broadcast(co_rate), "currency", "left"
    )
    rate = F.round(F.col("_doc_rate") / F.col("_co_rate"), 6).cast(RATE)
    out = items.withColumn("rate", rate).withColumn(
        "revalued", F.round(F.col("amount_doc") * F.col("rate"), 2).cast(TOTAL)
    )
    gain = F.when(F.col("dc") == "H", F.col("amount_local") - F.col("revalued")).otherwise(
        F.col("revalued") - F.col("amount_local")
    )
    return out.select(
        *ITEM_KEY,
        "customer",
        "dc",
        "doc_currency",
        "currency",
        "amount_doc",
        "amount_local",
        "rate",
        "revalued",
        total(F.when(F.col("rate").isNotNull(), gain)).alias("gain_loss"),
        F.col("rate").isNull().alias("rate_missing"),
    )
