"""Year-end close: closing entries, carried-forward balances and statements.

All steps work on account balances, i.e. on the journal aggregated to one row
per company, year and account, so their size is bounded by companies x accounts
x years however many lines the journal holds.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from ledgerloom.functions.amounts import signed, sum_total, total
from ledgerloom.functions.calendar import fiscal_year_of
from ledgerloom.operators import dimensions as dims

PROFIT_AND_LOSS = ("Revenue", "Expenses")


def _zero():
    return F.lit(Decimal("0.00"))


def account_balances(
    journal: DataFrame, companies: DataFrame, accounts: DataFrame, by=("company", "account")
) -> DataFrame:
    """Signed balance per ``by`` of known companies, with the account's ``fs_group``."""
    known = dims.known_companies(journal, companies)
    bal = known.groupBy(*by).agg(sum_total(signed()).alias("balance"))
    return dims.with_account_attributes(bal, companies, accounts, ("fs_group",))


def closing_postings(balances: DataFrame, fiscal_year: int, retained_earnings: str) -> DataFrame:
    """Postings that close revenue and expense balances into retained earnings.

    Each non-zero profit-and-loss balance is reversed; the net result P goes to
    the retained-earnings account (debit when P is a loss, credit when a profit),
    with no posting when P is zero. Every company's entry balances.
    """
    pl = balances.where(F.col("fs_group").isin(*PROFIT_AND_LOSS) & (F.col("balance") != 0))
    reversals = pl.select(
        "company",
        "account",
        F.when(F.col("balance") < 0, -F.col("balance")).otherwise(_zero()).alias("debit"),
        F.when(F.col("balance") > 0, F.col("balance")).otherwise(_zero()).alias("credit"),
    )
    result = pl.groupBy("company").agg(F.sum("balance").alias("p")).where(F.col("p") != 0)
    retained = result.select(
        "company",
        F.lit(retained_earnings).alias("account"),
        F.when(F.col("p") > 0, F.col("p")).otherwise(_zero()).alias("debit"),
        F.when(F.col("p") < 0, -F.col("p")).otherwise(_zero()).alias("credit"),
    )
    return reversals.unionByName(retained).select(
        "company",
        F.lit(fiscal_year).cast("int").alias("fiscal_year"),
        "account",
        total(F.col("debit")).alias("debit"),
        total(F.col("credit")).alias("credit"),
    )


def apply_entries(balances: DataFrame, postings: DataFrame) -> DataFrame:
    """Pre-close balance, adjustment and post-close balance per account.

    ``postings`` holds ``(company, account, debit, credit)``; the adjustment is
    their debit minus credit. Both sides are aggregates keyed by (company,
    account), joined full outer.
    """
    adj = postings.groupBy("company", "account").agg(
        sum_total(F.col("debit") - F.col("credit")).alias("adjustment")
    )
    pre = balances.select("company", "account", F.col("balance").alias("pre_close"))
    both = pre.join(adj, ["company", "account"], "full_outer")
    p = F.coalesce(F.col("pre_close"), _zero())
    a = F.coalesce(F.col("adjustment"), _zero())
    return both.select(
        "company",
        "account",
        total(p).alias("pre_close"),
        total(a).alias("adjustment"),
        total(p + a).alias("post_close"),
    )


def carry_forward(
    balances: DataFrame, retained_earnings: str, opening_year: int
) -> DataFrame:
    """Opening (period 0) balances of the next year from cumulative balances.

    ``balances`` holds cumulative ``(company, account, balance, fs_group)``
    through the closing year. Balance-sheet accounts, unknown accounts and
    accounts without a group keep their balance; revenue and expense balances
    move to retained earnings. Zero openings are not listed.
    """
    target = F.when(F.col("fs_group").isin(*PROFIT_AND_LOSS), F.lit(retained_earnings)).otherwise(
        F.col("account")
    )
    out = balances.groupBy("company", target.alias("account")).agg(
        sum_total(F.col("balance")).alias("amount")
    )
    return out.where(F.col("amount") != 0).select(
        "company",
        F.lit(opening_year).cast("int").alias("fiscal_year"),
        "account",
        F.lit(0).cast("int").alias("period"),
        "amount",
    )


def balance_roll_forward(
    yearly: DataFrame, first_years: DataFrame, last_year: int, retained_earnings: str
) -> DataFrame:
    """Opening, movement and closing per company, year and account over many years.

    ``yearly`` holds ``(company, fiscal_year, account, balance, fs_group)``: the
    year's movement. ``first_years`` gives each company's first year. The
    year-by-year carry-forward has a closed form: a year's opening is the sum of
    the amounts carried out of all earlier years, where a profit-and-loss
    movement is carried into retained earnings and any other movement into its
    own account. So a running sum over a dense (company, account, year) grid,
    bounded by companies x accounts x years, replaces the iteration.
    """
    years = yearly.where(F.col("fiscal_year") <= last_year)
    carried = years.select(
        "company",
        "fiscal_year",
        F.when(F.col("fs_group").isin(*PROFIT_AND_LOSS), F.lit(retained_earnings))
        .otherwise(F.col("account"))
        .alias("account"),
        F.col("balance").alias("carried"),
    )
    carried = carried.groupBy("company", "fiscal_year", "account").agg(F.sum("carried").alias("carried"))
    movement = years.select("company", "fiscal_year", "account", F.col("balance").alias("movement"))
    pairs = movement.select("company", "account").unionByName(carried.select("company", "account")).distinct()
    grid = pairs.join(first_years, "company").select(
        "company",
        "account",
        F.explode(F.sequence(F.col("first_year"), F.lit(last_year))).alias("fiscal_year"),
    )
    rows = grid.join(movement, ["company", "fiscal_year", "account"], "left").join(
        carried, ["company", "fiscal_year", "account"], "left"
    )
    w = Window.partitionBy("company", "account").orderBy("fiscal_year").rowsBetween(
        Window.unboundedPreceding, -1
    )
    rows = rows.withColumn("opening", F.coalesce(F.sum("carried").over(w), _zero()))
    m = F.coalesce(F.col("movement"), _zero())
    return rows.where(F.col("movement").isNotNull() | (F.col("opening") != 0)).select(
        "company",
        F.col("fiscal_year").cast("int").alias("fiscal_year"),
        "account",
        total(F.col("opening")).alias("opening"),
        total(m).alias("movement"),
        total(F.col("opening") + m).alias("closing"),
    )


STATEMENT_COLUMNS = [
    "assets", "liabilities", "equity", "revenue", "expenses", "net_profit", "difference"
]


def _statement_parts(fiscal_year: int, keep=None) -> dict:
    """Per statement line, the balance it takes in natural sign (null when it takes none).

    Rows are ``(fiscal_year, fs_group, balance)`` of years up to ``fiscal_year``;
    ``keep`` optionally restricts the rows that count.
    """
    g = F.col("fs_group")
    b = F.col("balance")
    current = F.col("fiscal_year") == fiscal_year
    rules = {
        "assets": (g == "Assets", b),
        "liabilities": (g == "Liabilities", -b),
        "equity": ((g == "Equity") | (g.isin(*PROFIT_AND_LOSS) & ~current), -b),
        "revenue": ((g == "Revenue") & current, -b),
        "expenses": ((g == "Expenses") & current, b),
    }
    return {c: F.when(cond if keep is None else cond & keep, value) for c, (cond, value) in rules.items()}


STATEMENT_LINES = ["assets", "liabilities", "equity", "revenue", "expenses"]


def financial_statements(
    journal: DataFrame, companies: DataFrame, accounts: DataFrame, fiscal_year: int
) -> DataFrame:
    """Balance sheet and profit-and-loss totals per company in natural sign.

    Assets are debit balances; liabilities and equity credit balances shown
    positive; equity includes the profit-and-loss of earlier years. ``balanced``
    holds when assets equal liabilities + equity + the year's net profit.
    """
    j = journal.where(F.col("fiscal_year") <= fiscal_year)
    return statements(account_balances(j, companies, accounts, ("company", "fiscal_year", "account")), companies, fiscal_year)


def statements(bal: DataFrame, companies: DataFrame, fiscal_year: int) -> DataFrame:
    """Statement totals from balances ``(company, fiscal_year, fs_group, balance)`` of years up to ``fiscal_year``."""
    parts = _statement_parts(fiscal_year)
    sums = bal.groupBy("company").agg(*[sum_total(parts[c]).alias(c) for c in STATEMENT_LINES])
    out = dims.company_settings(companies, "currency").join(sums, "company", "left")
    z = _zero()
    cols = {c: F.coalesce(F.col(c), z) for c in STATEMENT_LINES}
    net = cols["revenue"] - cols["expenses"]
    diff = cols["assets"] - cols["liabilities"] - cols["equity"] - net
    return out.select(
        "company",
        "currency",
        *[total(cols[c]).alias(c) for c in STATEMENT_LINES],
        total(net).alias("net_profit"),
        total(diff).alias("difference"),
        (diff == 0).alias("balanced"),
    )


def balances_at(
    journal: DataFrame, companies: DataFrame, accounts: DataFrame, key_date: dt.date, retained_earnings: str
) -> DataFrame:
    """Balance per company and account at ``key_date``, earlier years' profit and loss in retained earnings.

    ``journal`` holds the lines posted by then. Earlier years are those before the company's fiscal year at that date.
    """
    years = companies.select("company", fiscal_year_of(F.lit(key_date), "fy_start_month").alias("_year"))
    yearly = account_balances(journal, companies, accounts, ("company", "fiscal_year", "account")).join(years, "company")
    closed = F.col("fs_group").isin(*PROFIT_AND_LOSS) & (F.col("fiscal_year") < F.col("_year"))
    return (
        yearly.withColumn("account", F.when(closed, retained_earnings).otherwise(F.col("account")))
        .groupBy("company", "account")
        .agg(sum_total(F.col("balance")).alias("balance"))
    )


def eliminated_group_statements(
    journal: DataFrame, companies: DataFrame, accounts: DataFrame, fiscal_year: int
) -> DataFrame:
    """Statements per currency group with intercompany balances eliminated.

    A line is intercompany when its ``trading_partner`` is another company of
    the company table with the same currency; both sides of such a balance are
    inside the group and are removed from the group's assets, liabilities,
    equity, revenue and expenses. ``eliminated_*`` shows what was removed, and
    ``elimination_difference`` what the removed lines leave out of balance
    (zero when every intercompany posting has its matching counter-posting).
    The journal is aggregated once per company, year, account and the
    intercompany flag; the partner lookup is a join with the company table.
    """
    partners = companies.select(
        F.col("company").alias("trading_partner"), F.col("currency").alias("_partner_currency")
    ).distinct()
    own = dims.company_settings(companies, "currency")
    j = (
        journal.where(F.col("fiscal_year") <= fiscal_year)
        .join(own.withColumnRenamed("currency", "_currency"), "company", "left")
        .join(partners, "trading_partner", "left")
    )
    ic = (
        (F.col("trading_partner") != F.col("company"))
        & (F.col("_partner_currency") == F.col("_currency"))
    )
    j = j.withColumn("intercompany", F.coalesce(ic, F.lit(False)))
    bal = account_balances(j, companies, accounts, ("company", "fiscal_year", "account", "intercompany"))
    before = _statement_parts(fiscal_year)
    removed = _statement_parts(fiscal_year, F.col("intercompany"))
    sums = bal.groupBy("company").agg(
        *[sum_total(before[c]).alias(c) for c in STATEMENT_LINES],
        *[sum_total(removed[c]).alias(f"eliminated_{c}") for c in STATEMENT_LINES],
    )
    per_company = own.join(sums, "company", "left")
    z = _zero()
    grouped = per_company.groupBy("currency").agg(
        F.count(F.lit(1)).alias("company_count"),
        *[F.sum(F.coalesce(F.col(c), z)).alias(c) for c in STATEMENT_LINES],
        *[F.sum(F.coalesce(F.col(f"eliminated_{c}"), z)).alias(f"eliminated_{c}") for c in STATEMENT_LINES],
    )
    after = {c: F.col(c) - F.col(f"eliminated_{c}") for c in STATEMENT_LINES}
    net = after["revenue"] - after["expenses"]
    diff = after["assets"] - after["liabilities"] - after["equity"] - net
    gone = {c: F.col(f"eliminated_{c}") for c in STATEMENT_LINES}
    gap = gone["assets"] - gone["liabilities"] - gone["equity"] - (gone["revenue"] - gone["expenses"])
    return grouped.select(
        "currency",
        "company_count",
        *[total(after[c]).alias(c) for c in STATEMENT_LINES],
        total(net).alias("net_profit"),
        *[total(gone[c]).alias(f"eliminated_{c}") for c in STATEMENT_LINES],
        total(gap).alias("elimination_difference"),
        total(diff).alias("difference"),
        (diff == 0).alias("balanced"),
    )


def group_financial_statements(statements: DataFrame) -> DataFrame:
    """Company statements summed per currency (no translation, no elimination)."""
    out = statements.groupBy("currency").agg(
        F.count(F.lit(1)).alias("company_count"),
        *[total(F.sum(c)).alias(c) for c in STATEMENT_COLUMNS],
    )
    return out.withColumn("balanced", F.col("difference") == 0)


CLOSE_ITEMS = ["journal balanced", "accounts known", "gr/ir cleared", "intercompany matched"]


def close_status(companies: DataFrame, exceptions: DataFrame) -> DataFrame:
    """Checklist per company: exceptions per item and a derived status.

    ``exceptions`` holds ``(company, item, exceptions)`` counts; items without a
    row have no exceptions.
    """
    grid = dims.company_settings(companies).select(
        "company", F.explode(F.array(*[F.lit(i) for i in CLOSE_ITEMS])).alias("item")
    )
    out = grid.join(exceptions, ["company", "item"], "left")
    n = F.coalesce(F.col("exceptions"), F.lit(0)).cast("bigint")
    return out.select(
        "company",
        "item",
        n.alias("exceptions"),
        F.when(n == 0, F.lit("completed")).otherwise(F.lit("open")).alias("status"),
    )


def period_trial_balance(openings: DataFrame, movements: DataFrame, fiscal_year: int, periods: int = 16) -> DataFrame:
    """Opening, debit, credit, movement and cumulative closing per account and period.

    ``openings`` holds ``(company, account, opening)`` carried into the year and
    ``movements`` ``(company, account, period, debit, credit)`` of the year.
    Every (company, account) with either gets one row per period ``1..periods``;
    a period without postings has zero debit and credit and repeats the
    previous closing. The running sum runs over at most ``periods`` rows per
    account, so no window partition grows with the number of journal lines.
    """
    keys = ["company", "account"]
    pairs = openings.select(*keys).unionByName(movements.select(*keys)).distinct()
    grid = pairs.select(*keys, F.explode(F.sequence(F.lit(1), F.lit(periods))).alias("period"))
    rows = grid.join(openings, keys, "left").join(movements, [*keys, "period"], "left")
    debit = F.coalesce(F.col("debit"), _zero())
    credit = F.coalesce(F.col("credit"), _zero())
    rows = rows.select(
        *keys, "period", F.coalesce(F.col("opening"), _zero()).alias("opening"),
        debit.alias("debit"), credit.alias("credit"), (debit - credit).alias("movement"),
    )
    through = Window.partitionBy(*keys).orderBy("period").rowsBetween(Window.unboundedPreceding, 0)
    return rows.select(
        "company",
        F.lit(fiscal_year).cast("int").alias("fiscal_year"),
        "account",
        F.col("period").cast("int").alias("period"),
        total(F.col("opening")).alias("opening"),
        total(F.col("debit")).alias("debit"),
        total(F.col("credit")).alias("credit"),
        total(F.col("movement")).alias("movement"),
        total(F.col("opening") + F.sum("movement").over(through)).alias("closing"),
    )
