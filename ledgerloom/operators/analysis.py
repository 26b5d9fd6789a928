"""Analytical reports over the journal and the stored balances.

Running balances and period-over-period comparisons are computed on
aggregates (per day or per period) wherever possible. The line-item listing
needs a running sum over lines; it is computed as a distributed scan over
range-partitioned chunks, so a heavily used account (or posting day) is spread
over many tasks instead of forming one window partition.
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
    percent_change,
    signed,
    sum_total,
    total,
    valid_dc,
)
from ledgerloom.operators import dimensions as dims
from ledgerloom.operators.trial_balance import cumulative_balance
from ledgerloom.sources.schemas import PERIOD_COLUMNS, TOTAL


def _zero():
    return F.lit(Decimal("0.00"))


def running_sum(df: DataFrame, group: list[str], order: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the running sum of ``value`` per ``group`` in ``order`` (inclusive).

    ``group + order`` must identify a row. A window partitioned by ``group``
    alone would put a hot group in one task, so the sum is a scan in three
    steps:

    1. Rows are range-partitioned on ``group + order``; sampling places the
       boundaries, so a group holding a large share of the rows is cut into
       many ordered chunks of similar size.
    2. A window per (chunk, group) gives each row its running sum inside its
       chunk; no window partition is larger than a chunk.
    3. Per (group, chunk) totals, at most one row per group and chunk, give
       each chunk the sum of the earlier chunks of its group as an offset.

    Steps 2 and 3 both read the chunked rows, so those are written once to
    the session's checkpoint folder: both steps then see the same chunk of
    every row, also when tasks are rerun after an executor is lost (a second
    range partitioning could place its boundaries differently).
    """
    keys = [*group, *order]
    chunks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(chunks, *keys)
        .withColumn("_chunk", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    inside = Window.partitionBy("_chunk", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("_local", F.sum(value).over(inside))
    earlier = Window.partitionBy(*group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy(*group, "_chunk")
        .agg(F.sum(value).alias("_chunk_total"))
        .select(*group, "_chunk", F.coalesce(F.sum("_chunk_total").over(earlier), F.lit(0)).alias("_offset"))
    )
    return local.join(offsets, [*group, "_chunk"]).withColumn(
        name, F.col("_offset") + F.col("_local")
    ).drop("_chunk", "_local", "_offset")


def gl_line_items(journal: DataFrame, accounts: list[str], start: dt.date, end: dt.date) -> DataFrame:
    """Line items of chosen accounts in a date range with the running account balance.

    Lines of a (company, account) are ordered by posting date, fiscal year,
    document and line. The balance counts every earlier line since the journal
    begins: the total of the lines posted before ``start`` (an aggregate) plus
    the running sum over the lines in the range (a distributed scan, see
    :func:`running_sum`).
    """
    lines = journal.where(F.col("account").isin(*accounts) & valid_dc()).withColumn(
        "signed_amount", total(signed())
    )
    group = ["company", "account"]
    prior = (
        lines.where(F.col("posting_date") < F.lit(start))
        .groupBy(*group)
        .agg(F.sum("signed_amount").alias("_prior"))
    )
    in_range = lines.where(F.col("posting_date").between(F.lit(start), F.lit(end)))
    scanned = running_sum(
        in_range, group, ["posting_date", "fiscal_year", "doc_no", "line_no"], "signed_amount", "_in_range"
    )
    out = scanned.join(prior, group, "left").withColumn(
        "running_balance", total(F.coalesce(F.col("_prior"), _zero()) + F.col("_in_range"))
    )
    return out.select(
        "company",
        "account",
        "fiscal_year",
        "doc_no",
        "line_no",
        "posting_date",
        "dc",
        "amount",
        "signed_amount",
        "running_balance",
        "line_text",
    )


def cash_flow(journal: DataFrame, cash_accounts: list[str]) -> DataFrame:
    """Opening, inflow, outflow and closing cash per company, fiscal year and period 1..16.

    Period totals are aggregated first; the opening is a running sum over the
    (company, year, period) grid, whose size is bounded by years x 16 per
    company.
    """
    lines = journal.where(F.col("account").isin(*cash_accounts))
    per = lines.groupBy("company", "fiscal_year", "period").agg(
        sum_total(debit_part()).alias("inflow"), sum_total(credit_part()).alias("outflow")
    )
    # Every company-year with cash lines gets periods 1..16: its posted periods
    # as a map (at most 16 entries; other period values keep only the year),
    # expanded in one pass over the aggregate.
    in_range = F.col("period").between(1, 16)
    per_year = per.groupBy("company", "fiscal_year").agg(
        F.map_from_entries(
            F.collect_list(F.when(in_range, F.struct("period", F.struct("inflow", "outflow"))))
        ).alias("_periods")
    )
    rows = per_year.select(
        "company",
        "fiscal_year",
        F.inline(
            F.transform(
                F.sequence(F.lit(1), F.lit(16)),
                lambda p: F.struct(
                    p.alias("period"),
                    F.element_at("_periods", p)["inflow"].alias("inflow"),
                    F.element_at("_periods", p)["outflow"].alias("outflow"),
                ),
            )
        ),
    )
    inflow = F.coalesce(F.col("inflow"), _zero())
    outflow = F.coalesce(F.col("outflow"), _zero())
    rows = rows.withColumn("_net", inflow - outflow)
    w = Window.partitionBy("company").orderBy("fiscal_year", "period").rowsBetween(
        Window.unboundedPreceding, -1
    )
    rows = rows.withColumn("_opening", F.coalesce(F.sum("_net").over(w), _zero()))
    return rows.select(
        "company",
        "fiscal_year",
        F.col("period").cast("int").alias("period"),
        total(F.col("_opening")).alias("opening"),
        total(inflow).alias("inflow"),
        total(outflow).alias("outflow"),
        total(F.col("_opening") + F.col("_net")).alias("closing"),
    )


def variance_alerts(journal: DataFrame, abs_threshold: str, pct_threshold: float) -> DataFrame:
    """Period movements that changed sharply against the previous period.

    Movements of periods 1..12 are summed per account; each account's series is
    densified from its first to its last posted month (missing months are 0, and
    period 1 follows period 12 of the prior year). An alert needs both an
    absolute change above ``abs_threshold`` and a percentage change above
    ``pct_threshold`` (a zero base has no percentage and passes that test).
    """
    m = (
        journal.where(valid_dc() & F.col("period").between(1, 12))
        .withColumn("_idx", F.col("fiscal_year") * 12 + F.col("period") - 1)
        .groupBy("company", "account", "_idx")
        .agg(sum_total(signed()).alias("amount"))
    )
    # Per account, the posted months as a map (bounded by the months of history,
    # not by the number of lines), expanded over the month range in one pass.
    per_account = m.groupBy("company", "account").agg(
        F.map_from_entries(F.collect_list(F.struct("_idx", "amount"))).alias("_months"),
        F.min("_idx").alias("_lo"),
        F.max("_idx").alias("_hi"),
    )
    series = per_account.select(
        "company",
        "account",
        F.inline(
            F.transform(
                F.sequence("_lo", "_hi"),
                lambda i: F.struct(
                    i.alias("_idx"), F.coalesce(F.element_at("_months", i), _zero()).alias("amount")
                ),
            )
        ),
    )
    w = Window.partitionBy("company", "account").orderBy("_idx")
    series = series.withColumn("prior_amount", F.lag("amount").over(w))
    series = series.where(F.col("prior_amount").isNotNull()).withColumn(
        "change", total(F.col("amount") - F.col("prior_amount"))
    ).withColumn("change_pct", percent_change("change", "prior_amount"))
    alert = (F.abs(F.col("change")) > F.lit(Decimal(abs_threshold))) & (
        F.col("change_pct").isNull() | (F.abs(F.col("change_pct")) > pct_threshold)
    )
    return series.where(alert).select(
        "company",
        "account",
        F.floor(F.col("_idx") / 12).cast("int").alias("fiscal_year"),
        (F.pmod(F.col("_idx"), F.lit(12)) + 1).cast("int").alias("period"),
        total(F.col("amount")).alias("amount"),
        total(F.col("prior_amount")).alias("prior_amount"),
        "change",
        "change_pct",
    )


def pl_variance_year_over_year(
    journal: DataFrame, companies: DataFrame, accounts: DataFrame, current_year: int, prior_year: int
) -> DataFrame:
    """Revenue and expense accounts' year totals against the prior year."""
    lines = dims.known_companies(
        journal.where(valid_dc() & F.col("fiscal_year").isin(current_year, prior_year)), companies
    )
    per = lines.groupBy("company", "account").agg(
        sum_total(F.when(F.col("fiscal_year") == current_year, signed())).alias("current_amount"),
        sum_total(F.when(F.col("fiscal_year") == prior_year, signed())).alias("prior_amount"),
    )
    per = dims.with_account_attributes(per, companies, accounts, ("fs_group",)).where(
        F.col("fs_group").isin("Revenue", "Expenses")
    )
    per = per.withColumn("change", total(F.col("current_amount") - F.col("prior_amount")))
    return per.select(
        "company",
        "account",
        "fs_group",
        "current_amount",
        "prior_amount",
        "change",
        percent_change("change", "prior_amount").alias("change_pct"),
    )


def trial_balance_by(journal: DataFrame, by: list[str]) -> DataFrame:
    """Gross debit, credit and net of the journal per ``by`` (e.g. business area)."""
    out = journal.groupBy(*by).agg(
        sum_total(debit_part()).alias("debit"), sum_total(credit_part()).alias("credit")
    )
    return out.withColumn("net", total(F.col("debit") - F.col("credit")))


def cost_center_expenses(journal: DataFrame, companies: DataFrame, accounts: DataFrame) -> DataFrame:
    """Signed expense postings and line counts per company, cost centre and account."""
    lines = dims.in_listed_accounts(journal.where(valid_dc()), companies, accounts, F.col("fs_group") == "Expenses")
    return lines.groupBy("company", "cost_center", "account").agg(
        F.count(F.lit(1)).alias("lines"), sum_total(signed()).alias("amount")
    )


def plan_vs_actual(gl_balances: DataFrame, companies: DataFrame, accounts: DataFrame, fiscal_year: int) -> DataFrame:
    """Actual against plan movements of periods 1..12 per company and account."""
    movement = cumulative_balance(12) - F.coalesce(F.col("opening"), _zero())
    rows = dims.known_companies(
        gl_balances.select("company", "fiscal_year", "account", "record_type", "opening", *PERIOD_COLUMNS)
        .where((F.col("fiscal_year") == fiscal_year) & F.col("record_type").isin("0", "1")),
        companies,
    )
    per = rows.groupBy("company", "account").agg(
        sum_total(F.when(F.col("record_type") == "0", movement)).alias("actual"),
        sum_total(F.when(F.col("record_type") == "1", movement)).alias("plan"),
    )
    per = dims.with_account_attributes(per, companies, accounts, ("fs_group",))
    per = per.withColumn("variance", total(F.col("actual") - F.col("plan")))
    return per.select(
        "company",
        "account",
        "fs_group",
        "actual",
        "plan",
        "variance",
        percent_change("variance", "plan").alias("variance_pct"),
    )
