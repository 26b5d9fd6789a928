"""Reconciliations: goods receipt against invoice receipt, and intercompany balances.

GR/IR comes in three grains. ``grir_reconciliation`` pairs every receipt line
with every invoice line of its purchase-order line (m receipts and n invoice
lines give m x n pairs, as in a line-level audit listing); ``grir_by_po_line``
sums both sides per purchase-order line first, which removes the false
exceptions of split deliveries and split billing; ``grir_clearing`` nets
returns and compares the two sides in both directions.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.amounts import signed, sum_total, total, valid_dc
from ledgerloom.operators import dimensions as dims
from ledgerloom.sources.schemas import TOTAL, TOTAL_QUANTITY

PO_LINE = ["company", "po", "po_line"]
MOVEMENT_KEY = ["material_doc", "doc_year", "line_no"]
INVOICE_KEY = ["doc_no", "fiscal_year"]


def distinct_movements(goods_movements: DataFrame) -> DataFrame:
    """Movements without exact repeats. They are dealt out by movement, so a busy purchase-order line is split."""
    return goods_movements.repartition(*MOVEMENT_KEY).distinct()


def invoice_items(invoice_lines: DataFrame, invoice_headers: DataFrame) -> DataFrame:
    """Distinct invoice lines with their distinct header's company and date."""
    lines = invoice_lines.repartition(*INVOICE_KEY).distinct()
    headers = (
        invoice_headers.select(*INVOICE_KEY, "company", "posting_date")
        .repartition(*INVOICE_KEY)
        .distinct()
    )
    return lines.join(headers, INVOICE_KEY)


def grir_reconciliation(
    goods_movements: DataFrame,
    invoice_lines: DataFrame,
    invoice_headers: DataFrame,
    tolerance: str = "0.01",
) -> DataFrame:
    """Each receipt against each invoice line of its purchase-order line.

    Receipts are movements with indicator ``S``; an invoice line pairs when its
    header's company is the receipt's company. A receipt without invoice pairs
    once with nulls. Pairs whose amounts differ by more than the tolerance are
    listed; a receipt without amount is dropped.
    """
    receipts = distinct_movements(goods_movements).where(F.col("dc") == "S").select(
        *PO_LINE,
        *MOVEMENT_KEY,
        F.col("posting_date").alias("gr_date"),
        F.col("quantity").alias("gr_quantity"),
        F.col("amount").alias("gr_amount"),
    )
    invoices = invoice_items(invoice_lines, invoice_headers).select(
        *PO_LINE,
        F.col("doc_no").alias("invoice_doc"),
        F.col("fiscal_year").alias("invoice_year"),
        F.col("line_no").alias("invoice_line"),
        F.col("posting_date").alias("ir_date"),
        F.col("quantity").alias("ir_quantity"),
        F.col("amount").alias("ir_amount"),
    )
    pairs = receipts.join(invoices, PO_LINE, "left")
    difference = F.col("gr_amount") - F.coalesce(F.col("ir_amount"), F.lit(Decimal("0.00")))
    out = pairs.withColumn("difference", total(difference))
    return out.where(F.abs(F.col("difference")) > F.lit(Decimal(tolerance))).select(
        *PO_LINE,
        *MOVEMENT_KEY,
        "gr_date",
        "gr_quantity",
        "gr_amount",
        "invoice_doc",
        "invoice_year",
        "invoice_line",
        "ir_date",
        "ir_quantity",
        "ir_amount",
        "difference",
    )


def grir_by_po_line(
    goods_movements: DataFrame,
    invoice_lines: DataFrame,
    invoice_headers: DataFrame,
    tolerance: str = "0.01",
) -> DataFrame:
    """Receipts and invoices summed per purchase-order line, then compared."""
    received = (
        distinct_movements(goods_movements)
        .where(F.col("dc") == "S")
        .groupBy(*PO_LINE)
        .agg(
            F.sum("quantity").cast(TOTAL_QUANTITY).alias("gr_quantity"),
            F.sum("amount").cast(TOTAL).alias("gr_amount"),
        )
    )
    invoiced = (
        invoice_items(invoice_lines, invoice_headers)
        .groupBy(*PO_LINE)
        .agg(
            F.sum("quantity").cast(TOTAL_QUANTITY).alias("ir_quantity"),
            F.sum("amount").cast(TOTAL).alias("ir_amount"),
        )
    )
    out = received.join(invoiced, PO_LINE, "left").withColumn(
        "difference",
        total(F.col("gr_amount") - F.coalesce(F.col("ir_amount"), F.lit(Decimal("0.00")))),
    )
    return out.where(F.abs(F.col("difference")) > F.lit(Decimal(tolerance))).select(
        *PO_LINE, "gr_quantity", "gr_amount", "ir_quantity", "ir_amount", "difference"
    )


def grir_clearing(
    goods_movements: DataFrame,
    invoice_lines: DataFrame,
    invoice_headers: DataFrame,
    tolerance: str = "0.01",
) -> DataFrame:
    """Two-sided clearing per purchase-order line with returns netted.

    Status: ``not invoiced`` or ``not received`` when a side is missing, else
    ``matched`` (no difference), ``write-off`` (within the tolerance) or
    ``variance``. ``difference`` is the amount to clear.
    """
    receipt_sign = F.when(F.col("dc") == "S", F.lit(1)).when(F.col("dc") == "H", F.lit(-1)).otherwise(F.lit(0))
    received = (
        distinct_movements(goods_movements)
        .groupBy(*PO_LINE)
        .agg(
            F.sum(F.col("quantity") * receipt_sign).cast(TOTAL_QUANTITY).alias("received_qty"),
            F.sum(F.coalesce(F.col("amount"), F.lit(Decimal("0.00"))) * receipt_sign)
            .cast(TOTAL)
            .alias("received_amount"),
            F.lit(True).alias("_received"),
        )
    )
    invoiced = (
        invoice_items(invoice_lines, invoice_headers)
        .groupBy(*PO_LINE)
        .agg(
            F.sum("quantity").cast(TOTAL_QUANTITY).alias("invoiced_qty"),
            F.sum("amount").cast(TOTAL).alias("invoiced_amount"),
            F.lit(True).alias("_invoiced"),
        )
    )
    both = received.join(invoiced, PO_LINE, "full_outer")
    zero = F.lit(Decimal("0.00"))
    diff = F.coalesce(F.col("received_amount"), zero) - F.coalesce(F.col("invoiced_amount"), zero)
    both = both.withColumn("difference", total(diff))
    status = (
        F.when(F.col("_invoiced").isNull(), F.lit("not invoiced"))
        .when(F.col("_received").isNull(), F.lit("not received"))
        .when(F.col("difference") == 0, F.lit("matched"))
        .when(F.abs(F.col("difference")) <= F.lit(Decimal(tolerance)), F.lit("write-off"))
        .otherwise(F.lit("variance"))
    )
    return both.select(
        *PO_LINE,
        "received_qty",
        "received_amount",
        "invoiced_qty",
        "invoiced_amount",
        "difference",
        status.alias("status"),
    )


def intercompany_balances(journal: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Debit, credit and net per company, trading partner and account over a date range.

    Lines with a null partner are left out, a blank partner is kept as a value.
    Net is debits minus every other line, so a line without a valid indicator
    lowers the net but enters neither debit nor credit. Zero nets are dropped.
    """
    lines = journal.where(
        F.col("trading_partner").isNotNull() & F.col("posting_date").between(F.lit(start), F.lit(end))
    )
    out = lines.groupBy("company", "trading_partner", "account").agg(
        sum_total(F.when(F.col("dc") == "S", F.col("amount"))).alias("debit"),
        sum_total(F.when(F.col("dc") == "H", F.col("amount"))).alias("credit"),
        sum_total(F.when(F.col("dc") == "S", F.col("amount")).otherwise(-F.col("amount"))).alias("net"),
    )
    return out.where(F.col("net") != 0)


def intercompany_match(
    journal: DataFrame, companies: DataFrame, accounts: DataFrame, start: dt.date, end: dt.date
) -> DataFrame:
    """Each unordered company pair's receivable/payable nets and their residual.

    Lines count when both companies exist, the partner differs from the
    company, the account is a customer or vendor control account (type D or K)
    in the company's chart and the indicator is valid. The lines are summed per
    (company, partner) before pairing, so the pairing works on a table of at most
    companies x companies rows.
    """
    partners = dims.company_settings(companies).select(F.col("company").alias("trading_partner"))
    lines = journal.where(F.col("posting_date").between(F.lit(start), F.lit(end)) & valid_dc()).where(
        F.col("trading_partner") != F.col("company")
    )
    lines = dims.in_listed_accounts(lines, companies, accounts, F.col("account_type").isin("D", "K")).join(
        partners, "trading_partner", "left_semi"
    )
    sides = lines.groupBy("company", "trading_partner").agg(sum_total(signed()).alias("net"))
    a = F.least("company", "trading_partner")
    b = F.greatest("company", "trading_partner")
    zero = F.lit(Decimal("0.00"))
    pairs = sides.groupBy(a.alias("company_a"), b.alias("company_b")).agg(
        sum_total(F.when(F.col("company") == a, F.col("net"))).alias("net_a"),
        sum_total(F.when(F.col("company") == b, F.col("net"))).alias("net_b"),
    )
    return pairs.select(
        "company_a",
        "company_b",
        F.coalesce("net_a", zero).cast(TOTAL).alias("net_a"),
        F.coalesce("net_b", zero).cast(TOTAL).alias("net_b"),
        total(F.col("net_a") + F.col("net_b")).alias("residual"),
        (F.col("net_a") + F.col("net_b") == 0).alias("matched"),
    )
