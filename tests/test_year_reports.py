import pytest
from oracle import assert_same, rows_of_spark
from pyspark.sql import functions as F

from ledgerloom.plans import annual, reports


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
@pytest.mark.parametrize("job, sql", [
    (annual.cash_flow_statement, annual.CASH_FLOW_STATEMENT_SQL),
    (annual.asset_history_sheet, annual.ASSET_HISTORY_SHEET_SQL),
])
def test_equals_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), data_dir, sql)


def test_nets_sum_to_the_change_in_cash(spark, tiny_dir):
    by_year = ["company", "fiscal_year"]
    nets = annual.cash_flow_statement(spark, tiny_dir).groupBy(*by_year).agg(F.sum("net").alias("change"))
    cash = reports.cash_flow(spark, tiny_dir).groupBy(*by_year).agg((F.sum("inflow") - F.sum("outflow")).alias("change"))
    both = nets.join(cash.withColumnRenamed("change", "cash"), by_year)
    assert both.count() > 0 and both.where("change <> cash").count() == 0


def test_charges_equal_the_depreciation_runs(spark, tiny_dir):
    sheet = annual.asset_history_sheet(spark, tiny_dir).groupBy("area").agg(F.sum("charge").alias("charge"))
    runs = [
        run(spark, tiny_dir).select(F.lit(area).alias("area"), "charge")
        for area, run in (("01", reports.depreciation_run_book), ("15", reports.depreciation_run_tax))
    ]
    assert rows_of_spark(sheet) == rows_of_spark(runs[0].unionByName(runs[1]).groupBy("area").agg(F.sum("charge").alias("charge")))
