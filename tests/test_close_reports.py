import pytest

from ledgerloom.plans import closing as c
from ledgerloom.plans import reports as r
from oracle import assert_same

JOBS = [
    (c.close_profit_and_loss, c.CLOSE_PROFIT_AND_LOSS_SQL),
    (c.apply_entries, c.APPLY_ENTRIES_SQL),
    (c.carry_forward, c.CARRY_FORWARD_SQL),
    (c.trial_balance_by_period, c.TRIAL_BALANCE_BY_PERIOD_SQL),
    (c.financial_statements, c.FINANCIAL_STATEMENTS_SQL),
    (c.group_financial_statements, c.GROUP_FINANCIAL_STATEMENTS_SQL),
    (c.intercompany_elimination, c.INTERCOMPANY_ELIMINATION_SQL),
    (c.close_status, c.CLOSE_STATUS_SQL),
    (r.depreciation_run_book, r.DEPRECIATION_RUN_BOOK_SQL),
    (r.depreciation_run_tax, r.DEPRECIATION_RUN_TAX_SQL),
    (r.asset_book_values, r.ASSET_BOOK_VALUES_SQL),
    (r.flatten_entries, r.FLATTEN_ENTRIES_SQL),
    (r.journal_listing, r.JOURNAL_LISTING_SQL),
    (r.gl_line_items, r.GL_LINE_ITEMS_SQL),
    (r.cash_flow, r.CASH_FLOW_SQL),
    (r.variance_alerts, r.VARIANCE_ALERTS_SQL),
    (r.pl_variance_year_over_year, r.PL_VARIANCE_YEAR_OVER_YEAR_SQL),
    (r.business_area_trial_balance, r.BUSINESS_AREA_TRIAL_BALANCE_SQL),
    (r.cost_center_expenses, r.COST_CENTER_EXPENSES_SQL),
    (r.plan_vs_actual, r.PLAN_VS_ACTUAL_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_period_trial_balance_closes_at_roll_forward(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = c.trial_balance_by_period(spark, data_dir).collect()
    roll = {
        (r.company, r.account): (r.opening, r.closing)
        for r in c.balance_roll_forward(spark, data_dir).collect()
        if r.fiscal_year == c.STATUS_YEAR
    }
    last = {(r.company, r.account): (r.opening, r.closing) for r in rows if r.period == 16}
    assert last == roll
    # Sixteen periods per account, and each closing is the previous one plus the movement.
    by_account = {}
    for r in rows:
        by_account.setdefault((r.company, r.account), []).append(r)
    for periods in by_account.values():
        periods.sort(key=lambda r: r.period)
        assert [r.period for r in periods] == list(range(1, 17))
        balance = periods[0].opening
        for r in periods:
            balance += r.debit - r.credit
            assert r.closing == balance
