import pytest

from ledgerloom.plans import balances as b
from oracle import assert_same

JOBS = [
    (b.trial_balance, b.TRIAL_BALANCE_SQL),
    (b.trial_balance_special_periods, b.TRIAL_BALANCE_SPECIAL_PERIODS_SQL),
    (b.trial_balance_selection, b.TRIAL_BALANCE_SELECTION_SQL),
    (b.trial_balance_extract, b.TRIAL_BALANCE_EXTRACT_SQL),
    (b.trial_balance_totals, b.TRIAL_BALANCE_TOTALS_SQL),
    (b.trial_balance_subtotals, b.TRIAL_BALANCE_SUBTOTALS_SQL),
    (b.account_drilldown, b.ACCOUNT_DRILLDOWN_SQL),
    (b.chart_trial_balance, b.CHART_TRIAL_BALANCE_SQL),
    (b.trial_balance_report, b.TRIAL_BALANCE_REPORT_SQL),
    (b.balance_check, b.BALANCE_CHECK_SQL),
    (b.balance_summary, b.BALANCE_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), data_dir, sql)
