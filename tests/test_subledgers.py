import pytest

from ledgerloom.plans import subledgers as s
from oracle import assert_same

JOBS = [
    (s.ar_aging, s.AR_AGING_SQL),
    (s.ar_aging_summary, s.AR_AGING_SUMMARY_SQL),
    (s.top_overdue_customers, s.TOP_OVERDUE_CUSTOMERS_SQL),
    (s.customer_balances, s.CUSTOMER_BALANCES_SQL),
    (s.vendor_balances, s.VENDOR_BALANCES_SQL),
    (s.ar_subledger_reconciliation, s.AR_SUBLEDGER_RECONCILIATION_SQL),
    (s.fx_revaluation, s.FX_REVALUATION_SQL),
    (s.grir_reconciliation, s.GRIR_RECONCILIATION_SQL),
    (s.grir_reconciliation_po_line, s.GRIR_RECONCILIATION_PO_LINE_SQL),
    (s.grir_clearing, s.GRIR_CLEARING_SQL),
    (s.intercompany_balances, s.INTERCOMPANY_BALANCES_SQL),
    (s.intercompany_match, s.INTERCOMPANY_MATCH_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), data_dir, sql)
