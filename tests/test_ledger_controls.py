import pytest

from ledgerloom.plans import controls as c
from ledgerloom.plans import ledger as g
from oracle import assert_same

JOBS = [
    (g.post_to_ledger, g.POST_TO_LEDGER_SQL),
    (g.post_to_ledger_wide, g.POST_TO_LEDGER_WIDE_SQL),
    (g.gl_balances_load, g.GL_BALANCES_LOAD_SQL),
    (g.journal_vs_ledger_reconciliation, g.JOURNAL_VS_LEDGER_RECONCILIATION_SQL),
    (c.period_validation, c.PERIOD_VALIDATION_SQL),
    (c.period_lock_check, c.PERIOD_LOCK_CHECK_SQL),
    (c.late_postings, c.LATE_POSTINGS_SQL),
    (c.fiscal_period_assignment, c.FISCAL_PERIOD_ASSIGNMENT_SQL),
    (c.unbalanced_documents, c.UNBALANCED_DOCUMENTS_SQL),
    (c.document_number_gaps, c.DOCUMENT_NUMBER_GAPS_SQL),
    (c.ledger_quality_checks, c.LEDGER_QUALITY_CHECKS_SQL),
    (c.master_data_checks, c.MASTER_DATA_CHECKS_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), data_dir, sql)
