import pytest

from ledgerloom.plans import closing, pipelines as p
from oracle import assert_same

JOBS = [
    (p.journal_ingest, p.JOURNAL_INGEST_SQL),
    (p.journal_upsert, p.JOURNAL_UPSERT_SQL),
    (p.year_end_close, closing.CARRY_FORWARD_SQL),
    (p.close_package_export, p.CLOSE_PACKAGE_EXPORT_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("job", [p.journal_ingest, p.journal_upsert, p.year_end_close, p.close_package_export])
def test_rerun_gives_same_tables(spark, tiny_dir, job):
    from oracle import rows_of_spark

    first = rows_of_spark(job(spark, tiny_dir))
    second = rows_of_spark(job(spark, tiny_dir))
    assert first == second
