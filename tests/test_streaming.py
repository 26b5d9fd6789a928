import os

import pytest

from ledgerloom.plans import controls, ledger
from ledgerloom.plans.common import tables
from ledgerloom.streaming import jobs as streams
from oracle import assert_same, rows_of_spark


@pytest.mark.parametrize(
    "job,sql",
    [
        (streams.stream_balances, ledger.POST_TO_LEDGER_SQL),
        (streams.stream_journal_ingest, streams.STREAM_JOURNAL_INGEST_SQL),
        (streams.stream_period_lock, controls.PERIOD_LOCK_CHECK_SQL),
    ],
    ids=["stream_balances", "stream_journal_ingest", "stream_period_lock"],
)
@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_stream_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), data_dir, sql)


def test_intake_with_headers_too_large_to_broadcast(spark, tiny_dir, tmp_path):
    """Joins that sort both sides give the same lines as broadcast joins."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        t = tables(spark, tiny_dir)
        lines = streams.run_stream_journal_ingest(
            spark, t.path("journal_lines"), t.journal_headers, t.dimension("companies"), t.dimension("accounts"), str(tmp_path)
        )
        assert_same(lines, tiny_dir, streams.STREAM_JOURNAL_INGEST_SQL)
    finally:
        spark.conf.set(name, before)
