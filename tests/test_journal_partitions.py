"""The journal's partitions follow its size, so that no task's memory grows with the ledger."""

from ledgerloom.operators import entries, journal
from ledgerloom.plans.common import tables


def test_partitions_grow_with_the_stored_tables(spark, tiny_dir, monkeypatch):
    t = tables(spark, tiny_dir)
    assert journal.document_partitions(t.journal_lines, t.journal_headers) is None
    expected = journal.journal(t.journal_lines, t.journal_headers, ["account", "dc", "amount"])

    monkeypatch.setattr(journal, "PARTITION_BYTES", 500)
    needed = journal.document_partitions(t.journal_lines, t.journal_headers)
    assert needed > int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = journal.journal(t.journal_lines, t.journal_headers, ["account", "dc", "amount"])
    assert found.rdd.getNumPartitions() == needed
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()


def test_rows_without_files_have_no_size(spark):
    rows = spark.createDataFrame([("KC01", 2024, "1")], "company string, fiscal_year int, doc_no string")
    assert journal.document_partitions(rows) is None


def test_listing_reads_the_lines_once(spark, tiny_dir):
    t = tables(spark, tiny_dir)
    built = entries.entries_from_journal(t.journal_lines, t.journal_headers, t.companies, t.account_texts)
    plan = entries.journal_listing(built)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("line_no#") and "Union" not in plan
