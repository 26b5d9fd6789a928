import shutil

import pytest
from oracle import assert_same, rows_of_spark
from pyspark.sql import functions as F

from ledgerloom.plans.common import tables
from ledgerloom.plans.ledger import posted_balances
from ledgerloom.streaming import documents


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_documents_equal_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(documents.stream_document_posting(spark, data_dir), data_dir, documents.STREAM_DOCUMENT_POSTING_SQL)


def test_late_headers_replays_and_a_restart(spark, tiny_dir, tmp_path):
    """Lines come first, some twice; headers follow in a second run that goes on from the first."""
    t = tables(spark, tiny_dir)
    company = F.col("company") == "IN02"
    lines, headers = t.journal_lines.where(company), t.journal_headers.where(company)
    late = F.crc32("doc_no") % 3 == 0
    for name in ("lines", "headers", "waiting"):
        (tmp_path / name).mkdir()

    def add(df, kind, name):
        df.coalesce(1).write.parquet(str(tmp_path / "waiting" / name))
        [part] = (tmp_path / "waiting" / name).glob("*.parquet")
        shutil.copy(part, tmp_path / kind / f"{name}.parquet")

    def run():
        return documents.run_document_posting(
            spark, str(tmp_path / "lines"), str(tmp_path / "headers"), str(tmp_path / "out"), files_per_batch=1
        )

    add(lines, "lines", "first")
    add(headers.where(late), "headers", "early")
    found, balances = run()
    assert found.where("status = 'waiting for header'").count() > 0
    posted = balances.agg(F.sum("amount")).first()[0]
    add(lines.where(late), "lines", "again")
    add(headers, "headers", "all")
    found, balances = run()
    assert found.where("status = 'waiting for header'").count() == lines.join(headers, ["company", "fiscal_year", "doc_no"], "left_anti").select("fiscal_year", "doc_no").distinct().count()
    expected = posted_balances(t).where(company).select(balances.columns)
    assert rows_of_spark(balances) == rows_of_spark(expected)
    assert posted is not None


def test_state_holds_one_row_per_document(spark, tiny_dir, tmp_path):
    t = tables(spark, tiny_dir)
    found, _ = documents.run_document_posting(
        spark, t.path("journal_lines"), t.path("journal_headers"), str(tmp_path)
    )
    kept = [spark.read.format("statestore").load(str(path)).count() for path in (tmp_path / "checkpoints").iterdir()]
    assert kept == [found.count()]
