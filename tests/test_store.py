import os

import pytest
from oracle import assert_same, rows_of_spark
from pyspark.sql import functions as F

from ledgerloom.plans import closing, increments, ledger
from ledgerloom.plans.common import ledger_journal, output_path, tables
from ledgerloom.sources.store import PartitionStore

ROWS = "company string, year int, amount int"


def stamps(folder):
    """Every data file with its time of change."""
    return {
        os.path.join(at, name): os.stat(os.path.join(at, name)).st_mtime_ns
        for at, _, names in os.walk(folder) for name in names if name.endswith(".parquet")
    }


def store(spark, path):
    return PartitionStore(spark, str(path), spark.createDataFrame([], ROWS).schema, ["company", "year"])


def both(old, new):
    return old.unionByName(new)


def test_merge_rewrites_only_touched_partitions(spark, tmp_path):
    table = store(spark, tmp_path)
    assert table.read().collect() == []
    table.merge(spark.createDataFrame([("A/ %", 2024, 1), ("A/ %", 2025, 2), ("0100", 2024, 3)], ROWS), both)
    before, names = stamps(tmp_path), table.manifest().partitions
    table.merge(spark.createDataFrame([("A/ %", 2024, 10)], ROWS), both)
    assert {path: at for path, at in stamps(tmp_path).items() if path in before} == before
    now = table.manifest().partitions
    assert len([name for name in now if now[name] != names[name]]) == 1
    assert sorted(map(tuple, table.read().collect())) == [("0100", 2024, 3), ("A/ %", 2024, 1), ("A/ %", 2024, 10), ("A/ %", 2025, 2)]
    table.merge(spark.createDataFrame([("0100", 2024, 0)], ROWS), lambda old, new: old.limit(0))
    assert {r.company for r in table.read().collect()} == {"A/ %"}
    table.replace(spark.createDataFrame([("B", 1, 1)], ROWS))
    assert [tuple(r) for r in table.read().collect()] == [("B", 1, 1)]


def test_a_stopped_merge_leaves_the_table_as_it_was(spark, tmp_path, monkeypatch):
    table = store(spark, tmp_path)
    table.merge(spark.createDataFrame([("A", 2024, 1)], ROWS), both, load="first")

    def stop(manifest):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(table, "_commit", stop)
        with pytest.raises(KeyboardInterrupt):
            table.merge(spark.createDataFrame([("A", 2024, 5)], ROWS), both, load="second")
    assert [tuple(r) for r in table.read().collect()] == [("A", 2024, 1)]
    assert table.merge(spark.createDataFrame([("A", 2024, 5)], ROWS), both, load="second")
    assert not table.merge(spark.createDataFrame([("A", 2024, 5)], ROWS), both, load="second")
    assert sorted(r.amount for r in table.read().collect()) == [1, 5]


def test_two_writers_of_one_version_don_t_lose_a_merge(spark, tmp_path):
    table = store(spark, tmp_path)
    seen = table.manifest()
    table.merge(spark.createDataFrame([("A", 2024, 1)], ROWS), both)
    late = store(spark, tmp_path)
    late.manifest = lambda: seen
    with pytest.raises(RuntimeError, match="another writer"):
        late.merge(spark.createDataFrame([("A", 2024, 2)], ROWS), both)
    assert [r.amount for r in table.read().collect()] == [1]


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_monthly_loads(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(increments.ledger_delta_load(spark, data_dir), data_dir, increments.LEDGER_DELTA_LOAD_SQL)


def test_the_loaded_ledger_equals_the_posted_one(spark, tiny_dir, tmp_path):
    t = tables(spark, tiny_dir)
    changes = increments.monthly_changes(ledger_journal(t, header_cols=("period", "entered_at"))).where("company = 'IN01'")
    changes = changes.checkpoint()
    table = ledger.balance_store(spark, str(tmp_path))
    increments.load_months(changes.where("load_month < '2024-01-01'"), table)
    increments.load_months(changes, table)
    posted = rows_of_spark(ledger.posted_balances(t).where("company = 'IN01'").select(table.schema.names))
    assert rows_of_spark(table.read()) == posted
    version = table.manifest().version
    increments.load_months(changes, table)
    assert table.manifest().version == version


def test_openings_stand_in_the_posted_ledger(spark, tiny_dir):
    openings = rows_of_spark(closing.carry_forward(spark, tiny_dir))
    table = ledger.balance_store(spark, output_path(spark, "carry_forward", "ledger", tiny_dir)).read()
    posted = ledger.posted_balances(tables(spark, tiny_dir)).select(table.columns)
    assert rows_of_spark(table.where("period > 0")) == rows_of_spark(posted.where("period > 0"))
    assert table.where(F.col("period") == 0).count() == len(openings)
