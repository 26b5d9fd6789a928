import pytest
from oracle import assert_same

from ledgerloom.operators import versions
from ledgerloom.plans import pipelines
from ledgerloom.plans.common import tables

SCHEMA = "id int, a string, b string"


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_package_changes_equal_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(pipelines.close_package_changes(spark, data_dir), data_dir, pipelines.CLOSE_PACKAGE_CHANGES_SQL)


def test_equal_packages_have_no_changes(spark, tiny_dir, tmp_path):
    package = pipelines.close_package(tables(spark, tiny_dir))
    assert pipelines.package_changes(spark, package, package, str(tmp_path)).collect() == []


def test_only_differing_buckets_are_compared(spark):
    rows = [(n, "x", None if n % 2 else "y") for n in range(200)]
    changed = [r for r in rows if r[0] != 7] + [(999, "x", "y")]
    changed[19] = (20, None, "x")
    old, new = (versions.in_buckets(spark.createDataFrame(r, SCHEMA), ["id"], 50) for r in (rows, changed))
    buckets = versions.differing_buckets(versions.bucket_checksums(old), versions.bucket_checksums(new))
    assert 1 <= len(buckets) <= 3
    assert {(r.id, r.change) for r in versions.changed_rows(old, new, ["id"], buckets).collect()} == {
        (7, "removed"), (20, "changed"), (999, "added"),
    }


def test_swapped_nulls_change_the_checksum(spark):
    old, new = (versions.in_buckets(spark.createDataFrame([row], SCHEMA), ["id"], 1) for row in ((1, None, "x"), (1, "x", None)))
    assert versions.differing_buckets(versions.bucket_checksums(old), versions.bucket_checksums(new)) == [0]
