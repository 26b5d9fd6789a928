import datetime as dt
import os
import tempfile
from collections import defaultdict
from decimal import Decimal as D

import pyarrow.parquet as pq
import pytest

from builders import frame, header, line
from ledgerloom.plans import closing
from ledgerloom.plans.common import JOURNAL_SQL, SIGNED_SQL
from ledgerloom.plans.pipelines import upsert_journal
from ledgerloom.operators import journal, ledger
from ledgerloom.sources import schemas
from ledgerloom.sources.tables import LedgerTables
from ledgerloom.streaming import jobs as streams
from oracle import duck, rows_of_spark


def brute_force_roll_forward(data_dir, last_year=2025, retained="320000"):
    con = duck(data_dir)
    moves = con.sql(f"""
        WITH j AS ({JOURNAL_SQL})
        SELECT company, fiscal_year, account, sum({SIGNED_SQL}) FROM j
        WHERE period BETWEEN 1 AND 16 AND company IN (SELECT company FROM companies) GROUP BY ALL""").fetchall()
    first = dict(con.sql(f"""WITH j AS ({JOURNAL_SQL}) SELECT company, min(fiscal_year) FROM j
        WHERE company IN (SELECT company FROM companies) GROUP BY company""").fetchall())
    groups = dict(((c, a), g) for c, a, g in con.sql(
        "SELECT DISTINCT c.company, a.account, a.fs_group FROM companies c JOIN accounts a ON a.chart = c.chart").fetchall())
    movement = defaultdict(dict)
    for c, y, a, m in moves:
        movement[(c, y)][a] = m
    out = {}
    for c, y0 in first.items():
        opening = {}
        for y in range(y0, last_year + 1):
            accounts = set(opening) | set(movement[(c, y)])
            closing_ = {}
            for a in accounts:
                o = opening.get(a, D(0))
                m = movement[(c, y)].get(a)
                if m is not None or o != 0:
                    out[(c, y, a)] = (o, m or D(0), o + (m or D(0)))
                closing_[a] = o + (m or D(0))
            opening = defaultdict(lambda: D(0))
            for a, v in closing_.items():
                target = retained if groups.get((c, a)) in ("Revenue", "Expenses") else a
                opening[target] += v
            opening = dict(opening)
    return out


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_roll_forward_matches_year_by_year_loop(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = brute_force_roll_forward(data_dir)
    got = {(r.company, r.fiscal_year, r.account): (r.opening, r.movement, r.closing)
           for r in closing.balance_roll_forward(spark, data_dir).collect()}
    assert got == expected
    carried = {(r.company, r.account): r.amount for r in closing.carry_forward(spark, data_dir).collect()}
    opening_2025 = {(c, a): v[0] for (c, y, a), v in got.items() if y == 2025 and v[0] != 0}
    assert opening_2025 == carried


def _split_lines(data_dir, folder, parts=3):
    """Write the journal lines as several files, the last one replaying rows of the first."""
    table = pq.read_table(os.path.join(data_dir, "journal_lines.parquet"))
    n = table.num_rows
    step = n // parts + 1
    paths = []
    for i in range(parts):
        chunk = table.slice(i * step, step)
        if i == parts - 1:
            import pyarrow as pa
            chunk = pa.concat_tables([chunk, table.slice(0, 50)])
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


def test_stream_balances_counts_replays_once_across_batches_and_restarts(spark, tiny_dir):
    src = tempfile.mkdtemp(prefix="stream-src-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    staging = tempfile.mkdtemp(prefix="stream-stage-")
    paths = _split_lines(tiny_dir, staging)
    t = LedgerTables(spark, tiny_dir)
    # First run sees two files, the restart sees the third (with replayed rows).
    for p in paths[:2]:
        os.link(p, os.path.join(src, os.path.basename(p)))
    streams.run_stream_balances(spark, src, t.journal_headers, out, files_per_batch=1)
    os.link(paths[2], os.path.join(src, os.path.basename(paths[2])))
    result = streams.run_stream_balances(spark, src, t.journal_headers, out, files_per_batch=1)
    batch = ledger.post_to_ledger(journal.journal(t.journal_lines, t.journal_headers))
    assert rows_of_spark(result) == rows_of_spark(batch)
    assert len(os.listdir(os.path.join(out, "changes"))) >= 3


def test_stream_intake_appends_each_line_once(spark, tiny_dir):
    src = tempfile.mkdtemp(prefix="stream-src-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    _split_lines(tiny_dir, src)
    t = LedgerTables(spark, tiny_dir)
    args = (spark, src, t.journal_headers, t.dimension("companies"), t.dimension("accounts"), out)
    first = rows_of_spark(streams.run_stream_journal_ingest(*args, files_per_batch=1))
    again = rows_of_spark(streams.run_stream_journal_ingest(*args, files_per_batch=1))
    assert first == again
    keys = [r[:4] for r in first]
    assert len(keys) == len(set(keys))


def test_upsert_later_version_wins_and_is_idempotent(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="upsert-"), "ledger")
    t0 = dt.datetime(2025, 5, 1, 9, 0)
    headers_v1 = [header("KC01", 2025, "D1", dt.date(2025, 5, 1), 2, entered_at=t0),
                  header("KC01", 2025, "D2", dt.date(2025, 5, 2), 2, entered_at=t0, reversal_of="D1")]
    lines_v1 = [line("KC01", 2025, "D1", 1, "100000", "S", "10"), line("KC01", 2025, "D2", 1, "100000", "H", "10")]
    h1 = frame(spark, schemas.JOURNAL_HEADERS, headers_v1)
    cols = (["account", "dc", "amount"], ["posting_date", "period", "entered_at", "reversal_of"])
    changes = journal.journal(frame(spark, schemas.JOURNAL_LINES, lines_v1), h1, *cols)
    first = {r.doc_no: r for r in upsert_journal(spark, changes, h1, path).collect()}
    assert first["D1"].reversed and not first["D1"].reversal
    assert first["D2"].reversal and not first["D2"].reversed
    # A corrected version of D1 entered later replaces the stored line.
    h2 = frame(spark, schemas.JOURNAL_HEADERS, [header("KC01", 2025, "D1", dt.date(2025, 5, 1), 2, entered_at=t0 + dt.timedelta(days=1))])
    fix = journal.journal(frame(spark, schemas.JOURNAL_LINES, [line("KC01", 2025, "D1", 1, "100000", "S", "12")]), h2, *cols)
    second = {r.doc_no: r.amount for r in upsert_journal(spark, fix, h1, path).collect()}
    assert second == {"D1": D("12.00"), "D2": D("10.00")}
    third = {r.doc_no: r.amount for r in upsert_journal(spark, fix, h1, path).collect()}
    assert third == second
