import datetime as dt
from decimal import Decimal as D

import pytest

from builders import frame, sample_master
from ledgerloom.operators import accruals
from ledgerloom.operators.entries import postings_of
from ledgerloom.plans import schedules
from ledgerloom.plans.common import tables
from ledgerloom.sources import schemas
from oracle import assert_same

END = dt.date(2025, 3, 31)


def service(item, kind, start, end, amount, billed):
    return ("KC01", item, kind, "P", start, end, D(amount), billed, "510000", "210000", None)


def test_only_the_earned_and_unbilled_part_is_posted(spark):
    day = dt.date
    rows = [
        service("half", "A", day(2025, 3, 22), day(2025, 4, 10), "200.00", None),
        service("half", "A", day(2025, 3, 22), day(2025, 4, 10), "200.00", None),
        service("billed later", "A", day(2025, 3, 1), END, "31.00", day(2025, 4, 5)),
        service("billed", "A", day(2025, 3, 1), END, "31.00", END),
        service("not begun", "A", day(2025, 4, 1), day(2025, 4, 30), "30.00", None),
        service("advance", "D", day(2025, 3, 31), day(2025, 4, 3), "10.00", day(2025, 1, 1)),
        service("not received", "D", day(2025, 3, 1), END, "10.00", None),
    ]
    services = frame(spark, schemas.SERVICE_SCHEDULES, rows)
    for start_month, year in ((4, 2024), (1, 2025)):
        companies, _, _ = sample_master(spark, fy_start=start_month)
        accrued = accruals.accrual_entries(accruals.accrual_schedule(services, END), companies, END).collect()
        assert sorted((e.doc_no, e.fiscal_year, e.postings[0].account, e.postings[0].debit) for e in accrued) == [
            ("billed later", year, "510000", D("31.00")), ("half", year, "510000", D("100.00")),
        ]
        released = accruals.deferral_entries(accruals.deferral_schedule(services, END), companies, END).collect()
        assert [(e.doc_no, e.fiscal_year, e.postings[0].account, e.postings[0].debit) for e in released] == [
            ("advance", year, "210000", D("2.50"))
        ]


def test_month_end_close_has_every_step(spark, tiny_dir):
    rows = schedules.month_end_close(spark, tiny_dir).collect()
    # Intercompany balances may all agree; every other step has something to do.
    assert {r.step for r in rows if r.items} - {"reconcile intercompany"} == {
        "post", "accrue", "release deferrals", "depreciate", "revalue", "reconcile gr/ir", "trial balance",
        "financial statements", "lock period",
    }
    assert all(r.debit == r.credit for r in rows if r.step in ("accrue", "release deferrals", "depreciate", "revalue"))


def test_a_month_posts_what_became_due_in_it(spark):
    day = dt.date
    rows = [
        service("runs on", "A", day(2025, 2, 27), day(2025, 4, 7), "40.00", None),
        service("billed now", "A", day(2025, 2, 1), day(2025, 2, 28), "28.00", day(2025, 3, 10)),
        service("received now", "D", day(2025, 3, 1), day(2025, 4, 30), "61.00", day(2025, 3, 2)),
        service("backwards", "A", day(2025, 3, 9), day(2025, 3, 1), "5.00", None),
    ]
    companies, _, _ = sample_master(spark, fy_start=4)
    entries = accruals.month_entries(frame(spark, schemas.SERVICE_SCHEDULES, rows + rows[:1]), companies, END)
    assert sorted((e.item, e.debit_account, e.credit_account, e.amount) for e in entries.collect()) == [
        ("billed now", "510000", "210000", D("-28.00")),
        ("received now", "210000", "510000", D("31.00")),
        ("runs on", "510000", "210000", D("31.00")),
    ]
    totals = {r.account: (r.accruals, r.deferrals) for r in accruals.entry_totals(entries).collect()}
    assert totals == {"510000": (D("3.00"), D("-31.00")), "210000": (D("-3.00"), D("31.00"))}


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_adjusted_trial_balance_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(schedules.adjusted_trial_balance(spark, data_dir), data_dir, schedules.ADJUSTED_TRIAL_BALANCE_SQL)


def booked(services, companies, end):
    """Debits less credits per company and account of a month's entries."""
    rows = {}
    changes = accruals.month_entries(services, companies, end)
    for r in postings_of(accruals.entry_documents(changes, companies, end, "x")).collect():
        assert r.debit >= 0 and r.credit >= 0
        rows[r.company, r.account] = rows.get((r.company, r.account), 0) + r.debit - r.credit
    return {key: value for key, value in rows.items() if value}


def test_closed_months_book_each_earned_day_once(spark):
    day = dt.date
    services = frame(spark, schemas.SERVICE_SCHEDULES, [
        service("over three months", "A", day(2025, 1, 20), day(2025, 3, 15), "55.00", None),
        service("billed in the second", "A", day(2025, 1, 1), day(2025, 1, 31), "31.00", day(2025, 2, 3)),
    ])
    companies, _, _ = sample_master(spark, fy_start=4)
    months = [booked(services, companies, end) for end in (day(2025, 1, 31), day(2025, 2, 28), END)]
    assert [m["KC01", "510000"] for m in months] == [D("43.00"), D("-3.00"), D("15.00")]


def test_month_end_entries_agree_with_the_adjusted_trial_balance(spark, tiny_dir):
    t = tables(spark, tiny_dir)
    end = schedules.MONTH_END
    sums = accruals.entry_totals(accruals.month_entries(t.service_schedules, t.companies, end)).collect()
    expected = {(r.company, r.account): (r.accruals or 0) + (r.deferrals or 0) for r in sums}
    assert booked(t.service_schedules, t.companies, end) == {key: value for key, value in expected.items() if value}
