import datetime as dt
import itertools
from decimal import ROUND_HALF_UP
from decimal import Decimal as D

import builders as b
import pytest
from oracle import assert_same

from ledgerloom.operators import consolidation
from ledgerloom.operators.journal import journal
from ledgerloom.plans import group
from ledgerloom.sources import schemas

CENT = D("0.01")


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_consolidation_equals_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(group.group_consolidation(spark, data_dir), data_dir, group.GROUP_CONSOLIDATION_SQL)


def test_consolidation_equals_a_loop_over_lines(spark):
    """Three companies, one of them without any rate, and rates that begin late and have gaps."""
    companies = [("A", "C1", "INR"), ("B", "C1", "USD"), ("C", "C1", "JPY")]
    groups = {"100": "Assets", "200": "Revenue", "300": "Expenses", "900": None}
    rates = {("USD", dt.date(2025, 3, 10)): D("80.125"), ("USD", dt.date(2025, 3, 20)): D("81.5"), ("USD", dt.date(2025, 4, 7)): D("79.999999")}
    days = [dt.date(2025, 3, 9), dt.date(2025, 3, 10), dt.date(2025, 3, 19), dt.date(2025, 4, 1), dt.date(2025, 4, 9), dt.date(2025, 5, 1)]
    start, key_date = dt.date(2025, 4, 1), dt.date(2025, 4, 30)
    lines, headers, expected, gaps = [], [], {}, {}

    def rate(currency, day):
        known = [(d, r) for (c, d), r in rates.items() if c == currency and d <= day]
        return D(1) if currency == "INR" else max(known)[1] if known else None

    cases = itertools.product(companies, days, groups, ["S", "H", None], [None, "A", "B", "X"])
    for number, ((company, _, currency), day, account, dc, partner) in enumerate(cases):
        doc, amount = f"{number:05d}", D(number * 7 + 3) / 100
        lines.append(b.line(company, 2025, doc, 1, account, dc, amount, trading_partner=partner))
        headers.append(b.header(company, 2025, doc, day, 1))
        name = groups[account]
        if day > key_date or dc is None or name is None:
            continue
        result = name in ("Revenue", "Expenses")
        used = rate(currency, day if result else key_date)
        if used is None:
            where = (currency, day if result else key_date)
            gaps[where] = gaps.get(where, 0) + 1
            continue
        value = (amount * used).quantize(CENT, ROUND_HALF_UP) * (1 if dc == "S" else -1)
        place = ("Equity", "R") if result and day < start else (name, account)
        total, inside = expected.get(place, (D(0), D(0)))
        among = partner in ("A", "B") and partner != company
        expected[place] = (total + value, inside + (value if among else 0))
    sums = consolidation.translated_balances(
        journal(b.frame(spark, schemas.JOURNAL_LINES, lines + lines[:5]), b.frame(spark, schemas.JOURNAL_HEADERS, headers + headers[:3])),
        b.frame(spark, schemas.COMPANIES, [(*c, "", "", 4, []) for c in companies]),
        b.frame(spark, schemas.ACCOUNTS, [("C1", a, "S", g) for a, g in groups.items()]),
        b.frame(spark, schemas.EXCHANGE_RATES, [(c, "INR", d, r) for (c, d), r in rates.items()] + [("USD", "EUR", dt.date(2025, 4, 8), D(1))]),
        "INR", start, key_date, "R",
    )
    got = {(r.fs_group, r.account): (r.total, r.eliminated) for r in consolidation.consolidated(sums).collect()}
    difference = got.pop(("DIFFERENCE", "DIFFERENCE"))
    assert got == expected
    assert difference == tuple(-sum(v[i] for v in expected.values()) for i in (0, 1))
    assert {(r.currency, r.day): r.lines for r in consolidation.missing_rates(sums).collect()} == gaps
