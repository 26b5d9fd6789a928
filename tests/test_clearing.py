import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal as D

import pytest
from builders import frame
from oracle import duck, rows_of_spark

from ledgerloom.operators import clearing
from ledgerloom.plans import clearing as jobs
from ledgerloom.plans.common import JOURNAL_SQL
from ledgerloom.sources import schemas

START = dt.date(2025, 1, 1)


def settled_in_a_loop(items):
    """First debit against first credit until one side is used up."""
    sides = defaultdict(lambda: {1: [], -1: []})
    for company, kind, partner, day, year, doc, line, side, size in sorted(items):
        sides[company, kind, partner][side].append([(year, doc, line), size])
    rows = []
    for partner, queues in sides.items():
        debits, credits = queues[1], queues[-1]
        while debits and credits:
            amount = min(debits[0][1], credits[0][1])
            rows.append((*partner, *debits[0][0], *credits[0][0], amount))
            for queue in (debits, credits):
                queue[0][1] -= amount
                if not queue[0][1]:
                    queue.pop(0)
        rows += [(*partner, *item, None, None, None, size) for item, size in debits]
        rows += [(*partner, None, None, None, *item, size) for item, size in credits]
    return sorted(rows, key=str)


def test_clearing_equals_a_loop_per_partner(spark):
    """One partner holds most items, with many equal amounts; others have only one side."""
    draw = random.Random(5)
    items = []
    for number in range(1200):
        partner = "busy" if number % 3 else f"p{number % 60}"
        side = 1 if partner in ("p3", "p6") else -1 if partner == "p9" else draw.choice([1, -1])
        day = START + dt.timedelta(draw.randrange(40))
        items.append(("A", "D", partner, day, 2025, f"{number:04d}", 1, side, D(draw.choice([100, 100, 250, 333, 1])) / 10))
    schema = (
        "company string, partner_type string, partner string, posting_date date, fiscal_year int, doc_no string,"
        " line_no int, side int, size decimal(28,2)"
    )
    found = clearing.settle_oldest_first(spark.createDataFrame(items, schema)).collect()
    assert sorted(map(tuple, found), key=str) == settled_in_a_loop([(*i[:-1], i[-1].quantize(D("0.01"))) for i in items])
    assert clearing.settle_oldest_first(spark.createDataFrame([], schema)).collect() == []


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_ledger_items_are_used_up_once(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = jobs.partner_clearing(spark, data_dir).collect()
    items = duck(data_dir).sql(f"""
        SELECT company, partner_type, partner, posting_date, fiscal_year, doc_no, line_no,
               CASE WHEN (dc = 'S') = (amount > 0) THEN 1 ELSE -1 END, abs(amount)
        FROM ({JOURNAL_SQL}) WHERE partner_type IN ('D', 'K') AND partner IS NOT NULL AND dc IN ('S', 'H') AND amount <> 0
    """).fetchall()
    assert sorted(map(tuple, rows), key=str) == settled_in_a_loop(items)


def matched_in_a_loop(entries, currencies):
    """All admissible pairs in order, each entry once."""
    sellers = [e for e in entries if e[0]]
    buyers = [e for e in entries if not e[0]]
    pairs = []
    for s in sellers:
        for b in buyers:
            days, difference = abs((s[5] - b[5]).days), abs(s[6] - b[6])
            if s[1:3] == b[1:3] and currencies[s[1]] == currencies[s[2]] and days <= 31 and 100 * difference <= 5 * s[6]:
                pairs.append((difference, days, s[3], s[4], b[3], b[4], s, b))
    used, rows = set(), []
    for *_, s, b in sorted(pairs):
        if s not in used and b not in used:
            used |= {s, b}
            rows.append((*s[1:3], s[3], s[4], b[3], b[4], s[6], b[6], s[6] - b[6]))
    rows += [(*s[1:3], s[3], s[4], None, None, s[6], None, None) for s in sellers if s not in used]
    rows += [(*b[1:3], None, None, b[3], b[4], None, b[6], None) for b in buyers if b not in used]
    return sorted(rows, key=str)


ENTRIES = "receivable boolean, seller string, buyer string, year int, doc string, day date, size decimal(28,2)"


def test_matching_equals_taking_sorted_pairs(spark):
    """Amounts lie close together, so many entries compete; the last pair of companies has two currencies."""
    draw = random.Random(9)
    companies = [("A", "INR"), ("B", "INR"), ("C", "USD")]
    entries = [
        (draw.random() < 0.5, *draw.choice([("A", "B"), ("B", "A"), ("A", "C")]), 2025, f"{n:03d}",
         START + dt.timedelta(draw.randrange(90)), D(draw.choice([10000, 10000, 10499, 10500, 10501, 9975, 9999, 700])) / 100)
        for n in range(260)
    ]
    master = frame(spark, schemas.COMPANIES, [(c, "C1", m, "", "", 4, []) for c, m in companies])
    found = clearing.match_documents(spark.createDataFrame(entries, ENTRIES), master).collect()
    assert sorted(map(tuple, found), key=str) == matched_in_a_loop(entries, dict(companies))
    assert clearing.match_documents(spark.createDataFrame([], ENTRIES), master).collect() == []


def test_intercompany_documents_of_the_ledger(spark, tiny_dir):
    found = jobs.intercompany_document_match(spark, tiny_dir)
    rows = duck(tiny_dir).sql(f"""
        SELECT v > 0, CASE WHEN v > 0 THEN company ELSE p END, CASE WHEN v > 0 THEN p ELSE company END,
               fiscal_year, doc_no, posting_date, abs(v)
        FROM (SELECT j.company, j.trading_partner AS p, fiscal_year, doc_no, posting_date,
                     sum(CASE WHEN dc = 'S' THEN amount ELSE -amount END) AS v
              FROM ({JOURNAL_SQL}) j JOIN companies c ON c.company = j.company
              JOIN (SELECT DISTINCT * FROM accounts) a ON a.chart = c.chart AND a.account = j.account
              WHERE dc IN ('S', 'H') AND j.trading_partner <> j.company AND a.account_type IN ('D', 'K')
                AND j.trading_partner IN (SELECT company FROM companies) GROUP BY ALL) WHERE v <> 0
    """).fetchall()
    currencies = dict(duck(tiny_dir).sql("SELECT company, currency FROM companies").fetchall())
    assert sorted(map(tuple, found.collect()), key=str) == matched_in_a_loop(rows, currencies)
    assert rows_of_spark(found) == rows_of_spark(jobs.intercompany_document_match(spark, tiny_dir))
