import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal as D

import pytest
from builders import frame, header
from oracle import assert_same, duck, rows_of_spark
from pyspark.sql import functions as F

from ledgerloom.operators import chains, doubles, limits
from ledgerloom.plans import audits
from ledgerloom.plans.common import JOURNAL_SQL, output_path
from ledgerloom.sources import schemas

DAY = dt.date(2025, 1, 1)


def spelled(text):
    return (text or "").replace(" ", "").translate({c: c + 32 for c in range(65, 91)})


def one_error(a, b):
    """By trying every single change of the first text."""
    letters = set(b)
    cuts = [(a[:i], a[i:]) for i in range(len(a) + 1)]
    changed = {x + y[1:] for x, y in cuts if y} | {x + y[1] + y[0] + y[2:] for x, y in cuts if len(y) > 1}
    changed |= {x + c + y[1:] for x, y in cuts if y for c in letters} | {x + c + y for x, y in cuts for c in letters}
    return a != b and b in changed


def doubled_in_a_loop(rows):
    rows, out = sorted(set(rows), key=str), []
    for a in rows:
        found = [
            (b, a[4:6] == b[4:6]) for b in rows
            if a[:2] != b[:2] and a[3] == b[3] and spelled(a[6]) and spelled(b[6])
            and (spelled(a[6]) == spelled(b[6]) or (a[4:6] == b[4:6] and one_error(spelled(a[6]), spelled(b[6]))))
        ]
        if found:
            first = min((b[7], b[0], b[1]) for b, _ in found)
            out.append((a[0], a[1], a[2], a[3], a[6], a[4], len(found), sum(same for _, same in found), *first[1:]))
    return sorted(out, key=str)


def test_doubles_equal_comparing_all_pairs(spark):
    """Made-up references that are often one or two errors apart, with characters outside ASCII."""
    draw = random.Random(2)
    references = ["RE-100", "re 100", "RE-010", "RE-1000", "RE-10", "ER-100", "RE-I00", "É1", "E1", "1É", "É", "", " ", None, "😀1", "1😀"]
    rows = [
        (2024 + n % 2, f"{n:04d}", draw.choice("AB"), draw.choice(["v1", "v1", "v2"]), D(draw.choice([100, 100, 200])), "INR",
         draw.choice(references), DAY + dt.timedelta(draw.randrange(9)))
        for n in range(150)
    ]
    schema = (
        "fiscal_year int, doc_no string, company string, vendor string, gross_amount decimal(18,2), currency string,"
        " reference string, posting_date date"
    )
    found = doubles.duplicate_invoices(spark.createDataFrame(rows + rows[:20], schema)).collect()
    assert sorted(map(tuple, found), key=str) == doubled_in_a_loop(rows)


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_doubles_equal_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(audits.duplicate_invoices(spark, data_dir), data_dir, audits.DUPLICATE_INVOICES_SQL)


def chained_in_a_loop(links, docs):
    parent = {d: r for d, r in links.items() if r in docs}
    children = defaultdict(list)
    for d, r in parent.items():
        children[r].append(d)
    rows = {}
    for doc in set(parent) | set(children):
        at, steps = doc, 0
        while at in parent and steps <= len(docs):
            at, steps = parent[at], steps + 1
        rows[doc] = (None, None, None, True) if at in parent else (at, steps, None, False)
    for doc in sorted((d for d in rows if not rows[d][3]), key=lambda d: -rows[d][1]):
        force = not any(rows[c][2] for c in children[doc])
        rows[doc] = (*rows[doc][:2], force, False)
    return rows


def test_chains_equal_a_loop(spark):
    """A long chain, a tree in random order, circles with documents that lead into them, and unknown originals."""
    links = {f"L{n}": f"L{n - 1}" for n in range(1, 12)}
    draw = random.Random(4)
    links |= {f"T{n:02d}": f"T{draw.randrange(n):02d}" for n in range(1, 40)}
    links |= {"S": "S", "C1": "C2", "C2": "C3", "C3": "C1", "D1": "C2", "D2": "D1", "X": "nowhere"}
    docs = set(links) | {"L0", "T00", "alone"}
    rows = [header("A", 2025, doc, DAY, 1, reversal_of=links.get(doc)) for doc in sorted(docs)]
    other = [header("A", 2024, "L5", DAY, 1, reversal_of="L4"), header("B", 2025, "L4", DAY, 1)]
    found = chains.reversal_chains(frame(spark, schemas.JOURNAL_HEADERS, rows + rows[:9] + other)).collect()
    assert len(found) == len({r.doc_no for r in found})
    assert {r.doc_no: tuple(r)[3:] for r in found} == chained_in_a_loop(links, docs)
    assert chains.reversal_chains(frame(spark, schemas.JOURNAL_HEADERS, other)).collect() == []


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_chains_of_the_ledger(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    groups = defaultdict(dict)
    for company, year, doc, original in duck(data_dir).sql(
        "SELECT DISTINCT company, fiscal_year, doc_no, reversal_of FROM journal_headers"
    ).fetchall():
        groups[company, year][doc] = original
    expected = {(*g, doc): row for g, links in groups.items() for doc, row in chained_in_a_loop(links, set(links)).items()}
    assert {tuple(r)[:3]: tuple(r)[3:] for r in audits.reversal_chains(spark, data_dir).collect()} == expected


def check_limits(rows, lines):
    """Every limit against the exact amounts of the twelve months before."""
    amounts = defaultdict(list)
    for company, account, month, amount in lines:
        amounts[company, account, month.year * 12 + month.month].append(amount)
    assert len(rows) == len(amounts)
    for r in rows:
        month = r.month.year * 12 + r.month.month
        now = amounts[r.company, r.account, month]
        past = [a for m in range(month - 12, month) for a in amounts.get((r.company, r.account, m), [])]
        assert (r.lines, r.past_lines) == (len(now), len(past))
        if not past:
            assert r.alert_limit is None and r.alerts == 0
            continue
        assert r.alert_limit in past
        assert 1000 * sum(a > r.alert_limit for a in past) <= 15 * len(past)
        assert 1000 * sum(a < r.alert_limit for a in past) <= 995 * len(past)
        assert r.alerts == sum(a > r.alert_limit for a in now)


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_limits_keep_their_bound(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    found = audits.posting_limits(spark, data_dir).collect()
    check_limits(found, duck(data_dir).sql(
        f"SELECT company, account, date_trunc('month', posting_date)::DATE, amount FROM ({JOURNAL_SQL})"
    ).fetchall())
    alerts = spark.read.parquet(output_path(spark, "posting_limits", "alerts", data_dir))
    assert alerts.count() == sum(r.alerts for r in found)


def test_limits_of_a_busy_account(spark):
    """More amounts than a sketch keeps."""
    lines = spark.range(60_000).selectExpr(
        "'A' AS company", "'1' AS account", "add_months(date'2025-01-15', int(id % 3)) AS posting_date",
        "CAST(pow(xxhash64(id) % 100000 / 1000D, 2) AS decimal(18,2)) AS amount",
    ).checkpoint()
    bounds = limits.account_limits(limits.monthly_sketches(lines)).checkpoint()
    found = limits.alerts_per_month(bounds, limits.lines_above(lines, bounds)).collect()
    check_limits(found, [tuple(r) for r in lines.withColumn("posting_date", F.trunc("posting_date", "month")).collect()])
