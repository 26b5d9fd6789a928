import random
from itertools import combinations

from corpus import SCHEMA, documents, odd_rows, prose

from ledgerloom.llm.jaccard import linked_documents


def shingles(text):
    words = [w for w in "".join(
        chr(ord(c) + 32) if "A" <= c <= "Z" else " " if c in "\t\n\v\f\r" else c for c in text or ""
    ).split(" ") if w]
    if not words:
        return set()
    width = min(5, len(words))
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


def brute_force(rows, percent=80):
    """Expected ``(doc_id, n_shingles, component_id)`` by comparing all pairs."""
    sets = [shingles(row[1]) for row in rows]
    group = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            group = [group[a] if g == group[b] else g for g in group]
    names = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    return sorted(
        ((row[0], len(s), names[g] if s else row[0]) for row, s, g in zip(rows, sets, group)), key=str
    )


def result(df):
    return sorted((tuple(r) for r in linked_documents(df).collect()), key=str)


def near_copies(seed, first_id, copies, edits, n_words=120):
    draw = random.Random(seed)
    original = prose(n_words, seed).split()
    rows = []
    for i in range(copies):
        words = list(original)
        for _ in range(draw.randint(0, edits)):
            words[draw.randrange(len(words))] = f"edit{draw.randrange(10**6)}"
        rows.append((first_id + i, " ".join(words), "s"))
    return rows


def test_odd_rows_and_clashing_columns(spark):
    rows = odd_rows()
    assert result(documents(spark, rows)) == brute_force(rows)


def test_groups_of_near_copies_match_all_pairs(spark):
    rows = [row for g in range(6) for row in near_copies(g, 1000 * g, 25, 2 + 2 * g)]
    shared = prose(60, 99)
    rows += [(9000 + i, f"{shared} {prose(10 + i, 500 + i)}", "s") for i in range(40)]
    assert result(spark.createDataFrame(rows, SCHEMA)) == brute_force(rows)


def test_texts_with_words_appended_or_cut_off(spark):
    rows = []
    for i in range(30):
        words = prose(84 + i, 2000 + i).split()
        rows += [
            (10 * i, " ".join(words), "s"),
            (10 * i + 1, " ".join([*words, *prose(10 + i % 12, 3000 + i).split()]), "s"),
            (10 * i + 2, " ".join(words[: len(words) - 8 - i % 10]), "s"),
        ]
    expected = brute_force(rows)
    assert sum(doc != component for doc, _, component in expected) > 30
    assert result(spark.createDataFrame(rows, SCHEMA)) == expected


def test_empty_table(spark):
    assert linked_documents(spark.createDataFrame([], SCHEMA)).collect() == []
