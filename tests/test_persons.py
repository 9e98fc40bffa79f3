"""Persons entered twice: against comparing every pair, and with odd names.  All names are made up for the test."""

import random

from tally.plans.persons import EVIDENCE, persons_entered_twice

SCHEMA = "entry_id long, first_name string, last_name string, email_address string, middle_name string, suffix string"


def pairs(spark, rows):
    return sorted(tuple(r) for r in persons_entered_twice(spark.createDataFrame(rows, SCHEMA)).collect())


def one_edit(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def test_agrees_with_comparing_every_pair(spark):
    rng = random.Random(4)
    rows = [
        (i, rng.choice(["Ana", " ana", "Anna", "Bo"]), "".join(rng.choices("aBé", k=rng.randint(0, 3))),
         rng.choice([None, "x@a.org", "X@a.org", "y@a.org"]), rng.choice([None, "C", "c", "D"]), rng.choice([None, None, "Jr"]))
        for i in range(300)
    ]
    expected = []
    for a in rows:
        for b in rows:
            x, y = (f"{r[1].lower().strip(' ')} {r[2].lower().strip(' ')}" for r in (a, b))
            open_or_equal = all(p is None or q is None or p.lower() == q.lower() for p, q in zip(a[3:], b[3:]))
            if a[0] < b[0] and open_or_equal and (x == y or one_edit(x, y)):
                expected.append((a[0], b[0], int(x != y)))
    assert len(expected) > 1000 and pairs(spark, rows) == sorted(expected)


def test_accents_count_and_nothing_is_chained(spark):
    rows = [(1, "José", "Paz", None, None, None), (2, "Jose", "Paz", None, None, None), (3, "Jose", "Pas", None, None, None),
            (4, None, "Paz", None, None, None), (5, "Ünal", "😀", None, None, None), (6, "ünal", "", None, None, None)]
    assert pairs(spark, rows) == [(1, 2, 1), (2, 3, 1), (5, 6, 1)]
    assert pairs(spark, []) == [] and len(EVIDENCE) == 3


def test_no_table_is_sent_through_the_driver(spark):
    plan = persons_entered_twice(spark.createDataFrame([(1, "Ana", "Paz", None, None, None)], SCHEMA))._jdf.queryExecution()
    assert "SortMergeJoin" in plan.executedPlan().toString() and "Broadcast" not in plan.executedPlan().toString()
