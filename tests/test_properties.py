"""Operators and cleaning rules against brute-force Python on random small inputs with NULLs."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tally.operators.relational import not_in, rows_at_group_max, rows_at_nth_distinct
from tally.plans import panel

KEYS = st.one_of(st.none(), st.integers(0, 5))


@settings(max_examples=12, deadline=None)
@given(st.lists(KEYS, max_size=8), st.lists(KEYS, max_size=8))
def test_not_in_matches_sql_semantics(spark, left, right):
    ldf = spark.createDataFrame([(i, k) for i, k in enumerate(left)], "id int, k int")
    rdf = spark.createDataFrame([(k,) for k in right], "k int")
    got = sorted(r.id for r in not_in(ldf, "k", rdf, "k").collect())
    if not right:
        expected = list(range(len(left)))
    elif None in right:
        expected = []
    else:
        expected = [i for i, k in enumerate(left) if k is not None and k not in right]
    assert got == expected


GROUP_ROWS = st.lists(st.tuples(KEYS, st.one_of(st.none(), st.integers(0, 4))), max_size=15)


@settings(max_examples=12, deadline=None)
@given(GROUP_ROWS, st.integers(1, 3))
def test_group_max_and_nth_distinct_match_brute_force(spark, rows, n):
    df = spark.createDataFrame([(i, g, v) for i, (g, v) in enumerate(rows)], "id int, g int, v int")
    clean = [(i, g, v) for i, (g, v) in enumerate(rows) if g is not None and v is not None]
    best = {}
    for _, g, v in clean:
        best[g] = max(best.get(g, v), v)
    assert sorted(r.id for r in rows_at_group_max(df, ["g"], "v").collect()) == sorted(i for i, g, v in clean if v == best[g])
    ranked = {g: sorted({v for _, gg, v in clean if gg == g}, reverse=True) for g in best}
    expected = sorted(i for i, g, v in clean if len(ranked[g]) >= n and v == ranked[g][n - 1])
    assert sorted(r.id for r in rows_at_nth_distinct(df, ["g"], "v", n).collect()) == expected


VALUES = st.sampled_from(["", "60.1", "70.4", "55.0", "81.3"])
STATUS = st.sampled_from(["", "Developing", "Developed"])
PANEL = st.lists(st.tuples(st.sampled_from("AB"), st.integers(2000, 2004), STATUS, VALUES), min_size=1, max_size=14)


def _panel_df(spark, rows):
    return spark.createDataFrame(
        [(i, c, y, s, v) for i, (c, y, s, v) in enumerate(rows)],
        "row_id long, country string, year int, status string, life_expectancy string",
    )


@settings(max_examples=10, deadline=None)
@given(PANEL)
def test_cleaning_matches_brute_force(spark, rows):
    from decimal import ROUND_HALF_EVEN, Decimal

    df = _panel_df(spark, rows)
    kept = {}
    for i, (c, y, s, v) in enumerate(rows):
        if (c, y) not in kept or i < kept[(c, y)][0]:
            kept[(c, y)] = (i, s, v)
    labels = {c: {s for (cc, _), (_, s, _) in kept.items() if cc == c} for c, _ in kept}
    expected = {}
    for (c, y), (i, s, v) in kept.items():
        if s == "":
            s = "Developing" if "Developing" in labels[c] else "Developed" if "Developed" in labels[c] else ""
        if v == "":
            prev, nxt = kept.get((c, y - 1)), kept.get((c, y + 1))
            if prev and nxt and prev[2] != "" and nxt[2] != "":
                total = (Decimal(prev[2]) + Decimal(nxt[2])).quantize(Decimal(1), rounding=ROUND_HALF_EVEN)
                value = float(total / 2)
            else:
                value = None
        else:
            value = float(v)
        expected[i] = (s, value)
    got = {r.row_id: (r.status, r.life_expectancy) for r in panel.clean_panel(df).collect()}
    assert got == expected
    surplus = {r.row_id for r in panel.country_year_surplus_rows(df).collect()}
    assert surplus == set(range(len(rows))) - {i for i, _, _ in kept.values()}
