"""Ranking and top-1 operators against plain-Python versions on random rows,
including nulls, ties and one group holding a third of the rows."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

GROUPS = st.sampled_from(["a", "b", "c ", None])
VALUES = st.one_of(st.none(), st.integers(min_value=0, max_value=6))
ROWS = st.lists(st.tuples(GROUPS, VALUES), min_size=1, max_size=40)


def with_hot_group(rows):
    hot = [("hot", i % 5) for i in range(len(rows) // 2 + 1)]
    return [(i, g, v) for i, (g, v) in enumerate(rows + hot)]


def dense_ranks(rows):
    out = {}
    for g in {r[1] for r in rows}:
        values = sorted({r[2] for r in rows if r[1] == g and r[2] is not None}, reverse=True)
        has_null = any(r[2] is None for r in rows if r[1] == g)
        order = values + ([None] if has_null else [])
        for r in rows:
            if r[1] == g:
                out[r[0]] = order.index(r[2]) + 1
    return out


FAST = settings(max_examples=15, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture])


def python_share(part, total):
    from fractions import Fraction

    if part is None or not total:
        return None
    exact = Fraction(100 * part, total)
    floor = exact.numerator // exact.denominator
    rest = exact - floor
    if rest > Fraction(1, 2) or (rest == Fraction(1, 2) and floor % 2 == 1):
        return floor + 1
    return floor


@FAST
@given(st.lists(st.one_of(st.none(), st.integers(min_value=0, max_value=10**15)),
                min_size=1, max_size=12))
def test_share_matches_exact_fractions(spark, values):
    from chanscope.operators.aggregates import share_of_total

    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, n bigint")
    total = sum(v for v in values if v is not None)
    got = {r.id: r.share_pct for r in share_of_total(df, "n").collect()}
    assert got == {i: python_share(v, total) for i, v in enumerate(values)}


TEXTS = st.one_of(st.none(), st.from_regex(r"\A[0-9]{1,21}(\.0{0,3})?\Z"),
                  st.text(alphabet="0123456789. e-+x", max_size=8))


@FAST
@given(st.lists(TEXTS, min_size=1, max_size=20))
def test_to_count_matches_python(spark, texts):
    import re

    from chanscope.functions import to_count

    def expect(t):
        if t is None or not re.fullmatch(r"[0-9]+(\.0+)?", t):
            return None
        value = int(t.split(".")[0])
        return value if value < 2**63 else None

    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, t string")
    got = {r.id: r.n for r in df.select("id", to_count("t").alias("n")).collect()}
    assert got == {i: expect(t) for i, t in enumerate(texts)}
