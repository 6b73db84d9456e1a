"""Half-away-from-zero rounding equals exact decimal rounding of the written value."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from voltaic.functions.exprs import round_half_away

VALUES = st.lists(
    st.tuples(st.integers(min_value=-10**9, max_value=10**9), st.integers(min_value=0, max_value=6)),
    min_size=1,
    max_size=60,
)


@settings(max_examples=15, deadline=None)
@given(VALUES, st.integers(min_value=0, max_value=4))
def test_matches_decimal_rounding(spark, values, digits):
    # values with up to six decimals, such as stored readings and sums of them
    nums = [int_part / 10**scale for int_part, scale in values]
    df = spark.createDataFrame([(x,) for x in nums], "x double")
    got = [r.r for r in df.select(round_half_away("x", digits).alias("r")).collect()]
    q = Decimal(1).scaleb(-digits)
    expected = [float(Decimal(repr(x)).quantize(q, rounding=ROUND_HALF_UP)) for x in nums]
    assert got == expected


def test_ties_and_nulls(spark):
    df = spark.createDataFrame([(1.005,), (-2.675,), (0.95395,), (None,), (2.5,), (-0.5,)], "x double")
    got = [r.r for r in df.select(round_half_away("x", 2).alias("r")).collect()]
    assert got[:3] == [1.01, -2.68, 0.95]
    assert got[3] is None
    whole = [r.r for r in df.select(round_half_away("x", 0).alias("r")).collect()]
    assert whole[4:] == [3.0, -1.0]
