"""Property tests: exact means do not depend on order or partitioning; event times round-trip."""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadflow.functions.time import parse_event_time
from roadflow.operators import kpis
from tests.rows import frame

indexes = st.lists(st.integers(min_value=0, max_value=112), min_size=1, max_size=25)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(values=indexes, parts=st.integers(min_value=1, max_value=6))
def test_flag_and_mean_are_exact_and_order_free(spark, values, parts):
    rows = [("C", f"2025-01-01 10:00:{i % 60:02d}", "Z", 1, 30.0, v / 100, None) for i, v in enumerate(values)]
    df = frame(spark, rows).repartition(parts)
    got = kpis.zone_kpis(df).collect()
    assert len(got) == 1
    exact = Fraction(sum(values), 100 * len(values))
    assert got[0].critical_flag == ("CRITICAL" if exact > Fraction(70, 100) else "NORMAL")
    assert got[0].rolling_congestion_index == float(exact)


@SETTINGS
@given(
    moment=st.datetimes(min_value=dt.datetime(1970, 1, 1), max_value=dt.datetime(2099, 12, 31)),
    digits=st.integers(min_value=0, max_value=6),
)
def test_event_time_text_round_trips(spark, moment, digits):
    text = moment.strftime("%Y-%m-%d %H:%M:%S")
    if digits:
        text += "." + f"{moment.microsecond:06d}"[:digits]
    df = spark.createDataFrame([(text,)], "t string").select(
        F.date_format(parse_event_time("t"), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("back")
    )
    padded = text if "." in text else text + "."
    assert df.first().back == padded.ljust(26, "0")
