"""Property tests: date arithmetic and strict numbers over generated inputs."""

from __future__ import annotations

import datetime as dt
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quotelake.functions.dates import day_to_epoch, epoch_to_day
from quotelake.functions.text import coerce_number

ZONES = ["UTC", "America/Sao_Paulo", "Asia/Kolkata", "Pacific/Chatham"]
EPOCHS = st.integers(min_value=-9223372037, max_value=4102444800 * 10)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(EPOCHS, min_size=1, max_size=200), zone=st.sampled_from(ZONES))
def test_epoch_decode_floors_and_encode_inverts(spark, values, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(v,) for v in values], "e long")
        rows = df.select("e", epoch_to_day("e").alias("d")).select("e", "d", day_to_epoch("d").alias("back")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    for r in rows:
        days = math.floor(r.e / 86400) if abs(r.e) < 2**52 else r.e // 86400
        assert r.d == dt.date(1970, 1, 1) + dt.timedelta(days=r.e // 86400)
        assert r.back == (r.e // 86400) * 86400
        assert days == r.e // 86400


_NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
_INF = re.compile(r"[+-]?inf(inity)?", re.IGNORECASE)


def expected_number(text: str):
    """The strict reading rule, stated in plain Python."""
    s = text.strip()
    if _NUMBER.fullmatch(s):
        return float(s)
    if _INF.fullmatch(s):
        return float("-inf") if s.startswith("-") else float("inf")
    return None


NUMBERISH = st.one_of(
    st.from_regex(r"\A[ \t]{0,2}[+-]?[0-9]{1,6}(\.[0-9]{0,4})?([eE][+-]?[0-9]{1,2})?[ \t]{0,2}\Z"),
    st.sampled_from(["x", "", "-", "n/a", "12,34", "NaN", "1d", "2f", "0x1p3", "inf", "-Infinity", "INF", ".5", "5."]),
    st.text(alphabet="0123456789.,eE+-xinf ", max_size=8),
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(NUMBERISH, min_size=1, max_size=200))
def test_strict_numbers_follow_the_rule(spark, texts):
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", coerce_number("t").alias("v")).collect()
    for r in rows:
        want = expected_number(r.t)
        if want is None:
            assert r.v is None, r.t
        else:
            assert r.v == want, r.t
