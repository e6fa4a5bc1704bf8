"""Column functions and record parsing against plain-Python versions of the rules."""

import datetime as dt
import re
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shoplens.functions import share_percent, split_ids
from shoplens.sources import parse_ad_log, reject_ad_records
from tests.rows import record, records_df

SETTINGS = settings(max_examples=30, deadline=None, suppress_health_check=list(HealthCheck))


def python_ids(text):
    if text is None:
        return None
    out = []
    for token in text.split(","):
        m = re.fullmatch(r"\s*([+-]?[0-9]+)\s*", token)
        if m and -(2**63) <= int(m.group(1)) < 2**63:
            out.append(int(m.group(1)))
    return out


id_texts = st.lists(
    st.one_of(st.integers(-5, 10**20).map(str), st.sampled_from(["", " ", "x", "1.5", " 7 ", "+3", "--2"])),
    max_size=6,
).map(",".join)


@SETTINGS
@given(st.lists(st.one_of(st.none(), id_texts), min_size=1, max_size=20))
def test_split_ids_follows_the_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.ids for r in df.select(split_ids("s").alias("ids")).collect()]
    assert got == [python_ids(t) for t in texts]


def python_share(n, total):
    permille = int(Fraction(1000 * n, total) + Fraction(1, 2))
    return f"{permille // 10}.{permille % 10}%"


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 10**9), st.integers(1, 10**9)), min_size=1, max_size=20))
def test_share_percent_rounds_half_up_exactly(spark, pairs):
    pairs = [(min(n, t), t) for n, t in pairs]
    df = spark.createDataFrame(pairs, "n long, t long")
    got = [r.p for r in df.select(share_percent("n", "t").alias("p")).collect()]
    assert got == [python_share(n, t) for n, t in pairs]


def python_parse(value):
    fields = value.split(" ")
    if len(fields) < 5 or not re.fullmatch(r"[0-9]+", fields[0]) or int(fields[0]) > 9223372036854775:
        return None
    return fields[1:5]


# Made-up ad-click lines for the test, including malformed ones.
words = st.sampled_from(["Aldermark", "Quellmoor", "7", "42", "", " ", "{", "x"])
lines = st.lists(st.one_of(st.integers(0, 10**20).map(str), words), min_size=0, max_size=7).map(" ".join)


@SETTINGS
@given(st.lists(lines, min_size=1, max_size=20))
def test_parse_and_rejects_split_every_record(spark, values):
    t = dt.datetime(2026, 10, 26, tzinfo=dt.timezone.utc)
    recs = records_df(spark, [record(i, v, t) for i, v in enumerate(values)])
    # Times past year 9999 parse in Spark but have no Python datetime, so ts stays in Spark.
    fields = parse_ad_log(recs).select("log_offset", "area", "city", "user_id", "ad_id")
    parsed = {r.log_offset: [r.area, r.city, r.user_id, r.ad_id] for r in fields.collect()}
    rejected = {r.log_offset for r in reject_ad_records(recs).collect()}
    for i, v in enumerate(values):
        expected = python_parse(v)
        if expected is None:
            assert i in rejected and i not in parsed
        else:
            assert parsed[i] == expected and i not in rejected


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["s1", "s2", "s3"]), st.integers(1, 5), st.integers(0, 7)),
                min_size=1, max_size=40))
def test_bucketed_pairing_equals_one_window_per_session(spark, rows):
    from shoplens.operators.pageflow import page_transitions
    from shoplens.sources import type_actions
    from tests.rows import action, actions_df

    raw = actions_df(spark, [action(session=s, page=p, time=f"2026-10-10 10:00:0{sec}") for s, p, sec in rows])
    typed = type_actions(raw)
    fine = sorted(map(tuple, page_transitions(typed, bucket_seconds=2).collect()))
    whole = sorted(map(tuple, page_transitions(typed, bucket_seconds=10**9).collect()))
    assert fine == whole
