"""Hand-sized cases for the batch operators' rules."""

from pyspark.sql import functions as F

from shoplens import schemas
from shoplens.functions import permille_text, share_permille, split_ids
from shoplens.operators import actions as act
from shoplens.operators import categories, pageflow
from shoplens.operators.ranking import top_n_per_group
from shoplens.sources import type_actions
from shoplens.sources.tables import action_rejects
from tests.rows import action, actions_df


def test_category_events_first_match_wins(spark):
    raw = actions_df(spark, [
        action(click_category=12),
        action(click_category=12, orders="3"),
        action(orders="3,12"),
        action(orders="3,3"),
        action(pays="12,3"),
        action(orders="5", pays="7"),
        action(keyword="boots"),
    ])
    counts = categories.category_counts(type_actions(raw))
    got = sorted(tuple(r) for r in counts.collect())
    assert got == [(3, 0, 3, 1), (5, 0, 1, 0), (12, 2, 1, 1)]


def test_id_lists_trim_and_drop_bad_tokens(spark):
    # Made-up id lists for the test, with deliberately bad tokens.
    df = spark.createDataFrame([("1, 2,3,",), ("",), (None,), ("x, 5 ,  ,99999999999999999999,-4",)], "s string")
    got = [r.ids for r in df.select(split_ids("s").alias("ids")).collect()]
    assert got == [[1, 2, 3], [], None, [5, -4]]


def test_age_bounds_are_inclusive_and_unknown_users_drop(spark):
    users = spark.createDataFrame(
        [(19, "a", "a", 19, None, None), (20, "b", "b", 20, None, None), (50, "c", "c", 50, None, None),
         (51, "d", "d", 51, None, None), (52, "e", "e", None, None, None)],
        schemas.USERS,
    )
    raw = actions_df(spark, [action(user=u) for u in (19, 20, 50, 51, 52, 99)])
    typed = type_actions(raw)
    bounded = act.filter_actions(typed, users, start_age=20, end_age=50)
    assert sorted(r.user_id for r in bounded.collect()) == [20, 50]
    unbounded = act.filter_actions(typed, users, start_age="", end_age=None)
    assert sorted(r.user_id for r in unbounded.collect()) == [19, 20, 50, 51, 52]


def test_date_bounds_use_logged_date(spark):
    users = spark.createDataFrame([(1, "a", "a", 30, None, None)] * 2, schemas.USERS)
    raw = actions_df(spark, [
        action(time="2026-10-07 23:59:59", date="2026-10-08"),
        action(time="2026-10-08 00:00:00", date="2026-10-07"),
        action(time="2026-10-28 12:00:00"),
        action(time="2026-10-29 00:00:00"),
    ])
    kept = act.filter_actions(type_actions(raw), users.dropDuplicates(["user_id"]),
                              start_date="2026-10-08", end_date="2026-10-28")
    assert sorted(str(r.date) for r in kept.collect()) == ["2026-10-08", "2026-10-28"]


def test_page_flow_steps_are_independent(spark):
    sessions = {"s1": [1, 2, 3], "s2": [1, 9, 2], "s3": [2, 1], "s4": [1, 2, 2]}
    rows = [
        action(session=s, page=p, time=f"2026-10-10 10:00:0{i}")
        for s, pages in sessions.items() for i, p in enumerate(pages)
    ]
    rates = pageflow.page_conversion_rates(type_actions(actions_df(spark, rows)), (1, 2, 3, 4))
    got = {(r.from_page, r.to_page): (r.transition_count, r.visit_count) for r in rates.collect()}
    assert got == {(1, 2): (2, 4), (2, 3): (1, 5)}


def test_transitions_order_ties_by_page(spark):
    rows = [action(session="s", page=p, time="2026-10-10 10:00:00") for p in (3, 1, 2)]
    pairs = pageflow.page_transitions(type_actions(actions_df(spark, rows)))
    assert sorted((r.from_page, r.to_page) for r in pairs.collect()) == [(1, 2), (2, 3)]


def test_top_n_with_and_without_ties(spark):
    df = spark.createDataFrame([("g", i, c) for i, c in enumerate([5, 4, 3, 3, 2])], "g string, id int, n int")
    with_ties = top_n_per_group(df, ["g"], [F.col("n").desc()], 3, keep_ties=True)
    cut = top_n_per_group(df, ["g"], [F.col("n").desc(), F.col("id")], 3)
    assert with_ties.count() == 4
    assert cut.count() == 3


def test_share_rounding_is_exact_half_up(spark):
    df = spark.createDataFrame([(1, 8), (1, 16), (5, 2000), (2, 3)], "n long, t long")
    got = [r.p for r in df.select(permille_text(share_permille("n", "t")).alias("p")).collect()]
    assert got == ["12.5%", "6.3%", "0.3%", "66.7%"]


def test_unparseable_action_rows_go_to_quarantine(spark):
    # Made-up rows for the test: the last two carry deliberately broken times and dates.
    raw = actions_df(spark, [action(), action(time="2026-10-10 25:00:00"), action(date="10/10/2026")])
    assert type_actions(raw).count() == 1
    assert action_rejects(raw).count() == 2


def test_transitions_stitch_across_time_buckets(spark, data_root):
    typed = type_actions(actions_df(spark, [
        action(session="s", page=p, time=f"2026-10-10 10:00:{i:02d}") for i, p in enumerate([4, 1, 2, 2, 3, 1])
    ] + [action(session="t", page=5, time="2026-10-10 11:00:00")]))
    one_bucket = pageflow.page_transitions(typed, bucket_seconds=10**9)
    per_second = pageflow.page_transitions(typed, bucket_seconds=1)
    pairs = sorted((r.session_id, r.from_page, r.to_page) for r in per_second.collect())
    assert pairs == sorted((r.session_id, r.from_page, r.to_page) for r in one_bucket.collect())
    assert pairs == [("s", 1, 2), ("s", 2, 2), ("s", 2, 3), ("s", 3, 1), ("s", 4, 1)]
    from shoplens.sources import read_actions

    table = read_actions(spark, f"{data_root}/sf0.001/user_visit_action.parquet")
    fine = pageflow.page_transitions(table, bucket_seconds=60)
    whole = pageflow.page_transitions(table, bucket_seconds=10**9)
    assert sorted(map(tuple, fine.collect())) == sorted(map(tuple, whole.collect()))
