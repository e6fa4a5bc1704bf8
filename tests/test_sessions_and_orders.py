"""Session reports, funnels and products bought together against plain versions of them, and
loading deliveries by day. All rows are made up for the tests."""

import itertools
import random
from collections import Counter

import pytest

from shoplens import schemas
from shoplens.operators import sessions
from shoplens.operators.orders import bought_together
from shoplens.plans import jobs, offline
from shoplens.sources import type_actions
from tests.rows import action, actions_df


def _reached(pages, flow):
    place = 0
    for page in pages:
        if place < len(flow) and page == flow[place]:
            place += 1
    return place


@pytest.mark.parametrize("flow", [[1, 2, 3], [2, 2, 1, 2], [5], [9, 1]])
def test_funnel_equals_following_each_session(spark, flow):
    rng = random.Random(6)
    rows = [
        action(session=f"s{rng.randrange(40)}", page=rng.choice([1, 1, 2, 2, 3, 4]), time=f"2026-10-10 {rng.choice([10, 11, 23])}:00:{rng.randrange(6):02}")
        for _ in range(500)
    ]
    counts = Counter()
    for _, of_session in itertools.groupby(sorted(rows, key=lambda r: (r[2], r[4], r[3])), key=lambda r: r[2]):
        reached = _reached([r[3] for r in of_session], flow)
        counts.update(range(1, reached + 1))
    got = sessions.session_funnel(type_actions(actions_df(spark, rows)), flow).collect()
    n = [counts[k] for k in range(1, len(flow) + 1)]
    assert [(r.step, r.page_id, r.session_count) for r in got] == [(k, page, n[k - 1]) for k, page in enumerate(flow, 1)]
    assert [r.step_ratio for r in got] == [None, *(b / a if a else None for a, b in zip(n, n[1:]))]
    assert [r.total_ratio for r in got] == [x / n[0] if n[0] else None for x in n]


def test_funnel_needs_later_actions(spark):
    rows = [action(session="a", page=p, time=f"2026-10-10 10:00:0{i}") for i, p in enumerate([1, 9, 2])]
    rows += [action(session="b", page=p, time=f"2026-10-10 10:00:0{i}") for i, p in enumerate([2, 1])]
    assert [r.session_count for r in sessions.session_funnel(type_actions(actions_df(spark, rows)), [1, 2]).collect()] == [2, 1]
    assert [r.session_count for r in sessions.session_funnel(type_actions(actions_df(spark, rows)).limit(0), [1, 2]).collect()] == [0, 0]


def test_bought_together_counts_each_order_once(spark):
    rng = random.Random(7)
    orders = [",".join(str(p) for p in rng.choices(range(1, 12), k=rng.randint(1, 5))) for _ in range(200)]
    orders += ["1, 2,2,", "", "x", "77,1,2", ",".join(map(str, range(1, 400)))] + ["1,3"] * 60  # a very popular pair and a very long order
    known = set(range(1, 400)) - {5}
    baskets = [{int(x) for x in o.split(",") if x.strip().isdigit()} & known for o in orders]
    held, pairs = Counter(p for b in baskets for p in b), Counter(pair for b in baskets for pair in itertools.permutations(b, 2))
    expected = []
    for product in sorted(known):
        related = sorted((-n, b) for (a, b), n in pairs.items() if a == product)[:3]
        expected += [(product, f"p{product}", b, f"p{b}", rank, -n, -n / held[product]) for rank, (n, b) in enumerate(related, 1)]
    raw = spark.createDataFrame([action()[:9] + (o,) + action()[10:] for o in [*orders, None]], schemas.RAW_ACTIONS)
    products = spark.createDataFrame([(p, f"p{p}", None) for p in known], schemas.PRODUCTS)
    assert sorted(tuple(r) for r in bought_together(type_actions(raw), products).collect()) == sorted(expected)


USERS = [(1, "a", "a", 30, "nurse", "F"), (2, "b", "b", None, "teacher", "M"), (3, "c", "c", 60, None, None)]
CITIES = [(1, "Ondrava", "north"), (2, "Ondrava", "south"), (3, "Keswyth", "south")]
CONDITIONS = {
    "professionals": ("nurse,engineer", {"s1", "s4"}), "gender": ("M", {"s2"}), "city": ("Ondrava", {"s1", "s2", "s3"}),
    "keywords": (" MATCHA,tea pot", {"s1", "s3"}), "category_ids": ("4,5", {"s1", "s2"}),
}


@pytest.mark.parametrize("names", [[], *([n] for n in CONDITIONS), ["city", "keywords"], ["city", "category_ids", "gender"], list(CONDITIONS)], ids="+".join)
def test_each_session_condition_alone_and_together(spark, names):
    rows = [
        action(session="s1", user=1, city=1, time="2026-10-10 10:00:00"), action(session="s1", user=1, city=3, keyword="Matcha "),
        action(session="s1", user=1, city=None, click_category=4, time="2026-10-10 11:00:00"),
        action(session="s2", user=2, city=2, click_category=5), action(session="s2", user=2, city=2, click_category=5),
        action(session="s3", user=3, city=1, keyword="tea pot"), action(session="s4", user=1, city=99, keyword="teapot"),
    ]
    report = sessions.session_report(
        type_actions(actions_df(spark, rows)), spark.createDataFrame(USERS, schemas.USERS), spark.createDataFrame(CITIES, schemas.CITIES),
        **{name: CONDITIONS[name][0] for name in names},
    )
    expected = set.intersection({"s1", "s2", "s3", "s4"}, *(CONDITIONS[name][1] for name in names))
    found = {r.session_id: (r.action_count, r.click_count, str(r.end_time - r.start_time)) for r in report.collect()}
    counts = {"s1": (3, 1, "1:00:00"), "s2": (2, 2, "0:00:00"), "s3": (1, 0, "0:00:00"), "s4": (1, 0, "0:00:00")}
    assert found == {s: counts[s] for s in expected}


def test_no_condition_is_no_bound(spark, data_root):
    folder = f"{data_root}/sf0.001"
    known = offline.join_users(spark, folder).count()
    assert offline.filter_actions(spark, folder).count() == offline.filter_actions(spark, folder, start_date=None, end_age="").count() == known


def test_a_delivery_replaces_its_days_once(spark, tmp_path):
    folder = str(tmp_path)
    log = [action(session="old", date=f"2026-10-0{d}", time=f"2026-10-0{d} 10:00:00") for d in (1, 2, 2, 3)]
    sent = [action(session="new", date="2026-10-02"), action(session="new", date="2026-10-02"), action(session="new", date="2026-10-04"),
            action(session="bad", date="2026-10-03", time="noon"), action(session="bad", date="2026-2-3")]
    actions_df(spark, log).write.parquet(f"{folder}/user_visit_action.parquet")
    actions_df(spark, sent).write.parquet(f"{folder}/action_delivery.parquet")
    expected = [("2026-10-01", "old"), ("2026-10-02", "new"), ("2026-10-02", "new"), ("2026-10-03", "old"), ("2026-10-04", "new")]
    for run in (1, 2):
        table = jobs.load_action_days_job(spark, folder, "loaded_days", f"{folder}/rejects")
        assert sorted((str(r.date), r.session_id) for r in table.collect()) == expected
        assert spark.read.parquet(f"{folder}/rejects").where("session_id = 'bad'").count() == 2 * run
    assert table.columns == schemas.ACTIONS.names
