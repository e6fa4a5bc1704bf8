"""Orders credited to ads, and recommended products. All rows are made up for the tests."""

import datetime as dt
import random
from collections import Counter, defaultdict

from shoplens import schemas
from shoplens.operators.attribution import ad_attribution
from shoplens.plans import jobs, offline
from shoplens.sources import parse_ad_log, type_actions
from tests.rows import action, actions_df, epoch_ms, record, records_df, utc

START = utc(2026, 10, 10, 9, 59, 50)


def test_each_order_goes_to_the_last_ad_before_it(spark):
    rng = random.Random(3)
    moment = lambda: START + dt.timedelta(seconds=rng.choice([0, 0, 3600, 3 * 86400]) + rng.randrange(20))
    clicks = [(moment(), rng.choice(["1", "2", "007", "0", "x"]), rng.choice(["9", "10", "ä", "b"])) for _ in range(60)]
    clicks += [(START, "7", "3")] * 5
    orders = [(moment(), rng.choice([0, 1, 2, 5, 7])) for _ in range(200)]
    credits, buyers = Counter(), defaultdict(set)
    for at, user in orders:
        before = [(t, ad) for t, who, ad in clicks if who == str(user) and t <= at]
        if user and before:
            latest = max(t for t, _ in before)
            ad = min(ad for t, ad in before if t == latest)
            credits[ad] += 1
            buyers[ad].add(user)
    expected = {
        (ad, sum(a == ad for *_, a in clicks), len({u for _, u, a in clicks if a == ad}), credits[ad], len(buyers[ad]))
        for ad in {a for *_, a in clicks}
    }
    log = records_df(spark, [record(i, f"{epoch_ms(t)} North Quellmoor {u} {ad}", t) for i, (t, u, ad) in enumerate(clicks)])
    ordered = [action(user=u, time=f"{t:%Y-%m-%d %H:%M:%S}") for t, u in orders]
    products = schemas.RAW_ACTIONS.fieldNames().index("order_product_ids")
    actions = actions_df(spark, [(*row[:products], "1,2", *row[products + 1 :]) for row in ordered] + [action(user=1)])
    got = ad_attribution(parse_ad_log(log), type_actions(actions))
    assert {tuple(r) for r in got.collect()} == expected
    without = ad_attribution(parse_ad_log(log), type_actions(actions).limit(0)).collect()
    assert {(r.ad_id, r.order_count, r.buyer_count) for r in without} == {(ad, 0, 0) for ad, *_ in expected}
    assert ad_attribution(parse_ad_log(log).limit(0), type_actions(actions)).isEmpty()


def _products(spark, ids):
    return spark.createDataFrame([(i, f"product {i}", None) for i in ids], "product_id long, product_name string, extend_info string")


def test_recommended_products_get_later_clicks(spark, data_root):
    """Lists learned from the first three weeks catch as many of the last week's clicks as the ten
    most clicked products, or nearly so."""
    data_dir = f"{data_root}/sf0.01"
    lists = jobs.recommend_products_job(spark, data_dir, "2026-10-25").select("user_id", "product_id").toPandas()
    clicks = offline.product_clicks(spark, data_dir).selectExpr("user_id", "click_product_id AS product_id", "date > '2026-10-25' AS later").toPandas()
    known = set(offline.read_products(spark, data_dir).toPandas().product_id)
    clicks = clicks[clicks.user_id.isin(set(lists.user_id)) & clicks.product_id.isin(known)]
    top = set(clicks[~clicks.later].product_id.value_counts().index[:10])
    later = clicks[clicks.later]
    hits = len(later.merge(lists, on=["user_id", "product_id"]))
    assert hits >= 0.8 * later.product_id.isin(top).sum() > 0
