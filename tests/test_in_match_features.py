"""In-match features of the first-half minute table against plain sums."""

import random

from sportframe.operators import minute_table as mt


def test_sums_stay_within_matches_and_need_one_window(spark):
    counts, rng = list(mt.side_count_measures()), random.Random(5)
    names = ["id_odsp", "time", *counts, *mt.RUNNING]
    rows = [(m, t, *(rng.randrange(3) for _ in counts), rng.randrange(3), rng.randrange(3), rng.randrange(-2, 3)) for m in "abcd" for t in range(1, 13)]
    minute = spark.createDataFrame(rng.sample(rows, len(rows)), "id_odsp string, " + ", ".join(f"{n} bigint" for n in names[1:]))
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, 7)  # so that matches lie across batches
    try:
        table = mt.in_match_features(minute)
        got = {(r.id_odsp, r.time): r for r in table.collect()}
        plan = table._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set(size, before)
    assert plan.count("Window [") == 1
    assert len(table.columns) == len(names) + 138 and len(got) == len(rows)

    given = {r[:2]: dict(zip(names, r, strict=True)) for r in rows}

    def last(match, time, n, of):
        return sum(of(given[match, t]) for t in range(max(1, time - n + 1), time + 1))

    def attack(r, side):
        return sum(r[f"{side}_{p}"] for p in mt.ATTACK_PARTS)

    def proxy(m, t):
        r = given[m, t]
        rolled = sum(last(m, t, n, lambda x, c=f"{s}_{b}": x[c]) for s in ("home", "away") for b in mt.ROLLING_BASE for n in mt.WIDTHS)
        return sum(r[c] for c in [*counts, *mt.RUNNING[:2]]) + rolled + attack(r, "home") + attack(r, "away")

    for (m, t), r in got.items():
        assert r.home_foul_last_3min == last(m, t, 3, lambda x: x["home_foul"])
        assert r.away_attack_intensity_last_10min == last(m, t, 10, lambda x: attack(x, "away"))
        assert r.total_events_last_5min == sum(proxy(m, k) for k in range(max(1, t - 4), t + 1))
        assert r.away_first_half_attempts == last(m, 12, 12, lambda x: x["away_attempt"])
        assert r.card_pressure_diff == last(m, t, 12, lambda x: x["home_yellow_card"] - x["away_yellow_card"] + 2 * (x["home_red_card"] - x["away_red_card"]))
    assert [r.total_events_proxy for r in mt.in_match_features(minute.where("id_odsp = 'z'"), ["total_events_proxy"]).collect()] == []
