"""Board turnover, reporter agreement, bait vocabulary and record rows against plain Python."""

import datetime as dt
import statistics
from collections import defaultdict

from bitecast.models.training import training_set
from bitecast.plans import browse, feedback, scoring
from bitecast.sources.tables import Tables


def test_reporters_against_every_trusted_report(spark, sf001):
    t = Tables(spark, sf001)
    rows = training_set(t.reports, "user_id", "labeled_at").collect()
    admins = {r.id for r in t.users.filter("username = 'admin'").collect()}
    gaps, reports = defaultdict(list), defaultdict(int)
    for r in rows:
        if r.user_id in admins:
            continue
        reports[r.user_id] += 1
        span = dt.timedelta(hours=6 if r.window_key == "6h" else 24)
        near = [a.y for a in rows if a.user_id in admins and a.top_waterbody is not None
                and (a.species, a.top_waterbody, a.window_key) == (r.species, r.top_waterbody, r.window_key)
                and abs(a.labeled_at - r.labeled_at) <= span]
        if near:
            gaps[r.user_id].append(r.y - statistics.mean(near))
    found = {r.user_id: r for r in feedback.reporter_quality(spark, sf001).collect()}
    assert gaps and {u: r.n_reports for u, r in found.items()} == dict(reports)
    for user, r in found.items():
        own = gaps[user]
        assert r.n_compared == len(own)
        if own:
            assert abs(r.bias - statistics.mean(own)) < 1e-9 and abs(r.mae - statistics.mean(map(abs, own))) < 1e-9
            assert abs(r.within_one - sum(abs(g) <= 1 for g in own) / len(own)) < 1e-9
        else:
            assert r.bias is None and r.mae is None and r.within_one is None


def test_bait_vocabulary(spark, sf001):
    found = {r.window_key: r for r in scoring.bait_vocabulary(spark, sf001).collect()}
    catches = scoring.rolling_window(spark, sf001).collect()
    for key in ("6h", "today"):
        baits = {r.bait for r in catches if r.window_key == key and r.bait}
        parts = {p.strip() for b in baits for p in b.split(";")} - {""}
        assert (found[key].n_baits, found[key].n_components) == (len(baits), len(parts))
        assert found[key].n_families <= len(parts)
    nothing = scoring.bait_vocabulary(spark, sf001, "2020-01-01").collect()
    assert sorted(tuple(r) for r in nothing) == [("6h", 0, 0, 0, None), ("today", 0, 0, 0, None)]


def test_record_rows_read_catches_once(spark, sf001):
    rows = browse.record_detail(spark, sf001)
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("caught_date") and plan.count("Relation") == 2  # catches and the species master
    catches = {r.id: (r.player, r.caught_date) for r in Tables(spark, sf001).catches.collect()}
    assert all((r.player, r.caught_date) == catches[r.id] for r in rows.collect())
