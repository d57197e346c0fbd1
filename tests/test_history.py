"""Scores at every cycle equal the ones computed for each cycle alone."""

import datetime as dt

from bitecast.plans import replay, scoring
from builders import AS_OF

DAY = dt.timedelta(days=1)


def _rows(df):
    return sorted(map(str, df.collect()))


def test_history_equals_single_cycles(spark, sf001):
    history = replay.site_history(spark, sf001).persist()
    for at in (AS_OF, AS_OF - 5 * DAY - dt.timedelta(minutes=45), dt.datetime(2026, 6, 1, 0, 30)):
        alone = scoring.site_scores(spark, sf001, at)
        columns = ["species", "window_key", "waterbody", "state", "score", "low_sample", "n_total"]
        assert _rows(history.filter(history.cycle_at == at).select(columns)) == _rows(alone.select(columns))
    history.unpersist()


def test_last_replayed_cards_are_the_current_ones(spark, sf001):
    columns = ["species", "window_key", "state", "score", "n_total", "top_waterbody"]
    replayed = replay.card_replay(spark, sf001, AS_OF - DAY).filter(f"cycle_at = '{AS_OF}'")
    assert _rows(replayed.select(columns)) == _rows(scoring.all_cards(spark, sf001).filter("n_total > 0").select(columns))


def test_alerts_follow_the_cards(spark, sf001):
    """Each alert's card is awake at its cycle with the bait shown, and was not awake a cycle earlier."""
    alerts = replay.watch_alerts(spark, sf001)
    rows = alerts.drop("user_id").distinct().collect()
    assert rows and alerts.count() == alerts.distinct().count()
    first = min(rows, key=lambda r: (r.cycle_at, r.species))
    for at, state, more in ((first.cycle_at, first.state, True),
                            (first.cycle_at - dt.timedelta(minutes=15), first.previous_state, False)):
        card = scoring.all_cards(spark, sf001, at).filter(f"window_key = '{first.window_key}'").filter(
            f'species = "{first.species}"').first()
        assert card.state == state
        if more:
            assert (card.score, card.top_waterbody, card.top_bait) == (first.score, first.top_waterbody, first.top_bait)
