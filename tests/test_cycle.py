"""The whole cycle against the separate jobs, and its behaviour over several runs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bitecast.operators import scoring as sc
from bitecast.operators.forest import Forest
from bitecast.plans import cycle, replay, scoring
from bitecast.plans.day_store import DayStore
from bitecast.sources.tables import Tables


def _rows(df, cols=None):
    return sorted((tuple(r) for r in df.select(*(cols or df.columns)).collect()), key=repr)


@pytest.fixture
def tables(spark, sf001):
    return Tables(spark, sf001)


@pytest.fixture
def landed(tables):
    """Time of the latest page, when every page has landed and its catches are in both windows."""
    at = tables.board_pages.agg(F.date_format(F.max("fetched_at"), "yyyy-MM-dd'T'HH:mm:ss")).first()[0]
    return dt.datetime.fromisoformat(at) + dt.timedelta(minutes=1)


def test_cards_and_new_counts_over_two_cycles(spark, sf001, tables, landed, tmp_path):
    store = DayStore.create(spark, str(tmp_path / "store"), tables.catches, tables.appearances)
    forest = Forest.from_nodes(tables.forest_nodes)
    out = str(tmp_path / "out")
    done = cycle.run_cycle(store, tables.board_pages, tables.species_master, forest, out, landed)
    first = replay.current_cards(spark, out)
    assert done["new_catches"] > 0
    assert _rows(first) == _rows(cycle.full_cycle(spark, sf001, landed))
    assert first.agg(F.sum("n_new")).first()[0] > 0 and first.filter("n_new > n_total").isEmpty()
    again = cycle.run_cycle(store, tables.board_pages, tables.species_master, forest, out, landed)
    second = replay.current_cards(spark, out)
    assert (again["new_catches"], again["expired"]) == (0, 0) and again["cards"] != done["cards"]
    assert _rows(second, sc.CARD_COLUMNS) == _rows(first, sc.CARD_COLUMNS)
    assert second.filter("n_new > 0").isEmpty()


def test_pages_that_land_later_are_left(spark, sf001, tables):
    early = tables.board_pages.agg(F.date_format(F.min("fetched_at") - F.expr("INTERVAL 1 SECOND"), "yyyy-MM-dd'T'HH:mm:ss")).first()[0]
    cards = cycle.full_cycle(spark, sf001, early)
    plain = replay.score_refresh(spark, sf001, early)
    assert cards.filter("n_new > 0").isEmpty() and _rows(cards, sc.CARD_COLUMNS) == _rows(plain, sc.CARD_COLUMNS)


def test_cards_go_out_when_pages_cannot_be_read(spark, sf001, tables, tmp_path, monkeypatch):
    store = DayStore.create(spark, str(tmp_path / "store"), tables.catches, tables.appearances)

    def broken(self, pages):
        raise ValueError("unreadable page")

    monkeypatch.setattr(DayStore, "take_in", broken)
    with pytest.raises(ValueError, match="unreadable"):
        cycle.run_cycle(store, tables.board_pages, tables.species_master, Forest.from_nodes(tables.forest_nodes), str(tmp_path / "out"))
    assert _rows(replay.current_cards(spark, str(tmp_path / "out")), sc.CARD_COLUMNS) == _rows(
        scoring.all_cards(spark, sf001), sc.CARD_COLUMNS)
