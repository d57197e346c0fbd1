"""The day store gives what the whole-table jobs give, and touches only the days that it must."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bitecast.functions import key_filter
from bitecast.plans.day_store import DayStore
from bitecast.sources.tables import SCHEMAS

AS_OF = dt.datetime(2026, 6, 13, 12, 0)
CATCH = [f.name for f in SCHEMAS["catches"].fields]


def _rows(df, cols=None):
    return sorted((tuple(r) for r in df.select(*(cols or df.columns)).collect()), key=repr)


def _parts(store):
    return {(table, day): tuple(parts) for table in ("catches", "appearances") for day, parts in store._state()[1][table].items()}


@pytest.fixture
def small(spark, tmp_path):
    """Made-up catches: two long expired, two on the day of the cutoff (one each side), one recent."""
    def catch(i, bait, seen):
        return (i, "Pike", 100 * i, "Lake", bait, f"p{i}", dt.date(2026, 6, 1), "weekly_record", seen)

    rows = [catch(1, "worm", dt.datetime(2026, 6, 1, 5)), catch(2, "", dt.datetime(2026, 6, 2, 5)),
            catch(3, "worm", dt.datetime(2026, 6, 6, 11, 59, 59)), catch(4, "corn", dt.datetime(2026, 6, 6, 12)),
            catch(5, None, dt.datetime(2026, 6, 13, 1))]
    apps = [(i, "records", region, 1, dt.datetime(2026, 6, 13)) for i in range(1, 7) for region in ("DE", "GL")]
    return DayStore.create(spark, str(tmp_path / "store"), spark.createDataFrame(rows + rows[:1], SCHEMAS["catches"]),
                           spark.createDataFrame(apps + apps[:3], SCHEMAS["appearances"]), keys_per_day=1000)


def test_expiry_rewrites_only_the_day_of_the_cutoff(small):
    before = _parts(small)
    done = small.expire(AS_OF)
    assert (done["n_archived"], done["n_pruned"]) == (2, 3)
    assert done["days_dropped"] == ["2026-06-01", "2026-06-02"] and done["days_rewritten"] == ["2026-06-06"]
    after = _parts(small)
    assert {k for k in after if after[k] == before[k]} == {(t, "2026-06-13") for t in ("catches", "appearances")}
    assert _rows(small.catches(), ["id"]) == [(4,), (5,)]
    assert _rows(small.appearances(), ["catch_id", "region"]) == [(4, "DE"), (4, "GL"), (5, "DE"), (5, "GL")]
    assert _rows(small.bait_archive()) == [("Pike", "worm", 100), ("Pike", "worm", 300)]


def test_expiry_again_changes_nothing(small):
    small.expire(AS_OF)
    version = small._state()
    again = small.expire(AS_OF)
    assert (again["n_archived"], again["n_pruned"], again["days_rewritten"]) == (0, 0, [])
    assert small._state() == version


def test_archived_weights_merge_over_runs(small):
    small.expire(dt.datetime(2026, 6, 9))
    assert _rows(small.bait_weight_stats()) == [("Pike", "worm", 1, 100.0, 100, 100, 100, 100)]
    small.expire(AS_OF)
    assert _rows(small.bait_weight_stats()) == [("Pike", "worm", 2, 200.0, 100, 100, 300, 300)]


def test_a_stopped_run_leaves_the_store_as_it_was(small, monkeypatch):
    before = _rows(small.catches()), _rows(small.appearances())

    def stop(*args):
        raise RuntimeError("stopped before the new version was listed")

    with monkeypatch.context() as m:
        m.setattr(DayStore, "_publish", stop)
        with pytest.raises(RuntimeError):
            small.expire(AS_OF)
    assert (_rows(small.catches()), _rows(small.appearances())) == before and _rows(small.bait_archive()) == []
    assert small.expire(AS_OF)["n_archived"] == 2 and len(_rows(small.bait_archive())) == 2


def test_of_two_writers_the_later_one_fails(small):
    version, state = small._state()
    small._publish(version + 1, state)
    with pytest.raises(FileExistsError):
        small._publish(version + 1, state)


def test_filter_passes_few_others(spark):
    held = spark.range(20_000).withColumn("day", F.lit("a"))
    bits = key_filter.build(held, ["id"], 20, "day")
    assert key_filter.groups_with(bits, held.filter("id = 777"), ["id"], 20, "day").count() == 1
    one_by_one = [key_filter.groups_with(bits, spark.range(n, n + 2000), ["id"], 20, "day").count()
                  for n in range(1_000_000, 1_010_000, 2000)]
    assert sum(one_by_one) <= 1  # 10,000 others, of which one in a million passes
