"""Small hand-built tables for scenario tests (all names and values are made up for the tests)."""

import datetime as dt

from bitecast.sources.tables import SCHEMAS

AS_OF = dt.datetime(2026, 6, 13, 0, 0)


def catches(spark, rows):
    """rows: (id, species, weight_g, waterbody, bait, minutes_before_as_of)."""
    out = [(i, sp, w, wb, bait, f"p{i}", dt.date(2026, 6, 12), "weekly_record", AS_OF - dt.timedelta(minutes=m))
           for i, sp, w, wb, bait, m in rows]
    return spark.createDataFrame(out, SCHEMAS["catches"])


def master(spark, rows):
    """rows: (species, trophy_g, rare_trophy_g)."""
    return spark.createDataFrame([(s, t, r, dt.datetime(2026, 5, 1)) for s, t, r in rows], SCHEMAS["species_master"])


def forest(spark, trees):
    """trees: list of node lists (node, feature, threshold, left, right, value)."""
    rows = [(t, n, f, float(th), l, r, [float(v) for v in val])
            for t, nodes in enumerate(trees) for n, f, th, l, r, val in nodes]
    return spark.createDataFrame(rows, SCHEMAS["forest_nodes"])


def leaf(node, value):
    return (node, -2, -2.0, -1, -1, value)
