"""Site scores and cards on hand-built scenarios."""

import random

from pyspark.sql import functions as F

from bitecast.operators import scoring as sc
from bitecast.operators.forest import Forest, expected_score, predicted_class, state_name
from builders import AS_OF, catches, forest, leaf, master

# One tree: many rare records -> strong; else many normal -> active; else explore.
# Feature 0 is n_rare, feature 2 is n_normal.
STUB_TREE = [
    (0, 0, 4.0, 1, 2, [0.25, 0.25, 0.25, 0.25]),
    (1, 2, 2.0, 3, 4, [0.25, 0.25, 0.25, 0.25]),
    leaf(2, [0.0, 0.0, 0.0, 1.0]),
    leaf(3, [0.0, 1.0, 0.0, 0.0]),
    leaf(4, [0.0, 0.0, 1.0, 0.0]),
]


def five_species(spark):
    """One site per state, a site with too few records, and a species nobody caught."""
    fish = {  # weights, and the baits they took in turn
        "zander": ("canal", [910, 905, 902, 901, 900, 120], ["Minnow", "Shad", "Minnow", "Leech", "Minnow", "Frog"]),
        "perch": ("quarry", [480, 310, 305, 90, 80, 70], ["Maggot", "Maggot", "Jig", "Maggot", "Jig", "Maggot"]),
        "bream": ("weir", [2100, 2200, 2300, 2400, 2500], ["Pea", None, None, "", None]),
        "roach": ("ditch", [15, 16, 17, 18], ["Bread", "Rice", "Bread", "Rice"]),
    }
    rows = [(place, weight, bait, name) for name, (place, weights, baits) in fish.items() for weight, bait in zip(weights, baits)]
    c = catches(spark, [(i, name, weight, place, bait, i) for i, (place, weight, bait, name) in enumerate(rows)])
    m = master(spark, [("zander", 500, 900), ("perch", 300, 450), ("bream", 2000, 4000), ("roach", 40, 60), ("eel", 1, 2)])
    return c, m, Forest.from_nodes(forest(spark, [STUB_TREE]))


def test_site_of_each_state(spark):
    c, m, f = five_species(spark)
    got = {r["species"]: r for r in sc.site_scores(c, m, f, AS_OF).filter(F.col("window_key") == "today").collect()}
    found = {s: (r["n_rare"], r["n_trophy"], r["n_normal"], r["consistency"], r["state"], r["score"]) for s, r in got.items()}
    assert found == {"zander": (5, 0, 1, 50, "strong", 100.0), "perch": (1, 2, 3, 67, "active", 66.7),
                     "bream": (0, 5, 0, 100, "explore", 33.3), "roach": (0, 0, 4, 50, "inactive", 0.0)}
    assert [s for s, r in got.items() if r["low_sample"]] == ["roach"] and got["roach"]["p"] is None


def test_cards_and_order(spark):
    c, m, f = five_species(spark)
    cards = sc.all_cards(m, sc.best_site(sc.site_scores(c, m, f, AS_OF)))
    assert cards.count() == 2 * m.count()
    ranked = sc.rank_cards(cards.filter(F.col("window_key") == "today"), [])
    assert [r["species"] for r in ranked.orderBy("position").collect()] == ["zander", "perch", "bream", "roach", "eel"]
    empty = cards.filter((F.col("species") == "eel") & (F.col("window_key") == "6h")).first()
    assert (empty["state"], empty["score"], empty["n_total"], empty["top_waterbody"]) == ("inactive", 0.0, 0, None)


def test_windows_bounds(spark):
    rows = [(i, "carp", 30000, "lake", "Worm", 120) for i in range(3)]
    rows += [(10 + i, "carp", 30000, "lake", "Worm", 720) for i in range(5)]
    rows += [(20, "carp", 30000, "lake", "Worm", 360), (21, "carp", 30000, "lake", "Worm", 24 * 60 + 1)]
    c = catches(spark, rows)
    m = master(spark, [("carp", 30000, None)])
    f = Forest.from_nodes(forest(spark, [[leaf(0, [0.25, 0.25, 0.25, 0.25])]]))
    got = {r["window_key"]: r for r in sc.site_scores(c, m, f, AS_OF).collect()}
    # Exactly 6 hours old is inside the 6 h window; one minute past 24 hours is outside both.
    assert got["6h"]["n_total"] == 4 and got["today"]["n_total"] == 9
    # A weight equal to the trophy threshold reaches it; no rare threshold gives NULL rare ratios.
    assert got["today"]["n_trophy"] == 9 and got["today"]["rare_ratio_max"] is None
    # Uniform probabilities: first most probable class, expected score 50.
    assert (got["today"]["state"], got["today"]["score"]) == ("inactive", 50.0)


def test_sample_gate_edge(spark):
    c4 = catches(spark, [(i, "carp", 1000, "lake", None, 0) for i in range(4)])
    c5 = catches(spark, [(i, "carp", 1000, "lake", None, 0) for i in range(5)])
    m = master(spark, [("carp", 30000, 40000)])
    f = Forest.from_nodes(forest(spark, [[leaf(0, [0.0, 0.0, 0.0, 1.0])]]))
    four = sc.site_scores(c4, m, f, AS_OF, ["today"]).first()
    five = sc.site_scores(c5, m, f, AS_OF, ["today"]).first()
    assert (four["state"], four["low_sample"], four["consistency"], four["top_bait"]) == ("inactive", True, 0, None)
    assert (five["state"], five["score"], five["low_sample"]) == ("strong", 100.0, False)


def test_share_rounding(spark):
    rows = [(i, "carp", 1000, "lake", "A" if i == 0 else f"B{i}", 0) for i in range(8)]
    rows2 = [(100 + i, "ide", 1000, "lake", "A" if i < 23 else f"Z{i}", 0) for i in range(40)]
    m = master(spark, [("carp", 30000, 40000), ("ide", 30000, 40000)])
    f = Forest.from_nodes(forest(spark, [[leaf(0, [1.0, 0.0, 0.0, 0.0])]]))
    got = {r["species"]: r["consistency"] for r in
           sc.site_scores(catches(spark, rows + rows2), m, f, AS_OF, ["today"]).collect()}
    # 1 of 8 is 12 on a card; 23 of 40 is 57 (share first, then percent, half to even).
    assert got["ide"] == 57
    tie = [(200 + i, "carp", 1000, "lake", "A" if i < 1 else "B", 0) for i in range(8)]
    top = sc.site_scores(catches(spark, tie), m, f, AS_OF, ["today"]).first()
    assert (top["top_bait"], top["consistency"]) == ("B", 88)
    one = [(300 + i, "carp", 1000, "lake", f"C{i}", 0) for i in range(8)]
    assert sc.site_scores(catches(spark, one), m, f, AS_OF, ["today"]).first()["consistency"] == 12


def test_top_active(spark):
    """Two windows full of ties, against a plain sort."""
    rng = random.Random(11)
    rows = [(f"fish {i:02}", rng.choice(["6h", "today"]), rng.choice(["inactive", "explore", "strong"]), rng.choice([33.3, 71.9]),
             rng.choice([6, 17]), "bay", "fly") for i in range(40)]
    cards = spark.createDataFrame(rows, "species string, window_key string, state string, score double, n_total long, "
                                        "top_waterbody string, top_bait string")
    for k in (5, 2):
        got = [(r["window_key"], r["position"], r["species"]) for r in sc.top_active(cards, k).collect()]
        assert sorted(got) == [(w, place, r[0]) for w in ("6h", "today") for place, r in enumerate(
            sorted((r for r in rows if r[1] == w and r[2] != "inactive"), key=lambda r: (-r[3], -r[4], r[0]))[:k], 1)]


def test_ordinal_helpers(spark):
    df = spark.createDataFrame([([0.25, 0.25, 0.25, 0.25],), ([0.0, 0.5, 0.5, 0.0],), ([0.0, 0.0, 1.0, 0.0],)],
                               "p array<double>")
    got = df.select(state_name(predicted_class(F.col("p"))).alias("s"), expected_score(F.col("p")).alias("v")).collect()
    assert [(r["s"], r["v"]) for r in got] == [("inactive", 50.0), ("explore", 50.0), ("active", 66.7)]


def test_forest_equals_walking_the_trees(spark, sf001):
    from bitecast.operators.forest import FOREST_FEATURES, LEAF, with_probabilities
    from bitecast.sources.tables import Tables

    t = Tables(spark, sf001)
    f = Forest.from_nodes(t.forest_nodes)
    for r in with_probabilities(t.reports.select("id", *FOREST_FEATURES), f).collect():
        total = [0.0] * 4
        for tree in f.trees.values():
            node = tree[0]
            while node[0] != LEAF:
                node = tree[node[2] if (r[FOREST_FEATURES[node[0]]] or 0.0) <= node[1] else node[3]]
            total = [a + b for a, b in zip(total, node[4])]
        assert r["p"] == [v / len(f.trees) for v in total]
