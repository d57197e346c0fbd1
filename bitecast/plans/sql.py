"""Reference SQL (DuckDB dialect) for the deterministic queries, used by the tests.

Each constant states what one query returns, over views named after the
stored tables, at the default ``as_of`` of 2026-06-13 00:00 UTC.  Rounding
follows the Spark side: half to even on the same double expressions.
"""

# Catches once per id in the widest window, tagged with each window that holds them, then graded.
TIERED_CTE = """
WITH c AS (
    SELECT id, any_value(species) AS species, any_value(waterbody) AS waterbody,
           any_value(weight_g) AS weight_g, any_value(bait) AS bait, any_value(first_seen) AS first_seen
    FROM catches
    WHERE first_seen >= TIMESTAMPTZ '2026-06-12 00:00:00+00' AND first_seen <= TIMESTAMPTZ '2026-06-13 00:00:00+00'
    GROUP BY id
), w AS (
    SELECT c.*, 'today' AS window_key FROM c
    UNION ALL
    SELECT c.*, '6h' AS window_key FROM c WHERE first_seen >= TIMESTAMPTZ '2026-06-12 18:00:00+00'
), t AS (
    SELECT w.*, m.trophy_g, m.rare_trophy_g,
           CASE WHEN m.rare_trophy_g IS NOT NULL AND w.weight_g >= m.rare_trophy_g THEN 'rare'
                WHEN w.weight_g >= m.trophy_g THEN 'trophy' ELSE 'normal' END AS tier
    FROM w JOIN species_master m ON m.species = w.species
    WHERE m.trophy_g IS NOT NULL
)
"""

ROLLING_WINDOW = TIERED_CTE + """
SELECT id, window_key, species, waterbody, weight_g, bait, first_seen FROM w
"""

TIER_COUNTS = TIERED_CTE + """
SELECT species, window_key, waterbody,
       count(*) FILTER (WHERE tier = 'rare') AS n_rare,
       count(*) FILTER (WHERE tier = 'trophy') AS n_trophy,
       count(*) FILTER (WHERE tier = 'normal') AS n_normal,
       count(*) AS n_total,
       count(*) FILTER (WHERE tier IN ('rare', 'trophy')) AS n_trophy_shown
FROM t GROUP BY species, window_key, waterbody
"""

BAIT_CONSISTENCY = TIERED_CTE + """
, sites AS (SELECT DISTINCT species, window_key, waterbody FROM t)
, b AS (
    SELECT species, window_key, waterbody, bait, count(*) AS n
    FROM t WHERE bait IS NOT NULL AND bait <> '' GROUP BY species, window_key, waterbody, bait
), r AS (
    SELECT *, row_number() OVER (PARTITION BY species, window_key, waterbody ORDER BY n DESC, bait) AS k,
           sum(n) OVER (PARTITION BY species, window_key, waterbody) AS total
    FROM b
)
SELECT s.species, s.window_key, s.waterbody, r.bait AS top_bait,
       CAST(coalesce(round_even(CAST(r.n AS DOUBLE) / r.total * 100.0, 0), 0) AS BIGINT) AS consistency,
       CAST(coalesce(r.total, 0) AS BIGINT) AS n_with_bait
FROM sites s LEFT JOIN r ON r.species = s.species AND r.window_key = s.window_key
                        AND r.waterbody = s.waterbody AND r.k = 1
"""

RATIO_STATS = TIERED_CTE + """
, g AS (
    SELECT species, window_key, waterbody, max(weight_g) AS w_max, min(weight_g) AS w_min,
           sum(weight_g) AS w_sum, count(*) AS n, max(trophy_g) AS tg, max(rare_trophy_g) AS rg
    FROM t GROUP BY GROUPING SETS ((species, window_key, waterbody), (species, window_key))
)
SELECT species, window_key, waterbody,
       CASE WHEN tg <> 0 THEN round_even(CAST(w_max AS DOUBLE) / tg * 10000.0, 0) / 10000.0 END AS trophy_ratio_max,
       CASE WHEN tg <> 0 THEN round_even(CAST(w_min AS DOUBLE) / tg * 10000.0, 0) / 10000.0 END AS trophy_ratio_min,
       CASE WHEN tg <> 0 THEN round_even(CAST(w_sum AS DOUBLE) / (CAST(n AS DOUBLE) * tg) * 10000.0, 0) / 10000.0
            END AS trophy_ratio_avg,
       CASE WHEN rg <> 0 THEN round_even(CAST(w_max AS DOUBLE) / rg * 10000.0, 0) / 10000.0 END AS rare_ratio_max,
       CASE WHEN rg <> 0 THEN round_even(CAST(w_min AS DOUBLE) / rg * 10000.0, 0) / 10000.0 END AS rare_ratio_min,
       CASE WHEN rg <> 0 THEN round_even(CAST(w_sum AS DOUBLE) / (CAST(n AS DOUBLE) * rg) * 10000.0, 0) / 10000.0
            END AS rare_ratio_avg
FROM g
"""

SAMPLE_COVERAGE = TIERED_CTE + """
, s AS (SELECT species, window_key, waterbody, count(*) AS n FROM t GROUP BY species, window_key, waterbody)
, k AS (SELECT * FROM (VALUES ('6h'), ('today')) AS v(window_key))
SELECT k.window_key, count(s.n) AS n_sites, count(*) FILTER (WHERE s.n >= 5) AS n_sites_min,
       CASE WHEN count(s.n) > 0 THEN CAST(count(*) FILTER (WHERE s.n >= 5) AS DOUBLE) / count(s.n) END AS share
FROM k LEFT JOIN s ON s.window_key = k.window_key GROUP BY k.window_key
"""

FAVORITES_APPLY = """
SELECT user_id, species, max(seq) AS added_seq
FROM favorite_changes GROUP BY user_id, species HAVING arg_max(op, seq) = 'add'
"""

TOP_FAVORITES = """
WITH f AS (
    SELECT user_id, species FROM favorite_changes GROUP BY user_id, species HAVING arg_max(op, seq) = 'add'
), c AS (SELECT species, count(*) AS n_favorites FROM f GROUP BY species)
SELECT CAST(row_number() OVER (ORDER BY n_favorites DESC, species) AS INTEGER) AS position, species, n_favorites
FROM c ORDER BY position LIMIT 5
"""

UNKNOWN_SPECIES = """
SELECT species, count(DISTINCT id) AS n_catches, min(first_seen) AS first_seen_min
FROM catches
WHERE species NOT IN (SELECT species FROM species_master WHERE species IS NOT NULL)
GROUP BY species
"""

ARCHIVE_EXPIRED = """
WITH c AS (
    SELECT id, any_value(species) AS species, any_value(bait) AS bait, any_value(weight_g) AS weight_g
    FROM catches WHERE first_seen < TIMESTAMPTZ '2026-06-06 00:00:00+00' GROUP BY id
)
SELECT species, bait, weight_g FROM c WHERE bait IS NOT NULL AND bait <> ''
"""

BAIT_FREQUENCY = """
WITH b AS (
    SELECT species, bait, count(*) AS n FROM bait_archive
    WHERE species IS NOT NULL AND bait IS NOT NULL AND bait <> '' GROUP BY species, bait
)
SELECT species, bait, n, sum(n) OVER (PARTITION BY species) AS species_total,
       CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY species) AS share,
       CAST(row_number() OVER (PARTITION BY species ORDER BY n DESC, bait) AS INTEGER) AS rank
FROM b
"""

WEEK_REPORTS_CTE = """
WITH r AS (
    SELECT id, any_value(user_id) AS user_id, any_value(species) AS species, any_value(labeled_at) AS labeled_at
    FROM reports
    WHERE labeled_at >= TIMESTAMPTZ '2026-06-07 19:00:00+00' AND labeled_at <= TIMESTAMPTZ '2026-06-13 00:00:00+00'
    GROUP BY id
), u AS (
    SELECT id, any_value(username) AS username, any_value(nickname) AS nickname,
           any_value(leaderboard_visible) AS leaderboard_visible
    FROM users GROUP BY id
)
"""

USER_ACTIVITY = WEEK_REPORTS_CTE + """
SELECT u.id AS user_id, count(r.id) AS n_reports FROM u LEFT JOIN r ON r.user_id = u.id GROUP BY u.id
"""

TOP_REPORTED = WEEK_REPORTS_CTE + """
, c AS (
    SELECT r.species, count(*) AS n_reports FROM r JOIN u ON u.id = r.user_id
    WHERE u.username <> 'admin' GROUP BY r.species
)
SELECT CAST(row_number() OVER (ORDER BY n_reports DESC, species) AS INTEGER) AS position, species, n_reports
FROM c ORDER BY position LIMIT 5
"""

WEEKLY_LEADERBOARD = WEEK_REPORTS_CTE + """
, c AS (
    SELECT u.id AS user_id, u.nickname, count(*) AS n_reports, max(r.labeled_at) AS last_at
    FROM r JOIN u ON u.id = r.user_id
    WHERE coalesce(u.leaderboard_visible, true) AND u.nickname IS NOT NULL AND u.nickname <> ''
      AND u.username <> 'admin'
    GROUP BY u.id, u.nickname
)
SELECT CAST(row_number() OVER (ORDER BY n_reports DESC, last_at, nickname, user_id) AS INTEGER) AS position,
       user_id, nickname, n_reports, last_at, user_id = 1 AS is_viewer
FROM c ORDER BY position LIMIT 10
"""

LABEL_RENAME = """
WITH r AS (SELECT id, any_value(label) AS label FROM reports GROUP BY id)
SELECT id, CASE WHEN label IN ('unknown', 'possible') THEN 'explore' ELSE label END AS label,
       coalesce(label IN ('unknown', 'possible'), false) AS changed,
       count(*) FILTER (WHERE label IN ('unknown', 'possible')) OVER () AS n_changed
FROM r
"""

HABITAT_SEED = """
WITH o AS (SELECT DISTINCT species, waterbody FROM catches),
     m AS (SELECT DISTINCT species, waterbody FROM species_waterbodies)
SELECT coalesce(o.species, m.species) AS species, coalesce(o.waterbody, m.waterbody) AS waterbody,
       o.species IS NOT NULL AS observed, m.species IS NOT NULL AS mapped
FROM o FULL OUTER JOIN m ON o.species = m.species AND o.waterbody = m.waterbody
"""

CATALOG_SEARCH = """
SELECT CAST(row_number() OVER (ORDER BY species) AS INTEGER) AS position, species, trophy_g, rare_trophy_g
FROM species_master WHERE contains(species, 'Carp')
"""

TRAINING_PROFILE = """
WITH r AS (
    SELECT id, any_value(window_key) AS window_key, any_value(species) AS species,
           CASE WHEN any_value(label) IN ('unknown', 'possible') THEN 'explore' ELSE any_value(label) END AS label
    FROM reports GROUP BY id
), t AS (SELECT * FROM r WHERE window_key <> '3d' AND label IN ('inactive', 'explore', 'active', 'strong'))
SELECT count(*) AS n_rows, count(DISTINCT species) AS n_species,
       count(*) FILTER (WHERE label = 'inactive') AS n_inactive,
       count(*) FILTER (WHERE label = 'explore') AS n_explore,
       count(*) FILTER (WHERE label = 'active') AS n_active,
       count(*) FILTER (WHERE label = 'strong') AS n_strong
FROM t
"""
