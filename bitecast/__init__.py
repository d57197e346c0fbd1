"""bitecast: activity analytics for weekly record boards on Spark.

Repeated snapshots of a game's weekly top-5 record boards are turned into
catches, graded against per-species weight thresholds, aggregated per species
and waterbody over rolling windows, scored with an ordinal forest, and served
as rankings, drill-downs and leaderboards.  Human activity reports are frozen
with point-in-time features and used to train and evaluate models.

Every operator is a ``DataFrame -> DataFrame`` function; jobs in
:mod:`bitecast.plans` wire them to stored tables.
"""

__all__ = ["config"]
