"""Display columns: weight text and Korean-time stamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bitecast.config import SETTINGS


def weight_text(weight_g: Column) -> Column:
    """'25.815 kg' from 1,000 g up (shortest decimal form, at least one decimal), else '265 g'."""
    kg = weight_g.cast("double") / F.lit(1000.0)
    return (
        F.when(weight_g.isNull(), F.lit(None).cast("string"))
        .when(weight_g >= 1000, F.concat(kg.cast("string"), F.lit(" kg")))
        .otherwise(F.concat(weight_g.cast("long").cast("string"), F.lit(" g")))
    )


def kst(ts: Column) -> Column:
    """Shift a UTC timestamp to display time (UTC+9)."""
    return ts + F.expr(f"INTERVAL {SETTINGS.display_offset_hours} HOURS")


def kst_short(ts: Column) -> Column:
    """Display time as 'MM-dd HH:mm'; a missing time gives ''."""
    return F.coalesce(F.date_format(kst(ts), "MM-dd HH:mm"), F.lit(""))


def kst_long(ts: Column) -> Column:
    """Display time as 'yyyy-MM-dd HH:mm:ss'; a missing time gives ''."""
    return F.coalesce(F.date_format(kst(ts), "yyyy-MM-dd HH:mm:ss"), F.lit(""))
