"""Bait families: one key for the same bait in any size and any rig order.

A bait name is made of words and numbers. One number is a size and goes. Of several, the
last one names the colour or series and stays; the others are sizes. A size letter before a
hyphen ("m-017") counts as a number, and a model number ("№3") as a word.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SIZE_LETTER = r"(?<![\p{L}\p{N}])(?:xl|[sml])-(?=[0-9])"
_NUMBER = r"(?<![№0-9.,/])[0-9]+(?:[.,/][0-9]+)*"
# A number with the one or two letters of a size code or unit around it.
_CODE = rf"(?:(?<!\p{{L}})[a-z]{{1,2}})?{_NUMBER}(?:[a-z]{{1,2}}(?!\p{{L}}))?"


def _part_family(part: Column) -> Column:
    """Family of one bait of a rig, given in lower case."""
    name = F.regexp_replace(part, _SIZE_LETTER, "0-")
    numbers = F.regexp_extract_all(name, F.lit(_NUMBER), F.lit(0))
    words = F.trim(F.regexp_replace(F.regexp_replace(name, _CODE, " "), r"[#\s-]+", " "))
    series = F.when(F.size(numbers) > 1, F.element_at(numbers, -1))
    return F.when(words == "", part).otherwise(F.concat_ws(" ", words, series))


def bait_family(col: str = "bait") -> Column:
    """Size-free, order-free family key of the raw bait column ``col``; NULL and '' pass through."""
    bait = F.col(col)
    parts = F.filter(F.transform(F.split(F.lower(bait), ";"), F.trim), lambda part: part != "")
    return F.when(bait.isNull() | (bait == ""), bait).otherwise(
        F.array_join(F.array_sort(F.transform(parts, _part_family)), "; "))
