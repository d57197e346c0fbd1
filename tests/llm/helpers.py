"""Small shared pieces of the corpus operators' tests."""

import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower_ascii(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def documents(spark, texts, first_id=0):
    """A documents table from texts, or from (id, text) pairs."""
    rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts, first_id)]
    rows = [(i, t, "en", "made-up", len(t or "")) for i, t in rows]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
