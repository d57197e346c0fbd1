"""Licence statements in documents, by phrases and by similarity to known notices.

Notices are found by an exact set-similarity join: a paragraph matches a template when it
contains at least ``PERCENT`` of the template's distinct words. A template's words are
ordered from rare to common in the whole corpus. A matching paragraph must hold one of the
first few (prefix filter), be long enough (length filter), and have enough words of the
templates left from its first shared word on, in the same order (positional filter).
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bitecast.llm.tables import read
from bitecast.llm.words import blocks

PERCENT = 90
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
#: Wording of common grants and notices, by label. Two that differ in fewer words than the threshold allows, such as
#: the headers of two versions of a licence, would each match the other's text; only one of such wordings belongs here.
TEMPLATES = {
    "apache-2.0": "Licensed under the Apache License, Version 2.0",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
           "that the following conditions are met",
    "bsl-1.0": "Distributed under the Boost Software License, Version 1.0",
    "cc-by-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "cc-by-nc-4.0": "Licensed under CC BY-NC 4.0",
    "gpl-3.0": "This work is licensed under the GNU General Public License, version 3",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
           "hereby granted",
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
           "associated documentation files, to deal in the Software without restriction",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "unlicense": "This is free and unencumbered software released into the public domain",
    "zlib": "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be "
            "held liable for any damages arising from the use of this software",
}
_LETTERS = np.ones(256, bool)  # ASCII letters, digits, and everything beyond ASCII
_LETTERS[:128] = [chr(c).isalnum() for c in range(128)]
_BREAK = re.compile(rb"\n[ \t\r\x0B\f]*\n")


def _words(text: str) -> np.ndarray:
    return next(blocks(pa.array([text]), lower=True, letters=_LETTERS))[1].hashes()


def _vocabulary(templates: dict[str, str]) -> np.ndarray:
    return np.unique(np.concatenate([_words(text) for text in templates.values()]))


def _place(words: np.ndarray, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of words of the vocabulary, and which word each is."""
    at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
    places = np.flatnonzero(vocabulary[at] == words)
    return places, at[places]


def word_frequencies(docs: DataFrame, templates: dict[str, str] = TEMPLATES) -> np.ndarray:
    """How often each word of the templates occurs in all texts, in the order of their hashes."""
    vocabulary = _vocabulary(templates)

    def run(batches):
        counts = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for _, words in blocks(batch.column(0), lower=True, letters=_LETTERS):
                counts += np.bincount(_place(words.hashes(), vocabulary)[1], minlength=len(vocabulary))
        yield pa.record_batch([pa.array(np.arange(len(vocabulary))), pa.array(counts)], ["word", "n"])

    found = docs.select(F.col("text").cast("string")).mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n"))
    counts = np.zeros(len(vocabulary), np.int64)
    for word, n in found.collect():  # one row per word of the templates
        counts[word] = n
    return counts


def _phrases(word: np.ndarray, first: np.ndarray) -> list[tuple[int, int, str]]:
    """``(text, word position, label)`` of all places of the phrases."""
    found = []
    for phrase, label in PHRASES.items():
        parts = _words(phrase)
        at = np.flatnonzero(word[:len(word) - len(parts) + 1] == parts[0]) if len(word) >= len(parts) else []
        for start in at:
            text = int(np.searchsorted(first, start, "right")) - 1
            if start + len(parts) <= first[text + 1] and (word[start:start + len(parts)] == parts).all():
                found.append((text, int(start - first[text]), label))
    return found


def scanned(docs: DataFrame, templates: dict[str, str] = TEMPLATES, percent: int = PERCENT) -> DataFrame:
    """Find licence statements in every text.

    Returns per row ``doc_id, n_words, n_base`` (places of phrases), ``first_word`` and
    ``last_word`` (smallest and largest start of these places, else null), ``base_labels``
    (of phrases), ``labels`` (of phrases and notices) and ``score``: 1 with a phrase, else
    the best share of a matching notice, else 0. Words are runs of ASCII letters and digits
    and of other characters beyond ASCII. A null text counts as empty; rows are scanned one
    by one. Paragraphs end at blank lines.
    """
    vocabulary, counts = _vocabulary(templates), word_frequencies(docs, templates)
    rank = np.argsort(np.argsort(counts, kind="stable"))
    notices = []
    for label, text in templates.items():
        members = np.sort(rank[np.unique(np.searchsorted(vocabulary, _words(text)))])
        notices.append((label, members, -(-percent * len(members) // 100)))

    def join(words, word) -> list[tuple[int, str, float]]:
        """``(text, label, share)`` of paragraphs that match a notice."""
        places, which = _place(word, vocabulary)
        breaks = np.array([m.end() for m in _BREAK.finditer(words.data.tobytes())], np.int64)
        edges = np.unique(np.concatenate((words.offsets, breaks)))
        block = np.searchsorted(edges, words.starts[places], "right")
        length = np.diff(np.searchsorted(words.starts, edges), append=0)
        # Each paragraph's words of the vocabulary, from rare to common, and how many come from there on.
        block, which = np.divmod(np.unique(block * len(vocabulary) + rank[which]), len(vocabulary))
        left = np.searchsorted(block, block, "right") - np.arange(len(block))
        found = []
        for label, members, need in notices:
            order = np.full(len(vocabulary), -1)
            order[members] = np.arange(len(members))
            position = order[which]
            prefix = np.flatnonzero((position >= 0) & (position <= len(members) - need))
            candidates, first = np.unique(block[prefix], return_index=True)
            first = prefix[first]
            reach = np.minimum(len(members) - position[first], left[first])
            candidates = candidates[(length[candidates - 1] >= need) & (reach >= need)]
            shared = np.bincount(np.searchsorted(candidates, block[(position >= 0) & np.isin(block, candidates)]),
                                 minlength=len(candidates))
            for k in np.flatnonzero(shared >= need):
                text = int(np.searchsorted(words.offsets, edges[candidates[k] - 1], "right")) - 1
                found.append((text, label, float(shared[k] / len(members))))
        return found

    def run(batches):
        for batch in batches:
            for row, words in blocks(batch.column(1), lower=True, letters=_LETTERS):
                word, n = words.hashes(), np.diff(words.first)
                base: dict[int, list] = {}
                notes: dict[int, list] = {}
                for text, start, label in _phrases(word, words.first):
                    base.setdefault(text, []).append((start, label))
                for text, label, share in join(words, word):
                    notes.setdefault(text, []).append((label, share))
                rows = []
                for i in range(len(n)):
                    own, more = base.get(i, []), notes.get(i, [])
                    labels = {label for _, label in own}
                    rows.append((len(own), min(own)[0] if own else None, max(own)[0] if own else None,
                                 ",".join(sorted(labels)), ",".join(sorted(labels | {label for label, _ in more})),
                                 1.0 if own else max((share for _, share in more), default=0.0)))
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.float64())
                yield pa.record_batch([batch.column(0)[row:row + len(n)], pa.array(n, pa.int64()),
                                       *(pa.array(c, t) for c, t in zip(zip(*rows), kinds))],
                                      ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels",
                                       "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
             "labels string, score double")


def license_statements(spark, data_dir: str) -> DataFrame:
    """Licence statements of all documents."""
    return scanned(read(spark, data_dir, "documents"))
