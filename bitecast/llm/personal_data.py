"""Personal data in documents: fixed patterns, and a trained character tagger beyond them.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers. A
bidirectional LSTM with a CRF, trained on windows around such spans and around quoted
secrets, adds spellings that the patterns miss. It reads windows; each character takes its
tag from the window in which it lies closest to the middle.

Every digit, every @ and every long word lies well inside a window. Text without them can
hold no span that passes the checks: addresses have an @, IP addresses, cards and phone
numbers have digits, and a secret is a long word, quoted or not.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bitecast.llm.tables import read, shared
from bitecast.llm.tagger import Tagger

KINDS = ("email", "ip", "card", "phone", "secret")
WINDOW, STRIDE, MARGIN = 64, 32, 12
TRAINING_DOCS = 1500  # bound on the documents whose windows train the tagger
DOC_WINDOWS = 6  # and on the windows taken from each
LETTER_COPIES = 6  # made of each window with a secret

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SECRET = re.compile(r"(?i)\b(?:token|secret|password|api[_-]?key)\s*[:=]\s*[\"']([^\s\"']{12,200})[\"']")
_WORD = re.compile(r"[^\s\"']{12,}")
_DIGIT = re.compile("[0-9]")


def luhn(number: str) -> bool:
    """Whether the digits pass the checksum of payment cards."""
    digits = [int(c) for c in number if "0" <= c <= "9"]
    return sum(digits[-1::-2]) % 10 == -sum(sum(divmod(2 * d, 10)) for d in digits[-2::-2]) % 10


def valid(kind: str, found: str) -> bool:
    """The checks that a span of each kind has to pass."""
    digits = sum("0" <= c <= "9" for c in found)
    if kind == "ip":
        parts = found.split(".")
        return len(parts) == 4 and all(p.isascii() and p.isdigit() and len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256
                                       for p in parts)
    if kind == "card":
        return 13 <= digits <= 19 and luhn(found)
    if kind == "phone":
        return 9 <= digits <= 15
    return kind == "email" or _WORD.fullmatch(found) is not None


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses, found from each @ outwards, so that long words cost no search."""
    low, at = 0, text.find("@")
    while at >= 0:
        name = text[low:at]
        start = low + len(name.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        low = domain.end() if domain else at + 1
        at = text.find("@", low)


def pattern_spans(text: str, checked: bool = True) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of the fixed patterns, by kind and start.

    ``checked`` drops those that fail the checks of their kind.
    """
    spans = [("email", *span) for span in _emails(text)]
    if _DIGIT.search(text):
        for kind, pattern in (("ip", _IP), ("card", _CARD), ("phone", _PHONE)):
            spans += [(kind, *m.span()) for m in pattern.finditer(text) if not checked or valid(kind, m[0])]
    return spans


def _held(text: str, letters: np.ndarray) -> np.ndarray:
    """Places of every digit, @ and long word."""
    held = (letters >= 48) & (letters <= 57) | (letters == 64)
    for m in _WORD.finditer(text):
        held[m.start():m.end()] = True
    return np.flatnonzero(held)


def _windows(text: str, letters: np.ndarray) -> np.ndarray:
    """Starts of windows that hold all those places, each with what stands before it and some text after it."""
    places, starts, at = _held(text, letters), [], 0
    while at < len(places):
        starts.append(max(int(places[at]) - WINDOW // 2, 0))
        at = np.searchsorted(places, starts[-1] + WINDOW - MARGIN)
    return np.array(starts, np.int64)


def _letters(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _cut(letters: np.ndarray, starts: np.ndarray) -> np.ndarray:
    padded = np.concatenate((letters, np.full(WINDOW, 10, np.uint32)))
    return np.minimum(padded[starts[:, None] + np.arange(WINDOW)], 128).astype(np.uint8)


def labelled_windows(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Windows of a text with the tags of known spans: 0 outside, then begin and inside by kind."""
    letters = _letters(text)
    tags = np.zeros(len(letters) + WINDOW, np.uint8)
    spans = [s for s in pattern_spans(text, checked=False)
             if s[0] != "card" or 13 <= sum(c.isdigit() for c in text[s[1]:s[2]]) <= 19]
    spans += [("secret", *m.span(1)) for m in _SECRET.finditer(text)]
    for kind, start, end in sorted(spans, key=lambda s: s[2] - s[1]):  # longer spans win
        tags[start:end] = 2 * KINDS.index(kind) + 2
        tags[start] -= 1
    blocks = _held(text, letters) // STRIDE
    starts = np.unique(np.clip(np.concatenate((blocks, blocks - 1)), 0, None)) * STRIDE  # spans lie anywhere in them
    return _cut(letters, starts), tags[starts[:, None] + np.arange(WINDOW)]


def _letters_only(windows: np.ndarray, tags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Copies of the windows that hold a secret, with random letters in its place.

    Texts show few such secrets. In every second copy letters of the text's plain words stand
    in its place and before it, and it is not tagged: a long word is no secret unless its name says so.
    """
    plain = windows[~(tags > 0).any(1)].ravel()
    plain = plain[(plain >= 97) & (plain < 123)]
    inside = tags > 2 * KINDS.index("secret")
    rows = np.repeat(np.flatnonzero(inside.any(1)), LETTER_COPIES)
    windows, tags, inside = windows[rows].copy(), tags[rows].copy(), inside[rows]
    random = np.random.default_rng(int(windows.sum()))
    lower = random.integers(97, 123, windows.shape)
    mixed = lower - 32 * random.integers(0, 2, windows.shape)
    turn = np.arange(len(rows))[:, None]
    words = np.resize(plain, windows.shape) if len(plain) > WINDOW else lower
    opens = tags == 2 * KINDS.index("secret") + 1
    first = np.where(opens.any(1), opens.argmax(1), 0)[:, None]
    unnamed = (turn % 2 == 0) & (first > 12)
    before = (np.arange(WINDOW) < first) & (windows >= 97) & (windows < 123)
    windows = np.where(inside, np.where(turn % 4 == 1, mixed, lower), windows)
    return np.where(unnamed & (inside | before), words, windows).astype(np.uint8), np.where(unnamed & inside, 0, tags).astype(np.uint8)


def train(docs: DataFrame, max_docs: int = TRAINING_DOCS) -> Tagger | None:
    """Fit the tagger on windows of at most ``max_docs`` documents, chosen by the hash of their id.

    None if they hold no labelled span.
    """
    def run(batches):
        for batch in batches:
            for text in batch.column(0).to_pylist():
                windows, tags = labelled_windows(text)
                if len(windows):
                    order = np.argsort(~(tags > 0).any(1), kind="stable")[:DOC_WINDOWS]
                    windows, tags = windows[order], tags[order]
                    both = [np.concatenate(x).tobytes() for x in zip((windows, tags), _letters_only(windows, tags))]
                    yield pa.record_batch([pa.array([x], pa.binary()) for x in both], ["windows", "tags"])

    likely = docs.where(F.col("text").rlike("[0-9]{3}") | F.col("text").rlike(_SECRET.pattern))
    chosen = likely.select("doc_id").where("doc_id IS NOT NULL").orderBy(F.xxhash64("doc_id")).limit(max_docs).distinct()
    rows = (docs.join(F.broadcast(chosen), "doc_id").select(F.col("text").cast("string"))  # max_docs bounds the broadcast
            .where("text IS NOT NULL").mapInArrow(run, "windows binary, tags binary").toArrow())
    windows, tags = (np.frombuffer(b"".join(sorted_), np.uint8).reshape(-1, WINDOW)
                     for sorted_ in zip(*sorted(zip(rows["windows"].to_pylist(), rows["tags"].to_pylist())))) \
        if rows.num_rows else (np.zeros((0, WINDOW), np.uint8),) * 2
    return Tagger(2 * len(KINDS) + 1).fit(windows.astype(np.int64), tags.astype(np.int64)) if (tags > 0).any() else None


def tagged_spans(texts: list[str], tagger: Tagger) -> list[list[tuple[str, int, int]]]:
    """Spans that the tagger finds in each text, reconciled over its windows."""
    letters = [_letters(t) for t in texts]
    starts = [_windows(t, x) for t, x in zip(texts, letters)]
    cut = [_cut(x, s) for x, s in zip(letters, starts) if len(s)]
    if not cut:
        return [[] for _ in texts]
    cut = np.concatenate(cut)
    tags = np.concatenate([tagger.decode(cut[i:i + 512].astype(np.int64)) for i in range(0, len(cut), 512)])
    out, row = [], 0
    middle = np.abs(np.arange(WINDOW) - (WINDOW - 1) / 2)
    for text, own, begin in zip(texts, letters, starts):
        spans = []
        if len(begin):
            place = (begin[:, None] + np.arange(WINDOW)).ravel()
            order = np.lexsort((np.tile(middle, len(begin)), place))
            place, found = place[order], tags[row:row + len(begin)].ravel()[order]
            first = np.concatenate(([True], place[1:] != place[:-1])) & (place < len(own))
            place, found = place[first], found[first]
            row += len(begin)
            kind = np.where(found > 0, (found - 1) // 2, -1)
            opens = (kind >= 0) & np.concatenate(([True], (kind[1:] != kind[:-1]) | (place[1:] != place[:-1] + 1)
                                                  | (found[1:] % 2 == 1)))
            edges = np.flatnonzero(opens | (kind < 0) | np.concatenate(([True], place[1:] != place[:-1] + 1)))
            for a, b in zip(edges, np.append(edges[1:], len(place))):
                if opens[a]:
                    spans.append((KINDS[kind[a]], int(place[a]), int(place[b - 1]) + 1))
        out.append(spans)
    return out


def all_spans(texts: list[str], tagger: Tagger | None) -> list[tuple[list, list]]:
    """For each text its pattern spans, and those together with what the tagger adds.

    An added span passes the checks of its kind and overlaps no other span.
    """
    base = [pattern_spans(t) for t in texts]
    added = tagged_spans(texts, tagger) if tagger else [[] for _ in texts]
    out = []
    for text, own, more in zip(texts, base, added):
        spans = list(own)
        for kind, start, end in more:
            if (valid(kind, text[start:end]) and (kind != "email" or "@" in text[start:end])
                    and (kind in ("email", "secret") or _DIGIT.search(text, start, end))
                    and all(end <= a or b <= start for _, a, b in spans)):
                spans.append((kind, start, end))
        out.append((own, sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))))
    return out


def _slices(batch: pa.RecordBatch, column: int) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """A few texts at a time, null ones as empty."""
    for row in range(0, batch.num_rows, 256):
        part = batch.slice(row, 256)
        yield part, [t or "" for t in part.column(column).to_pylist()]


def found_spans(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """Spans of every document: ``doc_id, base, spans``, each a list of kind, start and end.

    Positions count code points, the end is exclusive. ``base`` has the pattern spans alone.
    A null text counts as empty; rows are read one by one.
    """
    model = shared(docs.sparkSession, tagger)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches):
        tagger = pickle.loads(model.value)
        for batch in batches:
            for part, texts in _slices(batch, 1):
                both = all_spans(texts, tagger)
                columns = [pa.array([[dict(zip(("kind", "start", "end"), s)) for s in pair[k]] for pair in both], kind)
                           for k in (0, 1)]
                yield pa.record_batch([part.column(0), *columns], ["doc_id", "base", "spans"])

    spans = "array<struct<kind:string,start:long,end:long>>"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, f"doc_id long, base {spans}, spans {spans}")


def masked(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """``docs`` with every span of ``text`` replaced by its kind in angle brackets.

    Other columns stay, but ``n_chars``, if there is one, follows the new text. Of spans
    that overlap, the first is replaced, and the rest of the others with it.
    """
    model = shared(docs.sparkSession, tagger)
    column = docs.columns.index("text")

    def run(batches):
        tagger = pickle.loads(model.value)
        for batch in batches:
            for part, texts in _slices(batch, column):
                clean = []
                for text, old, (_, spans) in zip(texts, part.column(column).to_pylist(), all_spans(texts, tagger)):
                    pieces, at = [], 0
                    for kind, start, end in sorted(spans, key=lambda s: s[1:]):
                        if start >= at:
                            pieces += [text[at:start], f"<{kind}>"]
                        at = max(at, end)
                    clean.append("".join([*pieces, text[at:]]) if spans else old)
                yield part.set_column(column, part.schema.field(column), pa.array(clean, part.schema.field(column).type))

    out = docs.mapInArrow(run, docs.schema)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def personal_data(spark, data_dir: str) -> DataFrame:
    """Personal data of all documents: counts and a digest of the patterns, and all spans."""
    docs = read(spark, data_dir, "documents")
    found = found_spans(docs, train(docs))

    def joined(column: str):
        return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS[:4]), F.sha2(joined("base"), 256).alias("base_sha256"), joined("spans").alias("spans"))
