import hashlib
import random
import re

import numpy as np
import pytest

from bitecast.llm import personal_data
from bitecast.llm.personal_data import found_spans, luhn, masked, pattern_spans, train
from bitecast.llm.tagger import Tagger

from helpers import documents

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain(text):
    """The patterns as they read, without any short cut."""
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "ip" and max(int(p) for p in m[0].split(".")) > 255 or kind == "card" and not (
                    13 <= len(digits) <= 19 and luhn(digits)) or kind == "phone" and not 9 <= len(digits) <= 15):
                continue
            out.append((kind, *m.span()))
    return out


def test_patterns_equal_plain_search():
    rng = random.Random(8)
    pieces = ["a@b.c", "@", ".", "x", "_", "+1", "1", "23", "4111111111111111", "4111 1111-1111 1111", " ", "-", "255", "0256",
              "1.2.3.4", "(", ")", "+1 (017) 555-7713", "é", "\n", "a.b@c-d.e9", "%", "..", "10.0.0.1"]
    for _ in range(4000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 14)))
        assert pattern_spans(text) == plain(text), text
    assert luhn("4111111111111111") and not luhn("4111111111111112")


class Words:
    """Tags every word as a secret."""

    def decode(self, windows):
        return np.where(windows == ord(" "), 0, 2 * personal_data.KINDS.index("secret") + 2)


def test_every_long_word_and_at_is_read():
    rng = random.Random(6)
    texts = ["password: abcdefghijklmnopqrst"]  # made up for the test
    texts += [" ".join("é" * rng.choice([1, 5, 12, 14, 90]) for _ in range(rng.randint(1, 60))) for _ in range(200)]
    for text, (_, spans) in zip(texts, personal_data.all_spans(texts, Words())):
        assert spans == [("secret", *m.span()) for m in re.finditer(r"\S{12,}", text)], text
    text = "é " * 50 + "jörg@müller" + " é" * 50  # made up for the test
    letters = personal_data._letters(text)
    assert any(s <= 100 and 111 <= s + personal_data.WINDOW for s in personal_data._windows(text, letters))


def test_single_precision_scores_match():
    rng = np.random.default_rng(2)
    tagger, windows = Tagger(5), rng.integers(0, 140, (30, 20))
    assert np.allclose(tagger._scores(windows), tagger._forward(windows)[0], atol=1e-4)


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    tagger = Tagger(3, hidden=3)
    windows, tags = rng.integers(60, 64, (2, 5)), rng.integers(0, 3, (2, 5))
    _, grad = tagger.gradients(windows, tags)
    for name, values in tagger.weights.items():
        for at in rng.permutation(np.argwhere(np.abs(grad[name]) > 1e-6))[:6]:
            at = tuple(at)
            old = values[at]
            values[at] = old + 1e-5
            more = tagger.gradients(windows, tags)[0]
            values[at] = old - 1e-5
            less = tagger.gradients(windows, tags)[0]
            values[at] = old
            assert grad[name][at] == pytest.approx((more - less) / 2e-5, rel=1e-3, abs=1e-6)


@pytest.fixture(scope="module")
def trained(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    return train(docs.where("doc_id % 2 = 0"), max_docs=400), docs.where("doc_id % 2 = 1")


def test_held_out_secrets(trained):
    tagger, docs = trained
    texts = [r.text for r in docs.where("text LIKE '%token = %'").limit(60).collect()]
    found = 0
    for text, (base, spans) in zip(texts, personal_data.all_spans(texts, tagger)):
        assert set(base) <= set(spans)
        m = re.search(r'token = "([^"]+)"', text)
        found += any(k == "secret" and min(e, m.end(1)) - max(s, m.start(1)) > 0.8 * len(m[1]) for k, s, e in spans)
    assert found >= 0.8 * len(texts)


def test_held_out_secrets_of_letters_only(trained):
    tagger, docs = trained
    rng = random.Random(4)
    found = total = 0
    for r in docs.where("text LIKE '%token = %'").limit(60).collect():
        m = re.search(r'token = "([^"]+)"', r.text)
        secret = re.sub("[0-9]", lambda _: rng.choice("abcdefghijklmnopqrstuvwxyz"), m[1])  # made up for the test
        text = re.sub("[0-9]", "x", r.text[:m.start(1)]) + secret + re.sub("[0-9]", "x", r.text[m.end(1):])
        (_, spans), = personal_data.all_spans([text], tagger)
        found += any(k == "secret" and min(e, m.end(1)) - max(s, m.start(1)) > 0.8 * len(m[1]) for k, s, e in spans)
        total += 1
    assert total and found >= 0.8 * total


def test_long_quoted_words_stay(trained):
    tagger, docs = trained
    words = ["application/json", "organisation", "getElementById", "international", "user.settings.theme", "Content-Disposition"]
    texts = [f'{r.text[:100]} {name} = "{word}" {r.text[100:200]}' for r, name, word in zip(
        docs.where("NOT text RLIKE '[0-9@]'").limit(60).collect(), ["title", "kind", "format", "element", "label"] * 12, words * 10)]
    assert sum(spans != [] for _, spans in personal_data.all_spans(texts, tagger)) <= 0.1 * len(texts)


def test_clean_documents_stay(trained):
    tagger, docs = trained
    texts = [r.text for r in docs.where("NOT text RLIKE '[0-9@]'").limit(50).collect()]
    assert all(spans == [] for _, spans in personal_data.all_spans(texts, tagger))


def test_odd_rows_and_masking(spark):
    # Made-up addresses and numbers.
    docs = documents(spark, [(1, None), (1, ""), (None, "x@y.zz"), (2, "😀 call +49 (030) 123-4567 or a.b@c.de"), (3, "no")])
    assert train(docs.where("doc_id = 3")) is None
    got = sorted((r.doc_id or 0, [tuple(s) for s in r.spans]) for r in found_spans(docs, None).collect())
    assert got == [(0, [("email", 0, 6)]), (1, []), (1, []), (2, [("email", 29, 37), ("phone", 7, 25)]), (3, [])]
    clean = masked(docs, None)
    assert clean.columns == docs.columns
    texts = {r.doc_id: (r.text, r.n_chars) for r in clean.where("doc_id > 1").collect()}
    assert texts == {2: ("😀 call <phone> or <email>", 25), 3: ("no", 2)}
    assert found_spans(docs.limit(0), None).collect() == []


def test_query_columns(spark, tmp_path):
    # Made-up addresses.
    documents(spark, ["a@b.cc and 1.2.3.4 and c@d.ee", None]).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in personal_data.personal_data(spark, str(tmp_path)).collect()}
    assert tuple(got[0])[:5] == (0, 2, 1, 0, 0) and tuple(got[1])[:5] == (1, 0, 0, 0, 0)
    base = "email:0:6,email:23:29,ip:11:18"
    assert got[0].base_sha256 == hashlib.sha256(base.encode()).hexdigest() and got[0].spans == base
    assert got[1].spans == "" and got[1].base_sha256 == hashlib.sha256(b"").hexdigest()
