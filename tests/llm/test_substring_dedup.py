import hashlib
import random

from bitecast.llm.substring_dedup import remove_repeats, repeated_passages

from helpers import WORD, documents


def brute_force(rows, size):
    first = {}
    for i, text in rows:
        words = WORD.findall(text or "")
        for k in range(len(words) - size + 1):
            run = tuple(words[k:k + size])
            first[run] = min(i, first.get(run, i))
    out = []
    for i, text in rows:
        words = WORD.findall(text or "")
        gone = {j for k in range(len(words) - size + 1) if first[tuple(words[k:k + size])] < i for j in range(k, k + size)}
        out.append((i, len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone)))
    return sorted(out)


def made_up_texts():
    """Random texts that share passages of many lengths, exact copies and odd rows."""
    rng = random.Random(11)
    vocabulary = [f"w{i}" for i in range(500)] + ["é", "日本", "A", "a"]
    passages = [rng.choices(vocabulary, k=k) for k in (3, 4, 5, 6, 9, 30)]
    texts = [None, "", " \n\t", "a b c", "a b c", "x " * 40, "x " * 12]
    for _ in range(80):
        words = []
        for _ in range(rng.randint(1, 6)):
            words += rng.choice(passages) if rng.random() < 0.6 else rng.choices(vocabulary, k=rng.randint(1, 9))
        texts.append(rng.choice([" ", "\n", " \t "]).join(words))
    return texts + texts[20:30]


def test_equals_brute_force(spark):
    texts = made_up_texts()
    docs = documents(spark, texts).repartition(5)
    got = remove_repeats(docs, size=5).collect()
    rows = [(r.doc_id, r.n_words, sum(s.end - s.start for s in r.removed), r.text) for r in got]
    assert sorted(rows) == brute_force(list(enumerate(texts)), 5)
    for r in got:  # maximal: removed intervals neither overlap nor touch
        assert all(a.end < b.start for a, b in zip(r.removed, r.removed[1:]))


def test_odd_rows(spark):
    text = "one two three four five six"
    docs = documents(spark, [(None, text), (2, text), (2, text), (4, text), (1, None)])
    got = sorted(((r.doc_id or 0, r.text) for r in remove_repeats(docs, size=5).collect()))
    assert got == [(0, text), (1, ""), (2, text), (2, text), (4, "")]
    assert remove_repeats(docs.limit(0)).collect() == []


def test_query_columns(spark, tmp_path):
    passage = " ".join(f"p{i}" for i in range(20))
    documents(spark, [passage, "kept " + passage]).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in repeated_passages(spark, str(tmp_path)).collect()}
    assert (got[1].n_words, got[1].n_removed) == (21, 20)
    assert got[1].kept_sha256 == hashlib.sha256(b"kept").hexdigest()
