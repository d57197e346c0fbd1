import hashlib
import random
import zlib

import pytest

from bitecast.llm import manifest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climbed(hashes):
    """The root over some digests, and for each of them its siblings with their side, bottom up."""
    ways = [[] for _ in hashes]
    level = [(h, [i]) for i, h in enumerate(hashes)]
    while len(level) > 1:
        runs = [level[i:i + 3] for i in range(0, len(level), 3)]
        for run in runs:
            for k, (_, below) in enumerate(run):
                for i in below:
                    ways[i].append(([h for h, _ in run[:k]], [h for h, _ in run[k + 1:]]))
        level = [(digest(*(h for h, _ in run)), [i for _, below in run for i in below]) for run in runs]
    return level[0][0], ways


def brute(rows):
    """rows: (doc_id, source, lang, n_chars, text)"""
    sources = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        sources.setdefault(row[1], []).append(row)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: climbed([leaf(r) for r in sources[s]]) for s in names}
    root, tops = climbed([trees[s][0] for s in names])
    out = []
    for s, top in zip(names, tops):
        for row, way in zip(sources[s], trees[s][1]):
            now = row
            if row[0] is not None and zlib.crc32(str(row[0]).encode()) % 2 == 0 and row[4] is not None:
                now = (*row[:4], row[4].replace("\n", ""))
            h, proof = leaf(now), ""
            for left, right in way + top:
                h, proof = digest(*left, h, *right), proof + "".join(left + right)
            out.append((row[0], leaf(row), trees[s][0], root, digest(proof), h, h == root))
    return out


def order(rows):
    return sorted(rows, key=lambda r: tuple(map(str, r)))


def checked(spark, rows, folder):
    table = spark.createDataFrame([(*r, 1, "x") for r in rows],
                                  "doc_id long, source string, lang string, n_chars long, text string, tree int, hash string")
    table.repartition(3).write.parquet(f"{folder}/documents.parquet")
    got = manifest.altered_documents(spark, str(folder))
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    return order(tuple(r) for r in got.collect())


def made_up(sizes):
    rng = random.Random(5)
    texts = ["a\nb", "", None, "é\n", "plain", "\n\n"]
    names = [None, "", "b", "a", "é", "z", "B"]
    return [(100 * s + i, names[s], rng.choice(["en", None]), rng.choice([None, i]), rng.choice(texts))
            for s, size in enumerate(sizes) for i in range(size)]


@pytest.mark.parametrize("levels", [2, 3])
def test_equals_hashing_level_by_level(spark, tmp_path, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    monkeypatch.setattr(manifest, "WIDTH", 3 ** levels)
    monkeypatch.setattr(manifest, "STEPS", (1, 3, 9)[:levels])
    rows = made_up([28, 1, 3, 4, 9, 10, 2])
    spark.conf.set("spark.sql.cteRecursionRowLimit", "5")
    assert checked(spark, rows, tmp_path) == order(brute(rows))
    assert spark.conf.get("spark.sql.cteRecursionRowLimit") == "5"
    spark.conf.unset("spark.sql.cteRecursionRowLimit")


def test_repeated_rows_and_null_ids(spark, tmp_path):
    rows = made_up([5, 2]) + made_up([2]) + [(None, "b", None, None, "a\nb"), (None, None, "en", 3, None)]
    got = checked(spark, rows, tmp_path)
    assert got == order(brute(rows))
    assert {r[-1] for r in got} == {True, False}


def test_small_tables(spark, tmp_path):
    one = made_up([1])
    assert checked(spark, one, tmp_path / "one") == brute(one)
    assert checked(spark, [], tmp_path / "none") == []
