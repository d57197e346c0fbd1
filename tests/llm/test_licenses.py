import random
import re

from bitecast.llm import licenses

from helpers import documents, lower_ascii

WORDS = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def brute_force(text):
    words = WORDS.findall(lower_ascii(text))
    places = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()]
    labels = {label for _, label in places}
    share = 0.0
    for paragraph in re.split("\n[ \t\r\x0b\f]*\n", text or ""):
        own = set(WORDS.findall(lower_ascii(paragraph)))
        for label, template in licenses.TEMPLATES.items():
            wanted = set(WORDS.findall(lower_ascii(template)))
            if 100 * len(own & wanted) >= licenses.PERCENT * len(wanted):
                labels.add(label)
                share = max(share, len(own & wanted) / len(wanted))
    starts = [i for i, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})), ",".join(sorted(labels)), 1.0 if places else share)


def test_equals_brute_force(spark):
    mit = licenses.TEMPLATES["mit"]
    texts = [None, "", "...", "CC-BY cc by CC\nBY", "the MIT\tLicense; GNU general Public license", "mit licenses",
             mit, mit.replace("free", "Free").replace("copy", ""), mit[:90], mit.replace(" ", "\n"),
             mit[:60] + "\n \n" + mit[60:], "intro\n\n" + mit + "\n\nCC by", "Mit Lizenz für é License",
             licenses.TEMPLATES["bsd"] + " " + licenses.TEMPLATES["isc"], "a" * 50_000 + " apache license"]
    texts += ["apache", "license"]  # a phrase must not run on into the next text
    got = {r.doc_id: tuple(r)[1:] for r in licenses.scanned(documents(spark, texts).coalesce(1)).collect()}
    assert got == {i: brute_force(t) for i, t in enumerate(texts)}
    assert licenses.scanned(documents(spark, texts).limit(0)).collect() == []


def test_reworded_and_cut_notices(spark):
    bsd, zlib = licenses.TEMPLATES["bsd"], licenses.TEMPLATES["zlib"]
    texts = [
        "# " + bsd.replace(", with ", ",\n# with ").replace("permitted", "allowed") + ":",  # a comment block, one word changed
        zlib.replace("the authors", "the contributors"), " ".join(reversed(zlib.split())),
        zlib[:len(zlib) // 2], zlib[:80] + "\n\n" + zlib[80:],  # half a notice, and one split by a blank line
        "The software is free of charge and any person may copy it without restriction.",  # near misses
        "This program is free to watch, and you can see it again under the terms of the public channel.",
    ]
    got = {r.doc_id: r.labels for r in licenses.scanned(documents(spark, texts)).collect()}
    assert got == {0: "bsd", 1: "zlib", 2: "zlib", 3: "", 4: "", 5: "", 6: ""}


def test_random_paragraphs_equal_brute_force(spark):
    """Random mixes of template words, so that many paragraphs lie just above or below the threshold."""
    draw = random.Random(5)
    notices = list(licenses.TEMPLATES.values())
    texts = []
    for _ in range(400):
        words = draw.choice(notices).split()
        kept = [w for w in words if draw.random() > draw.choice((0, 0.05, 0.1, 0.2))]
        extra = draw.choice(notices).split()[:draw.randrange(6)]
        draw.shuffle(kept)
        texts.append(" ".join(kept + extra) + draw.choice(("", "\n\nfree software")))
    got = {r.doc_id: tuple(r)[1:] for r in licenses.scanned(documents(spark, texts)).collect()}
    assert got == {i: brute_force(t) for i, t in enumerate(texts)}
