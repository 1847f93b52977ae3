"""Phrases against plain counting of every word sequence, on texts made up for the test."""

import random
import re
from collections import Counter

import pytest

from aitlens.llm import phrases


def plain(rows, least=10, top=2000, percent=50):
    """The same result from counters of all sequences of one to three words."""
    counts, total = {}, Counter()
    for text, lang in rows:
        own = counts.setdefault(lang or "und", Counter())
        lower = (text or "").translate({65 + k: 97 + k for k in range(26)})
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            own.update(tuple(words[k:k + size]) for size in (1, 2, 3) for k in range(len(words) - size + 1))
    out = []
    for lang, own in counts.items():
        found = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        covered = {part for p, a in found.items() if len(p) == 3 for part in (p[:2], p[1:]) if 100 * a >= percent * own[part]}
        rated = []
        for phrase, a in found.items():
            if phrase not in covered:
                score, k = min((10**6 * a * a // (own[phrase[:k]] * own[phrase[k:]]), k) for k in range(1, len(phrase)))
                rated.append((-score, -a, " ".join(phrase).encode(), own[phrase[:k]], own[phrase[k:]]))
        out += [(lang, rank + 1, p.decode(), -a, left, right, total[lang], -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(rated)[:top])]
    return sorted(out)


def corpus():
    rng = random.Random(8)
    common = ["of", "The", "the", "new", "york", "city", "é", "ß", "a", "b"]
    rows = []
    for k in range(300):
        words = [rng.choice(common) if rng.random() < 0.8 else f"w{rng.randrange(400)}" for _ in range(rng.randrange(60))]
        text = "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\xa0"]) for w in words)
        rows.append((text, rng.choice(["en", "en", "de", None])))
    return rows + [(None, "en"), ("", None), (" \n.", "fr"), ("new york city " * 40, "en"), ("ab " * 30, "it"), rows[0], rows[0]]


@pytest.mark.parametrize("budget", [2_000_000, 150])
def test_equals_plain_counts(spark, monkeypatch, budget):
    # A small budget extends frequent words, and frequent pairs, to longer prefixes.
    monkeypatch.setattr(phrases, "BUDGET", budget)
    monkeypatch.setattr(phrases, "WORDS_AT_ONCE", min(budget, 1_000_000))
    monkeypatch.setattr(phrases, "STRETCH", 500)
    rows = corpus()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, n int").repartition(3)
    assert sorted(tuple(r) for r in phrases.collocations(docs).collect()) == plain(rows)
    assert len(phrases.collocations(docs, top=3).collect()) == len(plain(rows, top=3))


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).collect() == []
