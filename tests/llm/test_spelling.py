"""Spelling variants against a comparison of every two words."""

import random
from collections import Counter

from ridedemand.llm import spelling as s


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def plain(rows, min_length=5, min_count=3):
    counts = Counter()
    for word, n, _ in rows:
        counts[word] += n
    words = {w: n for w, n in counts.items() if w is not None and len(w) >= min_length and n >= min_count}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for w, others in near.items():
        top = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = top if top and words[top] >= 2 * words[w] else None
    out = []
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        out.append((w, words[w], len(near[w]), form[w], words.get(form[w]), root))
    return sorted(out)


def got(spark, rows):
    words = spark.createDataFrame(rows, "word string, n long, near string").repartition(5)
    return sorted(map(tuple, s.spelling_variants(words).collect()))


def made_up_words(seed, n, letters="abcé"):
    r = random.Random(seed)
    return [("".join(r.choices(letters, k=r.randint(3, 9))), r.randint(1, 40), "clash") for _ in range(n)]


def test_variants_equal_a_comparison_of_all_pairs(spark):
    rows = made_up_words(1, 1500) + [(None, 9, None), ("", 9, None), ("x" * 3000, 5, None), ("x" * 2999 + "y", 20, None), ("x" * 3001, 4, None)]
    rows += [("colour", 100, None), ("colou", 40, None), ("colo", 900, None), ("olour", 10, None), ("olou", 3, None), ("colour", 5, None)]
    assert got(spark, rows) == plain(rows)


def test_blocks_of_a_shared_half_lose_no_pair(spark, monkeypatch):
    monkeypatch.setattr(s, "BLOCK", 8)
    rows = [("same" + w + "tail", n, None) for w, n, _ in made_up_words(2, 400, "ab")]
    assert got(spark, rows) == plain(rows)


def test_no_words(spark):
    assert got(spark, []) == []
    assert got(spark, [("word", 100, None)]) == []
