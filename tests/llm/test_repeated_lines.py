"""Shared lines against a plain count of every line."""

from collections import Counter

from ridedemand.llm import repeated_lines as r

SPACE = " \t\n\x0b\f\r"
SCHEMA = "doc_id long, text string, places string, key string"


def key_of(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))


def plain(docs, min_docs, keep_first):
    docs = sorted(docs, key=lambda d: (d[0] is not None, d[0] or 0))
    counts = Counter(k for _, text, *_ in docs for k in {key_of(x) for x in (text or "").split("\n")} if k)
    out, seen = [], set()
    for doc_id, text, *_ in docs:
        lines, kept = (text or "").split("\n"), []
        for line in lines:
            k = key_of(line)
            drop = k and counts[k] >= min_docs and not (keep_first and k not in seen)
            seen.add(k)
            kept += [] if drop else [line]
        out.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


def got(spark, docs, **how):
    found = r.drop_repeated_lines(spark.createDataFrame(docs, SCHEMA).repartition(5), **how)
    return sorted(map(tuple, found.collect()), key=str)


def test_shared_lines_go_and_others_stay(spark):
    docs = [(k, "\n".join([f"only {k}", "  Shared BY all\r", "", "é É", f"pair {k // 2}", f"only {k}"]), "x", "y") for k in range(40)]
    docs += [(50, None, None, None), (51, "", None, None), (52, "shared by all", None, None), (53, "\n\n \n", None, None),
             (54, "long " * 50_000 + "\nlast", None, None), (55, "É é\nshared by ALL\n shared by all", None, None), (None, "pair 3\nfree", None, None)]
    for how in ({"min_docs": 2, "keep_first": True}, {"min_docs": 2, "keep_first": False}, {"min_docs": 10, "keep_first": False}):
        assert got(spark, docs, **how) == plain(docs, **how)


def test_full_filters_change_no_result(spark, monkeypatch):
    monkeypatch.setattr(r, "MOST_BITS", 64 * 8)
    monkeypatch.setattr(r, "LEAST_BITS", 64 * 8)
    docs = [(k, f"line {k}\nline {k + 1}\nother {k % 3}", None, None) for k in range(300)]
    assert got(spark, docs, min_docs=2, keep_first=False) == plain(docs, 2, False)


def test_repeated_rows_and_ids_count_as_documents(spark):
    docs = [(1, "same\nown", None, None)] * 3 + [(1, "other\nsame", None, None)]
    assert got(spark, docs, min_docs=4, keep_first=False) == plain(docs, 4, False)
    assert got(spark, docs, min_docs=5, keep_first=False) == plain(docs, 5, False)


def test_no_documents(spark):
    assert got(spark, [], min_docs=2) == []
