"""The manifest against trees hashed level by level in plain Python."""

from hashlib import sha256

from pyspark.sql import functions as F

from ridedemand.llm import manifest as m

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, root string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row):
    values = [None if v is None else str(v) for v in row[:5]]
    return digest(*("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def climb(nodes):
    """The root of a list of digests, and each one's siblings up to it."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, way in enumerate(ways):
            first = at[k] - at[k] % 3
            way.append(("".join(nodes[first:at[k]]), "".join(nodes[at[k] + 1:first + 3])))
            at[k] //= 3
        nodes = [digest(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], ways


def expected(rows):
    trees = {}
    for r in rows:
        trees.setdefault(r[1], []).append((r[0] is not None, r[0], plain_leaf(r)))
    names = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    own = {s: climb([leaf for *_, leaf in sorted(trees[s])]) for s in names}
    root, over = climb([own[s][0] for s in names])
    return sorted((r[1] or "", leaf, own[s][0], root, tuple(own[s][1][k] + over[i])) for i, s in enumerate(names)
                  for k, (_, _, leaf) in enumerate(sorted(trees[s])) for r in [(0, s)])


def got(found):
    return sorted((r.source or "", r.leaf, r.subroot, r.root, tuple(zip(r.before, r.after))) for r in found.collect())


def rows_of(source, n):
    return [(k, source, "en", k, f"text {source} {k}", "clash") for k in range(n)]


def test_trees_of_any_size_equal_plain_hashing(spark):
    rows = [*rows_of("one", 1), *rows_of("two", 2), *rows_of("four", 4), *rows_of(None, 28), *rows_of("é", 730), *rows_of("", 82)]
    rows += [(None, "two", None, None, None, None), (5, "four", "en", 0, "", None), (5, "four", "en", 0, "", None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    found = m.manifest(docs)
    assert got(found) == expected(rows)
    proven = found.where(m.folded(F.col("leaf"), F.col("before"), F.col("after")) == F.col("root"))
    assert proven.count() == len(rows)
    assert found.where(m.folded(F.sha2(F.lit("x"), 256), F.col("before"), F.col("after")) == F.col("root")).isEmpty()


def test_one_document_and_none(spark):
    one = spark.createDataFrame([(7, "s", "en", 4, "text", None)], SCHEMA)
    r = m.manifest(one).first()
    assert r.leaf == r.subroot == r.root and r.before == r.after == []
    assert m.manifest(one.limit(0)).collect() == []


def test_places_in_the_log_follow_from_subtree_sizes():
    for leaves in (1, 2, 3, 4, 9, 10, 26, 27, 80, 81):
        digests = [bytes([k]) * 32 for k in range(leaves)]
        levels = m.height(leaves)
        log, nodes = m.append(digests, levels), digests
        for level in range(levels + 1):
            for k, node in enumerate(nodes):
                at = m.place(level, k, leaves)
                assert log[32 * at:32 * at + 32] == node
            nodes = [m.join(nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
