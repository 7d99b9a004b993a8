"""The manifest against one built by hand, over trees of several storeys. All rows are made up for the tests."""

import hashlib

from netspend.llm import manifest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(nodes):
    """The last node of a tree and the (left, right) siblings of every leaf."""
    paths, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for node in run:
                for m in members[node]:
                    paths[m].append(("".join(nodes[run[0]:node]), "".join(nodes[node + 1:run[-1] + 1])))
        members = [[m for node in run for m in members[node]] for run in runs]
        nodes = [digest(*(nodes[i] for i in run)) for run in runs]
    return nodes[0], paths


def expected(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: sorted((r for r in rows if r[1] == s), key=lambda r: r[0]) for s in sources}
    tops = {s: climb([leaf(r) for r in trees[s]]) for s in sources}
    root, above = climb([tops[s][0] for s in sources])
    return {r[0]: (leaf(r), tops[s][0], root, tops[s][1][i] + above[n])
            for n, s in enumerate(sources) for i, r in enumerate(trees[s])}


def test_proofs_and_changes(spark, monkeypatch):
    monkeypatch.setattr(manifest, "LEVELS", 2)
    monkeypatch.setattr(manifest, "BLOCK", 9)
    sizes = {"a": 100, None: 28, "é": 1, "b": 9, "Z": 10, "z": 2, "": 3, "c": 4, "d": 1, "e": 1, "f": 1}
    rows = [(i, s, None if i % 5 else "en", i * 7, [None, "", "a\nb", "ü" * 9, "x" * 4000][i % 5])
            for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    schema = "doc_id long, source string, lang string, n_chars int, text string"
    docs = spark.createDataFrame(rows, schema).selectExpr("*", "'mine' as digest", "1 as tree")
    copy = docs.selectExpr("doc_id", "source", "lang", "n_chars", "replace(text, '\n', '') as text").where("doc_id <> 5")
    added = spark.createDataFrame([(1000, "a", None, 1, "new")], schema)
    got = {r.doc_id: r for r in manifest.verify(manifest.build(docs), copy.unionByName(added)).collect()}
    want = expected(rows)
    assert len(got) == len(rows) + 1 and not got.pop(1000).verified
    for row in rows:
        node, subroot, root, path = want[row[0]]
        r = got[row[0]]
        assert (r.leaf, r.subroot, r.root) == (node, subroot, root)
        assert r.proof_sha256 == digest(*(left + right for left, right in path))
        assert r.verified == (row[4] != "a\nb" and row[0] != 5)
        if row[0] != 5:
            node = leaf((*row[:4], row[4] and row[4].replace("\n", "")))
            for left, right in path:
                node = digest(left, node, right)
            assert r.folded_root == node


def test_repeated_and_missing_rows(spark):
    schema = "doc_id long, source string, lang string, n_chars int, text string"
    empty = spark.createDataFrame([], schema)
    assert manifest.verify(manifest.build(empty), empty).count() == 0
    rows = [(1, "a", "en", 1, "x"), (1, "a", "en", 1, "x"), (1, "a", "en", 1, "y"), (None, "a", None, None, None)]
    docs = spark.createDataFrame(rows, schema)
    got = manifest.verify(manifest.build(docs), docs).where("leaf is not null").collect()
    assert sorted((r.doc_id or 0, r.verified) for r in got) == [(0, False), (1, True), (1, True), (1, True)]
    one = docs.where("text = 'y'")
    r = manifest.verify(manifest.build(one), one).first()
    assert r.leaf == r.subroot == r.root == r.folded_root and r.proof_sha256 == digest() and r.verified
