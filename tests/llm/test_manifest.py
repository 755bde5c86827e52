import hashlib

import pytest

from zonal.llm import manifest
from zonal.llm.manifest import document_manifest, folded, merkle_proofs, proof_digest


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(digests):
    """The root over digests, and each one's siblings on the way up."""
    beside, at, nodes = [[] for _ in digests], list(range(len(digests))), list(digests)
    while len(nodes) > 1:
        for k, i in enumerate(at):
            run = nodes[i // 3 * 3 : i // 3 * 3 + 3]
            beside[k] += [d for j, d in enumerate(run) if j != i % 3]
            at[k] = i // 3
        nodes = [sha(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], beside


def expected(rows):
    """{(source, doc_id, leaf): (digest of the proof, subroot, root)} for (doc_id, source, leaf) rows."""
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    kept = {s: sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, r[2])) for s in sources}
    trees = {s: tree([r[2] for r in kept[s]]) for s in sources}
    root, above = tree([trees[s][0] for s in sources])
    return {
        (s, r[0], r[2]): (sha(*beside, *above[i]), trees[s][0], root)
        for i, s in enumerate(sources)
        for r, beside in zip(kept[s], trees[s][1])
    }


def proofs(spark, rows):
    leaves = spark.createDataFrame([(*r, "kept", {"a": 1}) for r in rows], "doc_id long, source string, leaf string, node string, root map<string,int>")
    found = merkle_proofs(leaves)
    return found.select(
        "row.*", proof_digest(found.siblings).alias("proof"), "subroot", folded(found.row.leaf, found.siblings).alias("folded"), found.root.alias("top")
    ).collect()


@pytest.mark.parametrize("levels", [1, 2, 6])
def test_equals_a_tree_built_level_by_level(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    monkeypatch.setattr(manifest, "BLOCK", 3**levels)
    sizes = {"a": 28, "b": 1, "é": 9, "Z": 10, None: 4, "": 3, "long": 2}
    rows = [(i * 7 % 1000, s, sha(str(s), str(i))) for s, n in sizes.items() for i in range(n)]
    rows += [(None, "a", sha("null id")), (7, "a", sha("same id, other text"))]
    found = proofs(spark, rows)
    assert {(r.source, r.doc_id, r.leaf): (r.proof, r.subroot, r.top) for r in found} == expected(rows)
    assert len(found) == len(rows) and all(r.folded == r.top and r.node == "kept" for r in found)


def test_repeated_single_and_no_rows(spark):
    twice = proofs(spark, [(1, "a", sha("x"))] * 2)
    assert len(twice) == 2 and {r.top for r in twice} == {sha(sha("x"), sha("x"))}
    assert [(r.top, r.proof) for r in proofs(spark, [(1, None, sha("x"))])] == [(sha("x"), sha())]
    assert proofs(spark, []) == []


def test_manifest_of_documents(spark, data_root):
    folder = f"{data_root}/odd"
    value = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    documents = spark.read.parquet(f"{folder}/documents.parquet").collect()
    rows = [(d.doc_id, d.source, sha(*map(value, (d.doc_id, d.source, d.lang, d.n_chars, d.text)))) for d in documents]
    found = document_manifest(spark, folder)
    found = found.select("*", proof_digest(found.siblings).alias("proof")).collect()
    assert len(found) == len(rows) and {(r.source, r.doc_id, r.leaf): (r.proof, r.subroot, r.root) for r in found} == expected(rows)
