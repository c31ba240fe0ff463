"""The manifest against a plain tree, for trees of many sizes and of several blocks."""

from hashlib import sha256

import pytest

from basketry.llm import jobs, merkle
from tests.llm.tables import fold, write_documents


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_root(nodes):
    while len(nodes) > 1:
        nodes = [h(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


def plain_proof(nodes, place):
    found = []
    while len(nodes) > 1:
        found += [n for i, n in enumerate(nodes) if i // 2 == place // 2 and i != place]
        nodes, place = [h(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)], place // 2
    return found


def digest(row, more=0):
    doc_id, text, lang, source, n_chars = row
    values = [doc_id, source, lang, None if n_chars is None else n_chars + more, text]
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


@pytest.mark.parametrize("levels", [1, 2, merkle.BLOCK_LEVELS])
def test_manifest_of_documents_against_plain_trees(spark, scratch, monkeypatch, levels):
    monkeypatch.setattr(merkle.build_manifest, "__defaults__", (levels,))
    sizes = {None: 1, "": 2, "de": 3, "en": 37, "fr": 16, "Z": 5}
    rows = [(1000 * i + k, None if k == 1 else "ü text " * k, lang, "s" if k else None) for i, (lang, n) in enumerate(sizes.items()) for k in range(n)]
    rows = write_documents(spark, scratch, rows[::-1])
    found = {r.doc_id: r for r in jobs.document_manifest(spark, scratch).collect()}
    langs = sorted(sizes, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: sorted(r for r in rows if r[2] == lang) for lang in langs}
    subroots = [plain_root([digest(r) for r in trees[lang]]) for lang in langs]
    assert len(found) == len(rows)
    for lang in langs:
        for place, row in enumerate(trees[lang]):
            got = found[row[0]]
            leaves = [digest(r) for r in trees[lang]]
            assert (got.leaf, got.subroot, got.root) == (leaves[place], subroots[langs.index(lang)], plain_root(subroots))
            assert got.proof_sha256 == h(*plain_proof(leaves, place), *plain_proof(subroots, langs.index(lang)))
            changed = fold(row[0], 7) == 0 and row[4] is not None
            leaves[place] = digest(row, 1) if changed else leaves[place]
            now = [plain_root(leaves) if name == lang else root for name, root in zip(langs, subroots)]
            assert got.folded_root == plain_root(now) and got.verified == (not changed)


def test_versions_own_only_the_ancestors_of_their_leaf(spark):
    rows = [("a", i, h(str(i)), h("new") if i == 3 else None) for i in range(5)]
    found = {r.key: r for r in merkle.build_manifest(spark.createDataFrame(rows, "tree string, key long, leaf string, changed string")).collect()}
    assert found[3].version_root == found[3].copied[-1] != found[3].root and len(found[3].copied) == 3
    assert all(found[i].copied is None and found[i].version_root == found[i].root for i in (0, 1, 2, 4))
    assert found[4].proof[:2] == ["", ""] and found[4].proof[2] != found[3].copied[1]


@pytest.mark.parametrize("rows", [[], [(None, None, "x", None)] * 3, [("a", 1, "x", None), ("a", 1, "x", None), ("a", None, "y", None)]])
def test_empty_repeated_and_null_rows(spark, rows):
    frame = spark.createDataFrame(rows, "tree string, key long, leaf string, changed string")
    found = merkle.build_manifest(frame).collect()
    assert len(found) == len(rows) and len({r.root for r in found}) == min(1, len(rows)) and all(r.version_root == r.root for r in found)
