import hashlib
import zlib

from pyspark.sql import functions as F

from riskbands.llm.merkle_manifest import audit_documents, documents_manifest

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*fields):
    return digest(*["-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields])


def climb(nodes):
    """The root of a tree, and per leaf the siblings before and after it on each level."""
    paths, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i in range(0, len(nodes), 8):
            for j, own in enumerate(below[i:i + 8]):
                for leaf_no in own:
                    paths[leaf_no].append((nodes[i:i + j], nodes[i + j + 1:i + 8]))
        below = [sum(below[i:i + 8], []) for i in range(0, len(nodes), 8)]
        nodes = [digest(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], paths


def expected(rows):
    langs = sorted({r[2] for r in rows}, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees, out = {}, []
    for lang in langs:
        own = sorted(r for r in rows if r[2] == lang)
        trees[lang] = own, *climb([leaf(i, source, lang, n, text) for i, text, lang, source, n in own])
    root, upper = climb([trees[lang][1] for lang in langs])
    for lang, path_above in zip(langs, upper):
        for (i, text, _, source, n), path in zip(trees[lang][0], trees[lang][2]):
            path = path + path_above
            hit = text is not None and zlib.crc32(str(i).encode()) % 3 == 0
            node = leaf(i, source, lang, n, text.translate(LOWER) if hit else text)
            for before, after in path:
                node = digest(*before, node, *after)
            out.append((i, leaf(i, source, lang, n, text), trees[lang][1], root,
                        digest(*[x for before, after in path for x in before + after]), node, node == root))
    return sorted(out)


def test_manifest_of_small_tables(spark, documents_folder):
    """Trees of 0 to 5 levels, across stored levels; nulls, empty and long texts, and other scripts."""
    rows = [(i, f"Text {i}", "en", None, 6) for i in range(5000, 0, -1)]
    rows += [(i, f"Ünï {i}", None, "s", None) for i in range(6000, 6066)]
    rows += [(7000, None, "de", "s", 0), (7001, "", "fr", "s", 0), (7002, "A b\n" * 50_000, "fr", "s", 200_000)]
    got = documents_manifest(spark, documents_folder(rows))
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted(map(tuple, got.collect())) == expected(rows)


def test_empty_table_and_repeated_rows(spark, documents, scratch):
    assert audit_documents(documents([]), F.col("text"), f"{scratch}/none").count() == 0
    docs = documents([(1, "a"), (1, "a"), (None, "b"), (2, "c")]).withColumn("leaf", F.lit(1)).withColumn("tree", F.lit("x"))
    got = audit_documents(docs, F.when(F.col("doc_id") == 2, "C").otherwise(F.col("text")), f"{scratch}/some").collect()
    assert sorted((r.doc_id or 0, r.verified) for r in got) == [(0, True), (1, True), (1, True), (2, False)]
