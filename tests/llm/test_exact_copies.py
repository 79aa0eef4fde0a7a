import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskbands.llm.exact_copies import Trie, document_owners, find_copies

ODD = [(1, "same"), (2, "same"), (3, "Same"), (4, None), (5, ""), (6, "x" * 300_000), (7, "x" * 299_999 + "y"),
       (8, "x" * 300_000), (9, "same "), (10, "alone"), (11, "é"), (12, "é")]


def expected(rows, stays):
    groups = {}
    for i, text in rows:
        groups.setdefault(text or "", []).append(i)
    return sorted((i, stays(groups[text or ""]), len(groups[text or ""]), i == stays(groups[text or ""]),
                   hashlib.sha256((text or "").encode()).hexdigest()) for i, text in rows)


def test_largest_id_of_equal_texts_stays(spark, documents_folder):
    rows = ODD + [(i, "hot") for i in range(100, 400)]
    got = document_owners(spark, documents_folder([(i, t, "en", "s", 0) for i, t in rows]))
    assert got.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted(map(tuple, got.collect())) == expected(rows, max)


def test_equal_hashes_do_not_make_copies(documents):
    """All texts of one length share a hash here, and tries are sent off again and again."""
    got = find_copies(documents(ODD).withColumn("hash", F.lit(0)), hash=lambda text: F.lit(7).cast("long"), trie_bytes=10)
    assert sorted(map(tuple, got.collect())) == expected(ODD, min)


def test_rows_without_id_and_empty_table(documents):
    got = find_copies(documents([(None, "a"), (3, "a"), (None, "b"), (None, "b"), (3, "a")])).collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in got) == [
        (0, 0, 2, True), (0, 0, 2, True), (0, 3, 3, False), (3, 3, 3, True), (3, 3, 3, True)]
    assert find_copies(documents([])).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.binary(max_size=6).map(lambda b: bytes(x % 3 for x in b)), st.one_of(st.none(), st.integers(0, 9)))))
def test_trie_holds_what_a_dictionary_would(rows):
    trie, known = Trie(min), {}
    for text, id in rows:
        trie.insert(text, id)
        known.setdefault(text, []).append(id)
    found = trie.take_largest() if trie.sizes else []
    found += trie.take_all()
    assert sorted(found, key=repr) == sorted(((t, min((i for i in ids if i is not None), default=None), len(ids)) for t, ids in known.items()), key=repr)
    assert trie.take_all() == [] and trie.size == 0
