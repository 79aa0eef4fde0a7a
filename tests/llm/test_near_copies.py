"""Groups of near copies against all pairs, on made-up texts."""

import random

import numpy as np
import pandas as pd
import pytest

from riskbands.llm import near_copies
from riskbands.llm.near_copies import drop_near_copies, group_near_copies, links_between_groups


def brute_force(rows, words, percent):
    sets = []
    for _, text in rows:
        w = (text or "").lower().split()
        sets.append(frozenset(tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))) if w else frozenset())
    group = list(range(len(rows)))
    for _ in range(len(rows)):
        before = list(group)
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and rows[i][0] is not None and rows[j][0] is not None and 100 * len(a & b) >= percent * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
        if group == before:
            break
    heads = {}
    for g, (i, _) in zip(group, rows):
        heads[g] = min(i, heads.get(g, i)) if i is not None else None
    return [(i, len(s), heads[g]) for g, s, (i, _) in zip(group, sets, rows)]


@pytest.mark.parametrize("pairs_per_node", [0, 8])  # 0 compares all that is left in blocks
def test_same_groups_as_all_pairs(spark, documents, monkeypatch, pairs_per_node):
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(300)]
    base = [rng.choice(vocabulary) for _ in range(90)]
    rows = []
    for i in range(70):  # one large family with more and more changes, and some texts of their own
        text = list(base) if i % 5 else [rng.choice(vocabulary) for _ in range(rng.randint(1, 80))]
        for _ in range(i // 7):
            text[rng.randrange(len(text))] = rng.choice(vocabulary)
        rows.append((i, " ".join(text)))
    rows += [(200, None), (201, ""), (202, "one"), (203, "ONE"), (204, "\n"), (None, rows[1][1]), rows[1], rows[1]]
    monkeypatch.setattr(near_copies, "BLOCK_NODES", 9)
    monkeypatch.setattr(near_copies, "HUB_PAIRS", 3)
    monkeypatch.setattr(near_copies, "PAIRS_PER_NODE", pairs_per_node)
    got = [(r.doc_id, r.n_shingles, r.component_id) for r in group_near_copies(documents(rows), 2).collect()]
    assert sorted(got, key=repr) == sorted(brute_force(rows, 2, 80), key=repr)


def test_short_copies_at_the_threshold_are_linked(spark, documents):
    rows = []
    for n, first in (20, 2178), (60, 2157):  # several of these words fall in one range of hashes
        words = [f"w{i}" for i in range(first, first + n)]
        rows += [(n, " ".join(words[n // 10:])), (n + 1, " ".join(words[:-(n // 10)]))]
    got = {r.doc_id: r.component_id for r in group_near_copies(documents(rows), 1).collect()}
    assert got == {20: 20, 21: 20, 60: 60, 61: 60}


def test_links_between_groups_leave_out_joined_pairs():
    sets = [np.arange(0, 100), np.arange(5, 105), np.arange(10, 110), np.arange(500, 600)]
    members = pd.DataFrame({"node": [4, 3, 2, 1], "group": [2, 3, 2, 1], "block": 0, "two": False, "shingles": sets})
    assert sorted(map(tuple, links_between_groups(members, 80).to_numpy())) == [(2, 3), (3, 4)]


def test_one_document_of_each_group_stays(spark, documents):
    text = "a text of more than five words that comes twice"
    df = documents([(2, text), (1, text), (3, "another text of more than five words"), (4, None)]).selectExpr("*", "1 AS node")
    kept = drop_near_copies(df)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4] and kept.columns == df.columns
    assert drop_near_copies(documents([])).count() == 0


def test_large_lookups_stay_out_of_the_drivers_memory(spark, documents, monkeypatch):
    monkeypatch.setattr(near_copies, "LOOKUP_ROWS", 0)
    limits, join = [], near_copies.lookup_join

    def noted(*args, row_limit=None, **more):
        limits.append(row_limit)
        return join(*args, row_limit=row_limit, **more)

    monkeypatch.setattr(near_copies, "lookup_join", noted)
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(1, text), (2, f"{text} more"), (3, "a text of its own"), (4, text)]
    assert sorted(r.doc_id for r in drop_near_copies(documents(rows)).collect()) == [1, 3]
    assert limits and set(limits) == {0}
