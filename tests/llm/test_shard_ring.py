"""Balance, gapless slots and limited movement of the shard ring."""

from collections import defaultdict

from riskbands.llm.shard_ring import assign_shards, settle_ring


def test_overflow_goes_clockwise():
    assert settle_ring([3, 0, 1], [0, 1, 2], [1, 2, 1]) == [(0, 0, 1, 0, 0), (2, 0, 1, 2, 0), (0, 1, 3, 1, 0)]


def test_even_gapless_and_stable(spark, documents):
    # a third of the rows holds one text, and some rows repeat
    rows = [(i, "same" if i % 3 == 0 else None if i % 50 == 1 else f"text {i}") for i in range(1500)] + [(7, "text 7")] * 3
    shards = defaultdict(list)
    first = {}
    for r in assign_shards(documents(rows), 12).collect():
        shards[r.shard].append(r.slot)
        first[r.doc_id] = r.shard
    assert {len(s) for s in shards.values()} <= {125, 126} and len(shards) == 12
    assert all(sorted(s) == list(range(len(s))) for s in shards.values())
    unique = documents([(i, f"text {i}") for i in range(1500)])
    before, after = ({r.doc_id: r.shard for r in assign_shards(unique, n).collect()} for n in (12, 13))
    assert sum(before[i] != after[i] for i in before) < 0.35 * len(before)


def test_few_or_no_rows(spark, documents):
    assert assign_shards(documents([]), 4).count() == 0
    assert assign_shards(documents([(1, None)]), 4).first().size == 16
