"""Shared lines against a plain loop over made-up documents."""

import random

from riskbands.llm.line_dedup import drop_shared_lines, keep_bitmaps

LONG = "This line is long enough to count"


def expected(rows):
    holders = {}
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").lower()
    for i, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 20 and i is not None:
                holders.setdefault(key(line), set()).add(i)
    shared = {k: max(v) for k, v in holders.items() if len(v) >= 3}
    return [(i, "\n".join(x for x in (text or "").split("\n") if shared.get(key(x), i) == i)) for i, text in rows]


def test_same_as_a_loop(spark, documents):
    rng = random.Random(5)
    pool = [f"{LONG} {i % 40} {'x' * (i % 3)}" for i in range(60)] + ["short", "", "  "]
    rows = [(i, "\n".join(rng.choice(pool) for _ in range(rng.randint(0, 150)))) for i in range(60)]
    rows += [(100, None), (101, ""), (102, "\n\n"), (5, LONG), (None, f"{LONG} 1")]
    rows += [rows[3], rows[3]]  # repeated rows count as one document
    got = drop_shared_lines(documents(rows)).collect()
    assert sorted(((r.doc_id, r.text or "") for r in got), key=repr) == sorted(expected(rows), key=repr)
    assert all(r.n_lines - r.n_dropped == len(r.text.split("\n")) for r in got if r.text)


def test_bitmap_skips_whole_words(spark, documents):
    text = "\n".join([f"a line of its own, number {i}" for i in range(200)] + [LONG])
    rows = keep_bitmaps(documents([(1, text), (2, LONG), (3, LONG)])).where("doc_id = 1").collect()
    assert [(w.skip, w.bits) for w in rows[0].keep] == [(3, ~(1 << 8))] and rows[0].n_dropped == 1


def test_empty_table_and_other_columns(spark, documents):
    assert drop_shared_lines(documents([])).count() == 0
    df = documents([(1, LONG)]).selectExpr("*", "1 AS keep", "2 AS tag", "3 AS holder", "4 AS pos")
    assert set(df.columns) < set(drop_shared_lines(df).columns)
