"""Both classifiers learn from tables that hold long texts only, and score empty ones alike whatever the sample's order."""

import random

from riskbands.llm.quality_neighbours import document_quality, fit_neighbours
from riskbands.llm.toxic_spans import document_toxicity


def made_up_tables(spark, folder, bad, good):
    """200 texts of about 20,000 characters; half of them have words of ``bad`` all over, and label 1."""
    pick, rows = random.Random(5), []
    for i in range(200):
        words = [pick.choice(good) for _ in range(3500)]
        if i % 2:
            words[::25] = [pick.choice(bad) for _ in words[::25]]
        rows.append((i, " ".join(words)))
    spark.createDataFrame(rows + [(1000, ""), (1001, None)], "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, i % 2, i % 2) for i, _ in rows], "doc_id long, toxic int, quality int").write.parquet(f"{folder}/labels.parquet")


def test_classes_of_long_texts_are_told_apart(spark, scratch):
    made_up_tables(spark, scratch, ["zorgh", "krull", "vexx"], ["river", "stone", "light", "house", "green", "walks"])
    for job, columns in ((document_toxicity, ["doc_id", "held_out", "score", "predicted"]), (document_quality, ["doc_id", "held_out", "score", "predicted"])):
        got = job(spark, scratch)
        assert got.columns[:4] == columns
        rows = got.where("held_out AND doc_id < 1000").collect()
        assert len(rows) > 20 and all(r.predicted == r.doc_id % 2 for r in rows)


def test_empty_texts_do_not_depend_on_the_order_of_the_sample():
    texts = [f"short text {i}" for i in range(20)] + [" ".join(f"word{j}" for j in range(i, i + 40)) for i in range(20)]
    labels = [0] * 20 + [1] * 20
    scores = []
    for seed in range(4):
        order = random.Random(seed).sample(range(40), 40)
        scores.append(fit_neighbours([texts[i] for i in order], [labels[i] for i in order]).score(["", " \n"]))
    assert all(abs(s - scores[0][0]).max() < 1e-6 and (s < 0.3).all() for s in scores)
