"""Labels learned from titles. The titles are made up: the label depends on their last character."""

from __future__ import annotations

import random

from headwise.plans.prediction import learn_labels, predict_labels, suspect_labels

ENDS = {"？": "question", "！": "shout", "。": "plain"}


def titles(count: int, seed: int = 5) -> list[tuple[int, str, str]]:
    rng = random.Random(seed)
    out = []
    for i in range(count):
        end = rng.choice(list(ENDS))
        out.append((i, "".join(rng.choices("新闻标题城市经济天气比赛发布消息", k=rng.randint(3, 14))) + end, ENDS[end]))
    return out


def test_unseen_titles_get_the_right_label(spark):
    rows = spark.createDataFrame(titles(400), "row_id long, title string, coarse string")
    model = learn_labels(rows)
    found = predict_labels(spark.createDataFrame(titles(200, seed=6), rows.schema), model).collect()
    assert sum(r.predicted == r.coarse for r in found) >= 190
    assert all(0 < r.confidence <= 1 for r in found)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "x"), (3, "x")], "row_id long, title string")
    found = predict_labels(odd, model).collect()
    assert len(found) == 4 and {r.predicted for r in found} <= set(ENDS.values())
    assert len({(r.predicted, r.confidence) for r in found if r.title == "x"}) == 1


def test_little_to_learn_from(spark):
    empty = spark.createDataFrame([], "title string, coarse string")
    assert learn_labels(empty) is None
    assert suspect_labels(empty).collect() == []
    one = spark.createDataFrame([("a", "only"), ("b", "only"), ("c", None)], "title string, coarse string")
    assert {r.predicted for r in predict_labels(one, learn_labels(one)).collect()} == {"only"}


def test_planted_errors_are_suspected(spark):
    rng = random.Random(9)
    names = list(ENDS.values())
    rows = [(i, t, label if rng.random() > 0.1 else names[(names.index(label) + 1) % 3], label) for i, t, label in titles(500)]
    df = spark.createDataFrame(rows, "row_id long, title string, coarse string, truth string")
    found = suspect_labels(df).collect()
    wrong = sum(a != b for _, _, a, b in rows)
    hits = sum(r.coarse != r.truth for r in found)
    assert hits >= 0.75 * wrong and hits >= 0.75 * len(found)
    assert all(r.suggested != r.coarse and 0.5 <= r.doubt <= 1 for r in found)
