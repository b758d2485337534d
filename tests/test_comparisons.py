"""Comparisons between weeks and drivers, and the questionnaire reports, on small made-up answers."""

import os

import numpy as np
import pytest

from surveyloom.plans import comparisons, questions
from tests.rows import make


def test_change_is_split_into_ratings_and_respondents(spark):
    rows = [("A", 2601, 2, 3), ("B", 2601, 4, 1), ("A", 2603, 2, 1), ("B", 2603, 4, 1), ("C ", 2603, 5, 2)]  # city, week, rating, answers
    main = make(spark, "short_main", [{"recordID": k, "city": c, "yearweek": w, "snapp_fare_satisfaction": r} for k, (c, w, r, n) in enumerate(rows) for _ in range(n)])
    got = {r.city: r for r in comparisons.satisfaction_change_breakdown(main).collect()}
    assert set(got) == {"A", "B", "C"} and {r.yearweek for r in got.values()} == {2603}
    assert all(r.rating_effect == 0 for r in got.values())  # no city changed its mind, others answered
    assert sum(r.mix_effect for r in got.values()) == pytest.approx(1.5) and got["A"].change == pytest.approx(1.5)
    assert (got["C"].answers, got["C"].prev_answers) == (2, 0)


def test_uplift_compares_drivers_of_one_city(spark):
    # Participants live where everyone rides more, which is all that sets them apart.
    rows = [("A", "Yes", 50.0)] * 8 + [("A", "No", 50.0)] * 2 + [("B", "Yes", 10.0)] * 2 + [("B", "No", 10.0)] * 8 + [(None, "Yes", 99.0), ("A", "", 1.0), ("A", "No", float("nan"))]
    main = make(spark, "short_main", [{"recordID": k, "city": c, "snapp_gotmessage_text_incentive": "Yes ", "snapp_incentive_participation": p, "snapp_ride": r}
                                      for k, (c, p, r) in enumerate(rows)])
    got = {(r.platform, r.outcome): r for r in comparisons.incentive_uplift(main).collect()}
    ride = got["Snapp", "ride"]
    assert len(got) == 10 and (ride.participants, ride.others, ride.matched, ride.matched_diff) == (11, 10, 10, 0.0)
    assert ride.plain_diff == pytest.approx(519 / 11 - 18)
    assert tuple(got["Tapsi", "fare"])[2:] == (0, 0, None, 0, None)
    assert comparisons.incentive_uplift(main.limit(0)).count() == 10


def test_factors_need_one_best_model(spark):
    def main(tied: bool):
        return make(spark, "short_main", [{"recordID": k, "snapp_fare_satisfaction": 1 + k % 5, "snapp_req_count_satisfaction": 1 + k // 5 % 5,
                                           "snapp_income_satisfaction": 1 + (k % 5 if tied else k * k % 5), "snapp_overall_incentive_satisfaction": 1 + k // 7 % 4,
                                           "snapp_overall_satisfaction_snapp": 2 * (k % 5) + k // 5 % 5} for k in range(100)])
    rare = make(spark, "short_rare", [{"recordID": 0}, {"recordID": 0}])
    got = {(r.platform, r.predictor): r for r in comparisons.satisfaction_factors(main(False), rare).collect()}
    assert [round(got["Snapp", m].coefficient, 6) + 0.0 for m in comparisons.ASPECTS] == [2, 1, 0, 0]
    assert got["Snapp", "fare"].n == 101 and got["Snapp", "fare"].r2 == pytest.approx(1)
    assert tuple(got["Tapsi", "fare"])[2:] == (0, None, None, None)
    assert {tuple(r)[2:] for r in comparisons.satisfaction_factors(main(True), rare).where("platform = 'Snapp'").collect()} == {(101, None, None, None)}


def test_words_of_either_keyboard_are_one(spark):
    answers = [(1, "كرايه كم, KAM", "text"), (1, "کرایه", "text"), (2, "کرایه", None), (3, " ... ", "text"), (4, "می‌روم", "text")]  # made-up comments
    rows = make(spark, "long_main", [{"recordID": k, "yearweek": None, "question": "why ", "answer": a, "question_type": t} for k, a, t in answers]
                + [{"recordID": 9, "question": "other", "answer": "word", "question_type": "single"}])
    got = {r.word: (r.respondents, r.commenters) for r in questions.comment_words(rows, rows.limit(0)).collect()}
    assert got == {"کرایه": (2, 3), "کم": (1, 3), "kam": (1, 3), "میروم": (1, 3)}


def test_long_comments_are_split_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(questions, "TASK_CHARACTERS", 100)
    rows = make(spark, "long_main", [{"recordID": k, "question": "why", "answer": "fare " * 10, "question_type": "text"} for k in range(40)])  # made-up comments
    out = questions.comment_words(rows, rows)
    assert "RoundRobinPartitioning(41)" in out._jdf.queryExecution().toString()
    assert [(r.word, r.respondents, r.commenters) for r in out.collect()] == [("fare", 40, 40)]


def test_every_question_has_every_week_of_its_table(spark):
    rows = make(spark, "long_rare", [{"recordID": 1, "yearweek": 2601, "question": "a", "answer": "x"}, {"recordID": 1, "yearweek": 2601, "question": "a", "answer": " "},
                                     {"recordID": 2, "yearweek": None, "question": "b ", "answer": "0"}, {"recordID": 3, "yearweek": None, "question": None, "answer": "x"}])
    got = {(r.question, r.yearweek): (r.respondents, r.answered) for r in questions.question_coverage({"long_rare": rows}).collect()}
    assert got == {("a", 2601): (1, 1), ("a", None): (2, 0), ("b", 2601): (1, 0), ("b", None): (2, 1)}


def test_joint_driver_model_has_the_greatest_likelihood(spark, sf001):
    main = spark.read.parquet(os.path.join(sf001, "short_main.parquet"))
    got = comparisons.joint_driver_factors(main).toPandas().set_index("factor")
    rows = main.toPandas()
    rows["full_time"] = np.where(rows.cooperation_type.isna(), np.nan, rows.cooperation_type.str.rstrip(" ") == "Full-Time")
    columns = [f"snapp_{f}_satisfaction" for f in comparisons.ASPECTS] + ["snapp_LOC", "full_time"]
    rows = rows[rows.active_joint.isin([0, 1])].dropna(subset=columns)
    x, y = rows[columns].to_numpy(float), rows.active_joint.to_numpy(float)
    assert (got.n == len(rows)).all() and np.allclose(got.joint_avg, x[y == 1].mean(0)) and np.allclose(got.exclusive_avg, x[y == 0].mean(0))
    low, high, score = -50.0, 50.0, x @ got.coefficient.to_numpy()
    for _ in range(80):  # the constant that fits these slopes
        middle = (low + high) / 2
        low, high = (middle, high) if (1 / (1 + np.exp(-score - middle))).sum() < y.sum() else (low, middle)
    slope = (y - 1 / (1 + np.exp(-score - low))) @ ((x - x.mean(0)) / x.std(0))
    assert np.abs(slope).max() < 1e-4 * len(y)  # the likelihood is level there, and it has one peak only
    assert np.allclose(got.odds_ratio, np.exp(got.coefficient))


def test_joint_driver_model_without_a_finite_best(spark):
    rng = np.random.default_rng(1)
    rows = [{"recordID": k, "active_joint": int(k >= 60), "snapp_LOC": float(k), "cooperation_type": ("Full-Time ", "Part-Time")[int(rng.integers(2))],
             **{f"snapp_{m}_satisfaction": int(rng.integers(1, 6)) for m in comparisons.ASPECTS}} for k in range(120)]
    parted = comparisons.joint_driver_factors(make(spark, "short_main", rows)).collect()  # months tell the drivers apart
    tied = comparisons.joint_driver_factors(make(spark, "short_main", [{**r, "active_joint": r["recordID"] % 2, "snapp_LOC": 3.0} for r in rows])).collect()
    empty = comparisons.joint_driver_factors(make(spark, "short_main", rows).limit(0)).collect()
    assert all(len(r) == 6 and {x.coefficient for x in r} == {x.odds_ratio for x in r} == {None} for r in (parted, tied, empty))
    assert {r.n for r in parted} == {120} and {(r.n, r.joint_avg, r.exclusive_avg) for r in empty} == {(0, None, None)}
