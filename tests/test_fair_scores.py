"""Adjusted student scores equal a dense least-squares solution."""

from __future__ import annotations

import random

import numpy as np
import pytest

from learnlytics.operators.fair_scores import adjusted_scores
from learnlytics.sources.tables import EXAM_RESULTS

# Made-up results: few students in common between exams, odd scores, a null subject, repeats.
SUBJECTS = ["Math", "math", None, "Art", "Law"]


def made_up(seed):
    rng = random.Random(seed)
    rows = [(f"S{rng.randrange(25)}", "EC1", rng.choice(SUBJECTS), rng.choice(["2007", None]), rng.choice("12"),
             rng.choice([" 70", "55.5", "12", "100", "0"]), "A") for _ in range(120)]
    rows += [("S1", "EC1", "Math", "2007", "1", bad, "A") for bad in (None, "", "ABS", "1O0", "-5")]
    return rows + rows[:5] + [("alone", "EC2", "Chess", "1999", "4", "40", "E")]


def dense(rows):
    rows = [(r[0], r[2:5], float(r[5])) for r in rows if r[5] and r[5].strip().replace(".", "").isdigit()]
    students, exams = sorted({r[0] for r in rows}), list({r[1] for r in rows})
    a = np.zeros((len(rows) + len(exams), len(students) + len(exams)))
    for i, (student, exam, _) in enumerate(rows):
        a[i, students.index(student)] = a[i, len(students) + exams.index(exam)] = 1
    a[len(rows):, len(students):] = np.eye(len(exams))
    y = np.array([r[2] for r in rows] + [0] * len(exams))
    return dict(zip(students, np.linalg.lstsq(a, y, rcond=None)[0]))


@pytest.mark.parametrize("seed", [1, 2])
def test_scores_equal_the_dense_solution(spark, seed):
    rows = made_up(seed)
    got = {r.student_id: r for r in adjusted_scores(spark.createDataFrame(rows, EXAM_RESULTS)).collect()}
    want = dense(rows)
    assert set(got) == set(want)
    assert all(abs(got[s].adjusted_score - want[s]) < 1e-8 for s in want)
    assert got["alone"].exams == 1 and got["alone"].score_average == 40


def test_no_counted_score_gives_no_rows(spark):
    rows = [("S1", "EC1", "Math", "2007", "1", "ABS", "A")]
    assert adjusted_scores(spark.createDataFrame(rows, EXAM_RESULTS)).isEmpty()
