"""Pass-rate trend per subject on built rows with odd cases."""

from __future__ import annotations

from learnlytics.operators.exams import pass_rate_trend

EXAMS = ("student_id string, exam_center_id string, subject string, year string, "
         "quarter string, score string, grade string")


def test_trend_skips_gaps_and_unreadable_years(spark):
    rows = [
        ("S1", "EC1", "Math", "2005", "1", "80", "B"),
        ("S2", "EC1", "Math", "2005", "1", "20", "F"),
        ("S3", "EC1", "Math", "2007", "2", "90", "A"),   # no Math in 2006: previous is 2005
        ("S4", "EC1", "Math", "2008", "2", "ABS", None),  # nothing graded in 2008: no row
        ("S5", "EC1", "Math", "n/a", "3", "50", "C"),     # unreadable year: ignored
        ("S6", "EC1", "Math", "07", "3", "50", "C"),      # short year: ignored
        ("S7", "EC1", None, "2005", "3", "50", "C"),      # no subject: ignored
        ("S8", "EC2", "Biology", "2005", "1", "70", "B"),  # B does not pass Biology
        ("S9", "EC2", "Biology", "2006", "1", "95", "A"),
        ("S9", "EC2", "Biology", "2006", "1", "95", "A"),  # a copy counts twice, as sat
    ]
    got = sorted(tuple(r) for r in pass_rate_trend(spark.createDataFrame(rows, EXAMS)).collect())
    assert got == [
        ("Biology", 2005, 1, 0.0, None, None, None),
        ("Biology", 2006, 2, 1.0, 2005, 0.0, 1.0),
        ("Math", 2005, 2, 0.5, None, None, None),
        ("Math", 2007, 1, 1.0, 2005, 0.5, 0.5),
    ]


def test_center_effects_against_the_subject_rate(spark):
    from learnlytics.operators.exams import center_subject_effects

    rows = [
        ("S1", "EC1", "Math", "2005", "1", "80", "A"),
        ("S2", "EC1", "Math", "2005", "1", "80", "B"),
        ("S3", "EC2", "Math", "2005", "1", "20", "F"),
        ("S4", "EC2", "Math", "2005", "1", "90", "A"),
        ("S5", "EC2", "Math", "2005", "1", "ABS", None),  # ungraded: not counted
        ("S6", None, "Math", "2005", "1", "90", "A"),     # no centre: left out
        ("S7", "EC1", "Art", "2005", "1", "90", "A"),     # every Art exam passes: z is NULL
        ("S8", "EC3", "Art", "2005", "1", "ABS", None),   # a centre with nothing graded
    ]
    got = {(r.exam_center_id, r.subject): (r.graded, r.pass_rate, r.subject_pass_rate,
                                           None if r.z is None else round(r.z, 6))
           for r in center_subject_effects(spark.createDataFrame(rows, EXAMS)).collect()}
    # Math: 3 of 4 pass; EC1 2 of 2 -> z = 0.25 / sqrt(0.75 * 0.25 / 2).
    assert got == {("EC1", "Math"): (2, 1.0, 0.75, round(0.25 / (0.1875 / 2) ** 0.5, 6)),
                   ("EC2", "Math"): (2, 0.5, 0.75, round(-0.25 / (0.1875 / 2) ** 0.5, 6)),
                   ("EC1", "Art"): (1, 1.0, 1.0, None)}
