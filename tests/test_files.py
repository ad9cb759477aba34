"""The jobs over raw export files give the hand-worked results of the small samples."""

from __future__ import annotations

import os

from learnlytics.plans import files


def _write(path: str, text: str) -> str:
    with open(path, "w", newline="") as handle:
        handle.write(text)
    return path


def test_ranking_from_csv_files(spark, scratch_dir):
    # Made-up exports without headers, with CRLF: course 70 has 3 chapters, 80 has 2, 90 is untitled.
    _write(os.path.join(scratch_dir, "views-may.csv"), "".join(f"501,{c},2026-05-0{c % 9 + 1} 08:15:00\r\n" for c in (7, 8, 9)))
    _write(os.path.join(scratch_dir, "views-june.csv"), "502,7,\r\n502,8,\r\n502,8,\r\n502,41,\r\n503,55,\r\n,42,\r\n")
    _write(os.path.join(scratch_dir, "chapters.csv"), "7,70\r\n8,70\r\n9,70\r\n41,80\r\n42,80\r\n55,90\r\n")
    _write(os.path.join(scratch_dir, "titles.csv"), "80,Bee keeping\r\n70,Roof repair \r\n")
    ranking = files.course_ranking_from_files(
        spark, os.path.join(scratch_dir, "views-*.csv"), os.path.join(scratch_dir, "chapters.csv"),
        os.path.join(scratch_dir, "titles.csv"))
    # Roof repair: 10 points for all chapters, 4 for two of three. Bee keeping: half gives none.
    assert [tuple(r) for r in ranking.collect()] == [(70, "Roof repair ", 14), (80, "Bee keeping", 0)]


def test_keywords_from_text_files(spark, scratch_dir):
    subtitles = ["1", "00:00:01,000 --> 00:00:03,000", "The Spark job, the spark plan.", "",
                 "2", "00:00:04,000 --> 00:00:06,000", "It's  Spark 3.2 plan? 2147483648  ", "   "]
    _write(os.path.join(scratch_dir, "input.txt"), "\r\n".join(subtitles) + "\r\n")
    _write(os.path.join(scratch_dir, "boringwords.txt"), "the\n")
    top = files.top_keywords_from_files(spark, os.path.join(scratch_dir, "input.txt"),
                                        os.path.join(scratch_dir, "boringwords.txt"))
    assert [tuple(r) for r in top.collect()] == [
        ("spark", 3), ("", 1), ("2147483648", 1), ("job", 1), ("plan", 1), ("plan?", 1)]


def test_exam_and_log_exports(spark, scratch_dir):
    exams = _write(os.path.join(scratch_dir, "students.csv"),
                   "student_id,exam_center_id,subject,year,quarter,score,grade\n"
                   "S1,EC1,Biology,2007,1,90,A+\nS2,EC1,Biology,2007,1,70,B\n"
                   "S3,EC1,Modern Art,2006,1,50,C\nS4,EC1,Modern Art,2007,1,40,D\n"
                   "S5,EC1,Modern Art,2007,1,65,B\n")
    passed = [r.passed for r in files.exam_passed_from_file(spark, exams).collect()]
    assert passed == [True, False, True, False, True]
    report = {r.subject: r for r in files.exam_report_from_file(spark, exams).collect()}
    assert report["Biology"]["2007_score_standard_deviation"] == 14.14
    assert report["Modern Art"]["2006_score_average"] == 50.0
    # Made-up log exports: one entry a week in spring, and a sensor's raw lines.
    weeks = [("INFO", "2024-03-01"), ("INFO", "2024-03-08"), ("ERROR", "2024-3-15"), ("INFO", "2025-05-02"),
             ("ERROR", "2025-03-21")]
    logs = _write(os.path.join(scratch_dir, "entries.csv"),
                  "level,datetime\n" + "".join(f"{level},{day} 06:00:00\n" for level, day in weeks))
    pivot = {r.level: r for r in files.log_month_pivot_from_file(spark, logs).collect()}
    assert [pivot[level][month] for level in ("ERROR", "INFO") for month in ("March", "May")] == [2, 0, 2, 1]
    raw = _write(os.path.join(scratch_dir, "sensor.txt"), "DEBUG: tank 40 %\nDEBUG: tank 35 %\nFATAL: tank empty\n")
    counts = {r.level: r["count"] for r in files.log_level_counts_from_file(spark, raw).collect()}
    assert counts == {"DEBUG": 2, "FATAL": 1}
