"""Column expressions for exam results: the pass rule and usable scores.

The pass rule is a case-sensitive prefix test on the grade, with a stricter rule for
some subjects. It is also registered as a SQL function so analysts can call it by name;
a SQL function is inlined into the plan, unlike a Python UDF.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Grade prefixes that pass, per subject; subjects not listed use DEFAULT_PASS_PREFIXES.
SUBJECT_PASS_PREFIXES: dict[str, tuple[str, ...]] = {"Biology": ("A",)}
DEFAULT_PASS_PREFIXES: tuple[str, ...] = ("A", "B", "C")

DECIMAL_PATTERN = r"^[0-9]+(\.[0-9]+)?\z"
YEAR_PATTERN = r"^[0-9]{4}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _starts_with_any(grade: Column, prefixes: Sequence[str]) -> Column:
    test = F.lit(False)
    for prefix in prefixes:
        test = test | grade.startswith(prefix)
    return test


def passed(subject: str | Column = "subject", grade: str | Column = "grade",
           subject_prefixes: Mapping[str, Sequence[str]] | None = None,
           default_prefixes: Sequence[str] = DEFAULT_PASS_PREFIXES) -> Column:
    """Pass flag: NULL when subject or grade is NULL; nothing is trimmed or case-folded."""
    s, g = _col(subject), _col(grade)
    rules = SUBJECT_PASS_PREFIXES if subject_prefixes is None else subject_prefixes
    expr = F.when(s.isNull() | g.isNull(), F.lit(None).cast("boolean"))
    for name, prefixes in rules.items():
        expr = expr.when(s == name, _starts_with_any(g, prefixes))
    return expr.otherwise(_starts_with_any(g, default_prefixes))


def pass_rule_sql(grade: str = "grade", subject: str = "subject",
                  subject_prefixes: Mapping[str, Sequence[str]] | None = None,
                  default_prefixes: Sequence[str] = DEFAULT_PASS_PREFIXES) -> str:
    """The pass rule as a SQL expression over ``grade`` and ``subject``."""
    def starts(prefixes: Sequence[str]) -> str:
        return " OR ".join(f"startswith({grade}, '{p}')" for p in prefixes)

    rules = SUBJECT_PASS_PREFIXES if subject_prefixes is None else subject_prefixes
    branches = " ".join(f"WHEN {subject} = '{name}' THEN ({starts(prefixes)})"
                        for name, prefixes in rules.items())
    return (f"CASE WHEN {subject} IS NULL OR {grade} IS NULL THEN CAST(NULL AS BOOLEAN) "
            f"{branches} ELSE ({starts(default_prefixes)}) END")


def register_pass_rule(spark: SparkSession, name: str = "has_passed") -> str:
    """Register ``name(grade, subject) -> boolean`` as a temporary SQL function."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(grade STRING, subject STRING) "
        f"RETURNS BOOLEAN RETURN {pass_rule_sql('grade', 'subject')}")
    return name


def counted_score(score: str | Column = "score") -> Column:
    """The score as a double when, trimmed, it is a plain decimal number; else NULL."""
    trimmed = F.trim(_col(score))
    return F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast("double"))


def exam_year(year: str | Column = "year") -> Column:
    """The year as an integer when, trimmed, it is an integer; else NULL."""
    return F.trim(_col(year)).try_cast("int")
