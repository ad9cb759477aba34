"""Column expressions: every rule here is built from Spark's JVM-side functions."""

from learnlytics.functions.engagement import completion_percent, completion_points
from learnlytics.functions.exams import (
    counted_score,
    exam_year,
    pass_rule_sql,
    passed,
    register_pass_rule,
)
from learnlytics.functions.logs import (
    extract_level,
    month_name,
    parse_line_date,
    parse_log_datetime,
    split_log_line,
)
from learnlytics.functions.text import (
    is_caption_text,
    is_int32,
    is_noise_token,
    normalize_token,
    split_tokens,
    strip_carriage_return,
)
from learnlytics.functions.views import decoded_text, epoch_micros, floor_to

__all__ = [
    "completion_percent", "completion_points", "counted_score", "decoded_text",
    "epoch_micros", "exam_year", "extract_level", "floor_to", "is_caption_text", "is_int32",
    "is_noise_token", "month_name", "normalize_token", "parse_line_date",
    "parse_log_datetime", "pass_rule_sql", "passed", "register_pass_rule",
    "split_log_line", "split_tokens", "strip_carriage_return",
]
