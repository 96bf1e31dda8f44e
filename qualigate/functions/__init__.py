"""Column expressions and rule definitions used by the checks."""

from qualigate.functions.expressions import (
    attribute_token,
    balanced_or,
    balanced_sum,
    priority_number,
    quoted,
    render_list,
    sorted_tokens,
    trim_spaces,
    utc_time_of_text,
    violation_json,
)
from qualigate.functions.rules import DEFAULT_RULES, NOT_NULL, Rule, RuleSet

__all__ = [
    "DEFAULT_RULES",
    "NOT_NULL",
    "Rule",
    "RuleSet",
    "attribute_token",
    "balanced_or",
    "balanced_sum",
    "priority_number",
    "quoted",
    "render_list",
    "sorted_tokens",
    "trim_spaces",
    "utc_time_of_text",
    "violation_json",
]
