"""qualigate: a metadata-driven data-quality gate on Spark.

A bindings table ties rule codes, a severity (Reject or Warning) and a
priority to the columns of a record table. One pass over the records yields
the violations with their lineage, an audit of every offending record, the
records fit to pass downstream and the quarantined ones.
"""

from qualigate.functions.rules import DEFAULT_RULES, NOT_NULL, Rule, RuleSet
from qualigate.operators.checks import CheckPlan, RunStamp

__all__ = ["DEFAULT_RULES", "NOT_NULL", "CheckPlan", "Rule", "RuleSet", "RunStamp"]
