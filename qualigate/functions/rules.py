"""Rule codes and what they check.

A binding names rule codes; each enforced code maps to a predicate on one
column. `DQ6` (not null) is the rule the checks enforce out of the box; `DQ1`
is a recognised code that checks nothing. Callers add their own codes as
Column predicates with `RuleSet.with_rule`.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """One enforced rule code.

    fails: given the attribute's column, true where the value breaks the rule.
    error_value: text recorded as the violation's ErrVal.
    message: builds ErrMsg from the attribute name.
    """

    code: str
    error_code: str
    fails: Callable[[Column], Column]
    error_value: Callable[[Column], Column] = field(default=lambda c: F.lit("null"))
    message: Callable[[str], str] = field(default=lambda a: a + " column has null value")
    # True when ErrVal is the same for every row, so tokens can be literals.
    constant_error_value: str | None = "null"
    # True when `fails` never yields NULL, so no NULL guard is needed.
    never_null: bool = False
    # The same predicate as SQL over a quoted column name, when it has one;
    # lets very wide checks be built as one expression.
    fails_sql: Callable[[str], str] | None = None


NOT_NULL = Rule(
    code="DQ6",
    error_code="ER6",
    fails=lambda c: c.isNull(),
    error_value=lambda c: F.lit("null"),
    message=lambda a: a + " column has null value",
    constant_error_value="null",
    never_null=True,
    fails_sql=lambda column: f"{column} IS NULL",
)


@dataclass(frozen=True)
class RuleSet:
    """Enforced rules by code, plus codes accepted that check nothing."""

    rules: Mapping[str, Rule]
    no_op: frozenset[str] = frozenset({"DQ1"})

    def get(self, code: str) -> Rule | None:
        """The enforced rule of a code, or None."""
        return self.rules.get(code)

    def knows(self, code: str) -> bool:
        """True for an enforced code or one that checks nothing."""
        return code in self.rules or code in self.no_op

    @property
    def enforced_codes(self) -> list[str]:
        """Codes that check something, sorted."""
        return sorted(self.rules)

    def with_rule(self, rule: Rule) -> RuleSet:
        """A copy that also enforces `rule` (replacing a rule of the same code)."""
        merged = dict(self.rules)
        merged[rule.code] = rule
        return RuleSet(merged, self.no_op - {rule.code})


DEFAULT_RULES = RuleSet({NOT_NULL.code: NOT_NULL})


def legacy_message(attribute: str, severity: str) -> str:
    """Legacy messages of the not-null rule, kept for consumers that match
    on them: the misspelt word, and only the first character of the attribute
    on warnings."""
    head = attribute if severity == "Reject" else attribute[:1]
    return head + " cloumn has null Value"
