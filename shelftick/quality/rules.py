"""Validation rules as SQL expressions, so an entire rule set is evaluated during the table scan."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable
from dataclasses import dataclass, replace
from enum import StrEnum
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftick.functions.text import sql_list, sql_text

FINDINGS_PER_BITMASK = 63

# SQL string literals and quoted identifiers, and divisions and casts that fail a job on bad input.
QUOTED_TEXT_PATTERN = re.compile(r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`""")
UNSAFE_SQL_PATTERN = re.compile(
    r"""[/%] | :: | \b div \b | \b (?: p?mod | cast | boolean | (?:tiny|small|big)?int | float
        | double | decimal | date | timestamp | to_(?:number|date|timestamp\w*) ) \s* \(""",
    re.IGNORECASE | re.VERBOSE,
)


class Severity(StrEnum):
    """Issue severity levels, in ascending order."""

    INFO = "info"
    WARNING = "warning"
    ERROR = "error"
    CRITICAL = "critical"

    @property
    def invalidates(self) -> bool:
        """Whether an issue of this severity excludes its row from the validated tables."""
        return self in (Severity.ERROR, Severity.CRITICAL)


@dataclass(frozen=True)
class Rule:
    """A validation rule for one field. Its SQL expressions may reference any column of the row.

    As with a CHECK constraint, a row violates the rule if `holds` is false and passes if it is
    null. `message` describes the violation. The optional `failure` is null when the rule can be
    evaluated and otherwise gives the reason; such rows get an error instead of failing the job.
    If `never_null` is set, `holds` is used as is, which allows predicate pushdown to Parquet.
    """

    field: str
    name: str
    severity: Severity
    holds: str
    message: str
    failure: str | None = None
    never_null: bool = False


def validate_rule_guards(rule: Rule) -> None:
    """Raise ValueError if the rule divides or casts without a `failure` expression."""
    unsafe_match = UNSAFE_SQL_PATTERN.search(
        QUOTED_TEXT_PATTERN.sub("", f"{rule.holds} {rule.message}")
    )
    if unsafe_match and rule.failure is None:
        raise ValueError(
            f"Rule {rule.name} could stop the job at {unsafe_match[0]!r}; "
            "build it with sql_rule and quotient, converted or attempt"
        )


@dataclass(frozen=True)
class Finding:
    """An issue type a rule can report. `absent` is a non-null SQL predicate, true on a pass."""

    field: str
    rule: str
    severity: Severity
    absent: str
    message: str
    rule_failed: bool = False


def _build_findings(rule: Rule) -> list[Finding]:
    passes_sql = (
        f"({rule.holds})" if rule.never_null else f"(({rule.holds}) IS NOT FALSE)"
    )
    violation = Finding(
        rule.field, rule.name, Severity(rule.severity), passes_sql, rule.message
    )
    if rule.failure is None:
        return [violation]
    evaluable_sql = f"(({rule.failure}) IS NULL)"
    error_message_sql = f"concat('Validation error: ', {rule.failure})"
    return [
        replace(
            violation,
            absent=f"CASE WHEN {evaluable_sql} THEN {passes_sql} ELSE true END",
        ),
        Finding(
            rule.field,
            rule.name,
            Severity.ERROR,
            evaluable_sql,
            error_message_sql,
            rule_failed=True,
        ),
    ]


@dataclass(frozen=True)
class RuleSet:
    """The validation rules for one record type, in reporting order.

    `source` labels the record type in reports, `row_id` is the column that identifies a row, and
    `entity` is the column that identifies the entity the row describes.
    """

    source: str
    row_id: str
    entity: str
    rules: tuple[Rule, ...]

    def with_rules(self, *rules: Rule) -> RuleSet:
        """Return a copy with `rules` appended. Raise if any has an unguarded division or cast."""
        for rule in rules:
            validate_rule_guards(rule)
        return replace(self, rules=self.rules + rules)

    def only(self, names: Collection[str]) -> RuleSet:
        """Return a copy containing only the named rules."""
        return replace(
            self, rules=tuple(rule for rule in self.rules if rule.name in names)
        )

    @property
    def findings(self) -> list[Finding]:
        """All issue types these rules can report."""
        return [finding for rule in self.rules for finding in _build_findings(rule)]

    def is_valid(self) -> Column:
        """Test that a row has no error or critical issues. Lower severities are not evaluated."""
        return F.expr(
            _no_findings_sql(f for f in self.findings if f.severity.invalidates)
        )

    def valid(self, df: DataFrame) -> DataFrame:
        """Return the rows with no error or critical issues."""
        return df.where(self.is_valid())

    def reasons(self) -> Column:
        """Return a row's error and critical issues as a sorted array of `FIELD:RULE` strings."""
        reasons_sql = ", ".join(
            f"IF({f.absent}, NULL, {sql_text(f'{f.field}:{f.rule}')})"
            for f in self.findings
            if f.severity.invalidates
        )
        return F.expr(f"sort_array(array_compact(array({reasons_sql})))")

    def rejected(self, df: DataFrame) -> DataFrame:
        """Return the invalid rows, with `source`, `row_id`, `entity` and `reasons` added."""
        return df.where(~self.is_valid()).select(
            F.lit(self.source).alias("source"),
            F.col(self.row_id).alias("row_id"),
            F.col(self.entity).alias("entity"),
            self.reasons().alias("reasons"),
            "*",
        )

    def issues(self, df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return one row per issue, including `passthrough_cols` from the input row.

        Each issue has `source`, `row_id`, `finding` (its index in `findings`), `field`, `rule`,
        `severity`, `rule_failed`, `message` and the offending `value` as a string.
        """
        findings = self.findings
        bitmasks_sql = ", ".join(
            " | ".join(
                f"IF({f.absent}, 0L, {1 << bit}L)" for bit, f in enumerate(chunk)
            )
            for chunk in batched(findings, FINDINGS_PER_BITMASK)
        )
        last_bit = min(len(findings), FINDINGS_PER_BITMASK) - 1
        # Evaluate each rule once into a bitmask, then expand only the rows with a bit set.
        return (
            df.selectExpr("*", f"posexplode(array({bitmasks_sql})) AS (_word, _raised)")
            .where("_raised != 0")
            .selectExpr("*", f"explode(sequence(0, {last_bit})) AS _bit")
            .where("bit_get(_raised, _bit) = 1")
            .selectExpr("*", f"_word * {FINDINGS_PER_BITMASK} + _bit AS finding")
            .selectExpr(
                f"{sql_text(self.source)} AS source",
                f"{self.row_id} AS row_id",
                *passthrough_cols,
                "finding",
                *self.labels(),
                f"{_case_by_finding_sql(str(f.rule_failed) for f in findings)} AS rule_failed",
                f"{_case_by_finding_sql(f.message for f in findings)} AS message",
                f"{_case_by_finding_sql(f'string({f.field})' for f in findings)} AS value",
            )
        )

    def tallies(self, df: DataFrame, *batch_cols: str) -> DataFrame:
        """Return each batch's `source`, `total_records`, `valid_records` and `hits` per finding.

        Runs in a single pass and shuffles only partial counts.
        """
        findings = list(enumerate(self.findings))
        pass_flags_df = df.selectExpr(
            *batch_cols, *(f"{f.absent} AS ok{i}" for i, f in findings)
        )
        valid_sql = " AND ".join(
            ["true", *(f"ok{i}" for i, f in findings if f.severity.invalidates)]
        )
        issue_counts_sql = ", ".join(f"sum(int(NOT ok{i}))" for i, _ in findings)
        return pass_flags_df.groupBy(
            F.lit(self.source).alias("source"), *batch_cols
        ).agg(
            F.count("*").alias("total_records"),
            F.expr(f"count_if({valid_sql})").alias("valid_records"),
            F.expr(f"array({issue_counts_sql})").alias("hits"),
        )

    def issue_count(self, severity: Severity) -> Column:
        """Count a row's issues of the given `severity`."""
        issue_flags = [
            f"int(NOT {f.absent})" for f in self.findings if f.severity == severity
        ]
        return F.expr(" + ".join(["0", *issue_flags]))

    def labels(self) -> list[str]:
        """Return SQL expressions mapping the `finding` column to `field`, `rule` and `severity`."""
        return [
            f"array({sql_list(getattr(f, label) for f in self.findings)})[finding] AS {label}"
            for label in ("field", "rule", "severity")
        ]


def _no_findings_sql(findings: Iterable[Finding]) -> str:
    return " AND ".join(["true", *(finding.absent for finding in findings)])


def _case_by_finding_sql(values: Iterable[str]) -> str:
    cases = " ".join(f"WHEN {i} THEN {value}" for i, value in enumerate(values))
    return f"CASE finding {cases} END"
