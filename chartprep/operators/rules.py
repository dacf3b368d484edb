"""Value rules: one definition drives both a filter that enforces it and an audit that
reports its breaches.

A rule says what a valid value of one column looks like. NULL neither passes an
`allowed` or `range` rule nor breaks it: filters drop NULLs and audits do not report
them, so kept + reported rows can be fewer than the input. A `not_null` rule is
broken by NULL alone.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartprep import schema as S


@dataclass(frozen=True)
class Rule:
    """A value rule on one column.

    kind is `not_null`, `allowed` (exact, case-sensitive membership in `values`) or
    `range` (inclusive bounds; a missing bound leaves that side open).
    """

    column: str
    kind: str
    values: tuple[str, ...] = ()
    low: float | None = None
    high: float | None = None
    rule_id: int | None = None

    def _value(self) -> Column:
        return F.col(f"`{self.column}`")

    def holds(self, col: Column | None = None) -> Column:
        """The rule as a plain SQL predicate: NULL for a NULL value (except `not_null`).

        Filters use this form: a WHERE drops NULL just as it drops false, and the
        predicate stays simple enough for Spark to push into the Parquet scan.
        """
        c = self._value() if col is None else col
        if self.kind == "not_null":
            return c.isNotNull()
        if self.kind == "allowed":
            return c.cast("string").isin(list(self.values))
        if self.kind == "range":
            return self._within(c)
        raise ValueError(f"unknown rule kind {self.kind!r}")

    def passes(self, col: Column | None = None) -> Column:
        """True when the value satisfies the rule; never NULL."""
        return F.coalesce(self.holds(col), F.lit(False))

    def breaks(self, col: Column | None = None) -> Column:
        """True when a value is present and invalid (or absent, for `not_null`); never NULL."""
        c = self._value() if col is None else col
        if self.kind == "not_null":
            return c.isNull()
        return c.isNotNull() & ~self.passes(c)

    def _within(self, c: Column) -> Column:
        conds = []
        if self.low is not None:
            conds.append(c >= F.lit(self.low))
        if self.high is not None:
            conds.append(c <= F.lit(self.high))
        return reduce(lambda a, b: a & b, conds, F.lit(True))


def allowed(column: str, values: Iterable[str]) -> Rule:
    return Rule(column, "allowed", values=tuple(values))


def in_range(column: str, low: float | None, high: float | None) -> Rule:
    return Rule(column, "range", low=low, high=high)


def not_null(column: str) -> Rule:
    return Rule(column, "not_null")


def key_rule(column: str = "key") -> Rule:
    return allowed(column, S.PITCH_CLASSES)


def mode_rule(column: str = "mode") -> Rule:
    return allowed(column, S.MODES)


def feature_rules(columns: Sequence[str] = tuple(S.FEATURES)) -> list[Rule]:
    return [in_range(c, S.FEATURE_LOW, S.FEATURE_HIGH) for c in columns]


def all_pass(rules: Sequence[Rule]) -> Column:
    return reduce(lambda a, b: a & b, [r.passes() for r in rules], F.lit(True))


def any_break(rules: Sequence[Rule]) -> Column:
    return reduce(lambda a, b: a | b, [r.breaks() for r in rules], F.lit(False))


def enforce(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Keep rows that pass every rule, as one filter Catalyst can push down."""
    return df.where(reduce(lambda a, b: a & b, [r.holds() for r in rules], F.lit(True)))


def audit_rows(
    df: DataFrame, rules: Sequence[Rule], label: str, value_label: str, value_type: str = "string"
) -> DataFrame:
    """One row per input row and broken rule: the rule's column name, the bad value and
    every input column. Nothing is removed from the input; repeats report each time.

    Built from one scan: each row carries an array of (column, value) breaches that is
    exploded, so no rule needs its own pass or a shuffle.
    """
    breach = F.filter(
        F.array(
            *[
                F.when(
                    r.breaks(),
                    F.struct(
                        F.lit(r.column).alias("c"),
                        r._value().cast(value_type).alias("v"),
                    ),
                )
                for r in rules
            ]
        ),
        lambda x: x.isNotNull(),
    )
    cols = [F.col(f"`{c}`") for c in df.columns]
    return (
        df.select(F.explode(breach).alias("_breach"), *cols)
        .select(
            F.col("_breach.c").alias(label),
            F.col("_breach.v").alias(value_label),
            *cols,
        )
    )


def rules_from_table(rules_df: DataFrame) -> list[Rule]:
    """Read a rules table (rule_id, column_name, rule_kind, allowed_values, lower_bound,
    upper_bound) into rules.

    A rule set is configuration, a handful of rows, so it is read once to build one
    predicate that runs inside the scan; the data itself never leaves the executors.
    """
    rows = rules_df.select(
        "rule_id", "column_name", "rule_kind", "allowed_values", "lower_bound", "upper_bound"
    ).collect()
    out = []
    for r in sorted(rows, key=lambda r: r.rule_id):
        out.append(
            Rule(
                column=r.column_name,
                kind=r.rule_kind,
                values=tuple(v for v in (r.allowed_values or []) if v is not None),
                low=r.lower_bound,
                high=r.upper_bound,
                rule_id=r.rule_id,
            )
        )
    return out
