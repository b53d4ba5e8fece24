"""Column rules: the role and cleaning rule of each measure column.

``column_rules`` is a small configuration table (one row per measure column),
so it is read once on the driver; its size is checked before collecting.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

MAX_RULES = 10_000


@dataclass(frozen=True)
class ColumnRule:
    column_name: str
    csv_header: str
    header_position: int
    value_type: str
    role: str
    zero_means_missing: bool
    fill: str | None


@dataclass(frozen=True)
class ColumnRules:
    rules: tuple[ColumnRule, ...]

    @classmethod
    def from_df(cls, df: DataFrame) -> "ColumnRules":
        head = df.select("column_name", "csv_header", "header_position", "value_type",
                         "role", "zero_means_missing", "fill").limit(MAX_RULES + 1).collect()
        if len(head) > MAX_RULES:
            raise ValueError("column_rules is a configuration table; it has too many rows")
        rules = sorted((ColumnRule(r.column_name, r.csv_header, int(r.header_position),
                                   r.value_type, r.role, bool(r.zero_means_missing), r.fill)
                        for r in head), key=lambda r: r.header_position)
        names = [r.column_name for r in rules]
        if len(set(names)) != len(names):
            raise ValueError("column_rules names a column twice")
        return cls(tuple(rules))

    @property
    def measures(self) -> list[str]:
        """All measure columns in canonical header order."""
        return [r.column_name for r in self.rules]

    @property
    def features(self) -> list[str]:
        return [r.column_name for r in self.rules if r.role == "feature"]

    @property
    def label(self) -> str:
        labels = [r.column_name for r in self.rules if r.role == "label"]
        if len(labels) != 1:
            raise ValueError("column_rules must name exactly one label column")
        return labels[0]

    @property
    def zero_missing(self) -> list[str]:
        return [r.column_name for r in self.rules if r.zero_means_missing]

    def rule(self, name: str) -> ColumnRule:
        for r in self.rules:
            if r.column_name == name:
                return r
        raise KeyError(name)

    def fill_rule(self, name: str) -> str:
        fill = self.rule(name).fill
        return fill or "median"

    def check_columns(self, df: DataFrame) -> None:
        """A rule that names a column the table lacks is an error."""
        missing = [c for c in self.measures if c not in df.columns]
        if missing:
            raise ValueError(f"columns named by column_rules are missing: {missing}")
