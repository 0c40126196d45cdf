"""Dataset specs: which columns a delimited dataset has, their logical types and roles.

A spec names its table, the source files' delimiter, SQL rules every kept row must
satisfy, whether the data is a time series, and per column: position, name, logical
type and roles. Roles drive the outlier job:

* ``identifier``  names the row in the output
* ``categorical`` a grouping key; every row is scored against its peer group
* ``feature``     a scored column
* ``state``       the state of a time series
* ``similarity_tolerance`` an edit distance under which spelling variants merge (0 = exact)
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Any, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Logical type names a spec may use, with the Spark type each maps to.
LOGICAL_TYPES: dict[str, T.DataType] = {
    "STRING": T.StringType(),
    "DOUBLE": T.DoubleType(),
    "BIGINT": T.LongType(),
    "DATE": T.TimestampType(),
    "TIMESTAMP": T.TimestampType(),
    "BOOLEAN": T.BooleanType(),
    "NULL": T.StringType(),
}


class SpecError(ValueError):
    """A spec that cannot be run: unknown type, missing role, unknown name."""


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    data_type: str
    position: int | None = None
    identifier: bool = False
    categorical: bool = False
    state: bool = False
    feature: bool = False
    similarity_tolerance: float = 0.0
    standardize: bool = True

    def __post_init__(self) -> None:
        kind = (self.data_type or "").strip().upper()
        if kind not in LOGICAL_TYPES:
            raise SpecError(f"column {self.name!r}: unknown data type {self.data_type!r}")
        object.__setattr__(self, "data_type", kind)

    @property
    def spark_type(self) -> T.DataType:
        return LOGICAL_TYPES[self.data_type]

    @property
    def is_date(self) -> bool:
        return self.data_type in ("DATE", "TIMESTAMP")


@dataclass(frozen=True)
class DatasetSpec:
    spec_name: str
    table_name: str
    columns: tuple[ColumnSpec, ...]
    delimiter: str = ","
    time_series: bool = False
    static_rules: tuple[str, ...] | None = None
    extra: dict[str, Any] = field(default_factory=dict, compare=False)

    def __post_init__(self) -> None:
        names = [c.name for c in self.columns]
        if len(set(names)) != len(names):
            raise SpecError(f"spec {self.spec_name!r}: repeated column names {names}")

    # Roles -------------------------------------------------------------------------
    def _names(self, pred) -> list[str]:
        return [c.name for c in self.columns if pred(c)]

    @property
    def identifier(self) -> str | None:
        ids = self._names(lambda c: c.identifier)
        return ids[0] if ids else None

    @property
    def categories(self) -> list[str]:
        return self._names(lambda c: c.categorical)

    @property
    def features(self) -> list[ColumnSpec]:
        return [c for c in self.columns if c.feature]

    @property
    def states(self) -> list[str]:
        return self._names(lambda c: c.state)

    @property
    def time_column(self) -> str | None:
        """The last DATE column that is a feature or the identifier and not a category."""
        cands = [c.name for c in self.columns if c.is_date and (c.feature or c.identifier) and not c.categorical]
        return cands[-1] if cands else None

    def column(self, name: str) -> ColumnSpec:
        for c in self.columns:
            if c.name == name:
                return c
        raise SpecError(f"spec {self.spec_name!r} has no column {name!r}")

    @property
    def rules(self) -> tuple[str, ...]:
        return tuple(self.static_rules or ())

    def scorer(self) -> str:
        """The scorer the column roles call for; the first matching rule wins.

        1. exactly one feature, of type DOUBLE: ``robust_zscore`` (even for a time series)
        2. a time series: ``transitions``
        3. anything else: ``histogram``
        """
        feats = self.features
        if len(feats) == 1 and feats[0].data_type == "DOUBLE":
            return "robust_zscore"
        if self.time_series:
            if not self.states:
                raise SpecError(f"spec {self.spec_name!r}: a time series needs a state column")
            if self.time_column is None:
                raise SpecError(f"spec {self.spec_name!r}: a time series needs a DATE feature")
            return "transitions"
        if not feats:
            raise SpecError(f"spec {self.spec_name!r} has no feature column")
        return "histogram"

    # Construction ------------------------------------------------------------------
    @classmethod
    def from_dict(cls, d: dict[str, Any]) -> "DatasetSpec":
        """Build from a mapping with either snake_case keys (as in a spec table) or the
        camelCase keys of JSON spec files (``recordSchema``, ``staticRules``...)."""

        def get(*keys, default=None):
            for k in keys:
                if k in d and d[k] is not None:
                    return d[k]
            return default

        cols = []
        for c in get("record_schema", "recordSchema", default=[]):
            c = dict(c)
            cols.append(
                ColumnSpec(
                    name=c.get("name"),
                    data_type=c.get("data_type", c.get("dataType")),
                    position=c.get("position"),
                    identifier=bool(c.get("identifier") or False),
                    categorical=bool(c.get("categorical") or False),
                    state=bool(c.get("state") or False),
                    feature=bool(c.get("feature") or False),
                    similarity_tolerance=float(c.get("similarity_tolerance", c.get("similarityTolerance")) or 0.0),
                    standardize=bool(c.get("standardize", True)),
                )
            )
        rules = get("static_rules", "staticRules")
        return cls(
            spec_name=get("spec_name", "specName", "fileName", default="spec"),
            table_name=get("table_name", "tableName", default=get("fileName", default="")),
            columns=tuple(cols),
            delimiter=get("delimiter", default=","),
            time_series=bool(get("time_series", "timeSeries", default=False)),
            static_rules=tuple(rules) if rules is not None else None,
        )


def specs_from_table(specs: DataFrame, names: Iterable[str] | None = None) -> list[DatasetSpec]:
    """Read specs from a spec table (one row per spec). Specs are configuration: the
    table holds a handful of rows, so they are brought to the driver to plan the jobs."""
    if names is not None:
        names = list(names)
        specs = specs.filter(F.col("spec_name").isin(names))
    rows = specs.orderBy("spec_name").collect()
    out = [DatasetSpec.from_dict(r.asDict(recursive=True)) for r in rows]
    if names is not None:
        found = {s.spec_name for s in out}
        missing = [n for n in names if n not in found]
        if missing:
            raise SpecError(f"no spec named {missing}")
    return out


def spec_from_table(specs: DataFrame, name: str) -> DatasetSpec:
    """The spec called ``name`` from a spec table."""
    return specs_from_table(specs, [name])[0]
