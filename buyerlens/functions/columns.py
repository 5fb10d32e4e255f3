"""Helpers for naming and selecting columns."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import col, when

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Return ``value`` as a Column. Names are quoted because file headers may contain dots or backticks."""
    return value if isinstance(value, Column) else col(quoted(value))


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def make_unique_name(candidate: str, existing_names: Iterable[str]) -> str:
    """Append underscores to ``candidate`` until it differs from all ``existing_names``, ignoring case."""
    existing_names = {name.lower() for name in existing_names}
    while candidate.lower() in existing_names:
        candidate += "_"
    return candidate


def named(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key, for use in ``select`` or ``agg``."""
    return [value.alias(name) for name, value in columns.items()]


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def first_match(cases: Mapping[str, Column], otherwise: str | None = None) -> Column:
    """Build a CASE WHEN expression that returns the label of the first true condition."""
    (label, condition), *rest = cases.items()
    case_expr = when(condition, label)
    for label, condition in rest:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)
