"""Fill policies for missing values in a regular series.

A policy maps a ``FillContext`` to a column. ``build_neighbour_columns`` computes the policy inputs
in one sorted pass, and Catalyst prunes the columns a policy does not use.
"""

from collections.abc import Callable, Sequence
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, pmod, try_divide, when


class Point(NamedTuple):
    position: Column
    value: Column

    def only_if(self, condition: Column) -> "Point":
        return Point(self.position, when(condition, self.value))


class FillContext(NamedTuple):
    """A position in a series, its nullable value, and the nearest non-null point on each side."""

    position: Column
    value: Column
    before: Point
    after: Point


FillPolicy = Callable[[FillContext], Column]


def interpolate_at(position: Column, before: Point, after: Point) -> Column:
    """Linearly interpolate the value at ``position`` from two points."""
    slope = try_divide(after.value - before.value, after.position - before.position)
    return before.value + slope * (position - before.position)


def unfilled(slot: FillContext) -> Column:
    """Leave missing values as null."""
    return slot.value


def zero(slot: FillContext) -> Column:
    """Fill missing values with 0."""
    return coalesce(slot.value, lit(0.0))


def linear(slot: FillContext) -> Column:
    """Interpolate interior gaps, forward-fill trailing gaps and leave leading gaps null."""
    interpolated = interpolate_at(slot.position, slot.before, slot.after)
    return coalesce(slot.value, interpolated, slot.before.value)


def per_page(policy: FillPolicy, page_size: int) -> FillPolicy:
    """Apply ``policy`` independently to each page of positions (1 to ``page_size``, and so on)."""

    def fill(slot: FillContext) -> Column:
        page_start = slot.position - pmod(slot.position - 1, lit(page_size))
        before = slot.before.only_if(slot.before.position >= page_start)
        after = slot.after.only_if(slot.after.position < page_start + page_size)
        return policy(slot._replace(before=before, after=after))

    return fill


def up_to_position(policy: FillPolicy, last_position: Column) -> FillPolicy:
    """Apply ``policy`` as if the series had no values beyond ``last_position``."""

    def fill(slot: FillContext) -> Column:
        return policy(
            slot._replace(
                after=slot.after.only_if(slot.after.position <= last_position)
            )
        )

    return fill


def build_neighbour_columns(
    key: Sequence[str],
    position_column: str,
    value_columns: Sequence[str],
    origin: str = "0",
) -> list[str]:
    """Build SQL expressions for each column's last non-null point up to a row and first after it.

    Positions are relative to the SQL expression ``origin``. ``lead ... IGNORE NULLS`` looks
    ahead in linear time; an unbounded following frame would be rescanned for every row.
    """
    window_spec = f"PARTITION BY {', '.join(key)} ORDER BY {position_column}"
    templates = {
        "before": f"last({{}}) IGNORE NULLS OVER ({window_spec} ROWS UNBOUNDED PRECEDING)",
        "after": f"lead({{}}) IGNORE NULLS OVER ({window_spec})",
    }
    columns = []
    for name, (side, template) in product(value_columns, templates.items()):
        neighbour_position = template.format(
            f"IF({name} IS NULL, NULL, {position_column})"
        )
        columns.append(f"{neighbour_position} - ({origin}) AS _{name}_{side}_position")
        columns.append(f"{template.format(name)} AS _{name}_{side}_value")
    return columns


def get_neighbours(name: str) -> tuple[Point, Point]:
    """Return a value column's previous and next points, as built by ``build_neighbour_columns``."""
    before, after = (
        Point(col(f"_{name}_{side}_position"), col(f"_{name}_{side}_value"))
        for side in ("before", "after")
    )
    return before, after


def fill_nulls(
    df: DataFrame,
    key: Sequence[str],
    position_column: str,
    value_columns: Sequence[str],
    policy: FillPolicy = linear,
) -> DataFrame:
    """Fill nulls in each value column independently, without adding rows.

    ``position_column`` must be numeric and unique within a key.
    """
    filled_columns = {
        name: policy(
            FillContext(col(position_column), col(name), *get_neighbours(name))
        )
        for name in value_columns
    }
    neighbours_df = df.selectExpr(
        "*", *build_neighbour_columns(key, position_column, value_columns)
    )
    return neighbours_df.withColumns(filled_columns).select(*df.columns)
