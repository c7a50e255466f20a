"""Table schema and constraint definitions. Parquet does not enforce constraints, so they are enforced at load time."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

TIMESTAMP_TYPE = "timestamp_ntz"
AMOUNT_TYPE = "decimal(14,2)"
TOTAL_TYPE = "decimal(18,2)"
NOW = "localtimestamp()"


@dataclass(frozen=True, eq=False, repr=False)
class Table:
    """Columns and constraints of a table.

    Attributes:
        columns: SQL type by column name, in table order.
        key: The unique key that an upsert matches on. A key containing a null never matches.
        generated_id: Whether the warehouse generates `id`; otherwise the input rows must supply it.
        nullable: Columns that may be null. All others are required.
        checks: SQL check constraints by rule name. As in SQL, a null result passes.
        foreign_keys: Maps each foreign key column to the table whose `id` it references.
        defaults: SQL defaults for columns missing from a batch. They never replace a null.
        lineage: Internal metadata columns added by the loads. Updates to them are not reported as changes.
        partition_by: SQL expression used to partition the table's files.
        sorted_by: The sort column within each file, which enables data skipping for selective reads.
    """

    layer: str
    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ("id",)
    generated_id: bool = False
    nullable: tuple[str, ...] = ()
    checks: Mapping[str, str] = field(default_factory=dict)
    foreign_keys: Mapping[str, Table] = field(default_factory=dict)
    defaults: Mapping[str, str] = field(default_factory=dict)
    lineage: tuple[str, ...] = ()
    partition_by: str | None = None
    sorted_by: str | None = None

    def __post_init__(self) -> None:
        referenced_columns = {
            *self.key,
            *self.nullable,
            *self.foreign_keys,
            *self.defaults,
            *self.lineage,
        }
        if unknown_columns := referenced_columns - set(self.columns):
            raise ValueError(
                f"{self.full_name} has no columns {sorted(unknown_columns)}"
            )

    def __repr__(self) -> str:
        return f"Table({self.full_name})"

    @property
    def full_name(self) -> str:
        """The layer-qualified table name, unique within a warehouse."""
        return f"{self.layer}.{self.name}"

    @property
    def schema(self) -> str:
        """The schema as a DDL string for Spark's readers."""
        return ", ".join(
            f"`{name}` {sql_type}" for name, sql_type in self.columns.items()
        )

    @property
    def content(self) -> list[str]:
        """The column names, excluding `lineage` columns."""
        return [name for name in self.columns if name not in self.lineage]

    @property
    def primary_key(self) -> tuple[str, ...]:
        """The columns that uniquely identify a stored row."""
        return ("id",) if "id" in self.columns else self.key


def non_negative_checks(*columns: str) -> dict[str, str]:
    """Return check constraints requiring each column to be non-negative."""
    return {f"{column}_not_negative": f"`{column}` >= 0" for column in columns}


def zero_defaults(*columns: str) -> dict[str, str]:
    """Return a default of zero for each column."""
    return dict.fromkeys(columns, "0")


def state_table(layer: str) -> Table:
    """Define a layer's load state table, which stores each workflow's cursor or progress as a JSON string."""
    return Table(
        layer,
        "load_state",
        {"id": "bigint", "workflow_key": "string", "workflow_settings": "string"},
        key=("workflow_key",),
        generated_id=True,
    )
