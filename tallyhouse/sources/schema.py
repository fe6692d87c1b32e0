"""Schema definitions for a set of tables: column types, nullability, primary and foreign keys."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import count

from tallyhouse.functions.text import quote_identifier

_SQL_TYPE = re.compile(
    r"BOOLEAN|DATE|TIMESTAMP|INTEGER|BIGINT|TEXT|VARCHAR\(\d+\)|NUMERIC\(\d+,\d+\)"
)

# Maps each SQL type to its type family and Spark storage type.
_TYPES = {
    "BOOLEAN": ("boolean", "boolean"),
    "DATE": ("date", "date"),
    "TIMESTAMP": ("timestamp", "timestamp_ntz"),
    "INTEGER": ("integer", "int"),
    "BIGINT": ("integer", "bigint"),
    "NUMERIC": ("decimal", "decimal({},{})"),
    "VARCHAR": ("text", "string"),
    "TEXT": ("text", "string"),
}
MAX_DECIMAL_DIGITS = 38


@dataclass(frozen=True)
class Field:
    """A column definition. For a foreign key, `references` names the parent table."""

    name: str
    sql_type: str
    nullable: bool = False
    references: str | None = None

    def __post_init__(self) -> None:
        if not _SQL_TYPE.fullmatch(self.sql_type):
            raise ValueError(f"column {self.name} has the unknown type {self.sql_type}")

    @property
    def family(self) -> str:
        """The type family used to validate values; `text` accepts any format."""
        return _TYPES[self.sql_type.partition("(")[0]][0]

    @property
    def limits(self) -> tuple[int, ...]:
        """The length of a VARCHAR, or the precision and scale of a NUMERIC."""
        return tuple(map(int, re.findall(r"\d+", self.sql_type)))

    @property
    def spark_type(self) -> str:
        """The Spark storage type. Decimals over Spark's maximum precision are stored as strings."""
        if self.family == "decimal" and self.limits[0] > MAX_DECIMAL_DIGITS:
            return "string"
        return _TYPES[self.sql_type.partition("(")[0]][1].format(*self.limits)


@dataclass(frozen=True)
class Table:
    """A table definition. `file_name` defaults to `<name>.csv`."""

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    file_name: str = ""

    def __post_init__(self) -> None:
        if not self.file_name:
            object.__setattr__(self, "file_name", f"{self.name}.csv")
        if missing_columns := set(self.key) - set(self.column_names):
            raise ValueError(
                f"table {self.name} lacks its key columns {sorted(missing_columns)}"
            )

    @property
    def column_names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        """The table's schema as a DDL string for Spark readers."""
        return ", ".join(
            f"{quote_identifier(field.name)} {field.spark_type}"
            for field in self.fields
        )

    def allows_null(self, field: Field) -> bool:
        """Return whether the field accepts nulls. Primary key columns never do."""
        return field.nullable and field.name not in self.key


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key to `ref_table`; `slot` is its index among the foreign keys to that table."""

    table_name: str
    column_name: str
    ref_table: str
    slot: int


@dataclass(frozen=True)
class Schema:
    """An ordered collection of table definitions."""

    tables: tuple[Table, ...]

    def __post_init__(self) -> None:
        if len(set(self.table_names)) < len(self.tables):
            raise ValueError("two tables of the schema share a name")

    def __iter__(self) -> Iterator[Table]:
        return iter(self.tables)

    def __getitem__(self, name: str) -> Table:
        return {table.name: table for table in self}[name]

    @property
    def table_names(self) -> list[str]:
        return [table.name for table in self]

    @property
    def foreign_keys(self) -> list[ForeignKey]:
        """The foreign keys between tables in this schema."""
        slot_counters = {name: count() for name in self.table_names}
        return [
            ForeignKey(
                table.name,
                field.name,
                field.references,
                next(slot_counters[field.references]),
            )
            for table in self
            for field in table.fields
            if field.references in slot_counters
        ]

    def number_of(self, name: str) -> int:
        """Return the zero-based index of a table in the schema."""
        return self.table_names.index(name)

    def only(self, *names: str) -> Schema:
        """Return a schema of just the named tables. Foreign keys to others are not enforced."""
        return Schema(tuple(self[name] for name in names))

    def to_json(self, **metadata: object) -> str:
        """Serialize to editable JSON. `metadata` is informational and ignored by `from_json`."""
        return json.dumps({**asdict(self), **metadata}, indent=2, ensure_ascii=False)

    @classmethod
    def from_json(cls, text: str) -> Schema:
        """Parse a schema from JSON in the format produced by `to_json`."""
        schema = cls(
            tuple(
                Table(
                    entry["name"],
                    tuple(Field(**field) for field in entry["fields"]),
                    tuple(entry.get("key", ())),
                    entry.get("file_name", ""),
                )
                for entry in json.loads(text)["tables"]
            )
        )
        ref_tables = {
            field.references for table in schema for field in table.fields
        } - {None}
        if invalid_refs := ref_tables - {
            table.name for table in schema if len(table.key) == 1
        }:
            raise ValueError(
                f"referenced tables need a key of one column: {sorted(invalid_refs)}"
            )
        return schema
