"""Table snapshots: the directories written by loads, excluding files that have since been replaced.

Spark handles file listing, so this metadata does not grow with the number of unchanged files.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tiffinhouse.catalog import Table

FILE = "_file"


class TablePart(NamedTuple):
    """Metadata for one write's output directory: file count, size in bytes and URIs of replaced files."""

    files: int
    size: int
    replaced: Collection[str] = ()


def scan(spark: SparkSession, table: Table, paths: Collection[str]) -> DataFrame:
    """Read `paths` with each row's file URI in `FILE`. With no paths, return an empty DataFrame of the same schema."""
    if not paths:
        null_exprs = (
            f"CAST(NULL AS {data_type}) AS `{name}`"
            for name, data_type in {**table.columns, FILE: "string"}.items()
        )
        return spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")
    df = (
        spark.read.schema(table.schema)
        .option("recursiveFileLookup", True)
        .parquet(*paths)
    )
    return df.selectExpr("*", f"_metadata.file_path AS {FILE}")


def read_files(spark: SparkSession, table: Table, uris: Collection[str]) -> DataFrame:
    """Read files by the URIs returned from `scan`."""
    return scan(spark, table, [unquote(uri) for uri in uris]).drop(FILE)


@dataclass(frozen=True)
class TableVersion:
    """Snapshot of a table's parts, keyed by fully qualified directory path."""

    parts: Mapping[str, TablePart] = field(default_factory=dict)

    @property
    def size(self) -> int:
        """Estimated table size in bytes."""
        return sum(
            part.size * (part.files - len(part.replaced)) // part.files
            for part in self.parts.values()
        )

    def scan(self, spark: SparkSession, table: Table) -> DataFrame:
        """Read this version with the `FILE` column. Replaced files are pruned during planning and never opened."""
        df = scan(spark, table, self.parts)
        replaced_uris = [
            uri.replace("'", r"\'")
            for part in self.parts.values()
            for uri in part.replaced
        ]
        return (
            df.filter(f"""{FILE} NOT IN ('{"', '".join(replaced_uris)}')""")
            if replaced_uris
            else df
        )

    def read(self, spark: SparkSession, table: Table) -> DataFrame:
        """Read this version without the `FILE` column."""
        return self.scan(spark, table).drop(FILE)

    def after_write(
        self, output_dir: str, new_part: TablePart, replaced_uris: Collection[str] = ()
    ) -> TableVersion:
        """Return a version that adds `new_part` and excludes `replaced_uris`, dropping parts with no active files."""
        replaced_by_dir = {
            path: set(part.replaced) for path, part in self.parts.items()
        }
        for uri in replaced_uris:
            part_dir = unquote(uri)
            while part_dir and part_dir not in replaced_by_dir:
                part_dir = part_dir.rpartition("/")[0]
            replaced_by_dir[part_dir].add(uri)
        parts = {
            path: part._replace(replaced=sorted(replaced_by_dir[path]))
            for path, part in self.parts.items()
        }
        parts[output_dir] = new_part
        return TableVersion(
            {
                path: part
                for path, part in parts.items()
                if len(part.replaced) < part.files
            }
        )

    def folders_not_in(self, other: TableVersion) -> TableVersion:
        """Return a version containing only the parts whose directories are absent from `other`."""
        return TableVersion(
            {path: part for path, part in self.parts.items() if path not in other.parts}
        )

    def replaced_since(self, previous: TableVersion) -> set[str]:
        """Return the URIs of files replaced since `previous`, within directories common to both versions."""
        common_dirs = self.parts.keys() & previous.parts.keys()
        return {
            uri
            for path in common_dirs
            for uri in {*self.parts[path].replaced} - {*previous.parts[path].replaced}
        }
