"""Read and write test datasets: Parquet tables paired with their rows as Python lists."""

from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tiffinhouse.catalog import src, stg

TABLES = (
    *stg.JSON_TABLES,
    stg.LOAD_STATE,
    src.DOC_FEED,
    src.OUTBOX_FEED,
    src.API_PAGES,
    src.BONUS_USERS,
    src.BONUS_RANKS,
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(19,5)": pa.decimal128(19, 5),
}


@dataclass(frozen=True)
class Dataset:
    folder: str
    data: dict[str, list[dict]]


def write_table(table, rows, path):
    columns = [
        (name, _ARROW_TYPES[data_type])
        for name, data_type in table.columns.items()
        if name not in table.lineage
    ]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(columns)), path)


def write_dataset(folder, **data):
    """Write every table to Parquet. Tables not provided in `data` are written empty."""
    for table in TABLES:
        write_table(
            table, data.setdefault(table.name, []), f"{folder}/{table.name}.parquet"
        )
    return Dataset(str(folder), data)


def read_dataset(folder):
    return Dataset(
        str(folder),
        {
            table.name: pq.read_table(f"{folder}/{table.name}.parquet").to_pylist()
            for table in TABLES
        },
    )
