"""Table definitions for the source (`src`), staging (`stg`), detail (`dds`) and data mart (`cdm`) layers."""

from tiffinhouse.catalog import cdm, dds, src, stg
from tiffinhouse.catalog.table import Table

WAREHOUSE_TABLES = (*stg.TABLES, *dds.TABLES, *cdm.TABLES)

__all__ = ["WAREHOUSE_TABLES", "Table", "cdm", "dds", "src", "stg"]
