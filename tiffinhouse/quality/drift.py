"""Profile the schemaless staging tables to detect schema drift before it breaks a load."""

from pyspark.sql import DataFrame, SparkSession

from tiffinhouse.catalog import stg
from tiffinhouse.functions.json_fields import field_types
from tiffinhouse.functions.sql import named_exprs, union_all, with_barrier_column
from tiffinhouse.operators.spreading import spread
from tiffinhouse.sources.folder import open_tables


def profile_fields(documents_df: DataFrame) -> DataFrame:
    """Return the document count and first and last seen timestamps per table, top-level field and JSON type.

    Expects the columns `table_name`, `text` (JSON) and `seen_ts`. Documents that are not JSON objects are counted
    under an empty field name, with the type 'invalid'.
    """
    fields_df = with_barrier_column(documents_df, "fields", field_types("text")).filter(
        "fields IS NULL OR size(fields) > 0"
    )
    exploded_df = fields_df.selectExpr("table_name", "seen_ts", "inline_outer(fields)")
    group_cols = named_exprs(
        field_name="coalesce(key, '')", json_type="coalesce(json_type, 'invalid')"
    )
    return exploded_df.groupBy("table_name", *group_cols).agg(
        *named_exprs(
            doc_count="count(*)", first_seen="min(seen_ts)", last_seen="max(seen_ts)"
        )
    )


def json_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """List the fields and JSON types that occur in each staging table, with their first and last seen timestamps."""
    tables = open_tables(spark, folder)
    return profile_fields(
        union_all(
            spread(tables.read(table), "id").select(
                *named_exprs(
                    table_name=f"'{table.name}'",
                    text=stg.get_json_column(table),
                    seen_ts=stg.get_timestamp_column(table),
                )
            )
            for table in stg.JSON_TABLES
        )
    )
