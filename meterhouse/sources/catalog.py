"""Catalog views that let SQL users query stored tables by name."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from meterhouse.schemas import LINEAGE_COLUMNS
from meterhouse.sources.tables import DELETED_COLUMN, Table


def create_or_replace_view(table: Table, name: str) -> None:
    """Create or replace the view `<database>.<table>` over the table's current snapshot."""
    spark = table.folder.spark
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.rpartition('.')[0]}")
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {_build_snapshot_sql(table)}")


def _build_snapshot_sql(table: Table) -> str:
    snapshot = table.read(with_deleted=True)
    nonempty_versions = {part.version for part in table.parts()}
    base_queries = [f"SELECT {_build_aligned_select_list(snapshot, [])} WHERE false"]
    upsert_queries = []
    for write in (
        write for write in table.live_writes() if write.version in nonempty_versions
    ):
        quoted_path = _quote_identifier(table.path_of(write.version))
        select_body = f"{_build_aligned_select_list(snapshot, table.read_writes([write]).columns)} FROM parquet.{quoted_path}"
        if write.kind == "upsert":
            upsert_queries.append(f"SELECT {write.version} AS _version, {select_body}")
        else:
            base_queries.append(f"SELECT {select_body}")

    select_list = ", ".join(
        _quote_identifier(column)
        for column in snapshot.columns
        if column not in (DELETED_COLUMN, *LINEAGE_COLUMNS)
    )
    not_deleted = (
        f"{DELETED_COLUMN} IS NOT TRUE"
        if DELETED_COLUMN in snapshot.columns
        else "true"
    )
    base_sql = f"SELECT {select_list} FROM ({' UNION ALL '.join(base_queries)}) base"
    if not upsert_queries:
        return f"{base_sql} WHERE {not_deleted}"
    keys = list(map(_quote_identifier, table.key))
    join_condition = " AND ".join(f"base.{key} <=> changes.{key}" for key in keys)
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY _version DESC"
    ranked_sql = f"SELECT *, row_number() OVER ({window_spec}) AS _place FROM changes"
    return f"""
        WITH changes AS ({" UNION ALL ".join(upsert_queries)})
        {base_sql} LEFT ANTI JOIN changes ON {join_condition} WHERE {not_deleted}
        UNION ALL SELECT {select_list} FROM ({ranked_sql}) WHERE _place = 1 AND {not_deleted}
    """


def _build_aligned_select_list(df: DataFrame, available_columns: Sequence[str]) -> str:
    """Build a SELECT list matching the schema of `df`, with typed nulls for columns not in `available_columns`."""
    return ", ".join(
        (
            _quote_identifier(name)
            if name in available_columns
            else f"CAST(NULL AS {dtype}) AS {_quote_identifier(name)}"
        )
        for name, dtype in df.dtypes
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
