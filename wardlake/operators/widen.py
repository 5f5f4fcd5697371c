"""Expand map columns with dynamic keys into top-level columns, for staging tables that support schema evolution.

Each table stores a mapping from source field to column name. The mapping is append-only, so a column always refers to
the same field, even if later loads introduce similarly spelled field names.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    arrays_zip,
    col,
    concat,
    explode,
    from_json,
    lit,
    map_entries,
    map_filter,
    map_keys,
    size,
    sort_array,
    transform,
    when,
)

from wardlake.functions.names import make_names_unique, quoted, safe_names
from wardlake.operators.rows import with_columns_evaluated_once
from wardlake.sinks.tables import DAY_FOLDERS, Table
from wardlake.storage import Folder

RESERVED_COLUMNS = ("other_fields", "loaded_at", "load_id", *DAY_FOLDERS)
COLUMNS_FILE = "_columns.json"


def collect_fields_by_table(
    df: DataFrame, table: Column | str, field_names: Column
) -> Mapping[str, list[str]]:
    """Collect the field names for each target table in a single pass, most frequent first."""
    counts = (
        df.select(table, explode(field_names))
        .toDF("table", "name")
        .groupBy("table", "name")
        .count()
    )
    fields_by_table = defaultdict(list)
    for table_name, name, _ in sorted(
        counts.collect(), key=lambda row: (-row["count"], row["name"])
    ):
        fields_by_table[table_name].append(name)
    return fields_by_table


def read_column_mapping(table: Table) -> dict[str, str]:
    """Read the field-to-column mapping for all fields ever loaded into the table."""
    folder = Folder(table.path)
    return json.loads(folder.read(COLUMNS_FILE)) if folder.has(COLUMNS_FILE) else {}


def _extract_map_values(map_column: Column, sorted_keys: Sequence[str]) -> Column:
    """Return an array with the map's value for each of ``sorted_keys``.

    Each key lookup scans the whole map, so pad the map with nulls for the missing keys and sort it once instead.
    """
    requested_keys = from_json(lit(json.dumps(sorted_keys)), "array<string>")
    missing_keys = array_except(requested_keys, map_keys(map_column))
    null_entries = arrays_zip(missing_keys, array()).cast(
        "array<struct<key: string, value: string>>"
    )
    keys_match = size(map_column) + size(missing_keys) == len(sorted_keys)
    sorted_values = sort_array(concat(map_entries(map_column), null_entries))["value"]
    return when(keys_match, sorted_values).otherwise(
        transform(requested_keys, lambda key: map_column[key])
    )


def expand_map_to_columns(
    df: DataFrame,
    table: Table,
    keys: Sequence[str] | None = None,
    map_column: str = "fields",
) -> DataFrame:
    """Expand a map column into one column per key, first adding any new keys to the table's column mapping.

    Pass ``keys`` if the map keys are already known. Keys that sanitize to an empty name stay in ``other_fields``.
    """
    if keys is None:
        keys = collect_fields_by_table(df, lit(table.path), map_keys(map_column))[
            table.path
        ]
    base_columns, mapping = [
        column for column in df.columns if column != map_column
    ], read_column_mapping(table)
    new_keys = [key for key in keys if key not in mapping]
    new_columns = make_names_unique(
        safe_names(new_keys),
        reserved=(*base_columns, *RESERVED_COLUMNS, *mapping.values()),
        fold=str.lower,
    )
    if any(new_columns):
        mapping |= {key: column for key, column in zip(new_keys, new_columns) if column}
        Folder(table.path).write(COLUMNS_FILE, json.dumps(mapping).encode())
    sorted_keys = sorted(keys)
    unmapped_keys = [key for key in keys if key not in mapping]
    other_fields = map_filter(map_column, lambda key, _: key.isin(unmapped_keys))
    values_df = with_columns_evaluated_once(
        df,
        _values=_extract_map_values(col(map_column), sorted_keys),
        _others=other_fields,
    )
    value_exprs = (
        f"_values[{i}] as {quoted(mapping[key])}"
        for i, key in enumerate(sorted_keys)
        if key in mapping
    )
    return values_df.selectExpr(
        *map(quoted, base_columns), *value_exprs, "_others as other_fields"
    )


def read_fields(
    table: Table, columns: Sequence[str], field_names: Sequence[str]
) -> DataFrame:
    """Read staging table ``columns`` plus the given fields under their source names. Fields never loaded are null."""
    mapping = {
        name: column
        for name, column in read_column_mapping(table).items()
        if name in field_names
    }
    values = (
        col(mapping[name]) if name in mapping else lit(None).cast("string")
        for name in field_names
    )
    return (
        table.read_text([*columns, *mapping.values()])
        .select(*columns, *values)
        .toDF(*columns, *field_names)
    )
