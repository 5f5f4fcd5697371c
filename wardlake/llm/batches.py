"""Helpers for applying vectorized functions to a column in size-bounded Arrow slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, coalesce, col, inline, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from wardlake.functions.names import quoted
from wardlake.llm.arrays import lengths_to_offsets, run_start_mask

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20
# Intermediate arrays are many times larger than the input text, and are fastest when they fit in the CPU cache.
SLICE_BYTES = 2**19
# Fixed per-row overhead, so that a slice of empty strings is also bounded.
ROW_BYTES = 256


def text_or_empty(col_name: str = "text") -> Column:
    return coalesce(col(col_name), lit(""))


def columns_except(df: DataFrame, names: Sequence[str]) -> list[str]:
    """Return the quoted names of the columns not in ``names``, compared case-insensitively."""
    excluded = {name.lower() for name in names}
    return [quoted(name) for name in df.columns if name.lower() not in excluded]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the byte size of Arrow batches sent to Python, unless the session already configures a limit.

    The setting is not restored, because Spark reads it at execution time. Call this from jobs, never from operators.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def slices(values: pa.Array, slice_size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Split a string or list array into slices of roughly ``slice_size``. Individual values are never split."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    offsets = lengths_to_offsets(
        lengths.fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES
    )[:-1]
    for start, end in pairwise(
        [*np.flatnonzero(run_start_mask(offsets // slice_size)), len(values)]
    ):
        yield values[start:end]


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    compute: Callable[[pa.Array], Sequence],
    ddl: str,
    slice_size: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns declared in ``ddl`` by applying ``compute`` to slices of ``input_col``.

    Existing columns with the same names are replaced. Only ``input_col`` is sent to Python, and there is no shuffle.
    """
    schema = StructType.fromDDL(ddl)
    fields = list(to_arrow_type(schema))

    def to_struct_array(results: Sequence) -> pa.Array:
        arrays = [
            pa.array(result, field.type)
            for result, field in zip(results, fields, strict=True)
        ]
        return pa.StructArray.from_arrays(arrays, fields=fields)

    @arrow_udf(schema)
    def compute_udf(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [to_struct_array(compute(chunk)) for chunk in slices(values, slice_size)]
        )

    # Use a generator: with a plain projection, Spark would duplicate the UDF call in every filter on its result.
    return df.select(
        *columns_except(df, schema.names), inline(array(compute_udf(input_col)))
    )


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def join_with_offsets(texts: pa.Array, separator: bytes) -> tuple[bytes, np.ndarray]:
    """Concatenate texts with a separator between them and at both ends. Return the bytes and the start offsets."""
    values = to_utf8_bytes(texts)
    lengths = np.fromiter(map(len, values), np.int64, len(values))
    return separator.join([b"", *values, b""]), lengths_to_offsets(
        lengths + len(separator)
    ) + len(separator)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
