"""Helpers for running vectorized text kernels in Spark tasks on size-limited batches.

A *kernel* takes one Arrow array per input column, with the text column first, and returns one array
or list per column of its output schema.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetlens.llm.corpus import columns_except

Kernel = Callable[..., Sequence]

SLICE_BYTES = 2**20


def split_batch(values: pa.Array, target_size: int, row_cost: int = 256) -> list[slice]:
    """Split a batch into slices of whole rows, each about ``target_size`` bytes or list items."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    sizes = length_fn(values).fill_null(0).to_numpy().astype(np.int64) + row_cost
    split_indices = (
        np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // target_size)) + 1
    )
    return [
        slice(*bounds) for bounds in pairwise([0, *split_indices.tolist(), len(values)])
    ]


def _run_kernel(
    kernel: Kernel, columns: Sequence[pa.Array], schema: pa.Schema, target_size: int
) -> Iterator[pa.RecordBatch]:
    for row_slice in split_batch(columns[0], target_size):
        results = kernel(*[column[row_slice] for column in columns])
        arrays = [
            (
                values.cast(data_type)
                if isinstance(values, pa.Array)
                else pa.array(values, data_type)
            )
            for values, data_type in zip(results, schema.types, strict=True)
        ]
        yield pa.RecordBatch.from_arrays(arrays, schema=schema)
    # Python workers are reused across tasks and would otherwise stay at peak memory usage.
    pa.default_memory_pool().release_unused()


def with_kernel_columns(
    df: DataFrame,
    kernel: Kernel,
    schema: str,
    *input_cols: Column,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the output columns of a one-result-per-row kernel, evaluating each row only once."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply_kernel(*columns: pa.Array) -> pa.Array:
        batches = _run_kernel(kernel, columns, arrow_schema, slice_bytes)
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    result_struct = F.arrow_udf(apply_kernel, spark_schema)(*input_cols)
    return df.select(
        *columns_except(df, spark_schema.names), F.inline(F.array(result_struct))
    )


def flat_map_kernel(
    df: DataFrame, kernel: Kernel, schema: str, *input_cols: Column | str
) -> DataFrame:
    """Apply a kernel that produces zero or more output rows per input row."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _run_kernel(kernel, batch.columns, arrow_schema, SLICE_BYTES)

    input_names = [f"input_{i}" for i in range(len(input_cols))]
    return df.select(*input_cols).toDF(*input_names).mapInArrow(map_batches, schema)
