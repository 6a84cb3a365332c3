"""Helpers for running NumPy and Arrow kernels on a text column in slices of a few megabytes."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Takes non-null texts and returns one column per result field, each with one value per text.
TextKernel = Callable[[pa.StringArray], Sequence[Any]]

_SLICE_BYTES = 4 << 20


def clean_text(text_col: str) -> Column:
    """Normalise text for all operators: replace nulls with empty strings and fix invalid UTF-8."""
    return F.make_valid_utf8(F.coalesce(F.col(text_col), F.lit("")))


def slice_texts(texts: pa.Array) -> Iterator[pa.StringArray]:
    """Yield consecutive slices that bound a kernel's memory use, without splitting any text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    split_indices = np.flatnonzero(np.diff(end_offsets // _SLICE_BYTES)) + 1
    for start, end in pairwise([0, *split_indices, len(texts)]):
        yield texts[start:end].cast(pa.string())


def to_struct_array(columns: Sequence[Any], schema: pa.StructType) -> pa.StructArray:
    arrays = [
        pa.array(column, field.type)
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.StructArray.from_arrays(arrays, fields=list(schema))


def make_batch_udf(
    function: Callable[[pa.Array], Iterable[pa.StructArray]], schema: pa.StructType
) -> Callable[[Column], Column]:
    """Create an Arrow UDF, marked nondeterministic so Spark does not re-evaluate it per filter.

    ``function`` yields each batch's results in consecutive chunks, which are streamed to Spark.
    """

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from function(batch)

    return F.arrow_udf(evaluate, from_arrow_type(schema)).asNondeterministic()


def make_text_udf(
    kernel: TextKernel, schema: pa.StructType
) -> Callable[[Column], Column]:
    """Create a UDF that applies a text kernel and returns its results as a struct."""

    def apply_to_slices(texts: pa.Array) -> Iterator[pa.StructArray]:
        return (
            to_struct_array(kernel(text_slice), schema)
            for text_slice in slice_texts(texts)
        )

    return make_batch_udf(apply_to_slices, schema)


def with_text_results(
    docs: DataFrame, text_col: str, kernel: TextKernel, schema: pa.StructType
) -> DataFrame:
    """Add a kernel's results as columns, overwriting existing columns with the same names."""
    return with_struct_fields(
        docs, make_text_udf(kernel, schema)(clean_text(text_col)), schema.names
    )


def with_struct_fields(
    df: DataFrame, struct: Column, field_names: Sequence[str]
) -> DataFrame:
    """Add struct fields as top-level columns, overwriting existing columns with the same names."""
    temp_col = unique_column_name(df, "result")
    fields = {name: F.col(temp_col)[name] for name in field_names}
    return df.withColumn(temp_col, struct).withColumns(fields).drop(temp_col)


def unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


class WorkerLocal:
    """An object built lazily from broadcast arguments, once per Python worker for all its tasks.

    Use it only for state that can be rebuilt, such as a tokenizer and its cache.
    """

    def __init__(
        self, spark: SparkSession, factory: Callable[..., Any], *arguments: Any
    ) -> None:
        self._build = factory
        self._holder = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> Any:
        state = self._holder.value
        if "built" not in state:
            state["built"] = self._build(*state["arguments"])
        return state["built"]
