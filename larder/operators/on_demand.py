"""Apply an on-demand view's transform and validate the output against its declared schema."""

from __future__ import annotations

from collections.abc import Mapping

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema

from larder.definitions import OnDemandView
from larder.errors import SchemaError
from larder.schemas import require_schema


def apply_on_demand(
    rows: DataFrame, view: OnDemandView, inputs: Mapping[str, Column], output_col: str
) -> DataFrame:
    """Add the view's outputs, computed from ``inputs``, as the struct column ``output_col``."""
    apply_transform = (
        _apply_pandas_transform if view.mode == "pandas" else _apply_column_transform
    )
    return rows.withColumn(output_col, apply_transform(rows, view, inputs))


def _apply_column_transform(
    rows: DataFrame, view: OnDemandView, inputs: Mapping[str, Column]
) -> Column:
    outputs = {name: lit(value) for name, value in view.transform(dict(inputs)).items()}
    error_context = f"the output of {view.name}"
    undeclared = [name for name in outputs if name not in view.schema.names]
    if undeclared:
        raise SchemaError(
            f"{error_context} has the undeclared column(s) {', '.join(undeclared)}"
        )
    actual_schema = rows.select(
        *(value.alias(name) for name, value in outputs.items())
    ).schema
    require_schema(actual_schema, view.schema, error_context)
    return struct(
        *(outputs[f.name].cast(f.dataType).alias(f.name) for f in view.schema)
    )


def _apply_pandas_transform(
    rows: DataFrame, view: OnDemandView, inputs: Mapping[str, Column]
) -> Column:
    # The UDF closure captures only plain values, so executors do not need this package installed.
    name = view.name
    transform = view.transform
    schema = to_arrow_schema(view.schema)

    def transform_batch(batch: pa.Array) -> pa.Array:
        pdf = pa.RecordBatch.from_struct_array(batch).to_pandas()
        result = transform(pdf)
        if not isinstance(result, pd.DataFrame) or len(result) != len(batch):
            raise ValueError(
                f"{name} must return a pandas DataFrame with one row per input row"
            )
        if sorted(result.columns) != sorted(schema.names):
            raise ValueError(
                f"{name} returned {list(result.columns)}, not {schema.names}"
            )
        # Arrow rejects lossy casts, such as 1.5 to an integer.
        columns = [pa.array(result[f.name], f.type, from_pandas=True) for f in schema]
        return pa.StructArray.from_arrays(columns, fields=list(schema))

    input_struct = struct(*(value.alias(column) for column, value in inputs.items()))
    return arrow_udf(transform_batch, view.schema)(input_struct)
