"""UDF wrappers for custom Python rules that built-in functions cannot express.

Both wrappers use Arrow batches and share one round trip to the Python worker when used together.
Nulls are never passed to the rule: a null input gives a null result.
"""

from collections.abc import Callable
from typing import Any

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


def per_value(
    rule: Callable[[Any], Any], column: Column, returns: str = "double"
) -> Column:
    """Apply a scalar rule to each non-null value."""
    arrow_type = to_arrow_type(DataType.fromDDL(returns))

    def apply(values: pa.Array) -> pa.Array:
        results = [
            None if value is None else rule(value) for value in values.to_pylist()
        ]
        return pa.array(results, arrow_type)

    return arrow_udf(apply, returns)(column)


def per_batch(
    rule: Callable[[pd.Series], pd.Series], column: Column, returns: str = "double"
) -> Column:
    """Apply a vectorised rule that maps a pandas Series to one of the same length."""
    arrow_type = to_arrow_type(DataType.fromDDL(returns))

    def apply(values: pa.Array) -> pa.Array:
        results = pa.array(rule(values.drop_null().to_pandas()), arrow_type)
        return pc.replace_with_mask(
            pa.nulls(len(values), arrow_type), values.is_valid(), results
        )

    return arrow_udf(apply, returns)(column)
