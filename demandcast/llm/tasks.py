"""Running a function over the rows of a DataFrame in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string


def map_rows(df: DataFrame, make: Callable[[], Callable[[dict], Iterator[tuple]]], schema: str) -> DataFrame:
    """Turn each row into any number of rows.

    ``make`` runs once per task and returns the function of a row's dict; so it may load models and keep state that
    lasts for the task. Output rows are sent on in batches of bounded size.
    """
    kind = _parse_datatype_string(schema)
    assert isinstance(kind, StructType)
    arrow = to_arrow_schema(kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step, out, weight = make(), [], 0
        for batch in batches:
            columns = [c.to_pylist() for c in batch.columns]
            for values in zip(*columns):
                for row in step(dict(zip(batch.schema.names, values))):
                    out.append(row)
                    weight += 64 + sum(len(v) for v in row if isinstance(v, (bytes, str)))
                    if weight > 16_000_000 or len(out) >= 20_000:
                        yield _batch(out, arrow)
                        out, weight = [], 0
        if out:
            yield _batch(out, arrow)

    return df.mapInArrow(run, kind)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
