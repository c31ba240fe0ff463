"""Shared helpers: text columns handled as Arrow batches, and tables kept in the shared folder."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from basketry.session import run_dir

#: Lower-cases A-Z in UTF-8 bytes; ``bytes.split()`` then cuts at space, tab, LF, VT, FF and CR.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

#: Lower-cases A-Z and turns every other ASCII byte but digits and letters into a space.
ALNUM = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)

#: Rows handled at once inside a task, so that lists of words stay small.
SLICE_ROWS = 128


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where a filter on the result is pushed down."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def text_values(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of a text column; null counts as empty."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


def slices(batches: Iterable[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def map_text(
    docs: DataFrame,
    text: str,
    fields: str,
    types: list[pa.DataType],
    compute: Callable[..., list[list]],
    others: list[str] | None = None,
) -> DataFrame:
    """Add the columns ``fields`` (DDL) that ``compute`` derives from the texts of a slice of rows.

    ``compute`` also gets the values of the columns ``others``, a list each.
    All other columns pass through unchanged.  A column of ``docs`` that has the
    name of a result is replaced by it.
    """
    added = StructType.fromDDL(fields)
    taken = {f.name.lower() for f in added} - {text.lower()}
    kept = docs.select(*[docs[f"`{c}`"] for c in docs.columns if c.lower() not in taken])
    place, *more = [kept.columns.index(name) for name in (text, *(others or []))]
    schema = StructType(kept.schema.fields + added.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            values = compute(text_values(part.column(place)), *[part.column(i).to_pylist() for i in more])
            arrays = [pa.array(v, t) for v, t in zip(values, types, strict=True)]
            yield pa.RecordBatch.from_arrays(part.columns + arrays, names=schema.names)

    return kept.mapInArrow(run, schema)


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` once to the shared folder and read it back, which cuts its lineage."""
    spark: SparkSession = frame.sparkSession
    path = run_dir(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def numbered(rows: DataFrame, group: list[str], order: list[str], name: str) -> DataFrame:
    """Store ``rows`` with ``place``, 0, 1, ... by ``order`` within each group, and ``group_size``.

    Rows are sorted in ranges of near-equal size, whatever the sizes of the groups;
    only the first place of each group in each range is worked out across ranges.
    Nulls come first and form a group of their own; rows equal in ``order`` follow in any order.
    """
    if group or order:
        rows = rows.withColumn("_tie", F.monotonically_increasing_id())
        rows = rows.repartitionByRange(*group, *order, "_tie").sortWithinPartitions(*group, *order, "_tie").drop("_tie")
    # The upper bits of a row's number are those of its range.
    dealt = stored(rows.withColumn("_row", F.monotonically_increasing_id()), name)
    span = F.shiftright("_row", 33)
    ranges = dealt.groupBy(*group, span.alias("_range")).agg(F.min("_row").alias("_first"), F.count("*").alias("_rows"))
    whole = Window.partitionBy(*group)
    before = F.sum("_rows").over(whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    firsts = stored(
        ranges.select(
            *[F.col(c).alias(f"_group_{i}") for i, c in enumerate(group)], "_range",
            (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"), F.sum("_rows").over(whole).alias("group_size"),
        ),
        f"{name}-ranges",
    )
    same = span == F.col("_range")
    for i, column in enumerate(group):
        same &= F.col(column).eqNullSafe(F.col(f"_group_{i}"))
    return dealt.join(firsts, same).select(
        *rows.columns, (F.col("_row") + F.col("_shift")).alias("place"), "group_size"
    )
