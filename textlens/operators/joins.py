"""Skew-tolerant joins.

A table is broadcast only after its row count and uncompressed size have been measured. Above the
broadcast threshold it uses a shuffle join, with each hot key salted across a number of tasks
proportional to its row count.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple
from weakref import WeakKeyDictionary, WeakSet

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    map_entries,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from textlens.scratch import is_materialized, materialize, size_in_bytes
from textlens.settings import BROADCAST_BYTES, ROWS_PER_KEY

# Minimum rows per salt bucket, as a fraction of all hot-key rows. Bounds the number of salted keys.
_MIN_SHARE = 1 / 100_000

_FIELD_BYTES = 8


class TableSize(NamedTuple):
    rows: int
    bytes: int


_size_cache: WeakKeyDictionary[DataFrame, TableSize] = WeakKeyDictionary()
_small_subsets: WeakSet[DataFrame] = WeakSet()


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the size in bytes of a value in an uncompressed row."""
    if isinstance(data_type, (StringType, BinaryType)):
        num_bytes = octet_length(value)
    elif isinstance(data_type, StructType):
        num_bytes = sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            lit(0),
        )
    elif isinstance(data_type, ArrayType):
        num_bytes = aggregate(
            value,
            lit(0).cast("long"),
            lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
        )
    elif isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        num_bytes = _estimate_value_bytes(map_entries(value), ArrayType(entry_type))
    else:
        return lit(_FIELD_BYTES)
    return coalesce(num_bytes.cast("long"), lit(0)) + _FIELD_BYTES


def _size_aggregates(df: DataFrame) -> list[Column]:
    field_sizes = (
        _estimate_value_bytes(col(f"`{field.name}`"), field.dataType)
        for field in df.schema
    )
    total_bytes = F.sum(sum(field_sizes, lit(_FIELD_BYTES)))
    return [count(lit(1)).alias("rows"), coalesce(total_bytes, lit(0)).alias("bytes")]


def get_table_size(df: DataFrame) -> TableSize:
    """Return the row count and byte size. Triggers a job unless cached, e.g. by ``measured``."""
    if df not in _size_cache:
        _size_cache[df] = TableSize(*df.agg(*_size_aggregates(df)).first())
    return _size_cache[df]


def measured(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and collect its size metrics during the write."""
    if is_materialized(df) or df in _small_subsets:
        return df
    observation = Observation()
    table = materialize(df.observe(observation, *_size_aggregates(df)))
    if observation.get:
        _size_cache[table] = TableSize(**observation.get)
    return table


def rename_columns(table: DataFrame, **new_names: str) -> DataFrame:
    """Rename columns before a join, propagating the cached size to avoid measuring it twice."""
    renamed_df = table.withColumnsRenamed(new_names)
    if is_broadcastable(table) or table in _size_cache:
        _size_cache[renamed_df] = _size_cache[table]
    return renamed_df


def select_subset(
    table: DataFrame, rows: Column, *columns: str, **new_names: str
) -> DataFrame:
    """Filter and project a materialized table. Subsets of a broadcastable table skip measuring."""
    subset_df = (
        table.filter(rows).select(*columns, *new_names).withColumnsRenamed(new_names)
    )
    if is_broadcastable(table):
        _small_subsets.add(subset_df)
    return subset_df


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether ``df`` can be broadcast. Skips measuring if its files exceed the threshold."""
    if df in _small_subsets:
        return True
    threshold = BROADCAST_BYTES.of(df.sparkSession)
    return (df in _size_cache or size_in_bytes(df) <= threshold) and get_table_size(
        df
    ).bytes <= threshold


class HotKeys:
    """Salting plan for hot join keys, computed once and reusable across joins.

    ``key_counts`` has one row per key, with that key's row count in the column ``key_rows``.
    """

    def __init__(self, key_counts: DataFrame, on: Sequence[str], key_rows: str):
        max_rows = ROWS_PER_KEY.of(key_counts.sparkSession)
        hot_keys_df = measured(
            key_counts.select(*on, key_rows).filter(col(key_rows) > max_rows)
        )
        self._on = self.join_keys = list(on)
        self._slices = None
        if get_table_size(hot_keys_df).rows:
            (total_hot_rows,) = hot_keys_df.agg(F.sum(key_rows)).first()
            max_rows = max(max_rows, math.ceil(total_hot_rows * _MIN_SHARE))
            num_salts = ceil(col(key_rows) / max_rows).cast("int").alias("_slices")
            self._slices = broadcast(
                hot_keys_df.filter(col(key_rows) > max_rows).select(*on, num_salts)
            )
            self.join_keys = [*on, "_salt"]

    @classmethod
    def of(cls, rows: DataFrame, on: Sequence[str]) -> "HotKeys":
        return cls(rows.groupBy(*on).count(), on, "count")

    def scatter(self, rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Assign each row one of its key's salt values by hashing the ``by`` columns.

        By default the hash covers all columns and the partition id, which also spreads duplicate
        rows. Unlike a random salt, it is deterministic across task retries.
        """
        if self._slices is None:
            return rows
        row_hash = F.hash(*(by or [*rows.columns, spark_partition_id()]))
        salt = pmod(col("_draw"), col("_slices")).alias("_salt")
        return self._with_slices(rows.withColumn("_draw", row_hash)).select(
            *rows.columns, salt
        )

    def replicate(self, table: DataFrame) -> DataFrame:
        """Replicate each row once per salt value of its key."""
        if self._slices is None:
            return table
        salts = sequence(lit(0), col("_slices") - 1)
        return self._with_slices(table).select(
            *table.columns, explode(salts).alias("_salt")
        )

    def _with_slices(self, df: DataFrame) -> DataFrame:
        # Salt null keys too: they never match, but an outer join still shuffles them to one task.
        aliases = {key: f"_hot_{key}" for key in self._on}
        join_condition = [
            col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
        ]
        joined_df = df.join(
            self._slices.withColumnsRenamed(aliases), join_condition, "left"
        )
        return joined_df.fillna(1, ["_slices"])


def skew_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    key_rows: str | None = None,
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup ``table`` with few rows per key.

    ``how`` is ``inner``, ``left``, ``semi`` or ``anti``. ``on`` lists the join keys from lowest to
    highest cardinality. ``key_rows`` optionally names a column of ``table`` holding each key's row
    count in ``rows``. It avoids an extra pass over ``rows`` and is dropped from the result.
    """
    lookup_df = table.drop(key_rows) if key_rows else table
    # Sorting compares a prefix of the leading key first, so lead with the highest-cardinality key.
    join_keys = list(reversed(on))
    if is_broadcastable(table):
        joined_df = rows.join(broadcast(lookup_df), join_keys, how)
    else:
        hot_keys = (
            HotKeys(table, join_keys, key_rows)
            if key_rows
            else HotKeys.of(rows, join_keys)
        )
        joined_df = hot_keys.scatter(rows).join(
            hot_keys.replicate(lookup_df), hot_keys.join_keys, how
        )
    lookup_cols = (
        []
        if how in ("semi", "anti")
        else [name for name in lookup_df.columns if name not in on]
    )
    return joined_df.select(*rows.columns, *lookup_cols)


def filter_by_ids(rows: DataFrame, ids_df: DataFrame, id_col: str) -> DataFrame:
    """Semi-join on an integer id, pushing the min/max range of the ids down to the scan."""
    min_id, max_id = ids_df.agg(F.min(id_col), F.max(id_col)).first()
    in_range_df = rows.filter(col(id_col).between(min_id, max_id))
    return skew_join(in_range_df, ids_df, [id_col], "semi")
