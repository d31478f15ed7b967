"""Build SCD Type 2 history from dated snapshots.

Each key's rows are ordered by timestamp and then by value, and every row that differs from the
previous one starts a new version. This takes one shuffle and a window partitioned by key.

Hot keys would skew the window, so they are pre-aggregated first, with map-side combining. Among a
key's rows at one timestamp, only the first and last states can belong to a version that extends
to another timestamp. The intermediate states bypass the window.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    greatest,
    inline,
    lag,
    lead,
    lit,
    struct,
    when,
)

from tillstar.operators.joins import lookup_join, prefilter_by_keys
from tillstar.operators.rows import repeat_rows
from tillstar.operators.skew import split_hot_keys


@dataclass(frozen=True)
class HistorySpec:
    """Column roles for building SCD Type 2 history from a snapshot table.

    Attributes:
        keys: business key columns. Rows with a null key or timestamp are dropped.
        observed_at: snapshot timestamp column. Its date is used for validity intervals.
        tracked: columns in which a change starts a new version; comparison is null-safe.
        carried: columns that never start a version; each version keeps their maximum value.
        required: a tracked column; a row where it is null always forms its own version.
    """

    keys: tuple[str, ...]
    observed_at: str
    tracked: tuple[str, ...]
    carried: tuple[str, ...] = ()
    required: str | None = None

    def stands_alone(self) -> Column:
        return col(self.required).isNull() if self.required else lit(False)


def build_all_versions(snapshots: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return all versions: keys, tracked and carried values, `opened_at`, `valid_from`, `valid_to`.

    Conflicting rows within a day produce versions with an empty validity interval. A key's
    versions are sequenced by `opened_at` and then by their tracked values.
    """
    window_input, intermediate_states = _thinned(snapshots, spec)
    versions = _build_version_sequence(window_input, spec)
    if intermediate_states is None:
        return versions
    return versions.unionByName(
        _with_validity_interval(
            intermediate_states, spec, closed_at=col(spec.observed_at)
        )
    )


def build_effective_versions(
    snapshots: DataFrame, spec: HistorySpec, keys_df: DataFrame | None = None
) -> DataFrame:
    """Return versions valid for at least a day: keys, tracked values, `valid_from`, `valid_to`.

    Only these can match in an as-of join, and they are cheaper than `build_all_versions`. If
    `keys_df` is given, the snapshots of most other keys are filtered out before the shuffle.
    """
    spec = replace(spec, carried=())
    window_input, _ = _thinned(snapshots, spec)
    if keys_df is not None:
        window_input = prefilter_by_keys(window_input, keys_df)
    return (
        _build_version_sequence(window_input, spec)
        .filter(has_nonempty_interval())
        .drop("opened_at")
    )


def has_nonempty_interval() -> Column:
    """Match versions valid for at least a day. A key has at most one such version per day."""
    return col("valid_to").isNull() | (col("valid_to") > col("valid_from"))


def _build_version_sequence(df: DataFrame, spec: HistorySpec) -> DataFrame:
    key_window = Window.partitionBy(*spec.keys)
    ordered_window = key_window.orderBy(spec.observed_at, *spec.tracked, *spec.carried)
    state = struct(*spec.tracked)
    flagged = df.withColumn(
        "_opens",
        spec.stands_alone() | ~state.eqNullSafe(lag(state).over(ordered_window)),
    )
    if not spec.carried:
        return _with_validity_interval(
            flagged.filter("_opens"), spec, lead(spec.observed_at).over(ordered_window)
        )

    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    versions = (
        flagged.withColumn(
            "_number", F.sum(col("_opens").cast("int")).over(running_window)
        )
        .groupBy(*spec.keys, "_number", *spec.tracked)
        .agg(
            F.min(spec.observed_at).alias(spec.observed_at),
            *[F.max(name).alias(name) for name in spec.carried],
        )
    )
    return _with_validity_interval(
        versions, spec, lead(spec.observed_at).over(key_window.orderBy("_number"))
    )


def _thinned(
    snapshots: DataFrame, spec: HistorySpec
) -> tuple[DataFrame, DataFrame | None]:
    """Pre-aggregate hot keys; return the window input and any intermediate states that skip it."""
    snapshot_keys = [*spec.keys, spec.observed_at]
    value_cols = [*spec.tracked, *spec.carried]
    df = snapshots.select(*snapshot_keys, *value_cols).dropna(subset=snapshot_keys)
    regular_df, hot_df = split_hot_keys(df, spec.keys, keys_from=snapshots)
    if hot_df is None:
        return regular_df, None

    standalone_group_cols = [
        when(spec.stands_alone(), col(name)) for name in spec.carried
    ]
    states = hot_df.groupBy(*snapshot_keys, *spec.tracked, *standalone_group_cols).agg(
        *[F.max(name).alias(name) for name in spec.carried],
        greatest(count_if(spec.stands_alone()), lit(1)).alias("_versions"),
    )
    state = struct(*value_cols)
    first = col("_first")
    last = col("_last")
    state_bounds = states.groupBy(*snapshot_keys).agg(
        F.min(state).alias("_first"),
        F.max(state).alias("_last"),
        F.sum("_versions").alias("_all"),
    )
    boundary_states = when(col("_all") > 1, array(first, last)).otherwise(array(last))
    conflicting_states = lookup_join(
        states,
        state_bounds.filter(col("_all") > 2),
        snapshot_keys,
        "inner",
        keys_from=hot_df,
    )
    intermediate_count = (
        col("_versions") - (state == first).cast("int") - (state == last).cast("int")
    )
    return (
        regular_df.unionByName(
            state_bounds.select(*snapshot_keys, inline(boundary_states))
        ),
        repeat_rows(
            conflicting_states.select(
                *snapshot_keys, *value_cols, intermediate_count.alias("_copies")
            ),
            "_copies",
        ),
    )


def _with_validity_interval(
    versions: DataFrame, spec: HistorySpec, closed_at: Column
) -> DataFrame:
    return versions.select(
        *spec.keys,
        *spec.tracked,
        *spec.carried,
        col(spec.observed_at).alias("opened_at"),
        col(spec.observed_at).cast("date").alias("valid_from"),
        closed_at.cast("date").alias("valid_to"),
    )
