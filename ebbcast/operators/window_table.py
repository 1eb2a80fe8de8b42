"""A persisted table of look-back windows, updated incrementally as readings arrive in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, desc, lit

from ebbcast.operators.groups import Groups, top_n_per_group
from ebbcast.operators.joins import LookupTable
from ebbcast.operators.windows import LOOK_BACK, build_sliding_windows
from ebbcast.sources.saved_table import Output, partition_by_id_range
from ebbcast.sources.scratch import stage, staging_scope

# Partition sizes: consecutive reading ids per windows partition, and series per readings partition.
PART_SPAN = 1 << 20
PART_SERIES = 1 << 10


class WindowTable:
    """Windows over the non-null ``value`` of each integer ``key``, ordered by the unique integer ``order``.

    The raw readings are stored alongside the windows, to look up the neighbours of late-arriving readings.
    """

    def __init__(
        self,
        output: Output,
        key: str,
        order: str,
        value: str,
        look_back: int = LOOK_BACK,
    ):
        self.key = key
        self.order = order
        self.value = value
        self.look_back = look_back
        self._readings = output.table(
            "window_readings", partition_by_id_range(key, PART_SERIES)
        )
        self._windows = output.table("windows", partition_by_id_range(order, PART_SPAN))

    def version(self) -> int:
        """Return the number of merges that have changed the table."""
        return self._readings.version()

    def read(self) -> DataFrame:
        return self._windows.read().select(self.order, self.key, "x", "y")

    def changes_since(self, version: int) -> DataFrame:
        """Return all windows, each with a ``merge_action`` of 'inserted', 'updated' or 'kept' since ``version``."""
        action_expr = f"if(inserted_in > {version}, 'inserted', if(changed_in > {version}, 'updated', 'kept'))"
        return self._windows.read().selectExpr(
            self.order, self.key, "x", "y", f"{action_expr} as merge_action"
        )

    def merge(self, readings_df: DataFrame) -> None:
        """Upsert the windows that new readings create or change. Readings that are already stored have no effect.

        Windows are rebuilt only from each series' earliest incoming reading onwards. The readings are written
        last, so an interrupted merge can be completed by rerunning it.
        """
        incoming_df = readings_df.select(
            self.key, self.order, col(self.value).alias("y")
        ).where("y is not null")
        next_version = self.version() + 1
        with staging_scope():
            context_df = stage(self._with_context(incoming_df))
            new_readings_df = context_df.where("is_new").select(*incoming_df.columns)
            if next_version > 1 and new_readings_df.isEmpty():
                return
            series_groups = Groups.measure(context_df, [self.key])
            indexed_df = series_groups.apply(
                context_df.select(*incoming_df.columns),
                lambda df, steps: steps.with_position(df, [self.order]),
            )
            windows_df = build_sliding_windows(
                indexed_df, [self.key], "y", self.look_back, series_groups.row_count
            ).selectExpr(
                self.order,
                self.key,
                "y",
                "x",
                f"{next_version} as inserted_in",
                f"{next_version} as changed_in",
            )
            self._windows.merge(
                windows_df, self._combine, keys_from=context_df.where("is_affected")
            )
            self._readings.append(new_readings_df)

    def _with_context(self, incoming_df: DataFrame) -> DataFrame:
        """Return each series' incoming readings, all stored ones from the earliest on, and ``look_back`` before it."""
        affected_df = incoming_df.withColumn("is_new", lit(True))
        look_back_df = None
        if self._readings.exists():
            start_lookup = LookupTable.of(
                incoming_df.groupBy(self.key).agg(F.min(self.order).alias("start")),
                [self.key],
            )
            existing_df = start_lookup.join(
                self._readings.read_parts_of(start_lookup.table)
            ).withColumn("is_new", lit(False))
            affected_df = affected_df.unionByName(
                existing_df.where(f"{self.order} >= start").drop("start")
            )
            preceding_df = existing_df.where(f"{self.order} < start").drop("start")
            look_back_df = top_n_per_group(
                preceding_df, [self.key], [desc(self.order)], self.look_back, "age"
            ).drop("age")
        context_df = affected_df.groupBy(*incoming_df.columns).agg(
            bool_and("is_new").alias("is_new"), lit(True).alias("is_affected")
        )
        return (
            context_df
            if look_back_df is None
            else context_df.unionByName(
                look_back_df.withColumn("is_affected", lit(False))
            )
        )

    def _combine(self, existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        join_keys = [self.order, self.key, "y"]
        return (
            existing_df.alias("saved")
            .join(updates_df.alias("cut"), join_keys, "full")
            .selectExpr(
                *join_keys,
                "coalesce(cut.x, saved.x) as x",
                "coalesce(saved.inserted_in, cut.inserted_in) as inserted_in",
                "if(cut.x is null or cut.x <=> saved.x, saved.changed_in, cut.changed_in) as changed_in",
            )
        )
