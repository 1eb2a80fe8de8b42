"""Train one model per series, using a few Spark jobs shared by all series.

Each epoch is a pass over all training windows of a series, followed by validation, which drives the schedule and
selects the best weights. A series that fits in one task runs all its epochs there. A longer one is split into shards,
whose models are averaged after each pass and before validation. Models are never collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import astuple, dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, dense_rank, expr, flatten, lit, size
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ebbcast.functions.sql import aggregate
from ebbcast.limits import task_count
from ebbcast.model.learner import (
    BlockWindows,
    Learner,
    TrainingPass,
    run_training_passes,
)
from ebbcast.model.network import Network
from ebbcast.model.scoring import unpack_forecasts
from ebbcast.model.settings import TrainingProgress, TrainingSettings
from ebbcast.operators.windows import (
    BLOCK_ROWS,
    Windowing,
    repartition_round_robin,
    build_overlapping_blocks,
)
from ebbcast.sources.scratch import stage

# Training costs far more per row than a window function, so a task takes fewer rows here.
SHARD_ROWS = 50_000

# Maximum number of series a task trains at once. Limits the memory used by weights and optimiser states.
MAX_CONCURRENT_SERIES = 96

_MODEL_SCHEMA = "feature_count int, widths array<int>, weights array<float>, epochs int, val_loss double"
_STATE_SCHEMA = f"{_MODEL_SCHEMA}, learner array<double>, progress array<double>, tuning boolean, goes_on boolean"


@dataclass(frozen=True)
class SeriesSet:
    """Series long enough for a train/validation/test split. The feature count and target may differ per series."""

    rows: DataFrame
    keys: Sequence[str]
    look_back: int
    tasks: int
    has_long_series: bool

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        windowing: Windowing = Windowing(),
        shard_rows: int = SHARD_ROWS,
    ) -> SeriesSet:
        """Build a set from ``rows`` with ``pos``, ``series_rows``, ``features`` and the target index ``target_no``."""
        shard_rows = max(shard_rows, 2 * max(BLOCK_ROWS, windowing.look_back))
        size_cols = {
            "feature_count": size("features"),
            "shards": expr(f"ceil(series_rows / {shard_rows})"),
        }
        staged_df = stage(windowing.with_split_starts(rows).withColumns(size_cols))
        row_count, max_shards = staged_df.agg(F.count("*"), F.max("shards")).first()
        num_tasks = task_count(
            rows.sparkSession, row_count, windowing.min_rows, shard_rows
        )
        return cls(
            staged_df, keys, windowing.look_back, num_tasks, (max_shards or 0) > 1
        )

    def where(self, condition: str) -> SeriesSet:
        """Filter the series by ``condition``, which must have the same value on all rows of a series."""
        return replace(self, rows=self.rows.where(condition))

    def train(
        self, settings: TrainingSettings, starts: DataFrame | None = None
    ) -> DataFrame:
        """Train each series. Return keys, ``shards``, ``widths``, best flat ``weights``, ``epochs`` and ``val_loss``.

        The result has one row per series. A series with ``widths`` and ``weights`` in ``starts`` is warm-started from
        them, under the lower fine-tuning epoch limit. Test rows are filtered out before they reach any training task.
        """
        if starts is None:
            starts = self.rows.selectExpr(
                *self.keys, "array(0) as widths", "array(0F) as weights"
            ).limit(0)
        starts = starts.select(
            *(col(key).alias(key) for key in self.keys), "widths", "weights"
        )
        input_cols = [
            *self.keys,
            "shards",
            "feature_count",
            "target_no",
            "validation_start",
            "pos",
            "features",
        ]
        train_val_df = self.rows.where("pos < test_start").select(*input_cols)
        fit = partial(
            _fit_unsharded_series, look_back=self.look_back, settings=settings
        )
        models_df = self._per_series(
            train_val_df.where("shards = 1"), starts, fit, _MODEL_SCHEMA
        )
        if not self.has_long_series:
            return models_df
        init = _each(_init_state, settings=settings)
        states_df = stage(
            self._per_series(
                train_val_df.where("shards > 1 and pos = 0"),
                starts,
                init,
                _STATE_SCHEMA,
            )
        )
        return models_df.unionByName(
            self._train_in_shards(states_df, settings).select(*models_df.columns)
        )

    def forecast(self, models_df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
        """Return one row per test window of each series with a model: keys, ``pos``, ``carry`` and ``predicted``."""
        look_back = self.look_back

        @arrow_udf("array<double>")
        def forecast_blocks(
            blocks: pa.Array,
            feature_counts: pa.Array,
            widths: pa.Array,
            weights: pa.Array,
        ) -> pa.Array:
            forecasts = [
                BlockWindows([block], count, look_back).predict(
                    Network(count, layer_widths, vector.values.to_numpy())
                )
                for block, count, layer_widths, vector in zip(
                    blocks, feature_counts.to_pylist(), widths.to_pylist(), weights
                )
            ]
            return pa.array(forecasts, pa.list_(pa.float64()))

        blocks_df = self._blocks(
            self.rows.where(f"pos >= test_start - {look_back}"), carry=carry
        )
        shard_models_df = _explode_shards(
            models_df.select(*self.keys, "shards", "widths", "weights")
        ).drop("shards")
        predicted = forecast_blocks(
            "values", "feature_count", "widths", col("weights").cast("array<double>")
        )
        joined_df = repartition_round_robin(
            blocks_df.join(shard_models_df, [*self.keys, "shard"]),
            self.keys,
            "block",
            self.tasks,
        )
        return unpack_forecasts(
            joined_df.withColumn("predicted", predicted),
            self.keys,
            look_back,
            carry,
            ["predicted"],
        )

    def _blocks(
        self,
        rows: DataFrame,
        constant_cols: Sequence[str] = (),
        carry: Sequence[str] = (),
    ) -> DataFrame:
        keys = [*self.keys, "feature_count", "shards", *constant_cols]
        blocks_df = build_overlapping_blocks(
            rows.select(*keys, "pos", "features", *carry),
            keys,
            self.look_back,
            self.tasks,
        )
        return blocks_df.withColumns(
            {"values": flatten("steps.features"), "shard": expr("block % shards")}
        )

    def _train_in_shards(
        self, states_df: DataFrame, settings: TrainingSettings
    ) -> DataFrame:
        split_filters = (
            "pos < validation_start",
            f"pos >= validation_start - {self.look_back} and pos < test_start",
        )
        train_df, val_df = (
            stage(
                self._blocks(
                    self.rows.where(f"shards > 1 and {split_filter}"), ["target_no"]
                ).drop("steps")
            )
            for split_filter in split_filters
        )
        train_kwargs = {"look_back": self.look_back, "settings": settings}
        while not (active_df := states_df.where("goes_on")).isEmpty():
            trained_df = self._apply(
                train_df,
                _explode_shards(active_df),
                _each(_train_shard, **train_kwargs),
                "count long, sums array<double>",
            )
            sums_df = trained_df.selectExpr(
                *self.keys, "count", "posexplode(sums) as (place, total)"
            )
            means_df = aggregate(
                sums_df, [*self.keys, "place"], mean="sum(total) / sum(count)"
            )
            learners_df = aggregate(
                means_df,
                self.keys,
                learner="sort_array(collect_list(struct(place, mean))).mean",
            )
            averaged_df = stage(
                active_df.drop("learner").join(learners_df, list(self.keys))
            )
            validate = _each(_compute_validation_sums, look_back=self.look_back)
            errors_df = self._apply(
                val_df,
                _explode_shards(averaged_df),
                validate,
                "count long, squares double",
            )
            updated_df = self._per_series(
                errors_df,
                averaged_df,
                _each(_advance_state, settings=settings),
                _STATE_SCHEMA,
            )
            states_df = stage(updated_df.unionByName(states_df.where("not goes_on")))
        return states_df

    def _per_series(
        self,
        rows: DataFrame,
        models_df: DataFrame,
        step: _StepFunction,
        result_ddl: str,
    ) -> DataFrame:
        return self._apply(
            *(df.withColumn("shard", lit(0)) for df in (rows, models_df)),
            step,
            result_ddl,
        )

    def _apply(
        self,
        rows: DataFrame,
        models_df: DataFrame,
        step: _StepFunction,
        result_ddl: str,
    ) -> DataFrame:
        """Run ``step`` on each task's non-empty shards and their models, returning a ``result_ddl`` row per shard."""
        key_cols = [*self.keys, "shards"]
        schema = StructType(
            [*rows.select(*key_cols).schema, *StructType.fromDDL(result_ddl)]
        ).toNullable()
        arrow_schema = to_arrow_schema(schema)

        def run_step(partition: pa.Table) -> pa.Table:
            partition = partition.sort_by("_shard_no")
            offsets = np.unique(partition["_shard_no"].to_numpy(), return_index=True)[1]
            groups = (
                partition[start:stop]
                for start, stop in pairwise([*offsets, len(partition)])
            )
            groups = [
                group for group in groups if not pc.all(group["_is_model"]).as_py()
            ]
            shards = [group.filter(pc.invert(group["_is_model"])) for group in groups]
            results = step(
                shards, [group.filter(group["_is_model"]) for group in groups]
            )
            keyed_rows = (
                shard.select(key_cols)[:1].to_pylist()[0] | row
                for shard, row in zip(shards, results)
            )
            return pa.Table.from_pylist(
                [{name: row[name] for name in schema.names} for row in keyed_rows],
                arrow_schema,
            )

        # A cogroup would shuffle again, and AQE would coalesce these small but compute-heavy partitions into few tasks.
        combined_df = rows.withColumn("_is_model", lit(False)).unionByName(
            models_df.withColumn("_is_model", lit(True)), allowMissingColumns=True
        )
        partitioned_df = repartition_round_robin(
            combined_df, self.keys, "shard", self.tasks
        )
        shard_no = dense_rank().over(
            Window.partitionBy("_task").orderBy(*self.keys, "shard")
        )
        return (
            partitioned_df.withColumn("_shard_no", shard_no)
            .groupBy("_task")
            .applyInArrow(run_step, schema)
        )


_StepFunction = Callable[[list[pa.Table], list[pa.Table]], Iterable[dict]]


def _each(step: Callable[..., dict], **kwargs) -> _StepFunction:
    """Wrap a per-shard function as a step function that maps it over a task's shards."""
    return partial(map, partial(step, **kwargs))


def _explode_shards(models_df: DataFrame) -> DataFrame:
    return models_df.withColumn("shard", expr("explode(sequence(0L, shards - 1))"))


@dataclass(frozen=True)
class _TrainingState:
    """Training state of one series between epochs."""

    learner: Learner
    best: Network
    progress: TrainingProgress
    tuning: bool

    @classmethod
    def first(
        cls, rows: pa.Table, start: pa.Table, settings: TrainingSettings
    ) -> _TrainingState:
        feature_count, target_no = _get_first_row_values(
            rows, "feature_count", "target_no"
        )
        if len(start):
            network = Network(
                feature_count,
                start["widths"][0].as_py(),
                start["weights"][0].values.to_numpy(),
            )
        else:
            network = Network.fresh(
                feature_count, settings.widths, settings.seed, target_no=target_no
            )
        return cls(
            Learner(network), network, settings.schedule.start(), tuning=len(start) > 0
        )

    @classmethod
    def of(cls, row: pa.Table) -> _TrainingState:
        feature_count, widths, progress, tuning = _get_first_row_values(
            row, "feature_count", "widths", "progress", "tuning"
        )
        best = Network(feature_count, widths, row["weights"][0].values.to_numpy())
        return cls(
            Learner(best).with_vector(row["learner"][0].values.to_numpy()),
            best,
            TrainingProgress(*progress),
            tuning,
        )

    def as_row(self, settings: TrainingSettings) -> dict:
        return {
            "feature_count": self.best.feature_count,
            "widths": self.best.widths,
            "weights": self.best.weights,
            "epochs": int(self.progress.epoch_no),
            "val_loss": self.progress.best_loss,
            "learner": self.learner.as_vector(),
            "progress": astuple(self.progress),
            "tuning": self.tuning,
            "goes_on": self.goes_on(settings),
        }

    def goes_on(self, settings: TrainingSettings) -> bool:
        return settings.schedule.goes_on(
            self.progress, settings.epoch_limit(self.tuning)
        )

    def next_pass(
        self,
        windows: BlockWindows,
        target_no: int,
        shard: int,
        settings: TrainingSettings,
    ) -> TrainingPass:
        seed = [int(self.progress.epoch_no), shard]
        return TrainingPass(
            self.learner,
            windows,
            target_no,
            self.progress.learning_rate,
            settings,
            seed,
        )

    def validated(self, val_loss: float, settings: TrainingSettings) -> _TrainingState:
        progress = settings.schedule.advance(self.progress, val_loss)
        return replace(
            self,
            progress=progress,
            best=self.best if progress.epochs_since_best else self.learner.network,
        )


def _get_first_row_values(table: pa.Table, *columns: str) -> list:
    return [table[column][0].as_py() for column in columns]


def _fit_unsharded_series(
    series: list[pa.Table],
    starts: list[pa.Table],
    look_back: int,
    settings: TrainingSettings,
) -> Iterator[dict]:
    """Train unsharded series in groups, one epoch at a time, each on its own schedule."""
    for offset in range(0, len(series), MAX_CONCURRENT_SERIES):
        chunk = slice(offset, offset + MAX_CONCURRENT_SERIES)
        train_windows, val_windows, target_nos = zip(
            *(_build_train_val_windows(rows, look_back) for rows in series[chunk])
        )
        states = [
            _TrainingState.first(rows, start, settings)
            for rows, start in zip(series[chunk], starts[chunk])
        ]
        while active_indices := [
            i for i, state in enumerate(states) if state.goes_on(settings)
        ]:
            passes = [
                states[i].next_pass(train_windows[i], target_nos[i], 0, settings)
                for i in active_indices
            ]
            run_training_passes(passes)
            for i, training_pass in zip(active_indices, passes):
                val_loss = float(
                    np.mean(
                        val_windows[i].errors(
                            training_pass.learner.network, target_nos[i]
                        )
                        ** 2
                    )
                )
                states[i] = replace(states[i], learner=training_pass.learner).validated(
                    val_loss, settings
                )
        yield from (state.as_row(settings) for state in states)


def _build_train_val_windows(
    rows: pa.Table, look_back: int
) -> tuple[BlockWindows, BlockWindows, int]:
    """Return the training windows, validation windows and ``target_no`` of an unsharded series."""
    feature_count, target_no, val_start = _get_first_row_values(
        rows, "feature_count", "target_no", "validation_start"
    )
    features = rows.sort_by("pos")["features"]
    train_windows, val_windows = (
        BlockWindows(
            pa.array([pc.list_flatten(split).to_numpy()]), feature_count, look_back
        )
        for split in (features[:val_start], features[val_start - look_back :])
    )
    return train_windows, val_windows, target_no


def _init_state(rows: pa.Table, start: pa.Table, settings: TrainingSettings) -> dict:
    return _TrainingState.first(rows, start, settings).as_row(settings)


def _train_shard(
    blocks: pa.Table, state: pa.Table, look_back: int, settings: TrainingSettings
) -> dict:
    feature_count, target_no, shard = _get_first_row_values(
        blocks, "feature_count", "target_no", "shard"
    )
    windows = BlockWindows(blocks.sort_by("block")["values"], feature_count, look_back)
    training_pass = _TrainingState.of(state).next_pass(
        windows, target_no, shard, settings
    )
    run_training_passes([training_pass])
    return {
        "count": len(windows),
        "sums": len(windows) * training_pass.learner.as_vector(),
    }


def _compute_validation_sums(blocks: pa.Table, state: pa.Table, look_back: int) -> dict:
    feature_count, target_no = _get_first_row_values(
        blocks, "feature_count", "target_no"
    )
    windows = BlockWindows(blocks.sort_by("block")["values"], feature_count, look_back)
    errors = windows.errors(_TrainingState.of(state).learner.network, target_no)
    return {"count": len(errors), "squares": errors @ errors}


def _advance_state(
    errors: pa.Table, state: pa.Table, settings: TrainingSettings
) -> dict:
    val_loss = pc.sum(errors["squares"]).as_py() / pc.sum(errors["count"]).as_py()
    return _TrainingState.of(state).validated(val_loss, settings).as_row(settings)
