"""Prepare time series and sliding windows from a raw table for use as network input."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, flatten

from ebbcast.functions.sql import quoted
from ebbcast.operators.cleaning import CleaningModel
from ebbcast.operators.joins import LookupTable
from ebbcast.operators.ordering import add_row_index
from ebbcast.operators.pruning import PruningRules
from ebbcast.operators.targets import TargetChoice, choose_target
from ebbcast.operators.windows import (
    BLOCK_ROWS,
    Split,
    Windowing,
    feature_vector,
    build_overlapping_blocks,
)
from ebbcast.sources.scratch import stage


@dataclass(frozen=True)
class ModelSignature:
    """A model's input features, forecast target and look-back length."""

    features: tuple[str, ...]
    target: str
    look_back: int

    def __post_init__(self):
        if self.target not in self.features:
            raise ValueError(
                f"The target {self.target!r} is not among the features {list(self.features)}"
            )

    @property
    def target_no(self) -> int:
        return self.features.index(self.target)


@dataclass(frozen=True)
class WindowSet:
    """A set of ``count`` sliding windows over one or more series, stored as the underlying rows.

    ``rows`` contains the ``keys``, a consecutive ``pos`` index and the ``features`` vector. A *scattered* set includes
    only windows whose target row is flagged ``chosen``; ``scattered_rows`` is an upper bound on the rows in its blocks.
    """

    rows: DataFrame
    signature: ModelSignature
    count: int
    keys: Sequence[str] = ()
    scattered_rows: int | None = None

    @classmethod
    def of_span(
        cls, df: DataFrame, signature: ModelSignature, span: range
    ) -> WindowSet:
        """Select the windows of a single series whose target positions are in ``span``."""
        return cls(
            df.where(
                f"pos >= {span.start - signature.look_back} and pos < {span.stop}"
            ),
            signature,
            len(span),
        )

    @classmethod
    def scattered(
        cls, df: DataFrame, signature: ModelSignature, condition: str
    ) -> WindowSet:
        """Select the windows of a single series whose target rows match ``condition``, skipping unneeded blocks."""
        look_back = signature.look_back
        block_size = max(BLOCK_ROWS, look_back)
        df = df.withColumn(
            "chosen", expr(f"pos >= {look_back} and ({condition}) is true")
        )
        counts_df = stage(
            df.where("chosen").groupBy(expr(f"pos div {block_size} as _block")).count()
        )
        window_count, block_count = counts_df.selectExpr(
            "nvl(sum(count), 0)", "count(*)"
        ).first()
        # Keep the preceding block too, since its last rows provide the look-back.
        block_lookup = LookupTable.of(
            counts_df.selectExpr(
                "explode(array(_block - 1, _block)) as _block"
            ).distinct(),
            ["_block"],
        )
        filtered_df = block_lookup.join(
            df.withColumn("_block", expr(f"pos div {block_size}")),
            "left_semi",
            rows_per_key="1",
        )
        return cls(
            filtered_df.drop("_block"),
            signature,
            window_count,
            scattered_rows=block_count * (block_size + look_back),
        )

    def blocks(
        self, num_partitions: int, extra_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Build overlapping blocks in ``num_partitions`` partitions, with their features flattened into ``values``.

        Blocks of a scattered set also include a ``chosen`` array with one flag per row.
        """
        flag_columns = [] if self.scattered_rows is None else ["chosen"]
        look_back = self.signature.look_back
        df = self.rows.select(
            *self.keys, "pos", "features", *flag_columns, *map(quoted, extra_columns)
        )
        blocks_df = build_overlapping_blocks(
            df, self.keys, look_back, num_partitions
        ).withColumn("values", flatten("steps.features"))
        if not flag_columns:
            return blocks_df
        flagged_df = blocks_df.withColumn("chosen", col("steps.chosen"))
        return flagged_df.where(
            f"array_max(slice(chosen, {look_back + 1}, size(chosen)))"
        )


def split_series(
    df: DataFrame, keys: Sequence[str], signature: ModelSignature, windowing: Windowing
) -> tuple[WindowSet, ...]:
    """Split each indexed series independently into training, validation and test windows."""
    df = windowing.with_split_starts(df)
    split_bounds = list(
        pairwise(
            [str(windowing.look_back), "validation_start", "test_start", "series_rows"]
        )
    )
    counts = df.agg(
        *(
            expr(f"count_if(pos >= {start} and pos < {stop})")
            for start, stop in split_bounds
        )
    ).first()
    return tuple(
        WindowSet(
            df.where(f"pos >= {start} - {signature.look_back} and pos < {stop}"),
            signature,
            count,
            keys,
        )
        for (start, stop), count in zip(split_bounds, counts)
    )


@dataclass(frozen=True)
class Series:
    """A cleaned time series. ``rows`` has ``pos``, passthrough columns, ``features`` and the target as ``actual``."""

    rows: DataFrame
    signature: ModelSignature
    split: Split
    cleaning: CleaningModel
    choice: TargetChoice

    def windows(self, span: range) -> WindowSet:
        return WindowSet.of_span(self.rows, self.signature, span)

    def fitting_windows(self) -> tuple[WindowSet, WindowSet]:
        """Return the training and validation windows."""
        return self.windows(self.split.train), self.windows(self.split.validation)

    def with_look_back(self, look_back: int) -> Series:
        """Return a copy with the same targets and split, truncating each window to its last ``look_back`` rows."""
        if look_back > self.split.train.start:
            raise ValueError(
                f"The first target has fewer than {look_back} rows before it"
            )
        return replace(self, signature=replace(self.signature, look_back=look_back))


@dataclass(frozen=True)
class SeriesSpec:
    """Configuration for reading a table as a single time series, sorted by the ``order`` column.

    ``features`` defaults to all other columns left after pruning. ``target`` defaults to the top-ranked candidate.
    """

    order: str
    features: tuple[str, ...] | None = None
    target: str | None = None
    windowing: Windowing = Windowing()
    rules: PruningRules = PruningRules()

    def fit_cleaning(self, df: DataFrame) -> CleaningModel:
        rules = self.rules.keeping(self.target, *(self.features or ()))
        missing = sorted({self.order, *rules.keep} - set(df.columns))
        if missing:
            raise ValueError(f"The table has no column named {missing}")
        return CleaningModel.fit(
            df,
            self.features or [name for name in df.columns if name != self.order],
            rules,
        )

    def prepare(
        self,
        df: DataFrame,
        passthrough: Sequence[str] = (),
        cleaning: CleaningModel | None = None,
    ) -> Series:
        """Clean ``df``, select the target, then index and split the remaining rows. Raise if there are too few."""
        cleaning = cleaning or self.fit_cleaning(df)
        if self.target:
            choice = TargetChoice(self.target, ranking=[])
        else:
            choice = choose_target(cleaning.transform(df), cleaning.target_candidates)
        signature = ModelSignature(
            tuple(cleaning.feature_names), choice.target, self.windowing.look_back
        )

        # Scalar columns are cheaper to sort and stage than arrays. Aliasing them avoids a name collision with pos.
        aliases = [f"_feature_{index}" for index in range(len(signature.features))]
        clean_df = cleaning.transform(df, [self.order, *passthrough]).toDF(
            self.order, *passthrough, *aliases
        )
        indexed_df, row_count = add_row_index(
            clean_df, [quoted(self.order)], row_count=cleaning.clean_rows
        )
        features_df = indexed_df.withColumns(
            {
                "features": feature_vector(aliases),
                "actual": col(aliases[signature.target_no]),
            }
        )
        return Series(
            features_df.drop(*aliases),
            signature,
            self.windowing.split(row_count),
            cleaning,
            choice,
        )
