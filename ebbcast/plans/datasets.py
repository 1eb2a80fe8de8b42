"""Jobs that clean each dataset's latest file, then publish reports or refresh the dataset's model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from ebbcast.concurrency import run_concurrently
from ebbcast.functions.sql import aggregate, sql_strings
from ebbcast.model.per_series import SeriesSet
from ebbcast.model.settings import PER_SERIES, PER_SERIES_TUNING, TrainingSettings
from ebbcast.model.tensors import flatten_networks
from ebbcast.operators.evaluation import build_scorecard
from ebbcast.operators.file_cleaning import CleanFiles, FileCleaning
from ebbcast.operators.joins import LookupTable
from ebbcast.operators.profiling import HIGH_CARDINALITY
from ebbcast.operators.uploads import UploadedFiles
from ebbcast.operators.windows import Windowing
from ebbcast.plans.deliveries import (
    dataset_table,
    get_last_finished_runs,
    get_refresh_states,
    scan_uploads,
)
from ebbcast.sources.saved_table import Output
from ebbcast.sources.scratch import stage
from ebbcast.sources.tables import read_table

# Input features of the stored models, using packet export column names. The last one is the target.
STORED_MODEL_FEATURES = ("time", "protocol", "length")


def publish_cleaning_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the cleaning outcome for every column of each dataset's latest readable file.

    Saves ``cleaning_report``, ``unreadable_files``, and ``warnings`` for columns that were heavily imputed
    or whose cardinality is too high for label encoding.
    """
    output = Output(spark, output_dir)
    uploads = scan_uploads(spark, data_dir)
    report = output.table("cleaning_report").replace(
        FileCleaning.fit(uploads.latest().typed()).report()
    )
    flags = f"array(if(high_missing, 'high_missing', null), if(label_count > {HIGH_CARDINALITY}, 'many_labels', null))"
    warning_expr = f"explode(array_compact({flags})) as warning"
    output.replace_tables(
        warnings=lambda: report.selectExpr(
            "dataset_id", "upload_id", "column_no", "column_name", warning_expr
        ),
        unreadable_files=uploads.unreadable,
    )
    return report


def publish_feature_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize the cleaned features of each dataset's latest readable file and rank them as forecast targets.

    The target of the dataset's last finished run is marked 'given'. If there is no such target, or it is no longer
    a candidate, the top-ranked feature is marked 'default'. Unmatched previous targets are saved to ``lost_targets``.
    """
    output = Output(spark, output_dir)
    uploads = scan_uploads(spark, data_dir)
    cleaned = CleanFiles.of(uploads.latest().typed())
    prev_targets = (
        get_last_finished_runs(spark, data_dir, uploads)
        .select("dataset_id", "target_name")
        .dropna()
    )
    first_match_expr = (
        "min(if(rank_no is not null and feature_name = target_name, feature_no, null))"
    )
    role_expr = "case when feature_no = given_no then 'given' when given_no is null and rank_no = 1 then 'default' end"
    report = output.table("feature_report").replace(
        cleaned.summary()
        .join(cleaned.ranking(), ["upload_id", "feature_no"], "left")
        .join(prev_targets, "dataset_id", "left")
        .withColumn(
            "given_no", expr(f"{first_match_expr} over (partition by dataset_id)")
        )
        .withColumn("target_role", expr(role_expr))
        .drop("upload_id", "target_name", "given_no")
    )
    output.table("lost_targets").replace(
        prev_targets.join(
            report.where("target_role = 'given'"), "dataset_id", "left_anti"
        )
    )
    return report


def forecast_all_datasets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TrainingSettings = PER_SERIES,
    windowing: Windowing = Windowing(),
) -> DataFrame:
    """Parse and clean each dataset's latest file, then train and evaluate a model on its own schema and target.

    Each dataset's outcome is 'trained', 'too_short' or 'no_target', and never blocks the others. A trained dataset's
    digest is written to ``ledger`` only after its new version is saved to ``models``. Errors are in scaled units.
    """
    output = Output(spark, output_dir)
    cleaned = CleanFiles.of(scan_uploads(spark, data_dir).latest().typed())
    metadata = stage(cleaned.outlines(windowing).withColumn("centred", lit(True)))
    trainable = metadata.where("outcome = 'trained'")
    series = _build_series_set(cleaned, trainable, windowing)
    models = _save_models(output, series.train(settings), trainable, cleaned.uploaded)
    scores = build_scorecard(
        output.table("test_forecasts").replace(_forecast_test_split(series, models)),
        ["upload_id"],
    )
    return metadata.join(scores, "upload_id", "left").selectExpr(
        "dataset_id",
        "upload_id",
        "target_name",
        "window_count",
        "outcome",
        "baseline_mae",
        "mae as test_mae",
    )


def refresh_all_datasets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TrainingSettings = PER_SERIES,
    tuning: TrainingSettings = PER_SERIES_TUNING,
    windowing: Windowing = Windowing(),
) -> DataFrame:
    """Reuse, fine-tune or retrain each dataset's stored model based on its latest file, then evaluate it.

    A stored model is used only if it loads and the file is a packet export with frame length as its target. Stored
    models are never modified: a trained or fine-tuned model is appended to ``models`` as the dataset's next version
    before the file's digest is written to ``ledger``. Datasets with no file, no target or too few rows are skipped.
    """
    output = Output(spark, output_dir)
    uploads = scan_uploads(spark, data_dir)
    cleaned, states = run_concurrently(
        spark,
        lambda: CleanFiles.of(uploads.latest().typed()),
        lambda: stage(get_refresh_states(spark, data_dir, uploads)),
    )
    name_patterns = sql_strings(rf"\A(?i){name}\z" for name in STORED_MODEL_FEATURES)
    is_compatible = f"""model_state = 'loadable' and target_no = {len(STORED_MODEL_FEATURES) - 1}
        and forall(zip_with(feature_names, {name_patterns}, (name, form) -> name rlike form), same -> same is true)"""
    action_expr = f"""case
        when outcome is distinct from 'trained' then 'skip'
        when not ({is_compatible}) then 'train'
        when data_status = 'unchanged' then 'reuse'
        else 'fine_tune' end"""
    actions = states.join(cleaned.outlines(windowing), "dataset_id", "left").withColumn(
        "run_action", expr(action_expr)
    )
    plan = stage(actions.withColumn("centred", expr("run_action = 'train'")))

    series = _build_series_set(
        cleaned, plan.where("run_action != 'skip'"), windowing, "run_action"
    )
    model_refs = plan.where("run_action in ('reuse', 'fine_tune')").select(
        "upload_id", "model_id", "run_action"
    )
    tensors = read_table(spark, data_dir, "model_tensors").join(
        model_refs, "model_id", "left_semi"
    )
    stored_models = LookupTable.of(flatten_networks(tensors), ["model_id"]).join(
        model_refs
    )
    stored_models = stage(
        stored_models.join(
            series.rows.where("pos = 0").select("upload_id", "shards"), "upload_id"
        )
    )
    trained_models = series.where("run_action = 'train'").train(settings)
    tuned_models = series.where("run_action = 'fine_tune'").train(tuning, stored_models)
    updated_datasets = plan.where("run_action in ('train', 'fine_tune')")
    # Stored networks can be much wider than new ones, so schedule the fine-tuning tasks first.
    models = _save_models(
        output,
        tuned_models.unionByName(trained_models),
        updated_datasets,
        cleaned.uploaded,
    )

    active_models = models.unionByName(
        stored_models.where("run_action = 'reuse'"), allowMissingColumns=True
    )
    scores, pre_tuning_forecasts = run_concurrently(
        spark,
        lambda: build_scorecard(
            output.table("test_forecasts").replace(
                _forecast_test_split(series, active_models)
            ),
            ["upload_id"],
        ),
        lambda: stage(
            _forecast_test_split(
                series.where("run_action = 'fine_tune'"), stored_models
            )
        ),
    )
    pre_tuning_scores = aggregate(
        pre_tuning_forecasts, ["upload_id"], replaced_mae="avg(abs(actual - predicted))"
    )
    return (
        plan.join(scores, "upload_id", "left")
        .join(pre_tuning_scores, "upload_id", "left")
        .selectExpr(
            *("dataset_id", "data_status", "target_name", "run_action"),
            "nvl(sample_count, 0) as sample_count",
            "baseline_mae",
            "if(run_action = 'reuse', mae, replaced_mae) as mae_before",
            "mae as mae_after",
        )
    )


def _build_series_set(
    cleaned: CleanFiles, metadata: DataFrame, windowing: Windowing, *keep: str
) -> SeriesSet:
    """Build one series per upload, rescaling ``centred`` ones to [-1, 1] so they train in a few dozen steps."""
    columns = ["upload_id", "series_rows", "target_no", "centred", *keep]
    series_df = cleaned.uploaded.groups.join(
        cleaned.vectors(), metadata.select(*columns)
    ).selectExpr(
        *columns,
        "pos",
        "scaled[target_no] as actual",
        "transform(scaled, value -> float(if(centred, 2 * value - 1, value))) as features",
    )
    return SeriesSet.of(series_df, ["upload_id"], windowing)


def _forecast_test_split(series: SeriesSet, models: DataFrame) -> DataFrame:
    rescaled = expr("if(centred, (predicted + 1) / 2, predicted)")
    return (
        series.forecast(models, ["actual", "centred"])
        .withColumn("predicted", rescaled)
        .drop("centred")
    )


def _save_models(
    output: Output,
    fitted_models: DataFrame,
    metadata: DataFrame,
    uploads: UploadedFiles,
) -> DataFrame:
    """Append each model as its dataset's next ``version_no``, and only then upsert its file digest into the ledger."""
    model_metadata = metadata.select(
        "upload_id", "dataset_id", "feature_names", "target_name", "centred"
    )
    models, digests = run_concurrently(
        output.spark,
        lambda: stage(fitted_models.join(model_metadata, "upload_id")),
        lambda: stage(uploads.among(metadata.select("upload_id")).digests()),
    )
    table = dataset_table(output, "models")
    versioned_models = models.withColumn("version_no", lit(1))
    if table.exists():
        next_versions = aggregate(
            table.read_parts_of(models),
            ["dataset_id"],
            version_no="max(version_no) + 1",
        )
        versioned_models = models.join(next_versions, "dataset_id", "left").fillna(
            {"version_no": 1}
        )
    table.append(versioned_models)
    dataset_table(output, "ledger").upsert(
        digests.join(models, "upload_id", "left_semi"), ["dataset_id"]
    )
    return models
