"""DuckDB SQL equivalents of the dataset reports and the model-independent columns of the forecasting jobs."""

from ebbcast.plans.cells_sql import SCORES
from ebbcast.plans.targets_sql import CLEAN_CANDIDATES
from ebbcast.plans.uploads_sql import (
    CLEAN_FILES,
    MAX_NUMERIC_COLUMNS,
    PLAN_REFRESH_ACTIONS,
)

_OUTLIERS = " union all ".join(
    f"select grp, {step} as step_no, count(*) as removed from outliers_{step} group by grp"
    for step in range(1, MAX_NUMERIC_COLUMNS + 1)
)

PUBLISH_CLEANING_REPORT = f"""
with {CLEAN_FILES}, removals as ({_OUTLIERS})
select dataset_id, latest.upload_id, column_no::int as column_no, column_name, reason,
    case when not kept then 'pruned' when is_number then 'numeric' when reason != 'time_name' then 'coded'
         when sound then 'expanded' else 'unparsed_time' end as fate,
    row_count as rows_loaded, coalesce(survivor_count, row_count) as rows_kept, null_count,
    kept and 10 * null_count > row_count as high_missing,
    if(fate = 'numeric', coalesce(removed, 0), null) as outliers_removed, label_count
from verdicts join latest on upload_id = grp
    join (select upload_id as grp, column_no, null_count from types) using (grp, column_no)
    left join (select grp, column_no, removed from fills join removals using (grp, step_no)) using (grp, column_no)
    left join (select *, true as sound from sound_times) using (grp, column_no)
    left join (select grp, column_no, count(*) as label_count from labels group by all) using (grp, column_no)
    left join (select grp, count(distinct row_id) as survivor_count from survivors group by grp) using (grp)"""

PUBLISH_FEATURE_REPORT = f"""
with {CLEAN_FILES}, {CLEAN_CANDIDATES}, {SCORES},
summaries as (
    select grp, column_no, part, feature_no, feature_name, count(*) as value_count, avg(scaled) as mean_value,
        stddev_samp(scaled) as std_value, min(scaled) as min_value, quantile_cont(scaled, 0.25) as q1,
        quantile_cont(scaled, 0.5) as q2, quantile_cont(scaled, 0.75) as q3, max(scaled) as max_value
    from clean group by grp, column_no, part, feature_no, feature_name),
done as (
    select dataset_id, target_name from forecast_runs join uploads using (upload_id) where finished_at is not null
    qualify row_number() over (partition by dataset_id order by finished_at desc, run_id desc) = 1),
given as (
    select grp, min(feature_no) as given_no from summaries join latest on upload_id = grp join done using (dataset_id)
    where part = 0 and feature_name = target_name group by grp)
select dataset_id, summaries.* exclude (grp, column_no, part), score, rank_no,
    if(given_no is null, if(rank_no = 1, 'default', null), if(feature_no = given_no, 'given', null)) as target_role
from summaries join latest on upload_id = grp left join given using (grp)
    left join (select grp, column_no, 0 as part, score, rank_no from ranked) using (grp, column_no, part)"""

DATASET_TARGETS_AND_BASELINES = f"""
with {CLEAN_FILES}, {CLEAN_CANDIDATES}, {SCORES},
series as (
    select *, greatest(count(*) over (partition by grp) - 128, 0) as windows,
        if(pos - 128 >= windows - ceil(windows / 5) and windows >= 3, scaled, null) as tested
    from clean semi join (from ranked where rank_no = 1) using (grp, column_no)),
targets as (
    select grp as upload_id, feature_name as target_name, windows, avg(distance) as baseline_mae
    from (select *, abs(tested - avg(tested) over (partition by grp)) as distance from series) group by all)
select dataset_id, upload_id, target_name, coalesce(windows, 0) as window_count,
    case when target_name is null then 'no_target' when windows < 3 then 'too_short' else 'trained' end as outcome,
    baseline_mae
from latest left join targets using (upload_id)"""

REFRESH_ACTIONS_AND_BASELINES = f"""
with {CLEAN_FILES},
exports as (
    select grp as upload_id, list(lower(feature_name) order by feature_no) = ['time', 'protocol', 'length'] as fits
    from clean where pos = 0 group by grp)
select dataset_id, data_status, target_name,
    case when coalesce(outcome, '') != 'trained' then 'skip'
         when model_state != 'loadable' or not fits or lower(target_name) != 'length' then 'train'
         else plan.run_action end as run_action,
    if(outcome = 'trained', ceil(window_count / 5), 0)::bigint as sample_count, baseline_mae
from ({PLAN_REFRESH_ACTIONS}) plan left join ({DATASET_TARGETS_AND_BASELINES}) using (dataset_id)
    left join exports using (upload_id)"""
