"""DuckDB SQL equivalents of the evaluation reports."""

USABLE_POINTS = """
points as (
    select *, actual - predicted as residual, abs(actual - predicted) as miss
    from forecast_points where isfinite(actual) and isfinite(predicted))"""

_SCORES = f"""{USABLE_POINTS},
spreads as (
    select run_id, min(actual) = max(actual) as flat, if(flat, min(actual), avg(actual)) as mean_actual,
        if(flat, 0, 0.1 * stddev_pop(actual)) as allowed_error
    from points group by run_id),
scores as (
    select run_id, mean_actual, allowed_error, count(*) as sample_count, avg(miss * miss) as mse, avg(miss) as mae,
        case when count(*) = 1 then null when flat then (mse = 0)::double else 1 - mse / var_pop(actual) end as r2,
        case when r2 > 0.8 then 'EXCELLENT' when r2 > 0.6 then 'GOOD' when r2 > 0.4 then 'FAIR'
             when r2 > 0 then 'POOR' when r2 <= 0 then 'VERY POOR' end as grade,
        avg(abs(actual - mean_actual)) as baseline_mae,
        100 * (baseline_mae - mae) / nullif(baseline_mae, 0) as improvement_pct,
        avg(residual) as residual_mean, stddev_pop(residual) as residual_std,
        min(residual) as residual_min, max(residual) as residual_max,
        count(*) filter (miss < allowed_error) as within_count, 100 * within_count / count(*) as within_pct
    from points join spreads using (run_id) group by run_id, flat, mean_actual, allowed_error)"""

REGRESSION_METRICS = (
    f"with {_SCORES} select run_id, sample_count, mse, mae, r2, grade from scores"
)

BASELINE_COMPARISON = f"""
with {_SCORES} select run_id, mean_actual, baseline_mae, mae as model_mae, improvement_pct from scores"""

RESIDUAL_STATS = f"""
with {_SCORES} select run_id, sample_count, residual_mean, residual_std, residual_min, residual_max from scores"""

TOLERANCE_ACCURACY = f"with {_SCORES} select run_id, sample_count, allowed_error, within_count, within_pct from scores"

ACTUAL_VS_PREDICTED = f"""
with {USABLE_POINTS}
select run_id, (row_number() over (run order by sample_no, actual, predicted) - 1)::int as point_no,
    sample_no, actual, predicted,
    min(least(actual, predicted)) over run as axis_min, max(greatest(actual, predicted)) over run as axis_max
from points window run as (partition by run_id) qualify point_no < 100"""

RESIDUAL_HISTOGRAM = f"""
with {USABLE_POINTS},
ends as (
    select run_id, if(min(residual) = max(residual), 0.5, 0) as pad,
        min(residual) - pad as lo, max(residual) + pad as hi
    from points group by run_id),
counts as (
    select run_id, least(floor(50 * (residual - lo) / (hi - lo)), 49) as bin_no, count(*) as found
    from points join ends using (run_id) group by all)
select run_id, bin_no::int as bin_no, lo + bin_no * (hi - lo) / 50 as bin_low,
    lo + (bin_no + 1) * (hi - lo) / 50 as bin_high, coalesce(found, 0) as sample_count
from (select *, unnest(range(50)) as bin_no from ends) left join counts using (run_id, bin_no)"""

ERROR_BOX_STATS = f"""
with {USABLE_POINTS},
boxes as (
    select run_id, quantile_cont(miss, 0.25) as q1, quantile_cont(miss, 0.5) as q2, quantile_cont(miss, 0.75) as q3
    from points group by run_id)
select run_id, q1, q2, q3, min(miss) filter (inside) as whisker_low, max(miss) filter (inside) as whisker_high,
    count(*) filter (not inside) as outlier_count
from (
    select *, miss between q1 - 1.5 * (q3 - q1) and q3 + 1.5 * (q3 - q1) as inside
    from points join boxes using (run_id))
group by all"""

TRAINING_HISTORY_REPORT = """
with recursive epochs as materialized (
    select *, row_number() over (partition by run_id order by epoch_no) as step,
        if(isfinite(val_loss), val_loss, 'inf') as seen
    from (select distinct * from epoch_logs)),
walk(run_id, step, best, stalled, stopped, plateau, waited, rate) as (
    select distinct run_id, 1, 'inf'::double, 0, false, 'inf'::double, 0, 0.001::double from epochs
    union all
    select run_id, step + 1, least(best, seen), if(seen < best, 0, stalled + 1),
        stopped or (seen >= best and stalled = 14),
        if(seen < plateau - 0.0001, seen, plateau), if(seen < plateau - 0.0001, 0, (waited + 1) % 5),
        if(seen >= plateau - 0.0001 and waited = 4, greatest(rate / 2, 0.000001), rate)
    from walk join epochs using (run_id, step))
select run_id, epoch_no, loss, mae, val_loss, val_mae, seen < best as is_checkpoint, stopped as after_stop,
    rate as learning_rate
from epochs join walk using (run_id, step)"""

PUBLISH_EVALUATION_REPORT = f"""
with {_SCORES},
epochs as (
    select run_id, count(distinct epoch_no)::int as logged,
        first(epoch_no order by val_loss, epoch_no) filter (isfinite(val_loss)) as best_epoch
    from epoch_logs group by run_id)
select run_id, target_name, coalesce(sample_count, 0) as sample_count, mse, mae, r2, grade, improvement_pct,
    residual_std, within_pct, coalesce(logged, 0) as epoch_count, best_epoch
from forecast_runs left join scores using (run_id) left join epochs using (run_id)"""
