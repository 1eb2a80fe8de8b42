"""Row indexing, sliding windows and chronological splits in DuckDB SQL."""

from ebbcast.plans.cells_sql import CLEAN_READINGS
from ebbcast.plans.cleaning_sql import CLEAN_PACKET_LOG

LOOK_BACK_FRAME = "rows between 128 preceding and 1 preceding"

_SPLIT_NAME = """case
    when pos - 128 >= windows - ceil(windows / 5) then 'test'
    when pos - 128 >= windows - ceil(windows / 5) - ceil((windows - ceil(windows / 5)) / 10) then 'validation'
    else 'train' end"""

ROW_POSITION = "select row_number() over (order by frame_no) - 1 as pos, frame_no, rel_time from packets"

ASSEMBLE_FEATURES = f"""
with {CLEAN_READINGS},
vectors as (select row_id as reading_id, list(scaled::float order by feature_no) as vector from clean group by row_id)
select reading_id, link_id, row_number() over (partition by link_id order by reading_id) - 1 as pos, vector as features
from vectors join link_readings using (reading_id)"""

PREPARE_TRAINING_WINDOWS = f"""
select pos, {_SPLIT_NAME} as split_name, x, frame_length::float as y
from (
    select *, count(*) over () - 128 as windows,
        list([rel_time, protocol, frame_length]::float[]) over (order by pos {LOOK_BACK_FRAME}) as x
    from ({CLEAN_PACKET_LOG}))
where pos >= 128"""

SPLIT_SUMMARY = f"""
select {_SPLIT_NAME} as split_name, count(*) as window_count, 100 * count(*) / max(windows) as share_pct,
    min(pos) as first_pos, max(pos) as last_pos, 128 as look_back, 3 as feature_count
from (select pos, count(*) over () - 128 as windows from ({CLEAN_PACKET_LOG}))
where pos >= 128 group by split_name"""

SLIDING_WINDOWS_PER_SOURCE = f"""
select src_addr, pos, frame_no, list(frame_length) over (partition by src_addr order by pos {LOOK_BACK_FRAME}) as x,
    frame_length as y
from (
    select *, row_number() over (partition by src_addr order by frame_no) - 1 as pos
    from packets where src_addr is not null and frame_length is not null)
qualify len(x) = 128"""

CHRONOLOGICAL_SPLIT = f"""
select reading_id, link_id, pos, {_SPLIT_NAME} as split_name
from (
    select *, row_number() over (partition by link_id order by reading_id) - 1 as pos,
        count(*) over (partition by link_id) - 128 as windows
    from link_readings)
where pos >= 128 and windows >= 3"""

WINDOW_MEAN_BACKTEST = f"""
with usable as (
    select *, quantile_cont(value, 0.25) over () as q1, quantile_cont(value, 0.75) over () as q3
    from events where ts is not null and isfinite(value)),
scaled as (
    select row_number() over (order by ts, event_id, value) - 1 as pos, count(*) over () - 128 as windows,
        coalesce((value - min(value) over ()) / nullif(max(value) over () - min(value) over (), 0), 0) as actual
    from usable where q1 = q3 or value between q1 - 1.5 * (q3 - q1) and q3 + 1.5 * (q3 - q1)),
tested as (
    select *, avg(actual) over () as mean, stddev_pop(actual) over () as spread
    from (select *, abs(actual - avg(actual) over (order by pos {LOOK_BACK_FRAME})) as miss from scaled)
    where pos >= 128 and {_SPLIT_NAME} = 'test')
select count(*) as sample_count, avg(miss * miss) as mse, avg(miss) as mae,
    case when count(*) = 1 then null when min(actual) = max(actual) then (mse = 0)::double
         else 1 - mse / var_pop(actual) end as r2,
    avg(abs(actual - mean)) as baseline_mae, 100 * avg((miss < 0.1 * spread)::int) as within_pct
from tested having count(*) > 0"""
