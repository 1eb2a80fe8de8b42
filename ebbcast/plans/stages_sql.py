"""Individual cleaning stages in DuckDB SQL."""

from ebbcast.plans.cells_sql import (
    FILLED,
    PARSED_TIME,
    READING_NUMERIC_COLUMNS,
    READINGS,
    SCALED,
    UNPRUNED,
    PRUNING_DECISIONS,
    pivot_sql,
    survivors,
)
from ebbcast.plans.stages import TEXT_TO_ENCODE, TEXT_TO_FILL

_FILLED = f"{READINGS}, {UNPRUNED}, {FILLED}"
_FILTERED = f"{_FILLED}, {survivors(len(READING_NUMERIC_COLUMNS))}"
_STEPS = " union all ".join(
    f"select *, (select count(*) from outliers_{step}) as removed from box_{step}"
    for step in range(1, len(READING_NUMERIC_COLUMNS) + 1)
)

SELECT_BY_ROLE = """
select reading_id, link_id, arrived_at, reading_time, renewal_date, website_visits, bytes_sent, bytes_received,
    bandwidth_usage, latency_ms, packet_loss
from link_readings"""

COLUMN_VERDICTS = f"with {READINGS}, {PRUNING_DECISIONS} select column_name, column_kind, kept, reason from verdicts"

IMPUTE_MEDIAN = f"""
with {_FILLED} select row_id as reading_id, {pivot_sql("number", READING_NUMERIC_COLUMNS)} from filled group by row_id"""

IMPUTE_MODE = f"""
with {_FILLED} select row_id as reading_id, {pivot_sql("text", TEXT_TO_FILL)} from filled group by row_id"""

IQR_FILTER = f"""
with {_FILTERED} select row_id as reading_id, {pivot_sql("number", READING_NUMERIC_COLUMNS)} from survivors group by row_id"""

OUTLIER_REPORT = f"""
with {_FILTERED}
select step_no::int as step_no, column_name, rows_before, q1, q3, lower_fence, upper_fence, removed,
    100 * sum(removed) over (order by step_no) / max(rows_before) over () as total_removed_pct
from ({_STEPS})"""

TIME_FEATURES = f"""
select reading_id, hour(moment)::int as reading_time_hour, (isodow(moment) - 1)::int as reading_time_dayofweek,
    (isodow(moment) > 5)::int as reading_time_is_weekend, month(moment)::int as reading_time_month,
    day(moment)::int as reading_time_day
from (select reading_id, reading_time as text, {PARSED_TIME} as moment from link_readings)"""

LABEL_ENCODE = f"""
with {READINGS},
coded as (
    select *, if(text is null, null, dense_rank() over (partition by column_no order by text nulls last) - 1) as code
    from cells)
select row_id as reading_id, {pivot_sql("code", TEXT_TO_ENCODE)} from coded group by row_id"""

LABEL_ENCODE_ADDRESSES = """
select frame_no,
    if(src_addr is null, null, dense_rank() over (order by src_addr nulls last) - 1) as src_code,
    if(dst_addr is null, null, dense_rank() over (order by dst_addr nulls last) - 1) as dst_code
from packets"""

MINMAX_SCALE = f"""
with {READINGS},
ranged as (
    select *, number as value, min(number) over own as low, max(number) over own as high
    from cells window own as (partition by column_no))
select row_id as reading_id, {pivot_sql(SCALED, READING_NUMERIC_COLUMNS)} from ranged group by row_id"""
