"""DuckDB SQL equivalents of the profiling reports."""

from ebbcast.plans.cells_sql import PARSED_TIME, PATTERNS, PROFILE, READINGS

_STRINGS = "strings as (from cells where not is_number and column_name != 'is_holiday')"

COLUMN_PROFILE = f"""
with {READINGS}, {PROFILE}
select column_name, column_kind, distinct_count, null_ratio, distinct_ratio, value_range, std_over_range, mean_length
from profile"""

PATTERN_SCAN = f"""
with {READINGS}, {_STRINGS}, {PATTERNS},
hits as (
    select column_name, pattern_name, count(*) as hit_count
    from strings join (from matches union select text, 'any' from matches) using (text) group by all),
tests as (
    select *, unnest((select list_append(list(pattern_name), 'any') from patterns)) as pattern_name
    from (select column_name, count(text) as value_count from strings group by all))
select column_name, pattern_name, coalesce(hit_count, 0) as match_count,
    match_count / nullif(value_count, 0) as match_share
from tests left join hits using (column_name, pattern_name)"""

MISSING_REPORT = f"""
with {READINGS},
counts as (
    select column_name, count(*) as row_count, count(*) - count(number) - count(text) as null_count
    from cells group by all)
select column_name, null_count, 100 * null_count / row_count as null_pct, null_pct > 10 as high_missing,
    sum(null_count) over ()::bigint as total_missing
from counts where null_count > 0"""

CARDINALITY_REPORT = f"""
with {READINGS}, {_STRINGS}
select column_name, count(distinct text) as distinct_count, distinct_count > 50 as high_cardinality
from strings where not regexp_matches(column_name, 'time|date') group by column_name"""

SUMMARY_STATS = f"""
with {READINGS}
select column_name, count(number) as value_count, avg(number) as mean_value, stddev_samp(number) as std_value,
    min(number) as min_value, quantile_cont(number, 0.25) as q1, quantile_cont(number, 0.5) as q2,
    quantile_cont(number, 0.75) as q3, max(number) as max_value
from cells where is_number group by column_name"""

PARSE_TIMESTAMPS = f"""
with {READINGS}, {_STRINGS}
select column_name, count(*) - count(text) as null_count, count(moment) as parsed_count,
    count(text) - count(moment) as failed_count, failed_count = 0 as kept,
    min(moment) as earliest, max(moment) as latest
from (select *, {PARSED_TIME} as moment from strings where regexp_matches(column_name, 'time|date'))
group by column_name"""
