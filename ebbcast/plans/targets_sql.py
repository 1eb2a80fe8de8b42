"""Target scoring in DuckDB SQL."""

from ebbcast.plans.cells_sql import (
    CLEAN_READINGS,
    READING_NUMERIC_COLUMNS,
    SCORES,
    unpivot_sql,
    unpivot_readings_sql,
)
from ebbcast.plans.cleaning_sql import CLEAN_PACKET_LOG

_ALL_NUMERIC_COLUMNS = ["reading_id", "link_id", *READING_NUMERIC_COLUMNS]

CLEAN_CANDIDATES = """
candidates as (select grp, column_no, feature_name as column_name, scaled as number from clean where part = 0)"""

TARGET_SCORES = f"""
with candidates as ({unpivot_sql("link_readings", _ALL_NUMERIC_COLUMNS, _ALL_NUMERIC_COLUMNS, "reading_id")}), {SCORES}
select column_name, distinct_count, keyword_score, variety_score, score from scores"""

CHOOSE_FORECAST_TARGET = f"""
with {CLEAN_READINGS}, {CLEAN_CANDIDATES}, {SCORES}
select column_name as feature_name, score, distinct_count, rank_no, shortlisted, rank_no = 1 as selected from ranked"""

SELECT_TARGET_PER_LINK = f"""
with candidates as (from ({unpivot_readings_sql(group="link_id")}) where is_number), {SCORES}
select grp as link_id, column_name, distinct_count, score, rank_no, rank_no = 1 as selected
from ranked where shortlisted"""

PUBLISH_TARGET_ANALYSIS = f"""
with series as materialized (
    select pos, frame_length - avg(frame_length) over () as deviation from ({CLEAN_PACKET_LOG}))
select lag_no::int as lag_no, count(*) as pair_count,
    sum(later.deviation * earlier.deviation) / (select nullif(sum(deviation ** 2), 0) from series) as autocorrelation,
    avg(abs(later.deviation - earlier.deviation)) as repeat_mae
from (select *, unnest(generate_series(1, 128)) as lag_no from series) later
join series earlier on earlier.pos = later.pos - lag_no group by lag_no"""
