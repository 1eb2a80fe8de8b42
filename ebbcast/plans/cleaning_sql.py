"""DuckDB SQL equivalents of the end-to-end cleaning jobs."""

from ebbcast.plans.cells_sql import (
    CLEAN_READINGS,
    PRUNED,
    READING_NUMERIC_COLUMNS,
    SCALED,
    UNPRUNED,
    pivot_sql,
    unpivot_sql,
    cleaning_stages_sql,
    unpivot_readings_sql,
    unscaled_features_sql,
)

PACKET_FEATURES = ["rel_time", "protocol", "frame_length"]


def clean_frames_sql(group_expr: str) -> str:
    """Build CTEs for a capture's numbered ``frames`` and their ``clean`` cells, cleaned per ``group_expr``."""
    return f"""
        frames as materialized (
            select *, row_number() over (order by frame_no) as row_id from packets where {group_expr} is not null),
        cells as ({unpivot_sql("frames", PACKET_FEATURES, ["rel_time", "frame_length"], "row_id", group_expr)}),
        {cleaning_stages_sql(UNPRUNED, 2)}"""


def _clean_packets_sql(group_expr: str) -> str:
    return f"""
        with {clean_frames_sql(group_expr)}
        select grp, pos, frame_no, {pivot_sql("scaled", PACKET_FEATURES, "feature_name")}
        from clean join (select row_id, frame_no from frames) using (row_id) group by grp, pos, frame_no"""


CLEAN_PACKET_LOG = f"select * exclude (grp) from ({_clean_packets_sql('0')})"

CLEAN_PER_SOURCE = (
    f"select grp as src_addr, * exclude (grp) from ({_clean_packets_sql('src_addr')})"
)

CLEAN_TRAFFIC_TABLE = f"with {CLEAN_READINGS} select row_id as reading_id, feature_name, scaled from clean"

APPLY_SAVED_PREPROCESSING = f"""
with earlier as (from link_readings where arrived_at < '2025-03-05'),
later as (from link_readings where arrived_at >= '2025-03-05'),
cells as materialized ({unpivot_readings_sql("earlier")}),
{cleaning_stages_sql(PRUNED, len(READING_NUMERIC_COLUMNS))},
later_filled as (
    select * replace (coalesce(number, fill_number) as number, coalesce(text, fill_text) as text)
    from ({unpivot_readings_sql("later")}) join fills using (grp, column_no))
select row_id as reading_id, feature_name, {SCALED} as scaled
from ({unscaled_features_sql("later_filled")}) join ranges using (grp, column_no, part)"""

SHAPE_AUDIT = f"""
with {CLEAN_READINGS}
select 1 as stage_no, 'loaded' as stage_name, count(distinct row_id) as row_count,
    count(distinct column_no)::int as column_count from cells
union all select 2, 'pruned', count(distinct row_id), count(distinct column_no)::int from pruned
union all select 3, 'filtered', count(distinct row_id), count(distinct column_no)::int from survivors
union all select 4, 'final', count(distinct row_id), count(distinct feature_no)::int from clean"""
