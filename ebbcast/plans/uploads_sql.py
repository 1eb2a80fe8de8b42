"""CSV upload jobs in DuckDB SQL. File contents are compared directly rather than by hash."""

from ebbcast.functions.csv_text import MISSING_TOKENS
from ebbcast.plans.cells_sql import PRUNED, cleaning_stages_sql
from ebbcast.plans.scoring_sql import VALIDATE_STORED_MODELS

# The outlier filter steps are unrolled in SQL, supporting files with up to this many numeric columns.
MAX_NUMERIC_COLUMNS = 10

_CSV_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'

_FILES = f"""
lines as materialized (
    select upload_id, line_no, line_no = min(line_no) over (partition by upload_id) as is_header,
        if(regexp_full_match(line_text || ',', '({_CSV_FIELD_PATTERN},)*'),
           [if(prefix(field, '"'), replace(field[2:-2], '""', '"'), field)
            for field in regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN},', 1)], null) as fields
    from upload_lines where line_text != ''),
judged as materialized (
    select *, coalesce(len(fields) > len(header), true) as bad
    from lines join (select upload_id, fields as header from lines where is_header) using (upload_id)),
files as materialized (
    select upload_id, dataset_id, received_at,
        case when count(line_no) = 0 then 'empty' when bool_or(bad) then 'malformed' else 'readable' end as verdict,
        any_value(header) as names, len(names)::int as column_count, count(*) filter (not is_header) as row_count,
        count(*) filter (bad) as bad_lines, count(*) filter (len(fields) < len(header)) as short_lines,
        min(line_no) filter (bad) as first_bad_line
    from uploads left join judged using (upload_id) group by upload_id, dataset_id, received_at),
readable as (from files where verdict = 'readable'),
latest as (
    from readable qualify row_number() over (partition by dataset_id order by received_at desc, upload_id desc) = 1),
entries as materialized (
    select upload_id, line_no, column_no, if(fields[column_no] in {MISSING_TOKENS}, null, fields[column_no]) as entry,
        if(regexp_full_match(entry, '[+-]?[0-9]+'), try_cast(entry as bigint), null) as as_long,
        if(regexp_full_match(entry, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'),
           try_cast(entry as double), null) as as_double
    from (select *, generate_subscripts(header, 1) as column_no from judged where not is_header and not bad)),
types as materialized (
    select upload_id, column_no::int as column_no, column_name,
        case count(entry) when 0 then 'double' when count(as_long) then 'long' when count(as_double) then 'double'
             when count(*) filter (lower(entry) in ('true', 'false')) then 'boolean' else 'string' end as column_type,
        count(line_no) - count(entry) as null_count
    from (select upload_id, generate_subscripts(names, 1) as column_no, unnest(names) as column_name from readable)
    left join entries using (upload_id, column_no) group by upload_id, column_no, column_name)"""

UPLOAD_VERSIONS = f"""{_FILES},
bodies as (
    select upload_id, list(case column_type
        when 'string' then 'text ' || entry when 'boolean' then lower(entry) when 'long' then as_long::varchar
        else coalesce(if(as_double % 1 = 0, try_cast(as_double as bigint), null)::varchar, as_double::varchar)
        end order by line_no, column_no) as body
    from entries join types using (upload_id, column_no) group by upload_id),
contents as materialized (
    select readable.*, min(upload_id) over (partition by names, body) as same_as
    from readable left join bodies using (upload_id)),
statuses as (
    select *, lag(upload_id) over history as previous_upload_id,
        case when previous_upload_id is null then 'new'
             when same_as = lag(same_as) over history then 'unchanged' else 'changed' end as status
    from contents window history as (partition by dataset_id order by received_at, upload_id)),
versions as (
    select *, sum((status != 'unchanged')::int) over history::int as version_no
    from statuses window history as (partition by dataset_id order by received_at, upload_id))"""

CLEAN_FILES = f"""{_FILES},
cells as materialized (
    select upload_id as grp, line_no as row_id, column_no, column_name, column_type in ('long', 'double') as is_number,
        if(is_number and isfinite(as_double), as_double, null) as number,
        case column_type when 'string' then entry when 'boolean' then lower(entry) end as text
    from entries join types using (upload_id, column_no) semi join latest using (upload_id)),
{cleaning_stages_sql(PRUNED, MAX_NUMERIC_COLUMNS)}"""

VALIDATE_CSV_UPLOADS = f"""
with {_FILES}
select upload_id, verdict, column_count, row_count, bad_lines, short_lines, first_bad_line from files"""

INFER_CSV_SCHEMA = f"with {_FILES} from types"

INGEST_PACKET_CSV = f"""
with {_FILES},
typed as (
    select upload_id, line_no,
        max(as_long) filter (column_no = 1) as frame_no, max(as_double) filter (column_no = 2) as rel_time,
        max(entry) filter (column_no = 3) as src_addr, max(entry) filter (column_no = 4) as dst_addr,
        max(entry) filter (column_no = 5) as protocol, max(as_long) filter (column_no = 6) as frame_length,
        max(entry) filter (column_no = 7) as info
    from entries group by upload_id, line_no
    having count(entry) filter (column_no in (1, 6) and as_long is null or column_no = 2 and as_double is null) = 0)
select upload_id, line_no,
    case when bad then 'malformed' when typed.line_no is null then 'bad_number' else 'loaded' end as outcome,
    frame_no, rel_time, src_addr, dst_addr, protocol, frame_length, info
from judged semi join uploads using (upload_id) left join typed using (upload_id, line_no)
where not is_header
    and [lower(name) for name in header] = ['no', 'time', 'source', 'destination', 'protocol', 'length', 'info']"""

CLEAN_CSV_UPLOADS = f"""
with {CLEAN_FILES}
select dataset_id, upload_id, pos, row_id as line_no, feature_no, feature_name, scaled
from clean join latest on upload_id = grp"""

FIRST_EQUAL_UPLOADS = (
    f"with {UPLOAD_VERSIONS} select upload_id, row_count, same_as from contents"
)

DETECT_DATASET_CHANGES = f"""
with {UPLOAD_VERSIONS}
select upload_id, dataset_id, coalesce(status, 'unreadable') as data_status, previous_upload_id, version_no
from uploads left join versions using (upload_id, dataset_id)"""

PLAN_REFRESH_ACTIONS = f"""
with {UPLOAD_VERSIONS},
done as (
    select uploads.dataset_id, upload_id, same_as
    from forecast_runs join uploads using (upload_id) left join contents using (upload_id)
    where finished_at is not null
    qualify row_number() over (partition by uploads.dataset_id order by finished_at desc, run_id desc) = 1),
newest as (from contents semi join latest using (upload_id))
select dataset_id, newest.upload_id as latest_upload_id, done.upload_id as done_upload_id,
    case when latest_upload_id is null then 'no_data' when done_upload_id is null then 'new'
         when newest.same_as = done.same_as then 'unchanged' else 'changed' end as data_status,
    case when models.verdict is null then 'absent'
         when models.verdict = 'loadable' then 'loadable' else 'broken' end as model_state,
    case when data_status = 'no_data' then 'skip' when model_state != 'loadable' then 'train'
         when data_status = 'unchanged' then 'reuse' else 'fine_tune' end as run_action
from datasets left join newest using (dataset_id) left join done using (dataset_id)
    left join ({VALIDATE_STORED_MODELS}) models using (model_id)"""

PUBLISH_DRIFT_REPORT = f"""
with {_FILES},
done as (
    select dataset_id, upload_id from forecast_runs join uploads using (upload_id) where finished_at is not null
    qualify row_number() over (partition by dataset_id order by finished_at desc, run_id desc) = 1),
sides as (
    select dataset_id, unnest([done.upload_id, latest.upload_id]) as upload_id, unnest([true, false]) as is_old
    from datasets join latest using (dataset_id) join done using (dataset_id)
    where done.upload_id in (select upload_id from readable)),
named as materialized (
    select *, column_type in ('long', 'double') as is_number from sides join types using (upload_id)
    qualify column_no = min(column_no) over (partition by upload_id, column_name)),
cells as materialized (
    select named.*, entry, if(is_number, as_double, null) as number,
        case column_type when 'string' then entry when 'boolean' then lower(entry) end as text
    from named left join entries using (upload_id, column_no)),
counted as materialized (
    select dataset_id, column_name,
        case when not bool_or(is_old) then 'added' when bool_and(is_old) then 'removed'
             when count(distinct is_number) = 2 then 'retyped' else 'shared' end as column_status,
        if(bool_or(is_old), count(entry) filter (is_old), null) as old_count,
        if(bool_and(is_old), null, count(entry) filter (not is_old)) as new_count
    from cells group by dataset_id, column_name),
shares as (
    select dataset_id, column_name, is_number, number, count(*) filter (is_old) as olds,
        count(*) filter (not is_old) as news, olds / old_count - news / new_count as gap
    from cells join counted using (dataset_id, column_name)
    where entry is not null and column_status = 'shared' and old_count > 0 and new_count > 0
    group by dataset_id, column_name, is_number, number, text, old_count, new_count),
moved as (
    select dataset_id, column_name, sum(if(if(is_number, outside, olds = 0), news, 0))::bigint as unseen_count,
        if(is_number, max(abs(running_gap)), sum(abs(gap)) / 2) as distance
    from (select *, sum(gap) over (own order by number) as running_gap,
              number not between min(number) filter (olds > 0) over own
                             and max(number) filter (olds > 0) over own as outside
          from shares window own as (partition by dataset_id, column_name))
    group by dataset_id, column_name, is_number)
from counted left join moved using (dataset_id, column_name)"""
