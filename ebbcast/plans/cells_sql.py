"""Common table expressions used to build the jobs' DuckDB reference queries.

They operate on ``cells``, one row per value: ``grp`` (the dataset), ``row_id``, ``column_no``, ``column_name``,
``is_number``, and a finite ``number`` or a ``text``. They favour readability over performance.
"""

from ebbcast.functions.roles import TARGET_KEYWORD_SCORES

READING_COLUMNS = """
    reading_time renewal_date response_time website_visits bytes_sent bytes_received bandwidth_usage latency_ms
    packet_loss top_port optical_power is_holiday connection_status device_type service peer_zone collector
    trace_ref top_url remark config_dump""".split()
READING_NUMERIC_COLUMNS = READING_COLUMNS[2:11]

PATTERNS = r"""
patterns(pattern_name, pattern) as (values
    ('url', 'https?://'), ('website', 'www\.'), ('domain', '\.(com|org|net|ir|edu|gov)'),
    ('ip', '(\p{Nd}{1,3}\.){3}\p{Nd}{1,3}'), ('mac', '[[:xdigit:]]{2}[:-]'),
    ('json', '\{[^\n]*\}'), ('array', '\[[^\n]*\]'), ('html', '<[^\n]*>'),
    ('date', '\p{Nd}{4}(-\p{Nd}{2}){2}'), ('time', '\p{Nd}{2}(:\p{Nd}{2}){2}')),
matches as (
    select text, pattern_name from (select distinct text from cells) join patterns on regexp_matches(text, pattern))"""

PROFILE = f"""{PATTERNS},
profile as (
    select grp, column_no, column_name, is_number, if(is_number, 'numeric', 'text') as column_kind,
        count(distinct number) + count(distinct text) as distinct_count,
        (count(*) - count(number) - count(text)) / count(*) as null_ratio,
        (count(distinct number) + count(distinct text)) / count(*) as distinct_ratio,
        max(number) - min(number) as value_range,
        stddev_samp(number) / nullif(max(number) - min(number), 0) as std_over_range,
        if(is_number, null, avg(coalesce(length(text), 3))) as mean_length,
        count(*) filter (text in (select text from matches)) / nullif(count(text), 0) as structured_share
    from cells group by grp, column_no, column_name, is_number)"""

PRUNING_DECISIONS = f"""{PROFILE},
verdicts as (
    select *, case
        when regexp_matches(lower(column_name), 'time|date') then 'time_name'
        when is_number and regexp_matches(lower(column_name), '{"|".join(TARGET_KEYWORD_SCORES)}') then 'traffic_name'
        when regexp_matches(lower(column_name), 'status|state|flag|protocol|type|service|port') then 'status_name'
        when distinct_count <= 1 then 'constant'
        when null_ratio > 0.7 then 'mostly_null'
        when std_over_range < 0.0001 then 'low_variation'
        when distinct_ratio > 0.95 and not contains(lower(column_name), 'class') then 'id_like'
        when mean_length > 200 then 'long_text'
        when structured_share >= 0.067 then 'structured_text'
        else 'default' end as reason,
        reason = 'default' or suffix(reason, '_name') as kept
    from profile)"""

PRUNED = f"{PRUNING_DECISIONS}, pruned as (from cells semi join (from verdicts where kept) using (grp, column_no))"
UNPRUNED = "pruned as (from cells)"

FILLED = """
modes as (
    select grp, column_no, text as commonest from pruned where text is not null group by grp, column_no, text
    qualify row_number() over (partition by grp, column_no order by count(*) desc, text) = 1),
fills as (
    select grp, column_no,
        if(is_number, coalesce(quantile_cont(number, 0.5), 0), null) as fill_number,
        if(is_number, null, coalesce(min(commonest), 'Unknown')) as fill_text,
        if(is_number, row_number() over (partition by grp, is_number order by column_no), null) as step_no
    from pruned left join modes using (grp, column_no) group by grp, column_no, is_number),
filled as materialized (
    select * replace (coalesce(number, fill_number) as number, coalesce(text, fill_text) as text)
    from pruned join fills using (grp, column_no))"""

PARSED_TIME = """if(
    regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3])(:[0-5][0-9]){2})?') and text >= '0001',
    try_cast(text as timestamp), null)"""

SCORES = f"""
words(word, weight) as (values {", ".join(map(str, TARGET_KEYWORD_SCORES.items()))}),
varieties as (
    select grp, column_no, column_name, count(distinct number) > 1 as varies,
        count(distinct coalesce(number, 'nan')) as distinct_count, distinct_count / count(*) as ratio,
        (select coalesce(sum(weight), 0) from words where contains(lower(column_name), word))::int as keyword_score
    from candidates group by grp, column_no, column_name),
scores as (
    select *,
        case when distinct_count < 20 then -2000
             when ratio between 0.1 and 0.7 then 200
             when ratio <= 0.95 then 50
             when regexp_matches(lower(column_name), 'rate|volume|count|bytes|packet|traffic|bandwidth|latency')
             then 200 else -1000 end as variety_score,
        keyword_score + variety_score + if(varies, 100, 0) as score
    from varieties),
ranked as (
    select *, row_number() over (partition by grp order by score desc, column_no)::int as rank_no,
        score >= max(score) over (partition by grp) - 5 as shortlisted
    from scores)"""


def unpivot_sql(
    table: str,
    columns: list[str],
    numeric_cols: list[str],
    row_id: str,
    group: str = "0",
) -> str:
    def select_column_sql(column_no: int, name: str) -> str:
        number_expr, text_expr = (
            (f"if(isfinite({name}::double), {name}, null)", "null")
            if name in numeric_cols
            else ("null", name)
        )
        return f"""select {group} as grp, {row_id} as row_id, {column_no} as column_no, '{name}' as column_name,
            {name in numeric_cols} as is_number, {number_expr}::double as number, {text_expr}::varchar as text from {table}"""

    return " union all ".join(
        select_column_sql(column_no, name) for column_no, name in enumerate(columns)
    )


def unpivot_readings_sql(table: str = "link_readings", group: str = "0") -> str:
    return unpivot_sql(
        table, READING_COLUMNS, READING_NUMERIC_COLUMNS, "reading_id", group
    )


def survivors(num_steps: int) -> str:
    """Build CTEs that remove IQR outlier rows from ``filled``, checking up to ``num_steps`` numeric columns in turn."""
    ctes = ["alive_0 as (from filled)"]
    for step in range(1, num_steps + 1):
        ctes.append(
            f"""
            box_{step} as materialized (
                select grp, step_no, column_name, count(*) as rows_before,
                    quantile_cont(number, 0.25) as q1, quantile_cont(number, 0.75) as q3,
                    if(q1 < q3, q1 - 1.5 * (q3 - q1), null) as lower_fence,
                    if(q1 < q3, q3 + 1.5 * (q3 - q1), null) as upper_fence
                from alive_{step - 1} where step_no = {step} group by grp, step_no, column_name),
            outliers_{step} as (
                select grp, row_id from alive_{step - 1} join box_{step} using (grp, step_no)
                where number not between lower_fence and upper_fence),
            alive_{step} as materialized (from alive_{step - 1} anti join outliers_{step} using (grp, row_id))"""
        )
    return ", ".join([*ctes, f"survivors as (from alive_{num_steps})"])


def unscaled_features_sql(source: str) -> str:
    """Build a query that encodes ``source`` numerically, using ``labels`` and ``sound_times`` fitted on inlier rows."""
    return f"""
        select grp, row_id, column_no, 0 as part, column_name as feature_name, number as value
        from {source} where is_number
        union all
        select grp, row_id, column_no, 0, column_name, coalesce(code, label_count)
        from {source} join (select grp, column_no, count(*) as label_count from labels group by all)
            using (grp, column_no) left join labels using (grp, column_no, text)
        union all
        select grp, row_id, column_no, unnest([1, 2, 3, 4, 5]),
            column_name || unnest(['_hour', '_dayofweek', '_is_weekend', '_month', '_day']),
            unnest([hour(moment), isodow(moment) - 1, (isodow(moment) > 5)::int, month(moment), day(moment)])
        from (select *, {PARSED_TIME} as moment from {source} semi join sound_times using (grp, column_no))"""


SCALED = "if(high > low, (value - low) / (high - low), abs(value) * 0)"


def cleaning_stages_sql(pruning_ctes: str, num_steps: int) -> str:
    """Build the CTEs for all cleaning stages, ending in ``clean``: one row per retained row and feature."""
    return f"""{pruning_ctes}, {FILLED}, {survivors(num_steps)},
        texts as (
            select *, regexp_matches(lower(column_name), 'time|date') as timed from survivors where not is_number),
        sound_times as (
            select grp, column_no from texts where timed group by all having count({PARSED_TIME}) = count(*)),
        labels as (
            select *, row_number() over (partition by grp, column_no order by text) - 1 as code
            from (select distinct grp, column_no, text from texts where not timed)),
        features as materialized ({unscaled_features_sql("survivors")}),
        ranges as (
            select grp, column_no, part, min(value) as low, max(value) as high,
                row_number() over (partition by grp order by part > 0, column_no, part)::int as feature_no
            from features group by grp, column_no, part),
        clean as materialized (
            select *, {SCALED} as scaled, dense_rank() over (partition by grp order by row_id) - 1 as pos
            from features join ranges using (grp, column_no, part))"""


def pivot_sql(value_expr: str, names: list[str], pivot_col: str = "column_name") -> str:
    return ", ".join(
        f"max({value_expr}) filter ({pivot_col} = '{name}') as {name}" for name in names
    )


READINGS = f"cells as materialized ({unpivot_readings_sql()})"
CLEAN_READINGS = (
    f"{READINGS}, {cleaning_stages_sql(PRUNED, len(READING_NUMERIC_COLUMNS))}"
)
