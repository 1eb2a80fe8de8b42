"""Brute-force DuckDB SQL reference implementations of the corpus jobs that have exact results."""

_LOWERED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_SPACED_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+')"
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

ARCHIVE_PAGES = """
with payloads as (
    select page_id, coalesce(html, '') as payload, unhex(sha1(payload))::bit::varchar as bits,
        nullif(max(page_id) over (partition by payload), page_id) as refers_to
    from pages)
select page_id, strlen(payload) as payload_bytes,
    array_to_string(['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + ('0b' || substr(bits, place, 5))::int]
                     for place in range(1, 160, 5)], '') as payload_digest,
    if(refers_to is null, 'response', 'revisit') as record_type, refers_to
from payloads"""

FIND_BENCHMARK_PASSAGES = f"""
with texts as materialized (select doc_id, {_ALPHANUMERIC_WORDS} as words from documents),
items as (select item_id::varchar as item_id, {_ALPHANUMERIC_WORDS} as words from benchmark),
windows as materialized (
    select item_id, least(len(words), 10) as width,
        unnest([array_to_string(words[place : place + 9], ' ')
                for place in generate_series(1, greatest(len(words) - 9, 1))]) as phrase
    from items where len(words) > 0),
spans as (
    select doc_id, width, unnest(generate_series(1, len(words))) as start,
        unnest([array_to_string(words[place : place + width - 1], ' ')
                for place in generate_series(1, len(words))]) as phrase
    from texts, (select distinct width from windows)),
hits as (
    select doc_id, count(distinct place) as n_hit, list_sort(list(distinct item_id)) as item_ids
    from (select doc_id, item_id, unnest(range(start, start + width)) as place from spans natural join windows)
    group by doc_id)
select doc_id, len(words) as n_words, coalesce(n_hit, 0) as n_hit, coalesce(len(item_ids), 0) as n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) as items_sha256, item_ids is not null as contaminated
from texts left join hits using (doc_id)"""

LINK_SIMILAR_DOCUMENTS = f"""
with recursive sets as (
    select doc_id, list_distinct([array_to_string(words[place : place + 4], ' ')
                                  for place in generate_series(1, greatest(len(words) - 4, 1))]) as ngrams
    from (select doc_id, {_SPACED_WORDS} as words from documents) where len(words) > 0),
members as materialized (select doc_id, len(ngrams) as size, unnest(ngrams) as ngram from sets),
links as materialized (
    select one.doc_id, other.doc_id as other_id from members one join members other using (ngram)
    where one.doc_id != other.doc_id group by one.doc_id, other.doc_id, one.size, other.size
    having 5 * count(*) >= 4 * (one.size + other.size - count(*))),
reached(doc_id, origin) as (
    select doc_id, doc_id from documents union select other_id, origin from reached join links using (doc_id))
select doc_id, min(origin) as class_id, (select count(*) from links where links.doc_id = reached.doc_id) as n_links
from reached group by doc_id"""

JUDGE_QUALITY = r"""
with texts as materialized (
    select doc_id, coalesce(text, '') as body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') as words,
        len(words) as n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) as word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) as n_symbols
    from documents),
lines as (
    select doc_id, sum(uses) as n_lines, sum(uses - 1) as n_dup_lines, sum((uses - 1) * chars) as dup_line_chars
    from (select doc_id, length(regexp_replace(line, '[\x20\x09-\x0D]', '', 'g')) as chars, count(*) as uses
          from (select doc_id, unnest(string_split(body, chr(10))) as line from texts) group by doc_id, line)
    where chars > 0 group by doc_id),
limits(n, share) as (values (2, .2), (3, .18), (4, .16), (5, .15), (6, .14), (7, .13), (8, .12), (9, .11), (10, .1)),
windows as (
    select doc_id, n, unnest(generate_series(1, n_words - n + 1)) as start,
        unnest([words[place : place + n - 1] for place in generate_series(1, n_words - n + 1)]) as ngram
    from texts, limits),
covered as materialized (
    select distinct doc_id, n, ngram, uses, unnest(range(start, start + n)) as place, length(unnest(ngram)) as chars
    from (select *, count(*) over (partition by doc_id, ngram) as uses from windows) where uses > 1),
coverage as (
    select doc_id, n, sum(chars) as chars, count(*) as places
    from (select distinct doc_id, n, place, chars from covered where n > 4) group by doc_id, n
    union all
    select doc_id, n, arg_max(chars, (uses, chars)), 0
    from (select doc_id, n, uses, sum(chars) as chars from covered where n <= 4 group by doc_id, n, ngram, uses)
    group by doc_id, n),
ngrams as (
    select doc_id, sum(places) filter (n = 8) as n_repeat_words,
        string_agg(concat(if(n > 4, 'dup_', 'top_'), n, 'gram_chars'), ',' order by n)
            filter (chars > share * word_chars) as failed
    from coverage join limits using (n) join texts using (doc_id) group by doc_id),
judged as (
    select *, concat_ws(',',
        if(n_words < 20, 'too_short', null),
        if(100 * n_repeat_words > 30 * n_words, 'repeated_words', null),
        if(100 * n_symbols > 30 * n_words, 'symbols', null),
        if(100 * n_dup_lines > 30 * n_lines, 'dup_lines', null),
        if(100 * dup_line_chars > 20 * word_chars, 'dup_line_chars', null), failed) as failed_rules
    from texts left join lines using (doc_id) left join ngrams using (doc_id))
select doc_id, n_words, word_chars, n_symbols, coalesce(n_dup_lines, 0)::bigint as n_dup_lines,
    coalesce(n_repeat_words, 0)::bigint as n_repeat_words,
    regexp_matches(failed_rules, 'too_short|repeated_words') as base_failed, failed_rules = '' as kept, failed_rules
from judged"""

GROUP_SPELLINGS = f"""
with recursive words as materialized (
    select word, count(*) as n from (select unnest(regexp_extract_all({_LOWERED}, '[a-zÀ-ÿ]+')) as word from documents)
    where length(word) >= 7 group by word having n >= 2),
stubs as materialized (
    select distinct word, n, unnest([left(word, place) || substr(word, place + 2)
                                     for place in generate_series(0, length(word))]) as stub
    from words),
near as (
    select distinct one.word, other.word as other, other.n as other_n from stubs one join stubs other using (stub)
    where length(one.word) != length(other.word)
       or len([place for place in generate_series(1, length(one.word)) if one.word[place] != other.word[place]]) = 1),
forms as materialized (
    select word, n, count(other) as n_near, if(max(other_n) >= 10 * n, max(other_n), null) as form_n,
        if(form_n is null, null, first(other order by other_n desc, other)) as form
    from words left join near using (word) group by word, n),
chains(word, root, form) as (
    select word, word, form from forms
    union all select chains.word, forms.word, forms.form from chains join forms on chains.form = forms.word)
select word, forms.form, root, n, n_near, form_n from forms join chains using (word) where chains.form is null"""
