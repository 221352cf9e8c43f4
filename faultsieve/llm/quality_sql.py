"""DuckDB SQL for the quality evaluation. Computes exact quartiles and rounds them to match the quantile sketch."""

from faultsieve.llm.frames import WORD_PATTERN
from faultsieve.llm.sketches import BIN_GROWTH_FACTOR, RELATIVE_ERROR

QUALITY_EVALUATION_SQL = rf"""
with parsed as materialized (
    select row_number() over () as row_no, doc_id, lang, source, coalesce(text, '') as whole,
        regexp_extract_all(coalesce(text, ''), '{WORD_PATTERN}') as words,
        [line for line in string_split(coalesce(text, ''), chr(10)) if regexp_matches(line, '{WORD_PATTERN}')] as lines
    from documents),
windows as (
    select row_no, place, word || ' ' || lead(word) over own || ' ' || lead(word, 2) over own as three
    from (select row_no, unnest(words) as word, generate_subscripts(words, 1) as place from parsed)
    window own as (partition by row_no order by place)),
repeats as (
    select row_no, count(distinct place + step) as covered
    from (select * from windows qualify count(three) over (partition by row_no, three) > 1), range(3) steps(step)
    group by row_no),
measured as materialized (
    select row_no, doc_id, lang, source, md5_number(whole) as content, len(words) as n_words,
        coalesce(length(array_to_string(words, '')), 0) as word_chars,
        len(regexp_extract_all(whole, '[#*$%&|<>]')) as n_symbols,
        len(lines) - len(list_distinct(lines)) as n_dup_lines, coalesce(covered, 0) as n_repeat_words,
        len(lines) as n_lines, len(regexp_extract_all(whole, '[^\pL\pM\x20\x09-\x0D]')) as n_non_letters,
        len(regexp_extract_all(whole, '\p{{Lu}}')) as n_capitals,
        n_words < 50 or 100 * n_repeat_words > 50 * n_words as base_failed
    from parsed left join repeats using (row_no)),
signals as materialized (
    select row_no, lang, source, content, signal.*
    from measured, lateral (values
        (1, 'word_length', word_chars / n_words, 0.2),
        (2, 'symbols', n_symbols / n_words, 0.0125),
        (3, 'non_letters', n_non_letters / word_chars, 0.025),
        (4, 'capitals', n_capitals / word_chars, 0.04),
        (5, 'duplicate_lines', n_dup_lines / n_lines, 0.06),
        (6, 'repeated_words', n_repeat_words / n_words, 0.055)) signal(place, name, value, least_spread)
    where n_words > 0),
scoped as (select *, [lang, source][:depth] as scope from signals, range(3) depths(depth)),
norms as (
    select scope, place, quantile_disc(value, [0.25, 0.5, 0.75]) as exact,
        [case when x > 0 then pow({BIN_GROWTH_FACTOR}, ceil(ln(x) / ln({BIN_GROWTH_FACTOR}))) * {1 - RELATIVE_ERROR} else 0 end
            for x in exact] as quartiles,
        8 * greatest(least(quartiles[2] - quartiles[1], quartiles[3] - quartiles[2]), least_spread) as reach
    from (select distinct scope, place, value, least_spread, lang, source, content
        from scoped semi join (from measured where not base_failed) using (row_no))
    group by scope, place, least_spread having count(*) >= 30 or len(scope) = 0),
judged as (
    select row_no, place, name,
        arg_max(value > quartiles[2] + reach or place = 1 and value < quartiles[2] - reach, depth) as is_outlying
    from scoped join norms using (scope, place) group by all),
outliers as (select row_no, list(name order by place) as names from judged where is_outlying group by row_no)
select doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    not base_failed and names is null as kept, coalesce(names, []) as outlying
from measured left join outliers using (row_no)
"""
