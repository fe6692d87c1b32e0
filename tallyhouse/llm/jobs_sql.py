"""DuckDB queries for the parts of the corpus job results that can be expressed in SQL."""

from __future__ import annotations

from tallyhouse.llm.stop_words import STOP_WORDS

QUALITY_RULE_VERDICTS_SQL = rf"""
with texts as materialized (
    select row_number() over () as serial, doc_id, coalesce(text, '') as text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') as words
    from documents
), placed as (
    select serial, unnest(words) as word, generate_subscripts(words, 1) as place, len(words) as size
    from texts
), windows as (
    select serial, place, size, string_agg(word, ' ') over (
        partition by serial order by place rows between current row and 4 following) as phrase
    from placed
), repeated as (
    select serial, place from windows where place + 4 <= size
    qualify count(*) over (partition by serial, phrase) > 1
), covered as (
    select serial, count(distinct place + step) as words_covered
    from repeated, range(5) as steps(step) group by serial
), stops as (
    select serial, count(*) as n_stops from placed
    where word in (select unnest([stop, upper(stop[1]) || stop[2:]])
                   from unnest({list(STOP_WORDS)}) as listed(stop))
    group by serial
), counted as (
    select *, list_filter(string_split(text, chr(10)),
                          lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) as lines
    from texts left join covered using (serial) left join stops using (serial)
), measured as (
    select doc_id, len(words) as n_words, len(lines) as n_lines,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) as word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) as n_symbols,
           len(lines) - len(list_distinct(lines)) as n_dup_lines,
           coalesce(words_covered, 0) as n_repeat_words,
           n_words < 10 or 100 * n_repeat_words > 20 * n_words as base_failed,
           [trim(line, e' \t\f\r' || chr(11)) for line in lines] as stripped,
           len([1 for line in stripped if regexp_matches(line, '^[-*•] ')]) as bullets,
           len([1 for line in stripped if regexp_matches(line, '(\.\.\.|…)$')]) as ellipses,
           concat_ws(',',
               if(n_words > 1000000, 'n_words', null),
               if(word_chars not between 2 * n_words and 14 * n_words, 'mean_word_length', null),
               if(n_symbols > 0.3 * n_words, 'symbols_per_word', null),
               if(len(string_split(text, '!')) - 1 > 0.5 * n_words, 'exclamations_per_word', null),
               if(n_words >= 50 and coalesce(n_stops, 0) < 0.02 * n_words, 'stop_word_share', null),
               if(n_lines >= 4 and n_dup_lines > 0.5 * n_lines, 'duplicate_line_share', null),
               if(n_lines >= 4 and bullets > 0.9 * n_lines, 'bullet_line_share', null),
               if(n_lines >= 4 and ellipses > 0.3 * n_lines, 'ellipsis_line_share', null)
           ) as failed_rules
    from counted
)
select doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       not base_failed and failed_rules = '' as kept, failed_rules
from measured
"""

ARCHIVE_RECORDS_SQL = """
with payloads as (
    select page_id, coalesce(html, '') as payload,
           max(page_id) over (partition by coalesce(html, '')) as largest
    from pages
), judged as (
    select *, strlen(payload) >= 1000 and page_id is distinct from largest as revisits from payloads
)
select page_id, strlen(payload) as payload_bytes, sha1(payload) as payload_digest,
       if(revisits, 'revisit', 'response') as record_type, if(revisits, largest, null) as refers_to
from judged
"""
