"""DuckDB reference queries for the expected output of the discovery jobs."""

from tallyhouse.plans.shared_sql import (
    DATE_PATTERN,
    INTEGER,
    TIMESTAMP_PATTERN,
    NUMBER_PATTERN,
    RAW_EXPORTS,
)

RAW_CSV_SCAN = f"""
with {RAW_EXPORTS}
select record_id, export_name, file_name, len(fields)::int as field_count,
  list_resize(fields, len(header), '') as fields
from records
"""

INFER_EXPORT_SCHEMA = f"""
with {RAW_EXPORTS}, profiles as (
  select file_id, position, count(*) as records, count(value) as filled,
    bool_and(lower(value) in ('true', 'false')) as booleans,
    bool_and(regexp_full_match(value, '{DATE_PATTERN}')) as dates,
    bool_and(regexp_full_match(value, '{TIMESTAMP_PATTERN}')) as moments,
    bool_and(regexp_full_match(value, '{INTEGER}')) as integers,
    bool_and(regexp_full_match(value, '{NUMBER_PATTERN}')) as numbers,
    count(try_cast(value as int)) = count(value) as narrow,
    count(try_cast(value as bigint)) = count(value) as wide,
    max(length(split_part(ltrim(value, '-'), '.', 1))) as whole,
    max(length(split_part(value, '.', 2))) as fraction,
    max(length(value)) as longest
  from cells group by all
), described as (
  select *,
    if('id' in header, column_name = 'id', suffix(column_name, '_id')) as is_key,
    coalesce(
      'VARCHAR(' || [n for n in [10, 20, 30, 50, 100, 150, 255, 500] if n >= longest][1] || ')',
      'TEXT'
    ) as text_type
  from header_columns left join profiles using (file_id, position)
)
select export_name, file_name, position, column_name,
  case
    when coalesce(filled, 0) = 0 then if(
      regexp_matches(lower(column_name), 'amount|price|cost|rate|total|quantity|point|weight'),
      'NUMERIC(12,2)', 'TEXT')
    when regexp_matches(lower(column_name),
      'cpf|cnpj|tax_id|phone|cep|postal_code|zip|barcode|access_key|ncm_code|sku') then text_type
    when booleans then 'BOOLEAN'
    when dates then 'DATE'
    when moments then 'TIMESTAMP'
    when integers and narrow then 'INTEGER'
    when integers and wide then 'BIGINT'
    when integers then 'NUMERIC(' || whole || ',0)'
    when numbers then 'NUMERIC(' || (whole + fraction + 2) || ',' || fraction || ')'
    else text_type
  end as sql_type,
  not is_key and coalesce(filled < records, true) as nullable,
  is_key
from described
"""

MIXED_NUMBER_FORMATS = f"""
with {RAW_EXPORTS}
select export_name, file_name, position, column_name,
  count(*) filter (regexp_full_match(value, '{INTEGER}')) as integer_count,
  count(*) filter (regexp_full_match(value, '{INTEGER}[.][0-9]+')) as decimal_count,
  count(value) - integer_count - decimal_count as other_count
from cells join header_columns using (file_id, position)
group by export_name, file_name, position, column_name
having integer_count > 0 and decimal_count > 0
"""

DISCOVER_PRIMARY_KEYS = f"""
with {RAW_EXPORTS}, key_parts as (
  select * from header_columns
  where if('id' in header, column_name = 'id', suffix(column_name, '_id'))
), guesses as (
  select file_id, string_agg(column_name, ',' order by position) as key_columns
  from key_parts group by all
), keys as (
  select file_id, record_id, list(value order by position) as key, count(value) < count(*) as blank
  from cells semi join key_parts using (file_id, position) group by all
), evidence as (
  select file_id, key_columns, count(*) filter (blank) as blank_keys,
    count(distinct key) filter (not blank) as distinct_keys
  from guesses left join keys using (file_id) group by all
), sizes as (
  select file_id, export_name, file_name, count(record_id) as record_count
  from table_files left join erp_export_records using (file_id) group by all
)
select export_name, file_name, key_columns, record_count, blank_keys, distinct_keys,
  distinct_keys = record_count as holds
from sizes left join evidence using (file_id)
"""

DISCOVER_FOREIGN_KEYS = f"""
with {RAW_EXPORTS}, singulars as (
  select export_name, file_name, table_name,
    case when regexp_matches(table_name, '(sses|ches|shes|xes)$') then table_name[:-3]
      when suffix(table_name, 'ies') then table_name[:-4] || 'y'
      when suffix(table_name, 's') then table_name[:-2]
      else table_name end as singular
  from table_files
), aliases (role, table_name) as (
  values ('salesperson', 'employees'), ('buyer', 'employees'), ('variant', 'product_variants')
), bases as (
  select *, column_name[:-4] as base from header_columns where suffix(column_name, '_id')
), resolved as (
  select *, coalesce(
    (select arg_max(s.table_name, s.file_name) from singulars s
      where s.export_name = bases.export_name and singular = base),
    (select a.table_name from aliases a where role = base),
    (select arg_max(s.table_name, (length(singular), s.file_name)) from singulars s
      where s.export_name = bases.export_name and suffix(base, '_' || singular)),
    (select a.table_name from aliases a where suffix(base, '_' || role))
  ) as ref_table
  from bases
), targets as (
  select *, list_position(header, 'id') as position from table_files
  qualify file_name = max(file_name) over (partition by export_name, table_name)
), ids as (
  select distinct export_name, table_name as ref_table, value, value as id
  from targets join cells using (file_id, position)
)
select export_name, file_name, position, column_name, ref_table,
  count(distinct cells.value) as distinct_values,
  case when ref_table is not null then count(distinct id) end as contained_values,
  contained_values / nullif(distinct_values, 0) as containment
from resolved
left join cells using (file_id, position)
left join ids using (export_name, ref_table, value)
group by export_name, file_name, position, column_name, ref_table
"""

EXPORT_DATA_DICTIONARY = f"""
select inferred.*, ref_table, suffix(column_name, '_id') and ref_table is null as is_unresolved,
  case
    when sql_type in ('BOOLEAN', 'DATE', 'BIGINT') then lower(sql_type)
    when sql_type = 'INTEGER' then 'int'
    when sql_type = 'TIMESTAMP' then 'timestamp_ntz'
    when try_cast(regexp_extract(sql_type, 'NUMERIC.([0-9]+)', 1) as bigint) <= 38
      then replace(sql_type, 'NUMERIC', 'decimal')
    else 'string'
  end as spark_type
from ({INFER_EXPORT_SCHEMA}) inferred
left join ({DISCOVER_FOREIGN_KEYS}) using (export_name, file_name, position, column_name)
"""

EXPORT_SCHEMA_DRIFT = f"""
with firsts as (
  select * from ({INFER_EXPORT_SCHEMA})
  qualify position = min(position) over (partition by export_name, file_name, column_name)
)
select file_name, column_name,
  case when a.position is null then 'added' when b.position is null then 'removed'
    else 'changed' end as change,
  a.position as old_position, b.position as new_position,
  a.sql_type as old_type, b.sql_type as new_type,
  a.nullable as old_nullable, b.nullable as new_nullable
from (select * from firsts where export_name = 'baseline') a
full join (select * from firsts where export_name = 'followup') b using (file_name, column_name)
where (a.position, a.sql_type, a.nullable) is distinct from (b.position, b.sql_type, b.nullable)
"""

# The exact counts that `approx_column_cardinality` estimates.
EXACT_COLUMN_CARDINALITY = f"""
with {RAW_EXPORTS}
select export_name, file_name, position, column_name, count(value) as value_count,
  count(distinct value) as distinct_values
from header_columns left join cells using (file_id, position) group by all
"""

# For `sampled_type_inference`: per-column mismatch counts for each type family, in order.
TYPE_FAMILY_MISMATCHES = f"""
with {RAW_EXPORTS}
select export_name, file_name, position, count(record_id) as record_count,
  [
    count(value),
    count(*) filter (lower(value) not in ('true', 'false')),
    count(*) filter (not regexp_full_match(value, '{DATE_PATTERN}')),
    count(*) filter (not regexp_full_match(value, '{TIMESTAMP_PATTERN}')),
    count(*) filter (not regexp_full_match(value, '{INTEGER}')),
    count(*) filter (not regexp_full_match(value, '{NUMBER_PATTERN}')),
    0
  ] as misfits
from header_columns left join cells using (file_id, position) group by all
"""
