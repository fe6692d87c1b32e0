"""DuckDB reference queries for the expected output of the load jobs."""

from tallyhouse.plans.shared_sql import TYPED_EXPORTS

_ACCEPTED_EXPORTS = f"""{TYPED_EXPORTS}, accepted_exports as (
  select export_name from erp_export_files join declared_tables using (file_name)
  group by all having count(*) = (select count(*) from declared_tables)
  except select export_name from judged where not is_valid
  except select export_name from valid_records
    group by export_name, table_name, key_text having count(*) > 1
  except select export_name from broken_links
)"""

LOAD_EXPORT = f"""
with {_ACCEPTED_EXPORTS}
select table_name, count(distinct record_id) as row_count,
  count(record_id) - count(value) as null_count,
  coalesce(sum(length(value)) filter (kind = 'string'), 0)::bigint as text_length,
  coalesce(sum(case when kind like 'decimal%,2)' then try_cast(value as decimal(18,2))
    when kind like 'decimal%,3)' then try_cast(value as decimal(18,3)) end), 0
  )::decimal(28,3) as decimal_sum
from declared_tables
left join (select * from typed_cells where export_name = 'baseline') using (table_name)
where 'baseline' in (select export_name from accepted_exports)
group by all
"""

LOAD_DRY_RUN = f"""
with {TYPED_EXPORTS}, counts as (
  select export_name, table_name, count(file_id) > 0 as file_found, count(record_id) as record_count
  from (select * from (select distinct export_name from erp_export_files), declared_tables)
  left join erp_export_files using (export_name, file_name)
  left join erp_export_records using (file_id)
  group by all
)
select *, (sum(record_count) over (partition by export_name))::bigint as export_total from counts
"""

LOAD_EXPORT_ROLLBACK = f"""
with {_ACCEPTED_EXPORTS}, attempts (turn, export_name) as (
  values (1, 'baseline'), (2, 'followup')
), counts as (
  select turn, export_name, table_name, count(record_id) as record_count
  from (select * from attempts, declared_tables)
  left join declared_records using (export_name, table_name)
  group by all
), verdicts as (
  select *, export_name in (select export_name from accepted_exports) as accepted from counts
)
select export_name, table_name, record_count, accepted,
  coalesce(
    arg_max(record_count, turn) filter (accepted) over (partition by table_name order by turn), 0
  ) as rows_after
from verdicts
"""

LOAD_WITH_QUARANTINE = f"""
with {TYPED_EXPORTS}, outcomes as (
  select table_name,
    case when len(tokens) != width then 'wrong_width' when not is_valid then 'bad_value'
      when record_id in (select record_id from last_records) then 'loaded'
      else 'superseded' end as outcome
  from judged where export_name = 'followup'
)
select table_name, count(outcome) as record_count,
  count(*) filter (outcome = 'wrong_width') as wrong_width,
  count(*) filter (outcome = 'bad_value') as bad_value,
  count(*) filter (outcome = 'superseded') as superseded,
  count(*) filter (outcome = 'loaded') as loaded
from declared_tables left join outcomes using (table_name) group by all
"""

EXPORT_SNAPSHOT_DIFF = f"""
with {TYPED_EXPORTS}, named_cells as (
  select export_name, table_name, record_id, column_name, position, value
  from cells
  join header_columns using (file_id, position)
  join declared_tables using (table_name, file_name)
  where position = list_position(header, column_name)
), keyed as (
  select export_name, table_name, record_id,
    string_agg(value, '|' order by d.position) as key_text
  from named_cells join declared_columns d using (table_name, column_name)
  where is_key
  group by export_name, table_name, record_id
  having count(value) = (
    select count(*) from declared_columns k where k.table_name = named_cells.table_name and k.is_key
  )
), versions as (
  select table_name, key_text,
    max(record_id) filter (export_name = 'baseline') as old_id,
    max(record_id) filter (export_name = 'followup') as new_id
  from keyed group by all
)
select table_name, key_text, if(old_id is null, 'insert', 'delete') as change_type,
  null::varchar as changed_columns
from versions where (old_id is null) != (new_id is null)
union all
select versions.table_name, key_text, 'update', string_agg(b.column_name, ',' order by b.position)
from versions
join named_cells a on a.record_id = old_id
join named_cells b on b.record_id = new_id and b.column_name = a.column_name
where a.value is distinct from b.value
group by all
"""
