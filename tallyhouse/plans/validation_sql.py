"""DuckDB reference queries for the validation jobs."""

from tallyhouse.plans.shared_sql import NUMBER_PATTERN, TYPED_EXPORTS, strip_whitespace

COLUMN_VIOLATIONS = f"""
with {TYPED_EXPORTS}, widths as (
  select f.export_name, t.table_name, count(*) filter (len(tokens) != t.width) as wrong_width
  from erp_export_files f
  join declared_tables t using (file_name)
  left join declared_records using (file_id)
  group by all
)
select export_name, table_name, column_name, wrong_width, count(record_id) as checked,
  count(*) filter (fault = 'missing') as missing,
  count(*) filter (fault = 'malformed') as malformed,
  count(*) filter (fault = 'oversize') as oversize
from widths
join declared_columns using (table_name)
left join typed_cells using (export_name, table_name, column_name)
group by all
"""

DUPLICATE_KEYS = f"""
with {TYPED_EXPORTS}
select export_name, table_name, key_text, count(*) as record_count,
  count(distinct record_text) as version_count, min(record_id) as first_record_id
from valid_records join erp_export_records using (record_id)
group by all having count(*) > 1
"""

ORPHAN_KEYS = f"""
with {TYPED_EXPORTS}, tallies as (
  select export_name, table_name, column_name, count(*) as checked,
    count(broken_links.ref_key) as orphans, count(distinct broken_links.ref_key) as missing_ids
  from links left join broken_links using (record_id, export_name, table_name, column_name)
  group by all
), expected as (
  select export_name, table_name, column_name, ref_table
  from (select distinct export_name from erp_export_files), declared_columns
  where ref_table is not null
)
select expected.*, coalesce(checked, 0) as checked, coalesce(orphans, 0) as orphans,
  coalesce(missing_ids, 0) as missing_ids
from expected left join tallies using (export_name, table_name, column_name)
"""

# A record is removed one round after its first removed parent, so its removal round is its
# shortest distance to a missing parent.
CASCADING_ORPHANS = f"""
with recursive {TYPED_EXPORTS}, kept as (
  select * from last_records where export_name = 'followup'
), edges as materialized (
  select links.record_id, parent.record_id as parent_id
  from links
  semi join kept using (record_id)
  left join kept parent on (parent.table_name, parent.key_text) = (ref_table, ref_key)
), chains as (
  select record_id, [record_id] as chain from edges where parent_id is null
  union
  select edges.record_id, list_append(chain, edges.record_id)
  from chains join edges on parent_id = chains.record_id
  where edges.record_id not in chain
)
select record_id, table_name, min(len(chain))::int as removal_round
from chains join kept using (record_id) group by all
"""

POLYMORPHIC_REFERENCE_CHECK = f"""
with {TYPED_EXPORTS}, moves as (
  select export_name, field['reference_table'] as table_name, field['reference_id']::bigint as id
  from valid_records where valid_records.table_name = 'stock_movements'
), targets as (
  select distinct export_name, table_name, field['id']::bigint as id, true as found
  from valid_records
)
select export_name, coalesce(table_name, '(none)') as reference_table, count(*) as movements,
  count(*) filter (id is null) as without_id, count(found) as resolved,
  count(id) - count(found) as dangling
from moves left join targets using (export_name, table_name, id)
group by all
"""

TYPED_ORDERS_SCAN = f"""
with {TYPED_EXPORTS}
select record_id, export_name, field['id']::bigint as id, field['order_number'] as order_number,
  field['channel'] as channel, field['customer_id']::bigint as customer_id,
  field['salesperson_id']::bigint as salesperson_id, field['location_id']::bigint as location_id,
  field['status'] as status, field['subtotal']::decimal(10,2) as subtotal,
  field['discount_amount']::decimal(9,2) as discount_amount, field['total']::decimal(10,2) as total,
  field['placed_at']::timestamp as placed_at, field['created_at']::timestamp as created_at,
  field['updated_at']::timestamp as updated_at
from valid_records where table_name = 'orders'
"""

VARIANT_ATTRIBUTE_TYPING = f"""
with {TYPED_EXPORTS}, entries as (
  select v.record_id, v.field['product_variant_id']::bigint as product_variant_id,
    a.field['name'] as attribute_name, a.field['data_type'] as data_type,
    {strip_whitespace("v.field['value']")} as value
  from valid_records v
  join last_records a on a.export_name = v.export_name and a.table_name = 'attributes'
    and a.field['id']::bigint = v.field['attribute_id']::bigint
  where v.export_name = 'baseline' and v.table_name = 'variant_attribute_values'
)
select record_id, product_variant_id, attribute_name,
  case when data_type = 'number' and regexp_full_match(value, '{NUMBER_PATTERN}')
    then value::double end as number_value,
  case when data_type = 'boolean' and lower(value) in ('true', 'false')
    then lower(value) = 'true' end as boolean_value,
  case when data_type not in ('number', 'boolean') then value end as text_value,
  number_value is not null or boolean_value is not null or text_value is not null as conforms
from entries
"""

EXPORT_TO_SALES_REPORT = f"""
with {TYPED_EXPORTS}, entities as materialized (
  select export_name, table_name, field['id']::bigint as id, field from last_records
)
select i.export_name, date_trunc('month', o.field['placed_at']::timestamp)::date as month,
  c.field['name'] as category_name,
  sum(i.field['line_total']::decimal(18,2))::decimal(18,2) as revenue,
  sum(i.field['quantity']::int)::bigint as units, count(distinct o.id) as order_count
from entities i
join entities o on o.export_name = i.export_name and o.id = i.field['order_id']::bigint
join entities v on v.export_name = i.export_name and v.id = i.field['product_variant_id']::bigint
join entities p on p.export_name = i.export_name and p.id = v.field['product_id']::bigint
join entities c on c.export_name = i.export_name and c.id = p.field['category_id']::bigint
where i.table_name = 'order_items' and o.table_name = 'orders'
  and v.table_name = 'product_variants' and p.table_name = 'products'
  and c.table_name = 'categories' and o.field['placed_at'] is not null
group by all
"""
