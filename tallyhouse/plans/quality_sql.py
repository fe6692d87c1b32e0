"""DuckDB reference queries for the expected output of the data quality jobs."""

from tallyhouse.sources.erp_schema import ANALYSIS_TABLES, CORE_TABLES, ERP_SCHEMA

_FENCES = """
sorted as (
  select total, row_number() over (order by total) - 1 as position, count(*) over () - 1 as top,
    coalesce(lead(total) over (order by total), total) - total as step
  from erp_orders where total is not null
), quartiles as (
  select
    max(total + step * (top % 4) * 0.25) filter (position = top // 4)::decimal(18,5) as q1,
    max(total + step * (3 * top % 4) * 0.25) filter (position = 3 * top // 4)::decimal(18,5) as q3
  from sorted
), fences as (
  select *, (q1 - 1.5 * (q3 - q1))::decimal(18,5) as lower_fence,
    (q3 + 1.5 * (q3 - q1))::decimal(18,5) as upper_fence
  from quartiles
)"""

CORE_ROW_COUNTS = """
select *, customer_rows + order_rows + order_item_rows + payment_rows as total_rows
from (select count(*) as customer_rows from erp_customers),
  (select count(*) as order_rows from erp_orders),
  (select count(*) as order_item_rows from erp_order_items),
  (select count(*) as payment_rows from erp_payments)
"""

TABLE_ROW_COUNTS = " union all ".join(
    f"select '{name}' as table_name, count(*) as row_count from erp_{name}"
    for name in CORE_TABLES
)

ORDERS_SUMMARY_REPORT = """
select count(*) as row_count, min(created_at) as first_created_at,
  max(created_at) as last_created_at, min(total)::decimal(18,2) as min_total,
  max(total)::decimal(18,2) as max_total, avg(total)::double as mean_total
from erp_orders
"""

ORDER_COLUMN_QUALITY = """
with cells as (
  select channel, unnest([
    {column_name: 'customer_id', is_null: customer_id is null, amount: null},
    {column_name: 'salesperson_id', is_null: salesperson_id is null, amount: null},
    {column_name: 'placed_at', is_null: placed_at is null, amount: null},
    {column_name: 'created_at', is_null: created_at is null, amount: null},
    {column_name: 'subtotal', is_null: subtotal is null, amount: subtotal},
    {column_name: 'discount_amount', is_null: discount_amount is null, amount: discount_amount},
    {column_name: 'total', is_null: total is null, amount: coalesce(total, 1)}
  ], recursive := true)
  from erp_orders
)
select channel, column_name, count(*) as row_count, count(*) filter (is_null) as null_count,
  avg(is_null::int) as null_rate, sum((amount = 0)::int)::bigint as zero_count,
  sum((amount < 0)::int)::bigint as negative_count
from cells group by all
"""

ORDER_DATE_CHECKS = """
select count(*) as order_count,
  count(*) filter (created_at::date > date '2026-08-31') as future_orders,
  count(*) filter (placed_at is null) as unplaced_orders,
  count(*) filter (created_at < placed_at) as created_before_placed,
  count(*) filter (updated_at < created_at) as updated_before_created,
  count(*) filter (created_at > placed_at + interval 24 hours) as stored_late
from erp_orders
"""

ORDER_TOTAL_OUTLIERS = f"""
with {_FENCES}
select count(total) as value_count, q1, q3, lower_fence, upper_fence,
  count(*) filter (total < lower_fence) as low_outliers,
  count(*) filter (total > upper_fence) as high_outliers,
  avg((total not between lower_fence and upper_fence)::int) as outlier_share
from fences left join sorted on true group by all
"""

OUTLIER_ORDER_REVIEW = f"""
with {_FENCES}
select o.id as order_id, total::decimal(18,2) as total,
  if(total < lower_fence, 'low', 'high') as side, count(i.id) as line_count,
  coalesce(sum(quantity * unit_price), 0)::decimal(18,2) as lines_value,
  line_count > 0 and lines_value - discount_amount = total as explained
from fences, erp_orders o left join erp_order_items i on i.order_id = o.id
where total not between lower_fence and upper_fence
group by o.id, total, discount_amount, lower_fence
"""

ORDER_TOTAL_RECONCILIATION = """
select o.id as order_id, count(i.id) as line_count,
  coalesce(sum(line_total), 0)::decimal(18,2) as line_sum,
  count(*) filter (line_total != quantity * unit_price) as bad_lines,
  (subtotal - line_sum)::decimal(18,2) as subtotal_gap,
  (total - (subtotal - discount_amount))::decimal(18,2) as total_gap
from erp_orders o left join erp_order_items i on i.order_id = o.id
group by o.id, subtotal, discount_amount, total
having line_count = 0 or bad_lines > 0 or subtotal_gap != 0 or total_gap is distinct from 0
"""

ORDER_PAYMENT_STATUS = """
select o.id as order_id, count(p.id) as payment_count,
  coalesce(sum(amount), 0)::decimal(18,2) as paid_amount, max(paid_at) as last_paid_at,
  (coalesce(total, 0) - paid_amount)::decimal(18,2) as balance,
  case when balance = 0 then 'settled' when payment_count = 0 then 'unpaid'
    when balance > 0 then 'underpaid' else 'overpaid' end as payment_state
from erp_orders o
left join (select distinct * from erp_payments where status = 'paid') p on p.order_id = o.id
group by o.id, total
"""

ORDER_NET_AFTER_RETURNS = """
with sums as (
  select id as order_id, total,
    (select sum(total_refund_amount) from erp_returns r where r.order_id = o.id) as refunded,
    (select coalesce(sum(quantity), 0) from erp_order_items i where i.order_id = o.id) as bought,
    (select coalesce(sum(quantity), 0) from erp_return_items join erp_returns r on r.id = return_id
      where r.order_id = o.id) as returned
  from erp_orders o
)
select order_id, coalesce(refunded, 0)::decimal(18,2) as refund,
  (coalesce(total, 0) - refund)::decimal(18,2) as net_total, bought::bigint as bought_units,
  returned::decimal(18,3) as returned_units,
  case when refunded is null then 'none' when returned >= bought then 'full'
    else 'partial' end as return_state
from sums
"""

PRODUCT_NAME_COLLISIONS = """
select name, count(*) as product_count, list(id order by id) as product_ids
from erp_products group by name having count(*) > 1
"""

TABLE_REFERENCE_AUDIT = " union all ".join(f"""
select 'erp_{key.table_name}' as table_name, '{key.column_name}' as column_name,
  'erp_{key.ref_table}' as ref_table, count(*) as row_count,
  count(*) - count(child.{key.column_name}) as null_refs,
  count(child.{key.column_name}) - count(parent.id) as orphans,
  count(distinct child.{key.column_name}) - count(distinct parent.id) as missing_ids
from erp_{key.table_name} child
left join erp_{key.ref_table} parent on parent.id = child.{key.column_name}
""" for key in ERP_SCHEMA.only(*ANALYSIS_TABLES).foreign_keys)

CLEAN_ORDERS = """
select id as order_id,
  case when placed_at is null then 'unplaced'
    when greatest(created_at, placed_at)::date > date '2026-08-31' then 'future'
    when coalesce(total, 0) <= 0 then 'bad_total'
    when created_at < placed_at then 'bad_dates'
    else 'accepted' end as outcome
from erp_orders
"""
