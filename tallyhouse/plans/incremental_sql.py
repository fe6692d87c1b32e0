"""DuckDB reference queries that fully recompute the expected output of the incremental jobs."""

from tallyhouse.plans.customers_sql import CUSTOMER_METRICS
from tallyhouse.plans.shared_sql import CATALOG_LINES, TYPED_EXPORTS

_VERSIONS = """
versions as (
  select * from erp_orders
  union all by name
  select * exclude (order_id, received_at), order_id as id from erp_order_changes
)"""

ORDERS_UPSERT = f"""
with {_VERSIONS}
select * exclude (change_id, change_type) from versions
qualify row_number() over (partition by id order by updated_at desc, change_id desc nulls last) = 1
  and change_type is distinct from 'delete'
"""

ORDER_STATUS_HISTORY = f"""
with {_VERSIONS}, states as (
  select id, updated_at, if(change_type = 'delete', 'deleted', status) as state from versions
  qualify row_number() over (partition by id, updated_at order by change_id desc nulls last) = 1
), turns as (
  select * from states
  qualify state is distinct from lag(state) over (partition by id order by updated_at)
)
select id as order_id, updated_at as valid_from,
  lead(updated_at) over (partition by id order by updated_at) as valid_to, state,
  valid_to is null as is_current
from turns
"""

MONTHLY_REVENUE_REFRESH = f"""
select date_trunc('month', placed_at)::date as month, channel, count(*) as order_count,
  coalesce(sum(total), 0)::decimal(18,2) as revenue
from ({ORDERS_UPSERT}) where placed_at is not null group by all
"""

STREAM_EXPORT_INGEST = f"""
with {TYPED_EXPORTS}
select export_name, table_name, count(*) filter (is_valid) as valid_records,
  count(*) filter (not is_valid) as invalid_records, max(record_id) as last_record_id
from judged group by all
"""

STREAM_ORDER_STATE = """
select order_id, change_id as last_change_id, status, total, updated_at,
  change_type = 'delete' as is_deleted,
  count(distinct change_id) over (partition by order_id) as change_count
from erp_order_changes
qualify row_number() over (partition by order_id order by updated_at desc, change_id desc) = 1
"""

STREAM_ORDER_PAYMENTS = """
select distinct p.id as payment_id, order_id, channel, amount,
  date_sub('second', placed_at, paid_at) as seconds_to_pay
from erp_payments p join erp_orders o on o.id = order_id
where p.status = 'paid' and paid_at between placed_at and placed_at + interval 168 hours
"""

STREAM_DAILY_REVENUE = """
select placed_at::date as day, channel, count(*) as order_count,
  coalesce(sum(total), 0)::decimal(18,2) as revenue
from erp_orders where placed_at is not null group by all
"""

STREAM_PRODUCT_DEMAND = f"""
with {CATALOG_LINES}
select product_name, date_trunc('month', placed_at)::date as month, count(*) as line_count,
  sum(quantity)::bigint as units, sum(line_total)::decimal(18,2) as revenue
from catalog_lines join erp_orders on erp_orders.id = order_id
where placed_at is not null group by all
"""

STREAM_LOYAL_CUSTOMERS = f"""
select customer_id, diversity, order_count, revenue, avg_order_value
from ({CUSTOMER_METRICS}) where diversity >= 13
"""
