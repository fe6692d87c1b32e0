"""DuckDB SQL equivalents of the customer jobs."""

from tallyhouse.plans.shared_sql import CATALOG_LINES, divide_to_cents

_METRICS_TEMPLATE = f"""
with {CATALOG_LINES}, counted as (
  select * from erp_orders where customer_id is not null and {{orders_filter}}
), spending as (
  select customer_id, coalesce(sum(total), 0)::decimal(18,2) as revenue, count(*) as order_count
  from counted group by all
), ranges as (
  select customer_id, count(distinct category_id) as diversity
  from counted left join catalog_lines on order_id = counted.id group by all
)
select customer_id, revenue, order_count, {divide_to_cents("revenue", "order_count")} as avg_order_value,
  diversity
from spending join ranges using (customer_id)
"""

_LOYAL_CUSTOMERS_TEMPLATE = """
select (row_number() over (
    order by (revenue * 100)::hugeint * 10000000000000000 // order_count desc, customer_id
  ))::int as rank, *
from ({metrics}) where diversity >= 13 qualify rank <= 10
"""

CUSTOMER_METRICS = _METRICS_TEMPLATE.format(orders_filter="true")

LOYAL_CUSTOMERS = _LOYAL_CUSTOMERS_TEMPLATE.format(metrics=CUSTOMER_METRICS)

LOYAL_CUSTOMERS_BY_STATUS = _LOYAL_CUSTOMERS_TEMPLATE.format(
    metrics=_METRICS_TEMPLATE.format(
        orders_filter="status not in ('cancelled', 'draft')"
    )
)

LOYAL_CATEGORY_MIX = f"""
with {CATALOG_LINES}
select (row_number() over (order by sum(quantity) desc, category_id))::int as rank, category_id,
  name as category_name, sum(quantity)::bigint as units
from catalog_lines
join erp_orders on erp_orders.id = order_id
join erp_categories on erp_categories.id = category_id
where customer_id in (select customer_id from ({LOYAL_CUSTOMERS}))
group by category_id, name
"""

CUSTOMER_PROFIT_RANKING = """
with profits as (
  select customer_id, sum((unit_price - cost_price) * quantity)::decimal(18,2) as profit
  from erp_order_items
  join erp_orders on erp_orders.id = order_id
  join erp_product_variants on erp_product_variants.id = product_variant_id
  where customer_id is not null group by all
), ranked as (
  select (row_number() over (order by profit desc, customer_id))::int as rank, * from profits
)
select rank, customer_id, legal_name, profit
from ranked join erp_customers on id = customer_id where rank <= 10
"""

RFM_METRICS = """
select customer_id, (max(max(placed_at::date)) over () - max(placed_at::date))::int as recency_days,
  count(*) as order_count, coalesce(sum(total), 0)::decimal(18,2) as revenue
from erp_orders where customer_id is not null and placed_at is not null group by customer_id
"""

CUSTOMER_RFM_SCORES = f"""
select *,
  (1 + 5 * (rank() over (order by recency_days desc) - 1) // count(*) over ())::int
    as recency_score,
  (1 + 5 * (rank() over (order by order_count) - 1) // count(*) over ())::int as frequency_score,
  (1 + 5 * (rank() over (order by revenue) - 1) // count(*) over ())::int as revenue_score
from ({RFM_METRICS})
"""

DUPLICATE_CUSTOMER_GROUPS = """
with recursive contacts as (
  select id, unnest(['tax', 'phone', 'email']) as kind,
    unnest([
      regexp_replace(tax_id, '[^0-9]', '', 'g'),
      regexp_replace(phone, '[^0-9]', '', 'g'),
      lower(trim(email, ' '))
    ]) as contact
  from erp_customers
), linked as materialized (
  select a.id, b.id as other from contacts a join contacts b using (kind, contact)
  where contact != ''
), reached as (
  select id, id as origin from erp_customers
  union
  select other, origin from reached join linked using (id) where origin < other
)
select id as customer_id, min(origin) as group_id,
  count(*) over (partition by min(origin)) as group_size
from reached group by id
"""
