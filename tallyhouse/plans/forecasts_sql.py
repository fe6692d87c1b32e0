"""DuckDB reference queries for the expected output of the forecast jobs.

Means over up to three months are scaled by 6 to make them integers and keep the arithmetic exact.
"""

from tallyhouse.plans.shared_sql import CATALOG_LINES, divide_to_cents

_SERIES = f"""{CATALOG_LINES}, sold as (
  select product_name, date_trunc('month', placed_at)::date as month, sum(quantity) as units
  from catalog_lines join erp_orders on erp_orders.id = order_id
  where placed_at < date '2026-04-01' group by all
), slots as (
  select product_name,
    unnest(generate_series(min(month), date '2026-03-01', interval 1 month))::date as month
  from sold group by product_name
), filled as (
  select product_name, month, coalesce(units, 0)::bigint as units
  from slots left join sold using (product_name, month)
), series as (
  select *, min(month) over (partition by product_name) as first_month,
    6 * sum(units) over past // count(*) over past as sixths
  from filled
  window past as (partition by product_name order by month rows between 3 preceding and 1 preceding)
)"""

PRODUCT_DEMAND_FORECAST = f"""
with {_SERIES}, tested as (
  select month, units, case when month >= date '2026-01-01' then sixths end as guess,
    abs(guess - 6 * units) as miss
  from series where product_name = 'Barômetro Alísio 310'
), totals as (
  select sum(miss) as misses, count(miss) as tests,
    round_even(coalesce(sum(guess), 0) / 6, 0)::bigint as forecast_total
  from tested
)
select month, units, {divide_to_cents("guess", "6")} as forecast, {divide_to_cents("miss", "6")} as abs_error,
  {divide_to_cents("misses", "6 * tests")} as mae, forecast_total
from tested, totals
"""

CATALOG_MONTHLY_FORECAST = f"""
with {_SERIES}
select product_name, month, units, sixths / 6 as forecast from series
"""

CATALOG_FORECAST_ACCURACY = f"""
with {_SERIES}
select product_name, sum(abs(sixths - 6 * units)) / 18 as mae,
  round_even(sum(sixths) / 6, 0)::bigint as forecast_total, sum(units)::bigint as actual_total
from series where first_month < date '2026-01-01' and month >= date '2026-01-01' group by all
"""

FORECAST_WINDOW_BACKTEST = f"""
with {_SERIES}, misses as (
  select this.product_name, w, this.month, abs(sum(past.units) * 12 // w - this.units * 12) as miss
  from series this, (select unnest([1, 2, 3, 6, 12]) as w), series past
  where past.product_name = this.product_name
    and date_diff('month', past.month, this.month) between 1 and w
    and this.first_month <= date '2024-01-01' and this.month >= date '2025-01-01'
  group by this.product_name, w, this.month, this.units
), scores as (
  select product_name, w, sum(miss) filter (year(month) = 2025) as validation,
    sum(miss) filter (year(month) = 2026) as test
  from misses group by all
)
select product_name, first(w order by validation, w) as best_window,
  min(validation) / 144 as validation_mae, first(test order by validation, w) / 36 as test_mae,
  max(test) filter (w = 3) / 36 as baseline_mae
from scores group by all
"""

SEASONAL_FORECAST_BACKTEST = f"""
with {_SERIES}, scores as (
  select this.product_name, sum(abs(this.sixths - 6 * this.units)) as baseline,
    sum(6 * abs(past.units - this.units)) as seasonal
  from series this
  join series past
    on past.product_name = this.product_name and past.month = this.month - interval 1 year
  where this.first_month <= date '2024-04-01' and this.month >= date '2025-04-01'
  group by all
)
select product_name, baseline / 72 as baseline_mae, seasonal / 72 as seasonal_mae,
  if(seasonal < baseline, 'seasonal', 'baseline') as winner
from scores
"""

# Expected output of `learned_demand_forecast`, excluding the model's prediction column.
TEST_MONTH_BASELINES = f"""
with {_SERIES}
select product_name, month, units, sixths / 6 as baseline
from series where first_month < date '2026-01-01' and month >= date '2026-01-01'
"""
