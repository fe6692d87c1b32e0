"""Common table expressions (CTEs) shared by the DuckDB reference queries."""

from __future__ import annotations

from tallyhouse.sources.erp_schema import ERP_SCHEMA

INTEGER = "-?[0-9]+"
NUMBER_PATTERN = r"-?[0-9]+(\.[0-9]+)?"
DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIMESTAMP_PATTERN = DATE_PATTERN + "[ T][0-9]{2}:[0-9]{2}:[0-9]{2}"


def strip_whitespace(text: str) -> str:
    """Return a SQL expression that trims leading and trailing Unicode whitespace from `text`."""
    whitespace = r"[\t-\r\x{85}\p{Z}]+"
    return f"regexp_replace({text}, '^{whitespace}|{whitespace}$', '', 'g')"


def divide_to_cents(amount: str, count: str) -> str:
    """Return a SQL expression for `amount / count`, rounded to cents with ties away from zero.

    Uses integer arithmetic because DuckDB's `/` operator converts to floating point.
    """
    cents = f"(({amount}) * 100)::hugeint"
    rounded = (
        f"sign({cents}) * ((2 * abs({cents}) + {count}) // nullif(2 * {count}, 0))"
    )
    return f"(({rounded})::decimal(18,0) * 0.01)::decimal(18,2)"


def _declared_columns() -> str:
    rows = []
    for table in ERP_SCHEMA:
        for position, field in enumerate(table.fields, 1):
            max_length = (
                field.limits[0] if field.sql_type.startswith("VARCHAR") else "null"
            )
            ref_table = f"'{field.references}'" if field.references else "null"
            rows.append(
                f"('{table.name}', {position}, '{field.name}', '{field.spark_type}', {max_length}, "
                f"{field.nullable}, {field.name in table.key}, {ref_table})"
            )
    return ",\n    ".join(rows)


def _number_checks() -> str:
    fields = (field for table in ERP_SCHEMA for field in table.fields)
    numeric_types = sorted(
        {field.spark_type for field in fields if field.family in ("integer", "decimal")}
    )
    return " ".join(
        f"when '{dtype}' then try_cast(value as {dtype}) is null"
        for dtype in numeric_types
    )


_TOKENS = """regexp_extract_all({} || ',', '("(?:[^"]|"")*"|[^,]*),', 1)"""
_UNQUOTED = (
    """case when token like '"%' then replace(token[2:-2], '""', '"') else token end"""
)

# Defines the CTEs table_files, header_columns, records and cells. `cells` holds one trimmed value
# (null if blank) per record and header column.
RAW_EXPORTS = f"""
table_files as (
  select file_id, export_name, file_name, file_name[:-5] as table_name,
    [{_UNQUOTED} for token in {_TOKENS.format("header_text")}] as header
  from erp_export_files where file_name ilike '%.csv' and file_name not like '%/%'
), header_columns as (
  select *, unnest(header) as column_name, generate_subscripts(header, 1)::int as position
  from table_files
), records as (
  select *, {_TOKENS.format("record_text")} as tokens, [{_UNQUOTED} for token in tokens] as fields
  from erp_export_records join table_files using (file_id)
), cells as (
  select file_id, record_id, position, nullif({strip_whitespace("fields[position]")}, '') as value
  from records join header_columns using (file_id)
)"""

# Extends RAW_EXPORTS with declared_columns, declared_tables, typed_cells (violation type in
# `fault`), judged (records flagged with `is_valid`) and valid_records (`key_text` and a map of
# column name to value).
TYPED_EXPORTS = f"""{RAW_EXPORTS},
declared_columns (
  table_name, position, column_name, kind, max_length, nullable, is_key, ref_table
) as (values
    {_declared_columns()}
), declared_tables as (
  select table_name, table_name || '.csv' as file_name, count(*) as width
  from declared_columns group by all
), declared_records as (
  select * from records join declared_tables using (table_name, file_name)
), typed_cells as (
  select *,
    case
      when value is null then case when not nullable then 'missing' end
      when kind = 'string' then case when length(value) > max_length then 'oversize' end
      when kind = 'boolean' then case
        when lower(value) not in ('true', 'false') then 'malformed' end
      when kind in ('date', 'timestamp_ntz') then case
        when not regexp_full_match(value, if(kind = 'date', '{DATE_PATTERN}', '{TIMESTAMP_PATTERN}'))
          or try_cast(value[:10] as date) is null or value like '0000%'
          or value[12:13] > '23' or value[15:16] > '59' or value[18:19] > '59' then 'malformed' end
      when kind like 'decimal%' and not regexp_full_match(value, '{NUMBER_PATTERN}') then 'malformed'
      when kind like '%int' and not regexp_full_match(value, '{INTEGER}') then 'malformed'
      when case kind {_number_checks()} end then 'oversize'
    end as fault
  from (
    select record_id, export_name, declared_columns.*,
      case when tokens[position] = '' then null when kind = 'string' then fields[position]
        else {strip_whitespace("fields[position]")} end as value
    from declared_records join declared_columns using (table_name)
    where len(tokens) = width
  )
), valid_records as (
  select record_id, export_name, table_name,
    string_agg(try_cast(value as bigint), '|' order by position) filter (is_key) as key_text,
    map_from_entries(list((column_name, value))) as field
  from typed_cells group by all having count(fault) = 0
), judged as (
  select *, record_id in (select record_id from valid_records) as is_valid from declared_records
), links as (
  select record_id, export_name, table_name, column_name, ref_table,
    try_cast(value as bigint)::varchar as ref_key
  from typed_cells semi join valid_records using (record_id)
  where ref_table is not null and value is not null
), broken_links as (
  select * from links anti join valid_records parent
    on (parent.export_name, parent.table_name, parent.key_text)
      = (links.export_name, ref_table, ref_key)
), last_records as (
  select * from valid_records
  qualify record_id = max(record_id) over (partition by export_name, table_name, key_text)
)"""

CATALOG_LINES = """
catalog_lines as (
  select item.*, product_id, cost_price, product.name as product_name, category_id
  from erp_order_items item
  join erp_product_variants variant on variant.id = product_variant_id
  join erp_products product on product.id = product_id
)"""

ORDERED_PRODUCTS = """
ordered_products as (
  select order_id, customer_id, placed_at, product_id
  from erp_order_items
  join erp_orders on erp_orders.id = order_id
  join erp_product_variants on erp_product_variants.id = product_variant_id
)"""
