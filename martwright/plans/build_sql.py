"""The build jobs restated as DuckDB SQL over the landed tables, for checking.

Each declared check is restated as a SQL count over the table it guards:
offending distinct values for ``unique`` and ``accepted_values``, rows for
``not_null`` and ``relationships``.
"""

from __future__ import annotations

from martwright.operators.quality import CUSTOMERS_RULES, DECLARED_RULES, STAGING_RULES, Rule
from martwright.plans.shop_sql import ANALYTICS_CTES
from martwright.plans.build import CUSTOMER_TAGGED_TABLES, ALL_TABLES

# The stored tables, as CTE names of the statements below.
RELATION = {"stg_customers": "stg_customers", "stg_orders": "stg_orders", "stg_payments": "stg_payments",
            "orders": "orders_mart", "customers": "customers_mart",
            "customer_analytics": "shares", "group_scores": "group_scores"}

BUILD_CTES = ANALYTICS_CTES + """,
group_scores as (
    select group_id, count(*) as count_records
    from (select group_id, row_number() over (partition by group_id order by id) as r
          from score_rows
          where id % 19 = 0 and id % 18 = 0 and id % 17 = 0 and id % 16 = 0 and id % 15 = 0)
    where r <= 100
    group by group_id
)
"""


def _quote(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def rule_failures_sql(rule: Rule) -> str:
    rel, col = RELATION[rule.table], rule.column
    if rule.check == "unique":
        body = f"select {col} from {rel} where {col} is not null group by {col} having count(*) > 1"
    elif rule.check == "not_null":
        body = f"select 1 from {rel} where {col} is null"
    elif rule.check == "accepted_values":
        body = (f"select distinct {col} from {rel} "
                f"where {col} is not null and {col} not in ({_quote(rule.values)})")
    else:
        parent = RELATION[rule.parent]
        body = (f"select 1 from {rel} t where t.{col} is not null and not exists "
                f"(select 1 from {parent} p where p.{rule.parent_column} = t.{col})")
    return (f"select '{rule.table}' as table_name, '{col}' as column_name, '{rule.check}' as check_name, "
            f"(select count(*) from ({body})) as failures")


def _rules_sql(rules) -> str:
    return "\nunion all\n".join(rule_failures_sql(r) for r in rules)


def _report(rules) -> str:
    return ("with " + BUILD_CTES + ", checks as (\n" + _rules_sql(rules) + "\n)\n"
            "select table_name, column_name, check_name, failures, failures = 0 as passed from checks")


def _summary(tables, rules) -> str:
    counts = "\nunion all\n".join(f"select '{t}' as table_name, (select count(*) from {RELATION[t]}) as rows"
                                 for t in tables)
    return ("with " + BUILD_CTES + ", checks as (\n" + _rules_sql(rules) + "\n),\n"
            "counts as (\n" + counts + "\n)\n"
            "select c.table_name, c.rows, count(k.check_name) as checks,\n"
            "       count(case when k.failures > 0 then 1 end) as failed_checks\n"
            "from counts c left join checks k on k.table_name = c.table_name\n"
            "group by c.table_name, c.rows")


SHOP_QUALITY_REPORT_SQL = _report(DECLARED_RULES)
RUN_SHOP_BUILD_SQL = _summary(ALL_TABLES, DECLARED_RULES)
BUILD_CUSTOMER_TAGGED_MODELS_SQL = _summary(CUSTOMER_TAGGED_TABLES, STAGING_RULES + CUSTOMERS_RULES)

LOAD_SEED_FILES_SQL = """
select 'raw_customers' as table_name, count(*) as rows from shop_customers
union all select 'raw_orders', count(*) from shop_orders
union all select 'raw_payments', count(*) from shop_payments
"""
