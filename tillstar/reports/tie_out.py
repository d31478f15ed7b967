"""Monthly reconciliation of published revenue against raw order lines."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.functions.conversions import day_sql
from tillstar.reports.questions import run_query

# Raw lines are pre-aggregated per file before joining the ledger, and all four sources share one
# aggregation, so no table is shuffled at row level.
MONTHLY_TIE_OUT_SQL = f"""
WITH files AS (
    SELECT ledger_key, trunc({day_sql("export_date")}, 'month') AS month, count(*) AS lines,
           sum(try_cast(net_price AS DECIMAL(10, 2))) AS net
    FROM pos_order_lines
    GROUP BY ALL
),
entries (kind, month, lines, net) AS (
    SELECT if(ledger.ledger_key IS NULL, 'unrecorded', 'recorded'), month, lines, net
    FROM files LEFT JOIN ingested_files AS ledger ON ledger.ledger_key = files.ledger_key
    UNION ALL
    SELECT 'quarantined', trunc({day_sql("export_date")}, 'month'), 1, NULL
    FROM quarantine_pos_order_lines
    UNION ALL
    SELECT CASE WHEN is_voided THEN 'voided' WHEN NOT is_voided THEN 'counted' ELSE 'unknown' END,
           trunc(date_key, 'month'), 1, net_price
    FROM fact_sales
    UNION ALL
    SELECT 'summary', trunc(date_key, 'month'), 0, net_revenue FROM incremental_sales_summary
),
marked AS (
    SELECT kind, month, lines, coalesce(net, 0) AS net,
           kind IN ('recorded', 'unrecorded') AS is_raw,
           kind IN ('voided', 'counted', 'unknown') AS is_fact
    FROM entries
)
SELECT month,
       sum(if(is_raw, lines, 0)) AS raw_lines,
       sum(if(kind = 'unrecorded', lines, 0)) AS unrecorded_lines,
       sum(if(kind = 'quarantined', lines, 0)) AS quarantined_lines,
       sum(if(is_fact, lines, 0)) AS fact_lines,
       sum(if(is_raw, net, 0)) AS raw_net,
       sum(if(is_raw, net, if(is_fact, -net, 0))) AS absent_net,
       sum(if(kind = 'voided', net, 0)) AS voided_net,
       sum(if(kind = 'unknown', net, 0)) AS unknown_net,
       sum(if(kind = 'summary', net, 0)) AS summary_net
FROM marked
GROUP BY month
"""


def tie_out(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Split monthly `raw_net` into missing-from-fact, voided, unknown-status and published amounts.

    Requires a cleaned warehouse with an incremental summary.
    """
    return run_query(spark, warehouse_dir, MONTHLY_TIE_OUT_SQL)
