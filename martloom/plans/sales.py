"""Sales jobs over a data folder.

Each job takes ``(spark, data_dir)``, reads the input tables it needs from
``data_dir``, writes its stored tables into a fresh workspace under the
cluster's shared folder, and returns its result as a DataFrame (read back
from storage where the job stores one).

The ``*_SQL`` constants state the same results in plain SQL over the input
tables; the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom.functions.dates import month_bucket
from martloom.operators import quality, sketches, summaries, trends
from martloom.operators.batches import latest_delivery_rows, source_keys, validate
from martloom.operators.joins import bounded_broadcast, delete_by_keys, rows_with_keys
from martloom.operators.replace import counted_batch_rows, stale_source_months
from martloom.operators.sampling import priority_sample
from martloom.operators.shifts import level_shifts
from martloom.plans.warehouse import Warehouse
from martloom.schemas import FACT_COLUMNS, SALES_FACT, SUMMARY_SCHEMAS, conform
from martloom.session import cut_lineage, new_workspace
from martloom.sources.tables import read_table

FACT = "sales_raw_data"
BATCHES = "sales_batches"


def _fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FACT)


def _warehouse(spark: SparkSession, job: str) -> Warehouse:
    return Warehouse(spark, new_workspace(spark, job))


# ---------------------------------------------------------------------------
# The four stored summaries
# ---------------------------------------------------------------------------

def _refresh_summary(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    wh = _warehouse(spark, name)
    return wh.replace(name, summaries.summary(_fact(spark, data_dir), name), SUMMARY_SCHEMAS[name])


def sales_by_month_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total quantity per calendar month; replaces the stored month summary."""
    return _refresh_summary(spark, data_dir, "sales_by_month_year")


def sales_by_brand_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total quantity per brand and product line over all time; replaces the stored summary."""
    return _refresh_summary(spark, data_dir, "sales_by_brand_line")


def sales_by_brand_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total quantity per month and brand; replaces the stored summary."""
    return _refresh_summary(spark, data_dir, "sales_by_brand_month")


def sales_by_line_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total quantity per month and product line; replaces the stored summary."""
    return _refresh_summary(spark, data_dir, "sales_by_line_month")


SALES_BY_MONTH_YEAR_SQL = """
SELECT CAST(date_trunc('month', data_venda) AS DATE) AS mes_vendas, SUM(qtd_venda) AS total_qtd_vendas
FROM sales_raw_data GROUP BY 1
"""
SALES_BY_BRAND_LINE_SQL = """
SELECT id_marca, marca, id_linha, linha, SUM(qtd_venda) AS total_qtd_vendas
FROM sales_raw_data GROUP BY id_marca, marca, id_linha, linha
"""
SALES_BY_BRAND_MONTH_SQL = """
SELECT CAST(date_trunc('month', data_venda) AS DATE) AS mes_vendas, id_marca, marca,
       SUM(qtd_venda) AS total_qtd_vendas
FROM sales_raw_data GROUP BY 1, id_marca, marca
"""
SALES_BY_LINE_MONTH_SQL = """
SELECT CAST(date_trunc('month', data_venda) AS DATE) AS mes_vendas, id_linha, linha,
       SUM(qtd_venda) AS total_qtd_vendas
FROM sales_raw_data GROUP BY 1, id_linha, linha
"""


def store_summaries(wh: Warehouse, fact: DataFrame) -> DataFrame:
    """Rebuild the four summary tables from one read of ``fact``; returns them labelled.

    The labelled aggregate is checkpointed once, so all four are computed
    before any table is replaced and the fact table is scanned only once.
    """
    return store_labelled(wh, summaries.consolidate(fact))


def store_labelled(wh: Warehouse, labelled: DataFrame) -> DataFrame:
    """Replace the four summary tables with the rows of ``labelled``; returns them labelled."""
    labelled = cut_lineage(labelled)
    tables = {}
    for name, keys in summaries.SUMMARY_KEYS.items():
        part = labelled.filter(F.col("summary") == name).select(*keys, summaries.TOTAL)
        tables[name] = (part, SUMMARY_SCHEMAS[name])
    wh.replace_many(tables)
    return stored_summaries(wh)


def stored_summaries(wh: Warehouse) -> DataFrame:
    """The four stored summary tables as one labelled result."""
    types = {f.name: f.dataType for schema in SUMMARY_SCHEMAS.values() for f in schema.fields}
    parts = []
    for name in summaries.SUMMARY_KEYS:
        stored = wh.table(name)
        parts.append(
            stored.select(
                F.lit(name).alias("summary"),
                *[
                    (F.col(k) if k in stored.columns else F.lit(None).cast(types[k])).alias(k)
                    for k in summaries.ALL_KEYS
                ],
                summaries.TOTAL,
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sales_consolidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four summaries from one read of the fact table, written as four tables, returned labelled."""
    return store_summaries(_warehouse(spark, "sales_consolidate"), _fact(spark, data_dir))


def sales_exact_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four summaries with exact totals, rounded once: the same rows give the same bits, however they are stored."""
    return summaries.consolidate_exactly(_fact(spark, data_dir))


SALES_CONSOLIDATE_SQL = """
WITH f AS (SELECT *, CAST(date_trunc('month', data_venda) AS DATE) AS mes_vendas FROM sales_raw_data)
SELECT 'sales_by_month_year' AS summary, mes_vendas, NULL::BIGINT AS id_marca, NULL::VARCHAR AS marca,
       NULL::BIGINT AS id_linha, NULL::VARCHAR AS linha, SUM(qtd_venda) AS total_qtd_vendas
FROM f GROUP BY mes_vendas
UNION ALL
SELECT 'sales_by_brand_line', NULL::DATE, id_marca, marca, id_linha, linha, SUM(qtd_venda)
FROM f GROUP BY id_marca, marca, id_linha, linha
UNION ALL
SELECT 'sales_by_brand_month', mes_vendas, id_marca, marca, NULL, NULL, SUM(qtd_venda)
FROM f GROUP BY mes_vendas, id_marca, marca
UNION ALL
SELECT 'sales_by_line_month', mes_vendas, NULL, NULL, id_linha, linha, SUM(qtd_venda)
FROM f GROUP BY mes_vendas, id_linha, linha
"""


def sales_summary_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each summary carries the fact table's grand total."""
    return summaries.reconcile(_fact(spark, data_dir))


SALES_SUMMARY_RECONCILE_SQL = """
WITH f AS (SELECT *, CAST(date_trunc('month', data_venda) AS DATE) AS m FROM sales_raw_data),
s AS (
  SELECT 'sales_by_month_year' AS summary, COUNT(*) AS n_groups, SUM(t) AS summary_total
  FROM (SELECT SUM(qtd_venda) t FROM f GROUP BY m)
  UNION ALL SELECT 'sales_by_brand_line', COUNT(*), SUM(t)
  FROM (SELECT SUM(qtd_venda) t FROM f GROUP BY id_marca, marca, id_linha, linha)
  UNION ALL SELECT 'sales_by_brand_month', COUNT(*), SUM(t)
  FROM (SELECT SUM(qtd_venda) t FROM f GROUP BY m, id_marca, marca)
  UNION ALL SELECT 'sales_by_line_month', COUNT(*), SUM(t)
  FROM (SELECT SUM(qtd_venda) t FROM f GROUP BY m, id_linha, linha)
), tot AS (SELECT SUM(qtd_venda) AS fact_total FROM sales_raw_data)
SELECT summary, n_groups, summary_total, fact_total,
       CASE WHEN summary_total IS NULL AND fact_total IS NULL THEN TRUE
            ELSE COALESCE(abs(summary_total - fact_total) <= 1e-9 * greatest(abs(summary_total), abs(fact_total)), FALSE)
       END AS matches
FROM s, tot
"""


# ---------------------------------------------------------------------------
# Other aggregates over the fact table
# ---------------------------------------------------------------------------

def sales_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity and number of sale rows per day."""
    return summaries.daily_totals(_fact(spark, data_dir))


SALES_DAILY_TOTALS_SQL = """
SELECT data_venda, COUNT(*) AS n_rows, SUM(qtd_venda) AS total_qtd_vendas FROM sales_raw_data GROUP BY data_venda
"""


def sales_brand_line_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals for every combination of brand, line and month, with subtotals."""
    return summaries.brand_line_cube(_fact(spark, data_dir))


SALES_BRAND_LINE_CUBE_SQL = """
WITH f AS (SELECT *, CAST(date_trunc('month', data_venda) AS DATE) AS mes_vendas FROM sales_raw_data)
SELECT (GROUPING(id_marca) * 4 + GROUPING(id_linha) * 2 + GROUPING(mes_vendas))::INTEGER AS level,
       id_marca, marca, id_linha, linha, mes_vendas, SUM(qtd_venda) AS total_qtd_vendas, COUNT(*) AS n_rows
FROM f
GROUP BY GROUPING SETS (
  (id_marca, marca, id_linha, linha, mes_vendas), (id_marca, marca, id_linha, linha),
  (id_marca, marca, mes_vendas), (id_marca, marca), (id_linha, linha, mes_vendas), (id_linha, linha),
  (mes_vendas), ())
"""


def sales_brand_month_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each brand's share of its month's total quantity."""
    return trends.brand_month_share(_fact(spark, data_dir))


_MONTHLY_BRAND = """
WITH bm AS (
  SELECT CAST(date_trunc('month', data_venda) AS DATE) AS mes_vendas, id_marca, marca, SUM(qtd_venda) AS t
  FROM sales_raw_data WHERE data_venda IS NOT NULL GROUP BY 1, 2, 3)
"""
_MONTHLY_LINE = """
WITH lm AS (
  SELECT CAST(date_trunc('month', data_venda) AS DATE) AS mes_vendas, id_linha, linha, SUM(qtd_venda) AS t
  FROM sales_raw_data WHERE data_venda IS NOT NULL GROUP BY 1, 2, 3)
"""

SALES_BRAND_MONTH_SHARE_SQL = _MONTHLY_BRAND + """
SELECT mes_vendas, id_marca, marca, t AS brand_total, SUM(t) OVER (PARTITION BY mes_vendas) AS month_total,
       CASE WHEN SUM(t) OVER (PARTITION BY mes_vendas) <> 0 THEN t / SUM(t) OVER (PARTITION BY mes_vendas) END AS share
FROM bm
"""


def sales_brand_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative quantity per brand, month by month."""
    return trends.brand_running_total(_fact(spark, data_dir))


SALES_BRAND_RUNNING_TOTAL_SQL = _MONTHLY_BRAND + """
SELECT id_marca, marca, mes_vendas, t AS month_total,
       SUM(t) OVER (PARTITION BY id_marca, marca ORDER BY mes_vendas ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total
FROM bm
"""


def sales_line_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of each line's monthly quantity against its previous month with sales."""
    return trends.line_month_over_month(_fact(spark, data_dir))


SALES_LINE_MONTH_OVER_MONTH_SQL = _MONTHLY_LINE + """
SELECT id_linha, linha, mes_vendas, t AS month_total,
       LAG(mes_vendas) OVER w AS prev_mes, LAG(t) OVER w AS prev_total, t - LAG(t) OVER w AS change
FROM lm WINDOW w AS (PARTITION BY id_linha, linha ORDER BY mes_vendas)
"""


def sales_line_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's monthly quantity against the same month a year earlier."""
    return trends.line_year_over_year(_fact(spark, data_dir))


SALES_LINE_YEAR_OVER_YEAR_SQL = _MONTHLY_LINE + """
SELECT a.id_linha, a.linha, a.mes_vendas, a.t AS month_total, b.t AS last_year_total,
       CASE WHEN b.t <> 0 THEN a.t / b.t - 1 END AS growth
FROM lm a LEFT JOIN lm b
  ON a.id_linha IS NOT DISTINCT FROM b.id_linha AND a.linha IS NOT DISTINCT FROM b.linha
 AND b.mes_vendas = CAST(a.mes_vendas - INTERVAL 12 MONTH AS DATE)
"""


def sales_top_brands_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five brands with the largest quantity in each month."""
    return trends.top_brands_by_month(_fact(spark, data_dir), 5)


SALES_TOP_BRANDS_BY_MONTH_SQL = _MONTHLY_BRAND + """
SELECT mes_vendas, rank_no, id_marca, marca, total_qtd_vendas FROM (
  SELECT mes_vendas, id_marca, marca, t AS total_qtd_vendas,
         CAST(ROW_NUMBER() OVER (PARTITION BY mes_vendas ORDER BY t DESC NULLS LAST, id_marca ASC NULLS LAST,
                                 marca ASC NULLS LAST) AS INTEGER) AS rank_no
  FROM bm) WHERE rank_no <= 5
"""


def sales_line_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next three monthly totals of each product line from a least-squares trend."""
    return trends.line_forecast(_fact(spark, data_dir), horizon=3, base_year=2017)


SALES_LINE_FORECAST_SQL = _MONTHLY_LINE + """
, fit AS (
  SELECT id_linha, linha, regr_slope(t, x) AS slope, regr_intercept(t, x) AS intercept,
         MAX(mes_vendas) AS last_mes, COUNT(*) AS n
  FROM (SELECT *, CAST((year(mes_vendas) - 2017) * 12 + month(mes_vendas) - 1 AS DOUBLE) AS x FROM lm WHERE t IS NOT NULL)
  GROUP BY id_linha, linha HAVING COUNT(*) >= 2)
SELECT id_linha, linha, CAST(last_mes + k * INTERVAL 1 MONTH AS DATE) AS mes_vendas,
       intercept + slope * ((year(CAST(last_mes + k * INTERVAL 1 MONTH AS DATE)) - 2017) * 12
                            + month(CAST(last_mes + k * INTERVAL 1 MONTH AS DATE)) - 1) AS forecast,
       slope, intercept
FROM fit, range(1, 4) r(k)
"""


def sales_anomalous_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line-months more than three standard deviations from the line's mean month."""
    return trends.anomalous_months(_fact(spark, data_dir), 3.0)


SALES_ANOMALOUS_MONTHS_SQL = _MONTHLY_LINE + """
SELECT id_linha, linha, mes_vendas, t AS month_total, mean_total, (t - mean_total) / sd AS z FROM (
  SELECT *, AVG(t) OVER w AS mean_total, STDDEV_POP(t) OVER w AS sd
  FROM lm WHERE t IS NOT NULL WINDOW w AS (PARTITION BY id_linha, linha))
WHERE sd > 0 AND abs(t - mean_total) > 3 * sd
"""


def sales_distinct_brands_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct brands sold per month (HyperLogLog++)."""
    fact = _fact(spark, data_dir).filter(F.col("data_venda").isNotNull())
    return sketches.approx_distinct(fact, [month_bucket("data_venda").alias("mes_vendas")], "id_marca", "approx_brands")


def sales_quantity_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of quantity per product line."""
    return sketches.approx_quantiles(
        _fact(spark, data_dir), ["id_linha", "linha"], "qtd_venda", {"p50": 0.5, "p90": 0.9}
    )


# ---------------------------------------------------------------------------
# Quality reports
# ---------------------------------------------------------------------------

def sales_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows occurring more than once, with their multiplicity."""
    return quality.duplicate_rows(_fact(spark, data_dir))


SALES_DUPLICATE_ROWS_SQL = """
SELECT id_marca, marca, id_linha, linha, data_venda, qtd_venda, csv_file, COUNT(*) AS n_copies
FROM sales_raw_data GROUP BY ALL HAVING COUNT(*) >= 2
"""


def sales_brand_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spelling of each brand id, with usage."""
    return quality.spellings(_fact(spark, data_dir), "id_marca", "marca")


def sales_line_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spelling of each product line id, with usage."""
    return quality.spellings(_fact(spark, data_dir), "id_linha", "linha")


SALES_BRAND_SPELLINGS_SQL = """
SELECT id_marca, marca, COUNT(*) AS n_rows, MIN(data_venda) AS first_sale, MAX(data_venda) AS last_sale,
       COUNT(*) OVER (PARTITION BY id_marca) AS n_spellings
FROM sales_raw_data WHERE id_marca IS NOT NULL GROUP BY id_marca, marca
"""
SALES_LINE_SPELLINGS_SQL = """
SELECT id_linha, linha, COUNT(*) AS n_rows, MIN(data_venda) AS first_sale, MAX(data_venda) AS last_sale,
       COUNT(*) OVER (PARTITION BY id_linha) AS n_spellings
FROM sales_raw_data WHERE id_linha IS NOT NULL GROUP BY id_linha, linha
"""


def sales_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows dated outside their source file's year."""
    return quality.late_rows(_fact(spark, data_dir))


_FILE_YEAR_SQL = "TRY_CAST(NULLIF(regexp_extract(csv_file, '^sales_([0-9]{4})([^0-9]|$)', 1), '') AS INTEGER)"

SALES_LATE_ROWS_SQL = f"""
SELECT id_marca, marca, id_linha, linha, data_venda, qtd_venda, csv_file, fy AS file_year,
       CAST(fy - year(data_venda) AS INTEGER) AS years_off
FROM (SELECT *, {_FILE_YEAR_SQL} AS fy FROM sales_raw_data)
WHERE data_venda IS NOT NULL AND fy IS NOT NULL AND year(data_venda) <> fy
"""


def sales_source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source file: row counts, gaps and the date range of its stored rows."""
    return quality.source_audit(_fact(spark, data_dir))


SALES_SOURCE_AUDIT_SQL = f"""
SELECT csv_file, COUNT(*) AS n_rows,
       COUNT(*) FILTER (WHERE id_marca IS NULL OR id_linha IS NULL) AS n_null_keys,
       COUNT(*) FILTER (WHERE qtd_venda IS NULL) AS n_null_qty,
       COUNT(*) FILTER (WHERE qtd_venda < 0) AS n_negative,
       MIN(data_venda) AS first_sale, MAX(data_venda) AS last_sale,
       CASE WHEN MAX(fy) IS NULL THEN NULL
            ELSE COUNT(*) FILTER (WHERE data_venda IS NOT NULL AND year(data_venda) <> fy) END AS n_late,
       SUM(qtd_venda) AS total_qtd_vendas
FROM (SELECT *, {_FILE_YEAR_SQL} AS fy FROM sales_raw_data) GROUP BY csv_file
"""


# ---------------------------------------------------------------------------
# Landed batches and replacement by source file
# ---------------------------------------------------------------------------

def distinct_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct source file names present in the landed batches."""
    return read_table(spark, data_dir, BATCHES).select("csv_file").distinct()


DISTINCT_SOURCES_SQL = "SELECT DISTINCT csv_file FROM sales_batches"


def delete_by_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows surviving the deletion of every source file that occurs in the landed batches."""
    keys = source_keys(read_table(spark, data_dir, BATCHES))
    return delete_by_keys(_fact(spark, data_dir), keys, "csv_file").select(*FACT_COLUMNS)


DELETE_BY_SOURCES_SQL = """
SELECT * FROM sales_raw_data r
WHERE NOT EXISTS (SELECT 1 FROM sales_batches b WHERE b.csv_file = r.csv_file)
"""


def sales_rows_replaced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows that loading the landed batches would delete."""
    keys = source_keys(read_table(spark, data_dir, BATCHES))
    return rows_with_keys(_fact(spark, data_dir), keys, "csv_file").select(*FACT_COLUMNS)


SALES_ROWS_REPLACED_SQL = """
SELECT * FROM sales_raw_data r
WHERE EXISTS (SELECT 1 FROM sales_batches b WHERE b.csv_file = r.csv_file)
"""


def sales_batch_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed landed rows marked valid or invalid with a reason; invalid rows go to quarantine."""
    wh = _warehouse(spark, "sales_batch_validate")
    checked = cut_lineage(validate(read_table(spark, data_dir, BATCHES)))
    wh.append("sales_quarantine", checked.filter(~F.col("valid")))
    return checked.select(
        "delivery_id", "file_path", "line_no", *FACT_COLUMNS, "valid", "reason"
    )


_BATCH_PARSED_SQL = """
WITH t AS (
  SELECT *,
    NULLIF(regexp_replace(id_marca, '^\\s+|\\s+$', '', 'g'), '') AS t_marca,
    NULLIF(regexp_replace(id_linha, '^\\s+|\\s+$', '', 'g'), '') AS t_linha,
    NULLIF(regexp_replace(data_venda, '^\\s+|\\s+$', '', 'g'), '') AS t_data,
    NULLIF(regexp_replace(qtd_venda, '^\\s+|\\s+$', '', 'g'), '') AS t_qtd
  FROM sales_batches),
p AS (
  SELECT delivery_id, landed_at, file_path, line_no,
    CASE WHEN regexp_full_match(t_marca, '[+-]?[0-9]+(\\.0+)?')
         THEN TRY_CAST(regexp_extract(t_marca, '^([+-]?[0-9]+)', 1) AS BIGINT) END AS id_marca,
    NULLIF(marca, '') AS marca,
    CASE WHEN regexp_full_match(t_linha, '[+-]?[0-9]+(\\.0+)?')
         THEN TRY_CAST(regexp_extract(t_linha, '^([+-]?[0-9]+)', 1) AS BIGINT) END AS id_linha,
    NULLIF(linha, '') AS linha,
    CASE WHEN regexp_full_match(t_data, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(t_data AS DATE) END AS data_venda,
    CASE WHEN regexp_full_match(t_qtd, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(t_qtd AS DOUBLE) END AS qtd_venda,
    NULLIF(csv_file, '') AS csv_file,
    t_marca, t_linha, t_data, t_qtd
  FROM t),
v AS (
  SELECT *, CASE WHEN t_marca IS NOT NULL AND id_marca IS NULL THEN 'id_marca'
                 WHEN t_linha IS NOT NULL AND id_linha IS NULL THEN 'id_linha'
                 WHEN t_data IS NOT NULL AND data_venda IS NULL THEN 'data_venda'
                 WHEN t_qtd IS NOT NULL AND qtd_venda IS NULL THEN 'qtd_venda' END AS reason
  FROM p)
"""

SALES_BATCH_VALIDATE_SQL = _BATCH_PARSED_SQL + """
SELECT delivery_id, file_path, line_no, id_marca, marca, id_linha, linha, data_venda, qtd_venda, csv_file,
       reason IS NULL AS valid, reason
FROM v
"""

_COUNTED_SQL = _BATCH_PARSED_SQL + """
, ok AS (SELECT * FROM v WHERE reason IS NULL),
best AS (SELECT csv_file, arg_max(delivery_id, (landed_at, delivery_id)) AS delivery_id FROM ok
         WHERE csv_file IS NOT NULL GROUP BY csv_file),
counted AS (
  SELECT ok.* FROM ok JOIN best USING (csv_file, delivery_id)
  UNION ALL SELECT * FROM ok WHERE csv_file IS NULL)
"""


def sales_latest_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed valid rows of each source file's latest delivery, plus valid rows without a source."""
    rows = counted_batch_rows(read_table(spark, data_dir, BATCHES))
    return rows.select("delivery_id", "file_path", "line_no", *FACT_COLUMNS)


SALES_LATEST_DELIVERIES_SQL = _COUNTED_SQL + """
SELECT delivery_id, file_path, line_no, id_marca, marca, id_linha, linha, data_venda, qtd_venda, csv_file
FROM counted
"""


def sales_stale_source_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored months of reloaded source files that the new delivery no longer covers."""
    rows = counted_batch_rows(read_table(spark, data_dir, BATCHES))
    return stale_source_months(_fact(spark, data_dir), rows)


SALES_STALE_SOURCE_MONTHS_SQL = _COUNTED_SQL + """
, keys AS (SELECT DISTINCT csv_file FROM counted WHERE csv_file IS NOT NULL),
stored AS (
  SELECT csv_file, CAST(date_trunc('month', data_venda) AS DATE) AS mes_vendas, COUNT(*) AS n_stored_rows
  FROM sales_raw_data WHERE csv_file IN (SELECT csv_file FROM keys) GROUP BY 1, 2),
covered AS (SELECT DISTINCT csv_file, CAST(date_trunc('month', data_venda) AS DATE) AS mes_vendas
            FROM counted WHERE csv_file IS NOT NULL)
SELECT s.* FROM stored s WHERE NOT EXISTS (
  SELECT 1 FROM covered c WHERE c.csv_file = s.csv_file AND c.mes_vendas IS NOT DISTINCT FROM s.mes_vendas)
"""


def load_landed_batches(wh: Warehouse, fact_table: str, batches: DataFrame) -> DataFrame:
    """Apply landed deliveries to the stored fact table ``fact_table`` of ``wh``.

    Invalid rows are quarantined with their reason; the counted rows are staged
    with the fact schema and replace their source files' rows, dropping months
    a source no longer covers; the processed deliveries are recorded in the
    archive table. Returns the stored fact table.
    """
    checked = cut_lineage(validate(batches))
    wh.append("sales_quarantine", checked.filter(~F.col("valid")))
    staged = conform(latest_delivery_rows(checked).select(*FACT_COLUMNS), SALES_FACT)
    wh.replace_sources(fact_table, staged)
    processed = checked.groupBy("delivery_id", "landed_at", "file_path").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum(F.col("valid").cast("int")).alias("n_valid")
    )
    wh.append("sales_delivery_archive", processed)
    return wh.fact(fact_table)


def sales_landing_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed deliveries into the month-partitioned fact table, replacing by source file."""
    wh = _warehouse(spark, "sales_landing_load")
    wh.create_fact(FACT, _fact(spark, data_dir))
    return load_landed_batches(wh, FACT, read_table(spark, data_dir, BATCHES))


SALES_LANDING_LOAD_SQL = _COUNTED_SQL + """
SELECT * FROM sales_raw_data r
WHERE r.csv_file IS NULL OR r.csv_file NOT IN (SELECT csv_file FROM counted WHERE csv_file IS NOT NULL)
UNION ALL
SELECT id_marca, marca, id_linha, linha, data_venda, qtd_venda, csv_file FROM counted
"""


BRAND_MONTH = "sales_by_brand_month"
PARTIALS = "sales_brand_month_partials"


def _partials(rows: DataFrame) -> DataFrame:
    """Brand-month totals of each source file."""
    return summaries.with_month(rows).groupBy("mes_vendas", "id_marca", "marca", "csv_file").agg(
        F.sum("qtd_venda").alias("total_qtd_vendas")
    )


def _brand_months(partials: DataFrame) -> DataFrame:
    return partials.groupBy("mes_vendas", "id_marca", "marca").agg(F.sum("total_qtd_vendas").alias("total_qtd_vendas"))


def store_brand_months(wh: Warehouse, fact: DataFrame) -> None:
    """Store the brand-month summary by month, and the totals of each source file that it adds up."""
    partials = wh.create_by_source(PARTIALS, _partials(fact))
    wh.create_partitioned(BRAND_MONTH, _brand_months(partials), ["mes_vendas"])


def update_brand_months(wh: Warehouse, rows: DataFrame) -> DataFrame:
    """Bring the stored brand-month summary up to date with a load of ``rows``.

    Only months in which a delivered source file had or has rows are added up and
    written again, from the stored totals of the source files.
    """
    new = cut_lineage(_partials(rows))
    old = rows_with_keys(wh.rows_in_place(PARTIALS), new.select("csv_file").distinct(), "csv_file")
    touched = cut_lineage(old.select("mes_vendas").unionByName(new.select("mes_vendas")).distinct())
    wh.replace_by_source(PARTIALS, new)
    months = bounded_broadcast(touched.withColumnRenamed("mes_vendas", "_month"))
    again = wh.rows_in_place(PARTIALS).join(months, F.col("mes_vendas").eqNullSafe(F.col("_month")), "left_semi")
    wh.refresh_partitions(BRAND_MONTH, _brand_months(again), "mes_vendas", touched)
    return wh.table(BRAND_MONTH).select(*SUMMARY_SCHEMAS[BRAND_MONTH].fieldNames())


def sales_incremental_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand-month summary after a landing load, updated without rereading untouched source files."""
    wh = _warehouse(spark, "sales_incremental_summaries")
    store_brand_months(wh, _fact(spark, data_dir))
    return update_brand_months(wh, counted_batch_rows(read_table(spark, data_dir, BATCHES)).select(*FACT_COLUMNS))


SALES_INCREMENTAL_SUMMARIES_SQL = _COUNTED_SQL + """
, f AS (
  SELECT * FROM sales_raw_data r
  WHERE r.csv_file IS NULL OR r.csv_file NOT IN (SELECT csv_file FROM counted WHERE csv_file IS NOT NULL)
  UNION ALL SELECT id_marca, marca, id_linha, linha, data_venda, qtd_venda, csv_file FROM counted)
SELECT CAST(date_trunc('month', data_venda) AS DATE) AS mes_vendas, id_marca, marca, SUM(qtd_venda) AS total_qtd_vendas
FROM f GROUP BY 1, 2, 3
"""


# ---------------------------------------------------------------------------
# The month-partitioned fact table
# ---------------------------------------------------------------------------

def store_fact_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the fact table partitioned by sale month; report rows per month partition."""
    wh = _warehouse(spark, "store_fact_by_month")
    wh.create_fact(FACT, _fact(spark, data_dir))
    return wh.fact_with_month(FACT).groupBy("mes_vendas").agg(F.count(F.lit(1)).alias("n_rows"))


STORE_FACT_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', data_venda) AS DATE) AS mes_vendas, COUNT(*) AS n_rows FROM sales_raw_data GROUP BY 1
"""


def month_range(wh: Warehouse, fact_table: str, first_day: str, last_day: str) -> DataFrame:
    """Fact rows dated within [first_day, last_day], reading only the partitions of those months."""
    t = wh.fact_with_month(fact_table)
    lo, hi = F.to_date(F.lit(first_day)), F.to_date(F.lit(last_day))
    in_months = (F.col("mes_vendas") >= F.trunc(lo, "month")) & (F.col("mes_vendas") <= F.trunc(hi, "month"))
    return t.filter(in_months & F.col("data_venda").between(lo, hi)).select(*FACT_COLUMNS)


def sales_month_range_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows of 2018-01-01 to 2018-03-31 from the month-partitioned table."""
    wh = _warehouse(spark, "sales_month_range_scan")
    wh.create_fact(FACT, _fact(spark, data_dir))
    return month_range(wh, FACT, "2018-01-01", "2018-03-31")


SALES_MONTH_RANGE_SCAN_SQL = """
SELECT * FROM sales_raw_data WHERE data_venda BETWEEN DATE '2018-01-01' AND DATE '2018-03-31'
"""


SAMPLE_ROWS = 10_000


def sales_weighted_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A weighted sample of the fact table from which every group of the four summaries can be estimated."""
    return priority_sample(_fact(spark, data_dir).select(*FACT_COLUMNS), "qtd_venda", SAMPLE_ROWS)


def sales_line_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months in which a product line's monthly sales moved to another level for good."""
    return level_shifts(summaries.total_by(_fact(spark, data_dir), ["id_linha", summaries.MONTH]), "id_linha", summaries.MONTH, summaries.TOTAL)


# ---------------------------------------------------------------------------
# Operational reports
# ---------------------------------------------------------------------------

def sales_source_month_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and quantity per source file and sale month.

    Shows what a re-delivery of each source file replaces, and which months hold most.
    """
    fact = summaries.with_month(_fact(spark, data_dir))
    return fact.groupBy("csv_file", "mes_vendas").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("qtd_venda").alias("total_qtd_vendas")
    )


SALES_SOURCE_MONTH_MATRIX_SQL = """
SELECT csv_file, CAST(date_trunc('month', data_venda) AS DATE) AS mes_vendas, COUNT(*) AS n_rows,
       SUM(qtd_venda) AS total_qtd_vendas
FROM sales_raw_data GROUP BY 1, 2
"""


def sales_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file of each delivery: lines, valid lines, invalid lines by first failing field."""
    checked = validate(read_table(spark, data_dir, BATCHES))

    def count_reason(name: str) -> F.Column:
        return F.count(F.when(F.col("reason") == name, 1)).alias(f"n_bad_{name}")

    return checked.groupBy("delivery_id", "landed_at", "file_path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("valid"), 1)).alias("n_valid"),
        *[count_reason(c) for c in ("id_marca", "id_linha", "data_venda", "qtd_venda")],
        F.count(F.when(F.col("csv_file").isNull(), 1)).alias("n_without_source"),
        F.countDistinct("csv_file").alias("n_sources"),
    )


SALES_DELIVERY_REPORT_SQL = _BATCH_PARSED_SQL + """
SELECT delivery_id, landed_at, file_path, COUNT(*) AS n_lines, COUNT(*) FILTER (WHERE reason IS NULL) AS n_valid,
       COUNT(*) FILTER (WHERE reason = 'id_marca') AS n_bad_id_marca,
       COUNT(*) FILTER (WHERE reason = 'id_linha') AS n_bad_id_linha,
       COUNT(*) FILTER (WHERE reason = 'data_venda') AS n_bad_data_venda,
       COUNT(*) FILTER (WHERE reason = 'qtd_venda') AS n_bad_qtd_venda,
       COUNT(*) FILTER (WHERE csv_file IS NULL) AS n_without_source,
       COUNT(DISTINCT csv_file) AS n_sources
FROM v GROUP BY delivery_id, landed_at, file_path
"""
