"""Queries that mirror ERP models into typed warehouse tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from fleetlens.jobs.erp import mirror_all_models, mirror_model
from fleetlens.periods import ONE_DAY
from fleetlens.queries import sql_terms as sql
from fleetlens.queries.trial import create_sandbox_run
from fleetlens.rules import PARTNER_MODEL

# SQL templates that convert a JSON value ``{0}`` by field type. ``label`` is the name in a relation's [id, name] pair.
_IS_ID_NAME_PAIR_SQL = "json_array_length({0}) = 2 AND json_type({0} -> 0) LIKE '%BIGINT' AND json_type({0} -> 1) = 'VARCHAR'"
_CONVERSIONS = {
    "char": "CASE WHEN {0}::VARCHAR = 'false' THEN '' WHEN json_type({0}) = 'VARCHAR' THEN {0} ->> '$' END",
    "boolean": "if(json_type({0}) = 'BOOLEAN', {0}::VARCHAR = 'true', NULL)",
    "integer": """CASE WHEN {0}::VARCHAR IN ('false', '""') THEN -999999
                       WHEN json_type({0}) LIKE '%BIGINT' THEN try_cast({0} AS BIGINT) END""",
    "float": "if(json_type({0}) IN ('BIGINT', 'UBIGINT', 'DOUBLE'), try_cast({0} ->> '$' AS DECIMAL(38, 9)), NULL)",
    "date": r"if(regexp_full_match({0} ->> '$', '\d\d\d\d-\d\d-\d\d'), try_cast({0} ->> '$' AS DATE), NULL)",
    "datetime": r"""if(regexp_full_match({0} ->> '$', '\d\d\d\d-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d'),
                       try_cast({0} ->> '$' AS TIMESTAMP), NULL)""",
    "many2one": f"if({_IS_ID_NAME_PAIR_SQL}, try_cast({{0}} ->> 0 AS BIGINT), -999999)",
    "label": f"if({_IS_ID_NAME_PAIR_SQL}, {{0}} ->> 1, '')",
    "one2many": r"""CASE WHEN {0}::VARCHAR = 'false' THEN '[]'
                         WHEN regexp_full_match({0}, '\[[-\d,]*\]') THEN replace({0}, ',', ', ') END""",
}


def _build_conversion_sql(**field_types: str) -> str:
    columns = []
    for name, field_type in field_types.items():
        json_value = f"(doc -> '{name}')"
        columns.append(f"{_CONVERSIONS[field_type].format(json_value)} AS {name}")
        if field_type == "many2one":
            columns.append(
                f"{_CONVERSIONS['label'].format(json_value)} AS {name}_value"
            )
    return ", ".join(columns)


def erp_partner_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ERP partners into a warehouse table, deriving the schema from the model's field metadata."""
    return mirror_model(create_sandbox_run(spark, data_dir), PARTNER_MODEL).rows


_PARTNER_COLUMNS = _build_conversion_sql(
    display_name="char",
    supplier="boolean",
    active="boolean",
    company_id="many2one",
    x_driver_app_username="char",
    x_backend_uuid="char",
    x_salary_id="char",
    x_fleet="many2one",
    job_position="char",
    partner_type="char",
    notes="char",
    signature="char",
    origin="char",
    category_ids="one2many",
    child_ids="one2many",
    start_date="date",
    write_date="datetime",
    credit_limit="float",
    weekly_hours="integer",
)

ERP_PARTNER_LOAD_SQL = f"""
    SELECT record_id AS id, {_PARTNER_COLUMNS}, {sql.RUN_TIME} AS etl_timestamp FROM {sql.PARTNERS}"""


def erp_invoice_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a snapshot of paid invoices, then a full snapshot a day later, and return the history."""
    run = create_sandbox_run(spark, data_dir)
    paid_filters = [("state", "=", "paid"), ("invoice_number", "like", "INV")]
    mirror_model(
        replace(run, at=run.at - ONE_DAY),
        "account.invoice",
        filters=paid_filters,
        mode="append",
    )
    history = mirror_model(run, "account.invoice", mode="append").rows
    return history.select(
        "id", "etl_timestamp", *history.drop("id", "etl_timestamp").columns
    )


_INVOICE_COLUMNS = _build_conversion_sql(
    invoice_number="char",
    partner_id="many2one",
    company_id="many2one",
    date_invoice="date",
    write_date="datetime",
    amount_total="float",
    state="char",
    line_ids="one2many",
    sent="boolean",
)

ERP_INVOICE_SNAPSHOTS_SQL = f"""
    WITH invoices AS (SELECT record_id AS id, {_INVOICE_COLUMNS} FROM {sql.ERP_OBJECTS} WHERE model = 'account.invoice')
    SELECT id, TIMESTAMPTZ '2016-03-13 09:00:00+00' AS etl_timestamp, * EXCLUDE (id)
    FROM invoices WHERE state = 'paid' AND contains(invoice_number, 'INV')
    UNION ALL SELECT id, {sql.RUN_TIME}, * EXCLUDE (id) FROM invoices"""


def erp_mirror_all_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror each ERP model into its own table and return a profile of every column."""
    return mirror_all_models(create_sandbox_run(spark, data_dir)).rows


_CONVERSION_CASES_SQL = " ".join(
    f"WHEN '{kind}' THEN ({template.format('raw')})::VARCHAR"
    for kind, template in _CONVERSIONS.items()
)

ERP_MIRROR_ALL_MODELS_SQL = f"""
    WITH metadata AS (
        SELECT model, arg_min(field_types, record_id) AS field_types FROM erp_records
        WHERE if(json_valid(field_types), json_type(field_types) = 'OBJECT', false) GROUP BY model),
    kinds(field_types, kind, suffix, column_type) AS (VALUES
        (['char', 'text', 'selection', 'reference', 'html'], 'char', '', 'string'),
        (['boolean'], 'boolean', '', 'boolean'), (['integer'], 'integer', '', 'bigint'),
        (['float'], 'float', '', 'decimal(38,9)'), (['date'], 'date', '', 'date'),
        (['datetime'], 'datetime', '', 'timestamp_ntz'), (['many2one'], 'many2one', '', 'bigint'),
        (['many2one'], 'label', '_value', 'string'), (['many2many', 'one2many'], 'one2many', '', 'string')),
    cells AS (
        SELECT model, field || suffix AS column_name, column_type, kind, record_id, doc -> field AS raw
        FROM (SELECT *, unnest(json_keys(field_types)) AS field FROM metadata) m
        JOIN kinds k ON list_contains(k.field_types, m.field_types ->> field)
        LEFT JOIN {sql.ERP_OBJECTS} USING (model))
    SELECT model, column_name, column_type, count(record_id) AS row_count,
           count(record_id) FILTER (cell IS NULL) AS null_count,
           count(record_id) FILTER ((column_type, cell) IN (('bigint', '-999999'), ('string', ''))) AS placeholder_count
    FROM (SELECT *, CASE kind {_CONVERSION_CASES_SQL} END AS cell FROM cells) GROUP BY ALL"""
