"""Runnable jobs over a folder of input tables.

Each function takes a SparkSession and the folder holding the input tables
(``<folder>/<table>.parquet``) and returns a DataFrame.  Jobs that store
tables write them to a fresh folder under the session's shared
``spark.checkpoint.dir`` and return what they stored.  Parameters that a
caller normally supplies (a user, a customer, a date) are keyword arguments
with example defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlens.operators import detail, quality, reports, scope, summary, surveys, uploads
from fieldlens.operators.bundle import user_bundle as build_user_bundle
from fieldlens.operators.bundle import user_login as login_answer
from fieldlens.operators.sales import loaded_lines, trimmed_lines
from fieldlens.plans import history, layout, loads, portal, refresh
from fieldlens.plans.csv_import import csv_import as import_csv_lines
from fieldlens.plans.store import Warehouse, new_warehouse_path
from fieldlens.sources.export import json_export, json_lines_export
from fieldlens.sources.survey_feed import invalid_documents, quarantine_report
from fieldlens.sources.survey_feed import survey_feed_ingest as ingest_surveys
from fieldlens.sources.tables import Tables

# Example parameters for the single-user and single-customer jobs.
EXAMPLE_USER = "BM01"
EXAMPLE_CUSTOMER = "K0000001"
EXAMPLE_BRAND = "Tenmar"
EXAMPLE_SEARCH = "light"
EXAMPLE_AS_OF_DATE = "2026-07-01"
EXAMPLE_AS_OF = "2026-07-01 06:00:00"
EXAMPLE_CUTOFF = "2026-01-01 00:00:00"

ALL_INPUTS = ["app_users", "salesmen", "supervisors", "bsms", "customers", "products",
              "sales_feed", "master_extract", "survey_feed", "visit_forms", "upload_cells",
              "access_attempts"]
SALES_INPUTS = ["sales_feed", "master_extract", "customers", "products", "salesmen",
                "supervisors", "bsms", "app_users"]


def _warehouse(spark: SparkSession, job: str) -> Warehouse:
    return Warehouse(spark, new_warehouse_path(spark, job))


# ---------------------------------------------------------------- loads

def sales_feed_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every delivered sales file once; returns the stored sales table."""
    t = Tables(spark, tables_dir)
    wh = _warehouse(spark, "sales_feed_load")
    loads.load_sales_files(t.sales_feed, wh)
    return loads.stored_sales(wh)


def snapshot_replace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the three hierarchy snapshots; returns the stored salesmen table."""
    t = Tables(spark, tables_dir)
    wh = _warehouse(spark, "snapshot_replace")
    loads.replace_snapshots({"salesmen": t.salesmen, "supervisors": t.supervisors,
                             "bsms": t.bsms}, wh)
    return wh.read("salesmen")


def master_bulk_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the wide extract into the master table; returns it."""
    wh = _warehouse(spark, "master_bulk_load")
    loads.load_master(Tables(spark, tables_dir).master_extract, wh)
    return wh.read("master")


def users_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the user list, quarantining rule breakers; returns the users table."""
    wh = _warehouse(spark, "users_load")
    loads.load_users(Tables(spark, tables_dir).app_users, wh)
    return wh.read("users")


def csv_import(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Import delivered CSV files into the stored tables; returns the report per file.

    ``warehouse`` names the folder of the stored tables, by default a new one.
    """
    wh = Warehouse(spark, warehouse or new_warehouse_path(spark, "csv_import"))
    return import_csv_lines(Tables(spark, tables_dir).csv_lines, wh)


def initial_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create and load every table; returns (table_name, row_count) per stored table."""
    t = Tables(spark, tables_dir)
    wh = _warehouse(spark, "initial_load")
    loads.define_tables(wh, reset=True)
    counts = {"users": loads.load_users(t.app_users, wh)}
    counts.update(loads.replace_snapshots({"salesmen": t.salesmen,
                                           "supervisors": t.supervisors, "bsms": t.bsms}, wh))
    counts["master"] = loads.load_master(t.master_extract, wh)
    counts.update(loads.load_dimensions(t.customers, t.products, wh))
    counts["sales"] = loads.load_sales_files(t.sales_feed, wh).stored_rows
    order = ["users", "salesmen", "supervisors", "bsms", "master", "customers", "products",
             "sales"]
    return spark.createDataFrame([(n, int(counts[n])) for n in order],
                                 "table_name string, row_count bigint")


def daily_refresh(spark: SparkSession, tables_dir: str, as_of: str = EXAMPLE_AS_OF) -> DataFrame:
    """Run the daily refresh over every delivered file; returns the check report."""
    t = Tables(spark, tables_dir)
    wh = _warehouse(spark, "daily_refresh")
    return refresh.daily_refresh(t.sales_feed, t.salesmen, t.supervisors, t.bsms,
                                 t.customers, t.products, wh, as_of)


def summary_refresh(spark: SparkSession, tables_dir: str, as_of: str = EXAMPLE_AS_OF) -> DataFrame:
    """Rebuild the stored customer summary from the loaded sales lines."""
    t = Tables(spark, tables_dir)
    wh = _warehouse(spark, "summary_refresh")
    return refresh.summary_refresh(_summary_lines(t.sales_feed), t.customers, t.salesmen,
                                   as_of, wh)


def summary_upsert(spark: SparkSession, tables_dir: str, cutoff: str = EXAMPLE_CUTOFF) -> DataFrame:
    """Build the summary from files received before ``cutoff``, then merge the rest."""
    t = Tables(spark, tables_dir)
    wh = _warehouse(spark, "summary_upsert")
    feed = t.sales_feed
    before = feed.filter(F.col("received_at") < F.lit(cutoff).cast("timestamp"))
    after = feed.filter(F.col("received_at") >= F.lit(cutoff).cast("timestamp"))
    refresh.start_summary(_summary_lines(before), t.customers, t.salesmen, wh)
    return refresh.summary_upsert(_summary_lines(after), t.customers, t.salesmen, wh)


def _summary_lines(feed: DataFrame) -> DataFrame:
    """Trimmed distinct sales lines with every column the summary needs."""
    return trimmed_lines(feed, ["customer_code", "salesman_code", "product_id",
                                "supervisor_code", "route_code", "l3s", "l6s", "act_cy",
                                "act_ly", "ach_cy", "ach_ly"])


def clustered_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store sales and the summary laid out for lookups; returns the layout report."""
    t = Tables(spark, tables_dir)
    wh = _warehouse(spark, "clustered_write")
    return layout.clustered_write(loaded_lines(t.sales_feed),
                                  summary.customer_summary(t.sales_feed, t.customers, t.salesmen),
                                  wh)


# ---------------------------------------------------------------- portal

def publish_portal(spark: SparkSession, tables_dir: str, warehouse: str) -> Warehouse:
    """Store what portal requests are answered from in the folder ``warehouse``."""
    t = Tables(spark, tables_dir)
    wh = Warehouse(spark, warehouse)
    portal.publish(wh, t.app_users, t.salesmen, t.supervisors, t.bsms, t.sales_feed,
                   t.customers, t.products)
    return wh


def request_replay(spark: SparkSession, tables_dir: str,
                   warehouse: str | None = None) -> DataFrame:
    """Answer the log of portal requests from stored tables.

    ``warehouse`` names the folder that ``publish_portal`` filled; without it,
    the tables are published to a new one first.
    """
    wh = (Warehouse(spark, warehouse) if warehouse else
          publish_portal(spark, tables_dir, new_warehouse_path(spark, "portal")))
    return portal.answer_requests(Tables(spark, tables_dir).portal_requests, wh)


# ---------------------------------------------------------------- management figures

def executive_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.executive_report(t.sales_feed, t.customers, t.products)


def team_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.team_performance(t.sales_feed, t.app_users, t.salesmen, t.supervisors, t.bsms)


def migration_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.migration_check(t.master_extract, t.sales_feed)


def decline_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.decline_drivers(t.sales_feed, t.products)


def month_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.month_completeness(Tables(spark, tables_dir).sales_feed)


def visibility_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.visibility_gaps(t.sales_feed, t.app_users, t.salesmen, t.supervisors)


def master_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the wide master, split it into the normalised tables and join them again."""
    wh = _warehouse(spark, "master_normalize")
    loads.load_master(Tables(spark, tables_dir).master_extract, wh)
    history.normalize_master(wh.read("master"), wh)
    return history.history_lines(wh)


# ---------------------------------------------------------------- checks

def dimension_constraint_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quality.dimension_constraint_check(t.customers, t.products)


def table_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quality.table_counts({n: t.scan(n) for n in ALL_INPUTS})


def table_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.table_sizes(spark, tables_dir, SALES_INPUTS)


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quality.quality_report(t.sales_feed, t.customers, t.products)


def data_freshness(spark: SparkSession, tables_dir: str,
                   as_of: str = EXAMPLE_AS_OF_DATE) -> DataFrame:
    return quality.data_freshness(Tables(spark, tables_dir).sales_feed, as_of)


def orphan_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quality.orphan_customers(t.sales_feed, t.customers)


def orphan_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quality.orphan_products(t.sales_feed, t.products)


# ---------------------------------------------------------------- users and scope

def list_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scope.list_users(Tables(spark, tables_dir).app_users)


def user_lookup(spark: SparkSession, tables_dir: str, code: str = EXAMPLE_USER) -> DataFrame:
    return scope.user_lookup(Tables(spark, tables_dir).app_users, code)


def org_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return scope.org_bridge(scope.users(t.app_users), t.salesmen, t.supervisors)


def _scope_lines(t: Tables) -> DataFrame:
    return trimmed_lines(t.sales_feed, ["salesman_code", "supervisor_code"])


def user_scope(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return scope.user_scope(_scope_lines(t), t.app_users, t.salesmen, t.supervisors)


def user_lines(spark: SparkSession, tables_dir: str, user: str = EXAMPLE_USER) -> DataFrame:
    """The sales lines one user may see."""
    t = Tables(spark, tables_dir)
    return scope.user_lines(_scope_lines(t), t.app_users, t.salesmen, t.supervisors, user)


def user_login(spark: SparkSession, tables_dir: str, user: str = EXAMPLE_USER) -> DataFrame:
    """One user's login answer: own row, targets and customer summaries by role."""
    t = Tables(spark, tables_dir)
    return login_answer(t.app_users, t.salesmen, t.supervisors, t.bsms, t.sales_feed,
                        t.customers, user)


def bsm_scope(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return scope.bsm_scope(_scope_lines(t), t.bsms, t.salesmen, t.supervisors)


def bsm_scope_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return scope.bsm_scope_strict(_scope_lines(t), t.bsms, t.salesmen, t.supervisors)


def bsm_team(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return scope.bsm_team(t.salesmen, t.supervisors, t.bsms)


def team_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return scope.team_targets(t.app_users, t.salesmen, t.supervisors, t.bsms)


def summary_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    stored = summary.customer_summary(t.sales_feed, t.customers, t.salesmen)
    return scope.summary_lookup(stored, t.app_users, t.salesmen, t.supervisors)


def access_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return scope.access_audit(t.access_attempts, t.app_users)


def user_bundle(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return build_user_bundle(t.app_users, t.salesmen, t.supervisors, t.bsms, t.sales_feed,
                             t.customers)


# ---------------------------------------------------------------- summaries

def customer_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return summary.customer_summary(t.sales_feed, t.customers, t.salesmen)


def scoped_customer_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return summary.scoped_customer_summary(t.master_extract, t.app_users, t.salesmen,
                                           t.supervisors)


def scope_row_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return summary.scope_row_total(scoped_customer_summary(spark, tables_dir), t.app_users)


def approx_scope_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return summary.approx_scope_customers(t.sales_feed, t.app_users, t.salesmen, t.supervisors)


def sales_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return summary.sales_enrich(t.sales_feed, t.customers, t.salesmen)


def top_customers(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return summary.top_customers(customer_summary(spark, tables_dir), k)


def summary_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.summary_labels(customer_summary(spark, tables_dir))


# ---------------------------------------------------------------- drill-down

def customer_detail(spark: SparkSession, tables_dir: str, user: str = EXAMPLE_USER,
                    customer: str = EXAMPLE_CUSTOMER) -> DataFrame:
    t = Tables(spark, tables_dir)
    return detail.customer_detail(t.sales_feed, t.customers, t.products, t.app_users,
                                  t.salesmen, t.supervisors, user, customer)


def customer_detail_flat(spark: SparkSession, tables_dir: str, user: str = EXAMPLE_USER,
                         customer: str = EXAMPLE_CUSTOMER) -> DataFrame:
    t = Tables(spark, tables_dir)
    return detail.customer_detail_flat_from_extract(t.master_extract, t.app_users, t.salesmen,
                                                    t.supervisors, user, customer)


def detail_search(spark: SparkSession, tables_dir: str, user: str = EXAMPLE_USER,
                  customer: str = EXAMPLE_CUSTOMER, brand: str = EXAMPLE_BRAND,
                  date: str = "", text: str = EXAMPLE_SEARCH) -> DataFrame:
    rows = customer_detail(spark, tables_dir, user, customer)
    return detail.detail_search(rows, brand, date, text).select("pos", "file_name", "line_no")


def detail_totals(spark: SparkSession, tables_dir: str, user: str = EXAMPLE_USER,
                  customer: str = EXAMPLE_CUSTOMER, brand: str = EXAMPLE_BRAND,
                  date: str = "", text: str = EXAMPLE_SEARCH) -> DataFrame:
    rows = customer_detail(spark, tables_dir, user, customer)
    return detail.detail_totals(detail.detail_search(rows, brand, date, text))


def detail_sort(spark: SparkSession, tables_dir: str, user: str = EXAMPLE_USER,
                customer: str = EXAMPLE_CUSTOMER, brand: str = EXAMPLE_BRAND,
                date: str = "", text: str = EXAMPLE_SEARCH, field: str = "act_cy",
                desc: bool = True) -> DataFrame:
    rows = customer_detail(spark, tables_dir, user, customer)
    filtered = detail.detail_search(rows, brand, date, text)
    return detail.detail_sort(filtered, field, desc).select("sort_pos", "file_name", "line_no")


def detail_bundle(spark: SparkSession, tables_dir: str, user: str = EXAMPLE_USER,
                  customer: str = EXAMPLE_CUSTOMER) -> DataFrame:
    """The drill-down packed for export in pages of consecutive positions, with the total."""
    return detail.detail_bundle(customer_detail(spark, tables_dir, user, customer))


def customer_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return detail.customer_kpis(t.sales_feed, t.products)


def detail_facets(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return detail.detail_facets(t.sales_feed, t.products)


# ---------------------------------------------------------------- surveys

def _surveys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean survey rows derived from the fetched documents."""
    return ingest_surveys(Tables(spark, tables_dir).survey_feed)


def survey_feed_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest survey documents: invalid bodies quarantined, clean rows stored."""
    docs = Tables(spark, tables_dir).survey_feed
    wh = _warehouse(spark, "survey_feed_ingest")
    wh.replace("survey_quarantine", invalid_documents(docs))
    wh.replace("surveys", ingest_surveys(docs))
    return wh.read("surveys")


def survey_quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survey documents that are not valid JSON, with the reason, per fetch day."""
    return quarantine_report(Tables(spark, tables_dir).survey_feed)


def survey_date_time_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return surveys.survey_date_time_normalize(_surveys(spark, tables_dir))


def survey_history(spark: SparkSession, tables_dir: str,
                   customer: str = EXAMPLE_CUSTOMER) -> DataFrame:
    return surveys.survey_history(_surveys(spark, tables_dir), customer)


def survey_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return surveys.survey_counts(_surveys(spark, tables_dir),
                                 Tables(spark, tables_dir).customers)


def survey_photo_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return surveys.survey_photo_list(_surveys(spark, tables_dir))


def survey_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return surveys.survey_validate(Tables(spark, tables_dir).visit_forms)


def survey_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outbound records of valid forms, also written as JSON lines."""
    out = surveys.survey_payloads(Tables(spark, tables_dir).visit_forms)
    wh = _warehouse(spark, "survey_payloads")
    json_lines_export(out, "payload", wh.path("payloads"))
    return out


# ---------------------------------------------------------------- uploads

def grid_to_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return uploads.grid_to_records(Tables(spark, tables_dir).upload_cells)


def required_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return uploads.required_columns(Tables(spark, tables_dir).upload_cells)


def upload_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted upload rows; rejected files are reported and accepted rows exported."""
    grid = Tables(spark, tables_dir).upload_cells
    wh = _warehouse(spark, "upload_import")
    wh.replace("upload_rows", uploads.upload_rows(grid))
    stored = wh.read("upload_rows")
    wh.replace("rejected_uploads", stored.filter(F.col("reason").isNotNull())
               .select("file_name", "reason"))
    accepted = (stored.filter(F.col("reason").isNull())
                .select("file_name", F.col("row_no").cast("int"), "customer_code",
                        "customer_name", "sales"))
    json_export(accepted, wh.path("accepted_customers"))
    return accepted


def upload_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return uploads.upload_stats(uploads.upload_import(Tables(spark, tables_dir).upload_cells))
