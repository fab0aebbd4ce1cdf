"""One entry point per published query.

Each function takes a SparkSession and the folder holding the source tables
(``customers``, ``categories``, ``suppliers``, ``products``, ``employees``, ``shippers``,
``order_headers`` and ``order_details``, as Parquet) and returns a lazy DataFrame. Jobs
that must write (the refresh and everything that reads the loaded warehouse) write into
a fresh folder under the session's checkpoint folder.

The published jobs use one fixed load time, ``LOAD_AS_OF``, so that reruns give identical
results; a scheduler running the refresh passes its own run time to the plan functions.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from .operators import hierarchy as H
from .operators import summary as S
from .operators.joins import HEADER_COLUMNS, join_clients, join_products
from .plans import analytics as A
from .plans import charges as C
from .plans import models as M
from .plans import quality as Q
from .plans import refresh as R
from .plans import stock as K
from .plans import warehouse as W
from .plans.accounts import link_accounts
from .plans.quarantine import load_with_quarantine, read_quarantine
from .plans.recommendations import recommend_products
from .plans.reorder import reorder_probability as reorder_chances
from .plans.report import STAR_COLUMNS, deliver_report, sales_report_from_store
from .session import broadcast_if_small, partitions_for, scratch_path
from .sources.store import read_source, read_sources, read_warehouse, write_dimension
from .sources.versions import VersionedStore
from .streaming import fact_stream as ST

LOAD_AS_OF = datetime(2024, 6, 15, 12, 0, 0)
AS_OF_DAY = date(2024, 6, 15)


# ---------------------------------------------------------------- shared inputs
def sources(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return read_sources(spark, source_dir)


def fact(src: dict[str, DataFrame]) -> DataFrame:
    """Fact lines without the surrogate key (all the analyses need)."""
    return W.stage_fact_ventes(src["order_details"], src["order_headers"], LOAD_AS_OF)


def customer_lines(src: dict[str, DataFrame], client_columns=()) -> DataFrame:
    """Fact lines of known customer codes, with the customer's name and country.

    Customers are joined to the orders, one row each, so the lines are shuffled only once, by order.
    """
    clients = (W.stage_dim_client(src["customers"], LOAD_AS_OF) if client_columns
               else W.client_names(src["customers"]))
    orders = join_clients(src["order_headers"].select(*HEADER_COLUMNS), clients, client_columns)
    return W.stage_fact_ventes(src["order_details"], orders, LOAD_AS_OF, ("Client", "Pays", *client_columns))


def star(src: dict[str, DataFrame], product_columns=(), client_columns=()) -> DataFrame:
    """Star lines: fact lines matched to a known customer code and product."""
    suppliers = src["suppliers"] if "SupplierName" in product_columns else None
    return join_products(customer_lines(src, client_columns),
                         W.product_attributes(src["products"], src["categories"], suppliers), product_columns)


def star_by_order(src: dict[str, DataFrame]) -> DataFrame:
    """Star lines that lie together by order, for summaries that count the distinct orders of a group.

    Product names are joined to the order lines before these meet their orders, so distinct orders
    are found without another shuffle of the lines.
    """
    details = join_products(src["order_details"], _products(src))
    orders = join_clients(src["order_headers"].select(*HEADER_COLUMNS), W.client_names(src["customers"]))
    return W.stamped_lines(W.fact_lines(details, orders, ("Client", "Pays")), LOAD_AS_OF, ("Client", "Pays", "Produit", "Categorie"))


def load_summary(src):
    return S.monthly_sales_summary(star_by_order(src), "load")


def _revenue_lines(spark, source_dir):
    """Star lines with the summary's column names: breakdowns that only add up revenue sum the
    lines by their final key instead of grouping by all seven summary columns first."""
    lines = S.with_period(star(sources(spark, source_dir)), "order")
    return lines.withColumnRenamed("MontantVente", S.REVENUE)


def order_summary(src):
    return S.monthly_sales_summary(star_by_order(src), "order")


def _first_summary_rows(src, period, n):
    """The first n rows of the summary by load or order period."""
    clients = S.number_names(W.client_names(src["customers"]), ("CompanyName", "Country"), "_client")
    products = S.number_names(_products(src), ("ProductName", "CategoryName"), "_produit")
    partitions = partitions_for(src["order_details"])
    details = join_products(src["order_details"], broadcast_if_small(products), ("_produit",))
    orders = join_clients(src["order_headers"].select(*HEADER_COLUMNS), clients, ("_client",))
    lines = W.fact_lines(details.repartition(partitions, "OrderID"), orders, ("_client",))
    star = W.stamped_lines(lines, LOAD_AS_OF, ("_client", "_produit"))
    return S.leading_summary_rows(star, clients, products, period, n, partitions)


# ---------------------------------------------------------------- warehouse loads
def _load(spark, source_dir, name):
    """Load one warehouse table into a fresh store and return it as stored."""
    return R.load_table(spark, source_dir, scratch_path(spark, "warehouse"), name, LOAD_AS_OF)


def load_dim_client(spark, source_dir):
    return _load(spark, source_dir, "Dim_Client")


def load_dim_produit(spark, source_dir):
    return _load(spark, source_dir, "Dim_Produit")


def load_dim_employe(spark, source_dir):
    return _load(spark, source_dir, "Dim_Employe")


def load_dim_transporteur(spark, source_dir):
    return _load(spark, source_dir, "Dim_Transporteur")


def load_fact_ventes(spark, source_dir):
    return _load(spark, source_dir, "Fact_Ventes")


def validate_sources(spark, source_dir):
    return R.validate_sources(sources(spark, source_dir), LOAD_AS_OF)


def refresh_warehouse(spark, source_dir):
    return R.refresh_warehouse(spark, source_dir, scratch_path(spark, "warehouse"), LOAD_AS_OF)


def _refreshed_store(spark, source_dir) -> str:
    target = scratch_path(spark, "warehouse")
    R.refresh_warehouse(spark, source_dir, target, LOAD_AS_OF)
    return target


def warehouse_readiness(spark, source_dir):
    """Refresh a fresh store, then audit it; a rejected refresh leaves it empty, and the
    audit then lists the required tables as missing."""
    target = scratch_path(spark, "warehouse")
    try:
        R.refresh_warehouse(spark, source_dir, target, LOAD_AS_OF)
    except R.LoadRejected:
        pass
    return R.warehouse_readiness(spark, target)


def sales_report(spark, source_dir):
    """Refresh a fresh store, write every report table beside it and return the headline."""
    store = _refreshed_store(spark, source_dir)
    return deliver_report(sales_report_from_store(spark, store), f"{store}/report")


def quarantine_order_lines(spark, source_dir):
    """Load the fact from the good lines and return the bad ones as stored in the quarantine."""
    src, store = sources(spark, source_dir), VersionedStore(spark, scratch_path(spark, "warehouse"))
    version = load_with_quarantine(src["order_details"], src["order_headers"], store, LOAD_AS_OF)
    return read_quarantine(store, version)


def load_dim_temps(spark, source_dir):
    """Write the calendar dimension, replacing the previous one, and return it as stored."""
    target = scratch_path(spark, "warehouse")
    write_dimension(W.build_dim_temps(sources(spark, source_dir)["order_headers"]), target, "Dim_Temps")
    return read_warehouse(spark, target, "Dim_Temps")


def profile_sources(spark, source_dir):
    return Q.profile_sources(sources(spark, source_dir))


# ---------------------------------------------------------------- star and summaries
def sales_star_lines(spark, source_dir):
    src = sources(spark, source_dir)
    lines = W.build_client_lines(src["order_details"], src["order_headers"], W.client_names(src["customers"]), LOAD_AS_OF)
    # Names of up to two million products fit every executor, which saves a shuffle of the lines.
    return join_products(lines, broadcast_if_small(_products(src))).select(*STAR_COLUMNS)


def monthly_sales_summary(spark, source_dir):
    return load_summary(sources(spark, source_dir))


def order_month_sales_summary(spark, source_dir):
    return order_summary(sources(spark, source_dir))


def overall_sales_summary(spark, source_dir):
    return S.overall_sales_summary(star_by_order(sources(spark, source_dir)))


def summary_profile(spark, source_dir):
    return S.summary_profile(load_summary(sources(spark, source_dir)))


def sales_kpis(spark, source_dir):
    return S.sales_kpis(S.summary_by_order(star_by_order(sources(spark, source_dir))))


def revenue_by_year(spark, source_dir):
    return S.revenue_by_year(_revenue_lines(spark, source_dir))


def revenue_by_customer(spark, source_dir):
    return S.revenue_by_customer(_revenue_lines(spark, source_dir))


def revenue_by_category(spark, source_dir):
    return S.revenue_by_category(_revenue_lines(spark, source_dir))


def revenue_by_geography(spark, source_dir):
    return S.revenue_by_geography(_revenue_lines(spark, source_dir))


def top_customers(spark, source_dir):
    return S.top_customers(_revenue_lines(spark, source_dir), 10)


def best_customer(spark, source_dir):
    return S.best_customer(_revenue_lines(spark, source_dir))


def best_country(spark, source_dir):
    return S.best_country(_revenue_lines(spark, source_dir))


def preview_summary(spark, source_dir):
    return S.preview_summary(_first_summary_rows(sources(spark, source_dir), "load", 10), 10, 6)


def latest_summary_rows(spark, source_dir):
    return S.latest_summary_rows(_first_summary_rows(sources(spark, source_dir), "order", 1000), 1000)


def real_average_basket(spark, source_dir):
    by_order = S.summary_by_order(star_by_order(sources(spark, source_dir)))
    return S.real_average_basket(by_order.withColumnRenamed(S.REVENUE, "MontantVente"), S.sales_kpis(by_order))


# ---------------------------------------------------------------- orders and delivery
def _orders(src):
    return A.order_totals(src["order_details"], src["order_headers"])


def order_totals(spark, source_dir):
    return _orders(sources(spark, source_dir))


def freight_tax_by_shipper(spark, source_dir):
    src = sources(spark, source_dir)
    return A.freight_tax_by_shipper(_orders(src), src["shippers"])


def delivery_performance_by_shipper(spark, source_dir):
    src = sources(spark, source_dir)
    return A.delivery_performance_by_shipper(_orders(src), src["shippers"])


def delivery_delay_distribution(spark, source_dir):
    return A.delivery_delay_distribution(_orders(sources(spark, source_dir)))


def late_orders_by_month(spark, source_dir):
    return A.late_orders_by_month(_orders(sources(spark, source_dir)))


def country_delivery_delay(spark, source_dir):
    src = sources(spark, source_dir)
    return A.country_delivery_delay(_orders(src), W.client_names(src["customers"]))


def order_size_distribution(spark, source_dir):
    return A.order_size_distribution(_orders(sources(spark, source_dir)))


def approx_order_value_quantiles(spark, source_dir):
    return A.approx_order_value_quantiles(_orders(sources(spark, source_dir)))


def fulfilment_lead_time(spark, source_dir):
    src = sources(spark, source_dir)
    return A.fulfilment_lead_time(src["order_headers"], src["shippers"])


# ---------------------------------------------------------------- customers
def link_customer_accounts(spark, source_dir):
    return link_accounts(sources(spark, source_dir)["customers"])


def product_recommendations(spark, source_dir):
    src = sources(spark, source_dir)
    return recommend_products(star(src), src["customers"], src["products"], 5)


def repeat_purchase_interval(spark, source_dir):
    return A.repeat_purchase_interval(star(sources(spark, source_dir)))


def customer_lifetime(spark, source_dir):
    return A.customer_lifetime(star(sources(spark, source_dir)))


def dormant_customers(spark, source_dir):
    return A.dormant_customers(star(sources(spark, source_dir)), AS_OF_DAY, 180)


def monthly_new_customers(spark, source_dir):
    return A.monthly_new_customers(star(sources(spark, source_dir)))


def customer_cohort_retention(spark, source_dir):
    return A.customer_cohort_retention(star(sources(spark, source_dir)))


def customer_rfm(spark, source_dir):
    return A.customer_rfm(star(sources(spark, source_dir)), AS_OF_DAY)


def customer_pareto(spark, source_dir):
    return A.customer_pareto(star(sources(spark, source_dir)))


def customers_without_orders(spark, source_dir):
    src = sources(spark, source_dir)
    return A.customers_without_orders(W.client_names(src["customers"]), fact(src))


def top_customers_per_country(spark, source_dir):
    return A.top_customers_per_country(star(sources(spark, source_dir)), 3)


def approx_distinct_customers_by_month(spark, source_dir):
    return A.approx_distinct_customers_by_month(star(sources(spark, source_dir)))


def revenue_by_region(spark, source_dir):
    return A.revenue_by_region(star(sources(spark, source_dir), client_columns=("Region",)))


def employee_delivery_performance(spark, source_dir):
    src = sources(spark, source_dir)
    return A.employee_delivery_performance(_orders(src), src["employees"])


# ---------------------------------------------------------------- products
def _products(src):
    return W.product_attributes(src["products"], src["categories"])


def products_never_sold(spark, source_dir):
    src = sources(spark, source_dir)
    return A.products_never_sold(src["products"], fact(src))


def reorder_alerts(spark, source_dir):
    src = sources(spark, source_dir)
    dim = W.stage_dim_produit(src["products"], src["categories"], src["suppliers"], LOAD_AS_OF)
    return A.reorder_alerts(dim)


def product_abc_classes(spark, source_dir):
    src = sources(spark, source_dir)
    return A.product_abc_classes(customer_lines(src), _products(src))


def top_products_per_category(spark, source_dir):
    src = sources(spark, source_dir)
    return A.top_products_per_category(customer_lines(src), _products(src), 5)


def supplier_revenue(spark, source_dir):
    return A.supplier_revenue(star(sources(spark, source_dir), product_columns=("SupplierID", "SupplierName")))


def discount_impact(spark, source_dir):
    return A.discount_impact(star(sources(spark, source_dir)))


def list_price_drift(spark, source_dir):
    src = sources(spark, source_dir)
    return A.list_price_drift(fact(src), _products(src))


def discontinued_product_sales(spark, source_dir):
    return A.discontinued_product_sales(star(sources(spark, source_dir), product_columns=("Discontinued",)))


def category_price_index(spark, source_dir):
    return A.category_price_index(star(sources(spark, source_dir), product_columns=("UnitPrice",)))


def approx_heavy_products(spark, source_dir):
    return A.approx_heavy_products(fact(sources(spark, source_dir)), 0.01)


def product_pairs(spark, source_dir):
    src = sources(spark, source_dir)
    details = src["order_details"].repartition(partitions_for(src["order_details"]), "OrderID")
    return A.product_pairs(fact(src | {"order_details": details}), 0.001)


def freight_by_product(spark, source_dir):
    return C.freight_by_product(fact(sources(spark, source_dir)))


def stock_cover(spark, source_dir):
    src = sources(spark, source_dir)
    return K.stock_cover(src["products"], fact(src), AS_OF_DAY, 90)


def allocate_stock(spark, source_dir):
    src = sources(spark, source_dir)
    return K.allocate_stock(src["products"], src["order_details"], src["order_headers"])


def audit_charged_prices(spark, source_dir):
    return C.audit_charged_prices(fact(sources(spark, source_dir)), read_source(spark, source_dir, "product_prices"))


def convert_sales_to_euro(spark, source_dir):
    return C.convert_to_euro(fact(sources(spark, source_dir)), read_source(spark, source_dir, "order_currencies"),
                             read_source(spark, source_dir, "exchange_rates"))


# ---------------------------------------------------------------- time and geography
def revenue_change_drivers(spark, source_dir):
    return A.revenue_change_drivers(star(sources(spark, source_dir)))


def revenue_by_country_year(spark, source_dir):
    return A.revenue_by_country_year(star(sources(spark, source_dir)))


def revenue_by_category_year(spark, source_dir):
    return A.revenue_by_category_year(star(sources(spark, source_dir)))


def weekday_revenue(spark, source_dir):
    return A.weekday_revenue(star(sources(spark, source_dir)))


def monthly_revenue_trend(spark, source_dir):
    return A.monthly_revenue_trend(star(sources(spark, source_dir)))


def yearly_revenue_growth(spark, source_dir):
    return A.yearly_revenue_growth(star(sources(spark, source_dir)))


def revenue_cube(spark, source_dir):
    return A.revenue_cube(star(sources(spark, source_dir)))


# ---------------------------------------------------------------- employees
def employee_hierarchy(spark, source_dir):
    return H.resolve_hierarchy(sources(spark, source_dir)["employees"])


def employee_sales_leaderboard(spark, source_dir):
    src = sources(spark, source_dir)
    return A.employee_sales_leaderboard(fact(src), src["employees"])


def manager_team_revenue(spark, source_dir):
    src = sources(spark, source_dir)
    return A.manager_team_revenue(H.team_membership(src["employees"]), src["employees"], fact(src))


# ---------------------------------------------------------------- data quality
def orphan_order_lines(spark, source_dir):
    src = sources(spark, source_dir)
    return Q.orphan_order_lines(src["order_details"], src["order_headers"])


def duplicate_order_lines(spark, source_dir):
    return Q.duplicate_order_lines(sources(spark, source_dir)["order_details"])


def impossible_ship_dates(spark, source_dir):
    return Q.impossible_ship_dates(sources(spark, source_dir)["order_headers"])


def namesake_customers(spark, source_dir):
    return Q.namesake_customers(sources(spark, source_dir)["customers"])


def unmatched_fact_lines(spark, source_dir):
    src = sources(spark, source_dir)
    keyed = W.build_fact_ventes(src["order_details"], src["order_headers"], LOAD_AS_OF)
    return Q.unmatched_fact_lines(keyed, W.client_names(src["customers"]), _products(src))


def referential_integrity_report(spark, source_dir):
    return Q.referential_integrity_report(sources(spark, source_dir))


# ---------------------------------------------------------------- streaming
def _stream_fact(spark, source_dir) -> str:
    """Run the incremental fact load over the sources until they are consumed."""
    root = scratch_path(spark, "stream")
    query = ST.start_fact_stream(spark, source_dir, f"{root}/fact", f"{root}/checkpoints/fact")
    query.awaitTermination()
    return root


def stream_fact_ventes(spark, source_dir):
    root = _stream_fact(spark, source_dir)
    return ST.read_stream_fact(spark, f"{root}/fact")


def streaming_daily_revenue(spark, source_dir):
    root = _stream_fact(spark, source_dir)
    ST.start_daily_revenue(spark, f"{root}/fact", f"{root}/daily",
                           f"{root}/checkpoints/daily").awaitTermination()
    return ST.read_daily_revenue(spark, f"{root}/daily")


def customer_revenue_upsert(spark, source_dir):
    root = _stream_fact(spark, source_dir)
    ST.start_customer_upsert(spark, f"{root}/fact", f"{root}/customers",
                             f"{root}/checkpoints/customers").awaitTermination()
    return ST.read_customer_totals(spark, f"{root}/customers")


# ---------------------------------------------------------------- models
def customer_segments(spark, source_dir):
    return M.customer_segments(star(sources(spark, source_dir)), AS_OF_DAY, k=4)


def reorder_probability(spark, source_dir):
    return reorder_chances(star(sources(spark, source_dir)), date(2024, 3, 15), 90)


def late_delivery_model(spark, source_dir):
    src = sources(spark, source_dir)
    return M.late_delivery_model(src["order_details"], src["order_headers"], src["customers"])


def monthly_revenue_forecast(spark, source_dir):
    return M.monthly_revenue_forecast(star(sources(spark, source_dir)), horizon=3)
