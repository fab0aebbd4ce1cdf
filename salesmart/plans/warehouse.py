"""Builders of the four dimensions and the sales fact.

Each builder has a staging step (joins, defaults, derived columns, audit stamps) and a
finishing step (dense surrogate key, declared column order and types). The refresh job
validates the numbered rows before they are cast, so load rules see the values as they came.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..functions.expressions import (calendar_period, date_key, delivery_delay, freight_tax, is_delivered,
                                     month_name, net_amount)
from ..operators.conform import (conform_schema, fill_defaults, rename_columns,
                                 stamp_dimension, stamp_fact)
from ..operators.joins import HEADER_COLUMNS, enrich_products, join_order_lines, lines_in_order
from ..operators.sequence import assign_surrogate_key, number, positions
from ..schemas import (DIM_CLIENT, DIM_EMPLOYE, DIM_PRODUIT, DIM_TRANSPORTEUR, FACT_VENTES,
                       Col, TableSpec)
from ..session import Scratch, partitions_for

FACT_RENAMES = {"ShipVia": "ShipperID", "Quantity": "Quantite", "UnitPrice": "PrixUnitaire",
                "Discount": "Remise", "Freight": "FraisTransport"}
# The fact's natural key within an order, in source column names.
LINE_ORDER = ("ProductID", "Quantity", "UnitPrice", "Discount")
CLIENT_LINES = replace(FACT_VENTES, columns=(*FACT_VENTES.columns, Col("Client", StringType()), Col("Pays", StringType())))


def finish(staged: DataFrame, spec: TableSpec, scratch: Scratch | None = None) -> DataFrame:
    """Number the staged rows by natural key and conform them to the declared schema."""
    return conform_schema(number_staged(staged, spec, scratch), spec)


def number_staged(staged: DataFrame, spec: TableSpec, scratch: Scratch | None = None) -> DataFrame:
    """The staged rows, values as they came, with the dense key of their table."""
    return assign_surrogate_key(staged, spec.surrogate_key, list(spec.natural_key), scratch=scratch)


def number_fact(order_details: DataFrame, order_headers: DataFrame, as_of: datetime, scratch: Scratch | None = None,
                more_columns: tuple[str, ...] = ()) -> DataFrame:
    """The rows of ``stage_fact_ventes`` with their dense key. Lines meet their headers in key order."""
    lines = lines_in_order(order_details, order_headers, LINE_ORDER, partitions_for(order_details), more_columns)
    return stamped_fact(number(positions(lines, scratch), FACT_VENTES.surrogate_key), as_of, more_columns)


def stamped_fact(numbered: DataFrame, as_of: datetime, more_columns: tuple[str, ...] = ()) -> DataFrame:
    """Numbered order lines with their header fields as fact rows; values keep their types."""
    return stamped_lines(fact_columns(numbered), as_of, (FACT_VENTES.surrogate_key, *more_columns))


# ---------------------------------------------------------------- staging
def stage_dim_client(customers: DataFrame, as_of: datetime) -> DataFrame:
    """Customers with Region and Fax defaults and audit columns; all else as stored."""
    return stamp_dimension(fill_defaults(customers, DIM_CLIENT.defaults), as_of,
                           DIM_CLIENT.source_system)


def stage_dim_produit(products: DataFrame, categories: DataFrame, suppliers: DataFrame,
                      as_of: datetime) -> DataFrame:
    """Products flattened with supplier and category names, stock defaults, audit columns."""
    enriched = enrich_products(products, categories, suppliers)
    return stamp_dimension(fill_defaults(enriched, DIM_PRODUIT.defaults), as_of,
                           DIM_PRODUIT.source_system)


def stage_dim_employe(employees: DataFrame, as_of: datetime) -> DataFrame:
    """Employees with a Region default and -1 for no manager. Notes is not carried, and
    the hierarchy is not traversed: a manager id that names no employee is kept."""
    return stamp_dimension(fill_defaults(employees.drop("Notes"), DIM_EMPLOYE.defaults), as_of,
                           DIM_EMPLOYE.source_system)


def stage_dim_transporteur(shippers: DataFrame, as_of: datetime) -> DataFrame:
    """Shippers as stored, with audit columns."""
    return stamp_dimension(shippers, as_of, DIM_TRANSPORTEUR.source_system)


def fact_lines(order_details: DataFrame, order_headers: DataFrame,
               more_columns: tuple[str, ...] = ()) -> DataFrame:
    """Order lines joined to their headers with the five derived fact columns.

    One row per order line whose order exists; exact repeats stay separate rows. The
    order-level Freight and its tax are repeated on every line of the order, so they are
    not additive across lines.
    """
    return fact_columns(join_order_lines(order_details, order_headers, more_columns))


def fact_columns(joined: DataFrame) -> DataFrame:
    """The derived fact columns of order lines that already carry their header fields."""
    derived = joined.withColumns({
        "TempsID": date_key("OrderDate"),
        "MontantVente": net_amount("Quantity", "UnitPrice", "Discount"),
        "TaxeTransport": freight_tax("Freight"),
        "EstLivree": is_delivered("ShippedDate"),
        "DelaiLivraison": delivery_delay("ShippedDate", "RequiredDate"),
    })
    return rename_columns(derived, FACT_RENAMES)


def stage_fact_ventes(order_details: DataFrame, order_headers: DataFrame,
                      as_of: datetime, more_columns: tuple[str, ...] = ()) -> DataFrame:
    """Fact lines with the load stamp, in warehouse column names (no key yet).

    ``more_columns`` names further columns of ``order_headers`` to carry along.
    """
    return stamped_lines(fact_lines(order_details, order_headers, more_columns), as_of, more_columns)


def stamped_lines(lines: DataFrame, as_of: datetime, more_columns: tuple[str, ...] = ()) -> DataFrame:
    """Fact lines with the load stamp, in the order of the warehouse columns."""
    stamped = stamp_fact(lines, as_of, FACT_VENTES.source_system)
    return stamped.select(*[c for c in FACT_VENTES.names if c != FACT_VENTES.surrogate_key], *more_columns)


# ---------------------------------------------------------------- builders
def build_dim_client(customers: DataFrame, as_of: datetime) -> DataFrame:
    return finish(stage_dim_client(customers, as_of), DIM_CLIENT)


def build_dim_produit(products: DataFrame, categories: DataFrame, suppliers: DataFrame,
                      as_of: datetime) -> DataFrame:
    return finish(stage_dim_produit(products, categories, suppliers, as_of), DIM_PRODUIT)


def build_dim_employe(employees: DataFrame, as_of: datetime) -> DataFrame:
    return finish(stage_dim_employe(employees, as_of), DIM_EMPLOYE)


def build_dim_transporteur(shippers: DataFrame, as_of: datetime) -> DataFrame:
    return finish(stage_dim_transporteur(shippers, as_of), DIM_TRANSPORTEUR)


def build_fact_ventes(order_details: DataFrame, order_headers: DataFrame,
                      as_of: datetime) -> DataFrame:
    return conform_schema(number_fact(order_details, order_headers, as_of), FACT_VENTES)


def build_client_lines(order_details: DataFrame, order_headers: DataFrame, clients: DataFrame, as_of: datetime) -> DataFrame:
    """The fact lines of known customer codes with Client and Pays, under the keys they have in the whole fact.

    Customers meet the order headers, one row each, so the lines needn't be shuffled by customer. They travel
    as a list: a code held twice gives two rows of the same key, and an unknown one keeps its key and gives none.
    """
    names = clients.where("CustomerID is not null").groupBy("CustomerID").agg(F.collect_list(
        F.struct(F.col("CompanyName").alias("Client"), F.col("Country").alias("Pays"))).alias("_clients"))
    orders = order_headers.select(*HEADER_COLUMNS).join(names, "CustomerID", "left")
    numbered = number_fact(order_details, orders, as_of, more_columns=("_clients",))
    return conform_schema(numbered.select(*FACT_VENTES.names, F.inline("_clients")), CLIENT_LINES)


def build_dim_temps(order_headers: DataFrame) -> DataFrame:
    """The calendar that the fact's TempsID refers to: every day of all years with orders.

    Its size follows the years covered, not the number of orders. No order date, no rows.
    """
    first, last = F.trunc(F.min("OrderDate"), "year"), F.add_months(F.trunc(F.max("OrderDate"), "year"), 12)
    days = order_headers.agg(first.alias("first"), F.date_sub(last, 1).alias("last")).select(
        F.explode(F.sequence("first", "last")).alias("Jour"))
    year, month = calendar_period("Jour")
    return days.select(date_key("Jour").alias("TempsID"), "Jour", year.alias("Annee"), F.quarter("Jour").cast("int").alias("Trimestre"),
                       month.alias("Mois"), month_name(month).alias("NomMois"), (F.weekday("Jour") + 1).cast("int").alias("JourSemaine"))


# ---------------------------------------------------------------- light dimensions
def client_names(customers: DataFrame) -> DataFrame:
    """The columns of Dim_Client the reports read, without numbering the dimension."""
    # The defaults of Dim_Client touch Region and Fax only, so these columns are as stored.
    return customers.select("CustomerID", "CompanyName", "Country")


def product_attributes(products: DataFrame, categories: DataFrame,
                       suppliers: DataFrame | None = None) -> DataFrame:
    """The columns of Dim_Produit the reports read, without numbering the dimension.

    The supplier lookup is joined only when ``suppliers`` is given: a left join cannot be
    pruned by the optimizer even when none of its columns is used."""
    cats = categories.select("CategoryID", "CategoryName")
    enriched = products.join(F.broadcast(cats), "CategoryID", "left")
    names = ["ProductID", "ProductName", "CategoryName", "SupplierID", "UnitPrice", "Discontinued"]
    if suppliers is not None:
        enriched = enriched.join(
            suppliers.select("SupplierID", F.col("CompanyName").alias("SupplierName")), "SupplierID", "left")
        names.append("SupplierName")
    return fill_defaults(enriched, DIM_PRODUIT.defaults).select(*names)


def stage_all(src: dict[str, DataFrame], as_of: datetime) -> dict[str, DataFrame]:
    """The five staged warehouse tables, keyed by warehouse name."""
    return {
        "Dim_Client": stage_dim_client(src["customers"], as_of),
        "Dim_Produit": stage_dim_produit(src["products"], src["categories"], src["suppliers"], as_of),
        "Dim_Employe": stage_dim_employe(src["employees"], as_of),
        "Dim_Transporteur": stage_dim_transporteur(src["shippers"], as_of),
        "Fact_Ventes": stage_fact_ventes(src["order_details"], src["order_headers"], as_of),
    }

