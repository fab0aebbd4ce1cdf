"""Declared schemas of the source tables and of the warehouse tables.

Source tables are read with these schemas rather than inferred ones. Warehouse tables
carry, per column, the declared string width, whether the column is required and, for
small integers, the range the load accepts; the load validation reads those rules from
here.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(19, 4)
SMALLINT_RANGE = (-32768, 32767)


@dataclass(frozen=True)
class Col:
    name: str
    dtype: T.DataType
    width: int | None = None
    required: bool = False

    @property
    def ranged(self) -> bool:
        return isinstance(self.dtype, T.ShortType)


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Col, ...]
    surrogate_key: str | None = None
    natural_key: tuple[str, ...] = ()
    source_system: str | None = None
    defaults: dict = field(default_factory=dict)

    @property
    def schema(self) -> T.StructType:
        return T.StructType([
            T.StructField(c.name, c.dtype, True, {"width": c.width} if c.width else {})
            for c in self.columns
        ])

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]


def _s(name, width=None, required=False):
    return Col(name, T.StringType(), width, required)


def _l(name, required=False):
    return Col(name, T.LongType(), None, required)


def _source(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


S, L, I, H, D, B, DT, TS = (T.StringType(), T.LongType(), T.IntegerType(), T.ShortType(),
                            T.DoubleType(), T.BooleanType(), T.DateType(), T.TimestampNTZType())

# ---------------------------------------------------------------- source tables
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "customers": _source(("CustomerID", S), ("CompanyName", S), ("ContactName", S),
                         ("ContactTitle", S), ("Address", S), ("City", S), ("Region", S),
                         ("PostalCode", S), ("Country", S), ("Phone", S), ("Fax", S)),
    "categories": _source(("CategoryID", L), ("CategoryName", S), ("Description", S)),
    "suppliers": _source(("SupplierID", L), ("CompanyName", S), ("ContactName", S),
                         ("City", S), ("Country", S)),
    # Stock counts and quantities are read wide and checked before they become smallints.
    "products": _source(("ProductID", L), ("ProductName", S), ("SupplierID", L),
                        ("CategoryID", L), ("QuantityPerUnit", S), ("UnitPrice", MONEY),
                        ("UnitsInStock", L), ("UnitsOnOrder", L), ("ReorderLevel", L),
                        ("Discontinued", B)),
    "employees": _source(("EmployeeID", L), ("LastName", S), ("FirstName", S), ("Title", S),
                         ("TitleOfCourtesy", S), ("BirthDate", DT), ("HireDate", DT),
                         ("Address", S), ("City", S), ("Region", S), ("PostalCode", S),
                         ("Country", S), ("HomePhone", S), ("Extension", S),
                         ("ReportsTo", L), ("Notes", S)),
    "shippers": _source(("ShipperID", L), ("CompanyName", S), ("Phone", S)),
    "order_headers": _source(("OrderID", L), ("CustomerID", S), ("EmployeeID", L),
                             ("OrderDate", TS), ("RequiredDate", TS), ("ShippedDate", TS),
                             ("ShipVia", L), ("Freight", MONEY)),
    "order_details": _source(("OrderID", L), ("ProductID", L), ("UnitPrice", MONEY),
                             ("Quantity", L), ("Discount", D)),
}
SOURCE_TABLES = tuple(SOURCE_SCHEMAS)

# Tables that only some analyses read.
EXTRA_SCHEMAS: dict[str, T.StructType] = {
    "order_currencies": _source(("OrderID", L), ("Currency", S)),
    "exchange_rates": _source(("Currency", S), ("RateDate", DT), ("EuroRate", T.DecimalType(19, 6))),
    "product_prices": _source(("ProductID", L), ("ValidFrom", DT), ("UnitPrice", MONEY)),
}

# ---------------------------------------------------------------- warehouse tables
AUDIT = (Col("DateDebut", DT), Col("Actif", B), _s("SourceSystem", 50))

# Default texts the load writes in place of NULLs, as the warehouse has always shown them.
REGION_UNKNOWN = "Non spécifié"
FAX_UNKNOWN = "Non disponible"
SUPPLIER_UNKNOWN = "Fournisseur inconnu"
CATEGORY_UNKNOWN = "Catégorie non définie"
NO_MANAGER = -1

# Source-system labels stamped on each table.
SOURCE_SYSTEM_CLIENT = "Python_ETL"
SOURCE_SYSTEM_DEFAULT = "Python_ETL_v1.0"

DIM_CLIENT = TableSpec(
    "Dim_Client",
    (_l("ClientID"), _s("CustomerID", 5), _s("CompanyName", 40), _s("ContactName", 30),
     _s("ContactTitle", 30), _s("Address", 60), _s("City", 15), _s("Region", 15),
     _s("PostalCode", 10), _s("Country", 15), _s("Phone", 24), _s("Fax", 24)) + AUDIT,
    surrogate_key="ClientID", natural_key=("CustomerID",),
    source_system=SOURCE_SYSTEM_CLIENT,
    defaults={"Region": REGION_UNKNOWN, "Fax": FAX_UNKNOWN},
)

DIM_PRODUIT = TableSpec(
    "Dim_Produit",
    (_l("ProduitID"), _l("ProductID", required=True), _s("ProductName", 40), _l("SupplierID"),
     _s("SupplierName", 40), _l("CategoryID"), _s("CategoryName", 21),
     _s("QuantityPerUnit", 20), Col("UnitPrice", MONEY, required=True),
     Col("UnitsInStock", H), Col("UnitsOnOrder", H), Col("ReorderLevel", H),
     Col("Discontinued", B)) + AUDIT,
    surrogate_key="ProduitID", natural_key=("ProductID",),
    source_system=SOURCE_SYSTEM_DEFAULT,
    defaults={"SupplierName": SUPPLIER_UNKNOWN, "CategoryName": CATEGORY_UNKNOWN,
              "UnitsInStock": 0, "UnitsOnOrder": 0, "ReorderLevel": 0, "Discontinued": False},
)

DIM_EMPLOYE = TableSpec(
    "Dim_Employe",
    (_l("EmployeID"), _l("EmployeeID", required=True), _s("LastName", 20), _s("FirstName", 10),
     _s("Title", 30), _s("TitleOfCourtesy", 25), Col("BirthDate", DT), Col("HireDate", DT),
     _s("Address", 60), _s("City", 15), _s("Region", 15), _s("PostalCode", 10),
     _s("Country", 15), _s("HomePhone", 24), _s("Extension", 4), _l("ReportsTo")) + AUDIT,
    surrogate_key="EmployeID", natural_key=("EmployeeID",),
    source_system=SOURCE_SYSTEM_DEFAULT,
    defaults={"Region": REGION_UNKNOWN, "ReportsTo": NO_MANAGER},
)

DIM_TRANSPORTEUR = TableSpec(
    "Dim_Transporteur",
    (_l("TransporteurID"), _l("ShipperID", required=True), _s("CompanyName", 40),
     _s("Phone", 24)) + AUDIT,
    surrogate_key="TransporteurID", natural_key=("ShipperID",),
    source_system=SOURCE_SYSTEM_DEFAULT,
)

FACT_VENTES = TableSpec(
    "Fact_Ventes",
    (_l("VenteID"), _s("CustomerID", 5), _l("ProductID", required=True),
     Col("TempsID", I, required=True), _l("EmployeeID", required=True),
     _l("ShipperID", required=True), Col("Quantite", H, required=True),
     Col("PrixUnitaire", MONEY, required=True), Col("Remise", D, required=True),
     Col("MontantVente", MONEY), Col("FraisTransport", MONEY, required=True),
     Col("TaxeTransport", MONEY), Col("EstLivree", B), Col("DelaiLivraison", I),
     _l("OrderID", required=True), Col("DateChargement", TS), _s("SourceSystem", 50)),
    surrogate_key="VenteID",
    natural_key=("OrderID", "ProductID", "Quantite", "PrixUnitaire", "Remise"),
    source_system=SOURCE_SYSTEM_DEFAULT,
)

WAREHOUSE_SPECS = {s.name: s for s in (DIM_CLIENT, DIM_PRODUIT, DIM_EMPLOYE,
                                       DIM_TRANSPORTEUR, FACT_VENTES)}
WAREHOUSE_TABLES = tuple(WAREHOUSE_SPECS)
REPORT_REQUIRED_TABLES = ("Dim_Client", "Dim_Produit", "Fact_Ventes")

# Helper column the fact is partitioned by on disk; dropped again when read back.
FACT_PARTITION_COLUMN = "order_year"

# ---------------------------------------------------------------- report summary
SUMMARY_GROUPS = ("Annee", "Mois", "NomMois", "Client", "Pays", "Produit", "Categorie")
OVERALL_GROUPS = ("Client", "Pays", "Produit", "Categorie")
SUMMARY_MEASURES = ("ChiffreAffaires", "QuantiteVendue", "NombreCommandes")
