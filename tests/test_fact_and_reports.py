"""The fact derivations and the report tables on the hand-built edge data."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from edge_data import edge_sources
from salesmart.operators import summary as S
from salesmart.operators.joins import join_sales_star
from salesmart.plans import warehouse as W

AS_OF = datetime(2024, 6, 15, 12, 0, 0)


@pytest.fixture(scope="module")
def src(spark):
    return edge_sources(spark)


@pytest.fixture(scope="module")
def fact(src):
    return W.build_fact_ventes(src["order_details"], src["order_headers"], AS_OF)


@pytest.fixture(scope="module")
def star(src, fact):
    dim_client = W.build_dim_client(src["customers"], AS_OF)
    dim_produit = W.build_dim_produit(src["products"], src["categories"], src["suppliers"], AS_OF)
    return join_sales_star(fact, dim_client, dim_produit)


def test_fact_values(fact):
    rows = {(r.OrderID, r.ProductID): r for r in fact.collect()}
    assert set(rows) == {(1, 1), (1, 2), (2, 1), (3, 2), (4, 1), (5, 1)}, "order 99 has no header"
    expected = {
        (1, 1): (20230105, "50.0000", "0.0000", True, -10),
        (1, 2): (20230105, "30.0000", "0.0000", True, -10),
        (2, 1): (20231231, "90.0000", "50.0000", True, 3),
        (3, 2): (20240229, "0.5001", "75.0000", False, 0),
        (4, 1): (20240301, "10.0000", "0.0000", True, -1),
        (5, 1): (20240302, "10.0000", "0.0000", True, 0),
    }
    for key, (temps, amount, tax, delivered, delay) in expected.items():
        r = rows[key]
        assert (r.TempsID, r.MontantVente, r.TaxeTransport, r.EstLivree, r.DelaiLivraison) == \
            (temps, Decimal(amount), Decimal(tax), delivered, delay), key
    assert sorted(r.VenteID for r in rows.values()) == [1, 2, 3, 4, 5, 6]
    assert rows[(1, 1)].VenteID == 1 and rows[(5, 1)].VenteID == 6
    assert {r.DateChargement for r in rows.values()} == {AS_OF}
    assert {r.SourceSystem for r in rows.values()} == {"Python_ETL_v1.0"}


def test_fact_schema_matches_declaration(fact):
    from salesmart.schemas import FACT_VENTES
    assert [(f.name, f.dataType) for f in fact.schema.fields] == \
        [(c.name, c.dtype) for c in FACT_VENTES.columns]


def test_dimension_defaults(src):
    client = {r.CustomerID: r for r in W.build_dim_client(src["customers"], AS_OF).collect()}
    assert client["A"].Region == "Non spécifié" and client["A"].Fax == "Non disponible"
    assert client["B"].Region == "MA" and client["C"].Country is None
    assert [client[k].ClientID for k in "ABC"] == [1, 2, 3]
    assert client["A"].SourceSystem == "Python_ETL" and client["A"].Actif is True
    produit = {r.ProductID: r for r in
               W.build_dim_produit(src["products"], src["categories"], src["suppliers"], AS_OF).collect()}
    jam = produit[2]
    assert jam.CategoryName == "Catégorie non définie" and jam.SupplierName == "Fournisseur inconnu"
    assert (jam.UnitsInStock, jam.UnitsOnOrder, jam.ReorderLevel, jam.Discontinued) == (0, 0, 0, False)
    assert jam.SupplierID == -9 and jam.CategoryID is None and jam.QuantityPerUnit is None
    employe = W.build_dim_employe(src["employees"], AS_OF).collect()[0]
    assert employe.ReportsTo == -1 and employe.Region == "Non spécifié"
    assert "Notes" not in W.build_dim_employe(src["employees"], AS_OF).columns


def test_monthly_summary(star):
    rows = {(r.Client, r.Produit): r for r in S.monthly_sales_summary(star).collect()}
    assert set(rows) == {("Alpha", "Tea"), ("Alpha", "Jam"), ("Beta", "Tea"), ("Gamma", "Jam")}
    assert {(r.Annee, r.Mois, r.NomMois) for r in rows.values()} == {(2024, 6, "juin")}
    got = {k: (r.ChiffreAffaires, r.QuantiteVendue, r.NombreCommandes) for k, r in rows.items()}
    assert got == {("Alpha", "Tea"): (Decimal("60.0000"), 6, 2), ("Alpha", "Jam"): (Decimal("30.0000"), 2, 1),
                   ("Beta", "Tea"): (Decimal("90.0000"), 10, 1), ("Gamma", "Jam"): (Decimal("0.5001"), 1, 1)}
    assert rows[("Gamma", "Jam")].Pays is None
    assert rows[("Alpha", "Jam")].Categorie == "Catégorie non définie"


def test_kpis_and_rankings(star):
    summary = S.monthly_sales_summary(star)
    kpis = S.sales_kpis(summary).collect()[0]
    assert kpis.total_ca == Decimal("180.5001") and kpis.total_commandes == 5
    assert kpis.moyenne_panier == pytest.approx(36.10002)
    assert S.best_customer(summary).collect()[0].Client == "Alpha"
    assert S.best_country(summary).collect()[0].Pays == "France"
    cats = [(r.Categorie, r.ChiffreAffaires) for r in S.revenue_by_category(summary).collect()]
    assert cats == [("Drinks", Decimal("150.0000")), ("Catégorie non définie", Decimal("30.5001"))]
    geo = {(r.Pays, r.Client, r.level): r.ChiffreAffaires for r in S.revenue_by_geography(summary).collect()}
    assert geo[(None, "Gamma", "client")] == Decimal("0.5001")
    assert geo[(None, None, "country")] == Decimal("0.5001")
    assert sum(v for (_, _, lvl), v in geo.items() if lvl == "client") == Decimal("180.5001")
    top = S.top_customers(summary, 2).collect()
    assert [(r.rank, r.Client) for r in top] == [(1, "Alpha"), (2, "Beta")]
    assert sum(r.share for r in top) == pytest.approx(1.0)
    profile = S.summary_profile(summary).collect()[0]
    assert (profile.summary_rows, profile.first_year, profile.customers, profile.products) == (4, 2024, 3, 2)


def test_order_period_years(star):
    years = [(r.Annee, r.ChiffreAffaires) for r in S.revenue_by_year(S.monthly_sales_summary(star, "order")).collect()]
    assert years == [(2023, Decimal("170.0000")), (2024, Decimal("10.5001"))]


def test_summary_ties_and_missing_names(spark):
    # Made-up figures: two customers tie, one name and one year are missing.
    rows = [(2022, 5, "Mai", "Zed", "Chile", "Tea", "Drinks", Decimal("40.0000"), 4, 2),
            (2022, 6, "Juin", "Amy", "Peru", "Tea", "Drinks", Decimal("40.0000"), 1, 1),
            (2021, 1, "Janvier", None, "Peru", "Jam", None, Decimal("15.5000"), 3, 1),
            (None, None, None, None, None, "Jam", None, Decimal("4.5000"), 1, 1)]
    schema = ("Annee int, Mois int, NomMois string, Client string, Pays string, Produit string, "
              "Categorie string, ChiffreAffaires decimal(29,4), QuantiteVendue bigint, NombreCommandes bigint")
    summary = spark.createDataFrame(rows, schema)
    assert [tuple(r)[:2] for r in S.top_customers(summary, 3).collect()] == [(1, "Amy"), (2, "Zed"), (3, None)]
    assert S.best_country(summary).collect()[0].Pays == "Peru"
    assert S.sales_kpis(summary).collect()[0].moyenne_panier == 20.0
    assert [tuple(r) for r in S.revenue_by_year(summary).collect()] == \
        [(2021, Decimal("15.5000")), (2022, Decimal("80.0000"))]
