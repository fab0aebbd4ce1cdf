"""Reference SQL (DuckDB dialect) stating what the jobs return, for testing them.

Each statement runs over the source tables registered as views under their own names
(``customers``, ``order_headers`` ...). They restate the semantics independently of the
Spark code: same rules, written as plain SQL over the whole tables.
"""

from __future__ import annotations

from .schemas import SOURCE_SCHEMAS

AS_OF_TS = "TIMESTAMP '2024-06-15 12:00:00'"
AS_OF_DATE = "DATE '2024-06-15'"

FACT_LINES_CTE = f"""
fact AS (
  SELECT d.OrderID, d.ProductID, h.CustomerID, h.EmployeeID, h.ShipVia AS ShipperID,
         CAST(year(h.OrderDate) * 10000 + month(h.OrderDate) * 100 + day(h.OrderDate) AS INTEGER) AS TempsID,
         d.Quantity AS Quantite, d.UnitPrice AS PrixUnitaire, d.Discount AS Remise,
         CAST(round(d.Quantity * d.UnitPrice * (1 - CAST(d.Discount AS DECIMAL(5,4))), 4) AS DECIMAL(19,4)) AS MontantVente,
         h.Freight AS FraisTransport,
         CAST(CASE WHEN h.Freight >= 500 THEN round(h.Freight * 0.10, 4) ELSE 0 END AS DECIMAL(19,4)) AS TaxeTransport,
         h.ShippedDate IS NOT NULL AS EstLivree,
         COALESCE(CAST(floor(date_diff('microsecond', h.RequiredDate, h.ShippedDate) / 86400000000.0) AS INTEGER), 0) AS DelaiLivraison,
         h.OrderDate, h.ShippedDate, h.RequiredDate,
         {AS_OF_TS} AS DateChargement, 'Python_ETL_v1.0' AS SourceSystem
  FROM order_details d JOIN order_headers h ON d.OrderID = h.OrderID
)"""

DIMS_CTE = """
dim_client AS (
  SELECT CustomerID, CompanyName, Country FROM customers
),
dim_produit AS (
  SELECT p.ProductID, p.ProductName, p.SupplierID,
         COALESCE(s.CompanyName, 'Fournisseur inconnu') AS SupplierName,
         COALESCE(c.CategoryName, 'Catégorie non définie') AS CategoryName,
         p.UnitPrice, COALESCE(p.Discontinued, false) AS Discontinued
  FROM products p LEFT JOIN categories c ON p.CategoryID = c.CategoryID
                  LEFT JOIN suppliers s ON p.SupplierID = s.SupplierID
)"""

STAR_CTE = f"""
star AS (
  SELECT f.*, dc.CompanyName AS Client, dc.Country AS Pays, dp.ProductName AS Produit,
         dp.CategoryName AS Categorie, dp.SupplierID, dp.SupplierName, dp.Discontinued,
         dp.UnitPrice AS ListPrice,
         make_date(CAST(f.TempsID // 10000 AS INTEGER), CAST(f.TempsID // 100 % 100 AS INTEGER),
                   CAST(f.TempsID % 100 AS INTEGER)) AS order_day
  FROM fact f JOIN dim_client dc ON f.CustomerID = dc.CustomerID
              JOIN dim_produit dp ON f.ProductID = dp.ProductID
)"""

STAR_PREFIX = "WITH " + FACT_LINES_CTE + "," + DIMS_CTE + "," + STAR_CTE

MONTH_NAMES_SQL = ("['janvier', 'février', 'mars', 'avril', 'mai', 'juin', 'juillet', 'août', "
                   "'septembre', 'octobre', 'novembre', 'décembre']")

SUMMARY_MEASURES_SQL = """CAST(sum(MontantVente) AS DECIMAL(29,4)) AS ChiffreAffaires,
       CAST(sum(Quantite) AS BIGINT) AS QuantiteVendue,
       CAST(count(DISTINCT OrderID) AS BIGINT) AS NombreCommandes"""

LOAD_SUMMARY_CTE = f""",
summary AS (
  SELECT 2024 AS Annee, 6 AS Mois, 'juin' AS NomMois, Client, Pays, Produit, Categorie,
       {SUMMARY_MEASURES_SQL}
  FROM star GROUP BY Client, Pays, Produit, Categorie
)"""

ORDER_SUMMARY_CTE = f""",
summary AS (
  SELECT CAST(TempsID // 10000 AS INTEGER) AS Annee, CAST(TempsID // 100 % 100 AS INTEGER) AS Mois,
       {MONTH_NAMES_SQL}[CAST(TempsID // 100 % 100 AS INTEGER)] AS NomMois,
       Client, Pays, Produit, Categorie, {SUMMARY_MEASURES_SQL}
  FROM star GROUP BY ALL
)"""

MONTHLY_SALES_SUMMARY_SQL = STAR_PREFIX + LOAD_SUMMARY_CTE + "\nSELECT * FROM summary"

ORDER_MONTH_SALES_SUMMARY_SQL = STAR_PREFIX + ORDER_SUMMARY_CTE + "\nSELECT * FROM summary"

OVERALL_SALES_SUMMARY_SQL = STAR_PREFIX + f"""
SELECT Client, Pays, Produit, Categorie, {SUMMARY_MEASURES_SQL}
FROM star GROUP BY Client, Pays, Produit, Categorie
ORDER BY ChiffreAffaires DESC, Client NULLS LAST, Pays NULLS LAST, Produit NULLS LAST, Categorie NULLS LAST"""

SALES_STAR_LINES_SQL = "WITH " + FACT_LINES_CTE + "," + DIMS_CTE + """,
keyed AS (
  SELECT ROW_NUMBER() OVER (ORDER BY OrderID, ProductID, Quantite, PrixUnitaire, Remise) AS VenteID, *
  FROM fact
)
SELECT k.VenteID, k.OrderID, k.ProductID, k.CustomerID, k.EmployeeID, k.ShipperID, k.TempsID,
       k.Quantite, k.PrixUnitaire, k.Remise, k.MontantVente, k.EstLivree, k.DelaiLivraison,
       dc.CompanyName AS Client, dc.Country AS Pays, dp.ProductName AS Produit, dp.CategoryName AS Categorie
FROM keyed k JOIN dim_client dc ON k.CustomerID = dc.CustomerID
             JOIN dim_produit dp ON k.ProductID = dp.ProductID"""

SUMMARY_PROFILE_SQL = STAR_PREFIX + LOAD_SUMMARY_CTE + """
SELECT CAST(count(*) AS BIGINT) AS summary_rows, min(Annee) AS first_year, max(Annee) AS last_year,
       CAST(count(DISTINCT COALESCE(Client, chr(0) || 'null')) AS BIGINT) AS customers,
       CAST(count(DISTINCT COALESCE(Produit, chr(0) || 'null')) AS BIGINT) AS products,
       CAST(COALESCE(sum(ChiffreAffaires), 0) AS DECIMAL(38,4)) AS total_revenue
FROM summary"""

SALES_KPIS_SQL = STAR_PREFIX + LOAD_SUMMARY_CTE + """
SELECT CAST(COALESCE(sum(ChiffreAffaires), 0) AS DECIMAL(38,4)) AS total_ca,
       CAST(COALESCE(sum(NombreCommandes), 0) AS BIGINT) AS total_commandes,
       CASE WHEN COALESCE(sum(NombreCommandes), 0) > 0
            THEN CAST(sum(ChiffreAffaires) AS DOUBLE) / CAST(sum(NombreCommandes) AS DOUBLE) ELSE 0.0 END AS moyenne_panier
FROM summary"""

REVENUE_BY_YEAR_SQL = STAR_PREFIX + ORDER_SUMMARY_CTE + """
SELECT Annee, CAST(sum(ChiffreAffaires) AS DECIMAL(38,4)) AS ChiffreAffaires
FROM summary GROUP BY Annee ORDER BY Annee"""

REVENUE_BY_CUSTOMER_SQL = STAR_PREFIX + LOAD_SUMMARY_CTE + """
SELECT Client, CAST(sum(ChiffreAffaires) AS DECIMAL(38,4)) AS ChiffreAffaires
FROM summary GROUP BY Client"""

REVENUE_BY_CATEGORY_SQL = STAR_PREFIX + LOAD_SUMMARY_CTE + """
SELECT Categorie, CAST(sum(ChiffreAffaires) AS DECIMAL(38,4)) AS ChiffreAffaires
FROM summary GROUP BY Categorie ORDER BY ChiffreAffaires DESC, Categorie NULLS LAST"""

REVENUE_BY_GEOGRAPHY_SQL = STAR_PREFIX + LOAD_SUMMARY_CTE + """
SELECT Pays, Client, 'client' AS level, CAST(sum(ChiffreAffaires) AS DECIMAL(38,4)) AS ChiffreAffaires
FROM summary GROUP BY Pays, Client
UNION ALL
SELECT Pays, NULL AS Client, 'country' AS level, CAST(sum(ChiffreAffaires) AS DECIMAL(38,4))
FROM summary GROUP BY Pays"""

_BY_CUSTOMER = """,
by_customer AS (
  SELECT Client, CAST(sum(ChiffreAffaires) AS DECIMAL(38,4)) AS ChiffreAffaires FROM summary GROUP BY Client
)"""

TOP_CUSTOMERS_SQL = STAR_PREFIX + LOAD_SUMMARY_CTE + _BY_CUSTOMER + """,
top AS (SELECT * FROM by_customer ORDER BY ChiffreAffaires DESC, Client NULLS LAST LIMIT 10)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY ChiffreAffaires DESC, Client NULLS LAST) AS INTEGER) AS rank,
       Client, ChiffreAffaires,
       CASE WHEN sum(ChiffreAffaires) OVER () <> 0
            THEN CAST(ChiffreAffaires AS DOUBLE) / CAST(sum(ChiffreAffaires) OVER () AS DOUBLE) END AS share
FROM top"""

BEST_CUSTOMER_SQL = STAR_PREFIX + LOAD_SUMMARY_CTE + _BY_CUSTOMER + """
SELECT Client, ChiffreAffaires FROM by_customer ORDER BY ChiffreAffaires DESC, Client NULLS LAST LIMIT 1"""

BEST_COUNTRY_SQL = STAR_PREFIX + LOAD_SUMMARY_CTE + """
SELECT Pays, CAST(sum(ChiffreAffaires) AS DECIMAL(38,4)) AS ChiffreAffaires
FROM summary GROUP BY Pays ORDER BY ChiffreAffaires DESC, Pays NULLS LAST LIMIT 1"""

_SUMMARY_ORDER = "Annee DESC, Mois DESC, Client NULLS LAST, Pays NULLS LAST, Produit NULLS LAST, Categorie NULLS LAST"

PREVIEW_SUMMARY_SQL = STAR_PREFIX + LOAD_SUMMARY_CTE + f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY {_SUMMARY_ORDER}) AS INTEGER) AS position,
       Annee, Mois, NomMois, Client, Pays, Produit
FROM summary ORDER BY {_SUMMARY_ORDER} LIMIT 10"""

LATEST_SUMMARY_ROWS_SQL = STAR_PREFIX + ORDER_SUMMARY_CTE + f"""
SELECT * FROM summary ORDER BY {_SUMMARY_ORDER} LIMIT 1000"""

REAL_AVERAGE_BASKET_SQL = STAR_PREFIX + LOAD_SUMMARY_CTE + """,
real AS (SELECT CAST(count(DISTINCT OrderID) AS BIGINT) AS orders,
                CAST(COALESCE(sum(MontantVente), 0) AS DECIMAL(29,4)) AS revenue FROM star),
rep AS (SELECT CAST(COALESCE(sum(NombreCommandes), 0) AS BIGINT) AS report_orders,
               CAST(sum(ChiffreAffaires) AS DOUBLE) / NULLIF(CAST(sum(NombreCommandes) AS DOUBLE), 0) AS report_basket
        FROM summary)
SELECT orders, revenue,
       CASE WHEN orders > 0 THEN CAST(revenue AS DOUBLE) / orders ELSE 0.0 END AS avg_basket,
       report_orders, COALESCE(report_basket, 0.0) AS report_basket
FROM real, rep"""

SALES_REPORT_SQL = STAR_PREFIX + LOAD_SUMMARY_CTE + _BY_CUSTOMER + """,
by_country AS (SELECT Pays, sum(ChiffreAffaires) AS ca FROM summary GROUP BY Pays),
totals AS (SELECT CAST(count(*) AS BIGINT) AS summary_rows,
                  CAST(COALESCE(sum(ChiffreAffaires), 0) AS DECIMAL(38,4)) AS total_ca,
                  CAST(COALESCE(sum(NombreCommandes), 0) AS BIGINT) AS total_commandes FROM summary)
SELECT summary_rows, total_ca, total_commandes,
       CASE WHEN total_commandes > 0 THEN CAST(total_ca AS DOUBLE) / total_commandes ELSE 0.0 END AS moyenne_panier,
       (SELECT Client FROM by_customer ORDER BY ChiffreAffaires DESC, Client NULLS LAST LIMIT 1) AS best_customer,
       (SELECT Pays FROM by_country ORDER BY ca DESC, Pays NULLS LAST LIMIT 1) AS best_country
FROM totals"""

LOAD_DIM_CLIENT_SQL = f"""
SELECT ROW_NUMBER() OVER (ORDER BY CustomerID) AS ClientID, CustomerID, CompanyName, ContactName,
       ContactTitle, Address, City, COALESCE(Region, 'Non spécifié') AS Region, PostalCode, Country,
       Phone, COALESCE(Fax, 'Non disponible') AS Fax, {AS_OF_DATE} AS DateDebut, true AS Actif,
       'Python_ETL' AS SourceSystem
FROM customers"""

LOAD_DIM_PRODUIT_SQL = f"""
SELECT ROW_NUMBER() OVER (ORDER BY p.ProductID) AS ProduitID, p.ProductID, p.ProductName, p.SupplierID,
       COALESCE(s.CompanyName, 'Fournisseur inconnu') AS SupplierName, p.CategoryID,
       COALESCE(c.CategoryName, 'Catégorie non définie') AS CategoryName, p.QuantityPerUnit, p.UnitPrice,
       CAST(COALESCE(p.UnitsInStock, 0) AS SMALLINT) AS UnitsInStock,
       CAST(COALESCE(p.UnitsOnOrder, 0) AS SMALLINT) AS UnitsOnOrder,
       CAST(COALESCE(p.ReorderLevel, 0) AS SMALLINT) AS ReorderLevel,
       COALESCE(p.Discontinued, false) AS Discontinued, {AS_OF_DATE} AS DateDebut, true AS Actif,
       'Python_ETL_v1.0' AS SourceSystem
FROM products p LEFT JOIN categories c ON p.CategoryID = c.CategoryID
                LEFT JOIN suppliers s ON p.SupplierID = s.SupplierID"""

LOAD_DIM_EMPLOYE_SQL = f"""
SELECT ROW_NUMBER() OVER (ORDER BY EmployeeID) AS EmployeID, EmployeeID, LastName, FirstName, Title,
       TitleOfCourtesy, BirthDate, HireDate, Address, City, COALESCE(Region, 'Non spécifié') AS Region,
       PostalCode, Country, HomePhone, Extension, COALESCE(ReportsTo, -1) AS ReportsTo,
       {AS_OF_DATE} AS DateDebut, true AS Actif, 'Python_ETL_v1.0' AS SourceSystem
FROM employees"""

LOAD_DIM_TRANSPORTEUR_SQL = f"""
SELECT ROW_NUMBER() OVER (ORDER BY ShipperID) AS TransporteurID, ShipperID, CompanyName, Phone,
       {AS_OF_DATE} AS DateDebut, true AS Actif, 'Python_ETL_v1.0' AS SourceSystem
FROM shippers"""

LOAD_FACT_VENTES_SQL = "WITH " + FACT_LINES_CTE + """
SELECT ROW_NUMBER() OVER (ORDER BY OrderID, ProductID, Quantite, PrixUnitaire, Remise) AS VenteID,
       CustomerID, ProductID, TempsID, EmployeeID, ShipperID, Quantite, PrixUnitaire, Remise,
       MontantVente, FraisTransport, TaxeTransport, EstLivree, DelaiLivraison, OrderID,
       DateChargement, SourceSystem
FROM fact"""

REFRESH_WAREHOUSE_SQL = "WITH " + FACT_LINES_CTE + """,
counts AS (
  SELECT 'Dim_Client' AS table_name, CAST(count(*) AS BIGINT) AS rows_loaded FROM customers
  UNION ALL SELECT 'Dim_Produit', count(*) FROM products
  UNION ALL SELECT 'Dim_Employe', count(*) FROM employees
  UNION ALL SELECT 'Dim_Transporteur', count(*) FROM shippers
  UNION ALL SELECT 'Fact_Ventes', count(*) FROM fact
)
SELECT table_name, rows_loaded FROM counts
UNION ALL SELECT NULL, CAST(sum(rows_loaded) AS BIGINT) FROM counts"""

WAREHOUSE_READINESS_SQL = "WITH " + FACT_LINES_CTE + """
SELECT 'Dim_Client' AS table_name, true AS available, CAST(count(*) AS BIGINT) AS rows_count FROM customers
UNION ALL SELECT 'Dim_Produit', true, count(*) FROM products
UNION ALL SELECT 'Dim_Employe', true, count(*) FROM employees
UNION ALL SELECT 'Dim_Transporteur', true, count(*) FROM shippers
UNION ALL SELECT 'Fact_Ventes', true, count(*) FROM fact"""


ORDERS_CTE = """,
orders AS (
  SELECT OrderID, CustomerID, EmployeeID, ShipperID, TempsID, CAST(count(*) AS BIGINT) AS lines,
         CAST(sum(Quantite) AS BIGINT) AS quantity, CAST(sum(MontantVente) AS DECIMAL(29,4)) AS net_amount,
         FraisTransport, TaxeTransport, EstLivree, DelaiLivraison,
         make_date(CAST(TempsID // 10000 AS INTEGER), CAST(TempsID // 100 % 100 AS INTEGER),
                   CAST(TempsID % 100 AS INTEGER)) AS order_day
  FROM fact
  GROUP BY OrderID, CustomerID, EmployeeID, ShipperID, TempsID, FraisTransport, TaxeTransport,
           EstLivree, DelaiLivraison
)"""

ORDERS_PREFIX = "WITH " + FACT_LINES_CTE + ORDERS_CTE

ORDER_TOTALS_SQL = ORDERS_PREFIX + """
SELECT OrderID, CustomerID, EmployeeID, ShipperID, TempsID, lines, quantity, net_amount,
       FraisTransport, TaxeTransport, EstLivree, DelaiLivraison FROM orders"""

FREIGHT_TAX_BY_SHIPPER_SQL = ORDERS_PREFIX + """
SELECT o.ShipperID, s.CompanyName, CAST(count(*) AS BIGINT) AS orders,
       CAST(sum(o.FraisTransport) AS DECIMAL(29,4)) AS freight, CAST(sum(o.TaxeTransport) AS DECIMAL(29,4)) AS tax,
       CAST(count(*) FILTER (WHERE o.FraisTransport >= 500) AS BIGINT) AS taxed_orders
FROM orders o LEFT JOIN shippers s ON o.ShipperID = s.ShipperID
GROUP BY o.ShipperID, s.CompanyName"""

DELIVERY_PERFORMANCE_BY_SHIPPER_SQL = ORDERS_PREFIX + """
SELECT o.ShipperID, s.CompanyName, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(*) FILTER (WHERE EstLivree) AS BIGINT) AS delivered,
       CAST(count(*) FILTER (WHERE EstLivree AND DelaiLivraison > 0) AS BIGINT) AS late,
       CAST(count(*) FILTER (WHERE EstLivree AND DelaiLivraison <= 0) AS DOUBLE)
         / NULLIF(count(*) FILTER (WHERE EstLivree), 0) AS on_time_rate,
       avg(DelaiLivraison) FILTER (WHERE EstLivree) AS mean_delay
FROM orders o LEFT JOIN shippers s ON o.ShipperID = s.ShipperID
GROUP BY o.ShipperID, s.CompanyName"""

DELIVERY_DELAY_DISTRIBUTION_SQL = ORDERS_PREFIX + """
SELECT DelaiLivraison AS delay_days, CAST(count(*) AS BIGINT) AS orders
FROM orders WHERE EstLivree GROUP BY DelaiLivraison"""

LATE_ORDERS_BY_MONTH_SQL = ORDERS_PREFIX + """
SELECT CAST(date_trunc('month', order_day) AS DATE) AS month_start, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(*) FILTER (WHERE EstLivree) AS BIGINT) AS delivered,
       CAST(count(*) FILTER (WHERE EstLivree AND DelaiLivraison > 0) AS BIGINT) AS late,
       CAST(count(*) FILTER (WHERE EstLivree AND DelaiLivraison > 0) AS DOUBLE)
         / NULLIF(count(*) FILTER (WHERE EstLivree), 0) AS late_rate
FROM orders WHERE TempsID IS NOT NULL GROUP BY 1"""

COUNTRY_DELIVERY_DELAY_SQL = ORDERS_PREFIX + """
SELECT c.Country, CAST(count(*) AS BIGINT) AS delivered, avg(o.DelaiLivraison) AS mean_delay,
       avg(CASE WHEN o.DelaiLivraison > 0 THEN 1.0 ELSE 0.0 END) AS late_share
FROM orders o JOIN customers c ON o.CustomerID = c.CustomerID
WHERE o.EstLivree GROUP BY c.Country"""

ORDER_SIZE_DISTRIBUTION_SQL = ORDERS_PREFIX + """
SELECT lines, CAST(count(*) AS BIGINT) AS orders FROM orders GROUP BY lines"""

_ACTIVITY = """,
activity AS (
  SELECT CustomerID, max(Client) AS Client, min(order_day) AS first_order_day, max(order_day) AS last_order_day,
         CAST(count(DISTINCT OrderID) AS BIGINT) AS orders, CAST(sum(MontantVente) AS DECIMAL(29,4)) AS revenue
  FROM star GROUP BY CustomerID
)"""

CUSTOMER_LIFETIME_SQL = STAR_PREFIX + _ACTIVITY + """
SELECT CustomerID, Client, first_order_day, last_order_day, orders, revenue,
       CAST(date_diff('day', first_order_day, last_order_day) AS INTEGER) AS span_days
FROM activity"""

DORMANT_CUSTOMERS_SQL = STAR_PREFIX + _ACTIVITY + f"""
SELECT CustomerID, Client, last_order_day,
       CAST(date_diff('day', last_order_day, {AS_OF_DATE}) AS INTEGER) AS days_since
FROM activity WHERE last_order_day <= DATE '2023-12-17'"""

MONTHLY_NEW_CUSTOMERS_SQL = STAR_PREFIX + _ACTIVITY + """
SELECT CAST(date_trunc('month', first_order_day) AS DATE) AS month_start, CAST(count(*) AS BIGINT) AS new_customers
FROM activity GROUP BY 1"""

CUSTOMER_COHORT_RETENTION_SQL = STAR_PREFIX + """,
act AS (SELECT DISTINCT CustomerID, CAST(date_trunc('month', order_day) AS DATE) AS month FROM star),
coh AS (SELECT CustomerID, min(month) AS cohort_month FROM act GROUP BY CustomerID),
sz AS (SELECT cohort_month, count(*) AS cohort_size FROM coh GROUP BY cohort_month)
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, a.month) AS INTEGER) AS months_since,
       CAST(count(*) AS BIGINT) AS active, CAST(sz.cohort_size AS BIGINT) AS cohort_size,
       CAST(count(*) AS DOUBLE) / sz.cohort_size AS retention
FROM act a JOIN coh c ON a.CustomerID = c.CustomerID JOIN sz ON sz.cohort_month = c.cohort_month
GROUP BY c.cohort_month, months_since, sz.cohort_size"""

CUSTOMER_RFM_SQL = STAR_PREFIX + f""",
base AS (
  SELECT CustomerID, CAST(date_diff('day', max(order_day), {AS_OF_DATE}) AS INTEGER) AS recency_days,
         CAST(count(DISTINCT OrderID) AS BIGINT) AS frequency, CAST(sum(MontantVente) AS DECIMAL(29,4)) AS monetary
  FROM star GROUP BY CustomerID
),
n AS (SELECT count(*) AS N FROM base)
SELECT CustomerID, recency_days, frequency, monetary,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / N) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency ASC) - 1) / N) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY monetary ASC) - 1) / N) AS INTEGER) AS m_score
FROM base, n"""


def _cumulative_share_sql(key: str) -> str:
    return f""",
per AS (SELECT {key}, CAST(sum(MontantVente) AS DECIMAL(29,4)) AS revenue FROM star GROUP BY {key}),
ranked AS (
  SELECT {key}, revenue, ROW_NUMBER() OVER (ORDER BY revenue DESC, {key}) AS rank,
         sum(revenue) OVER (ORDER BY revenue DESC, {key} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
         sum(revenue) OVER () AS total
  FROM per
)"""


CUSTOMER_PARETO_SQL = STAR_PREFIX + _cumulative_share_sql("CustomerID") + """
SELECT CustomerID, revenue, rank,
       CASE WHEN total <> 0 THEN CAST(cum AS DOUBLE) / CAST(total AS DOUBLE) END AS cumulative_share,
       (total <> 0 AND cum - revenue < total * 0.8) AS core
FROM ranked"""

PRODUCT_ABC_CLASSES_SQL = STAR_PREFIX + _cumulative_share_sql("ProductID") + """
SELECT ProductID, revenue, rank,
       CASE WHEN total <> 0 THEN CAST(cum AS DOUBLE) / CAST(total AS DOUBLE) END AS cumulative_share,
       CASE WHEN cum - revenue < total * 0.8 THEN 'A' WHEN cum - revenue < total * 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked"""

CUSTOMERS_WITHOUT_ORDERS_SQL = "WITH " + FACT_LINES_CTE + """
SELECT c.CustomerID, c.CompanyName, c.Country FROM customers c
WHERE NOT EXISTS (SELECT 1 FROM fact f WHERE f.CustomerID = c.CustomerID)"""

TOP_CUSTOMERS_PER_COUNTRY_SQL = STAR_PREFIX + """,
per AS (SELECT Pays, CustomerID, max(Client) AS Client, CAST(sum(MontantVente) AS DECIMAL(29,4)) AS revenue,
               CAST(count(DISTINCT OrderID) AS BIGINT) AS orders FROM star GROUP BY Pays, CustomerID),
ranked AS (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY Pays ORDER BY revenue DESC, CustomerID) AS INTEGER) AS rank FROM per)
SELECT Pays, rank, CustomerID, Client, revenue, orders FROM ranked WHERE rank <= 3"""

PRODUCTS_NEVER_SOLD_SQL = "WITH " + FACT_LINES_CTE + """
SELECT p.ProductID, p.ProductName, COALESCE(p.Discontinued, false) AS Discontinued FROM products p
WHERE NOT EXISTS (SELECT 1 FROM fact f WHERE f.ProductID = p.ProductID)"""

REORDER_ALERTS_SQL = """
WITH d AS (
  SELECT p.ProductID, p.ProductName, COALESCE(s.CompanyName, 'Fournisseur inconnu') AS SupplierName,
         CAST(COALESCE(p.UnitsInStock, 0) AS SMALLINT) AS UnitsInStock,
         CAST(COALESCE(p.UnitsOnOrder, 0) AS SMALLINT) AS UnitsOnOrder,
         CAST(COALESCE(p.ReorderLevel, 0) AS SMALLINT) AS ReorderLevel,
         COALESCE(p.Discontinued, false) AS Discontinued
  FROM products p LEFT JOIN suppliers s ON p.SupplierID = s.SupplierID
)
SELECT ProductID, ProductName, SupplierName, UnitsInStock, UnitsOnOrder, ReorderLevel,
       CAST(greatest(ReorderLevel - UnitsInStock - UnitsOnOrder, 0) AS INTEGER) AS shortfall
FROM d WHERE NOT Discontinued AND CAST(UnitsInStock AS INTEGER) + UnitsOnOrder <= ReorderLevel"""

TOP_PRODUCTS_PER_CATEGORY_SQL = STAR_PREFIX + """,
per AS (SELECT Categorie, ProductID, max(Produit) AS Produit, CAST(sum(MontantVente) AS DECIMAL(29,4)) AS revenue,
               CAST(sum(Quantite) AS BIGINT) AS quantity FROM star GROUP BY Categorie, ProductID),
ranked AS (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY Categorie ORDER BY revenue DESC, ProductID) AS INTEGER) AS rank FROM per)
SELECT Categorie, rank, ProductID, Produit, revenue, quantity FROM ranked WHERE rank <= 5"""

SUPPLIER_REVENUE_SQL = STAR_PREFIX + """
SELECT SupplierID, max(SupplierName) AS SupplierName, CAST(sum(MontantVente) AS DECIMAL(29,4)) AS revenue,
       CAST(sum(Quantite) AS BIGINT) AS quantity, CAST(count(DISTINCT ProductID) AS BIGINT) AS products
FROM star GROUP BY SupplierID"""

DISCOUNT_IMPACT_SQL = STAR_PREFIX + """,
per AS (SELECT Categorie, CAST(sum(Quantite * PrixUnitaire) AS DECIMAL(38,4)) AS gross,
               CAST(sum(MontantVente) AS DECIMAL(29,4)) AS net, CAST(count(*) AS BIGINT) AS lines,
               CAST(count(*) FILTER (WHERE CAST(Remise AS DECIMAL(5,4)) > 0) AS BIGINT) AS discounted_lines
        FROM star GROUP BY Categorie)
SELECT Categorie, gross, net, CAST(gross - net AS DECIMAL(38,4)) AS discount_amount,
       CASE WHEN gross <> 0 THEN CAST(gross - net AS DOUBLE) / CAST(gross AS DOUBLE) END AS discount_rate,
       lines, discounted_lines
FROM per"""

LIST_PRICE_DRIFT_SQL = "WITH " + FACT_LINES_CTE + """
SELECT f.ProductID, any_value(p.UnitPrice) AS list_price, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE f.PrixUnitaire < p.UnitPrice) AS BIGINT) AS below_list,
       CAST(count(*) FILTER (WHERE f.PrixUnitaire > p.UnitPrice) AS BIGINT) AS above_list,
       avg(CASE WHEN p.UnitPrice <> 0 THEN CAST(f.PrixUnitaire AS DOUBLE) / CAST(p.UnitPrice AS DOUBLE) END) AS mean_ratio
FROM fact f JOIN products p ON f.ProductID = p.ProductID GROUP BY f.ProductID"""

DISCONTINUED_PRODUCT_SALES_SQL = STAR_PREFIX + """,
per AS (SELECT CAST(TempsID // 10000 AS INTEGER) AS year, CAST(sum(MontantVente) AS DECIMAL(29,4)) AS revenue,
               CAST(COALESCE(sum(MontantVente) FILTER (WHERE Discontinued), 0) AS DECIMAL(29,4)) AS discontinued_revenue
        FROM star WHERE TempsID IS NOT NULL GROUP BY 1)
SELECT year, revenue, discontinued_revenue,
       CASE WHEN revenue <> 0 THEN CAST(discontinued_revenue AS DOUBLE) / CAST(revenue AS DOUBLE) END AS share
FROM per"""

PRODUCT_PAIRS_SQL = "WITH " + FACT_LINES_CTE + """,
held AS (SELECT DISTINCT OrderID, ProductID FROM fact),
n AS (SELECT count(DISTINCT OrderID) AS N FROM held),
pp AS (SELECT ProductID, count(*) AS c FROM held GROUP BY ProductID),
pairs AS (SELECT a.ProductID AS product_a, b.ProductID AS product_b, count(*) AS orders_both
          FROM held a JOIN held b ON a.OrderID = b.OrderID AND a.ProductID < b.ProductID GROUP BY 1, 2)
SELECT product_a, product_b, CAST(orders_both AS BIGINT) AS orders_both,
       CAST(orders_both AS DOUBLE) / N AS support,
       CAST(orders_both AS DOUBLE) / pa.c AS confidence_ab, CAST(orders_both AS DOUBLE) / pb.c AS confidence_ba
FROM pairs, n, pp pa, pp pb
WHERE pa.ProductID = product_a AND pb.ProductID = product_b AND CAST(orders_both AS DOUBLE) / N >= 0.001"""

REVENUE_BY_COUNTRY_YEAR_SQL = STAR_PREFIX + """
SELECT Pays, CAST(TempsID // 10000 AS INTEGER) AS year, CAST(sum(MontantVente) AS DECIMAL(29,4)) AS revenue,
       CAST(count(DISTINCT OrderID) AS BIGINT) AS orders, CAST(count(DISTINCT CustomerID) AS BIGINT) AS customers
FROM star WHERE TempsID IS NOT NULL GROUP BY 1, 2"""

REVENUE_BY_CATEGORY_YEAR_SQL = STAR_PREFIX + """,
per AS (SELECT Categorie, CAST(TempsID // 10000 AS INTEGER) AS year, CAST(sum(MontantVente) AS DECIMAL(29,4)) AS revenue,
               CAST(sum(Quantite) AS BIGINT) AS quantity FROM star WHERE TempsID IS NOT NULL GROUP BY 1, 2)
SELECT Categorie, year, revenue, quantity,
       CASE WHEN sum(revenue) OVER (PARTITION BY year) <> 0
            THEN CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY year) AS DOUBLE) END AS share
FROM per"""

WEEKDAY_REVENUE_SQL = STAR_PREFIX + """
SELECT CAST(isodow(order_day) AS INTEGER) AS weekday, CAST(sum(MontantVente) AS DECIMAL(29,4)) AS revenue,
       CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT OrderID) AS BIGINT) AS orders
FROM star WHERE TempsID IS NOT NULL GROUP BY 1"""

MONTHLY_REVENUE_TREND_SQL = STAR_PREFIX + """,
per AS (SELECT CAST(date_trunc('month', order_day) AS DATE) AS month_start, sum(MontantVente) AS revenue FROM star GROUP BY 1),
months AS (SELECT CAST(m AS DATE) AS month_start
           FROM (SELECT min(month_start) AS lo, max(month_start) AS hi FROM per),
                generate_series(lo, hi, INTERVAL 1 MONTH) AS g(m)),
filled AS (SELECT m.month_start, CAST(COALESCE(p.revenue, 0) AS DECIMAL(29,4)) AS revenue
           FROM months m LEFT JOIN per p ON p.month_start = m.month_start)
SELECT month_start, revenue,
       CAST(sum(revenue) OVER (ORDER BY month_start) AS DECIMAL(38,4)) AS cumulative_revenue,
       lag(revenue) OVER (ORDER BY month_start) AS prev_revenue,
       CASE WHEN lag(revenue) OVER (ORDER BY month_start) <> 0
            THEN CAST(revenue - lag(revenue) OVER (ORDER BY month_start) AS DOUBLE)
                 / CAST(lag(revenue) OVER (ORDER BY month_start) AS DOUBLE) END AS growth
FROM filled"""

YEARLY_REVENUE_GROWTH_SQL = STAR_PREFIX + """,
per AS (SELECT CAST(TempsID // 10000 AS INTEGER) AS year, sum(MontantVente) AS revenue,
               count(DISTINCT OrderID) AS orders FROM star GROUP BY 1),
years AS (SELECT CAST(y AS INTEGER) AS year FROM (SELECT min(year) AS lo, max(year) AS hi FROM per),
          generate_series(lo, hi) AS g(y)),
filled AS (SELECT y.year, CAST(COALESCE(p.revenue, 0) AS DECIMAL(29,4)) AS revenue,
                  CAST(COALESCE(p.orders, 0) AS BIGINT) AS orders
           FROM years y LEFT JOIN per p ON p.year = y.year)
SELECT year, revenue, orders,
       CASE WHEN lag(revenue) OVER (ORDER BY year) <> 0
            THEN CAST(revenue - lag(revenue) OVER (ORDER BY year) AS DOUBLE)
                 / CAST(lag(revenue) OVER (ORDER BY year) AS DOUBLE) END AS growth
FROM filled"""

REVENUE_CUBE_SQL = STAR_PREFIX + """
SELECT CAST(TempsID // 10000 AS INTEGER) AS year, Pays, Categorie,
       CAST(GROUPING(CAST(TempsID // 10000 AS INTEGER), Pays, Categorie) AS INTEGER) AS rollup,
       CAST(sum(MontantVente) AS DECIMAL(29,4)) AS revenue, CAST(count(*) AS BIGINT) AS lines
FROM star GROUP BY CUBE (CAST(TempsID // 10000 AS INTEGER), Pays, Categorie)"""

_WALK = """
WITH RECURSIVE walk(start, cur, path) AS (
  SELECT EmployeeID, EmployeeID, [EmployeeID] FROM employees
  UNION ALL
  SELECT w.start, e.ReportsTo, list_append(w.path, e.ReportsTo)
  FROM walk w JOIN employees e ON e.EmployeeID = w.cur
  WHERE e.ReportsTo IS NOT NULL AND NOT list_contains(w.path, e.ReportsTo)
)"""

EMPLOYEE_HIERARCHY_SQL = _WALK + """,
last AS (SELECT start, arg_max(path, len(path)) AS path FROM walk GROUP BY start),
resolved AS (
  SELECT l.start, l.path, h.EmployeeID IS NOT NULL AND h.ReportsTo IS NULL AS ok
  FROM last l LEFT JOIN employees h ON h.EmployeeID = l.path[len(l.path)]
)
SELECT e.EmployeeID, e.ReportsTo,
       CASE WHEN r.ok THEN CAST(len(r.path) - 1 AS INTEGER) END AS level,
       CASE WHEN r.ok THEN r.path[len(r.path)] END AS head_id,
       CASE WHEN r.ok THEN r.path END AS chain
FROM employees e JOIN resolved r ON r.start = e.EmployeeID"""

MANAGER_TEAM_REVENUE_SQL = _WALK + "," + FACT_LINES_CTE + """,
pairs AS (SELECT DISTINCT w.start AS member, w.cur AS manager
          FROM walk w JOIN employees e ON e.EmployeeID = w.cur),
own AS (SELECT EmployeeID, sum(MontantVente) AS rev FROM fact GROUP BY EmployeeID)
SELECT e.EmployeeID, CAST(count(*) AS BIGINT) AS team_size,
       CAST(COALESCE(any_value(o.rev), 0) AS DECIMAL(29,4)) AS own_revenue,
       CAST(COALESCE(sum(om.rev), 0) AS DECIMAL(29,4)) AS team_revenue
FROM employees e JOIN pairs p ON p.manager = e.EmployeeID
LEFT JOIN own om ON om.EmployeeID = p.member LEFT JOIN own o ON o.EmployeeID = e.EmployeeID
GROUP BY e.EmployeeID"""

EMPLOYEE_SALES_LEADERBOARD_SQL = "WITH " + FACT_LINES_CTE + """,
per AS (SELECT EmployeeID, CAST(sum(MontantVente) AS DECIMAL(29,4)) AS revenue,
               CAST(count(DISTINCT OrderID) AS BIGINT) AS orders, CAST(count(*) AS BIGINT) AS lines
        FROM fact GROUP BY EmployeeID)
SELECT p.EmployeeID, e.LastName, e.FirstName, p.revenue, p.orders, p.lines,
       CAST(rank() OVER (ORDER BY p.revenue DESC) AS BIGINT) AS rank
FROM per p LEFT JOIN employees e ON e.EmployeeID = p.EmployeeID"""

ORPHAN_ORDER_LINES_SQL = """
SELECT d.OrderID, d.ProductID, d.UnitPrice, d.Quantity, d.Discount FROM order_details d
WHERE NOT EXISTS (SELECT 1 FROM order_headers h WHERE h.OrderID = d.OrderID)"""

DUPLICATE_ORDER_LINES_SQL = """
SELECT OrderID, ProductID, UnitPrice, Quantity, Discount, CAST(count(*) AS BIGINT) AS copies
FROM order_details GROUP BY ALL HAVING count(*) >= 2"""

IMPOSSIBLE_SHIP_DATES_SQL = """
SELECT OrderID, OrderDate, ShippedDate,
       CAST(floor(date_diff('microsecond', ShippedDate, OrderDate) / 86400000000.0) AS INTEGER) AS days_early
FROM order_headers WHERE ShippedDate < OrderDate"""

NAMESAKE_CUSTOMERS_SQL = """
SELECT CompanyName, CAST(count(*) AS BIGINT) AS accounts, list_sort(list(CustomerID)) AS customer_ids
FROM customers GROUP BY CompanyName HAVING count(*) >= 2"""

UNMATCHED_FACT_LINES_SQL = "WITH " + FACT_LINES_CTE + """,
keyed AS (SELECT ROW_NUMBER() OVER (ORDER BY OrderID, ProductID, Quantite, PrixUnitaire, Remise) AS VenteID, * FROM fact),
flags AS (
  SELECT k.*, EXISTS (SELECT 1 FROM customers c WHERE c.CustomerID = k.CustomerID) AS has_client,
         EXISTS (SELECT 1 FROM products p WHERE p.ProductID = k.ProductID) AS has_product
  FROM keyed k
)
SELECT VenteID, OrderID, CustomerID, ProductID, MontantVente,
       CASE WHEN NOT has_client AND NOT has_product THEN 'both' WHEN NOT has_client THEN 'customer' ELSE 'product' END AS reason
FROM flags WHERE NOT has_client OR NOT has_product"""


def _relation_sql(name, child, column, parent, key):
    return f"""SELECT '{name}' AS relation, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE c.{column} IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE c.{column} IS NOT NULL AND NOT EXISTS
            (SELECT 1 FROM {parent} p WHERE p.{key} = c.{column})) AS BIGINT) AS dangling
FROM {child} c"""


REFERENTIAL_INTEGRITY_REPORT_SQL = "\nUNION ALL\n".join([
    _relation_sql("products.SupplierID->suppliers", "products", "SupplierID", "suppliers", "SupplierID"),
    _relation_sql("products.CategoryID->categories", "products", "CategoryID", "categories", "CategoryID"),
    _relation_sql("order_headers.CustomerID->customers", "order_headers", "CustomerID", "customers", "CustomerID"),
    _relation_sql("order_headers.EmployeeID->employees", "order_headers", "EmployeeID", "employees", "EmployeeID"),
    _relation_sql("order_headers.ShipVia->shippers", "order_headers", "ShipVia", "shippers", "ShipperID"),
    _relation_sql("order_details.OrderID->order_headers", "order_details", "OrderID", "order_headers", "OrderID"),
    _relation_sql("order_details.ProductID->products", "order_details", "ProductID", "products", "ProductID"),
    _relation_sql("employees.ReportsTo->employees", "employees", "ReportsTo", "employees", "EmployeeID"),
])

STREAM_FACT_VENTES_SQL = "WITH " + FACT_LINES_CTE + """
SELECT CustomerID, ProductID, TempsID, EmployeeID, ShipperID, Quantite, PrixUnitaire, Remise, MontantVente,
       FraisTransport, TaxeTransport, EstLivree, DelaiLivraison, OrderID, SourceSystem
FROM fact"""

STREAMING_DAILY_REVENUE_SQL = "WITH " + FACT_LINES_CTE + """
SELECT CAST(OrderDate AS DATE) AS order_day, CAST(sum(MontantVente) AS DECIMAL(29,4)) AS revenue,
       CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT OrderID) AS BIGINT) AS orders
FROM fact WHERE OrderDate IS NOT NULL GROUP BY 1"""

CUSTOMER_REVENUE_UPSERT_SQL = "WITH " + FACT_LINES_CTE + """
SELECT CustomerID, CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT OrderID) AS BIGINT) AS orders,
       CAST(sum(MontantVente) AS DECIMAL(29,4)) AS revenue, CAST(max(OrderDate) AS DATE) AS last_order_day
FROM fact GROUP BY CustomerID"""

# Staged warehouse tables (defaults applied, before numbering) and their load rules.
STAGED_CTE = FACT_LINES_CTE + """,
Dim_Client AS (
  SELECT CustomerID, CompanyName, ContactName, ContactTitle, Address, City,
         COALESCE(Region, 'Non spécifié') AS Region, PostalCode, Country, Phone,
         COALESCE(Fax, 'Non disponible') AS Fax, 'Python_ETL' AS SourceSystem
  FROM customers
),
Dim_Produit AS (
  SELECT p.ProductID, p.ProductName, COALESCE(s.CompanyName, 'Fournisseur inconnu') AS SupplierName,
         COALESCE(c.CategoryName, 'Catégorie non définie') AS CategoryName, p.QuantityPerUnit, p.UnitPrice,
         COALESCE(p.UnitsInStock, 0) AS UnitsInStock, COALESCE(p.UnitsOnOrder, 0) AS UnitsOnOrder,
         COALESCE(p.ReorderLevel, 0) AS ReorderLevel, 'Python_ETL_v1.0' AS SourceSystem
  FROM products p LEFT JOIN categories c ON p.CategoryID = c.CategoryID
                  LEFT JOIN suppliers s ON p.SupplierID = s.SupplierID
),
Dim_Employe AS (
  SELECT *, COALESCE(Region, 'Non spécifié') AS RegionDefaulted, 'Python_ETL_v1.0' AS SourceSystem FROM employees
),
Dim_Transporteur AS (SELECT *, 'Python_ETL_v1.0' AS SourceSystem FROM shippers),
Fact_Ventes AS (SELECT * FROM fact)"""

# (table, column, declared width) of every string column with a width.
WIDTH_RULES = (
    ("Dim_Client", "CustomerID", 5), ("Dim_Client", "CompanyName", 40), ("Dim_Client", "ContactName", 30),
    ("Dim_Client", "ContactTitle", 30), ("Dim_Client", "Address", 60), ("Dim_Client", "City", 15),
    ("Dim_Client", "Region", 15), ("Dim_Client", "PostalCode", 10), ("Dim_Client", "Country", 15),
    ("Dim_Client", "Phone", 24), ("Dim_Client", "Fax", 24), ("Dim_Client", "SourceSystem", 50),
    ("Dim_Produit", "ProductName", 40), ("Dim_Produit", "SupplierName", 40), ("Dim_Produit", "CategoryName", 21),
    ("Dim_Produit", "QuantityPerUnit", 20), ("Dim_Produit", "SourceSystem", 50),
    ("Dim_Employe", "LastName", 20), ("Dim_Employe", "FirstName", 10), ("Dim_Employe", "Title", 30),
    ("Dim_Employe", "TitleOfCourtesy", 25), ("Dim_Employe", "Address", 60), ("Dim_Employe", "City", 15),
    ("Dim_Employe", "Region", 15), ("Dim_Employe", "PostalCode", 10), ("Dim_Employe", "Country", 15),
    ("Dim_Employe", "HomePhone", 24), ("Dim_Employe", "Extension", 4), ("Dim_Employe", "SourceSystem", 50),
    ("Dim_Transporteur", "CompanyName", 40), ("Dim_Transporteur", "Phone", 24), ("Dim_Transporteur", "SourceSystem", 50),
    ("Fact_Ventes", "CustomerID", 5), ("Fact_Ventes", "SourceSystem", 50),
)
RANGE_RULES = (("Fact_Ventes", "Quantite"), ("Dim_Produit", "UnitsInStock"), ("Dim_Produit", "UnitsOnOrder"),
               ("Dim_Produit", "ReorderLevel"))
REQUIRED_RULES = (
    ("Fact_Ventes", "OrderID"), ("Fact_Ventes", "ProductID"), ("Fact_Ventes", "TempsID"), ("Fact_Ventes", "EmployeeID"),
    ("Fact_Ventes", "ShipperID"), ("Fact_Ventes", "Quantite"), ("Fact_Ventes", "PrixUnitaire"), ("Fact_Ventes", "Remise"),
    ("Fact_Ventes", "FraisTransport"), ("Dim_Produit", "ProductID"), ("Dim_Produit", "UnitPrice"),
    ("Dim_Employe", "EmployeeID"), ("Dim_Transporteur", "ShipperID"),
)


def _rule_sql(table, column, rule, condition):
    source = "RegionDefaulted" if (table, column) == ("Dim_Employe", "Region") else column
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule, "
            f"CAST(count(*) FILTER (WHERE {condition.format(c=source)}) AS BIGINT) AS violations FROM {table}")


VALIDATE_SOURCES_SQL = "WITH " + STAGED_CTE + "\n" + "\nUNION ALL\n".join(
    [_rule_sql(t, c, "width", "length({c}) > " + str(w)) for t, c, w in WIDTH_RULES]
    + [_rule_sql(t, c, "range", "{c} NOT BETWEEN -32768 AND 32767") for t, c in RANGE_RULES]
    + [_rule_sql(t, c, "required", "{c} IS NULL") for t, c in REQUIRED_RULES])

REVENUE_BY_REGION_SQL = "WITH " + FACT_LINES_CTE + """,
clients AS (SELECT CustomerID, Country, COALESCE(Region, 'Non spécifié') AS Region FROM customers),
products_known AS (SELECT ProductID FROM products)
SELECT c.Country AS Pays, c.Region, CAST(sum(f.MontantVente) AS DECIMAL(29,4)) AS revenue,
       CAST(count(DISTINCT f.OrderID) AS BIGINT) AS orders, CAST(count(DISTINCT f.CustomerID) AS BIGINT) AS customers
FROM fact f JOIN clients c ON f.CustomerID = c.CustomerID JOIN products_known p ON f.ProductID = p.ProductID
GROUP BY c.Country, c.Region"""

EMPLOYEE_DELIVERY_PERFORMANCE_SQL = ORDERS_PREFIX + """
SELECT o.EmployeeID, e.LastName, e.FirstName, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(*) FILTER (WHERE EstLivree) AS BIGINT) AS delivered,
       CAST(count(*) FILTER (WHERE EstLivree AND DelaiLivraison > 0) AS BIGINT) AS late,
       CAST(count(*) FILTER (WHERE EstLivree AND DelaiLivraison > 0) AS DOUBLE)
         / NULLIF(count(*) FILTER (WHERE EstLivree), 0) AS late_share,
       avg(DelaiLivraison) FILTER (WHERE EstLivree) AS mean_delay
FROM orders o LEFT JOIN employees e ON o.EmployeeID = e.EmployeeID
GROUP BY o.EmployeeID, e.LastName, e.FirstName"""

CATEGORY_PRICE_INDEX_SQL = STAR_PREFIX + """,
per AS (SELECT Categorie, CAST(date_trunc('month', order_day) AS DATE) AS month_start,
               CAST(count(*) AS BIGINT) AS lines, CAST(sum(Quantite) AS BIGINT) AS quantity,
               sum(Quantite * PrixUnitaire) FILTER (WHERE ListPrice IS NOT NULL) AS charged,
               sum(Quantite * ListPrice) FILTER (WHERE ListPrice IS NOT NULL) AS listed
        FROM star GROUP BY 1, 2)
SELECT Categorie, month_start, lines, quantity,
       CASE WHEN listed <> 0 THEN CAST(charged AS DOUBLE) / CAST(listed AS DOUBLE) END AS price_index
FROM per"""

QUARANTINE_ORDER_LINES_SQL = """
SELECT * FROM (
  SELECT d.OrderID, d.ProductID, d.UnitPrice, CAST(d.Quantity AS BIGINT) AS Quantity, d.Discount,
         list_filter([CASE WHEN h.OrderID IS NULL THEN 'header' END,
                      CASE WHEN h.OrderID IS NOT NULL AND h.OrderDate IS NULL THEN 'OrderDate' END,
                      CASE WHEN h.OrderID IS NOT NULL AND h.EmployeeID IS NULL THEN 'EmployeeID' END,
                      CASE WHEN h.OrderID IS NOT NULL AND h.ShipVia IS NULL THEN 'ShipVia' END,
                      CASE WHEN h.OrderID IS NOT NULL AND h.Freight IS NULL THEN 'Freight' END,
                      CASE WHEN d.Quantity NOT BETWEEN -32768 AND 32767 THEN 'Quantity' END], lambda r: r IS NOT NULL) AS reasons
  FROM order_details d LEFT JOIN order_headers h ON d.OrderID = h.OrderID)
WHERE len(reasons) > 0"""

LINK_CUSTOMER_ACCOUNTS_SQL = """
WITH RECURSIVE held AS (
  SELECT CustomerID, 'name' AS kind, lower(trim(CompanyName, ' ')) AS value FROM customers UNION
  SELECT CustomerID, 'phone', lower(trim(Phone, ' ')) FROM customers UNION
  SELECT CustomerID, 'fax', lower(trim(Fax, ' ')) FROM customers),
links AS (
  SELECT DISTINCT a.CustomerID AS a, b.CustomerID AS b
  FROM held a JOIN held b ON a.kind = b.kind AND a.value = b.value AND a.value <> ''),
reach AS (
  SELECT CustomerID AS a, CustomerID AS b FROM customers UNION
  SELECT r.a, l.b FROM reach r JOIN links l ON r.b = l.a),
groups AS (SELECT a AS CustomerID, min(b) AS group_id FROM reach GROUP BY a)
SELECT CustomerID, group_id, count(*) OVER (PARTITION BY group_id) AS accounts FROM groups"""

FREIGHT_BY_PRODUCT_SQL = f"""
WITH {FACT_LINES_CTE},
orders AS (SELECT OrderID, sum(MontantVente) AS total, count(*) AS lines FROM fact GROUP BY OrderID),
parts AS (
  SELECT f.*, CASE WHEN o.total = 0 THEN 1.0::DOUBLE / o.lines ELSE f.MontantVente::DOUBLE / o.total::DOUBLE END AS part
  FROM fact f JOIN orders o ON f.OrderID = o.OrderID)
SELECT ProductID, CAST(sum(MontantVente) AS DECIMAL(29,4)) AS revenue,
       sum(part * coalesce(FraisTransport, 0)::DOUBLE) AS freight, sum(part * coalesce(TaxeTransport, 0)::DOUBLE) AS freight_tax
FROM parts GROUP BY ProductID"""

REVENUE_CHANGE_DRIVERS_SQL = f"""
{STAR_PREFIX},
sold AS (SELECT ProductID, year(order_day) AS y, sum(MontantVente) AS r, sum(Quantite) AS q
         FROM star WHERE order_day IS NOT NULL GROUP BY ALL),
years AS (SELECT CAST(unnest(range(min(y) + 1, max(y) + 1)) AS INTEGER) AS year FROM sold),
both_years AS (
  SELECT y.year, a.r AS r1, a.q AS q1, b.r AS r0, b.q AS q0
  FROM years y CROSS JOIN (SELECT DISTINCT ProductID FROM sold) p
  LEFT JOIN sold a ON a.ProductID = p.ProductID AND a.y = y.year
  LEFT JOIN sold b ON b.ProductID = p.ProductID AND b.y = y.year - 1),
parts AS (
  SELECT year, coalesce(sum(r0), 0) AS previous_revenue, coalesce(sum(r1), 0) AS revenue,
         coalesce(sum(r1) FILTER (r0 IS NULL), 0) AS new_products, -coalesce(sum(r0) FILTER (r1 IS NULL), 0) AS lost_products,
         coalesce(sum((q1 - q0) * r0::DOUBLE / q0) FILTER (q0 <> 0 AND r1 IS NOT NULL), 0) AS volume_effect
  FROM both_years GROUP BY year)
SELECT year, previous_revenue, revenue, new_products, lost_products, volume_effect,
       (revenue - previous_revenue - new_products - lost_products)::DOUBLE - volume_effect AS price_effect
FROM parts"""

REPEAT_PURCHASE_INTERVAL_SQL = f"""
{STAR_PREFIX},
days AS (SELECT DISTINCT CustomerID, order_day FROM star WHERE order_day IS NOT NULL),
gaps AS (SELECT CustomerID, order_day - lag(order_day) OVER (PARTITION BY CustomerID ORDER BY order_day) AS gap FROM days)
SELECT CustomerID, count(gap) AS intervals, median(gap::DOUBLE) AS median_days, avg(gap::DOUBLE) AS mean_days
FROM gaps WHERE gap IS NOT NULL GROUP BY CustomerID"""

STOCK_COVER_SQL = f"""
WITH {FACT_LINES_CTE},
sold AS (SELECT ProductID, sum(Quantite) AS units FROM fact
         WHERE CAST(OrderDate AS DATE) BETWEEN {AS_OF_DATE} - 90 AND {AS_OF_DATE} - 1 GROUP BY ProductID)
SELECT p.ProductID, p.ProductName, CAST(coalesce(p.UnitsInStock, 0) + coalesce(p.UnitsOnOrder, 0) AS INTEGER) AS available,
       CAST(coalesce(s.units, 0) AS BIGINT) AS units_sold,
       CASE WHEN s.units > 0 THEN (coalesce(p.UnitsInStock, 0) + coalesce(p.UnitsOnOrder, 0)) * 90.0::DOUBLE / s.units END AS cover_days
FROM products p LEFT JOIN sold s ON p.ProductID = s.ProductID WHERE NOT p.Discontinued"""

FULFILMENT_LEAD_TIME_SQL = """
WITH shipped AS (
  SELECT ShipVia AS ShipperID, CAST(date_trunc('month', OrderDate) AS DATE) AS month_start,
         CAST(floor(date_diff('microsecond', OrderDate, ShippedDate) / 86400000000.0) AS INTEGER) AS lead_days, count(*) AS orders
  FROM order_headers WHERE OrderDate IS NOT NULL AND ShippedDate IS NOT NULL GROUP BY ALL)
SELECT o.ShipperID, s.CompanyName, month_start, lead_days, orders,
       orders::DOUBLE / sum(orders) OVER (PARTITION BY o.ShipperID, month_start) AS share
FROM shipped o LEFT JOIN shippers s ON o.ShipperID = s.ShipperID"""

CONVERT_SALES_TO_EURO_SQL = f"""
WITH {FACT_LINES_CTE},
lines AS (
  SELECT f.OrderID, f.ProductID, f.TempsID, f.MontantVente, f.FraisTransport, coalesce(c.Currency, 'EUR') AS Currency,
         CAST(f.OrderDate AS DATE) AS order_day
  FROM fact f LEFT JOIN order_currencies c ON f.OrderID = c.OrderID),
rates AS (SELECT DISTINCT Currency, RateDate, EuroRate FROM exchange_rates),
priced AS (
  SELECT l.*, r.RateDate, CASE WHEN l.Currency = 'EUR' THEN 1 ELSE r.EuroRate END AS rate
  FROM lines l ASOF LEFT JOIN rates r ON l.Currency = r.Currency AND l.order_day >= r.RateDate)
SELECT OrderID, ProductID, TempsID, MontantVente, FraisTransport, Currency, RateDate, CAST(rate AS DECIMAL(19,6)) AS EuroRate,
       CAST(round(MontantVente * rate, 4) AS DECIMAL(19,4)) AS MontantEuro, CAST(round(FraisTransport * rate, 4) AS DECIMAL(19,4)) AS FraisEuro
FROM priced"""

ALLOCATE_STOCK_SQL = """
WITH waiting AS (
  SELECT d.OrderID, d.ProductID, h.RequiredDate, d.Quantity, greatest(coalesce(p.UnitsInStock, 0), 0) AS stock,
         sum(d.Quantity) OVER (PARTITION BY d.ProductID ORDER BY h.RequiredDate NULLS LAST, d.OrderID
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS through
  FROM order_details d JOIN order_headers h ON d.OrderID = h.OrderID LEFT JOIN products p ON d.ProductID = p.ProductID
  WHERE h.ShippedDate IS NULL AND d.Quantity > 0),
served AS (SELECT *, greatest(least(stock - (through - Quantity), Quantity), 0) AS allocated FROM waiting)
SELECT OrderID, ProductID, RequiredDate, Quantity, CAST(allocated AS INTEGER) AS allocated, CAST(Quantity - allocated AS INTEGER) AS short
FROM served"""

AUDIT_CHARGED_PRICES_SQL = f"""
WITH {FACT_LINES_CTE},
lines AS (SELECT OrderID, ProductID, CAST(OrderDate AS DATE) AS order_day, Quantite, PrixUnitaire FROM fact WHERE OrderDate IS NOT NULL),
prices AS (SELECT DISTINCT ProductID, ValidFrom, UnitPrice FROM product_prices)
SELECT l.*, p.ValidFrom AS valid_from, p.UnitPrice AS valid_price,
       CAST(l.Quantite * (l.PrixUnitaire - p.UnitPrice) AS DECIMAL(29,4)) AS difference
FROM lines l ASOF LEFT JOIN prices p ON l.ProductID = p.ProductID AND l.order_day >= p.ValidFrom
WHERE p.UnitPrice IS NULL OR p.UnitPrice <> l.PrixUnitaire"""

LOAD_DIM_TEMPS_SQL = f"""
WITH days AS (
  SELECT CAST(unnest(generate_series(date_trunc('year', min(OrderDate)),
                                     date_trunc('year', max(OrderDate)) + INTERVAL 1 YEAR - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS Jour
  FROM order_headers)
SELECT CAST(strftime(Jour, '%Y%m%d') AS INTEGER) AS TempsID, Jour, CAST(year(Jour) AS INTEGER) AS Annee,
       CAST(quarter(Jour) AS INTEGER) AS Trimestre, CAST(month(Jour) AS INTEGER) AS Mois, {MONTH_NAMES_SQL}[month(Jour)] AS NomMois,
       CAST(isodow(Jour) AS INTEGER) AS JourSemaine
FROM days"""

PROFILE_SOURCES_SQL = " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, '{c.name}' AS column_name, (SELECT count(*) FROM {table}) AS rows_count,
       (SELECT count(*) FROM {table} WHERE "{c.name}" IS NULL) AS nulls, (SELECT count(DISTINCT "{c.name}") FROM {table}) AS distinct_values,
       coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM {table} WHERE "{c.name}" IS NOT NULL GROUP BY "{c.name}")), 0) AS top_count,
       {f'(SELECT max(length("{c.name}")) FROM {table})' if c.dataType.typeName() == "string" else "NULL"} AS max_length"""
                                         for table, schema in SOURCE_SCHEMAS.items() for c in schema.fields)


def reference_sql() -> dict[str, str]:
    """Reference SQL per job name."""
    return {
        "monthly_sales_summary": MONTHLY_SALES_SUMMARY_SQL,
        "order_month_sales_summary": ORDER_MONTH_SALES_SUMMARY_SQL,
        "overall_sales_summary": OVERALL_SALES_SUMMARY_SQL,
        "sales_star_lines": SALES_STAR_LINES_SQL,
        "summary_profile": SUMMARY_PROFILE_SQL,
        "sales_kpis": SALES_KPIS_SQL,
        "revenue_by_year": REVENUE_BY_YEAR_SQL,
        "revenue_by_customer": REVENUE_BY_CUSTOMER_SQL,
        "revenue_by_category": REVENUE_BY_CATEGORY_SQL,
        "revenue_by_geography": REVENUE_BY_GEOGRAPHY_SQL,
        "top_customers": TOP_CUSTOMERS_SQL,
        "best_customer": BEST_CUSTOMER_SQL,
        "best_country": BEST_COUNTRY_SQL,
        "preview_summary": PREVIEW_SUMMARY_SQL,
        "latest_summary_rows": LATEST_SUMMARY_ROWS_SQL,
        "real_average_basket": REAL_AVERAGE_BASKET_SQL,
        "sales_report": SALES_REPORT_SQL,
        "load_dim_client": LOAD_DIM_CLIENT_SQL,
        "load_dim_produit": LOAD_DIM_PRODUIT_SQL,
        "load_dim_employe": LOAD_DIM_EMPLOYE_SQL,
        "load_dim_transporteur": LOAD_DIM_TRANSPORTEUR_SQL,
        "load_fact_ventes": LOAD_FACT_VENTES_SQL,
        "refresh_warehouse": REFRESH_WAREHOUSE_SQL,
        "warehouse_readiness": WAREHOUSE_READINESS_SQL,
        "validate_sources": VALIDATE_SOURCES_SQL,
        "revenue_by_region": REVENUE_BY_REGION_SQL,
        "employee_delivery_performance": EMPLOYEE_DELIVERY_PERFORMANCE_SQL,
        "category_price_index": CATEGORY_PRICE_INDEX_SQL,
        "stream_fact_ventes": STREAM_FACT_VENTES_SQL,
        "streaming_daily_revenue": STREAMING_DAILY_REVENUE_SQL,
        "customer_revenue_upsert": CUSTOMER_REVENUE_UPSERT_SQL,
        "order_totals": ORDER_TOTALS_SQL,
        "freight_tax_by_shipper": FREIGHT_TAX_BY_SHIPPER_SQL,
        "delivery_performance_by_shipper": DELIVERY_PERFORMANCE_BY_SHIPPER_SQL,
        "delivery_delay_distribution": DELIVERY_DELAY_DISTRIBUTION_SQL,
        "late_orders_by_month": LATE_ORDERS_BY_MONTH_SQL,
        "country_delivery_delay": COUNTRY_DELIVERY_DELAY_SQL,
        "order_size_distribution": ORDER_SIZE_DISTRIBUTION_SQL,
        "customer_lifetime": CUSTOMER_LIFETIME_SQL,
        "dormant_customers": DORMANT_CUSTOMERS_SQL,
        "monthly_new_customers": MONTHLY_NEW_CUSTOMERS_SQL,
        "customer_cohort_retention": CUSTOMER_COHORT_RETENTION_SQL,
        "customer_rfm": CUSTOMER_RFM_SQL,
        "customer_pareto": CUSTOMER_PARETO_SQL,
        "product_abc_classes": PRODUCT_ABC_CLASSES_SQL,
        "customers_without_orders": CUSTOMERS_WITHOUT_ORDERS_SQL,
        "top_customers_per_country": TOP_CUSTOMERS_PER_COUNTRY_SQL,
        "products_never_sold": PRODUCTS_NEVER_SOLD_SQL,
        "reorder_alerts": REORDER_ALERTS_SQL,
        "top_products_per_category": TOP_PRODUCTS_PER_CATEGORY_SQL,
        "supplier_revenue": SUPPLIER_REVENUE_SQL,
        "discount_impact": DISCOUNT_IMPACT_SQL,
        "list_price_drift": LIST_PRICE_DRIFT_SQL,
        "discontinued_product_sales": DISCONTINUED_PRODUCT_SALES_SQL,
        "product_pairs": PRODUCT_PAIRS_SQL,
        "revenue_by_country_year": REVENUE_BY_COUNTRY_YEAR_SQL,
        "revenue_by_category_year": REVENUE_BY_CATEGORY_YEAR_SQL,
        "weekday_revenue": WEEKDAY_REVENUE_SQL,
        "monthly_revenue_trend": MONTHLY_REVENUE_TREND_SQL,
        "yearly_revenue_growth": YEARLY_REVENUE_GROWTH_SQL,
        "revenue_cube": REVENUE_CUBE_SQL,
        "employee_hierarchy": EMPLOYEE_HIERARCHY_SQL,
        "manager_team_revenue": MANAGER_TEAM_REVENUE_SQL,
        "employee_sales_leaderboard": EMPLOYEE_SALES_LEADERBOARD_SQL,
        "orphan_order_lines": ORPHAN_ORDER_LINES_SQL,
        "duplicate_order_lines": DUPLICATE_ORDER_LINES_SQL,
        "impossible_ship_dates": IMPOSSIBLE_SHIP_DATES_SQL,
        "namesake_customers": NAMESAKE_CUSTOMERS_SQL,
        "unmatched_fact_lines": UNMATCHED_FACT_LINES_SQL,
        "referential_integrity_report": REFERENTIAL_INTEGRITY_REPORT_SQL,
        "quarantine_order_lines": QUARANTINE_ORDER_LINES_SQL,
        "link_customer_accounts": LINK_CUSTOMER_ACCOUNTS_SQL,
        "freight_by_product": FREIGHT_BY_PRODUCT_SQL,
        "revenue_change_drivers": REVENUE_CHANGE_DRIVERS_SQL,
        "repeat_purchase_interval": REPEAT_PURCHASE_INTERVAL_SQL,
        "stock_cover": STOCK_COVER_SQL,
        "fulfilment_lead_time": FULFILMENT_LEAD_TIME_SQL,
        "convert_sales_to_euro": CONVERT_SALES_TO_EURO_SQL,
        "allocate_stock": ALLOCATE_STOCK_SQL,
        "audit_charged_prices": AUDIT_CHARGED_PRICES_SQL,
        "load_dim_temps": LOAD_DIM_TEMPS_SQL,
        "profile_sources": PROFILE_SOURCES_SQL,
    }
