"""Shared pieces of the DuckDB reference SQL used to test the queries.

Each query module keeps its own reference SQL as a top-level constant beside the
query; these fragments give all of them the same typed input.  The SQL runs over
views named after the tables (purchase_history, scoring_batch, ...).
"""

from __future__ import annotations


def _typed_select(source: str, extra: str) -> str:
    def date(c: str) -> str:
        return (f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                f"THEN TRY_CAST({c} AS DATE) END AS {c}")

    def amount(c: str) -> str:
        return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"

    return (f"SELECT ID, OrderID, CustomerID, CustomerState, {date('CustomerBirthDate')}, {date('OrderDate')}, "
            f"ProductDepartment, ProductSize, {amount('ProductCost')}, {amount('DiscountPct')}, "
            f"{amount('PurchasePrice')}, {extra} FROM {source}")


# purchase_history with working types: strict yyyy-MM-dd dates, NaN amounts as NULL.
TYPED_HISTORY_SQL = _typed_select("purchase_history", "Returned")
DISTINCT_HISTORY_SQL = _typed_select("(SELECT DISTINCT * FROM purchase_history)", "Returned")
TYPED_SCORING_SQL = _typed_select("scoring_batch", "ReceivedAt")

def _obs(d: str) -> str:
    return f"CASE dayofweek({d}) WHEN 6 THEN {d} - 1 WHEN 0 THEN {d} + 1 ELSE {d} END"


def _nth(m: int, wd: int, n: int) -> str:
    first = f"make_date(y, {m}, 1)"
    return f"{first} + CAST((({wd} - dayofweek({first}) + 7) % 7 + {7 * (n - 1)}) AS INTEGER)"


# Observed US federal holidays 2016-2025 as a table, for the holiday flag (DuckDB weekday
# numbers: 0 = Sunday, 6 = Saturday).
HOLIDAYS_SQL = f"""
SELECT d FROM (
  SELECT unnest([
    {_obs("make_date(y, 1, 1)")},
    {_nth(1, 1, 3)}, {_nth(2, 1, 3)},
    make_date(y, 5, 31) - CAST((dayofweek(make_date(y, 5, 31)) + 6) % 7 AS INTEGER),
    CASE WHEN y >= 2021 THEN {_obs("make_date(y, 6, 19)")} END,
    {_obs("make_date(y, 7, 4)")}, {_nth(9, 1, 1)}, {_nth(10, 1, 2)},
    {_obs("make_date(y, 11, 11)")}, {_nth(11, 4, 4)}, {_obs("make_date(y, 12, 25)")}]) AS d
  FROM range(2016, 2026) t(y))
WHERE d IS NOT NULL
"""

# Row-level features over typed_history, shared by the feature queries.
ROW_FEATURES_SQL = """
SELECT *,
  PurchasePrice * (1 - DiscountPct) AS msrp,
  CASE WHEN PurchasePrice * (1 - DiscountPct) = 0 THEN NULL
       ELSE DiscountPct / (PurchasePrice * (1 - DiscountPct)) END AS PriceSensitivity,
  CASE WHEN month(OrderDate) IN (3, 4, 5) THEN 'Spring' WHEN month(OrderDate) IN (6, 7, 8) THEN 'Summer'
       WHEN month(OrderDate) IN (9, 10, 11) THEN 'Fall' WHEN OrderDate IS NOT NULL THEN 'Winter' END AS Season,
  CAST(year(OrderDate) - year(CustomerBirthDate)
       - CASE WHEN month(OrderDate) * 100 + day(OrderDate) < month(CustomerBirthDate) * 100 + day(CustomerBirthDate)
              THEN 1 ELSE 0 END AS INTEGER) AS CustomerAge,
  CASE WHEN OrderDate BETWEEN DATE '2017-01-01' AND DATE '2024-12-31'
        AND OrderDate IN (SELECT d FROM holidays) THEN 1 ELSE 0 END AS Holiday,
  dayname(OrderDate) AS DayOfWeek
FROM typed_history
"""

# Tie order within (OrderDate, ID), the same as the library's.
SEQ_TIES = ("Returned ASC NULLS LAST, OrderID ASC NULLS LAST, CustomerState ASC NULLS LAST, "
            "CustomerBirthDate ASC NULLS LAST, ProductDepartment ASC NULLS LAST, ProductSize ASC NULLS LAST, "
            "ProductCost ASC NULLS LAST, DiscountPct ASC NULLS LAST, PurchasePrice ASC NULLS LAST")

# The full feature table: per-customer windows in (OrderDate, ID, ties) order.
FEATURE_TABLE_SQL = f"""
WITH r AS (SELECT * FROM row_features),
seqd AS (
  SELECT *,
    row_number() OVER w AS seq,
    lag(OrderDate) OVER w AS PreviousOrderDate,
    avg(Returned) OVER (w ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS RecentReturnRate
  FROM r WHERE CustomerID IS NOT NULL
  WINDOW w AS (PARTITION BY CustomerID ORDER BY OrderDate ASC NULLS LAST, ID, {SEQ_TIES})),
cust AS (
  SELECT CustomerID, min(OrderDate) AS FirstOrderDate, max(OrderDate) AS LastOrderDate,
         coalesce(sum(PurchasePrice), 0) AS CustomerLifetimeValue, count(*) AS OrderFrequency,
         coalesce(sum(Returned), 0) AS TotalReturns
  FROM r WHERE CustomerID IS NOT NULL GROUP BY CustomerID),
known AS (
  SELECT s.*, CAST(c.TotalReturns > 1 AS INTEGER) AS RepeatReturnFlag,
    c.CustomerLifetimeValue, c.OrderFrequency,
    CAST(s.OrderDate - c.FirstOrderDate AS INTEGER) AS DaysSinceFirstOrder,
    coalesce(CAST(s.OrderDate - s.PreviousOrderDate AS INTEGER), 0) AS DaysBetweenOrders,
    coalesce(CAST(c.LastOrderDate - c.FirstOrderDate AS INTEGER), 0) / c.OrderFrequency AS AvgDaysBetweenOrders
  FROM seqd s JOIN cust c USING (CustomerID)),
anon AS (
  SELECT *, 1 AS seq, CAST(NULL AS DATE) AS PreviousOrderDate, CAST(Returned AS DOUBLE) AS RecentReturnRate,
    0 AS RepeatReturnFlag, coalesce(PurchasePrice, 0) AS CustomerLifetimeValue, 1 AS OrderFrequency,
    CASE WHEN OrderDate IS NOT NULL THEN 0 END AS DaysSinceFirstOrder, 0 AS DaysBetweenOrders,
    0.0 AS AvgDaysBetweenOrders
  FROM r WHERE CustomerID IS NULL),
allrows AS (SELECT * FROM known UNION ALL BY NAME SELECT * FROM anon),
orders AS (SELECT OrderID, count(*) AS n FROM r WHERE OrderID IS NOT NULL GROUP BY OrderID),
depts AS (SELECT ProductDepartment, avg(Returned) AS ProductReturnRate FROM r
          WHERE ProductDepartment IS NOT NULL GROUP BY ProductDepartment)
SELECT a.*, coalesce(CAST(o.n > 1 AS INTEGER), 0) AS MultiItemOrder, d.ProductReturnRate
FROM allrows a LEFT JOIN orders o USING (OrderID) LEFT JOIN depts d USING (ProductDepartment)
"""


def with_features(select_sql: str) -> str:
    """Wrap a SELECT over `features` (and `typed_history`) with the CTEs it needs."""
    return (f"WITH typed_history AS ({TYPED_HISTORY_SQL}),\n"
            f"holidays AS ({HOLIDAYS_SQL}),\n"
            f"row_features AS ({ROW_FEATURES_SQL}),\n"
            f"features AS ({FEATURE_TABLE_SQL})\n{select_sql}")


def with_typed(select_sql: str) -> str:
    """Wrap a SELECT over `typed_history` and `typed_scoring` with their CTEs."""
    return (f"WITH typed_history AS ({TYPED_HISTORY_SQL}),\n"
            f"typed_scoring AS ({TYPED_SCORING_SQL})\n{select_sql}")


def with_stack_features(select_sql: str) -> str:
    """Like `with_features`, but `features` spans history ('train') and scoring rows ('test').

    `history` and `scoring` stay available as the typed inputs.
    """
    return (f"WITH history AS ({TYPED_HISTORY_SQL}),\n"
            f"scoring AS ({TYPED_SCORING_SQL}),\n"
            "typed_history AS (SELECT 'train' AS origin, * FROM history\n"
            "  UNION ALL BY NAME SELECT 'test' AS origin, * FROM scoring),\n"
            f"holidays AS ({HOLIDAYS_SQL}),\n"
            f"row_features AS ({ROW_FEATURES_SQL}),\n"
            f"features AS ({FEATURE_TABLE_SQL})\n{select_sql}")
