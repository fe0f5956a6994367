"""DuckDB SQL fragments shared by the query definitions. Arguments are SELECT statements or expressions."""

from datetime import datetime

from tillscope.schemas import INVOICE_LINE, METRICS

LINE_FIELDS = ", ".join(INVOICE_LINE)
SCORE_FIELDS = "R_score, F_score, M_score, RFM_Score"
IS_COMPLETE = (
    " AND ".join(f"{name} IS NOT NULL" for name in INVOICE_LINE)
    + " AND NOT isnan(UnitPrice)"
)


def raw_lines(table: str, extra_columns: str = "") -> str:
    """Select the eight invoice columns from a table, aliased to the export's column names."""
    return f"SELECT {', '.join(f'{name} AS {name}' for name in INVOICE_LINE)}{extra_columns} FROM {table}"


def upper(text: str) -> str:
    """Convert text to upper case, mapping the sharp s to SS."""
    return f"upper(replace({text}, 'ß', 'SS'))"


def trim_whitespace(text: str) -> str:
    """Trim leading and trailing Unicode whitespace."""
    return rf"regexp_replace({text}, '^[\s\pZ\x0b\x85]+|[\s\pZ\x0b\x85]+$', '', 'g')"


def finite(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"CASE WHEN isfinite({value}::DOUBLE) THEN {value} END"


def money_sum(amount: str) -> str:
    """Sum amounts exactly at six decimal places and cast the result to double."""
    return f"sum(({amount})::DECIMAL(28, 6))::VARCHAR::DOUBLE"


def rounded(value: str, decimals: int = 2) -> str:
    """Round to `decimals` places by applying half-even rounding to the scaled double."""
    return f"round_even(({value})::DOUBLE * 1e{decimals}, 0) / 1e{decimals}"


def rounded_mean(value: str) -> str:
    """Compute the mean from the exact decimal sum, rounded to 2 decimals."""
    return rounded(f"{money_sum(value)} / count({value})")


def days_between(start: str, end: str | datetime) -> str:
    """Count the 24-hour periods between two timestamps, rounded down."""
    end = f"TIMESTAMP '{end}'" if isinstance(end, datetime) else end
    return f"floor((epoch_us({end}) - epoch_us({start})) / 86400e6)::BIGINT"


PARSED_DATE = r"""CASE WHEN regexp_full_match(InvoiceDate, '\d\d?/\d\d?/\d{4} \d\d?:\d\d?')
    AND InvoiceDate NOT LIKE '%/0000 %' THEN try_strptime(InvoiceDate, '%m/%d/%Y %H:%M') END"""
CLEAN_CUSTOMER = (
    rf"regexp_replace({trim_whitespace('CustomerID')}, '^0*(\d+)(\.0)?$', '\1')"
)
CLEAN_COUNTRY = upper(trim_whitespace("Country"))
CATEGORY = f"""CASE
    WHEN {upper("Description")} LIKE '%GIFT%' THEN 'Gifts'
    WHEN regexp_matches({upper("Description")}, 'SET|PACK') THEN 'Sets'
    WHEN {upper("Description")} LIKE '%BAG%' THEN 'Bags'
    WHEN regexp_matches({upper("Description")}, 'CHRISTMAS|XMAS') THEN 'Seasonal'
    ELSE 'Others' END"""
CALENDAR = """year(InvoiceDate)::INT AS Year, month(InvoiceDate)::INT AS Month,
    day(InvoiceDate)::INT AS Day, hour(InvoiceDate)::INT AS Hour"""
WEEKDAY = "(isodow(InvoiceDate) - 1)::INT AS DayOfWeek, (isodow(InvoiceDate) > 5)::INT AS Weekend"
INVOICE_TOTALS = """(sum(Quantity) OVER (PARTITION BY InvoiceNo))::BIGINT AS ItemsPerTransaction,
    count(DISTINCT StockCode) OVER (PARTITION BY InvoiceNo) AS UniqueItemsPerTransaction"""


def standardized_lines(raw_sql: str) -> str:
    """Filter, deduplicate and standardize raw invoice lines before outlier filtering."""
    return f"""
    SELECT * REPLACE ({PARSED_DATE} AS InvoiceDate, {CLEAN_CUSTOMER} AS CustomerID, {CLEAN_COUNTRY} AS Country),
           Quantity * UnitPrice AS TotalAmount, {CATEGORY} AS ProductCategory
    FROM (SELECT DISTINCT * FROM ({raw_sql})
          WHERE {IS_COMPLETE} AND InvoiceNo NOT LIKE 'C%' AND {PARSED_DATE} IS NOT NULL
            AND Quantity > 0 AND UnitPrice > 0)"""


def valid_lines(raw_sql: str) -> str:
    """Select the standardized lines with finite prices, before outlier filtering."""
    return f"SELECT * FROM ({standardized_lines(raw_sql)}) WHERE isfinite(UnitPrice)"


def remove_outliers(lines_sql: str, *columns: str) -> str:
    """Filter out lines outside the IQR fences of each column, applied sequentially."""
    for column in columns:
        q1, q3 = (f"quantile_cont({column}::DOUBLE, {p}) OVER ()" for p in (0.25, 0.75))
        lines_sql = f"""
        SELECT * EXCLUDE (q1, q3) FROM (SELECT *, {q1} AS q1, {q3} AS q3 FROM ({lines_sql}))
        WHERE {column} BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9"""
    return lines_sql


def clean(raw_sql: str) -> str:
    """Apply all cleaning rules to raw invoice lines and add calendar columns."""
    return f"SELECT *, {CALENDAR}, {WEEKDAY} FROM ({remove_outliers(standardized_lines(raw_sql), 'Quantity', 'UnitPrice', 'TotalAmount')})"


def mode_per_customer(lines_sql: str, column: str) -> str:
    """Select each customer's most frequent value of `column`, breaking ties by the lowest value."""
    return f"""
    SELECT CustomerID, {column} FROM ({lines_sql}) GROUP BY CustomerID, {column}
    QUALIFY row_number() OVER (PARTITION BY CustomerID ORDER BY count(*) DESC, {column}) = 1"""


def features(lines_sql: str) -> str:
    """Aggregate cleaned invoice lines into customer features."""
    return f"""
    WITH sold AS ({lines_sql}), home AS ({mode_per_customer("FROM sold", "Country")})
    SELECT CustomerID, count(DISTINCT InvoiceNo) AS Total_Transactions,
           {money_sum("TotalAmount")} AS Total_Amount, sum(Quantity)::BIGINT AS Total_Items,
           count(DISTINCT StockCode) AS Unique_Products, home.Country,
           Total_Amount / Total_Transactions AS Avg_Transaction_Value,
           max(InvoiceDate) AS LastPurchaseDate, min(InvoiceDate) AS FirstPurchaseDate,
           {days_between("min(InvoiceDate)", "max(InvoiceDate)")} AS Customer_Lifetime_Days
    FROM sold JOIN home USING (CustomerID) GROUP BY CustomerID, home.Country"""


def edges(quantiles: str, use_quartiles: str | None = None) -> str:
    """Compute the five score bin edges from a list of the minimum, quartiles and maximum."""
    return f"""CASE WHEN {use_quartiles or f"list_unique({quantiles}) = 5"} THEN {quantiles}
        ELSE [{quantiles}[1] + i * ({quantiles}[5] - {quantiles}[1]) / 4 FOR i IN range(5)] END"""


def with_scores(
    metrics_sql: str, window: str = "", use_quartiles: str | None = None
) -> str:
    """Add the R, F, M and combined RFM scores, using bin edges computed over the given window."""

    def quantiles_expr(metric: str) -> str:
        return f"quantile_cont({finite(metric)}::DOUBLE, [0, 0.25, 0.5, 0.75, 1]) OVER ({window}) AS {metric}_q"

    def bin_expr(metric: str) -> str:
        num_edges_below = f"len([edge FOR edge IN ({edges(f'{metric}_q', use_quartiles)})[2:4] IF edge < {metric}])"
        return f"""CASE WHEN {finite(metric)} IS NULL THEN NULL
            WHEN {metric}_q[1] = {metric}_q[5] THEN 2 ELSE 1 + {num_edges_below} END"""

    return f"""
    SELECT * EXCLUDE (Recency_q, Frequency_q, Monetary_q), {bin_expr("Recency")} AS R_score,
           5 - {bin_expr("Frequency")} AS F_score, 5 - {bin_expr("Monetary")} AS M_score,
           100 * R_score + 10 * F_score + M_score AS RFM_Score
    FROM (SELECT *, {", ".join(map(quantiles_expr, METRICS))} FROM ({metrics_sql}))"""


def scored_customers(lines_sql: str, as_of: datetime) -> str:
    """Compute the 15 published customer columns from cleaned invoice lines, before output formatting."""
    return with_scores(f"""
    SELECT CustomerID, Total_Transactions AS Frequency, Total_Amount AS Monetary, Total_Items, Unique_Products,
           Country, Avg_Transaction_Value, f.LastPurchaseDate::DATE::VARCHAR AS LastPurchaseDate,
           f.FirstPurchaseDate::DATE::VARCHAR AS FirstPurchaseDate, Customer_Lifetime_Days,
           {days_between("f.LastPurchaseDate", as_of)} AS Recency
    FROM ({features(lines_sql)}) f""")


def with_segment(scores_sql: str) -> str:
    """Add the rule number and segment name of each customer's first matching segment rule."""
    return f"""
    SELECT s.*, rule_no, coalesce(segment_name, 'Unassigned') AS segment_name
    FROM ({scores_sql}) s LEFT JOIN segment_rules
      ON R_score BETWEEN r_min AND r_max AND F_score BETWEEN f_min AND f_max AND M_score BETWEEN m_min AND m_max
    QUALIFY row_number() OVER (PARTITION BY CustomerID ORDER BY rule_no) = 1"""


def scaled(customers_sql: str) -> str:
    """Apply median imputation and robust scaling to each metric.

    The output includes the original value if finite, the imputed and scaled values, and the median and IQR used.
    """

    def format_per_metric(template: str) -> str:
        return ", ".join(
            template.format(m=metric, name=metric.lower()) for metric in METRICS
        )

    finite_sql = f"SELECT CustomerID, {', '.join(f'{finite(metric)} AS {metric}' for metric in METRICS)} FROM ({customers_sql})"
    imputed_sql = f"SELECT *, {format_per_metric('coalesce({m}, median({m}::DOUBLE) OVER ()) AS filled_{name}')} FROM ({finite_sql})"
    iqr_template = "quantile_cont(filled_{name}, 0.75) OVER () - quantile_cont(filled_{name}, 0.25) OVER ()"
    return f"""
    SELECT *, {format_per_metric("(filled_{name} - median_{name}) / iqr_{name} AS scaled_{name}")}
    FROM (SELECT *, {format_per_metric("median(filled_{name}) OVER () AS median_{name}")},
                 {format_per_metric("coalesce(nullif(" + iqr_template + ", 0), 1) AS iqr_{name}")}
          FROM ({imputed_sql}))"""


LABELED_CENTROIDS = """
SELECT *, CASE WHEN r < mean_r AND f > mean_f AND m > mean_m THEN 'Best Customers'
               WHEN r > mean_r AND f < mean_f THEN 'Lost Customers'
               WHEN r < mean_r AND m > mean_m THEN 'Big Spenders'
               WHEN f > mean_f THEN 'Loyal Customers'
               WHEN r < mean_r THEN 'New Customers'
               ELSE 'Average Customers' END AS Cluster_Type
FROM (SELECT centre_set, cluster_no AS Cluster, scaled_recency AS r, scaled_frequency AS f, scaled_monetary AS m,
             avg(r) OVER w AS mean_r, avg(f) OVER w AS mean_f, avg(m) OVER w AS mean_m
      FROM segment_centres WINDOW w AS (PARTITION BY centre_set))"""


def with_nearest_centroid(customers_sql: str, centre_set: str | None = None) -> str:
    """Scale customers and assign each to the nearest centroid in `centre_set`, or in each set if omitted."""
    return f"""
    SELECT *, (scaled_recency - r) ^ 2 + (scaled_frequency - f) ^ 2 + (scaled_monetary - m) ^ 2 AS squared_distance,
           r * iqr_recency + median_recency AS Cluster_Avg_Recency,
           f * iqr_frequency + median_frequency AS Cluster_Avg_Frequency,
           m * iqr_monetary + median_monetary AS Cluster_Avg_Monetary
    FROM ({scaled(customers_sql)}) JOIN ({LABELED_CENTROIDS}) ON centre_set LIKE '{centre_set or "%"}'
    QUALIFY row_number() OVER (PARTITION BY CustomerID, centre_set ORDER BY squared_distance, Cluster) = 1"""
