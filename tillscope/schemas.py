"""Schemas of the library's input and output tables, with helpers to validate and enforce them."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from tillscope.functions.sql import quoted

Schema = Mapping[str, str]

METRICS = ("Recency", "Frequency", "Monetary")
SCALED_METRICS = ("scaled_recency", "scaled_frequency", "scaled_monetary")
SCORES = ("R_score", "F_score", "M_score", "RFM_Score")

INVOICE_LINE: Schema = {
    "InvoiceNo": "string",
    "StockCode": "string",
    "Description": "string",
    "Quantity": "bigint",
    "InvoiceDate": "string",
    "UnitPrice": "double",
    "CustomerID": "string",
    "Country": "string",
}

FEED_MESSAGE: Schema = {
    "message_id": "bigint",
    "batch_no": "int",
    "received_at": "timestamp_ntz",
    **INVOICE_LINE,
}

DELIVERY: Schema = {"file_id": "bigint", "file_bytes": "binary"}

CUSTOMER_METRICS: Schema = {
    "CustomerID": "string",
    "Frequency": "bigint",
    "Monetary": "double",
    "Total_Items": "bigint",
    "Unique_Products": "bigint",
    "Country": "string",
    "Avg_Transaction_Value": "double",
    "LastPurchaseDate": "string",
    "FirstPurchaseDate": "string",
    "Customer_Lifetime_Days": "bigint",
    "Recency": "double",
}

CUSTOMER_UPDATE: Schema = {
    "update_id": "bigint",
    "batch_no": "int",
    "received_at": "timestamp_ntz",
    "measured_at": "timestamp_ntz",
    **{name: CUSTOMER_METRICS[name] for name in ("CustomerID", *METRICS)},
}

CUSTOMER_SEGMENTS: Schema = {
    **CUSTOMER_METRICS,
    "Recency": "bigint",
    **dict.fromkeys(SCORES, "bigint"),
}

CLUSTER_COLUMNS: Schema = {
    "Cluster": "int",
    "Cluster_Type": "string",
    **{f"Cluster_Avg_{metric}": "double" for metric in METRICS},
}

CLUSTER_SUMMARY: Schema = {
    "Cluster": "int",
    "Cluster_Type": "string",
    "CustomerID": "bigint",
    **dict.fromkeys(METRICS, "double"),
}


class MissingColumnsError(ValueError):
    """Raised when a DataFrame is missing columns that an operator requires."""

    def __init__(self, columns: Iterable[str]):
        self.columns = list(columns)
        super().__init__(f"The table lacks required columns: {', '.join(self.columns)}")


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise `MissingColumnsError` listing any missing columns. Case and column order are ignored."""
    existing_columns = {column.lower() for column in df.columns}
    missing_columns = [name for name in columns if name.lower() not in existing_columns]
    if missing_columns:
        raise MissingColumnsError(missing_columns)


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select and cast the schema's columns to match its order, name casing and types."""
    require_columns(df, schema)
    return df.selectExpr(
        *(
            f"CAST({quoted(name)} AS {dtype}) AS {quoted(name)}"
            for name, dtype in schema.items()
        )
    )


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string that Spark's readers accept."""
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in schema.items())
