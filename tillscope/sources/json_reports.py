"""JSON readers and writers for the dashboard, the data quality report and saved cluster models."""

from dataclasses import asdict

from pyspark.sql import DataFrame, Row, SparkSession

from tillscope.operators.clustering.model import ClusterModel
from tillscope.operators.clustering.scaling import MetricScale, Scaling
from tillscope.operators.dashboard import (
    COUNTRY_SCHEMA,
    RFM_DATA_SCHEMA,
    SUMMARY_SCHEMA,
    TIME_SCHEMA,
    Dashboard,
)
from tillscope.operators.quality import REPORT_SCHEMA
from tillscope.runtime.concurrency import run_concurrently
from tillscope.runtime.filesystem import read_document, require_path, write_document
from tillscope.schemas import Schema, to_ddl

# Report paths, relative to the output directory.
SALES_SUMMARY = "dashboard_data/sales_summary.json"
TIME_ANALYSIS = "dashboard_data/time_analysis.json"
RFM_DATA = "dashboard_data/rfm_data"
COUNTRIES = "dashboard_data/country_data"
QUALITY_REPORT = "data_quality_report.json"
MODEL = "cluster_model.json"


def write_dashboard(
    summary: Row,
    time_analysis: Row,
    countries: DataFrame,
    rfm_df: DataFrame,
    output_dir: str,
) -> None:
    """Write the sales summary and time analysis as nested JSON, and the country and RFM data as JSON Lines."""
    spark = rfm_df.sparkSession
    run_concurrently(
        spark,
        lambda: write_document(
            spark, f"{output_dir}/{SALES_SUMMARY}", summary.asDict()
        ),
        lambda: write_document(
            spark, f"{output_dir}/{TIME_ANALYSIS}", time_analysis.asDict(recursive=True)
        ),
        lambda: countries.write.json(f"{output_dir}/{COUNTRIES}", mode="overwrite"),
        lambda: rfm_df.write.json(
            f"{output_dir}/{RFM_DATA}", mode="overwrite", ignoreNullFields=False
        ),
    )


def read_dashboard(spark: SparkSession, output_dir: str) -> Dashboard:
    """Read a published dashboard using its declared schemas."""

    def read_dataset(name: str, schema: Schema) -> DataFrame:
        return spark.read.json(
            f"{output_dir}/{name}",
            to_ddl(schema),
            multiLine=name.endswith(".json"),
            mode="FAILFAST",
        )

    schemas_by_path = {
        SALES_SUMMARY: SUMMARY_SCHEMA,
        TIME_ANALYSIS: TIME_SCHEMA,
        COUNTRIES: COUNTRY_SCHEMA,
        RFM_DATA: RFM_DATA_SCHEMA,
    }
    return Dashboard(*map(read_dataset, schemas_by_path, schemas_by_path.values()))


def write_quality_report(spark: SparkSession, report: Row, output_dir: str) -> None:
    """Write a quality report as a single nested JSON document."""
    write_document(
        spark, f"{output_dir}/{QUALITY_REPORT}", report.asDict(recursive=True)
    )


def read_quality_report(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read a published quality report as a single nested row."""
    return spark.read.json(
        f"{output_dir}/{QUALITY_REPORT}",
        to_ddl(REPORT_SCHEMA),
        multiLine=True,
        mode="FAILFAST",
    )


def save_model(spark: SparkSession, model: ClusterModel, model_dir: str) -> None:
    """Save the centroids along with the imputation values, medians and IQRs they depend on."""
    scales = [asdict(scale) for scale in model.scaling.scales]
    write_document(
        spark, f"{model_dir}/{MODEL}", {"scaling": scales, "centres": model.centres}
    )


def load_model(spark: SparkSession, model_dir: str) -> ClusterModel:
    """Load a saved model, bit-for-bit identical to the original."""
    require_path(spark, f"{model_dir}/{MODEL}")
    document = read_document(spark, f"{model_dir}/{MODEL}")
    scaling = Scaling(tuple(MetricScale(**scale) for scale in document["scaling"]))
    return ClusterModel(
        scaling,
        {
            int(cluster_id): centroid
            for cluster_id, centroid in document["centres"].items()
        },
    )
