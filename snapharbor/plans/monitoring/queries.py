"""Entry points for the reports on API calls. Every row of ``detail_replies`` is one call, successful or not."""

from pyspark.sql import DataFrame, SparkSession

from snapharbor.plans.monitoring import estimates, health
from snapharbor.sources.inputs import read_table


def audit_rate_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each consumer against the rate limit of five calls per second, and count throttled calls."""
    return health.rate_limit_audit(read_table(spark, data_dir, "detail_replies"))


def audit_queue_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each queue partition's missing offsets and late messages, and the watermark delay a stream would need."""
    return health.queue_order_stats(read_table(spark, data_dir, "request_queue"))


def detect_api_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive hours in which the API was mostly failing, and count the affected characters."""
    return health.find_outages(read_table(spark, data_dir, "detail_replies"))


def find_redundant_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of each consumer's calls spent on requests whose final document was already fetched."""
    return health.redundant_calls(read_table(spark, data_dir, "detail_replies"))


def count_documents_by_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents and bytes received for each table, for storage capacity planning."""
    return health.table_volumes(read_table(spark, data_dir, "detail_replies"))


def approx_distinct_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct characters requested from each endpoint, per day and over the trailing week."""
    return estimates.distinct_characters(read_table(spark, data_dir, "detail_replies"))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each endpoint's latency percentiles and p99 response size, to tune timeouts and batch sizes."""
    return estimates.latency_percentiles(read_table(spark, data_dir, "detail_replies"))


def approx_hot_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the characters that consume the most API quota, with their estimated call counts."""
    return estimates.hot_characters(read_table(spark, data_dir, "detail_replies"))


def sample_replies_per_endpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of responses, stratified by endpoint and status to cover rare combinations."""
    return estimates.stratified_sample(read_table(spark, data_dir, "detail_replies"))
