"""Deduplicate the request stream so that each request is fetched once per day."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from snapharbor.domain import MESSAGE_KEY
from snapharbor.functions.dates import seoul_date
from snapharbor.operators.keyed import latest_per_key, skew_join, narrow_to_batch
from snapharbor.operators.messages import valid_messages
from snapharbor.session import materialize
from snapharbor.sources.tables import TableSpec
from snapharbor.sources.warehouse import Warehouse
from snapharbor.streaming.drain import drain

DAILY_REQUEST_KEY = (*MESSAGE_KEY, "publish_day")

# The output keeps whole messages, so a ``FileQueue`` on its folder can feed the consumer.
UNIQUE_REQUESTS = TableSpec(
    "unique_requests",
    "partition_id bigint, msg_offset bigint, published_at timestamp, msg_key binary, msg_value binary, "
    "ocid string, request_date date, data_nm string, publish_day date",
    partition_by=("publish_day",),
)


def deduplicate_requests(warehouse: Warehouse, messages: DataFrame) -> None:
    """Append one message per request and publish date to ``UNIQUE_REQUESTS``.

    Each micro-batch is deduplicated against only the matching date partitions of the output table. This handles
    arbitrarily late messages without accumulating streaming state.
    """
    output_table = warehouse.table(UNIQUE_REQUESTS)
    order_cols = ("published_at", "partition_id", "msg_offset")

    def write_batch(batch: DataFrame, label: str) -> None:
        requests = materialize(latest_per_key(batch, DAILY_REQUEST_KEY, order_cols))
        days = [day for (day,) in requests.select("publish_day").distinct().collect()]
        existing_keys = (
            output_table.read()
            .filter(col("publish_day").isin(days))
            .select(*DAILY_REQUEST_KEY)
        )
        existing_keys = narrow_to_batch(existing_keys, requests, DAILY_REQUEST_KEY)
        output_table.append(
            skew_join(requests, existing_keys, DAILY_REQUEST_KEY, "left_anti"), label
        )

    requests = valid_messages(messages).withColumn(
        "publish_day", seoul_date("published_at")
    )
    drain(
        warehouse,
        "dedup",
        requests.select(*DAILY_REQUEST_KEY, *order_cols, "msg_key", "msg_value"),
        write_batch,
    )
