"""Exact health checks on the API call log and the request queue."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    greatest,
    lit,
    octet_length,
    sequence,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
    zeroifnull,
)

from snapharbor.domain import CALLS_PER_SECOND, REQUEST_KEY
from snapharbor.functions.calls import (
    HTTP_THROTTLED,
    ceil_div,
    is_server_failure,
    is_valid_response,
)
from snapharbor.functions.dates import (
    MICROS_PER_SECOND,
    SECONDS_PER_HOUR,
    epoch_hour,
    seoul_date,
)
from snapharbor.functions.json_text import record_count
from snapharbor.functions.naming import table_name
from snapharbor.operators.json_rows import once
from snapharbor.operators.keyed import skew_join, split_skew_join
from snapharbor.operators.running import with_preceding_max
from snapharbor.operators.timelines import merge_intervals_in_blocks
from snapharbor.session import materialize

MIN_CALLS_PER_OUTAGE_HOUR = 10

_SECONDS_PER_BLOCK = 10
_HOURS_PER_BLOCK = 7 * 24


def rate_limit_audit(responses: DataFrame) -> DataFrame:
    """Report peak calls per second, calls over the rate limit and throttled calls, per caller and day.

    To avoid skew from busy callers, calls are partitioned into short time blocks. Each block also includes the last
    second of the previous one.
    """
    call_counts = responses.groupBy("caller", "called_at").agg(
        count("*").alias("calls"),
        count_if(col("http_status") == HTTP_THROTTLED).alias("throttled"),
    )
    second = unix_seconds("called_at")
    own_block = floor(second / _SECONDS_PER_BLOCK)
    blocks = call_counts.withColumn(
        "block", explode(sequence(own_block, floor((second + 1) / _SECONDS_PER_BLOCK)))
    )

    # Subtracting two running sums is O(1) per row, whereas a sliding frame would be re-aggregated for every row.
    window = Window.partitionBy("caller", "block").orderBy("micros")
    running_total, running_total_1s_ago = (
        zeroifnull(
            F.sum("calls").over(window.rangeBetween(Window.unboundedPreceding, end))
        )
        for end in (Window.currentRow, -MICROS_PER_SECOND)
    )
    call_rates = (
        blocks.withColumn("micros", unix_micros("called_at"))
        .withColumn("load", running_total - running_total_1s_ago)
        .filter(col("block") == own_block)
    )
    over_limit = (col("load") > CALLS_PER_SECOND).cast("int")
    return call_rates.groupBy("caller", seoul_date("called_at").alias("call_day")).agg(
        F.sum("calls").alias("calls"),
        F.max("load").alias("peak_load"),
        F.sum(col("calls") * over_limit).alias("over_pace"),
        F.sum("throttled").alias("throttled"),
        F.sum(col("throttled") * over_limit).alias("throttled_over_pace"),
    )


def find_outages(responses: DataFrame) -> DataFrame:
    """Find API outages and count the characters affected by each.

    An outage is a run of consecutive hours, each with at least ``MIN_CALLS_PER_OUTAGE_HOUR`` calls and a server
    failure rate of at least 50 percent.
    """
    calls = responses.select(
        epoch_hour("called_at").alias("hour"),
        is_server_failure(col("http_status")).alias("fault"),
        "ocid",
    )
    hourly = calls.groupBy("hour").agg(
        count("*").alias("calls"), count_if("fault").alias("faults")
    )
    down_hours = hourly.filter(
        (col("calls") >= MIN_CALLS_PER_OUTAGE_HOUR)
        & (col("faults") * 2 >= col("calls"))
    )
    down_hours = down_hours.withColumns({"start": col("hour"), "end": col("hour")})
    totals = {"calls": F.sum, "faults": F.sum}
    outages = materialize(
        merge_intervals_in_blocks(
            down_hours, [], max_gap=1, totals=totals, block_width=_HOURS_PER_BLOCK
        )
    )

    outage_hours = outages.select(
        "start", explode(sequence("start", "end")).alias("hour")
    )
    affected = skew_join(
        calls.filter("fault").distinct(), outage_hours, ["hour"], "inner"
    )
    affected_counts = affected.groupBy("start").agg(
        count_distinct("ocid").alias("characters_hit")
    )
    return outages.join(affected_counts, "start").select(
        timestamp_seconds(col("start") * SECONDS_PER_HOUR).alias("started_at"),
        timestamp_seconds((col("end") + 1) * SECONDS_PER_HOUR).alias("ended_at"),
        "calls",
        "faults",
        "characters_hit",
    )


def redundant_calls(responses: DataFrame) -> DataFrame:
    """Count the calls for requests that already had a final response, per caller and endpoint.

    A valid response is final if it was fetched after the requested day ended; until then the document may still change.
    """
    is_final = (seoul_date("called_at") > col("request_date")) & is_valid_response()
    finalized = (
        responses.filter(is_final)
        .groupBy(*REQUEST_KEY)
        .agg(F.min("called_at").alias("settled_at"))
    )
    is_redundant = col("called_at") > col("settled_at")
    calls = split_skew_join(responses, finalized, REQUEST_KEY)
    return calls.groupBy("caller", "data_nm").agg(
        count("*").alias("calls"),
        count_if(is_redundant).alias("redundant_calls"),
        (count_if(is_redundant) / count("*")).alias("redundant_share"),
    )


def table_volumes(responses: DataFrame) -> DataFrame:
    """Report each table's total and failed calls, and the document count and byte size of its valid responses."""
    valid_body = col("good_body")
    validated = responses.withColumn(
        "good_body", once(when(is_valid_response(), col("body")))
    )
    return validated.groupBy(table_name("data_nm").alias("table_nm")).agg(
        count("*").alias("calls"),
        count_if(valid_body.isNull()).alias("failed"),
        zeroifnull(F.sum(record_count(valid_body))).alias("documents"),
        zeroifnull(F.sum(octet_length(valid_body))).alias("body_bytes"),
    )


def queue_order_stats(queue: DataFrame) -> DataFrame:
    """Count missing offsets and late messages per queue partition. A message is late if it follows a more recent one.

    ``max_delay_seconds`` is the minimum watermark delay at which a stream reading that partition would drop nothing.
    """
    messages = queue.select(
        "partition_id", "msg_offset", unix_micros("published_at").alias("micros")
    )
    with_max_time = with_preceding_max(
        messages, "newest", col("micros"), group=["partition_id"], order=["msg_offset"]
    )
    delay = greatest(col("newest") - col("micros"), lit(0))
    first_offset = F.min("msg_offset")
    last_offset = F.max("msg_offset")
    return with_max_time.groupBy("partition_id").agg(
        count("*").alias("messages"),
        first_offset.alias("first_offset"),
        last_offset.alias("last_offset"),
        (last_offset - first_offset + 1 - count("*")).alias("missing_offsets"),
        count_if(delay > 0).alias("late_messages"),
        ceil_div(F.max(delay), MICROS_PER_SECOND).alias("max_delay_seconds"),
    )
