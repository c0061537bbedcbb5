"""Column expressions for API calls: request URLs, call counts and error classification."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    substring,
    url_encode,
    when,
)

from snapharbor.domain import SKILL_ENDPOINT, SKILL_GRADES
from snapharbor.functions.json_values import is_json

HTTP_OK = 200
HTTP_FORBIDDEN = 403
HTTP_THROTTLED = 429
HTTP_SERVER_ERROR = 500

# The ledger's error message format and the maximum length of its message column.
STATUS_ERROR_PREFIX = "API request failed: "
INVALID_JSON = "invalid JSON"
MAX_ERROR_LENGTH = 2000

ALL_GRADE_BITS = (1 << len(SKILL_GRADES)) - 1


def build_request_url(base_url: str, today: Column) -> Column:
    """Build the request URL for the current row. The API expects no date parameter for today's data."""
    parameters = {
        "ocid": col("ocid"),
        "date": nullif(col("request_date"), today).cast("string"),
        "character_skill_grade": col("skill_grade"),
    }
    pairs = [
        concat(lit(f"{name}="), url_encode(value)) for name, value in parameters.items()
    ]
    query = nullif(concat_ws("&", *pairs), lit(""))
    return concat_ws("?", concat(lit(base_url), "data_nm"), query)


def required_call_count(endpoint: Column) -> Column:
    """Return the number of API calls needed to process one message for ``endpoint``."""
    return when(endpoint == SKILL_ENDPOINT, len(SKILL_GRADES)).otherwise(1)


def grade_bit(grade: Column) -> Column:
    """Return the bit flag for a skill grade, or 0 if unknown, so ``bit_or`` can aggregate grades into a bitmask."""
    position = array_position(lit(list(SKILL_GRADES)), grade).cast("int")
    return when(
        position > 0, call_function("shiftleft", lit(1), position - 1)
    ).otherwise(0)


def ceil_div(dividend: Column, divisor: int) -> Column:
    """Perform integer division, rounding up."""
    return call_function("div", dividend + (divisor - 1), lit(divisor))


def is_valid_response() -> Column:
    """Check whether the current row has status 200 and a valid JSON body. Never null."""
    return col("http_status").eqNullSafe(HTTP_OK) & is_json(col("body"))


def format_error_message() -> Column:
    """Format the error message for the current row, which must be a failed or invalid response."""
    status = col("http_status")
    status_error = concat(
        lit(STATUS_ERROR_PREFIX), status, lit(", "), coalesce("body", lit(""))
    )
    message = (
        when(status.isNull(), coalesce("error_text", lit("")))
        .when(status == HTTP_OK, INVALID_JSON)
        .otherwise(status_error)
    )
    return substring(message, 1, MAX_ERROR_LENGTH)


def parse_error_status(message: Column | str) -> Column:
    """Extract the HTTP status code from an error message's prefix, or return null if absent."""
    return regexp_extract(message, rf"\A{STATUS_ERROR_PREFIX}(\d{{3}}),", 1).try_cast(
        "int"
    )


def is_server_failure(status: Column) -> Column:
    """Check whether the API was unreachable or returned a server error."""
    return status.isNull() | (status >= HTTP_SERVER_ERROR)


def is_transient_error(status: Column) -> Column:
    """Check whether the status indicates a transient error: a server failure or rate limiting."""
    return is_server_failure(status) | (status == HTTP_THROTTLED)


def is_retryable(status: Column) -> Column:
    """Check whether a failed call should be retried. A failure with status 200 means the body was unparseable."""
    return is_transient_error(status) | (status == HTTP_OK)
