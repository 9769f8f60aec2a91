"""Column -> Column building blocks shared by batch and streaming jobs.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and need no Python on the executors.
"""

from streamtally.functions.access_log import (
    access_fields,
    compact_log_time,
    course_id_of,
    log_millis,
    log_timestamp,
    referer_host,
    reject_reason,
    request_url,
    status_code_of,
)
from streamtally.functions.text import (
    decode_utf8,
    second_field,
    split_keep_inner,
    strip_control,
    tokens,
)
from streamtally.functions.timeparts import (
    arrival_batch_no,
    counter_key,
    day_of_log_time,
    utc_day,
    utc_floor,
)

__all__ = [
    "access_fields", "compact_log_time", "course_id_of", "log_millis",
    "log_timestamp", "referer_host", "reject_reason", "request_url",
    "status_code_of", "decode_utf8", "second_field", "split_keep_inner",
    "strip_control", "tokens", "arrival_batch_no", "counter_key",
    "day_of_log_time", "utc_day", "utc_floor",
]
