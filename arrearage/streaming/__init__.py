"""Structured Streaming jobs: payment intake, live daily totals, invoice parsing, answered promises.

Each job reads a landing folder of Parquet files as a file stream, keeps its
progress in a checkpoint under the job's folder and writes through an exactly-once
sink, so a restart after a stop neither loses nor repeats rows.  ``run_once``
drains what has landed (``availableNow``) and stops, which is how a scheduled job
or a test drives it.
"""

from arrearage.streaming.intake import (daily_collections_stream, invoice_parse_stream,
                                        month_payments_stream)
from arrearage.streaming.promises import promise_answers

__all__ = ["daily_collections_stream", "invoice_parse_stream", "month_payments_stream", "promise_answers"]
