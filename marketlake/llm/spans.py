"""Helpers for detected text spans. Offsets are in code points, with exclusive ends."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, concat_ws, size, transform


def format_spans(spans: Column) -> Column:
    """Format the spans as comma-separated ``kind:start:end``."""
    formatted = transform(
        spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(formatted, ",")


def count_of_kind(spans: Column, kind: str) -> Column:
    """Count the spans of the given kind, aliased as ``n_<kind>``."""
    count = size(F.filter(spans, lambda span: span["kind"] == kind))
    return count.cast("long").alias(f"n_{kind}")


def redact(text: str, spans: Sequence[tuple]) -> str:
    """Replace each span with ``[KIND]``; overlapping spans share the first one's placeholder.

    Each span must begin with kind, start and end, and the spans must be sorted by start.
    """
    parts, position = [], 0
    for kind, start, end, *_ in spans:
        if start >= position:
            parts += [text[position:start], f"[{kind.upper()}]"]
        position = max(position, end)
    return "".join([*parts, text[position:]])
