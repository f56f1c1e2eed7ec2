"""Column expressions shared by the operators: decoding, parsing, prices, text."""

from quoteloom.functions.decode import (
    decode_pairs,
    has_tag,
    is_space_only,
    is_undecodable,
    last_tag_value,
    line_tag_value,
    tag_map,
)
from quoteloom.functions.parse import parse_event_time, parse_price
from quoteloom.functions.prices import mid_price, spread
from quoteloom.functions.text import minute_text, plain_decimal

__all__ = [
    "decode_pairs",
    "has_tag",
    "is_space_only",
    "is_undecodable",
    "last_tag_value",
    "line_tag_value",
    "tag_map",
    "parse_event_time",
    "parse_price",
    "mid_price",
    "spread",
    "minute_text",
    "plain_decimal",
]
