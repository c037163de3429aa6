"""Column expressions shared by the jobs: UTC calendar keys, hex payload
decoding and identifier validation."""

from coffer.functions.calendar import month_end, month_start, utc_date
from coffer.functions.hexwords import decode_uint, hex_word, is_hex_word, payload_well_formed

__all__ = [
    "utc_date", "month_start", "month_end",
    "hex_word", "is_hex_word", "decode_uint", "payload_well_formed",
    
]
