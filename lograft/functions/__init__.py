"""Column expressions shared by the jobs: field splitting, addresses, times."""

from lograft.functions.text import split_fields, field, words
from lograft.functions.net import ipv4_to_long
from lograft.functions.times import parse_loose_datetime, epoch_millis_to_ts

__all__ = ["split_fields", "field", "words", "ipv4_to_long",
           "parse_loose_datetime", "epoch_millis_to_ts"]
