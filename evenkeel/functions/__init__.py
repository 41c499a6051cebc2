"""Column expressions used by the operators; all JVM-side, no Python UDFs."""

from evenkeel.functions.text import split_tokens
from evenkeel.functions.kv import kv_fields, parse_long_key, kv_reject_reason
from evenkeel.functions.salt import hash_salt, salt_route
from evenkeel.functions.placement import pinned_pid, PINNED_BASE, PINNED_STEP, PINNED_COUNT

__all__ = [
    "split_tokens",
    "kv_fields",
    "parse_long_key",
    "kv_reject_reason",
    "hash_salt",
    "salt_route",
    "pinned_pid",
    "PINNED_BASE",
    "PINNED_STEP",
    "PINNED_COUNT",
]
