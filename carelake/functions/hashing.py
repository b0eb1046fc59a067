"""Column expressions for keyed hashing."""

import hashlib

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, sha2, unhex

BLOCK_BYTES = 64


def hmac_sha256(key: str, message: Column) -> Column:
    """Return the HMAC (RFC 2104) as lowercase hex. The key is recoverable from the query plan."""
    key_bytes = key.encode()
    if len(key_bytes) > BLOCK_BYTES:
        key_bytes = hashlib.sha256(key_bytes).digest()
    padded_key = key_bytes.ljust(BLOCK_BYTES, b"\0")
    inner_key, outer_key = (
        lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    inner_digest = unhex(sha2(concat(inner_key, message.cast("binary")), 256))
    return sha2(concat(outer_key, inner_digest), 256)
