"""Hash expressions for content fingerprinting and key bucketing."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, sha2, unhex, xxhash64


def digest(content: Column | str) -> Column:
    """Return the SHA-256 of text or bytes, to compare large messages without shuffling them."""
    return unhex(sha2(content, 256))


def hash_bucket(key: Column | str, num_buckets: int) -> Column:
    """Assign each key a deterministic bucket from 0 to ``num_buckets - 1``."""
    return pmod(xxhash64(key), lit(num_buckets)).cast("int")
