"""Hash keys and hash diffs, computed as lowercase hex SHA-256 digests of UTF-8 strings."""


def hash_key(business_key: str) -> str:
    """Compute the hash key for a business key."""
    return f"sha2({business_key}, 256)"


def object_uri(bucket: str, object_key: str) -> str:
    """Build the ``s3://bucket/key`` URI used as an object's business key."""
    return f"concat('s3://', {bucket}, '/', {object_key})"


def hash_diff(*values: str) -> str:
    """Hash multiple values together for change detection and link hash keys.

    Each value is hashed separately first to avoid delimiter collisions. Nulls are hashed as empty
    strings. Other types are cast to string, which for TIMESTAMP_NTZ is independent of the
    session time zone.
    """
    digests = (
        f"coalesce(sha2(CAST({value} AS string), 256), sha2('', 256))"
        for value in values
    )
    return hash_key(f"concat({', '.join(digests)})")
