"""Partition folder names for shards.

Data is partitioned by a copy of the shard column. The original column stays in the data files,
because Spark infers partition column types on read ("007" would become 7).

Names that a file system might reject (empty, very long or containing special characters) are
sanitized and suffixed with ``~`` and the original name's SHA-256 to avoid collisions.
"""

import hashlib
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, regexp_replace, sha2, when

SHARD_FOLDER = "shard_folder"
# A table with no shards still needs one file to store its schema.
SCHEMA_ONLY_FOLDER = f"{SHARD_FOLDER}=~"

# The last character is restricted because Spark's readers skip folders that end in "._COPYING_".
_SAFE_NAME_PATTERN = r"[A-Za-z0-9._-]{0,199}[A-Za-z0-9]"
_UNSAFE_CHAR_PATTERN = r"[^A-Za-z0-9._-]"
_MAX_SANITIZED_LENGTH = 100


def shard_folder() -> Column:
    """Return an expression for the partition value of each row's shard."""
    shard = col("shard").cast("string")
    sanitized = regexp_replace(shard, _UNSAFE_CHAR_PATTERN, "_").substr(
        1, _MAX_SANITIZED_LENGTH
    )
    hashed_name = concat(sanitized, lit("~"), sha2(shard, 256))
    return when(shard.rlike(rf"\A{_SAFE_NAME_PATTERN}\z"), shard).otherwise(hashed_name)


def folder_name(shard: str) -> str:
    """Return the partition value for one shard, matching :func:`shard_folder`."""
    if re.fullmatch(_SAFE_NAME_PATTERN, shard):
        return shard
    sanitized = re.sub(_UNSAFE_CHAR_PATTERN, "_", shard)[:_MAX_SANITIZED_LENGTH]
    return f"{sanitized}~{hashlib.sha256(shard.encode()).hexdigest()}"


def with_shard_folder(df: DataFrame) -> DataFrame:
    """Add the partition column used to write each shard to its own folder."""
    return df.withColumn(SHARD_FOLDER, shard_folder())


def get_shard_folder_name(shard: str) -> str:
    """Return a shard's partition folder name, in ``column=value`` form."""
    return f"{SHARD_FOLDER}={folder_name(shard)}"
