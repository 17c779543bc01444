"""Reading the raw sources from an S3-compatible bucket.

Settings come from the environment with the standard AWS variable names plus
the bucket (and an optional prefix) holding the ``<source>.parquet`` files.
They become Hadoop S3A options on the session, so the executors read the
bucket directly and in parallel; nothing is downloaded through the driver.
The S3A connector (``hadoop-aws``) must be on the classpath.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from martcraft.sources.readers import load_source

# Environment settings: required ones raise when missing.
REQUIRED_SETTINGS = ("AWS_ACCESS_KEY_ID", "AWS_SECRET_ACCESS_KEY", "SOURCE_BUCKET")
OPTIONAL_SETTINGS = ("AWS_REGION", "AWS_ENDPOINT_URL", "SOURCE_PREFIX")


class MissingSetting(KeyError):
    """A required object-store setting is not set."""


@dataclass(frozen=True)
class ObjectStoreConfig:
    access_key: str
    secret_key: str
    bucket: str
    region: str | None = None
    endpoint: str | None = None
    prefix: str = ""

    @property
    def source_uri(self) -> str:
        prefix = self.prefix.strip("/")
        return f"s3a://{self.bucket}" + (f"/{prefix}" if prefix else "")

    def hadoop_options(self) -> dict[str, str]:
        """S3A options for this bucket; path-style access when a custom endpoint is used."""
        opts = {
            "fs.s3a.access.key": self.access_key,
            "fs.s3a.secret.key": self.secret_key,
            "fs.s3a.impl": "org.apache.hadoop.fs.s3a.S3AFileSystem",
        }
        if self.region:
            opts["fs.s3a.endpoint.region"] = self.region
        if self.endpoint:
            opts["fs.s3a.endpoint"] = self.endpoint
            opts["fs.s3a.path.style.access"] = "true"
            opts["fs.s3a.connection.ssl.enabled"] = str(self.endpoint.startswith("https")).lower()
        return opts


def object_store_config(env: Mapping[str, str]) -> ObjectStoreConfig:
    """Build the configuration from an environment mapping; raise on a missing required key."""
    missing = [k for k in REQUIRED_SETTINGS if not env.get(k)]
    if missing:
        raise MissingSetting(f"missing object-store settings: {', '.join(missing)}")
    return ObjectStoreConfig(
        access_key=env["AWS_ACCESS_KEY_ID"], secret_key=env["AWS_SECRET_ACCESS_KEY"],
        bucket=env["SOURCE_BUCKET"], region=env.get("AWS_REGION") or None,
        endpoint=env.get("AWS_ENDPOINT_URL") or None, prefix=env.get("SOURCE_PREFIX") or "")


def object_store_options(env: Mapping[str, str]) -> dict[str, str]:
    """The S3A options for the bucket described by ``env``; raises on a missing setting."""
    return object_store_config(env).hadoop_options()


def apply_object_store(spark: SparkSession, config: ObjectStoreConfig) -> None:
    """Set the S3A options on the session's Hadoop configuration."""
    hconf = spark.sparkContext._jsc.hadoopConfiguration()
    for key, value in config.hadoop_options().items():
        hconf.set(key, value)


def read_from_object_store(spark: SparkSession, env: Mapping[str, str], name: str) -> DataFrame:
    """Read one raw source from the configured bucket with its declared schema."""
    config = object_store_config(env)
    apply_object_store(spark, config)
    return load_source(spark, config.source_uri, name)
