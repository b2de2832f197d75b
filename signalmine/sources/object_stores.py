"""Select and configure the upload backend for a path from Spark's Hadoop connector settings.

Direct uploads bypass the connector, so they must use the same endpoint, credentials and encryption.
If the store's SDK cannot match these or is not installed, writes fall back to the connector.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import partial
from importlib import import_module
from types import ModuleType

from pyspark.sql import SparkSession

from signalmine.sources.filesystem import hadoop_setting, split_path
from signalmine.sources.multipart import (
    BlockBlobUpload,
    ComposedUpload,
    MountedUpload,
    S3Upload,
    Upload,
)

# Returns the first non-empty value among the given config keys.
ConfigGetter = Callable[..., str | None]

# A credential provider overrides other settings and may require encryption not visible in them.
_CREDENTIAL_PROVIDER_KEY = "security.credential.provider.path"

# Maps Hadoop S3A config keys to the equivalent boto3 client arguments.
_S3_CLIENT_ARGUMENTS = {
    "endpoint": "endpoint_url",
    "endpoint.region": "region_name",
    "access.key": "aws_access_key_id",
    "secret.key": "aws_secret_access_key",
    "session.token": "aws_session_token",
}
# Maps S3A KMS encryption methods to their S3 API names.
_S3_KMS_METHODS = {"SSE-KMS": "aws:kms", "DSSE-KMS": "aws:kms:dsse"}

# Connector security settings that a plain SDK client would bypass.
_S3_UNSUPPORTED_SECURITY_KEYS = (
    "assumed.role.arn",
    "encryption.context",
    _CREDENTIAL_PROVIDER_KEY,
)
_AZURE_UNSUPPORTED_SECURITY_KEYS = (
    "account.keyprovider",
    "client-provided-encryption-key",
    "encryption.context.provider.type",
    "encryption.encoded.client-provided-key",
)
_GCS_UNSUPPORTED_SECURITY_KEYS = (
    "auth.access.token.provider.impl",
    "auth.impersonation.service.account",
    "auth.service.account.email",
    "encryption.key",
    "storage.root.url",
)
# Authentication types supported by both the GCS client and the connector.
_GCS_SUPPORTED_AUTH_TYPES = (
    None,
    "APPLICATION_DEFAULT",
    "COMPUTE_ENGINE",
    "SERVICE_ACCOUNT_JSON_KEYFILE",
)


def upload_for(spark: SparkSession, target: str) -> Upload | None:
    """Return the upload backend for ``target``, if any. Its SDK must be installed on every node."""

    def get_first_setting(*names: str) -> str | None:
        return next(filter(None, (hadoop_setting(spark, name) for name in names)), None)

    scheme, authority, path = split_path(spark, target)
    match scheme:
        case "file":
            return MountedUpload(path)
        case "s3" | "s3a" | "s3n":
            module_name = "boto3"
            create_upload = _create_s3_upload
        case "abfs" | "abfss" | "wasb" | "wasbs":
            module_name = "azure.storage.blob"
            create_upload = _create_azure_upload
        case "gs":
            module_name = "google.cloud.storage"
            create_upload = _create_gcs_upload
        case _:
            return None
    if get_first_setting(f"hadoop.{_CREDENTIAL_PROVIDER_KEY}"):
        return None
    try:
        sdk = import_module(module_name)
    except ImportError:
        return None
    return create_upload(sdk, get_first_setting, authority, path.removeprefix("/"))


def _create_s3_upload(
    boto3: ModuleType, settings: ConfigGetter, bucket: str, key: str
) -> Upload | None:
    def get_setting(*names: str) -> str | None:
        prefixes = (f"fs.s3a.bucket.{bucket}", "fs.s3a")
        return settings(*(f"{prefix}.{name}" for prefix in prefixes for name in names))

    options = _get_s3_upload_options(get_setting)
    if options is None or get_setting(*_S3_UNSUPPORTED_SECURITY_KEYS):
        return None
    client_kwargs = {
        arg_name: get_setting(conf_key)
        for conf_key, arg_name in _S3_CLIENT_ARGUMENTS.items()
    }
    endpoint = client_kwargs["endpoint_url"]
    if endpoint and "://" not in endpoint:
        protocol = (
            "http" if get_setting("connection.ssl.enabled") == "false" else "https"
        )
        client_kwargs["endpoint_url"] = f"{protocol}://{endpoint}"
    return S3Upload(partial(boto3.client, "s3", **client_kwargs), bucket, key, options)


def _get_s3_upload_options(get_setting: ConfigGetter) -> dict[str, str] | None:
    """Return the encryption and ACL options, or ``None`` if only the connector can apply them."""
    algorithm = get_setting("encryption.algorithm", "server-side-encryption-algorithm")
    kms_key = get_setting("encryption.key", "server-side-encryption.key")
    if algorithm in _S3_KMS_METHODS and kms_key:
        options = {
            "ServerSideEncryption": _S3_KMS_METHODS[algorithm],
            "SSEKMSKeyId": kms_key,
        }
    elif algorithm == "AES256":
        options = {"ServerSideEncryption": algorithm}
    elif algorithm:
        return None
    else:
        options = {}
    if acl := get_setting("acl.default"):
        options["ACL"] = re.sub("(?<=[a-z])(?=[A-Z])|_", "-", acl).lower()
    return options


def _create_azure_upload(
    azure_blob: ModuleType, settings: ConfigGetter, authority: str, key: str
) -> Upload | None:
    container, _, host = authority.partition("@")

    def get_setting(*names: str) -> str | None:
        return settings(
            *(
                f"fs.azure.{name}{suffix}"
                for suffix in (f".{host}", "")
                for name in names
            )
        )

    auth_type = (get_setting("account.auth.type") or "SharedKey").lower()
    credential = {
        "sharedkey": settings(f"fs.azure.sas.{container}.{host}")
        or get_setting("account.key"),
        "sas": get_setting("sas.fixed.token"),
    }.get(auth_type)
    if not credential or get_setting(*_AZURE_UNSUPPORTED_SECURITY_KEYS):
        return None
    # Blocks are staged through the Blob endpoint, even when Spark uses the DFS endpoint.
    account_url = f"https://{host.replace('.dfs.', '.blob.', 1)}"
    return BlockBlobUpload(
        partial(
            azure_blob.BlobClient, account_url, container, key, credential=credential
        )
    )


def _create_gcs_upload(
    storage: ModuleType, settings: ConfigGetter, bucket: str, key: str
) -> Upload | None:
    def get_setting(*names: str) -> str | None:
        prefixes = ("fs.gs", "google.cloud")
        return settings(*(f"{prefix}.{name}" for prefix in prefixes for name in names))

    if get_setting("auth.type") not in _GCS_SUPPORTED_AUTH_TYPES or get_setting(
        *_GCS_UNSUPPORTED_SECURITY_KEYS
    ):
        return None
    client_factory = storage.Client
    if key_file := get_setting("auth.service.account.json.keyfile"):
        client_factory = partial(storage.Client.from_service_account_json, key_file)
    return ComposedUpload(client_factory, bucket, key)
