"""Tests for Azure and GCS uploads and config-based upload selection. All credentials are fake."""

import os
import sys
import uuid

import pytest
from pyspark.errors import PythonException

from signalmine.sources import object_stores, single_file
from signalmine.sources.multipart import BlockBlobUpload, ComposedUpload, S3Upload
from signalmine.sources.object_stores import upload_for
from signalmine.sources.single_file import write_single_file
from tests import made_up_clouds, made_up_store
from tests.made_up_store import calls
from tests.support import make_numbered_lines, expected_file_bytes

AZURE_AUTHORITY = "box@account.dfs.store.example"
AZURE_KEY_CONF = {"fs.azure.account.key.account.dfs.store.example": "made-up-key"}


@pytest.fixture(autouse=True)
def clients(monkeypatch):
    monkeypatch.setitem(sys.modules, "boto3", made_up_store)
    monkeypatch.setitem(sys.modules, "azure.storage.blob", made_up_clouds)
    monkeypatch.setitem(sys.modules, "google.cloud.storage", made_up_clouds)


@pytest.fixture(params=["abfss", "gs"])
def cloud(request, tmp_path, configure, monkeypatch):
    """Return a fake Azure or GCS directory URI that supports reads and writes but not concat."""
    scheme = request.param
    host = f"a{uuid.uuid4().hex}.dfs.store.example"
    authority = f"box@{host}" if scheme == "abfss" else host
    for subdir in ("objects/out", "uploads", "calls"):
        (tmp_path / subdir).mkdir(parents=True)
    monkeypatch.setattr(single_file, "PART_BYTES", 1)
    configure(
        {
            f"fs.{scheme}.impl": "org.apache.hadoop.fs.viewfs.ViewFileSystemOverloadScheme",
            f"fs.viewfs.mounttable.{authority}.link./out": (
                tmp_path / "objects/out"
            ).as_uri(),
            f"fs.viewfs.mounttable.{host}.link./out": (
                tmp_path / "objects/out"
            ).as_uri(),
            f"fs.azure.account.key.{host}": str(tmp_path),
            "fs.gs.auth.service.account.json.keyfile": str(tmp_path),
        }
    )
    return f"{scheme}://{authority}/out"


@pytest.fixture
def chosen(monkeypatch):
    """Return a function that resolves a store's upload using only the given Hadoop settings."""

    def resolve_upload(scheme: str, authority: str, settings: dict):
        monkeypatch.setattr(
            object_stores, "split_path", lambda *_: (scheme, authority, "/a/b")
        )
        monkeypatch.setattr(
            object_stores, "hadoop_setting", lambda _, name: settings.get(name)
        )
        return upload_for(None, f"{scheme}://{authority}/a/b")

    return resolve_upload


def test_executors_upload_parts_and_retry_failed_part(spark, tmp_path, cloud):
    (tmp_path / "failures").write_text("1")
    n_lines = 35 * 256
    write_single_file(
        make_numbered_lines(spark, n_lines).repartition(3), f"{cloud}/a b"
    )
    assert (tmp_path / "objects/out/a b").read_bytes() == expected_file_bytes(n_lines)
    parts = calls(tmp_path, "part")
    assert len({part["task"] for part in parts}) == 35 + 1
    assert sum(part["size"] for part in parts) == len(
        expected_file_bytes(n_lines) + expected_file_bytes(256)
    )
    assert os.getpid() not in {part["process"] for part in parts}
    assert os.listdir(tmp_path / "objects/out") == ["a b"] and not os.listdir(
        tmp_path / "uploads"
    )


def test_failed_upload_leaves_no_output_and_can_be_rerun(spark, tmp_path, cloud):
    (tmp_path / "failures").write_text("99")
    with pytest.raises(PythonException, match="made-up failure"):
        write_single_file(make_numbered_lines(spark, 7), f"{cloud}/lines")
    assert not os.listdir(tmp_path / "objects/out")
    (tmp_path / "failures").write_text("0")
    write_single_file(make_numbered_lines(spark, 600), f"{cloud}/lines")
    assert (tmp_path / "objects/out/lines").read_bytes() == expected_file_bytes(600)
    assert not os.listdir(tmp_path / "uploads")


def test_concurrently_created_file_is_not_overwritten(spark, tmp_path, cloud):
    existing_file = tmp_path / "objects/out/theirs"
    existing_file.write_text("theirs")
    upload = upload_for(spark, f"{cloud}/theirs")
    with pytest.raises(FileExistsError):
        write_single_file(make_numbered_lines(spark, 5), f"{cloud}/free", upload)
    assert existing_file.read_text() == "theirs" and os.listdir(
        existing_file.parent
    ) == ["theirs"]


@pytest.mark.parametrize(
    ("settings", "options"),
    [
        ({}, {}),
        ({"encryption.algorithm": "AES256"}, {"ServerSideEncryption": "AES256"}),
        (
            {"acl.default": "BucketOwnerFullControl"},
            {"ACL": "bucket-owner-full-control"},
        ),
        (
            {
                "encryption.algorithm": "AES256",
                "bucket.ours.server-side-encryption-algorithm": "DSSE-KMS",
                "bucket.ours.server-side-encryption.key": "alias/ours",
                "bucket.theirs.encryption.key": "alias/theirs",
            },
            {"ServerSideEncryption": "aws:kms:dsse", "SSEKMSKeyId": "alias/ours"},
        ),
    ],
)
def test_s3_upload_uses_bucket_encryption_and_acl(chosen, settings, options):
    settings = {f"fs.s3a.{name}": value for name, value in settings.items()}
    assert chosen("s3a", "ours", settings).options == options


def test_azure_upload_uses_connector_credentials(chosen):
    sas_conf = {
        "fs.azure.account.auth.type": "SAS",
        "fs.azure.sas.fixed.token": "made-up-token",
    }
    for settings, credential in [
        (AZURE_KEY_CONF, "made-up-key"),
        (AZURE_KEY_CONF | sas_conf, "made-up-token"),
    ]:
        upload = chosen("abfss", AZURE_AUTHORITY, settings)
        assert upload.connect.args == (
            "https://account.blob.store.example",
            "box",
            "a/b",
        )
        assert upload.connect.keywords == {"credential": credential}
        assert credential not in repr(upload)


@pytest.mark.parametrize(
    ("scheme", "name", "value"),
    [
        ("s3a", "fs.s3a.encryption.algorithm", "SSE-C"),
        ("s3a", "fs.s3a.encryption.algorithm", "CSE-KMS"),
        ("s3a", "fs.s3a.encryption.context", "team=safety"),
        ("s3a", "fs.s3a.assumed.role.arn", "made-up-role"),
        ("s3a", "hadoop.security.credential.provider.path", "jceks://file/made-up"),
        ("abfss", "fs.azure.account.auth.type.account.dfs.store.example", "OAuth"),
        ("abfss", "fs.azure.encryption.encoded.client-provided-key", "made-up-key"),
        ("gs", "fs.gs.encryption.key", "made-up-key"),
        ("gs", "google.cloud.auth.type", "ACCESS_TOKEN_PROVIDER"),
        ("gs", "fs.gs.auth.impersonation.service.account", "made-up-account"),
    ],
)
def test_unsupported_security_settings_fall_back_to_connector(
    chosen, scheme, name, value
):
    upload_cls = {"s3a": S3Upload, "abfss": BlockBlobUpload, "gs": ComposedUpload}[
        scheme
    ]
    assert isinstance(chosen(scheme, AZURE_AUTHORITY, AZURE_KEY_CONF), upload_cls)
    assert chosen(scheme, AZURE_AUTHORITY, AZURE_KEY_CONF | {name: value}) is None


def test_upload_is_none_without_client_library(chosen, monkeypatch):
    monkeypatch.setitem(sys.modules, "google.cloud.storage", None)
    assert chosen("gs", "bucket", {}) is None and chosen("hdfs", "cluster", {}) is None
