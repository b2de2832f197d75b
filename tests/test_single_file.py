"""Tests for parallel single-file writes via mounted storage, multipart upload and concatenation."""

import os
import sys
import uuid
from dataclasses import replace
from functools import partial
from xml.etree import ElementTree

import pytest
from pyspark.errors import PythonException

from signalmine.operators.ordering import with_row_number
from signalmine.plans.stages import export_graph
from signalmine.schemas import SIGNALS
from signalmine.sources import single_file
from signalmine.sources.gexf import read_gexf_edges, read_gexf_volumes
from signalmine.sources.multipart import MountedUpload
from signalmine.sources.object_stores import upload_for
from signalmine.sources.single_file import (
    partition_blocks_by_part,
    plan_parts,
    write_single_file,
)
from signalmine.sources.stages import write_stage
from tests import made_up_store
from tests.made_up_store import calls
from tests.support import (
    capture_spark_events,
    make_numbered_lines,
    sum_task_metric,
    expected_file_bytes,
)

MULTIPART_LINE_COUNT = 25_000


@pytest.fixture
def bucket(tmp_path, configure, monkeypatch):
    """Return a read-write ``s3a`` directory URI with a fake boto3 client and no concat support."""
    bucket_name = f"bucket-{uuid.uuid4().hex}"
    for subdir in ("objects/out", "uploads", "calls"):
        (tmp_path / subdir).mkdir(parents=True)
    monkeypatch.setitem(sys.modules, "boto3", made_up_store)
    monkeypatch.setattr(single_file, "PART_BYTES", 1)
    configure(
        {
            "fs.s3a.impl": "org.apache.hadoop.fs.viewfs.ViewFileSystemOverloadScheme",
            f"fs.viewfs.mounttable.{bucket_name}.link./out": (
                tmp_path / "objects/out"
            ).as_uri(),
            "mapreduce.outputcommitter.factory.scheme.s3a": "",
            "fs.s3a.endpoint": "elsewhere.example",
            f"fs.s3a.bucket.{bucket_name}.endpoint": f"store.example{tmp_path}",
            # Fake access key for testing.
            "fs.s3a.access.key": "made-up-key",
        }
    )
    return f"s3a://{bucket_name}/out"


def test_graph_export_uploads_parts_from_executors_only(spark, tmp_path, bucket):
    signals_df = spark.range(30_000).selectExpr(
        "concat('A&', id % 173) d1",
        "concat('É<', id div 173) d2",
        "repeat(md5(string(id)), 10) reac",
        *("3L actual", "1D expected", "3D rr", "double(id) ebgm", "2.5D eb05"),
    )
    write_stage(signals_df, f"{tmp_path}/signals", SIGNALS)
    export_graph(spark, f"{tmp_path}/signals", f"{tmp_path}/mounted.gexf")
    target_uri = f"{bucket}/a b.gexf"
    output_file = tmp_path / "objects/out/a b.gexf"
    events = capture_spark_events(
        spark,
        tmp_path / "log",
        lambda: export_graph(spark, f"{tmp_path}/signals", target_uri),
    )

    assert output_file.read_bytes() == (tmp_path / "mounted.gexf").read_bytes()
    assert len(ElementTree.parse(output_file).findall(".//{*}edge")) == 30_000
    assert (
        read_gexf_edges(spark, target_uri).select("d1", "d2").distinct().count()
        == 30_000
    )
    parts = calls(tmp_path, "part")
    total_bytes = output_file.stat().st_size
    assert sum(part["size"] for part in parts) == total_bytes
    assert len({part["task"] for part in parts}) == len(parts) == 3
    assert os.getpid() not in {part["process"] for part in parts}
    assert sum_task_metric(events, "Result Size") < total_bytes / 20
    assert [call["aws_access_key_id"] for call in calls(tmp_path, "create")] == [
        "made-up-key"
    ]
    assert os.listdir(output_file.parent) == [output_file.name] and not os.listdir(
        tmp_path / "uploads"
    )
    plans = [
        e["physicalPlanDescription"]
        for e in events
        if e["Event"].endswith("ExecutionStart")
    ]
    assert sum("rangepartitioning(" in plan for plan in plans) == len(
        ["nodes", "edges"]
    )


def test_task_retry_reuploads_part(spark, tmp_path, bucket):
    (tmp_path / "failures").write_text("1")
    write_single_file(
        make_numbered_lines(spark, MULTIPART_LINE_COUNT), f"{bucket}/lines"
    )
    assert (tmp_path / "objects/out/lines").read_bytes() == expected_file_bytes(
        MULTIPART_LINE_COUNT
    )
    assert sorted(part["number"] for part in calls(tmp_path, "part")) == [1, 2, 2]


def test_failed_upload_is_aborted_and_can_be_rerun(spark, tmp_path, bucket):
    lines_df = make_numbered_lines(spark, MULTIPART_LINE_COUNT)
    (tmp_path / "failures").write_text("99")
    with pytest.raises(PythonException, match="made-up failure"):
        write_single_file(lines_df, f"{bucket}/lines")
    assert not os.listdir(tmp_path / "objects/out") and not os.listdir(
        tmp_path / "uploads"
    )
    (tmp_path / "failures").write_text("0")
    write_single_file(lines_df, f"{bucket}/lines")
    assert (tmp_path / "objects/out/lines").read_bytes() == expected_file_bytes(
        MULTIPART_LINE_COUNT
    )


def test_concurrently_created_file_is_not_overwritten(spark, tmp_path, bucket):
    existing_file = tmp_path / "objects/out/theirs"
    existing_file.write_text("theirs")
    s3_upload = replace(upload_for(spark, f"{bucket}/free"), key="out/theirs")
    for upload in (s3_upload, MountedUpload(str(existing_file))):
        with pytest.raises(FileExistsError):
            write_single_file(make_numbered_lines(spark, 5), f"{bucket}/free", upload)
    assert existing_file.read_text() == "theirs" and os.listdir(
        existing_file.parent
    ) == ["theirs"]
    assert not os.listdir(tmp_path / "uploads")


def test_unsupported_encryption_falls_back_to_single_task_write(
    spark, tmp_path, bucket, configure
):
    configure({"fs.s3a.encryption.algorithm": "SSE-KMS"})
    lines_df = make_numbered_lines(spark, 3000).repartition(4)
    events = capture_spark_events(
        spark, tmp_path / "log", lambda: write_single_file(lines_df, f"{bucket}/lines")
    )
    assert (tmp_path / "objects/out/lines").read_bytes() == expected_file_bytes(3000)
    assert sum_task_metric(events, "Output Metrics", "Bytes Written") == len(
        expected_file_bytes(3000)
    )
    assert not os.listdir(tmp_path / "calls")
    assert [path.name for path in (tmp_path / "objects/out").glob("[!.]*")] == ["lines"]


def test_multi_volume_export_requires_no_client_or_concat(
    salting_spark, tmp_path, bucket
):
    spark = salting_spark
    output_dir = tmp_path / "objects/out/set"
    signals_df = spark.range(30_000).selectExpr(
        *("'HUB' d1", "concat('Z', id) d2", "repeat(md5(string(id)), 10) reac"),
        *("3L actual", "1D expected", "3D rr", "double(id) ebgm", "2.5D eb05"),
    )
    write_stage(signals_df, f"{tmp_path}/signals", SIGNALS)
    export = partial(
        export_graph, spark, f"{tmp_path}/signals", f"{bucket}/set", volume_edges=1000
    )
    events = capture_spark_events(spark, tmp_path / "log", export)

    assert (
        read_gexf_volumes(spark, f"{bucket}/set").select("d2").distinct().count()
        == 30_000
    )
    assert os.listdir(output_dir.parent) == ["set"] and not os.listdir(
        tmp_path / "calls"
    )
    total_bytes = sum(
        volume.stat().st_size for volume in output_dir.glob("volume-*.gexf")
    )
    bytes_per_task = [
        sum_task_metric([event], "Output Metrics", "Bytes Written") for event in events
    ]
    assert (
        total_bytes / 4 < max(bytes_per_task) < total_bytes * 0.6
        and sum_task_metric(events, "Result Size") < total_bytes / 20
    )


def test_multipart_upload_uses_configured_kms_key(spark, tmp_path, bucket, configure):
    # Fake KMS key alias for testing.
    configure(
        {
            "fs.s3a.encryption.algorithm": "SSE-KMS",
            "fs.s3a.encryption.key": "alias/made-up",
        }
    )
    write_single_file(
        make_numbered_lines(spark, MULTIPART_LINE_COUNT), f"{bucket}/lines"
    )
    assert (tmp_path / "objects/out/lines").read_bytes() == expected_file_bytes(
        MULTIPART_LINE_COUNT
    )
    (create_call,) = calls(tmp_path, "create")
    assert (create_call["ServerSideEncryption"], create_call["SSEKMSKeyId"]) == (
        "aws:kms",
        "alias/made-up",
    )
    assert len({part["task"] for part in calls(tmp_path, "part")}) == 2


def test_failed_abort_does_not_mask_original_error(spark, tmp_path, monkeypatch):
    def fail_abort(upload, staging_path):
        raise PermissionError("a made-up refusal")

    (tmp_path / "theirs").write_text("theirs")
    monkeypatch.setattr(MountedUpload, "abort", fail_abort)
    upload = MountedUpload(f"{tmp_path}/theirs")
    with pytest.raises(
        FileExistsError, match="could not be discarded.*made-up refusal"
    ):
        write_single_file(make_numbered_lines(spark, 5), f"{tmp_path}/free", upload)


def test_parts_are_concatenated_when_filesystem_supports_it(
    spark, tmp_path, configure, monkeypatch
):
    raw_fs_class = "org.apache.hadoop.fs.RawLocalFileSystem"
    configure({"fs.file.impl": raw_fs_class, "fs.file.impl.disable.cache": "true"})
    concatenated_parts = []
    publish = single_file.filesystem.publish_joined
    monkeypatch.setattr(single_file, "upload_for", lambda *_: None)
    monkeypatch.setattr(single_file, "PART_BYTES", 50_000)
    monkeypatch.setattr(
        single_file.filesystem,
        "publish_joined",
        lambda *args: concatenated_parts.extend(args[2]) or publish(*args),
    )
    write_single_file(make_numbered_lines(spark, 3000), f"{tmp_path}/lines")
    assert (tmp_path / "lines").read_bytes() == expected_file_bytes(3000)
    assert len(concatenated_parts) > 10 and os.listdir(tmp_path) == ["lines"]


def test_shuffled_lines_are_written_in_order_to_mounted_storage(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(single_file, "PART_BYTES", 50_000)
    write_single_file(
        make_numbered_lines(spark, 3000).repartition(5), f"{tmp_path}/new/a b%20"
    )
    assert (tmp_path / "new/a b%20").read_bytes() == expected_file_bytes(3000)
    assert os.listdir(tmp_path / "new") == ["a b%20"]


def test_plan_parts_respects_size_and_count_limits(spark):
    lines_df = make_numbered_lines(spark, 10_000)
    for min_bytes, max_parts in [(1, 7), (500_000, 100), (10**9, 100)]:
        *full_parts, last_part = parts = plan_parts(lines_df, min_bytes, max_parts)
        assert len(parts) <= max_parts and all(
            part.size >= min_bytes for part in full_parts
        )
        assert [part.offset for part in parts] == [
            len(expected_file_bytes(part.first_line)) for part in parts
        ]
        assert last_part.offset + last_part.size == len(expected_file_bytes(10_000))
    with pytest.raises(ValueError):
        plan_parts(lines_df.limit(0), 1, 1)


def test_presorted_lines_are_shuffled_in_few_blocks(spark):
    lines_df = with_row_number(
        make_numbered_lines(spark, 30_000).drop("pos"), ["line"], "pos"
    )
    blocks_df = partition_blocks_by_part(lines_df, plan_parts(lines_df, 1, 5))
    assert 5 <= blocks_df.count() < 20
    assert "Sort" not in blocks_df._jdf.queryExecution().executedPlan().toString()
