"""Filesystem-backed fake of the boto3 module that enforces S3's multipart upload rules.

The endpoint URL specifies the root directory. Objects are stored in ``objects``, incomplete uploads
in ``uploads``, and each call is logged in ``calls``. An optional ``failures`` file sets how many
task attempts fail immediately after storing the second part.
"""

import hashlib
import json
import os
import shutil
import sys
import uuid
from pathlib import Path

from pyspark import TaskContext, cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_PART_BYTES = 5 << 20


def client(service: str, endpoint_url: str, **kwargs):
    assert service == "s3"
    return Client(Path(endpoint_url.removeprefix("https://store.example")), kwargs)


def calls(folder: Path, name: str) -> list[dict]:
    return [
        json.loads(path.read_text()) for path in (folder / "calls").glob(f"{name}-*")
    ]


class Client:
    def __init__(self, folder: Path, arguments: dict):
        self.folder, self.arguments = folder, arguments

    def create_multipart_upload(self, **request):
        upload_id = uuid.uuid4().hex
        (self.folder / "uploads" / upload_id).mkdir()
        self._record("create", **self.arguments, **request)
        return {"UploadId": upload_id}

    def upload_part(self, **request):
        part_number = request["PartNumber"]
        body = request["Body"]
        assert 1 <= part_number <= 10_000
        (self._upload(request) / str(part_number)).write_bytes(body)
        task = TaskContext.get()
        failures_file = self.folder / "failures"
        self._record(
            "part", number=part_number, size=len(body), task=task.taskAttemptId()
        )
        if (
            part_number == 2
            and failures_file.exists()
            and task.attemptNumber() < int(failures_file.read_text())
        ):
            raise OSError("a made-up failure")
        return {"ETag": hashlib.md5(body).hexdigest()}

    def complete_multipart_upload(self, **request):
        parts = request["MultipartUpload"]["Parts"]
        objects_dir = self.folder / "objects"
        part_numbers = [part["PartNumber"] for part in parts]
        bodies = [
            (self._upload(request) / str(part_number)).read_bytes()
            for part_number in part_numbers
        ]
        assert part_numbers == sorted(set(part_numbers))
        assert [part["ETag"] for part in parts] == [
            hashlib.md5(b).hexdigest() for b in bodies
        ]
        assert all(len(body) >= MIN_PART_BYTES for body in bodies[:-1])
        with open(
            objects_dir / request["Key"], "xb" if request.get("IfNoneMatch") else "wb"
        ) as file:
            file.writelines(bodies)
        shutil.rmtree(self._upload(request))
        self._record("complete")

    def abort_multipart_upload(self, **request):
        shutil.rmtree(self._upload(request))
        self._record("abort")

    def _upload(self, request: dict) -> Path:
        return self.folder / "uploads" / request["UploadId"]

    def _record(self, name: str, **details) -> None:
        record_path = self.folder / "calls" / f"{name}-{uuid.uuid4().hex}"
        record_path.write_text(json.dumps({"process": os.getpid(), **details}))
