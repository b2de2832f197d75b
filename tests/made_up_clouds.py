"""Filesystem-backed fake Azure Blob Storage and GCS clients that enforce the services' limits.

The credential (Azure) or key file path (GCS) specifies the root directory, which has the same
layout as in ``made_up_store``. Failures are injected into the task that uploads the first part.
"""

import json
import os
import shutil
import sys
import uuid
from pathlib import Path
from urllib.parse import quote, unquote

from pyspark import TaskContext, cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _store_part(folder: Path, path: Path, content: bytes) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
    task = TaskContext.get()
    failures_file = folder / "failures"
    record = {
        "process": os.getpid(),
        "size": len(content),
        "task": task.taskAttemptId(),
    }
    (folder / "calls" / f"part-{uuid.uuid4().hex}").write_text(json.dumps(record))
    n_failures = int(failures_file.read_text()) if failures_file.exists() else 0
    if task.partitionId() == 0 and task.attemptNumber() < n_failures:
        raise OSError("a made-up failure")


class BlobClient:
    def __init__(
        self, account_url: str, container_name: str, blob_name: str, credential: str
    ):
        assert (
            account_url.startswith("https://")
            and ".blob." in account_url
            and container_name
        )
        self.folder = Path(credential)
        self.staged = self.folder / "uploads" / quote(blob_name, safe="")
        self.path = self.folder / "objects" / blob_name

    def stage_block(self, block_id: str, data: bytes):
        assert len(block_id) <= 64
        _store_part(self.folder, self.staged / block_id, data)
        assert len(set(map(len, os.listdir(self.staged)))) == 1

    def commit_block_list(self, block_list: list, if_none_match: str | None = None):
        assert len(block_list) <= 50_000
        with open(self.path, "xb" if if_none_match == "*" else "wb") as file:
            file.writelines(
                (self.staged / block_id).read_bytes() for block_id in block_list
            )
        shutil.rmtree(self.staged)


class Client:
    def __init__(self, folder: Path):
        self.folder = folder

    @staticmethod
    def from_service_account_json(key_file: str):
        return Client(Path(key_file))

    def bucket(self, name: str):
        return self

    def blob(self, name: str):
        return FakeBlob(self.folder, name)

    def list_blobs(self, prefix: str):
        names = map(unquote, os.listdir(self.folder / "uploads"))
        return [self.blob(name) for name in names if name.startswith(prefix)]


class FakeBlob:
    def __init__(self, folder: Path, name: str):
        self.folder, self.name = folder, name
        is_hidden = "/." in f"/{name}"
        self.path = folder / (
            f"uploads/{quote(name, safe='')}" if is_hidden else f"objects/{name}"
        )

    def upload_from_string(self, data: bytes):
        _store_part(self.folder, self.path, data)

    def compose(self, sources: list, if_generation_match: int | None = None):
        assert 1 <= len(sources) <= 32
        with open(self.path, "xb" if if_generation_match == 0 else "wb") as file:
            file.writelines(source.path.read_bytes() for source in sources)

    def delete(self):
        self.path.unlink()
