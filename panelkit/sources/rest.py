"""Signed, paged reads of the panel REST API as a Spark data source.

``spark.read.format("panel_api")`` splits the work across tasks: with
``parallelism`` n, task i of a panel reads pages i+1, i+1+n, ... until it
meets a page whose ``participants`` list is empty.  Every request is signed
inside the task (a fresh nonce per request, so a retried task signs anew);
any answer but 200 fails the read, and the option ``max_pages``, unset by
default, guards against a server that ignores paging.  The transport is pluggable: ``http`` for the live
endpoint, or ``folder`` to replay stored responses from a folder with one
``page=<n>`` sub-folder per page (one body per file) for each panel.
"""

from __future__ import annotations

import hashlib
import hmac
import json
import os
import secrets
import string
import time
import urllib.error
import urllib.parse
import urllib.request

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

SCHEMA = "panel_id bigint, page int, status_code int, body string"


def sign(secret: str, timestamp: int, nonce: str) -> str:
    """Hex HMAC-SHA256 of the epoch seconds followed by the nonce, key and message in Latin-1."""
    message = f"{timestamp}{nonce}"
    return hmac.new(secret.encode("latin-1"), msg=message.encode("latin-1"), digestmod=hashlib.sha256).hexdigest()


def new_nonce(length: int = 15) -> str:
    """A fresh 15-letter nonce for one request."""
    return "".join(secrets.choice(string.ascii_letters) for _ in range(length))


def signed_params(client: str, secret: str, now: int | None = None, nonce: str | None = None) -> dict:
    """The api_key, nonce, timestamp and signature parameters of one request."""
    now = int(time.time()) if now is None else now
    nonce = new_nonce() if nonce is None else nonce
    return {"api_key": client, "nonce": nonce, "timestamp": str(now), "signature": sign(secret, now, nonce)}


class HttpTransport:
    """GET requests to the live endpoint, with a timeout."""
    def __init__(self, url: str, timeout: float):
        self.url, self.timeout = url, timeout

    def get(self, panel_id: int, params: dict) -> tuple[int, str]:
        query = urllib.parse.urlencode({**params, "panel": panel_id})
        try:
            with urllib.request.urlopen(f"{self.url}?{query}", timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace")


class FolderTransport:
    """Stored responses: <root>/panel_id=<p>/page=<n>/<file> holding the body; missing pages are empty.

    A task that cannot see the folder itself fails, so that it isn't taken for a panel without participants.
    """

    def __init__(self, root: str):
        self.root = root.removeprefix("file://").removeprefix("file:")
        if not os.path.isdir(self.root):
            raise ApiError(f"no folder of stored responses at {root}")

    def get(self, panel_id: int, params: dict) -> tuple[int, str]:
        folder = os.path.join(self.root, f"panel_id={panel_id}", f"page={params['page']}")
        if not os.path.isdir(folder):
            return 200, '{"participants":[]}'
        for name in sorted(os.listdir(folder)):
            if not name.startswith((".", "_")):
                with open(os.path.join(folder, name), encoding="utf-8") as fh:
                    return 200, fh.read().rstrip("\n")
        return 200, '{"participants":[]}'


class PagePartition(InputPartition):
    """The pages one task reads: offset, offset + stride, ... of one panel."""
    def __init__(self, panel_id: int, offset: int, stride: int):
        self.panel_id, self.offset, self.stride = panel_id, offset, stride


class ApiError(RuntimeError):
    """The API answered with something other than 200, or paged without end."""
    pass


class PanelApiReader(DataSourceReader):
    """Reads the pages of its partitions, signing each request."""
    def __init__(self, options: dict):
        self.options = options

    def partitions(self):
        stride = int(self.options.get("parallelism", "4"))
        panels = [int(p) for p in self.options["panels"].split(",") if p.strip()]
        return [PagePartition(p, i, stride) for p in panels for i in range(stride)]

    def _transport(self):
        kind = self.options.get("transport", "http")
        if kind == "folder":
            return FolderTransport(self.options["path"])
        return HttpTransport(self.options["url"], float(self.options.get("timeout", "60")))

    def read(self, partition: PagePartition):
        transport = self._transport()
        extra = json.loads(self.options.get("query", "{}"))
        per_page = int(self.options.get("per_page", "100"))
        max_pages = float(self.options.get("max_pages", "inf"))
        page = partition.offset + 1
        while True:
            if page > max_pages:
                raise ApiError(f"panel {partition.panel_id}: more than {max_pages:.0f} pages")
            params = {**extra, "per_page": per_page, "page": page,
                      **signed_params(self.options.get("client", ""), self.options.get("secret", ""))}
            status, body = transport.get(partition.panel_id, params)
            if status != 200:
                raise ApiError(f"panel {partition.panel_id}, page {page}: the API answered with status {status}")
            yield (partition.panel_id, page, status, body)
            if not json.loads(body).get("participants"):
                return
            page += partition.stride


class PanelApiSource(DataSource):
    """The ``panel_api`` data source."""

    @classmethod
    def name(cls):
        return "panel_api"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return PanelApiReader(dict(self.options))


def rest_scan(spark: SparkSession, panels: list[int], options: dict) -> DataFrame:
    """Read the pages of ``panels`` from the API (options as for the ``panel_api`` format)."""
    spark.dataSource.register(PanelApiSource)
    reader = spark.read.format("panel_api").option("panels", ",".join(str(p) for p in panels))
    for key, value in options.items():
        reader = reader.option(key, value if isinstance(value, str) else json.dumps(value))
    return reader.load()
