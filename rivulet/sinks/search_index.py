"""Bulk indexing of JSON documents into a search index.

Documents are rendered to bulk lines by Spark (``to_json``); each task then
sends its own lines in bulk requests of a fixed number of actions, retrying a
failed request with backoff.  Nothing passes through the driver.
"""

from __future__ import annotations

import json
import time
import urllib.request
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.session import ship_package
from rivulet.sinks.files import write_batch_once

BULK_ACTIONS = 42
BULK_RETRIES = 3


def bulk_lines(docs: DataFrame, *, index: str, id_col: str | None = None, op: str = "index") -> DataFrame:
    """One row per document with ``action`` and ``source`` JSON lines.

    With ``id_col`` the action addresses that document id (an upsert when
    ``op`` is ``index``, a removal when ``op`` is ``delete``)."""
    meta: list[Column] = [F.lit(index).alias("_index")]
    if id_col:
        meta.append(F.col(id_col).cast("string").alias("_id"))
    action = F.to_json(F.struct(F.struct(*meta).alias(op)))
    source = F.to_json(F.struct(*[F.col(c) for c in docs.columns]), {"ignoreNullFields": "false"})
    return docs.select(action.alias("action"), source.alias("source") if op != "delete" else F.lit(None).cast("string").alias("source"))


def changed_lines(previous: DataFrame, current: DataFrame, *, index: str, id_col: str) -> DataFrame:
    """Bulk lines that turn the documents ``previous`` into ``current``: upserts
    of new and changed ones, deletes of those that are gone."""
    gone = previous.join(current, id_col, "left_anti").select(id_col)
    changed = current.subtract(previous.select(current.columns))
    return bulk_lines(changed, index=index, id_col=id_col).unionByName(bulk_lines(gone, index=index, id_col=id_col, op="delete"))


class BulkFiles:
    """Bulk lines in files, one folder for each micro-batch: for loading them into
    an index later, and for seeing which documents they leave."""

    def __init__(self, location: str):
        self.location = location

    def write(self, lines: DataFrame, batch_id: int = 0) -> None:
        """Adds the lines of a micro-batch; a repeated one adds nothing."""
        write_batch_once(lines, self.location, batch_id)

    def documents(self, spark: SparkSession, schema: str) -> DataFrame:
        """The documents after all upserts and deletes, in the order of batches."""
        lines = spark.read.schema("action string, source string, batch long").parquet(self.location)
        doc = F.coalesce(*[F.get_json_object("action", f"$.{op}._id") for op in ("index", "delete")])
        last = lines.groupBy(doc.alias("_id")).agg(F.max_by("source", "batch").alias("source")).where("source IS NOT NULL")
        return last.select(F.from_json("source", schema).alias("document")).select("document.*")


def chunked(lines: Iterable, size: int) -> Iterable[list]:
    buf: list = []
    for x in lines:
        buf.append(x)
        if len(buf) == size:
            yield buf
            buf = []
    if buf:
        yield buf


def send_with_retries(send: Callable[[str], None], body: str, retries: int = BULK_RETRIES, backoff_s: float = 0.5) -> None:
    """Call ``send(body)``; on failure retry up to ``retries`` more times."""
    for attempt in range(retries + 1):
        try:
            send(body)
            return
        except Exception:
            if attempt == retries:
                raise
            time.sleep(backoff_s * (2**attempt))


def http_sender(endpoint: str, user: str | None = None, password: str | None = None, timeout_s: float = 30.0):
    """A ``send(body)`` that POSTs NDJSON to ``<endpoint>/_bulk`` and raises
    when the response reports errors."""
    import base64

    headers = {"Content-Type": "application/x-ndjson"}
    if user is not None:
        token = base64.b64encode(f"{user}:{password or ''}".encode()).decode()
        headers["Authorization"] = f"Basic {token}"

    def send(body: str) -> None:
        req = urllib.request.Request(endpoint.rstrip("/") + "/_bulk", data=body.encode("utf-8"), headers=headers)
        with urllib.request.urlopen(req, timeout=timeout_s) as resp:
            reply = json.loads(resp.read().decode("utf-8"))
        if reply.get("errors"):
            raise RuntimeError("bulk request reported errors")

    return send


def index_partitions(lines: DataFrame, make_sender: Callable[[], Callable[[str], None]],
                     actions_per_request: int = BULK_ACTIONS, retries: int = BULK_RETRIES) -> None:
    """Send ``bulk_lines`` output from every task in bulk requests."""
    ship_package(lines.sparkSession)

    def run(rows: Iterable) -> None:
        send = make_sender()
        for group in chunked(rows, actions_per_request):
            body = "".join(r.action + "\n" + (r.source + "\n" if r.source is not None else "") for r in group)
            send_with_retries(send, body, retries)

    lines.foreachPartition(run)


def doc_id(cols: Sequence[str], null_text: str = "n/a", sep: str = "_") -> Column:
    """Composite document id: key values joined by ``sep``, nulls as
    ``null_text``."""
    return F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit(null_text)) for c in cols])
