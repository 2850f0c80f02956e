"""Batch language-model calls over a table of prompts.

Requests are rows (request_id, provider, model, system, prompt). Each is identified by the SHA-256 of
system + blank line + prompt, computed in Spark. A stored reply for the same provider and hash
answers a request without a call (an anti-join, so the store is never collected). The remaining
requests are de-duplicated on (provider, hash), spread over tasks, and sent through a caller's
function from a Pandas batch UDF, with retries and growing waits. A request that still fails comes
back as a row with its status and error, so one bad call never fails the job.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheetcat.session import ship_with_tasks

ship_with_tasks(__name__)

ATTEMPTS = 3
# Waits in seconds before the second and third attempts.
BACKOFF = (2.0, 4.0)

RESULT_SCHEMA = T.StructType([
    T.StructField("provider", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("request_hash", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("input_tokens", T.IntegerType()),
    T.StructField("output_tokens", T.IntegerType()),
    T.StructField("attempts", T.IntegerType()),
    T.StructField("error", T.StringType()),
])

# A caller's model function: (provider, model, system, prompt) -> dict with content, input_tokens,
# output_tokens. It raises on failure; the raised message is kept as the error.
ModelCall = Callable[[str, str, str, str], dict]


def no_client(provider: str, model: str, system: str, prompt: str) -> dict:
    """The model function used when no client is configured: every call fails with a clear error."""
    raise RuntimeError(f"no client configured for provider {provider}")


def no_wait(seconds: float) -> None:
    """A sleep that returns at once, for calls that fail the same way on every attempt."""


def request_hash(system: str = "system", prompt: str = "prompt"):
    """SHA-256 (lower-case hex) of system text, a blank line and the prompt."""
    return F.sha2(F.concat(F.coalesce(F.col(system), F.lit("")), F.lit("\n\n"), F.coalesce(F.col(prompt), F.lit(""))), 256)


def _caller(call: ModelCall, attempts: int, backoff: Sequence[float], sleep: Callable[[float], None]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for r in pdf.itertuples(index=False):
                status, reply, err, n = "error", None, None, 0
                for n in range(1, attempts + 1):
                    try:
                        reply = call(r.provider, r.model, r.system, r.prompt)
                        status, err = "ok", None
                        break
                    except Exception as ex:  # the caller's failure is data, returned as a row
                        err = f"{type(ex).__name__}: {ex}"
                        if n < attempts:
                            sleep(backoff[min(n - 1, len(backoff) - 1)])
                reply = reply or {}
                out.append({"provider": r.provider, "model": r.model, "request_hash": r.request_hash, "status": status,
                            "content": reply.get("content"), "input_tokens": reply.get("input_tokens"),
                            "output_tokens": reply.get("output_tokens"), "attempts": n, "error": err})
            yield pd.DataFrame(out, columns=RESULT_SCHEMA.fieldNames())
    return run


def annotate_with_model(requests: DataFrame, call: ModelCall, stored: DataFrame | None = None,
                        attempts: int = ATTEMPTS, backoff: Sequence[float] = BACKOFF,
                        sleep: Callable[[float], None] = time.sleep, parallelism: int | None = None) -> DataFrame:
    """Replies for every request: from ``stored`` (provider, model, request_hash, content, input_tokens,
    output_tokens) when present, else from ``call``. ``parallelism`` bounds concurrent calls by the
    number of tasks that make them."""
    keyed = requests.withColumn("request_hash", request_hash())
    todo = keyed.dropDuplicates(["provider", "model", "request_hash"])
    cached = None
    if stored is not None:
        cached = (stored.select("provider", "model", "request_hash", "content", "input_tokens", "output_tokens")
                  .dropDuplicates(["provider", "model", "request_hash"])
                  .select("*", F.lit("ok").alias("status"), F.lit(0).alias("attempts"),
                          F.lit(None).cast("string").alias("error"), F.lit(True).alias("from_store")))
        todo = todo.join(cached.select("provider", "model", "request_hash"), ["provider", "model", "request_hash"], "left_anti")
    todo = todo.select("provider", "model", "system", "prompt", "request_hash")
    if parallelism:
        todo = todo.repartition(parallelism, "provider", "model", "request_hash")
    called = (todo.mapInPandas(_caller(call, attempts, backoff, sleep), RESULT_SCHEMA)
              .withColumn("from_store", F.lit(False)))
    replies = called if cached is None else called.unionByName(cached)
    return (keyed.select("request_id", "provider", "model", "request_hash")
            .join(replies, ["provider", "model", "request_hash"], "left")
            .select("request_id", "provider", "model", "request_hash", "status", "content",
                    "input_tokens", "output_tokens", "attempts", "error", "from_store"))
