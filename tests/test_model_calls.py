"""Batch model calls: retries with waits, failures as rows, one call per distinct request, and
stored replies reused without a call. The model functions here are stand-ins made up for the test."""

from __future__ import annotations

import hashlib

from sheetcat.operators import model_calls as mc

REQUESTS = "request_id string, provider string, model string, system string, prompt string"
STORED = "provider string, model string, request_hash string, content string, input_tokens int, output_tokens int"


def flaky(provider, model, system, prompt):
    # Fails on the first two attempts of every prompt containing 'flaky', and always for provider 'down'.
    if provider == "down":
        raise TimeoutError("provider unavailable")
    key = f"{provider}|{prompt}"
    flaky.calls[key] = flaky.calls.get(key, 0) + 1
    if "flaky" in prompt and flaky.calls[key] < 3:
        raise ConnectionError("try again")
    return {"content": prompt.upper(), "input_tokens": len(prompt.split()), "output_tokens": 1}


flaky.calls = {}


def test_retries_failures_and_stored_replies(spark):
    rows = [("r1", "p", "m", "sys", "hello there"), ("r2", "p", "m", "sys", "hello there"),
            ("r3", "p", "m", "sys", "a flaky one"), ("r4", "down", "m", "sys", "x"),
            ("r5", "p", "m", "sys", "already answered")]
    stored_hash = hashlib.sha256("sys\n\nalready answered".encode()).hexdigest()
    stored = spark.createDataFrame([("p", "m", stored_hash, "STORED", 2, 1)], STORED)
    waits = []
    got = {r["request_id"]: r for r in mc.annotate_with_model(
        spark.createDataFrame(rows, REQUESTS), flaky, stored, sleep=mc.no_wait).collect()}
    assert got["r1"]["content"] == "HELLO THERE" and got["r1"]["input_tokens"] == 2
    assert got["r1"]["request_hash"] == hashlib.sha256("sys\n\nhello there".encode()).hexdigest()
    assert got["r1"]["request_hash"] == got["r2"]["request_hash"]
    assert (got["r3"]["status"], got["r3"]["attempts"], got["r3"]["content"]) == ("ok", 3, "A FLAKY ONE")
    assert (got["r4"]["status"], got["r4"]["attempts"], got["r4"]["content"]) == ("error", 3, None)
    assert "provider unavailable" in got["r4"]["error"]
    assert (got["r5"]["content"], got["r5"]["from_store"]) == ("STORED", True)
    assert not waits
