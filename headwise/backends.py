"""Chat model backends.

A backend answers ``complete(model, messages)`` with the list of choice texts
(possibly empty, an entry possibly ``None``) or raises. Spark tasks build their
backend from a picklable factory, once per task, so connections are reused for
all rows of a partition and nothing unpicklable travels from the driver.
"""

from __future__ import annotations

import hashlib
import json
import os
import urllib.request
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Protocol


class ChatBackend(Protocol):
    def complete(self, model: str, messages: Sequence[dict]) -> list[str | None]: ...


BackendFactory = Callable[[], ChatBackend]


class DigestStubBackend:
    """Deterministic offline backend for dry runs and tests.

    Its answers mean nothing as labels. They depend only on the MD5 of the last
    (user) message, so a wrong prompt shows up as wrong labels, and each outcome
    kind is exercised: the first hex digit 0 raises, 1 returns no choices, 2 a
    choice without text, 3 a reply with ASCII colons, 4 a padded reply with a
    repeated key; any other digit a well-formed four-field reply.
    """

    def complete(self, model: str, messages: Sequence[dict]) -> list[str | None]:
        user = messages[-1]["content"]
        h = hashlib.md5(user.encode("utf-8")).hexdigest()
        first = h[0]
        if first == "0":
            raise RuntimeError("stub backend: simulated failed call")
        if first == "1":
            return []
        if first == "2":
            return [None]
        if first == "3":
            return ["粗颗粒分类:C\n原因:ascii"]
        if first == "4":
            return ["原因：first\n 原因 ： last：" + h[:8] + "\r"]
        return [
            "粗颗粒分类：C" + h[1] + "\n"
            + "细颗粒分类：F" + h[1:3] + "\n"
            + "原因：" + h[:8] + "\n"
            + "多分类：M" + h[3] + ",M" + h[4]
        ]


def digest_stub_factory() -> ChatBackend:
    return DigestStubBackend()


Transport = Callable[[str, bytes, dict], bytes]


def urllib_transport(url: str, body: bytes, headers: dict, timeout: float = 600.0) -> bytes:
    req = urllib.request.Request(url, data=body, headers=headers, method="POST")
    with urllib.request.urlopen(req, timeout=timeout) as resp:
        return resp.read()


@dataclass
class OpenAICompatibleBackend:
    """Non-streaming chat completion over HTTP against an OpenAI-style endpoint.

    The key is read from an environment variable on the executor, never shipped
    in the task closure. ``transport`` is injectable so the request and reply
    handling can be tested without a network.
    """

    base_url: str
    api_key_env: str = "CHAT_API_KEY"
    transport: Transport = urllib_transport

    def complete(self, model: str, messages: Sequence[dict]) -> list[str | None]:
        key = os.environ.get(self.api_key_env, "")
        body = json.dumps(
            {"model": model, "messages": list(messages), "stream": False}, ensure_ascii=False
        ).encode("utf-8")
        headers = {"Content-Type": "application/json", "Authorization": f"Bearer {key}"}
        raw = self.transport(self.base_url.rstrip("/") + "/chat/completions", body, headers)
        if not raw:
            return []
        reply = json.loads(raw.decode("utf-8"))
        if reply.get("error"):
            raise RuntimeError(f"the endpoint answered with an error: {reply['error']}")
        choices = reply.get("choices") or []
        return [((c or {}).get("message") or {}).get("content") for c in choices]


@dataclass
class OpenAICompatibleFactory:
    """Builds the HTTP backend in each task; ``transport`` must be picklable."""

    base_url: str
    api_key_env: str = "CHAT_API_KEY"
    transport: Transport = urllib_transport

    def __call__(self) -> ChatBackend:
        return OpenAICompatibleBackend(self.base_url, self.api_key_env, self.transport)
