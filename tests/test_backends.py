"""The HTTP chat backend, with an injected transport: no network and no port."""

from __future__ import annotations

import json

import pytest

from headwise.backends import OpenAICompatibleBackend


def test_request_and_reply_shapes(monkeypatch):
    seen = {}

    def transport(url, body, headers):
        seen.update(url=url, body=json.loads(body.decode("utf-8")), headers=headers)
        return json.dumps({"choices": [{"message": {"content": "原因：a"}}, {"message": {"content": "b"}}]}).encode()

    # A made-up key for the test.
    monkeypatch.setenv("TEST_CHAT_KEY", "made-up-key")
    backend = OpenAICompatibleBackend("https://chat.invalid/v1/", "TEST_CHAT_KEY", transport)
    messages = [{"role": "system", "content": "\n\n"}, {"role": "user", "content": "标题：{x} 100%"}]
    assert backend.complete("model-x", messages) == ["原因：a", "b"]
    assert seen["url"] == "https://chat.invalid/v1/chat/completions"
    assert seen["body"] == {"model": "model-x", "messages": messages, "stream": False}
    assert seen["headers"]["Authorization"] == "Bearer made-up-key"


@pytest.mark.parametrize(
    "raw, expected",
    [(b"", []), (b'{"choices": []}', []), (b'{"choices": [{"message": {"content": null}}]}', [None])],
)
def test_empty_and_null_replies(raw, expected):
    backend = OpenAICompatibleBackend("https://chat.invalid", "UNSET_KEY_VAR", lambda u, b, h: raw)
    assert backend.complete("m", [{"role": "user", "content": "x"}]) == expected


def test_transport_errors_propagate():
    def transport(url, body, headers):
        raise OSError("made-up connection failure")

    backend = OpenAICompatibleBackend("https://chat.invalid", "UNSET_KEY_VAR", transport)
    with pytest.raises(OSError):
        backend.complete("m", [{"role": "user", "content": "x"}])
