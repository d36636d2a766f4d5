"""A minimal client for chat completions APIs that support tool calling."""

import json
import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import count
from time import sleep
from typing import Any, Self
from urllib.error import HTTPError
from urllib.request import Request, urlopen

from pyspark.sql import SparkSession

Message = dict[str, Any]

# Takes the message history and the available tools, and returns the assistant's next message.
ChatModel = Callable[[Sequence[Message], Sequence[dict]], Message]

_WORTH_RETRYING = (408, 429, 500, 502, 503, 504)
_ABOUT_THE_QUESTION = (400, 413, 422)


class RequestRejectedError(ValueError):
    """Raised when the service is available but rejects a request, for example because the conversation is too long."""


@dataclass(frozen=True)
class ChatEndpoint:
    """A :data:`ChatModel` backed by an HTTP endpoint.

    The API key is read on the executors from the environment variable named by ``key_variable``, so it never appears
    in query plans or logs. It is sent in ``key_header``: as a bearer token for ``Authorization``, otherwise as is.
    """

    url: str
    model: str
    key_header: str = "Authorization"
    key_variable: str = "TIEOUT_CHAT_KEY"
    timeout_seconds: float = 60
    attempts: int = 4

    @classmethod
    def from_session(cls, spark: SparkSession) -> Self | None:
        """The endpoint that ``spark.tieout.chat.url``, ``.model`` and optionally ``.keyHeader`` name, if any."""
        url = spark.conf.get("spark.tieout.chat.url", None)
        key_header = spark.conf.get("spark.tieout.chat.keyHeader", cls.key_header)
        return (
            cls(url, spark.conf.get("spark.tieout.chat.model"), key_header)
            if url
            else None
        )

    def __call__(self, messages: Sequence[Message], tools: Sequence[dict]) -> Message:
        """Request a completion, retrying transient HTTP errors with exponential backoff.

        Connection and authentication errors are raised immediately.
        """
        body = {"model": self.model, "messages": messages} | (
            {"tools": tools} if tools else {}
        )
        request = Request(
            self.url, json.dumps(body).encode(), {"Content-Type": "application/json"}
        )
        if api_key := os.environ.get(self.key_variable):
            scheme = "Bearer " if self.key_header.lower() == "authorization" else ""
            request.add_unredirected_header(self.key_header, scheme + api_key)
        for attempt in count(1):
            try:
                return self._send(request)
            except HTTPError as error:
                if error.code in _ABOUT_THE_QUESTION:
                    raise RequestRejectedError(str(error)) from error
                if error.code not in _WORTH_RETRYING or attempt >= self.attempts:
                    raise
                sleep(2**attempt)

    def _send(self, request: Request) -> Message:
        with urlopen(request, timeout=self.timeout_seconds) as response:
            return json.load(response)["choices"][0]["message"]
